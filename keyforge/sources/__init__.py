"""Reading input tables, parsing landed text files, and keyed tables."""
