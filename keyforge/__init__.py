"""keyforge: keyed-table analytics on Spark DataFrames.

The package loads delimited text into typed tables, upserts and looks up rows by
key, and offers reusable DataFrame operators (latest-row-per-key, joins with
defaults, cogroup, per-key summaries, ordered folds, custom reducers, top-k)
plus ready-made reports over bank ledgers, purchase orders, event logs, stock
trades, drug adverse events and food inspections.

Layout:

* ``sources``   -- reading input tables, parsing landed text files, keyed tables.
* ``functions`` -- column expressions (field splitting, time UUIDs, text forms).
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- the jobs and reports, each a function of ``(spark, base_dir)``.
* ``streaming`` -- Structured Streaming loaders that merge into keyed tables.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
