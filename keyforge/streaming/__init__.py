"""Structured Streaming loaders that keep keyed tables up to date."""
