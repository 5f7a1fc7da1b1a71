"""Checks of the relations between the input tables, which nothing enforces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyforge.operators.joins import missing_keys
from keyforge.sources.tables import read_table

# Referring table and column, and the table and column that should hold its values.
REFERENCES = (
    ("ledger_entries", "accno", "holders", "accno"),
    ("login_ips", "accno", "holders", "accno"),
    ("purchase_orders", "customerid", "buyers", "customerid"),
    ("order_lines", "orderno", "purchase_orders", "orderno"),
    ("order_lines", "itemno", "catalog", "itemno"),
)


def orphan_keys(spark: SparkSession, base: str) -> DataFrame:
    """Every key that a table refers to but that does not exist, with the number of rows that hold it."""
    found = None
    for table, column, target, target_column in REFERENCES:
        missing = missing_keys(read_table(spark, base, table), column, read_table(spark, base, target), target_column)
        named = missing.select(F.lit(f"{table}.{column}").alias("reference"), "missing_key", "n_rows")
        found = named if found is None else found.unionByName(named)
    return found


# -- equivalent SQL (DuckDB, input tables as views) ------------------------------

ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}.{column}' AS reference, {column} AS missing_key, count(*) AS n_rows FROM {table}
WHERE {column} NOT IN (SELECT {target_column} FROM {target}) GROUP BY {column}"""
    for table, column, target, target_column in REFERENCES
)
