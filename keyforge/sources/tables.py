"""Reading the input tables.

Inputs are Parquet, one table per ``<base>/<name>.parquet``.  Reads are lazy:
Catalyst prunes columns and pushes filters into the scan, so a function that
later selects two columns and filters on a key reads only those.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The keyed-table inputs this library reports on.
INPUT_TABLES = (
    "ledger_entries",
    "holders",
    "login_ips",
    "flag_lists",
    "firms",
    "catalog",
    "buyers",
    "purchase_orders",
    "order_lines",
    "event_log",
    "landing_lines",
    "stations",
)


def table_path(base: str, name: str) -> str:
    """Path of input table ``name`` under folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A lazy scan of input table ``name`` under folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def stored_rows(spark: SparkSession, base: str, name: str) -> int:
    """The number of rows of input table ``name``, from its files' footers."""
    return read_table(spark, base, name).count()


def typed_scan(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind a table to a record type by column name, converting each field's type.

    Columns not in ``schema`` are ignored (a narrow record reads only its own
    fields, and the scan is pruned accordingly); a field missing from the table
    is an error.  Conversions use ``cast``, so an impossible conversion fails
    the job under ANSI mode instead of producing silent nulls.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns not in table: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def register_views(views: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under the given names (session-scoped temp views)."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def rows_source(spark: SparkSession, rows: Sequence[tuple], schema: StructType | str) -> DataFrame:
    """A distributed table from a small collection of tuples held by the caller.

    Meant for dimension-sized inputs such as parameter lists; large inputs
    belong in files read by the executors.
    """
    return spark.createDataFrame(list(rows), schema)


@contextmanager
def cached_scan(df: DataFrame) -> Iterator[DataFrame]:
    """Reuse one scan across several queries inside a ``with`` block.

    The rows are kept in executor memory, spilling to disk, and released on
    exit.  A lost executor's share is recomputed from the source, so the cached
    plan must be deterministic (a file scan and narrow transformations are).
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield cached
    finally:
        cached.unpersist()


def row_counts(spark: SparkSession, base: str, names: Sequence[str] = INPUT_TABLES) -> DataFrame:
    """``(table_name, row_count)`` for each input table, repeats counted.

    Each count is a global aggregate answered from Parquet metadata where
    possible; the per-table results are unioned into one small DataFrame.
    """
    parts = [
        read_table(spark, base, n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), F.col("row_count")
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
