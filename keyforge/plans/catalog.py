"""Table lifecycle and whole-table facts.

``keyed_table_lifecycle`` walks a keyed table through its life: create the
namespace and table, upsert the same rows twice, read counts, the first row by
key and a two-column projection, then drop the table and the namespace.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keyforge.sources.keyed_table import (
    create_keyed_table,
    create_namespace,
    drop_keyed_table,
    drop_namespace,
    read_keyed,
    upsert,
)
from keyforge.sources.tables import INPUT_TABLES, read_table, row_counts

CATALOG_SCHEMA = StructType(
    [StructField("itemno", StringType()), StructField("itemname", StringType()), StructField("itemunit", StringType())]
)
LIFECYCLE_SCHEMA = StructType(
    [
        StructField("n_rows", LongType()),
        StructField("first_itemno", StringType()),
        StructField("first_itemname", StringType()),
        StructField("n_units", LongType()),
    ]
)


def keyed_table_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    """Create, fill twice, read, and drop a keyed item table; return what was read.

    The one-row summary is computed before the drop, so the returned DataFrame
    does not depend on the dropped table.
    """
    namespace = f"keyforge_lifecycle_{uuid.uuid4().hex[:12]}"
    create_namespace(spark, namespace)
    table = create_keyed_table(spark, f"{namespace}.items", CATALOG_SCHEMA, ["itemno"])
    try:
        items = read_table(spark, base, "catalog").select(*CATALOG_SCHEMA.fieldNames())
        upsert(spark, table, items)
        upsert(spark, table, items)
        stored = read_keyed(spark, table)
        n_rows = stored.count()
        first = stored.select("itemno", "itemname").orderBy("itemno").limit(1).collect()
        n_units = stored.select("itemno", "itemunit").agg(F.count_distinct("itemunit").alias("n")).collect()[0]["n"]
    finally:
        drop_keyed_table(spark, table)
        drop_namespace(spark, namespace)
    first_itemno, first_itemname = (first[0]["itemno"], first[0]["itemname"]) if first else (None, None)
    return spark.createDataFrame([(n_rows, first_itemno, first_itemname, n_units)], LIFECYCLE_SCHEMA)


def first_row(spark: SparkSession, base: str) -> DataFrame:
    """The holder with the smallest account number (no row for an empty table)."""
    return read_table(spark, base, "holders").select("accno", "fname", "lname").orderBy("accno").limit(1)


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stored row count of every input table."""
    return row_counts(spark, base, INPUT_TABLES)


# -- equivalent SQL (DuckDB, input tables as views) ------------------------------

LIFECYCLE_SQL = """SELECT count(DISTINCT itemno) AS n_rows, min(itemno) AS first_itemno,
       arg_min(itemname, itemno) AS first_itemname, count(DISTINCT itemunit) AS n_units FROM catalog"""

FIRST_ROW_SQL = "SELECT accno, fname, lname FROM holders ORDER BY accno LIMIT 1"

TABLE_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in INPUT_TABLES
)
