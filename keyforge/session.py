"""Where jobs keep intermediate data.

Jobs that cut lineage (``checkpoint``) or stage a table before swapping it in
need a folder every executor can reach.  The cluster names it in
``spark.checkpoint.dir``; we read that setting and never invent a machine-local
one.  Only a local session, where driver and executors are one process, may run
without it: its intermediates go beside the session's warehouse.  A cluster
without the setting is an error.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows that a task sorts, or holds in hash tables, at a time.
ROWS_PER_PARTITION = 250_000


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and staging, configuring it if needed."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_keyforge_work"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the shared work folder."""
    return f"{work_dir(spark)}/keyforge/{label}-{uuid.uuid4().hex}"


def partitions_for(spark: SparkSession, rows: int, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """How many partitions keep ``rows`` rows at about ``rows_per_partition`` each; at least the session's number."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_partition))


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared work folder and read it back.

    Used where a plan reads the same intermediate twice and both reads must see
    identical rows (for example row positions after a range-partitioned sort),
    and so that a lost executor does not force recomputation from the source.
    Unlike ``Dataset.checkpoint``, which computes the plan once for the action
    and again to write the checkpoint, the write computes it exactly once and
    stores it columnar and compressed.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "checkpoint")
    df.write.parquet(path)
    return spark.read.parquet(path)


# Catalog namespace in which ``bucketed_checkpoint`` writes; its entries are dropped at once.
WORK_NAMESPACE = "keyforge_work"


def bucketed_checkpoint(df: DataFrame, column: str, buckets: int | None = None) -> DataFrame:
    """Materialise ``df`` in the shared work folder, bucketed by ``column``.

    Like :func:`reliable_checkpoint`, but the planner knows the result is
    hash-partitioned by ``column``: windows and aggregates whose grouping
    includes ``column`` then run without another shuffle.  Rows that share a
    value of ``column`` in one input partition are written to one file, so a
    range-partitioned input tagged with its partition id costs one file per
    partition.

    Spark only writes buckets to catalog tables.  The entry is dropped as soon
    as the result has been resolved; its files stay in the work folder.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {WORK_NAMESPACE}")
    name = f"{WORK_NAMESPACE}.bucketed_{uuid.uuid4().hex}"
    df.write.bucketBy(n, column).option("path", scratch_path(spark, "bucketed")).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def bucket_values(spark: SparkSession, buckets: int) -> list[int]:
    """For each of ``buckets`` buckets, in order, a whole number that Spark puts there.

    Rows tagged with the value of their partition, rather than with its number,
    get one bucket per partition; the numbers themselves would be hashed unevenly.
    """
    values: dict[int, int] = {}
    tried = 50 * buckets
    while len(values) < buckets:
        numbers = spark.range(0, tried, 1, 1).select(F.col("id").cast("int").alias("value"))
        bucket = F.pmod(F.hash("value"), F.lit(buckets)).alias("bucket")
        values = {r["bucket"]: r["value"] for r in numbers.groupBy(bucket).agg(F.min("value").alias("value")).collect()}
        tried *= 4
    return [values[b] for b in range(buckets)]


def sorted_checkpoint(df: DataFrame, order: Sequence[Column], most_rows: int | None = None) -> DataFrame:
    """Sort ``df`` globally and materialise it with one bucket per sort range.

    Adds ``_pid``, the same for all rows of a range, and ``_idx``, which rises
    through the whole order.  Windows and aggregates that group by ``_pid`` need no
    shuffle, and their partitions come in the order of the ranges.

    The number of ranges follows the number of rows, so that a task sorts no more
    of them however many there are.  Without ``most_rows``, a bound for that
    number, the rows are counted first, which is cheap for stored rows only.
    """
    buckets = partitions_for(df.sparkSession, df.count() if most_rows is None else most_rows)
    bucket_of = F.array(*[F.lit(v) for v in bucket_values(df.sparkSession, buckets)])
    numbered = (
        df.repartitionByRange(buckets, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", bucket_of[F.spark_partition_id()])
        .withColumn("_idx", F.monotonically_increasing_id())
    )
    return bucketed_checkpoint(numbered, "_pid", buckets)


def child_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """Full paths of the folders directly under ``path``, by name."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return {f.getPath().getName(): f.getPath().toString() for f in found if f.isDirectory()}


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(hpath).getLength()


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
