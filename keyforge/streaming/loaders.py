"""Streaming loaders: landed files, ledger rows and event counts into keyed tables.

* ``landed_text_stream`` picks up new text files in a landing folder.
* ``start_landing_load`` parses each micro-batch of landed lines with the batch
  loaders' rules and merges it into a keyed trade, drug or inspection table;
  per key the line with the greatest ``(path, line_no)`` wins, also across
  batches, so the final table equals a one-shot load of all files however the
  stream was stopped and restarted.  A malformed trade or inspection line
  fails its micro-batch before the table changes.
* ``start_ledger_upsert`` merges ledger rows; later ``loaded_at`` wins.
* ``start_event_counts`` keeps per-(type, day) event counts, dropping repeated
  event ids with a watermark on event time so the de-duplication state stays
  bounded; events later than the allowed lateness are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keyforge.plans.drugs import DRUG_SCHEMA
from keyforge.plans.inspections import INSPECTION_SCHEMA
from keyforge.plans.ledger import LEDGER_KEY, LEDGER_ORDER, LEDGER_SCHEMA
from keyforge.plans.trades import TRADE_SCHEMA, create_trade_table
from keyforge.sources.keyed_table import KeyedTable, create_keyed_table, upsert
from keyforge.sources.landing import (
    DRUG_KEY,
    INSPECTION_KEY,
    SOURCE_ORDER,
    TRADE_KEY,
    drug_table,
    inspection_table,
    number_lines,
    relative_to,
    trade_table,
    with_source_columns,
)
from keyforge.streaming.merge import start_keyed_merge

# A file is taken however old it is; by default Spark skips those a week older than the newest one.
ANY_AGE = "36500d"

# File family -> (table rows from landed lines, table schema, key).
FAMILIES = {
    "trade": (trade_table, TRADE_SCHEMA, TRADE_KEY),
    "drug": (drug_table, DRUG_SCHEMA, DRUG_KEY),
    "inspection": (inspection_table, INSPECTION_SCHEMA, INSPECTION_KEY),
}

EVENT_COUNT_SCHEMA = StructType(
    [StructField("eventtype", StringType()), StructField("eventdate", StringType()), StructField("n_events", LongType())]
)


def landed_text_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = 1,
    partition_columns: Sequence[str] = (),
    path: Column | None = None,
) -> DataFrame:
    """New text files under ``folder`` as a stream of ``(path, _file, _block, line)``.

    ``files_per_batch`` bounds how many whole files one micro-batch takes.
    ``path`` names each file's lines (default: the file path relative to
    ``folder``); with a folder partitioned by a column that holds the logical
    file name, list it in ``partition_columns`` and pass ``F.col(name)``.
    Line numbers are assigned per micro-batch by :func:`start_landing_load`.
    """
    schema = StructType([StructField("value", StringType())] + [StructField(c, StringType()) for c in partition_columns])
    root = folder.rstrip("/")
    stream = spark.readStream.schema(schema).options(maxFilesPerTrigger=files_per_batch, maxFileAge=ANY_AGE).text(root)
    file_col = F.col("_metadata.file_path")
    return stream.select(
        (path if path is not None else relative_to(file_col, root)).alias("path"),
        file_col.alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def create_landing_table(spark: SparkSession, family: str, name: str) -> KeyedTable:
    """The keyed table of one file family, keeping each row's source line position.

    Trades are partitioned by trading day (part of their key), so a micro-batch
    rewrites only the days its files carry.  Drug-event and inspection keys
    hold no coarse column, so their tables keep versions: a micro-batch is added
    to the table, which is merged whole only when it has doubled.
    """
    if family == "trade":
        return create_trade_table(spark, name)
    _, schema, key = FAMILIES[family]
    return create_keyed_table(spark, name, with_source_columns(schema), key, versions_by=SOURCE_ORDER)


def start_landing_load(
    lines: DataFrame,
    family: str,
    table: KeyedTable,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge a stream of landed lines of one family into its keyed table.

    ``lines`` has ``(path, line_no, line)`` or, straight from
    :func:`landed_text_stream`, ``(path, _file, _block, line)``.
    """
    to_rows, _, _ = FAMILIES[family]

    def prepare(batch: DataFrame) -> DataFrame:
        numbered = batch if "line_no" in batch.columns else number_lines(batch)
        return to_rows(numbered.select("path", "line_no", "line"), with_source=True)

    return start_keyed_merge(lines, table, checkpoint, prepare, SOURCE_ORDER, available_now)


def create_ledger_table(spark: SparkSession, name: str) -> KeyedTable:
    """The keyed ledger table, partitioned by booking day (created when absent)."""
    return create_keyed_table(spark, name, LEDGER_SCHEMA, LEDGER_KEY, partition_by=("date",))


def start_ledger_upsert(rows: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge streamed ledger rows: per key the latest load (then larger amount) wins; null keys fail."""
    return start_keyed_merge(
        rows,
        table,
        checkpoint,
        lambda batch: batch.select(*LEDGER_SCHEMA.fieldNames()),
        LEDGER_ORDER,
        available_now,
    )


def create_event_count_table(spark: SparkSession, name: str) -> KeyedTable:
    """The keyed table of event counts per type and day (created when absent)."""
    return create_keyed_table(spark, name, EVENT_COUNT_SCHEMA, ("eventtype", "eventdate"))


def start_event_counts(
    events: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    lateness: str = "7 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Keep distinct-event counts per ``(eventtype, eventdate)`` up to date in ``table``.

    Repeated event ids count once; the watermark on ``eventtime`` bounds the
    de-duplication state and drops events arriving more than ``lateness``
    behind the latest event time seen.  Counts are emitted in update mode and
    replace the stored count of their key.
    """
    counts = (
        events.withWatermark("eventtime", lateness)
        .dropDuplicates(["eventid", "eventtime"])
        .groupBy("eventtype", "eventdate")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The batch holds only the counts that changed (update mode), one row
        # per (type, day): keep it while it is checked and merged, so the
        # stateful operators behind it run once.
        changed = batch.select(*EVENT_COUNT_SCHEMA.fieldNames()).persist()
        try:
            # Batches that only advance the watermark change no count.
            if not changed.isEmpty():
                upsert(batch.sparkSession, table, changed)
        finally:
            changed.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
