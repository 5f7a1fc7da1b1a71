"""Merging a stream into a keyed table, one micro-batch at a time.

Each micro-batch is upserted into the keyed table with ``foreachBatch``.  The
streaming checkpoint records which input has been committed, so after a stop
(or a crash) the query resumes with the first uncommitted batch.  A batch that
was merged but not yet committed is replayed on restart; the upsert keeps the
row with the greatest ordering value per key, so merging the same batch twice
leaves the table as merging it once -- the table is exactly-once in effect.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from keyforge.sources.keyed_table import KeyedTable, upsert


def start_keyed_merge(
    stream: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    order: Sequence[Column | str] = (),
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that upserts every micro-batch into ``table``.

    ``prepare`` turns a micro-batch (a static DataFrame) into rows of the
    table; ``order`` decides which version of a key wins.  With
    ``available_now`` the query processes everything present and stops (a
    scheduled incremental load); otherwise it runs continuously with
    ``processing_time`` triggers.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        upsert(batch.sparkSession, table, prepare(batch), order)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
