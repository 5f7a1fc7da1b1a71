"""Runs of rows in quick succession within a key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyforge.session import reliable_checkpoint, sorted_checkpoint


def runs_by_gap(
    df: DataFrame,
    key: str,
    at: str,
    gap: Column,
    measures: dict[str, tuple[Column, Callable[[Column], Column]]],
    most_rows: int | None = None,
) -> DataFrame:
    """``key, started_at, ended_at`` and ``measures`` of each run of rows that follow one another within ``gap``.

    A measure is an aggregate over the rows of a run, and the function that
    combines it over parts of one.  ``most_rows`` spares counting the rows.

    A window over a key would sort all its rows in one task.  Instead the rows are
    sorted over all tasks and cut into runs within each sort range.  Only the
    first and the last run of a key in a range can go on in the next range;
    these, two per key and range at most, are joined by a window over the key.
    """
    ranges = sorted_checkpoint(df, [F.col(key), F.col(at)], most_rows)
    in_range = Window.partitionBy("_pid", key).orderBy("_idx")
    starts = F.coalesce((F.col(at) > F.lag(at).over(in_range) + gap).cast("int"), F.lit(0))
    cut = ranges.withColumn("_start", starts).withColumn("_run", F.sum("_start").over(in_range))
    parts = cut.groupBy("_pid", key, "_run").agg(
        F.min(at).alias("started_at"), F.max(at).alias("ended_at"), F.min("_idx").alias("_idx"), *[first.alias(name) for name, (first, _) in measures.items()]
    )
    parts = reliable_checkpoint(parts.withColumn("_last", F.max("_run").over(Window.partitionBy("_pid", key))))
    at_edge = (F.col("_run") == 0) | (F.col("_run") == F.col("_last"))

    in_order = Window.partitionBy(key).orderBy("_idx")
    # A part in the middle of a range is missing here, so the runs around it must not meet.
    follows = (F.col("started_at") <= F.lag("ended_at").over(in_order) + gap) & (F.col("_run") == 0)
    edges = parts.where(at_edge).withColumn("_new", F.coalesce((~follows).cast("int"), F.lit(1)))
    joined = (
        edges.withColumn("_whole", F.sum("_new").over(in_order))
        .groupBy(key, "_whole")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *[join(F.col(name)).alias(name) for name, (_, join) in measures.items()])
    )
    columns = [key, "started_at", "ended_at", *measures]
    return parts.where(~at_edge).select(*columns).unionByName(joined.select(*columns))
