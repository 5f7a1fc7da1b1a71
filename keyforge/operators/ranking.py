"""Top-k reports, global orderings and row positions.

A top-k is written as ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: every partition keeps its own k best rows and only
those reach the final merge, so no full sort or single-task collection happens.
Ties are always broken by the grouped value or key, ascending, so results are
stable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyforge.session import partitions_for, sorted_checkpoint


def _as_cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, order: Sequence[Column | str], k: int = 10, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` column in front."""
    order_cols = _as_cols(order)
    top = df.orderBy(*order_cols).limit(k)
    # The window runs over at most k rows, after the limit.
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)).cast("int"))
    return ranked.select(rank_col, *[c for c in df.columns])


def top_counts(
    df: DataFrame,
    column: str,
    count_name: str,
    k: int = 10,
    ascending: bool = False,
) -> DataFrame:
    """The ``k`` most (or least) frequent values of ``column``; ties by value ascending.

    Counts are of rows, so an empty string is an ordinary value.  The grouping
    aggregates map-side first, so a very frequent value costs no more than a
    rare one.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    first = F.col(count_name).asc() if ascending else F.col(count_name).desc()
    return top_k(counts, [first, F.col(column).asc()], k)


def sort_rows(df: DataFrame, order: Sequence[Column | str], most_rows: int) -> DataFrame:
    """``df`` in one order over all partitions, like ``orderBy``, in as many sort ranges as ``most_rows`` rows need.

    ``orderBy`` has a fixed number of ranges, so the rows that a task sorts would grow with ``df``.
    """
    cols = _as_cols(order)
    return df.repartitionByRange(partitions_for(df.sparkSession, most_rows), *cols).sortWithinPartitions(*cols)


def with_positions(
    df: DataFrame, order: Sequence[Column | str], position_col: str = "position", most_rows: int | None = None
) -> DataFrame:
    """Globally sort ``df`` and number its rows 1..n in that order.

    ``row_number()`` over an unpartitioned window would pull every row into one
    task.  Instead: range-partition and sort (the only shuffle of the rows),
    number the rows of each range, and add the sizes of all earlier ranges.  The
    ranges are materialised as buckets and read back in their order, so the
    result is sorted without another sort.  ``order`` must be a total order for
    positions to be deterministic.  ``most_rows`` spares counting the rows.
    """
    ranges = sorted_checkpoint(df, _as_cols(order), most_rows)
    sizes = ranges.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_idx").alias("_first"))
    # One row per range: a tiny table, safe to number on one task and broadcast.
    earlier = Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_before"))
    in_range = F.row_number().over(Window.partitionBy("_pid").orderBy("_idx"))
    numbered = ranges.withColumn("_at", in_range).join(F.broadcast(offsets), "_pid")
    return numbered.select((F.col("_before") + F.col("_at")).cast("bigint").alias(position_col), *df.columns)
