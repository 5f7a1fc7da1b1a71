"""Order-dependent folds.

``rank_within_key`` and ``halving_fold`` handle a summary that depends on row
order -- the repeated pairwise average ``f = (f + v) / 2`` -- without gathering
any key's rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyforge.session import sorted_checkpoint


def rank_within_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    most_rows: int | None = None,
) -> DataFrame:
    """Add ``_pos`` (1-based position of the row within its key, by ``order``) and ``_n`` (key size).

    A window partitioned by key would sort each key's rows inside a single
    task.  Instead:

    1. the rows are range-partitioned and sorted on ``(key, order)`` -- the one
       full shuffle -- which spreads a large key over many partitions, and
       each row is tagged with its partition id;
    2. the result is materialised once, with one bucket per partition, so that
       windows and aggregates over ``(partition, key)`` need no further
       shuffle: every row gets its position and count within its partition's
       slice of the key;
    3. only keys that span several partitions need offsets from other
       partitions.  Each partition boundary is crossed by at most one key, so
       those keys have at most twice as many slices as there are partitions:
       that small table is broadcast and supplies each slice's offset and the
       key's total count.

    ``order`` must make rows of a key unique for positions to be deterministic.
    ``most_rows`` is that of :func:`keyforge.session.sorted_checkpoint`.
    """
    sort_cols = [F.col(k) for k in key] + list(order)
    placed = sorted_checkpoint(df, sort_cols, most_rows)
    in_slice = Window.partitionBy("_pid", *key)
    ranked = placed.select(
        "*",
        F.row_number().over(in_slice.orderBy("_idx")).alias("_lpos"),
        F.count(F.lit(1)).over(in_slice).alias("_lc"),
    )
    slices = placed.groupBy(*key, "_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_idx").alias("_from"))
    spanning_keys = slices.groupBy(*key).agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1).select(*key)
    # Bounded by the partition count (see above), so broadcasting is safe.
    spanning = slices.join(F.broadcast(spanning_keys), list(key), "left_semi")
    in_order = Window.partitionBy(*key).orderBy("_from")
    offsets = spanning.select(
        *key,
        "_pid",
        F.coalesce(F.sum("_c").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_c").over(Window.partitionBy(*key)).alias("_n"),
    )
    return (
        ranked.join(F.broadcast(offsets), [*key, "_pid"], "left")
        .withColumn("_pos", F.coalesce(F.col("_before"), F.lit(0)) + F.col("_lpos"))
        .withColumn("_n", F.coalesce(F.col("_n"), F.col("_lc")))
        .drop("_pid", "_idx", "_lpos", "_lc", "_before")
    )


def halving_weight(pos: Column, n: Column) -> Column:
    """Weight of the value at 1-based ``pos`` among ``n`` in the fold ``f = (f + v) / 2``.

    Starting from the first value, folding ``v`` into ``f`` as ``(f + v) / 2``
    leaves the last value with weight 1/2, the one before with 1/4, and so on;
    the first value shares the weight of the second.  A single value keeps
    weight 1.  With ``r = n - pos + 1`` counted from the end, the weight is
    ``0.5 ** min(r, n - 1)``.
    """
    r = n - pos + F.lit(1)
    return F.pow(F.lit(0.5), F.least(r, n - F.lit(1)))


def halving_fold(df: DataFrame, key: Sequence[str], value: str, order: Sequence[Column]) -> DataFrame:
    """The ordered pairwise average per key, as a weighted sum (no per-key arrays)."""
    ranked = rank_within_key(df.where(F.col(value).isNotNull()), key, order)
    return ranked.groupBy(*key).agg(
        F.sum(F.col(value) * halving_weight(F.col("_pos"), F.col("_n"))).alias("pairwise_avg")
    )


def frequencies(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Row counts per value of each dimension, from one scan and one shuffle.

    Returns ``dimension``, ``value`` (the value as text), ``sort_key`` (the value
    in its own type, cast to text only for display) and ``n``.  Null values form
    their own group.  Implemented with grouping sets, so the input is expanded
    once and aggregated in a single exchange.
    """
    sets = [[F.col(d)] for d in dimensions]
    grouped = df.groupingSets(sets, *[F.col(d) for d in dimensions]).agg(
        F.count(F.lit(1)).alias("n"), *[F.grouping(d).alias(f"_g_{d}") for d in dimensions]
    )
    dim_name = None
    value = None
    for d in dimensions:
        is_d = F.col(f"_g_{d}") == 0
        dim_name = F.when(is_d, F.lit(d)) if dim_name is None else dim_name.when(is_d, F.lit(d))
        value = F.when(is_d, F.col(d).cast("string")) if value is None else value.when(is_d, F.col(d).cast("string"))
    return grouped.select(dim_name.alias("dimension"), value.alias("value"), *dimensions, "n")


def value_chunks(
    df: DataFrame, key: str, value: str, ties: Sequence[str], size: int, name: str, most_rows: int | None = None
) -> DataFrame:
    """``(key, chunk, name)``: the values of each key as sorted lists of up to ``size``, numbered from 0.

    Nulls come first and repeats are kept, so the lists of a key in order are
    all its values.  No row grows with the number of values a key has.  ``ties``
    are the columns that tell rows of equal value apart; ``most_rows`` spares
    counting the rows.
    """
    ranked = rank_within_key(df, [key], [F.col(value).asc_nulls_first(), *[F.col(c) for c in ties]], most_rows)
    chunk = F.floor((F.col("_pos") - 1) / size).alias("chunk")
    # Values are collected inside structs because bare nulls would be skipped.
    values = F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"))))
    return ranked.groupBy(key, chunk).agg(F.transform(values, lambda s: s["v"]).alias(name))
