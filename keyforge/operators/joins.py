"""Join patterns: outer joins with defaults, cogroup, watch lists, cross products.

Join strategy is left to Catalyst and adaptive execution: a side small enough
by its measured size is broadcast automatically (``autoBroadcastJoinThreshold``
is the size check), everything else is a shuffled sort-merge join, and
adaptive skew handling splits oversized partitions.  A broadcast is asked for
only where the caller already holds the side in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def join_with_defaults(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    defaults: dict[str, Any],
) -> DataFrame:
    """Left outer join where unmatched left rows take ``defaults`` for right columns.

    A marker column tells matched from unmatched rows, so a real null on a
    matched right row is kept rather than overwritten by ``coalesce``.
    """
    marked = right.withColumn("_matched", F.lit(True))
    joined = left.join(marked, list(on), "left")
    out = []
    for c in joined.columns:
        if c == "_matched":
            continue
        if c in defaults:
            default = defaults[c]
            fill = default if isinstance(default, Column) else F.lit(default)
            out.append(F.when(F.col("_matched").isNull(), fill.cast(joined.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def cogroup(
    left: DataFrame,
    right: DataFrame,
    on: str,
    left_value: str,
    right_value: str,
    left_name: str,
    right_name: str,
) -> DataFrame:
    """One row per key present on either side with both sides' values as sorted lists.

    Each side is aggregated to one row per key *before* the join, so the lists
    never multiply; a side without rows gives ``[]``.  Values are collected
    inside structs because ``collect_list`` skips bare nulls; lists are sorted
    ascending with nulls first and keep repeats.
    """
    def side(df: DataFrame, value: str, name: str) -> DataFrame:
        return df.groupBy(on).agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col(value).alias("v")))), lambda s: s["v"]
            ).alias(name)
        )

    l_side = side(left, left_value, left_name)
    r_side = side(right, right_value, right_name)
    joined = l_side.join(r_side, on, "full")
    l_type = l_side.schema[left_name].dataType
    r_type = r_side.schema[right_name].dataType
    return joined.select(
        on,
        F.coalesce(F.col(left_name), F.array().cast(l_type)).alias(left_name),
        F.coalesce(F.col(right_name), F.array().cast(r_type)).alias(right_name),
    )


def keep_listed(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly; each row at most once.

    The caller holds the list in memory, so it is small enough to be sent to
    every task, once, at any length.
    """
    schema = StructType([StructField(column, StringType(), False)])
    watch = df.sparkSession.createDataFrame([(v,) for v in sorted(set(values))], schema)
    return df.join(F.broadcast(watch), column, "left_semi")


def spread_join(large: DataFrame, small: DataFrame, on: Sequence[str], by: Sequence[str], parts: int = 32) -> DataFrame:
    """Inner join of ``large`` with its per-key values ``small``, where one key may hold a large share of ``large``.

    A key's rows are dealt to ``parts`` groups by the columns ``by``, and ``small``
    is repeated for each group, so no task joins a whole key.
    """
    dealt = large.withColumn("_part", F.pmod(F.xxhash64(*by), F.lit(parts)).cast("int"))
    repeated = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(repeated, [*on, "_part"]).drop("_part")


def missing_keys(referring: DataFrame, column: str, known: DataFrame, known_column: str) -> DataFrame:
    """``(missing_key, n_rows)``: values of ``column`` that ``known_column`` lacks, and how many rows hold them.

    Rows are counted per value before the join, so a frequent value is one row
    of it.  Null refers to nothing.
    """
    counted = referring.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("missing_key")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.join(known.select(F.col(known_column).alias("missing_key")), "missing_key", "left_anti")


def cross_product(small: DataFrame, other: DataFrame) -> DataFrame:
    """Every row of ``small`` paired with every row of ``other``.

    The output is the product of the two sizes, so this is meant for
    dimension-sized inputs.
    """
    return small.crossJoin(other)
