"""Caller-supplied functions applied at scale.

Three shapes of user logic, each with a Spark-native fast path and a Python
path for plain functions:

* ``reduce_by_key`` -- reduce each key's values with a binary function (a
  user-defined aggregate).  Named built-ins (``sum``, ``min``, ``max``) become
  JVM aggregates.  A Python function must be associative and commutative (as
  for any distributed reduce); it is applied in three levels -- within each
  input partition, then per key and salt bucket, then per key -- so a key that
  holds a large share of all rows is combined across many tasks and never
  gathered into one.
* ``expand_rows`` -- turn each row into any number of rows (a table function).
  A Column-returning function becomes ``explode`` (JVM); a Python function runs
  over Arrow batches with ``mapInPandas``.
* ``map_rows`` / ``filter_rows`` -- per-row functions (scalar UDFs) that may
  capture local values.  Captured values are shipped once per executor as a
  broadcast variable; Python functions run as Arrow-batched pandas UDFs.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructField, StructType

from keyforge.session import partitions_for

_BUILTIN_REDUCERS = {"sum": F.sum, "min": F.min, "max": F.max}

# Python workers may not have this package installed (for example when the
# session was started from another folder); ship its functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])
# Salt buckets of the middle combine level: bounds the partials per task.
SALT_BUCKETS = 64


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    fn: Callable[[tuple, tuple], tuple] | str,
    output: Sequence[str] | None = None,
    output_type: DataType = DoubleType(),
    most_rows: int = 0,
) -> DataFrame:
    """Reduce the value tuples of each key with ``fn``; rows with a null value are skipped.

    ``fn`` takes two tuples of ``len(values)`` elements and returns one.  A
    string names a built-in aggregate applied to every value column.  With
    ``most_rows``, a bound for the number of rows, more tasks combine more rows,
    so the keys that one of them holds stay few.
    """
    names = list(output or values)
    if isinstance(fn, str):
        agg = _BUILTIN_REDUCERS[fn]
        return df.groupBy(*keys).agg(*[agg(F.col(v)).cast(output_type).alias(n) for v, n in zip(values, names)])

    rows = df.select(*keys, *values).dropna(subset=list(values))
    key_fields = [rows.schema[k] for k in keys]
    partial_schema = StructType(key_fields + [StructField(n, output_type) for n in names])
    n_keys = len(keys)

    def combine(value_cols: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        # Fold every row of one partition into one value per key, in a dict.
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            acc: dict[tuple, tuple] = {}
            for pdf in batches:
                for row in pdf[[*keys, *value_cols]].itertuples(index=False, name=None):
                    k, v = row[:n_keys], row[n_keys:]
                    acc[k] = fn(acc[k], v) if k in acc else v
            if acc:
                yield pd.DataFrame([(*k, *v) for k, v in acc.items()], columns=[*keys, *names])

        return run

    n = partitions_for(df.sparkSession, most_rows)
    # Level 1: one partial per (input partition, key) -- the map-side combine.
    partials = rows.mapInPandas(combine(list(values)), partial_schema)
    # Level 2: a key's partials are spread over salt buckets by their source
    # partition, so a key present everywhere is combined by many tasks.
    salted = partials.withColumn("_salt", F.pmod(F.spark_partition_id(), F.lit(SALT_BUCKETS)))
    level2 = salted.repartition(n, *keys, "_salt").drop("_salt").mapInPandas(combine(names), partial_schema)
    # Level 3: at most SALT_BUCKETS partials per key remain.
    return level2.repartition(n, *keys).mapInPandas(combine(names), partial_schema)


def expand_rows(
    df: DataFrame,
    fn: Callable[[dict], Iterable[tuple]] | Callable[[DataFrame], Column],
    schema: StructType | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Turn each row into any number of rows.

    With ``schema`` given, ``fn`` is a Python function from a row (as a dict) to
    an iterable of tuples matching ``schema``, run over Arrow batches.
    Without ``schema``, ``fn`` takes the DataFrame and returns an array Column
    whose elements are exploded next to the ``keep`` columns, on the JVM.
    """
    if schema is None:
        return df.select(*keep, F.explode(fn(df)).alias("value"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [tuple(t) for rec in pdf.to_dict("records") for t in fn(rec)]
            yield pd.DataFrame(out, columns=schema.fieldNames())

    return df.mapInPandas(run, schema)


def map_rows(
    df: DataFrame,
    fn: Callable[..., Any],
    inputs: Sequence[str],
    name: str,
    return_type: DataType,
    captured: Any = None,
) -> DataFrame:
    """Add column ``name`` = ``fn(*inputs[, captured])`` computed per row in Arrow batches.

    ``captured`` (any picklable value, such as a lookup set) is broadcast once
    and passed to ``fn`` as its last argument.
    """
    shared = df.sparkSession.sparkContext.broadcast(captured) if captured is not None else None

    @F.pandas_udf(return_type)
    def apply(*cols: pd.Series) -> pd.Series:
        extra = (shared.value,) if shared is not None else ()
        return pd.Series([fn(*vals, *extra) for vals in zip(*cols)], dtype=object)

    return df.withColumn(name, apply(*[F.col(c) for c in inputs]))


def filter_rows(
    df: DataFrame,
    predicate: Callable[..., bool],
    inputs: Sequence[str],
    captured: Any = None,
) -> DataFrame:
    """Keep rows where ``predicate(*inputs[, captured])`` is true (Arrow-batched)."""
    from pyspark.sql.types import BooleanType

    marked = map_rows(df, predicate, inputs, "_keep", BooleanType(), captured)
    return marked.where(F.col("_keep")).drop("_keep")
