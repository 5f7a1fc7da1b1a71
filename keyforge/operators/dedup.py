"""Latest row per key.

Keyed tables replace a row whenever a newer version of the same key arrives.
Given a batch of versions, the surviving row of each key is the one with the
greatest ordering value.  We express that as ``groupBy(key).agg(max_by(...))``
rather than a ``row_number`` window: the aggregate combines map-side before the
shuffle, so a key that holds a large share of all rows is reduced on every
partition first and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyforge.functions.columns import fail_when
from keyforge.session import ROWS_PER_PARTITION, partitions_for


def _as_cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def require_keys(df: DataFrame, key: Sequence[str], what: str = "key") -> DataFrame:
    """Fail the job on any row whose key has a null part."""
    cond = None
    for k in key:
        cond = F.col(k).isNull() if cond is None else (cond | F.col(k).isNull())
    message = F.concat(F.lit(f"null {what} column in row with key ("), F.concat_ws(", ", *[F.col(k).cast("string") for k in key]), F.lit(")"))
    return df.where(fail_when(cond, message))


def deal_by_key(
    df: DataFrame, key: Sequence[str], most_rows: int | None = None, rows_per_partition: int = ROWS_PER_PARTITION
) -> DataFrame:
    """Shuffle ``df`` by ``key`` into partitions of about ``rows_per_partition`` rows, at least the session's number.

    Hash tables of short rows take many times the memory of the compressed
    shuffle blocks they are built from.  As the number of partitions is given,
    adaptive execution does not merge them by the size of those blocks, and as
    it follows the number of rows, a task's tables stay small however many
    there are.  Without ``most_rows``, a bound for that number, the rows are
    counted first; for a whole table this takes no more than its files' footers.
    """
    rows = df.count() if most_rows is None else most_rows
    return df.repartition(partitions_for(df.sparkSession, rows, rows_per_partition), *key)


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row whose ``order`` tuple is greatest.

    ``order`` is compared as a struct, so nulls rank lowest and later fields
    break ties of earlier ones.  ``columns`` lists the non-key columns to keep
    (default: all of them).  Rows tied on the whole order tuple must agree on
    the kept columns for the result to be deterministic; callers include
    enough columns in ``order`` to make that so.
    """
    keep = [c for c in (columns if columns is not None else df.columns) if c not in key]
    winner = F.max_by(F.struct(*[F.col(c) for c in keep]), F.struct(*_as_cols(order)))
    return df.groupBy(*key).agg(winner.alias("_winner")).select(
        *[F.col(k) for k in key], *[F.col(f"_winner.{c}").alias(c) for c in keep]
    )


def distinct_by(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per ``key`` where rows sharing a key are known to be copies."""
    return df.dropDuplicates(list(key))
