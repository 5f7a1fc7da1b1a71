"""Jobs built from caller-supplied functions.

These show the three user-function shapes on real tables: a per-account reduce
with plain Python functions, flag-list expansion with a Python row expander,
and a watch-list filter with a captured set plus a per-row classifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from keyforge.operators.custom import expand_rows, filter_rows, map_rows, reduce_by_key
from keyforge.plans.ledger import CURRENT_LEDGER_CTE, DEFAULT_WATCH, ledger
from keyforge.sources.tables import read_table, stored_rows


def split_like_loader(text: str) -> list[str]:
    """Split at every comma and drop trailing empty fields (``',,'`` gives ``[]``, ``''`` gives ``['']``)."""
    if text and text.strip(",") == "":
        return []
    return text.rstrip(",").split(",")


def sum_min_max(a: tuple, b: tuple) -> tuple:
    """Combine two ``(total, lowest, highest)`` triples."""
    return (a[0] + b[0], min(a[1], b[1]), max(a[2], b[2]))


def custom_reducer(spark: SparkSession, base: str) -> DataFrame:
    """Per-account total, lowest and highest amount, reduced with a plain Python function."""
    current = ledger(spark, base).selectExpr("accno", "amount AS total", "amount AS lowest", "amount AS highest")
    return reduce_by_key(current, ["accno"], ["total", "lowest", "highest"], sum_min_max, most_rows=stored_rows(spark, base, "ledger_entries"))


def flag_mentions(row: dict) -> list[tuple]:
    """One ``(accno, date)`` per entry of a flag list row."""
    return [(acc, row["date"]) for acc in split_like_loader(row["accnos"])]


MENTION_SCHEMA = StructType([StructField("accno", StringType()), StructField("date", StringType())])


def custom_row_expander(spark: SparkSession, base: str) -> DataFrame:
    """Flag lists expanded into account mentions by a Python row expander."""
    return expand_rows(read_table(spark, base, "flag_lists"), flag_mentions, MENTION_SCHEMA)


def direction(amount: float | None) -> str | None:
    """Classify a signed amount."""
    if amount is None or amount != amount:
        return None
    return "deposit" if amount > 0 else "withdrawal" if amount < 0 else "zero"


def on_watch(accno: str, watch: frozenset) -> bool:
    """Whether an account is on the captured watch list."""
    return accno in watch


def custom_row_function(spark: SparkSession, base: str) -> DataFrame:
    """Watch-listed current transactions, filtered by a predicate capturing the list, with a direction label."""
    current = ledger(spark, base).select("accno", "date", "id", "amount")
    watched = filter_rows(current, on_watch, ["accno"], captured=frozenset(DEFAULT_WATCH))
    return map_rows(watched, direction, ["amount"], "direction", StringType())


# -- equivalent SQL (DuckDB, input tables as views) ------------------------------

CUSTOM_REDUCER_SQL = f"""WITH {CURRENT_LEDGER_CTE}
SELECT accno, sum(amount) AS total, min(amount) AS lowest, max(amount) AS highest
FROM current_ledger WHERE amount IS NOT NULL GROUP BY accno"""

CUSTOM_ROW_FUNCTION_SQL = f"""WITH {CURRENT_LEDGER_CTE}
SELECT accno, date, id, amount,
       CASE WHEN amount > 0 THEN 'deposit' WHEN amount < 0 THEN 'withdrawal' WHEN amount = 0 THEN 'zero' END AS direction
FROM current_ledger WHERE accno IN ('AC0000000007', 'AC0000000042')"""
