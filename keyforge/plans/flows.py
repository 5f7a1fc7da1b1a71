"""Deposits and withdrawals of the current ledger.

A deposit has ``amount > 0`` and a withdrawal ``amount < 0``; zero and null
amounts belong to neither, so deposits plus withdrawals can fall short of the
ledger -- ``flow_reconciliation`` shows the gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyforge.plans.common import save_outputs
from keyforge.plans.ledger import CURRENT_LEDGER_CTE, ledger
from keyforge.session import reliable_checkpoint


def flow_table(current: DataFrame) -> DataFrame:
    """Current rows with a non-zero amount, labelled ``deposit`` or ``withdrawal`` (sign kept)."""
    return current.where(F.col("amount") != 0).select(
        "accno",
        "date",
        "id",
        "amount",
        F.when(F.col("amount") > 0, F.lit("deposit")).otherwise(F.lit("withdrawal")).alias("flow"),
    )


def deposits(current: DataFrame) -> DataFrame:
    """Rows with a positive amount."""
    return current.where(F.col("amount") > 0)


def withdrawals(current: DataFrame) -> DataFrame:
    """Rows with a negative amount; the sign is kept."""
    return current.where(F.col("amount") < 0)


def union_all(first: DataFrame, second: DataFrame) -> DataFrame:
    """Rows of both inputs, repeats kept, columns matched by name.

    ``union_all(deposits(c), withdrawals(c))`` is the combined flow table:
    zero and null amounts are in neither part.  The jobs use the single
    filter of ``flow_table`` instead, which reads the ledger once.
    """
    return first.unionByName(second)


def flow_summary(current: DataFrame) -> DataFrame:
    """Sum, extremes, mean and count per ``(accno, flow)`` plus ``flow = 'all'`` per account.

    Both levels come from one grouping-sets aggregate: one scan, one shuffle.
    """
    flows = flow_table(current)
    grouped = flows.groupingSets([["accno", "flow"], ["accno"]], "accno", "flow").agg(
        F.sum("amount").alias("sum_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.avg("amount").alias("mean_amount"),
        F.count(F.lit(1)).alias("n_rows"),
        F.grouping("flow").alias("_all"),
    )
    return grouped.select(
        "accno",
        F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("flow")).alias("flow"),
        "sum_amount",
        "min_amount",
        "max_amount",
        "mean_amount",
        "n_rows",
    )


def reconciliation(current: DataFrame) -> DataFrame:
    """Row counts: current ledger, deposits, withdrawals, their sum, and the zero-or-null rest."""
    counts = current.agg(
        F.count(F.lit(1)).alias("original"),
        F.count_if(F.col("amount") > 0).alias("deposits"),
        F.count_if(F.col("amount") < 0).alias("withdrawals"),
    )
    return counts.select(
        "original",
        (F.col("deposits") + F.col("withdrawals")).alias("combined"),
        "deposits",
        "withdrawals",
        (F.col("original") - F.col("deposits") - F.col("withdrawals")).alias("zero_or_null"),
    )


def deposit_range_of(current: DataFrame) -> DataFrame:
    """``[smallest, largest]`` deposit per account, sorted by account."""
    return (
        deposits(current)
        .groupBy("accno")
        .agg(F.array(F.min("amount"), F.max("amount")).alias("deposit_range"))
        .orderBy("accno")
    )


def deposit_counts_of(current: DataFrame) -> DataFrame:
    """Number of deposits per account."""
    return deposits(current).groupBy("accno").agg(F.count(F.lit(1)).alias("n_deposits"))


def extreme_deposit(current: DataFrame, largest: bool) -> DataFrame:
    """The single largest (or smallest) deposit with its account; ties to the smallest account."""
    first = F.col("amount").desc() if largest else F.col("amount").asc()
    return deposits(current).select("accno", "amount").orderBy(first, F.col("accno").asc()).limit(1)


def flow_report(current: DataFrame) -> dict[str, DataFrame]:
    """The deposits-and-withdrawals job: the combined flow table and its side outputs."""
    return {
        "flows": flow_table(current),
        "ledger_flow_summary": flow_summary(current),
        "flow_reconciliation": reconciliation(current),
        "deposit_range": deposit_range_of(current),
        "deposit_counts": deposit_counts_of(current),
        "highest_deposit": extreme_deposit(current, largest=True),
        "lowest_deposit": extreme_deposit(current, largest=False),
    }


def ledger_flow_report(spark: SparkSession, base: str) -> DataFrame:
    """The whole deposits-and-withdrawals job; returns the combined flow table.

    The current ledger is resolved once and materialised in the shared work
    folder; the six side outputs (flow summary, reconciliation, deposit ranges
    and counts, extreme deposits) are written from it as tables.
    """
    current = reliable_checkpoint(ledger(spark, base))
    outputs = flow_report(current)
    flows = outputs.pop("flows")
    save_outputs(spark, "flow_report", outputs)
    return flows


def ledger_flow_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per account: sum, extremes, mean and count of deposits, withdrawals and both."""
    return flow_summary(ledger(spark, base))


def flow_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Counts showing whether deposits plus withdrawals cover the ledger."""
    return reconciliation(ledger(spark, base))


def deposit_range(spark: SparkSession, base: str) -> DataFrame:
    """``[smallest, largest]`` deposit per account, sorted by account."""
    return deposit_range_of(ledger(spark, base))


def deposit_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of deposits per account."""
    return deposit_counts_of(ledger(spark, base))


def highest_deposit(spark: SparkSession, base: str) -> DataFrame:
    """The largest deposit and its account."""
    return extreme_deposit(ledger(spark, base), largest=True)


def lowest_deposit(spark: SparkSession, base: str) -> DataFrame:
    """The smallest positive deposit and its account."""
    return extreme_deposit(ledger(spark, base), largest=False)


# -- equivalent SQL (DuckDB, input tables as views) ------------------------------

_FLOWS_CTE = f"""{CURRENT_LEDGER_CTE},
flows AS (SELECT accno, date, id, amount,
                 CASE WHEN amount > 0 THEN 'deposit' ELSE 'withdrawal' END AS flow
          FROM current_ledger WHERE amount <> 0)"""

FLOW_TABLE_SQL = f"WITH {_FLOWS_CTE}\nSELECT accno, date, id, amount, flow FROM flows"

FLOW_SUMMARY_SQL = f"""WITH {_FLOWS_CTE}
SELECT accno, flow, sum(amount) AS sum_amount, min(amount) AS min_amount, max(amount) AS max_amount,
       avg(amount) AS mean_amount, count(*) AS n_rows FROM flows GROUP BY accno, flow
UNION ALL
SELECT accno, 'all', sum(amount), min(amount), max(amount), avg(amount), count(*) FROM flows GROUP BY accno"""

RECONCILIATION_SQL = f"""WITH {CURRENT_LEDGER_CTE}
SELECT count(*) AS original,
       count(*) FILTER (WHERE amount > 0) + count(*) FILTER (WHERE amount < 0) AS combined,
       count(*) FILTER (WHERE amount > 0) AS deposits,
       count(*) FILTER (WHERE amount < 0) AS withdrawals,
       count(*) - count(*) FILTER (WHERE amount > 0) - count(*) FILTER (WHERE amount < 0) AS zero_or_null
FROM current_ledger"""

DEPOSIT_RANGE_SQL = f"""WITH {CURRENT_LEDGER_CTE}
SELECT accno, [min(amount), max(amount)] AS deposit_range FROM current_ledger WHERE amount > 0
GROUP BY accno ORDER BY accno"""

DEPOSIT_COUNTS_SQL = f"""WITH {CURRENT_LEDGER_CTE}
SELECT accno, count(*) AS n_deposits FROM current_ledger WHERE amount > 0 GROUP BY accno"""

HIGHEST_DEPOSIT_SQL = f"""WITH {CURRENT_LEDGER_CTE}
SELECT accno, amount FROM current_ledger WHERE amount > 0 ORDER BY amount DESC, accno LIMIT 1"""

LOWEST_DEPOSIT_SQL = f"""WITH {CURRENT_LEDGER_CTE}
SELECT accno, amount FROM current_ledger WHERE amount > 0 ORDER BY amount, accno LIMIT 1"""
