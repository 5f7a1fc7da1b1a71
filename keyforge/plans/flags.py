"""Accounts flagged for unusual activity.

Each flag list is comma-separated text.  It is expanded with the loaders'
split rule: trailing empty fields are dropped, leading and inner empty fields
stay as ``''`` entries, nothing is trimmed or case-folded, and a list naming an
account twice yields two entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyforge.functions.columns import split_fields
from keyforge.plans.common import save_outputs
from keyforge.plans.ledger import CURRENT_LEDGER_CTE, current_ledger
from keyforge.session import reliable_checkpoint
from keyforge.sources.tables import read_table


def flag_entries(flag_lists: DataFrame) -> DataFrame:
    """One ``(accno, date)`` row per entry of every flag list (a multiset)."""
    return flag_lists.select(F.explode(split_fields(F.col("accnos"))).alias("accno"), "date")


def entries(spark: SparkSession, base: str) -> DataFrame:
    """Every account mention of every flag list, as ``(accno, date)``."""
    return flag_entries(read_table(spark, base, "flag_lists"))


def flagged_accounts_report(spark: SparkSession, base: str) -> DataFrame:
    """The whole flagged-accounts job; returns one row per account mention (repeats kept).

    The expansion is materialised once in the shared work folder and the four
    side outputs (mentions by date and by account, distinct accounts, their
    count) are written from it as tables.
    """
    mentions = reliable_checkpoint(entries(spark, base))
    save_outputs(
        spark,
        "flag_report",
        {
            "flags_by_date": by_date(mentions),
            "flags_by_account": by_account(mentions),
            "flagged_accounts": mentions.select("accno").distinct(),
            "flagged_account_count": mentions.agg(F.count_distinct("accno").alias("n_accounts")),
        },
    )
    return mentions


def by_date(mentions: DataFrame) -> DataFrame:
    """Mentions per list date, ordered by date."""
    return mentions.groupBy("date").agg(F.count(F.lit(1)).alias("mentions")).orderBy("date")


def by_account(mentions: DataFrame) -> DataFrame:
    """Mentions per account."""
    return mentions.groupBy("accno").agg(F.count(F.lit(1)).alias("times"))


def flags_by_date(spark: SparkSession, base: str) -> DataFrame:
    """Account mentions per list date, repeats counted, ordered by date."""
    return by_date(entries(spark, base))


def flags_by_account(spark: SparkSession, base: str) -> DataFrame:
    """How many times each account was flagged."""
    return by_account(entries(spark, base))


def flagged_accounts(spark: SparkSession, base: str) -> DataFrame:
    """The distinct flagged accounts."""
    return entries(spark, base).select("accno").distinct()


def flagged_account_count(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct flagged accounts."""
    return entries(spark, base).agg(F.count_distinct("accno").alias("n_accounts"))


def flagged_account_count_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct flagged accounts (deterministic for the same input)."""
    return entries(spark, base).agg(F.approx_count_distinct("accno", rsd).cast("double").alias("approx_accounts"))


def flagged_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Current transactions of every account named on any flag list, each once.

    ``accno`` is part of the ledger key, so the semi-join is applied to raw rows
    before versions are resolved.
    """
    flagged = entries(spark, base).select("accno").distinct()
    raw = read_table(spark, base, "ledger_entries")
    return current_ledger(raw.join(flagged, "accno", "left_semi"), raw.count()).select("accno", "date", "id", "amount")


def flagged_account_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Per flagged account: times and first/last flag date, holder status, and net ledger position."""
    flagged = (
        entries(spark, base)
        .where(F.col("accno") != "")
        .groupBy("accno")
        .agg(
            F.count(F.lit(1)).alias("times"),
            F.min("date").alias("first_flagged"),
            F.max("date").alias("last_flagged"),
        )
    )
    holder_keys = read_table(spark, base, "holders").select("accno").distinct().withColumn("_holder", F.lit(True))
    raw = read_table(spark, base, "ledger_entries")
    position = current_ledger(raw.join(flagged.select("accno"), "accno", "left_semi"), raw.count()).groupBy("accno").agg(
        F.count(F.lit(1)).alias("n_transactions"), F.sum("amount").alias("net_total")
    )
    return (
        flagged.join(holder_keys, "accno", "left")
        .join(position, "accno", "left")
        .select(
            "accno",
            "times",
            "first_flagged",
            "last_flagged",
            F.coalesce(F.col("_holder"), F.lit(False)).alias("is_holder"),
            F.coalesce(F.col("n_transactions"), F.lit(0)).cast("bigint").alias("n_transactions"),
            "net_total",
        )
    )


# -- equivalent SQL (DuckDB, input tables as views) ------------------------------

# Flag-list entries: split at commas, trailing empty fields dropped.
ENTRIES_CTE = """entries AS (
    SELECT unnest(CASE WHEN regexp_full_match(accnos, ',+') THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(accnos, ',+$', ''), ',') END) AS accno, date
    FROM flag_lists)"""

FLAG_ENTRIES_SQL = f"WITH {ENTRIES_CTE}\nSELECT accno, date FROM entries"

FLAGS_BY_DATE_SQL = f"WITH {ENTRIES_CTE}\nSELECT date, count(*) AS mentions FROM entries GROUP BY date ORDER BY date"

FLAGS_BY_ACCOUNT_SQL = f"WITH {ENTRIES_CTE}\nSELECT accno, count(*) AS times FROM entries GROUP BY accno"

FLAGGED_ACCOUNTS_SQL = f"WITH {ENTRIES_CTE}\nSELECT DISTINCT accno FROM entries"

FLAGGED_ACCOUNT_COUNT_SQL = f"WITH {ENTRIES_CTE}\nSELECT count(DISTINCT accno) AS n_accounts FROM entries"

FLAGGED_TRANSACTIONS_SQL = f"""WITH {ENTRIES_CTE}, {CURRENT_LEDGER_CTE}
SELECT accno, date, id, amount FROM current_ledger WHERE accno IN (SELECT accno FROM entries)"""

FLAGGED_EXPOSURE_SQL = f"""WITH {ENTRIES_CTE}, {CURRENT_LEDGER_CTE},
f AS (SELECT accno, count(*) AS times, min(date) AS first_flagged, max(date) AS last_flagged
      FROM entries WHERE accno <> '' GROUP BY accno),
p AS (SELECT accno, count(*) AS n_transactions, sum(amount) AS net_total FROM current_ledger GROUP BY accno)
SELECT f.accno, f.times, f.first_flagged, f.last_flagged,
       f.accno IN (SELECT accno FROM holders) AS is_holder,
       coalesce(p.n_transactions, 0) AS n_transactions, p.net_total
FROM f LEFT JOIN p ON f.accno = p.accno"""
