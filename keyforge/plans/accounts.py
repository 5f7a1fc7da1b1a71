"""Account holders, their transactions and their login addresses.

Joins are on ``accno`` with exact text match.  Transactions are looked up in hash
tables of the holders, one row per account, and so are never sorted or held for
a join; a hot account's share of the ledger is split by adaptive skew-join
handling.  For other joins Catalyst and adaptive execution choose the strategy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyforge.operators.aggregates import value_chunks
from keyforge.operators.components import bipartite_components
from keyforge.operators.joins import cogroup, join_with_defaults
from keyforge.operators.ranking import sort_rows
from keyforge.plans.common import save_outputs
from keyforge.plans.ledger import CURRENT_LEDGER_CTE, ledger
from keyforge.session import reliable_checkpoint
from keyforge.sources.tables import read_table, stored_rows

NO_TRANSACTION = "No Transaction"
# Amounts in one row of the chunked listing.
CHUNK_VALUES = 1_000


def login_rows(spark: SparkSession, base: str) -> DataFrame:
    """The distinct rows of the login-address table."""
    return read_table(spark, base, "login_ips").select("accno", "ipaddress", "date").distinct()


def holders(spark: SparkSession, base: str) -> DataFrame:
    """The account holders table."""
    return read_table(spark, base, "holders")


def names_by_account(holder_df: DataFrame) -> DataFrame:
    """``accno, fname`` of the holders, to be joined by hash tables of them."""
    return holder_df.select("accno", "fname").hint("shuffle_hash")


def holder_transactions(holder_df: DataFrame, current: DataFrame) -> DataFrame:
    """Holders joined one-to-many with their current transactions."""
    return names_by_account(holder_df).join(current.select("accno", "date", "id", "amount"), "accno")


def holder_ledger_joins(spark: SparkSession, base: str) -> DataFrame:
    """The whole holder-to-transactions job; returns holders joined one-to-many with their transactions.

    The current ledger is resolved once and materialised; the two side outputs
    (holders with distinct logins, transactions with the holder's name) are
    written as tables.
    """
    current = reliable_checkpoint(ledger(spark, base))
    holder_df = holders(spark, base)
    joined = holder_transactions(holder_df, current)
    save_outputs(
        spark,
        "holder_joins",
        {
            "holder_distinct_ips": holder_df.select("accno", "fname")
            .join(login_rows(spark, base), "accno")
            .select("accno", "fname", "date", "ipaddress"),
            "ledger_with_holder": joined.select("accno", "date", "id", "fname", "amount"),
        },
    )
    return joined.select("accno", "fname", "date", "id", "amount")


def ledger_with_holder(spark: SparkSession, base: str) -> DataFrame:
    """Each current transaction with its holder's first name (many to one)."""
    return holder_transactions(holders(spark, base), ledger(spark, base)).select("accno", "date", "id", "fname", "amount")


def holder_distinct_ips(spark: SparkSession, base: str) -> DataFrame:
    """Holders with their distinct login rows; two addresses give two rows."""
    return (
        holders(spark, base)
        .select("accno", "fname")
        .join(login_rows(spark, base), "accno")
        .select("accno", "fname", "date", "ipaddress")
    )


def transactions_with_names(holder_df: DataFrame, current: DataFrame, most_rows: int) -> DataFrame:
    """Every current transaction with its holder's name (null for orphans), sorted by account."""
    joined = names_by_account(holder_df).join(current.select("accno", "date", "id", "amount"), "accno", "right")
    return sort_rows(joined.select("accno", "fname", "date", "id", "amount"), ["accno", "date", "id"], most_rows)


def holders_with_defaults(holder_df: DataFrame, current: DataFrame, most_rows: int) -> DataFrame:
    """Every holder with each transaction, or one default row (``No Transaction``, 0.0) if none."""
    joined = join_with_defaults(
        names_by_account(holder_df),
        current.select("accno", "date", "id", "amount"),
        ["accno"],
        {"date": NO_TRANSACTION, "id": None, "amount": 0.0},
    )
    return sort_rows(joined.select("accno", "fname", "date", "id", "amount"), ["accno", "date", "id"], most_rows)


def ledger_outer_join_report(spark: SparkSession, base: str) -> DataFrame:
    """The whole outer-join job; returns every transaction with its holder's name, sorted by account.

    The side output (every holder with defaults for missing transactions) is
    written as a table from the same materialised current ledger.
    """
    current = reliable_checkpoint(ledger(spark, base))
    holder_df = holders(spark, base)
    most_rows = current.count() + holder_df.count()
    save_outputs(spark, "outer_joins", {"holder_left_defaults": holders_with_defaults(holder_df, current, most_rows)})
    return transactions_with_names(holder_df, current, most_rows)


def holder_left_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Every holder with each transaction, or one default row (``No Transaction``, 0.0) if none."""
    holder_df = holders(spark, base)
    return holders_with_defaults(holder_df, ledger(spark, base), stored_rows(spark, base, "ledger_entries") + holder_df.count())


def transactions_with_addresses(current: DataFrame, logins: DataFrame) -> DataFrame:
    """Each current transaction paired with every login row of its account (dates ignored)."""
    return (
        current.select("accno", "id", "amount")
        .join(logins.select("accno", "ipaddress"), "accno")
        .select("accno", "id", "amount", "ipaddress")
    )


def ledger_ip_report(spark: SparkSession, base: str) -> DataFrame:
    """The whole transactions-with-addresses job; returns each transaction with its account's addresses.

    The side output (per account, all amounts and all addresses) is written as
    a table from the same materialised current ledger and login rows.
    """
    current = reliable_checkpoint(ledger(spark, base))
    logins = login_rows(spark, base)
    save_outputs(
        spark,
        "ip_report",
        {"cogroup_trans_ips": cogroup(current, logins, "accno", "amount", "ipaddress", "amounts", "ipaddresses")},
    )
    return transactions_with_addresses(current, logins)


def cogroup_trans_ips(spark: SparkSession, base: str) -> DataFrame:
    """Per account on either side: its sorted amounts and its sorted login addresses."""
    return cogroup(
        ledger(spark, base).select("accno", "amount"),
        login_rows(spark, base).select("accno", "ipaddress"),
        "accno",
        "amount",
        "ipaddress",
        "amounts",
        "ipaddresses",
    )


def account_amount_chunks(spark: SparkSession, base: str) -> DataFrame:
    """Per account, all its transaction amounts in ascending order, up to 1,000 of them a row.

    Unlike :func:`cogroup_trans_ips`, no row grows with an account's activity.
    """
    current = ledger(spark, base).select("accno", "date", "id", "amount")
    return value_chunks(current, "accno", "amount", ["id", "date"], CHUNK_VALUES, "amounts", stored_rows(spark, base, "ledger_entries"))


def activity_window(holder_df: DataFrame, current: DataFrame, logins: DataFrame) -> DataFrame:
    """Per holder with transactions: first and last booking day, and logins inside that window.

    Days are compared as ``YYYY-MM-DD`` text.  The ledger is reduced to one row
    per account before any join, so a hot account's transactions never meet
    its logins row by row.
    """
    span = current.groupBy("accno").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count(F.lit(1)).alias("n_transactions")
    )
    spanned = holder_df.select("accno").join(span, "accno")
    inside = (
        logins.join(spanned.select("accno", "first_day", "last_day"), "accno")
        .where((F.col("date") >= F.col("first_day")) & (F.col("date") <= F.col("last_day")))
        .groupBy("accno")
        .agg(F.count_distinct("ipaddress").alias("n_addresses"))
    )
    return spanned.join(inside, "accno", "left").select(
        "accno",
        "first_day",
        "last_day",
        "n_transactions",
        F.coalesce(F.col("n_addresses"), F.lit(0)).cast("bigint").alias("n_addresses"),
    )


def holder_activity_window(spark: SparkSession, base: str) -> DataFrame:
    """Per holder: first and last booking day, transactions, and logins inside that window."""
    return activity_window(holders(spark, base), ledger(spark, base), login_rows(spark, base))


def shared_ip_account_groups(spark: SparkSession, base: str) -> DataFrame:
    """Accounts grouped by shared login addresses, followed transitively.

    ``group_id`` is the smallest account of the group; ``group_size`` counts its
    accounts and ``n_addresses`` the distinct addresses the group used.
    """
    edges = read_table(spark, base, "login_ips").select("accno", "ipaddress")
    labels = bipartite_components(edges, "accno", "ipaddress").withColumnRenamed("label", "group_id")
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    addresses = (
        edges.distinct()
        .join(labels, "accno")
        .select("group_id", "ipaddress")
        .distinct()
        .groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("n_addresses"))
    )
    # Both are one row per group; joining them first leaves a single join on the
    # group id for the accounts, which adaptive execution can split.
    return labels.join(sizes.join(addresses, "group_id"), "group_id").select(
        "accno", "group_id", "group_size", "n_addresses"
    )


def last_logins(current: DataFrame, logins: DataFrame) -> DataFrame:
    """Each transaction with the latest day up to its own on which its account logged in, and the addresses used then.

    Transactions never meet their account's logins.  Both are first reduced to the
    account's days, which the calendar bounds; one pass over these carries the
    latest login day forward, and a transaction only looks up its own day.
    """
    login_days = logins.groupBy("accno", "date").agg(F.array_sort(F.collect_set("ipaddress")).alias("ipaddresses"))
    seen = F.struct(F.col("date").alias("login_date"), "ipaddresses").alias("login")
    of_type = login_days.select(seen).schema["login"].dataType
    days = login_days.select("accno", "date", seen).unionByName(
        current.select("accno", "date").distinct().withColumn("login", F.lit(None).cast(of_type))
    )
    # Up to the current date, whichever of a day's two rows comes first.
    so_far = Window.partitionBy("accno").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    carried = days.select("accno", "date", F.last("login", ignorenulls=True).over(so_far).alias("login"), F.col("login").isNull().alias("asked"))
    known = carried.where("asked").select("accno", "date", "login")
    return current.join(known, ["accno", "date"]).select(
        "accno",
        "date",
        "id",
        "amount",
        "login.login_date",
        F.coalesce("login.ipaddresses", F.array().cast("array<string>")).alias("ipaddresses"),
    )


def transaction_last_login(spark: SparkSession, base: str) -> DataFrame:
    """Each transaction with the addresses its account had most recently logged in from."""
    return last_logins(ledger(spark, base), read_table(spark, base, "login_ips"))


# -- equivalent SQL (DuckDB, input tables as views) ------------------------------

_LOGINS = "(SELECT DISTINCT accno, ipaddress, date FROM login_ips)"

HOLDER_LEDGER_JOINS_SQL = f"""WITH {CURRENT_LEDGER_CTE}
SELECT h.accno, h.fname, l.date, l.id, l.amount FROM holders h JOIN current_ledger l ON h.accno = l.accno"""

LEDGER_WITH_HOLDER_SQL = f"""WITH {CURRENT_LEDGER_CTE}
SELECT l.accno, l.date, l.id, h.fname, l.amount FROM current_ledger l JOIN holders h ON h.accno = l.accno"""

HOLDER_DISTINCT_IPS_SQL = f"""SELECT h.accno, h.fname, i.date, i.ipaddress
FROM holders h JOIN {_LOGINS} i ON h.accno = i.accno"""

LEDGER_OUTER_JOIN_SQL = f"""WITH {CURRENT_LEDGER_CTE}
SELECT l.accno, h.fname, l.date, l.id, l.amount FROM holders h RIGHT JOIN current_ledger l ON h.accno = l.accno
ORDER BY l.accno"""

HOLDER_LEFT_DEFAULTS_SQL = f"""WITH {CURRENT_LEDGER_CTE}
SELECT h.accno, h.fname,
       CASE WHEN l.accno IS NULL THEN '{NO_TRANSACTION}' ELSE l.date END AS date, l.id,
       CASE WHEN l.accno IS NULL THEN 0.0 ELSE l.amount END AS amount
FROM holders h LEFT JOIN current_ledger l ON h.accno = l.accno ORDER BY h.accno"""

LEDGER_IP_REPORT_SQL = f"""WITH {CURRENT_LEDGER_CTE}
SELECT l.accno, l.id, l.amount, i.ipaddress FROM current_ledger l JOIN {_LOGINS} i ON l.accno = i.accno"""

ACTIVITY_WINDOW_SQL = f"""WITH {CURRENT_LEDGER_CTE},
span AS (SELECT accno, min(date) AS first_day, max(date) AS last_day, count(*) AS n_transactions
         FROM current_ledger WHERE accno IN (SELECT accno FROM holders) GROUP BY accno),
inside AS (SELECT s.accno, count(DISTINCT i.ipaddress) AS n_addresses
           FROM span s JOIN {_LOGINS} i ON s.accno = i.accno
           WHERE i.date >= s.first_day AND i.date <= s.last_day GROUP BY s.accno)
SELECT s.accno, s.first_day, s.last_day, s.n_transactions, coalesce(inside.n_addresses, 0) AS n_addresses
FROM span s LEFT JOIN inside ON s.accno = inside.accno"""

AMOUNT_CHUNKS_SQL = f"""WITH {CURRENT_LEDGER_CTE},
placed AS (SELECT accno, amount,
                  (row_number() OVER (PARTITION BY accno ORDER BY amount ASC NULLS FIRST) - 1) // {CHUNK_VALUES} AS chunk
           FROM current_ledger)
SELECT accno, chunk, list_sort(list(amount), 'ASC', 'NULLS FIRST') AS amounts FROM placed GROUP BY accno, chunk"""

COGROUP_SQL = f"""WITH {CURRENT_LEDGER_CTE},
a AS (SELECT accno, list_sort(list(amount), 'ASC', 'NULLS FIRST') AS amounts FROM current_ledger GROUP BY accno),
b AS (SELECT accno, list_sort(list(ipaddress)) AS ipaddresses FROM {_LOGINS} GROUP BY accno)
SELECT coalesce(a.accno, b.accno) AS accno, coalesce(a.amounts, []) AS amounts,
       coalesce(b.ipaddresses, []) AS ipaddresses
FROM a FULL OUTER JOIN b ON a.accno = b.accno"""

LAST_LOGIN_SQL = f"""WITH {CURRENT_LEDGER_CTE},
days AS (SELECT accno, date, list_sort(list(DISTINCT ipaddress)) AS ips FROM login_ips GROUP BY accno, date),
latest AS (
    SELECT c.accno, c.date, c.id, c.amount, max(d.date) AS login_date
    FROM current_ledger c LEFT JOIN days d ON d.accno = c.accno AND d.date <= c.date GROUP BY ALL)
SELECT l.*, coalesce(d.ips, []) AS ipaddresses FROM latest l LEFT JOIN days d ON d.accno = l.accno AND d.date = l.login_date"""
