"""Bank ledger jobs: load, per-account summaries, lookups, filters and extracts.

The raw ``ledger_entries`` table holds every loaded version of a transaction.
The *current ledger* keeps one row per key ``(accno, date, id)``: the version
with the latest ``loaded_at``, and among those the larger amount (null lowest).
All reports below run over the current ledger.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from keyforge.functions.columns import UUID_EPOCH_OFFSET_TICKS, double_text, iso_day, uuid_v1_ticks, uuid_v1_time
from keyforge.operators.aggregates import halving_weight, rank_within_key
from keyforge.operators.dedup import deal_by_key
from keyforge.operators.joins import keep_listed, spread_join
from keyforge.operators.ranking import with_positions
from keyforge.operators.runs import runs_by_gap
from keyforge.plans.common import job_table_name, save_outputs
from keyforge.session import reliable_checkpoint
from keyforge.sources.keyed_table import KeyedTable, create_keyed_table, read_keyed, upsert
from keyforge.sources.tables import read_table, stored_rows, typed_scan

LEDGER_KEY = ("accno", "date", "id")
# Version order of a ledger row: later load wins, then the larger amount (null lowest).
LEDGER_ORDER = ("loaded_at", "amount")
LEDGER_SCHEMA = StructType(
    [
        StructField("accno", StringType()),
        StructField("date", StringType()),
        StructField("id", StringType()),
        StructField("amount", DoubleType()),
        StructField("loaded_at", TimestampType()),
    ]
)
NARROW_SCHEMA = StructType([StructField("accno", StringType()), StructField("amount", DoubleType())])

DEFAULT_ACCOUNT = "AC0000000042"
DEFAULT_DAY = "2024-03-15"
AUDIT_THRESHOLD = 1900.0
FILTER_THRESHOLD = 1800.0
DEFAULT_WATCH = ("AC0000000007", "AC0000000042")


def current_ledger(raw: DataFrame, most_rows: int | None = None) -> DataFrame:
    """One row per ``(accno, date, id)``: the latest loaded version, of equally late ones the larger amount.

    Both aggregates keep values of fixed width and so run in hash tables, and
    share one shuffle.  As the shuffle is asked for here, a later join by
    account makes its own, which adaptive execution can split.  ``most_rows``
    spares counting ``raw`` where that would repeat a join.
    """
    return (
        deal_by_key(raw, LEDGER_KEY, most_rows)
        .groupBy(*LEDGER_KEY, "loaded_at")
        .agg(F.max("amount").alias("amount"))
        .groupBy(*LEDGER_KEY)
        .agg(F.max_by("amount", "loaded_at").alias("amount"), F.max("loaded_at").alias("loaded_at"))
    )


def ledger(spark: SparkSession, base: str) -> DataFrame:
    """The current ledger built from the raw ledger rows under ``base``."""
    return current_ledger(read_table(spark, base, "ledger_entries"))


# -- load -------------------------------------------------------------------


def load_ledger(spark: SparkSession, raw: DataFrame, name: str, partition_by: tuple[str, ...] = ("date",)) -> KeyedTable:
    """Upsert raw ledger rows into keyed table ``name`` (created when absent).

    Per key the latest load wins; loading the same rows again, or loading them
    in several batches in load order, leaves the same table.  A null key
    column fails the load before anything is written.  The table is
    partitioned by booking day, so a batch of recent loads rewrites only the
    days it touches.
    """
    table = create_keyed_table(spark, name, LEDGER_SCHEMA, LEDGER_KEY, partition_by)
    upsert(spark, table, raw.select(*LEDGER_SCHEMA.fieldNames()), order=LEDGER_ORDER)
    return table


def ledger_load_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Load the raw ledger into a new keyed ledger table and read it back."""
    table = load_ledger(spark, read_table(spark, base, "ledger_entries"), job_table_name(spark, "ledger"))
    return read_keyed(spark, table).select(*LEDGER_SCHEMA.fieldNames())


# -- per-account summary ----------------------------------------------------


def account_summary(current: DataFrame) -> DataFrame:
    """Total, extremes, mean, count and ordered pairwise average per account.

    The pairwise average folds the account's amounts in the time order of
    their version-1 ids (then id text) as ``f = (f + v) / 2``.  It is computed
    as a weighted sum with weights from each row's position within its
    account, so the whole summary is one aggregate over the ledger and no
    account's rows are ever collected into one task.  Null amounts are ignored.
    """
    values = current.where(F.col("amount").isNotNull()).select(
        "accno", "date", "id", "amount", uuid_v1_ticks("id").alias("_ticks")
    )
    ranked = rank_within_key(values, ["accno"], [F.col("_ticks").asc_nulls_first(), F.col("id"), F.col("date")])
    summary = ranked.groupBy("accno").agg(
        F.sum("amount").alias("total"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.sum(F.col("amount") * halving_weight(F.col("_pos"), F.col("_n"))).alias("pairwise_avg"),
        F.count("amount").alias("n_amounts"),
    )
    return summary.select(
        "accno",
        "total",
        "min_amount",
        "max_amount",
        (F.col("total") / F.col("n_amounts")).alias("mean_amount"),
        "pairwise_avg",
        "n_amounts",
    )


def ledger_account_summary(spark: SparkSession, base: str) -> DataFrame:
    """Load the keyed ledger table, then summarise every account from it."""
    table = load_ledger(spark, read_table(spark, base, "ledger_entries"), job_table_name(spark, "ledger"))
    return account_summary(read_keyed(spark, table))


# -- key lookups ------------------------------------------------------------


def lookup_day(raw: DataFrame, accno: str, date: str) -> DataFrame:
    """Current-ledger rows of one account and booking day.

    The predicate is on key columns, so it is applied to the raw rows before
    versions are resolved and reaches the Parquet scan as pushed filters.
    """
    matching = raw.where((F.col("accno") == F.lit(accno)) & (F.col("date") == F.lit(date)))
    return current_ledger(matching)


def account_day_lookup_observed(raw: DataFrame, accno: str = DEFAULT_ACCOUNT, date: str = DEFAULT_DAY) -> tuple[DataFrame, Observation]:
    """``(accno, id, amount)`` for one account-day, with the total gathered on the side.

    The returned ``Observation`` fills in ``total`` (sum of non-null amounts,
    0.0 when none) and ``n_rows`` once the rows have been read by an action.
    """
    observation = Observation("account_day_total")
    rows = lookup_day(raw, accno, date).select("accno", "id", "amount")
    observed = rows.observe(
        observation,
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return observed, observation


def account_day_lookup(spark: SparkSession, base: str, accno: str = DEFAULT_ACCOUNT, date: str = DEFAULT_DAY) -> DataFrame:
    """``(accno, id, amount)`` of one account's current transactions on one booking day.

    The side output, their total and number, is written as a table.
    """
    raw = read_table(spark, base, "ledger_entries")
    save_outputs(spark, "account_day", {"observed_total": lookup_total(raw, accno, date)})
    return lookup_day(raw, accno, date).select("accno", "id", "amount")


def lookup_total(raw: DataFrame, accno: str = DEFAULT_ACCOUNT, date: str = DEFAULT_DAY) -> DataFrame:
    """One row: total amount (0.0 when nothing matches) and row count of an account-day lookup."""
    return lookup_day(raw, accno, date).agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"), F.count(F.lit(1)).alias("n_rows")
    )


def observed_total(spark: SparkSession, base: str, accno: str = DEFAULT_ACCOUNT, date: str = DEFAULT_DAY) -> DataFrame:
    """Total amount and row count of an account-day lookup."""
    return lookup_total(read_table(spark, base, "ledger_entries"), accno, date)


# -- typed and text reads ---------------------------------------------------


def ledger_narrow_scan(spark: SparkSession, base: str) -> DataFrame:
    """The current ledger bound to a narrow ``(accno, amount)`` record."""
    return typed_scan(ledger(spark, base), NARROW_SCHEMA)


def read_as_text(spark: SparkSession, base: str) -> DataFrame:
    """Each current amount as the JVM's standard shortest double text."""
    return ledger(spark, base).select("accno", "date", "id", double_text("amount").alias("amount_text"))


def time_ordered_ids(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct transaction id with the instant its version-1 UUID encodes."""
    ids = read_table(spark, base, "ledger_entries").select("id").distinct()
    return ids.select("id", uuid_v1_time("id").alias("id_time"))


# -- extracts ---------------------------------------------------------------


def audit_extract(spark: SparkSession, current: DataFrame, name: str, threshold: float = AUDIT_THRESHOLD) -> KeyedTable:
    """Upsert current rows with ``amount > threshold`` into keyed audit table ``name``.

    The test is signed, so withdrawals never qualify.  Re-running replaces rows
    by key and so adds nothing.
    """
    schema = StructType(LEDGER_SCHEMA.fields[:4])
    table = create_keyed_table(spark, name, schema, LEDGER_KEY)
    upsert(spark, table, current.where(F.col("amount") > F.lit(threshold)).select("accno", "date", "id", "amount"))
    return table


def high_value_audit(spark: SparkSession, base: str, threshold: float = AUDIT_THRESHOLD) -> DataFrame:
    """Extract current transactions above the threshold into a new keyed audit table and read it back."""
    table = audit_extract(spark, ledger(spark, base), job_table_name(spark, "highval"), threshold)
    return read_keyed(spark, table)


def watchlist_transactions(spark: SparkSession, base: str, watch: Iterable[str] = DEFAULT_WATCH) -> DataFrame:
    """Current transactions of accounts on a small watch list.

    ``accno`` is part of the key, so the list filters raw rows before versions
    are resolved; the list travels to the tasks once.
    """
    raw = read_table(spark, base, "ledger_entries")
    return current_ledger(keep_listed(raw, "accno", watch)).select("accno", "date", "id", "amount")


# -- SQL filters ------------------------------------------------------------

# The four ledger filters, labelled, in one pass.  Values are bound as named
# parameters; ``{ledger}`` stands for the DataFrame, so no view of the caller is replaced.
LEDGER_FILTERS_SQL = """
SELECT f.`filter`, accno, date, id, amount
FROM {ledger}
LATERAL VIEW explode(filter(array(
    IF(accno = :account, 'account', NULL),
    IF(date = :day, 'day', NULL),
    IF(amount > :threshold, 'amount', NULL),
    IF(amount > :threshold AND date = :day, 'amount_day', NULL)), x -> x IS NOT NULL)) f AS `filter`
WHERE accno = :account OR date = :day OR amount > :threshold
"""


def sql_filters(spark: SparkSession, current: DataFrame, account: str, day: str, threshold: float) -> DataFrame:
    """Run the four labelled ledger filters in SQL over ``current`` with bound parameters."""
    values = {"account": account, "day": day, "threshold": float(threshold)}
    return spark.sql(LEDGER_FILTERS_SQL, args=values, ledger=current)


def ledger_sql_filters(
    spark: SparkSession,
    base: str,
    account: str = DEFAULT_ACCOUNT,
    day: str = DEFAULT_DAY,
    threshold: float = FILTER_THRESHOLD,
) -> DataFrame:
    """The four SQL filters over the current ledger: by account, by day, by amount, by amount and day."""
    return sql_filters(spark, ledger(spark, base), account, day, threshold)


# -- ordering and approximate counts -----------------------------------------


def ledger_sorted_by_amount(spark: SparkSession, base: str) -> DataFrame:
    """The current ledger in one total order (amount descending, nulls last, then key) with positions."""
    rows = ledger(spark, base).select("accno", "date", "id", "amount")
    order = [F.col("amount").desc_nulls_last(), F.col("accno"), F.col("date"), F.col("id")]
    return with_positions(rows, order, most_rows=stored_rows(spark, base, "ledger_entries"))


def daily_balances(current: DataFrame) -> DataFrame:
    """Per account and booking day: the day's net amount, its transaction count and the running balance.

    Days are first aggregated per account (combined map-side, so a hot account
    costs no more than its number of days); the running balance is a window
    over those daily rows, whose count per account is bounded by the number of
    booking days, not by the number of transactions.  Days order as text, so
    an impossible date such as ``2024-03-00`` sorts among its neighbours.
    """
    per_day = current.groupBy("accno", "date").agg(
        F.sum("amount").alias("day_total"), F.count(F.lit(1)).alias("n_transactions")
    )
    by_day = Window.partitionBy("accno").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "accno",
        "date",
        "day_total",
        "n_transactions",
        F.sum(F.coalesce(F.col("day_total"), F.lit(0.0))).over(by_day).alias("balance"),
    )


def account_daily_balance(spark: SparkSession, base: str) -> DataFrame:
    """Per account and booking day: net amount, transactions and running balance."""
    return daily_balances(ledger(spark, base))


def load_quality(raw: DataFrame) -> DataFrame:
    """Per booking day, how clean the raw loads were.

    ``raw_rows`` all loaded rows; ``keys`` distinct ``(accno, date, id)``;
    ``repeated_rows`` rows that exactly repeat another; ``corrected_keys`` keys
    loaded with more than one distinct version; ``late_rows`` rows loaded more
    than one day after their booking day (only for valid day text);
    ``null_amounts`` rows without an amount.
    """
    booked = F.try_to_date(F.col("date"), "yyyy-MM-dd")
    rows = raw.select(
        "accno",
        "date",
        "id",
        "amount",
        "loaded_at",
        F.when(F.datediff(F.to_date("loaded_at"), booked) > 1, 1).otherwise(0).alias("_late"),
    )
    # One shuffle serves both aggregates.
    per_version = deal_by_key(rows, LEDGER_KEY).groupBy("accno", "date", "id", "amount", "loaded_at").agg(
        F.count(F.lit(1)).alias("_copies"), F.max("_late").alias("_late")
    )
    per_key = per_version.groupBy("accno", "date", "id").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_versions"),
        F.sum(F.col("_copies") * F.col("_late")).alias("_late_rows"),
        F.sum(F.when(F.col("amount").isNull(), F.col("_copies")).otherwise(0)).alias("_nulls"),
    )
    return per_key.groupBy("date").agg(
        F.sum("_rows").alias("raw_rows"),
        F.count(F.lit(1)).alias("keys"),
        (F.sum("_rows") - F.sum("_versions")).alias("repeated_rows"),
        F.count_if(F.col("_versions") > 1).alias("corrected_keys"),
        F.sum("_late_rows").alias("late_rows"),
        F.sum("_nulls").alias("null_amounts"),
    )


def ledger_load_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per booking day: raw rows, keys, repeats, corrections, late loads and null amounts."""
    return load_quality(read_table(spark, base, "ledger_entries"))


def daily_active_accounts_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accounts per booking day (HyperLogLog++), with exact raw row counts."""
    raw = read_table(spark, base, "ledger_entries")
    return raw.groupBy("date").agg(
        F.approx_count_distinct("accno", rsd).cast("double").alias("approx_accounts"),
        F.count(F.lit(1)).alias("n_rows"),
    )


UNUSUAL_FACTOR = 20.0


def typical_amounts(current: DataFrame) -> DataFrame:
    """``(accno, typical_amount)``: the exact median of each account's amounts without sign, nulls and zeros left out.

    Amounts are ranked within their account by a distributed sort and only the
    middle one or two are kept, so no account is gathered in one task.
    """
    sizes = current.where("amount <> 0").select("accno", F.abs("amount").alias("size"))
    ranked = rank_within_key(sizes, ["accno"], [F.col("size")])
    middle = F.expr("_pos IN ((_n + 1) DIV 2, _n DIV 2 + 1)")
    return ranked.where(middle).groupBy("accno").agg(F.avg("size").alias("typical_amount"))


def unusual(current: DataFrame, factor: float = UNUSUAL_FACTOR) -> DataFrame:
    """Transactions of more than ``factor`` times what is typical for their account."""
    rows = current.where("amount <> 0").select("accno", "date", "id", "amount")
    judged = spread_join(rows, typical_amounts(current), ["accno"], ["date", "id"])
    return judged.withColumn("ratio", F.abs("amount") / F.col("typical_amount")).where(F.col("ratio") > factor)


def unusual_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Transactions far larger than is typical for their own account."""
    return unusual(reliable_checkpoint(ledger(spark, base).select("accno", "date", "id", "amount")))


def account_months(current: DataFrame) -> DataFrame:
    """Per account and calendar month: deposits, withdrawals and net, to the cent; impossible days are one group."""
    month = F.when(iso_day("date").isNotNull(), F.substring("date", 1, 7)).otherwise("invalid").alias("month")
    total = lambda amount: F.round(F.coalesce(F.sum(amount), F.lit(0.0)), 2)
    amount = F.col("amount")
    return current.groupBy("accno", month).agg(
        total(F.when(amount > 0, amount)).alias("deposits"),
        total(F.when(amount < 0, amount)).alias("withdrawals"),
        total(amount).alias("net"),
    )


def ledger_account_month(spark: SparkSession, base: str) -> DataFrame:
    """Deposits, withdrawals and net per account and month."""
    return account_months(ledger(spark, base))


RUN_GAP_MINUTES = 30


def activity_runs(current: DataFrame, gap_minutes: float = RUN_GAP_MINUTES, most_rows: int | None = None) -> DataFrame:
    """Runs of an account's transactions with no more than ``gap_minutes`` from one to the next.

    The time is the one encoded in a transaction's id; rows without it are left out.
    ``most_rows`` spares counting ``current``.
    """
    timed = current.select("accno", uuid_v1_time("id").alias("at"), F.abs("amount").alias("size")).where("at IS NOT NULL")
    measures = {"n_transactions": (F.count(F.lit(1)), F.sum), "turnover": (F.coalesce(F.sum("size"), F.lit(0.0)), F.sum)}
    return runs_by_gap(timed, "accno", "at", F.expr(f"INTERVAL {gap_minutes} MINUTES"), measures, most_rows)


def account_activity_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs of transactions in quick succession on one account."""
    return activity_runs(ledger(spark, base), most_rows=stored_rows(spark, base, "ledger_entries"))


# -- equivalent SQL ------------------------------------------------------------
# Plain SQL statements of the same results, written for DuckDB over the input
# tables registered as views under their own names.  Tests compare each job
# with its statement.

# The current ledger as a common table expression.
CURRENT_LEDGER_CTE = """current_ledger AS (
    SELECT accno, date, id, amount, loaded_at FROM (
        SELECT *, row_number() OVER (
            PARTITION BY accno, date, id ORDER BY loaded_at DESC, amount DESC NULLS LAST) AS rn
        FROM ledger_entries) WHERE rn = 1)"""

CURRENT_LEDGER_SQL = f"WITH {CURRENT_LEDGER_CTE}\nSELECT accno, date, id, amount, loaded_at FROM current_ledger"

ACCOUNT_SUMMARY_SQL = f"""WITH {CURRENT_LEDGER_CTE}
SELECT accno, sum(amount) AS total, min(amount) AS min_amount, max(amount) AS max_amount,
       sum(amount) / count(amount) AS mean_amount,
       list_reduce(list(amount ORDER BY lower(substr(id, 16, 3) || substr(id, 10, 4) || substr(id, 1, 8)), id, date),
                   lambda a, b: (a + b) / 2) AS pairwise_avg,
       count(amount) AS n_amounts
FROM current_ledger WHERE amount IS NOT NULL GROUP BY accno"""

ACCOUNT_DAY_LOOKUP_SQL = f"""WITH {CURRENT_LEDGER_CTE}
SELECT accno, id, amount FROM current_ledger WHERE accno = '{DEFAULT_ACCOUNT}' AND date = '{DEFAULT_DAY}'"""

OBSERVED_TOTAL_SQL = f"""WITH {CURRENT_LEDGER_CTE}
SELECT coalesce(sum(amount), 0.0) AS total, count(*) AS n_rows
FROM current_ledger WHERE accno = '{DEFAULT_ACCOUNT}' AND date = '{DEFAULT_DAY}'"""

NARROW_SCAN_SQL = f"WITH {CURRENT_LEDGER_CTE}\nSELECT accno, amount FROM current_ledger"

TIME_ORDERED_IDS_SQL = """SELECT id,
       CASE WHEN regexp_full_match(id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
            THEN make_timestamp(((('0x' || substr(id, 16, 3) || substr(id, 10, 4) || substr(id, 1, 8))::BIGINT
                                  - 122192928000000000) // 10))
       END AS id_time
FROM (SELECT DISTINCT id FROM ledger_entries)"""

HIGH_VALUE_AUDIT_SQL = f"""WITH {CURRENT_LEDGER_CTE}
SELECT accno, date, id, amount FROM current_ledger WHERE amount > {AUDIT_THRESHOLD}"""

WATCHLIST_SQL = f"""WITH {CURRENT_LEDGER_CTE}
SELECT accno, date, id, amount FROM current_ledger WHERE accno IN ('AC0000000007', 'AC0000000042')"""

SQL_FILTERS_SQL = f"""WITH {CURRENT_LEDGER_CTE}
SELECT 'account' AS filter, accno, date, id, amount FROM current_ledger WHERE accno = '{DEFAULT_ACCOUNT}'
UNION ALL SELECT 'day', accno, date, id, amount FROM current_ledger WHERE date = '{DEFAULT_DAY}'
UNION ALL SELECT 'amount', accno, date, id, amount FROM current_ledger WHERE amount > {FILTER_THRESHOLD}
UNION ALL SELECT 'amount_day', accno, date, id, amount FROM current_ledger
          WHERE amount > {FILTER_THRESHOLD} AND date = '{DEFAULT_DAY}'"""

SORTED_BY_AMOUNT_SQL = f"""WITH {CURRENT_LEDGER_CTE}
SELECT row_number() OVER (ORDER BY amount DESC NULLS LAST, accno, date, id) AS position, accno, date, id, amount
FROM current_ledger ORDER BY position"""

DAILY_ACCOUNTS_EXACT_SQL = """SELECT date, count(DISTINCT accno) AS accounts, count(*) AS n_rows
FROM ledger_entries GROUP BY date"""

DAILY_BALANCE_SQL = f"""WITH {CURRENT_LEDGER_CTE},
per_day AS (SELECT accno, date, sum(amount) AS day_total, count(*) AS n_transactions
            FROM current_ledger GROUP BY accno, date)
SELECT accno, date, day_total, n_transactions,
       sum(coalesce(day_total, 0.0)) OVER (PARTITION BY accno ORDER BY date
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM per_day"""

LOAD_QUALITY_SQL = """WITH rows AS (
    SELECT *, CASE WHEN CAST(loaded_at AS DATE) - try_strptime(date, '%Y-%m-%d')::DATE > 1 THEN 1 ELSE 0 END AS late
    FROM ledger_entries),
per_key AS (
    SELECT accno, date, id, count(*) AS n,
           count(DISTINCT (amount, loaded_at)) AS versions,
           sum(late) AS late_rows, count(*) FILTER (WHERE amount IS NULL) AS nulls
    FROM rows GROUP BY accno, date, id)
SELECT date, sum(n) AS raw_rows, count(*) AS keys, sum(n) - sum(versions) AS repeated_rows,
       count(*) FILTER (WHERE versions > 1) AS corrected_keys, sum(late_rows) AS late_rows,
       sum(nulls) AS null_amounts
FROM per_key GROUP BY date"""

UNUSUAL_SQL = f"""WITH {CURRENT_LEDGER_CTE},
ranked AS (
    SELECT accno, abs(amount) AS size, row_number() OVER (PARTITION BY accno ORDER BY abs(amount)) AS pos,
           count(*) OVER (PARTITION BY accno) AS n
    FROM current_ledger WHERE amount <> 0),
typical AS (SELECT accno, avg(size) AS typical_amount FROM ranked WHERE pos IN ((n + 1) // 2, n // 2 + 1) GROUP BY accno)
SELECT accno, date, id, amount, typical_amount, abs(amount) / typical_amount AS ratio
FROM current_ledger JOIN typical USING (accno) WHERE abs(amount) / typical_amount > {UNUSUAL_FACTOR}"""

ACCOUNT_MONTH_SQL = f"""WITH {CURRENT_LEDGER_CTE},
dated AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(date AS DATE) IS NOT NULL
                   THEN date[:7] ELSE 'invalid' END AS month FROM current_ledger)
SELECT accno, month, round(coalesce(sum(amount) FILTER (WHERE amount > 0), 0), 2) AS deposits,
       round(coalesce(sum(amount) FILTER (WHERE amount < 0), 0), 2) AS withdrawals, round(coalesce(sum(amount), 0), 2) AS net
FROM dated GROUP BY accno, month"""

_TICKS = "CAST(('0x' || id[16:18] || id[10:13] || id[1:8]) AS BIGINT)"
ACTIVITY_RUNS_SQL = f"""WITH {CURRENT_LEDGER_CTE},
timed AS (
    SELECT accno, amount, make_timestamp(({_TICKS} - {UUID_EPOCH_OFFSET_TICKS}) // 10) AS moment FROM current_ledger
    WHERE regexp_full_match(id, '[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-1[0-9a-fA-F]{{3}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}')),
starts AS (
    SELECT *, CASE WHEN moment - lag(moment) OVER (PARTITION BY accno ORDER BY moment) <= INTERVAL {RUN_GAP_MINUTES} MINUTE THEN 0 ELSE 1 END AS is_start
    FROM timed),
numbered AS (SELECT *, sum(is_start) OVER (PARTITION BY accno ORDER BY moment RANGE UNBOUNDED PRECEDING) AS run FROM starts)
SELECT accno, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS n_transactions, coalesce(sum(abs(amount)), 0) AS turnover
FROM numbered GROUP BY accno, run"""
