"""Operational event log analysis.

The log may hold copies of an event; events are first reduced to one row per
``eventid``.  The frequency report counts events along five dimensions from a
single scan using grouping sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from keyforge.operators.aggregates import frequencies
from keyforge.operators.dedup import distinct_by
from keyforge.plans.common import job_table_name
from keyforge.sources.keyed_table import KeyedTable, create_keyed_table, read_keyed, upsert_positional
from keyforge.sources.tables import read_table

# Report dimensions in order, with the display name used in labels.
DIMENSIONS = (
    ("eventtype", "Type"),
    ("eventdate", "Date"),
    ("impact", "Impact"),
    ("urgency", "Urgency"),
    ("status", "Status"),
)


def distinct_events(event_log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per event id, keeping ``columns`` (default: all).

    Copies of an event share every column, so the distinct rows of the needed
    columns (with the id) are one row per event.  ``distinct`` groups on those
    columns with no aggregate buffer, so it runs as a hash aggregate that
    combines copies map-side, and only the needed columns are scanned.
    """
    if columns is None:
        return distinct_by(event_log, ["eventid"])
    return event_log.select("eventid", *[c for c in columns if c != "eventid"]).distinct()


def events(spark: SparkSession, base: str) -> DataFrame:
    """One row per event of the event log."""
    return distinct_events(read_table(spark, base, "event_log"))


def frequency_report(event_rows: DataFrame) -> DataFrame:
    """Counts per value of each dimension with printable labels, ordered by dimension then value."""
    names = [d for d, _ in DIMENSIONS]
    counted = frequencies(distinct_events(event_rows, names).select(*names), names)
    display = None
    dim_index = None
    numeric_value = None
    for i, (d, label) in enumerate(DIMENSIONS):
        is_d = F.col("dimension") == d
        display = F.when(is_d, F.lit(label)) if display is None else display.when(is_d, F.lit(label))
        dim_index = F.when(is_d, F.lit(i)) if dim_index is None else dim_index.when(is_d, F.lit(i))
        if dict(event_rows.dtypes)[d] != "string":
            numeric_value = (
                F.when(is_d, F.col(d).cast("bigint")) if numeric_value is None else numeric_value.when(is_d, F.col(d).cast("bigint"))
            )
    label = F.concat(
        F.lit("Event "), display, F.lit(" "), F.coalesce(F.col("value"), F.lit("null")),
        F.lit(", Event Count: "), F.col("n").cast("string"),
    )
    return counted.select(
        "dimension",
        "value",
        F.col("n").alias("event_count"),
        label.alias("label"),
        dim_index.alias("_dim"),
        numeric_value.alias("_num"),
    ).orderBy(F.col("_dim"), F.col("_num").asc_nulls_first(), F.col("value").asc_nulls_first()).drop("_dim", "_num")


def event_frequency_report(spark: SparkSession, base: str) -> DataFrame:
    """Event counts by type, date, impact, urgency and status, with printable labels."""
    return frequency_report(read_table(spark, base, "event_log"))


def event_type_by_date(spark: SparkSession, base: str) -> DataFrame:
    """Event counts per day and type, ordered by day then type."""
    return (
        distinct_events(read_table(spark, base, "event_log"), ["eventdate", "eventtype"])
        .groupBy("eventdate", "eventtype")
        .agg(F.count(F.lit(1)).alias("n_events"))
        .orderBy("eventdate", "eventtype")
    )


def escalations(event_rows: DataFrame) -> DataFrame:
    """Per day: events, those of type E with the highest impact and urgency, and their share."""
    counted = distinct_events(event_rows, ["eventdate", "eventtype", "impact", "urgency"]).groupBy("eventdate").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(F.expr("eventtype = 'E' AND impact = 1 AND urgency = 1")).alias("n_escalations")
    )
    return counted.withColumn("share", F.col("n_escalations") / F.col("n_events"))


def event_escalations(spark: SparkSession, base: str) -> DataFrame:
    """Urgent errors per day and their share of the day's events."""
    return escalations(read_table(spark, base, "event_log"))


# -- word counts ------------------------------------------------------------

WORD_SCHEMA = StructType([StructField("word", StringType()), StructField("count", IntegerType())])


def word_counts(event_rows: DataFrame) -> DataFrame:
    """Pairs of each word of the events' messages and how often it occurs.

    Only spaces part words; case, digits and punctuation are kept.  Words are
    counted in each task before they are shuffled, so a frequent one costs no more
    than a rare one.
    """
    words = F.explode(F.array_remove(F.split("message", " "), "")).alias("_1")
    return distinct_events(event_rows, ["message"]).select(words).groupBy("_1").agg(F.count(F.lit(1)).cast("int").alias("_2"))


def save_word_counts(spark: SparkSession, event_rows: DataFrame, name: str) -> KeyedTable:
    """Save the word counts by position into keyed table ``name`` (created when absent).

    A word's new count replaces its stored one, so running the job again, or on an
    event log with repeated deliveries, changes nothing.
    """
    table = create_keyed_table(spark, name, WORD_SCHEMA, ["word"])
    upsert_positional(spark, table, word_counts(event_rows), ["word", "count"])
    return table


def event_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Count the words of all event messages into a new keyed word table and read it back."""
    table = save_word_counts(spark, read_table(spark, base, "event_log"), job_table_name(spark, "words"))
    return read_keyed(spark, table)


# -- equivalent SQL (DuckDB, input tables as views) ------------------------------

EVENTS_CTE = """events AS (
    SELECT * FROM event_log QUALIFY row_number() OVER (PARTITION BY eventid ORDER BY received_at) = 1)"""

EVENT_FREQUENCY_SQL = f"""WITH {EVENTS_CTE},
counted AS (
    SELECT 0 AS d, 'eventtype' AS dimension, eventtype AS value, NULL::BIGINT AS num, count(*) AS n FROM events GROUP BY eventtype
    UNION ALL SELECT 1, 'eventdate', eventdate, NULL, count(*) FROM events GROUP BY eventdate
    UNION ALL SELECT 2, 'impact', CAST(impact AS VARCHAR), impact, count(*) FROM events GROUP BY impact
    UNION ALL SELECT 3, 'urgency', CAST(urgency AS VARCHAR), urgency, count(*) FROM events GROUP BY urgency
    UNION ALL SELECT 4, 'status', CAST(status AS VARCHAR), status, count(*) FROM events GROUP BY status)
SELECT dimension, value, n AS event_count,
       'Event ' || CASE d WHEN 0 THEN 'Type' WHEN 1 THEN 'Date' WHEN 2 THEN 'Impact' WHEN 3 THEN 'Urgency' ELSE 'Status' END
       || ' ' || coalesce(value, 'null') || ', Event Count: ' || CAST(n AS VARCHAR) AS label
FROM counted ORDER BY d, num NULLS FIRST, value NULLS FIRST"""

EVENT_TYPE_BY_DATE_SQL = f"""WITH {EVENTS_CTE}
SELECT eventdate, eventtype, count(*) AS n_events FROM events GROUP BY eventdate, eventtype
ORDER BY eventdate, eventtype"""

ESCALATIONS_SQL = f"""WITH {EVENTS_CTE},
counted AS (
    SELECT eventdate, count(*) AS n_events,
           count(*) FILTER (WHERE eventtype = 'E' AND impact = 1 AND urgency = 1) AS n_escalations
    FROM events GROUP BY eventdate)
SELECT *, n_escalations / n_events AS share FROM counted"""

WORD_COUNTS_SQL = f"""WITH {EVENTS_CTE},
words AS (SELECT unnest(string_split(message, ' ')) AS word FROM events)
SELECT word, CAST(count(*) AS INTEGER) AS count FROM words WHERE word <> '' GROUP BY word"""
