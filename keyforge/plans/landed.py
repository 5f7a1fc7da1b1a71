"""Landed text lines as every loader sees them: their fields, and the lines no loader can use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keyforge.functions.columns import split_fields as split_fields_column
from keyforge.plans.common import job_table_name
from keyforge.sources.keyed_table import KeyedTable, create_keyed_table, read_keyed, upsert
from keyforge.sources.landing import FEEDS, UNKNOWN_FEED, line_fault, line_feed
from keyforge.sources.tables import read_table


def split_lines(lines: DataFrame) -> DataFrame:
    """``(path, line_no, fields, n_fields)`` for every landed line."""
    fields = split_fields_column(F.col("line"))
    return lines.select("path", "line_no", fields.alias("fields"), F.size(fields).alias("n_fields"))


def split_fields(spark: SparkSession, base: str) -> DataFrame:
    """Every landed line split into fields the way the loaders split it."""
    return split_lines(read_table(spark, base, "landing_lines"))


QUARANTINE_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("line_no", LongType()),
        StructField("feed", StringType()),
        StructField("line", StringType()),
        StructField("reason", StringType()),
    ]
)


def unusable_lines(lines: DataFrame) -> DataFrame:
    """The lines that their feed's loader would skip or fail on, unchanged, with the reason.

    The rules are those of the loaders themselves, so a line is either loaded or here.
    """
    fields = split_fields_column("line")
    feed = line_feed("path")
    reason = F.when(feed.isNull(), F.lit(UNKNOWN_FEED))
    for name in FEEDS:
        reason = reason.when(feed == name, line_fault(name, fields))
    judged = lines.select("path", "line_no", F.coalesce(feed, F.lit("unknown")).alias("feed"), "line", reason.alias("reason"))
    return judged.where("reason IS NOT NULL")


def quarantine(spark: SparkSession, lines: DataFrame, name: str) -> KeyedTable:
    """Save unusable lines in keyed table ``name`` (created when absent); a line checked again replaces its row."""
    table = create_keyed_table(spark, name, QUARANTINE_SCHEMA, ["path", "line_no"])
    upsert(spark, table, unusable_lines(lines))
    return table


def landing_line_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Write the unusable landed lines to a new quarantine table and read it back."""
    table = quarantine(spark, read_table(spark, base, "landing_lines"), job_table_name(spark, "quarantine"))
    return read_keyed(spark, table)


# Equivalent SQL (DuckDB, input tables as views).
SPLIT_FIELDS_SQL = """SELECT path, line_no, f AS fields, CAST(len(f) AS INTEGER) AS n_fields FROM (
    SELECT path, line_no,
           CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
    FROM landing_lines)"""

QUARANTINE_SQL = f"""WITH split AS ({SPLIT_FIELDS_SQL}),
judged AS (
    SELECT path, line_no, CASE WHEN starts_with(path, 'landing/trade/') THEN 'trade' WHEN starts_with(path, 'landing/drug/') THEN 'drug'
                               WHEN starts_with(path, 'landing/inspections/') THEN 'inspections' ELSE 'unknown' END AS feed,
           line, fields, n_fields
    FROM landing_lines JOIN split USING (path, line_no)),
reasons AS (
    SELECT path, line_no, feed, line,
           CASE WHEN feed = 'unknown' THEN 'unknown feed'
                WHEN n_fields < CASE feed WHEN 'trade' THEN 7 WHEN 'drug' THEN 5 ELSE 15 END THEN 'short'
                WHEN feed = 'trade' AND NOT (
                    len(list_filter(fields[3:6], lambda x: regexp_full_match(x, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))) = 4
                    AND regexp_full_match(fields[7], '[+-]?[0-9]+') AND TRY_CAST(fields[7] AS BIGINT) IS NOT NULL) THEN 'not a number' END AS reason
    FROM judged)
SELECT * FROM reasons WHERE reason IS NOT NULL"""
