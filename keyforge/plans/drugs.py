"""Drug adverse-event reports landed as text files.

Lines with fewer than five fields are skipped; the rest load as five text
columns (extra fields ignored, so a quoted name holding a comma is cut at it).
Per ``(primaryid, caseid, drugseq)`` the line from the greatest
``(path, line_no)`` wins.  Rankings count rows per exact drug name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from keyforge.operators.ranking import top_counts
from keyforge.plans.common import job_table_name, save_outputs
from keyforge.session import reliable_checkpoint
from keyforge.sources.keyed_table import KeyedTable, create_keyed_table, read_keyed, upsert
from keyforge.sources.landing import (
    DRUG_COLUMNS,
    DRUG_KEY,
    DRUG_PREFIX,
    SOURCE_ORDER,
    drug_table,
    keyed_landing_sql,
    with_source_columns,
)
from keyforge.sources.tables import read_table

DRUG_SCHEMA = StructType([StructField(c, StringType()) for c in DRUG_COLUMNS])


def load_drugs(spark: SparkSession, landed_lines: DataFrame, name: str) -> KeyedTable:
    """Parse drug-event lines and upsert them into keyed table ``name`` (created when absent)."""
    table = create_keyed_table(spark, name, with_source_columns(DRUG_SCHEMA), DRUG_KEY)
    upsert(spark, table, drug_table(landed_lines, with_source=True), order=SOURCE_ORDER)
    return table


def drugs(spark: SparkSession, base: str) -> DataFrame:
    """The keyed drug-event table a load of the landed drug files produces (not written)."""
    return drug_table(read_table(spark, base, "landing_lines"))


def drug_event_ingest_report(spark: SparkSession, base: str) -> DataFrame:
    """The whole drug-event job: load the files into a new keyed table, write the rankings, return the table."""
    table = load_drugs(spark, read_table(spark, base, "landing_lines"), job_table_name(spark, "drug"))
    stored = read_keyed(spark, table).select(*DRUG_COLUMNS)
    save_outputs(
        spark,
        "drug_report",
        {
            "drugs_most_reported": top_counts(stored, "drugname", "eventcount"),
            "drugs_least_reported": top_counts(stored, "drugname", "eventcount", ascending=True),
        },
    )
    return stored


def drugs_most_reported(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The drug names with the most reports; ties by name."""
    return top_counts(drugs(spark, base), "drugname", "eventcount", k)


def drugs_least_reported(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The drug names with the fewest reports; ties by name."""
    return top_counts(drugs(spark, base), "drugname", "eventcount", k, ascending=True)


# Role codes of a drug in a report, in their usual order: primary suspect,
# secondary suspect, concomitant, interacting.
ROLE_CODES = ("PS", "SS", "C", "I")


def role_mix(drug_rows: DataFrame) -> DataFrame:
    """Per exact drug name: reports in total and per role code (other codes counted apart).

    One aggregate with conditional counts, combined map-side; no pivot pass to
    discover the codes.
    """
    counts = [F.count_if(F.col("rolecod") == code).alias(f"n_{code.lower()}") for code in ROLE_CODES]
    other = F.count_if(~F.col("rolecod").isin(*ROLE_CODES)).alias("n_other")
    return drug_rows.groupBy("drugname").agg(F.count(F.lit(1)).alias("n_reports"), *counts, other)


def drug_role_mix(spark: SparkSession, base: str) -> DataFrame:
    """Reports per drug name, in total and per role code."""
    return role_mix(drugs(spark, base))


def pair_signals(drug_rows: DataFrame) -> DataFrame:
    """Pairs of drugs named in the same case, and how much more often than chance that happens.

    Names are made distinct per case before they are paired, so how often a case
    repeats a drug does not matter.  ``lift`` is the share of all cases that name
    both, divided by what it would be if the two had nothing to do with each other.
    """
    named = reliable_checkpoint(drug_rows.where("drugname <> ''").select("caseid", "drugname").distinct())
    per_drug = named.groupBy("drugname").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        named.withColumnRenamed("drugname", "drug_a")
        .join(named.withColumnRenamed("drugname", "drug_b"), "caseid")
        .where("drug_a < drug_b")
        .groupBy("drug_a", "drug_b")
        .agg(F.count(F.lit(1)).alias("n_cases"))
    )
    counts = [per_drug.select(F.col("drugname").alias(f"drug_{x}"), F.col("n").alias(f"n_cases_{x}")) for x in "ab"]
    cases = named.agg(F.count_distinct("caseid")).first()[0]
    lift = F.col("n_cases") * F.lit(float(cases)) / (F.col("n_cases_a") * F.col("n_cases_b"))
    joined = pairs.join(counts[0], "drug_a").join(counts[1], "drug_b")
    return joined.select("drug_a", "drug_b", "n_cases", "n_cases_a", "n_cases_b", lift.alias("lift"))


def drug_pair_signals(spark: SparkSession, base: str) -> DataFrame:
    """Drugs reported together in the same case, and how much more often than by chance."""
    return pair_signals(drugs(spark, base))


# -- equivalent SQL (DuckDB, input tables as views) ------------------------------

DRUG_CTE = keyed_landing_sql(DRUG_PREFIX, DRUG_COLUMNS, DRUG_KEY, {}, 5)

DRUG_TABLE_SQL = f"WITH {DRUG_CTE}\nSELECT * FROM loaded"

DRUGS_MOST_SQL = f"""WITH {DRUG_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, drugname) AS INTEGER) AS rank, drugname, count(*) AS eventcount
FROM loaded GROUP BY drugname ORDER BY rank LIMIT 10"""

ROLE_MIX_SQL = f"""WITH {DRUG_CTE}
SELECT drugname, count(*) AS n_reports,
       count(*) FILTER (WHERE rolecod = 'PS') AS n_ps, count(*) FILTER (WHERE rolecod = 'SS') AS n_ss,
       count(*) FILTER (WHERE rolecod = 'C') AS n_c, count(*) FILTER (WHERE rolecod = 'I') AS n_i,
       count(*) FILTER (WHERE rolecod NOT IN ('PS', 'SS', 'C', 'I')) AS n_other
FROM loaded GROUP BY drugname"""

DRUGS_LEAST_SQL = f"""WITH {DRUG_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) ASC, drugname) AS INTEGER) AS rank, drugname, count(*) AS eventcount
FROM loaded GROUP BY drugname ORDER BY rank LIMIT 10"""

PAIR_SIGNALS_SQL = f"""WITH {DRUG_CTE},
named AS (SELECT DISTINCT caseid, drugname FROM loaded WHERE drugname <> ''),
counts AS (SELECT drugname, count(*) AS n FROM named GROUP BY drugname),
pairs AS (
    SELECT a.drugname AS drug_a, b.drugname AS drug_b, count(*) AS n_cases
    FROM named a JOIN named b ON a.caseid = b.caseid AND a.drugname < b.drugname GROUP BY ALL)
SELECT drug_a, drug_b, n_cases, a.n AS n_cases_a, b.n AS n_cases_b,
       n_cases * (SELECT count(DISTINCT caseid) FROM named) / (a.n * b.n) AS lift
FROM pairs JOIN counts a ON a.drugname = drug_a JOIN counts b ON b.drugname = drug_b"""
