"""Food inspections landed as text files.

Every line must have at least 15 fields (a short line fails the load); fields
load as text, empty fields stay ``''``, and a quoted name holding a comma
shifts later fields by one -- that is kept.  Per ``(license, inspectionid)``
the line from the greatest ``(path, line_no)`` wins.  Rankings group by exact
text, so branches of a chain that share a name are counted together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from keyforge.functions.columns import us_day
from keyforge.operators.ranking import top_counts
from keyforge.plans.common import job_table_name, save_outputs
from keyforge.sources.keyed_table import KeyedTable, create_keyed_table, read_keyed, upsert
from keyforge.sources.landing import (
    INSPECTION_COLUMNS,
    INSPECTION_KEY,
    INSPECTION_PREFIX,
    SOURCE_ORDER,
    inspection_table,
    keyed_landing_sql,
    with_source_columns,
)
from keyforge.sources.tables import read_table

INSPECTION_SCHEMA = StructType([StructField(c, StringType()) for c in INSPECTION_COLUMNS])
FAIL = "Fail"
CONDITIONAL_PASS = "Pass w/ Conditions"
OUT_OF_BUSINESS = "Out of Business"
RESTAURANT = "Restaurant"


def load_inspections(spark: SparkSession, landed_lines: DataFrame, name: str) -> KeyedTable:
    """Parse inspection lines and upsert them into keyed table ``name`` (created when absent)."""
    table = create_keyed_table(spark, name, with_source_columns(INSPECTION_SCHEMA), INSPECTION_KEY)
    upsert(spark, table, inspection_table(landed_lines, with_source=True), order=SOURCE_ORDER)
    return table


def inspections(spark: SparkSession, base: str) -> DataFrame:
    """The keyed inspection table a load of the landed inspection files produces (not written)."""
    return inspection_table(read_table(spark, base, "landing_lines"))


def inspection_ingest_report(spark: SparkSession, base: str) -> DataFrame:
    """The whole inspection job: load the files into a new keyed table, write the rankings, return the table."""
    table = load_inspections(spark, read_table(spark, base, "landing_lines"), job_table_name(spark, "inspection"))
    stored = read_keyed(spark, table).select(*INSPECTION_COLUMNS)
    save_outputs(spark, "inspection_report", inspection_report(stored))
    return stored


def inspection_report(rows: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """The rankings and the closed-restaurant list the inspection job produces from its table."""
    failed = rows.where(F.col("results") == FAIL)
    return {
        "inspections_top_names": top_counts(rows, "name", "occurcount", k),
        "failed_top_names": top_counts(failed, "name", "occurcount", k),
        "failed_top_facilities": top_counts(failed, "facilitytype", "occurcount", k),
        "failed_top_risks": top_counts(failed, "risk", "occurcount", k),
        "conditional_top_names": top_counts(rows.where(F.col("results") == CONDITIONAL_PASS), "name", "occurcount", k),
        "failed_top_restaurants": top_counts(failed.where(F.col("facilitytype") == RESTAURANT), "name", "occurcount", k),
        "closed_restaurants": rows.where(
            (F.col("results") == OUT_OF_BUSINESS) & (F.col("facilitytype") == RESTAURANT)
        ).select("name", "address").orderBy("name", "address"),
    }


def _failed(df: DataFrame) -> DataFrame:
    return df.where(F.col("results") == FAIL)


def inspections_top_names(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Business names inspected most often (branches of a chain share a name)."""
    return top_counts(inspections(spark, base), "name", "occurcount", k)


def failed_top_names(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Business names with the most failed inspections."""
    return top_counts(_failed(inspections(spark, base)), "name", "occurcount", k)


def failed_top_facilities(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Facility types with the most failed inspections."""
    return top_counts(_failed(inspections(spark, base)), "facilitytype", "occurcount", k)


def failed_top_risks(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Risk categories with the most failed inspections."""
    return top_counts(_failed(inspections(spark, base)), "risk", "occurcount", k)


def conditional_top_names(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Business names with the most passes with conditions."""
    rows = inspections(spark, base).where(F.col("results") == CONDITIONAL_PASS)
    return top_counts(rows, "name", "occurcount", k)


def failed_top_restaurants(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Restaurant names with the most failed inspections."""
    rows = _failed(inspections(spark, base)).where(F.col("facilitytype") == RESTAURANT)
    return top_counts(rows, "name", "occurcount", k)


def license_history(inspection_rows: DataFrame) -> DataFrame:
    """Per license: inspections, failures, first and last inspection day, and the latest result.

    Inspection dates are ``MM/DD/YYYY`` text; a date that does not parse is
    ignored for the first/last days and ranks below every parsed date when
    choosing the latest result (ties by inspection id).
    """
    day = F.try_to_date(F.col("inspectiondate"), "MM/dd/yyyy")
    return inspection_rows.groupBy("license").agg(
        F.count(F.lit(1)).alias("n_inspections"),
        F.count_if(F.col("results") == FAIL).alias("n_failed"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.max_by("results", F.struct(day, F.col("inspectionid"))).alias("last_result"),
    )


def inspection_license_history(spark: SparkSession, base: str) -> DataFrame:
    """Per license: inspections, failures, first and last day and latest result."""
    return license_history(inspections(spark, base))


def closed_restaurants(spark: SparkSession, base: str) -> DataFrame:
    """Name and address of every restaurant inspection found out of business, sorted by name."""
    rows = inspections(spark, base).where(
        (F.col("results") == OUT_OF_BUSINESS) & (F.col("facilitytype") == RESTAURANT)
    )
    return rows.select("name", "address").orderBy("name", "address")


PASSES = ("Pass", CONDITIONAL_PASS)


def recoveries(inspection_rows: DataFrame) -> DataFrame:
    """Each failed inspection with the first later day on which its license passed.

    A license's inspections are reduced to its days, which the calendar bounds; one
    pass over them from the last to the first knows the next day with a pass.
    Rows without an existing day are left out.
    """
    dated = inspection_rows.select("license", "inspectionid", "results", us_day("inspectiondate").alias("day")).where("day IS NOT NULL")
    days = dated.groupBy("license", "day").agg(F.max(F.when(F.col("results").isin(*PASSES), F.col("day"))).alias("passed"))
    later = Window.partitionBy("license").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    found = days.select("license", "day", F.min("passed").over(later).alias("passed_on"))
    return (
        dated.where(F.col("results") == FAIL)
        .join(found, ["license", "day"])
        .select("license", "inspectionid", F.col("day").alias("failed_on"), "passed_on", F.datediff("passed_on", "day").alias("days_to_pass"))
    )


def failed_inspection_recovery(spark: SparkSession, base: str) -> DataFrame:
    """For each failed inspection, when the license next passed and how many days that took."""
    return recoveries(inspections(spark, base))


# -- equivalent SQL (DuckDB, input tables as views) ------------------------------

INSPECTION_CTE = keyed_landing_sql(INSPECTION_PREFIX, INSPECTION_COLUMNS, INSPECTION_KEY, {}, 15)

INSPECTION_TABLE_SQL = f"WITH {INSPECTION_CTE}\nSELECT * FROM loaded"


def _top_names_sql(column: str, where: str) -> str:
    return f"""WITH {INSPECTION_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, {column}) AS INTEGER) AS rank, {column}, count(*) AS occurcount
FROM loaded WHERE {where} GROUP BY {column} ORDER BY rank LIMIT 10"""


INSPECTIONS_TOP_NAMES_SQL = _top_names_sql("name", "TRUE")
FAILED_TOP_NAMES_SQL = _top_names_sql("name", f"results = '{FAIL}'")
FAILED_TOP_FACILITIES_SQL = _top_names_sql("facilitytype", f"results = '{FAIL}'")
FAILED_TOP_RISKS_SQL = _top_names_sql("risk", f"results = '{FAIL}'")
CONDITIONAL_TOP_NAMES_SQL = _top_names_sql("name", f"results = '{CONDITIONAL_PASS}'")
FAILED_TOP_RESTAURANTS_SQL = _top_names_sql("name", f"results = '{FAIL}' AND facilitytype = '{RESTAURANT}'")

LICENSE_HISTORY_SQL = f"""WITH {INSPECTION_CTE},
dated AS (SELECT *, try_strptime(inspectiondate, '%m/%d/%Y')::DATE AS day FROM loaded),
latest AS (
    SELECT license, results AS last_result FROM (
        SELECT license, results, row_number() OVER (
            PARTITION BY license ORDER BY day DESC NULLS LAST, inspectionid DESC) AS rn FROM dated) WHERE rn = 1)
SELECT d.license, count(*) AS n_inspections, count(*) FILTER (WHERE results = '{FAIL}') AS n_failed,
       min(day) AS first_date, max(day) AS last_date, any_value(l.last_result) AS last_result
FROM dated d JOIN latest l ON d.license = l.license GROUP BY d.license"""

CLOSED_RESTAURANTS_SQL = f"""WITH {INSPECTION_CTE}
SELECT name, address FROM loaded WHERE results = '{OUT_OF_BUSINESS}' AND facilitytype = '{RESTAURANT}' ORDER BY name"""

RECOVERY_SQL = f"""WITH {INSPECTION_CTE},
dated AS (
    SELECT license, inspectionid, results,
           CASE WHEN regexp_full_match(inspectiondate, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                THEN try_strptime(inspectiondate, '%m/%d/%Y')::DATE END AS day FROM loaded),
failed AS (SELECT * FROM dated WHERE results = '{FAIL}' AND day IS NOT NULL)
SELECT f.license, f.inspectionid, f.day AS failed_on, min(p.day) AS passed_on,
       CAST(date_diff('day', f.day, min(p.day)) AS INTEGER) AS days_to_pass
FROM failed f LEFT JOIN dated p ON p.license = f.license AND p.day > f.day AND p.results IN ('Pass', '{CONDITIONAL_PASS}')
GROUP BY f.license, f.inspectionid, f.day"""
