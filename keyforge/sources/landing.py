"""Parsing landed delimited text into typed tables.

Landed files are plain comma-separated text: no quoting, no trimming, no header
handling (a header line loads as data).  Lines are split with
``split_fields``, which drops trailing empty fields.  Three file families are
known, each with its own rule for short lines:

* trades: 7 fields (2 texts, 4 decimals, 1 integer); a short or non-numeric
  line fails the whole load;
* drug events: 5 text fields; lines with fewer are skipped, extras ignored;
* food inspections: 15 text fields; a short line fails the whole load.

Within a load, the row kept for a key is the one from the greatest
``(path, line_no)``: later files, and later lines of a file, win.

The input is a DataFrame of ``(path, line_no, line)`` -- either a table of landed
lines or text files read with :func:`read_landed_text`.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keyforge.functions.columns import fail_when, is_decimal_text, is_integer_text, split_fields
from keyforge.operators.dedup import latest_per_key

TRADE_PREFIX = "landing/trade/"
DRUG_PREFIX = "landing/drug/"
INSPECTION_PREFIX = "landing/inspections/"

# Column names of the three file layouts, in file order.
TRADE_COLUMNS = ["tickersymbol", "tradedate", "openamount", "highamount", "lowamount", "closeamount", "sharevolume"]
TRADE_KEY = ["tickersymbol", "tradedate"]
DRUG_COLUMNS = ["primaryid", "caseid", "drugseq", "rolecod", "drugname"]
DRUG_KEY = ["primaryid", "caseid", "drugseq"]
INSPECTION_COLUMNS = [
    "license", "zip", "inspectionid", "state", "inspectiontype", "facilitytype", "name", "city",
    "akaname", "risk", "inspectiondate", "results", "address", "longitude", "latitude",
]
INSPECTION_KEY = ["license", "inspectionid"]

LINE_ORDER = ["path", "line_no"]


def read_landed_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read every text file under ``folder`` as ``(path, line_no, line)``.

    ``path`` is the file's path relative to ``folder``.  Files are read line by
    line in splittable chunks (a large file is spread over many tasks); exact
    1-based line numbers are rebuilt from each chunk's position: every chunk
    numbers its own lines, and the line counts of earlier chunks of the same
    file (ordered by byte offset) give its starting number.
    """
    root = folder.rstrip("/")
    raw = (
        spark.read.option("recursiveFileLookup", True)
        .text(root)
        .select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("value").alias("line"),
        )
    )
    return number_lines(raw.withColumn("path", relative_to(F.col("_file"), root)))


def relative_to(file_path: Column, root: str) -> Column:
    """A file path (as Spark reports it, with scheme) relative to folder ``root``."""
    return F.regexp_replace(file_path, "^.*?" + _escape(_strip_scheme(root)) + "/", "")


def number_lines(raw: DataFrame) -> DataFrame:
    """Give text lines their 1-based line numbers within their files.

    ``raw`` must come straight from a text scan (no shuffle in between) with
    columns ``_file`` (file path), ``_block`` (byte offset of the split),
    ``path`` (the name to report) and ``line``.  Each scan task numbers its own
    lines; the line counts of the same file's earlier splits -- a tiny table
    with one row per split -- give each split its starting number.  No file is
    read whole by one task and no line order is lost in a shuffle.
    """
    scanned = raw.withColumn("_pid", F.spark_partition_id()).withColumn("_idx", F.monotonically_increasing_id())
    chunks = scanned.groupBy("_file", "_block", "_pid").agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_c")
    )
    chunks = chunks.withColumn(
        "_before",
        F.coalesce(
            F.sum("_c").over(
                Window.partitionBy("_file").orderBy("_block", "_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    numbered = scanned.join(chunks, ["_file", "_block", "_pid"])
    return numbered.select(
        "path",
        (F.col("_before") + F.col("_idx") - F.col("_first") + F.lit(1)).cast("bigint").alias("line_no"),
        F.regexp_replace("line", r"\r\z", "").alias("line"),
    )


def _strip_scheme(path: str) -> str:
    return re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//)?", "/", path).replace("//", "/")


def _escape(text: str) -> str:
    return re.escape(text)


def landed(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of one file family, with their split fields."""
    return lines.where(F.col("path").startswith(prefix)).select(
        "path", "line_no", split_fields(F.col("line")).alias("fields")
    )


def _where_line(path_col: str = "path", line_col: str = "line_no"):
    return F.concat(F.lit(" at "), F.col(path_col), F.lit(":"), F.col(line_col).cast("string"))


# Each feed's path prefix and the fewest fields its loader can use.
FEEDS = {"trade": (TRADE_PREFIX, 7), "drug": (DRUG_PREFIX, 5), "inspections": (INSPECTION_PREFIX, 15)}
SHORT, NOT_A_NUMBER, UNKNOWN_FEED = "short", "not a number", "unknown feed"


def line_feed(path: Column | str) -> Column:
    """The feed that a landed file belongs to, by its path; null for none."""
    at = F.col(path) if isinstance(path, str) else path
    return F.coalesce(*[F.when(at.startswith(prefix), F.lit(feed)) for feed, (prefix, _) in FEEDS.items()])


def line_fault(feed: str, fields: Column) -> Column:
    """Why the loader of ``feed`` cannot use a line with these fields; null when it can."""
    fault = F.when(F.size(fields) < FEEDS[feed][1], F.lit(SHORT))
    if feed != "trade":
        return fault
    prices = is_decimal_text(fields[2]) & is_decimal_text(fields[3]) & is_decimal_text(fields[4]) & is_decimal_text(fields[5])
    volume = is_integer_text(fields[6]) & fields[6].try_cast("bigint").isNotNull()
    return fault.when(~(prices & volume), F.lit(NOT_A_NUMBER))


def _usable(lines: DataFrame, feed: str) -> DataFrame:
    """The lines of a feed with their fields; a line that its loader cannot use fails the job."""
    fault = line_fault(feed, F.col("fields"))
    short = F.lit(f"{feed} line with fewer than {FEEDS[feed][1]} fields")
    message = F.concat(F.when(fault == SHORT, short).otherwise(F.lit(f"{feed} line with a non-numeric price or volume")), _where_line())
    return landed(lines, FEEDS[feed][0]).where(fail_when(fault.isNotNull(), message))


def parse_trades(lines: DataFrame) -> DataFrame:
    """Trade lines as typed rows, before key resolution; a malformed line fails the job."""
    f = F.col("fields")
    return _usable(lines, "trade").select(
        "path",
        "line_no",
        f[0].alias("tickersymbol"),
        f[1].alias("tradedate"),
        f[2].cast("double").alias("openamount"),
        f[3].cast("double").alias("highamount"),
        f[4].cast("double").alias("lowamount"),
        f[5].cast("double").alias("closeamount"),
        f[6].cast("bigint").alias("sharevolume"),
    )


def parse_drugs(lines: DataFrame) -> DataFrame:
    """Drug-event lines as text rows, before key resolution; unusable lines are skipped."""
    f = F.col("fields")
    d = landed(lines, DRUG_PREFIX).where(line_fault("drug", f).isNull())
    return d.select("path", "line_no", *[f[i].alias(c) for i, c in enumerate(DRUG_COLUMNS)])


def parse_inspections(lines: DataFrame) -> DataFrame:
    """Inspection lines as 15 text columns, before key resolution; a short line fails the job."""
    f = F.col("fields")
    return _usable(lines, "inspections").select("path", "line_no", *[f[n].alias(c) for n, c in enumerate(INSPECTION_COLUMNS)])


# Names under which a loaded row keeps the position of the line it came from.
SOURCE_COLUMNS = ["src_path", "src_line"]
SOURCE_ORDER = ["src_path", "src_line"]


def with_source_columns(schema: StructType) -> StructType:
    """``schema`` plus the source-position columns a keyed landing table stores."""
    return StructType(schema.fields + [StructField("src_path", StringType()), StructField("src_line", LongType())])


def resolve(parsed: DataFrame, key: list[str], columns: list[str], with_source: bool = False) -> DataFrame:
    """One row per key: the one from the greatest ``(path, line_no)``.

    With ``with_source`` the winning line's position is kept as ``src_path`` and
    ``src_line``, so later merges into a keyed table can apply the same rule.
    """
    carried = parsed.withColumnRenamed("path", "src_path").withColumnRenamed("line_no", "src_line")
    rest = [c for c in columns if c not in key] + SOURCE_COLUMNS
    out = latest_per_key(carried, key, SOURCE_ORDER, columns=rest)
    return out.select(*columns, *(SOURCE_COLUMNS if with_source else []))


def landed_fields_sql(prefix: str) -> str:
    """Equivalent SQL (DuckDB) for one file family's lines with their split fields, as CTE ``fields``."""
    return f"""fields AS (
    SELECT path, line_no,
           CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
    FROM landing_lines WHERE starts_with(path, '{prefix}'))"""


def keyed_landing_sql(prefix: str, columns: list[str], key: list[str], casts: dict[str, str], min_fields: int) -> str:
    """Equivalent SQL (DuckDB) for a keyed landing table as CTE ``loaded``: greatest (path, line_no) per key."""
    exprs = []
    for i, c in enumerate(columns):
        e = f"f[{i + 1}]"
        exprs.append(f"CAST({e} AS {casts[c]}) AS {c}" if c in casts else f"{e} AS {c}")
    key_exprs = ", ".join(f"f[{columns.index(k) + 1}]" for k in key)
    return f"""{landed_fields_sql(prefix)},
loaded AS (
    SELECT {', '.join(columns)} FROM (
        SELECT {', '.join(exprs)},
               row_number() OVER (PARTITION BY {key_exprs} ORDER BY path DESC, line_no DESC) AS rn
        FROM fields WHERE len(f) >= {min_fields}) WHERE rn = 1)"""


def trade_table(lines: DataFrame, with_source: bool = False) -> DataFrame:
    """The keyed trade table a load of ``lines`` produces."""
    return resolve(parse_trades(lines), TRADE_KEY, TRADE_COLUMNS, with_source)


def drug_table(lines: DataFrame, with_source: bool = False) -> DataFrame:
    """The keyed drug-event table a load of ``lines`` produces."""
    return resolve(parse_drugs(lines), DRUG_KEY, DRUG_COLUMNS, with_source)


def inspection_table(lines: DataFrame, with_source: bool = False) -> DataFrame:
    """The keyed inspection table a load of ``lines`` produces."""
    return resolve(parse_inspections(lines), INSPECTION_KEY, INSPECTION_COLUMNS, with_source)
