"""Weather-station readings with rich column types.

Readings carry binary, boolean, list, set and map columns.  The round trip
writes them to a keyed table and reads them back typed: a set column is stored
sorted and without repeats, a list keeps order and repeats, a map of integers
is read back as a map of decimal text, and binary keeps its exact bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from keyforge.functions.columns import as_set, map_as_text
from keyforge.operators.dedup import latest_per_key
from keyforge.plans.common import job_table_name
from keyforge.sources.keyed_table import create_keyed_table, read_keyed, upsert
from keyforge.sources.tables import read_table

STATION_KEY = ("weatherstation", "date", "timeuuid")
STATION_SCHEMA = StructType(
    [
        StructField("weatherstation", StringType()),
        StructField("date", StringType()),
        StructField("locationid", LongType()),
        StructField("details", BinaryType()),
        StructField("active", BooleanType()),
        StructField("sourcedevice", StringType()),
        StructField("stationmasters", ArrayType(StringType())),
        StructField("emails", ArrayType(StringType())),
        StructField("coordinates", MapType(StringType(), StringType())),
        StructField("timeuuid", StringType()),
    ]
)


def station_rows(stations: DataFrame) -> DataFrame:
    """Readings shaped for the keyed table; a repeated key keeps the row stored last."""
    positioned = stations.select(
        "weatherstation",
        "date",
        F.col("locationid").cast("bigint").alias("locationid"),
        "details",
        "active",
        "sourcedevice",
        "stationmasters",
        as_set("emails").alias("emails"),
        map_as_text("coordinates").alias("coordinates"),
        "timeuuid",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    latest = latest_per_key(
        positioned, STATION_KEY, [F.col("_file"), F.col("_row")], columns=STATION_SCHEMA.fieldNames()
    )
    return latest.select(*STATION_SCHEMA.fieldNames())


def station_types_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write the readings to a new keyed table, replacing by key, and read them back typed."""
    table = create_keyed_table(spark, job_table_name(spark, "weather"), STATION_SCHEMA, STATION_KEY)
    upsert(spark, table, station_rows(read_table(spark, base, "stations")))
    return read_keyed(spark, table).select(*STATION_SCHEMA.fieldNames())
