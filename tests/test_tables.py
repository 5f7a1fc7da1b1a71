"""Keyed tables, landed-file loaders and text reading, on rows built by the tests."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime

import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from keyforge.plans import ledger
from keyforge.sources.keyed_table import (
    create_keyed_table,
    create_namespace,
    drop_keyed_table,
    drop_namespace,
    lookup,
    open_keyed_table,
    read_keyed,
    upsert,
)
from keyforge.sources.landing import drug_table, inspection_table, read_landed_text, trade_table

LEDGER_ROWS_SCHEMA = "accno string, date string, id string, amount double, loaded_at timestamp"


def fresh(name: str) -> str:
    return f"keyforge_tests.{name}_{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module", autouse=True)
def namespace(spark):
    create_namespace(spark, "keyforge_tests")


def ledger_rows(spark, rows):
    return spark.createDataFrame(rows, LEDGER_ROWS_SCHEMA)


T1, T2, T3 = datetime(2024, 1, 1), datetime(2024, 1, 2), datetime(2024, 1, 3)
RAW = [
    ("AC1", "2024-01-01", "i1", 10.0, T1),
    ("AC1", "2024-01-01", "i1", 10.0, T1),  # exact repeat
    ("AC1", "2024-01-01", "i1", 12.0, T2),  # correction, later load
    ("AC1", "2024-01-02", "i2", None, T1),
    ("AC1", "2024-01-02", "i2", 3.0, T1),  # same load time, larger amount wins over null
    ("AC2", "2024-03-00", "i3", 0.0, T3),  # impossible date text is kept
    ("AC2 ", "2024-03-00", "i3", 1.0, T3),  # trailing space: another key
]
EXPECTED = {
    ("AC1", "2024-01-01", "i1"): (12.0, T2),
    ("AC1", "2024-01-02", "i2"): (3.0, T1),
    ("AC2", "2024-03-00", "i3"): (0.0, T3),
    ("AC2 ", "2024-03-00", "i3"): (1.0, T3),
}


def table_state(spark, table):
    return {(r["accno"], r["date"], r["id"]): (r["amount"], r["loaded_at"]) for r in read_keyed(spark, table).collect()}


def test_ledger_load_keeps_latest_and_is_idempotent(spark):
    name = fresh("ledger")
    table = ledger.load_ledger(spark, ledger_rows(spark, RAW), name)
    assert table_state(spark, table) == EXPECTED
    ledger.load_ledger(spark, ledger_rows(spark, RAW), name)
    assert table_state(spark, table) == EXPECTED
    assert read_keyed(spark, table).count() == len(EXPECTED)


def test_ledger_load_in_batches_equals_one_shot(spark):
    name = fresh("ledger_batches")
    for part in (RAW[:2], RAW[2:4], RAW[4:]):
        table = ledger.load_ledger(spark, ledger_rows(spark, part), name)
    assert table_state(spark, table) == EXPECTED
    # An older version arriving late does not replace the newer stored row.
    ledger.load_ledger(spark, ledger_rows(spark, [("AC1", "2024-01-01", "i1", 99.0, T1)]), name)
    assert table_state(spark, table) == EXPECTED


def test_null_key_fails_and_leaves_table_unchanged(spark):
    name = fresh("ledger_nulls")
    table = ledger.load_ledger(spark, ledger_rows(spark, RAW), name)
    bad = ledger_rows(spark, [("AC9", None, "i9", 1.0, T1), ("AC1", "2024-01-01", "i1", 50.0, T3)])
    with pytest.raises(Exception, match="null key"):
        ledger.load_ledger(spark, bad, name)
    assert table_state(spark, table) == EXPECTED


def test_partitioned_upsert_rewrites_only_touched_partitions(spark):
    name = fresh("ledger_parts")
    table = ledger.load_ledger(spark, ledger_rows(spark, RAW), name)
    files_before = {f for f in spark.table(name).inputFiles() if "part_of_date=2024-03-00" in f}
    ledger.load_ledger(spark, ledger_rows(spark, [("AC1", "2024-01-02", "i4", 7.0, T3)]), name)
    files_after = {f for f in spark.table(name).inputFiles() if "part_of_date=2024-03-00" in f}
    assert files_before == files_after
    assert len(table_state(spark, table)) == len(EXPECTED) + 1


def test_lookup_prunes_partitions_and_pushes_key_filters(spark):
    from keyforge.sources.keyed_table import lookup

    table = ledger.load_ledger(spark, ledger_rows(spark, RAW), fresh("ledger_lookup"))
    found = lookup(spark, table, accno="AC1", date="2024-01-01")
    assert [(r["id"], r["amount"]) for r in found.collect()] == [("i1", 12.0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part_of_date" in plan and "EqualTo(accno,AC1)" in plan
    with pytest.raises(ValueError):
        lookup(spark, table, amount=1.0)


def test_partition_columns_must_come_from_the_key(spark):
    schema = StructType([StructField("k", StringType()), StructField("day", StringType()), StructField("v", DoubleType())])
    with pytest.raises(ValueError, match="part of the key"):
        create_keyed_table(spark, fresh("bad_parts"), schema, ["k"], partition_by=["day"])


def test_table_lifecycle_and_handles(spark):
    create_namespace(spark, "keyforge_lifecycle_test")
    schema = StructType([StructField("k", StringType()), StructField("v", DoubleType())])
    table = create_keyed_table(spark, "keyforge_lifecycle_test.t", schema, ["k"])
    assert open_keyed_table(spark, "keyforge_lifecycle_test.t").key == ("k",)
    rows = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    upsert(spark, table, rows)
    upsert(spark, table, rows)
    assert read_keyed(spark, table).count() == 2
    drop_keyed_table(spark, table)
    drop_namespace(spark, "keyforge_lifecycle_test")
    assert not spark.catalog.databaseExists("keyforge_lifecycle_test")


# Made-up landed lines for the loader tests.
def landed(spark, rows):
    return spark.createDataFrame(rows, "path string, line_no bigint, line string")


def test_trade_loader_resolves_by_latest_line_and_parses_exactly(spark):
    lines = landed(
        spark,
        [
            ("landing/trade/2024-01-01/batch-000.csv", 1, "QA,2024-01-01,1.10,1.20,1.00,1.15,3000000000"),
            ("landing/trade/2024-01-01/batch-000.csv", 2, "QB,2024-01-01,5,6,4,5.5,10,extra"),
            ("landing/trade/2024-01-02/batch-000-fix.csv", 1, "QA,2024-01-01,1.11,1.21,1.01,1.16,7,,"),
            ("landing/trade/2024-01-02/batch-000-fix.csv", 2, "QB,2024-01-01,5,6,4,5.5,11"),
            ("landing/trade/2024-01-02/batch-000-fix.csv", 3, "QB,2024-01-01,5,6,4,5.5,12"),
        ],
    )
    got = {r["tickersymbol"]: tuple(r)[2:] for r in trade_table(lines).collect()}
    assert got == {"QA": (1.11, 1.21, 1.01, 1.16, 7), "QB": (5.0, 6.0, 4.0, 5.5, 12)}


@pytest.mark.parametrize(
    "bad_line",
    ["QA,2024-01-01,1,2,3,4", "QA,2024-01-01,1,2,x,4,5", "QA,2024-01-01,1,2,3,4,5.5", "QA,2024-01-01,1,2,3,4,,"],
)
def test_trade_loader_fails_on_malformed_line(spark, bad_line):
    lines = landed(spark, [("landing/trade/d/a.csv", 1, "QB,2024-01-01,5,6,4,5.5,10"), ("landing/trade/d/a.csv", 2, bad_line)])
    with pytest.raises(Exception, match="trade line"):
        trade_table(lines).collect()


def test_drug_loader_skips_short_lines_and_cuts_quoted_names(spark):
    lines = landed(
        spark,
        [
            ("landing/drug/b/part-00.txt", 1, "primaryid,caseid,drug_seq,role_cod,drugname"),
            ("landing/drug/b/part-00.txt", 2, "1,2,3,PS,"),
            ("landing/drug/b/part-00.txt", 3, "1,2,3,PS,,x"),
            ("landing/drug/b/part-00.txt", 4, '1,2,4,PS,"A, B"'),
            ("landing/drug/b/part-00.txt", 5, "1,2"),
            ("landing/drug/b/part-01.txt", 1, "1,2,4,SS,Later Name "),
        ],
    )
    got = sorted(tuple(r) for r in drug_table(lines).collect())
    assert got == [
        ("1", "2", "3", "PS", ""),
        ("1", "2", "4", "SS", "Later Name "),
        ("primaryid", "caseid", "drug_seq", "role_cod", "drugname"),
    ]


def test_inspection_loader_fails_on_short_line_and_keeps_shifted_fields(spark):
    header = "License #,Zip,Inspection ID,State,Inspection Type,Facility Type,DBA Name,City,AKA Name,Risk,Inspection Date,Results,Address,Longitude,Latitude"
    quoted = '7,91000,55,ZN,Canvass,Restaurant,"Joe, Inc",VELMORA,,Risk 1 (High),01/02/2024,Fail,1 A ST,-87.1,41.2'
    lines = landed(spark, [("landing/inspections/b/i.csv", 1, header), ("landing/inspections/b/i.csv", 2, quoted)])
    rows = {r["license"]: r for r in inspection_table(lines).collect()}
    assert rows["7"]["name"] == '"Joe' and rows["7"]["city"] == ' Inc"' and rows["7"]["akaname"] == "VELMORA"
    assert rows["License #"]["results"] == "Results"
    short = landed(spark, [("landing/inspections/b/i.csv", 3, "7,91000,56,ZN")])
    with pytest.raises(Exception, match="fewer than 15"):
        inspection_table(short).collect()


def test_read_landed_text_numbers_lines_exactly(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    os.makedirs(os.path.join(folder, "landing", "drug"))
    contents = {
        "landing/drug/a.txt": [f"line {i}" for i in range(1, 2001)],
        "landing/drug/b.txt": ["", "x,y,,", "last\r"],
    }
    for rel, lines in contents.items():
        with open(os.path.join(folder, rel), "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    # Small splits force each file to be read by several tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_landed_text(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(r["path"], {})[r["line_no"]] = r["line"]
    assert by_file["landing/drug/a.txt"] == {i: f"line {i}" for i in range(1, 2001)}
    assert by_file["landing/drug/b.txt"] == {1: "", 2: "x,y,,", 3: "last"}


def test_positional_upsert_rows_source_and_cached_scan(spark):
    from keyforge.plans.flows import deposits, flow_table, union_all, withdrawals
    from keyforge.sources.keyed_table import upsert_positional
    from keyforge.sources.tables import cached_scan, rows_source

    schema = StructType([StructField("k", StringType()), StructField("v", DoubleType()), StructField("note", StringType())])
    table = create_keyed_table(spark, fresh("positional"), schema, ["k"])
    upsert_positional(spark, table, rows_source(spark, [("a", 1.0), ("b", -2.0)], "x string, y double"), ["k", "v"])
    upsert_positional(spark, table, rows_source(spark, [("a", 3.0, "again")], "p string, q double, r string"))
    assert sorted(tuple(r) for r in read_keyed(spark, table).collect()) == [("a", 3.0, "again"), ("b", -2.0, None)]

    current = ledger.current_ledger(ledger_rows(spark, RAW))
    with cached_scan(current) as shared:
        combined = union_all(deposits(shared), withdrawals(shared))
        assert sorted(map(tuple, combined.select("id", "amount").collect())) == sorted(
            map(tuple, flow_table(shared).select("id", "amount").collect())
        )


def test_typed_ledger_schema():
    assert ledger.LEDGER_SCHEMA.fieldNames() == ["accno", "date", "id", "amount", "loaded_at"]
    assert isinstance(ledger.LEDGER_SCHEMA["loaded_at"].dataType, TimestampType)


def test_failed_write_keeps_every_row_and_a_retry_completes(spark):
    from pyspark.sql import functions as F

    for partitions in ((), ("date",)):
        name = fresh("ledger_failing")
        table = ledger.load_ledger(spark, ledger_rows(spark, RAW), name, partitions)
        more = ledger_rows(spark, [("AC1", "2024-01-02", "i5", 7.0, T3), ("AC1", "2024-01-01", "i1", 50.0, T3)])
        failing = more.withColumn("amount", F.when(F.col("id") == "i5", F.raise_error("stopped")).otherwise(F.col("amount")))
        with pytest.raises(Exception, match="stopped"):
            ledger.load_ledger(spark, failing, name, partitions)
        assert table_state(spark, table) == EXPECTED
        ledger.load_ledger(spark, more, name, partitions)
        changed = {("AC1", "2024-01-01", "i1"): (50.0, T3), ("AC1", "2024-01-02", "i5"): (7.0, T3)}
        assert table_state(spark, table) == EXPECTED | changed


def test_rows_with_an_empty_partition_value_survive_later_loads(spark):
    name = fresh("ledger_empty_days")
    for i in range(3):
        table = ledger.load_ledger(spark, ledger_rows(spark, [("AC1", "", f"i{i}", float(i), T1)]), name)
    assert table_state(spark, table) == {("AC1", "", f"i{i}"): (float(i), T1) for i in range(3)}


def test_id_times_are_exact_to_the_microsecond(spark):
    from datetime import timedelta

    from keyforge.functions.columns import uuid_v1_from, uuid_v1_time

    instants = [datetime(2035, 2, 1, 3, 4, 5) + timedelta(microseconds=i) for i in range(200)] + [datetime(1965, 7, 1, 1, 1, 1, 999999)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(instants)], "n long, t timestamp")
    assert rows.where(uuid_v1_time(uuid_v1_from("t", "n")) != rows.t).count() == 0


def test_small_batches_are_added_and_the_table_is_merged_when_it_has_doubled(spark):
    schema = StructType([StructField(c, StringType()) for c in ("k", "v", "at")])
    table = create_keyed_table(spark, fresh("versions"), schema, ["k"], versions_by=["at"])
    assert open_keyed_table(spark, table.name) == table
    kept, merges, before = {}, 0, set()
    for n in range(12):
        # Every batch corrects the key "same"; an older version of "first" never wins, an equal one does.
        rows = [(f"k{n}", "new", "5"), ("same", f"v{n}", f"{n:02d}"), ("first", f"old{n}", "1" if n else "2"), ("equal", f"e{n}", "3")]
        upsert(spark, table, spark.createDataFrame(rows, schema), order=["at"])
        kept |= {k: v for k, v, _ in rows if k != "first" or not n}
        files = set(spark.table(table.name).inputFiles())
        merges += not before <= files or not before
        before = files
        assert {r["k"]: r["v"] for r in read_keyed(spark, table).collect()} == kept
        assert read_keyed(spark, table).count() == len(kept)
    assert 1 < merges < 7
    assert [r["v"] for r in lookup(spark, table, k="same").collect()] == ["v11"]
