"""Streaming loaders on small made-up arrivals: restarts, replays and failures."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest

import keyforge.streaming.merge as merge_module
from keyforge.plans import ledger
from keyforge.sources.keyed_table import create_namespace, read_keyed, upsert
from keyforge.sources.landing import SOURCE_ORDER
from keyforge.streaming.loaders import (
    create_event_count_table,
    create_landing_table,
    create_ledger_table,
    start_event_counts,
    start_ledger_upsert,
)
from keyforge.streaming.merge import run_to_end

LEDGER_SCHEMA = "accno string, date string, id string, amount double, loaded_at timestamp, batch int"


def ledger_batches():
    t = [datetime(2024, 1, d) for d in range(1, 6)]
    return [
        [("A", "2024-01-01", "i1", 1.0, t[0], 1), ("A", "2024-01-01", "i2", 2.0, t[0], 1)],
        [("A", "2024-01-01", "i1", 5.0, t[1], 2), ("B", "2024-01-02", "i3", None, t[1], 2)],
        [("B", "2024-01-02", "i3", 4.0, t[1], 3), ("A", "2024-01-01", "i2", 9.0, t[0], 3)],
    ]


def stage(spark, folder, rows):
    spark.createDataFrame(rows, LEDGER_SCHEMA).repartition("batch").write.mode("append").partitionBy("batch").parquet(folder)


def stream(spark, folder):
    return spark.readStream.schema(LEDGER_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def state(spark, table):
    return sorted((r["accno"], r["date"], r["id"], r["amount"]) for r in read_keyed(spark, table).collect())


def expected(spark):
    rows = [r[:5] for batch in ledger_batches() for r in batch]
    current = ledger.current_ledger(spark.createDataFrame(rows, LEDGER_SCHEMA.rsplit(",", 1)[0]))
    return sorted((r["accno"], r["date"], r["id"], r["amount"]) for r in current.collect())


@pytest.fixture(scope="module", autouse=True)
def namespace(spark):
    create_namespace(spark, "keyforge_stream_tests")


def test_ledger_stream_survives_restarts(spark, tmp_path):
    table = create_ledger_table(spark, f"keyforge_stream_tests.l_{uuid.uuid4().hex[:8]}")
    for rows in ledger_batches():
        stage(spark, str(tmp_path / "in"), rows)
        run_to_end(start_ledger_upsert(stream(spark, str(tmp_path / "in")), table, str(tmp_path / "ck")))
    assert state(spark, table) == expected(spark)


def test_replayed_batch_after_a_crash_has_no_effect(spark, tmp_path, monkeypatch):
    table = create_ledger_table(spark, f"keyforge_stream_tests.l_{uuid.uuid4().hex[:8]}")
    for rows in ledger_batches():
        stage(spark, str(tmp_path / "in"), rows)
    real_upsert = merge_module.upsert
    calls = {"n": 0}

    def crash_after_second_merge(*args, **kwargs):
        real_upsert(*args, **kwargs)
        calls["n"] += 1
        if calls["n"] == 2:
            # The merge is done but the batch is not committed: a restart replays it.
            raise RuntimeError("simulated crash before commit")

    monkeypatch.setattr(merge_module, "upsert", crash_after_second_merge)
    with pytest.raises(Exception):
        run_to_end(start_ledger_upsert(stream(spark, str(tmp_path / "in")), table, str(tmp_path / "ck")))
    monkeypatch.setattr(merge_module, "upsert", real_upsert)
    run_to_end(start_ledger_upsert(stream(spark, str(tmp_path / "in")), table, str(tmp_path / "ck")))
    assert state(spark, table) == expected(spark)


def test_null_key_in_stream_fails_without_changing_table(spark, tmp_path):
    table = create_ledger_table(spark, f"keyforge_stream_tests.l_{uuid.uuid4().hex[:8]}")
    stage(spark, str(tmp_path / "in"), ledger_batches()[0])
    run_to_end(start_ledger_upsert(stream(spark, str(tmp_path / "in")), table, str(tmp_path / "ck")))
    before = state(spark, table)
    stage(spark, str(tmp_path / "in"), [("A", None, "i9", 1.0, datetime(2024, 2, 1), 9)])
    with pytest.raises(Exception):
        run_to_end(start_ledger_upsert(stream(spark, str(tmp_path / "in")), table, str(tmp_path / "ck")))
    assert state(spark, table) == before


@pytest.mark.parametrize("family", ["drug", "inspection"])
def test_a_landed_batch_leaves_the_stored_files_alone(spark, family):
    table = create_landing_table(spark, family, f"keyforge_stream_tests.{family}_{uuid.uuid4().hex[:8]}")
    schema = read_keyed(spark, table).schema
    files = []
    for n in (1, 2):
        row = [n if f.name == "src_line" else f"{f.name}{n}" for f in schema]
        upsert(spark, table, spark.createDataFrame([row], schema), SOURCE_ORDER)
        files.append(set(spark.table(table.name).inputFiles()))
    assert files[0] < files[1] and read_keyed(spark, table).count() == 2


EVENT_SCHEMA = "eventtype string, eventdate string, eventtime timestamp, eventid string, batch int"


def test_event_counts_dedupe_across_batches_and_restarts(spark, tmp_path):
    # Made-up events; e1 arrives again in a later file, e9 is 30 days late.
    batches = [
        [("E", "2024-01-10", datetime(2024, 1, 10, 5), "e1", 1), ("I", "2024-01-10", datetime(2024, 1, 10, 6), "e2", 1)],
        [("E", "2024-01-10", datetime(2024, 1, 10, 5), "e1", 2), ("E", "2024-01-11", datetime(2024, 1, 11, 1), "e3", 2)],
        [("W", "2024-02-20", datetime(2024, 2, 20), "e4", 3)],
        [("W", "2024-01-12", datetime(2024, 1, 12), "e9", 4), ("W", "2024-02-20", datetime(2024, 2, 20, 1), "e5", 4)],
    ]
    table = create_event_count_table(spark, f"keyforge_stream_tests.e_{uuid.uuid4().hex[:8]}")
    for rows in batches:
        spark.createDataFrame(rows, EVENT_SCHEMA).write.mode("append").partitionBy("batch").parquet(str(tmp_path / "in"))
        events = spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
        query = start_event_counts(events, table, str(tmp_path / "ck"))
        query.awaitTermination()
    got = sorted(tuple(r) for r in read_keyed(spark, table).select("eventtype", "eventdate", "n_events").collect())
    assert got == [("E", "2024-01-10", 1), ("E", "2024-01-11", 1), ("I", "2024-01-10", 1), ("W", "2024-02-20", 2)]
