"""Operators checked against brute-force Python versions on small rows built here."""

from __future__ import annotations

import random
from datetime import datetime
from functools import reduce

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from keyforge.functions.columns import double_text, split_fields, uuid_v1_from, uuid_v1_time
from keyforge.operators.aggregates import halving_fold, rank_within_key, value_chunks
from keyforge.operators.components import bipartite_components
from keyforge.operators.custom import expand_rows, filter_rows, map_rows, reduce_by_key
from keyforge.operators.dedup import deal_by_key, latest_per_key
from keyforge.operators.joins import cogroup, join_with_defaults, keep_listed
from keyforge.operators.ranking import sort_rows, top_counts, top_k, with_positions
from keyforge.session import ROWS_PER_PARTITION, sorted_checkpoint


def test_split_fields_examples(spark):
    lines = ["a,b,,", ",a,,b", ",,", "", "1,2,3,PS,", "1,2,3,PS,,x", '1,2,4,PS,"A, B"', "x", " , "]
    got = spark.createDataFrame([(s,) for s in lines], "line string").select(split_fields("line").alias("f")).collect()
    assert [r["f"] for r in got] == [
        ["a", "b"],
        ["", "a", "", "b"],
        [],
        [""],
        ["1", "2", "3", "PS"],
        ["1", "2", "3", "PS", "", "x"],
        ["1", "2", "4", "PS", '"A', ' B"'],
        ["x"],
        [" ", " "],
    ]


def test_uuid_time_examples_and_round_trip(spark):
    rows = [
        ("27124000-7e6d-11e4-8000-000000000001",),
        ("27124000-7E6D-11E4-8000-000000000001",),
        ("not-a-uuid",),
        ("27124000-7e6d-41e4-8000-000000000001",),  # version 4: not time based
    ]
    got = spark.createDataFrame(rows, "id string").select(uuid_v1_time("id").alias("t")).collect()
    assert got[0]["t"] == datetime(2014, 12, 8, 0, 0, 0)
    assert got[1]["t"] == datetime(2014, 12, 8, 0, 0, 0)
    assert got[2]["t"] is None and got[3]["t"] is None
    stamps = spark.createDataFrame(
        [(datetime(2024, 3, 15, 12, 30, 45, 123456), 7), (datetime(1999, 1, 1), 1 << 40)], "ts timestamp, n bigint"
    )
    back = stamps.select("ts", uuid_v1_time(uuid_v1_from("ts", "n")).alias("t")).collect()
    assert all(r["ts"] == r["t"] for r in back)


def java_double_text(x: float) -> str:
    """The JVM's standard double text, derived from Python's shortest repr."""
    from decimal import Decimal

    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    d = Decimal(repr(x))
    sign, digits, exp = d.as_tuple()
    if 1e-3 <= abs(x) < 1e7:
        text = format(d, "f")
        return text if "." in text else text + ".0"
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    return ("-" if sign else "") + ds[0] + "." + (ds[1:] or "0") + "E" + str(len(digits) + exp - 1)


def test_double_text_is_shortest_jvm_form(spark):
    rng = random.Random(7)
    values = [rng.randint(-(10**9), 10**9) / 100 for _ in range(300)] + [rng.uniform(-1e25, 1e25) for _ in range(100)]
    values += [0.0, -0.0, 1e7, 1e-3, 9.99e-4, 1e23, 2.82879384806159e17, 0.1 + 0.2, -1010.0, 12.5, 1.0e-5]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    got = df.select("x", double_text("x").alias("s")).collect()
    for row in got:
        expected = None if row["x"] is None else java_double_text(row["x"])
        assert row["s"] == expected, row


def test_latest_per_key_orders_nulls_lowest(spark):
    rows = [
        ("k1", 1, None, "a"),
        ("k1", 1, 5.0, "b"),
        ("k1", 0, 9.0, "c"),
        ("k2", 2, None, "d"),
        ("k3", 3, 1.0, "e"),
        ("k3", 4, None, "f"),
    ]
    df = spark.createDataFrame(rows, "k string, t int, v double, tag string")
    got = {r["k"]: r["tag"] for r in latest_per_key(df, ["k"], ["t", "v"]).collect()}
    assert got == {"k1": "b", "k2": "d", "k3": "f"}


def sequential_fold(values):
    return reduce(lambda f, v: (f + v) / 2, values[1:], values[0])


def test_halving_fold_matches_sequential_fold_with_a_hot_key(spark):
    rng = random.Random(3)
    rows = []
    for key, n in [("hot", 3000), ("one", 1), ("two", 2), ("mid", 57)]:
        for i in range(n):
            rows.append((key, i, float(rng.randint(-100000, 100000)) / 100))
    rows.append(("nulls", 0, None))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, t int, v double").repartition(7)
    got = {r["k"]: r["pairwise_avg"] for r in halving_fold(df, ["k"], "v", [F.col("t")]).collect()}
    for key in ["hot", "one", "two", "mid"]:
        ordered = [v for k, t, v in sorted(r for r in rows if r[0] == key and r[2] is not None)]
        assert got[key] == pytest.approx(sequential_fold(ordered), rel=1e-9, abs=1e-9)
    assert "nulls" not in got
    assert sequential_fold([1.0, 2.0, 6.0]) == 3.75


def test_rank_within_key_is_dense_and_ordered(spark):
    rows = [("a", i) for i in range(500)] + [("b", i) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, t int").repartition(5)
    got = rank_within_key(df, ["k"], [F.col("t")]).collect()
    for r in got:
        assert r["_pos"] == r["t"] + 1
        assert r["_n"] == (500 if r["k"] == "a" else 3)


def test_with_positions_numbers_a_total_order(spark):
    rng = random.Random(11)
    rows = [(rng.choice([None, 1.5, 2.0, 3.25, -4.0]), f"k{i:04d}") for i in range(400)]
    df = spark.createDataFrame(rows, "v double, k string").repartition(6)
    got = with_positions(df, [F.col("v").desc_nulls_last(), F.col("k")]).collect()
    expected = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert [(r["v"], r["k"]) for r in got] == expected
    assert [r["position"] for r in got] == list(range(1, 401))


def test_top_k_breaks_ties_by_value(spark):
    rows = [(name,) for name, n in [("b", 3), ("a", 3), ("c", 1), ("", 2), ("d", 3)] for _ in range(n)]
    got = top_counts(spark.createDataFrame(rows, "name string"), "name", "n", k=3).collect()
    assert [(r["rank"], r["name"], r["n"]) for r in got] == [(1, "a", 3), (2, "b", 3), (3, "d", 3)]
    least = top_counts(spark.createDataFrame(rows, "name string"), "name", "n", k=2, ascending=True).collect()
    assert [(r["name"], r["n"]) for r in least] == [("c", 1), ("", 2)]
    few = top_k(spark.createDataFrame([(1,)], "x int"), [F.col("x")], k=10).collect()
    assert [(r["rank"], r["x"]) for r in few] == [(1, 1)]


def test_value_chunks_hold_every_value_once(spark):
    rows = [("a", i, None if i % 5 == 0 else float(i % 7)) for i in range(100)] + [("b", 0, 1.0), (None, 1, 2.0)]
    got = value_chunks(spark.createDataFrame(rows, "k string, id int, v double"), "k", "v", ["id"], 8, "vs").collect()
    assert max(len(r["vs"]) for r in got) == 8
    for key in ("a", "b", None):
        chunks = sorted((r["chunk"], r["vs"]) for r in got if r["k"] == key)
        expected = sorted((v for k, _, v in rows if k == key), key=lambda v: (v is not None, v))
        assert [c for c, _ in chunks] == list(range(len(chunks))) and [v for _, vs in chunks for v in vs] == expected


def test_cogroup_keeps_missing_sides_empty_and_nulls_first(spark):
    left = spark.createDataFrame([("a", 2.0), ("a", None), ("a", 1.0), ("b", 5.0)], "k string, v double")
    right = spark.createDataFrame([("a", "y"), ("a", "x"), ("a", "x"), ("c", "z")], "k string, w string")
    got = {r["k"]: (r["vs"], r["ws"]) for r in cogroup(left, right, "k", "v", "w", "vs", "ws").collect()}
    assert got == {
        "a": ([None, 1.0, 2.0], ["x", "x", "y"]),
        "b": ([5.0], []),
        "c": ([], ["z"]),
    }


def test_join_with_defaults_keeps_real_nulls(spark):
    left = spark.createDataFrame([("a", "Ann"), ("b", None), ("c", "Cy")], "k string, name string")
    right = spark.createDataFrame([("a", "d1", None), ("a", "d2", 3.0), ("b", "d3", 1.0)], "k string, d string, v double")
    got = sorted(tuple(r) for r in join_with_defaults(left, right, ["k"], {"d": "none", "v": 0.0}).collect())
    assert got == [("a", "Ann", "d1", None), ("a", "Ann", "d2", 3.0), ("b", None, "d3", 1.0), ("c", "Cy", "none", 0.0)]


def test_keep_listed_exact_and_deduplicated(spark):
    df = spark.createDataFrame([("A1", 1), ("A1", 2), (" A1", 3), ("a1", 4), ("B", 5)], "k string, v int")
    got = sorted(r["v"] for r in keep_listed(df, "k", ["A1", "A1", "B"]).collect())
    assert got == [1, 2, 5]
    assert keep_listed(df, "k", []).count() == 0


def union_find_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_right = {}
    for u, r in edges:
        find(u)
        if r in by_right:
            a, b = find(u), find(by_right[r])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_right[r] = u
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    return {u: min(members) for members in groups.values() for u in members}


def test_components_match_union_find_including_long_chains(spark):
    rng = random.Random(5)
    edges = [(f"u{rng.randint(0, 80):03d}", f"r{rng.randint(0, 60)}") for _ in range(120)]
    # A chain that needs many propagation rounds without pointer jumping.
    edges += [(f"c{i:03d}", f"link{i}") for i in range(40)] + [(f"c{i + 1:03d}", f"link{i}") for i in range(40)]
    edges += edges[:10]
    df = spark.createDataFrame(edges, "u string, r string")
    got = {r["u"]: r["label"] for r in bipartite_components(df, "u", "r").collect()}
    assert got == union_find_components(edges)


def test_reduce_by_key_python_function_matches_builtins(spark):
    rng = random.Random(9)
    rows = [("hot" if rng.random() < 0.4 else f"k{rng.randint(0, 30)}", float(rng.randint(-500, 500))) for _ in range(3000)]
    rows += [("k1", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(9)
    both = df.selectExpr("k", "v AS s", "v AS lo", "v AS hi")
    got = {
        r["k"]: (r["s"], r["lo"], r["hi"])
        for r in reduce_by_key(both, ["k"], ["s", "lo", "hi"], lambda a, b: (a[0] + b[0], min(a[1], b[1]), max(a[2], b[2]))).collect()
    }
    expected = {
        r["k"]: (r["s"], r["lo"], r["hi"])
        for r in df.groupBy("k").agg(F.sum("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()
    }
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k] == pytest.approx(expected[k])
    named = {r["k"]: r["v"] for r in reduce_by_key(df, ["k"], ["v"], "max").collect()}
    assert named == {k: v[2] for k, v in expected.items()}


def test_expand_and_map_rows(spark):
    df = spark.createDataFrame([("a,b,,", "d1"), (",,", "d2"), ("", "d3")], "s string, d string")
    schema = StructType([StructField("part", StringType()), StructField("d", StringType())])
    got = sorted(tuple(r) for r in expand_rows(df, lambda row: [(p, row["d"]) for p in row["s"].split(",") if p], schema).collect())
    assert got == [("a", "d1"), ("b", "d1")]
    jvm = expand_rows(df, lambda d: split_fields(d["s"]), keep=["d"]).collect()
    assert sorted((r["d"], r["value"]) for r in jvm) == [("d1", "a"), ("d1", "b"), ("d3", "")]
    nums = spark.createDataFrame([(1.0,), (-2.0,), (None,)], "x double")
    labelled = map_rows(nums, lambda x, scale: None if x is None else x * scale, ["x"], "y", DoubleType(), captured=10)
    assert sorted((r["x"] is None, r["y"]) for r in labelled.collect() if r["y"] is not None) == [(False, -20.0), (False, 10.0)]
    kept = filter_rows(nums.fillna(0.0), lambda x, allowed: x in allowed, ["x"], captured=frozenset([1.0, 0.0]))
    assert sorted(r["x"] for r in kept.collect()) == [0.0, 1.0]


def test_schema_types_of_counts_are_long(spark):
    got = top_counts(spark.createDataFrame([("a",)], "n string"), "n", "c")
    assert got.schema["c"].dataType == LongType()


def test_positions_come_in_order_from_one_shuffle_and_leave_no_table(spark):
    df = spark.range(5000).select(F.pmod(F.col("id") * 7919, F.lit(997)).alias("v"), F.col("id").alias("k"))
    got = with_positions(df, [F.col("v"), F.col("k")])
    rows = [tuple(r) for r in got.collect()]
    assert rows == [(i + 1, v, k) for i, (v, k) in enumerate(sorted((k * 7919 % 997, k) for k in range(5000)))]
    # The rows are only read and numbered; the exchange left is that of the range sizes.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan and "Window" in plan
    assert not [t for t in spark.catalog.listTables("keyforge_work") if t.name.startswith("bucketed_")]


def test_rows_are_dealt_into_more_partitions_the_more_there_are(spark):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.range(10 * least)
    assert deal_by_key(rows, ["id"], rows_per_partition=2).rdd.getNumPartitions() == 5 * least
    assert deal_by_key(rows, ["id"], most_rows=0).rdd.getNumPartitions() == least
    assert deal_by_key(rows, ["id"]).rdd.getNumPartitions() == least


def test_rows_are_sorted_in_more_ranges_the_more_there_are(spark):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("v"))
    many = 3 * least * ROWS_PER_PARTITION
    for most_rows, ranges in ((many, 3 * least), (1000, least), (None, least)):
        stored = sorted_checkpoint(rows, [F.col("v")], most_rows)
        assert stored.select("_pid").distinct().count() == ranges
    ordered = sort_rows(rows, ["v"], many)
    assert ordered.rdd.getNumPartitions() == 3 * least
    assert [r["v"] for r in ordered.collect()] == list(range(1000))


def test_reduce_by_key_uses_more_tasks_for_more_rows(spark):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = spark.range(100).select((F.col("id") % 10).alias("k"), F.col("id").cast("double").alias("v"))
    got = reduce_by_key(df, ["k"], ["v"], lambda a, b: (a[0] + b[0],), most_rows=2 * least * ROWS_PER_PARTITION)
    assert got.rdd.getNumPartitions() == 2 * least
    assert sorted((r["k"], r["v"]) for r in got.collect()) == [(k, 450.0 + 10 * k) for k in range(10)]
