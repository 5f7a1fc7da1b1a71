"""Jobs on rows that the tests make up, each against a plain Python version of its rule."""

from __future__ import annotations

import random
import statistics
import uuid
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from keyforge.functions.columns import is_decimal_text, is_integer_text, iso_day, us_day, uuid_v1_from, uuid_v1_time
from keyforge.operators.joins import missing_keys
from keyforge.plans import accounts, drugs, events, inspections, landed, ledger, orders
from keyforge.sources.keyed_table import create_namespace, read_keyed
from keyforge.sources.landing import parse_drugs, parse_inspections, parse_trades

LEDGER = "accno string, date string, id string, amount double"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_line_ends_belong_to_no_number_id_or_day(spark):
    good = ["100", "-1.5", "c4d0a1f0-1b2a-11ee-8000-000000000001", "2024-02-29", "02/29/2024"]
    df = spark.createDataFrame([(t + end,) for t in good for end in ("", "\n", "\r", "\r\n")], "t string")
    for rule in (is_decimal_text("t"), is_integer_text("t"), uuid_v1_time("t").isNotNull(), iso_day("t").isNotNull(), us_day("t").isNotNull()):
        accepted = [r["t"] for r in df.where(rule).collect()]
        assert accepted and set(accepted) <= set(good)


@pytest.mark.parametrize("text,day", [("2024-02-30", None), ("2024-2-01", None), ("2024-03-00", None), ("x", None), (None, None), ("2023-12-31", date(2023, 12, 31))])
def test_days_must_exist(spark, text, day):
    us = None if text is None else "/".join([*text.split("-")[1:], text.split("-")[0]])
    assert spark.createDataFrame([(text, us)], "t string, u string").select(iso_day("t"), us_day("u")).first() == (day, day)


def test_word_counts_are_replaced_and_never_added_to(spark):
    log = [("e1", "disk full disk"), ("e1", "disk full disk"), ("e2", "Disk  full\tnow "), ("e3", None), ("e4", "")]
    rows = spark.createDataFrame(log, "eventid string, message string")
    create_namespace(spark, "keyforge_tests")
    name = f"keyforge_tests.words_{uuid.uuid4().hex[:8]}"
    expected = sorted(Counter(w for m in dict(log).values() for w in (m or "").split(" ") if w).items(), key=repr)
    for again in (rows, rows, rows.union(rows)):
        assert rows_of(read_keyed(spark, events.save_word_counts(spark, again, name))) == expected


def test_last_login_up_to_the_day(spark):
    rng = random.Random(1)
    days = ["2024-02-28", "2024-02-29", "2024-03-00", "2024-03-01", "2024-03-05", "2024-03-09"]
    current = [(f"A{rng.randrange(6)}", rng.choice(days), f"i{i}", float(i)) for i in range(200)]
    logins = [(f"A{rng.randrange(5)}", rng.choice(days), f"10.0.0.{rng.randrange(4)}") for _ in range(12)]
    expected = []
    for accno, day, id_, amount in current:
        last = max((d for a, d, _ in logins if a == accno and d <= day), default=None)
        expected.append((accno, day, id_, amount, last, sorted({ip for a, d, ip in logins if a == accno and d == last})))
    found = accounts.last_logins(spark.createDataFrame(current, LEDGER), spark.createDataFrame([*logins, logins[0]], "accno string, date string, ipaddress string"))
    assert rows_of(found) == sorted(expected, key=repr)


def test_medians_of_a_hot_account(spark):
    rng = random.Random(2)
    rows = [("HOT", "d", f"i{i}", rng.choice([-1, 1]) * round(rng.expovariate(0.01), 2)) for i in range(3001)]
    rows += [(f"A{i % 7}", "d", f"j{i}", [None, 0.0, 5.0, -9.0, 400.0][i % 5]) for i in range(90)] + [("ONE", "d", "k", 1e9)]
    current = spark.createDataFrame(rows, LEDGER)
    sizes = defaultdict(list)
    for accno, _, _, amount in rows:
        if amount:
            sizes[accno].append(abs(amount))
    typical = {a: statistics.median(s) for a, s in sizes.items()}
    assert dict(rows_of(ledger.typical_amounts(current))) == pytest.approx(typical)
    expected = {r[2] for r in rows if r[3] and abs(r[3]) / typical[r[0]] > 5}
    assert expected and {r["id"] for r in ledger.unusual(current, 5.0).collect()} == expected
    flipped = current.withColumn("amount", -F.col("amount"))
    assert {r["id"] for r in ledger.unusual(flipped, 5.0).collect()} == expected


@pytest.mark.parametrize("gap", [1, 30, 100_000])
def test_runs_continue_over_sort_ranges(spark, gap):
    rng = random.Random(3)
    start, rows = datetime(2024, 1, 1), []
    for accno, n in (("HOT", 1500), ("A", 3), ("B", 1), ("C", 60)):
        at = start
        for _ in range(n):
            at += timedelta(minutes=rng.choice([0, 1, 1, 2, 31, 90]))
            rows.append((accno, at, rng.choice([None, 1.0, -2.0])))
    stamped = spark.createDataFrame([(a, t, v, i) for i, (a, t, v) in enumerate(rows)], "accno string, t timestamp, amount double, n int")
    current = stamped.select("accno", F.lit("d").alias("date"), uuid_v1_from("t", "n").alias("id"), "amount")
    expected = []
    for accno in ("HOT", "A", "B", "C"):
        mine = sorted((t, abs(v or 0)) for a, t, v in rows if a == accno)
        cuts = [0, *[i + 1 for i, (x, y) in enumerate(pairwise(mine)) if y[0] - x[0] > timedelta(minutes=gap)], len(mine)]
        expected += [(accno, mine[i][0], mine[j - 1][0], j - i, sum(v for _, v in mine[i:j])) for i, j in pairwise(cuts)]
    assert rows_of(ledger.activity_runs(current, gap)) == sorted(expected, key=repr)


def test_drug_pairs_are_counted_per_case(spark):
    rng = random.Random(4)
    rows = [(f"c{rng.randrange(12)}", rng.choice(["A", "B", "b", "C ", "", "D"])) for _ in range(60)]
    cases = defaultdict(set)
    for case, drug in rows:
        if drug:
            cases[case].add(drug)
    alone, both = Counter(d for c in cases.values() for d in c), Counter(p for c in cases.values() for p in combinations(sorted(c), 2))
    expected = [(a, b, n, alone[a], alone[b], pytest.approx(n * len(cases) / (alone[a] * alone[b]))) for (a, b), n in both.items()]
    found = drugs.pair_signals(spark.createDataFrame(rows, "caseid string, drugname string")).collect()
    assert sorted(map(tuple, found)) == sorted(expected, key=lambda r: r[:2])


def test_recovery_takes_the_first_later_pass(spark):
    rng = random.Random(5)
    results = ["Fail", "Fail", "Pass", "Pass w/ Conditions", "Out of Business"]
    rows = [(f"L{rng.randrange(5)}", f"{i}", f"01/{rng.randrange(1, 33):02d}/2024", rng.choice(results)) for i in range(120)]
    day = lambda text: date(2024, 1, int(text[3:5])) if int(text[3:5]) < 32 else None
    expected = []
    for license_, id_, text, result in rows:
        if result == "Fail" and day(text):
            later = [day(t) for x, _, t, r in rows if x == license_ and r.startswith("Pass") and day(t) and day(t) > day(text)]
            passed = min(later, default=None)
            expected.append((license_, id_, day(text), passed, passed and (passed - day(text)).days))
    found = inspections.recoveries(spark.createDataFrame(rows, "license string, inspectionid string, inspectiondate string, results string"))
    assert rows_of(found) == sorted(expected, key=repr)


def test_every_landed_line_is_loaded_or_set_aside(spark):
    trade, insp = "T,2024-01-01,1.0,2,.5,+3.,{}", ",".join("abcdefghijklmno")
    lines = {
        "landing/trade/a.csv": [trade.format(v) for v in ("7", "-7", "7\r", "7.0", "9223372036854775808", "9223372036854775807", "", "7,more")] + ["", ",,,,,,,"],
        "landing/drug/a.txt": ["p,c,1,PS,NAME", "p,c,2,PS,", 'p,c,3,PS,"A, B"', "primaryid,caseid"],
        "landing/inspections/a.csv": [insp, insp[:-2], insp + ",p"],
        "landing/other/a.csv": ["anything"],
        "elsewhere": [""],
    }
    rows = [(path, i, line) for path, found in lines.items() for i, line in enumerate(found)]
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    aside = landed.unusable_lines(df)
    reasons = {(r["path"].split("/")[-2] if "/" in r["path"] else r["path"], r["line_no"]): r["reason"] for r in aside.collect()}
    assert reasons == {
        ("trade", 2): "not a number", ("trade", 3): "not a number", ("trade", 4): "not a number", ("trade", 6): "short", ("trade", 8): "short", ("trade", 9): "short",
        ("drug", 1): "short", ("drug", 3): "short", ("inspections", 1): "short", ("other", 0): "unknown feed", ("elsewhere", 0): "unknown feed",
    }
    rest = df.join(aside, ["path", "line_no"], "left_anti").collect()
    rest = spark.createDataFrame(rest, df.schema)
    assert parse_trades(rest).count() + parse_drugs(rest).count() + parse_inspections(rest).count() + aside.count() == len(rows)


def test_missing_keys_are_counted_before_the_join(spark):
    referring = spark.createDataFrame([("a",), ("a",), ("b",), ("",), (None,), ("A",)], "k string")
    known = spark.createDataFrame([("b",), ("b",), (None,), ("c",)], "k string")
    found = missing_keys(referring, "k", known, "k")
    assert rows_of(found) == [("", 1), ("A", 1), ("a", 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftAnti") < plan.index("Aggregate")


def test_redated_orders_count_in_each_month(spark):
    rows = [("C1", "2023-12-30"), ("C1", "2024-02-01"), ("C1", "2024-02-01"), ("C2", "2023-12-01"), ("C2", "2024-01-00"), ("C3", "2024-02-29"), ("C3", "2024-3-01"), ("C4", "bad")]
    found = orders.order_cohorts(spark.createDataFrame(rows, "customerid string, date string"))
    assert rows_of(found) == [("2023-12", 0, 2, 2, 1.0), ("2023-12", 2, 2, 1, 0.5), ("2024-02", 0, 1, 1, 1.0)]


ORDERED = {
    accounts.ledger_outer_join_report: ["accno"],
    accounts.holder_left_defaults: ["accno"],
    orders.order_join_report: ["date", "orderno", "itemno"],
    orders.buyers_left_orders: ["customername"],
    orders.orders_left_buyers: ["customername"],
    orders.orders_right_buyers: ["customername"],
    inspections.closed_restaurants: ["name"],
}


@pytest.mark.parametrize("job", list(ORDERED), ids=lambda job: job.__name__)
def test_reports_come_in_their_order(spark, odd, job):
    rows = [tuple((r[c] is not None, (r[c] or "").encode()) for c in ORDERED[job]) for r in job(spark, odd).collect()]
    assert len(rows) > 1 and rows == sorted(rows)
