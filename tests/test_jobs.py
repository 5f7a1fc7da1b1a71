"""Job-level laws, approximate answers, non-SQL results and plan shapes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from keyforge.plans import accounts, drugs, events, flags, flows, ledger, orders, stations
from keyforge.sources.tables import read_table
from tests.conftest import assert_same_rows, data_root, duck, to_pandas
from tests.test_operators import java_double_text, union_find_components


@pytest.fixture(scope="module")
def medium() -> str:
    return os.path.join(data_root(), "sf0.01")


def test_daily_active_accounts_within_five_percent(spark, medium):
    got = {r["date"]: (r["approx_accounts"], r["n_rows"]) for r in ledger.daily_active_accounts_approx(spark, medium).collect()}
    exact = duck(medium, ledger.DAILY_ACCOUNTS_EXACT_SQL)
    assert len(got) == len(exact)
    for date, accounts_, n_rows in exact.itertuples(index=False, name=None):
        approx, rows = got[date]
        assert rows == n_rows
        assert abs(approx - accounts_) <= 0.05 * accounts_


def test_flagged_count_approx_within_five_percent_and_stable(spark, medium, odd):
    for base in (medium, odd):
        exact = flags.flagged_account_count(spark, base).collect()[0]["n_accounts"]
        approx = flags.flagged_account_count_approx(spark, base).collect()[0]["approx_accounts"]
        assert abs(approx - exact) <= 0.05 * exact
        assert flags.flagged_account_count_approx(spark, base).collect()[0]["approx_accounts"] == approx


def test_read_as_text_matches_jvm_shortest_form(spark, odd):
    for r in ledger.read_as_text(spark, odd).join(ledger.ledger(spark, odd), ["accno", "date", "id"]).collect():
        assert r["amount_text"] == (None if r["amount"] is None else java_double_text(r["amount"]))


def test_shared_ip_groups_match_union_find(spark, small, odd):
    for base in (small, odd):
        edges = [(r["accno"], r["ipaddress"]) for r in read_table(spark, base, "login_ips").collect()]
        expected_label = union_find_components(edges)
        got = {r["accno"]: r for r in accounts.shared_ip_account_groups(spark, base).collect()}
        assert {a: r["group_id"] for a, r in got.items()} == expected_label
        for accno, row in got.items():
            members = {a for a, g in expected_label.items() if g == row["group_id"]}
            assert row["group_size"] == len(members)
            assert row["n_addresses"] == len({ip for a, ip in edges if a in members})


def test_station_round_trip_types(spark, small, odd):
    for base in (small, odd):
        raw = {r["timeuuid"]: r for r in read_table(spark, base, "stations").collect()}
        got = stations.station_types_roundtrip(spark, base).collect()
        assert len(got) == len(raw)
        for r in got:
            src = raw[r["timeuuid"]]
            assert r["details"] == (None if src["details"] is None else bytes(src["details"]))
            assert r["stationmasters"] == src["stationmasters"]
            assert r["emails"] == (None if src["emails"] is None else sorted(set(src["emails"])))
            assert r["coordinates"] == {str(k): str(v) for k, v in src["coordinates"].items()}
            assert r["active"] == src["active"]


def test_right_join_report_equals_left_join_report(spark, small):
    assert_same_rows(to_pandas(orders.orders_right_buyers(spark, small)), to_pandas(orders.buyers_left_orders(spark, small)))


def test_flow_counts_add_up(spark, odd):
    r = flows.flow_reconciliation(spark, odd).collect()[0]
    assert r["deposits"] + r["withdrawals"] + r["zero_or_null"] == r["original"]
    assert r["original"] == ledger.ledger(spark, odd).count()


def test_frequency_report_dimensions_sum_to_event_count(spark, odd):
    n_events = events.events(spark, odd).count()
    report = events.event_frequency_report(spark, odd).groupBy("dimension").agg(F.sum("event_count").alias("n")).collect()
    assert {r["dimension"]: r["n"] for r in report} == {d: n_events for d, _ in events.DIMENSIONS}


def test_results_do_not_depend_on_input_partitioning(spark, small):
    a = ledger.account_summary(ledger.current_ledger(read_table(spark, small, "ledger_entries")))
    b = ledger.account_summary(ledger.current_ledger(read_table(spark, small, "ledger_entries").repartition(13)))
    assert_same_rows(to_pandas(a), to_pandas(b))


def test_observation_gathers_the_lookup_total(spark, small):
    rows, observation = ledger.account_day_lookup_observed(read_table(spark, small, "ledger_entries"), "AC0000000042", "2024-01-11")
    collected = rows.collect()
    total = observation.get
    assert total["n_rows"] == len(collected)
    assert total["total"] == pytest.approx(sum(r["amount"] for r in collected if r["amount"] is not None))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_lookup_reaches_the_scan(spark, small):
    plan = plan_of(ledger.account_day_lookup(spark, small))
    assert "PushedFilters: [IsNotNull(accno), IsNotNull(date), EqualTo(accno,AC0000000042), EqualTo(date,2024-03-15)]" in plan


def test_positions_do_not_reshuffle_the_sorted_rows(spark, small):
    from keyforge.operators.aggregates import rank_within_key

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = ledger.ledger(spark, small).select("accno", "id", "amount")
        plan = plan_of(rank_within_key(rows, ["accno"], [F.col("id")]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Window" in plan and "keyforge_work.bucketed_" in plan
    assert "hashpartitioning(_pid" not in plan


def test_transactions_are_not_sorted_to_join_their_holders(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [plan_of(job(spark, small)) for job in (accounts.ledger_with_holder, accounts.holder_left_defaults, accounts.ledger_outer_join_report)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert all("ShuffledHashJoin" in plan and "SortMergeJoin" not in plan for plan in plans)


def test_watch_list_is_broadcast_at_any_length(spark, small):
    for watch in (ledger.DEFAULT_WATCH, [f"AC{i:010d}" for i in range(120_000)]):
        plan = plan_of(ledger.watchlist_transactions(spark, small, watch))
        assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_current_ledger_uses_hash_aggregates_and_one_shuffle(spark, small):
    plan = plan_of(ledger.ledger(spark, small))
    assert "SortAggregate" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_current_ledger_is_dealt_over_all_shuffle_partitions(spark, small):
    assert ledger.ledger(spark, small).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_load_quality_keeps_its_shuffle_partitions_apart(spark, small):
    assert "REPARTITION_BY_NUM" in plan_of(ledger.ledger_load_quality(spark, small))


def test_command_line_runs_a_job(spark, small, tmp_path):
    from keyforge.__main__ import main

    out = str(tmp_path / "deposit_counts")
    main(["flows.deposit_counts", small, out])
    assert_same_rows(to_pandas(spark.read.parquet(out)), to_pandas(flows.deposit_counts(spark, small)))


def test_top_k_plans_take_ordered(spark, small):
    from keyforge.plans import drugs

    assert "TakeOrderedAndProject" in plan_of(drugs.drugs_most_reported(spark, small))


def test_reports_stay_on_the_jvm(spark, small):
    for job in (ledger.ledger_sql_filters, flows.ledger_flow_summary, accounts.cogroup_trans_ips, flags.flagged_account_exposure):
        plan = plan_of(job(spark, small))
        assert "Python" not in plan and "ArrowEval" not in plan
