"""Property tests: random inputs against plain-Python statements of the same rules."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyforge.functions.columns import split_fields
from keyforge.plans import ledger
from keyforge.sources.keyed_table import create_namespace, read_keyed


def split_rule(text: str) -> list[str]:
    """Split at every comma, then drop trailing empty fields; only an all-empty result of a non-empty text vanishes."""
    parts = text.split(",")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and text != "":
        return []
    return parts


lines = st.text(alphabet=st.sampled_from([",", "a", "b", " ", '"', "é"]), max_size=12)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=1, max_size=40))
def test_split_fields_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", split_fields("line").alias("f")).collect()}
    assert got == {i: split_rule(t) for i, t in enumerate(texts)}


versions = st.tuples(
    st.sampled_from(["A1", "A2", "A2 "]),
    st.sampled_from(["2024-01-01", "2024-03-00"]),
    st.sampled_from(["i1", "i2"]),
    st.one_of(st.none(), st.sampled_from([0.0, -1.5, 2.25, 1000.0])),
    st.integers(min_value=0, max_value=3),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(versions, min_size=1, max_size=12), st.integers(min_value=1, max_value=3))
def test_loading_in_batches_equals_one_shot(spark, rows, n_batches):
    create_namespace(spark, "keyforge_properties")
    base = datetime(2024, 1, 1)
    raw = [(a, d, i, amt, base + timedelta(days=t)) for a, d, i, amt, t in rows]
    schema = "accno string, date string, id string, amount double, loaded_at timestamp"
    one_shot = {
        (r["accno"], r["date"], r["id"]): (r["amount"], r["loaded_at"])
        for r in ledger.current_ledger(spark.createDataFrame(raw, schema)).collect()
    }
    ordered = sorted(raw, key=lambda r: r[4])
    name = f"keyforge_properties.l_{uuid.uuid4().hex[:8]}"
    size = -(-len(ordered) // n_batches)
    for start in range(0, len(ordered), size):
        table = ledger.load_ledger(spark, spark.createDataFrame(ordered[start : start + size], schema), name)
    stored = {(r["accno"], r["date"], r["id"]): (r["amount"], r["loaded_at"]) for r in read_keyed(spark, table).collect()}
    assert stored == one_shot
