"""Ranked search against a plain scoring of every document, on texts that the tests make up."""

from __future__ import annotations

import math
import random
import re

import pytest

from keyforge.llm import search

DOCS = "doc_id long, text string, lang string, item_id string, rank string, score string, n int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs: list[tuple], items: list[tuple], results: int) -> list[tuple]:
    held = [(row[0], terms(row[1])) for row in docs]
    n_docs, n_terms = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    queries: dict = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted in queries.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in held) + 1))) for t in wanted}
        scored = []
        for doc_id, words in held:
            norm = 50 + 50 * len(words) * n_docs // max(1, n_terms)
            score = sum(w * (10**9 * words.count(t) // (1000 * words.count(t) + 20 * norm)) for t, w in weight.items() if t in words)
            if score:
                scored.append((-score, doc_id is not None, doc_id or 0, tuple(sorted(wanted & set(words)))))
        best = sorted(scored)[:results]
        out += [(item, i + 1, doc_id if known else None, -score, matched) for i, (score, known, doc_id, matched) in enumerate(best)]
    return sorted(out, key=repr)


def invented_documents(n: int) -> list[tuple]:
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Ünï", "İ", "日本"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=rng.choice([1, 5, 40, 300]))) for _ in range(n)]
    texts += ["W1,w2;W3_w4\x00w5", None, "", " ... ", "w9 " * 50_000, texts[0], texts[0]]
    rows = [(i * 3, text, "en", "taken", "taken", "taken", 1) for i, text in enumerate(texts)]
    return [*rows, rows[1], (None, texts[2], None, None, None, None, None), (3, "w1 w50 other", None, None, None, None, None)]


ITEMS = [
    (1, "w1 W1 w50, w59"),
    (2, " ".join(f"w{i}" for i in range(60)) + " ünï Ünï 日本 unknown"),
    (3, None),
    (4, "nowhere"),
    (5, "w3"),
    (5, "w58"),
    (None, "w7"),
]


@pytest.mark.parametrize("results", [3, 50, 10_000])
def test_results_equal_those_of_scoring_every_document(spark, monkeypatch, results):
    rows = invented_documents(400)
    # Small blocks, so that documents meet places that earlier ones took.
    monkeypatch.setattr(search, "BLOCK_DOCS", 37)
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    got = search.search(docs, spark.createDataFrame(ITEMS, "item_id long, text string"), results).collect()
    assert sorted(((*r[:4], tuple(sorted(r["matched"]))) for r in got), key=repr) == plain_search(rows, ITEMS, results)


def test_queries_in_several_packs(spark, monkeypatch):
    rows = invented_documents(50)
    monkeypatch.setattr(search, "PACK_CHARS", 100)
    got = search.search(spark.createDataFrame(rows, DOCS), spark.createDataFrame(ITEMS, "item_id long, text string"), 5).collect()
    assert sorted(((*r[:4], tuple(sorted(r["matched"]))) for r in got), key=repr) == plain_search(rows, ITEMS, 5)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame(invented_documents(3), DOCS), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0
    assert search.search(spark.createDataFrame([(1, None)], "doc_id long, text string"), items).count() == 0
