"""Quality scores by discriminant analysis, on texts that the tests make up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from keyforge.llm import discriminant

SYLLABLES = ["ka", "lo", "mi", "ter", "un", "sha", "ben", "dor", "eg", "ri"]
LABELS = "doc_id long, quality int, score string"


def text(i: int, good: bool) -> str:
    """Invented prose; bad texts have symbols behind their words, shout or repeat themselves."""
    rng = random.Random(i)
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(15, 300))]
    if not good:
        words = [[w + "##" for w in words], [w.upper() + "!!" for w in words], [words[0]] * len(words)][i % 3]
    return " ".join(w + (".\n" if j % 9 == 8 else "") for j, w in enumerate(words))


def test_density_equals_the_textbook_formula():
    rng = np.random.default_rng(1)
    size = 4
    rows = [rng.normal(k, 1 + k, (n, size)) @ rng.normal(0, 1, (size, size)) for k, n in ((0, 50), (1, 90))]
    counts = np.array([50.0, 90.0])
    model = discriminant.discriminant(counts, np.stack([r.sum(axis=0) for r in rows]), np.stack([r.T @ r for r in rows]))
    pooled = sum(np.cov(r.T, bias=True) * len(r) for r in rows) / 140
    density, probe = [], np.concatenate(rows)
    for r in rows:
        lean = discriminant.POOLED + (1 - discriminant.POOLED) * size / (size + len(r))
        mixed = (1 - lean) * np.cov(r.T, bias=True) + lean * pooled
        mixed = (1 - discriminant.DIAGONAL) * mixed + discriminant.DIAGONAL * np.diag(np.diag(mixed)) + discriminant.FLOOR * np.eye(size)
        apart = probe - r.mean(axis=0)
        distance = np.einsum("ij,jk,ik->i", apart, np.linalg.inv(mixed), apart)
        density.append(np.log((len(r) + 1) / 142) - np.linalg.slogdet(mixed)[1] / 2 - distance / 2)
    assert np.allclose(model.score(probe), 1 / (1 + np.exp(density[0] - density[1])))


def test_held_out_documents_are_told_apart(spark, tmp_path):
    rows = [(i, text(i, i % 4 > 0), "taken", "taken") for i in range(600)]
    odd = [(1000, None, None, None), (1001, "", None, None), (1002, " \n ", None, None), (1003, "long " * 100_000, None, None), (None, "no id", None, None)]
    spark.createDataFrame([*rows, *odd, rows[0]], "doc_id long, text string, statistics string, score string").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i % 4 > 0), None) for i in range(600)] + [(None, 1, None), (1000, None, None), (4, 1, None), (1001, 1, None)]
    spark.createDataFrame(labels, LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    found = discriminant.document_quality_scores(spark, str(tmp_path)).collect()
    assert len(found) == 606 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found)
    held_out = [r for r in found if r["held_out"] and r["doc_id"] < 600]
    assert len(held_out) > 150
    assert sum(r["predicted"] == (r["doc_id"] % 4 > 0) for r in held_out) / len(held_out) > 0.97


@pytest.mark.parametrize("labels", [[], [(1, 1, None), (2, 1, None)], [(1, None, None)]], ids=["no labels", "one label", "only null labels"])
def test_little_to_learn_from(spark, labels):
    docs = spark.createDataFrame([(i, text(i, True)) for i in range(5)], "doc_id long, text string")
    statistics = discriminant.with_statistics(docs)
    model = discriminant.fit(statistics, spark.createDataFrame(labels, LABELS))
    scores = [r["score"] for r in discriminant.with_quality(statistics, model).collect()]
    assert len(scores) == 5 and all(s >= 0.5 for s in scores)
    assert discriminant.with_quality(statistics.limit(0), model).count() == 0
    assert discriminant.fit(statistics.limit(0), spark.createDataFrame(labels, LABELS)) is None
