"""The corpus pipeline from end to end."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyforge.session import reliable_checkpoint
from keyforge.sources.tables import read_table


def test_each_stage_keeps_the_columns_and_only_known_documents(spark, odd):
    docs = read_table(spark, odd, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = reliable_checkpoint(stage(spark, docs, odd))
        assert docs.columns == columns, name
        count = docs.count()
        assert 0.8 * before < count <= before, name
        before = count


@pytest.mark.parametrize("label", [None, "und"])
def test_documents_without_a_known_label_stay(spark, label):
    texts = ["some words", "日本語", "12 %", "", None, *["more words"] * 5]
    docs = spark.createDataFrame([(i, t, label) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {r["doc_id"] for r in kept.collect()} == {0, 1, *range(5, 10)}


def test_missing_languages_are_filled_in(spark):
    english, german = "the house and the garden of the old man with his dog", "das Haus und der Garten des alten Mannes mit dem Hund"
    texts = [(english, "en"), (german, "de")] * 30 + [(english + " again", None), (german + " wieder", None), ("123", None), (None, "en")]
    docs = spark.createDataFrame([(i, f"{t} {i}" if t and t != "123" else t, lang) for i, (t, lang) in enumerate(texts)], "doc_id long, text string, lang string")
    langs = {r["doc_id"]: r["lang"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert langs == {i: lang for i, (_, lang) in enumerate(texts[:60])} | {60: "en", 61: "de"}


def test_columns_with_any_name_keep_their_values(spark, odd):
    taken = ["_id", "_key", "score", "held_out", "lang_pred", "has_letter", "fingerprint", "text_key", "_text_key", "_redacted", "n_words", "group", "_kept0"]
    docs = read_table(spark, odd, "documents")
    docs = docs.select(F.lit(7).alias("n_hit"), "*", *[F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in taken])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        done = reliable_checkpoint(stage(spark, docs, odd))
        assert done.columns == docs.columns and done.count() > 0, name
        wrong = [~F.col(c).eqNullSafe(F.concat(F.lit(c), F.col("doc_id").cast("string"))) for c in taken]
        assert done.where(reduce(lambda a, b: a | b, wrong, F.col("n_hit") != 7)).count() == 0, name


def test_pipeline_on_an_empty_table(spark, small, tmp_path):
    for name in ("documents", "benchmark"):
        rows = read_table(spark, small, name)
        (rows.limit(0) if name == "documents" else rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_pipeline_encodes_what_is_left(spark, small):
    out = corpus_pipeline.run(spark, small)
    assert out.columns == ["doc_id", "ids"]
    assert 0 < out.count() < read_table(spark, small, "documents").count()
    assert out.where("ids IS NULL OR size(ids) = 0").count() == 0
