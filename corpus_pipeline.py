"""From raw documents to training ids, in five stages.

Each stage is a function of ``(spark, docs, base_dir)`` that works on all
documents its predecessor kept.  Its result is written as Parquet and read
again as the next stage's input, so a lost executor repeats one stage's tasks
at most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyforge.llm import contamination, language, pieces, secrets, simhash
from keyforge.session import reliable_checkpoint
from keyforge.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop texts that are in no language, and fill in the language of documents that come without one."""
    return language.keep_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents contaminated by passages of the ``benchmark`` table."""
    return contamination.drop_contaminated(docs, read_table(spark, base, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secrets.redact_secrets(docs, pieces.default_model())


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Encode the texts: ``doc_id`` and the subword ``ids``."""
    return pieces.encode_texts(docs.select("doc_id", "text"), pieces.default_model()).select("doc_id", "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_copies", drop_benchmark_copies),
    ("secrets", hide_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``base``."""
    docs = read_table(spark, base, "documents")
    for _, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, base))
    return docs
