"""Quality scores of texts by quadratic discriminant analysis.

A text is described by a few statistics -- how long its words and lines are, which
share of it is letters, capitals or symbols, how much of it repeats -- on scales
on which they are roughly normally distributed.  Each label's texts are then one
normal distribution, and a text belongs to the label under which it is likelier.

The distributions come from sums over all labelled texts, which every task adds
up for its own rows.  A label's covariances are shrunk towards those of all
texts together and towards none at all, so few texts or a statistic that never
varies do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyforge.llm.texts import split_remainder, text_slices
from keyforge.session import reliable_checkpoint
from keyforge.sources.tables import read_table

FOLDS, HELD_OUT_FOLD = 3, 1
# Least weight of the covariances of all texts, and of variances alone, in those of a label.
POOLED, DIAGONAL = 0.05, 0.05
# Added to every variance.
FLOOR = 1e-3

_LETTERS = bytes(c for c in range(256) if c >= 128 or chr(c).isalpha())
_CAPITALS, _DIGITS, _ENDINGS, _BLANKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?", b" \t\n\v\f\r"
_OTHER = bytes(c for c in range(256) if bytes([c]) not in _LETTERS + _DIGITS + _ENDINGS + _BLANKS)
STATISTICS = (
    "words", "word_length", "capitals", "digits", "endings", "symbols", "distinct_words", "repeated_lines", "line_length", "doubled_words",
)


def _log_share(part: int, whole: int, usual: int) -> float:
    """Logarithm of a share, to which a whole much smaller than ``usual`` adds little: one of few items says less than one of ten of many."""
    return float(np.log(part / (whole + usual) + 0.01))


def text_statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of a text; those of null are those of an empty text."""
    raw = (text or "").encode()
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line.strip()]
    size = sum(map(len, words))
    count = lambda chars: len(raw) - len(raw.translate(None, chars))
    return [
        float(np.log1p(len(words))),
        float(np.log1p((size + 25) / (len(words) + 5))),
        _log_share(count(_CAPITALS), size, 30),
        _log_share(count(_DIGITS), size, 30),
        _log_share(count(_ENDINGS), size, 30),
        _log_share(count(_OTHER), size, 30),
        # Long texts repeat more words; against a power of their number the share hardly depends on it.
        float(np.log((1 + len(set(words))) / (1 + len(words)) ** 0.75)),
        _log_share(len(lines) - len(set(lines)), len(lines), 5),
        float(np.log1p(len(raw) / max(1, len(lines)))),
        _log_share(sum(map(bytes.__eq__, words, words[1:])), len(words), 10),
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every row of ``docs``."""
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("statistics array<double>").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch)):
            found = [text_statistics(text.as_py()) for text in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(pa.float64()))], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


@dataclass(frozen=True)
class Discriminant:
    """Per label (0, then 1): mean, Cholesky factor of the covariances, and the constant of the log-density."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability (0 to 1) of label 1 for each row of statistics."""
        density = []
        for mean, factor, offset in zip(self.means, self.factors, self.offsets):
            # The squared Mahalanobis distance, without inverting the covariances.
            distance = (np.linalg.solve(factor, (rows - mean).T) ** 2).sum(axis=0)
            density.append(offset - distance / 2)
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def discriminant(counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> Discriminant:
    """The model of two labels, from their numbers of rows, sums of rows and sums of rows' outer products.

    A label without rows is taken to look like all rows together.
    """
    size = sums.shape[1]
    middle = sums.sum(axis=0) / counts.sum()
    means = np.where(counts[:, None] > 0, sums / np.maximum(1, counts)[:, None], middle)
    scatter = [p - n * np.outer(m, m) for n, m, p in zip(counts, means, products)]
    pooled = sum(scatter) / counts.sum()
    factors, offsets = [], []
    for n, own in zip(counts, scatter):
        # The fewer rows, the more a label leans on the others.
        lean = POOLED + (1 - POOLED) * size / (size + n)
        mixed = (1 - lean) * own / max(1, n) + lean * pooled
        mixed = (1 - DIAGONAL) * mixed + DIAGONAL * np.diag(np.diag(mixed)) + FLOOR * np.eye(size)
        factor = np.linalg.cholesky(mixed)
        factors.append(factor)
        offsets.append(np.log((n + 1) / (counts.sum() + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.stack(factors), np.array(offsets))


def fit(statistics: DataFrame, labels: DataFrame) -> Discriminant | None:
    """Fit to all documents that ``labels`` (``doc_id, quality``) marks; None when there is none.

    An id labelled both ways counts as label 0.  Repeated documents count each.
    """
    marked = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") > 0).cast("int").alias("label"))
    size = len(STATISTICS)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            rows, label = batch.column(0).flatten().to_numpy().reshape(-1, size), batch.column(1).to_numpy()
            for k in (0, 1):
                own = rows[label == k]
                total[k] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "value"])

    sums = statistics.join(marked, "doc_id").select("statistics", "label").mapInArrow(add_up, "at long, value double")
    # One row per number of the model.
    added = sums.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toArrow()
    if not added.num_rows or not any(added["value"].to_pylist()):
        return None
    found = added["value"].to_numpy().reshape(2, -1)
    return discriminant(found[:, 0], found[:, 1 : size + 1], found[:, size + 1 :].reshape(2, size, size))


def with_quality(statistics: DataFrame, model: Discriminant | None) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``statistics``; 0.5 for all when there was nothing to learn from."""
    schema = StructType([statistics.schema["doc_id"], *StructType.fromDDL("score double").fields])
    shared = statistics.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(-1, len(STATISTICS))
            scores = model.score(rows) if model else np.full(len(rows), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=schema.names)

    return statistics.select("doc_id", "statistics").mapInArrow(run, schema)


def document_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score``, and ``predicted`` (1 from a score of 0.5 on).

    Every text is read once and whole, however long; null counts as empty, and an
    empty text is scored like any other.  One third of the documents, by a
    checksum of the id, is held out from training.
    """
    statistics = reliable_checkpoint(with_statistics(read_table(spark, base, "documents")))
    fold = split_remainder("doc_id", FOLDS)
    model = fit(statistics, read_table(spark, base, "labels").where(fold != HELD_OUT_FOLD))
    return with_quality(statistics, model).select(
        "doc_id",
        F.coalesce(fold == HELD_OUT_FOLD, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
