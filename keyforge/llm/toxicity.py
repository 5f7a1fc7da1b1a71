"""Toxicity scores from a bag of subwords.

Every word is taken apart into its character n-grams, word ends included, and
every n-gram bucket has an embedding.  The embeddings of a text are averaged and
go through a linear softmax; embeddings and softmax are trained together.  A
misspelt word keeps most n-grams of the right one and so most of its vector.

Training uses a bounded sample of labelled documents; every text is scored
whole.  For scoring, each bucket's embedding is multiplied with the softmax
weights once, so a text's score is a mean over one number per n-gram.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyforge.llm.texts import BLANK, letter_bytes, split_remainder, with_text_columns
from keyforge.sources.tables import read_table

HELD_OUT_FOLDS = 5
# Bound of the training sample, half of it for each label as far as there are rows.
TRAINING_TEXTS = 5_000
NGRAMS = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 8
# Buckets in fewer training texts keep no embedding: they could only be learnt by heart.
MIN_TEXTS = 5


def subword_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of a run of texts, text by text, and the ``n + 1`` offsets between texts."""
    letters, starts, ends = letter_bytes(texts)
    n = len(letters)
    blank = letters == BLANK
    owner = np.repeat(np.arange(len(texts)), ends - starts + 2)
    buckets, owners = [], []
    code, inside = np.zeros(n, np.uint32), np.ones(n, bool)
    for length in range(1, max(NGRAMS) + 1):
        # Extend every n-gram by one byte.  Only its first and last may be blank.
        reach = n - length + 1
        code = (code[:reach] ^ letters[length - 1 :]) * np.uint32(0x9E3779B1)
        code ^= code >> np.uint32(15)
        inside = inside[:reach]
        if length > 2:
            inside = inside & ~blank[length - 2 : length - 2 + reach]
        if length in NGRAMS:
            at = np.flatnonzero(inside)
            buckets.append((code[at] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS))
            owners.append(owner[at])
    owners, buckets = np.concatenate(owners), np.concatenate(buckets)
    order = np.argsort(owners, kind="stable")
    return buckets[order], np.searchsorted(owners[order], np.arange(len(texts) + 1))


@dataclass(frozen=True)
class ToxicityModel:
    """``gain``: what one n-gram of each bucket adds to the mean; ``bias`` is added to the mean."""

    gain: np.ndarray
    bias: float


def train(
    buckets: np.ndarray, shares: np.ndarray, offsets: np.ndarray, toxic: np.ndarray, weight: np.ndarray, rounds: int = 100
) -> ToxicityModel:
    """Train embeddings and softmax together on texts given as bucket shares.

    Text ``i`` has ``buckets[offsets[i]:offsets[i + 1]]`` with their shares of
    all its n-grams, and counts ``weight[i]`` times.
    """
    n, size = len(toxic), 1 << BUCKET_BITS
    texts_with = np.bincount(buckets, minlength=size)
    used = np.flatnonzero(texts_with >= MIN_TEXTS)
    kept = (texts_with >= MIN_TEXTS)[buckets]
    owner = np.repeat(np.arange(n), np.diff(offsets))[kept]
    place = np.zeros(size, np.int64)
    place[used] = np.arange(len(used))
    buckets, shares = place[buckets[kept]], shares[kept]
    # An n-gram's embedding is scaled down by the root of its frequency, or the
    # common ones would drown a rare word that settles the matter.
    frequency = np.bincount(buckets, shares, minlength=len(used)) / n
    scale = (1 / np.sqrt(frequency + 1e-5)).astype(np.float32)
    amounts = shares * scale[buckets]
    rng = np.random.default_rng(7)
    params = [rng.normal(0, 0.1, shape).astype(np.float32) for shape in ((len(used), DIMENSIONS), (DIMENSIONS, 2))]
    params.append(np.zeros(2, np.float32))
    mean, square = [np.zeros_like(p) for p in params], [0.0] * len(params)
    weight = weight / weight.sum()
    for step in range(1, rounds + 1):
        embedding, softmax, bias = params
        # With two classes only the difference of their logits matters, and
        # multiplying it into the embeddings before averaging changes nothing.
        lean = softmax[:, 1] - softmax[:, 0]
        logit = np.bincount(owner, (embedding @ lean)[buckets] * amounts, minlength=n) + bias[1] - bias[0]
        error = (weight * (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - toxic)).astype(np.float32)
        blame = np.bincount(buckets, error[owner] * amounts, minlength=len(used)).astype(np.float32)
        pull = embedding.T @ blame
        slopes = [np.outer(blame, lean), np.stack([-pull, pull], axis=1), np.array([-error.sum(), error.sum()])]
        for i, slope in enumerate(slopes):
            # Momentum with one step size for the whole array: rare buckets get no longer steps than common ones.
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.99 * square[i] + 0.01 * float((slope**2).mean())
            params[i] = params[i] - 0.01 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-12)
    embedding, softmax, bias = params
    gain = np.zeros(size, np.float32)
    gain[used] = scale * (embedding @ (softmax[:, 1] - softmax[:, 0]))
    return ToxicityModel(gain, float(bias[1] - bias[0]))


def score(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Probability (0 to 1) that each text is toxic.

    A text without letters, or null, is scored by the bias alone.
    """
    buckets, offsets = subword_buckets(texts)
    sums = np.concatenate([[0.0], np.cumsum(model.gain[buckets], dtype=np.float64)])
    means = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(1, np.diff(offsets))
    return 1 / (1 + np.exp(-np.clip(means + model.bias, -50, 50)))


def fit(docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> ToxicityModel | None:
    """Train on a bounded sample of the documents that ``labels`` (``doc_id, toxic``) marks.

    The sample is spread over each label's documents by a hash of the id, and
    each text weighs as many as it stands for.  An id labelled both ways counts
    as toxic.  None when there is no labelled text.
    """
    marked = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if not sizes:
        return None
    share = {label: min(1.0, training_texts / 2 / size) for label, size in sizes.items()}
    chosen_share = F.when(F.col("toxic"), share.get(True, 1.0)).otherwise(share.get(False, 1.0))
    # About ``training_texts`` rows of an id and a label, so safe to send to every task.
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * chosen_share)
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                buckets, offsets = subword_buckets(part.column(0))
                found = [np.unique(buckets[a:b], return_counts=True) for a, b in zip(offsets, offsets[1:])]
                ids = [u.astype(np.int32).tobytes() for u, _ in found]
                shares = [(c / max(1, c.sum())).astype(np.float32).tobytes() for _, c in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), pa.array(ids, pa.binary()), pa.array(shares, pa.binary())], names=["toxic", "buckets", "shares"]
                )

    sample = rows.mapInArrow(describe, "toxic boolean, buckets binary, shares binary").toArrow()
    if not sample.num_rows:
        return None
    # Sorted, so that the model does not depend on the order in which tasks end.
    sample = sample.sort_by([("buckets", "ascending"), ("toxic", "ascending")])
    toxic = np.array(sample["toxic"].to_pylist())
    # The values of a binary column stand end to end in one buffer.
    _, ends, ids = sample["buckets"].combine_chunks().buffers()
    offsets = np.frombuffer(ends, np.int32)[: len(toxic) + 1] // 4
    buckets = np.frombuffer(ids, np.int32)[: offsets[-1]].copy()
    shares = np.frombuffer(sample["shares"].combine_chunks().buffers()[2], np.float32)[: offsets[-1]].copy()
    del sample, ids
    weight = np.where(toxic, 1 / share.get(True, 1.0), 1 / share.get(False, 1.0))
    return train(buckets, shares, offsets, toxic, weight)


def with_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` plus ``score``; 0 for every text when there was nothing to learn from."""

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        return lambda texts: [pa.array(score(model, texts) if model else np.zeros(len(texts)), pa.float64())]

    return with_text_columns(docs, make, "score double")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score``, and ``predicted`` (1 from a score of 0.5 on).

    One fifth of the documents, by a checksum of the id, is held out from training.
    A very long text is scored whole and by itself, in memory of a multiple of its size.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    fold = split_remainder("doc_id", HELD_OUT_FOLDS)
    model = fit(docs, read_table(spark, base, "labels").where(fold != 0))
    return with_toxicity(docs, model).select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
