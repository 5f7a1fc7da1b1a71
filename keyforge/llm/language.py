"""Language identification in two steps: the family, then the language within it.

Texts are described by the frequencies of their hashed byte trigrams, upper and
lower case alike and everything between words taken as one blank.  One linear
support vector machine per family, each trained against all others, picks the
family; one machine for each pair of languages of that family then votes for
the language.

The machines are trained on a sample whose size is bounded by a parameter;
every text is classified whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyforge.llm.linear import train_svm
from keyforge.llm.texts import BLANK, letter_bytes, split_remainder, with_own_names, with_text_columns
from keyforge.sources.tables import read_table

UNKNOWN = "und"
HELD_OUT_FOLDS = 5
# Bounds of the training sample: texts of one language, and texts in total.
TEXTS_PER_LANGUAGE = 400
TRAINING_TEXTS = 8_000
# Hashed trigrams are counted in 2**BUCKET_BITS buckets.
BUCKET_BITS = 13

# Languages by family, as ISO 639-1 codes; any other value is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "bg", "mk", "sr", "hr", "sl", "cs", "sk", "pl"),
    "indo-aryan": ("hi", "mr", "ne", "bn", "ur", "pa", "gu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "uralic": ("fi", "et", "hu"),
}


def family_of(lang: str) -> str:
    """The family of a language code."""
    return next((name for name, members in FAMILIES.items() if lang in members), f"only {lang}")


def _trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each trigram of a run of texts, the texts' first and end positions in it, and which have ASCII letters."""
    spread, starts, ends = letter_bytes(texts)
    codes = (spread[:-2] * np.uint32(0x9E3779B1)) ^ (spread[1:-1] * np.uint32(0x85EBCA6B)) ^ (spread[2:] * np.uint32(0xC2B2AE35))
    codes = (codes * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKET_BITS)
    # Runs of blanks say nothing about the language.
    codes[(spread[:-2] == BLANK) & (spread[1:-1] == BLANK)] = 1 << BUCKET_BITS
    letters = np.concatenate([[0], np.cumsum((spread >= 97) & (spread < 123))])
    return codes, starts, ends, letters[ends] > letters[starts]


def _frequencies(texts: pa.Array) -> np.ndarray:
    """One row of trigram frequencies per text, scaled to length 1."""
    codes, starts, ends, _ = _trigram_buckets(texts)
    counts = np.stack([np.bincount(codes[a:b], minlength=(1 << BUCKET_BITS) + 1)[:-1] for a, b in zip(starts, ends)])
    return (counts / np.maximum(1e-9, np.linalg.norm(counts, axis=1, keepdims=True))).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Trained weights: one column per machine, one row per bucket and the bias last."""

    languages: tuple[str, ...]
    families: tuple[str, ...]
    pairs: tuple[tuple[str, str], ...]
    weights: np.ndarray


def train(features: np.ndarray, langs: np.ndarray) -> LanguageModel:
    """Fit the family machines and the machines between languages of one family."""
    languages = tuple(sorted(set(langs.tolist())))
    families = tuple(sorted({family_of(lang) for lang in languages}))
    kin = np.array([family_of(lang) for lang in langs.tolist()])
    machines = [train_svm(features, kin == family) for family in families]
    pairs = tuple(p for p in combinations(languages, 2) if family_of(p[0]) == family_of(p[1]))
    for first, second in pairs:
        either = (langs == first) | (langs == second)
        machines.append(train_svm(features[either], langs[either] == first))
    return LanguageModel(languages, families, pairs, np.stack(machines, axis=1).astype(np.float32))


def predict(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and score (0 to 1) of each text; ``und`` and 0 for a text without a letter."""
    codes, starts, ends, lettered = _trigram_buckets(texts)
    n = len(texts)
    # Scores are linear in the counts, so weights are summed over the trigrams directly.
    padded = np.concatenate([model.weights[:-1], np.zeros((1, model.weights.shape[1]), np.float32)])
    margins = np.empty((n, model.weights.shape[1]))
    norms = np.empty(n)
    for i, (a, b) in enumerate(zip(starts, ends)):
        counts = np.bincount(codes[a:b], minlength=(1 << BUCKET_BITS) + 1)
        counts[-1] = 0
        norms[i] = max(1e-9, np.sqrt(np.dot(counts, counts)))
        margins[i] = counts @ padded
    margins = margins / norms[:, None] + model.weights[-1]
    langs, scores = [], np.zeros(n)
    for i in range(n):
        if not lettered[i] and not any(c.isalpha() for c in texts[i].as_py() or ""):
            langs.append(UNKNOWN)
            continue
        best = int(np.argmax(margins[i, : len(model.families)]))
        votes = {lang: (0, 0.0) for lang in model.languages if family_of(lang) == model.families[best]}
        for j, (first, second) in enumerate(model.pairs, len(model.families)):
            if first in votes:
                winner, margin = (first, margins[i, j]) if margins[i, j] >= 0 else (second, -margins[i, j])
                votes[winner] = (votes[winner][0] + 1, votes[winner][1] + margin)
        lang = max(votes, key=lambda x: (votes[x], x))
        # The least sure of the steps that led here.
        doubt = margins[i, best] if len(model.families) > 1 else np.inf
        doubt = min(doubt, votes[lang][1] / votes[lang][0]) if votes[lang][0] else doubt
        langs.append(lang)
        scores[i] = 1 / (1 + np.exp(-np.clip(4 * doubt, -50, 50)))
    return langs, scores


def fit(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, training_texts: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Train on a sample of ``labelled`` (``text, lang``) spread over each language's distinct texts by a hash.

    Rows without text or language are ignored.  Only feature vectors of fixed
    size reach the driver: about ``texts_per_language`` for a language, fewer if
    ``training_texts`` in all would be exceeded.  None when there is no row.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return None
    each = max(1, min(texts_per_language, training_texts // len(sizes)))
    rank = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    chosen = F.lit(False)
    for lang, size in sizes.items():
        chosen = chosen | ((F.col("lang") == lang) & (rank < int(1_000_000 * min(1.0, each / size)) + 1))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                vectors = _frequencies(part.column(0))
                used = [np.flatnonzero(v).astype(np.uint16) for v in vectors]
                places = pa.array([u.tobytes() for u in used], pa.binary())
                weights = pa.array([v[u].tobytes() for v, u in zip(vectors, used)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(1), places, weights], names=["lang", "places", "weights"])

    # Copies of a text share its hash, so a large group of them would be chosen as a whole.
    sample = rows.where(chosen).distinct().mapInArrow(describe, "lang string, places binary, weights binary").toArrow()
    return train(*_in_order(sample)) if sample.num_rows else None


def _in_order(sample: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Features and languages of a sample whose vectors only list what is not 0, in an order that depends on nothing else."""
    langs = np.array(sample["lang"].to_pylist(), dtype=object)
    features = np.zeros((len(langs), 1 << BUCKET_BITS), np.float32)
    for row, places, weights in zip(features, sample["places"], sample["weights"]):
        row[np.frombuffer(places.as_buffer(), np.uint16)] = np.frombuffer(weights.as_buffer(), np.float32)
    by_features = np.argsort(features.view(f"V{features.strides[0]}").ravel(), kind="stable")
    order = by_features[np.argsort(langs[by_features], kind="stable")]
    return features[order], langs[order]


def with_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` plus ``lang_pred``, ``score`` and ``has_letter``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when there was nothing to learn from.  ``und`` can also be a label that
    was learnt; ``has_letter`` alone tells which texts are in no language.
    """

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        def annotate(texts: pa.Array) -> list[pa.Array]:
            langs, scores = predict(model, texts) if model else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
            return [pa.array(langs, pa.string()), pa.array(scores, pa.float64())]

        return annotate

    found = with_text_columns(docs, make, "lang_pred string, score double")
    return found.withColumn("has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))


def identify(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``held_out``, ``lang_pred``, ``score`` and ``has_letter``, learnt from its own labelled rows.

    One fifth of the documents, by a checksum of the id, is held out from
    training.  A document without an id is neither learnt from nor held out.
    """
    fold = split_remainder("doc_id", HELD_OUT_FOLDS)
    model = fit(docs.where(fold != 0))
    return with_language(docs, model).withColumn("held_out", F.coalesce(fold == 0, F.lit(False)))


def keep_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that are in no language, and with missing values of ``lang`` filled in.

    A text without a letter, or null, is in no language.  A missing language is
    the predicted one; it stays missing when no document has any to learn from.
    """

    def keep(rows: DataFrame) -> DataFrame:
        known = F.coalesce("lang", F.nullif(F.col("lang_pred"), F.lit(UNKNOWN)))
        return identify(rows).where("has_letter").withColumn("lang", known)

    return with_own_names(docs, ["doc_id", "text", "lang"], keep)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document: ``doc_id, held_out, lang_pred, score``.

    A very long text is read whole, in memory of a multiple of its size.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    return identify(docs).select("doc_id", "held_out", "lang_pred", "score")
