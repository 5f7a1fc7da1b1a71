"""Language-model scores of documents, with a word-frequency baseline.

The baseline is a smoothed unigram model over words, counted over all training
documents.  Words that make up at least one in ``FREQUENT_SHARE`` of all tokens
-- so there can be no more than that many -- go to every task; the others are
joined to the documents that hold them, where no word is frequent any more.

The model proper is a causal self-attention model over subword ids
(:mod:`keyforge.llm.attention`).  It learns from all training documents: a
bounded sample of windows gives its first weights, then copies of it are trained on
all ids of groups of documents, and the copies are averaged.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from keyforge.llm.attention import (
    NEIGHBOURS,
    WINDOW,
    AttentionModel,
    Trainer,
    averaged,
    frequent_ids,
    neighbour_places,
    pack_weights,
    text_scores,
    text_windows,
    train,
)
from keyforge.llm.pieces import default_model
from keyforge.llm.texts import SLICE_ROWS, split_remainder, text_slices, with_text_columns
from keyforge.session import bucket_values, reliable_checkpoint
from keyforge.sources.tables import read_table

FOLDS, HELD_OUT_FOLD = 7, 2
FREQUENT_SHARE = 1_000_000
# Bounds of the sample that gives the model's first weights.
TRAINING_TEXTS = 3_000
TRAINING_WINDOWS = 25_000
# Step size when the first weights are trained further on all documents.
PACE = 0.002
# Ids that one copy of the model is trained on.
GROUP_IDS = 8_000_000
# Numbers in a row when vectors are summed over tasks.
SUMMED = 16
# Distinct words counted, or remembered with their ids, at a time in a task.
WORDS_HELD = 300_000


def text_tokens(text: str | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased; none for null."""
    return text.encode().lower().split() if text else []


def words_of_texts(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of :func:`text_tokens` of all texts end to end, each distinct one stored once, and the place of each word's text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, owner = split.flatten(), pc.list_parent_indices(split)
    # Blanks at either end of a text leave an empty word there.
    real = pc.greater(pc.binary_length(words), 0)
    return words.filter(real).cast(pa.binary()).dictionary_encode(), owner.filter(real).to_numpy()


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts, combined in each task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for part in text_slices(batch):
                words, _ = words_of_texts(part.column(0))
                numbers = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                for word, n in zip(words.dictionary.to_numpy(zero_copy_only=False).tolist(), numbers.tolist()):
                    seen[word] += n
                if len(seen) >= WORDS_HELD:
                    yield counted()
                    seen.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordIds:
    """Subword ids of words, by a SentencePiece model (serialised); those of recent words are remembered."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        self.first, self.end = self.library.bos_id(), self.library.eos_id()
        self.known: dict[bytes, bytes] = {}

    def codes(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as the bytes of 32-bit integers."""
        if len(self.known) > WORDS_HELD:
            self.known.clear()
        known = self.known
        new = [w for w in words if w not in known]
        encoded = self.library.encode([w.decode() for w in new], num_threads=1)
        known.update({w: array("i", ids).tobytes() for w, ids in zip(new, encoded)})
        return [known[w] for w in words]

    def encode_words(self, words: pa.DictionaryArray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``texts`` texts, given as by :func:`words_of_texts`, end to end, an end id after each, and the texts' offsets."""
        codes = [*self.codes(words.dictionary.to_numpy(zero_copy_only=False).tolist()), array("i", [self.end]).tobytes()]
        lengths = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        first = np.cumsum(lengths) - lengths
        ends = np.searchsorted(owner, np.arange(texts), side="right")
        place = np.insert(words.indices.to_numpy(), ends, len(codes) - 1)
        number = lengths[place]
        stop = np.cumsum(number)
        source = np.repeat(first[place] - stop + number, number) + np.arange(number.sum())
        return np.frombuffer(b"".join(codes), np.int32)[source], np.concatenate([[0], stop[ends + np.arange(texts)]])

    def encode(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode_words`, for lists of words."""
        words = pa.array([w for words in texts for w in words], pa.binary()).dictionary_encode()
        return self.encode_words(words, np.repeat(np.arange(len(texts)), [len(words) for words in texts]), len(texts))

    def pack(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The ids of each text as bytes, two an id where that is enough."""
        ids = ids.astype(packed_type(self.library.get_piece_size()))
        return pa.array([ids[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())


def packed_type(size: int) -> type:
    """How :meth:`WordIds.pack` stores the ids of a vocabulary of ``size`` pieces."""
    return np.uint16 if size <= 1 << 16 else np.int32


def unpack(packed: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and offsets as they were given to :meth:`WordIds.pack`."""
    texts, kind = packed.to_pylist(), np.dtype(packed_type(size))
    ids = np.frombuffer(b"".join(texts), kind).astype(np.int32)
    return ids, np.cumsum([0, *[len(t) // kind.itemsize for t in texts]])


def count_ids(words: DataFrame, texts: int, model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """How often each id occurs in the corpus that ``words`` (``word, n``) was counted from, and what stands beside it.

    The second array has a row per id, as :func:`keyforge.llm.attention.id_classes` takes it.
    """
    coder = WordIds(model)
    size = coder.library.get_piece_size()

    def total(places: Callable[[np.ndarray, np.ndarray], np.ndarray], cells: int) -> np.ndarray:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            coder, seen = WordIds(model), np.zeros(cells, np.int64)
            for batch in batches:
                encoded = coder.library.encode([w.decode() for w in batch.column(0).to_pylist()], num_threads=1)
                lengths = np.array([len(ids) for ids in encoded], np.int64)
                amounts = np.repeat(batch.column(1).to_numpy(), lengths)
                if len(amounts):
                    for at in np.atleast_2d(places(np.fromiter(chain.from_iterable(encoded), np.int64), lengths[lengths > 0])):
                        np.add.at(seen, at, amounts)
            used = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["at", "n"])

        # One row per cell at most.
        found = words.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(cells, np.int64)
        counts[found["at"].to_numpy()] = found["n"].to_numpy()
        return counts

    counts = total(lambda ids, _: ids, size).astype(float)
    counts[coder.end] += texts
    own = frequent_ids(counts)
    company = total(lambda ids, lengths: neighbour_places(own, ids, lengths), size * 2 * NEIGHBOURS)
    return counts, company.reshape(size, -1)


def text_rank() -> Column:
    """A hash by which texts are dealt to groups; it includes the document's id, or all copies of a text would be in one."""
    return F.xxhash64("doc_id", "text").alias("rank")


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``rank, ids``: the hash of each text and its packed subword ids."""

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        coder = WordIds(model)
        return lambda texts: [coder.pack(*coder.encode_words(*words_of_texts(texts), len(texts)))]

    return with_text_columns(docs.select(text_rank(), "text"), make, "ids binary").drop("text")


def train_on_all(docs: DataFrame, start: AttentionModel, ids: float, model: bytes) -> AttentionModel:
    """Train ``start`` further on every id of ``docs``, of which there are about ``ids``.

    ``docs`` has texts, or their ids as from :func:`encode_texts`.  Texts are
    dealt to groups by a hash, a copy of the model is trained on each group in
    the order of the hashes, and the copies are averaged.  Neither the groups
    nor their order depend on how the table is stored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((start.weights, start.classes))
    groups = 1 + int(ids // GROUP_IDS)
    # One partition per group.
    group = F.array(*[F.lit(v) for v in bucket_values(spark, groups)])[F.pmod("rank", F.lit(groups)).cast("int")].alias("group")

    names = [f"v{k}" for k in range(SUMMED)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, classes = shared.value
        trainer = Trainer({name: w.copy() for name, w in weights.items()}, classes, PACE)
        first, seen, windows = WordIds(model).first, np.zeros(len(classes)), 0
        for texts in (batch.column(0).slice(at, SLICE_ROWS) for batch in batches for at in range(0, batch.num_rows, SLICE_ROWS)):
            for _, inputs, targets, _ in text_windows(*unpack(texts, len(classes)), first, overlap=0):
                trainer.step(inputs, targets)
                seen += np.bincount(inputs.ravel(), minlength=len(seen))
                windows += len(inputs)
        packed = pack_weights(trainer.weights, seen, windows)
        rows = np.pad(packed, (0, -len(packed) % SUMMED)).reshape(-1, SUMMED)
        used = np.flatnonzero(rows.any(axis=1))
        for at in range(0, len(used), 10_000):
            part = used[at : at + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), *map(pa.array, np.ascontiguousarray(rows[part].T))], names=["at", *names])

    coded = docs if "ids" in docs.columns else encode_texts(docs, model)
    dealt = coded.select("rank", group, "ids").repartition(groups, "group").sortWithinPartitions("rank", "ids").select("ids")
    parts = dealt.mapInArrow(learn, ", ".join(["at long", *[f"{n} double" for n in names]]))
    # One row per SUMMED weights.
    found = parts.groupBy("at").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    size = len(pack_weights(start.weights, np.zeros(len(start.classes)), 0))
    total = np.zeros((-(-size // SUMMED), SUMMED))
    total[found["at"].to_numpy()] = np.stack([found[n].to_numpy() for n in names], axis=1)
    total = total.ravel()[:size]
    return averaged(start, total) if total[-1] else start


def fit(
    docs: DataFrame, counts: np.ndarray, company: np.ndarray, texts: int, model: bytes, coded: DataFrame | None = None
) -> AttentionModel:
    """Train the attention model on ``docs``, starting with windows of a sample spread over them by a hash of the text.

    ``coded`` spares encoding them, if they have gone through :func:`encode_texts` or the like before.
    """
    share = min(1.0, TRAINING_TEXTS / max(1, texts))
    per_text = counts.sum() / max(1, texts) / 24
    rate = min(1.0, TRAINING_WINDOWS / max(1.0, share * texts * per_text))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordIds(model)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                ids, offsets = coder.encode([text_tokens(text)])
                rng = np.random.default_rng(len(ids))
                for _, inputs, targets, _ in text_windows(ids, offsets, coder.first):
                    chosen = rng.random(len(inputs)) < rate
                    rows = np.stack([inputs[chosen], targets[chosen]], axis=1).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], names=["window"])

    rank = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    # Copies of a text share its hash, so a large group of them would be chosen as a whole.
    rows = docs.select("text").where(rank < int(1_000_000 * share) + 1).distinct()
    # Sorted, so that the model does not depend on the order in which tasks end.
    found = sorted(rows.mapInArrow(sample, "window binary").toArrow()["window"].to_pylist())
    pairs = np.frombuffer(b"".join(found), np.int32).reshape(len(found), 2, WINDOW)
    return train_on_all(docs if coded is None else coded, train(pairs[:, 0], pairs[:, 1], counts, company), counts.sum(), model)


def score_texts(docs: DataFrame, training: DataFrame | Column, model_file: str) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every document of ``docs``.

    Tokens are words and one end per text, so a null or empty text has one.
    Both scores are base-10 logarithms of the text's probability: ``base_score``
    by the smoothed frequencies of the tokens in ``training``, ``score`` by the
    attention model.  Repeated rows are scored each.  ``training`` can be a
    condition on ``docs``; its texts are then encoded only once.
    """
    spark = docs.sparkSession
    with open(model_file, "rb") as f:
        model = f.read()
    docs = docs.select("doc_id", "text", (training if isinstance(training, Column) else F.lit(False)).alias("learned"))
    apart = None if isinstance(training, Column) else training
    training = docs.where("learned") if apart is None else apart
    words = reliable_checkpoint(count_words(training))
    n_texts = training.count()
    n_words, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    train_tokens = n_words + n_texts
    # At most FREQUENT_SHARE words can pass.
    is_frequent = F.col("n") * FREQUENT_SHARE >= train_tokens
    common = words.where(is_frequent).toArrow()
    gain = dict(zip(common["word"].to_pylist(), np.log10(common["n"].to_numpy() + 1.0).tolist()))
    shared = spark.sparkContext.broadcast((gain, model))

    def make_words() -> Callable[[pa.Array], list[pa.Array]]:
        gain, pieces = shared.value
        coder = WordIds(pieces)

        def annotate(texts: pa.Array) -> list[pa.Array]:
            words, owner = words_of_texts(texts)
            distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
            gains = np.array([gain.get(w, np.nan) for w in distinct], float)[words.indices.to_numpy()]
            rare = np.isnan(gains)
            total = lambda owner, weights=None: np.bincount(owner, weights, minlength=len(texts))
            ends = np.cumsum([0, *total(owner[rare])]).astype(np.int32)
            return [
                pa.array(total(owner) + 1, pa.int64()),
                pa.array(total(owner[~rare], gains[~rare]), pa.float64()),
                pa.ListArray.from_arrays(ends, words.dictionary.take(words.indices.filter(pa.array(rare)))),
                coder.pack(*coder.encode_words(words, owner, len(texts))),
            ]

        return annotate

    fields = "n_tokens long, common_gain double, rare array<binary>, ids binary"
    coded = reliable_checkpoint(
        with_text_columns(docs.select("doc_id", "learned", text_rank(), "text"), make_words, fields)
        .drop("text")
        .withColumn("row", F.monotonically_increasing_id())
    )
    counts, company = count_ids(words, n_texts, model)
    learned = coded.where("learned").select("rank", "ids") if apart is None else None
    trained = spark.sparkContext.broadcast((fit(training, counts, company, n_texts, model, learned), WordIds(model).first))

    def make_scores() -> Callable[[pa.Array], list[pa.Array]]:
        attention, first = trained.value
        return lambda ids: [pa.array(text_scores(attention, *unpack(ids, len(attention.classes)), first))]

    scored = reliable_checkpoint(
        with_text_columns(
            coded.select("row", "doc_id", "n_tokens", "common_gain", F.size("rare").alias("n_outside"), "ids"), make_scores, "score double", ["ids"]
        ).drop("ids")
    )
    # A word never seen in training adds nothing here, so an inner join is enough.
    rare = (
        coded.select("row", F.explode("rare").alias("word"))
        .join(words.where(~is_frequent), "word")
        .groupBy("row")
        .agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_gain"), F.count(F.lit(1)).alias("n_rare"))
    )
    end_gain = float(np.log10(n_texts + 1.0))
    smoothed = float(np.log10(train_tokens + (n_distinct + 1 if n_texts else 0) + 1.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - 1 - F.col("n_outside") + F.coalesce("n_rare", F.lit(0)) + int(n_texts > 0)).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("common_gain") + F.coalesce("rare_gain", F.lit(0.0)) + end_gain - F.col("n_tokens") * smoothed).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Language-model scores of every document; one seventh, by a checksum of the id, is held out from training."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    fold = split_remainder("doc_id", FOLDS)
    scores = score_texts(docs, fold != HELD_OUT_FOLD, default_model())
    return scores.withColumn("held_out", F.coalesce(fold == HELD_OUT_FOLD, F.lit(False)))
