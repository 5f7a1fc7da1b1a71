"""Removing passages that already stand in an earlier document.

A word is removed when it lies in a window of consecutive words that also
starts in a document with a smaller id.

Each window is led by its *anchor*, the few words in it with the smallest hash.
Word sequences that are common in the corpus only lead a window when it has no
other, so a phrase that stands in a third of all documents, each time between
other words, does not bring them all to one place.  Equal windows have equal anchors, so documents are cut into segments -- runs of
windows with one anchor -- and segments are brought together by anchor.  Each
shard builds a compressed full-text index over its segments, searches it
backwards for their windows, and reports those whose earliest document is
another one.  Work grows with the text, not with the number of document pairs.

Before anything is sent, equal segments within a task are reduced to that of the
smallest document id; the others are settled by it.  A passage copied into a
third of all documents thus costs one segment per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyforge.llm.fm_index import FMIndex
from keyforge.llm.rolling import STEP, RollingHash, repeated
from keyforge.llm.texts import SLICE_ROWS, with_text_columns
from keyforge.session import reliable_checkpoint
from keyforge.sources.tables import read_table

WINDOW_WORDS = 13
ANCHOR_WORDS = 2
# An anchor is common when it makes up at least one in COMMON_SHARE of all word sequences of its length.
COMMON_SHARE = 10_000
# Anchors are counted in 2**COUNT_BITS buckets.
COUNT_BITS = 20
# Bytes of texts cut and sent at a time, and bytes hashed at a time.
BYTES_AT_ONCE = 8_000_000
BYTES_HASHED = 1_000_000
# Shards per shuffle partition.  A shard is indexed at a time, so more of them take less memory.
SHARDS_PER_PARTITION = 4
_SPAN = "doc_id long, text_key int, start int, end int"
_PLACE = np.uint64((1 << 32) - 1)
_NO_ID = np.iinfo(np.int64).max


def _slices(texts: list[bytes], size: int) -> Iterator[tuple[int, int, int]]:
    """Ranges of texts with about ``size`` bytes each, and where each starts in the texts joined by single characters."""
    begin, held, at = 0, 0, 0
    for i, text in enumerate(texts):
        held += len(text) + 1
        if held >= size or i + 1 == len(texts):
            yield begin, i + 1, at
            begin, held, at = i + 1, 0, at + held


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of texts in which single blanks part them, each word's text, and its start and end byte.

    Bytes are counted over the texts joined by single characters.
    """
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int32))]
    for a, b, at in _slices(texts, BYTES_HASHED):
        raw = np.frombuffer(b"\n".join(texts[a:b]) + b"\n", np.uint8)
        ends = np.flatnonzero((raw == 32) | (raw == 10))
        starts = np.concatenate([[0], ends[:-1] + 1])
        owner = np.cumsum(raw[ends] == 10) - (raw[ends] == 10)
        real = ends > starts
        starts, ends, owner = starts[real], ends[real], owner[real]
        found.append((RollingHash(raw)(starts, ends), *[(x + y).astype(np.int32) for x, y in ((owner, a), (starts, at), (ends, at))]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on, put together from those of halves."""
    codes, reached = words, 1
    while reached < length:
        shift = min(reached, length - reached)
        codes = codes[: max(0, len(codes) - shift)] * np.uint64(pow(int(STEP), shift, 1 << 64)) + codes[shift:]
        codes, reached = codes ^ (codes >> np.uint64(31)), reached + shift
    return codes


def _plain_words(texts: pa.Array) -> list[bytes]:
    """The words of each text, parted by single blanks."""
    return [b" ".join(t.encode().split()) if t else b"" for t in texts.to_pylist()]


def common_anchors(texts: DataFrame, common_share: int = COMMON_SHARE) -> np.ndarray:
    """Which buckets of anchors are common in all of ``texts`` (one column ``text``).

    A task only reports buckets with half the share looked for.  A bucket with
    the whole share has at least half of it in such tasks, so none is missed and
    no more than ``2 * common_share`` are found, however many tasks there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                words = _word_hashes(_plain_words(batch.column(0).slice(start, SLICE_ROWS)))[0]
                buckets = _window_hashes(words, ANCHOR_WORDS) >> np.uint64(64 - COUNT_BITS)
                np.add.at(seen, buckets.astype(np.int64), 1)
        many = np.flatnonzero(seen * 2 * common_share > seen.sum())
        # The total goes along as bucket -1.
        yield pa.RecordBatch.from_arrays([pa.array(np.append(many, -1)), pa.array(np.append(seen[many], seen.sum()))], names=["bucket", "n"])

    counts = reliable_checkpoint(texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")))
    total = counts.where("bucket = -1").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = np.zeros(1 << COUNT_BITS, bool)
    found = counts.where((F.col("bucket") >= 0) & (F.col("n") * 2 * common_share > total)).toArrow()
    common[found["bucket"].to_numpy()] = True
    return common


def cut_segments(texts: list[bytes], window_words: int, common: np.ndarray) -> dict[str, np.ndarray]:
    """Segments of texts in which single blanks part the words; ``common`` tells which buckets of anchors to avoid.

    ``text``: the text's index; ``start, end``: the segment's words; ``anchor``
    and ``code``: hashes of its anchor and of all of it; ``at, to``: its bytes
    in the texts joined by single characters.
    """
    words, owner, starts, ends = _word_hashes(texts)
    anchors = _window_hashes(words, ANCHOR_WORDS)
    # Common ones come last in the order of hashes.
    last_resort = common[(anchors >> np.uint64(64 - COUNT_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(63)
    anchors = (anchors >> np.uint64(1)) | last_resort
    reach = max(0, len(words) - window_words + 1)
    # The hash's upper bits and the place below them: the least of a window gives both.
    least = (anchors & ~_PLACE) | np.arange(len(anchors), dtype=np.uint64)
    spread, reached = window_words - ANCHOR_WORDS + 1, 1
    while reached < spread:
        shift = min(reached, spread - reached)
        least, reached = np.minimum(least[: max(0, len(least) - shift)], least[shift:]), reached + shift
    whole = np.flatnonzero(owner[:reach] == owner[window_words - 1 :]) if reach else np.zeros(0, np.int64)
    # A new segment starts where the anchor moves on or a window is left out between texts.
    fresh = np.ones(len(whole), bool)
    fresh[1:] = (least[whole[1:]] != least[whole[:-1]]) | (np.diff(whole) != 1)
    first = whole[fresh]
    last = whole[np.append(np.flatnonzero(fresh)[1:], len(whole)) - 1] + window_words - 1 if len(whole) else first
    offset = np.searchsorted(owner, owner[first])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * np.arange(1, 2 * len(words), 2, dtype=np.uint64), dtype=np.uint64)])
    plain = np.concatenate([[np.uint64(0)], np.cumsum(words, dtype=np.uint64)])
    # Weighted sum of the word hashes, moved to start at the segment's first word.
    total = plain[last + 1] - plain[first]
    code = (sums[last + 1] - sums[first] - np.uint64(2) * first.astype(np.uint64) * total) * STEP ^ total
    return {
        "text": owner[first], "start": first - offset, "end": last + 1 - offset,
        "anchor": least[first] & ~_PLACE, "code": code, "at": starts[first], "to": ends[last],
    }


def _settled(codes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which segments equal another one of a smaller document id."""
    order = np.lexsort((docs, codes))
    head = np.ones(len(order), bool)
    head[1:] = codes[order][1:] != codes[order][:-1]
    out = np.zeros(len(order), bool)
    if len(order):
        out[order] = docs[order] > docs[order][head][np.cumsum(head) - 1]
    return out


def _send_segments(window_words: int, n_shards: int, common: Broadcast[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(found: dict[str, np.ndarray], docs: np.ndarray, keys: np.ndarray, texts: list[bytes]) -> Iterator[tuple[int, bytes]]:
        """The segments of some texts as one compressed record batch per shard; settled ones without their words."""
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
        joined = b"\n".join(texts)
        owner = docs[found["text"]]
        words = [None if s else joined[a:b] for s, a, b in zip(_settled(found["code"], owner).tolist(), found["at"].tolist(), found["to"].tolist())]
        columns = [
            pa.array(owner), pa.array(keys[found["text"]]), pa.array(found["start"].astype(np.int32)),
            pa.array((found["end"] - found["start"]).astype(np.int32)), pa.array(words, pa.binary()),
        ]
        batch = pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "start", "length", "segment"])
        del words, columns
        shard = ((found["anchor"] >> np.uint64(32)) % np.uint64(n_shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        batch, bounds = batch.take(pa.array(order)), np.searchsorted(shard[order], np.arange(n_shards + 1))
        for i in np.flatnonzero(np.diff(bounds)).tolist():
            sink = pa.BufferOutputStream()
            part = pa.RecordBatch.from_arrays([c.take(pa.array(np.arange(bounds[i], bounds[i + 1]))) for c in batch.columns], schema=batch.schema)
            with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                stream.write_batch(part)
            yield i, sink.getvalue().to_pybytes()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.cumsum(pc.binary_length(batch.column(2)).fill_null(0).to_numpy()) // BYTES_AT_ONCE
            starts = np.unique(part, return_index=True)[1]
            for a, b in zip(starts, [*starts[1:], batch.num_rows]):
                docs, keys, texts = (c.slice(a, b - a) for c in batch.columns)
                docs, keys, texts = docs.fill_null(_NO_ID).to_numpy(), keys.to_numpy(), _plain_words(texts)
                packs = list(pack(cut_segments(texts, window_words, common.value), docs, keys, texts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _ in packs], pa.int32()), pa.array([p for _, p in packs], pa.binary())], names=["shard", "segments"]
                )

    return send


def earlier_windows(segments: list[bytes], docs: np.ndarray, window_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``segments`` that also stand in a segment of a smaller document id.

    Returns each such window's segment and its first word there, in order.
    """
    words, owner = _word_hashes(segments)[:2]
    none = np.zeros(0, np.int64)
    reach = max(0, len(words) - window_words + 1)
    whole = np.flatnonzero(owner[:reach] == owner[window_words - 1 :]) if reach else none
    codes = _window_hashes(words, window_words)[whole]
    # Only segments with a window seen twice can share one; the index is built over them.
    twice = repeated(codes)
    if not twice.any():
        return none, none
    windows, codes = whole[twice], codes[twice]
    shared = np.zeros(len(segments), bool)
    shared[owner[windows]] = True
    kept = np.flatnonzero(shared[owner])
    symbols = np.unique(words[kept], return_inverse=True)[1] + 1
    # Each segment is followed by a 0, which moves its words on by the segments before it.
    part = np.cumsum(np.concatenate([[0], np.diff(owner[kept]) != 0]))
    text = np.zeros(len(kept) + int(part[-1]) + 1, np.int32)
    text[np.arange(len(kept)) + part] = symbols
    text_doc = np.full(len(text), _NO_ID)
    text_doc[np.arange(len(kept)) + part] = docs[owner[kept]]
    new_place = np.zeros(len(words), np.int32)
    new_place[kept] = np.arange(len(kept)) + part
    index = FMIndex(text, window_words)
    _, one, back = np.unique(codes, return_index=True, return_inverse=True)
    patterns = text[new_place[windows[one]][:, None] + np.arange(window_words)]
    low, high = index.search(patterns)
    # Different windows have ranges apart from each other, so each suffix is looked at once.
    by_range = np.argsort(low)
    bounds = np.stack([low[by_range], high[by_range]], axis=1).ravel()
    in_order = np.append(text_doc[index.suffixes], _NO_ID)
    earliest = np.empty(len(one), np.int64)
    earliest[by_range] = np.minimum.reduceat(in_order, bounds)[::2]
    late = earliest[back] < docs[owner[windows]]
    first_word = np.searchsorted(owner, owner[windows[late]])
    return owner[windows[late]], windows[late] - first_word


def _shard_spans(packs: list[bytes], window_words: int) -> Iterator[pa.RecordBatch]:
    """Repeated word ranges among the segments of one shard."""
    table = pa.Table.from_batches([batch for pack in packs for batch in pa.ipc.open_stream(pack)])
    names = ["doc_id", "text_key", "start", "end"]
    settled = table.filter(table["segment"].is_null())
    ends = pc.add(settled["start"], settled["length"])
    yield from settled.select(names[:3]).append_column("end", ends).to_batches()
    table = table.filter(table["segment"].is_valid())
    docs, keys, start = (table[n].to_numpy() for n in names[:3])
    segment, window = earlier_windows(table["segment"].to_pylist(), docs, window_words)
    # Neighbouring windows of a segment become one span.
    fresh = np.ones(len(segment), bool)
    fresh[1:] = (np.diff(segment) != 0) | (np.diff(window) != 1)
    last = window[np.append(np.flatnonzero(fresh)[1:], len(segment)) - 1] if len(segment) else window
    segment, first = segment[fresh], window[fresh]
    ranges = [(start[segment] + first).astype(np.int32), (start[segment] + last + window_words).astype(np.int32)]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (docs[segment], keys[segment], *ranges)], names=names)


def _find_spans(window_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((shard, pack) for batch in batches for shard, pack in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        for _, packs in groupby(rows, key=itemgetter(0)):
            yield from _shard_spans([pack for _, pack in packs], window_words)

    return find


def repeated_spans(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, text_key, start, end)``: word ranges of documents that repeat an earlier document; they may overlap.

    Documents without an id count as later than all others.  Rows that share id
    and text are one document.
    """
    n_shards = SHARDS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_key"), "text")
    common = docs.sparkSession.sparkContext.broadcast(common_anchors(docs.select("text")))
    segments = texts.mapInArrow(_send_segments(window_words, n_shards, common), "shard int, segments binary")
    return segments.repartition("shard").sortWithinPartitions("shard").mapInArrow(_find_spans(window_words), _SPAN)


def remove_repeated(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` plus ``n_words, n_removed`` and ``kept``: the words left, joined by single blanks.

    A null text has no words.  A text shorter than a window is kept whole.
    """
    spans = (
        repeated_spans(docs, window_words)
        .groupBy("doc_id", "text_key")
        .agg(F.flatten(F.collect_list(F.array("start", "end"))).alias("_spans"))
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "_spans")
    )
    same = (F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)) == F.col("_id")) & (F.hash("text") == F.col("_key"))

    def make() -> Callable[[pa.Array, pa.Array], list[pa.Array]]:
        def annotate(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
            words = [t.encode().split() if t else [] for t in texts.to_pylist()]
            kept = []
            for i, document in enumerate(words):
                if spans[i].is_valid:
                    bounds = spans[i].values.to_numpy()
                    edges = np.zeros(len(document) + 1, np.int64)
                    np.add.at(edges, bounds[::2], 1)
                    np.add.at(edges, bounds[1::2], -1)
                    document = list(compress(document, (np.cumsum(edges) == 0).tolist()))
                kept.append(document)
            n_words, n_kept = np.array([len(w) for w in words], np.int64), np.array([len(w) for w in kept], np.int64)
            return [pa.array(n_words), pa.array(n_words - n_kept), pa.array([b" ".join(w).decode() for w in kept], pa.string())]

        return annotate

    joined = docs.join(spans, same, "left").drop("_id", "_key")
    return with_text_columns(joined, make, "n_words long, n_removed long, kept string", ("text", "_spans")).drop("_spans")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document, how many repeat an earlier one, and the checksum of the words left."""
    cleaned = remove_repeated(read_table(spark, base, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
