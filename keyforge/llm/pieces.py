"""Encoding texts as subword ids with a SentencePiece vocabulary, and decoding them.

A text is segmented into the pieces with the best total score by a streaming
Viterbi search.  A piece is no longer than the vocabulary's longest, so only
that many positions are ever open; whenever the best paths to all of them run
through one boundary, everything before it is final and its ids are committed.

In the usual vocabularies no piece reaches from a letter into a following
blank, so such a boundary exists in front of every word.  A text is cut there,
and the ids of words seen before are taken from a bounded cache.

In a unigram vocabulary scores are log-probabilities, and the best path has the
highest sum.  A byte-pair vocabulary only ranks its pieces: the tokenizer
merges neighbours, best-ranked first.  Two pieces can then only follow each
other if merging their joined characters gives these two again.  Exactly one
path to each position keeps to that, so the same search finds the
tokenizer's own ids without holding the whole text.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from keyforge.llm.texts import with_text_columns
from keyforge.sources.tables import read_table

BLANK = "▁"
CACHED_WORDS = 500_000
CACHED_PAIRS = 1_000_000
MODEL_NAME = "piece_bpe_32k.model"
# Score of a character that no piece covers and that is written as bytes: below any path of pieces.
_BYTES_SCORE = -100.0
_UNREACHED = -math.inf


def _meeting_point(back: list[int], open_positions: list[int]) -> int:
    """The last position that the best paths to all open positions run through."""
    ends = set(open_positions)
    while len(ends) > 1:
        last = max(ends)
        ends.remove(last)
        ends.add(back[last])
    return ends.pop()


class PieceCodec:
    """Encoder and decoder over the pieces of a SentencePiece model file (serialised)."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        ids = [i for i in range(size) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        stored = [library.get_score(i) for i in ids]
        # Ranks are whole numbers from 0 down; log-probabilities are not.
        self.ranked = all(score == int(score) for score in stored)
        self.score = {library.id_to_piece(i): s for i, s in zip(ids, stored)}
        self.id = {library.id_to_piece(i): i for i in ids}
        self.bytes = {int(library.id_to_piece(i)[3:-1], 16): i for i in range(size) if library.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the vocabulary has no pieces for single bytes, so some texts could not be restored")
        self.longest = max(map(len, self.score))
        restored = {i: p.replace(BLANK, " ").encode() for p, i in self.id.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.restored = np.frombuffer(b"".join(restored.get(i, b"") for i in range(size)), np.uint8)
        self.restored_length = np.array([len(restored.get(i, b"")) for i in range(size)])
        self.restored_start = np.cumsum(self.restored_length) - self.restored_length
        spans_blank = any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in self.id)
        self.words = re.compile(r"(?s).+" if spans_blank else f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
        # A tree over the pieces' characters.  A node is (children, score, id); id is -1 where no piece ends.
        self.tree: dict[str, tuple] = {}
        for piece in self.id:
            self._plant(piece)
        self.pieces = [library.id_to_piece(i) for i in range(size)]
        self.cache: dict[str, bytes] = {}
        # Which pieces may follow which, by both ids in one number.
        self.pairs: dict[int, bool] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, float]] | None] = {}

    def _plant(self, piece: str) -> None:
        children = self.tree
        for char in piece[:-1]:
            children = children.setdefault(char, ({}, 0.0, -1))[0]
        below = children[piece[-1]][0] if piece[-1] in children else {}
        # A ranked vocabulary has one valid path to each position, so there is nothing to add up.
        children[piece[-1]] = (below, 0.0 if self.ranked else self.score[piece], self.id[piece])

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts that merging joins last to make a piece; none if it never makes the piece."""
        parts = list(piece)
        while len(parts) > 2:
            joined = [self.score.get(a + b, _UNREACHED) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == _UNREACHED:
                return None
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]] | None:
        """What stands at a piece's start (``side`` 0) or end (1) while it is merged, each with the rank of the merge that ends it."""
        key = piece, side
        if key not in self.edges:
            edge: list[tuple[str, float]] | None = []
            if len(piece) > 1:
                halves = self._halves(piece)
                inner = [self._edge(half, side) for half in halves] if halves else [None]
                edge = None if None in inner else [*inner[side][:-1], (halves[side], self.score[piece])]
            self.edges[key] = None if edge is None else [*edge, (piece, _UNREACHED)]
        return self.edges[key]

    def _may_follow(self, before: int, piece: int) -> bool:
        """Whether merging leaves ``piece`` as it is after the piece ``before``; -1 is the text's start or a character in bytes."""
        right = self._edge(self.pieces[piece], 0)
        left = self._edge(self.pieces[before], 1) if before >= 0 else []
        if left is None or right is None:
            return False
        i = j = 0
        while i < len(left) and j < len(right):
            (ending, left_rank), (starting, right_rank) = left[i], right[j]
            across = self.score.get(ending + starting, _UNREACHED)
            # Of equal ranks the leftmost is merged first.
            if across > left_rank and across >= right_rank:
                return False
            if left_rank >= right_rank:
                i += 1
            else:
                j += 1
        return True

    def segment(self, text: str) -> list[int]:
        """Ids of the best segmentation of a text whose blanks are already ``BLANK``."""
        longest, n, ranked, pairs = self.longest, len(text), self.ranked, self.pairs
        if len(pairs) >= CACHED_PAIRS:
            pairs.clear()
        out: list[int] = []
        # All positions below are relative to the last committed boundary.
        base, check, room = 0, 4 * longest, n if n < 4 * longest else 5 * longest
        score, back, ids = [0.0] + [_UNREACHED] * room, [0] * (room + 1), [-1] * (room + 1)
        for start in range(n):
            at = start - base
            reached, before = score[at], ids[at]
            children, end, row = self.tree, at, before * len(self.pieces)
            for char in text[start : start + longest]:
                node = children.get(char)
                if node is None:
                    break
                end += 1
                children, gain, piece = node
                if piece >= 0 and reached + gain > score[end]:
                    if ranked:
                        allowed = pairs.get(row + piece)
                        if allowed is None:
                            allowed = pairs[row + piece] = self._may_follow(before, piece)
                        if not allowed:
                            continue
                    score[end], back[end], ids[end] = reached + gain, at, piece
            if reached + _BYTES_SCORE > score[at + 1]:
                score[at + 1], back[at + 1], ids[at + 1] = reached + _BYTES_SCORE, at, -1
            if start + 1 == n or at + 1 >= check:
                # At the end of the text only one position is open.
                survivors = [at + 1] if start + 1 == n else [p for p in range(at + 1, at + 1 + longest) if score[p] > _UNREACHED]
                shared = _meeting_point(back, survivors)
                steps, position = [], shared
                while position:
                    steps.append(position)
                    position = back[position]
                for position in reversed(steps):
                    if ids[position] >= 0:
                        out.append(ids[position])
                    else:
                        out += [self.bytes[b] for b in text[base + position - 1].encode()]
                if start + 1 == n:
                    break
                # Go on from the committed boundary; every path that matters runs through it.  In a
                # monotonous text paths can stay apart for long: then look again at twice the distance.
                check = max(4 * longest, 2 * (at + 1 - shared))
                more = shared + check + longest + 1 - len(score)
                score = [x - score[shared] if x > _UNREACHED else x for x in score[shared:]] + [_UNREACHED] * more
                back = [max(0, x - shared) for x in back[shared:]] + [0] * more
                ids = ids[shared:] + [-1] * more
                base += shared
        return out

    def encode(self, text: str) -> bytes:
        """Ids of a text, as 32-bit integers end to end.  Decoding them gives the text back exactly."""
        parts = []
        # The mark that stands for a blank, itself in the text, is written as bytes.
        for run in re.split(f"({BLANK}+)", text) if BLANK in text else [text]:
            if run.startswith(BLANK):
                parts.append(np.array([self.bytes[b] for b in run.encode()], np.int32).tobytes())
                continue
            for word in self.words.findall(run.replace(" ", BLANK)):
                ids = self.cache.get(word)
                if ids is None:
                    ids = np.array(self.segment(word), np.int32).tobytes()
                    if len(word) <= 2 * self.longest:
                        if len(self.cache) >= CACHED_WORDS:
                            self.cache.clear()
                        self.cache[word] = ids
                parts.append(ids)
        return b"".join(parts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of several texts end to end, and their offsets, from their ids end to end.

        Text ``i`` has the ids from ``offsets[i]`` to ``offsets[i + 1]``.  Ids of control pieces are skipped.
        """
        lengths = self.restored_length[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(self.restored_start[ids] - ends[:-1], lengths) + np.arange(ends[-1])
        return self.restored[source], ends[offsets]


_codecs: dict[str, PieceCodec] = {}


def _codec_source(docs: DataFrame, model_file: str) -> Callable[[], PieceCodec]:
    """Ship the model file to the executors; what is returned opens it there, once per Python worker."""
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def open_codec() -> PieceCodec:
        if model_file not in _codecs:
            _codecs[model_file] = PieceCodec(model.value)
        return _codecs[model_file]

    return open_codec


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` plus ``ids``, the subword ids of the text; null for a null text and empty for an empty one."""
    source = _codec_source(docs, model_file)

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        codec = source()

        def annotate(texts: pa.Array) -> list[pa.Array]:
            encoded = [codec.encode(t or "") for t in texts.to_pylist()]
            offsets = np.cumsum([0, *[len(ids) // 4 for ids in encoded]]).astype(np.int32)
            flat = np.frombuffer(b"".join(encoded), np.int32)
            mask = pa.array([not t.is_valid for t in texts]) if texts.null_count else None
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat), mask=mask)]

        return annotate

    return with_text_columns(docs, make, "ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` plus ``decoded``, the text of its ``ids``; null for null ids."""
    source = _codec_source(encoded, model_file)

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        codec = source()

        def annotate(ids: pa.Array) -> list[pa.Array]:
            filled = ids.fill_null([]) if ids.null_count else ids
            first, last = filled.offsets[0].as_py(), filled.offsets[-1].as_py()
            flat = filled.values.slice(first, last - first).to_numpy(zero_copy_only=False)
            raw, offsets = codec.decode(flat, filled.offsets.to_numpy() - first)
            texts = [raw[a:b].tobytes().decode(errors="replace") for a, b in zip(offsets, offsets[1:])]
            return [pa.array(texts, pa.string(), mask=np.array([not i.is_valid for i in ids], bool))]

        return annotate

    return with_text_columns(encoded, make, "decoded string", inputs=("ids",))


def default_model() -> str:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document as subword ids: ``doc_id, n_ids, ids``, and whether they decode to the text again."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    restored = decode_ids(encode_texts(docs, default_model()), default_model())
    return restored.selectExpr("doc_id", "coalesce(size(ids), 0) AS n_ids", "ids", "decoded <=> text AS restored")
