"""Quality rules: how much of a text is made of repeated lines and word sequences.

Words, lines and word n-grams are compared by 64-bit rolling hashes, computed in
numpy for many texts at once.  For several n-gram lengths the characters inside
n-grams that occur more than once are counted, overlaps once, and a text is
rejected when they, or those of repeated lines, make up too large a share.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keyforge.llm.rolling import BASE, STEP, RollingHash, repeated
from keyforge.llm.texts import byte_view, with_text_columns
from keyforge.sources.tables import read_table

MIN_WORDS = 20
REPEAT_WINDOW = 8
# Longest repeated windows tolerated, in percent of the words.
MAX_REPEAT_PERCENT = 30
# Largest share of characters inside repeated n-grams, by n-gram length.  High
# enough that one line said twice in a short text does not reject it.
MAX_NGRAM_SHARE = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
MAX_LINE_SHARE = 0.30

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def repetition(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of each text, by name; all 0 for a null text or one without words.

    ``chars_in_<n>``: characters of words inside n-grams of ``n`` words that
    occur more than once in the text; ``line_chars``: those on repeated lines.
    """
    raw, offsets = byte_view(texts)
    n = len(texts)
    total = lambda owner, amounts=None: np.bincount(owner, amounts, minlength=n).astype(np.int64)
    solid = ~_SPACE[raw]
    new_text = np.zeros(len(raw) + 1, bool)
    new_text[offsets] = True
    starts = np.flatnonzero(solid & np.concatenate([[True], ~solid[:-1]])[: len(raw)] | solid & new_text[:-1])
    ends = np.flatnonzero(solid & (np.concatenate([~solid[1:], [True]])[: len(raw)] | new_text[1:])) + 1
    owner = np.searchsorted(offsets, starts, side="right") - 1
    # Code points before each position: bytes that do not continue one.
    points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    chars = points[ends] - points[starts]
    hashes = RollingHash(raw)
    words = hashes(starts, ends)
    symbols = np.flatnonzero(_SYMBOL[raw])
    out = {
        "n_words": total(owner),
        "word_chars": total(owner, chars),
        "n_symbols": total(np.searchsorted(offsets, symbols, side="right") - 1),
    }

    breaks = np.flatnonzero(raw == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(raw)]
    line_ends = np.minimum(np.append(line_starts[1:], len(raw)), len(raw))
    line_ends = line_ends - (raw[line_ends - 1] == 10)
    before = np.concatenate([[0], np.cumsum(solid)])
    worded = before[line_ends] > before[line_starts]
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_owner = np.searchsorted(offsets, line_starts, side="right") - 1
    lines = hashes(line_starts, line_ends) + line_owner.astype(np.uint64) * STEP
    first = np.zeros(len(lines), bool)
    first[np.unique(lines, return_index=True)[1]] = True
    out["n_dup_lines"] = total(line_owner[~first])
    out["line_chars"] = total(line_owner[~first], (points[line_ends] - points[line_starts])[~first])

    # Texts are told apart by their owner in each n-gram's hash.
    code = owner.astype(np.uint64) * np.uint64(BASE)
    factor = 1
    for length in range(1, max(*MAX_NGRAM_SHARE, REPEAT_WINDOW) + 1):
        reach = max(0, len(words) - length + 1)
        code = code[:reach] + words[length - 1 :] * np.uint64(factor)
        factor = factor * int(STEP) % (1 << 64)
        if length not in MAX_NGRAM_SHARE and length != REPEAT_WINDOW:
            continue
        whole = np.flatnonzero(owner[:reach] == owner[length - 1 :])
        twice = whole[repeated(code[whole])]
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, twice, 1)
        np.add.at(edges, twice + length, -1)
        inside = np.cumsum(edges[:-1]) > 0
        if length == REPEAT_WINDOW:
            out["n_repeat_words"] = total(owner[inside])
        if length in MAX_NGRAM_SHARE:
            out[f"chars_in_{length}"] = total(owner[inside], chars[inside])
    return out


def verdicts(counts: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``base_failed`` (too short, or mostly repeated windows) and ``kept`` for the counts of :func:`repetition`."""
    failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])
    repeated = counts["line_chars"] > MAX_LINE_SHARE * (counts["word_chars"] + counts["n_words"])
    for length, share in MAX_NGRAM_SHARE.items():
        repeated |= counts[f"chars_in_{length}"] > share * counts["word_chars"]
    return failed, ~failed & ~repeated


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "line_chars", *(f"chars_in_{n}" for n in MAX_NGRAM_SHARE))


def with_quality(docs: DataFrame) -> DataFrame:
    """``docs`` plus the repetition counts, ``base_failed`` and ``kept``."""

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        def annotate(texts: pa.Array) -> list[pa.Array]:
            counts = repetition(texts)
            return [pa.array(column) for column in (*[counts[c] for c in COUNTS], *verdicts(counts))]

        return annotate

    return with_text_columns(docs, make, ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Repetition counts of every document, and whether the quality rules keep it.

    A very long text is counted whole, in memory of a multiple of its size.
    """
    return with_quality(read_table(spark, base, "documents").select("doc_id", "text")).drop("text")
