"""Secrets in texts: known shapes, and values too hard to guess to be ordinary words.

Three kinds are found by their shape: values assigned to a credential name
(``assign``), access-key ids (``access``) and long runs of hexadecimal digits
(``hex``).  A fourth kind, ``guess``, is judged by its content: any value after
a credential name -- those of ``assign`` and others such as ``pwd`` or ``auth``,
also at the end of a joined name such as ``dbPassword`` -- that would take long
to guess.  It covers the value alone and may lie inside
a span of another kind, which it then confirms.

The guess cost of a value is the cheapest way to put it together from pieces an
attacker tries: common words and word parts, separators, dates, repeats,
keyboard walks, and brute force over the value's alphabet for what is left.  It
is found by dynamic programming over the value's
positions and given as the base-10 logarithm of the number of guesses.

Addresses, links, paths, function calls and joined words are long, and so
costly to guess as a whole, but each of their parts reads like a word.  Such
values are no secrets, except after ``password`` and ``passwd``, which announce
a value that somebody chose.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from keyforge.llm.pieces import default_model
from keyforge.llm.texts import with_own_names, with_text_columns
from keyforge.sources.tables import read_table

KINDS = ("assign", "access", "hex", "guess")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 6, 20, 24
# A value is reported as a secret from this many decimal digits of guesses on.
MIN_GUESS_DIGITS = 9.0
# Decimal digits of guesses per letter up to which letters read like a word; random ones need 1.4.
READABLE_DIGITS = 1.0
# Parts of up to this many letters, such as www, txt or of, may stand between words.
SHORT = 3
REDACTED = "[REDACTED]"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{%d,}" % MIN_HEX)
_CONTEXT = re.compile(
    # Joined names count, but not the words that only end like one: compass, bypass, surpass, trespass, over- and underpass.
    r"""(?:pass(?:word|wd|phrase|code)|(?<!com)(?<!by)(?<!sur)(?<!tres)(?<!over)(?<!under)pass|pwd|secret|token|credentials?|auth|login|(?:api|access|private|secret)[_-]?key)"""
    r"""["']?\x20*[:=]\x20*["']?([^\s"',;<>]+)""",
    re.IGNORECASE | re.ASCII,
)
_VALUE = re.compile(r"""[^\s"',;<>]+""")
_PARTS = re.compile(r"[\W_]+")
_CONTEXT_NAMES = ("pass", "pwd", "secret", "token", "credential", "auth", "login", "key")

# Words tried first when guessing, most common first.
COMMON_WORDS = (
    "password", "admin", "welcome", "login", "letmein", "monkey", "dragon", "master", "secret", "hello",
    "iloveyou", "princess", "sunshine", "football", "baseball", "shadow", "superman", "michael", "jordan", "hunter",
    "summer", "winter", "spring", "autumn", "january", "february", "march", "april", "june", "july",
    "august", "september", "october", "november", "december", "monday", "friday", "sunday", "love", "star",
    "computer", "internet", "server", "system", "root", "user", "guest", "test", "default", "changeme",
    "example", "access", "account", "private", "public", "token", "key", "pass", "company", "office",
    "the", "and", "you", "that", "with", "this", "for", "are", "not", "your",
)
# Characters that commonly join words; each is one of about ten to try.
_SEPARATORS = frozenset("-_./:@()[]")
# Kinds of characters, and how many of each a brute-force search tries.
_ALPHABETS = ((re.compile(r"[a-z]"), 26), (re.compile(r"[A-Z]"), 26), (re.compile(r"[0-9]"), 10), (re.compile(r"[!-/:-@\[-`{-~]"), 32), (re.compile(r"[^!-~]"), 100))
# Letters written as look-alikes, undone before a word is looked up.
_PLAIN = str.maketrans("@4830$517", "aabeossit")
_KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_DATE = re.compile(
    r"(?:19|20)\d\d[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:0[1-9]|[12]\d|3[01])"
    r"|(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:19|20)\d\d"
    r"|(?:19|20)\d\d"
)
_REPEAT = re.compile(r"(.{1,8}?)\1+")


def _key_neighbours() -> set[tuple[str, str]]:
    """Pairs of keys that touch: side by side in a row, or one above the other."""
    touching = set()
    for row in _KEY_ROWS:
        touching.update(zip(row, row[1:]))
    for upper, lower in zip(_KEY_ROWS, _KEY_ROWS[1:]):
        touching.update(zip(upper, lower))
        touching.update(zip(upper[1:], lower))
    return touching | {(b, a) for a, b in touching}


_TOUCHING = _key_neighbours()


@dataclass(frozen=True, order=True)
class Secret:
    """A span found in a text, in code points; ``value_start`` to ``value_end`` is the part to hide, empty for ordinary words."""

    start: int
    kind: int
    end: int
    value_start: int
    value_end: int


def _case_digits(word: str) -> float:
    """Cost of a word's capitals: little for none, the first or all, else one choice per letter."""
    if word == word.lower():
        return 0.0
    return 0.3 if word[1:] == word[1:].lower() or word == word.upper() else 0.3 * len(word)


class Guesser:
    """Guess costs by a list of words and word parts, most frequent first, which is tried after ``COMMON_WORDS``."""

    def __init__(self, words: Iterable[str]):
        self.rank = {word: rank for rank, word in enumerate(dict.fromkeys([*COMMON_WORDS, *words]), 1)}
        self.longest = max(map(len, self.rank))

    def digits(self, value: str, enough: float = math.inf) -> float:
        """Base-10 logarithm of the guesses needed for ``value``, by its cheapest segmentation.

        Stops as soon as every segmentation costs ``enough``, and then returns a
        lower bound of at least that much.
        """
        n, longest = len(value), self.longest
        lower = value.lower()
        plain = lower.translate(_PLAIN) if len(lower) == n else value
        lower = lower if len(lower) == n else value
        # One character by brute force.
        each = math.log10(max(1, sum(size for kind, size in _ALPHABETS if kind.search(value))))
        cost = [0.0] + [math.inf] * n
        # A word costs at least log10(2), so only a repeat or walk as a whole passes through this many characters for less than enough.
        skipped = longest * enough / math.log10(2)
        start = walk_end = repeat_end = 0
        while start < n:
            here = cost[start]
            if start % 16 == 0 and start:
                # Every segmentation passes through one of these positions.
                least = min(*cost[start : start + longest + 1], cost[max(start, walk_end)], cost[max(start, repeat_end)])
                if least >= enough:
                    return least
            single = here + (min(each, 1.0) if value[start] in _SEPARATORS else each)
            cost[start + 1] = min(cost[start + 1], single)
            for end in range(start + 3, min(n, start + longest) + 1):
                rank, extra = self.rank.get(lower[start:end]), 0.0
                if rank is None:
                    rank, extra = self.rank.get(plain[start:end]), 0.5
                if rank is not None:
                    cost[end] = min(cost[end], here + math.log10(rank + 1) + extra + _case_digits(value[start:end]))
            date = _DATE.match(value, start)
            if date:
                cost[date.end()] = min(cost[date.end()], here + (2.1 if date.end() - start == 4 else 4.6))
            if start >= walk_end:
                walk_end = start + 1
                while walk_end < n and (lower[walk_end - 1], lower[walk_end]) in _TOUCHING:
                    walk_end += 1
                if walk_end - start >= 3:
                    cost[walk_end] = min(cost[walk_end], here + 2.0 + math.log10(walk_end - start))
            repeat = _REPEAT.match(value, start) if start >= repeat_end else None
            if repeat:
                repeat_end, unit = repeat.end(), len(repeat[1])
                if repeat_end - start >= 3:
                    cost[repeat_end] = min(cost[repeat_end], here + unit * each + math.log10((repeat_end - start) // unit))
                passed = repeat_end if walk_end - start < longest else min(repeat_end, walk_end)
                if passed - start > skipped:
                    start = passed
                    continue
            start += 1
        return cost[n]

    def is_readable(self, value: str) -> bool:
        """Whether a value has several parts that all read like words or short numbers: an address, link, path, call or joined words."""
        found = [part for part in _PARTS.split(value) if part]
        parts = set(found)
        return (len(found) > 1 or value.endswith("()")) and any(len(part) > SHORT and part.isalpha() for part in parts) and all(map(self._reads, parts))

    def _reads(self, part: str) -> bool:
        word = part.rstrip("0123456789")
        if len(part) - len(word) > (2 if word else 4):
            return False
        most = READABLE_DIGITS * len(word)
        return len(word) <= SHORT or (word.isalpha() and self.digits(word.lower(), most + 1e-9) <= most)

    def find(self, text: str | None) -> list[Secret]:
        """All secrets of a text, by start, then kind in the order of ``KINDS``.

        Spans of one kind never overlap.  A null or empty text has none.
        """
        if not text:
            return []
        found = [Secret(m.start(), 2, m.end(), m.start(), m.end()) for m in _HEX.finditer(text)]
        if "AKIA" in text:
            found += [Secret(m.start(), 1, m.end(), m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
        if ":" in text or "=" in text:
            lower = text.lower()
            if any(name in lower for name in _ASSIGN_NAMES):
                for m in _ASSIGN.finditer(text):
                    start, end = m.span(2)
                    if end - start >= MIN_ASSIGNED:
                        chosen = m[1].lower().startswith("passw")
                        plain = not chosen and self.is_readable(_VALUE.match(text, start)[0])
                        found.append(Secret(m.start(), 0, m.end(), start, start if plain else end))
            if any(name in lower for name in _CONTEXT_NAMES):
                for m in _CONTEXT.finditer(text):
                    start, end = m.span(1)
                    if self.digits(m[1], MIN_GUESS_DIGITS) >= MIN_GUESS_DIGITS and not self.is_readable(m[1]):
                        found.append(Secret(start, 3, end, start, end))
        return sorted(found)

    def redact(self, text: str | None) -> str | None:
        """The text with the value of every secret replaced by a fixed mark."""
        out, done = [], 0
        for start, end in sorted((s.value_start, s.value_end) for s in self.find(text) if s.value_end > s.value_start):
            if start >= done:
                out += [text[done:start], REDACTED]
            done = max(done, end)
        return "".join([*out, text[done:]]) if out else text


def vocabulary_words(model_file: str) -> list[str]:
    """Words and word parts of three letters or more in a SentencePiece vocabulary, most frequent first."""
    library = SentencePieceProcessor(model_file=model_file)
    pieces = [library.id_to_piece(i).lstrip("▁").lower() for i in range(library.get_piece_size())]
    return [piece for piece in dict.fromkeys(pieces) if len(piece) >= 3 and piece.isalpha()]


def spans_text(secrets: list[Secret]) -> str:
    """``kind:start:end`` of each secret, comma-separated."""
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in secrets)


def with_secrets(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` plus ``n_assign, n_access, n_hex, n_guess``, ``base_spans`` (the first three kinds) and ``spans`` (all).

    ``model_file`` is a SentencePiece vocabulary, whose pieces serve as common words.
    A very long text is searched whole; a very long value is costed until it is surely a secret.
    """
    words = docs.sparkSession.sparkContext.broadcast(vocabulary_words(model_file))

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        guesser = Guesser(words.value)

        def annotate(texts: pa.Array) -> list[pa.Array]:
            found = [guesser.find(t) for t in texts.to_pylist()]
            counts = [pa.array([sum(s.kind == k for s in f) for f in found], pa.int64()) for k in range(len(KINDS))]
            base = pa.array([spans_text([s for s in f if s.kind < 3]) for f in found], pa.string())
            return [*counts, base, pa.array([spans_text(f) for f in found], pa.string())]

        return annotate

    fields = ", ".join(f"n_{kind} long" for kind in KINDS)
    return with_text_columns(docs, make, f"{fields}, base_spans string, spans string")


def redact_secrets(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced, columns and other rows unchanged; ``n_chars`` follows if present.

    ``model_file`` is as in :func:`with_secrets`.
    """
    words = docs.sparkSession.sparkContext.broadcast(vocabulary_words(model_file))

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        guesser = Guesser(words.value)
        return lambda texts: [pa.array([guesser.redact(t) for t in texts.to_pylist()], pa.string())]

    changed = ~F.col("_redacted").eqNullSafe(F.col("text"))

    def clean(rows: DataFrame) -> DataFrame:
        cleaned = with_text_columns(rows, make, "_redacted string")
        if "n_chars" in rows.columns:
            length = F.when(changed, F.char_length("_redacted")).otherwise(F.col("n_chars"))
            cleaned = cleaned.withColumn("n_chars", length.cast(rows.schema["n_chars"].dataType))
        return cleaned.withColumn("text", F.col("_redacted"))

    return with_own_names(docs, ["text", "n_chars"], clean)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts by kind, the checksum of the shape-based spans, and all spans."""
    found = with_secrets(read_table(spark, base, "documents").select("doc_id", "text"), default_model())
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_guess"
    )
