"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; a bit is 1 when it is set in more than
half of the hashes of the document's word shingles.  Documents whose
fingerprints differ in at most ``max_distance`` bits are linked, and groups are
the connected components of those links.

Links are found with an inverted index over positional bytes.  Fingerprints
that differ in ``d`` bits share at least ``8 - d`` of their eight bytes at the
same positions.  Posting lists are kept per choice of ``8 - d`` positions and
their values, so every pair that can reach the guaranteed minimum meets in a
list, and members of a list can only differ in the ``d`` bytes left: at the
default distance no list exceeds 65,536 fingerprints, however large a group of
copies is.  Within a list, shared positional bytes are tallied per pair, pairs
below the minimum are dropped, and the rest are verified by their bit distance.
Only links that join members not yet connected leave a list, so a group of
``n`` fingerprints gives ``n - 1`` links and not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keyforge.llm.texts import text_key, with_own_names, with_text_columns
from keyforge.operators.components import connected_components
from keyforge.session import reliable_checkpoint
from keyforge.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Pairs of a posting list compared at a time.
PAIRS_AT_ONCE = 1 << 22


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned integer.

    Only A-Z are lower-cased, and words end at ASCII white space.  Repeated
    shingles count each time.  A text with fewer words than a shingle is one
    shingle; a text without words, or null, has fingerprint 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [words]
    else:
        shingles = zip(*[words[i:] for i in range(shingle_words)])
    hashes = np.array([xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, np.int64)
    # Tallied in pieces: unpacked bits take eight times the room of the hashes.
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` plus ``fingerprint``: the SimHash as a signed 64-bit integer."""

    def make():
        def annotate(texts: pa.Array) -> list[pa.Array]:
            prints = np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], dtype=np.uint64)
            return [pa.array(prints.view(np.int64))]

        return annotate

    return with_text_columns(docs, make, "fingerprint long")


def list_links(members: np.ndarray, max_distance: int) -> np.ndarray:
    """Links that connect the members of one posting list, as rows ``(member, member)``.

    Two members connected by pairs within ``max_distance`` are connected by the
    returned links too, and no others are.
    """
    members = np.unique(members)
    n = len(members)
    label = np.arange(n)
    block = max(1, PAIRS_AT_ONCE // n)
    while True:
        before = label.copy()
        for start in range(0, n, block):
            differing = members[start : start + block, None] ^ members[None, :]
            as_bytes = differing[..., None].view(np.uint8)
            shared = 8 - np.count_nonzero(as_bytes, axis=-1)
            left, right = np.nonzero(shared >= 8 - max_distance)
            near = np.bitwise_count(differing[left, right]) <= max_distance
            left, right = left[near] + start, right[near]
            np.minimum.at(label, left, label[right])
        label = label[label]
        if np.array_equal(before, label):
            break
    linked = np.flatnonzero(label != np.arange(n))
    return np.stack([members[linked], members[label[linked]]], axis=1)


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(a, b)`` links that connect all fingerprints within ``max_distance`` bits of each other.

    ``prints`` has a column ``fingerprint``.  ``max_distance`` may be 0 to 3;
    beyond that posting lists are no longer short.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be between 0 and 3")
    masks = []
    for free in combinations(range(8), max_distance):
        mask = (1 << 64) - 1
        for position in free:
            mask &= ~(0xFF << (8 * position))
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    postings = F.explode(
        F.array(*[F.struct(F.lit(i).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(masks)])
    )
    lists = (
        prints.select("fingerprint").distinct()
        .select("fingerprint", postings.alias("posting"))
        .groupBy("posting.positions", "posting.bytes")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 2), np.uint64)]
            for members in batch.column(0):
                found.append(list_links(members.values.to_numpy(zero_copy_only=False).view(np.uint64), max_distance))
            pairs = np.concatenate(found).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return lists.mapInArrow(link, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: ``doc_id, text_key, fingerprint, group, component_id``.

    ``component_id`` is the smallest document id of the group and ``group`` the
    smallest fingerprint in it, which also tells groups apart when ids repeat.
    ``text_key`` is a hash of the text.  Rows with a repeated id are separate
    documents; a null id is never the smallest unless the group has no other.
    Null and blank texts share fingerprint 0.  An empty table gives no rows.
    """
    prints = reliable_checkpoint(
        with_fingerprint(docs.select("doc_id", "text", text_key().alias("text_key")), shingle_words).drop("text")
    )
    distinct_prints = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(fingerprint_links(distinct_prints, max_distance), "a", "b")
    grouped = distinct_prints.join(labels, distinct_prints.fingerprint == labels.node, "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("group")
    )
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.join(smallest, "group").drop("first_id"), "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "group", "component_id"
    )


def keep_one_per_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Exact repeats of that row go as well.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    kept = groups.groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    ).select(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key"))

    def keep(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_text_key", text_key()).join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_key"])

    return with_own_names(docs, ["doc_id", "text"], keep)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document: ``doc_id``, hexadecimal ``fingerprint``, ``component_id``."""
    groups = near_duplicate_groups(read_table(spark, base, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
