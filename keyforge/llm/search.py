"""Ranked lexical search: the best documents for each of a set of queries.

A document scores for every term it shares with a query, more for rare terms and
less in long documents.  All documents are searched for all queries at once:

1. every text is reduced to the counts of the terms that some query holds;
2. these give how many documents hold each term, and so its weight;
3. each task goes through its documents in blocks.  A bitmap per term says which
   documents of the block hold it; read across a query's terms, the bitmaps give
   each document's mask of matched terms.  Documents with the same mask form a
   group, whose best possible score follows from the mask.  Groups are scored
   from the best possible down, until even the next group could not reach the
   places that the task's documents already hold.

Only a task's best documents for each query leave it.  Queries are taken in
packs of bounded length, one pass over the documents for each pack, so what is
sent to every task is bounded too.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyforge.llm.texts import text_slices
from keyforge.session import reliable_checkpoint
from keyforge.sources.tables import read_table

RESULTS = 50
# Characters of query text in a pack, unless a single query is longer.
PACK_CHARS = 250_000
# Cells of the table of term counts that is held for a block of documents.
BLOCK_CELLS = 4_000_000
BLOCK_DOCS = 2_048

# Letters, digits and all bytes of characters outside ASCII make up terms; A-Z become a-z, the rest blanks.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def text_terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8; none for null."""
    return text.encode().translate(_FOLD).split() if text else []


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


@dataclass
class Query:
    """A query: its terms as rows of the count table, and the places taken so far, best first.

    ``docs`` holds pairs of a document's id and its mask of matched terms.
    """

    terms: np.ndarray
    weights: np.ndarray
    docs: list[tuple] = field(default_factory=list)
    scores: list[int] = field(default_factory=list)


def _term_score(counts: np.ndarray, norm: np.ndarray | int) -> np.ndarray:
    """What a term of weight 1 adds to documents that have it ``counts`` times; ``norm`` grows with their length."""
    return 1_000_000_000 * counts // np.maximum(1, 1000 * counts + 20 * norm)


def rank_block(queries: list[Query], counts: np.ndarray, norm: np.ndarray, docs: list, results: int) -> None:
    """Enter a block of documents, with their ids ``docs``, into the places of ``queries``.

    ``counts`` has a row per term and a column per document.
    """
    present = counts > 0
    # The most that a term of weight 1 can add to any document of this block.
    most = _term_score(counts.max(axis=1).astype(np.int64), norm.min())
    for query in queries:
        bitmaps = present[query.terms]
        masks = np.ascontiguousarray(np.packbits(bitmaps, axis=0).T)
        groups = masks.view(f"V{masks.shape[1]}").ravel()
        _, first, group = np.unique(groups, return_index=True, return_inverse=True)
        # Below 2 ** 53, so exact.
        reach = ((query.weights * most[query.terms]).astype(float) @ bitmaps[:, first])[group]
        order = np.argsort(-reach, kind="stable")
        at = 0
        while at < len(docs):
            best_left = reach[order[at]]
            if best_left == 0 or (len(query.docs) == results and best_left < query.scores[-1]):
                break
            chosen = order[at : at + results]
            at += results
            held = counts[np.ix_(query.terms, chosen)].astype(np.int64)
            scores = query.weights @ _term_score(held, norm[chosen])
            found = [(-int(s), (docs[i], groups[i].tobytes())) for i, s in zip(chosen, scores) if s > 0]
            found += zip((-s for s in query.scores), query.docs)
            # Equal scores by ascending id, a missing id first.
            found.sort(key=lambda f: (f[0], f[1][0] is not None, f[1][0] or 0))
            query.scores = [-s for s, _ in found[:results]]
            query.docs = [doc for _, doc in found[:results]]


def count_terms(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts``: how many terms each document has, and how often it has those of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("n long, terms array<int>, counts array<int>").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for part in (part for batch in batches for part in text_slices(batch, "text")):
            sizes, ids, counts = [], [], []
            for text in part.column(1):
                words = text_terms(text.as_py())
                held = Counter(map(number.get, words))
                held.pop(None, None)
                sizes.append(len(words))
                ids.append(list(held))
                counts.append(list(held.values()))
            lists = [pa.array(values, pa.list_(pa.int32())) for values in (ids, counts)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), *lists], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def documents_with(counted: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each of the first ``terms`` terms, from the rows of :func:`count_terms`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    found = counted.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    holding = np.zeros(terms, np.int64)
    holding[found["term"].to_numpy()] = found["n"].to_numpy()
    return holding


def _search_pack(docs: DataFrame, items: DataFrame, results: int) -> DataFrame:
    """Each task's best documents for the queries ``items``: ``item_id, doc_id, score, matched``."""
    wanted: dict[object, set[bytes]] = {}
    for row in items.select("item_id", "text").collect():
        wanted.setdefault(row["item_id"], set()).update(text_terms(row["text"]))
    names = sorted(set().union(*wanted.values()))
    number = {term: i for i, term in enumerate(names)}
    counted = reliable_checkpoint(count_terms(docs, number))
    n_docs, n_terms = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([term_weight(n_docs, int(n)) for n in documents_with(counted, len(names))], np.int64)
    given = [(item, np.array(sorted(number[t] for t in terms))) for item, terms in wanted.items() if terms]
    shared = docs.sparkSession.sparkContext.broadcast((names, weights, given))
    schema = StructType(
        [items.schema["item_id"], docs.schema["doc_id"], *StructType.fromDDL("score long, matched array<string>").fields]
    )
    types = to_arrow_schema(schema).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights, given = shared.value
        queries = [Query(terms, weights[terms]) for _, terms in given]
        rows = max(1, min(BLOCK_DOCS, BLOCK_CELLS // max(1, len(names))))
        for part in (batch.slice(start, rows) for batch in batches for start in range(0, batch.num_rows, rows)):
            docs, sizes, terms, held = part.columns
            column = np.repeat(np.arange(len(docs)), pc.list_value_length(terms).to_numpy())
            counts = np.zeros((len(names), len(docs)), np.int32)
            counts[terms.flatten().to_numpy(), column] = held.flatten().to_numpy()
            norm = 50 + 50 * sizes.to_numpy() * n_docs // max(1, n_terms)
            rank_block(queries, counts, norm, docs.to_pylist(), results)
        for (item, terms), query in zip(given, queries):
            masks = [np.unpackbits(np.frombuffer(mask, np.uint8), count=len(terms)).astype(bool) for _, mask in query.docs]
            matched = [[names[t].decode() for t in terms[mask]] for mask in masks]
            values = [[item] * len(masks), [doc for doc, _ in query.docs], query.scores, matched]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names=schema.names)

    return counted.mapInArrow(run, schema)


def search(docs: DataFrame, items: DataFrame, results: int = RESULTS) -> DataFrame:
    """The ``results`` best documents for each query: ``item_id, rank, doc_id, score, matched``.

    ``docs`` (``doc_id, text``) is searched for ``items`` (``item_id, text``); ``matched`` are
    the query's terms that the document has.  Only scores above 0 count, and equal
    scores rank by ascending id, a missing one first.  Rows that share an
    ``item_id`` are one query with the terms of all their texts; documents that share
    an id are ranked each.  Null and empty texts have no terms, so they neither
    find nor are found.  Very long texts are read whole.
    """
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    packs = 1 + size // PACK_CHARS
    pack = F.pmod(F.xxhash64("item_id"), F.lit(packs))
    found = [_search_pack(docs, items.where(pack == i), results) for i in range(packs)]
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    place = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_first())
    ranked = best.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= results)
    return ranked.select("item_id", "rank", "doc_id", "score", "matched")


def benchmark_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents of the ``documents`` table that match each ``benchmark`` item best."""
    return search(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
