"""Benchmark passages inside training documents, found with DataFrame functions only.

An item of a benchmark is cut into windows of consecutive words, and a document
word is *hit* when it lies in any occurrence of a window.  Windows are found by
a prefix-filtered join on single words as shingles.  Containment of a whole
window needs every one of its words, so its prefix is one shingle long: the
window's rarest word in the corpus.  Only documents that hold it are joined to
the window, at the one place where the window could then start; starts outside
the document are dropped, and the words at the rest are compared one by one.

Windows never meet all documents: common words are not in the prefix as long as
the window has a rarer one.  No side is broadcast by force; a benchmark of a few
thousand words is small enough for Spark to do so by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyforge.llm.texts import text_key, with_own_names
from keyforge.session import reliable_checkpoint
from keyforge.sources.tables import read_table

WINDOW_WORDS = 13
# A document is contaminated when at least this share of its words is hit, in percent.
HIT_PERCENT = 5
# What stands between words: ASCII characters other than digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(text: str) -> Column:
    """The words of a text with A-Z lower-cased, in order; none for null."""
    given = F.coalesce(F.col(text), F.lit(""))
    # lower() also changes letters outside ASCII, so it only serves texts without them.
    folded = F.when(F.octet_length(given) == F.char_length(given), F.lower(given)).otherwise(
        F.translate(given, _UPPER, _LOWER)
    )
    return F.array_remove(F.split(folded, SEPARATORS), "")


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(item_id, window)``: the distinct word windows of each item.

    An item shorter than a window is one window; an item without words has none.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    return (
        items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), text_words("text").alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda s: F.slice("words", s, window_words))).alias("window"))
        .distinct()
    )


def window_hits(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``doc_id, text_key, n_words, n_hit, item_ids``.

    ``item_ids`` are the items with an occurring window, as sorted text; an item
    without an id counts as the empty text.  Repeated rows stay repeated.
    Documents without words have no hits.
    """
    # Written tables have a known size, from which Spark can tell whether to broadcast them.
    windows = reliable_checkpoint(item_windows(items, window_words))
    vocabulary = reliable_checkpoint(windows.select(F.explode("window").alias("word")).distinct())
    # Rarity of each benchmark word over all documents; one missing there cannot match.
    # explode_outer: for explode, Spark adds a filter that would split every text a second time.
    rarity = (
        docs.select(F.explode_outer(text_words("text")).alias("word")).join(vocabulary, "word", "left_semi").groupBy("word").count()
    )
    ranked = (
        windows.select("item_id", "window", F.posexplode("window").alias("offset", "word"))
        .join(rarity, "word", "left")
        .groupBy("item_id", "window")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "offset")).alias("prefix"))
        .where("prefix.count > 0")
        .select("item_id", "window", "prefix.word", "prefix.offset")
    )
    ranked = reliable_checkpoint(ranked)
    prefixes = reliable_checkpoint(ranked.select("word").distinct())
    places = (
        docs.select("doc_id", text_key().alias("text_key"), text_words("text").alias("words"))
        .select("doc_id", "text_key", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("place", "word"))
        .join(prefixes, "word", "left_semi")
    )
    candidates = (
        places.join(ranked, "word")
        .withColumn("start", F.col("place") - F.col("offset"))
        .where("start >= 0 AND start + size(window) <= n_words")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("start", "window", "item_id")).alias("candidates"))
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "candidates")
    )
    found = F.filter(
        F.coalesce("candidates", F.array().cast("array<struct<start:int,window:array<string>,item_id:string>>")),
        lambda c: F.slice("words", c["start"] + 1, F.size(c["window"])) == c["window"],
    )
    spans = F.array_sort(
        F.transform("found", lambda c: F.struct(c["start"].alias("start"), (c["start"] + F.size(c["window"])).alias("end")))
    )
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("upto")),
        lambda done, span: F.struct(
            (done["hit"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["upto"]))).alias("hit"),
            F.greatest(done["upto"], span["end"]).alias("upto"),
        ),
        lambda done: done["hit"],
    )
    return (
        docs.select("doc_id", "text", text_key().alias("text_key"))
        .join(candidates, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
        .select("doc_id", "text_key", text_words("text").alias("words"), "candidates")
        .select("doc_id", "text_key", "words", found.alias("found"))
        .select(
            "doc_id",
            "text_key",
            F.size("words").cast("long").alias("n_words"),
            covered.cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.transform("found", lambda c: c["item_id"]))).alias("item_ids"),
        )
    )


def is_contaminated(percent: int = HIT_PERCENT) -> Column:
    """Whether at least ``percent`` of a document's words are hit, and at least one is."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame, percent: int = HIT_PERCENT) -> DataFrame:
    """``docs`` without the documents contaminated by ``items``."""
    # Written first: a filter on the hits would else be pushed below them and split each text once per candidate.
    hits = reliable_checkpoint(window_hits(docs, items))
    bad = hits.where(is_contaminated(percent)).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key() == F.col("_key"))
    return with_own_names(docs, ["doc_id", "text"], lambda rows: rows.join(bad, same, "left_anti"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document hit by windows of the ``benchmark`` table, and whether it is contaminated.

    ``items_sha256`` is the checksum of the comma-separated ids of the items found.
    """
    hits = window_hits(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
