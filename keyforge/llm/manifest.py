"""A hash-tree manifest of a dataset, with a proof for every row.

Every row is a leaf.  The leaves of each group, in order, are hashed in runs of
up to ``ARITY``, the results again, and so on until one node is left: the
group's root.  The groups' roots, in order, are hashed the same way into the root
of the dataset.  Whoever holds only that root can check any row with its proof,
the siblings on the way up.

Proofs come from pointer jumping.  Every node holds a pointer to an ancestor, at
first its parent, and the siblings between the two.  Joining the nodes with
themselves on that pointer doubles its distance and joins the siblings on to
each other, so a tree of height ``h`` takes ``log2(h)`` joins.  The leaves of one run
share all that lies above them; they travel as one row, in their parent node.

No task holds more than a run, whatever the size of a group: leaves are
numbered by a distributed sort, and at most ``ARITY ** d`` nodes point to one ancestor
``d`` levels up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyforge.operators.aggregates import rank_within_key
from keyforge.operators.ranking import with_positions
from keyforge.session import reliable_checkpoint
from keyforge.sources.tables import read_table

ARITY = 16
# Levels from this one on belong to the tree over the groups' roots.
TOP = 1_000
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TAMPER_CHECKED_FOLDS = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NO_STEPS = "array<struct<before:string,after:string>>"


def row_digest(fields: Sequence[Column | str]) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _others(run: str, place: Column) -> Column:
    """The digests in a run before and after the one at ``place`` (from 0), each joined to one text."""
    digests = F.transform(run, lambda child: child["digest"])
    before = F.array_join(F.slice(digests, F.lit(1), place), "")
    after = F.array_join(F.slice(digests, place + 2, F.lit(ARITY)), "")
    return F.struct(before.alias("before"), after.alias("after"))


def _runs(nodes: DataFrame, kept: Sequence[str]) -> DataFrame:
    """Gather nodes in runs: ``tree, level, place, n, children, digest``, each the parent of a run.

    ``place`` counts a level's nodes from 0 and ``n`` says how many there are.  A
    tree's only leaf (level 0) is its own run and keeps its digest.
    """
    run = F.floor(F.col("place") / ARITY).alias("run")
    children = F.array_sort(F.collect_list(F.struct("place", "digest", *kept))).alias("children")
    digest = F.sha2(F.array_join(F.transform("children", lambda c: c["digest"]), ""), 256)
    return nodes.groupBy("tree", run).agg(children, F.first("n").alias("n"), F.first("level").alias("level")).select(
        "tree",
        (F.col("level") + 1).alias("level"),
        F.col("run").alias("place"),
        F.ceil(F.col("n") / ARITY).alias("n"),
        "children",
        F.when((F.col("n") == 1) & (F.col("level") == 0), F.col("children")[0]["digest"]).otherwise(digest).alias("digest"),
    )


def _climb(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash ``nodes`` (``tree, level, place, n, digest, node``) run by run until every tree has one node.

    Returns these last nodes, and for every other one the siblings in its run
    and its parent: ``node, parent, steps, digest``.
    """
    tops, links = [], []
    while True:
        tops.append(nodes.where("n = 1"))
        nodes = nodes.where("n > 1")
        if nodes.isEmpty():
            break
        parents = _runs(nodes, ["node"]).withColumn("node", F.struct("tree", "level", "place"))
        parents = reliable_checkpoint(parents)
        child = F.posexplode("children").alias("at", "child")
        links.append(
            parents.select(F.col("node").alias("parent"), "children", child).select(
                "child.node", "parent", F.array(_others("children", F.col("at"))).alias("steps"), "child.digest"
            )
        )
        nodes = parents.drop("children")
    top = tops[0]
    for more in tops[1:]:
        top = top.unionByName(more)
    if not links:
        return top, top.limit(0).select("node", F.col("node").alias("parent"), F.array().cast(_NO_STEPS).alias("steps"), "digest")
    linked = links[0]
    for more in links[1:]:
        linked = linked.unionByName(more)
    return top, linked


def _jump(nodes: DataFrame) -> DataFrame:
    """Follow the pointers of ``nodes`` (``node, parent, steps, group_root``) until none has one.

    A round joins the nodes with those that they point to, and so doubles how far
    their steps reach.  A node without ``parent`` has reached the root.
    """
    nodes, distance = reliable_checkpoint(nodes), 1
    while not nodes.where("parent IS NOT NULL").isEmpty():
        # Level 1 is the lowest, so nobody points so far up to a node below this level.
        ahead = nodes.where(F.col("node.level") > distance).select(
            F.col("node").alias("parent"),
            F.col("parent").alias("next"),
            F.col("steps").alias("more"),
            F.col("group_root").alias("root_ahead"),
        )
        joined = nodes.join(ahead, "parent", "left").select(
            "node",
            F.col("next").alias("parent"),
            F.when(F.col("more").isNull(), F.col("steps")).otherwise(F.concat("steps", "more")).alias("steps"),
            F.coalesce("group_root", "root_ahead").alias("group_root"),
        )
        nodes, distance = reliable_checkpoint(joined), 2 * distance
    return nodes


def build_manifest(leaves: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``leaves`` plus ``group_root``, ``root`` and ``proof``: the siblings of each leaf, level by level.

    ``leaves`` has a column ``leaf`` with each row's digest.  Groups are ordered by
    ``group`` and their leaves by ``order``, nulls first; rows that agree in both are
    ordered by their digests, so equal rows may swap their proofs.  A step of a
    proof is ``(before, after)``, the digests of the siblings on either side; a
    node alone in its run has a step without siblings.  A group of one leaf has
    that leaf as its root, and so has a dataset of one group.  An empty dataset
    has an empty manifest.
    """
    columns = leaves.columns
    # Sorting reads its input twice; this way the rows behind the leaves are read and hashed once.
    leaves = reliable_checkpoint(leaves)
    # Groups as text that is never null and keeps their order.
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    rows = leaves.select(tree.alias("tree"), F.col("leaf").alias("digest"), F.struct(*columns).alias("row"), *[F.col(o).alias(f"_by{i}") for i, o in enumerate(order)])
    placed = rank_within_key(rows, ["tree"], [*[F.col(f"_by{i}").asc_nulls_first() for i in range(len(order))], F.col("digest")])
    leaf_nodes = placed.select("tree", F.lit(0).alias("level"), (F.col("_pos") - 1).alias("place"), F.col("_n").alias("n"), "digest", "row")
    bottom = reliable_checkpoint(_runs(leaf_nodes, ["row"]).withColumn("node", F.struct("tree", "level", "place")))
    if bottom.isEmpty():
        nothing = F.lit(None).cast("string")
        return leaves.limit(0).select("*", nothing.alias("group_root"), nothing.alias("root"), F.array().cast(_NO_STEPS).alias("proof"))

    group_roots, below = _climb(bottom.drop("children"))
    group_roots = reliable_checkpoint(group_roots.select("tree", "digest", "node"))
    n_groups = group_roots.count()
    ordered = with_positions(group_roots, [F.col("tree")]).select(
        F.lit("").alias("tree"), F.lit(TOP).alias("level"), (F.col("position") - 1).alias("place"), F.lit(n_groups).alias("n"), "digest", "node"
    )
    top, above = _climb(ordered)
    # One row, the root of everything.
    root = top.select("node", "digest").first()

    is_group_root = F.col("node.level") < TOP
    to_root = lambda links: links.select("node", "parent", "steps", F.lit(None).cast("string").alias("group_root"))
    nodes = to_root(below).unionByName(
        above.select("node", "parent", "steps", F.when(is_group_root, F.col("digest")).alias("group_root"))
    )
    last = top.select(
        "node",
        F.lit(None).cast(nodes.schema["parent"].dataType).alias("parent"),
        F.array().cast(_NO_STEPS).alias("steps"),
        F.when(is_group_root, F.col("digest")).alias("group_root"),
    )
    paths = _jump(nodes.unionByName(last))

    place = F.posexplode("children").alias("at", "child")
    alone = (F.size("children") == 1) & (F.col("children")[0]["digest"] == F.col("digest"))
    own = F.when(alone, F.array().cast(_NO_STEPS)).otherwise(F.array(_others("children", F.col("at"))))
    return (
        bottom.select("node", "digest", "children")
        .join(paths, "node")
        .select("children", "digest", "steps", "group_root", place)
        .select("child.row.*", "group_root", F.lit(root["digest"]).alias("root"), F.concat(own, "steps").alias("proof"))
    )


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf's digest leads to with the siblings of ``proof``."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of a proof's siblings, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def document_proofs(spark: SparkSession, base: str) -> DataFrame:
    """The manifest of the ``documents`` table by source, tried out on changed documents.

    One document in five, by a checksum of its id, is checked with its text in
    lower case (A-Z only), the others as they are.  ``folded_root`` is what the
    checked version leads to, ``verified`` whether that is the dataset's root.
    """
    docs = read_table(spark, base, "documents")
    text = F.col("text")
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % TAMPER_CHECKED_FOLDS == 0
    shown = F.when(changed, row_digest([lowered if f == "text" else f for f in DOCUMENT_FIELDS]))
    leaves = docs.select("doc_id", "source", row_digest(DOCUMENT_FIELDS).alias("leaf"), shown.alias("shown"))
    proven = build_manifest(leaves, "source", ["doc_id"])
    folded = folded_root(F.coalesce("shown", "leaf"), "proof")
    return proven.select(
        "doc_id", "leaf", F.col("group_root").alias("subroot"), "root", proof_digest("proof").alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
