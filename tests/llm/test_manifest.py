"""The manifest against a plain hash tree over small rows that the tests make up."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from keyforge.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, level int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    doc_id, _, lang, source, n_chars = row[:5]
    fields = [doc_id, source, lang, n_chars, text]
    return sha(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes``, and for each of them the siblings before and after it per level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = nodes[i // 16 * 16 : i // 16 * 16 + 16]
            path.append(("".join(run[: i % 16]), "".join(run[i % 16 + 1 :])))
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[3], []).append((row[0] is not None, row[0] or 0, leaf(row, row[1]), row))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([g[2] for g in sorted(groups[s], key=lambda g: g[:3])]) for s in names]
    root, tops = climb([t[0] for t in trees])
    out = []
    for name, (subroot, paths), top in zip(names, trees, tops):
        for (_, _, digest, row), path in zip(sorted(groups[name], key=lambda g: g[:3]), paths):
            steps = [*path, *top]
            text = row[1]
            if row[0] is not None and text is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf(row, text)
            for before, after in steps:
                folded = sha(before, folded, after)
            out.append((row[0], digest, subroot, root, sha(*[b + a for b, a in steps]), folded, folded == root))
    return out


def rows_of(sizes: dict) -> list[tuple]:
    """Made-up documents, ``sizes`` of them per source."""
    rows, doc_id = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            doc_id += 7
            text = ["Some Text", "ÄÖ Text İ", "lower", "", None, "x" * 40_000 + "X"][doc_id % 6]
            rows.append((doc_id, text, None if doc_id % 5 else "en", source, doc_id, "taken", 3))
    return rows


@pytest.mark.parametrize(
    "sizes",
    [{"a": 1}, {"a": 16}, {"a": 17}, {"a": 300, "b": 1, None: 2, "": 17, "é": 33}, {f"s{i}": 1 + i % 3 for i in range(40)}],
    ids=["one leaf", "one run", "one more than a run", "uneven groups", "many groups"],
)
def test_proofs_equal_those_of_a_plain_tree(spark, tmp_path, sizes):
    rows = rows_of(sizes)
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = [tuple(r) for r in manifest.document_proofs(spark, str(tmp_path)).collect()]
    assert sorted(got) == sorted(expected(rows))


def test_repeated_rows_and_missing_ids_are_leaves_of_their_own(spark, tmp_path):
    rows = rows_of({"a": 20, None: 3})
    rows += [rows[0], rows[0], (None, "no id", "en", "a", 1, None, None), (7, "same id, other text", "en", "a", 1, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = [tuple(r) for r in manifest.document_proofs(spark, str(tmp_path)).collect()]
    assert sorted(got, key=repr) == sorted(expected(rows), key=repr)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert manifest.document_proofs(spark, str(tmp_path)).count() == 0


def test_any_change_of_a_leaf_or_its_proof_is_noticed(spark):
    leaves = spark.createDataFrame([(i, "g", sha(str(i))) for i in range(40)], "id long, part string, leaf string")
    proven = manifest.build_manifest(leaves, "part", ["id"])
    assert proven.columns == ["id", "part", "leaf", "group_root", "root", "proof"]
    assert proven.where(manifest.folded_root("leaf", "proof") != F.col("root")).count() == 0
    assert proven.where(manifest.folded_root(F.sha2("leaf", 256), "proof") == F.col("root")).count() == 0
    turned = F.reverse("proof")
    assert proven.where(manifest.folded_root("leaf", turned) == F.col("root")).count() == 0
