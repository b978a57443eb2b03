"""The Merkle tree against one built level by level in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[list[str]]]]:
    """The root, and for each leaf the digests to its left and right on every level."""
    proofs, spots, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for proof, spot in zip(proofs, spots):
            run, at = runs[spot // 16], spot % 16
            proof.append(["".join(run[:at]), "".join(run[at + 1 :])])
        spots, nodes = [spot // 16 for spot in spots], [digest(*run) for run in runs]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    """(doc_id, leaf, subroot, root, proof) for rows of doc_id, source and leaf."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0], r[2])):
        groups.setdefault(row[1], []).append(row)
    lower = [tree([leaf for _, _, leaf in group]) for group in groups.values()]
    root, upper = tree([subroot for subroot, _ in lower])
    return [
        (doc_id, leaf, subroot, root, proof + above)
        for group, (subroot, proofs), above in zip(groups.values(), lower, upper)
        for (doc_id, _, leaf), proof in zip(group, proofs)
    ]


# Trees of one leaf, one run, one block, and several blocks with a short last subtree.
@pytest.mark.parametrize("sizes", [[1], [1, 2], [16, 17, 1], [256, 257, 3] + [1] * 20, [256 * 18 + 5, 256 * 16, 40]])
def test_proofs_equal_plain_tree(spark, sizes):
    names = [None, "", "é", "web", "Z", *[f"s{i}" for i in range(30)]]
    rows = [(i * 7, name, digest(name or "-", str(i))) for name, size in zip(names, sizes) for i in range(size)]
    random.Random(1).shuffle(rows)
    got = manifest.prove(spark.createDataFrame(rows, "doc_id long, source string, leaf string").repartition(5))
    found = [(r.doc_id, r.leaf, r.subroot, r.root, [[x.left, x.right] for x in r.proof]) for r in got.collect()]
    assert sorted(found, key=lambda r: r[1]) == sorted(expected(rows), key=lambda r: r[1])


def test_proofs_fold_to_the_root_only_for_their_row(spark):
    rows = [(i, "web" if i % 3 else "wiki", f"text {i}") for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    proven = manifest.prove(docs.withColumn("leaf", manifest.row_hash("doc_id", "source", "text")))
    other = manifest.row_hash("doc_id", "source", F.concat("text", F.lit(" ")))
    checks = proven.select(manifest.fold("leaf", "proof") == F.col("root"), manifest.fold(other, "proof") == F.col("root"))
    assert set(map(tuple, checks.collect())) == {(True, False)}


def test_odd_rows(spark):
    leaf = digest("a")
    rows = [(None, None, leaf, "x"), (5, None, leaf, "y"), (5, None, leaf, "y"), (5, "a", leaf, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, leaf string, tree string")
    got = manifest.prove(docs.withColumn("proof", F.lit("replaced")).withColumn("block", F.lit(1)))
    assert got.columns == ["doc_id", "source", "leaf", "tree", "block", "subroot", "root", "proof"]
    found = [(r.doc_id, r.leaf, r.subroot, r.root, [[x.left, x.right] for x in r.proof]) for r in got.collect()]
    assert sorted(found, key=str) == sorted(expected([r[:3] for r in rows]), key=str)
    assert manifest.prove(docs.limit(0)).count() == 0
    assert docs.limit(1).select(manifest.row_hash("doc_id", F.lit("né"))).first()[0] == digest("-", "3:né")
