"""The Merkle manifest against trees built node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from lumen.llm import merkle

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()
row_hash = lambda *values: H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """Root of the nodes, and for each what stands before and after it on every level."""
    paths, own = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [nodes[k : k + 2] for k in range(0, len(nodes), 2)]
        for k, pair in enumerate(pairs):
            for j in range(len(pair)):
                for i in own[2 * k + j]:
                    paths[i].append(("".join(pair[:j]), "".join(pair[j + 1 :])))
        nodes, own = [H(*p) for p in pairs], [sum(own[k : k + 2], []) for k in range(0, len(own), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 3, 8])
def test_manifest_equals_trees_built_node_by_node(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    sizes = {"en": 70, "de": 33, None: 8, "": 1, "é": 2, "=": 5}
    rows = [(None if i == 3 else i // 2 * 2, group, None if i % 5 == 0 else f"ü{i}", 7) for group, n in sizes.items() for i in range(n)]
    rows += rows[:3]  # repeated rows
    table = spark.createDataFrame(rows, "id long, tree string, node string, place int").repartition(4)
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    own = {g: sorted((r[0] is not None, r[0] or 0, row_hash(*r[:3])) for r in rows if r[1] == g) for g in groups}
    trees = {g: tree([leaf for *_, leaf in own[g]]) for g in groups}
    root, tops = tree([trees[g][0] for g in groups])
    want = [(i if known else None, leaf, trees[g][0], root, path + top, g) for g, top in zip(groups, tops) for (known, i, leaf), path in zip(own[g], trees[g][1])]
    found = merkle.manifest(table, "id", "tree", ["id", "tree", "node"], keep={"group": F.col("tree")})
    assert sorted(map(str, want)) == sorted(str((*r[:4], [tuple(s) for s in r["path"]], r["group"])) for r in found.collect())
    checked = found.select(merkle.folded(F.col("leaf"), F.col("path")).alias("root"), merkle.folded(F.sha2("leaf", 256), F.col("path")).alias("other"), merkle.proof_hash(F.col("path")).alias("proof"))
    proofs = {H(*(a + b for a, b in path)) for *_, path, _ in want}
    assert all(r["root"] == root != r["other"] and r["proof"] in proofs for r in checked.collect())


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "a")], "id long, tree string")
    row = merkle.manifest(one, "id", "tree", ["id"]).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row_hash(1) and row["path"] == []
    assert merkle.manifest(one.limit(0), "id", "tree", ["id"]).count() == 0
