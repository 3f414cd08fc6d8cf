"""The Merkle manifest against a plain recursive version."""

import hashlib

import pytest
from pyspark.sql import functions as F

from reelmine.llm import merkle
from tests.llm.texts import COLUMNS, corpus


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grow(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The last node, and per leaf the siblings before and after it at every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
    root, above = grow([sha(*run) for run in runs])
    return root, [[(run[:i], run[i + 1 :])] + above[k] for k, run in enumerate(runs) for i in range(len(run))]


def expected(rows: list[tuple]) -> dict:
    """(subroot, root, proof digest) by id, for rows of (doc_id, source, leaf)."""
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[0], r[2])):
        by_source.setdefault(row[1], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [grow([row[2] for row in by_source[s]]) for s in order]
    root, forest = grow([subroot for subroot, _ in trees])
    out = {}
    for source, (subroot, proofs), rest in zip(order, trees, forest):
        for row, proof in zip(by_source[source], proofs):
            out[row[0]] = (subroot, root, sha(*[s for before, after in proof + rest for s in before + after]))
    return out


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", merkle.ARITY**levels)
    docs = spark.createDataFrame(corpus(), COLUMNS)
    docs = docs.withColumns({"tree": F.lit("t"), "at": F.lit(1), "node": F.lit("n"), "path": F.lit("p")})  # names used inside
    sealed = merkle.add_proofs(docs.withColumn("leaf", merkle.leaf_digest(F.col("doc_id"), F.col("text"))))
    got = sealed.select(
        "doc_id", "source", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")), merkle.fold(F.col("leaf"), F.col("proof")), "tree", "at"
    ).collect()
    want = expected([tuple(row)[:3] for row in got])
    assert {row[0]: tuple(row)[3:6] for row in got} == want
    assert all(row[6] == row["root"] and tuple(row)[7:] == ("t", 1) for row in got)


def test_a_changed_document_no_longer_leads_to_the_root(spark):
    rows = [(i, "a" if i % 2 else None, leaf) for i, leaf in enumerate(map(sha, "abcdefgh"))]
    sealed = merkle.add_proofs(spark.createDataFrame(rows, "doc_id long, source string, leaf string"))
    changed = merkle.fold(F.when(F.col("doc_id") == 3, F.lit(sha("x"))).otherwise(F.col("leaf")), F.col("proof"))
    assert [r[0] for r in sealed.where(changed != F.col("root")).select("doc_id").collect()] == [3]


def test_leaf_digest_tells_nulls_and_borders_apart(spark):
    row = spark.range(1).select(
        *[merkle.leaf_digest(*map(F.lit, v)) for v in (("ab", "c"), ("a", "bc"), ("", "abc"), (None, "abc"), ("-", "abc"))],
        merkle.leaf_digest(F.lit(7), F.lit("é"), F.lit(None)),
    ).first()
    assert len(set(row)) == 6 and row[5] == sha("1:7", "2:é", "-")


def test_lone_repeated_and_missing_rows(spark):
    schema = "doc_id long, source string, leaf string"
    assert merkle.add_proofs(spark.createDataFrame([], schema)).collect() == []
    lone = merkle.add_proofs(spark.createDataFrame([(1, "a", sha("x"))], schema)).first()
    assert lone["root"] == lone["subroot"] == sha("x") and lone["proof"] == []
    twice = merkle.add_proofs(spark.createDataFrame([(None, None, sha("x"))] * 5, schema)).collect()
    assert len(twice) == 5 and {r["root"] for r in twice} == {grow([sha("x")] * 5)[0]}
