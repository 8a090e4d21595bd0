"""Proofs and roots against a tree built plainly in Python; all rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from lotlens.llm import merkle_manifest

COLUMNS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(hashes: list[str]) -> tuple[str, list[str]]:
    """Root and, per leaf, its siblings from its level up."""
    paths, level = [""] * len(hashes), [(h, [i]) for i, h in enumerate(hashes)]
    while len(level) > 1:
        pairs = [level[k:k + 2] for k in range(0, len(level), 2)]
        for pair in pairs:
            for own, other in zip(pair, pair[::-1]) if len(pair) == 2 else ():
                for i in own[1]:
                    paths[i] += other[0]
        level = [(digest("".join(h for h, _ in pair)), [i for _, below in pair for i in below]) for pair in pairs]
    return level[0][0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for r in rows:
        leaf = digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r))
        groups.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [(sorted(groups[g]), *tree([leaf for *_, leaf in sorted(groups[g])])) for g in names]
    root, above = tree([t[1] for t in trees])
    return sorted((leaf, subroot, root, digest(path + up)) for (leaves, subroot, paths), up in zip(trees, above)
                  for (*_, leaf), path in zip(leaves, paths))


CASES = {
    "one row": [(1, "en", "a")],
    "nulls, repeated ids and rows, texts that look like two columns": [
        (3, "en", None), (3, "en", "2:xy"), (1, None, ""), (None, "en", "a"), (2, "é", "ü" * 40), (2, "é", "ü" * 40), (4, "en", "-")],
    "more rows than a block holds": [(i * 7 % 2600, "en" if i % 9 else None, f"t{i}") for i in range(2600)],
}


@pytest.mark.parametrize("case", CASES)
def test_proofs_equal_a_plain_tree(spark, case):
    rows = CASES[case]
    found = merkle_manifest.manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS).select(
        "leaf", "group_root", "root", merkle_manifest.proof_hash(F.col("siblings")),
        merkle_manifest.fold(F.col("leaf"), F.col("siblings")).alias("folded")).collect()
    assert sorted(tuple(r)[:4] for r in found) == expected(rows)
    assert all(r.folded == r.root for r in found)


def test_a_changed_row_fails_its_proof_and_only_its_own(spark):
    # The table's own columns may have the names that the operator uses.
    docs = spark.createDataFrame([(i, "en", "x", i % 3) for i in range(5)], "doc_id long, lang string, hash string, size int")
    now = merkle_manifest.row_hash(F.col("doc_id"), F.when(F.col("doc_id") == 2, "y").otherwise(F.col("hash")))
    proofs = merkle_manifest.manifest(docs, ["doc_id", "hash"], carry={"now": now, "row": F.col("size")})
    good = proofs.select("doc_id", "row", merkle_manifest.fold(F.col("now"), F.col("siblings")) == F.col("root"))
    assert sorted(map(tuple, good.collect())) == [(i, i % 3, i != 2) for i in range(5)]


def test_an_empty_table_has_no_proofs(spark):
    assert merkle_manifest.manifest(spark.createDataFrame([], SCHEMA), COLUMNS).collect() == []
