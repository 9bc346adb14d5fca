"""Merkle manifest against a tree built level by level."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from icuflow.llm.manifest import folded, merkle_manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"
NAMES = [c.split()[0] for c in COLUMNS.split(", ")]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(level: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    proofs, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for i, p in enumerate(at):
            run = level[p // 8 * 8:p // 8 * 8 + 8]
            proofs[i].append(("".join(run[:p % 8]), "".join(run[p % 8 + 1:])))
            at[i] = p // 8
        level = [digest("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
    return level[0], proofs


def plain_manifest(rows: list[tuple]) -> Counter:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([x[2] for x in sorted(groups[g])]) for g in names]
    root, above = tree([subroot for subroot, _ in trees])
    return Counter(
        (i if known else None, own, subroot, root, tuple(proof + top))
        for g, (subroot, proofs), top in zip(names, trees, above) for (known, i, own), proof in zip(sorted(groups[g]), proofs)
    )


@pytest.mark.parametrize("sizes", [{"en": 1300, "de": 9, None: 1, "": 8, "é": 64, "z": 65}, {"en": 1}, {f"l{i}": 1 + i % 3 for i in range(70)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rng = random.Random(2)
    rows = [
        (None if i % 50 == 7 else rng.randrange(10 ** 9), f"s{i % 3}", g, i, rng.choice([None, "", "Aé b\n", "x" * 5000]))
        for g, n in sizes.items() for i in range(n)
    ]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, COLUMNS)
    got = merkle_manifest(docs, NAMES).collect()
    assert Counter((r["doc_id"], r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["proof"]))) for r in got) == plain_manifest(rows)


def test_changed_rows_do_not_fold_to_the_root(spark):
    docs = spark.range(100).selectExpr("id AS doc_id", "'s' AS source", "IF(id < 60, 'en', 'de') AS lang", "3L AS n_chars", "'Abc' AS text")
    # The copy is deliberately wrong in a few rows.
    copy = docs.withColumn("copied", F.when(F.col("doc_id") % 10 == 0, "abc").otherwise(F.col("text")))
    proved = merkle_manifest(copy, NAMES, received={"text": "copied"}).withColumn("folded", folded(F.col("received_leaf"), F.col("proof")))
    assert {r["doc_id"] for r in proved.collect() if r["folded"] != r["root"]} == set(range(0, 100, 10))


def test_empty_table(spark):
    assert merkle_manifest(spark.createDataFrame([], COLUMNS), NAMES).count() == 0
