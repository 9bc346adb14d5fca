"""Exact, near-duplicate and line deduplication against brute force and SQL."""

from __future__ import annotations

import random
from contextlib import contextmanager

import duckdb
import numpy as np
import pytest
import xxhash

from icuflow.llm import line_dedup, queries, simhash
from icuflow.llm.exact_dedup import exact_duplicates
from icuflow.llm.line_dedup import PerfectHash, drop_common_lines
from icuflow.llm.simhash import fingerprint, links_within, near_duplicates
from icuflow.sources.sinks import materialize
from tests.support import assert_same_rows, data_dir

DOCS = "doc_id long, text string, kept string, _text string"


@pytest.fixture(scope="module")
def con():
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir('sf0.01')}/documents.parquet')")
    return con


def test_exact_groups_match_sql(spark, con):
    assert_same_rows(queries.exact_duplicate_groups(spark, data_dir("sf0.01")), queries.reference_sql("exact_duplicate_groups"), con)


def test_line_removal_matches_sql(spark, con):
    assert_same_rows(queries.common_line_removal(spark, data_dir("sf0.01")), queries.reference_sql("common_line_removal"), con)


def test_exact_groups_of_odd_rows(spark):
    long = "x " * 100_000
    rows = [(3, "a  b"), (1, "a\t\nb"), (1, "a\t\nb"), (4, None), (2, ""), (None, "a b"), (None, "alone"), (7, long + "1"), (8, long + "2"), (9, " a b")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)
    got = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(docs).collect()}
    assert got == {
        (3, 1, 4, False), (1, 1, 4, True), (None, 1, 4, False), (4, 2, 2, False), (2, 2, 2, True),
        (None, None, 1, True), (7, 7, 1, True), (8, 8, 1, True), (9, 9, 1, True),
    }


def test_unique_texts_are_not_hashed_in_full(spark):
    docs = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three"), (4, "one")], "doc_id long, text string")
    digests = {r["doc_id"]: r["digest"] for r in exact_duplicates(docs).collect()}
    assert digests[3] is None and digests[1] == digests[4] is not None


def test_operators_accept_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert exact_duplicates(docs).count() == near_duplicates(docs).count() == drop_common_lines(docs).count() == 0


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "one Two", "a b c", "A b c d e f g É", "x y z " * 30_000])
def test_fingerprint(text):
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def groups_by_brute_force(values: list[int], bits: int) -> set[frozenset[int]]:
    left, groups = set(values), set()
    while left:
        queue = [left.pop()]
        group = set(queue)
        while queue:
            point = queue.pop()
            near = {v for v in left if (v ^ point).bit_count() <= bits}
            left -= near
            group |= near
            queue += near
        groups.add(frozenset(group))
    return groups


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_tree_links_connect_exactly_what_is_close(bits):
    rng = random.Random(bits)
    values = {rng.getrandbits(64) for _ in range(900)}
    for start in list(values)[:60]:  # chains and dense clouds of near copies
        for _ in range(30):
            start ^= 1 << rng.randrange(64)
            values.add(start ^ (1 << rng.randrange(64)))
    links = links_within(np.array(sorted(values), np.uint64), bits)
    assert all((a ^ b).bit_count() <= bits for a, b in links)
    neighbours: dict[int, set[int]] = {v: set() for v in values}
    for a, b in links:
        neighbours[a].add(b)
        neighbours[b].add(a)
    found, left = set(), set(values)
    while left:
        queue = [left.pop()]
        group = set(queue)
        while queue:
            new = neighbours[queue.pop()] - group
            group |= new
            queue += new
        left -= group
        found.add(frozenset(group))
    assert found == groups_by_brute_force(list(values), bits)


def test_near_duplicates_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr("icuflow.llm.simhash.SHARD_SIZE", 64)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 60, 400]))) for _ in range(500)]
    texts += [t + " end" for t in texts[::3]] + [t.upper() for t in texts[::5]] + ["", None, " "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = {i: plain_fingerprint(t or "") for i, t in enumerate(texts)}
    least = {v: min(i for i, p in prints.items() if p in group) for group in groups_by_brute_force(list(prints.values()), 2) for v in group}
    got = {r["doc_id"]: (r["fingerprint"] % 2 ** 64, r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (p, least[p]) for i, p in prints.items()}


def test_perfect_hash_numbers_every_key_once():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 2 ** 64, (2, 5000), np.uint64)
    table = PerfectHash.build(a, b)
    assert sorted(table.numbers(a, b)) == list(range(5000)) and 64 * len(table.bits) < 5 * 5000
    assert table.numbers(b, a).max() < 5000


def test_lines_dropped_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 3)
    texts = [f" Shared {i % 7}\t\nown {n}\n\nCOMMON\nCommon " for n in range(40) for i in (n, n + 1)] + [None, "", "common", "\n"]
    docs = spark.createDataFrame([(n, t, "x", "y") for n, t in enumerate(texts)], DOCS)
    keys = [{x.strip().lower() for x in (t or "").split("\n")} for t in texts]
    expected = {}
    for n, t in enumerate(texts):
        lines = (t or "").split("\n")
        stay = [x for x in lines if not x.strip() or sum(x.strip().lower() in k for k in keys) < 10]
        expected[n] = ("\n".join(stay), len(lines), len(lines) - len(stay))
    left = drop_common_lines(docs, shards_per_pass=1)
    assert left._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1  # one pass's shards in memory at a time
    got = left.collect()
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in got} == expected


@contextmanager
def joins_split_early(spark):
    """Settings under which Spark splits joins of small test tables as it does those of large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_a_text_with_very_many_copies_is_joined_in_parts(spark):
    docs = spark.range(0, 200_000, 1, 16).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'copied' ELSE concat('t', id % 50000) END AS text")
    with joins_split_early(spark):
        found = exact_duplicates(docs)
        assert max(r["group_size"] for r in found.collect()) == 66_667
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()


def test_a_very_large_group_of_links_is_joined_in_parts(spark, monkeypatch):
    joined = []
    monkeypatch.setattr(simhash, "materialize", lambda df, name: joined.append((name, df)) or materialize(df, name))
    links = spark.range(1, 150_000, 1, 16).selectExpr("IF(id % 2 = 0, 0, abs(xxhash64(id - id % 5)) + 1) AS a", "abs(xxhash64(id)) + 1 AS b")
    with joins_split_early(spark):
        roots = simhash.components(links)
        assert roots.where("root = 0").count() > 75_000
    monkeypatch.undo()
    with joins_split_early(spark):
        large = next(df for name, df in joined if name == "links-to-least")
        large.collect()
        assert "skew=true" in large._jdf.queryExecution().executedPlan().toString()
