"""Periodic runs against a search of all periods."""

from __future__ import annotations

import random

from icuflow.llm.periodic_runs import SuffixTree, find_runs, periodic_runs


def plain_runs(words: list, min_length: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - q:
            end = at
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end - at + q >= max(min_length, 2 * q):
                found.setdefault((at, end - at + q), q)
            at = max(end, at + 1)
    return sorted((start, n, q) for (start, n), q in found.items())


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(1)
    for _ in range(1500):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(70))]
        if words and rng.random() < 0.5:
            start = rng.randrange(len(words))
            period = 1 + rng.randrange(max(1, (len(words) - start) // 2))
            words = words[:start] + [words[start + i % period] for i in range(len(words) - start)]
        for min_length in (2, 5, 12):
            assert find_runs(words, min_length) == plain_runs(words, min_length)


def test_suffix_tree_orders_and_compares_suffixes():
    rng = random.Random(3)
    text = [rng.randrange(3) for _ in range(300)]
    tree = SuffixTree(text)
    assert sorted(range(301), key=lambda i: text[i:]) == sorted(range(301), key=lambda i: tree.rank[i])
    pairs = [(a, b) for a, b in ((rng.randrange(301), rng.randrange(301)) for _ in range(500)) if a != b]
    common = [next((n for n, (x, y) in enumerate(zip(text[a:], text[b:])) if x != y), min(300 - a, 300 - b)) for a, b in pairs]
    assert tree.shared(*map(list, zip(*pairs))).tolist() == common


def test_documents_are_collapsed_to_first_periods(spark):
    line = "one two three four five six"
    texts = ["", None, line, f"start {line}\n{line}\t{line} one end", "a " * 100_000, "x " * 11, "x " * 12]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)] + [(3, texts[3], "x")], "doc_id long, text string, runs string")
    got = sorted((r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(docs).collect())
    copy = (3, 21, [(1, 19, 6)], f"start {line} end")
    assert got == [
        (0, 0, [], ""), (1, 0, [], ""), (2, 6, [], line), copy, copy, (4, 100_000, [(0, 100_000, 1)], "a"), (5, 11, [], ("x " * 11).strip()), (6, 12, [(0, 12, 1)], "x"),
    ]
    assert periodic_runs(docs.limit(0)).count() == 0
