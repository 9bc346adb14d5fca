"""Tiling of reordered passages against a plain search over all pairs of places."""

from __future__ import annotations

import random

import numpy as np

from icuflow.llm.decontamination import ItemSet, find_contamination, tiles


def plain_tiles(item: list[int], text: list[int], width: int) -> list[tuple[int, int, int]]:
    item_used, text_used, found = [False] * len(item), [False] * len(text), []
    while True:
        matches: dict[int, list[tuple[int, int]]] = {}
        for p in range(len(item)):
            for t in range(len(text)):
                n = 0
                while p + n < len(item) and t + n < len(text) and item[p + n] == text[t + n] and not item_used[p + n] and not text_used[t + n]:
                    n += 1
                matches.setdefault(n, []).append((p, t))
        longest = max(matches, default=0)
        if longest < width:
            return found
        for p, t in matches[longest]:
            if not any(item_used[p:p + longest]) and not any(text_used[t:t + longest]):
                item_used[p:p + longest] = text_used[t:t + longest] = [True] * longest
                found.append((p, t, longest))


def test_tiles_equal_a_plain_search():
    rng = random.Random(4)
    for _ in range(400):
        letters = rng.choice([1, 2, 4])
        item, text = ([1 + rng.randrange(letters) for _ in range(rng.randrange(1, 25))] for _ in range(2))
        width = rng.randrange(1, 5)
        assert tiles(np.array(item, np.uint64), np.array(text, np.uint64), width) == plain_tiles(item, text, width)


def test_a_million_equal_words():
    items = ItemSet([("zeros", [b"0"] * 60), ("other", [b"0"] * 30 + [b"x"] * 30)], 5, 0.8)
    [(_, item, coverage, spans)] = items("doc", b"0 " * 1_000_000)
    assert (item, coverage, spans) == ("zeros", 1.0, [(0, 60)])


def test_short_items_reordered_passages_and_odd_rows(spark):
    sentences = ["the first part of this item stands here", "and the second part is over there", "while a third one ends it"]
    items = [(1, " ".join(sentences)), (2, "Forty-two!"), (3, ""), (4, None), (4, None)]
    docs = [
        (1, f"{sentences[2]} x {sentences[0]} y {sentences[1]}"), (2, "The answer is: forty two."), (3, "forty and two"), (4, None), (5, ""),
        (2, "The answer is: forty two."), (None, sentences[0]),
    ]
    docs = spark.createDataFrame([(*d, 0.5) for d in docs], "doc_id long, text string, coverage double")
    items = spark.createDataFrame(items, "item_id long, text string")
    found = sorted((r["doc_id"], r["item_id"], r["coverage"], [tuple(s) for s in r["spans"]]) for r in find_contamination(docs, items).collect())
    short = (2, 2, 1.0, [(3, 5)])
    assert found == [(1, 1, 1.0, [(0, 6), (7, 15), (16, 23)]), short, short]
    assert find_contamination(docs.limit(0), items).count() == find_contamination(docs, items.limit(0)).count() == 0
