"""Stretches of text that repeat themselves word for word, found with suffix trees.

A run repeats one group of words at least twice in a row. Every run holds a Lyndon word (one that
sorts before all of its own endings) as long as its period, and that word is the longest one from
where it starts, in one of the two alphabet orders. So a text of n words has fewer than 2 n
candidates. Each is extended to both sides as far as its period lasts, which takes one look at a suffix
tree of the text and one at that of the reversed text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from icuflow.llm.rows import fields, id_and_bytes, map_rows

_NODE_BITS = 32


class SuffixTree:
    """Ukkonen's tree of a list of numbers, kept as the order of its suffixes and their common beginnings.

    ``rank`` has the place of each suffix in sorted order. ``shared`` answers how many numbers any two
    suffixes have in common at their start: a tour of the tree passes between two leaves through
    their lowest common ancestor, the shallowest node on the way.
    """

    def __init__(self, text: list[int]):
        text = [*text, -1]  # ends every suffix in a leaf of its own, sorted first
        keys, kids, start, length = self.grow(text)
        self.tour(len(text), keys, kids, start, length)

    @staticmethod
    def grow(text: list[int]) -> tuple[np.ndarray, np.ndarray, list[int], list[int]]:
        """Edges as sorted (node, first number) keys with the node below, and each node's edge text."""
        size = len(text)
        start, length, link = [0], [0], [0]
        child: dict[int, int] = {}
        node = edge = along = waiting = 0  # the place where the next suffix is to be added
        for at, number in enumerate(text):
            waiting += 1
            above = 0  # an inner node made in this step, still without its suffix link
            while waiting:
                if not along:
                    edge = at
                key = (node << _NODE_BITS) + text[edge] + 1
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    start.append(at)
                    length.append(size - at)
                    link.append(0)
                    if above:
                        link[above] = node
                        above = 0
                else:
                    if along >= length[below]:
                        edge += length[below]
                        along -= length[below]
                        node = below
                        continue
                    first = start[below]
                    if text[first + along] == number:
                        along += 1
                        if above:
                            link[above] = node
                        break
                    inner = len(start)
                    start += (first, at)
                    length += (along, size - at)
                    link += (0, 0)
                    child[key] = inner
                    child[(inner << _NODE_BITS) + number + 1] = inner + 1
                    child[(inner << _NODE_BITS) + text[first + along] + 1] = below
                    start[below] += along
                    length[below] -= along
                    if above:
                        link[above] = inner
                    above = inner
                waiting -= 1
                if node:
                    node = link[node]
                elif along:
                    along -= 1
                    edge = at - waiting + 1
        keys = np.fromiter(child.keys(), np.int64, len(child))
        order = np.argsort(keys)
        return keys[order], np.fromiter(child.values(), np.int64, len(child))[order], start, length

    def tour(self, size: int, keys: np.ndarray, kids: np.ndarray, start: list[int], length: list[int]) -> None:
        borders = np.searchsorted(keys >> _NODE_BITS, np.arange(len(start) + 1)).tolist()
        below = kids.tolist()
        suffixes, between = [], []
        pending, lowest = [(0, 0, 0)], size
        while pending:
            node, depth, parent_depth = pending.pop()
            lowest = min(lowest, parent_depth)
            first, last = borders[node], borders[node + 1]
            if first == last:
                suffixes.append(size - depth)
                between.append(lowest)
                lowest = size
            else:
                pending += [(k, depth + length[k], depth) for k in reversed(below[first:last])]
        self.rank = np.empty(size, np.int64)
        self.rank[suffixes] = np.arange(size)
        # Row k has the least of each 2**k neighbours, so that two of its entries cover any stretch.
        self.least = [np.array(between, np.int32)]
        while 2 ** len(self.least) <= size:
            row, half = self.least[-1], 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(row[:-half], row[half:]))

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common start of suffixes ``a`` and ``b``, pair by pair; the two differ."""
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            mine = level == k
            out[mine] = np.minimum(self.least[k][low[mine] + 1], self.least[k][high[mine] - 2 ** int(k) + 1])
        return out


def next_smaller(ranks: list[int]) -> list[int]:
    """For each place, the next one with a smaller value; the length of the list if there is none."""
    out, waiting = [len(ranks)] * len(ranks), []
    for at, rank in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > rank:
            out[waiting.pop()] = at
        waiting.append(at)
    return out


def runs_within(text: list[int], min_length: int) -> np.ndarray:
    """All runs (start, length, period) of ``text`` with at least ``min_length`` numbers, in order."""
    size = len(text)
    forward, backward = SuffixTree(text), SuffixTree(text[::-1])
    ranks = forward.rank[:size]
    first = np.tile(np.arange(size), 2)
    after = np.array(next_smaller(ranks.tolist()) + next_smaller((-ranks).tolist()))
    # In the second order the end of the text sorts last, so that nothing ends there; the first one finds those runs.
    real = (after < size) | (np.arange(2 * size) < size)
    first, after = first[real], after[real]
    inside, period = after < size, after - first
    right, left = after.copy(), first.copy()
    right[inside] += forward.shared(first[inside], after[inside])
    back = first > 0
    left[back] -= backward.shared(size - first[back], size - after[back])
    found = np.stack([left, right - left, period], axis=1)
    return np.unique(found[found[:, 1] >= np.maximum(min_length, 2 * period)], axis=0)


def repeating_stretches(text: np.ndarray, min_length: int) -> list[tuple[int, int]]:
    """Stretches (start, end) outside which no run can lie.

    A run of length L and period q repeats at least half of its words, so each of its words lies in a
    window of ``min_length / 2`` that occurs again in the run. Stretches made of such windows are
    searched again for windows that recur within the same stretch, until none gets smaller.
    """
    width = max(1, min_length // 2)
    count = len(text) - width + 1
    if len(text) < min_length:
        return []
    windows = text[:count].astype(np.uint64)
    for i in range(1, width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + text[i:count + i].astype(np.uint64)
    places = np.arange(count)
    stretch, before = np.zeros(count, np.int64), None
    while before is None or len(places) < before:
        before = len(places)
        order = np.lexsort((windows[places], stretch))
        same = (windows[places[order]][1:] == windows[places[order]][:-1]) & (stretch[order][1:] == stretch[order][:-1])
        again = np.zeros(len(places), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        places = places[again]
        stretch = np.cumsum(np.diff(places, prepend=places[:1]) > width)
    if not len(places):
        return []
    starts = np.flatnonzero(np.diff(stretch, prepend=-1))
    ends = np.append(starts[1:], len(places)) - 1
    return [(int(a), int(b) + width) for a, b in zip(places[starts], places[ends]) if b + width - a >= min_length]


def find_runs(words: list[bytes], min_length: int = 12) -> list[tuple[int, int, int]]:
    """All runs (first word, words, period) of at least ``min_length`` words and two periods, in order."""
    numbers: dict[bytes, int] = {}
    text = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    return [
        (start + a, n, q) for a, b in repeating_stretches(text, min_length)
        for start, n, q in runs_within(text[a:b].tolist(), min_length).tolist()
    ]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, each run cut to its first period."""
    repeated = np.zeros(len(words) + 1, np.int64)
    for start, n, period in runs:
        repeated[start + period] += 1
        repeated[start + n] -= 1
    return b" ".join(w for w, r in zip(words, np.cumsum(repeated).tolist()) if not r)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 12) -> DataFrame:
    """Every stretch in which a document repeats the same words at least twice in a row.

    One row per input row: the id, ``n_words``, ``runs`` (first word from 0, length and smallest period,
    in words; each as long as its period lasts and at least ``min_length``) and ``collapsed``, the words
    with all but the first period of each run left out, joined by single blanks. Words are divided
    by ASCII white space. Null and empty texts have no words; repeated rows are each searched.
    """
    schema = fields(
        docs, id_col, ("n_words", "bigint"), ("runs", "array<struct<start: bigint, length: bigint, period: bigint>>"),
        ("collapsed", "string"),
    )

    def search(key, data: bytes) -> Iterator[tuple]:
        words = data.split()
        runs = find_runs(words, min_length)
        yield key, len(words), runs, without_repeats(words, runs).decode()

    return map_rows(id_and_bytes(docs, id_col, text_col), search, schema)
