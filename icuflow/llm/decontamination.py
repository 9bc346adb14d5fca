"""Documents that contain benchmark items, whole or in another order, by greedy string tiling.

Windows of words that an item and a document share, found through running Karp-Rabin hashes,
are the seeds. From them the longest common passages that don't overlap are marked one after
another. The share of an item's words under these tiles is its coverage, which stays high when
sentences were moved around.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuflow.llm.rows import fields, id_and_bytes, map_rows, plain_words

# Benchmark words sent to the tasks at once; a larger benchmark takes several passes.
WORDS_PER_PASS = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)


def lower_words(data: bytes) -> list[bytes]:
    """Words in lower case, letters outside ASCII included."""
    return plain_words(data.decode().lower().encode())


def window_hashes(ids: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``width`` numbers, modulo 2**64."""
    count = max(0, len(ids) - width + 1)
    out = np.zeros(count, np.uint64)
    for i in range(width):
        out = out * np.uint64(_BASE) + ids[i:i + count]
    return out


class Windows:
    """Karp-Rabin hashes of all windows of some numbers, for any width, and which windows are unmarked."""

    def __init__(self, ids: np.ndarray):
        size = len(ids)
        power, self.back = np.full(size + 1, _BASE, np.uint64), np.full(size + 1, _INVERSE, np.uint64)
        power[0] = self.back[0] = 1
        power, self.back = np.multiply.accumulate(power), np.multiply.accumulate(self.back)
        self.sums = np.zeros(size + 1, np.uint64)
        np.add.accumulate(ids * power[:size], out=self.sums[1:])
        self.used = np.zeros(size, bool)

    def free(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the windows without a marked number, and their hashes."""
        marked = np.concatenate([[0], np.cumsum(self.used)])
        at = np.flatnonzero(marked[width:] == marked[:-width])
        return at, (self.sums[at + width] - self.sums[at]) * self.back[at]


def shared(item: Windows, text: Windows, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of the unmarked item windows, and of the unmarked text windows that equal one of them."""
    places, hashes = item.free(width)
    at, values = text.free(width)
    known = np.sort(hashes)
    hit = known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(at), bool)
    return places, hashes, at[hit], values[hit]


def tiles(item: np.ndarray, text: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Non-overlapping common passages (item start, text start, length) of ``width`` or more, longest first.

    The length of the longest unmarked passage is found by bisection, as each part of a passage is
    one too. All passages of that length are marked in order of their places, and the search
    goes on with what is left. Memory grows with the texts, not with the pairs of equal windows.
    """
    a, b, found = Windows(item), Windows(text), []
    longest = min(len(item), len(text))
    while longest >= width:
        low, high = width - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            if len(shared(a, b, middle)[2]):
                low = middle
            else:
                high = middle - 1
        longest = low
        if longest < width:
            break
        places, hashes, at, values = shared(a, b, longest)
        order = np.argsort(values, kind="stable")
        at, values = at[order], values[order]
        following: dict[int, int] = {}  # text places of each hash that were tried before are marked or differ
        for p, value in zip(places.tolist(), hashes.tolist()):
            if a.used[p:p + longest].any():
                continue
            t = following.get(value, int(np.searchsorted(values, np.uint64(value))))
            while t < len(at) and int(values[t]) == value:
                start = int(at[t])
                t += 1
                if not b.used[start:start + longest].any() and np.array_equal(item[p:p + longest], text[start:start + longest]):
                    a.used[p:p + longest] = b.used[start:start + longest] = True
                    found.append((p, start, longest))
                    break
            following[value] = t
        longest -= 1
    return found


class ItemSet:
    """Benchmark items with the hashes of their word windows; an item shorter than ``width`` is one window."""

    def __init__(self, items: list[tuple[object, list[bytes]]], width: int, coverage: float):
        self.coverage, self.keys = coverage, [key for key, _ in items]
        self.numbers: dict[bytes, int] = {}
        self.items = [np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.uint64) for _, words in items]
        self.tables = []
        for size in sorted({min(width, len(ids)) for ids in self.items} - {0}):
            mine = [n for n, ids in enumerate(self.items) if min(width, len(ids)) == size]
            hashes = [window_hashes(self.items[n], size) for n in mine]
            values, owner = np.concatenate(hashes), np.repeat(mine, [len(h) for h in hashes])
            place = np.concatenate([np.arange(len(h)) for h in hashes])
            order = np.argsort(values, kind="stable")
            self.tables.append((size, values[order], owner[order], place[order]))

    def __call__(self, key, data: bytes) -> Iterator[tuple]:
        text = np.array([self.numbers.get(w, 0) for w in lower_words(data)], np.uint64)
        for width, hashes, owner, place in self.tables:
            if len(text) < width:
                continue
            at = np.flatnonzero(np.convolve(text > 0, np.ones(width, np.int64), "valid") == width)
            values = window_hashes(text, width)[at]
            different = np.unique(values)
            first = np.searchsorted(hashes, different)
            count = np.searchsorted(hashes, different, "right") - first
            entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            entry = entry[np.argsort(owner[entry], kind="stable")]
            for part in np.split(entry, np.flatnonzero(np.diff(owner[entry])) + 1):
                if len(part):
                    yield from self.compare(key, text, int(owner[part[0]]), width, place[part], at[np.isin(values, hashes[part])])

    def compare(self, key, text: np.ndarray, number: int, width: int, places: np.ndarray, at: np.ndarray) -> Iterator[tuple]:
        """Tile one item whose windows at ``places`` occur in the text, between the first and last of ``at``."""
        item = self.items[number]
        within = np.zeros(len(item) + 1, np.int64)
        within[places] += 1
        within[places + width] -= 1
        if (np.cumsum(within)[:-1] > 0).sum() < self.coverage * len(item):
            return  # tiles can't cover more than the windows do
        start = int(at[0])
        found = tiles(item, text[start:at[-1] + width], width)
        covered = sum(n for _, _, n in found) / len(item)
        if covered >= self.coverage:
            yield key, self.keys[number], covered, sorted((start + t, start + t + n) for _, t, n in found)


def blocks(items: DataFrame, words_per_pass: int) -> Iterator[list[tuple[object, list[bytes]]]]:
    """The items' words in groups of bounded size, fetched partition by partition."""
    block, size = [], 0
    for key, data in items.toLocalIterator():
        words = lower_words(bytes(data))
        if block and size + len(words) > words_per_pass:
            yield block
            block, size = [], 0
        block.append((key, words))
        size += len(words)
    if block:
        yield block


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", width: int = 5, coverage: float = 0.8,
    words_per_pass: int = WORDS_PER_PASS,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it covers to at least ``coverage``.

    Columns: the document's id, the item's id, ``coverage`` (share of the item's words found in
    passages of ``width`` or more words) and ``spans`` (word positions in the document, end
    exclusive). Letter case and punctuation don't count. An item of fewer than ``width`` words is
    found where all of it stands together. Texts and items without words match nothing; repeated
    rows are each reported. If both id columns have
    the same name, the item's is called ``item_id``.
    """
    item_name = item_col if item_col != id_col else "item_id"
    schema = fields(
        docs, id_col, (item_name, benchmark.schema[item_col].dataType.simpleString()), ("coverage", "double"),
        ("spans", "array<struct<start: bigint, end: bigint>>"),
    )
    texts, out = id_and_bytes(docs, id_col, text_col), None
    for block in blocks(id_and_bytes(benchmark, item_col, item_text_col), words_per_pass):
        items = docs.sparkSession.sparkContext.broadcast(ItemSet(block, width, coverage))
        found = map_rows(texts, lambda key, data, items=items: items.value(key, data), schema)
        out = found if out is None else out.union(found)
    return out if out is not None else docs.sparkSession.createDataFrame([], schema)
