"""Lengths of texts in word pieces, counted by a linear longest-match automaton.

The greedy tokenizer takes the longest piece in the vocabulary again and again. The automaton
walks the vocabulary's trie one byte at a time. Where the trie has no way on, the failure link
leads to the node of what is left after the pieces that greedy matching takes off the front; how
many those are is stored with the link, so pieces are counted without being built.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuflow.llm.rows import fields, map_rows

# The tokenizer's own split into words: contractions, letters, single digits, other symbols.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = 256
CACHED_WORDS = 1 << 18


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str, end: str = "</w>") -> list[tuple[int, ...]]:
    """Pieces of a tokenizer file as byte values, with WORD_END where a piece must end its word."""
    with open(path, encoding="utf-8") as file:
        pieces = json.load(file)["model"]["vocab"]
    symbols = byte_symbols()
    out = []
    for piece in pieces:
        body = piece.removesuffix(end)
        if body and all(c in symbols for c in body):
            out.append((*(symbols[c] for c in body), *[WORD_END] * (body != piece)))
    return out


class PieceCounter:
    """``ways[n]`` are the children of node n, ``fail[n]`` its failure link and ``popped[n]`` the pieces taken off."""

    def __init__(self, pieces: list[tuple[int, ...]]):
        self.ways: list[dict[int, int]] = [{}]
        complete = set()
        for piece in pieces:
            node = 0
            for symbol in piece:
                if symbol not in self.ways[node]:
                    self.ways[node][symbol] = len(self.ways)
                    self.ways.append({})
                node = self.ways[node][symbol]
            complete.add(node)
        self.fail: list[int | None] = [None] * len(self.ways)
        self.popped = [0] * len(self.ways)
        level = [0]
        while level:
            following = []
            for parent in level:
                for symbol, node in self.ways[parent].items():
                    following.append(node)
                    if node in complete:
                        self.fail[node], self.popped[node] = 0, 1
                        continue
                    back, popped = self.fail[parent], self.popped[parent]
                    while back is not None and symbol not in self.ways[back]:
                        popped += self.popped[back]
                        back = self.fail[back]
                    if back is not None:
                        self.fail[node], self.popped[node] = self.ways[back][symbol], popped
            level = following

    def count(self, word: bytes) -> int:
        """Pieces of one word; a word that the vocabulary can't spell is one unknown piece."""
        ways, fail, popped, node, pieces = self.ways, self.fail, self.popped, 0, 0
        for symbol in (*word, WORD_END):
            while symbol not in ways[node]:
                pieces += popped[node]
                node = fail[node]
                if node is None:
                    return 1
            node = ways[node][symbol]
        while node:
            pieces += popped[node]
            node = fail[node]
            if node is None:
                return 1
        return pieces


@lru_cache(maxsize=1)
def automaton(path: str) -> PieceCounter:
    return PieceCounter(read_vocabulary(path))


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``n_words`` and ``n_tokens`` of every text under a word-piece vocabulary.

    ``vocabulary`` is the path of a tokenizer file with byte-level pieces and word ends; by
    default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. The driver reads it and
    sends it to the tasks. Texts are lower-cased. One row per input row; null and empty texts
    have no tokens.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counter = docs.sparkSession.sparkContext.broadcast(automaton(path))
    split = regex.compile(WORD_PATTERN)
    known: dict[str, int] = {}

    def counted(key, text: str):
        total = words = 0
        for match in split.finditer(text.lower()):
            word = match.group()
            pieces = known.get(word)
            if pieces is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                pieces = known[word] = counter.value.count(word.encode())
            total += pieces
            words += 1
        yield key, words, total

    schema = fields(docs, id_col, ("n_words", "bigint"), ("n_tokens", "bigint"))
    return map_rows(docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("_text")), counted, schema)
