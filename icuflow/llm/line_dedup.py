"""Lines that many documents share, dropped by probing a minimal perfect hash index.

Lines are counted by a 128-bit hash of their key. Those found in enough documents are indexed in
shards: a minimal perfect hash gives each one a slot in two compact arrays, a fingerprint that
rejects all other lines and the number of documents. Tasks probe the arrays line by line, so no
line is ever joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from icuflow.llm.rows import fields, id_and_bytes, map_rows
from icuflow.session import ship_code
from icuflow.sources.sinks import materialize

SHARD_LINES = 1 << 16
# Shards held by a task at once: about a megabyte each. A larger index is probed in several passes.
SHARDS_PER_PASS = 64
_SLOT, _PRINT = 42, 43
_INDEX = "shard int, sizes array<bigint>, bits binary, prints binary, counts binary"


def line_key(line: bytes) -> bytes:
    """What two lines must share to be the same: no outer ASCII white space, A-Z in lower case."""
    return line.strip().lower()


def mixed(a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
    """A well-spread number for each pair of hashes, different at every level."""
    x = a + b * np.uint64(2 * level + 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers n known keys from 0 to n - 1 without storing them.

    Each level has two bits per key that is left; a key that has its bit to itself is settled
    there, the others go on to the next level. A key's number is the count of set bits before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def build(cls, a: np.ndarray, b: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(a):
            size = -(-2 * len(a) // 64) * 64
            at = (mixed(a, b, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            a, b = a[~alone[at]], b[~alone[at]]
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, np.uint64))

    def numbers(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for some that are unknown; other unknown keys get any number."""
        out, left, start = np.full(len(a), -1, np.int64), np.arange(len(a)), 0
        for level, size in enumerate(self.sizes):
            at = start + (mixed(a[left], b[left], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[found]] = (self.before[at >> 6] + below)[found]
            left, start = left[~found], start + size
        return out


def build_shard(frame: pd.DataFrame) -> pd.DataFrame:
    a, b = (frame[c].to_numpy(np.int64).view(np.uint64) for c in ("a", "b"))
    table = PerfectHash.build(a, b)
    slots = table.numbers(a, b)
    prints, counts = np.zeros(len(a), np.uint64), np.zeros(len(a), np.int64)
    prints[slots], counts[slots] = b, frame["documents"]
    return pd.DataFrame({
        "shard": [int(frame["shard"].iloc[0])], "sizes": [table.sizes], "bits": [table.bits.tobytes()],
        "prints": [prints.tobytes()], "counts": [counts.tobytes()],
    })


class LineIndex:
    """Some shards of the index, ready to be probed."""

    def __init__(self, rows: list, shards: int):
        self.shards = shards
        self.tables = {
            r["shard"]: (PerfectHash(r["sizes"], np.frombuffer(r["bits"], np.uint64)), np.frombuffer(r["prints"], np.uint64),
                         np.frombuffer(r["counts"], np.int64))
            for r in rows
        }

    def documents(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """In how many documents each line occurs; 0 for lines that aren't in these shards."""
        out, shard = np.zeros(len(a), np.int64), (a % np.uint64(self.shards)).astype(np.int64)
        for number, (table, prints, counts) in self.tables.items():
            mine = np.flatnonzero(shard == number)
            slots = table.numbers(a[mine], b[mine])
            known = slots >= 0
            known[known] = prints[slots[known]] == b[mine][known]
            out[mine[known]] = counts[slots[known]]
        return out


def count_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """(a, b, documents) for the hash of every distinct line key of at least ``min_chars`` code points."""
    schema = T.StructType().add("a", "long").add("b", "long")

    def hashes(_, data: bytes) -> Iterator[tuple[int, int]]:
        for key in {line_key(x) for x in data.split(b"\n")}:
            if len(key) >= min_chars and (min_chars < 2 or len(key.decode()) >= min_chars):
                a, b = xxhash.xxh64_intdigest(key, _SLOT), xxhash.xxh64_intdigest(key, _PRINT)
                yield a - (a >> 63 << 64), b - (b >> 63 << 64)

    lines = map_rows(id_and_bytes(docs, id_col, text_col), hashes, schema)
    return lines.groupBy("a", "b").agg(F.count("*").alias("documents"))


def drop_common_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10, min_chars: int = 1,
    shards_per_pass: int = SHARDS_PER_PASS,
) -> DataFrame:
    """Documents without the lines that occur in at least ``min_docs`` of them.

    One row per input row: the id, ``text`` (the other lines, joined by line feeds), ``n_lines``
    (before) and ``n_dropped``. Null and empty texts are one empty line, and lines shorter than
    ``min_chars`` always stay. A repeated row counts as one more document.
    """
    ship_code()
    spark = docs.sparkSession
    common = materialize(count_lines(docs, id_col, text_col, min_chars).where(F.col("documents") >= min_docs), "common-lines")
    shards = max(1, -(-common.count() // SHARD_LINES))
    # The shard is the unsigned remainder of the slot hash, as the tasks compute it.
    shard = F.pmod(F.pmod("a", F.lit(shards)) + F.when(F.col("a") < 0, F.lit(2 ** 64 % shards)).otherwise(0), F.lit(shards))
    index = materialize(common.withColumn("shard", shard.cast("int")).groupBy("shard").applyInPandas(build_shard, _INDEX), "line-index")

    schema = fields(docs, id_col, ("_text", "binary"), ("n_lines", "bigint"), ("n_dropped", "bigint"))
    arrow = to_arrow_schema(schema)
    out = id_and_bytes(docs, id_col, text_col).select(
        "*", F.lit(None).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")
    )
    for first in range(0, shards, shards_per_pass):
        rows = index.where(F.col("shard").between(first, first + shards_per_pass - 1)).collect()
        held = spark.sparkContext.broadcast([r.asDict() for r in rows])

        def probe(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            table = LineIndex(held.value, shards)
            for batch in batches:
                lines = [text.split(b"\n") for text in batch.column(1).to_pylist()]
                keys = [line_key(x) for text in lines for x in text]
                a, b = (np.fromiter((xxhash.xxh64_intdigest(k, s) for k in keys), np.uint64, len(keys)) for s in (_SLOT, _PRINT))
                stays, at, texts, dropped = (table.documents(a, b) < min_docs).tolist(), 0, [], []
                for text in lines:
                    kept = [x for x, stay in zip(text, stays[at:at + len(text)]) if stay]
                    at += len(text)
                    texts.append(b"\n".join(kept))
                    dropped.append(len(text) - len(kept))
                before = [n if n is not None else len(x) for n, x in zip(batch.column(2).to_pylist(), lines)]
                dropped = [n + more for n, more in zip(batch.column(3).to_pylist(), dropped)]
                columns = [batch.column(0).cast(arrow.field(0).type), *(pa.array(c, f.type) for c, f in zip((texts, before, dropped), list(arrow)[1:]))]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

        out = out.mapInArrow(probe, schema)
        if first + shards_per_pass < shards:
            out = materialize(out, "lines-left")  # otherwise all passes would run at once, each with its shards
    return out.select(id_col, F.col("_text").cast("string").alias("text"), "n_lines", "n_dropped")
