"""Near-duplicate documents by SimHash, paired exactly with a vantage-point tree.

Each text becomes a 64-bit fingerprint. A tree of vantage points splits the fingerprint space by
Hamming distance: inside or outside a radius around each point. Two fingerprints at most ``b``
bits apart have a common midpoint within ``ceil(b / 2)`` bits of both. So when a fingerprint is
copied to every shard that a ball of that small radius touches, each close pair meets in at
least one shard, and the triangle inequality rules out all other shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuflow.llm.rows import fields, id_and_bytes, map_rows
from icuflow.session import ship_code
from icuflow.sources.sinks import materialize

HASH_SEED = 42
# Fingerprints per shard aimed at, sampled fingerprints per shard that place its borders, and the
# most shards: together they bound what the driver samples (about a million numbers).
SHARD_SIZE, SAMPLE_PER_SHARD, MAX_SHARDS = 1 << 14, 64, 1 << 14
# Sets up to this size are compared directly instead of being split further.
LEAF_SIZE = 256
_CHUNK = 1 << 16


def fingerprint(data: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text over its word shingles, each counted as often as it occurs.

    A bit is set when more than half of the shingle hashes have it. A text with fewer words than
    a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = data.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        octets = hashes[at:at + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def distances(values: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(values ^ point)


def split(values: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """A vantage point and a radius that halve ``values`` roughly, with few of them near the border.

    None when no radius leaves both sides clearly smaller than the whole.
    """
    best = None
    for point in values[:: max(1, len(values) // 4)][:4]:
        counts = np.bincount(distances(values, point), minlength=65)
        inside = np.cumsum(counts)
        for radius in range(64):
            larger = max(inside[min(64, radius + reach)], len(values) - inside[radius - reach] if radius >= reach else len(values))
            if best is None or larger < best[0]:
                best = (larger, point, radius)
    return None if best[0] > 0.9 * len(values) else (best[1], int(best[2]))


def sides(values: np.ndarray, point: np.uint64, radius: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the values whose ball of radius ``reach`` touches the inside, and the outside."""
    d = distances(values, point).astype(np.int64)
    return d <= radius + reach, d > radius - reach


def build_tree(sample: np.ndarray, shards: int, reach: int) -> list[tuple]:
    """Nodes (point, radius, inner, outer); a child below zero is shard ``-1 - child``."""
    nodes: list[tuple] = []
    leaves = 0

    def grow(values: np.ndarray, parts: int) -> int:
        nonlocal leaves
        cut = split(values, reach) if parts > 1 and len(values) > 1 else None
        if cut is None:
            leaves += 1
            return -leaves
        inner = distances(values, cut[0]) <= cut[1]
        at = len(nodes)
        nodes.append(())
        share = round(parts * float(inner.mean()))
        share = min(max(1, share), parts - 1)
        nodes[at] = (cut[0], cut[1], grow(values[inner], share), grow(values[~inner], parts - share))
        return at

    grow(sample, shards)
    return nodes


def route(values: np.ndarray, nodes: list[tuple], reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (shard, values to compare there); a value near borders goes to several shards."""
    pending = [(0 if nodes else -1, values)]
    while pending:
        at, part = pending.pop()
        if at < 0:
            yield -1 - at, part
        elif len(part):
            point, radius, inner, outer = nodes[at]
            near, far = sides(part, point, radius, reach)
            pending += [(inner, part[near]), (outer, part[far])]


def linked(values: np.ndarray, bits: int) -> Iterator[tuple[int, int]]:
    """Links (value, value found before it) that join all values within ``bits`` of one another.

    Each connected set of n values gives n - 1 links, whatever the number of close pairs.
    """
    rest = values
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            point = queue.pop()
            close = distances(rest, point) <= bits
            if close.any():
                found = rest[close]
                yield from ((int(v), int(point)) for v in found)
                queue.extend(found)
                rest = rest[~close]


def links_within(values: np.ndarray, bits: int) -> set[tuple[int, int]]:
    """Links joining everything within ``bits`` among ``values``, splitting them down to small sets."""
    reach, links, pending = (bits + 1) // 2, set(), [values]
    while pending:
        part = pending.pop()
        cut = split(part, reach) if len(part) > LEAF_SIZE else None
        if cut is None:
            links.update(linked(part, bits))
        else:
            pending += [part[side] for side in sides(part, *cut, reach)]
    return links


def fingerprint_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (column ``print``) within ``bits`` bits."""
    ship_code()
    reach = (bits + 1) // 2
    shards = min(MAX_SHARDS, -(-prints.count() // SHARD_SIZE))
    sample = prints.orderBy(F.xxhash64("print")).limit(SAMPLE_PER_SHARD * shards).toPandas()["print"] if shards > 1 else []
    nodes = prints.sparkSession.sparkContext.broadcast(
        build_tree(np.array(sample, np.int64).view(np.uint64), shards, reach) if shards > 1 else []
    )

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard, part in route(frame["print"].to_numpy(np.int64).view(np.uint64), nodes.value, reach):
                yield pd.DataFrame({"shard": shard, "print": part.view(np.int64)})

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        links = links_within(frame["print"].to_numpy(np.int64).view(np.uint64), bits)
        return pd.DataFrame(np.array(sorted(links), np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return prints.mapInPandas(deal, "shard int, print long").groupBy("shard").applyInPandas(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected ``links`` (a, b); root is the least node reachable.

    Alternates two rewrites until nothing changes: point all larger neighbours of a node at its
    least neighbour, then do the same for its smaller neighbours. Each round is stored in the
    shared work folder, so a lost executor costs one round at most. The least neighbours are stored
    before they are joined, so that Spark can split the join at a node with very many neighbours.
    """
    def stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
        table = materialize(edges.where("a <> b").distinct(), "links")
        return table, tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def least(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))

    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, state = stored(ordered)
    before = None
    while state != before and state[0]:
        before = state
        both = edges.union(edges.select("b", "a"))
        large = both.join(materialize(least(both), "least-neighbours"), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = materialize(large.where("a <> b").distinct(), "links-to-least")
        lows = materialize(least(large), "least-neighbours")
        small = large.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = small.union(lows.select("a", F.col("low").alias("b")))
        edges, state = stored(small)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, bits: int = 2
) -> DataFrame:
    """Documents grouped by fingerprints that are linked at ``bits`` or fewer differing bits.

    One row per input row: the id, ``fingerprint`` (long, its 64 bits) and ``component_id``, the
    smallest id reachable over links. Null and empty texts have fingerprint 0 and are linked like
    any other. Repeated rows each get their row; a null id is never the smallest unless all are.
    """
    schema = fields(docs, id_col, ("fingerprint", "bigint"))

    def printed(key, data: bytes):
        value = fingerprint(data, shingle)
        yield key, value - (value >> 63 << 64)

    prints = materialize(map_rows(id_and_bytes(docs, id_col, text_col), printed, schema), "fingerprints")
    owners = prints.groupBy(F.col("fingerprint").alias("print")).agg(F.min(id_col).alias("owner"))
    owners = materialize(owners, "distinct-fingerprints")
    roots = components(fingerprint_links(owners.select("print"), bits))
    owners = owners.join(roots, F.col("print") == F.col("node"), "left").withColumn("root", F.coalesce("root", "print"))
    least = materialize(owners.groupBy(F.col("root").alias("_root")).agg(F.min("owner").alias("component_id")), "component-ids")
    owners = owners.join(least, F.col("root") == F.col("_root")).select("print", "component_id")
    return prints.join(owners, F.col("fingerprint") == F.col("print")).select(prints[id_col], "fingerprint", "component_id")
