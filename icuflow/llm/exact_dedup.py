"""Exact duplicates by progressive refinement: length, then a prefix hash, then a full hash.

Two equal texts agree in length and prefix. One aggregate over those two cheap keys finds the
groups that can hold copies, and a bit table of fixed size remembers them. The second pass tests
each document against that table and hashes the whole content of the survivors only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icuflow.llm.rows import ASCII_SPACE
from icuflow.sources.sinks import materialize

PREFIX_CHARS = 64
# Bits of the survivor table. It is broadcast with at most 2**(SLOT_BITS - 6) rows of two numbers;
# a collision only means that a text is hashed without need.
SLOT_BITS = 24


def normalized(text_col: str) -> Column:
    """The text with each run of ASCII white space as one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), ASCII_SPACE, " ")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest_all: bool = False
) -> DataFrame:
    """For every document, the one that stays of all documents with the same normalised text.

    Columns: the id, ``keep_id`` (smallest id of the group), ``group_size`` (rows), ``kept`` and
    ``digest`` (SHA-256 as hex; null for texts that no other can equal, unless ``digest_all``).
    Null and empty texts are equal to each other. Rows that repeat both id and text give one row.
    A null id stays only when no other row has its text.
    """
    texts = docs.select(F.col(id_col).alias("_id"), normalized(text_col).alias("_text"))
    keyed = texts.withColumns(
        {"_size": F.length("_text"), "_head": F.xxhash64(F.substring("_text", 1, PREFIX_CHARS))}
    )
    slot = F.shiftrightunsigned(F.xxhash64("_size", "_head"), 64 - SLOT_BITS)
    slots = {"_word": F.shiftright(slot, 6), "_bit": slot.bitwiseAND(F.lit(63)).cast("int")}
    bit = F.expr("shiftleft(1L, _bit)")

    shared = keyed.groupBy("_size", "_head").count().where("count > 1").withColumns(slots)
    table = shared.groupBy("_word").agg(F.bit_or(bit).alias("_bits"))
    probed = keyed.withColumns(slots).join(F.broadcast(table), "_word", "left")
    survives = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    digest = F.sha2("_text", 256)
    hashed = materialize(
        probed.select("_id", survives.alias("_shared"), F.unhex(digest if digest_all else F.when(survives, digest)).alias("_digest")),
        "text-digests",
    )

    copies = hashed.where("_shared").groupBy("_digest", "_id").agg(F.count("*").alias("_rows"))
    groups = copies.groupBy("_digest").agg(F.min("_id").alias("keep_id"), F.sum("_rows").alias("group_size"))
    # Stored, so that both sides of the join are plain shuffles and Spark can split a text with very many copies.
    groups = materialize(groups, "copy-groups")
    grouped = copies.join(groups, "_digest").select("_id", "keep_id", "group_size", "_digest")
    single = hashed.where("NOT _shared").select("_id", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "_digest")
    return grouped.union(single).select(
        F.col("_id").alias(id_col), "keep_id", "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("_digest")).alias("digest"),
    )
