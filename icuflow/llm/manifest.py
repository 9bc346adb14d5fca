"""A Merkle manifest: one digest for a whole dataset, and for each row the proof that it belongs to it.

Rows are leaves of one tree per group, and the groups' roots are leaves of the tree above. Eight
neighbours make a node. A row's place in its group, written in octal digits, is its path, so
grouping the digits away one after another builds the tree, each node holding its children as
nested structs. That is done within blocks of 8**3 leaves, whose roots are the leaves of the
next, far smaller stage. Unfolding the blocks again gives each leaf the digests next to its path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from icuflow.sources.sinks import materialize

# Children of a node are told by DIGIT_BITS bits of a place; a block is BLOCK_DIGITS levels high.
DIGIT_BITS, BLOCK_DIGITS = 3, 3
_HEX = 64
_PROOF = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 (hex) of some values, each as ``length:text``, or ``-`` for a null, so that no two rows read the same."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def with_places(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``leaves`` with ``_place`` (from 0, by ``order`` within the group) and ``_levels`` (height of its tree).

    Rows are sorted over all tasks and stored. The places then follow from the number of rows that
    each task stored of each group, so no task needs a whole group.
    """
    ties = F.monotonically_increasing_id()  # equal rows make equal digests, but must not all sort into one task
    stored = materialize(leaves.orderBy(group, *order, ties).withColumn("_at", F.monotonically_increasing_id()), "sorted-leaves")
    stored = stored.withColumn("_task", F.shiftright("_at", 33))
    parts = stored.groupBy("_task", F.col(group).alias("_group")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("_group")
    before = F.sum("_rows").over(whole.orderBy("_task")) - F.col("_rows")
    # The highest octal digit of the last place tells how many levels a tree has; a lone leaf has none.
    last = F.sum("_rows").over(whole) - 1
    levels = F.when(last > 0, F.length(F.conv(last.cast("string"), 10, 2 ** DIGIT_BITS))).otherwise(0)
    parts = materialize(parts.select(F.col("_task").alias("_part"), "_group", (before - F.col("_first")).alias("_shift"), levels.alias("_levels")), "leaf-counts")
    same = (F.col("_task") == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group"))
    return stored.join(parts, same).select(*leaves.columns, (F.col("_at") + F.col("_shift")).alias("_place"), "_levels")


def prove(nodes: DataFrame, group: str, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to ``nodes`` (group, _place, _levels, digest and any others).

    ``above`` is given one row per group (group, digest) and returns it with ``root`` and ``proof``.
    """
    own = [c for c in nodes.columns if c not in (group, "_place", "_levels", "digest")]
    digits = [f"_digit{i}" for i in range(BLOCK_DIGITS)]
    mask = F.lit(2 ** DIGIT_BITS - 1)
    blocks = nodes.select(
        group, F.shiftright("_place", DIGIT_BITS * BLOCK_DIGITS).alias("_block"), "_levels", "digest", F.struct(*own).alias("below"),
        *[F.shiftright("_place", DIGIT_BITS * i).bitwiseAND(mask).cast("int").alias(d) for i, d in enumerate(digits)],
    ).repartition(group, "_block")
    for i, digit in enumerate(digits):
        children = F.array_sort(F.collect_list(F.struct(digit, "digest", "below")))
        blocks = blocks.groupBy(group, "_block", "_levels", *digits[i + 1:]).agg(children.alias("below"))
        joined = F.array_join("below.digest", "")
        blocks = blocks.withColumn("digest", F.when(F.col("_levels") > i, F.sha2(joined, 256)).otherwise(joined))
    blocks = materialize(blocks, "manifest-blocks")

    tops = blocks.select(group, F.col("_block").alias("_place"), F.greatest(F.col("_levels") - BLOCK_DIGITS, F.lit(0)).alias("_levels"), "digest")
    if tops.where("_levels > 0").isEmpty():
        roots = above(tops.select(group, "digest")).select(F.col(group).alias("_group"), "root", "proof")
        tops = tops.join(roots, F.col(group).eqNullSafe(F.col("_group"))).withColumn("subroot", F.col("digest")).withColumn("_top", F.col("_place"))
    else:
        tops = prove(tops.withColumn("_top", F.col("_place")), group, above)
    tops = materialize(tops.select(F.col(group).alias("_group"), "_top", "subroot", "root", "proof"), "block-proofs")

    out = blocks.drop("digest").join(tops, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_top")))
    for i in reversed(range(BLOCK_DIGITS)):
        joined = F.array_join("below.digest", "")
        beside = F.transform("below", lambda child, at: F.struct(
            child["digest"].alias("digest"), child["below"].alias("below"),
            F.substring(joined, F.lit(1), at * _HEX).alias("before"),
            F.substring(joined, (at + 1) * _HEX + 1, F.length(joined)).alias("after"),
        ))
        out = out.select(group, "_levels", "subroot", "root", "proof", F.explode(beside).alias("_node"))
        step = F.array(F.struct("_node.before", "_node.after"))
        out = out.select(
            group, "_levels", "subroot", "root", F.col("_node.digest").alias("digest"), F.col("_node.below").alias("below"),
            F.when(F.col("_levels") > i, F.concat(step, "proof")).otherwise(F.col("proof")).alias("proof"),
        )
    return out.select(group, "below.*", "digest", "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest leads to over a proof; it is the dataset's only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def merkle_manifest(
    rows: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "lang", received: dict[str, str] | None = None
) -> DataFrame:
    """Digest and proof of each row, and the digest of its group and of the whole dataset.

    One row per input row: the id, ``leaf`` (digest of ``columns``), ``subroot`` (of the group),
    ``root`` (of everything) and ``proof``, an array of the digests ``before`` and ``after`` the row's
    node at each level from the bottom up. ``received`` names, for some of ``columns``, a column with
    the value found in a copy of the dataset. Their digest is ``received_leaf``, and ``folded`` of it
    equals ``root`` only where the copy is true.

    Leaves are ordered by id (null first), then by digest, and groups by name (null first). Repeated
    rows are leaves of their own. An empty table has no root and gives no rows.
    """
    held = [F.col((received or {}).get(c, c)) for c in columns]
    leaves = rows.select(
        F.col(id_col).alias("_id"), F.col(group_col).alias("_lang"), F.unhex(row_digest(*[F.col(c) for c in columns])).alias("_leaf"),
        F.unhex(row_digest(*held)).alias("_received"),
    )
    placed = with_places(materialize(leaves, "row-digests"), "_lang", ["_id", "_leaf", "_received"])
    nodes = placed.select("_lang", "_place", "_levels", F.lower(F.hex("_leaf")).alias("digest"), "_id", "_received")

    def top_tree(groups: DataFrame) -> DataFrame:
        leaves = with_places(groups.withColumn("_all", F.lit(0)), "_all", ["_lang"])
        whole = prove(leaves, "_all", lambda top: top.select("_all", F.col("digest").alias("root"), F.array().cast(_PROOF).alias("proof")))
        return whole.select("_lang", "root", "proof")

    return prove(nodes, "_lang", top_tree).select(
        F.col("_id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "proof",
        F.lower(F.hex("_received")).alias("received_leaf"),
    )

