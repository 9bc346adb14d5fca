"""Mixing sources to target weights by temperature.

A source's weight is its share of tokens to the power ``a``: 1 keeps natural proportions, 0
gives every source the same weight. The exponent is found by bisection, then each source fills
its part of the token budget with whole passes over its documents and a last partial pass.
Passes go through blocks of documents in a new random order each time, and all sources advance
through their parts at the same pace, so that the weights hold all along.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from icuflow.sources.sinks import materialize

# Each aggregate over the sources tries this many exponents, which is five bisection steps.
SECTIONS, ROUNDS = 32, 4


def temperature(sources: DataFrame, budget: float, entropy: float, max_repeats: float) -> float:
    """The largest exponent whose weights reach ``entropy`` (a share of the highest possible one).

    If a source would then be read more than ``max_repeats`` times, the smallest exponent that
    respects this limit is taken instead. 1.0 when no exponent can.
    """
    logs = sources.select(F.ln("tokens").alias("l"))

    def boundary(flat_side: Column) -> float:
        """Where the condition, true at lower exponents and false at higher ones, changes."""
        low, high = 0.0, 1.0
        for _ in range(ROUNDS):
            step = (high - low) / SECTIONS
            tries = logs.select("l", F.explode(F.array([F.lit(low + i * step) for i in range(SECTIONS + 1)])).alias("a"))
            sums = tries.groupBy("a").agg(
                F.sum(F.exp(F.col("a") * F.col("l"))).alias("z"),
                F.sum(F.exp(F.col("a") * F.col("l")) * F.col("l")).alias("zl"),
                F.max(F.exp((F.col("a") - 1) * F.col("l"))).alias("rarest"),
                F.count("*").alias("n"),
            )
            holds = [r["a"] for r in sums.where(flat_side).select("a").collect()]
            if not holds:
                return low
            low = max(holds)
            if low >= high:
                return high
            high = min(high, low + step)
        return low

    spread = F.ln("z") - F.col("a") * F.col("zl") / F.col("z")
    flat = boundary(spread >= F.lit(entropy - 1e-12) * F.ln("n"))
    repeats = F.lit(budget) * F.col("rarest") / F.col("z")
    repeated = boundary(repeats > max_repeats)
    return max(flat, min(1.0, repeated + SECTIONS ** -ROUNDS) if repeated else 0.0)


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    budget: int | None = None, entropy: float = 0.95, max_repeats: float = 4.0, seed: int = 0,
) -> DataFrame:
    """The training order of a mixture: one row for each time that a document is read.

    Tokens are counted as runs of non-blank characters; ``budget`` defaults to those of all
    ``docs``. Columns: the id, ``source``, ``n_tokens``, ``weight`` (of the source), ``epoch``
    (pass over the source, from 0) and ``position``, from 0 to 1: how far its source's part of the
    budget has come. Sorted by it, any stretch of the order has every source at its weight, give
    or take a block. A source exceeds its part of the budget by less than one document. A null source is a source of its own; documents without
    tokens are never read; repeated rows are read once each.
    """
    keyed = docs.select(
        F.col(id_col).alias("_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0)).cast("long").alias("n_tokens"),
        # Rows without an id are told apart by their text, so that they don't share one block.
        F.xxhash64(F.lit(seed), id_col, F.when(F.col(id_col).isNull(), F.col(text_col))).alias("_key"),
    ).where("n_tokens > 0")
    keyed = materialize(keyed, "token-counts")
    size, total = keyed.agg(F.count("*"), F.sum("n_tokens")).first()
    budget = budget or total or 0
    # About as many blocks as documents in a block, so that neither outgrows a task.
    keyed = keyed.withColumn("_block", F.pmod("_key", F.lit(max(1, math.isqrt(size)))))

    blocks = materialize(keyed.groupBy("source", "_block").agg(F.sum("n_tokens").alias("_in_block")), "source-blocks")
    sources = materialize(blocks.groupBy("source").agg(F.sum("_in_block").alias("tokens")), "source-totals")
    exponent = temperature(sources, budget, entropy, max_repeats) if size else 1.0
    raw = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    scale = (sources.agg(F.sum(raw)).first()[0] or 1.0) if size else 1.0
    shares = sources.select(
        F.col("source").alias("_source"), (raw / scale).alias("weight"), (raw / scale * budget).alias("_part"), "tokens"
    ).withColumn("_passes", F.floor(F.col("_part") / F.col("tokens")))

    # Each pass has its own order of blocks; the last one stops where the part is filled.
    passes = blocks.join(shares, F.col("source").eqNullSafe(F.col("_source"))).select(
        "_source", F.col("_block").alias("_planned"), "_in_block", "weight", "_part", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), "_passes")).alias("epoch")
    )
    in_order = Window.partitionBy("_source", "epoch").orderBy(F.xxhash64(F.lit(seed), "_planned", "epoch"), "_planned")
    before = F.col("epoch") * F.col("tokens") + F.sum("_in_block").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_in_block")
    planned = passes.withColumn("_before", before).withColumn("_take", F.least(F.col("_part") - F.col("_before"), F.col("_in_block"))).where("_take > 0")
    read_before = F.sum("n_tokens").over(Window.partitionBy("source", "_block").orderBy("_key", "_id")
                                         .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n_tokens")
    rows = keyed.withColumn("_read_before", read_before)
    read = rows.join(planned, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_planned"))).where("_read_before < _take")
    # Within its block, a document gets a new random place in each pass.
    place = F.pmod(F.xxhash64("_key", "epoch"), F.lit(2 ** 30)) / 2 ** 30
    return read.select(
        F.col("_id").alias(id_col), "source", "n_tokens", "weight", F.col("epoch").cast("int").alias("epoch"),
        ((F.col("_before") + place * F.col("_take")) / F.col("_part")).alias("position"),
    )
