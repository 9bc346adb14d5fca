"""Global positions and running totals without a single-task window.

A window with no partition key runs in one task. These helpers instead take an
order-preserving coarse key (a bucket): every row of bucket ``b`` sorts before every row of
bucket ``b + 1``. Rows are numbered (or summed) by a window per bucket, and each bucket's
offset comes from a small table of per-bucket totals whose size is bounded by the number of
buckets, so it is safe to broadcast.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 12


def hash_order_key(*cols: str | Column, seed: int = 0) -> Column:
    """A 64-bit hash of the columns, for a reproducible pseudo-random total order."""
    return F.xxhash64(F.lit(seed), *cols)


def hash_bucket(key: str | Column, bits: int = HASH_BUCKET_BITS) -> Column:
    """Top ``bits`` bits of a 64-bit key: an order-preserving bucket of ``2**bits`` values."""
    k = F.col(key) if isinstance(key, str) else key
    return F.shiftright(k, 64 - bits)


def _bucket_offsets(df: DataFrame, bucket: str, values: dict[str, Column]) -> DataFrame:
    totals = df.groupBy(bucket).agg(*[F.sum(v).alias(k) for k, v in values.items()])
    ordered = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        bucket,
        *[F.coalesce(F.sum(k).over(ordered), F.lit(0)).alias(f"{k}_offset") for k in values],
        *[F.sum(k).over(Window.partitionBy()).alias(f"{k}_total") for k in values],
    )


def global_positions(df: DataFrame, bucket: Column, order: list[Column], name: str = "position",
                     with_total: str | None = None) -> DataFrame:
    """Number rows 1..n in the total order (bucket, *order); ``bucket`` must be order-preserving.

    ``with_total`` names an extra column holding n, the number of rows.
    """
    b = df.withColumn("_bucket", bucket)
    offsets = _bucket_offsets(b, "_bucket", {"_n": F.lit(1)})
    within = Window.partitionBy("_bucket").orderBy(*order)
    numbered = b.join(F.broadcast(offsets), "_bucket").withColumn(
        name, (F.row_number().over(within) + F.col("_n_offset")).cast("long")
    )
    if with_total:
        numbered = numbered.withColumn(with_total, F.col("_n_total").cast("long"))
    return numbered.drop("_bucket", "_n_offset", "_n_total")


def running_totals(df: DataFrame, bucket: Column, order: list[Column], values: dict[str, Column],
                   inclusive: bool = True) -> DataFrame:
    """Running sums of ``values`` over the total order (bucket, *order), plus grand totals.

    Adds ``<name>_cum`` (sum up to and including the row, or strictly before it when
    ``inclusive`` is false) and ``<name>_total`` for each value.
    """
    b = df.withColumn("_bucket", bucket)
    for k, v in values.items():
        b = b.withColumn(f"_v_{k}", v)
    offsets = _bucket_offsets(b, "_bucket", {k: F.col(f"_v_{k}") for k in values})
    end = 0 if inclusive else -1
    within = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    out = b.join(F.broadcast(offsets), "_bucket")
    for k in values:
        out = out.withColumn(
            f"{k}_cum", F.coalesce(F.sum(f"_v_{k}").over(within), F.lit(0)) + F.col(f"{k}_offset")
        )
    drop = ["_bucket"] + [f"_v_{k}" for k in values] + [f"{k}_offset" for k in values]
    return out.drop(*drop)


def quantile_splits(df: DataFrame, col: str, n_buckets: int = 256, rel_error: float = 0.001) -> list[float]:
    """Cut points for an order-preserving bucket of a numeric column, from approximate quantiles.

    The list holds at most ``n_buckets + 1`` values (bounded, so it is fine on the driver);
    :func:`bucketize` assigns rows to the intervals.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = sorted({c for c in df.approxQuantile(col, probs, rel_error) if c is not None})
    return [float("-inf"), *(cuts or [0.0]), float("inf")]


def bucketize(df: DataFrame, col: str, splits: list[float], out: str) -> DataFrame:
    """Attach ``out``: the index of the split interval holding ``col`` (nulls kept)."""
    return Bucketizer(splits=splits, inputCol=col, outputCol=out, handleInvalid="keep").transform(df)


def exact_median(df: DataFrame, keys: list[str], value: str, margin: float = 0.001) -> DataFrame:
    """The exact median of ``value`` per group, as ``median``; nulls are skipped.

    Approximate quantiles just below and above the middle (their rank error is a tenth of
    ``margin``) bracket the median. Only the distinct values between them are put in order, so no
    task holds more than a small share of a group. Groups without a value have no row.
    """
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    bracket = rows.groupBy(*keys).agg(
        F.count("_v").alias("_n"), F.percentile_approx("_v", [0.5 - margin, 0.5 + margin], 10000).alias("_b")
    )
    # All values below the bracket share one null cell, which sorts first.
    cells = (
        rows.join(bracket, keys).where(F.col("_v") <= F.col("_b")[1])
        .groupBy(*keys, "_n", F.when(F.col("_v") >= F.col("_b")[0], F.col("_v")).alias("_cell"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    upto = Window.partitionBy(*keys).orderBy(F.col("_cell").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = cells.withColumn("_rank", F.sum("_rows").over(upto))
    lower, upper = [F.min(F.when(F.col("_rank") * 2 >= F.col("_n") + extra, F.col("_cell"))) for extra in (0, 1)]
    return ranked.groupBy(*keys).agg(((lower + upper) / 2).alias("median"))
