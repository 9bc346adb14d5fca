"""Model inputs: labelled sequences, padded batches, splits and last-hour snapshots."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from icuflow.dictionaries import FEATURES
from icuflow.operators.cohort import attach_label
from icuflow.operators.ranking import global_positions, hash_bucket, hash_order_key


def assemble_sequences(matrix: DataFrame, patients: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """One time-ordered sequence (hour rows of feature values) and label per patient.

    A patient's sequence is at most 48 rows, so collecting it per patient is bounded.
    """
    values = F.array(*[F.col(f) for f in features]).alias("values")
    rows = matrix.select("subject_id", F.struct(F.col("hour"), values).alias("r"))
    seqs = rows.groupBy("subject_id").agg(F.array_sort(F.collect_list("r")).alias("rows"))
    shaped = seqs.select(
        "subject_id",
        F.transform("rows", lambda r: r["values"]).alias("seq"),
        F.size("rows").cast("int").alias("length"),
    )
    labelled = attach_label(shaped, patients)
    return labelled.select("subject_id", "seq", "length", "label")


def pad_sequences(seqs: DataFrame, batch_size: int = 32, n_features: int = len(FEATURES), seed: int = 1) -> DataFrame:
    """Batches of at most ``batch_size`` sequences, longest first, right-padded with zero rows.

    Patients are put in a reproducible hash order and cut into consecutive batches, so every
    batch but the last holds exactly ``batch_size`` patients.
    """
    keyed = seqs.withColumn("_k", hash_order_key("subject_id", seed=seed))
    numbered = global_positions(keyed, hash_bucket("_k"), [F.col("_k"), F.col("subject_id")], name="_pos")
    batched = numbered.withColumn("batch_id", F.floor((F.col("_pos") - 1) / F.lit(batch_size)).cast("long"))
    in_batch = Window.partitionBy("batch_id")
    ordered = Window.partitionBy("batch_id").orderBy(F.desc("length"), F.asc("subject_id"))
    zero_row = F.array_repeat(F.lit(0.0), n_features)
    with_max = batched.withColumn("_max", F.max("length").over(in_batch))
    return with_max.select(
        "batch_id",
        (F.row_number().over(ordered) - 1).cast("int").alias("position"),
        "subject_id",
        F.concat(F.col("seq"), F.array_repeat(zero_row, (F.col("_max") - F.col("length")).cast("int"))).alias("padded"),
        "length",
        "label",
    )


def _distinct_patients(cohort: DataFrame) -> DataFrame:
    return cohort.select("subject_id").distinct()


def _floor_share(n, share: float):
    """``floor(share * n)`` in exact integer arithmetic (``share`` read as a decimal fraction)."""
    q = Fraction(str(share))
    return F.floor(n * F.lit(q.numerator) / F.lit(q.denominator)).cast("long")


def _ceil_share(n, share: float):
    """``ceil(share * n)`` in exact integer arithmetic."""
    q = Fraction(str(share))
    return F.ceil(n * F.lit(q.numerator) / F.lit(q.denominator)).cast("long")


def split_train_valid_test(cohort: DataFrame, train: float = 0.6, valid: float = 0.2, seed: int = 0) -> DataFrame:
    """Positional 60/20/20 split of distinct cohort patients in a hash order of ``subject_id``.

    The first ``floor(0.6 n)`` are train, up to ``floor(0.8 n)`` valid, the rest test.
    """
    keyed = _distinct_patients(cohort).withColumn("_k", hash_order_key("subject_id", seed=seed))
    numbered = global_positions(keyed, hash_bucket("_k"), [F.col("_k"), F.col("subject_id")], name="_pos", with_total="_n")
    pos, n = F.col("_pos"), F.col("_n")
    split = (
        F.when(pos <= _floor_share(n, train), F.lit("train"))
        .when(pos <= _floor_share(n, Fraction(str(train)) + Fraction(str(valid))), F.lit("valid"))
        .otherwise(F.lit("test"))
    )
    return numbered.select("subject_id", split.alias("split"))


def split_holdout(cohort: DataFrame, test: float = 0.3, seed: int = 0) -> DataFrame:
    """Seeded, unstratified holdout: the first ``ceil(test * n)`` patients in a hash order of
    (seed, subject_id) are test, the rest train."""
    keyed = _distinct_patients(cohort).withColumn("_k", hash_order_key("subject_id", seed=seed))
    numbered = global_positions(keyed, hash_bucket("_k"), [F.col("_k"), F.col("subject_id")], name="_pos", with_total="_n")
    cut = _ceil_share(F.col("_n"), test)
    split = F.when(F.col("_pos") <= cut, F.lit("test")).otherwise(F.lit("train"))
    return numbered.select("subject_id", split.alias("split"))


def holdout_size(n: int, test: float = 0.3) -> int:
    """Number of test patients of :func:`split_holdout` for ``n`` patients."""
    q = Fraction(str(test))
    return -((-n * q.numerator) // q.denominator)


def last_snapshot(matrix: DataFrame, patients: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Each patient's row with the greatest hour, with the lifetime death flag as label."""
    last = matrix.groupBy("subject_id").agg(
        F.max_by(F.struct(*[F.col(f) for f in features]), F.col("hour")).alias("r")
    )
    flat = last.select("subject_id", *[F.col(f"r.{f}").alias(f) for f in features])
    return attach_label(flat, patients)


def class_counts(snapshot: DataFrame) -> DataFrame:
    """Rows per label, largest class first (ties by label)."""
    return snapshot.groupBy("label").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), F.asc("label"))
