"""Hourly matrices: irregular signals resampled into 48 hourly slots per cohort patient.

Plan, per feature and patient:

1. Events (parsed numbers, temperatures in Fahrenheit, plus coma scores) are joined to the
   patient's anchor time (earliest cohort ``intime``) and kept inside [anchor, anchor + 48 h].
2. Each event gets an hourly slot; the last event written to a slot wins, and a zero or
   unreadable winner erases the slot.
3. The 13 features are laid out as 48 dense rows per patient, then seeded, forward-filled and
   backward-filled.

Step 2 and the wide layout are one aggregation keyed by (patient, slot) with a ``max`` over a
(charttime, row_id, number) struct per feature, which Spark pre-aggregates map-side; a patient
with a huge number of events therefore never reaches one task as raw rows. The 48 skeleton rows
per patient enter the same aggregation through a union, so no join is needed to make the grid
dense. The fills are windows per patient over exactly 48 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from icuflow.dictionaries import FEATURES
from icuflow.functions.scalar import elapsed_seconds, hour_slot
from icuflow.operators.cohort import first_icu_intime

WINDOW_HOURS = 48


def feature_means(numbers: DataFrame, gcs: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Global mean per feature over every row (all patients and times; null numbers skipped).

    ``numbers`` is the parsed long signal table (temperatures already in Fahrenheit); the coma
    score's mean is over all score rows. A feature without numbers has a null mean.
    """
    measured = numbers.groupBy("feature").agg(F.avg("number").alias("mean"))
    coma = gcs.agg(F.avg("gcs").alias("mean")).select(F.lit("gcs").alias("feature"), "mean")
    means = measured.unionByName(coma)
    spark = numbers.sparkSession
    names = spark.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, ord int")
    return names.join(means, "feature", "left").orderBy("ord").select("feature", F.col("mean").cast("double"))


def means_as_dict(means: DataFrame) -> dict[str, float | None]:
    """The per-feature means as a small dict (one entry per feature, bounded by the feature list)."""
    rows = means.collect()
    if len(rows) > len(FEATURES):
        raise ValueError("the means table must hold at most one row per feature")
    return {r["feature"]: r["mean"] for r in rows}


def gcs_events(gcs: DataFrame, cohort: DataFrame) -> DataFrame:
    """Coma scores as events of cohort patients (stays outside the cohort are dropped)."""
    stays = cohort.select("icustay_id", "subject_id")
    return gcs.join(stays, "icustay_id", "inner").select(
        "subject_id",
        F.lit("gcs").alias("feature"),
        F.lit(None).cast("long").alias("row_id"),
        "charttime",
        F.lit(None).cast("string").alias("value"),
        F.col("gcs").alias("number"),
    )


def within_window(events: DataFrame, cohort: DataFrame, hours: int = WINDOW_HOURS) -> DataFrame:
    """Events of cohort patients with anchor <= charttime <= anchor + ``hours`` (both ends closed).

    Matching is on the patient only. Adds ``elapsed_seconds`` since the anchor.
    """
    anchors = first_icu_intime(cohort).withColumnRenamed("intime", "anchor")
    joined = events.join(anchors, "subject_id", "inner")
    in_window = joined.where(
        (F.col("charttime") >= F.col("anchor"))
        & (F.col("charttime") <= F.col("anchor") + F.make_dt_interval(hours=F.lit(hours)))
    )
    return in_window.select(
        "subject_id",
        "feature",
        "row_id",
        "charttime",
        elapsed_seconds(F.col("anchor"), F.col("charttime")).alias("elapsed_seconds"),
        "value",
        "number",
    )


def events_in_window(numbers: DataFrame, gcs: DataFrame, cohort: DataFrame, hours: int = WINDOW_HOURS) -> DataFrame:
    """Measured signals and coma scores of cohort patients within the window (:func:`within_window`)."""
    measured = numbers.select("subject_id", "feature", "row_id", "charttime", "value", "number")
    return within_window(measured.unionByName(gcs_events(gcs, cohort)), cohort, hours)


def event_hour_slots(events: DataFrame, hours: int = WINDOW_HOURS, shift: int = 1) -> DataFrame:
    """Assign each windowed event its hourly slot (one-hour shift by default)."""
    return events.select(
        "subject_id", "feature", "row_id", "charttime", "number",
        hour_slot(F.col("elapsed_seconds"), hours, shift).alias("slot"),
    )


def _winner() -> Column:
    return F.struct(F.col("charttime"), F.col("row_id"), F.col("number"))


def _erase_missing(number: Column, zero_is_missing: bool = True) -> Column:
    if zero_is_missing:
        return F.when(number != F.lit(0.0), number)
    return number


def slot_winners(slots: DataFrame) -> DataFrame:
    """The event that counts of every (patient, feature, slot), with the columns of ``slots``.

    Winners of winners are the winners of all rows, so slots can be reduced in any number of steps.
    """
    agg = slots.groupBy("subject_id", "feature", "slot").agg(F.max(_winner()).alias("w"))
    return agg.select("subject_id", "feature", "w.row_id", "w.charttime", "w.number", "slot")


def last_value_per_slot(slots: DataFrame, zero_is_missing: bool = True) -> DataFrame:
    """Last event per (patient, feature, slot); a zero or unreadable winner erases the slot.

    The winner has the greatest charttime, then the greatest row_id, then the greatest number.
    """
    agg = slots.groupBy("subject_id", "feature", "slot").agg(F.max(_winner()).alias("w"))
    return agg.select(
        "subject_id", "feature", "slot", _erase_missing(F.col("w.number"), zero_is_missing).alias("value")
    )


def hourly_grid(slots: DataFrame, cohort: DataFrame, hours: int = WINDOW_HOURS,
                features: tuple[str, ...] = FEATURES, zero_is_missing: bool = True) -> DataFrame:
    """48 rows (hour 0..47) per distinct cohort patient and one column per feature, unfilled."""
    skeleton = (
        cohort.select("subject_id").distinct()
        .select("subject_id", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("slot"))
        .select(
            "subject_id",
            F.lit(None).cast("string").alias("feature"),
            F.lit(None).cast("long").alias("row_id"),
            F.lit(None).cast("timestamp_ntz").alias("charttime"),
            F.lit(None).cast("double").alias("number"),
            "slot",
        )
    )
    rows = slots.select("subject_id", "feature", "row_id", "charttime", "number", "slot").unionByName(skeleton)
    winners = rows.groupBy("subject_id", "slot").agg(
        *[F.max(F.when(F.col("feature") == F.lit(f), _winner())).alias(f) for f in features]
    )
    return winners.select(
        "subject_id",
        F.col("slot").cast("int").alias("hour"),
        *[_erase_missing(F.col(f"{f}.number"), zero_is_missing).alias(f) for f in features],
    )


def impute_grid(grid: DataFrame, means: dict[str, float | None], features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Seed, forward-fill and backward-fill each patient's 48-row series per feature.

    (1) A series with no value, or whose values sum to 0, gets the feature's mean at hour 0.
    (2) Each null takes the latest earlier value. (3) Leading nulls take the first value.
    """
    per_patient = Window.partitionBy("subject_id")
    seeded = grid.select(
        "subject_id",
        "hour",
        *[
            F.when(
                (F.col("hour") == 0) & F.coalesce(F.sum(f).over(per_patient) == 0, F.lit(True)),
                F.lit(means.get(f)).cast("double"),
            ).otherwise(F.col(f)).alias(f)
            for f in features
        ],
    )
    ordered = Window.partitionBy("subject_id").orderBy("hour")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return seeded.select(
        "subject_id",
        "hour",
        *[
            F.coalesce(F.last(f, ignorenulls=True).over(upto), F.first(f, ignorenulls=True).over(whole)).alias(f)
            for f in features
        ],
    )
