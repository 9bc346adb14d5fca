"""Patients, stays and the study cohort.

The cohort is each patient's first ICU stay, kept only when the patient is an adult and the stay
lasts long enough. First stays come from a per-patient aggregate and stay ranks from counts per
patient, day and time, so a patient with an extreme number of stays never fills one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from icuflow.functions.scalar import age_years, cap_age, epoch_seconds, length_of_stay

COHORT_COLUMNS = ("subject_id", "hadm_id", "icustay_id", "intime", "icu_length_of_stay", "age", "icustay_id_order")


def patient_demographics(patients: DataFrame) -> DataFrame:
    """Every patient with a non-null id: id, sex, birth and death dates and the death flag."""
    return patients.where(F.col("subject_id").isNotNull()).select(
        "subject_id", "gender", "dob", "dod", "expire_flag"
    )


_NULL_DAY = -(2**62)


def rank_stays(icustays: DataFrame) -> DataFrame:
    """Rank each stay within its patient by ``intime`` (nulls first; ties share a rank).

    A stay's rank is one plus the number of the patient's stays with an earlier ``intime``.
    Stays are first counted per (patient, intime), then per (patient, day); the earlier-count
    is a prefix sum over the patient's days plus one within the day. No window therefore holds
    more than one patient's distinct days or one patient-day's distinct times, however many
    stays a single patient has.
    """
    stays = icustays.select("icustay_id", "subject_id", "intime")
    day = F.coalesce(F.floor(epoch_seconds("intime") / F.lit(86400)).cast("long"), F.lit(_NULL_DAY))
    counts = stays.groupBy("subject_id", "intime").agg(F.count(F.lit(1)).alias("n")).withColumn("day", day)
    per_day = counts.groupBy("subject_id", "day").agg(F.sum("n").alias("day_n"))
    earlier_days = Window.partitionBy("subject_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select("subject_id", "day", F.coalesce(F.sum("day_n").over(earlier_days), F.lit(0)).alias("before"))
    earlier_times = (
        Window.partitionBy("subject_id", "day").orderBy(F.col("intime").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = counts.join(offsets, ["subject_id", "day"]).select(
        F.col("subject_id").alias("r_subject"),
        F.col("intime").alias("r_intime"),
        (F.lit(1) + F.col("before") + F.coalesce(F.sum("n").over(earlier_times), F.lit(0))).cast("int").alias("stay_rank"),
    )
    joined = stays.join(
        ranks, (stays["subject_id"] == ranks["r_subject"]) & stays["intime"].eqNullSafe(ranks["r_intime"])
    )
    return joined.select("icustay_id", "subject_id", "intime", "stay_rank")


def first_stays(icustays: DataFrame) -> DataFrame:
    """Each patient's rank-1 stays: those with a null ``intime`` if any, else the earliest.

    An aggregate per patient (pre-aggregated map-side) and a join, with no window.
    """
    firsts = icustays.groupBy("subject_id").agg(
        F.max(F.col("intime").isNull().cast("int")).alias("_has_null"), F.min("intime").alias("_first")
    )
    joined = icustays.join(firsts, "subject_id")
    keep = F.when(F.col("_has_null") == 1, F.col("intime").isNull()).otherwise(F.col("intime") == F.col("_first"))
    return joined.where(keep).drop("_has_null", "_first")


def stay_durations(icustays: DataFrame, patients: DataFrame) -> DataFrame:
    """Every stay's length in days and the patient's age at unit admission, raw and capped."""
    joined = icustays.join(patients.select("subject_id", "dob"), "subject_id", "inner")
    age = age_years(F.col("dob"), F.col("intime"))
    return joined.select(
        "icustay_id",
        "subject_id",
        length_of_stay(F.col("intime"), F.col("outtime")).alias("los_days"),
        age.alias("age_years"),
        cap_age(age).alias("capped_age"),
    )


def icu_cohort(icustays: DataFrame, patients: DataFrame, min_age: float = 16.0, min_days: float = 2.0) -> DataFrame:
    """Each patient's first ICU stay, if the patient is an adult and the stay long enough.

    First stays are found among all of a patient's stays before any filter, so a short first
    stay excludes the patient (a later stay never replaces it); tied first stays all survive.
    """
    stays = icustays.select("subject_id", "hadm_id", "icustay_id", "intime", "outtime")
    joined = stays.join(patients.select("subject_id", "dob"), "subject_id", "inner")
    first = first_stays(joined).withColumn("icustay_id_order", F.lit(1).cast("int"))
    measured = first.select(
        "subject_id",
        "hadm_id",
        "icustay_id",
        "intime",
        length_of_stay(F.col("intime"), F.col("outtime")).alias("icu_length_of_stay"),
        age_years(F.col("dob"), F.col("intime")).alias("age"),
        "icustay_id_order",
    )
    return measured.where((F.col("age") >= F.lit(min_age)) & (F.col("icu_length_of_stay") >= F.lit(min_days)))


def first_icu_intime(cohort: DataFrame) -> DataFrame:
    """Each cohort patient's anchor time: the earliest ``intime`` of the patient's cohort rows."""
    return cohort.groupBy("subject_id").agg(F.min("intime").alias("intime"))


def cohort_patients(cohort: DataFrame) -> DataFrame:
    """Distinct cohort patient ids."""
    return cohort.select("subject_id").distinct()


def attach_label(df: DataFrame, patients: DataFrame, label: str = "label") -> DataFrame:
    """Attach the lifetime death flag as ``label``; a row without a patient fails the job."""
    flags = patients.select("subject_id", F.col("expire_flag").alias(label))
    joined = df.join(flags, "subject_id", "left")
    return joined.withColumn(
        label,
        F.when(F.col(label).isNull(), F.raise_error(F.lit("a cohort patient has no patients row or no expire_flag")))
        .otherwise(F.col(label))
        .cast("int"),
    )
