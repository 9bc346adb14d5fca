"""Admission class from the admission type and the first hospital service, and static features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuflow.functions.scalar import cap_age, is_surgical, one_hot


def first_service_per_admission(services: DataFrame) -> DataFrame:
    """Each admission's first service: earliest ``transfertime``, ties by ``curr_service``
    ascending with null first.

    A ``min`` over (transfertime, curr_service) structs is an ordinary aggregate, so Spark
    pre-aggregates it map-side and an admission with many transfers is never gathered whole.
    """
    first = F.min(F.struct(F.col("transfertime"), F.col("curr_service"))).alias("first")
    return services.groupBy("hadm_id").agg(first).select(
        "hadm_id", F.col("first.curr_service").alias("first_service")
    )


def first_service(admissions: DataFrame, services: DataFrame) -> DataFrame:
    """One row per admission with its first service (null without one) and a surgical flag."""
    joined = admissions.select("hadm_id").join(first_service_per_admission(services), "hadm_id", "left")
    return joined.select("hadm_id", "first_service", is_surgical(F.col("first_service")).alias("is_surgical"))


def admission_class(admission_type, surgical):
    """``ScheduledSurgical`` for a surgical ``ELECTIVE`` admission, ``UnscheduledSurgical`` for
    any other surgical admission with a type, else ``Medical`` (null types included)."""
    return (
        F.when((surgical == 1) & (admission_type == F.lit("ELECTIVE")), F.lit("ScheduledSurgical"))
        .when((surgical == 1) & admission_type.isNotNull(), F.lit("UnscheduledSurgical"))
        .otherwise(F.lit("Medical"))
    )


def admission_classes(admissions: DataFrame, services: DataFrame) -> DataFrame:
    """Admission class per admission (``hadm_id``, ``admissiontype``)."""
    firsts = first_service_per_admission(services)
    joined = admissions.select("hadm_id", "admission_type").join(firsts, "hadm_id", "left")
    return joined.select(
        "hadm_id",
        admission_class(F.col("admission_type"), is_surgical(F.col("first_service"))).alias("admissiontype"),
    )


def admission_type(icustays: DataFrame, admissions: DataFrame, services: DataFrame) -> DataFrame:
    """Every ICU stay whose admission is known, classified by its admission's class."""
    stays = icustays.select("subject_id", "hadm_id")
    joined = stays.join(admission_classes(admissions, services), "hadm_id", "inner")
    return joined.select("subject_id", "admissiontype")


def static_features(admission_types: DataFrame, cohort: DataFrame, hem_patients: DataFrame) -> DataFrame:
    """Per-stay static features: one-hot class, capped and imputed age and the hem flag.

    The age comes from a left join of the cohort on patient (tied cohort stays add rows); a
    missing age takes the mean of the capped ages of this result, a one-row global aggregate.
    """
    ages = cohort.select("subject_id", cap_age(F.col("age")).alias("age"))
    hem = hem_patients.select("subject_id").distinct().withColumn("hem", F.lit(1))
    rows = (
        admission_types.join(ages, "subject_id", "left")
        .join(hem, "subject_id", "left")
        .select(
            "subject_id",
            one_hot("admissiontype", "Medical").alias("ad_m"),
            one_hot("admissiontype", "UnscheduledSurgical").alias("ad_u"),
            one_hot("admissiontype", "ScheduledSurgical").alias("ad_s"),
            "age",
            F.coalesce(F.col("hem"), F.lit(0)).cast("int").alias("hem"),
        )
    )
    mean_age = rows.agg(F.avg("age")).first()[0]
    return rows.withColumn("age", F.coalesce(F.col("age"), F.lit(mean_age).cast("double")))
