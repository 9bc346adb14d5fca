"""Glasgow Coma Scale per ICU stay and charting instant.

1. Chart rows flagged as errors are dropped; the motor, verbal and eyes items are pivoted into one
   row per (stay, charttime) by ``max``. An intubated verbal descriptor counts as verbal 0 and
   sets the intubation flag; a real verbal score at the same instant wins the maximum.
2. Each group looks at the stay's immediately preceding group, if it is strictly under six hours
   older, and may borrow only that group's own measured components.
3. The score follows the intubation and carry-forward rules in :func:`score_groups`.

The preceding group is found without a per-stay window over the whole stay: time is cut into
six-hour buckets and every group is also copied into the next bucket. A predecessor that matters
(under six hours old) is then always in the same or the copied bucket, so the window runs per
(stay, bucket). A stay with a very large number of assessments is thereby spread over many
small window partitions instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from icuflow.dictionaries import (
    GCS_DEFAULTS,
    GCS_EYES_ITEMS,
    GCS_INTUBATED_TEXTS,
    GCS_MOTOR_ITEMS,
    GCS_VERBAL_ITEMS,
)
from icuflow.functions.scalar import epoch_seconds

GCS_COLUMNS = ("icustay_id", "charttime", "gcs", "gcsmotor", "gcsverbal", "gcseyes", "endotrachflag")
PREVIOUS_TOLERANCE_SECONDS = 6 * 3600


def drop_error_rows(chartevents: DataFrame) -> DataFrame:
    """Chart rows whose error flag is 0 or missing; rows flagged 1 are charting errors."""
    return chartevents.where(~F.col("error").eqNullSafe(F.lit(1)))


def _intubated(itemid: Column, value: Column) -> Column:
    cond = F.lit(False)
    for item, text in GCS_INTUBATED_TEXTS:
        cond = cond | ((itemid == F.lit(item)) & (value == F.lit(text)))
    return F.coalesce(cond, F.lit(False))


def gcs_groups(chartevents: DataFrame) -> DataFrame:
    """One row per (icustay_id, charttime) with the maximum measured motor, verbal and eyes.

    Map-side partial aggregation combines a group's component rows before the shuffle.
    """
    items = list(GCS_MOTOR_ITEMS + GCS_VERBAL_ITEMS + GCS_EYES_ITEMS)
    rows = drop_error_rows(chartevents.select("icustay_id", "charttime", "itemid", "value", "valuenum", "error"))
    rows = rows.where(F.col("itemid").isin(items))
    itemid, valuenum = F.col("itemid"), F.col("valuenum")
    ett = _intubated(itemid, F.col("value"))
    verbal = F.when(ett, F.lit(0.0)).when(itemid.isin(list(GCS_VERBAL_ITEMS)), valuenum)
    return rows.groupBy("icustay_id", "charttime").agg(
        F.max(F.when(itemid.isin(list(GCS_MOTOR_ITEMS)), valuenum)).alias("motor"),
        F.max(verbal).alias("verbal"),
        F.max(F.when(itemid.isin(list(GCS_EYES_ITEMS)), valuenum)).alias("eyes"),
        F.max(F.when(ett, F.lit(1)).otherwise(F.lit(0))).cast("int").alias("endotrachflag"),
    )


def with_previous_group(groups: DataFrame, tolerance_seconds: int = PREVIOUS_TOLERANCE_SECONDS) -> DataFrame:
    """Attach the stay's preceding group's components (``prev_*``) when it is recent enough.

    The predecessor is the immediately preceding group by charttime, used only if strictly
    under ``tolerance_seconds`` older. Groups without a stay never have one.
    """
    bucket = F.floor(epoch_seconds("charttime") / F.lit(tolerance_seconds)).cast("long")
    copies = groups.withColumn("bucket", bucket).withColumn(
        "copy", F.explode(F.array(F.lit(False), F.lit(True)))
    ).withColumn("bucket", F.col("bucket") + F.col("copy").cast("long"))
    w = Window.partitionBy("icustay_id", "bucket").orderBy("charttime", "copy")
    prev_time = F.lag("charttime").over(w)
    recent = (
        F.col("icustay_id").isNotNull()
        & prev_time.isNotNull()
        & (prev_time > F.col("charttime") - F.make_dt_interval(secs=F.lit(tolerance_seconds)))
    )
    with_prev = copies.select(
        "*",
        *[F.when(recent, F.lag(c).over(w)).alias(f"prev_{c}") for c in ("motor", "verbal", "eyes")],
    )
    return with_prev.where(~F.col("copy")).drop("copy", "bucket")


def score_groups(groups: DataFrame) -> DataFrame:
    """Score groups that carry their own and their predecessor's components.

    The first matching rule wins: verbal 0 scores 15; a missing verbal after an intubated
    predecessor scores 15; after an intubated predecessor the current components are summed
    with defaults; otherwise each component falls back to the predecessor, then the default.
    Reported components are the current value, else the predecessor's.
    """
    m, v, e = F.col("motor"), F.col("verbal"), F.col("eyes")
    pm, pv, pe = F.col("prev_motor"), F.col("prev_verbal"), F.col("prev_eyes")
    dm, dv, de = (F.lit(x) for x in GCS_DEFAULTS)
    gcs = (
        F.when(v == 0, F.lit(15.0))
        .when(v.isNull() & (pv == 0), F.lit(15.0))
        .when(pv == 0, F.coalesce(m, dm) + F.coalesce(v, dv) + F.coalesce(e, de))
        .otherwise(F.coalesce(m, pm, dm) + F.coalesce(v, pv, dv) + F.coalesce(e, pe, de))
    )
    return groups.select(
        "icustay_id",
        "charttime",
        gcs.cast("double").alias("gcs"),
        F.coalesce(m, pm).cast("double").alias("gcsmotor"),
        F.coalesce(v, pv).cast("double").alias("gcsverbal"),
        F.coalesce(e, pe).cast("double").alias("gcseyes"),
        "endotrachflag",
    )


def gcs_score(chartevents: DataFrame) -> DataFrame:
    """The coma score of every (stay, charting instant) with coma-score items."""
    return score_groups(with_previous_group(gcs_groups(chartevents)))


def gcs_components_measured(gcs: DataFrame) -> DataFrame:
    """How many of the reported components (after fallback) are present, 0 to 3."""
    measured = sum(F.col(c).isNotNull().cast("int") for c in ("gcsmotor", "gcsverbal", "gcseyes"))
    return gcs.select("icustay_id", "charttime", "gcs", measured.cast("int").alias("measured"))


def gcs_with_subject(gcs: DataFrame, cohort: DataFrame) -> DataFrame:
    """Attach the cohort's ``subject_id`` to each score row by its stay; null outside the cohort."""
    joined = gcs.join(cohort.select("icustay_id", "subject_id"), "icustay_id", "left")
    return joined.select(
        "icustay_id", "charttime", "subject_id", "gcs", "gcsmotor", "gcsverbal", "gcseyes", "endotrachflag"
    )
