"""Coma scores maintained as chart events stream in, late and out-of-order rows included.

Two tables grow with the stream. ``groups`` holds what each delivery
measured per (stay, charttime); merging by maximum gives the same components whatever the order of
arrival. ``scores`` holds the scores that a delivery could change: those of its own instants and of
the six hours after them, computed by the batch rules over the merged groups. The current score of
an instant is the latest one written.

Both tables have a fixed number of folders, however long the feed. Micro-batches write to a ring of
them, and every half turn all that is stored is merged into one of two further folders, which take
turns. The ring overwrites only what both of them hold by then. Rows that stand in several folders
merge to the same result, so readers take all folders, and a run that stops at any point, also while
it merges, is continued by replaying its micro-batch.

No row is ever too late, and no state is held between micro-batches. Groups are read back only from
around the times that a delivery covers, which skips most of the stored files on a live feed.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icuflow.functions.scalar import epoch_seconds
from icuflow.operators.gcs import GCS_COLUMNS, PREVIOUS_TOLERANCE_SECONDS, gcs_groups, score_groups, with_previous_group
from icuflow.streaming.signals import event_stream

GROUP_SCHEMA = "icustay_id bigint, charttime timestamp_ntz, motor double, verbal double, eyes double, endotrachflag int"
SCORE_SCHEMA = (
    "icustay_id bigint, charttime timestamp_ntz, gcs double, gcsmotor double, gcsverbal double, "
    "gcseyes double, endotrachflag int, batch long"
)
HALF_TURN = 16


def _bucket() -> Column:
    return F.floor(epoch_seconds("charttime") / F.lit(PREVIOUS_TOLERANCE_SECONDS)).cast("long")


def merged_groups(groups: DataFrame) -> DataFrame:
    """One row per (stay, charttime) from the groups of any number of deliveries."""
    return groups.groupBy("icustay_id", "charttime").agg(
        *[F.max(c).alias(c) for c in ("motor", "verbal", "eyes", "endotrachflag")]
    )


def latest_scores(scores: DataFrame) -> DataFrame:
    """The score of every (stay, charttime) that was written last, with its ``batch``."""
    latest = F.max_by(F.struct(*GCS_COLUMNS, "batch"), "batch").alias("score")
    return scores.groupBy("icustay_id", "charttime").agg(latest).select("score.*")


def _merge_folders(spark: SparkSession, folder: str, schema: str, merge: Callable[[DataFrame], DataFrame],
                   batch_id: int, half_turn: int) -> None:
    """Merge the table's folders into the older of its two merged ones, in the order of time."""
    target = 2 * half_turn + (batch_id // half_turn) % 2
    others = spark.read.schema(f"{schema}, slot int").parquet(folder).where(F.col("slot") != target).drop("slot")
    rows = merge(others).repartitionByRange("charttime", "icustay_id").sortWithinPartitions("charttime")
    rows.write.mode("overwrite").parquet(os.path.join(folder, f"slot={target}"))


def changed_scores(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Scores over all ``stored`` groups that the ``arrived`` ones, already among them, can have changed.

    A group changes the score of its own instant and of the stay's next one within six hours. Both
    lie in its six-hour bucket or the one after, and their predecessors at most one bucket earlier.
    """
    first, last = arrived.agg(F.min("charttime"), F.max("charttime")).first()
    near = F.col("charttime").isNull()
    if first is not None:
        reach = F.make_dt_interval(secs=F.lit(2 * PREVIOUS_TOLERANCE_SECONDS))
        near = near | F.col("charttime").between(F.lit(first) - reach, F.lit(last) + reach)
    steps = F.explode(F.array(*[F.lit(step) for step in (-1, 0, 1)]))
    touched = (
        arrived.select(F.col("icustay_id").alias("_stay"), _bucket().alias("_bucket"), steps.alias("_step"))
        .groupBy("_stay", (F.col("_bucket") + F.col("_step")).alias("_touched"))
        .agg(F.max(F.col("_step") >= 0).alias("_changed"))
    )
    groups = merged_groups(stored.where(near))
    same = groups["icustay_id"].eqNullSafe(touched["_stay"]) & _bucket().eqNullSafe(touched["_touched"])
    scored = with_previous_group(groups.join(touched, same).select(*groups.columns, "_changed"))
    return score_groups(scored.where("_changed"))


def run_score_stream(
    spark: SparkSession, chart_folder: str, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1,
    half_turn: int = HALF_TURN,
) -> DataFrame:
    """Process every chart file that has arrived since the last run and return the current scores.

    Each table keeps ``2 * half_turn + 2`` folders; the number must stay the same for a store.
    """
    groups_dir, scores_dir = os.path.join(out_dir, "groups"), os.path.join(out_dir, "scores")

    def update(chart: DataFrame, batch_id: int) -> None:
        session, slot = chart.sparkSession, f"slot={batch_id % (2 * half_turn)}"
        if batch_id and batch_id % half_turn == 0:
            _merge_folders(session, groups_dir, GROUP_SCHEMA, merged_groups, batch_id, half_turn)
            _merge_folders(session, scores_dir, SCORE_SCHEMA, latest_scores, batch_id, half_turn)
        folder = os.path.join(groups_dir, slot)
        gcs_groups(chart).write.mode("overwrite").parquet(folder)
        arrived = session.read.schema(GROUP_SCHEMA).parquet(folder)
        stored = session.read.schema(GROUP_SCHEMA).parquet(groups_dir)
        scores = changed_scores(stored, arrived).withColumn("batch", F.lit(batch_id).cast("long"))
        scores.write.mode("overwrite").parquet(os.path.join(scores_dir, slot))

    query = (
        event_stream(spark, chart_folder, "chartevents", files_per_batch)
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_scores(spark, out_dir)


def current_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest score of every (stay, charttime)."""
    written = spark.read.schema(SCORE_SCHEMA).parquet(os.path.join(out_dir, "scores"))
    return latest_scores(written).select(*GCS_COLUMNS)
