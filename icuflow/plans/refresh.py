"""Patient matrices kept up to date while chart events go on arriving.

A delivery recomputes only the parts of the store that its patients belong to. Patients are split
into parts by a hash; per part the store holds what later deliveries can be merged with:

* ``events``: the event that counts of every (patient, signal, hour), merged by maximum;
* ``coma``: the coma-score components of every (patient, stay, instant), merged by maximum;
* ``matrix``: the filled 48-hour series.

The global means fill series without a value, so one late row can change cells of any patient. The
stored matrix therefore marks such cells (NaN) and the means are put in when it is read. They come
from running sums per signal and from the sums of the coma scores, which are kept per part of the
stays in ``groups``.

Each part has two sides that take turns: a refresh writes the side that is not in use, and a state
record written at the end names the sides, sums and deliveries that count. A run that stops before
leaves the last state whole, and the next run takes in what it missed. Stays, patients, lab and
output events are read from the raw tables once; when these files change, the store is derived
anew from them and all chart rows received so far.
"""

from __future__ import annotations

import json
import math
import os
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icuflow.dictionaries import FEATURES
from icuflow.operators import gcs as gcs_ops
from icuflow.operators import signals as sig
from icuflow.operators import timeseries as ts
from icuflow.plans import incremental
from icuflow.plans.extraction import chart_items, source_state
from icuflow.plans.jobs import cohort_of
from icuflow.sources.sinks import materialize
from icuflow.sources.tables import SCHEMAS, Tables

PARTS = 64
FIXED_TABLES = ("patients", "icustays", "labevents", "outputevents")

_COMPONENTS = "charttime timestamp_ntz, motor double, verbal double, eyes double, endotrachflag int"
_COLUMNS = {
    "events": "subject_id bigint, feature string, row_id bigint, charttime timestamp_ntz, number double, slot int",
    "coma": f"subject_id bigint, icustay_id bigint, {_COMPONENTS}",
    "groups": f"icustay_id bigint, {_COMPONENTS}",
    "matrix": "subject_id bigint, hour int, " + ", ".join(f"{f} double" for f in FEATURES),
}
_STATE = "number bigint, state string"


@dataclass
class StoreState:
    """What counts in a store: the side in use of every part, and what the means are made of."""

    number: int = 0
    source: str = ""
    patient_sides: list[int] = field(default_factory=list)
    stay_sides: list[int] = field(default_factory=list)
    signal_sums: dict[str, list[float]] = field(default_factory=dict)
    coma_sums: list[list[float]] = field(default_factory=list)

    def means(self) -> dict[str, float | None]:
        """The global mean of every feature; none without numbers."""
        coma = [math.fsum(total for total, _ in self.coma_sums), sum(n for _, n in self.coma_sums)]
        sums = {**self.signal_sums, "gcs": coma}
        return {f: sums[f][0] / sums[f][1] if f in sums and sums[f][1] else None for f in FEATURES}


def _records(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(f"{schema}, refresh bigint").json(os.path.join(store, name))
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, refresh bigint")


def current_state(spark: SparkSession, store: str) -> StoreState:
    """The state of the last complete refresh."""
    newest = _records(spark, store, "states", _STATE).agg(F.max_by("state", "number")).first()[0]
    return StoreState(**json.loads(newest)) if newest else StoreState()


def _commit(spark: SparkSession, store: str, state: StoreState, deliveries: DataFrame) -> None:
    """List the deliveries that a refresh took in, then make its state the current one."""
    deliveries.coalesce(1).write.mode("overwrite").json(os.path.join(store, "taken", f"refresh={state.number}"))
    record = spark.createDataFrame([(state.number, json.dumps(asdict(state)))], _STATE)
    record.coalesce(1).write.mode("overwrite").json(os.path.join(store, "states", f"refresh={state.number}"))


def _part(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def _side(sides: list[int]) -> Column:
    """The side that ``sides`` names for a row's part."""
    return F.element_at(F.array(*[F.lit(s) for s in sides]), F.col("part") + 1)


def _flipped(sides: list[int], parts: list[int]) -> list[int]:
    return [1 - side if part in parts else side for part, side in enumerate(sides)]


def _read(spark: SparkSession, store: str, table: str, source: str, sides: list[int],
          parts: list[int] | None = None) -> DataFrame:
    """The rows in use of a stored table, with their ``part``; folders of other sides aren't read."""
    schema = f"{_COLUMNS[table]}, part int, side int"
    try:
        rows = spark.read.schema(schema).parquet(os.path.join(store, f"source={source}", table))
    except AnalysisException:
        return spark.createDataFrame([], schema).drop("side")
    rows = rows if parts is None else rows.where(F.col("part").isin(parts))
    return rows.where(F.col("side") == _side(sides)).drop("side")


def _write(df: DataFrame, store: str, table: str, source: str, sides: list[int]) -> None:
    """Replace the parts that ``df`` holds on the given sides; large parts are split over tasks."""
    rows = df.withColumn("side", _side(sides)).hint("rebalance", F.col("part"))
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part", "side")
    writer.parquet(os.path.join(store, f"source={source}", table))


def _with_means(marked: DataFrame, means: dict[str, float | None]) -> DataFrame:
    filled = [F.when(F.isnan(f), F.lit(means[f]).cast("double")).otherwise(F.col(f)).alias(f) for f in FEATURES]
    return marked.select("subject_id", "hour", *filled)


def _matrix(spark: SparkSession, store: str, state: StoreState, parts: list[int] | None = None) -> DataFrame:
    return _with_means(_read(spark, store, "matrix", state.source, state.patient_sides, parts), state.means())


def stored_matrix(spark: SparkSession, store: str) -> DataFrame:
    """The newest complete matrix of the store; without one, an empty matrix."""
    state = current_state(spark, store)
    return _matrix(spark, store, state) if state.number else spark.createDataFrame([], _COLUMNS["matrix"])


def _apart(old: Column, new: Column, tolerance: float) -> Column:
    return (old.isNull() != new.isNull()) | (F.abs(old - new) > tolerance * F.greatest(F.abs(old), F.abs(new)))


def changed_cells(before: DataFrame, after: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """The cells of two matrices that differ: one is null, or they are apart by more than
    ``tolerance`` of the larger magnitude."""
    key = ["subject_id", "hour"]
    old, new = [df.select(*key, F.struct(*FEATURES).alias(name)) for df, name in ((before, "old"), (after, "new"))]
    cells = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"old.{f}").alias("old_value"), F.col(f"new.{f}").alias("new_value"))
        for f in FEATURES
    ]))
    changed = _apart(F.col("old_value"), F.col("new_value"), tolerance)
    return old.join(new, key, "full").select(*key, cells.alias("c")).select(*key, "c.*").where(changed)


def _moved_means(marked: DataFrame, old: dict[str, float | None], new: dict[str, float | None],
                 tolerance: float = 1e-9) -> DataFrame:
    """The cells of an unchanged matrix that hold a mean, where that mean moved."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(old[f]).cast("double").alias("old_value"),
                 F.lit(new[f]).cast("double").alias("new_value"), F.isnan(f).alias("mean"))
        for f in FEATURES
    ]))
    moved = marked.select("subject_id", "hour", cells.alias("c")).select("subject_id", "hour", "c.*").where("mean")
    return moved.where(_apart(F.col("old_value"), F.col("new_value"), tolerance)).drop("mean")


def _parts_in(*tables: DataFrame) -> list[int]:
    """The distinct parts of some tables, at most as many as the store has."""
    parts = tables[0].select("part")
    for table in tables[1:]:
        parts = parts.unionByName(table.select("part"))
    return sorted(r["part"] for r in parts.distinct().collect())


def _merged_components(groups: DataFrame, *keys: str) -> DataFrame:
    return groups.groupBy("part", *keys).agg(
        *[F.max(c).alias(c) for c in ("motor", "verbal", "eyes", "endotrachflag")]
    )


def _coma_events(coma: DataFrame) -> DataFrame:
    """Scores of stored components as events. Stays are told apart by patient as well, so that an id
    that two patients share keeps a history for each."""
    owner = F.struct("subject_id", "icustay_id").alias("icustay_id")
    groups = coma.select(owner, "charttime", "motor", "verbal", "eyes", "endotrachflag")
    scores = gcs_ops.score_groups(gcs_ops.with_previous_group(groups))
    return scores.select(
        F.col("icustay_id.subject_id").alias("subject_id"), F.lit("gcs").alias("feature"),
        F.lit(None).cast("long").alias("row_id"), "charttime",
        F.lit(None).cast("string").alias("value"), F.col("gcs").alias("number"),
    )


def _advance(spark: SparkSession, source_dir: str, store: str, chart: DataFrame, last: StoreState,
             fresh: bool, parts: int) -> tuple[StoreState, list[int]]:
    """Merge chart rows into the store; the state to commit and the patient parts it recomputed."""
    t = Tables(spark, source_dir)
    cohort = materialize(cohort_of(t).withColumn("part", _part("subject_id", parts)), "refresh-cohort")
    if fresh:
        signals = sig.select_signals(chart, t.get("labevents"), t.get("outputevents"))
    else:
        signals = sig.signals_from_table(chart, "chartevents")
    numbers = materialize(sig.signal_numbers(signals), "refresh-numbers")
    groups = materialize(gcs_ops.gcs_groups(chart).withColumn("part", _part("icustay_id", parts)), "refresh-groups")
    stays = cohort.select("icustay_id", "subject_id", F.col("part").alias("patient_part")).distinct()
    coma = groups.join(stays, "icustay_id").drop("part").withColumnRenamed("patient_part", "part")
    slots = ts.slot_winners(ts.event_hour_slots(ts.within_window(numbers, cohort)))
    slots = materialize(slots.withColumn("part", _part("subject_id", parts)), "refresh-slots")

    touched = list(range(parts)) if fresh else _parts_in(slots, coma)
    touched_stays = _parts_in(groups)
    patient_sides = _flipped(last.patient_sides, touched)
    stay_sides = _flipped(last.stay_sides, touched_stays)

    def stored(table: str, sides: list[int], some: list[int]) -> DataFrame:
        return _read(spark, store, table, last.source, sides, some)

    events = ts.slot_winners(stored("events", last.patient_sides, touched).unionByName(slots))
    _write(events.withColumn("part", _part("subject_id", parts)), store, "events", last.source, patient_sides)
    coma = stored("coma", last.patient_sides, touched).unionByName(coma)
    _write(_merged_components(coma, "subject_id", "icustay_id", "charttime"), store, "coma", last.source, patient_sides)
    groups = stored("groups", last.stay_sides, touched_stays).unionByName(groups)
    _write(_merged_components(groups, "icustay_id", "charttime"), store, "groups", last.source, stay_sides)

    people = cohort.where(F.col("part").isin(touched))
    scored = ts.event_hour_slots(ts.within_window(_coma_events(stored("coma", patient_sides, touched)), people))
    grid = ts.hourly_grid(stored("events", patient_sides, touched).drop("part").unionByName(scored), people)
    marked = ts.impute_grid(grid, dict.fromkeys(FEATURES, math.nan))
    _write(marked.withColumn("part", _part("subject_id", parts)), store, "matrix", last.source, patient_sides)

    signal_sums = dict(last.signal_sums)
    for r in numbers.groupBy("feature").agg(F.sum("number").alias("total"), F.count("number").alias("n")).collect():
        total, n = signal_sums.get(r["feature"], [0.0, 0])
        signal_sums[r["feature"]] = [total + (r["total"] or 0.0), n + r["n"]]
    coma_sums = list(last.coma_sums)
    scores = gcs_ops.score_groups(gcs_ops.with_previous_group(stored("groups", stay_sides, touched_stays).drop("part")))
    by_part = scores.groupBy(_part("icustay_id", parts).alias("part"))
    for r in by_part.agg(F.sum("gcs").alias("total"), F.count("gcs").alias("n")).collect():
        coma_sums[r["part"]] = [r["total"], r["n"]]
    return StoreState(last.number + 1, last.source, patient_sides, stay_sides, signal_sums, coma_sums), touched


def refresh_matrix(spark: SparkSession, source_dir: str, chart_delivery: DataFrame, delivery_id: str, store: str,
                   parts: int = PARTS) -> DataFrame:
    """Take in a delivery of chart events, update the stored matrix and return the changed cells.

    The other tables are read from ``source_dir``. A delivery that was handed over before changes
    nothing. If a run stopped before its matrix was complete, the next run completes it. ``parts``
    counts for a new store only: a delivery recomputes all patients of each part that it touches.
    """
    incremental.append_rows(spark, chart_delivery.where(F.col("itemid").isin(chart_items())), delivery_id, store)
    before, source = current_state(spark, store), source_state(spark, source_dir, FIXED_TABLES)
    fresh = before.source != source
    missing = incremental.committed_batches(spark, store)
    if not fresh:
        taken = _records(spark, store, "taken", "batch_id string").where(F.col("refresh") <= before.number)
        missing = missing.join(taken, "batch_id", "left_anti")
    missing = materialize(missing, "missing-deliveries")
    if missing.isEmpty():
        return spark.createDataFrame([], "subject_id bigint, hour int, feature string, old_value double, new_value double")
    last = before
    if fresh:
        last = StoreState(before.number, source, [0] * parts, [0] * parts, {}, [[0.0, 0]] * parts)
    chart = incremental.read_store(spark, store, SCHEMAS["chartevents"], missing)
    after, touched = _advance(spark, source_dir, store, chart, last, fresh, len(last.patient_sides))
    if fresh:
        changes = changed_cells(stored_matrix(spark, store), _matrix(spark, store, after))
    else:
        others = [p for p in range(len(after.patient_sides)) if p not in touched]
        unchanged = _read(spark, store, "matrix", source, after.patient_sides, others)
        changes = changed_cells(_matrix(spark, store, before, touched), _matrix(spark, store, after, touched)).unionByName(
            _moved_means(unchanged, before.means(), after.means())
        )
    changes = materialize(changes, "matrix-changes")
    _commit(spark, store, after, missing)
    return changes
