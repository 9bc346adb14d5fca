"""The extraction job: raw tables in, nineteen headed-CSV extraction tables out.

Each event table is scanned once: the chart rows of the four bedside signals and of the coma
score items, the lab rows of the seven lab signals and the urine rows are filtered in one pass
per table and stored once in the work folder; every signal table is then a cheap projection of
that stored long table. Each output table is written with overwrite and recorded in a small
manifest after its write commits. A run that was stopped is resumed if the raw files are still the
same: the tables it completed are skipped. In all other cases every table is written anew;
nothing is ever appended twice.

Runs take turns in two folders, and the last step of a run adds one small file that names its folder
as the current one. Whoever reads the tables through :func:`published_folder` therefore sees the
nineteen tables of one run, also while the next run writes or after it was stopped.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from icuflow.dictionaries import (
    COMORBIDITIES,
    GCS_EYES_ITEMS,
    GCS_MOTOR_ITEMS,
    GCS_VERBAL_ITEMS,
    SIGNAL_ITEMS,
    SIGNALS_WITH_STAY,
)
from icuflow.operators import admission as adm
from icuflow.operators import cohort as coh
from icuflow.operators import comorbidity as com
from icuflow.operators import gcs as gcs_ops
from icuflow.operators import signals as sig
from icuflow.sources.sinks import materialize, read_csv_export, write_csv
from icuflow.sources.tables import Tables, table_path

MANIFEST = "_extraction_manifest"
PUBLISHED = "_published"
# The raw tables that the extraction reads.
SOURCE_TABLES: tuple[str, ...] = (
    "patients", "icustays", "admissions", "services", "diagnoses_icd", "chartevents", "labevents", "outputevents",
)

# Output tables in writing order: table name -> the job it holds.
TABLE_ORDER: tuple[str, ...] = (
    "patients", "cohort", "hr", "gcs", "blood_pressure", "body_temperature", "pao2", "fio2", "urine",
    "nitrogen", "white_blood", "bicarbonate", "sodium", "potassium", "bilirubin", "aids", "hem", "mets",
    "admission_type",
)


def chart_items() -> list[int]:
    """The chart items that the signals and the coma score are made of."""
    signals = {i for table, ids in SIGNAL_ITEMS.values() if table == "chartevents" for i in ids}
    return sorted(signals | set(GCS_MOTOR_ITEMS + GCS_VERBAL_ITEMS + GCS_EYES_ITEMS))


def _filtered_events(t: Tables, wanted: set[str]) -> dict[str, DataFrame]:
    """One stored, item-filtered pass per event table that the ``wanted`` outputs need (chart rows
    keep the coma-score items)."""
    chart = t.get("chartevents").where(F.col("itemid").isin(chart_items()))
    lab_ids = sorted({i for f, (tb, ids) in SIGNAL_ITEMS.items() if tb == "labevents" for i in ids})
    out_ids = sorted({i for f, (tb, ids) in SIGNAL_ITEMS.items() if tb == "outputevents" for i in ids})
    events = {
        "chartevents": chart,
        "labevents": t.get("labevents").where(F.col("itemid").isin(lab_ids)),
        "outputevents": t.get("outputevents").where(F.col("itemid").isin(out_ids)),
    }
    needed = {table for feature, (table, _) in SIGNAL_ITEMS.items() if feature in wanted}
    needed |= {"chartevents"} if "gcs" in wanted else set()
    return {name: materialize(df, f"extract-{name}") if name in needed else df for name, df in events.items()}


def extraction_tables(spark: SparkSession, source_dir: str, wanted: set[str] = frozenset(TABLE_ORDER)) -> dict[str, DataFrame]:
    """The ``wanted`` extraction results, keyed by output table name (lazy)."""
    t = Tables(spark, source_dir)
    events = _filtered_events(t, wanted)
    cohort = coh.icu_cohort(t.get("icustays"), t.get("patients"))
    tables: dict[str, DataFrame] = {
        "patients": coh.patient_demographics(t.get("patients")),
        "cohort": cohort,
        "gcs": gcs_ops.gcs_score(events["chartevents"]),
        "admission_type": adm.admission_type(t.get("icustays"), t.get("admissions"), t.get("services")),
    }
    for feature, (table, ids) in SIGNAL_ITEMS.items():
        tables[feature] = sig.signal_series(events[table], ids, with_icustay=feature in SIGNALS_WITH_STAY)
    for name in COMORBIDITIES:
        tables[name] = com.comorbidity_patients(t.get("diagnoses_icd"), name)
    return {name: tables[name] for name in TABLE_ORDER if name in wanted}


_RUN = "_run"
_ENTRY = "table_name string, row_count long, run string, source string"


def source_state(spark: SparkSession, source_dir: str, tables: tuple[str, ...] = SOURCE_TABLES) -> str:
    """A digest of the names, sizes and times of the raw files of ``tables``."""
    paths = [table_path(source_dir, name) for name in tables]
    files = spark.read.format("binaryFile").load(paths)
    state = files.agg(F.count("*").alias("n"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h"))
    return "{n}-{h}".format(**state.first().asDict())


def _manifest(spark: SparkSession, out_dir: str) -> dict[str, Row]:
    try:
        rows = spark.read.schema(_ENTRY).json(os.path.join(out_dir, MANIFEST)).collect()
    except AnalysisException:
        return {}
    return {r["table_name"]: r for r in rows}


def _record(spark: SparkSession, out_dir: str, name: str, count: int | None, run: str, source: str) -> None:
    entry = spark.createDataFrame([(name, count, run, source)], _ENTRY)
    entry.coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, MANIFEST, f"table={name}"))


def _published_runs(spark: SparkSession, out_dir: str) -> int:
    """How many runs were completed under ``out_dir``."""
    try:
        runs = spark.read.schema("number long").json(os.path.join(out_dir, PUBLISHED))
    except AnalysisException:
        return 0
    return runs.agg(F.max("number")).first()[0] or 0


def _run_folder(out_dir: str, number: int) -> str:
    return os.path.join(out_dir, f"side={number % 2}")


def published_folder(spark: SparkSession, out_dir: str) -> str:
    """The folder with the tables of the last complete run, one subfolder each.

    It stays as it is until the run after the next one starts to write.
    """
    number = _published_runs(spark, out_dir)
    if not number:
        raise FileNotFoundError(f"no extraction was completed under {out_dir}")
    return _run_folder(out_dir, number)


def extract_all(spark: SparkSession, source_dir: str, out_dir: str, resume: bool = True,
                parallel_writes: int = 4) -> DataFrame:
    """Write and publish all nineteen extraction tables under ``out_dir``; (table_name, row_count).

    With ``resume``, a run that was stopped goes on with the tables it had not completed, provided
    that no raw file has changed since; a finished run is never resumed. Each table is written
    with overwrite, then counted from the written files and recorded under the run's own id. Up to
    ``parallel_writes`` tables are written at once: each is an independent Spark job, and
    submitting them from several threads lets small jobs share the cluster instead of queueing.
    """
    source, manifest = source_state(spark, source_dir), _manifest(spark, out_dir)
    number = _published_runs(spark, out_dir) + 1
    folder, last = _run_folder(out_dir, number), manifest.get(_RUN)
    if resume and last and last["row_count"] is None and last["source"] == source:
        run = last["run"]
    else:
        run = uuid.uuid4().hex
        _record(spark, out_dir, _RUN, None, run, source)
    done = {n: r["row_count"] for n, r in manifest.items() if n != _RUN and r["run"] == run}
    order = {"gcs": ["icustay_id", "charttime"]}
    todo = extraction_tables(spark, source_dir, set(TABLE_ORDER) - set(done))

    def export(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        path = os.path.join(folder, name)
        write_csv(df, path, order_by=order.get(name))
        count = read_csv_export(spark, path, df.schema).count()
        _record(spark, out_dir, name, count, run, source)
        return name, count

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        counts = {**done, **dict(pool.map(export, todo.items()))}
    _record(spark, out_dir, _RUN, len(counts), run, source)
    pointer = spark.createDataFrame([(number,)], "number long").coalesce(1)
    pointer.write.mode("append").json(os.path.join(out_dir, PUBLISHED))
    rows = [(name, int(counts[name])) for name in TABLE_ORDER]
    return spark.createDataFrame(rows, "table_name string, row_count long")
