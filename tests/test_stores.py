"""Stores and restarts: per-patient stores, the batch append and the restartable extraction."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from icuflow.plans import extraction, incremental
from icuflow.sources import sinks
from icuflow.sources.tables import SCHEMAS
from tests.support import data_dir, multiset

T0 = dt.datetime(2150, 1, 1)


def _chart(spark, rows):
    full = [(i, s, 1, 1, item, T0 + dt.timedelta(minutes=m), T0, "80", 80.0, None, 0)
            for i, (s, item, m) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["chartevents"])


def test_append_is_idempotent_and_recovers_an_uncommitted_batch(spark, tmp_path):
    store = str(tmp_path / "store")
    one = _chart(spark, [(1, 211, 0), (1, 211, 0), (2, 220045, 5), (3, 9999, 1)])
    two = _chart(spark, [(4, 211, 9)])
    # A first attempt at batch 2 wrote its rows but died before recording the commit.
    two.where(F.lit(True)).select(F.lit("hr").alias("feature"), "subject_id").write.parquet(
        os.path.join(store, "data", "batch=2")
    )
    assert incremental.append_batch(spark, one, "1", store) is True
    assert incremental.append_batch(spark, one, "1", store) is False
    assert incremental.append_batch(spark, two, "2", store) is True
    rows = incremental.read_store(spark, store).collect()
    assert sorted(r["subject_id"] for r in rows) == [1, 1, 2, 4]


def test_stays_store_groups_patients_in_time_order(spark, tmp_path):
    rows = [(s, 10 * s + k, 100 * s + k, T0 + dt.timedelta(days=(7 - k) if s % 2 else k), 3.0, 50.0, 1)
            for s in range(1, 30) for k in range(3)]
    stays = spark.createDataFrame(rows, "subject_id long, hadm_id long, icustay_id long, intime timestamp_ntz, "
                                        "icu_length_of_stay double, age double, icustay_id_order int")
    stored = sinks.write_stays_by_subject(stays.repartition(5), str(tmp_path / "stays"))
    assert multiset(stored.collect()) == multiset(stays.collect())
    per_file = stored.withColumn("file", F.input_file_name()).withColumn("pos", F.monotonically_increasing_id())
    files = {}
    for r in per_file.orderBy("pos").collect():
        files.setdefault(r["file"], []).append((r["subject_id"], r["intime"], r["icustay_id"]))
    seen = set()
    for seq in files.values():
        assert seq == sorted(seq)
        subjects = [s for s, _, _ in seq]
        assert not seen & set(subjects)
        seen |= set(subjects)


def _published(spark, out, name):
    return spark.read.option("header", True).csv(os.path.join(extraction.published_folder(spark, out), name))


def test_extraction_restart_after_a_failure_matches_one_run(spark, tmp_path, monkeypatch):
    source = data_dir("sf0.001")
    clean = {r["table_name"]: r["row_count"] for r in extraction.extract_all(spark, source, str(tmp_path / "a")).collect()}
    calls = {"n": 0}
    real_record = extraction._record

    def failing_record(*args):
        calls["n"] += 1
        if calls["n"] == 5:
            raise RuntimeError("stopped part way")
        real_record(*args)

    monkeypatch.setattr(extraction, "_record", failing_record)
    with pytest.raises(RuntimeError):
        extraction.extract_all(spark, source, str(tmp_path / "b"), parallel_writes=1)
    monkeypatch.setattr(extraction, "_record", real_record)
    resumed = {r["table_name"]: r["row_count"] for r in extraction.extract_all(spark, source, str(tmp_path / "b")).collect()}
    assert resumed == clean
    for name in extraction.TABLE_ORDER:
        a, b = (_published(spark, str(tmp_path / run), name) for run in "ab")
        assert multiset(a.collect()) == multiset(b.collect()), name


def test_extraction_into_the_same_folder_from_another_source_starts_over(spark, tmp_path):
    out = str(tmp_path / "x")
    small = {r["table_name"]: r["row_count"] for r in extraction.extract_all(spark, data_dir("sf0.001"), out).collect()}
    larger = {r["table_name"]: r["row_count"] for r in extraction.extract_all(spark, data_dir("sf0.01"), out).collect()}
    assert larger["hr"] > small["hr"]
    assert _published(spark, out, "hr").count() == larger["hr"]


def _counts(spark, source, out):
    """Reported counts of a run, checked against the files it left."""
    counts = {r["table_name"]: r["row_count"] for r in extraction.extract_all(spark, source, out).collect()}
    for name in ("patients", "hr", "gcs"):
        assert _published(spark, out, name).count() == counts[name]
    return counts


def test_rerun_after_the_source_was_refreshed_writes_everything_anew(spark, tmp_path):
    source, out = tmp_path / "raw", str(tmp_path / "out")
    shutil.copytree(data_dir("sf0.001"), source, copy_function=shutil.copyfile)
    small = _counts(spark, str(source), out)
    for name in ("patients", "chartevents", "icustays"):
        (source / f"{name}.parquet").write_bytes(open(os.path.join(data_dir("sf0.01"), f"{name}.parquet"), "rb").read())
    assert _counts(spark, str(source), out)["patients"] > small["patients"]


def test_a_stopped_run_of_another_source_leaves_nothing_behind(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        extraction.published_folder(spark, out)
    first = _counts(spark, data_dir("sf0.001"), out)
    with monkeypatch.context() as patched:
        real = extraction._record

        def stop(spark, out_dir, name, count, *rest):
            if name == "hr":
                raise RuntimeError("stopped part way")
            real(spark, out_dir, name, count, *rest)

        patched.setattr(extraction, "_record", stop)
        with pytest.raises(RuntimeError):
            extraction.extract_all(spark, data_dir("sf0.01"), out, parallel_writes=1)
    # Readers still see every table of the complete run, although the stopped one wrote some anew.
    assert {name: _published(spark, out, name).count() for name in extraction.TABLE_ORDER} == first
    assert _counts(spark, data_dir("sf0.001"), out) == first
