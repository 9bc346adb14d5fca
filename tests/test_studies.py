"""The end-to-end mortality studies, model storage and the event store, over the raw tables."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from icuflow.plans import mortality
from icuflow.sources import sinks
from tests.support import data_dir, multiset

SOURCE = data_dir("sf0.01")


def _subjects(df):
    return sorted(r["subject_id"] for r in df.select("subject_id").collect())


def _side(split, side):
    return _subjects(split.where(F.col("split") == side))


def test_event_store_keeps_patients_together_in_time_order(spark, tmp_path):
    start = dt.datetime(2150, 1, 1)
    rows = [(feature, subject, 1, 1, 7, number, start + dt.timedelta(minutes=number * 37 % 50), "1")
            for feature in ("hr", "sodium") for subject in range(1, 9) for number in range(40)]
    rows += rows[:5]
    events = spark.createDataFrame(
        rows, "feature string, subject_id long, hadm_id long, icustay_id long, itemid long, row_id long, charttime timestamp_ntz, value string"
    )
    path = str(tmp_path / "events")
    for _ in range(2):
        stored = sinks.write_events_by_subject(events.repartition(6), path)
        assert multiset(stored.collect()) == multiset(rows)
    for feature in ("hr", "sodium"):
        one = spark.read.parquet(f"{path}/feature={feature}").withColumns({"file": F.input_file_name(), "place": F.monotonically_increasing_id()})
        for _, part in itertools.groupby(sorted(one.collect(), key=lambda r: (r["file"], r["place"])), key=lambda r: r["file"]):
            order = [(r["subject_id"], r["charttime"], r["row_id"]) for r in part]
            assert order == sorted(order)
