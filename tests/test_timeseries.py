"""Hourly matrix cases: slots, last-value wins, erasure, seeding and fills."""

from __future__ import annotations

import datetime as dt

import pytest

from icuflow.dictionaries import FEATURES
from icuflow.operators import timeseries as ts

ANCHOR = dt.datetime(2150, 1, 1)
MEANS = {f: None for f in FEATURES} | {"hr": 75.0}


def _matrix(spark, events):
    """Run one patient's hr events (minutes after the anchor, value text) through the pipeline."""
    cohort = spark.createDataFrame([(1, 1, 1, ANCHOR, 3.0, 50.0, 1)],
                                   "subject_id long, hadm_id long, icustay_id long, intime timestamp_ntz, "
                                   "icu_length_of_stay double, age double, icustay_id_order int")
    rows = [("hr", 1, i, ANCHOR + dt.timedelta(minutes=m), v, None) for i, (m, v) in enumerate(events)]
    numbers = spark.createDataFrame(rows, "feature string, subject_id long, row_id long, charttime timestamp_ntz, "
                                          "value string, number double")
    from icuflow.functions.scalar import extract_number

    numbers = numbers.withColumn("number", extract_number("value"))
    gcs = spark.createDataFrame([], "icustay_id long, charttime timestamp_ntz, gcs double")
    slots = ts.event_hour_slots(ts.events_in_window(numbers, gcs, cohort))
    grid = ts.hourly_grid(slots, cohort)
    out = ts.impute_grid(grid, MEANS).orderBy("hour").collect()
    assert [r["hour"] for r in out] == list(range(48))
    return [r["hr"] for r in out]


@pytest.mark.parametrize(
    "events, expected",
    [
        ([(-1, "999"), (30, "80"), (119, "82"), (120, "90"), (48 * 60, "100"), (48 * 60 + 1, "999")],
         [82.0] + [90.0] * 46 + [100.0]),
        ([(10 * 60 + 15, "70"), (20 * 60, "60")], [70.0] * 19 + [60.0] * 29),
        ([], [75.0] * 48),
        ([(190, "50"), (200, "ERROR")], [75.0] * 48),
        ([(120, "40"), (300, "0")], [40.0] * 48),
        ([(120, "1.5"), (300, "-1.5")], [75.0] + [1.5] * 3 + [-1.5] * 44),
    ],
)
def test_hourly_matrix_cases(spark, events, expected):
    assert _matrix(spark, events) == pytest.approx(expected)


def test_fills_are_idempotent(spark):
    cohort = spark.createDataFrame([(1, 1, 1, ANCHOR, 3.0, 50.0, 1)],
                                   "subject_id long, hadm_id long, icustay_id long, intime timestamp_ntz, "
                                   "icu_length_of_stay double, age double, icustay_id_order int")
    numbers = spark.createDataFrame([("hr", 1, 1, ANCHOR + dt.timedelta(hours=5), "72", 72.0)],
                                    "feature string, subject_id long, row_id long, charttime timestamp_ntz, "
                                    "value string, number double")
    gcs = spark.createDataFrame([], "icustay_id long, charttime timestamp_ntz, gcs double")
    grid = ts.hourly_grid(ts.event_hour_slots(ts.events_in_window(numbers, gcs, cohort)), cohort)
    once = ts.impute_grid(grid, MEANS)
    twice = ts.impute_grid(once, MEANS)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
