"""Golden cases for the patient-concept graph, similarity, random walk and clustering."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from icuflow.functions.scalar import jaccard

NESTED = {1: ["a", "b", "c"], 2: ["a", "b"], 3: ["a"]}


def _sets(spark, sets: dict[int, list[str]]):
    rows = [(p, "diagnosis", c) for p, codes in sets.items() for c in codes]
    return spark.createDataFrame(rows, "subject_id long, kind string, code string")


def _patients(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "subject_id long")


def _latest(spark, sets):
    rows = [("diagnosis", p, c, dt.datetime(2100, 1, 1), 1) for p, codes in sets.items() for c in codes]
    return spark.createDataFrame(rows, "kind string, subject_id long, code string, date timestamp_ntz, source_row_id long")


@pytest.mark.parametrize(
    "a, b, expected",
    [
        ([1, 2, 3, 4], [4, 3, 2, 1], 1.0),
        ([1, 2, 3, 4], [2, 3], 0.5),
        ([1, 2, 3, 4], [5, 6, 7, 8], 0.0),
        ([1, 2, 3, 4], [4, 5], 0.2),
        ([4, 5], [2, 3], 0.0),
        ([4, 5], [5, 6, 7, 8], 0.2),
        ([], [], 0.0),
    ],
)
def test_jaccard_of_sets(spark, a, b, expected):
    df = spark.createDataFrame([(a, b)], "a array<int>, b array<int>")
    assert df.select(jaccard("a", "b")).first()[0] == pytest.approx(expected)
