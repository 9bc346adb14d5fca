"""Hand-derived boundary cases for cohort, coma score, codes, admission class and scalars."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from icuflow.functions.scalar import extract_number, to_fahrenheit
from icuflow.operators import admission as adm
from icuflow.operators import cohort as coh
from icuflow.operators import comorbidity as com
from icuflow.operators import gcs as gcs_ops
from icuflow.sources.tables import SCHEMAS

T0 = dt.datetime(2150, 1, 1)


def _stays(spark, rows):
    return spark.createDataFrame(rows, "subject_id long, hadm_id long, icustay_id long, intime timestamp_ntz, outtime timestamp_ntz")


def _patients(spark, rows):
    return spark.createDataFrame(rows, "subject_id long, dob timestamp_ntz")


def test_cohort_boundaries(spark):
    h = dt.timedelta(hours=1)
    adult = T0 - dt.timedelta(days=365 * 40)
    stays = [
        (1, 10, 100, T0, T0 + 48 * h),                                  # exactly 48:00:00: kept
        (2, 20, 200, T0, T0 + 48 * h - dt.timedelta(seconds=1)),        # 47:59:59: dropped
        (3, 30, 300, T0, T0 + 24 * h), (3, 31, 301, T0 + 100 * h, T0 + 220 * h),  # short first stay
        (4, 40, 400, T0, T0 + 72 * h),                                  # aged 15: dropped
        (5, 50, 500, T0, T0 + 72 * h), (5, 51, 501, T0, T0 + 72 * h),   # tied first stays: two rows
        (6, 60, 600, None, None), (6, 61, 601, T0, T0 + 72 * h),        # null intime ranks first
        (7, 70, 700, T0, T0 + 72 * h),                                  # aged 301: kept
    ]
    patients = [(1, adult), (2, adult), (3, adult), (4, T0 - dt.timedelta(days=365 * 15)), (5, adult), (6, adult),
                (7, T0 - dt.timedelta(days=int(365.242 * 301)))]
    out = coh.icu_cohort(_stays(spark, stays), _patients(spark, patients)).collect()
    assert sorted(r["icustay_id"] for r in out) == [100, 500, 501, 700]
    assert all(r["icustay_id_order"] == 1 for r in out)
    old = [r for r in out if r["subject_id"] == 7][0]
    assert old["age"] >= 300
    assert [r["icu_length_of_stay"] for r in out if r["icustay_id"] == 100] == [2.0]


def test_rank_stays_ties_and_nulls(spark):
    stays = _stays(spark, [(1, 1, 1, T0, None), (1, 1, 2, T0, None), (1, 1, 3, T0 + dt.timedelta(1), None),
                           (2, 2, 4, None, None), (2, 2, 5, None, None), (2, 2, 6, T0, None)])
    ranks = {r["icustay_id"]: r["stay_rank"] for r in coh.rank_stays(stays).collect()}
    assert ranks == {1: 1, 2: 1, 3: 3, 4: 1, 5: 1, 6: 3}


def _chart(spark, rows):
    cols = [f.name for f in SCHEMAS["chartevents"].fields]
    full = []
    for i, (minutes, item, value, valuenum, error) in enumerate(rows):
        t = T0 + dt.timedelta(minutes=minutes)
        full.append((i, 1, 1, 1, item, t, t, value, valuenum, None, error))
    return spark.createDataFrame(full, SCHEMAS["chartevents"]).select(*cols)


def test_gcs_rules(spark):
    ett = ("1.0 ET/Trach", 1.0)
    rows = [
        (0, 454, "5", 5.0, 0), (0, 723, "4", 4.0, 0), (0, 184, "3", 3.0, 0),
        (60, 454, "4", 4.0, 0),
        (120, 184, "2", 2.0, 0),
        (180, 454, "3", 3.0, 0), (180, 723, *ett, 0),
        (240, 454, "2", 2.0, 0),
        (300, 454, "1", 1.0, 0), (300, 723, *ett, None),
        (360, 723, "3", 3.0, 0),
        (720, 184, "1", 1.0, 0),
        (780, 454, "1", 1.0, 1),
    ]
    out = gcs_ops.gcs_score(_chart(spark, rows)).orderBy("charttime").collect()
    got = [(r["gcs"], r["gcsmotor"], r["gcsverbal"], r["gcseyes"], r["endotrachflag"]) for r in out]
    assert got == [
        (12, 5, 4, 3, 0),
        (11, 4, 4, 3, 0),
        (11, 4, None, 2, 0),
        (15, 3, 0, 2, 1),
        (15, 2, 0, None, 0),
        (15, 1, 0, None, 1),
        (13, 1, 3, None, 0),
        (12, None, None, 1, 0),
    ]


def test_gcs_real_verbal_wins_over_intubation_text(spark):
    rows = [(0, 223900, "No Response-ETT", 1.0, 0), (0, 223900, "Confused", 4.0, 0)]
    r = gcs_ops.gcs_score(_chart(spark, rows)).first()
    assert r["gcsverbal"] == 4.0 and r["endotrachflag"] == 1


def _diagnoses(spark, codes):
    return spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "subject_id long, icd9_code string")


@pytest.mark.parametrize(
    "code, padded, unpadded",
    [
        ("042", {"aids"}, set()),
        ("0449", {"aids"}, {"aids"}),
        ("2386", {"hem"}, set()),
        ("2733", {"hem"}, set()),
        ("20302", {"hem"}, {"hem"}),
        ("1960", {"mets"}, set()),
        ("1991", {"mets"}, {"mets"}),
        ("78951", {"mets"}, {"mets"}),
        ("04490", set(), set()),
        ("20239", set(), set()),
        ("19910", set(), set()),
        (None, set(), set()),
    ],
)
def test_comorbidity_codes(spark, code, padded, unpadded):
    diag = _diagnoses(spark, [code])
    for pad, expected in ((True, padded), (False, unpadded)):
        got = {n for n in ("aids", "hem", "mets") if com.comorbidity_patients(diag, n, pad=pad).count()}
        assert got == expected


def test_code_in_two_ranges_counts_once(spark):
    diag = _diagnoses(spark, ["20302", "20302"]).withColumn("subject_id", F.lit(1).cast("long"))
    assert com.comorbidity_patients(diag, "hem").count() == 1


@pytest.mark.parametrize(
    "admission_type, services, expected",
    [
        ("ELECTIVE", ["CSURG", "MED"], "ScheduledSurgical"),
        ("EMERGENCY", ["SURG"], "UnscheduledSurgical"),
        ("ELECTIVE", ["MED", "SURG"], "Medical"),
        ("ELECTIVE", [], "Medical"),
        (None, ["SURG"], "Medical"),
        ("elective", ["surg"], "UnscheduledSurgical"),
    ],
)
def test_admission_class(spark, admission_type, services, expected):
    admissions = spark.createDataFrame([(1, admission_type)], "hadm_id long, admission_type string")
    svc = spark.createDataFrame(
        [(1, T0 + dt.timedelta(hours=i), s) for i, s in enumerate(services)],
        "hadm_id long, transfertime timestamp_ntz, curr_service string",
    )
    stays = spark.createDataFrame([(7, 1)], "subject_id long, hadm_id long")
    assert adm.admission_type(stays, admissions, svc).first()["admissiontype"] == expected


@pytest.mark.parametrize(
    "text, expected",
    [("-5", 5.0), ("-5.5", -5.5), ("<0.1", 0.1), ("1,200", 1.0), (".5", 0.5), ("1e-05", 1.0), ("ERROR", None),
     ("120/80", 120.0), (" 7.2 ", 7.2), ("GREATER THAN 500", 500.0), ("", None), (None, None)],
)
def test_extract_number(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(extract_number("v")).first()[0] == expected


@pytest.mark.parametrize("value, expected", [(37.0, 98.6), (50.0, 50.0), (98.6, 98.6)])
def test_to_fahrenheit(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(to_fahrenheit("v")).first()[0] == pytest.approx(expected)


def test_previous_admissions_cross_days_and_ties(spark):
    from icuflow.operators.reports import previous_admissions

    rows = [(1, 10, T0), (1, 11, T0), (1, 12, T0 + dt.timedelta(days=40)), (1, 13, T0 + dt.timedelta(days=40, hours=2)),
            (2, 20, None), (2, 21, T0), (3, 30, T0)]
    adm = spark.createDataFrame(rows, "subject_id long, hadm_id long, admittime timestamp_ntz")
    got = {r["hadm_id"]: r["prev_hadm_id"] for r in previous_admissions(adm).collect()}
    assert got == {11: 10, 12: 11, 13: 12, 21: 20}
