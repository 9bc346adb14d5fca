"""CSV ingest, export round trips and small helpers."""

from __future__ import annotations

import datetime as dt

from icuflow.operators import metrics as mt
from icuflow.operators.cohort import COHORT_COLUMNS
from icuflow.sources import sinks
from icuflow.sources.csv import read_csv, register_tables, table_name_from_path
from icuflow.sources.tables import SCHEMAS


def test_csv_ingest_drops_malformed_lines_whatever_is_selected(spark, tmp_path):
    # Made-up export: header in another case and column order, one short and one long line.
    path = tmp_path / "D_LABITEMS.csv"
    path.write_text(
        "LABEL,ItemId,fluid,category,loinc_code\n"
        "Sodium,50983,Blood,Chemistry,2951-2\n"
        "Potassium,50971,Blood\n"
        '"Glucose, fasting",50931,Blood,Chemistry,\n'
        "Extra,1,Blood,Chemistry,x,y\n"
        "Bad id,notanumber,Blood,Chemistry,z\n"
    )
    table = read_csv(spark, str(path), SCHEMAS["d_labitems"], rejects_at=str(tmp_path / "rejects"))
    rejects = {r["line"]: r for r in spark.read.parquet(str(tmp_path / "rejects")).collect()}
    assert set(rejects) == {"Potassium,50971,Blood", "Extra,1,Blood,Chemistry,x,y", "Bad id,notanumber,Blood,Chemistry,z"}
    assert rejects["Potassium,50971,Blood"]["itemid"] == 50971 and all(r["file"].endswith("D_LABITEMS.csv") for r in rejects.values())
    assert table.columns == [f.name for f in SCHEMAS["d_labitems"].fields]
    rows = {r["itemid"]: r for r in spark.table("D_LABITEMS").collect()}
    assert set(rows) == {50983, 50931}
    assert rows[50931]["label"] == "Glucose, fasting" and rows[50931]["loinc_code"] is None
    assert spark.table("d_labitems").select("itemid").count() == 2
    assert spark.table("D_LABITEMS").select("label").count() == 2


def test_register_tables_names_views_after_files(spark, tmp_path):
    path = tmp_path / "PATIENTS.csv"
    path.write_text("subject_id,gender,dob,dod,expire_flag\n1,F,2100-01-01 00:00:00,,0\n")
    tables = register_tables(spark, {str(path): SCHEMAS["patients"]})
    assert list(tables) == ["PATIENTS"] and table_name_from_path("/x/y/ADMISSIONS.csv") == "ADMISSIONS"
    row = spark.table("PATIENTS").first()
    assert row["dob"] == dt.datetime(2100, 1, 1) and row["dod"] is None


def test_csv_export_round_trip_keeps_blanks_empty_text_and_nulls(spark, tmp_path):
    # Made-up values with quotes, commas, newlines, blanks and an empty string.
    rows = [(1, 'a "quoted", text', None), (2, "  padded  ", dt.datetime(2150, 1, 1, 0, 0, 0, 123456)),
            (3, "", None), (4, None, None), (5, "two\nlines", None)]
    df = spark.createDataFrame(rows, "id long, value string, at timestamp_ntz")
    back = sinks.export_csv(df, str(tmp_path / "out"))
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows


def test_weighted_mean(spark):
    batches = spark.createDataFrame([(0, 1.0, 10), (0, 4.0, 30), (1, 2.0, 5)], "epoch int, loss double, rows long")
    means = {r["epoch"]: r["loss"] for r in mt.weighted_mean(batches, ["epoch"], "loss", "rows").collect()}
    assert means == {0: 3.25, 1: 2.0}


def test_cohort_columns_are_declared():
    assert COHORT_COLUMNS[:3] == ("subject_id", "hadm_id", "icustay_id")


def test_line_breaks_in_values_need_the_multi_line_option(spark, tmp_path):
    # Made-up export with a quoted line break.
    path = tmp_path / "D_LABITEMS.csv"
    path.write_text('itemid,label,fluid,category,loinc_code\n1,"two\nlines",Blood,Chemistry,x\n2,one,Blood,Chemistry,y\n')
    whole = read_csv(spark, str(path), SCHEMAS["d_labitems"], multi_line=True)
    assert {r["label"] for r in whole.collect()} == {"two\nlines", "one"}
    assert [r["itemid"] for r in read_csv(spark, str(path), SCHEMAS["d_labitems"]).collect()] == [2]
