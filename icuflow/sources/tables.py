"""Declared schemas of the raw hospital tables and typed readers.

Every raw table is read with its declared schema, never inferred, so a job fails early on a
missing or retyped column instead of computing with the wrong type. Parquet is the default
storage; readers select only the columns a job needs so that the scan prunes the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(
        ("subject_id", _L), ("gender", _S), ("dob", _TS), ("dod", _TS), ("expire_flag", _I)
    ),
    "admissions": _schema(
        ("hadm_id", _L), ("subject_id", _L), ("admittime", _TS), ("dischtime", _TS),
        ("deathtime", _TS), ("admission_type", _S), ("admission_location", _S),
        ("insurance", _S), ("diagnosis", _S), ("hospital_expire_flag", _I),
    ),
    "icustays": _schema(
        ("icustay_id", _L), ("subject_id", _L), ("hadm_id", _L), ("first_careunit", _S),
        ("last_careunit", _S), ("intime", _TS), ("outtime", _TS), ("los", _D),
    ),
    "services": _schema(
        ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("transfertime", _TS),
        ("prev_service", _S), ("curr_service", _S),
    ),
    "diagnoses_icd": _schema(
        ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("seq_num", _I), ("icd9_code", _S)
    ),
    "chartevents": _schema(
        ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("icustay_id", _L), ("itemid", _L),
        ("charttime", _TS), ("storetime", _TS), ("value", _S), ("valuenum", _D),
        ("valueuom", _S), ("error", _I),
    ),
    "labevents": _schema(
        ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("itemid", _L), ("charttime", _TS),
        ("value", _S), ("valuenum", _D), ("valueuom", _S), ("flag", _S),
    ),
    "outputevents": _schema(
        ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("icustay_id", _L), ("itemid", _L),
        ("charttime", _TS), ("storetime", _TS), ("value", _S), ("valueuom", _S),
    ),
    "prescriptions": _schema(
        ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("startdate", _TS), ("enddate", _TS),
        ("drug_type", _S), ("drug", _S), ("ndc", _S), ("dose_val_rx", _S), ("dose_unit_rx", _S),
        ("route", _S),
    ),
    "d_labitems": _schema(
        ("itemid", _L), ("label", _S), ("fluid", _S), ("category", _S), ("loinc_code", _S)
    ),
}

CLINICAL_TABLES: tuple[str, ...] = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    """Path of one table under a folder of Parquet tables (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one raw table from ``root`` with its declared schema, optionally pruned to columns."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, root).chartevents``.

    Tables in ``given`` are used in place of the folder's.
    """

    def __init__(self, spark: SparkSession, root: str, given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.given = given or {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str, columns: list[str] | None = None) -> DataFrame:
        if name in self.given:
            return self.given[name].select(*columns) if columns else self.given[name]
        return read_table(self.spark, self.root, name, columns)
