"""Comorbidity lists and flags from ICD-9 diagnosis codes.

Codes and range bounds are compared as text after right-padding to five characters, which is
how a fixed-width code column compares. ``pad=False`` compares the stored codes as they are.
All three lists come out of one scan of the diagnoses with one aggregation per patient, and
map-side partial aggregation keeps a patient with many diagnoses from crossing the network
row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuflow.dictionaries import COMORBIDITIES
from icuflow.functions.scalar import code_in_ranges


def comorbidity_condition(name: str, pad: bool = True, codes: dict | None = None):
    """Column test: does ``icd9_code`` fall in comorbidity ``name``'s code block?"""
    spec = (codes or COMORBIDITIES)[name]
    return code_in_ranges(F.col("icd9_code"), spec["ranges"], spec["equals"], pad=pad)


def comorbidity_patients(diagnoses: DataFrame, name: str, pad: bool = True, codes: dict | None = None) -> DataFrame:
    """Distinct patients with at least one diagnosis code in the block ``name``."""
    cond = comorbidity_condition(name, pad, codes)
    return diagnoses.where(cond).select("subject_id").distinct()


def diagnosis_flags(diagnoses: DataFrame, pad: bool = True, codes: dict | None = None) -> DataFrame:
    """Per patient with diagnoses: 0/1 flags for every comorbidity, in one pass."""
    names = list(codes or COMORBIDITIES)
    return diagnoses.groupBy("subject_id").agg(
        *[F.max(comorbidity_condition(n, pad, codes).cast("int")).alias(n) for n in names]
    )


def comorbidity_flags(patients: DataFrame, diagnoses: DataFrame, pad: bool = True, codes: dict | None = None) -> DataFrame:
    """Every patient with aids, hem and mets flags; no diagnoses gives 0, 0, 0."""
    names = list(codes or COMORBIDITIES)
    flags = diagnosis_flags(diagnoses.select("subject_id", "icd9_code"), pad, codes)
    joined = patients.select("subject_id").join(flags, "subject_id", "left")
    return joined.select("subject_id", *[F.coalesce(F.col(n), F.lit(0)).cast("int").alias(n) for n in names])
