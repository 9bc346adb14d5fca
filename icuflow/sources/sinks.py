"""Table writers: headed CSV exports, Parquet stores and the per-patient stores.

All writers overwrite their target, so rerunning a job replaces its output instead of appending
to it. Writes are parallel (one file per task); a single file is produced only on request.
CSV exports use options that read back exactly: blanks are kept, text is quoted RFC-4180 style,
timestamps carry microseconds and a null field is empty while an empty string is quoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from icuflow.session import scratch_path

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "multiLine": "true",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, order_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as a headed CSV folder.

    ``order_by`` gives a total output order (a distributed range sort, files in key order);
    ``single_file`` funnels the rows through one task and is meant for small tables only.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    if single_file:
        out = out.coalesce(1) if order_by else out.repartition(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# Read-side marker for a quoted empty field, so that an empty string and a null (an unquoted
# empty field) stay distinct when an export is read back.
_EMPTY_MARKER = "\u0000"


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a folder written by :func:`write_csv` with its declared schema."""
    raw = spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARKER).csv(path)
    cols = [
        F.when(F.col(f.name) == F.lit(_EMPTY_MARKER), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return raw.select(*cols)


def export_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a headed CSV folder and return the written table read back.

    Returning the stored rows lets a caller show exactly what was exported without computing
    the query a second time.
    """
    write_csv(df, path, order_by=order_by)
    return read_csv_export(df.sparkSession, path, df.schema)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, optionally split into folders by columns."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and return the stored table.

    This cuts the lineage of a result that several later steps reuse (each reads the stored
    rows instead of recomputing them), and the stored copy survives the loss of executors.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_stays_by_subject(stays: DataFrame, path: str) -> DataFrame:
    """Store stays grouped by patient and ordered by ``intime`` (ties by ``icustay_id``).

    A distributed range sort on (subject_id, intime, icustay_id) writes every patient's stays
    contiguously and in order, and even a patient with very many stays is split across tasks
    at range boundaries instead of landing in one. Returns the store read back.
    """
    ordered = stays.orderBy("subject_id", F.col("intime").asc_nulls_first(), "icustay_id")
    write_parquet(ordered, path)
    return stays.sparkSession.read.schema(stays.schema).parquet(path)


def write_events_by_subject(events: DataFrame, path: str) -> DataFrame:
    """Store signal events split into one folder per feature, each patient's rows together.

    The folder split lets a reader load one feature without touching the others; within a
    feature the rows are range-sorted by (subject_id, charttime, row_id). Returns the store
    read back with the original column order.
    """
    ordered = events.orderBy(
        "feature", "subject_id", F.col("charttime").asc_nulls_first(), F.col("row_id").asc_nulls_first()
    )
    write_parquet(ordered, path, partition_by=["feature"])
    stored = events.sparkSession.read.parquet(path)
    return stored.select(*[F.col(c).cast(events.schema[c].dataType) for c in events.columns])
