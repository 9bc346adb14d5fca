"""Raw CSV ingest: headed comma-separated exports into typed tables.

A file is read with a declared schema (never inferred). Header names are matched to the schema
without regard to case, lines with the wrong number of fields or unparseable typed values are
dropped, and the table is registered as a view named after the file. Each file is parsed once
into a Parquet table under the work folder, so every later query reads the same rows whichever
columns it selects.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from icuflow.session import scratch_path
from icuflow.sources.sinks import TIMESTAMP_FORMAT
from icuflow.sources.tables import SCHEMAS, table_path

RAW_CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "mode": "DROPMALFORMED",
    "quote": '"',
    "escape": '"',
    "enforceSchema": "true",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}


def table_name_from_path(path: str) -> str:
    """The view name for a file: its last path element without a ``.csv`` suffix."""
    base = os.path.basename(path.rstrip("/"))
    return re.sub(r"\.csv$", "", base, flags=re.IGNORECASE)


def _file_schema(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool) -> T.StructType:
    """The declared schema re-ordered to the file's header, matching names without case."""
    header = spark.read.option("header", "true").option("multiLine", multi_line).csv(path).columns
    declared = {f.name.lower(): f for f in schema.fields}
    fields = []
    for name in header:
        field = declared.get(name.lower())
        fields.append(T.StructField(field.name if field else name, field.dataType if field else T.StringType(), True))
    missing = set(declared) - {f.name.lower() for f in fields}
    if missing:
        raise ValueError(f"{path}: header lacks declared columns {sorted(missing)}")
    return T.StructType(fields)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, view_name: str | None = None,
             multi_line: bool = False, store_at: str | None = None, rejects_at: str | None = None) -> DataFrame:
    """Read one headed CSV export as a typed table and register it as a temporary view.

    Malformed lines (wrong field count or values that do not parse as the declared type) are
    dropped. The parsed rows are stored once as Parquet under the work folder, which fixes the
    set of dropped lines for every later query; ``store_at`` names another place for them. A
    large file is parsed by many tasks. With ``multi_line``, quoted values may hold line breaks,
    but then a file can't be split and one task parses all of it. ``rejects_at`` names a place
    for a table of the dropped lines, see :func:`store_rejects`.
    """
    file_schema = _file_schema(spark, path, schema, multi_line)
    parsed = spark.read.schema(file_schema).options(**RAW_CSV_OPTIONS, multiLine=multi_line).csv(path)
    stored_at = store_at or scratch_path(spark, f"ingest-{table_name_from_path(path).lower()}")
    parsed.write.mode("overwrite").parquet(stored_at)
    if rejects_at:
        store_rejects(spark, path, file_schema, multi_line, rejects_at)
    table = spark.read.parquet(stored_at).select(*[f.name for f in schema.fields])
    table.createOrReplaceTempView(view_name or table_name_from_path(path))
    return table


def store_rejects(spark: SparkSession, path: str, file_schema: T.StructType, multi_line: bool, rejects_at: str) -> None:
    """Store the malformed lines of an export: each as written (``line``), its ``file``, and the values that could be parsed."""
    name = "line"
    while name in file_schema.names:
        name = f"_{name}"
    options = {**RAW_CSV_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": name}
    lines = spark.read.schema(T.StructType([*file_schema.fields, T.StructField(name, T.StringType())])).options(**options, multiLine=multi_line).csv(path)
    lines.where(F.col(name).isNotNull()).withColumn("file", F.input_file_name()).write.mode("overwrite").parquet(rejects_at)


def register_tables(spark: SparkSession, paths: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """Ingest many exports (path -> schema); each view is named after its file."""
    return {table_name_from_path(p): read_csv(spark, p, s) for p, s in paths.items()}


def ingest_exports(spark: SparkSession, paths: list[str], out_dir: str, multi_line: bool = False, rejects_dir: str | None = None) -> str:
    """Store raw CSV exports as the table folder that every job starts from; returns ``out_dir``.

    Each file is named after its table, whatever the case (``CHARTEVENTS.csv``), and is read with
    that table's declared schema. With ``rejects_dir``, malformed lines are kept there, a table each.
    """
    for path in paths:
        name = table_name_from_path(path).lower()
        read_csv(spark, path, SCHEMAS[name], multi_line=multi_line, store_at=table_path(out_dir, name),
                 rejects_at=table_path(rejects_dir, name) if rejects_dir else None)
    return out_dir
