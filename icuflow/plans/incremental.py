"""Idempotent batch append of arriving chart events to the long signal store.

Every batch has an id. Its signal rows go to their own folder ``data/batch=<id>``, written with
overwrite, and only after that write commits is the id recorded under ``_commits``. A replayed
batch that is already committed changes nothing; a batch whose earlier attempt died before its
commit record is simply rewritten. Readers see committed batches only, so the store never loses
or repeats a batch, while rows that the source itself repeats stay repeated. The records are read
as a table, so their number may grow with the life of the store.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from icuflow.operators import signals as sig

STORE_SCHEMA = (
    "feature string, subject_id bigint, hadm_id bigint, icustay_id bigint, itemid bigint, row_id bigint, "
    "charttime timestamp_ntz, value string"
)


def committed_batches(spark: SparkSession, store: str) -> DataFrame:
    """Ids of the committed batches, one row (``batch_id``) each."""
    try:
        return spark.read.schema("batch_id string").json(os.path.join(store, "_commits")).select("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], "batch_id string")


def mark_committed(spark: SparkSession, batch_id: str, store: str) -> None:
    """Record that a batch is complete."""
    marker = spark.createDataFrame([(batch_id,)], "batch_id string")
    marker.coalesce(1).write.mode("overwrite").json(os.path.join(store, "_commits", f"batch={batch_id}"))


def append_rows(spark: SparkSession, rows: DataFrame, batch_id: str, store: str) -> bool:
    """Append a batch's rows as they are; returns False if the batch was already committed."""
    if not committed_batches(spark, store).where(F.col("batch_id") == batch_id).isEmpty():
        return False
    rows.write.mode("overwrite").parquet(os.path.join(store, "data", f"batch={batch_id}"))
    mark_committed(spark, batch_id, store)
    return True


def append_batch(spark: SparkSession, chart_batch: DataFrame, batch_id: str, store: str) -> bool:
    """Append one batch of chart events' signal rows; returns False if it was already committed."""
    return append_rows(spark, sig.signals_from_table(chart_batch, "chartevents"), batch_id, store)


def read_store(spark: SparkSession, store: str, schema: str | T.StructType = STORE_SCHEMA,
               batches: DataFrame | None = None) -> DataFrame:
    """The committed content of the store, or of some of its committed ``batches`` (``batch_id``)."""
    wanted = committed_batches(spark, store) if batches is None else batches
    columns = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    with_batch = T.StructType([*columns.fields, T.StructField("batch", T.StringType())])
    try:
        rows = spark.read.schema(with_batch).parquet(os.path.join(store, "data"))
    except AnalysisException:
        return spark.createDataFrame([], columns)
    return rows.join(wanted, rows["batch"] == wanted["batch_id"], "left_semi").select(*columns.names)
