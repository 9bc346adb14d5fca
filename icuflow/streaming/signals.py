"""Signal extraction as a Structured Streaming query.

The three event feeds are read as file streams in arrival order; each micro-batch passes through
the same item filter and feature tagging as the batch job and lands in a Parquet file sink. The
sink's commit log and the query checkpoint make the output exactly-once: a restarted query
resumes after the last committed batch, so no row is lost or written twice. No watermark is set,
so late rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from icuflow.operators import signals as sig
from icuflow.sources.tables import SCHEMAS


def event_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``folder`` holding Parquet files of one event table."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def signal_stream(spark: SparkSession, feeds: dict[str, str], files_per_batch: int | None = None) -> DataFrame:
    """The long signal rows of the event feeds (table name -> arrival folder), as one stream."""
    parts = [
        sig.signals_from_table(event_stream(spark, folder, table, files_per_batch), table)
        for table, folder in feeds.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_signal_stream(spark: SparkSession, feeds: dict[str, str], out_dir: str, checkpoint_dir: str,
                      files_per_batch: int | None = 1) -> DataFrame:
    """Process everything that has arrived (available-now trigger) and return the sink's rows."""
    query = (
        signal_stream(spark, feeds, files_per_batch)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_signal_sink(spark, out_dir)


def read_signal_sink(spark: SparkSession, out_dir: str) -> DataFrame:
    """The committed content of the signal sink (the file sink's log decides what is visible)."""
    schema = (
        "feature string, subject_id bigint, hadm_id bigint, icustay_id bigint, itemid bigint, row_id bigint, "
        "charttime timestamp_ntz, value string"
    )
    return spark.read.schema(schema).parquet(out_dir)
