"""From raw documents to a training mixture, in five stored stages.

Each stage works on what the one before it kept. Decisions are made for each row, also where an
id is null or repeats; only rows with the same ``doc_id`` and text count as one. Every stage but the
last returns the columns of ``documents``; the last returns the documents in the order and as often
as they are to be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icuflow.llm.decontamination import find_contamination
from icuflow.llm.exact_dedup import exact_duplicates
from icuflow.llm.language import UNKNOWN, identify_languages, train_language_model
from icuflow.llm.mixing import mix_sources
from icuflow.llm.rows import keep_ids, with_row_key
from icuflow.llm.simhash import near_duplicates
from icuflow.sources.sinks import materialize


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; null texts and texts without letters go."""
    model, (docs, key) = train_language_model(docs), with_row_key(docs)
    found = identify_languages(docs, model, key)
    return keep_ids(docs, found.where(F.col("lang_pred") != UNKNOWN), key).drop(key)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    docs, key = with_row_key(docs)
    return keep_ids(docs, exact_duplicates(docs, key).where("kept"), key).drop(key)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one whose id names the group."""
    docs, key = with_row_key(docs)
    groups = near_duplicates(docs, key, shingle=3, bits=2)
    return keep_ids(docs, groups.where(F.col(key).eqNullSafe(F.col("component_id"))), key).drop(key)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that cover no benchmark item to four fifths."""
    docs, key = with_row_key(docs)
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key).select(F.col(key).alias("_found"))
    return docs.join(found, docs[key].eqNullSafe(found["_found"]), "left_anti").drop(key)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mixture: a row with its text for each time that a document is read."""
    docs, key = with_row_key(docs)
    order = mix_sources(docs, key).select(F.col(key).alias("_read"), "weight", "epoch", "position")
    texts = docs.select("doc_id", "text", "source", key)
    return texts.join(order, texts[key].eqNullSafe(order["_read"])).drop("_read", key)


STAGES = [
    ("language", identified_language),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_fingerprints),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing each one's result for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
