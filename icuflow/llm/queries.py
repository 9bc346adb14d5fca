"""Runnable jobs: each applies one operator to its whole table and returns the full result.

They read ``<table>.parquet`` under the given folder. Results carry ids and digests instead of
texts, so that runs can be compared cheaply; the operators themselves return the texts and spans.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icuflow.llm.credentials import scan_secrets
from icuflow.llm.decontamination import find_contamination
from icuflow.llm.exact_dedup import exact_duplicates
from icuflow.llm.html_text import extract_text, train_page_model
from icuflow.llm.language import identify_languages, train_language_model
from icuflow.llm.licenses import scan_licenses
from icuflow.llm.line_dedup import drop_common_lines
from icuflow.llm.manifest import folded, merkle_manifest
from icuflow.llm.mixing import mix_sources
from icuflow.llm.periodic_runs import periodic_runs
from icuflow.llm.simhash import near_duplicates
from icuflow.llm.token_counts import count_tokens


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def joined_labels(*places: str) -> Column:
    """The distinct labels of some columns of places, sorted and joined by commas."""
    labels = F.concat(*[F.col(f"{c}.label") for c in places])
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices of each document: how many, where, which ones and how surely."""
    found = scan_licenses(read(spark, sf_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"), F.array_max("phrases.first_word").alias("last_word"),
        joined_labels("phrases").alias("base_labels"), joined_labels("phrases", "notices").alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.similarity", "notices.similarity")), F.lit(0.0)).alias("score"),
    )


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    found = near_duplicates(read(spark, sf_dir, "documents"), shingle=3, bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reading order of a mixture of all sources at tempered weights, over as many tokens as there are."""
    return mix_sources(read(spark, sf_dir, "documents"))


def page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = read(spark, sf_dir, "pages")
    text = extract_text(pages.withColumn("_page", F.struct("page_id", "url")), train_page_model(pages), "_page")
    return text.select("_page.page_id", "_page.url", "text", F.length("text").cast("long").alias("n_chars"))


def common_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share."""
    left = drop_common_lines(read(spark, sf_dir, "documents"), min_docs=10, min_chars=1)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length of each document in words and word pieces."""
    return count_tokens(read(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share covered."""
    return find_contamination(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of them; the rest is held out to measure quality."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read(spark, sf_dir, "documents")
    found = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The document that stays for each document, with the digest of its normalised text."""
    found = exact_duplicates(read(spark, sf_dir, "documents"), digest_all=True)
    return found.withColumnRenamed("digest", "text_sha256")


def joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of credentials in each document: counts and digest of those told by form, and all of them."""
    forms = ["assign", "access", "hex"]
    counts = [F.size(of_kinds(form)).cast("long").alias(f"n_{form}") for form in forms]
    found = scan_secrets(read(spark, sf_dir, "documents"))
    return found.select("doc_id", *counts, F.sha2(joined_spans(of_kinds(*forms)), 256).alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"))


def manifest_check(documents: DataFrame) -> DataFrame:
    """Manifest of documents, and whether the copy of each text in ``received_text`` is true to it."""
    proved = merkle_manifest(documents, ["doc_id", "source", "lang", "n_chars", "text"], received={"text": "received_text"})
    beside = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    out = proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
        folded(F.col("received_leaf"), F.col("proof")).alias("folded_root"),
    )
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Stretches in which each document repeats itself: how many, the longest, and digests of all and of what is left."""
    found = periodic_runs(documents)
    # The first of the longest runs; among those, the one with the shortest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("_run"), lines.alias("_lines"), "collapsed").select(
        "doc_id", "n_runs", "_run.start", "_run.length", "_run.period",
        F.floor(1000 * F.col("_run.length") / F.col("_run.period")).alias("exponent_milli"),
        F.sha2(F.when(F.col("n_runs") > 0, F.concat("_lines", F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def reference_sql(name: str) -> str:
    """DuckDB SQL that states the result of the job of that name, over views named like the tables."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
