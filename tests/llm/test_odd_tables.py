"""Operators on one row each: empty tables, repeated rows and columns named like their results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from icuflow.llm.chat import format_conversations, read_back
from icuflow.llm.credentials import scan_secrets
from icuflow.llm.decontamination import find_contamination
from icuflow.llm.exact_dedup import exact_duplicates
from icuflow.llm.html_text import extract_text, train_page_model
from icuflow.llm.language import identify_languages, train_language_model
from icuflow.llm.licenses import scan_licenses
from icuflow.llm.line_dedup import drop_common_lines
from icuflow.llm.periodic_runs import periodic_runs
from icuflow.llm.simhash import near_duplicates
from icuflow.llm.token_counts import count_tokens

ITEM = "one two three four five six seven eight"
# Made-up texts; the second row is repeated.
TEXTS = [
    (1, "<article><p>Under the MIT license.</p></article>", "en"),
    (2, f"password = abcdefghijkl12 {ITEM} {'again and ' * 8}", "de"),
    (2, f"password = abcdefghijkl12 {ITEM} {'again and ' * 8}", "de"),
    (None, None, None),
    (4, "", "en"),
]
CLASHES = (
    "text_sha256", "digest", "keep_id", "kept", "group_size", "n_words", "n_tokens", "phrases", "notices", "spans", "runs",
    "collapsed", "n_lines", "n_dropped", "fingerprint", "component_id", "lang_pred", "score", "item_id", "coverage", "part", "key", "words",
)
PER_ROW = {
    "licenses": scan_licenses,
    "near duplicates": near_duplicates,
    "lines": drop_common_lines,
    "tokens": count_tokens,
    "exact duplicates": exact_duplicates,
    "secrets": scan_secrets,
    "runs": periodic_runs,
    "pages": lambda docs: extract_text(docs, train_page_model(docs, "doc_id", "text"), "doc_id", "text"),
    "languages": lambda docs: identify_languages(docs, train_language_model(docs)),
}


def _docs(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, text string, lang string")


@pytest.mark.parametrize("name", PER_ROW)
def test_one_result_for_each_row(spark, name):
    operator, docs = PER_ROW[name], _docs(spark)
    rows = operator(docs).collect()
    # The search for exact duplicates gives rows with the same id and text once.
    assert sorted(str(r["doc_id"]) for r in rows) == ["1", "2", *["2"] * (name != "exact duplicates"), "4", "None"]
    assert len({str(r) for r in rows if r["doc_id"] == 2}) == 1
    clashing = docs.select("*", *[F.lit("x").alias(c) for c in CLASHES])
    plain = operator(docs)
    assert sorted(map(str, operator(clashing).select(*plain.columns).collect())) == sorted(map(str, rows))
    assert operator(docs.limit(0)).collect() == []


def test_contamination_of_repeated_rows_and_empty_tables(spark):
    docs, items = _docs(spark), spark.createDataFrame([(7, ITEM), (7, ITEM), (8, None)], "item_id long, text string")
    found = find_contamination(docs.withColumn("item_id", F.lit("x")), items.withColumn("doc_id", F.lit("x"))).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(2, 7)}
    assert find_contamination(docs.limit(0), items).collect() == []


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert read_back(format_conversations(turns)).collect() == []
