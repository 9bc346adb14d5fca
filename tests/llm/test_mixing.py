"""Source mixing, and the pipeline that ends with it."""

from __future__ import annotations

import math
from collections import Counter

import pytest

import corpus_pipeline
from icuflow.llm.mixing import mix_sources
from tests.support import data_dir


def table(spark, sizes: dict[str | None, int]):
    rows = [(s, f"{s} word " * (1 + i % 3)) for s, n in sizes.items() for i in range(n)]
    return spark.createDataFrame([(i, *r, 1.0) for i, r in enumerate(rows)], "doc_id long, source string, text string, weight double")


def test_shares_reach_the_target_entropy(spark):
    docs = table(spark, {"web": 3000, "books": 300, None: 60})
    rows = mix_sources(docs, entropy=0.8, max_repeats=50).collect()
    weights = {r["source"]: r["weight"] for r in rows}
    entropy = -sum(w * math.log(w) for w in weights.values()) / math.log(3)
    assert abs(entropy - 0.8) < 1e-3
    total = sum(r["n_tokens"] for r in rows)
    for source, weight in weights.items():
        assert abs(sum(r["n_tokens"] for r in rows if r["source"] == source) - weight * total) < 10
    assert len({(r["doc_id"], r["epoch"]) for r in rows}) == len(rows)


def test_repetition_limit_wins_over_entropy(spark):
    rows = mix_sources(table(spark, {"web": 3000, "books": 30}), entropy=1.0, max_repeats=3).collect()
    reads = [r["epoch"] for r in rows if r["source"] == "books"]
    assert max(reads) == 2 and len(reads) >= 85


def test_passes_read_whole_blocks_in_new_orders(spark):
    rows = mix_sources(table(spark, {"a": 500}), budget=3 * 1998).collect()
    orders = [[r["doc_id"] for r in sorted(rows, key=lambda r: r["position"]) if r["epoch"] == e] for e in range(2)]
    assert sorted(orders[0]) == sorted(orders[1]) == list(range(500)) and orders[0] != orders[1]


@pytest.mark.parametrize("books", [300, 40])
def test_every_tenth_of_the_order_keeps_the_weights(spark, books):
    docs = table(spark, {"web": 3000, "books": books, None: 100})
    rows = sorted(mix_sources(docs, entropy=0.7, max_repeats=20).collect(), key=lambda r: r["position"])
    assert 0 <= rows[0]["position"] and rows[-1]["position"] <= 1
    total, done, tenths = sum(r["n_tokens"] for r in rows), 0, [Counter() for _ in range(10)]
    for r in rows:
        tenths[min(9, 10 * done // total)][r["source"]] += r["n_tokens"]
        done += r["n_tokens"]
    weights = {r["source"]: r["weight"] for r in rows}
    in_block = 2 * sum(2 * (1 + i % 3) for i in range(3000)) / 3000 ** 0.5  # tokens of a block, with room for chance
    for tenth in tenths:
        for source, weight in weights.items():
            assert abs(tenth[source] - weight * total / 10) < in_block, (tenth, weights)


def plain_mix(sizes: dict[str, list[int]], weights: dict[str, float], budget: int) -> dict[str, int]:
    """Tokens read of each source when whole passes and then single documents fill its part."""
    read = {}
    for source, tokens in sizes.items():
        part = weights[source] * budget
        read[source] = int(part // sum(tokens)) * sum(tokens)
        for n in tokens:
            if read[source] >= part:
                break
            read[source] += n
    return read


def test_parts_equal_a_plain_mixer(spark):
    docs = table(spark, {"a": 90, "b": 20, "c": 7})
    rows = mix_sources(docs, budget=900, entropy=0.9, max_repeats=30).collect()
    sizes: dict[str, list[int]] = {}
    for r in sorted({(r["doc_id"], r["source"], r["n_tokens"]) for r in rows}):
        sizes.setdefault(r[1], []).append(r[2])
    expected = plain_mix(sizes, {r["source"]: r["weight"] for r in rows}, 900)
    for source, tokens in expected.items():
        assert abs(sum(r["n_tokens"] for r in rows if r["source"] == source) - tokens) <= max(sizes[source])


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "x y"), (1, "a", "x y"), (2, None, None), (3, "b", "")], "doc_id long, source string, text string")
    assert [r["doc_id"] for r in mix_sources(docs).collect()] == [1, 1]
    assert mix_sources(docs.limit(0)).count() == 0


def test_pipeline_stages_on_odd_rows(spark):
    text = "the cat sat on the mat and looked at the dog for a very long time before it went away again"
    rows = [
        (1, text, "en"), (2, text.replace(" ", "  "), "en"), (2, text.replace(" ", "  "), "en"), (3, text.upper(), None), (4, None, "en"),
        (None, "null has its own words here", "en"), (5, "12 34", "en"), (6, "", None), (7, "der Hund und die Katze", "de"), (1, text, "en"),
    ]
    docs = spark.createDataFrame([(*r, "s", 5, 0.5, 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, score double, row_key int")
    left = [{1, 2, 3, None, 7}, {1, 3, None, 7}, {1, None, 7}, {1, None, 7}]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, left):
        out = stage(spark, docs, data_dir("sf0.01"))
        assert out.columns == docs.columns
        assert stage(spark, docs.limit(0), data_dir("sf0.01")).count() == 0
        docs = spark.createDataFrame(out.collect(), docs.schema)
        assert {r["doc_id"] for r in docs.collect()} == expected
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir("sf0.01"))
    assert {r["doc_id"] for r in mixed.collect()} == {1, None, 7} and "text" in mixed.columns


def test_pipeline_keeps_different_texts_of_one_id(spark):
    folder = data_dir("sf0.01")
    leaked = spark.read.parquet(f"{folder}/benchmark.parquet").orderBy("item_id").first()["text"]
    texts = {
        (None, "the cat sat on the mat and looked at the dog"), (None, "a ship left the harbour early in the morning"),
        (7, "nobody knew why the old clock had stopped"), (7, "bread and cheese are all that we need today"),
    }
    copies = [(None, "bread and cheese are  all that we need today"), (7, "nobody knew why the old clock had stopped")]
    rows = [(i, t, "en", "s", 5) for i, t in [*sorted(texts, key=str), *copies, (None, leaked), (7, "12 34")]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        docs = spark.createDataFrame(out.collect(), out.schema)
        left = {(r["doc_id"], r["text"]) for r in docs.collect()}
        assert texts <= left, name
    assert left == texts
