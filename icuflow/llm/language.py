"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed one- to three-character sequences. A multinomial logistic
regression with elastic-net penalties is trained by follow-the-regularised-leader, which leaves
most weights at zero, and a temperature fitted on texts kept aside makes its scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from icuflow.llm.rows import fields, map_rows
from icuflow.session import ship_code

BUCKETS = 1 << 16
UNKNOWN = "und"
_CHUNK = 1 << 18
_MIX = np.uint32(0x9E3779B1)
# ASCII digits, punctuation and controls say nothing about a language: all become a blank.
_PLAIN = np.arange(128, dtype=np.uint32)
_PLAIN[[c for c in range(128) if not chr(c).isalpha()]] = 32


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and counts of the one- to three-character sequences of the lower-cased text."""
    found = []
    for at in range(0, max(1, len(text)), _CHUNK):  # a chunk overlaps the next by two characters
        codes = np.frombuffer(text[at:at + _CHUNK + 2].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        low = codes < 128
        codes = np.where(low, _PLAIN[np.where(low, codes, 0)], codes)
        single = codes * _MIX
        double = (single[:-1] ^ codes[1:]) * _MIX
        triple = (double[:-1] ^ codes[2:]) * _MIX
        found.append(np.unique(np.concatenate([single, double, triple]) >> np.uint32(16), return_counts=True))
    if len(found) == 1:
        return found[0][0].astype(np.int64), found[0][1]
    buckets, place = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
    return buckets.astype(np.int64), np.bincount(place, np.concatenate([f[1] for f in found])).astype(np.int64)


class LanguageModel(NamedTuple):
    """``weights`` has a row for each bucket and one for the intercept, a column for each language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    heat: float

    def features(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return tf_idf(self.idf, buckets, counts)

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability; UNKNOWN and 0 for a text without letters."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        buckets, counts = gram_counts(text)
        scores = softmax((self.features(buckets, counts) @ self.weights[buckets] + self.weights[-1]) / self.heat)
        best = int(scores.argmax())
        return self.languages[best], float(scores[best])


def tf_idf(idf: np.ndarray, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Damped counts times rarity, scaled to length one."""
    values = (1 + np.log(counts)) * idf[buckets]
    return values / max(np.sqrt(values @ values), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def train_ftrl(
    examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int,
    epochs: int = 4, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01,
) -> np.ndarray:
    """Weights after ``epochs`` passes; ``l1`` and ``l2`` are the elastic-net penalties."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, shrunk / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for buckets, values, label in examples:
            at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
            w = weights(at)
            wrong = softmax(x @ w)
            wrong[label] -= 1
            slope = x[:, None] * wrong
            grown = n[at] + slope ** 2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(slice(None))


def fit_heat(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the true labels are likeliest, by golden-section search.

    As if one more text had any label at random, so that flawless answers don't end in certainty.
    """
    doubt = 1 / (len(labels) + 1)

    def loss(log_heat: float) -> float:
        logs = np.log(softmax(scores / np.exp(log_heat)) + 1e-300)
        return -((1 - doubt) * logs[np.arange(len(labels)), labels] + doubt * logs.mean(axis=1)).mean()

    low, high, ratio = -3.0, 3.0, (np.sqrt(5) - 1) / 2
    for _ in range(40):
        a, b = high - ratio * (high - low), low + ratio * (high - low)
        low, high = (low, b) if loss(a) < loss(b) else (a, high)
    return float(np.exp((low + high) / 2))


def document_frequencies(docs: DataFrame, text_col: str) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, over all of ``docs``, and the number of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen[gram_counts(text)[0]] += 1
                seen[BUCKETS] += 1
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"bucket": found.astype(np.int32), "texts": seen[found]})

    counted = docs.select(text_col).mapInArrow(count, "bucket int, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    out = np.zeros(BUCKETS + 1, np.int64)
    for bucket, texts in counted.collect():
        out[bucket] = texts
    return out[:-1], int(out[-1])


def train_language_model(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 500
) -> LanguageModel:
    """Learn the languages of ``lang_col`` from the rows where it and the text are not null.

    Document frequencies cover all those rows. The regression itself is fitted on the driver, on
    at most ``per_language`` texts of each language, chosen by a hash of id and text; copies count
    as one. Every fifth of them sets the temperature only. Without labelled rows the model answers UNKNOWN to everything.
    """
    ship_code()
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang")
    )
    sizes = {r["_lang"]: r["count"] for r in labelled.groupBy("_lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS + 1, 0)), 1.0)
    frequencies, texts = document_frequencies(labelled, "_text")
    idf = np.log((1 + texts) / (1 + frequencies)) + 1

    place = F.shiftrightunsigned(F.xxhash64("_id", "_text"), 33)
    share = F.lit(0)
    for language, size in sizes.items():
        share = F.when(F.col("_lang") == language, int(min(1.0, per_language / size) * 2 ** 31)).otherwise(share)

    def described(key, text: str, lang: str):
        buckets, counts = gram_counts(text)
        yield key, lang, buckets.astype(np.uint16).tobytes(), counts.astype(np.uint32).tobytes()

    schema = fields(labelled.withColumn("_place", place).select("_place"), "_place", ("lang", "string"), ("buckets", "binary"), ("counts", "binary"))
    chosen = labelled.where(place < share).groupBy(place.alias("_place"), "_lang").agg(F.min("_text").alias("_text"))
    rank = F.row_number().over(Window.partitionBy("_lang").orderBy("_place"))
    chosen = chosen.withColumn("_rank", rank).where(F.col("_rank") <= per_language)
    sample = map_rows(chosen.select("_place", "_text", "_lang"), described, schema)
    rows = sorted(sample.collect(), key=lambda r: (r["_place"], r["lang"], r["buckets"]))
    examples = []
    for r in rows:
        buckets, counts = np.frombuffer(r["buckets"], np.uint16).astype(np.int64), np.frombuffer(r["counts"], np.uint32)
        examples.append((buckets, tf_idf(idf, buckets, counts), languages.index(r["lang"])))
    apart = examples[::5] if len(examples) >= 5 else []
    weights = train_ftrl([e for i, e in enumerate(examples) if i % 5 or not apart], len(languages))
    heat = 1.0
    if apart:
        scores = np.array([x @ weights[at] + weights[-1] for at, x, _ in apart])
        heat = fit_heat(scores, np.array([label for _, _, label in apart]))
    return LanguageModel(languages, idf, weights.astype(np.float32), heat)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: the id, ``lang_pred`` and ``score`` (its probability).

    Null texts and texts without a letter get UNKNOWN with score 0. Repeated rows are each
    answered, and no other column than the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = fields(docs, id_col, ("lang_pred", "string"), ("score", "double"))
    texts = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    return map_rows(texts, lambda key, text: [(key, *shared.value.predict(text))], schema)
