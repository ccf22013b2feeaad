"""Tell the language of documents from their character n-grams.

A sparse multinomial logistic regression on TF-IDF weights of character 1- to 3-grams, hashed to a
fixed number of features.  Document frequencies cover all documents that may be learned from; the
weights are fitted with follow-the-regularised-leader (elastic net) on at most `sample_docs` of them,
and a temperature is set on a part of these that the fit left out.  The sample goes by a hash of doc_id and text,
with LEAST_PER_LANGUAGE documents of each language before any more; of rows alike in all of this one is taken.

Rows with a missing or repeated doc_id are judged one by one, like all others.

A text that is null or has no letter is `und` with score 0, as is every text if nothing was labelled.
Whole texts count, of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURES = 1 << 16
LONGEST_GRAM = 3
SAMPLE_DOCS = 6000
LEAST_PER_LANGUAGE = 200
EPOCHS = 3
ALPHA, BETA, L1, L2 = 2.0, 1.0, 1e-4, 1e-5
SCALE = 100.0  # brings n-gram shares near 1, where one step size suits all features
BLOCK_CHARS = 500_000


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # features x languages, document frequency included
    bias: np.ndarray
    temperature: float


def _gram_blocks(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, row bounds and n-gram features (one row per order) of the texts, in blocks of characters."""
    at = 0
    while at < len(texts):
        own, size = [], 0
        while at + len(own) < len(texts) and (not own or size < BLOCK_CHARS):
            own.append(f" {(texts[at + len(own)] or '').lower()} ")
            size += len(own[-1])
        points = np.frombuffer("".join(own).encode("utf-32-le", "surrogatepass"), np.uint32)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in own])])
        grams, code = [], points
        for order in range(LONGEST_GRAM):
            if order:  # the last grams of a text run into the next one's leading space, which tells nothing
                code = code * np.uint32(0x01000193) + np.roll(points, -order)
            mixed = (code ^ np.uint32(order * 0x5BD1E995)) * np.uint32(0x9E3779B1)
            grams.append((mixed >> np.uint32(16)).astype(np.int32))
        yield at, bounds, np.stack(grams)
        at += len(own)


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, docs = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        docs += batch.num_rows
        for _, bounds, grams in _gram_blocks(batch["text"].to_pylist()):
            for first in range(0, len(bounds) - 1, 128):
                own = bounds[first : first + 129]
                held = np.zeros((len(own) - 1, FEATURES), bool)
                rows = np.repeat(np.arange(len(own) - 1) * FEATURES, np.diff(own))
                for order in grams:
                    held.ravel()[rows + order[own[0] : own[-1]]] = True
                total += held.sum(axis=0)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(held, -1)), pa.array(np.append(total[held], docs))], names=["feature", "docs"])


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for _, bounds, grams in _gram_blocks(batch["text"].to_pylist()):
            for a, b in zip(bounds, bounds[1:], strict=False):
                feature, count = np.unique(grams[:, a:b], return_counts=True)
                rows.append((feature.astype("<i4").tobytes(), (count / count.sum()).astype("<f4").tobytes()))
        yield pa.RecordBatch.from_arrays([batch["lang"], pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary())], names=["lang", "features", "shares"])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_weights(examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Follow the regularised leader over (features, values, class), several times; weights and bias."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for epoch in range(EPOCHS):
        for k in np.random.default_rng(epoch).permutation(len(examples)):
            feature, value, label = examples[k]
            at, x = np.append(feature, FEATURES), np.append(value, 1.0)
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    w = weights(slice(None))
    return w[:-1], w[-1]


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits that makes the labels most likely."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.2, 20, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).sum() for t in choices]
    return float(choices[int(np.argmin(loss))])


def sample(labelled: DataFrame, size: int) -> DataFrame:
    """At most size of the documents (doc_id, text, lang), some of each language."""
    keyed = labelled.withColumn("key", F.xxhash64("doc_id", "text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    first = keyed.select("lang", "key").distinct().withColumn("place", place).where(F.col("place") <= size)
    chosen = first.orderBy(F.col("place") > LEAST_PER_LANGUAGE, "key", "lang").limit(size).select("lang", "key")
    return keyed.join(F.broadcast(chosen), ["lang", "key"]).groupBy("lang", "key").agg(F.min("text").alias("text")).select("lang", "text")


def train(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Fit a model to documents (doc_id, text, lang); rows without text or lang are left out."""
    labelled = labelled.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    frequency = labelled.select("text").mapInArrow(_document_frequency, "feature long, docs long").groupBy("feature").agg(F.sum("docs").alias("docs")).toPandas()
    docs = int(frequency.loc[frequency["feature"] == -1, "docs"].sum())
    frequency = frequency[frequency["feature"] >= 0]
    if not docs:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.zeros(0), 1.0)
    weight = np.zeros(FEATURES)
    weight[frequency["feature"]] = SCALE * (np.log((1 + docs) / (1 + frequency["docs"])) + 1)

    rows = sample(labelled, sample_docs).mapInArrow(_sparse, "lang string, features binary, shares binary").collect()
    rows.sort(key=lambda r: (r["features"], r["shares"], r["lang"]))
    languages = sorted({r["lang"] for r in rows})
    examples = []
    for r in rows:
        feature = np.frombuffer(r["features"], "<i4").astype(np.int64)
        examples.append((feature, np.frombuffer(r["shares"], "<f4") * weight[feature], languages.index(r["lang"])))
    np.random.default_rng(0).shuffle(examples)
    held = examples[: len(examples) // 5]
    w, bias = fit_weights(examples[len(held) :], len(languages))
    logits = np.array([value @ w[feature] + bias for feature, value, _ in held]).reshape(len(held), len(languages))
    return LanguageModel(languages, (w * weight[:, None]).astype(np.float32), bias, _temperature(logits, np.array([label for *_, label in held], int)))


def _predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], list[float]]:
    named, scores = ["und"] * len(texts), [0.0] * len(texts)
    if not model.languages:
        return named, scores
    for first, bounds, grams in _gram_blocks(texts):
        total = sum(np.add.reduceat(model.weights[order], bounds[:-1], axis=0, dtype=np.float64) for order in grams)
        chances = _softmax((total / (LONGEST_GRAM * np.diff(bounds))[:, None] + model.bias) / model.temperature)
        best = chances.argmax(axis=1)
        for i, (k, chance) in enumerate(zip(best.tolist(), chances.max(axis=1).tolist(), strict=True), first):
            if any(map(str.isalpha, texts[i] or "")):
                named[i], scores[i] = model.languages[k], min(chance, 1.0)
    return named, scores


def identify(docs: DataFrame, model: LanguageModel, carry: list[str]) -> DataFrame:
    """The carried columns, lang_pred and score: the likeliest language and its calibrated probability."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named, scores = _predict(shared.value, batch.column(batch.num_columns - 1).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(named, pa.string()), pa.array(scores, pa.float64())], names=[*batch.schema.names[:-1], "lang_pred", "score"])

    taken = docs.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(carry)), F.col("text").alias("_"))
    schema = T.StructType([*taken.schema.fields[:-1], *T._parse_datatype_string("lang_pred string, score double").fields])
    return taken.mapInArrow(predict, schema).toDF(*carry, "lang_pred", "score")


def held_out() -> Column:
    """A third of the documents, which nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its predicted language and the probability of it."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    model = train(docs.filter(~held_out()))
    return identify(docs, model, ["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
