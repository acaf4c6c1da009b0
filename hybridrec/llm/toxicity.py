"""Toxicity by a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A text is the shares of its hashed n-grams.  Each share is scaled by the log of how much more
often the n-gram stands in toxic than in other training texts, and a logistic regression on the
scaled shares is trained in NumPy on a bounded sample of labelled rows.  Scoring adds up one
folded weight per n-gram of the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.llm.common import BYTE_CODES, SpanHashes, documents, fold, hash_sample, text_slices
from hybridrec.session import table_path

BUCKET_BITS = 18
SIZES = (4, 6)
ROWS_PER_CLASS = 1500
LONGEST_EXAMPLE = 30_000
THRESHOLD = 0.3
PLAIN = np.array([c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 else 32 for c in range(256)], np.uint8)


def _buckets(data: np.ndarray, offsets: np.ndarray):
    """For each n-gram size: bucket by start, and the slice of starts that belongs to each document."""
    spaced = np.full(len(data) + 2 * (len(offsets) - 1), 32, np.uint8)  # a space before and after each text
    shift = 2 * np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) + 1
    spaced[np.arange(len(data)) + shift] = PLAIN[data]
    cuts = offsets + 2 * np.arange(len(offsets))
    hashes = SpanHashes(BYTE_CODES[spaced])
    for size in SIZES:
        found = (hashes.windows(size) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        yield found, cuts[:-1], np.maximum(cuts[1:] - size + 1, cuts[:-1])


@dataclass
class NgramClassifier:
    """Folded weight of each n-gram bucket, and the intercept."""

    weights: np.ndarray
    intercept: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total, grams = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for buckets, begin, end in _buckets(data, offsets):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
            end = np.minimum(end, len(buckets))
            begin = np.minimum(begin, end)
            total += sums[end] - sums[begin]
            grams += end - begin
        return 1 / (1 + np.exp(-np.clip(self.intercept + total / np.maximum(grams, 1), -30, 30)))


def train(texts: list[str], toxic: np.ndarray, odds: float, steps: int = 150, smoothing: float = 1.0) -> NgramClassifier:
    """Fit the classifier; ``odds`` is how often a text is toxic outside the sample, against not."""
    rows, columns, shares = [], [], []
    for _, _, data, offsets in text_slices(pa.array(texts, pa.string()), 1 << 16):
        at = rows[-1][-1] + 1 if rows else 0
        parts = list(_buckets(data, offsets))
        for i in range(len(offsets) - 1):
            own = np.concatenate([b[s[i]:e[i]] for b, s, e in parts])
            found, n = np.unique(own, return_counts=True) if len(own) else (np.zeros(1, np.int32), np.zeros(1))
            rows.append(np.full(len(found), at + i, np.int32))
            columns.append(found.astype(np.int32))
            shares.append((n / max(len(own), 1)).astype(np.float32))
    rows, columns, shares = map(np.concatenate, (rows, columns, shares))
    toxic = np.asarray(toxic, bool)
    inside = np.bincount(columns[toxic[rows]], minlength=1 << BUCKET_BITS)
    outside = np.bincount(columns, minlength=1 << BUCKET_BITS) - inside
    ratio = np.log((inside + smoothing) / (toxic.sum() + 2 * smoothing) / ((outside + smoothing) / ((~toxic).sum() + 2 * smoothing)))
    ratio[(inside + outside < 3) | (np.abs(ratio) < 0.7)] = 0  # says nothing about the class
    telling = np.flatnonzero(ratio[columns])
    rows, columns, shares = rows[telling], columns[telling], shares[telling]
    scaled = shares * ratio[columns]
    norm = np.sqrt(np.bincount(rows, scaled * scaled, len(toxic)).mean()) or 1.0
    scaled /= norm
    weight, bias = np.ones(1 << BUCKET_BITS), 0.0
    moment, speed = np.zeros((2, len(weight) + 1))
    balance = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
    for step in range(1, steps + 1):
        margin = np.bincount(rows, scaled * weight[columns], len(toxic)) + bias
        error = balance * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic)
        slope = np.append(np.bincount(columns, scaled * error[rows], len(weight)) + 1e-6 * weight, error.sum())
        moment = 0.9 * moment + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope * slope
        change = 0.1 * (moment / (1 - 0.9 ** step)) / (np.sqrt(speed / (1 - 0.99 ** step)) + 1e-8)
        weight -= change[:-1]
        bias -= change[-1]
    return NgramClassifier((weight * ratio / norm).astype(np.float32), bias + np.log(max(odds, 1e-6)))


def fit(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> NgramClassifier:
    """Train on the texts of about ``rows_per_class`` rows of each class of ``labels(doc_id, toxic)``.

    Labels are drawn before they meet ``docs(doc_id, text)``, so the drawn side is small enough
    to broadcast.  Texts of up to 30,000 characters reach the driver.  Without rows of both
    classes, every text scores one half.
    """
    labels = labels.where("toxic is not null").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    n = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    drawn = hash_sample(labels, rows_per_class, "doc_id", by="toxic")
    some = docs.where(F.length("text") <= LONGEST_EXAMPLE).join(F.broadcast(drawn), "doc_id").select("text", "toxic").toPandas()
    if some["toxic"].nunique() < 2:
        return NgramClassifier(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
    return train(some["text"].tolist(), some["toxic"].to_numpy(), n[True] / n[False])


def toxicity(text: Column, model: NgramClassifier) -> Column:
    """Probability that a text is toxic; null and empty texts get that of a text without evidence."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(data, offsets) for _, _, data, offsets in text_slices(texts))]))

    return score(text)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of the held-out quarter."""
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out")
    docs = documents(spark, data_dir, "doc_id", "text")
    model = fit(docs, spark.read.parquet(table_path(data_dir, "labels")).where(~held_out))
    return docs.select("doc_id", held_out, toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
