"""Toxic text by a linear classifier over character n-grams.

A feature is a hashed character n-gram that occurs in a text. Its value is the
naive Bayes log-count ratio: how much likelier the n-gram is in toxic than in
other texts. A logistic regression over these values gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.storage import stored
from tunestar.sources.tables import read_table

NGRAM_LENGTHS = (3, 4, 5)
BUCKET_BITS = 20
# About this many labelled documents, chosen by a hash of their id, fit the model.
TRAINING_DOCUMENTS = 20_000
# The model keeps this many n-grams: those whose ratio is surest to differ from none.
MODEL_FEATURES = 4_096
LEAST_DEVIATIONS = 3.0
HELD_OUT_PARTS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each n-gram bucket that matters, and the score's offset."""

    buckets: np.ndarray
    weights: np.ndarray
    offset: float

    def table(self) -> np.ndarray:
        weights = np.zeros(1 << BUCKET_BITS, np.float32)
        weights[self.buckets] = self.weights
        return weights

    def score(self, text: str | None, table: np.ndarray) -> float:
        found = ngram_buckets(text)
        present = np.unique(found[table[found] != 0])
        return float(1 / (1 + np.exp(-(self.offset + table[present].sum(dtype=np.float64)))))


def ngram_buckets(text: str | None) -> np.ndarray:
    """Bucket of every n-gram of the lower-cased text's UTF-8 bytes, repeats included."""
    codes = np.frombuffer((text or "").encode().lower(), np.uint8).astype(np.uint32)
    mixed, found = codes, []
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        mixed = mixed[:-1] * np.uint32(0x01000193) + codes[length - 1:]
        if length in NGRAM_LENGTHS:
            found.append((mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
        if not len(mixed):
            break
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def held_out(doc_id: Column, parts: int = HELD_OUT_PARTS) -> Column:
    """Whether a document is kept from training; one without an id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 0, F.lit(False))


def training_sample(documents: DataFrame, labels: DataFrame, bound: int) -> DataFrame:
    """Texts and labels of about ``bound`` labelled documents outside the held-out part.

    An id labelled more than once counts as toxic if any of its labels says so.
    """
    known = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("label")))
    total = known.count()
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(total, 1))) < bound)
    # At most about ``bound`` rows of 12 bytes, so they go to every executor.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def _count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            counts[label, np.unique(ngram_buckets(text))] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    for at in range(0, len(seen), 100_000):
        part = seen[at:at + 100_000]
        yield pd.DataFrame({"bucket": part, "clean": counts[0, part], "toxic": counts[1, part]})


def fit(documents: DataFrame, labels: DataFrame, bound: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit the classifier. Without both kinds of label, every score is the share of toxic ones."""
    sample = stored(training_sample(documents, labels, bound), "toxicity-sample")
    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    share = np.clip(toxic / max(clean + toxic, 1), 1e-6, 1 - 1e-6)
    nothing = ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), float(np.log(share / (1 - share))))
    if not clean or not toxic:
        return nothing

    counts = (sample.mapInPandas(_count_ngrams, "bucket long, clean long, toxic long")
              .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    ratio = (F.log((F.col("toxic") + 1) / F.lit(toxic + 2.0))
             - F.log((F.col("clean") + 1) / F.lit(clean + 2.0)))
    error = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    features = (counts.select("bucket", ratio.alias("ratio"), (F.abs(ratio) / error).alias("deviations"))
                .where(F.col("deviations") >= LEAST_DEVIATIONS)
                .orderBy(F.desc("deviations"), "bucket").limit(MODEL_FEATURES).toPandas())
    if features.empty:
        return nothing
    buckets, ratios = features["bucket"].to_numpy(np.int64), features["ratio"].to_numpy(np.float64)

    def present_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = np.full(1 << BUCKET_BITS, -1, np.int32)
        place[buckets] = np.arange(len(buckets))
        for batch in batches:
            found = (place[ngram_buckets(text)] for text in batch["text"])
            yield pd.DataFrame({"label": batch["label"], "present": [np.unique(f[f >= 0]) for f in found]})

    # Bounded: one row of small numbers for each document of the sample.
    rows = sample.mapInPandas(present_features, "label int, present array<int>").toPandas()
    weights, offset = _logistic(rows["present"].tolist(), rows["label"].to_numpy(np.float64), ratios)
    return ToxicityModel(buckets, (weights * ratios).astype(np.float32), offset)


def _logistic(present: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray,
              steps: int = 300, rate: float = 0.05, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression by full-batch Adam over features worth their ratio where present."""
    row = np.repeat(np.arange(len(present)), [len(p) for p in present])
    column = np.concatenate(present).astype(np.int64) if len(row) else np.zeros(0, np.int64)
    value = ratios[column]
    share = labels.mean()
    solution = np.append(np.zeros(len(ratios)), np.log(share / (1 - share)))
    first, second = np.zeros_like(solution), np.zeros_like(solution)
    for step in range(1, steps + 1):
        margin = np.bincount(row, value * solution[column], len(labels)) + solution[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(labels)
        slope = np.append(np.bincount(column, value * error[row], len(ratios)) + penalty * solution[:-1],
                          error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        solution -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return solution[:-1], float(solution[-1])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; null and empty texts score as texts without n-grams."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = model.table()
        for batch in texts:
            yield pd.Series([model.score(text, table) for text in batch], dtype="float64")

    return score(text)


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row, repeated rows and null ids included."""
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below one half, with all their columns."""
    return documents.where(toxicity_score(F.col("text"), model) < 0.5)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document in the data folder, learnt from its labels."""
    documents = read_table(spark, data_dir, "documents")
    return score_documents(documents, fit(documents, read_table(spark, data_dir, "labels")))
