"""Text quality by compression.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts. Text compresses better with the dictionary of its own kind. A document
is compressed in short passages with both; the difference of the two sizes,
divided by the larger one, says which kind it resembles. Endless repetition
compresses well with any dictionary and is told by how little is left. A
logistic curve, fitted on labelled texts that the dictionaries have not seen,
turns both into the probability that the text is good.

Only the model is fitted on a sample of labelled texts, whose number is bounded.
The sampled texts are used whole, and all texts are scored whole.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import documents

#: Labelled texts of each kind used for fitting.
SAMPLE = 3_000
#: Bytes of a passage.
PASSAGE = 500
DICTIONARY_BYTES = 112_640
LEVEL = 3
FOLDS = 5
#: Bytes added to the size that the difference is divided by, so that a few words prove little.
CAUTION = 200
#: Ordinary text keeps more than this share of its size; above it the share tells nothing.
ORDINARY = 0.3
#: Texts below this probability of being good are rejected.
THRESHOLD = 0.3


def passages(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i:i + PASSAGE] for i in range(0, len(data), PASSAGE)]


@dataclass(frozen=True)
class Model:
    good: bytes
    bad: bytes
    #: Of the logistic curve: for the difference, for the share left, and the constant.
    weights: tuple[float, float, float]


def dictionary(texts: list[str]) -> bytes:
    """A dictionary trained on the passages of texts, or the passages themselves where there are too few to train one."""
    samples = [p for t in texts for p in passages(t)]
    random.Random(0).shuffle(samples)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[:DICTIONARY_BYTES]


def measured(texts: Iterable[str], good: bytes, bad: bytes) -> np.ndarray:
    """For each text, how much better it compresses as a good one than as a bad one, and the share left (up to ORDINARY)."""
    by_good, by_bad = (zstandard.ZstdCompressor(
        level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d) if d else None,
        write_content_size=False, write_dict_id=False) for d in (good, bad))
    rows = []
    for text in texts:
        parts = passages(text)
        a, b = (sum(len(c.compress(p)) for p in parts) for c in (by_good, by_bad))
        rows.append(((b - a) / (max(a, b) + CAUTION), min(a / max(1, sum(map(len, parts))), ORDINARY) if parts else ORDINARY))
    return np.array(rows, dtype=float).reshape(-1, 2)


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, the constant last (Newton's method with a small penalty)."""
    rows = np.column_stack([x, np.ones(len(x))])
    at, penalty = np.zeros(rows.shape[1]), 1e-3
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        curve = (rows * (weight * p * (1 - p))[:, None]).T @ rows + penalty * np.eye(len(at))
        step = np.clip(np.linalg.solve(curve, rows.T @ (weight * (y - p)) - penalty * at), -20, 20)
        at = at + step
        if np.abs(step).max() < 1e-9:
            break
    return at


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on about ``sample`` texts of each quality. ``labels`` has doc_id and quality (1 good, 0 bad).

    Two thirds of them build the dictionaries, the rest the curve. Without
    labels of both kinds every text scores the same. A document with both labels counts as bad.
    """
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen, counts = documents.sampled(labels, "quality", sample)
    # The chosen ids are few, by the size of the sample.
    rows = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")

    texts = rows.where(F.col("doc_id") % 3 != 0).select("quality", "text").collect()
    good, bad = (dictionary([r["text"] for r in texts if r["quality"] == k]) for k in (1, 0))
    if not good or not bad:
        return Model(b"", b"", (0.0, 0.0, 0.0))
    sent = docs.sparkSession.sparkContext.broadcast((good, bad))

    @F.pandas_udf("array<double>")
    def sizes(texts: pd.Series) -> pd.Series:
        return pd.Series(list(measured(texts, *sent.value)))

    rest = rows.where(F.col("doc_id") % 3 == 0).select("quality", sizes("text").alias("sizes")).collect()
    y = np.array([r["quality"] for r in rest], dtype=float)
    if not len(y):
        return Model(b"", b"", (0.0, 0.0, 0.0))
    weight = np.array([counts[r["quality"]] for r in rest]) / np.array([max(1, (y == q).sum()) for q, _ in rest])
    found = logistic(np.array([r["sizes"] for r in rest]), y, weight / weight.sum() * len(y))
    return Model(good, bad, tuple(found.tolist()))


def score(text: str | Column, model: Model, spark: SparkSession) -> Column:
    """The probability that a text is good; null counts as empty."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = sent.value
        for texts in batches:
            at = measured((t or "" for t in texts), fitted.good, fitted.bad) @ fitted.weights[:2] + fitted.weights[2]
            yield pd.Series(1 / (1 + np.exp(-np.clip(at, -30, 30))))

    return probability(text)


def without_bad_texts(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the texts that score below ``threshold``; all columns stay."""
    probability = score(F.col("row.text"), fit(docs, labels), docs.sparkSession)
    return docs.select(F.struct("*").alias("row")).where(probability >= threshold).select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model that has not seen the labels of one fold in five."""
    docs = documents.read(spark, tables_dir)
    labels = documents.read(spark, tables_dir, "labels")
    model = fit(docs, labels.where(documents.fold(FOLDS) != 0))
    held_out = F.coalesce(documents.fold(FOLDS) == 0, F.lit(False))
    return (docs.select("doc_id", held_out.alias("held_out"), score("text", model, spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
