"""Toxicity scores from FTRL-proximal logistic regression over hashed n-grams.

Features are single words, word pairs and pairs with one word skipped, hashed
into a fixed number of coordinates.  Each coordinate has its own learning rate,
and an L1 penalty keeps rarely useful weights at exactly zero, so the model is a
short list of weights, never longer than the number of coordinates, that every
executor receives.

The model is fitted on at most ``max_examples`` labelled texts, the first in
order of a hash of their ids; every text is scored whole.

Defined results: a NULL or empty text gets the score of the bias alone; rows
with a NULL label are not learned from; with no labelled text every score is
0.5; repeated rows score alike; an empty table gives an empty table.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.tables import fold_of, map_batches, utf8_texts_of

COORDINATES = 1 << 20
MAX_EXAMPLES = 12_000
EPOCHS = 5
ALPHA, BETA, L1, L2 = 0.2, 1.0, 6.0, 0.1
THRESHOLD = 0.3
WORD_BLOCK = 1 << 16  # words hashed at a time, bounding memory for very long texts

_CLEAN = bytes.maketrans((string.ascii_uppercase + string.punctuation).encode(),
                         (string.ascii_lowercase + " " * len(string.punctuation)).encode())
_PAIR, _SKIP, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xD6E8FEB86659FD93)


def coordinates(text: bytes) -> Iterator[np.ndarray]:
    """Coordinates of a text's n-grams, block by block; coordinate 0 is the bias."""
    words = text.translate(_CLEAN).split()
    yield np.zeros(1, np.int64)
    for at in range(0, len(words), WORD_BLOCK):
        block = words[at:at + WORD_BLOCK + 2]
        one = np.fromiter(map(crc32, block), np.uint64, len(block)) + np.uint64(1)
        for grams in (one, one[:-1] * _PAIR + one[1:], one[:-2] * _SKIP + one[2:] * _PAIR):
            yield (1 + (grams * _SPREAD >> np.uint64(32)) % np.uint64(COORDINATES - 1)).astype(np.int64)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = [np.unique(np.concatenate(list(coordinates(text)))).astype(np.int32)
                    for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("place"), batch.column("label"), pa.array(features, pa.list_(pa.int32()))],
            names=["place", "label", "features"])


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The weights that the accumulated gradients stand for; small sums give exact zeros."""
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Learn from ordered examples in one task; yields the non-zero weights."""
    examples = [(label, features.values.to_numpy()) for batch in batches
                for label, features in zip(batch.column("label").to_pylist(), batch.column("features"))]
    z, n = np.zeros(COORDINATES), np.zeros(COORDINATES)
    for _ in range(EPOCHS if examples else 0):
        for label, at in examples:
            weights, seen = _weights(z[at], n[at]), n[at]
            error = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
            z[at] += error - (np.sqrt(seen + error * error) - np.sqrt(seen)) / ALPHA * weights
            n[at] += error * error
    weights = _weights(z, n)
    kept = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], names=["coordinate", "weight"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                 text_col: str = "text", max_examples: int = MAX_EXAMPLES) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates and weights of the model, learned from the given labels."""
    place = F.xxhash64(F.col(id_col).cast("long"))
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("double").alias("label"),
                      place.alias("place"))
              .orderBy("place", "doc_id", "label").limit(max_examples))
    texts = utf8_texts_of(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id")  # max_examples short rows
    examples = map_batches(texts.select("place", "label", "text"), _examples,
                           "place long, label double, features array<int>")
    ordered = examples.repartition(1).sortWithinPartitions("place", "label")  # at most max_examples rows
    model = map_batches(ordered.select("label", "features"), _fit, "coordinate long, weight double").toPandas()
    return model["coordinate"].to_numpy(np.int64), model["weight"].to_numpy(np.float64)


def _scored(batches: Iterator[pa.RecordBatch], model: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    weights = np.zeros(COORDINATES)
    weights[model[0]] = model[1]
    active = weights != 0
    for batch in batches:
        scores = []
        for text in batch.column("text").to_pylist():
            found = np.concatenate([block[active[block]] for block in coordinates(text)])
            scores.append(1 / (1 + np.exp(-np.clip(weights[np.unique(found)].sum(), -35, 35))))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                         names=["doc_id", "score"])


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` of every text, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(utf8_texts_of(docs, id_col, text_col), lambda it: _scored(it, shared.value),
                       "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], threshold: float = THRESHOLD,
               text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below the threshold, told apart by their text: ids may be missing or repeated."""
    text_key = F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    scored = score_toxicity(docs.select(text_key.alias("doc_id"), F.col(text_col).alias("text")), model)
    toxic = scored.where(F.col("score") >= threshold).select(F.col("doc_id").alias("__toxic_text"))
    return docs.join(toxic, text_key == F.col("__toxic_text"), "left_anti")


def learned_labels(labels: DataFrame) -> DataFrame:
    """The labels to learn from: ids whose fold of four is not the held-out one."""
    return labels.where(fold_of("doc_id", 4) != 2)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_toxicity(docs, learned_labels(spark.read.parquet(f"{data_dir}/labels.parquet")))
    return score_toxicity(docs, model).select(
        "doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
