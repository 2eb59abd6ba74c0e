"""A toxicity classifier: logistic regression by FTRL-proximal on hashed n-grams.

Features of a text are the hashed words, word pairs and pairs with one word
between them that occur in it (A-Z lower-cased). FTRL-proximal gives every
weight its own learning rate and, by its L1 term, keeps most weights at zero, so
the fitted model is small enough to go out with the tasks that score.

The model is fitted on at most ``TRAIN_ROWS`` labelled rows, picked by a hash of
their key; scoring covers all rows.

Edge cases: a NULL or empty text gets the score of the bias alone; repeated rows
are scored each; labels of NULL, and those of keys without a text, are not used;
without labelled rows nothing tells toxic texts apart and every score is 0; only
the key and the text are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.staging import read_documents, read_text_table
from riskloom.llm.text import NON_SPACE, mix, split_words, text_slices

TRAIN_ROWS = 16_000
WIDTH_BITS = 20
ALPHA, BETA, L1, L2 = 1.0, 1.0, 5.0, 0.1
EPOCHS = 3
BIAS = 0


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts and the text each belongs to, repeats included."""
    words = split_words(texts, NON_SPACE, lower=True)
    hashes = words.hashes()
    owner = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    found, owners = [hashes], [owner]
    for gap, tag in ((1, 0x5851F42D4C957F2D), (2, 0x14057B7EF767814F)):
        same = owner[gap:] == owner[:-gap]
        found.append(mix(hashes[:-gap][same] * np.uint64(tag) + hashes[gap:][same]))
        owners.append(owner[gap:][same])
    features = (np.concatenate(found) >> np.uint64(64 - WIDTH_BITS)).astype(np.int32)
    return np.maximum(features, BIAS + 1), np.concatenate(owners)


def _training_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        features, owner = ngram_features(batch.column("text"))
        order = np.argsort(owner, kind="stable")
        parts = np.split(features[order], np.cumsum(np.bincount(owner, minlength=batch.num_rows))[:-1])
        payload = pa.array([np.append(np.unique(p), BIAS).astype(np.int32).tobytes() for p in parts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), payload], names=["toxic", "features"])


def fit_ftrl(rows: list[tuple[int, np.ndarray]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights after ``epochs`` passes over ``(label, features)`` rows."""
    gradients, squares = np.zeros(1 << WIDTH_BITS), np.zeros(1 << WIDTH_BITS)

    def weights(at):
        z = gradients[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - np.where(np.equal(at, BIAS), 0, L1), 0)
        return -shrunk / ((BETA + np.sqrt(squares[at])) / ALPHA + L2)

    for _ in range(epochs):
        for label, at in rows:
            own = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(own.sum(), -35, 35))) - label
            grown = squares[at] + slope * slope
            gradients[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / ALPHA * own
            squares[at] = grown
    return weights(np.arange(1 << WIDTH_BITS))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [(label, np.frombuffer(p, np.int32)) for b in batches for label, p in zip(*(c.to_pylist() for c in b.columns))]
    weights = fit_ftrl(rows)
    kept = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], names=["feature", "weight"])


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", max_rows: int = TRAIN_ROWS) -> dict[int, float]:
    """Fit on ``labels`` (key, ``toxic``); returns the weights that are not zero."""
    order = F.xxhash64("key")
    known = labels.select(F.col(key).alias("key"), F.col("toxic").cast("int").alias("toxic")).filter("toxic IS NOT NULL")
    sample = known.orderBy(order, "key").limit(max_rows)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(sample), "key")
    features = rows.select("key", "toxic", "text").select("toxic", "text").mapInArrow(_training_features, "toxic int, features binary")
    shuffled = features.repartition(1).sortWithinPartitions(F.xxhash64("features"))
    return {r.feature: r.weight for r in shuffled.mapInArrow(_fit, "feature long, weight double").collect()}


def _scorer(model: dict[int, float]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << WIDTH_BITS)
        weights[list(model.keys())] = list(model.values())
        if not model:
            weights[BIAS] = -np.inf
        for batch in text_slices(batches):
            features, owner = ngram_features(batch.column("text"))
            useful = weights[features] != 0
            pairs = np.unique(owner[useful].astype(np.int64) << WIDTH_BITS | features[useful])
            margins = np.bincount(pairs >> WIDTH_BITS, weights[pairs & ((1 << WIDTH_BITS) - 1)], batch.num_rows) + weights[BIAS]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(1 / (1 + np.exp(-margins)))], names=["key", "score"])

    return score


def score_toxicity(docs: DataFrame, model: dict[int, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and toxicity ``score`` (0 to 1) of every text."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(_scorer(model), f"key {kind}, score double").withColumnRenamed("key", key)


def held_out(key: Column, folds: int = 5) -> Column:
    """Whether a key belongs to the fold that is never learnt from."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == 0, F.lit(False))


def judge_toxicity(docs: DataFrame, labels: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """Scores of ``docs`` by a model of the labelled rows outside the held-out fold.

    ``texts`` holds the texts to learn from, where they are not ``docs`` themselves.
    """
    model = train_toxicity(docs if texts is None else texts, labels.filter(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents."""
    return judge_toxicity(read_documents(spark, data_dir), read_text_table(spark, data_dir, "labels"))
