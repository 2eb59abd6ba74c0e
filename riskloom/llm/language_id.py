"""Language identification by a string kernel and ridge regression.

Two texts are as alike as the runs of 1 to ``LONGEST`` letters (in UTF-8 bytes,
A-Z lower-cased, all other ASCII as spaces) that occur in both: the blended
spectrum kernel on presence, divided by the lengths of both feature vectors. A
few labelled texts serve as landmarks (Nyström method), so a text is described
by its kernel values with them, and one ridge regression per language, against
all others, is fitted on these. The kernel counts the runs that occur in two
landmarks or more.

Scores of a batch are products of matrices: presence of runs by text, times runs
by landmark, times landmark by language. The last two are multiplied once, after
fitting.

The model is fitted on about ``TRAIN_ROWS`` labelled rows, shared evenly by the
languages; scoring covers all rows and whole texts, in pieces of bounded size.

Edge cases: a text that is NULL or has no letter is ``und`` with score 0, as is
every text when no labelled row can be learnt from; repeated rows are scored
each; rows without a key are scored but not learnt from; an empty table gives an
empty result; only the key, the text and the label are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.staging import read_documents, stage
from riskloom.llm.text import BYTES, LOWER, text_bytes, text_slices

LONGEST = 4
TRAIN_ROWS = 8_000
LANDMARKS = 256
FEATURES = 1 << 15
RIDGE = 1.0
UNKNOWN = "und"

SLOT_BITS = 22
SPREAD = np.uint64(0x9E3779B97F4A7C15)
PIECE_BYTES = 1 << 20
BATCH_ROWS = 256
LETTERS = np.where((BYTES >= 0x80) | ((LOWER >= 0x61) & (LOWER <= 0x7A)), LOWER, 0x20).astype(np.uint64)


def _runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes of all runs of letters in the texts, and the text of each, piece by piece."""
    data, bounds = text_bytes(texts)
    for begin in range(0, len(data), PIECE_BYTES):
        piece = LETTERS[data[begin : begin + PIECE_BYTES + LONGEST - 1]]
        starts = np.arange(begin, min(begin + PIECE_BYTES, len(data)))
        owner = np.searchsorted(bounds, starts, "right") - 1
        left = bounds[owner + 1] - starts
        codes = np.zeros(len(starts), np.uint64)
        for size in range(1, LONGEST + 1):
            inside = left >= size
            if not inside.all():
                starts, owner, left, codes = starts[inside], owner[inside], left[inside], codes[inside]
            codes = codes << np.uint64(8) | piece[starts - begin + size - 1]
            yield codes | np.uint64(size << 8 * LONGEST), owner


def _slots(codes: np.ndarray) -> np.ndarray:
    return codes * SPREAD >> np.uint64(64 - SLOT_BITS)


@dataclass
class LanguageModel:
    """The runs that count (``codes``) and their ``weights`` by language, with one bias each."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def presence(self) -> RunTable:
        return RunTable(self.codes)


class RunTable:
    """Finds the numbers of known runs; each slot of the table holds one run."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.places = np.zeros(1 << SLOT_BITS, np.int32)
        self.places[_slots(codes)] = np.arange(len(codes))

    def matrix(self, texts: pa.Array) -> np.ndarray:
        """Texts by runs, each row of length 1 (or 0, without any known run)."""
        found = np.zeros((len(texts), len(self.codes)), np.float32)
        for codes, owner in _runs(texts):
            at = self.places[_slots(codes)]
            known = self.codes[at] == codes
            found[owner[known], at[known]] = 1
        return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


def choose_runs(landmarks: list[np.ndarray]) -> np.ndarray:
    """Up to ``FEATURES`` runs, those of most landmarks first, one for each slot."""
    codes, counts = np.unique(np.concatenate(landmarks), return_counts=True)
    codes = codes[np.lexsort((codes, -counts))][: (counts > 1).sum() or len(codes)]
    _, first = np.unique(_slots(codes), return_index=True)
    return codes[np.sort(first)][:FEATURES]


def fit_ridge(kernel: np.ndarray, landmark_kernel: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One-versus-rest ridge regression in the space of the landmarks: weights by landmark, and biases."""
    values, vectors = np.linalg.eigh(landmark_kernel)
    solid = values > 1e-6 * values.max()
    whiten = vectors[:, solid] / np.sqrt(values[solid])
    features = kernel @ whiten
    centre, mean = features.mean(axis=0), targets.mean(axis=0)
    features = features - centre
    weights = np.linalg.solve(features.T @ features + RIDGE * np.eye(features.shape[1]), features.T @ (targets - mean))
    return whiten @ weights, mean - centre @ weights


def _landmark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        for i in range(batch.num_rows):
            codes = np.zeros(0, np.uint64)
            for more, _ in _runs(batch.column("text").slice(i, 1)):
                codes = np.union1d(codes, more)
            yield pa.RecordBatch.from_arrays([pa.array([codes.tobytes()], pa.binary())], names=["runs"])


def _row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


def _kernel_rows(codes: np.ndarray, landmarks: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = RunTable(codes)
        for batch in _row_groups(batches):
            kernel = table.matrix(batch.column("text")) @ landmarks
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("number"), pa.array([k.tobytes() for k in kernel], pa.binary())], names=["lang", "number", "kernel"]
            )

    return rows


def sample_labelled(rows: DataFrame, per_language: int) -> DataFrame:
    """At most ``per_language`` rows of each ``lang``, told by ``key``, with their ``number`` within it."""
    place = F.xxhash64("key")
    chosen = rows.groupBy("lang", F.pmod(place, F.lit(per_language)).alias("number")).agg(F.min_by("key", F.struct(place, "key")).alias("key"))
    return rows.join(F.broadcast(chosen), ["lang", "key"]).dropDuplicates(["lang", "number"]).select("lang", "number", "text")


def train_language_model(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Fit on a bounded sample of the rows that have a key, a language and letters."""
    rows = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    rows = rows.filter("key IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL")
    languages = sorted(r.lang for r in rows.select("lang").distinct().collect())
    if not languages:
        return None
    sample = stage(sample_labelled(rows, -(-TRAIN_ROWS // len(languages))).filter(has_letters(F.col("text"))), "language-sample")
    each = -(-LANDMARKS // len(languages))
    order = F.row_number().over(Window.partitionBy("lang").orderBy("number"))
    landmarks = stage(sample.withColumn("order", order).filter(F.col("order") <= each).select("lang", "number", "text"), "language-landmarks")
    runs = [np.frombuffer(r.runs, np.uint64) for r in landmarks.select("text").mapInArrow(_landmark_runs, "runs binary").collect()]
    if not runs:
        return None
    codes = choose_runs(runs)
    presence = np.array([np.isin(codes, own) for own in runs], np.float32)
    presence = (presence / np.sqrt(np.maximum(presence.sum(axis=1, keepdims=True), 1))).T
    kinds = "lang string, number long, kernel binary"
    known = sorted((r.lang, r.number, r.kernel) for r in sample.mapInArrow(_kernel_rows(codes, presence), kinds).collect())
    kernel = np.array([np.frombuffer(k, np.float32) for _, _, k in known], np.float64)
    targets = np.array([[lang == other for other in languages] for lang, _, _ in known], np.float64)
    by_landmark, bias = fit_ridge(kernel, presence.T.astype(np.float64) @ presence, targets)
    return LanguageModel(languages, codes, (presence @ by_landmark).astype(np.float32), bias)


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _predictor(model: LanguageModel | None):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model and model.presence()
        for batch in _row_groups(batches):
            texts = batch.column("text")
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if model:
                outputs = table.matrix(texts) @ model.weights + model.bias
                lettered = texts.is_valid().to_numpy(zero_copy_only=False)
                names[lettered] = np.array(model.languages, object)[outputs.argmax(axis=1)][lettered]
                scores[lettered] = np.clip(outputs.max(axis=1), 0, 1)[lettered]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(names, pa.string()), pa.array(scores)], names=["key", "lang_pred", "score"])

    return predict


def predict_languages(docs: DataFrame, model: LanguageModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, the predicted language ``lang_pred`` and its ``score`` (0 to 1) of every text."""
    rows = docs.select(F.col(key).alias("key"), F.when(has_letters(F.col(text)), F.col(text)).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(_predictor(model), f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def held_out(key: Column) -> Column:
    """Whether a key belongs to the third of the keys that is never learnt from."""
    return F.coalesce(F.crc32(key.cast("string")) % 3 == 1, F.lit(False))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents, learnt from the rows outside the held-out third."""
    docs = read_documents(spark, data_dir)
    model = train_language_model(docs.filter(~held_out(F.col("doc_id"))))
    return predict_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
