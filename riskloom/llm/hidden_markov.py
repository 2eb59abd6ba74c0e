"""A hidden Markov language model over words.

Each latent state emits word classes; a class emits its words in proportion to
their counts in the training texts. Classes are hash buckets of the words, so
the model has a fixed size while every word of the corpus keeps its own count.
Words never seen in training share one symbol, with the probability mass of
the words seen once (Good-Turing).

Training is Baum-Welch over all training texts, cut into stretches of
``STRETCH`` words: tasks add up expected counts, Spark sums them by slices of
the class table, and the new parameters go out with the next round. Scoring
runs the scaled forward recursion over each whole text.

Edge cases: a NULL or empty text is the end token alone; repeated rows are
scored each; a NULL key belongs to the training texts; columns other than the
key and the text are not read; without training texts every word is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.staging import read_documents, released_shuffles, stage
from riskloom.llm.text import NON_SPACE, positions_in, split_words, text_slices

STATES = 8
CLASSES = 1 << 14
ROUNDS = 8
STRETCH = 64
PRIOR = 2000.0
PSEUDO = 0.1
BLOCK_WORDS = 1_000_000
SLICES = 64
END_HASH = np.uint64(0)
END, UNKNOWN, PADDING = CLASSES, CLASSES + 1, CLASSES + 2

BLOCK_SCHEMA = "doc_ids binary, known binary, held_out binary, offsets binary, words binary, vocabulary binary"
COUNT_SCHEMA = "slice int, counts binary"


@dataclass
class HiddenMarkovModel:
    """``emissions[symbol, state]`` covers the classes, the end, unknown words and padding."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


def classes_of(hashes: np.ndarray) -> np.ndarray:
    return np.where(hashes == END_HASH, END, hashes % np.uint64(CLASSES)).astype(np.int32)


# --- Corpus blocks -----------------------------------------------------------


def _block(parts: list[tuple]) -> pa.RecordBatch:
    ids, known, held, counts, hashes = (np.concatenate(x) for x in zip(*parts))
    vocabulary, words = np.unique(hashes, return_inverse=True)
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    columns = [ids, known, held, offsets, words.astype(np.int32), vocabulary]
    return pa.RecordBatch.from_arrays(
        [pa.array([c.tobytes()], pa.binary()) for c in columns],
        names=["doc_ids", "known", "held_out", "offsets", "words", "vocabulary"],
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, size = [], 0
    for batch in text_slices(batches):
        words = split_words(batch.column("text"), NON_SPACE, lower=True)
        counts = np.diff(words.offsets)
        hashes = np.insert(words.hashes(), words.offsets[1:], END_HASH)
        row = batch.column("row")
        known, held = (c.to_numpy(zero_copy_only=False) for c in (row.is_valid(), batch.column("held_out")))
        parts.append((row.fill_null(0).to_numpy(), known, held, counts + 1, hashes))
        size += len(hashes)
        if size >= BLOCK_WORDS:
            yield _block(parts)
            parts, size = [], 0
    if parts:
        yield _block(parts)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each block's training texts hold each of their words."""
    for batch in batches:
        for row in batch.to_pylist():
            held, offsets, words, vocabulary = _arrays(row)
            counts = np.bincount(words[np.repeat(~held, np.diff(offsets))], minlength=len(vocabulary))
            seen = counts > 0
            yield from _pieces(word=vocabulary[seen].view(np.int64), n=counts[seen])


def _block_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each block."""
    for batch in batches:
        for block, vocabulary in zip(batch.column("block").to_pylist(), batch.column("vocabulary").to_pylist()):
            words = np.frombuffer(vocabulary, np.int64)
            yield from _pieces(block=np.full(len(words), block), word=words)


def _pieces(size: int = 1 << 17, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(next(iter(columns.values()))), size):
        yield pa.RecordBatch.from_pydict({name: pa.array(values[at : at + size]) for name, values in columns.items()})


def _arrays(row: dict) -> tuple[np.ndarray, ...]:
    kinds = {"held_out": bool, "offsets": np.int64, "words": np.int32, "vocabulary": np.uint64}
    return tuple(np.frombuffer(row[k], v) for k, v in kinds.items())


# --- Training ----------------------------------------------------------------


def initial_model(masses: np.ndarray, seed: int = 7) -> HiddenMarkovModel:
    """States that start as random tilts of the corpus-wide class shares."""
    rng = np.random.default_rng(seed)
    tilted = masses[:, None] * np.exp(rng.normal(0, 0.5, (len(masses), STATES)))
    transitions = np.full((STATES, STATES), 0.1 / max(STATES - 1, 1))
    np.fill_diagonal(transitions, 0.9)
    return HiddenMarkovModel(np.full(STATES, 1 / STATES), transitions, _with_extras(tilted))


def _with_extras(weights: np.ndarray) -> np.ndarray:
    totals = np.maximum(weights.sum(0), 1e-300)
    return np.vstack([weights / totals, np.ones((2, weights.shape[1]))])


def stretches(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Cut consecutive texts into rows of ``STRETCH`` symbols, padded at the end of a text."""
    pieces = -(-lengths // STRETCH)
    rows = np.full((int(pieces.sum()), STRETCH), PADDING, np.int32)
    first = np.repeat(np.cumsum(pieces) - pieces, lengths)
    inside = positions_in(lengths)
    rows[first + inside // STRETCH, inside % STRETCH] = symbols
    return rows


def expected_counts(model: HiddenMarkovModel, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected start, transition and emission counts of one set of stretches."""
    emissions, moves = model.emissions.astype(np.float32), model.transitions.astype(np.float32)
    count, length = rows.shape
    seen = np.ascontiguousarray(rows.T)
    forward = np.empty((length, count, STATES), np.float32)
    scales = np.empty((length, count, 1), np.float32)
    for t in range(length):
        ahead = forward[t - 1] @ moves if t else model.start.astype(np.float32)
        np.multiply(ahead, emissions[seen[t]], out=forward[t])
        scales[t] = forward[t].sum(1, keepdims=True)
        forward[t] /= scales[t]
    backward = np.ones((count, STATES), np.float32)
    transitions = np.zeros((STATES, STATES))
    for t in range(length - 1, 0, -1):
        reached = emissions[seen[t]] * backward / scales[t]
        forward[t] *= backward
        real = (seen[t] != PADDING)[:, None]
        transitions += (forward[t - 1].T @ (reached * real)) * moves
        backward = reached @ moves.T
    forward[0] *= backward
    flat = seen.ravel()
    emitted = np.stack([np.bincount(flat, forward[:, :, k].ravel(), PADDING + 1) for k in range(STATES)], 1)
    return forward[0].sum(0, dtype=np.float64), transitions, emitted[: END + 1]


def _training_counts(model: HiddenMarkovModel):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, moves, emitted = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((END + 1, STATES))
        for batch in batches:
            for row in batch.to_pylist():
                held, offsets, words, vocabulary = _arrays(row)
                lengths = np.diff(offsets)
                symbols = classes_of(vocabulary)[words[np.repeat(~held, lengths)]]
                rows = stretches(symbols, lengths[~held])
                for at in range(0, len(rows), 4096):
                    a, b, c = expected_counts(model, rows[at : at + 4096])
                    start, moves, emitted = start + a, moves + b, emitted + c
        slices = [np.concatenate([start, moves.ravel()]), *np.array_split(emitted, SLICES)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SLICES + 1), pa.int32()), pa.array([x.astype(np.float64).tobytes() for x in slices], pa.binary())],
            names=["slice", "counts"],
        )

    return count


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, payload in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
            totals[part] = totals.get(part, 0) + np.frombuffer(payload)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(totals), pa.int32()), pa.array([x.tobytes() for x in totals.values()], pa.binary())],
        names=["slice", "counts"],
    )


def train(blocks: DataFrame, masses: np.ndarray, rounds: int = ROUNDS) -> HiddenMarkovModel:
    """Baum-Welch over the training texts of all blocks; ``masses`` are the class totals."""
    shares = masses / max(masses.sum(), 1e-300)
    model = initial_model(shares)
    columns = blocks.select("held_out", "offsets", "words", "vocabulary")
    for _ in range(rounds):
        with released_shuffles(blocks.sparkSession):
            parts = columns.mapInArrow(_training_counts(model), COUNT_SCHEMA)
            sums = parts.repartition("slice").mapInArrow(_sum_counts, COUNT_SCHEMA).collect()
        summed = {r.slice: np.frombuffer(r.counts) for r in sums}
        if not summed:
            break
        first = summed.pop(0)
        emitted = np.concatenate([summed[k].reshape(-1, STATES) for k in sorted(summed)])
        start, moves = first[:STATES] + 1, first[STATES:].reshape(STATES, STATES) + 1
        model = HiddenMarkovModel(
            start / start.sum(), moves / moves.sum(1, keepdims=True), _with_extras(emitted + PRIOR * shares[:, None])
        )
    return model


# --- Scoring -----------------------------------------------------------------


def log_likelihoods(model: HiddenMarkovModel, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Exact log10 likelihood of each text's symbols by the scaled forward recursion."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, ordered = offsets[:-1][order], lengths[order]
    active = np.searchsorted(-ordered, -np.arange(ordered[0] if len(ordered) else 0), "left")
    totals = np.zeros(len(order))
    state = np.empty((len(order), STATES))
    for t, count in enumerate(active):
        ahead = state[:count] @ model.transitions if t else model.start
        state = ahead * model.emissions[symbols[starts[:count] + t]]
        scale = state.sum(1)
        totals[:count] += np.log10(scale)
        state /= scale[:, None]
    result = np.empty(len(order))
    result[order] = totals
    return result


def _scorer(model: HiddenMarkovModel, masses: np.ndarray, tokens: int, distinct: int, once: int):
    unknown = (once + 1) / (tokens + 2)
    denominator = tokens + PSEUDO * (distinct + 1)

    def score(_, block: pa.Table, counts: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        _, offsets, words, vocabulary = _arrays(row)
        found = counts.column("word").to_numpy().view(np.uint64)
        total = np.zeros(len(vocabulary))
        total[np.searchsorted(vocabulary, found)] = counts.column("total").to_numpy()
        classes = np.where(total > 0, classes_of(vocabulary), UNKNOWN)
        inside = np.log10(np.where(total > 0, (total + PSEUDO) / np.append(masses, [1, 1])[classes] * (1 - unknown), unknown))
        base = np.log10((total + PSEUDO) / denominator)
        sums = lambda values: np.add.reduceat(values[words], offsets[:-1])
        return pa.table({
            "row": pa.array(np.frombuffer(row["doc_ids"], np.int64), mask=~np.frombuffer(row["known"], bool)),
            "held_out": np.frombuffer(row["held_out"], bool),
            "n_tokens": np.diff(offsets),
            "n_known": sums((total > 0).astype(np.int64)),
            "train_tokens": np.full(len(offsets) - 1, tokens),
            "base_score": sums(base),
            "score": sums(inside) + log_likelihoods(model, classes[words], offsets),
        })

    return score


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", folds: int = 10) -> DataFrame:
    """Score every text by a model of the texts outside fold 0 (CRC-32 of the key modulo ``folds``).

    Returns the key, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    the unigram ``base_score`` and the model's ``score``, both log10.
    """
    fold = F.crc32(F.col(key).cast("string")) % folds
    rows = docs.select(F.col(key).cast("long").alias("row"), F.col(text).alias("text"), F.coalesce(fold == 0, F.lit(False)).alias("held_out"))
    blocks = stage(rows.mapInArrow(_blocks, BLOCK_SCHEMA).withColumn("block", F.monotonically_increasing_id()), "word-blocks")
    occurrences = blocks.select("held_out", "offsets", "words", "vocabulary").mapInArrow(_word_counts, "word long, n long")
    counts = stage(occurrences.groupBy("word").agg(F.sum("n").alias("total")), "word-counts")
    symbol = F.when(F.col("word") == 0, END).otherwise(F.col("word").bitwiseAND(CLASSES - 1))
    classes = counts.groupBy(symbol.alias("symbol")).agg(
        F.sum("total").alias("total"), F.count("*").alias("words"), F.count_if(F.col("total") == 1).alias("once")
    ).collect()
    masses = np.zeros(END + 1)
    for row in classes:
        masses[row.symbol] = row.total + PSEUDO * row.words
    model = train(blocks, masses)
    known = blocks.select("block", "vocabulary").mapInArrow(_block_words, "block long, word long").join(counts, "word")
    scorer = _scorer(model, masses, *(sum(r[c] for r in classes) for c in ("total", "words", "once")))
    scored = blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        scorer,
        "row long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
    return scored.withColumnRenamed("row", key)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, next to a unigram baseline."""
    return score_texts(read_documents(spark, data_dir))
