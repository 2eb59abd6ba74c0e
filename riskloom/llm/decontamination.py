"""Finding benchmark passages in documents with a distributed positional index.

Documents are packed into shards. A shard keeps, for every term, the sorted
positions at which it occurs, and is stored in the shared folder, so further
phrase sets can be searched without reading the texts again. A phrase is looked
up from its rarest term on: each posting list, moved back by the term's place in
the phrase, is intersected with the starts left so far. With ``slop`` 0 that
gives exact phrases; above it, every term may stand that many words off its
place (a proximity match).

Phrases are a stated query set: they go to the shards in blocks of bounded size.

Edge cases: NULL texts have no words; an item without words matches nothing; an
item of NULL id counts towards the words hit but is not named; repeated rows and
NULL keys are reported each; all other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.staging import read_documents, read_text_table, stage
from riskloom.llm.text import ALPHANUMERIC, positions_in, split_words, text_slices

WINDOW_WORDS = 13
SHARD_WORDS = 1_500_000
BLOCK_CHARS = 8 << 20

SHARD_SCHEMA = "keys binary, known binary, offsets binary, terms binary, limits binary, positions binary"
MATCH_SCHEMA = "key long, shard long, place int, n_words long, spans array<struct<start:long,stop:long>>, items array<long>"


@dataclass
class PhraseBlock:
    """Phrases by length: ``phrases[n]`` holds item numbers and an (m, n) array of places in ``terms``."""

    items: list
    terms: np.ndarray
    phrases: dict[int, tuple[np.ndarray, np.ndarray]]


# --- Index -------------------------------------------------------------------


def _pack(parts: list[tuple]) -> pa.RecordBatch:
    keys, known, counts, hashes = (np.concatenate(x) for x in zip(*parts))
    positions = np.argsort(hashes, kind="stable")
    terms, limits = np.unique(hashes[positions], return_index=True)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    arrays = [keys, known, offsets, terms, np.append(limits, len(hashes)).astype(np.int32), positions.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays], names=_names(SHARD_SCHEMA))


def _names(schema: str) -> list[str]:
    return [x.split()[0] for x in schema.split(", ")]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, size = [], 0
    for batch in text_slices(batches):
        words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
        key = batch.column("key")
        parts.append((key.fill_null(0).to_numpy(), key.is_valid().to_numpy(zero_copy_only=False), np.diff(words.offsets), words.hashes()))
        size += len(words.starts)
        if size >= SHARD_WORDS:
            yield _pack(parts)
            parts, size = [], 0
    if parts:
        yield _pack(parts)


def build_positional_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The stored index: one row per shard of documents, numbered as it is written."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    shards = rows.mapInArrow(_index, SHARD_SCHEMA).withColumn("shard", F.monotonically_increasing_id())
    return stage(shards, "positional-index")


# --- Search ------------------------------------------------------------------


def phrase_block(items: list, texts: list[str], window: int = WINDOW_WORDS) -> PhraseBlock:
    """All runs of ``window`` words of the items; a shorter item is one phrase."""
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
    terms, places = np.unique(words.hashes(), return_inverse=True)
    counts = np.diff(words.offsets)
    phrases = {}
    for size in np.unique(np.minimum(counts[counts > 0], window)):
        own = np.flatnonzero((counts >= window) if size == window else (counts == size))
        windows = counts[own] - size + 1
        first = np.repeat(words.offsets[own], windows) + positions_in(windows)
        phrases[int(size)] = (np.repeat(own, windows), places[first[:, None] + np.arange(size)])
    return PhraseBlock(items, terms, phrases)


def phrase_blocks(items: DataFrame, window: int = WINDOW_WORDS) -> Iterator[PhraseBlock]:
    """The query set ``(item, text)`` in blocks of about ``BLOCK_CHARS`` characters."""
    names, texts, size = [], [], 0
    for item, text in items.toLocalIterator():
        names.append(item)
        texts.append(text)
        size += len(text or "")
        if size >= BLOCK_CHARS:
            yield phrase_block(names, texts, window)
            names, texts, size = [], [], 0
    yield phrase_block(names, texts, window)


def phrase_starts(lists: list[np.ndarray], slop: int) -> np.ndarray:
    """Starts at which every term of a phrase occurs; ``lists`` are the postings in phrase order."""
    starts = None
    for place in sorted(range(len(lists)), key=lambda i: len(lists[i])):
        moved = lists[place] - place
        if starts is None:
            starts = moved
        else:
            at = np.minimum(np.searchsorted(moved, starts - slop), len(moved) - 1)
            starts = starts[np.abs(moved[at] - starts) <= slop]
        if not len(starts):
            break
    return starts


def find_phrases(row: dict, block: PhraseBlock, slop: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item numbers, starts and ends (positions in the shard) of all matches in one shard."""
    offsets, terms = np.frombuffer(row["offsets"], np.int64), np.frombuffer(row["terms"], np.uint64)
    limits, positions = np.frombuffer(row["limits"], np.int32), np.frombuffer(row["positions"], np.int32)
    found = [(np.zeros(0, np.int64),) * 3]
    if not len(terms):
        return found[0]
    at = np.minimum(np.searchsorted(terms, block.terms), len(terms) - 1)
    sizes = np.where(terms[at] == block.terms, limits[at + 1] - limits[at], 0)
    for length, (items, phrases) in block.phrases.items():
        for n in np.flatnonzero(sizes[phrases].min(1) > 0):
            starts = phrase_starts([positions[limits[t] : limits[t + 1]].astype(np.int64) for t in at[phrases[n]]], slop)
            starts = starts[starts >= 0]
            inside = np.searchsorted(offsets, starts, "right") == np.searchsorted(offsets, starts + length - 1, "right")
            starts = starts[inside & (starts + length <= offsets[-1])]
            found.append((np.full(len(starts), items[n]), starts, starts + length))
    return tuple(np.concatenate(x) for x in zip(*found))


def _merged(starts: np.ndarray, stops: np.ndarray) -> list[dict]:
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    new = np.append(True, starts[1:] > stops[:-1])
    ends = np.append(np.flatnonzero(new)[1:], len(starts)) - 1
    return [{"start": int(a), "stop": int(b)} for a, b in zip(starts[new], stops[ends])]


def _searcher(block: PhraseBlock, slop: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        for batch in batches:
            for row in batch.to_pylist():
                keys, known, offsets = (np.frombuffer(row[k], t) for k, t in (("keys", np.int64), ("known", bool), ("offsets", np.int64)))
                items, starts, stops = find_phrases(row, block, slop)
                documents = np.searchsorted(offsets, starts, "right") - 1
                spans, names = [[] for _ in keys], [[] for _ in keys]
                for d in np.unique(documents):
                    own = documents == d
                    spans[d] = _merged(starts[own] - offsets[d], stops[own] - offsets[d])
                    names[d] = [block.items[i] for i in np.unique(items[own]) if block.items[i] is not None]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys, mask=~known),
                        pa.array(np.full(len(keys), row["shard"])),
                        pa.array(np.arange(len(keys), dtype=np.int32)),
                        pa.array(np.diff(offsets)),
                        pa.array(spans, pa.list_(kinds)),
                        pa.array(names, pa.list_(pa.int64())),
                    ],
                    names=["key", "shard", "place", "n_words", "spans", "items"],
                )

    return search


def search_items(index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """For every indexed document: ``key``, ``n_words``, matched ``spans`` of words, ``n_hit`` and ``items``.

    ``items`` has two columns: an integer id and a text.
    """
    found = reduce(DataFrame.unionAll, (index.mapInArrow(_searcher(b, slop), MATCH_SCHEMA) for b in phrase_blocks(items, window)))
    merged = found.groupBy("key", "shard", "place").agg(
        F.first("n_words").alias("n_words"),
        F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("reached"))

    def add(total, span):
        reached = F.greatest(total.reached, span.stop)
        return F.struct((total.hit + reached - F.greatest(total.reached, F.least(span.start, reached))).alias("hit"), reached.alias("reached"))

    return merged.withColumn("n_hit", F.aggregate("spans", start, add, lambda total: total.hit)).drop("shard", "place")


def decontaminate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by the benchmark passages that they repeat."""
    return judge_documents(read_documents(spark, data_dir), read_text_table(spark, data_dir, "benchmark"))


def judge_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A document is contaminated if benchmark windows cover a twentieth of its words or more."""
    found = search_items(build_positional_index(docs), benchmark.select(F.col("item_id").cast("long"), "text"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        F.col("key").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )
