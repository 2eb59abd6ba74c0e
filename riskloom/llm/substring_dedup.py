"""Removing long passages that already stand in an earlier document.

Any ``WINDOW`` consecutive words hold at least one whole block of ``BLOCK``
words that starts at a multiple of ``BLOCK`` in its document. So:

1. Anchors: the non-overlapping blocks of all documents are indexed by hash, and
   probed with every rolling window of ``BLOCK`` words of all documents. A hit
   counts if the block stands in another document.
2. Extension: around each hit, windows are extended to ``WINDOW`` words and
   matched exactly across documents; the first document that has one keeps it.
   Overlapping matches add up to the maximal repeated passages.
3. Removal: words under a matched window go, except in its first document.

Hashes are dealt to ranges, one for every ``RANGE_BYTES`` of text so that the
index of a range fits a task, and travel as packed arrays. A range only remembers
the first and last document of a hash, so a passage shared by any number of
documents costs one entry per document, never a pair.

Edge cases: a NULL or empty text has no words; rows of equal keys count as one
document; a NULL key counts as the last document; an empty table gives an empty
result; only the key and the text are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.staging import read_documents, stage
from riskloom.llm.text import NON_SPACE, Words, mix, ngram_hashes, positions_in, split_words, text_slices
from riskloom.llm.vocabulary import binary_column

WINDOW = 50
BLOCK = 25
PACK_WORDS = 1_000_000
RANGE_BYTES = 64 << 20
MIN_RANGES = 16
LAST_KEY = np.iinfo(np.int64).max
ENTRY_SCHEMA = "range int, kind int, hashes binary, owners binary, counts binary"
ANSWER_SCHEMA = "owner long, hashes binary"
INDEXED, PROBE = 0, 1


def windows_inside(words: Words, size: int) -> np.ndarray:
    """Whether a run of ``size`` words from each word on stays inside its text."""
    left = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(len(words.starts))
    return left >= size


def _rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of the run of ``size`` words from each word on (0 where there are too few)."""
    rolled = np.zeros(len(hashes), np.uint64)
    found = ngram_hashes(hashes, size)
    rolled[: len(found)] = found
    return rolled


def pack_entries(hashes: np.ndarray, owners: np.ndarray, kind: int, ranges: int) -> pa.RecordBatch:
    """Deal ``(hash, document)`` entries to ranges, one row each, with run-length coded documents."""
    part = (hashes >> np.uint64(32)) % np.uint64(ranges)
    order = np.argsort(part.astype(np.uint16 if ranges < 1 << 16 else np.uint32), kind="stable")
    hashes, owners, part = hashes[order], owners[order], part[order]
    new = np.append(True, (owners[1:] != owners[:-1]) | (part[1:] != part[:-1])) if len(part) else np.zeros(0, bool)
    runs = np.flatnonzero(new)
    lengths = np.diff(np.append(runs, len(part))).astype(np.int32)
    names, first = np.unique(part, return_index=True)
    bounds = np.append(first, len(part))
    run_bounds = np.searchsorted(runs, bounds)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(names.astype(np.int32)),
            pa.array(np.full(len(names), kind, np.int32)),
            binary_column(hashes, bounds),
            binary_column(owners[runs], run_bounds),
            binary_column(lengths, run_bounds),
        ],
        names=["range", "kind", "hashes", "owners", "counts"],
    )


def _unpack(hashes: bytes, owners: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(hashes, np.uint64), np.repeat(np.frombuffer(owners, np.int64), np.frombuffer(counts, np.int32))


def _anchors(ranges: int):
    def emit(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        hashes, owners, indexed = (np.concatenate(x) for x in zip(*parts))
        yield pack_entries(hashes[indexed], owners[indexed], INDEXED, ranges)
        fresh = np.append(True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])) if len(hashes) else np.zeros(0, bool)
        yield pack_entries(hashes[fresh], owners[fresh], PROBE, ranges)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in text_slices(batches):
            words = split_words(batch.column("text"), NON_SPACE)
            counts = np.diff(words.offsets)
            whole = windows_inside(words, BLOCK)
            owners = np.repeat(batch.column("owner").to_numpy(), counts)[whole]
            parts.append((_rolling(words.hashes(), BLOCK)[whole], owners, (positions_in(counts) % BLOCK == 0)[whole]))
            size += len(owners)
            if size >= PACK_WORDS:
                yield from emit(parts)
                parts, size = [], 0
        if parts:
            yield from emit(parts)

    return anchors


def _extremes(entries: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes with the first and the last document of each."""
    hashes, owners = (np.concatenate(x) for x in zip(*entries)) if entries else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    order = np.argsort(hashes, kind="stable")
    distinct, first = np.unique(hashes[order], return_index=True)
    if not len(distinct):
        return distinct, owners, owners
    return distinct, np.minimum.reduceat(owners[order], first), np.maximum.reduceat(owners[order], first)


def _answers(table: tuple, hashes: np.ndarray, owners: np.ndarray, earlier: bool) -> pa.RecordBatch:
    """Per document, those of its hashes that another (or an ``earlier``) document has too."""
    distinct, lowest, highest = table
    if len(distinct):
        at = np.minimum(np.searchsorted(distinct, hashes), len(distinct) - 1)
        shared = (lowest[at] < owners) if earlier else (lowest[at] != owners) | (highest[at] != owners)
        shared &= distinct[at] == hashes
        hashes, owners = hashes[shared], owners[shared]
    else:
        hashes, owners = hashes[:0], owners[:0]
    runs = np.flatnonzero(np.append(True, owners[1:] != owners[:-1])) if len(owners) else np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(owners[runs]), binary_column(hashes, np.append(runs, len(owners)))], names=["owner", "hashes"]
    )


def _match(earlier: bool):
    """Answer the probes of each range from its index; without probes, the indexed entries themselves ask."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, entries, table = None, [], None
        rows = chain.from_iterable(zip(*(b.column(i).to_pylist() for i in range(5))) for b in batches)
        for part, kind, *packed in chain(rows, [(None, INDEXED, b"", b"", b"")]):
            if part != current:
                if table is None and earlier:
                    table = _extremes(entries)
                    for entry in entries:
                        yield _answers(table, *entry, earlier)
                current, entries, table = part, [], None
            if kind == INDEXED:
                entries.append(_unpack(*packed))
            else:
                table = table or _extremes(entries)
                yield _answers(table, *_unpack(*packed), earlier)

    return match


def _exchange(entries: DataFrame, earlier: bool, name: str) -> DataFrame:
    dealt = entries.repartition("range").sortWithinPartitions("range", "kind")
    answers = stage(dealt.mapInArrow(_match(earlier), ANSWER_SCHEMA), name)
    return answers.groupBy("owner").agg(F.collect_list("hashes").alias("hashes"))


def _marked(hashes: np.ndarray, owners: np.ndarray, answers: pa.Array) -> np.ndarray:
    """Which hashes were answered for their own text (``owners`` are places in the batch)."""
    given = [np.frombuffer(b"".join(row or []), np.uint64) for row in answers.to_pylist()]
    named = np.repeat(np.arange(len(given)), [len(g) for g in given])
    join = lambda h, o: mix(h ^ mix(o.astype(np.uint64) + np.uint64(1)))
    return np.isin(join(hashes, owners), join(np.concatenate(given), named))


def _extensions(ranges: int):
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"), NON_SPACE)
            hashes, places = words.hashes(), np.repeat(np.arange(batch.num_rows), np.diff(words.offsets))
            hits = _marked(_rolling(hashes, BLOCK), places, batch.column("hashes"))
            sums = np.concatenate([[0], np.cumsum(hits)])
            reach = np.minimum(np.arange(len(hits)) + WINDOW - BLOCK + 1, len(hits))
            near = windows_inside(words, WINDOW) & (sums[reach] > sums[:-1])
            yield pack_entries(_rolling(hashes, WINDOW)[near], batch.column("owner").to_numpy()[places[near]], INDEXED, ranges)

    return extend


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = split_words(batch.column("text"), NON_SPACE)
        counts = np.diff(words.offsets)
        places = np.repeat(np.arange(batch.num_rows), counts)
        begins = _marked(_rolling(words.hashes(), WINDOW), places, batch.column("hashes")) & windows_inside(words, WINDOW)
        sums = np.concatenate([np.zeros(WINDOW, np.int64), np.cumsum(begins)])
        kept = np.flatnonzero(sums[WINDOW:] == sums[: len(begins)])
        limits = np.searchsorted(kept, words.offsets)
        lengths = (words.ends - words.starts)[kept] + 1
        last = limits[1:][np.diff(limits) > 0] - 1
        lengths[last] -= 1
        inside = positions_in(lengths)
        spaces = inside == np.repeat((words.ends - words.starts)[kept], lengths)
        source = np.repeat(words.starts[kept], lengths) + inside
        text = np.where(spaces, 0x20, words.data[np.minimum(source, max(len(words.data) - 1, 0))]).astype(np.uint8)
        bounds = np.concatenate([[0], np.cumsum(lengths)])[limits]
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(counts), pa.array(counts - np.diff(limits)), binary_column(text, bounds).cast(pa.string())],
            names=["key", "n_words", "n_removed", "kept"],
        )


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``n_words``, ``n_removed`` and the ``kept`` words of every text, joined by single spaces."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    ranges = max(MIN_RANGES, size // RANGE_BYTES)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).withColumn("owner", F.coalesce("key", F.lit(LAST_KEY)))
    texts = rows.select("owner", "text")
    hits = _exchange(texts.mapInArrow(_anchors(ranges), ENTRY_SCHEMA), False, "anchor-hits")
    windows = texts.join(hits, "owner").mapInArrow(_extensions(ranges), ENTRY_SCHEMA)
    repeated = _exchange(windows, True, "repeated-windows")
    joined = rows.join(repeated, "owner", "left").select("key", "text", "hashes")
    return joined.mapInArrow(_remove, "key long, n_words long, n_removed long, kept string").withColumnRenamed("key", key)


def dedup_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages of earlier ones: word counts and a digest of what stays."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
