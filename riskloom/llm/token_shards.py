"""Token ids in binary shards with constant-time access by document key.

Documents are sorted by key across the cluster, encoded, and packed into
shards. A shard is one row of a Parquet folder, so Spark's own writer commits
it: the raw ids of its documents one after the other (little-endian, as narrow
as the vocabulary allows), where each document's ids begin, and an index. The
index is a minimal perfect hash of the keys: a key's bucket holds the
displacement that sends it to its own slot, and the slot holds a fingerprint of
the key and the number of the document in the shard.

Edge cases: a NULL or empty text has the end id alone; documents with equal
keys share a slot and follow each other; a NULL key is kept as a key of its own
before all others; an empty table gives no shards; only the key and the text
columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.staging import read_documents, stage
from riskloom.llm.text import NON_SPACE, mix, split_words, text_slices
from riskloom.llm.vocabulary import encode_fragments, load_tokenizer, special_tokens, tokenizer_text

WORD_FILE = "word_bpe_49k.json"
END_ID = 1
SHARD_BYTES = 8 << 20
SLICE_BYTES = 4 << 20
BUCKET_KEYS = 4
TRIES = 128
NO_KEY = np.iinfo(np.int64).min
STEP = np.uint64(0x9E3779B97F4A7C15)

WORD_LETTERS = np.array([chr(b).isalnum() and b < 0x80 for b in range(256)])
PUNCTUATION = np.array([0x20 < b < 0x7F for b in range(256)]) & ~WORD_LETTERS

SHARD_SCHEMA = (
    "part int, number int, first_key long, last_key long, before long, tokens long, width int, "
    "keys binary, offsets binary, displacements binary, fingerprints binary, entries binary, payload binary"
)


@dataclass
class PerfectIndex:
    """``entries[slot]`` is the number of the first document with the slot's key."""

    displacements: np.ndarray
    fingerprints: np.ndarray
    entries: np.ndarray

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """First document number of each key, or -1 where the fingerprint differs."""
        if not len(self.entries):
            return np.full(len(keys), -1)
        hashes = mix(keys.astype(np.int64).view(np.uint64))
        moves = self.displacements[hashes % np.uint64(len(self.displacements))]
        slots = np.where(moves < 0, -moves - 1, _slots(hashes, moves, len(self.entries)))
        return np.where(self.fingerprints[slots] == _fingerprints(hashes), self.entries[slots], -1)


def _slots(hashes: np.ndarray, moves, size: int) -> np.ndarray:
    return (mix(hashes + np.asarray(moves).astype(np.uint64) * STEP) % np.uint64(size)).astype(np.int64)


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes ^ STEP) >> np.uint64(32)).astype(np.uint32)


def build_index(keys: np.ndarray, entries: np.ndarray) -> PerfectIndex:
    """Minimal perfect hash of distinct keys: full buckets first, single keys into the slots left over."""
    size = len(keys)
    hashes = mix(keys.astype(np.int64).view(np.uint64))
    count = max(1, -(-size // BUCKET_KEYS))
    buckets = (hashes % np.uint64(count)).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    members = np.split(order, np.cumsum(np.bincount(buckets, minlength=count))[:-1])
    moves, taken, slots = np.zeros(count, np.int64), np.zeros(size, bool), np.zeros(size, np.int64)
    singles = []
    for bucket in sorted(range(count), key=lambda b: -len(members[b])):
        own = members[bucket]
        if len(own) < 2:
            singles += [(bucket, own[0])] if len(own) else []
            continue
        tries, good = np.arange(TRIES), []
        while not len(good):
            at = _slots(hashes[own], tries[:, None], size)
            good = np.flatnonzero(~taken[at].any(1) & (np.diff(np.sort(at, 1), axis=1) > 0).all(1))
            tries += TRIES
        moves[bucket], slots[own] = tries[good[0]] - TRIES, at[good[0]]
        taken[slots[own]] = True
    for (bucket, key), slot in zip(singles, np.flatnonzero(~taken)):
        moves[bucket], slots[key] = -slot - 1, slot
    placed, prints = np.zeros(size, np.int64), np.zeros(size, np.uint32)
    placed[slots], prints[slots] = entries, _fingerprints(hashes)
    return PerfectIndex(moves, prints, placed)


def _pattern_cuts(data: np.ndarray) -> np.ndarray:
    """Positions at which the tokenizer's word pattern ends one match and begins the next.

    These are the changes between letters or digits and ASCII punctuation. The letters known here are
    the ASCII ones and U+00C0 to U+027F, without the two signs among them and U+0130, whose lower case
    ends in a combining mark. No cut follows an apostrophe, which opens contractions.
    """
    letter = WORD_LETTERS[data]
    lead, last = data[:-1], data[1:]
    signs = ((lead == 0xC3) & ((last == 0x97) | (last == 0xB7))) | ((lead == 0xC4) & (last == 0xB0))
    ended = letter.copy()
    ended[1:] |= (lead >= 0xC3) & (lead <= 0xC9) & ~signs
    sign = PUNCTUATION[data]
    return 1 + np.flatnonzero((ended[:-1] & sign[1:]) | (sign[:-1] & (lead != ord("'")) & letter[1:]))


def _encode_words(text: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts and their counts.

    The tokenizer drops white space, so words are encoded on their own, cut further at signs: that
    leaves far fewer distinct pieces. Special tokens stay whole.
    """
    words = split_words(texts, NON_SPACE)
    data = words.data[NON_SPACE[words.data]]
    bounds = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    cut = np.zeros(len(data) + 1, bool)
    cut[_pattern_cuts(data)] = True
    whole = data.tobytes()
    for mark in special_tokens(text):
        at = whole.find(mark.encode())
        while at >= 0:
            cut[at + 1 : at + len(mark.encode())] = False
            at = whole.find(mark.encode(), at + 1)
    cut[bounds] = True
    cuts = np.flatnonzero(cut)
    ids, before = encode_fragments(text, data, cuts)
    return ids, np.diff(before[np.searchsorted(cuts, bounds[words.offsets])])


def _shard(part: int, number: int, before: int, width: int, parts: list[tuple]) -> pa.RecordBatch:
    keys, counts, ids = (np.concatenate(x) for x in zip(*parts))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    distinct, first = np.unique(keys, return_index=True)
    index = build_index(distinct, first)
    arrays = [keys, offsets, index.displacements, index.fingerprints, index.entries, ids.astype(f"<u{width}")]
    numbers = [part, number, int(keys[0]), int(keys[-1]), before, int(offsets[-1]), width]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]
    names = [x.split()[0] for x in SHARD_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([n], k) for n, k in zip(numbers, kinds)] + [pa.array([a.tobytes()], pa.binary()) for a in arrays], names=names
    )


def _packer(text: str, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 2 if load_tokenizer(text).get_vocab_size() <= 1 << 16 else 4
        part, number, before = TaskContext.get().partitionId(), 0, 0
        parts, size = [], 0
        for batch in text_slices(batches, size=SLICE_BYTES):
            ids, counts = _encode_words(text, batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            parts.append((pc.fill_null(batch.column("key"), int(NO_KEY)).to_numpy(), counts + 1, ids))
            size += len(ids)
            if size * width >= SHARD_BYTES:
                yield _shard(part, number, before, width, parts)
                number, before, parts, size = number + 1, before + size, [], 0
        if parts:
            yield _shard(part, number, before, width, parts)

    return pack


def write_shards(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode all texts into shards in key order; returns the stored shards.

    ``tokenizer`` is the content of a tokenizer file that drops white space.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    return stage(ordered.mapInArrow(_packer(tokenizer, end_id), SHARD_SCHEMA), "token-shards")


def _index_of(row: dict) -> PerfectIndex:
    return PerfectIndex(*(np.frombuffer(row[k], t) for k, t in (("displacements", np.int64), ("fingerprints", np.uint32), ("entries", np.int64))))


def _reader(wanted: list[int] | None):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, offsets = np.frombuffer(row["keys"], np.int64), np.frombuffer(row["offsets"], np.int64)
                ids = np.frombuffer(row["payload"], f"<u{row['width']}")
                asked = np.unique(keys if wanted is None else np.array(wanted, np.int64))
                found = _index_of(row).lookup(asked)
                hits = [(k, e) for k, first in zip(asked, found) if first >= 0 for e in _equal_keys(keys, first, k)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([None if k == NO_KEY else int(k) for k, _ in hits], pa.int64()),
                        pa.array([row["start"] + int(offsets[e]) for _, e in hits], pa.int64()),
                        pa.array([ids[offsets[e] : offsets[e + 1]].astype("<u4").tobytes() for _, e in hits], pa.binary()),
                    ],
                    names=["key", "start", "ids"],
                )

    return read


def _equal_keys(keys: np.ndarray, first: int, key: int) -> Iterator[int]:
    while first < len(keys) and keys[first] == key:
        yield int(first)
        first += 1


def read_shards(shards: DataFrame, keys: list[int] | None = None) -> DataFrame:
    """``key``, ``start`` and ``ids`` (unsigned 32-bit) of the given keys, or of all documents, through the index.

    ``start`` counts the ids of all documents before it in the whole folder.
    """
    totals = shards.groupBy("part").agg(F.sum("tokens").alias("part_tokens"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("part_tokens").over(ahead), F.lit(0)).alias("part_start"))
    if keys is not None:
        shards = shards.filter(F.exists(F.lit(keys), lambda k: k.between(F.col("first_key"), F.col("last_key"))))
    placed = shards.join(F.broadcast(starts), "part").withColumn("start", F.col("part_start") + F.col("before"))
    return placed.mapInArrow(_reader(keys), "key long, start long, ids binary")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and report each as read back: start, length and checksum."""
    shards = write_shards(read_documents(spark, data_dir), tokenizer_text(WORD_FILE))
    return read_shards(shards).select(
        F.col("key").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
