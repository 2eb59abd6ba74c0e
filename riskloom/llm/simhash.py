"""Near-duplicate groups of documents by SimHash and tiled exact comparison.

A document's 64-bit fingerprint has a bit set where more than half of its
shingle hashes have it. All pairs of distinct fingerprints within the radius are
found exactly: fingerprints are sorted into tiles by the population counts of
their two halves, and tiles are compared with NumPy's exclusive-or and bit
count. Where the counts of two tiles differ by more than the radius, no pair can
be near enough and the tiles never meet. A pair of tiles returns a spanning
forest of its links, not all of them, which keeps every connection.

Edge cases: a text without words, or NULL, has fingerprint zero and links like
any other; repeated rows are reported each; a NULL key joins its group but
names none; an empty table gives an empty result; only the key and the text
columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.llm.components import connected_components
from riskloom.llm.staging import read_documents, stage
from riskloom.llm.text import LOWER, text_slices

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
TILE_ROWS = 16384
CHUNK = 1 << 18


def shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 of every run of ``size`` words, joined by one space (the whole text if it has fewer)."""
    words = text.translate(LOWER.tobytes()).split()
    if len(words) <= size:
        return [xxh64_intdigest(b" ".join(words), HASH_SEED)] if words else []
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    return [xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts[: 1 - size].tolist(), ends[size - 1 :].tolist())]


def fingerprint(hashes: list[int]) -> int:
    """Bit-wise majority of unsigned 64-bit hashes, as a signed value."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = np.array(hashes[at : at + CHUNK], np.uint64).view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def _fingerprints(size: int):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            prints = [fingerprint(shingle_hashes((t or "").encode(), size)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(prints, pa.int64())], names=["key", "fingerprint"])

    return compute


def local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest node connected to each of ``count`` nodes by the given links."""
    roots = np.arange(count)
    while (roots[left] != roots[right]).any():
        low = np.minimum(roots[left], roots[right])
        np.minimum.at(roots, roots[left], low)
        np.minimum.at(roots, roots[right], low)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def tile_links(one: np.ndarray, other: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of all links between two tiles of fingerprints (a tile may meet itself)."""
    left, right = [], []
    step = max(1, CHUNK // max(len(other), 1))
    for at in range(0, len(one), step):
        near = np.bitwise_count(one[at : at + step, None] ^ other[None, :]) <= radius
        a, b = np.nonzero(near)
        if len(a):
            used, places = np.unique(np.concatenate([a + at, b + len(one)]), return_inverse=True)
            roots = used[local_roots(len(used), places[: len(a)], places[len(a) :])]
            left.append(used)
            right.append(roots)
    if not left:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    nodes = np.concatenate([one, other]).view(np.int64)
    roots = local_roots(len(nodes), np.concatenate(left), np.concatenate(right))
    linked = np.flatnonzero(nodes[roots] != nodes)
    return nodes[linked], nodes[roots[linked]]


def _comparer(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other in zip(batch.column("one"), batch.column("other")):
                a, b = tile_links(*(x.values.to_numpy().view(np.uint64) for x in (one, other)), radius)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return compare


def near_fingerprints(prints: DataFrame, radius: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``radius`` bits."""
    high, low = F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(0xFFFFFFFF)
    cells = prints.select("fingerprint", F.bit_count(high).alias("high"), F.bit_count(low).alias("low"))
    # At most 33 x 33 cells, whatever the input.
    sizes = cells.groupBy("high", "low").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("parts"))
    spread = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int").alias("part")
    tiles = cells.join(F.broadcast(sizes), ["high", "low"]).groupBy("high", "low", spread).agg(F.collect_list("fingerprint").alias("rows"))
    tiles = stage(tiles.select(F.struct("high", "low", "part").alias("tile"), "rows"), "fingerprint-tiles")
    moves = [(i, j) for i in range(-radius, radius + 1) for j in range(-radius, radius + 1) if abs(i) + abs(j) <= radius]
    near = F.explode(F.array(*[F.struct((F.col("tile.high") + i).alias("high"), (F.col("tile.low") + j).alias("low")) for i, j in moves]))
    parts = F.broadcast(tiles.groupBy("tile.high", "tile.low").agg(F.max("tile.part").alias("last")))
    pairs = (
        tiles.select("tile", near.alias("near"))
        .join(parts, (F.col("near.high") == parts.high) & (F.col("near.low") == parts.low))
        .select("tile", F.explode(F.transform(F.sequence(F.lit(0), "last"), lambda p: F.struct("near.high", "near.low", p.alias("part")))).alias("partner"))
        .filter("tile <= partner")
    )
    joined = pairs.join(tiles.withColumnRenamed("rows", "one"), "tile").join(
        tiles.select(F.col("tile").alias("partner"), F.col("rows").alias("other")), "partner"
    )
    return joined.select("one", "other").mapInArrow(_comparer(radius), "a long, b long")


def group_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Every document's key, ``fingerprint`` (64-bit) and ``component_id``, the smallest key of its group."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    prints = stage(rows.mapInArrow(_fingerprints(shingle_words), "key long, fingerprint long"), "fingerprints")
    classes = stage(prints.groupBy("fingerprint").agg(F.min("key").alias("lowest")), "fingerprint-classes")
    roots = connected_components(near_fingerprints(classes.select("fingerprint"), max_bits))
    rooted = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    grouped = group_near_duplicates(read_documents(spark, data_dir))
    return grouped.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
