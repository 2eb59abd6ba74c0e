"""Vectorised word splitting and hashing of Arrow text columns with NumPy.

Texts are handled as their UTF-8 bytes. NULL texts count as empty. Word hashes
are polynomials over the bytes modulo 2**64, so that those of all words of a
batch come from one running sum; n-gram hashes are built from them likewise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES = np.arange(256)
SPACES = np.isin(BYTES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
NON_SPACE = ~SPACES
ALPHANUMERIC = (BYTES >= 0x80) | ((BYTES >= 0x30) & (BYTES <= 0x39)) | ((BYTES >= 0x61) & (BYTES <= 0x7A))
LOWER = np.where((BYTES >= 0x41) & (BYTES <= 0x5A), BYTES + 32, BYTES).astype(np.uint8)

SLICE_BYTES = 2 << 20
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


@dataclass
class Words:
    """Words of a batch of texts: word ``i`` is ``data[starts[i]:ends[i]]``; text ``d`` has words ``offsets[d]:offsets[d + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        sums = _running_sum(self.data.astype(np.uint64) + np.uint64(1), BYTE_BASE)
        _, inverse = _power_tables(BYTE_BASE, len(self.data) + 1)
        raw = (sums[self.ends] - sums[self.starts]) * inverse[self.starts]
        return mix(raw + (self.ends - self.starts).astype(np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, kept for the process."""
    tables = _powers.get(base)
    if tables is None or len(tables[0]) < size:
        size = max(size, 1 << 16)
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            row = np.full(size, factor, np.uint64)
            row[0] = 1
            tables.append(np.multiply.accumulate(row))
        _powers[base] = tables = tuple(tables)
    return tables


def _running_sum(values: np.ndarray, base: int) -> np.ndarray:
    powers, _ = _power_tables(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return sums


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, also of those across texts."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    sums = _running_sum(hashes, WORD_BASE)
    _, inverse = _power_tables(WORD_BASE, len(hashes) + 1)
    return mix((sums[size:] - sums[:-size]) * inverse[: len(hashes) - size + 1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its texts in them."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Split texts into maximal runs of ``word_bytes``, after lower-casing A-Z if asked."""
    data, bounds = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = word_bytes[data]
    begins, finishes = inside.copy(), inside.copy()
    if len(data):
        begins[1:] &= ~inside[:-1]
        finishes[:-1] &= ~inside[1:]
        first = bounds[:-1][bounds[:-1] < len(data)]
        begins[first] = inside[first]
        finishes[bounds[1:] - 1] = inside[bounds[1:] - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, bounds))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text (one row at least)."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, bounds = text_bytes(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + size, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def positions_in(counts: np.ndarray) -> np.ndarray:
    """0, 1, ..., n - 1 for each count n in turn."""
    total = int(counts.sum())
    return np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)
