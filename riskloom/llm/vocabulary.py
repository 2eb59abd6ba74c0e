"""Running a public tokenizer file over many text pieces at once."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskloom.llm.text import positions_in

GROUP = 512
CACHED_PIECES = 400_000

_encoded: dict[str, tuple[pa.Array, np.ndarray, np.ndarray]] = {}


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """Read a tokenizer file on the driver; tasks receive its text."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=4)
def load_tokenizer(text: str) -> Tokenizer:
    """The tokenizer, once per worker process, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=4)
def special_tokens(text: str) -> dict[str, int]:
    return {x["content"]: x["id"] for x in json.loads(text)["added_tokens"]}


def encode_pieces(text: str, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pieces, one after the other, and where each piece's ids start.

    Pieces are joined by a special token, at which the tokenizer starts anew, so
    one call covers many; pieces that hold such a token are encoded alone.
    """
    tokenizer, special = load_tokenizer(text), special_tokens(text)
    mark, mark_id = next(iter(special.items()))
    alone = [i for i, p in enumerate(pieces) if "<" in p and any(s in p for s in special)]
    joined = pieces
    if alone:
        joined = list(pieces)
        for i in alone:
            joined[i] = ""
    groups = [mark.join(joined[at : at + GROUP]) + mark for at in range(0, len(joined), GROUP)]
    encoded = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(groups, add_special_tokens=False)]
    ids = np.concatenate(encoded) if encoded else np.zeros(0, np.uint32)
    marks = ids == mark_id
    starts = np.concatenate([[0], np.flatnonzero(marks) - np.arange(len(pieces)), [0]])[: len(pieces) + 1]
    ids = ids[~marks]
    if alone:
        parts = np.split(ids, starts[1:-1])
        for i in alone:
            parts[i] = np.array(tokenizer.encode(pieces[i], add_special_tokens=False).ids, np.uint32)
        ids = np.concatenate(parts)
        starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    return ids, starts


def encode_distinct(text: str, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids and starts of a table of pieces, and the place of each given piece in it.

    The worker keeps the first ``CACHED_PIECES`` pieces it meets, so frequent ones are encoded once.
    """
    known, ids, starts = _encoded.get(text, (pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(1, np.int64)))
    found = pc.index_in(pieces, value_set=known)
    missing = found.is_null().to_numpy(zero_copy_only=False)
    places = found.fill_null(0).to_numpy().astype(np.int64)
    places[missing] = len(known) + np.arange(missing.sum())
    fresh = pieces.filter(pa.array(missing))
    fresh_ids, fresh_starts = encode_pieces(text, fresh.to_pylist())
    starts = np.concatenate([starts, fresh_starts[1:] + len(ids)])
    ids = np.concatenate([ids, fresh_ids])
    if len(fresh) and len(known) + len(fresh) <= CACHED_PIECES:
        _encoded[text] = pa.concat_arrays([known, fresh]), ids, starts
    return ids, starts, places


def encode_fragments(text: str, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``data`` cut at ``cuts`` (first and last included): all ids, and the ids before each cut.

    Equal fragments are encoded once.
    """
    if len(cuts) < 2:
        return np.zeros(0, np.uint32), np.zeros(len(cuts), np.int64)
    fragments = pa.Array.from_buffers(
        pa.string(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    ).dictionary_encode()
    ids, starts, places = encode_distinct(text, fragments.dictionary)
    which = places[fragments.indices.to_numpy()]
    counts = np.diff(starts)[which]
    return ids[np.repeat(starts[:-1][which], counts) + positions_in(counts)], np.concatenate([[0], np.cumsum(counts)])


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row ``i`` holds the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    values = np.ascontiguousarray(values)
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])
