"""Byte-level BPE encoding and decoding of whole texts with forced boundaries.

A byte pair that occurs inside no vocabulary token can never be merged across,
so the text may be cut between such bytes, its fragments encoded on their own
and the ids put together again. Most fragments are single words that repeat
often: each distinct one of a batch is encoded once.

A cut also has to leave the tokenizer's own word pattern alone. That holds when
the byte before it is printable ASCII, and the byte after it neither continues
a character nor is an apostrophe (which opens contractions). Special tokens
inside a text keep their own ids, as the tokenizers library does by default.

Edge cases: NULL and empty texts have no ids and decode to an empty text;
repeated rows, NULL keys and an empty table pass through; only the key and the
text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.staging import read_documents
from riskloom.llm.text import text_bytes, text_slices
from riskloom.llm.vocabulary import binary_column, encode_fragments, load_tokenizer, special_tokens, tokenizer_text

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SLICE_BYTES = 4 << 20


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for themselves, the rest follow from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def token_bytes(text: str) -> pa.Array:
    """The bytes of each token by id (empty for ids without one)."""
    letters, special = byte_letters(), special_tokens(text)
    vocabulary = load_tokenizer(text).get_vocab()
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        table[number] = token.encode() if token in special else bytes(letters[c] for c in token)
    return pa.array(table, pa.binary())


@lru_cache(maxsize=4)
def certain_cuts(text: str) -> np.ndarray:
    """``table[a, b]``: a text may be cut between bytes ``a`` and ``b``."""
    inside = np.zeros((256, 256), bool)
    ordinary = np.setdiff1d(np.arange(len(token_bytes(text))), list(special_tokens(text).values()))
    for token in token_bytes(text).take(pa.array(ordinary)).to_pylist():
        pair = np.frombuffer(token, np.uint8)
        inside[pair[:-1], pair[1:]] = True
    table = ~inside
    table[:0x21] = table[0x7F:] = False
    table[:, 0x80:0xC0] = table[:, ord("'")] = False
    return table


def forced_boundaries(text: str, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions at which texts are cut, their own ends included."""
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = certain_cuts(text)[data[:-1], data[1:]]
    whole = None
    for mark in special_tokens(text):
        whole = data.tobytes() if whole is None else whole
        at = whole.find(mark.encode())
        while at >= 0:
            end = at + len(mark.encode())
            cut[at + 1 : end] = False
            cut[[at, end]] = True
            at = whole.find(mark.encode(), end)
    cut[bounds] = True
    return np.flatnonzero(cut)


def decode_ids(text: str, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
    """The text of each run of ids; broken characters become U+FFFD."""
    pieces = token_bytes(text).take(pa.array(ids))
    offsets = np.frombuffer(pieces.buffers()[1], np.int32)[bounds] if len(ids) else bounds
    data = memoryview(pieces.buffers()[2] or b"")
    return [str(data[a:b], "utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])]


def _encoder(text: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SLICE_BYTES):
            data, bounds = text_bytes(batch.column("text"))
            cuts = forced_boundaries(text, data, bounds)
            ids, before = encode_fragments(text, data, cuts)
            limits = before[np.searchsorted(cuts, bounds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), binary_column(ids, limits), pa.array(decode_ids(text, ids, limits), pa.string())],
                names=["key", "ids", "decoded"],
            )

    return encode


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids (little-endian unsigned 32-bit) of every text, and the text decoded from them.

    ``tokenizer`` is the content of a byte-level tokenizer file.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(_encoder(tokenizer), f"key {kind}, ids binary, decoded string").withColumnRenamed("key", key)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return digest_encoded(encode_texts(read_documents(spark, data_dir), tokenizer_text(BYTE_LEVEL_FILE)))


def digest_encoded(encoded: DataFrame, *columns: str) -> DataFrame:
    """Token counts and digests of encoded documents, after the given other ``columns``."""
    return encoded.select(
        "doc_id",
        *columns,
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
