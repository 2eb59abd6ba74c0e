"""How the sources of each language differ in their choice of words.

Terms are runs of letters (any byte outside ASCII counts as one), A-Z
lower-cased. A language keeps the terms found in ``MIN_DOCUMENTS`` of its
documents. Every source, and the language as a whole, gives each kept term a
share in billionths, ``p = 1 + floor(10^9 (count + 1) / (all counts + kept terms))``.
A source's distance from another is the sum of ``floor((p - q)^2 / q)`` over all
kept terms, ``q`` being the other's shares; its own words are the terms of larger
share than in the language, by the same measure. All numbers are integers.

The sorted kept terms are cut into shards, each built into a minimal transducer
that gives ordinals. The words of the texts are then streamed through the
transducers to be counted by ordinal; ordinals also settle ties. Shards are dealt
to tasks by language and number and read as sorted streams, so that no task holds
more than one transducer, the counts of one source and one batch of rows.

Edge cases: NULL texts, languages and sources count as empty strings; sources
without any kept term take part with counts of zero; a language without kept
terms has distances of 0 and no own words; repeated rows count each; an empty
table gives an empty result; other columns are not read.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.positions import with_positions
from riskloom.llm.staging import read_documents, stage
from riskloom.llm.text import BYTES, split_words, text_slices
from riskloom.llm.transducer import Transducer, build_transducer
from riskloom.llm.vocabulary import binary_column

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SHARD_TERMS = 1 << 14
TILE_SOURCES = 128
SLICE_BYTES = 8 << 20
LETTERS = (BYTES >= 0x80) | ((BYTES >= 0x61) & (BYTES <= 0x7A))
WHOLE = ""

STREAM = "lang string, shard int, source string, kind int, terms binary, counts binary, total long, size long"
STREAM_COLUMNS = [c.split()[0] for c in STREAM.split(", ")]


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms of a batch, the number of the term at each place, and the text it stands in."""
    words = split_words(texts, LETTERS, lower=True)
    offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(words.data[LETTERS[words.data]]))]
    found = pa.Array.from_buffers(pa.binary(), len(words.starts), buffers).dictionary_encode()
    return found.dictionary, found.indices.to_numpy().astype(np.int64), np.repeat(np.arange(len(texts)), np.diff(words.offsets))


def _term_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, size=SLICE_BYTES):
        terms, number, owner = _terms(batch.column("text"))
        if not len(terms):
            continue
        pairs = np.unique(owner * len(terms) + number)
        langs = batch.column("lang").dictionary_encode()
        lang = langs.indices.to_numpy().astype(np.int64)
        keys, documents = np.unique(lang[pairs // len(terms)] * len(terms) + pairs % len(terms), return_counts=True)
        columns = [langs.dictionary.take(pa.array(keys // len(terms))), terms.take(pa.array(keys % len(terms))), pa.array(documents)]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "term", "documents"])


def _build_shard(key: tuple, terms: pa.Table) -> pa.Table:
    lang, shard = key
    found = terms.sort_by("term").column("term").to_pylist()
    blob = build_transducer(found).to_bytes()
    kinds = pa.schema([("lang", pa.string()), ("shard", pa.int32()), ("first", pa.binary()), ("size", pa.int64()), ("terms", pa.binary())])
    return pa.Table.from_pylist([{"lang": lang.as_py(), "shard": shard.as_py(), "first": found[0], "size": len(found), "terms": blob}], kinds)


def build_vocabulary(texts: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Transducers of the kept terms of each ``lang``, ``SHARD_TERMS`` at a time, numbered in the order of the terms."""
    counted = texts.select("lang", "text").mapInArrow(_term_documents, "lang string, term binary, documents long")
    kept = counted.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).filter(F.col("documents") >= min_documents)
    ordered = with_positions(stage(kept.select("lang", "term"), "kept-terms"), "lang", ["term"])
    shards = ordered.select("lang", "term", F.floor(F.col("position") / SHARD_TERMS).cast("int").alias("shard")).groupBy("lang", "shard")
    return stage(shards.applyInArrow(_build_shard, "lang string, shard int, first binary, size long, terms binary"), "vocabulary")


def _word_blocks(firsts: dict[str, list[bytes]]):
    """Counts the words of each source in a batch, and packs them by the shard that they belong to."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SLICE_BYTES):
            terms, number, owner = _terms(batch.column("text"))
            langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            lang = langs.indices.to_numpy().astype(np.int64)
            group = lang * len(sources.dictionary) + sources.indices.to_numpy()
            if not len(terms):
                continue
            keys, counts = np.unique(group[owner] * len(terms) + number, return_counts=True)
            group, number = keys // len(terms), keys % len(terms)
            lang = group // len(sources.dictionary)
            spelled, shard = terms.to_pylist(), np.zeros(len(keys), np.int64)
            for i, name in enumerate(langs.dictionary.to_pylist()):
                bounds, own = firsts.get(name, []), lang == i
                used, places = np.unique(number[own], return_inverse=True)
                shard[own] = np.array([bisect_right(bounds, spelled[t]) - 1 for t in used], np.int64)[places]
            order = np.lexsort((shard, group))
            order = order[shard[order] >= 0]
            if not len(order):
                continue
            group, shard, number, counts = group[order], shard[order], number[order], counts[order]
            cuts = np.concatenate([[0], np.flatnonzero((np.diff(group) != 0) | (np.diff(shard) != 0)) + 1, [len(order)]])
            first = cuts[:-1]
            words = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), terms.take(pa.array(number)))
            yield _stream_batch(
                langs.dictionary.take(pa.array(group[first] // len(sources.dictionary))),
                pa.array(shard[first], pa.int32()),
                sources.dictionary.take(pa.array(group[first] % len(sources.dictionary))),
                pc.binary_join(words, b" "),
                binary_column(counts.astype(np.int64), cuts),
            )

    return blocks


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[str, int, pa.RecordBatch]]:
    """The stretches of a sorted batch that belong to one shard."""
    langs, shards = batch.column("lang").to_pylist(), batch.column("shard").to_pylist()
    begin = 0
    for i in range(1, batch.num_rows + 1):
        if i == batch.num_rows or (langs[i], shards[i]) != (langs[begin], shards[begin]):
            yield langs[begin], shards[begin], batch.slice(begin, i - begin)
            begin = i


def _recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Streams the words of each shard through its transducer, which comes first, and adds their counts up by ordinal."""
    transducer = None
    for batch in batches:
        for lang, shard, rows in _runs(batch):
            if rows.column("kind")[0].as_py() == 0:
                transducer, rows = Transducer.from_bytes(rows.column("terms")[0].as_py()), rows.slice(1)
            if not rows.num_rows:
                continue
            data = np.frombuffer(b" ".join(rows.column("terms").to_pylist()) + b" ", np.uint8)
            ends = np.flatnonzero(data == 0x20)
            ordinals = transducer.ordinals(data, np.concatenate([[0], ends[:-1] + 1]), ends)
            blobs = rows.column("counts").to_pylist()
            counts = np.frombuffer(b"".join(blobs), np.int64)
            names = rows.column("source").dictionary_encode()
            source = np.repeat(names.indices.to_numpy().astype(np.int64), [len(b) // 8 for b in blobs])
            known = ordinals >= 0
            source, ordinals, counts = source[known], ordinals[known], counts[known]
            everything = np.full(len(source), len(names.dictionary))
            keys, places = np.unique(np.concatenate([source, everything]) << 32 | np.tile(ordinals, 2), return_inverse=True)
            sums = np.zeros(len(keys), np.int64)
            np.add.at(sums, places, np.tile(counts, 2))
            cuts = np.searchsorted(keys >> 32, np.arange(len(names.dictionary) + 2))
            found = pa.array([*names.dictionary.to_pylist(), WHOLE])
            totals = np.diff(np.concatenate([[0], np.cumsum(sums)])[cuts])
            yield _stream_batch(lang, shard, found, binary_column(keys & 0xFFFFFFFF, cuts), binary_column(sums, cuts), totals)


def _stream_batch(lang, shard, source: pa.Array, terms: pa.Array, counts: pa.Array, total: np.ndarray | None = None) -> pa.RecordBatch:
    """Counted terms as rows of the stream that goes through the shards."""
    n = len(source)
    same = lambda value, kind: value if isinstance(value, pa.Array) else pa.array([value] * n, kind)
    totals = pa.nulls(n, pa.int64()) if total is None else pa.array(total)
    columns = [same(lang, pa.string()), same(shard, pa.int32()), source, pa.array(np.ones(n, np.int32)), terms, counts, totals, pa.nulls(n, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=STREAM_COLUMNS)


def _streamed(rows: DataFrame) -> DataFrame:
    """Deal rows out by shard, in the order: shard, source, kind."""
    return rows.repartition("lang", "shard").sortWithinPartitions("lang", "shard", "source", "kind")


def shares(counts: np.ndarray, whole: int) -> np.ndarray:
    """``1 + floor(10^9 (count + 1) / whole)``, by long division so that nothing overflows."""
    rest, out = counts + 1, np.zeros(len(counts), np.int64)
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // whole, rest % whole
    return out + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _own_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of larger share in a source than in its language, up to ``TOP_TERMS`` for each source and shard."""
    state: dict = {}

    def finish() -> Iterator[pa.RecordBatch]:
        if not state or not state["size"]:
            return
        p = shares(state["counts"], state["whole"])
        if state["source"] == WHOLE:
            state["base"] = p
            return
        value = distance(p, state["base"])
        own = np.flatnonzero((state["counts"] > 0) & (p > state["base"]))
        best = own[np.lexsort((own, -value[own]))][:TOP_TERMS]
        same = [pa.array([state[c]] * len(best), k) for c, k in (("lang", pa.string()), ("shard", pa.int32()), ("source", pa.string()))]
        yield pa.RecordBatch.from_arrays([*same, pa.array(best), pa.array(value[best])], names=["lang", "shard", "source", "ordinal", "value"])

    for batch in batches:
        for row in batch.to_pylist():
            if row["kind"] == 0:
                yield from finish()
                state |= row | {"counts": np.zeros(row["size"], np.int64), "whole": row["total"]}
            else:
                state["counts"][np.frombuffer(row["terms"], np.int64)] += np.frombuffer(row["counts"], np.int64)
    yield from finish()


def _pair_distances(key: tuple, table: pa.Table) -> pa.Table:
    """Distances between the sources of two tiles over the terms of one shard."""
    lang, _, one, other = (k.as_py() for k in key)
    counts, wholes, tiles = {}, {}, {}
    for row in table.to_pylist():
        if row["kind"] == 0:
            counts.setdefault(row["source"], np.zeros(row["size"], np.int64))
            wholes[row["source"]], tiles[row["source"]] = row["total"], row["tile"]
    for row in table.to_pylist():
        if row["kind"] == 1:
            counts[row["source"]][np.frombuffer(row["terms"], np.int64)] += np.frombuffer(row["counts"], np.int64)
    p = {s: shares(c, wholes[s]) if len(c) else c for s, c in counts.items()}
    pairs = [(a, b) for a in p for b in p if a != b and {tiles[a], tiles[b]} == {one, other}]
    values = [int(distance(p[a], p[b]).sum()) for a, b in pairs]
    return pa.table({
        "lang": pa.array([lang] * len(pairs), pa.string()), "source": pa.array([a for a, _ in pairs], pa.string()),
        "item": pa.array([b for _, b in pairs], pa.string()), "value": pa.array(values, pa.int64()),
    })


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns ordinals back into terms; each shard's transducer comes before them."""
    transducer = None
    for batch in batches:
        items = []
        for blob, ordinal in zip(batch.column("terms").to_pylist(), batch.column("ordinal").to_pylist(), strict=True):
            if blob is not None:
                transducer = Transducer.from_bytes(blob)
            items.append(None if blob is not None else transducer.term(ordinal).decode("utf-8", "replace"))
        columns = [batch.column(c) for c in ("lang", "source", "value", "rank")] + [pa.array(items, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "value", "rank", "item"]).filter(pc.is_valid(columns[-1]))


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Distances between the sources of each language (``part`` pair) and each source's own words (``part`` term).

    ``item`` is the other source or the term; ``rank`` counts from 1 by falling ``value``.
    """
    empty = lambda name: F.coalesce(F.col(name), F.lit(""))
    texts = docs.select(empty(lang).alias("lang"), F.concat(F.lit("="), empty(source)).alias("source"), empty(text).alias("text"))
    vocabulary = build_vocabulary(texts, min_documents)
    firsts: dict[str, list[bytes]] = {}
    for row in vocabulary.select("lang", "first").orderBy("lang", "first").collect():
        firsts.setdefault(row.lang, []).append(bytes(row.first))
    none = F.lit(None)
    automata = vocabulary.select("lang", "shard", F.lit(WHOLE).alias("source"), F.lit(0).alias("kind"), "terms", none.cast("binary").alias("counts"), none.cast("long").alias("total"), "size")
    blocks = texts.mapInArrow(_word_blocks(firsts), STREAM)
    counted = stage(_streamed(automata.unionByName(blocks)).mapInArrow(_recount, STREAM), "recounted")

    groups = texts.select("lang", "source").distinct()
    groups = groups.unionByName(groups.select("lang", F.lit(WHOLE).alias("source")).distinct())
    totals = counted.groupBy("lang", "source").agg(F.sum("total").alias("counted"))
    sizes = vocabulary.groupBy("lang").agg(F.sum("size").alias("kept"))
    headers = (
        groups.join(totals, ["lang", "source"], "left")
        .join(sizes, "lang", "left")
        .join(vocabulary.select("lang", "shard", "size"), "lang", "left")
        .select(
            "lang", F.coalesce("shard", F.lit(0)).alias("shard"), "source", F.lit(0).alias("kind"), none.cast("binary").alias("terms"), none.cast("binary").alias("counts"),
            (F.coalesce("counted", F.lit(0)) + F.coalesce("kept", F.lit(0))).alias("total"), F.coalesce("size", F.lit(0)).alias("size"),
        )
    )
    profiles = stage(headers.unionByName(counted), "source-profiles")
    by_source = Window.partitionBy("lang", "source")

    own = _streamed(profiles).mapInArrow(_own_terms, "lang string, shard int, source string, ordinal long, value long")
    rank = F.row_number().over(by_source.orderBy(F.desc("value"), "shard", "ordinal"))
    best = own.withColumn("rank", rank).filter(F.col("rank") <= TOP_TERMS).withColumn("terms", none.cast("binary"))
    spellers = vocabulary.select("lang", "shard", F.lit(WHOLE).alias("source"), "terms")
    spelled = best.unionByName(spellers, allowMissingColumns=True).repartition("lang", "shard").sortWithinPartitions("lang", "shard", "source")
    terms = spelled.select("lang", "source", "value", "rank", "terms", "ordinal").mapInArrow(_spell, "lang string, source string, value long, rank int, item string")

    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    tiles = -(-most // TILE_SOURCES) or 1
    tile = F.pmod(F.xxhash64("source"), F.lit(tiles))
    paired = profiles.filter(F.col("source") != WHOLE).withColumn("tile", tile).withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    paired = paired.groupBy("lang", "shard", F.least("tile", "partner").alias("one"), F.greatest("tile", "partner").alias("other"))
    pairs = paired.applyInArrow(_pair_distances, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.withColumn("item", F.expr("substring(item, 2)")).withColumn("rank", F.row_number().over(by_source.orderBy(F.desc("value"), "item")))
    both = pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term")))
    return both.select("lang", F.expr("substring(source, 2)").alias("source"), "part", "item", "value", "rank")


def audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of all documents differ, by language."""
    return audit_sources(read_documents(spark, data_dir))
