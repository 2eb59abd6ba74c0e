"""Dataset manifest, source divergence and language identification against brute force on made-up rows."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import divergence, language_id, manifest, transducer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, tree string, digest int"


def seal(parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([seal(levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def path(levels, at):
    for level in levels[:-1]:
        run = at - at % 16
        yield level[run:at], level[at + 1 : run + 16]
        at //= 16


def brute_manifest(rows, tampered):
    leaf = lambda row: seal("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], row[1]))
    groups = defaultdict(list)
    for row in rows:
        groups[row[3]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    trees = {n: tree_of([leaf(r) for r in groups[n]]) for n in names}
    top = tree_of([trees[n][-1][0] for n in names])
    root = top[-1][0]
    for g, name in enumerate(names):
        for i, row in enumerate(groups[name]):
            siblings = [*path(trees[name], i), *path(top, g)]
            digest = leaf((row[0], "changed", *row[2:])) if row[0] in tampered else leaf(row)
            for before, after in siblings:
                digest = seal([*before, digest, *after])
            proof = seal(d for before, after in siblings for d in before + after)
            yield row[0], trees[name][0][i], trees[name][-1][0], root, proof, digest, digest == root


def test_manifest_proves_every_row(spark):
    # Made up: one group of more than a block of leaves, NULLs, repeated rows and columns with clashing names.
    rows = [(i, f"text {i}", "en", "big", i, "k", "t", 1) for i in range(4200)]
    rows += [(i, None, None, f"s{i % 40}", None, "k", "t", 1) for i in range(5000, 5060)]
    rows += [(7000, "same", "en", None, 4, "k", "t", 1)] * 3 + [(None, "é", "en", "one", 1, "k", "t", 1), (None, "x", "en", "big", 1, "k", "t", 1)]
    tampered = {3, 4199, 5001}
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    frame = frame.withColumn("now", F.when(F.col("doc_id").isin(*tampered), F.lit("changed")).otherwise(F.col("text")))
    got = manifest.verify_rows(frame, current={"text": "now"}).collect()
    assert Counter(map(tuple, got)) == Counter(brute_manifest(rows, tampered))
    assert {r.doc_id for r in got if not r.verified} == tampered


def test_manifest_of_few_rows(spark):
    one = [(1, "a", "en", "s", 1, "k", "t", 1)]
    assert [tuple(r) for r in manifest.verify_rows(spark.createDataFrame(one, SCHEMA)).collect()] == list(brute_manifest(one, ()))
    assert not manifest.verify_rows(spark.createDataFrame([], SCHEMA)).collect()


def test_transducer_is_minimal_and_ordered():
    terms = sorted({w.encode() for w in ("tap", "taps", "top", "tops", "a", "é", "éa", "stop", "stops")})
    built = transducer.build_transducer(terms)
    data, ends = np.frombuffer(b"".join(terms), np.uint8), np.cumsum([len(t) for t in terms])
    assert built.ordinals(data, ends - [len(t) for t in terms], ends).tolist() == list(range(len(terms)))
    assert [built.term(i) for i in range(len(terms))] == terms
    other = np.frombuffer(b"ta tapsx b", np.uint8)
    assert built.ordinals(other, np.array([0, 3, 9]), np.array([2, 8, 10])).tolist() == [-1] * 3
    # Two states are the same exactly if the same endings follow them.
    endings = {frozenset(t[len(p) :] for t in terms if t.startswith(p)) for t in terms for p in (t[:i] for i in range(len(t) + 1))}
    assert len({*(built.arcs >> 8), *(built.targets >> 1)}) == len(endings)


def brute_divergence(rows, least, top):
    words = lambda t: re.findall("[^\x00-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        documents[lang or ""].update(set(words(text)))
        counts[lang or "", source or ""].update(words(text))
    for lang, found in documents.items():
        kept = [w for w, n in found.items() if n >= least]
        share = lambda c: {w: 1 + 10**9 * (c[w] + 1) // (sum(c[k] for k in kept) + len(kept)) for w in kept}
        own = {s: c for (other, s), c in counts.items() if other == lang}
        p, q = {s: share(c) for s, c in own.items()}, share(sum(own.values(), Counter()))
        far = lambda a, b, over: sum((a[w] - b[w]) ** 2 // b[w] for w in over)
        for s in own:
            pairs = sorted((-far(p[s], p[o], kept), o.encode(), o) for o in own if o != s)
            terms = sorted((-far(p[s], q, [w]), w.encode(), w) for w in kept if own[s][w] and p[s][w] > q[w])[:top]
            for part, ranked in (("pair", pairs), ("term", terms)):
                yield from ((lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(ranked, 1))


def test_divergence_of_sources(spark):
    # Made up: words of three sources, a source without words, one language without kept terms, NULLs.
    rng = np.random.default_rng(2)
    texts = [" ".join(f"{'ABÉ'[i % 3]}{'xyz'[n % 3]}{'q' * (n // 3)}" for n in rng.integers(0, 60, 30)) for i in range(90)]
    rows = [(i, t, "en" if i % 4 else "fr", f"s{i % 3}", 1, "k", "t", 1) for i, t in enumerate(texts)]
    rows += [(100, None, "en", "mute", 1, "k", "t", 1), (101, "x y", None, None, 1, "k", "t", 1), (101, "x y", None, "s", 1, "k", "t", 1)] * 2
    rows += [(102, "123", "xx", "a", 1, "k", "t", 1), (103, "once", "xx", "b", 1, "k", "t", 1)]
    got = divergence.audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert Counter(map(tuple, got)) == Counter(brute_divergence(rows, divergence.MIN_DOCUMENTS, divergence.TOP_TERMS))
    assert not divergence.audit_sources(spark.createDataFrame([], SCHEMA)).collect()


def test_shares_do_not_overflow():
    counts, whole = np.array([0, 7 * 10**12, 9 * 10**14 - 1]), 9 * 10**14
    assert divergence.shares(counts, whole).tolist() == [1 + 10**9 * (int(c) + 1) // whole for c in counts]


@pytest.fixture(scope="module")
def spoken(spark):
    # Made up: two languages of different letters, a hot key, and texts without letters.
    rng = np.random.default_rng(4)
    text = lambda letters: " ".join("".join(rng.choice(list(letters), 5)) for _ in range(12))
    rows = [(i, text("abcdeé" if i % 3 else "abxyzß"), "one" if i % 3 else "two", "s", 1, "k", "t", 1) for i in range(400)]
    rows += [(None, text("abcdeé"), "two", "s", 1, "k", "t", 1)] * 5
    rows += [(500, None, "one", "s", 1, "k", "t", 1), (501, "12 — 3!", "two", "s", 1, "k", "t", 1), (502, "", None, "s", 1, "k", "t", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_languages_of_held_out_texts(spark, spoken):
    model = language_id.train_language_model(spoken.filter(~language_id.held_out(F.col("doc_id"))))
    got = language_id.predict_languages(spoken, model).collect()
    assert len(got) == 408 and all(0 <= r.score <= 1 for r in got)
    unseen = [r for r in got if r.doc_id is not None and r.doc_id < 400 and zlib.crc32(str(r.doc_id).encode()) % 3 == 1]
    assert unseen and all(r.lang_pred == ("one" if r.doc_id % 3 else "two") for r in unseen)
    assert {(r.lang_pred, r.score) for r in got if (r.doc_id or 0) >= 500} == {("und", 0.0)}


def test_languages_without_anything_to_learn(spark, spoken):
    for rows in (spoken.limit(0), spoken.withColumn("lang", F.lit(None).cast("string")), spoken.filter("doc_id = 501")):
        model = language_id.train_language_model(rows)
        assert model is None and {r.lang_pred for r in language_id.predict_languages(spoken, model).collect()} == {"und"}
    assert not language_id.predict_languages(spoken.limit(0), None).collect()


def test_kernel_of_presence():
    import pyarrow as pa

    table = language_id.RunTable(np.array([ord("a") | 1 << 32, ord("b") | 1 << 32, ord("a") << 8 | ord("b") | 2 << 32], np.uint64))
    got = table.matrix(pa.array(["AB ab", "b", "zz", None, "a" * 3_000_000 + "b"]))
    assert np.allclose(got**2, [[1 / 3] * 3, [0, 1, 0], [0] * 3, [0] * 3, [1 / 3] * 3])
