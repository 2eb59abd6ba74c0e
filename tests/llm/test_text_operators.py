"""Text operators against brute force on small made-up rows: NULLs, empty texts, repeats, ties, clashing columns."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm import bpe, chat, decontamination, hidden_markov, line_dedup, merkle, simhash, substring_dedup, token_shards, toxicity
from riskloom.llm.vocabulary import load_tokenizer, tokenizer_text

# Made up: repeated passages, control strings and odd characters.
LONG = " ".join(f"w{i}" for i in range(130))
TEXTS = [
    None, "", " \n\t", "Menu\nThe cat's here", "menu \n" + LONG, "x " + LONG + " y", "Intro " + " ".join(f"w{i}" for i in range(20, 75)),
    "a a a " * 40, "a a a " * 40, "日本語 text with <|endoftext|> inside  it", "MENU\nlast one\n\n", "the cat's here", LONG, LONG,
]
SCHEMA = "doc_id long, text string, key string, score double, hashes int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 0.5, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    word_file, byte_file = (tokenizer_text(n) for n in (token_shards.WORD_FILE, bpe.BYTE_LEVEL_FILE))
    assert not bpe.encode_texts(none, byte_file).collect()
    assert not token_shards.read_shards(token_shards.write_shards(none, word_file)).collect()
    assert not simhash.group_near_duplicates(none).collect()
    assert not substring_dedup.remove_repeated_passages(none).collect()
    assert not line_dedup.drop_frequent_lines(none).collect()
    assert not hidden_markov.score_texts(none).collect()


def test_bpe_round_trip_equals_tokenizer(docs):
    text = tokenizer_text(bpe.BYTE_LEVEL_FILE)
    for i, row in by_id(bpe.encode_texts(docs, text)).items():
        assert np.frombuffer(row.ids, "<u4").tolist() == load_tokenizer(text).encode(TEXTS[i] or "", add_special_tokens=False).ids
        assert row.decoded == (TEXTS[i] or "")


def test_token_shards_give_back_every_key(docs):
    text = tokenizer_text(token_shards.WORD_FILE)
    shards, start = token_shards.write_shards(docs, text), 0
    got = by_id(token_shards.read_shards(shards), "key")
    for i, t in enumerate(TEXTS):
        ids = load_tokenizer(text).encode(t or "", add_special_tokens=False).ids + [token_shards.END_ID]
        assert (got[i].start, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert {r.key for r in token_shards.read_shards(shards, [3, 5, 999]).collect()} == {3, 5}


def test_perfect_index_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(-(2**60), 2**60, 3000))
    index = token_shards.build_index(keys, np.arange(len(keys)))
    assert len(index.entries) == len(keys) and (index.lookup(keys) == np.arange(len(keys))).all()
    assert (index.lookup(keys + 1) >= 0).mean() < 0.01


def test_frequent_lines_go(docs):
    lines = {i: (t or "").split("\n") for i, t in enumerate(TEXTS)}
    counts = Counter(k for own in lines.values() for k in {x.strip(" \t\r\x0b\x0c").lower() for x in own} - {""})
    for row in line_dedup.drop_frequent_lines(docs, min_documents=3).collect():
        kept = [x for x in lines[row.document.doc_id] if counts[x.strip(" \t\r\x0b\x0c").lower()] < 3]
        assert row.kept == "\n".join(kept) and row.document.key == "clash"


def test_simhash_groups(docs):
    prints = {}
    for i, t in enumerate(TEXTS):
        own = words((t or "").lower() if (t or "").isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), t))
        hashes = [xxhash.xxh64_intdigest(" ".join(own[k : k + 3]), 42) for k in range(max(1, len(own) - 2))] if own else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    for i, row in by_id(simhash.group_near_duplicates(docs)).items():
        assert (row.fingerprint % (1 << 64), row.component_id) == (prints[i], group[i])


def test_repeated_passages_go(docs):
    seen = {}
    got = by_id(substring_dedup.remove_repeated_passages(docs))
    for i, t in enumerate(TEXTS):
        own, gone = words(t), set()
        for k in range(len(own) - 49):
            if seen.setdefault(tuple(own[k : k + 50]), i) < i:
                gone |= set(range(k, k + 50))
        assert (got[i].n_words, got[i].n_removed) == (len(own), len(gone))
        assert got[i].kept == " ".join(w for k, w in enumerate(own) if k not in gone)


def test_phrase_and_proximity_search(spark, docs):
    items = spark.createDataFrame([(1, "W30 w31 w32"), (2, "cat s here"), (3, None), (4, "w10 w12 w13")], "item_id long, text string")
    index = decontamination.build_positional_index(docs)
    exact = by_id(decontamination.search_items(index, items), "key")
    assert set(exact[4]["items"]) == {1} and exact[4].n_hit == 3 and set(exact[3]["items"]) == {2} and exact[0].n_words == 0
    assert set(by_id(decontamination.search_items(index, items, slop=1), "key")[4]["items"]) == {1, 4}


def test_phrase_search_reports_repeated_rows_each(spark):
    twice = spark.createDataFrame([(1, "a b c"), (1, "a b c")], "doc_id long, text string").repartition(2)
    items = spark.createDataFrame([(7, "b c")], "item_id long, text string")
    found = decontamination.search_items(decontamination.build_positional_index(twice), items).collect()
    assert [(r.key, r.n_hit, r["items"]) for r in found] == [(1, 2, [7])] * 2


def test_merkle_fingerprints(docs):
    trees = merkle.add_fingerprint(merkle.add_fingerprint(docs, "text"), "key", "other_")
    changed = F.concat(merkle.changed_leaves("", "other_"), merkle.changed_leaves("other_", ""))
    rows = trees.withColumn("changed", changed).collect()
    texts = {}
    for row in rows:
        texts.setdefault(row.fingerprint, set()).add(row.text or "")
        assert row.changed or row.text == row.key
    assert all(len(t) == 1 for t in texts.values()) and len(texts) == len({t or "" for t in TEXTS})


def test_merkle_trees_locate_an_inserted_line(spark):
    # Made-up lines; one more is put in after the twentieth.
    lines = [f"line {i} of the text\n" for i in range(200)]
    pair = spark.createDataFrame([("".join(lines), "".join([*lines[:20], "new\n", *lines[20:]]))], "old string, new string")
    trees = merkle.add_fingerprint(merkle.add_fingerprint(pair, "old", "old_"), "new", "new_")
    found = trees.select(merkle.changed_leaves("new_", "old_").alias("added"), merkle.changed_leaves("old_", "new_").alias("lost"), "new_sections", "old_sections").first()
    assert (found.added, found.lost) == ([20], []) and len(set(found.new_sections) - set(found.old_sections)) == 1


def test_merkle_likeness_weighs_all_parts_alike(spark):
    # Made-up text of 64 different pieces; a quarter is replaced at either end.
    pieces = [f"{i:032d}" for i in range(64)]
    other = "".join(f"{i:032d}" for i in range(100, 116))
    frame = spark.createDataFrame([("".join(pieces), "".join(pieces[:48]) + other, other + "".join(pieces[16:]))], "text string, edited string, following string")
    row = merkle.compare_versions(frame, "text", "edited", "following").first()
    assert row.near_edited == row.near_next == 0.75


def test_rows_that_differ_in_the_place_of_a_null_keep_their_own_lines(spark):
    rows = spark.createDataFrame([(None, "menu", None), (None, None, "menu"), (1, "menu", "x")], "doc_id long, text string, source string")
    kept = {(r.document.text, r.document.source): (r.kept, r.n_dropped) for r in line_dedup.drop_frequent_lines(rows, min_documents=2).collect()}
    assert kept == {("menu", None): ("", 1), (None, "menu"): ("", 0), ("menu", "x"): ("", 1)}


def test_chat_round_trip(spark):
    # Made-up turns that hold the template's own marks.
    turns = [(1, 0, "user", "a </turn>\n<turn user> \\b"), (1, 1, "assistant", "\\l <b>"), (1, 2, "assistant", None), (1, 3, "user", "bye"), (2, 0, None, "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = by_id(chat.digest_conversations(chat.format_conversations(frame)), "conv_id")
    whole = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in turns if c == 1)
    assert got[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest() and got[1].n_turns == 4
    assert (got[1].loss_chars, got[1].loss_sha256) == (6, hashlib.sha256(b"\\l <b>").hexdigest()) and got[2].loss_chars == 0


def test_toxicity_on_held_out_rows(spark):
    # Made-up labels: texts with the word "vile" count as toxic.
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(f"t{n}" for n in rng.integers(0, 50, 20)) + (" vile" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    judged = toxicity.judge_toxicity(frame.drop("toxic"), frame.select("doc_id", "toxic")).filter("held_out").collect()
    assert judged and all(r.predicted == (r.doc_id % 4 == 0) for r in judged)
    assert all((zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in judged)


def test_no_text_is_toxic_without_usable_labels(spark, docs, tmp_path):
    # Made-up labels: none, of NULL, in the held-out fold, and of a key without a text.
    unseen = next(i for i in range(len(TEXTS)) if zlib.crc32(str(i).encode()) % 5 == 0)
    for n, labels in enumerate([[], [(3, None)], [(unseen, 1)], [(999, 1)]]):
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{n}/labels.parquet")
        assert corpus_pipeline.drop_toxic(spark, docs, f"{tmp_path}/{n}").count() == len(TEXTS)


def test_pipeline_judges_rows_with_shared_or_missing_ids(spark, tmp_path):
    # Made-up texts and labels: texts with the word "vile" count as toxic.
    rng = np.random.default_rng(3)
    texts = [" ".join(f"t{n}" for n in rng.integers(0, 50, 20)) for _ in range(600)]
    unseen = next(i for i in range(1, 600, 4) if zlib.crc32(str(i).encode()) % 5 == 0)
    rows = [(i, t + " vile" * (i % 4 == 0)) for i, t in enumerate(texts)] + [(unseen, texts[0] + " vile"), (None, texts[1] + " vile")]
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, LONG)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_toxic(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    assert sorted(map(tuple, kept)) == [(i, t) for i, t in enumerate(texts) if i % 4]

    rows = [(None, texts[0]), (5, texts[0]), (5, texts[0]), (5, texts[1]), (4, texts[2]), (None, texts[3]), (None, texts[3])]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    assert Counter(map(tuple, kept)) == Counter([(5, texts[0]), (5, texts[1]), (4, texts[2]), (None, texts[3])])

    rows = [(5, LONG), (5, texts[1]), (None, LONG), (None, texts[2])]
    kept = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    assert Counter(map(tuple, kept)) == Counter([(5, texts[1]), (None, texts[2])])


def test_language_model_is_exact_and_beats_unigrams(spark):
    # Made-up texts in two vocabularies.
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{n}" for n in rng.integers(0, 30, 60))) for i in range(300)]
    scored = hidden_markov.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).filter("held_out")
    gain = scored.agg(F.sum("score") - F.sum("base_score")).first()[0]
    assert gain > 0
    model = hidden_markov.initial_model(np.full(hidden_markov.END + 1, 1 / (hidden_markov.END + 1)))
    state = model.start * model.emissions[5]
    for symbol in (7, hidden_markov.END):
        state = state @ model.transitions * model.emissions[symbol]
    got = hidden_markov.log_likelihoods(model, np.array([5, 7, hidden_markov.END]), np.array([0, 3]))
    assert np.isclose(got[0], np.log10(state.sum()))


def test_language_model_scores_repeated_rows_each(spark):
    twice = spark.createDataFrame([(1, "a b c"), (1, "a b c")], "doc_id long, text string").repartition(2)
    assert [(r.doc_id, r.n_tokens) for r in hidden_markov.score_texts(twice).collect()] == [(1, 4)] * 2


def test_language_model_learns_from_texts_without_a_key(spark):
    rows = spark.createDataFrame([(None, "a b c"), (1, "a b")], "doc_id long, text string")
    got = by_id(hidden_markov.score_texts(rows))
    assert (got[None].n_tokens, got[None].held_out, got[None].n_known) == (4, False, 4) and got[1].n_tokens == 3
