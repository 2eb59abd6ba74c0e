"""Dropping lines that recur across many documents (menus, notices, licences).

Lines are compared by key: white space stripped at both ends, A-Z lower-cased.
Keys travel as two 64-bit hashes. The documents of each key are counted, the
places of frequent keys are gathered per document, and the other lines are put
together again by position.

Edge cases: a NULL or empty text is one empty line; empty lines always stay;
each row counts as a document, repeated ones too; NULL keys and an empty table
pass through; all other columns are kept, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.staging import read_documents, stage

MIN_DOCUMENTS = 10
MIN_CHARS = 1
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def _key_hash(key: Column) -> Column:
    """Two hashes of a line's key; NULL for keys that are too short to count."""
    return F.when(F.char_length(key) >= MIN_CHARS, F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")))


def drop_frequent_lines(docs: DataFrame, text: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Return ``document`` (the row as it came), its new text ``kept``, ``n_lines`` and ``n_dropped``."""
    columns = [docs[c] for c in docs.columns]
    values = [*columns, *[c.isNull() for c in columns]]  # hashing skips NULLs, so their places count too
    name = F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))
    rows = docs.select(F.struct(*columns).alias("document"), docs[text].alias("text"), name.alias("name"))
    keys = F.transform(lines_of(F.col("text")), _line_key)
    hashed = stage(rows.select("name", F.transform(keys, _key_hash).alias("hashes")), "line-hashes")
    frequent = (
        hashed.select(F.explode(F.array_distinct("hashes")).alias("hash"))
        .filter("hash IS NOT NULL")
        .groupBy("hash")
        .agg(F.count("*").alias("documents"))
        .filter(F.col("documents") >= min_documents)
        .select("hash")
    )
    places = hashed.select("name", F.posexplode("hashes").alias("place", "hash"))
    dropped = places.join(stage(frequent, "frequent-lines"), "hash", "left_semi").groupBy("name").agg(F.collect_set("place").alias("dropped"))
    lines = lines_of(F.col("text"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", F.array().cast("array<int>")))
    return (
        rows.join(dropped, "name", "left")
        .withColumn("lines", lines)
        .select(
            "document",
            F.array_join(F.transform(left, lambda at: F.get("lines", at)), "\n").alias("kept"),
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )


def dedup_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without their frequent lines: line counts and a digest of what stays."""
    return drop_frequent_lines(read_documents(spark, data_dir)).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )
