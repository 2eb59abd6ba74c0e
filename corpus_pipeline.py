"""The corpus pipeline: from raw documents to token ids of clean, distinct texts.

Every stage takes the documents that the stage before it kept. All stages but
the last return the columns of ``documents``; the last one returns token ids.
Rows are judged one by one: those that share a ``doc_id``, or have none, are
told apart by a 64-bit hash of all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm import bpe, decontamination, line_dedup, simhash, toxicity
from riskloom.llm.staging import read_documents, read_text_table, stage
from riskloom.llm.vocabulary import tokenizer_text


def _named(docs: DataFrame) -> DataFrame:
    """The rows as ``document``, with the hash ``row``; hashing skips NULLs, so their places count too."""
    return docs.select(F.struct("*").alias("document"), F.xxhash64("*", *[docs[c].isNull() for c in docs.columns]).alias("row"))


def _texts(rows: DataFrame) -> DataFrame:
    """The texts of named rows, with the row hash as their key."""
    return rows.select(F.col("row").alias("doc_id"), "document.text")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    return rows.join(rejected.select(F.col("doc_id").alias("row")), "row", "left_anti").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    rows = _named(docs)
    judged = toxicity.judge_toxicity(_texts(rows), read_text_table(spark, data_dir, "labels"), docs)
    return _without(rows, judged.filter("predicted = 1"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines out that recur across documents; every document stays."""
    kept = line_dedup.drop_frequent_lines(docs)
    changed = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    return kept.select(*[changed[c].alias(c) if c in changed else F.col(f"document.{c}") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of the lowest ``doc_id`` of every near-duplicate group."""
    rows = _named(docs)
    groups = simhash.group_near_duplicates(_texts(rows)).withColumnRenamed("doc_id", "row")
    members = groups.join(rows.select("row", "document.doc_id"), "row")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = members.groupBy("component_id").agg(F.min(order).alias("first")).select("first.row")
    copy = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    return rows.join(first, "row", "left_semi").withColumn("copy", copy).filter("copy = 1").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    rows = _named(docs)
    judged = decontamination.judge_documents(_texts(rows), read_text_table(spark, data_dir, "benchmark"))
    return _without(rows, judged.filter("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of what is left, with digests of the ids and of the text decoded from them."""
    encoded = bpe.encode_texts(docs, tokenizer_text(bpe.BYTE_LEVEL_FILE))
    return bpe.digest_encoded(encoded, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing what each one keeps."""
    docs = read_documents(spark, data_dir)
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
