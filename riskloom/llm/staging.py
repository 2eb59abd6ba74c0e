"""Reading the text tables and writing intermediate tables to the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.store import publish_table

CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "documents")


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block each finished query gives back the disk of its shuffle files."""
    before = spark.conf.get(CLEANUP_CONF, "false")
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP_CONF, before)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table below the shared folder and read it back.

    This cuts the lineage at a copy that survives lost executors.
    """
    spark = df.sparkSession
    with released_shuffles(spark):
        return publish_table(spark, df, f"llm/{name}")
