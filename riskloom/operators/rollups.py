"""Rollups that grow with their input instead of being rebuilt.

For every figure the parts that can be merged are stored: counts, sums and
extremes. New files are rolled up alone and merged with what is stored, so the
work of an update follows the new rows and the number of keys, not the history.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import workspace
from riskloom.sources.store import DONE_MARKER, data_files, list_children, path_exists, read_text, write_marker
from riskloom.sources.tables import read_files

# (output, function, input column); functions: count, sum (0 over no values), mean, min, max, nunique.
Specs = Sequence[tuple[str, str, str]]

PARTS = {"count": ("n",), "sum": ("sum",), "mean": ("sum", "n"), "min": ("min",), "max": ("max",), "nunique": ()}
OF_ROWS = {"n": F.count, "sum": F.sum, "min": F.min, "max": F.max}
OF_PARTS = OF_ROWS | {"n": F.sum}


def grain(key: str, specs: Specs) -> list[str]:
    """The columns that stored parts are grouped by: values counted once need a row each."""
    return [key, *sorted({c for _, fn, c in specs if fn == "nunique"})]


def partial_rollup(rows: DataFrame, key: str, specs: Specs) -> DataFrame:
    """The mergeable parts of every figure, for rows with a key."""
    parts = [OF_ROWS[p](c).alias(f"{out}__{p}") for out, fn, c in specs for p in PARTS[fn]]
    return rows.where(F.col(key).isNotNull()).groupBy(*grain(key, specs)).agg(F.count(F.lit(1)).alias("rows"), *parts)


def merge_rollups(parts: DataFrame, key: str, specs: Specs) -> DataFrame:
    """Parts of several inputs, put together with ``unionByName``, as parts of them all."""
    merged = [OF_PARTS[p](f"{out}__{p}").alias(f"{out}__{p}") for out, fn, _ in specs for p in PARTS[fn]]
    return parts.groupBy(*grain(key, specs)).agg(F.sum("rows").alias("rows"), *merged)


def finish_rollup(parts: DataFrame, key: str, specs: Specs) -> DataFrame:
    """One row per key with the figures themselves; NULL inputs are skipped."""
    figures = []
    for out, fn, c in specs:
        part = {p: OF_PARTS[p](f"{out}__{p}") for p in PARTS[fn]}
        if fn == "nunique":
            figure = F.count_distinct(c)
        elif fn == "mean":
            figure = F.try_divide(part["sum"].cast("double"), part["n"])
        else:
            figure = next(iter(part.values()))
        figures.append((F.coalesce(figure, F.lit(0)) if fn in ("count", "sum") else figure).alias(out))
    return parts.groupBy(key).agg(*figures)


def grown_rollup(
    spark: SparkSession, path: str, name: str, key: str, specs: Specs, prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """The rollup of a Parquet table, reading only files that no earlier run has counted.

    Stored parts are used if all their files are still there unchanged; after a
    file was changed or removed, everything is counted again.
    """
    files = data_files(spark, path)
    base = f"{workspace(spark)}/tables/{name}"
    counted, stored = {}, None
    for version in list_children(spark, base):
        if path_exists(spark, f"{base}/{version}/{DONE_MARKER}"):
            known = json.loads(read_text(spark, f"{base}/{version}/{DONE_MARKER}"))
            if known["specs"] == json.dumps([key, specs]) and known["files"].items() <= files.items() and len(known["files"]) > len(counted):
                counted, stored = known["files"], f"{base}/{version}/parts"
    added = sorted(files.keys() - counted.keys())
    if added or not stored:
        parts = partial_rollup(prepare(read_files(spark, added)), key, specs)
        if stored:
            parts = merge_rollups(spark.read.parquet(stored).unionByName(parts), key, specs)
        folder = f"{base}/{uuid.uuid4().hex}"
        stored = f"{folder}/parts"
        parts.write.parquet(stored)
        write_marker(spark, folder, json.dumps({"specs": json.dumps([key, specs]), "files": files}))
    return finish_rollup(spark.read.parquet(stored), key, specs)
