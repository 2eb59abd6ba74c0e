"""Reports over one-row-per-feature importance tables.

An importance table has one row per model feature, so it is bounded by the
model's width, not the data; the global windows here run over those few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import feature_family


def with_shares(imp: DataFrame, score: str = "gain") -> DataFrame:
    """Adds rank (largest score first, ties by name), share_pct and cumulative_pct."""
    w = Window.orderBy(F.col(score).desc(), F.col("feature"))
    total = F.sum(score).over(Window.partitionBy())
    ranked = imp.select("*", F.row_number().over(w).cast("int").alias("rank"),
                        (F.lit(100.0) * F.col(score) / total).alias("share_pct"))
    cum = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return ranked.withColumn("cumulative_pct", F.sum("share_pct").over(cum))


def features_needed(ranked: DataFrame, levels: Sequence[float] = (90.0, 95.0)) -> DataFrame:
    """(level_pct, features_needed): features whose running share stays within the level, plus one."""
    aggs = [F.count_if(F.col("cumulative_pct") <= F.lit(float(lv))).alias(f"_l{i}") for i, lv in enumerate(levels)]
    row = ranked.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(float(lv)).alias("level_pct"), (F.col(f"_l{i}") + 1).cast("int").alias("features_needed"))
        for i, lv in enumerate(levels)
    ])
    return row.select(F.inline(entries))


def annotate_importance(ranked: DataFrame, glossary: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` ranked features with their family and a description from ``glossary`` (feature, description).

    A feature without a description on file is described by its family. Names
    must match exactly. The glossary may be large: only its entries for the top
    ``k`` features, found by a semi join, are joined back.
    """
    top = ranked.where(F.col("rank") <= k)
    entries = glossary.join(F.broadcast(top.select("feature")), "feature", "left_semi").select("feature", "description")
    family = feature_family("feature")
    return top.join(entries, "feature", "left").select(
        "rank", "feature", "share_pct", family.alias("family"), F.coalesce("description", family).alias("description")
    )
