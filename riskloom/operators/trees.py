"""Node tables of fitted MLlib boosted-tree models, and what is computed from them.

A saved ``GBTClassificationModel`` stores its trees as Parquet rows
(``treeID``, ``nodeData``) with node ids in pre-order. The model margin is the weighted sum of
leaf predictions and the default probability is sigmoid(2 * margin), so the
log-odds of a tree ensemble is 2 * margin. This module reads that layout in one
place (``node_table``) so the rest of the library depends only on a plain table
of (tree, node, split, children, value, cover, gain).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def node_table(spark: SparkSession, model_path: str) -> DataFrame:
    """(tree, id, value, cover, gain, left, right, feature, threshold, left_categories, num_categories)."""
    raw = spark.read.parquet(f"{model_path}/data")
    n = F.col("nodeData")
    return raw.select(
        F.col("treeID").alias("tree"),
        n["id"].alias("id"),
        n["prediction"].alias("value"),
        n["impurityStats"][0].alias("cover"),
        n["gain"].alias("gain"),
        n["leftChild"].alias("left"),
        n["rightChild"].alias("right"),
        n["split"]["featureIndex"].alias("feature"),
        F.when(n["split"]["numCategories"] < 0, F.get(n["split"]["leftCategoriesOrThreshold"], 0)).alias("threshold"),
        F.when(n["split"]["numCategories"] >= 0, n["split"]["leftCategoriesOrThreshold"]).alias("left_categories"),
        n["split"]["numCategories"].alias("num_categories"),
    )


def early_stop(aucs: list[tuple[int, float]], patience: int, max_rounds: int) -> tuple[int, int]:
    """(best, last): best round (earliest on ties) and the round at which training stops."""
    best, best_auc = 0, -np.inf
    last = 0
    for r, a in sorted(aucs):
        last = r
        a = -np.inf if a is None else a
        if a > best_auc:
            best, best_auc = r, a
        if r - best >= patience or r >= max_rounds:
            break
    return best, last


def tree_importance(nodes: DataFrame, feature_names: list[str], rounds: int | None = None) -> DataFrame:
    """(feature, gain, splits): total loss reduction (gain x cover) and split count; unused at 0."""
    spark = nodes.sparkSession
    inner = nodes.where(F.col("left") >= 0)
    if rounds is not None:
        inner = inner.where(F.col("tree") < rounds)
    per = inner.groupBy("feature").agg(
        F.sum(F.col("gain") * F.col("cover")).alias("gain"), F.count(F.lit(1)).alias("splits")
    )
    names = spark.createDataFrame(list(enumerate(feature_names)), "feature int, name string")
    return names.join(per, "feature", "left").select(
        F.col("name").alias("feature"),
        F.coalesce(F.col("gain"), F.lit(0.0)).alias("gain"),
        F.coalesce(F.col("splits"), F.lit(0)).cast("long").alias("splits"),
    )


@dataclass
class TreeArrays:
    """Flat NumPy view of an ensemble, for evaluation and attributions inside tasks."""

    weights: np.ndarray
    trees: list[dict]


def tree_arrays(nodes: DataFrame, weights: list[float], rounds: int) -> TreeArrays:
    """Collect the first ``rounds`` trees (bounded by model size, not data size)."""
    pdf = nodes.where(F.col("tree") < rounds).toPandas().sort_values(["tree", "id"])
    trees = []
    for t, g in pdf.groupby("tree", sort=True):
        g = g.set_index("id").sort_index()
        ids = g.index.to_numpy()
        pos = {int(i): k for k, i in enumerate(ids)}
        trees.append({
            "left": np.array([pos.get(int(x), -1) if x >= 0 else -1 for x in g["left"]]),
            "right": np.array([pos.get(int(x), -1) if x >= 0 else -1 for x in g["right"]]),
            "feature": g["feature"].fillna(-1).astype(int).to_numpy(),
            "threshold": g["threshold"].astype(float).to_numpy(),
            "cats": [None if (c is None or (isinstance(c, float) and np.isnan(c))) else np.asarray(c, dtype=float)
                     for c in g["left_categories"]],
            "value": g["value"].astype(float).to_numpy(),
            "cover": g["cover"].astype(float).to_numpy(),
        })
    return TreeArrays(np.asarray(weights[:rounds], dtype=float), trees)
