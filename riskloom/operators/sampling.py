"""Repeatable sampling: stratified train/test split, fixed-size samples, class weights.

Rows are ordered by a seeded hash of their key (ties broken by the key), so the
result does not depend on row order or partitioning. Ranks come from bucketed
running counts, not a global window, so no task ever holds a whole class.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import uniform_hash
from riskloom.operators.ordered import row_ranks


def train_quotas(class_counts: dict[int, int], test: float = 0.2) -> dict[int, int]:
    """Train rows per class for a test share; test size = ceil(test * n).

    Each class gets floor(n_c * m / n) train rows; the leftover rows go one each
    to the classes with the largest fractional parts, ties to the larger class,
    then to the smaller label.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    frac = Fraction(str(test))
    test_n = math.ceil(n * frac)
    m = n - test_n
    base = {c: (k * m) // n for c, k in class_counts.items()}
    rema = {c: (k * m) % n for c, k in class_counts.items()}
    left = m - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-rema[c], -class_counts[c], c))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, key: str, label: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """(key, label, split) with split 'train' or 'test', class shares preserved."""
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    quotas = train_quotas(counts, test)
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota)
    staged = df.select(key, label, uniform_hash(key, f"split:{seed}").alias("_u"))
    ranked = row_ranks(staged, ["_u", key], [label])
    return ranked.select(key, label, F.when(F.col("rank0") < quota, "train").otherwise("test").alias("split"))


def sample_rows(df: DataFrame, key: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) distinct rows, drawn without replacement by a seeded key hash."""
    staged = df.withColumn("_u", uniform_hash(key, f"sample:{seed}"))
    return staged.orderBy("_u", key).limit(n).drop("_u")


def class_weights(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """(label, rows, balanced_weight, positive_weight) from class counts."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # One row per class, so the totals are windows over a tiny table.
    every = Window.partitionBy()
    tot = counts.select(
        "*",
        F.sum("rows").over(every).alias("_n"),
        F.sum(F.when(F.col(label) == 0, F.col("rows"))).over(every).alias("_neg"),
        F.sum(F.when(F.col(label) == 1, F.col("rows"))).over(every).alias("_pos"),
    )
    return tot.select(
        F.col(label).cast("int").alias(label),
        "rows",
        (F.col("_n") / (F.lit(2) * F.col("rows"))).alias("balanced_weight"),
        F.when(F.col(label) == 1, F.try_divide(F.col("_neg").cast("double"), F.col("_pos"))).otherwise(F.lit(1.0)).alias(
            "positive_weight"
        ),
    )
