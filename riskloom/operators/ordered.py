"""Running totals and ranks over a global order without a single-partition window.

A window ordered over a whole table runs on one task. Instead rows are cut into
range buckets on the leading order column (boundaries from a sketch, so buckets
hold similar numbers of rows), running totals are taken inside each bucket with
a window partitioned by bucket, and every bucket adds the total of the buckets
before it, computed on the small per-bucket table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return max(1, int(buckets))
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def with_buckets(df: DataFrame, order_col: str, buckets: int | None = None, relative_error: float = 0.001) -> DataFrame:
    """Adds ``_bucket``: a range bucket of ``order_col`` (NULLs go to the last bucket)."""
    b = _bucket_count(df, buckets)
    splits = [-math.inf, math.inf]
    if b > 1:
        qs = df.select(F.col(order_col).cast("double").alias("_o")).stat.approxQuantile(
            "_o", [i / b for i in range(1, b)], relative_error
        )
        inner = sorted({q for q in qs if q is not None and not math.isnan(q) and not math.isinf(q)})
        splits = [-math.inf, *inner, math.inf]
    staged = df.withColumn("_o", F.col(order_col).cast("double"))
    out = Bucketizer(splits=splits, inputCol="_o", outputCol="_bucket", handleInvalid="keep").transform(staged)
    return out.drop("_o")


def running_sums(
    df: DataFrame,
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
    buckets: int | None = None,
    prefix: str = "cum_",
    previous: Sequence[str] = (),
) -> DataFrame:
    """Adds ``cum_<c>``: inclusive running sum of c in ascending ``order_cols`` within partitions.

    For columns in ``previous`` (without NULLs) it also adds ``prev_<c>``: the
    value in the row before, NULL in the first row. The order should be total
    (break ties with a key) for row-exact results.
    """
    order_cols = list(order_cols)
    partition_cols = list(partition_cols)
    sum_cols = list(sum_cols)
    base_cols = df.columns
    b = with_buckets(df, order_cols[0], buckets)
    last = [F.max_by(c, F.struct(*order_cols)).alias(f"_l_{c}") for c in previous]
    totals = b.groupBy(*partition_cols, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols], *last)
    by_bucket = Window.partitionBy(*partition_cols).orderBy("_bucket")
    w_tot = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *partition_cols,
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{c}").over(w_tot), F.lit(0)).alias(f"_o_{c}") for c in sum_cols],
        *[F.lag(f"_l_{c}").over(by_bucket).alias(f"_b_{c}") for c in previous],
    )
    in_bucket = Window.partitionBy(*partition_cols, "_bucket").orderBy(*order_cols)
    w_in = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    inside = b.select(
        "*",
        *[F.sum(c).over(w_in).alias(f"_i_{c}") for c in sum_cols],
        *[F.lag(c).over(in_bucket).alias(f"_p_{c}") for c in previous],
    )
    joined = inside.join(offsets, [*partition_cols, "_bucket"])
    return joined.select(
        *[F.col(c) for c in base_cols],
        *[(F.col(f"_i_{c}") + F.col(f"_o_{c}")).alias(f"{prefix}{c}") for c in sum_cols],
        *[F.coalesce(f"_p_{c}", f"_b_{c}").alias(f"prev_{c}") for c in previous],
    )


def row_ranks(
    df: DataFrame,
    order_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
    buckets: int | None = None,
    name: str = "rank0",
) -> DataFrame:
    """Adds a 0-based row rank in ascending ``order_cols`` within partitions."""
    staged = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_sums(staged, order_cols, ["_one"], partition_cols, buckets, prefix="_cum")
    return ranked.withColumn(name, F.col("_cum_one") - 1).drop("_one", "_cum_one")
