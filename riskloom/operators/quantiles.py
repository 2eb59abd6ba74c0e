"""Exact quantiles and modes that never gather a whole column on one task.

Spark's exact ``percentile``/``median`` aggregates merge every distinct value of
a group into one buffer on one task. Here a wanted rank is found by radix
selection instead: values are mapped to integers in the same order, and three
aggregations count them by their leading 22, 43 and 64 bits, each only among the
values that share the bits found so far. Whatever the size of a group, each step
orders at most 2^22 counts for a rank, and the result is exact.

A mode is ``min(struct(-count, value))`` over per-value counts, an ordinary
partial aggregate: the most frequent value, the smallest on a tie.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from math import ceil, floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ACCURACY = 10_000
SHIFTS = (42, 21, 0)


def to_long(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = (),
    name_col: str = "column_name",
    value_col: str = "value",
    dtype: str = "double",
) -> DataFrame:
    """Unpivot ``cols`` (cast to ``dtype``) into (keys..., name, value), NULL values dropped."""
    keys = list(keys)
    sel = df.select(*[F.col(k) for k in keys], *[F.col(c).cast(dtype).alias(c) for c in cols])
    long = sel.unpivot(keys, list(cols), name_col, value_col)
    return long.where(F.col(value_col).isNotNull())


def ordered_integer(x: Column) -> Column:
    """A double as a bigint that sorts like it: its bits, with the sign put in front.

    Spark has no function for the bits of a double; dividing by powers of two is exact.
    """
    size = F.abs(x)
    guess = F.floor(F.log2(size))
    power = lambda e: F.pow(F.lit(2.0), e)
    exponent = F.when(size < power(guess), guess - 1).when(size >= power(guess + 1), guess + 1).otherwise(guess)
    fraction = ((size / power(exponent) - 1) * 2.0**52).cast("long")
    bits = (
        F.when(size < 2.0**-1022, (size * 2.0**537 * 2.0**537).cast("long"))
        .when(size == float("inf"), F.lit(0x7FF << 52))
        .otherwise((exponent + 1023) * F.lit(1 << 52) + fraction)
    )
    return F.when(x < 0, -bits).otherwise(bits)


def from_ordered_integer(key: int) -> float:
    size = struct.unpack("<d", struct.pack("<q", abs(key)))[0]
    return -size if key < 0 else size


def exact_quantiles(long_df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], name: str = "quantile") -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per group.

    Returns (keys..., p, n, <name>): the p-quantile lies at 0-based position
    p * (n - 1) of the sorted non-NULL values; the median of an even count is the
    mean of the two middle values. Groups without values are absent. The ranks
    searched for, two for each group and quantile, are held by the driver.
    """
    spark, keys, probs = long_df.sparkSession, list(keys), sorted({float(p) for p in probs})
    values = long_df.where(F.col(value).isNotNull()).select(*keys, ordered_integer(F.col(value).cast("double")).alias("_key"))
    sizes: dict[tuple, int] = {}
    # By group and leading bits: the ranks searched for among the values with these bits, and in the whole group.
    searched: dict[tuple, dict[int, int]] = {}
    marks: dict[tuple, int] = {}
    for step, shift in enumerate(SHIFTS):
        among = values.withColumn("_found", F.shiftright("_key", SHIFTS[step - 1]) if step else F.lit(0))
        if step:
            pairs = sorted({(marks[at], rank) for at, ranks in searched.items() for rank in ranks})
            wanted = F.broadcast(spark.sql("VALUES " + ", ".join(f"({m}L, {r}L)" for m, r in pairs)).toDF("_mark", "_rank"))
            marked = F.xxhash64(*keys, "_found") == F.col("_mark")
            among = among.join(wanted, marked, "left_semi")
        group = Window.partitionBy(*keys, "_found")
        upto = F.sum("_count").over(group.orderBy("_next").rowsBetween(Window.unboundedPreceding, 0))
        counts = among.groupBy(*keys, "_found", F.shiftright("_key", shift).alias("_next")).agg(F.count(F.lit(1)).alias("_count"))
        counts = counts.select("*", (upto - F.col("_count")).alias("_before"), F.sum("_count").over(group).alias("_n"))
        if step:
            hits = counts.join(wanted, marked)
        else:
            ends = [f(F.lit(p) * (F.col("_n") - 1)) for p in probs for f in (F.floor, F.ceil)]
            hits = counts.withColumn("_rank", F.explode(F.array_distinct(F.array(*ends))))
        hits = hits.where((F.col("_before") <= F.col("_rank")) & (F.col("_rank") < F.col("_before") + F.col("_count")))
        deeper: dict[tuple, dict[int, int]] = {}
        for row in hits.select("_found", "_next", "_rank", "_before", "_n", F.xxhash64(*keys, "_next").alias("_mark"), *keys).collect():
            own, rank = tuple(row[6:]), row["_rank"]
            sizes.setdefault(own, row["_n"])
            whole = searched.get((own, row["_found"]), {}).get(rank) if step else rank
            if whole is not None:
                deeper.setdefault((own, row["_next"]), {})[rank - row["_before"]] = whole
                marks[own, row["_next"]] = row["_mark"]
        searched = deeper
        if not searched:
            break
    at = {(own, whole): from_ordered_integer(key) for (own, key), ranks in searched.items() for whole in ranks.values()}
    fields = [long_df.schema[k] for k in keys]
    out = T.StructType([*fields, T.StructField("p", T.DoubleType()), T.StructField("n", T.LongType()), T.StructField(name, T.DoubleType())])
    places = [(own, p, n, p * (n - 1)) for own, n in sizes.items() for p in probs]
    return spark.createDataFrame([(*own, p, n, _between(at[own, floor(x)], at[own, ceil(x)], x % 1)) for own, p, n, x in places], out)


def _between(low: float, high: float, fraction: float) -> float:
    if fraction == 0 or low == high:
        return low
    return (low + high) / 2 if fraction == 0.5 else low + (high - low) * fraction


def exact_medians(long_df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count)."""
    q = exact_quantiles(long_df, keys, value, [0.5], name=name)
    return q.drop("p")


def modes(long_df: DataFrame, keys: Sequence[str], value: str, name: str = "mode") -> DataFrame:
    """Most frequent non-NULL value per group; the smallest value wins a tie."""
    keys = list(keys)
    counts = long_df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    best = counts.groupBy(*keys).agg(
        F.min(F.struct((-F.col("_c")).alias("negc"), F.col(value).alias("v"))).alias("_m")
    )
    return best.select(*keys, F.col("_m.v").alias(name), (-F.col("_m.negc")).alias(f"{name}_count"))


def approx_quantiles(
    df: DataFrame,
    columns: dict[str, Column] | Sequence[str],
    probabilities: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Sketch quantiles of several columns in one pass: (column_name, p, value, n).

    Each value is an actual value of its column whose rank is within
    ``n / accuracy`` of ``p * n`` (Greenwald-Khanna sketches, merged map-side,
    so the aggregation shuffles one small buffer per partition and column).
    ``n`` counts the non-NULL values exactly; a column without any gives NULL.
    """
    cols = dict(columns) if isinstance(columns, dict) else {c: F.col(c) for c in columns}
    probs = [float(p) for p in probabilities]
    parts = []
    for i, (name, expr) in enumerate(cols.items()):
        value = expr.cast("double")
        parts += [
            F.percentile_approx(value, probs, accuracy).alias(f"q{i}"),
            F.count(value).alias(f"n{i}"),
        ]
    wide = df.agg(*parts)
    rows = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"q{i}").alias("values"), F.col(f"n{i}").alias("n"))
        for i, name in enumerate(cols)
    ])
    long_df = wide.select(F.inline(rows))
    return long_df.select(
        "column_name",
        F.posexplode(F.coalesce("values", F.array_repeat(F.lit(None).cast("double"), len(probs)))).alias("i", "value"),
        "n",
    ).select(
        "column_name",
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
        "value",
        F.col("n").cast("bigint").alias("n"),
    )
