"""Profiling and data-quality operators.

Per-column statistics are computed in one aggregation (or one unpivot plus one
grouped aggregation) over all columns, never as a job per column; only results
sized by the column count reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.quantiles import exact_quantiles, to_long


def kind_of(dtype: T.DataType) -> str:
    if isinstance(dtype, T.NumericType):
        return "numeric"
    if isinstance(dtype, T.StringType):
        return "categorical"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "temporal"
    return "other"


def table_profile(df: DataFrame, name: str) -> DataFrame:
    """(table_name, column_name, position, data_type, kind, rows, non_null), one pass."""
    fields = df.schema.fields
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(kind_of(f.dataType)).alias("kind"),
            F.col(f"c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ])
    return one.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(entries)).select(
        "table_name", "column_name", "position", "data_type", "kind", "rows", "non_null"
    )


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per column."""
    long = to_long(df, cols)
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75])
    wide = q.groupBy("column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("quantile"))).alias("q25"),
        F.max(F.when(F.col("p") == 0.5, F.col("quantile"))).alias("q50"),
        F.max(F.when(F.col("p") == 0.75, F.col("quantile"))).alias("q75"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(basic, "column_name", "left").join(wide, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean", "std", "min", "q25", "q50", "q75", "max",
    )


def value_distribution(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, count, share, pct) per non-NULL value of each column."""
    long = to_long(df, cols, dtype="string")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name")
    return counts.select(
        "column_name", "value", "count",
        (F.col("count") / F.sum("count").over(w)).alias("share"),
    ).withColumn("pct", F.lit(100.0) * F.col("share"))


def class_balance(df: DataFrame, label: str = "TARGET") -> DataFrame:
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(label, "count", (F.col("count") / total).alias("share")).withColumn(
        "pct", F.lit(100.0) * F.col("share")
    )


def missing_summary(df: DataFrame) -> DataFrame:
    """(column_name, missing, missing_pct, rank) ranked by missing desc, name asc."""
    from riskloom.operators.clean import missing_table

    m = missing_table(df)
    w = Window.orderBy(F.col("missing").desc(), F.col("column_name"))
    return m.select(
        "column_name", "missing",
        (F.lit(100.0) * F.col("missing") / F.col("rows")).alias("missing_pct"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def missing_overview(df: DataFrame) -> DataFrame:
    """One row: column count, columns with gaps, cells, missing cells and missing-rate stats."""
    from riskloom.operators.clean import missing_table

    m = missing_table(df).withColumn("pct", F.lit(100.0) * F.col("missing") / F.col("rows"))
    return m.agg(
        F.count(F.lit(1)).cast("int").alias("columns"),
        F.count_if(F.col("missing") > 0).cast("int").alias("columns_with_missing"),
        (F.first("rows") * F.count(F.lit(1))).cast("long").alias("total_cells"),
        F.sum("missing").cast("long").alias("total_missing"),
        F.avg("pct").alias("mean_missing_pct"),
        F.median("pct").alias("median_missing_pct"),
        F.max("pct").alias("max_missing_pct"),
    )


def rate_by_segment(df: DataFrame, cols: Sequence[str], label: str = "TARGET", exclude: dict | None = None) -> DataFrame:
    """(segment_column, segment_value, applicants, defaults, default_rate_pct) per non-NULL value."""
    exclude = exclude or {}
    parts = []
    for c in cols:
        rows = df.where(F.col(c).isNotNull())
        for v in exclude.get(c, ()):
            rows = rows.where(F.col(c) != F.lit(v))
        parts.append(rows.groupBy(F.col(c).alias("segment_value")).agg(
            F.count(F.lit(1)).alias("applicants"), F.count_if(F.col(label) == 1).alias("defaults")
        ).select(F.lit(c).alias("segment_column"), "segment_value", "applicants", "defaults"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("default_rate_pct", F.lit(100.0) * F.col("defaults") / F.col("applicants"))


def bin_index(value, lo, hi, bins: int):
    """Equal-width bin of ``value`` on [lo, hi]: e_i <= v < e_(i+1), the maximum in the last bin.

    The first guess from the scaled offset is corrected against the edges
    e_i = lo + i * (hi - lo) / bins, so rounding never moves a value across an edge.
    """
    width = hi - lo
    guess = F.least(F.greatest(F.floor((value - lo) / width * bins), F.lit(0)), F.lit(bins - 1)).cast("int")

    def edge(i):
        return lo + i * width / bins

    fixed = (
        F.when(value < edge(guess), guess - 1)
        .when(value >= edge(guess + 1), guess + 1)
        .otherwise(guess)
    )
    return F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1))


def _numbered(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` as doubles into (keys..., place, value), where place is the column's number; NULLs dropped."""
    values = F.array(*[F.col(c).cast("double") for c in cols])
    return df.select(*keys, F.posexplode(values).alias("place", "value")).where(F.col("value").isNotNull())


def _numbers(values: Sequence[float | None]) -> Column:
    return F.array(*[F.lit(v).cast("double") for v in values])


def histograms(df: DataFrame, cols: Sequence[str], bins: int = 40, name_col: str = "column_name") -> DataFrame:
    """Equal-width histograms per column, empty bins included; constant columns span +-0.5.

    The ranges, two numbers a column, enter the binning as literals, so the rows
    are read twice and joined with nothing.
    """
    long = _numbered(df, cols)
    ranges = {}
    for row in long.groupBy("place").agg(F.min("value").alias("low"), F.max("value").alias("high")).collect():
        spread = 0.5 if row["low"] == row["high"] else 0.0
        ranges[row["place"]] = (row["low"] - spread, row["high"] + spread)
    low, high = (_numbers([ranges.get(i, (None, None))[end] for i in range(len(cols))]) for end in (0, 1))
    at = bin_index(F.col("value"), F.get(low, F.col("place")), F.get(high, F.col("place")), bins)
    counts = long.select("place", at.alias("bin")).groupBy("place", "bin").agg(F.count(F.lit(1)).alias("count"))
    known = [(i, cols[i], *ends) for i, ends in ranges.items()]
    grid = df.sparkSession.createDataFrame(known, f"place int, `{name_col}` string, _lo double, _hi double")
    grid = grid.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    width = F.col("_hi") - F.col("_lo")
    return grid.join(counts, ["place", "bin"], "left").select(
        name_col,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * width / bins).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * width / bins).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def box_stats(df: DataFrame, cols: Sequence[str], by: str = "TARGET") -> DataFrame:
    """Quartiles, whiskers (last values within 1.5 IQR) and outlier counts per column and class.

    The fences, two numbers per column and class, enter as literals: whiskers and
    outliers come from one aggregation without a join of the rows.
    """
    q = exact_quantiles(to_long(df, cols, keys=[by]), ["column_name", by], "value", [0.25, 0.5, 0.75])
    found: dict[tuple, dict] = {}
    for row in q.where(F.col(by).isNotNull()).collect():
        found.setdefault((row[by], row["column_name"]), {"n": row["n"]})[row["p"]] = row["quantile"]
    classes = sorted({c for c, _ in found})
    known, fences = [], []
    for k, (group, name) in enumerate((g, c) for g in classes for c in cols):
        box = found.get((group, name))
        if box:
            iqr = box[0.75] - box[0.25]
            known.append((k, name, int(group), box["n"], box[0.25], box[0.5], box[0.75], iqr))
        fences.append((box[0.25] - 1.5 * iqr, box[0.75] + 1.5 * iqr) if box else (None, None))
    group = F.array_position(F.array(*[F.lit(c) for c in classes]).cast(f"array<{df.schema[by].dataType.simpleString()}>"), F.col(by)) - 1
    placed = _numbered(df.where(F.col(by).isNotNull()), cols, [by]).select((group * len(cols) + F.col("place")).cast("int").alias("box"), "value")
    v, low, high = F.col("value"), *(F.get(_numbers([f[end] for f in fences]), F.col("box")) for end in (0, 1))
    whiskers = placed.groupBy("box").agg(
        F.min(F.when(v >= low, v)).alias("lower_whisker"),
        F.max(F.when(v <= high, v)).alias("upper_whisker"),
        F.count_if((v < low) | (v > high)).alias("outliers"),
    )
    boxes = df.sparkSession.createDataFrame(
        known, f"box int, column_name string, `{by}` int, n long, q1 double, median double, q3 double, iqr double"
    )
    return boxes.join(whiskers, "box").drop("box")
