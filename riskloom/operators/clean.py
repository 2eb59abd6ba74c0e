"""Cleaning and encoding of the application table.

Fitting (missing shares, medians, modes, codes) is separated from applying: a
fit returns small per-column rules, and applying them is a single projection,
so training and scoring share one schema and one set of fill values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.quantiles import exact_medians, modes, to_long

KEY = "SK_ID_CURR"
LABEL = "TARGET"
MISSING_TEXT = "Missing"


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.StringType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_string(f.dataType) and f.name not in exclude]


def select_by_type(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Keep numeric or categorical columns."""
    cols = numeric_columns(df, exclude) if kind == "numeric" else string_columns(df, exclude)
    return df.select(*cols)


def feature_columns(df: DataFrame, key: str = KEY, label: str = LABEL, drop: Sequence[str] = ()) -> list[str]:
    """Feature names: all columns but key, label and the named ones (absent names ignored)."""
    skip = {key, label, *drop}
    return [c for c in df.columns if c not in skip]


def null_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and NULL count per column, in one pass."""
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
    return row["__rows"], {c: row[c] for c in df.columns}


def missing_table(df: DataFrame) -> DataFrame:
    """(column_name, position, missing, rows) for every column, from one aggregation."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"m{i}").alias("missing"))
        for i, c in enumerate(df.columns)
    ])
    return one.select(F.col("__rows").alias("rows"), F.inline(entries))


def sparse_columns(df: DataFrame, pct: float = 40.0, protect: Sequence[str] = (KEY, LABEL)) -> list[str]:
    """Columns whose NULL share is strictly above ``pct`` percent."""
    rows, nulls = null_counts(df)
    if rows == 0:
        return []
    return [c for c in df.columns if c not in protect and 100.0 * nulls[c] / rows > pct]


def drop_sparse_columns(df: DataFrame, pct: float = 40.0, protect: Sequence[str] = (KEY, LABEL)) -> DataFrame:
    return df.drop(*sparse_columns(df, pct, protect))


@dataclass
class FillRules:
    """Fitted cleaning rules: dropped columns and per-column fill values."""

    dropped: list[str] = field(default_factory=list)
    numbers: dict[str, float | None] = field(default_factory=dict)
    texts: dict[str, str | None] = field(default_factory=dict)

    def to_rows(self, columns: Sequence[str]) -> list[tuple]:
        rows = []
        for c in columns:
            if c in self.numbers:
                rows.append((c, "numeric", self.numbers[c], None))
            elif c in self.texts:
                rows.append((c, "categorical", None, self.texts[c]))
        return rows


def fill_values(df: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> tuple[dict, dict]:
    """Exact medians of numeric columns and modes of string columns (bounded by column count)."""
    numbers: dict[str, float | None] = {c: None for c in numeric}
    texts: dict[str, str | None] = {c: None for c in text}
    if numeric:
        med = exact_medians(to_long(df, numeric), ["column_name"], "value")
        for r in med.collect():
            numbers[r["column_name"]] = r["median"]
    if text:
        mo = modes(to_long(df, text, dtype="string"), ["column_name"], "value")
        for r in mo.collect():
            texts[r["column_name"]] = r["mode"]
    return numbers, texts


def fit_cleaning(df: DataFrame, pct: float = 40.0, protect: Sequence[str] = (KEY, LABEL)) -> FillRules:
    """Drop rule at ``pct`` percent missing, then medians and modes of what is kept."""
    dropped = sparse_columns(df, pct, protect)
    kept = [c for c in df.columns if c not in dropped and c not in protect]
    numeric = [c for c in kept if is_numeric(df.schema[c].dataType)]
    text = [c for c in kept if is_string(df.schema[c].dataType)]
    numbers, texts = fill_values(df, numeric, text)
    return FillRules(dropped, numbers, texts)


def apply_cleaning(df: DataFrame, rules: FillRules) -> DataFrame:
    """One projection: drop the sparse columns, coalesce gaps with the fitted values, keep types."""
    cols = []
    for f in df.schema.fields:
        if f.name in rules.dropped:
            continue
        c = F.col(f.name)
        if f.name in rules.numbers and rules.numbers[f.name] is not None:
            cols.append(F.coalesce(c, F.lit(rules.numbers[f.name]).cast(f.dataType)).alias(f.name))
        elif f.name in rules.texts and rules.texts[f.name] is not None:
            cols.append(F.coalesce(c, F.lit(rules.texts[f.name])).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def clean_applications(apps: DataFrame, pct: float = 40.0) -> DataFrame:
    """Sparse columns dropped, numeric gaps filled with the exact median, text gaps with the mode."""
    return apply_cleaning(apps, fit_cleaning(apps, pct))


def fill_constant(df: DataFrame, cols: Sequence[str], value) -> DataFrame:
    """Fill gaps in ``cols`` with a constant (e.g. ``Missing`` for text, 0 for history counts)."""
    return df.fillna(value, subset=list(cols))


def label_code_table(df: DataFrame, cols: Sequence[str], missing: str = MISSING_TEXT) -> DataFrame:
    """(column_name, value, code): codes 0..k-1 in code-point order after NULL -> ``missing``.

    Distinct values per column are small (a category domain); the rank window runs
    per column over those distinct values only.
    """
    from pyspark.sql import Window

    long = df.select(*[F.coalesce(F.col(c), F.lit(missing)).alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value"
    )
    distinct = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def category_domain_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, position, value): sorted distinct non-NULL values per column, 1-based."""
    from pyspark.sql import Window

    long = to_long(df, cols, dtype="string")
    distinct = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.select("column_name", F.row_number().over(w).cast("int").alias("position"), "value")


def constant_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) for columns whose non-NULL values are all equal."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    one = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"lo{i}").alias("lo"), F.col(f"hi{i}").alias("hi"))
        for i, c in enumerate(cols)
    ])
    return one.select(F.inline(entries)).where(F.col("lo") == F.col("hi")).select(
        "column_name", F.col("lo").alias("value")
    )


def select_by_name(
    df: DataFrame,
    prefix: str | Sequence[str] | None = None,
    contains: str | None = None,
    names: Sequence[str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Columns whose name starts with a prefix, contains a substring or is listed (and exists).

    Columns keep schema order; ``limit`` keeps the first that many matches.
    """
    prefixes = (prefix,) if isinstance(prefix, str) else tuple(prefix or ())
    listed = set(names or ())
    picked = [
        c for c in df.columns
        if (prefixes and c.startswith(prefixes)) or (contains is not None and contains in c) or c in listed
    ]
    return df.select(*(picked[:limit] if limit is not None else picked))


def exclude_category(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose ``col`` is not the placeholder ``value``; missing values are kept."""
    return df.where(~F.col(col).eqNullSafe(F.lit(value)))
