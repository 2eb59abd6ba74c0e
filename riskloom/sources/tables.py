"""Table sources and sinks.

``read_table`` reads headed CSV or Parquet. For CSV every column is read as
text first, the usual missing-value tokens become NULL (``XNA`` is a real value
and stays), and only then are columns cast, so a column holding ``NA`` is not
mistaken for text. Quoted fields may hold line breaks, so one task reads each CSV
file whole; large exports should come as several files. Broken records, with too
few or too many fields or text in a number column, are set aside by ``read_csv``. Floating NaN is normalised to NULL on every read, because
NULL is the only missing marker downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.sources.store import path_exists

# Tokens read as missing in CSV input (pandas' default NA tokens).
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

BROKEN = "_broken_record"

# The loan tables this library works on, by name.
LOAN_TABLES = (
    "applications",
    "applications_test",
    "bureau",
    "previous_application",
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
    "loan_requests",
)

# History tables with their applicant key.
HISTORY_TABLES = (
    "bureau",
    "previous_application",
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
)


def _nan_to_null(df: DataFrame) -> DataFrame:
    cols = []
    changed = False
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(F.isnan(F.col(f.name)), F.lit(None)).otherwise(F.col(f.name)).alias(f.name))
            changed = True
        else:
            cols.append(F.col(f.name))
    return df.select(*cols) if changed else df


def _infer_csv_types(spark: SparkSession, text: DataFrame) -> T.StructType:
    """Infer long, double or string per column from the NA-mapped text."""
    checks = []
    for c in text.columns:
        col = F.col(c)
        checks.append(F.count_if(col.isNotNull() & col.try_cast("long").isNull()).alias(f"{c}__nl"))
        checks.append(F.count_if(col.isNotNull() & col.try_cast("double").isNull()).alias(f"{c}__nd"))
    row = text.agg(*checks).first()
    fields = []
    for c in text.columns:
        if row[f"{c}__nl"] == 0:
            fields.append(T.StructField(c, T.LongType()))
        elif row[f"{c}__nd"] == 0:
            fields.append(T.StructField(c, T.DoubleType()))
        else:
            fields.append(T.StructField(c, T.StringType()))
    return T.StructType(fields)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str | None = None) -> DataFrame:
    """Read a table from CSV (header row) or Parquet."""
    fmt = fmt or ("csv" if path.lower().endswith((".csv", ".csv.gz")) else "parquet")
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)
        return _nan_to_null(df)
    if fmt != "csv":
        raise ValueError(f"unsupported format {fmt}")
    return read_csv(spark, path, schema)[0]


def read_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read some of the Parquet files of a table."""
    return _nan_to_null(spark.read.parquet(*paths))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """The typed records of headed CSV files, and the text (``record``) of the broken ones.

    Without a ``schema``, columns are long, double or string, as their values allow.
    """
    options = {"header": True, "escape": '"', "multiLine": True, "columnNameOfCorruptRecord": BROKEN}
    names = spark.read.options(**options).csv(path).columns
    layout = T.StructType([T.StructField(n, T.StringType()) for n in (*names, BROKEN)])
    raw = spark.read.options(**options).schema(layout).csv(path)
    missing = lambda c: F.when(F.col(c).isin(NA_TOKENS), F.lit(None)).otherwise(F.col(c))
    text = raw.select(*[missing(c).alias(c) for c in names], BROKEN)
    target = schema or _infer_csv_types(spark, text.where(F.col(BROKEN).isNull()).drop(BROKEN))
    kinds = {f.name: f.dataType for f in target.fields}
    typed = {c: F.col(c).try_cast(kinds[c]) if c in kinds else F.col(c) for c in names}
    unread = [F.col(c).isNotNull() & typed[c].isNull() for c in names]
    broken = F.col(BROKEN).isNotNull() | F.greatest(F.lit(False), F.lit(False), *unread)
    record = F.coalesce(BROKEN, F.to_csv(F.struct(*names)))
    good = text.where(~broken).select(*[typed[c].alias(c) for c in names])
    return _nan_to_null(good), text.where(broken).select(record.alias("record"))


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet`` (or ``.csv``)."""
    parquet = os.path.join(base_dir, f"{name}.parquet")
    if path_exists(spark, parquet):
        return read_table(spark, parquet)
    return read_table(spark, os.path.join(base_dir, f"{name}.csv"))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> str:
    """Write a stage result; CSV gets a header row. Returns the path."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt}")
    return path
