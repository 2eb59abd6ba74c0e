"""Importing raw CSV exports into typed tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.clean import is_numeric
from riskloom.operators.quantiles import to_long
from riskloom.sources.store import publish_table
from riskloom.sources.tables import read_csv


def control_totals(df: DataFrame, name: str) -> DataFrame:
    """Rows, missing values, sum (numbers) and number of different values (text) of every column."""
    fields = df.schema.fields
    numeric = [is_numeric(f.dataType) for f in fields]
    sums = [F.sum(f.name).cast("double") if n else F.lit(None).cast("double") for f, n in zip(fields, numeric, strict=True)]
    one = df.agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.count_if(F.col(f.name).isNull()).alias("missing"), s.alias("control_sum")).alias(f"c{i}")
        for i, (f, s) in enumerate(zip(fields, sums, strict=True))
    ])
    totals = one.select(F.lit(name).alias("table_name"), "rows", F.inline(F.array(*[f"c{i}" for i in range(len(fields))])))
    text = [f.name for f, n in zip(fields, numeric, strict=True) if not n]
    if not text:
        return totals.withColumn("distinct_values", F.lit(None).cast("long"))
    values = to_long(df, text, dtype="string").groupBy("column_name", "value").count()
    different = values.groupBy("column_name").agg(F.count(F.lit(1)).alias("_different"))
    distinct = F.when(F.col("column_name").isin(text), F.coalesce("_different", F.lit(0)))
    return totals.join(different, "column_name", "left").withColumn("distinct_values", distinct).drop("_different")


def import_tables(spark: SparkSession, folder: str, schemas: Mapping[str, T.StructType | None]) -> DataFrame:
    """Import ``<folder>/<table>.csv`` for each table named, and report control totals per column.

    Each table is written to the workspace as Parquet, and its broken records beside it.
    """
    reports = []
    for name, schema in schemas.items():
        rows, broken = read_csv(spark, f"{folder.rstrip('/')}/{name}.csv", schema)
        publish_table(spark, broken, f"imported/{name}-broken")
        reports.append(control_totals(publish_table(spark, rows, f"imported/{name}"), name))
    out = reports[0]
    for more in reports[1:]:
        out = out.unionByName(more)
    return out.select("table_name", "column_name", "data_type", "rows", "missing", "control_sum", "distinct_values")
