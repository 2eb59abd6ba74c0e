"""Numbering the rows of groups of any size in order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.staging import stage


def with_positions(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add each stored row's ``position`` within its ``group``, from 0 in ascending ``order``, and the group's ``size``.

    Rows are dealt to ranges and numbered there; what the ranges before hold of the same group is added.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = stage(ranged.withColumn("place", F.monotonically_increasing_id()), "ordered-rows")
    part = F.shiftright("place", 33).alias("part")
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy(group, part).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    runs = runs.select(
        group, "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("size")
    )
    return placed.withColumn("part", part).join(runs, [group, "part"]).withColumn("position", F.col("place") + F.col("shift")).drop("place", "part", "shift")
