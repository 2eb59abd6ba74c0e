"""Checks on the served default model: are its probabilities calibrated, and its approvals even-handed?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.decide import APPROVAL_THRESHOLD
from riskloom.operators.ordered import running_sums
from riskloom.plans.inputs import KEY, LABEL, table
from riskloom.plans.models import train_boosted_default_model

BANDS = 10


def calibration(scored: DataFrame, bands: int = BANDS) -> DataFrame:
    """Mean probability against default rate in equally large bands of rising probability."""
    rows = scored.select("probability", KEY, LABEL, F.lit(1).cast("long").alias("one"))
    total = scored.count()
    placed = running_sums(rows, ["probability", KEY], ["one"])
    band = F.floor((bands * F.col("cum_one") + F.lit(total - 1)) / F.lit(max(total, 1))).cast("int")
    per_band = placed.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("applicants"),
        F.avg("probability").alias("mean_probability"),
        F.count_if(F.col(LABEL) == 1).alias("defaults"),
    )
    rate = F.col("defaults") / F.col("applicants")
    return per_band.withColumn("default_rate", rate).withColumn("gap", F.col("mean_probability") - rate)


def approvals_by_group(scored: DataFrame, segments: dict[str, tuple[str, ...]], limit: float = APPROVAL_THRESHOLD) -> DataFrame:
    """Approval and error rates per value of each segment column; ``segments`` maps it to placeholders left out."""
    values = F.array(*[
        F.struct(F.lit(c).alias("segment_column"), F.when(~F.col(c).isin(*skipped) if skipped else F.lit(True), F.col(c)).alias("segment_value"))
        for c, skipped in segments.items()
    ])
    approved, good = F.col("probability") < limit, F.col(LABEL) == 0
    share = lambda part, whole: F.try_divide(F.lit(100.0) * F.count_if(part), F.count_if(whole).cast("double"))
    groups = scored.select("probability", LABEL, F.inline(values)).where(F.col("segment_value").isNotNull())
    rates = groups.groupBy("segment_column", "segment_value").agg(
        F.count(F.lit(1)).alias("applicants"),
        share(approved, F.lit(True)).alias("approval_pct"),
        share(approved & good, good).alias("good_approval_pct"),
        share(approved & (F.col(LABEL) == 1), approved).alias("approved_default_pct"),
    )
    highest = F.max("approval_pct").over(Window.partitionBy("segment_column"))
    return rates.withColumn("approval_ratio", F.try_divide("approval_pct", highest))


def calibration_by_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calibration of the served model on the test applicants, in ten bands."""
    return calibration(train_boosted_default_model(spark, base_dir))


def fairness_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approvals and errors of the served model by gender and income type of the test applicants."""
    people = table(spark, base_dir, "applications").select(KEY, "CODE_GENDER", "NAME_INCOME_TYPE")
    scored = train_boosted_default_model(spark, base_dir).join(people, KEY)
    return approvals_by_group(scored, {"CODE_GENDER": ("XNA",), "NAME_INCOME_TYPE": ()})
