"""Joining the feature blocks onto the applications.

Every block has one row per applicant, so each join is a left equi-join on the
applicant key with a unique right side: no row multiplication and no hot key
(the hot applicants were already combined by the block's aggregation). Spark
and AQE choose broadcast or sort-merge by the measured block size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "SK_ID_CURR"
LABEL = "TARGET"


def payment_features(inst_block: DataFrame, pos_block: DataFrame, card_block: DataFrame) -> DataFrame:
    """Card and point-of-sale summaries joined onto installment summaries (left joins)."""
    return inst_block.join(pos_block, KEY, "left").join(card_block, KEY, "left")


def assemble_features(apps: DataFrame, blocks: Sequence[DataFrame]) -> DataFrame:
    """Left-join each block onto the applications, keeping application order and columns first."""
    out = apps
    for block in blocks:
        out = out.join(block, KEY, "left")
    return out


def attach_history(apps: DataFrame, block: DataFrame, fill: float = 0) -> DataFrame:
    """Left join with every history column zero-filled (ratios included)."""
    cols = [c for c in block.columns if c != KEY]
    return apps.join(block, KEY, "left").fillna(fill, subset=cols)


def history_coverage(apps: DataFrame, histories: dict[str, DataFrame]) -> DataFrame:
    """Applicants with any history per history table: count and percentage.

    Each history table contributes only its distinct keys (a semi join), so
    repeated history rows and keys without an application change nothing.
    """
    keys = apps.select(KEY)
    parts = []
    for name, hist in histories.items():
        present = hist.where(F.col(KEY).isNotNull()).select(KEY)
        with_hist = keys.join(present, KEY, "left_semi")
        parts.append(with_hist.agg(F.count(F.lit(1)).alias("with_history")).select(
            F.lit(name).alias("history_table"), "with_history"
        ))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    applicants = keys.count()
    return union.select(
        "history_table",
        F.lit(applicants).cast("long").alias("applicants"),
        "with_history",
        (F.lit(100.0) * F.col("with_history") / F.col("applicants")).alias("pct_with_history"),
    )


def duplicate_keys(df: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key value that occurs more than once (NULL counts as a value)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)


class ContractError(AssertionError):
    """A promise of the feature build does not hold."""


def check_contract(checks: DataFrame, strict: bool = False) -> DataFrame:
    """Raise in strict mode when any (check_name, observed, passed) row did not pass."""
    if strict:
        failed = checks.where(~F.col("passed")).collect()
        if failed:
            raise ContractError("failed checks: " + ", ".join(f"{r['check_name']}={r['observed']}" for r in failed))
    return checks
