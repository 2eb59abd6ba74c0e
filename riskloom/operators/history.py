"""Roll the one-to-many history tables up to one row per applicant.

Each block is one ``groupBy(key).agg(...)``: Spark runs it as a partial
aggregate before the shuffle, so an applicant holding a large share of the rows
(a pooled account, say) is combined map-side and never lands whole on one task.
Per-category counts are fused into the same aggregate as conditional counts over
a category list fixed at fit time, instead of a separate pivot and join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import category_column_name, late_flag, payment_delay, safe_ratio

KEY = "SK_ID_CURR"


def observed_categories(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-NULL values of a category column; each becomes an output column."""
    rows = df.where(F.col(col).isNotNull()).select(col).distinct().collect()
    values = sorted(r[0] for r in rows)
    names = [category_column_name("", v) for v in values]
    if len(set(names)) != len(names):
        raise ValueError(f"categories of {col} collide after case folding: {values}")
    return values


def category_count_exprs(col: str, prefix: str, values: Sequence[str]) -> list[Column]:
    """One zero-filled count column per category value."""
    return [F.count_if(F.col(col) == F.lit(v)).alias(category_column_name(prefix, v)) for v in values]


def _typed_sum(c: str, dtype: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast(dtype))


def bureau_features(bureau: DataFrame, statuses: Sequence[str] | None = None) -> DataFrame:
    """Credits at other lenders per applicant: amounts, debt, overdue, status counts, two ratios."""
    statuses = list(statuses) if statuses is not None else observed_categories(bureau, "CREDIT_ACTIVE")
    aggs = [
        F.count("SK_ID_BUREAU").alias("BUREAU_CREDIT_COUNT"),
        F.avg("AMT_CREDIT_SUM").alias("BUREAU_CREDIT_SUM_MEAN"),
        _typed_sum("AMT_CREDIT_SUM", "double").alias("BUREAU_CREDIT_SUM_SUM"),
        F.max("AMT_CREDIT_SUM").alias("BUREAU_CREDIT_SUM_MAX"),
        F.min("AMT_CREDIT_SUM").alias("BUREAU_CREDIT_SUM_MIN"),
        _typed_sum("AMT_CREDIT_SUM_DEBT", "double").alias("BUREAU_DEBT_SUM"),
        F.avg("AMT_CREDIT_SUM_DEBT").alias("BUREAU_DEBT_MEAN"),
        F.max("AMT_CREDIT_SUM_DEBT").alias("BUREAU_DEBT_MAX"),
        F.max("AMT_CREDIT_MAX_OVERDUE").alias("BUREAU_OVERDUE_MAX"),
        F.avg("AMT_CREDIT_MAX_OVERDUE").alias("BUREAU_OVERDUE_MEAN"),
        F.max("CREDIT_DAY_OVERDUE").alias("BUREAU_DAYS_OVERDUE_MAX"),
        F.avg("DAYS_CREDIT").alias("BUREAU_DAYS_CREDIT_MEAN"),
        F.min("DAYS_CREDIT").alias("BUREAU_DAYS_CREDIT_MIN"),
        F.max("DAYS_CREDIT").alias("BUREAU_DAYS_CREDIT_MAX"),
        _typed_sum("CNT_CREDIT_PROLONG", "long").alias("BUREAU_PROLONG_SUM"),
        F.avg("AMT_ANNUITY").alias("BUREAU_ANNUITY_MEAN"),
        _typed_sum("AMT_ANNUITY", "double").alias("BUREAU_ANNUITY_SUM"),
    ]
    aggs += category_count_exprs("CREDIT_ACTIVE", "BUREAU_", statuses)
    rolled = bureau.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*aggs)
    active = "BUREAU_ACTIVE" if "Active" in statuses else None
    return rolled.select(
        "*",
        safe_ratio("BUREAU_DEBT_SUM", "BUREAU_CREDIT_SUM_SUM").alias("BUREAU_DEBT_CREDIT_RATIO"),
        (safe_ratio(active, "BUREAU_CREDIT_COUNT") if active else F.lit(0.0)).alias("BUREAU_ACTIVE_RATIO"),
    )


def bureau_type_counts(bureau: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """Credits per applicant and credit type, named ``bureau_type_*`` with commas removed."""
    types = list(types) if types is not None else observed_categories(bureau, "CREDIT_TYPE")
    exprs = [
        F.count_if(F.col("CREDIT_TYPE") == F.lit(v)).alias(
            "bureau_type_" + v.lower().replace(",", "").replace(" ", "_")
        )
        for v in types
    ]
    return bureau.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*exprs)


def previous_application_features(
    prev: DataFrame,
    statuses: Sequence[str] | None = None,
    contract_types: Sequence[str] | None = None,
) -> DataFrame:
    """Earlier applications per applicant: amounts, status and type counts, approval ratios."""
    statuses = list(statuses) if statuses is not None else observed_categories(prev, "NAME_CONTRACT_STATUS")
    contract_types = (
        list(contract_types) if contract_types is not None else observed_categories(prev, "NAME_CONTRACT_TYPE")
    )
    aggs = [
        F.count("SK_ID_PREV").alias("PREV_APP_COUNT"),
        F.avg("AMT_CREDIT").alias("PREV_CREDIT_MEAN"),
        _typed_sum("AMT_CREDIT", "double").alias("PREV_CREDIT_SUM"),
        F.max("AMT_CREDIT").alias("PREV_CREDIT_MAX"),
        F.min("AMT_CREDIT").alias("PREV_CREDIT_MIN"),
        F.avg("AMT_APPLICATION").alias("PREV_APPLICATION_MEAN"),
        _typed_sum("AMT_APPLICATION", "double").alias("PREV_APPLICATION_SUM"),
        F.avg("AMT_ANNUITY").alias("PREV_ANNUITY_MEAN"),
        F.max("AMT_ANNUITY").alias("PREV_ANNUITY_MAX"),
        F.avg("AMT_DOWN_PAYMENT").alias("PREV_DOWN_PAYMENT_MEAN"),
        F.max("AMT_DOWN_PAYMENT").alias("PREV_DOWN_PAYMENT_MAX"),
        F.avg("CNT_PAYMENT").alias("PREV_CNT_PAYMENT_MEAN"),
        _typed_sum("CNT_PAYMENT", "double").alias("PREV_CNT_PAYMENT_SUM"),
    ]
    aggs += category_count_exprs("NAME_CONTRACT_STATUS", "PREV_", statuses)
    aggs += category_count_exprs("NAME_CONTRACT_TYPE", "PREV_TYPE_", contract_types)
    rolled = prev.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*aggs)
    ratios = []
    if "Approved" in statuses:
        ratios.append(safe_ratio("PREV_APPROVED", "PREV_APP_COUNT").alias("PREV_APPROVAL_RATIO"))
    if "Refused" in statuses:
        ratios.append(safe_ratio("PREV_REFUSED", "PREV_APP_COUNT").alias("PREV_REFUSED_RATIO"))
    ratios.append(safe_ratio("PREV_CREDIT_SUM", "PREV_APPLICATION_SUM").alias("PREV_CREDIT_APPLICATION_RATIO"))
    return rolled.select("*", *ratios)


def with_delays(inst: DataFrame) -> DataFrame:
    delay = payment_delay("DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT")
    return inst.select(KEY, "SK_ID_PREV", "AMT_PAYMENT", delay.alias("_delay"), late_flag(delay).alias("_late"))


# The figures of installment_features and the number of distinct loans, for rollups that grow.
INSTALLMENT_FIGURES = (
    ("INST_COUNT", "count", "SK_ID_PREV"),
    ("LATE_PAYMENT_RATE", "mean", "_late"),
    ("AVG_PAYMENT_DELAY", "mean", "_delay"),
    ("MAX_PAYMENT_DELAY", "max", "_delay"),
    ("TOTAL_PAID", "sum", "AMT_PAYMENT"),
    ("INST_LOANS", "nunique", "SK_ID_PREV"),
)


def installment_features(inst: DataFrame) -> DataFrame:
    """Repayment behaviour per applicant: count, late share, mean and worst delay, total paid."""
    return with_delays(inst.where(F.col(KEY).isNotNull())).groupBy(KEY).agg(
        F.count("SK_ID_PREV").alias("INST_COUNT"),
        F.avg("_late").alias("LATE_PAYMENT_RATE"),
        F.avg("_delay").alias("AVG_PAYMENT_DELAY"),
        F.max("_delay").alias("MAX_PAYMENT_DELAY"),
        _typed_sum("AMT_PAYMENT", "double").alias("TOTAL_PAID"),
    )


def pos_cash_features(pos: DataFrame) -> DataFrame:
    """Point-of-sale and cash loan snapshots per applicant: distinct loans, days past due."""
    return pos.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count_distinct("SK_ID_PREV").alias("POS_LOAN_COUNT"),
        F.avg("SK_DPD").alias("POS_AVG_DPD"),
        F.max("SK_DPD").alias("POS_MAX_DPD"),
        F.avg("SK_DPD_DEF").alias("POS_AVG_DPD_DEF"),
    )


def credit_card_features(cards: DataFrame) -> DataFrame:
    """Monthly card snapshots per applicant: distinct cards, balance and days past due."""
    return cards.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count_distinct("SK_ID_PREV").alias("CC_LOAN_COUNT"),
        F.avg("AMT_BALANCE").alias("CC_AVG_BALANCE"),
        F.max("AMT_BALANCE").alias("CC_MAX_BALANCE"),
        F.avg("SK_DPD").alias("CC_AVG_DPD"),
        F.max("SK_DPD").alias("CC_MAX_DPD"),
    )


def distinct_loan_counts(inst: DataFrame) -> DataFrame:
    """Distinct previous loans (non-NULL SK_ID_PREV) and rows per applicant, exactly.

    Two partial aggregations: first per (applicant, loan), then per applicant.
    Each combines map-side, so a hot applicant or loan sends one small row per
    (applicant, loan) and partition, far less than a HyperLogLog++ buffer per
    applicant and partition (about 13 KB at 1% error), and the count is exact:
    sketches can merge two of a handful of loans into one register.
    """
    pairs = inst.where(F.col(KEY).isNotNull()).groupBy(KEY, "SK_ID_PREV").agg(F.count(F.lit(1)).alias("_rows"))
    return pairs.groupBy(KEY).agg(
        F.count("SK_ID_PREV").alias("loans"),
        F.sum("_rows").cast("long").alias("rows"),
    )
