"""Feature-building jobs: history rollups, payment block, feature matrix and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.assemble import (
    ContractError,
    check_contract,
    duplicate_keys,
    history_coverage,
    payment_features,
)
from riskloom.operators.history import (
    INSTALLMENT_FIGURES,
    bureau_features,
    credit_card_features,
    distinct_loan_counts,
    installment_features,
    pos_cash_features,
    previous_application_features,
    with_delays,
)
from riskloom.functions.columns import payment_delay
from riskloom.operators.quantiles import approx_quantiles
from riskloom.operators.rollups import grown_rollup
from riskloom.plans.inputs import KEY, LABEL, feature_matrix, history_blocks, table
from riskloom.sources.store import publish_table
from riskloom.sources.tables import HISTORY_TABLES


def _publish_unique(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a feature block, then check its key is unique on the written table."""
    written = publish_table(spark, df, name)
    dups = duplicate_keys(written, KEY).limit(1).count()
    if dups:
        raise ContractError(f"{name}: {KEY} is not unique")
    return written


LATE_BANDS_SQL = """
WITH inst AS (
  SELECT SK_ID_CURR,
         avg(CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN 1 ELSE 0 END) AS rate
  FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
), banded AS (
  SELECT a.TARGET,
         CASE WHEN i.SK_ID_CURR IS NULL THEN 'no history'
              WHEN i.rate < 0.05 THEN 'under 5'
              WHEN i.rate <= 0.20 THEN '5 to 20'
              ELSE 'over 20' END AS band
  FROM applications a LEFT JOIN inst i ON a.SK_ID_CURR = i.SK_ID_CURR
)
SELECT band, count(*)::BIGINT AS applicants, count_if(TARGET = 1)::BIGINT AS defaults,
       100.0 * count_if(TARGET = 1) / count(*) AS default_rate_pct
FROM banded GROUP BY band
"""


def default_rate_by_late_payment_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default rate of labelled applicants by band of their share of late installments."""
    apps = table(spark, base_dir, "applications").select(KEY, LABEL)
    inst = installment_features(table(spark, base_dir, "installments_payments")).select(KEY, "LATE_PAYMENT_RATE")
    rate = F.col("LATE_PAYMENT_RATE")
    band = (
        F.when(F.col("_has").isNull(), "no history")
        .when(rate < 0.05, "under 5")
        .when(rate <= 0.20, "5 to 20")
        .otherwise("over 20")
    )
    joined = apps.join(inst.withColumn("_has", F.lit(True)), KEY, "left")
    return joined.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("applicants"),
        F.count_if(F.col(LABEL) == 1).alias("defaults"),
    ).select("band", "applicants", "defaults",
             (F.lit(100.0) * F.col("defaults") / F.col("applicants")).alias("default_rate_pct"))


BUREAU_FEATURES_SQL = """
SELECT SK_ID_CURR,
  count(SK_ID_BUREAU)::BIGINT AS BUREAU_CREDIT_COUNT,
  avg(AMT_CREDIT_SUM) AS BUREAU_CREDIT_SUM_MEAN,
  coalesce(sum(AMT_CREDIT_SUM), 0)::DOUBLE AS BUREAU_CREDIT_SUM_SUM,
  max(AMT_CREDIT_SUM) AS BUREAU_CREDIT_SUM_MAX,
  min(AMT_CREDIT_SUM) AS BUREAU_CREDIT_SUM_MIN,
  coalesce(sum(AMT_CREDIT_SUM_DEBT), 0)::DOUBLE AS BUREAU_DEBT_SUM,
  avg(AMT_CREDIT_SUM_DEBT) AS BUREAU_DEBT_MEAN,
  max(AMT_CREDIT_SUM_DEBT) AS BUREAU_DEBT_MAX,
  max(AMT_CREDIT_MAX_OVERDUE) AS BUREAU_OVERDUE_MAX,
  avg(AMT_CREDIT_MAX_OVERDUE) AS BUREAU_OVERDUE_MEAN,
  max(CREDIT_DAY_OVERDUE)::BIGINT AS BUREAU_DAYS_OVERDUE_MAX,
  avg(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MEAN,
  min(DAYS_CREDIT)::BIGINT AS BUREAU_DAYS_CREDIT_MIN,
  max(DAYS_CREDIT)::BIGINT AS BUREAU_DAYS_CREDIT_MAX,
  coalesce(sum(CNT_CREDIT_PROLONG), 0)::BIGINT AS BUREAU_PROLONG_SUM,
  avg(AMT_ANNUITY) AS BUREAU_ANNUITY_MEAN,
  coalesce(sum(AMT_ANNUITY), 0)::DOUBLE AS BUREAU_ANNUITY_SUM,
  count_if(CREDIT_ACTIVE = 'Active')::BIGINT AS BUREAU_ACTIVE,
  count_if(CREDIT_ACTIVE = 'Bad debt')::BIGINT AS BUREAU_BAD_DEBT,
  count_if(CREDIT_ACTIVE = 'Closed')::BIGINT AS BUREAU_CLOSED,
  count_if(CREDIT_ACTIVE = 'Sold')::BIGINT AS BUREAU_SOLD,
  coalesce(sum(AMT_CREDIT_SUM_DEBT), 0) / nullif(coalesce(sum(AMT_CREDIT_SUM), 0), 0) AS BUREAU_DEBT_CREDIT_RATIO,
  count_if(CREDIT_ACTIVE = 'Active') / nullif(count(SK_ID_BUREAU), 0) AS BUREAU_ACTIVE_RATIO
FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""


def bureau_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bureau block, written to the workspace after checking the key is unique."""
    return _publish_unique(spark, bureau_features(table(spark, base_dir, "bureau")), "bureau_features")


PREVIOUS_FEATURES_SQL = """
SELECT SK_ID_CURR,
  count(SK_ID_PREV)::BIGINT AS PREV_APP_COUNT,
  avg(AMT_CREDIT) AS PREV_CREDIT_MEAN,
  coalesce(sum(AMT_CREDIT), 0)::DOUBLE AS PREV_CREDIT_SUM,
  max(AMT_CREDIT) AS PREV_CREDIT_MAX,
  min(AMT_CREDIT) AS PREV_CREDIT_MIN,
  avg(AMT_APPLICATION) AS PREV_APPLICATION_MEAN,
  coalesce(sum(AMT_APPLICATION), 0)::DOUBLE AS PREV_APPLICATION_SUM,
  avg(AMT_ANNUITY) AS PREV_ANNUITY_MEAN,
  max(AMT_ANNUITY) AS PREV_ANNUITY_MAX,
  avg(AMT_DOWN_PAYMENT) AS PREV_DOWN_PAYMENT_MEAN,
  max(AMT_DOWN_PAYMENT) AS PREV_DOWN_PAYMENT_MAX,
  avg(CNT_PAYMENT) AS PREV_CNT_PAYMENT_MEAN,
  coalesce(sum(CNT_PAYMENT), 0)::DOUBLE AS PREV_CNT_PAYMENT_SUM,
  count_if(NAME_CONTRACT_STATUS = 'Approved')::BIGINT AS PREV_APPROVED,
  count_if(NAME_CONTRACT_STATUS = 'Canceled')::BIGINT AS PREV_CANCELED,
  count_if(NAME_CONTRACT_STATUS = 'Refused')::BIGINT AS PREV_REFUSED,
  count_if(NAME_CONTRACT_STATUS = 'Unused offer')::BIGINT AS PREV_UNUSED_OFFER,
  count_if(NAME_CONTRACT_TYPE = 'Cash loans')::BIGINT AS PREV_TYPE_CASH_LOANS,
  count_if(NAME_CONTRACT_TYPE = 'Consumer loans')::BIGINT AS PREV_TYPE_CONSUMER_LOANS,
  count_if(NAME_CONTRACT_TYPE = 'Revolving loans')::BIGINT AS PREV_TYPE_REVOLVING_LOANS,
  count_if(NAME_CONTRACT_TYPE = 'XNA')::BIGINT AS PREV_TYPE_XNA,
  count_if(NAME_CONTRACT_STATUS = 'Approved') / nullif(count(SK_ID_PREV), 0) AS PREV_APPROVAL_RATIO,
  count_if(NAME_CONTRACT_STATUS = 'Refused') / nullif(count(SK_ID_PREV), 0) AS PREV_REFUSED_RATIO,
  coalesce(sum(AMT_CREDIT), 0) / nullif(coalesce(sum(AMT_APPLICATION), 0), 0) AS PREV_CREDIT_APPLICATION_RATIO
FROM previous_application WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""


def previous_application_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous-application block, written after checking the key is unique."""
    prev = previous_application_features(table(spark, base_dir, "previous_application"))
    return _publish_unique(spark, prev, "previous_application_features")


INSTALLMENT_FEATURES_SQL = """
SELECT SK_ID_CURR,
  count(SK_ID_PREV)::BIGINT AS INST_COUNT,
  avg(CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN 1 ELSE 0 END) AS LATE_PAYMENT_RATE,
  avg(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS AVG_PAYMENT_DELAY,
  max(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS MAX_PAYMENT_DELAY,
  coalesce(sum(AMT_PAYMENT), 0)::DOUBLE AS TOTAL_PAID
FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""


def installment_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Installment block: count, late share, mean and worst delay, total paid."""
    return installment_features(table(spark, base_dir, "installments_payments"))


POS_CASH_FEATURES_SQL = """
SELECT SK_ID_CURR,
  count(DISTINCT SK_ID_PREV)::BIGINT AS POS_LOAN_COUNT,
  avg(SK_DPD) AS POS_AVG_DPD,
  max(SK_DPD)::BIGINT AS POS_MAX_DPD,
  avg(SK_DPD_DEF) AS POS_AVG_DPD_DEF
FROM pos_cash_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""


def pos_cash_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-of-sale and cash loan block."""
    return pos_cash_features(table(spark, base_dir, "pos_cash_balance"))


CREDIT_CARD_FEATURES_SQL = """
SELECT SK_ID_CURR,
  count(DISTINCT SK_ID_PREV)::BIGINT AS CC_LOAN_COUNT,
  avg(AMT_BALANCE) AS CC_AVG_BALANCE,
  max(AMT_BALANCE) AS CC_MAX_BALANCE,
  avg(SK_DPD) AS CC_AVG_DPD,
  max(SK_DPD)::BIGINT AS CC_MAX_DPD
FROM credit_card_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""


def credit_card_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly card snapshot block."""
    return credit_card_features(table(spark, base_dir, "credit_card_balance"))


UPDATED_INSTALLMENTS_SQL = f"""
SELECT i.*, l.INST_LOANS FROM ({INSTALLMENT_FEATURES_SQL}) i
JOIN (SELECT SK_ID_CURR, count(DISTINCT SK_ID_PREV)::BIGINT AS INST_LOANS FROM installments_payments GROUP BY SK_ID_CURR) l USING (SK_ID_CURR)
"""


def updated_installment_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repayment behaviour and distinct loans per applicant, reading only files added since the last run."""
    path = f"{base_dir.rstrip('/')}/installments_payments.parquet"
    return grown_rollup(spark, path, "installment_parts", KEY, INSTALLMENT_FIGURES, with_delays)


PAYMENT_BALANCE_FEATURES_SQL = (
    "SELECT i.*, p.* EXCLUDE (SK_ID_CURR), c.* EXCLUDE (SK_ID_CURR) FROM ("
    + INSTALLMENT_FEATURES_SQL
    + ") i LEFT JOIN ("
    + POS_CASH_FEATURES_SQL
    + ") p ON i.SK_ID_CURR = p.SK_ID_CURR LEFT JOIN ("
    + CREDIT_CARD_FEATURES_SQL
    + ") c ON i.SK_ID_CURR = c.SK_ID_CURR"
)


def payment_balance_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment block (card and POS joined onto installments), written after a key check."""
    block = payment_features(
        installment_features(table(spark, base_dir, "installments_payments")),
        pos_cash_features(table(spark, base_dir, "pos_cash_balance")),
        credit_card_features(table(spark, base_dir, "credit_card_balance")),
    )
    return _publish_unique(spark, block, "payment_balance_features")


HISTORY_COVERAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS history_table, (SELECT count(*) FROM applications)::BIGINT AS applicants,
  (SELECT count(*) FROM applications a WHERE EXISTS (SELECT 1 FROM {t} h WHERE h.SK_ID_CURR = a.SK_ID_CURR))::BIGINT AS with_history,
  100.0 * (SELECT count(*) FROM applications a WHERE EXISTS (SELECT 1 FROM {t} h WHERE h.SK_ID_CURR = a.SK_ID_CURR))
        / (SELECT count(*) FROM applications) AS pct_with_history"""
    for t in HISTORY_TABLES
)


def history_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled applicants with any history, per history table."""
    apps = table(spark, base_dir, "applications")
    return history_coverage(apps, {t: table(spark, base_dir, t) for t in HISTORY_TABLES})


HISTORY_KEY_CARDINALITY_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS history_table, count(*)::BIGINT AS rows, count(DISTINCT SK_ID_CURR)::BIGINT AS distinct_keys,
  count(*) / nullif(count(DISTINCT SK_ID_CURR), 0) AS rows_per_key FROM {t}"""
    for t in HISTORY_TABLES
)


def history_key_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct applicants and rows per applicant of each history table.

    The exact distinct count runs as a distributed distinct on the key (an
    exchange on the key after a map-side distinct), then a global count.
    """
    parts = []
    for t in HISTORY_TABLES:
        df = table(spark, base_dir, t).select(KEY)
        counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(KEY).alias("distinct_keys"))
        parts.append(counts.select(F.lit(t).alias("history_table"), "rows", "distinct_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("*", F.try_divide(F.col("rows").cast("double"), F.col("distinct_keys")).alias("rows_per_key"))


HISTORY_CATEGORIES = (
    ("bureau", "CREDIT_ACTIVE"),
    ("bureau", "CREDIT_TYPE"),
    ("previous_application", "NAME_CONTRACT_STATUS"),
    ("previous_application", "NAME_CONTRACT_TYPE"),
)

HISTORY_CATEGORY_DISTRIBUTION_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS count,
  100.0 * count(*) / sum(count(*)) OVER () AS pct FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"""
    for t, c in HISTORY_CATEGORIES
)


def history_category_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and shares of credit statuses and types and previous contract statuses and types."""
    parts = []
    for t, c in HISTORY_CATEGORIES:
        df = table(spark, base_dir, t)
        counts = df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("count"))
        # One row per category value, so the total is a window over a small table.
        total = F.sum("count").over(Window.partitionBy())
        parts.append(counts.select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "count",
            (F.lit(100.0) * F.col("count") / total).alias("pct"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def matrix_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled feature matrix: cleaned applications with all history blocks."""
    return feature_matrix(spark, base_dir)


def _duplicate_keys_sql(source: str) -> str:
    return f"(SELECT count(*) FROM (SELECT SK_ID_CURR FROM {source} GROUP BY SK_ID_CURR HAVING count(*) > 1))"


FEATURE_MATRIX_CHECK_SQL = f"""WITH b AS ({BUREAU_FEATURES_SQL}),
p AS ({PREVIOUS_FEATURES_SQL}),
pay AS ({PAYMENT_BALANCE_FEATURES_SQL}),
m AS (SELECT a.SK_ID_CURR FROM applications a LEFT JOIN b USING (SK_ID_CURR) LEFT JOIN p USING (SK_ID_CURR)
      LEFT JOIN pay USING (SK_ID_CURR)),
checks AS (
    SELECT 'bureau_features_key_unique' AS check_name, {_duplicate_keys_sql("b")} AS observed, 0 AS expected
    UNION ALL SELECT 'previous_application_features_key_unique', {_duplicate_keys_sql("p")}, 0
    UNION ALL SELECT 'payment_balance_features_key_unique', {_duplicate_keys_sql("pay")}, 0
    UNION ALL SELECT 'matrix_key_unique', {_duplicate_keys_sql("m")}, 0
    UNION ALL SELECT 'matrix_row_count', (SELECT count(*) FROM m) - (SELECT count(*) FROM applications), 0
    UNION ALL SELECT 'matrix_has_target', (SELECT count(*) FROM information_schema.columns
                                           WHERE table_name = 'applications' AND column_name = 'TARGET'), 1)
SELECT check_name, observed::BIGINT AS observed, observed = expected AS passed FROM checks"""


def feature_matrix_contract_check(spark: SparkSession, base_dir: str, strict: bool = True) -> DataFrame:
    """Unique keys in every block and in the matrix, unchanged row count, label present."""
    bureau, prev, pay = history_blocks(spark, base_dir)
    matrix = feature_matrix(spark, base_dir)
    apps = table(spark, base_dir, "applications")

    def dup_count(df: DataFrame, name: str) -> DataFrame:
        return duplicate_keys(df, KEY).agg(F.count(F.lit(1)).alias("observed")).select(
            F.lit(name).alias("check_name"), "observed"
        )

    parts = [
        dup_count(bureau, "bureau_features_key_unique"),
        dup_count(prev, "previous_application_features_key_unique"),
        dup_count(pay, "payment_balance_features_key_unique"),
        dup_count(matrix, "matrix_key_unique"),
        matrix.select(F.lit(1).alias("_s")).unionByName(apps.select(F.lit(-1).alias("_s"))).agg(
            F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("observed")
        ).select(F.lit("matrix_row_count").alias("check_name"), "observed"),
    ]
    has_target = 1 if LABEL in matrix.columns else 0
    parts.append(spark.range(1).select(F.lit("matrix_has_target").alias("check_name"), F.lit(has_target).cast("long").alias("observed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    checks = out.select(
        "check_name",
        "observed",
        F.when(F.col("check_name") == "matrix_has_target", F.col("observed") == 1)
        .otherwise(F.col("observed") == 0)
        .alias("passed"),
    )
    checked = publish_table(spark, checks, "feature_matrix_checks")
    return check_contract(checked, strict=strict)


DISTINCT_LOANS_SQL = """
SELECT SK_ID_CURR, count(DISTINCT SK_ID_PREV)::BIGINT AS loans, count(*)::BIGINT AS rows
FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""


def loan_counts_per_applicant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct previous loans with repayment rows, and rows, per applicant.

    Exact, so well within any error allowed to an estimate, and skew-safe (see
    ``distinct_loan_counts``).
    """
    return distinct_loan_counts(table(spark, base_dir, "installments_payments"))


INSTALLMENT_QUANTILE_POINTS = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_installment_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch percentiles of due day, paid day, amounts and delay over all installments.

    One pass with mergeable sketches: for histories too large to rank exactly,
    each value's rank is within 0.01% of the wanted rank (well inside 1%).
    """
    inst = table(spark, base_dir, "installments_payments")
    columns = {c: F.col(c) for c in ("DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT")}
    columns["PAYMENT_DELAY"] = payment_delay()
    return approx_quantiles(inst, columns, INSTALLMENT_QUANTILE_POINTS)
