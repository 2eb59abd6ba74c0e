"""Evaluation jobs on a benchmark score of the labelled applications, and the split jobs.

The benchmark score is 1 - EXT_SOURCE_2 (a higher external score means lower
risk), over applicants with that score. The same operators evaluate fitted
models in ``riskloom.plans.models``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import evaluate as ev
from riskloom.operators.sampling import class_weights, sample_rows, stratified_split
from riskloom.plans.inputs import KEY, LABEL, table, table_paths
from riskloom.sources.store import fingerprint, stored_table

SEED = 42
CONFUSION_GRID = (0.3, 0.5, 0.7)
SWEEP_GRID = tuple(i / 10 for i in range(1, 9))
COST_GRID = tuple(i / 100 for i in range(10, 90, 5))

SCORED_SQL = """scored AS (
  SELECT SK_ID_CURR, TARGET AS label, 1 - EXT_SOURCE_2 AS score, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY,
         DAYS_BIRTH, DAYS_EMPLOYED
  FROM applications WHERE EXT_SOURCE_2 IS NOT NULL)"""


def benchmark_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """(SK_ID_CURR, label, score, ...) with score = 1 - EXT_SOURCE_2."""
    apps = table(spark, base_dir, "applications")
    return apps.where(F.col("EXT_SOURCE_2").isNotNull()).select(
        KEY, F.col(LABEL).alias("label"), (F.lit(1.0) - F.col("EXT_SOURCE_2")).alias("score"),
        "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_BIRTH", "DAYS_EMPLOYED",
    )


ROC_AUC_SQL = f"""WITH {SCORED_SQL},
d AS (SELECT score, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM scored GROUP BY score),
c AS (SELECT *, sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg FROM d)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (2 * cum_neg - neg))::DOUBLE / (2.0 * sum(pos) * sum(neg)) END AS auc,
       sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives FROM c"""


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of the benchmark score."""
    return ev.roc_auc(benchmark_scores(spark, base_dir))


ROC_CURVE_SQL = f"""WITH {SCORED_SQL},
d AS (SELECT score, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM scored GROUP BY score),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             lead(pos) OVER (ORDER BY score DESC) AS pos_next, lead(neg) OVER (ORDER BY score DESC) AS neg_next,
             row_number() OVER (ORDER BY score DESC) AS i, count(*) OVER () AS k,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N
      FROM d WINDOW w AS (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT 'Infinity'::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT score AS threshold, fp / nullif(N, 0) AS fpr, tp / nullif(P, 0) AS tpr FROM c
WHERE i = 1 OR i = k OR pos_next <> pos OR neg_next <> neg"""


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points of the benchmark score with redundant collinear points dropped."""
    return ev.roc_curve(benchmark_scores(spark, base_dir))


ROC_OPERATING_POINTS_SQL = f"""WITH curve AS ({ROC_CURVE_SQL}),
t AS (SELECT unnest([0.1, 0.3, 0.5])::DOUBLE AS target)
SELECT target, arg_min(threshold, (abs(threshold - target), -threshold)) AS threshold,
       arg_min(fpr, (abs(threshold - target), -threshold)) AS fpr,
       arg_min(tpr, (abs(threshold - target), -threshold)) AS tpr
FROM curve, t GROUP BY target"""


def roc_operating_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points with thresholds nearest 0.1, 0.3 and 0.5."""
    return ev.roc_operating_points(ev.roc_curve(benchmark_scores(spark, base_dir)))


def _grid_sql(grid) -> str:
    return "(SELECT unnest([" + ", ".join(repr(float(t)) for t in grid) + "])::DOUBLE AS threshold)"


def _confusion_sql(grid) -> str:
    return f"""SELECT threshold,
  count_if(label = 0 AND score < threshold)::BIGINT AS tn, count_if(label = 0 AND score >= threshold)::BIGINT AS fp,
  count_if(label = 1 AND score < threshold)::BIGINT AS fn, count_if(label = 1 AND score >= threshold)::BIGINT AS tp
FROM scored, {_grid_sql(grid)} g GROUP BY threshold"""


CONFUSION_MATRIX_SQL = f"WITH {SCORED_SQL} {_confusion_sql(CONFUSION_GRID)}"


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """TN, FP, FN and TP of the benchmark score at cut-offs 0.3, 0.5 and 0.7."""
    return ev.confusion_counts(benchmark_scores(spark, base_dir), CONFUSION_GRID)


CLASSIFICATION_REPORT_SQL = f"""WITH {SCORED_SQL}, c AS ({_confusion_sql([0.5])}),
m AS (SELECT *,
  coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
  coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
  tn + fp AS s0, tp + fn AS s1 FROM c),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, (tp + tn) / (s0 + s1), (s0 + s1)::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, (s0 + s1)::BIGINT FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1),
                 (f0 * s0 + f1 * s1) / (s0 + s1), (s0 + s1)::BIGINT FROM f"""


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support at 0.5 with accuracy and averages."""
    return ev.classification_report(benchmark_scores(spark, base_dir), 0.5)


THRESHOLD_SWEEP_SQL = f"""WITH {SCORED_SQL}, c AS ({_confusion_sql(SWEEP_GRID)})
SELECT threshold, tn, fp, fn, tp, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall, (tp + tn) / (tn + fp + fn + tp) AS accuracy FROM c"""


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and accuracy at cut-offs 0.1 to 0.8."""
    return ev.threshold_sweep(benchmark_scores(spark, base_dir), SWEEP_GRID)


UNIT_ECONOMICS_SQL = """SELECT avg(AMT_CREDIT) AS avg_loan, 0.15::DOUBLE AS margin, 0.60::DOUBLE AS loss_rate,
  avg(AMT_CREDIT) * 0.15 AS profit_per_good_loan, avg(AMT_CREDIT) * 0.60 AS loss_per_default FROM applications"""


def unit_economics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average loan, profit per good loan and loss per default over all applications."""
    return ev.unit_economics(table(spark, base_dir, "applications"))


COST_CURVE_SQL = f"""WITH {SCORED_SQL}, c AS ({_confusion_sql(COST_GRID)}),
e AS (SELECT avg(AMT_CREDIT) AS avg_loan FROM applications)
SELECT threshold, fp, fn, fp * avg_loan * 0.15 / 1e6 AS cost_fp_millions, fn * avg_loan * 0.60 / 1e6 AS cost_fn_millions,
       fp * avg_loan * 0.15 / 1e6 + fn * avg_loan * 0.60 / 1e6 AS total_cost_millions FROM c, e"""


def _costs(spark: SparkSession, base_dir: str) -> DataFrame:
    econ = ev.unit_economics(table(spark, base_dir, "applications"))
    return ev.cost_curve(benchmark_scores(spark, base_dir), econ, COST_GRID)


def cost_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost of rejected good loans and accepted defaults, in millions, at 0.10 to 0.85."""
    return _costs(spark, base_dir)


OPTIMAL_THRESHOLD_SQL = f"""WITH curve AS ({COST_CURVE_SQL})
SELECT threshold, fp, fn, total_cost_millions FROM curve ORDER BY total_cost_millions, threshold LIMIT 1"""


def optimal_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cheapest cut-off on the cost curve."""
    return ev.optimal_threshold(_costs(spark, base_dir))


_TAG_SQL = """CASE WHEN label = 0 AND score < 0.5 THEN 'True Negative' WHEN label = 0 THEN 'False Positive'
  WHEN label = 1 AND score < 0.5 THEN 'False Negative' ELSE 'True Positive' END"""

OUTCOME_COUNTS_SQL = f"WITH {SCORED_SQL} SELECT {_TAG_SQL} AS outcome, count(*)::BIGINT AS count FROM scored GROUP BY 1"


def outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """True and false positives and negatives at 0.5, counted."""
    return ev.outcome_counts(benchmark_scores(spark, base_dir), 0.5)


ERROR_PROFILE_COLUMNS = {
    "mean_income": "AMT_INCOME_TOTAL",
    "mean_credit": "AMT_CREDIT",
    "mean_annuity": "AMT_ANNUITY",
    "mean_days_birth": "DAYS_BIRTH",
    "mean_days_employed": "DAYS_EMPLOYED",
}

ERROR_PROFILE_SQL = f"""WITH {SCORED_SQL} SELECT {_TAG_SQL} AS outcome, count(*)::BIGINT AS rows,
  avg(AMT_INCOME_TOTAL) AS mean_income, avg(AMT_CREDIT) AS mean_credit, avg(AMT_ANNUITY) AS mean_annuity,
  avg(DAYS_BIRTH) AS mean_days_birth, avg(DAYS_EMPLOYED) AS mean_days_employed FROM scored GROUP BY 1"""


def error_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean income, credit, annuity, age and employment per outcome at 0.5."""
    return ev.error_profile(benchmark_scores(spark, base_dir), ERROR_PROFILE_COLUMNS, 0.5)


SCORE_HISTOGRAM_SQL = f"""WITH {SCORED_SQL},
r AS (SELECT CASE WHEN min(score) = max(score) THEN min(score) - 0.5 ELSE min(score) END AS lo,
             CASE WHEN min(score) = max(score) THEN max(score) + 0.5 ELSE max(score) END AS hi FROM scored),
b AS (SELECT range AS bin FROM range(50)),
e AS (SELECT bin, lo + bin * (hi - lo) / 50 AS lower, lo + (bin + 1) * (hi - lo) / 50 AS upper FROM b, r)
SELECT e.bin::INTEGER AS bin, lower, upper,
  (SELECT count(*) FROM scored WHERE score >= lower AND (score < upper OR (e.bin = 49 AND score <= upper)))::BIGINT AS count
FROM e"""


def score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """50-bin equal-width histogram of the benchmark score."""
    return ev.score_histogram(benchmark_scores(spark, base_dir), 50)


BORDERLINE_CASES_SQL = f"""WITH {SCORED_SQL}
SELECT SK_ID_CURR, label::INTEGER AS TARGET, score FROM scored WHERE score > 0.48 AND score < 0.52"""


def borderline_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicants whose benchmark score lies strictly within 0.02 of 0.5."""
    rows = ev.borderline_cases(benchmark_scores(spark, base_dir), 0.5, 0.02)
    return rows.select(KEY, F.col("label").cast("int").alias(LABEL), "score")


# Train quotas by largest remainder, then the first rows of each class in seeded md5 order.
STRATIFIED_SPLIT_SQL = f"""WITH c AS (SELECT TARGET, count(*) AS k FROM applications GROUP BY TARGET),
t AS (SELECT sum(k) AS n, sum(k) - (sum(k) + 4) // 5 AS m FROM c),
b AS (SELECT c.TARGET, c.k, (c.k * t.m) // t.n AS base, (c.k * t.m) % t.n AS rem, t.m FROM c, t),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, k DESC, TARGET) AS pos, m - sum(base) OVER () AS leftover FROM b),
q AS (SELECT TARGET, base + CASE WHEN pos <= leftover THEN 1 ELSE 0 END AS quota FROM r),
h AS (SELECT SK_ID_CURR, TARGET,
             row_number() OVER (PARTITION BY TARGET ORDER BY
                 ('0x' || substr(md5('split:{SEED}:' || SK_ID_CURR::VARCHAR), 1, 13))::BIGINT, SK_ID_CURR) - 1 AS rank0
      FROM applications)
SELECT h.SK_ID_CURR, h.TARGET::INT AS TARGET, CASE WHEN h.rank0 < q.quota THEN 'train' ELSE 'test' END AS split
FROM h JOIN q USING (TARGET)"""

CLASS_WEIGHTS_SQL = f"""WITH s AS ({STRATIFIED_SPLIT_SQL}),
c AS (SELECT TARGET, count(*) AS rows FROM s WHERE split = 'train' GROUP BY TARGET)
SELECT TARGET, rows::BIGINT AS rows, (SELECT sum(rows) FROM c) / (2.0 * rows) AS balanced_weight,
       CASE WHEN TARGET = 1 THEN (SELECT sum(rows) FILTER (WHERE TARGET = 0) FROM c)::DOUBLE / rows ELSE 1.0 END AS positive_weight
FROM c"""

ATTRIBUTION_SAMPLE_SQL = f"""WITH s AS ({STRATIFIED_SPLIT_SQL})
SELECT SK_ID_CURR, TARGET FROM s WHERE split = 'train'
ORDER BY ('0x' || substr(md5('sample:{SEED}:' || SK_ID_CURR::VARCHAR), 1, 13))::BIGINT, SK_ID_CURR
LIMIT 5000"""


def split_table(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """The stored stratified 80/20 split of the labelled applicants."""
    key = fingerprint(spark, table_paths(base_dir, ["applications"]), "split-v1", seed)

    def build() -> DataFrame:
        apps = table(spark, base_dir, "applications")
        return stratified_split(apps, KEY, LABEL, 0.2, seed)

    return stored_table(spark, "stratified_split", key, build)


def stratified_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeatable stratified 80/20 split of labelled applicants into train and test."""
    return split_table(spark, base_dir)


def attribution_sample(spark: SparkSession, base_dir: str, n: int = 5000) -> DataFrame:
    """At most 5,000 training applicants drawn without replacement for Shapley importances."""
    train = split_table(spark, base_dir).where(F.col("split") == "train").select(KEY, LABEL)
    return sample_rows(train, KEY, n, SEED)


def class_weight_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced and negatives-to-positives class weights on the train rows."""
    train = split_table(spark, base_dir).where(F.col("split") == "train")
    return class_weights(train, LABEL)
