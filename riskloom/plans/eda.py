"""Exploration and data-quality jobs over the applications and the feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import feature_family
from riskloom.operators.clean import (
    apply_cleaning,
    constant_columns,
    fit_cleaning,
    label_code_table,
    numeric_columns,
    string_columns,
)
from riskloom.operators.correlation import correlation_matrix
from riskloom.operators.profile import (
    box_stats,
    class_balance,
    describe_numeric,
    histograms,
    kind_of,
    missing_overview,
    missing_summary,
    rate_by_segment,
    table_profile,
    value_distribution,
)
from riskloom.plans import features
from riskloom.plans.inputs import FEATURE_TABLES, KEY, LABEL, feature_matrix, table, table_paths
from riskloom.sources.store import fingerprint, publish_table, stored_table
from riskloom.sources.tables import LOAN_TABLES


def table_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and per-column type, kind and non-NULL count of every loan table."""
    parts = [table_profile(table(spark, base_dir, t), t) for t in LOAN_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of every numeric application column."""
    apps = table(spark, base_dir, "applications")
    return describe_numeric(apps, numeric_columns(apps, exclude=[KEY]))


def category_value_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of each value of every categorical application column."""
    apps = table(spark, base_dir, "applications")
    return value_distribution(apps, string_columns(apps))


CLASS_BALANCE_SQL = """
SELECT TARGET, count(*)::BIGINT AS count, count(*) / sum(count(*)) OVER () AS share,
       100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM applications GROUP BY TARGET
"""


def class_balance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repaid and defaulted applicants with counts and shares."""
    return class_balance(table(spark, base_dir, "applications"))


def missing_summary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All application columns ranked by missing values."""
    return missing_summary(table(spark, base_dir, "applications"))


def missing_overview_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missingness of the whole applications table in one row."""
    return missing_overview(table(spark, base_dir, "applications"))


SEGMENTS = ("NAME_CONTRACT_TYPE", "CODE_GENDER", "NAME_INCOME_TYPE")

DEFAULT_RATE_BY_SEGMENT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS segment_column, {c} AS segment_value, count(*)::BIGINT AS applicants,
  count_if(TARGET = 1)::BIGINT AS defaults, 100.0 * count_if(TARGET = 1) / count(*) AS default_rate_pct
  FROM applications WHERE {c} IS NOT NULL {"AND " + c + " <> 'XNA'" if c == "CODE_GENDER" else ""} GROUP BY {c}"""
    for c in SEGMENTS
)


def default_rate_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default rates by contract type, gender (placeholder XNA left out) and income type."""
    apps = table(spark, base_dir, "applications")
    return rate_by_segment(apps, SEGMENTS, LABEL, exclude={"CODE_GENDER": ["XNA"]})


def _matrix_numeric(matrix: DataFrame, keep_label: bool) -> list[str]:
    skip = [KEY] if keep_label else [KEY, LABEL]
    return numeric_columns(matrix, exclude=skip)


def numeric_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """40-bin equal-width histograms of every numeric feature of the feature matrix."""
    m = feature_matrix(spark, base_dir)
    return histograms(m, _matrix_numeric(m, keep_label=False), bins=40)


def box_stats_by_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot figures of the first five days-past-due and overdue features, by class."""
    m = feature_matrix(spark, base_dir)
    cols = [c for c in m.columns if ("DPD" in c or "OVERDUE" in c)][:5]
    return box_stats(m, cols, LABEL)


def matrix_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r of every pair of numeric matrix columns (label included), stored once per input."""
    key = fingerprint(spark, table_paths(base_dir, FEATURE_TABLES), "corr-v1")

    def build() -> DataFrame:
        m = feature_matrix(spark, base_dir)
        return correlation_matrix(m, _matrix_numeric(m, keep_label=True))

    return stored_table(spark, "correlation_matrix", key, build)


def target_correlation(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k numeric columns most positively correlated with the label, label included."""
    corr = matrix_correlations(spark, base_dir)
    with_label = corr.where((F.col("col_b") == LABEL) & F.col("r").isNotNull())
    w = Window.orderBy(F.col("r").desc(), F.col("col_a"))
    return with_label.select(F.row_number().over(w).cast("int").alias("rank"), F.col("col_a").alias("column_name"), "r").where(
        F.col("rank") <= k
    )


def _positions(spark: SparkSession, cols: list[str]) -> DataFrame:
    return spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "name string, pos int")


def correlated_pairs(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    """Unordered pairs of different numeric columns with abs(r) above the threshold."""
    m = feature_matrix(spark, base_dir)
    cols = _matrix_numeric(m, keep_label=True)
    pos = _positions(spark, cols)
    corr = matrix_correlations(spark, base_dir)
    pa = pos.select(F.col("name").alias("col_a"), F.col("pos").alias("pa"))
    pb = pos.select(F.col("name").alias("col_b"), F.col("pos").alias("pb"))
    return corr.join(F.broadcast(pa), "col_a").join(F.broadcast(pb), "col_b").where(
        (F.col("pa") < F.col("pb")) & (F.abs("r") > threshold)
    ).select("col_a", "col_b", "r")


def collinear_features(spark: SparkSession, base_dir: str, threshold: float = 0.85) -> DataFrame:
    """Features with abs(r) above the threshold against some earlier feature, with the earliest one."""
    m = feature_matrix(spark, base_dir)
    cols = _matrix_numeric(m, keep_label=False)
    pos = _positions(spark, cols)
    corr = matrix_correlations(spark, base_dir)
    pa = pos.select(F.col("name").alias("col_a"), F.col("pos").alias("pa"))
    pb = pos.select(F.col("name").alias("col_b"), F.col("pos").alias("pb"))
    hits = corr.join(F.broadcast(pa), "col_a").join(F.broadcast(pb), "col_b").where(
        (F.col("pa") < F.col("pb")) & (F.abs("r") > threshold)
    )
    first = hits.groupBy("col_b").agg(F.min(F.struct("pa", "col_a", "r")).alias("_f"))
    return first.select(F.col("col_b").alias("column_name"), F.col("_f.col_a").alias("partner"), F.col("_f.r").alias("r"))


def sparse_column_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing share of every matrix column with flags above 40% and 70% (nothing dropped)."""
    from riskloom.operators.clean import missing_table

    m = missing_table(feature_matrix(spark, base_dir))
    pct = F.lit(100.0) * F.col("missing") / F.col("rows")
    return m.select("column_name", pct.alias("missing_pct")).select(
        "column_name", "missing_pct", (F.col("missing_pct") > 40).alias("over_40"), (F.col("missing_pct") > 70).alias("over_70")
    )


def imputation_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill value of every kept application column: exact median or most frequent text."""
    apps = table(spark, base_dir, "applications")
    rules = fit_cleaning(apps)
    kept = [c for c in apps.columns if c not in (KEY, LABEL) and c not in rules.dropped]
    rows = rules.to_rows(kept)
    df = spark.createDataFrame(rows, "column_name string, kind string, fill_number double, fill_text string")
    return publish_table(spark, df, "imputation_values")


def categorical_label_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted integer codes of every categorical application column after NULL -> Missing."""
    apps = table(spark, base_dir, "applications")
    return publish_table(spark, label_code_table(apps, string_columns(apps)), "categorical_label_codes")


def constant_matrix_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric matrix features whose non-NULL values never vary, with that value."""
    m = feature_matrix(spark, base_dir)
    return constant_columns(m, _matrix_numeric(m, keep_label=False))


def feature_column_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matrix columns by position, role, kind and feature family."""
    m = feature_matrix(spark, base_dir)
    rows = []
    for i, f in enumerate(m.schema.fields):
        role = "key" if f.name == KEY else ("label" if f.name == LABEL else "feature")
        rows.append((i + 1, f.name, role, kind_of(f.dataType)))
    df = spark.createDataFrame(rows, "position int, column_name string, role string, kind string")
    return df.select("*", F.when(F.col("role") == "feature", feature_family("column_name")).alias("family"))


def clean_applications_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free applications: sparse columns dropped, medians and modes filled; written out."""
    apps = table(spark, base_dir, "applications")
    return publish_table(spark, apply_cleaning(apps, fit_cleaning(apps)), "clean_applications")


# Every application value as (column_name, JSON value), with the column's declared type.
_APPLICATION_CELLS_SQL = """cells AS (
    SELECT e.key AS column_name, e.value AS v, t.data_type
    FROM applications a, json_each(to_json(a)) e
    JOIN information_schema.columns t ON t.table_name = 'applications' AND t.column_name = e.key
)"""

MISSING_SUMMARY_SQL = f"""WITH {_APPLICATION_CELLS_SQL},
miss AS (SELECT column_name, count(*) FILTER (WHERE json_type(v) = 'NULL') AS missing, count(*) AS rows
         FROM cells GROUP BY column_name)
SELECT column_name, missing::BIGINT AS missing, 100.0 * missing / rows AS missing_pct,
       row_number() OVER (ORDER BY missing DESC, column_name)::INT AS rank
FROM miss"""

CATEGORY_VALUE_DISTRIBUTION_SQL = f"""WITH {_APPLICATION_CELLS_SQL},
c AS (SELECT column_name, json_extract_string(v, '$') AS value, count(*) AS count
      FROM cells WHERE data_type = 'VARCHAR' AND json_type(v) <> 'NULL' GROUP BY ALL)
SELECT column_name, value, count::BIGINT AS count,
       count / sum(count) OVER (PARTITION BY column_name) AS share,
       100.0 * count / sum(count) OVER (PARTITION BY column_name) AS pct
FROM c"""

CATEGORY_DOMAINS_SQL = f"""WITH {_APPLICATION_CELLS_SQL},
d AS (SELECT DISTINCT column_name, json_extract_string(v, '$') AS value
      FROM cells WHERE data_type = 'VARCHAR' AND json_type(v) <> 'NULL')
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY value)::INT AS position, value FROM d"""

CATEGORICAL_LABEL_CODES_SQL = f"""WITH {_APPLICATION_CELLS_SQL},
d AS (SELECT DISTINCT column_name, coalesce(json_extract_string(v, '$'), 'Missing') AS value
      FROM cells WHERE data_type = 'VARCHAR')
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS code FROM d"""

IMPUTATION_VALUES_SQL = f"""WITH {_APPLICATION_CELLS_SQL},
kept AS (SELECT column_name, any_value(data_type) AS data_type FROM cells
         WHERE column_name NOT IN ('SK_ID_CURR', 'TARGET')
         GROUP BY column_name HAVING 100.0 * count(*) FILTER (WHERE json_type(v) = 'NULL') / count(*) <= 40),
nums AS (SELECT c.column_name, median(json_extract(c.v, '$')::DOUBLE) AS fill_number
         FROM cells c JOIN kept k USING (column_name)
         WHERE k.data_type <> 'VARCHAR' AND json_type(c.v) <> 'NULL' GROUP BY c.column_name),
counts AS (SELECT c.column_name, json_extract_string(c.v, '$') AS value, count(*) AS n
           FROM cells c JOIN kept k USING (column_name)
           WHERE k.data_type = 'VARCHAR' AND json_type(c.v) <> 'NULL' GROUP BY ALL),
texts AS (SELECT column_name, arg_min(value, (-n, value)) AS fill_text FROM counts GROUP BY column_name)
SELECT k.column_name, CASE WHEN k.data_type = 'VARCHAR' THEN 'categorical' ELSE 'numeric' END AS kind,
       nums.fill_number, texts.fill_text
FROM kept k LEFT JOIN nums USING (column_name) LEFT JOIN texts USING (column_name)"""

DESCRIBE_NUMERIC_SQL = f"""WITH {_APPLICATION_CELLS_SQL},
nums AS (SELECT column_name, json_extract(v, '$')::DOUBLE AS x FROM cells
         WHERE data_type IN ('BIGINT', 'INTEGER', 'DOUBLE') AND column_name <> 'SK_ID_CURR')
SELECT column_name, count(x)::BIGINT AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM nums GROUP BY column_name"""

MISSING_OVERVIEW_SQL = f"""WITH {_APPLICATION_CELLS_SQL},
per AS (SELECT column_name, count(*) FILTER (WHERE json_type(v) = 'NULL') AS missing, count(*) AS rows
        FROM cells GROUP BY column_name)
SELECT count(*)::INT AS columns, count(*) FILTER (WHERE missing > 0)::INT AS columns_with_missing,
       sum(rows)::BIGINT AS total_cells, sum(missing)::BIGINT AS total_missing,
       avg(100.0 * missing / rows) AS mean_missing_pct, median(100.0 * missing / rows) AS median_missing_pct,
       max(100.0 * missing / rows) AS max_missing_pct
FROM per"""

# Spark SQL names of the column types found in the tables, and their kinds.
_SPARK_TYPE_SQL = """CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
    WHEN 'VARCHAR' THEN 'string' ELSE 'timestamp' END"""
_KIND_SQL = """CASE WHEN c.data_type IN ('BIGINT', 'INTEGER', 'DOUBLE') THEN 'numeric'
    WHEN c.data_type = 'VARCHAR' THEN 'categorical' ELSE 'temporal' END"""

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, c.column_name, c.ordinal_position::INT AS position,
    {_SPARK_TYPE_SQL} AS data_type, {_KIND_SQL} AS kind, n.rows::BIGINT AS rows, coalesce(nn.non_null, 0)::BIGINT AS non_null
FROM information_schema.columns c
CROSS JOIN (SELECT count(*) AS rows FROM {t}) n
LEFT JOIN (SELECT e.key, count(*) FILTER (WHERE json_type(e.value) <> 'NULL') AS non_null
           FROM {t} a, json_each(to_json(a)) e GROUP BY e.key) nn ON nn.key = c.column_name
WHERE c.table_name = '{t}'"""
    for t in LOAN_TABLES
)

# The first five matrix columns whose name mentions days past due or overdue amounts.
BOX_STATS_COLUMNS = ("BUREAU_OVERDUE_MAX", "BUREAU_OVERDUE_MEAN", "BUREAU_DAYS_OVERDUE_MAX", "POS_AVG_DPD", "POS_MAX_DPD")

BOX_STATS_BY_TARGET_SQL = f"""WITH b AS ({features.BUREAU_FEATURES_SQL}),
pay AS ({features.PAYMENT_BALANCE_FEATURES_SQL}),
m AS (SELECT a.TARGET, b.BUREAU_OVERDUE_MAX::DOUBLE AS BUREAU_OVERDUE_MAX, b.BUREAU_OVERDUE_MEAN::DOUBLE AS BUREAU_OVERDUE_MEAN,
             b.BUREAU_DAYS_OVERDUE_MAX::DOUBLE AS BUREAU_DAYS_OVERDUE_MAX, p.POS_AVG_DPD::DOUBLE AS POS_AVG_DPD,
             p.POS_MAX_DPD::DOUBLE AS POS_MAX_DPD
      FROM applications a LEFT JOIN b USING (SK_ID_CURR) LEFT JOIN pay p USING (SK_ID_CURR)),
long AS (UNPIVOT m ON {", ".join(BOX_STATS_COLUMNS)} INTO NAME column_name VALUE x),
q AS (SELECT column_name, TARGET, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM long GROUP BY ALL)
SELECT q.column_name, q.TARGET, q.n::BIGINT AS n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(l.x) FILTER (WHERE l.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(l.x) FILTER (WHERE l.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE l.x < q.q1 - 1.5 * (q.q3 - q.q1) OR l.x > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS outliers
FROM q JOIN long l ON l.column_name = q.column_name AND l.TARGET IS NOT DISTINCT FROM q.TARGET
GROUP BY q.column_name, q.TARGET, q.n, q.q1, q.median, q.q3"""

# Feature-matrix cells in long form: kept application columns (at most 40% missing,
# key and label always kept; gaps are filled, so they count as present) and the
# history blocks left-joined to every applicant.
_MATRIX_CELLS_SQL = f"""{_APPLICATION_CELLS_SQL},
kept AS (SELECT column_name, any_value(data_type) AS data_type FROM cells GROUP BY column_name
         HAVING column_name IN ('SK_ID_CURR', 'TARGET')
             OR 100.0 * count(*) FILTER (WHERE json_type(v) = 'NULL') / count(*) <= 40),
b AS ({features.BUREAU_FEATURES_SQL}),
p AS ({features.PREVIOUS_FEATURES_SQL}),
pay AS ({features.PAYMENT_BALANCE_FEATURES_SQL}),
hist AS (SELECT b.* EXCLUDE (SK_ID_CURR), p.* EXCLUDE (SK_ID_CURR), pay.* EXCLUDE (SK_ID_CURR)
         FROM applications a LEFT JOIN b USING (SK_ID_CURR) LEFT JOIN p USING (SK_ID_CURR)
         LEFT JOIN pay USING (SK_ID_CURR)),
hist_cells AS (SELECT e.key AS column_name, e.value AS v FROM hist h, json_each(to_json(h)) e)"""

SPARSE_COLUMN_REPORT_SQL = f"""WITH {_MATRIX_CELLS_SQL},
miss AS (SELECT column_name, 100.0 * count(*) FILTER (WHERE json_type(v) = 'NULL') / count(*) AS missing_pct
         FROM hist_cells GROUP BY column_name
         UNION ALL SELECT column_name, 0.0 FROM kept)
SELECT column_name, missing_pct, missing_pct > 40 AS over_40, missing_pct > 70 AS over_70 FROM miss"""

CONSTANT_COLUMNS_SQL = f"""WITH {_MATRIX_CELLS_SQL},
vals AS (SELECT c.column_name, json_extract(c.v, '$')::DOUBLE AS x FROM cells c JOIN kept k USING (column_name)
         WHERE k.data_type IN ('BIGINT', 'INTEGER', 'DOUBLE') AND c.column_name NOT IN ('SK_ID_CURR', 'TARGET')
           AND json_type(c.v) <> 'NULL'
         UNION ALL
         SELECT column_name, json_extract(v, '$')::DOUBLE FROM hist_cells WHERE json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
SELECT column_name, min(x) AS value FROM vals GROUP BY column_name HAVING min(x) = max(x)"""

FEATURE_COLUMN_CATALOG_SQL = f"""WITH {_MATRIX_CELLS_SQL},
app AS (SELECT k.column_name, row_number() OVER (ORDER BY t.ordinal_position) AS position,
               CASE WHEN k.data_type = 'VARCHAR' THEN 'categorical' ELSE 'numeric' END AS kind
        FROM kept k JOIN information_schema.columns t ON t.table_name = 'applications' AND t.column_name = k.column_name),
names AS (SELECT unnest(json_keys(to_json(h))) AS column_name, generate_subscripts(json_keys(to_json(h)), 1) AS i
          FROM (SELECT * FROM hist LIMIT 1) h),
htypes AS (SELECT column_name, bool_or(json_type(v) = 'VARCHAR') AS is_text FROM hist_cells GROUP BY column_name),
cols AS (SELECT column_name, position, kind FROM app
         UNION ALL
         SELECT n.column_name, (SELECT count(*) FROM app) + n.i,
                CASE WHEN coalesce(t.is_text, false) THEN 'categorical' ELSE 'numeric' END
         FROM names n LEFT JOIN htypes t USING (column_name))
SELECT position::INT AS position, column_name,
       CASE column_name WHEN 'SK_ID_CURR' THEN 'key' WHEN 'TARGET' THEN 'label' ELSE 'feature' END AS role, kind,
       CASE WHEN column_name IN ('SK_ID_CURR', 'TARGET') THEN NULL
            WHEN starts_with(column_name, 'BUREAU_') THEN 'Bureau'
            WHEN starts_with(column_name, 'PREV_') THEN 'Previous Apps'
            WHEN starts_with(column_name, 'EXT_SOURCE') THEN 'External Scores'
            WHEN contains(column_name, 'PAYMENT') OR contains(column_name, 'PAID') OR contains(column_name, 'LATE')
                THEN 'Payment Behavior'
            ELSE 'Application' END AS family
FROM cols"""

# Numeric feature-matrix values by applicant: kept application columns with their
# fill values, then the history block columns; pos is the matrix column order.
MATRIX_NUMBERS_SQL = f"""{_MATRIX_CELLS_SQL},
fills AS ({IMPUTATION_VALUES_SQL}),
app_cols AS (SELECT k.column_name, t.ordinal_position AS pos FROM kept k
             JOIN information_schema.columns t ON t.table_name = 'applications' AND t.column_name = k.column_name
             WHERE k.data_type IN ('BIGINT', 'INTEGER', 'DOUBLE') AND k.column_name <> 'SK_ID_CURR'),
hist_names AS (SELECT unnest(json_keys(to_json(h))) AS column_name, generate_subscripts(json_keys(to_json(h)), 1) AS i
               FROM (SELECT * FROM hist LIMIT 1) h),
num_cols AS (SELECT column_name, pos FROM app_cols
             UNION ALL SELECT column_name, 100000 + i FROM hist_names),
hist_k AS (SELECT a.SK_ID_CURR AS id, b.* EXCLUDE (SK_ID_CURR), p.* EXCLUDE (SK_ID_CURR), pay.* EXCLUDE (SK_ID_CURR)
           FROM applications a LEFT JOIN b USING (SK_ID_CURR) LEFT JOIN p USING (SK_ID_CURR)
           LEFT JOIN pay USING (SK_ID_CURR)),
nums AS (SELECT a.SK_ID_CURR AS id, e.key AS column_name,
                coalesce(TRY_CAST(json_extract(e.value, '$') AS DOUBLE), f.fill_number) AS x
         FROM applications a, json_each(to_json(a)) e
         JOIN app_cols c ON c.column_name = e.key LEFT JOIN fills f ON f.column_name = e.key
         UNION ALL
         SELECT h.id, e.key, TRY_CAST(json_extract(e.value, '$') AS DOUBLE)
         FROM hist_k h, json_each(to_json(h)) e WHERE e.key <> 'id')"""

_CORRELATIONS_SQL = f"""{MATRIX_NUMBERS_SQL},
vals AS (SELECT * FROM nums WHERE x IS NOT NULL),
stats AS (SELECT a.column_name AS col_a, b.column_name AS col_b, count(*) AS n, corr(a.x, b.x) AS r,
                 var_pop(a.x) AS va, var_pop(b.x) AS vb, avg(a.x * a.x) AS qa, avg(b.x * b.x) AS qb
          FROM vals a JOIN vals b USING (id) GROUP BY ALL),
corrs AS (SELECT ca.column_name AS col_a, cb.column_name AS col_b, ca.pos AS pos_a, cb.pos AS pos_b,
                 CASE WHEN s.n IS NULL OR s.n < 2 OR s.va <= 1e-12 * s.qa OR s.vb <= 1e-12 * s.qb THEN NULL
                      WHEN ca.column_name = cb.column_name THEN 1.0
                      ELSE greatest(-1.0, least(1.0, s.r)) END AS r
          FROM num_cols ca CROSS JOIN num_cols cb
          LEFT JOIN stats s ON s.col_a = ca.column_name AND s.col_b = cb.column_name)"""

CORRELATION_MATRIX_SQL = f"WITH {_CORRELATIONS_SQL} SELECT col_a, col_b, r FROM corrs"

TARGET_CORRELATION_SQL = f"""WITH {_CORRELATIONS_SQL}
SELECT row_number() OVER (ORDER BY r DESC, col_a)::INT AS rank, col_a AS column_name, r
FROM corrs WHERE col_b = 'TARGET' AND r IS NOT NULL ORDER BY r DESC, col_a LIMIT 10"""

CORRELATED_PAIRS_SQL = f"""WITH {_CORRELATIONS_SQL}
SELECT col_a, col_b, r FROM corrs WHERE pos_a < pos_b AND abs(r) > 0.8"""

COLLINEAR_FEATURES_SQL = f"""WITH {_CORRELATIONS_SQL}
SELECT col_b AS column_name, arg_min(col_a, pos_a) AS partner, arg_min(r, pos_a) AS r
FROM corrs WHERE pos_a < pos_b AND abs(r) > 0.85 AND col_a <> 'TARGET' AND col_b <> 'TARGET'
GROUP BY col_b"""

NUMERIC_HISTOGRAMS_SQL = f"""WITH {MATRIX_NUMBERS_SQL},
vals AS (SELECT column_name, x FROM nums WHERE x IS NOT NULL AND column_name <> 'TARGET'),
rng AS (SELECT column_name, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM vals GROUP BY column_name),
guess AS (SELECT v.column_name, v.x, r.lo, r.hi,
                 least(greatest(floor((v.x - r.lo) / ((r.hi - r.lo) / 40.0)), 0), 39)::INT AS k
          FROM vals v JOIN rng r USING (column_name)),
binned AS (SELECT column_name,
                  least(greatest(CASE WHEN x < lo + k * (hi - lo) / 40.0 THEN k - 1
                                      WHEN x >= lo + (k + 1) * (hi - lo) / 40.0 THEN k + 1 ELSE k END, 0), 39) AS bin
           FROM guess),
counts AS (SELECT column_name, bin, count(*) AS n FROM binned GROUP BY ALL)
SELECT r.column_name, g.bin::INT AS bin, r.lo + g.bin * (r.hi - r.lo) / 40.0 AS lower,
       r.lo + (g.bin + 1) * (r.hi - r.lo) / 40.0 AS upper, coalesce(c.n, 0)::BIGINT AS count
FROM rng r CROSS JOIN (SELECT range AS bin FROM range(40)) g
LEFT JOIN counts c ON c.column_name = r.column_name AND c.bin = g.bin"""
