"""Serving jobs: validate, map and resolve loan requests, complete them from the
training profile, score them with the served model and decide."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import decide as dc
from riskloom.operators.train import probability_column
from riskloom.plans import eda
from riskloom.plans.inputs import KEY, LABEL, Preparation, default_profile, feature_matrix, serving_profile, table
from riskloom.plans.models import served_model
from riskloom.session import input_key, workspace
from riskloom.sources.store import fingerprint, is_folder, publish_table, qualified_path

REQUEST_KEY = "request_id"


def sorted_domain(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-NULL values of a category column."""
    rows = df.where(F.col(col).isNotNull()).select(col).distinct().collect()
    return sorted(r[0] for r in rows)


def education_choices(apps: DataFrame) -> list[str]:
    """The form's education choices: the first four sorted training values."""
    return sorted_domain(apps, "NAME_EDUCATION_TYPE")[:4]


def unique_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan requests with re-delivered copies (same request_id) counted once."""
    return table(spark, base_dir, "loan_requests").dropDuplicates([REQUEST_KEY])


def validated_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    apps = table(spark, base_dir, "applications")
    return dc.validate_requests(unique_requests(spark, base_dir), education_choices(apps))


# Requests counted once, NaN read as missing, with the form's checks: the range and
# choice rules in form order (a NULL breaks its rule; text compared as stored).
CHECKED_REQUESTS_SQL = """checked AS (
    WITH r AS (
        SELECT DISTINCT ON (request_id) * REPLACE (
            CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount,
            CASE WHEN isnan(monthly_payment) THEN NULL ELSE monthly_payment END AS monthly_payment,
            CASE WHEN isnan(years_employed) THEN NULL ELSE years_employed END AS years_employed)
        FROM loan_requests),
    edu AS (SELECT list(e ORDER BY e)[1:4] AS choices
            FROM (SELECT DISTINCT NAME_EDUCATION_TYPE AS e FROM applications WHERE NAME_EDUCATION_TYPE IS NOT NULL))
    SELECT r.*, list_filter([
        CASE WHEN ext_source_2 BETWEEN 300 AND 850 THEN NULL ELSE 'ext_source_2' END,
        CASE WHEN ext_source_3 BETWEEN 300 AND 850 THEN NULL ELSE 'ext_source_3' END,
        CASE WHEN loan_amount >= 0 THEN NULL ELSE 'loan_amount' END,
        CASE WHEN monthly_payment >= 0 THEN NULL ELSE 'monthly_payment' END,
        CASE WHEN age BETWEEN 18 AND 100 THEN NULL ELSE 'age' END,
        CASE WHEN years_employed BETWEEN 0 AND 50 THEN NULL ELSE 'years_employed' END,
        CASE WHEN employer_type IN ('Business Entity', 'Government', 'Self-employed', 'Other') THEN NULL ELSE 'employer_type' END,
        CASE WHEN list_contains(edu.choices, education) THEN NULL ELSE 'education' END,
        CASE WHEN gender IN ('M', 'F') THEN NULL ELSE 'gender' END,
        CASE WHEN debt_ratio BETWEEN 0 AND 100 THEN NULL ELSE 'debt_ratio' END,
        CASE WHEN late_payment_rate BETWEEN 0 AND 100 THEN NULL ELSE 'late_payment_rate' END
    ], lambda x: x IS NOT NULL) AS violations
    FROM r, edu
)"""

VALIDATE_LOAN_REQUESTS_SQL = f"""WITH {CHECKED_REQUESTS_SQL}
SELECT request_id, len(violations) = 0 AS valid, violations FROM checked"""

MAP_REQUEST_FIELDS_SQL = f"""WITH {CHECKED_REQUESTS_SQL}
SELECT request_id, (ext_source_2 - 300) / 550.0 AS EXT_SOURCE_2, (ext_source_3 - 300) / 550.0 AS EXT_SOURCE_3,
       loan_amount::DOUBLE AS AMT_CREDIT, monthly_payment::DOUBLE AS AMT_ANNUITY,
       (-floor(age * 365.25))::BIGINT AS DAYS_BIRTH,
       CASE WHEN years_employed > 0 THEN (-floor(years_employed * 365.25))::BIGINT ELSE 0 END AS DAYS_EMPLOYED,
       gender AS CODE_GENDER, debt_ratio / 100.0 AS BUREAU_DEBT_CREDIT_RATIO, late_payment_rate / 100.0 AS LATE_PAYMENT_RATE
FROM checked WHERE len(violations) = 0"""

REASON_CODES_SQL = f"""WITH {CHECKED_REQUESTS_SQL},
v AS (SELECT * FROM checked WHERE len(violations) = 0)
SELECT request_id, 'External score 2' AS factor, ext_source_2::BIGINT AS value,
       CASE WHEN ext_source_2 < 600 THEN 'adverse' WHEN ext_source_2 >= 750 THEN 'favourable' ELSE 'neutral' END AS impact FROM v
UNION ALL
SELECT request_id, 'External score 3', ext_source_3::BIGINT,
       CASE WHEN ext_source_3 < 600 THEN 'adverse' WHEN ext_source_3 >= 750 THEN 'favourable' ELSE 'neutral' END FROM v
UNION ALL
SELECT request_id, 'Debt ratio', debt_ratio::BIGINT,
       CASE WHEN debt_ratio > 40 THEN 'adverse' WHEN debt_ratio < 20 THEN 'favourable' ELSE 'neutral' END FROM v
UNION ALL
SELECT request_id, 'Late payment rate', late_payment_rate::BIGINT,
       CASE WHEN late_payment_rate > 20 THEN 'adverse' WHEN late_payment_rate < 5 THEN 'favourable' ELSE 'neutral' END FROM v"""


RESOLVE_REQUEST_CATEGORIES_SQL = r"""WITH r AS (SELECT DISTINCT ON (request_id) request_id, employer_type, education FROM loan_requests),
dom AS (SELECT (SELECT list(o ORDER BY o) FROM (SELECT DISTINCT ORGANIZATION_TYPE AS o FROM applications
                                                 WHERE ORGANIZATION_TYPE IS NOT NULL)) AS orgs,
               (SELECT list(e ORDER BY e) FROM (SELECT DISTINCT NAME_EDUCATION_TYPE AS e FROM applications
                                                 WHERE NAME_EDUCATION_TYPE IS NOT NULL)) AS edus)
SELECT request_id,
    CASE WHEN employer_type IS NULL THEN NULL
         WHEN employer_type = 'Business Entity' THEN
             coalesce(list_filter(orgs, lambda x: contains(x, 'Business') OR contains(x, 'Entity'))[1], orgs[1])
         WHEN employer_type = 'Government' THEN
             coalesce(list_filter(orgs, lambda x: contains(x, 'Government') OR contains(lower(x), 'gov'))[1], orgs[1])
         WHEN employer_type = 'Self-employed' THEN
             coalesce(list_filter(orgs, lambda x: contains(x, 'Self') OR contains(lower(x), 'self'))[1], orgs[1])
         ELSE orgs[1] END AS ORGANIZATION_TYPE,
    CASE WHEN education IS NULL THEN NULL
         WHEN list_contains(edus, education) THEN education
         ELSE coalesce(list_filter(edus, lambda x: len(list_filter(string_split_regex(education, '\s+'),
                                                                    lambda w: w <> '' AND contains(x, w))) > 0)[1], edus[1])
    END AS NAME_EDUCATION_TYPE
FROM r, dom"""


def validate_loan_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request: valid flag and broken fields; invalid requests are written to quarantine."""
    checked = validated_requests(spark, base_dir)
    publish_table(spark, checked.where(~F.col("valid")), "quarantined_requests")
    return checked.select(REQUEST_KEY, "valid", "violations")


def map_request_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-unit fields of the valid requests."""
    valid = validated_requests(spark, base_dir).where(F.col("valid"))
    return dc.map_request_fields(valid).select(REQUEST_KEY, *dc.MAPPED_FIELDS)


def _domains(spark: SparkSession, base_dir: str) -> tuple[list[str], list[str]]:
    apps = table(spark, base_dir, "applications")
    return sorted_domain(apps, "ORGANIZATION_TYPE"), sorted_domain(apps, "NAME_EDUCATION_TYPE")


def resolve_request_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employer and education answers of every request mapped onto training categories."""
    orgs, edus = _domains(spark, base_dir)
    out = dc.resolve_categories(unique_requests(spark, base_dir), orgs, edus)
    return out.select(REQUEST_KEY, "ORGANIZATION_TYPE", "NAME_EDUCATION_TYPE")


def reason_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four rule-based reason codes per valid request."""
    valid = validated_requests(spark, base_dir).where(F.col("valid"))
    return dc.reason_codes(valid, REQUEST_KEY)


SERVING_DEFAULT_PROFILE_SQL = f"""WITH {eda.MATRIX_NUMBERS_SQL},
feat AS (SELECT k.column_name, t.ordinal_position AS pos,
                CASE WHEN k.data_type = 'VARCHAR' THEN 'categorical' ELSE 'numeric' END AS kind
         FROM kept k JOIN information_schema.columns t ON t.table_name = 'applications' AND t.column_name = k.column_name
         WHERE k.column_name NOT IN ('SK_ID_CURR', 'TARGET')
         UNION ALL SELECT column_name, 100000 + i, 'numeric' FROM hist_names),
med AS (SELECT column_name, median(x) AS number_value FROM nums GROUP BY column_name)
SELECT row_number() OVER (ORDER BY f.pos)::INT AS position, f.column_name AS feature, f.kind,
       CASE WHEN f.kind = 'numeric' THEN m.number_value END AS number_value,
       CASE WHEN f.kind = 'categorical' THEN fl.fill_text END AS text_value
FROM feat f LEFT JOIN med m USING (column_name) LEFT JOIN fills fl USING (column_name)"""


def serving_default_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact medians and modes of the training feature matrix for completing requests."""
    return serving_profile(spark, base_dir)


def approx_serving_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The serving profile with sketch-based medians, for very large matrices."""
    return default_profile(feature_matrix(spark, base_dir), approximate=True)


class RequestScorer:
    """Decides requests with a served model and the preparation saved with it; reads no training table."""

    def __init__(self, spark: SparkSession, pipeline: PipelineModel, prepared: Preparation, threshold: float = dc.APPROVAL_THRESHOLD):
        self.pipeline, self.prepared, self.threshold = pipeline, prepared, threshold
        self.educations = prepared.domains.get("NAME_EDUCATION_TYPE", [])
        self.organisations = prepared.domains.get("ORGANIZATION_TYPE", [])
        self.education = self.educations[:4]
        self.columns = [c for c in prepared.columns if c not in (KEY, LABEL)]

    @classmethod
    def trained_on(cls, spark: SparkSession, base_dir: str) -> RequestScorer:
        """A scorer with the served model of these tables, which is trained if need be."""
        pipeline, _, folder = served_model(spark, base_dir)
        return cls(spark, pipeline, Preparation.load(spark, folder))

    def validate(self, requests: DataFrame) -> DataFrame:
        return dc.validate_requests(requests, self.education)

    def score_valid(self, valid: DataFrame, keep=(REQUEST_KEY,)) -> DataFrame:
        mapped = dc.resolve_categories(dc.map_request_fields(valid), self.organisations, self.educations)
        feats = dc.complete_features(mapped, self.prepared.profile, self.columns, self.prepared.columns, keep=list(keep))
        out = probability_column(self.pipeline.transform(feats)).select(*keep, "probability")
        return dc.decide(out, self.threshold)


def score_loan_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decisions for the valid requests; quarantine, decisions and reason codes are written."""
    scorer = RequestScorer.trained_on(spark, base_dir)
    checked = scorer.validate(unique_requests(spark, base_dir))
    publish_table(spark, checked.where(~F.col("valid")), "quarantined_requests")
    valid = checked.where(F.col("valid"))
    publish_table(spark, dc.reason_codes(valid, REQUEST_KEY), "request_reason_codes")
    decisions = scorer.score_valid(valid).select(REQUEST_KEY, "probability", "risk_score", "approved", "risk_band")
    return publish_table(spark, decisions, "request_decisions")


def score_loan_request_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decide the request table as a stream and return the drained decisions sink.

    Sinks and checkpoints live below the workspace under a name of the request
    folder, so the job resumes from its checkpoint when more files have arrived
    there, in this session or a later one, and whatever model is served by then.
    A table kept in a single file is new input whenever that file changes.
    """
    from riskloom.streaming.requests import drain, start_request_scoring

    path = f"{base_dir.rstrip('/')}/loan_requests.parquet"
    source, folder = stream_source(spark, path)
    key = input_key(qualified_path(spark, path)) if folder else fingerprint(spark, [path])
    root = f"{workspace(spark)}/streams/{key}"
    scorer = RequestScorer.trained_on(spark, base_dir)
    drain(start_request_scoring(spark, scorer, source, f"{root}/decisions", f"{root}/quarantine", f"{root}/checkpoints"))
    return spark.read.parquet(f"{root}/decisions")


def stream_source(spark: SparkSession, path: str) -> tuple[str, bool]:
    """What a file stream reads for a table: its folder, or a glob that matches its one file; and which it is."""
    folder = is_folder(spark, path)
    return (path if folder else f"{path[:-1]}[{path[-1]}]"), folder
