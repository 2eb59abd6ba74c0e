"""Each job with a SQL statement of its result is compared with DuckDB on the same tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck

from riskloom.plans import eda, evaluation, features, inputs, serving

CASES = {
    "late_payment_bands": (features.default_rate_by_late_payment_band, features.LATE_BANDS_SQL),
    "bureau": (features.bureau_feature_table, features.BUREAU_FEATURES_SQL),
    "previous": (features.previous_application_feature_table, features.PREVIOUS_FEATURES_SQL),
    "installments": (features.installment_feature_table, features.INSTALLMENT_FEATURES_SQL),
    "pos_cash": (features.pos_cash_feature_table, features.POS_CASH_FEATURES_SQL),
    "credit_card": (features.credit_card_feature_table, features.CREDIT_CARD_FEATURES_SQL),
    "payment_balance": (features.payment_balance_feature_table, features.PAYMENT_BALANCE_FEATURES_SQL),
    "history_coverage": (features.history_coverage_report, features.HISTORY_COVERAGE_SQL),
    "loan_counts": (features.loan_counts_per_applicant, features.DISTINCT_LOANS_SQL),
    "feature_matrix_check": (features.feature_matrix_contract_check, features.FEATURE_MATRIX_CHECK_SQL),
    "history_key_cardinality": (features.history_key_cardinality, features.HISTORY_KEY_CARDINALITY_SQL),
    "history_categories": (features.history_category_distribution, features.HISTORY_CATEGORY_DISTRIBUTION_SQL),
    "class_balance": (eda.class_balance_report, eda.CLASS_BALANCE_SQL),
    "missing_summary": (eda.missing_summary_report, eda.MISSING_SUMMARY_SQL),
    "category_value_distribution": (eda.category_value_distribution, eda.CATEGORY_VALUE_DISTRIBUTION_SQL),
    "category_domains": (inputs.category_domains, eda.CATEGORY_DOMAINS_SQL),
    "categorical_label_codes": (eda.categorical_label_codes, eda.CATEGORICAL_LABEL_CODES_SQL),
    "imputation_values": (eda.imputation_values, eda.IMPUTATION_VALUES_SQL),
    "describe_numeric": (eda.describe_applications, eda.DESCRIBE_NUMERIC_SQL),
    "missing_overview": (eda.missing_overview_report, eda.MISSING_OVERVIEW_SQL),
    "table_profile": (eda.table_profiles, eda.TABLE_PROFILE_SQL),
    "updated_installment_features": (features.updated_installment_features, features.UPDATED_INSTALLMENTS_SQL),
    "box_stats_by_target": (eda.box_stats_by_target, eda.BOX_STATS_BY_TARGET_SQL),
    "sparse_column_report": (eda.sparse_column_report, eda.SPARSE_COLUMN_REPORT_SQL),
    "constant_columns": (eda.constant_matrix_columns, eda.CONSTANT_COLUMNS_SQL),
    "feature_column_catalog": (eda.feature_column_catalog, eda.FEATURE_COLUMN_CATALOG_SQL),
    "correlation_matrix": (eda.matrix_correlations, eda.CORRELATION_MATRIX_SQL),
    "target_correlation": (eda.target_correlation, eda.TARGET_CORRELATION_SQL),
    "correlated_pairs": (eda.correlated_pairs, eda.CORRELATED_PAIRS_SQL),
    "collinear_features": (eda.collinear_features, eda.COLLINEAR_FEATURES_SQL),
    "numeric_histograms": (eda.numeric_histograms, eda.NUMERIC_HISTOGRAMS_SQL),
    "default_rate_by_segment": (eda.default_rate_by_segment, eda.DEFAULT_RATE_BY_SEGMENT_SQL),
    "stratified_split": (evaluation.stratified_split_job, evaluation.STRATIFIED_SPLIT_SQL),
    "class_weights": (evaluation.class_weight_table, evaluation.CLASS_WEIGHTS_SQL),
    "attribution_sample": (evaluation.attribution_sample, evaluation.ATTRIBUTION_SAMPLE_SQL),
    "roc_auc": (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    "validate_loan_requests": (serving.validate_loan_requests, serving.VALIDATE_LOAN_REQUESTS_SQL),
    "map_request_fields": (serving.map_request_fields, serving.MAP_REQUEST_FIELDS_SQL),
    "reason_codes": (serving.reason_codes, serving.REASON_CODES_SQL),
    "resolve_request_categories": (serving.resolve_request_categories, serving.RESOLVE_REQUEST_CATEGORIES_SQL),
    "serving_default_profile": (serving.serving_default_profile, serving.SERVING_DEFAULT_PROFILE_SQL),
    "roc_curve": (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    "roc_operating_points": (evaluation.roc_operating_points, evaluation.ROC_OPERATING_POINTS_SQL),
    "confusion_matrix": (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    "classification_report": (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    "threshold_sweep": (evaluation.threshold_sweep, evaluation.THRESHOLD_SWEEP_SQL),
    "unit_economics": (evaluation.unit_economics, evaluation.UNIT_ECONOMICS_SQL),
    "cost_curve": (evaluation.cost_curve, evaluation.COST_CURVE_SQL),
    "optimal_threshold": (evaluation.optimal_threshold, evaluation.OPTIMAL_THRESHOLD_SQL),
    "outcome_counts": (evaluation.outcome_counts, evaluation.OUTCOME_COUNTS_SQL),
    "error_profile": (evaluation.error_profile, evaluation.ERROR_PROFILE_SQL),
    "score_histogram": (evaluation.score_histogram, evaluation.SCORE_HISTOGRAM_SQL),
    "borderline_cases": (evaluation.borderline_cases, evaluation.BORDERLINE_CASES_SQL),
}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, request, folder, name):
    base_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got = job(spark, base_dir).toPandas()
    want = duck(base_dir).execute(sql).df()
    assert_same_rows(got, want)
