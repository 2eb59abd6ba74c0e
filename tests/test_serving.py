"""Request validation, decisions, the batch/stream equivalence and the served model."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from conftest import assert_same_rows

from riskloom.operators import decide as dc
from riskloom.plans import models, serving
from riskloom.plans.inputs import Preparation, build_feature_matrix
from riskloom.streaming.requests import REQUEST_SCHEMA, drain, start_request_scoring

# Made-up requests for the test: one clean row and rows breaking one or more rules.
REQUESTS = [
    dict(request_id=1, ext_source_2=700, ext_source_3=650, loan_amount=1000.0, monthly_payment=50.0, age=30,
         years_employed=3.0, employer_type="Government", education="Higher education", gender="F",
         debt_ratio=10, late_payment_rate=0),
    dict(request_id=2, ext_source_2=299, ext_source_3=None, loan_amount=-1.0, monthly_payment=-0.5, age=101,
         years_employed=50.5, employer_type="Pirate", education="Nowhere", gender="X",
         debt_ratio=101, late_payment_rate=-1),
    dict(request_id=3, ext_source_2=850, ext_source_3=300, loan_amount=0.0, monthly_payment=0.0, age=18,
         years_employed=0.0, employer_type="Other", education="Higher education", gender="M",
         debt_ratio=100, late_payment_rate=100),
]


def _requests(spark):
    fields = [f for f in REQUEST_SCHEMA.fields if f.name not in ("submitted_at", "received_at", "channel")]
    rows = [tuple(r.get(f.name) for f in fields) for r in REQUESTS]
    return spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields))


def test_violations_in_form_order(spark):
    got = dc.validate_requests(_requests(spark), ["Higher education"]).toPandas().set_index("request_id")
    assert list(got.loc[1, "violations"]) == [] and got.loc[1, "valid"]
    assert list(got.loc[2, "violations"]) == list(dc.FIELD_ORDER)
    assert list(got.loc[3, "violations"]) == [] and got.loc[3, "valid"]


def test_reason_codes_four_factors(spark):
    got = dc.reason_codes(_requests(spark)).toPandas()
    assert (got.groupby("request_id").size() == 4).all()
    one = got[got.request_id == 1].set_index("factor")["impact"].to_dict()
    assert one == {"External score 2": "neutral", "External score 3": "neutral",
                   "Debt ratio": "favourable", "Late payment rate": "favourable"}
    two = got[got.request_id == 2].set_index("factor")
    assert two.loc["External score 3", "impact"] == "neutral" and pd.isna(two.loc["External score 3", "value"])


def test_decide_bands_and_threshold(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 0.1999), (3, 0.2), (4, 0.3999), (5, 0.4), (6, 1.0)], "k int, probability double")
    got = dc.decide(df).toPandas().set_index("k")
    assert list(got.approved) == [True, True, False, False, False, False]
    assert list(got.risk_band) == ["Low", "Low", "Medium", "Medium", "High", "High"]
    try:
        dc.decide(df, t=0.6)
    except ValueError:
        pass
    else:
        raise AssertionError("threshold outside 0.05..0.50 accepted")


def test_served_model_scores_and_reloads(spark, tiny_dir):
    test = models.train_boosted_default_model(spark, tiny_dir).toPandas()
    assert test.SK_ID_CURR.is_unique
    assert test.probability.between(0, 1).all()
    assert (test.predicted == (test.probability >= 0.5).astype(int)).all()
    trace = models.boosting_best_iteration(spark, tiny_dir).toPandas().sort_values("round")
    assert list(trace["round"]) == list(range(1, len(trace) + 1))
    assert trace.is_best.sum() == 1
    best_row = trace[trace.is_best].iloc[0]
    assert best_row.valid_auc == trace.valid_auc.max()
    assert best_row["round"] == trace.loc[trace.valid_auc == trace.valid_auc.max(), "round"].min()
    assert len(trace) == min(int(best_row["round"]) + 50, 1000)
    again = models.train_boosted_default_model(spark, tiny_dir).toPandas()
    merged = test.merge(again, on="SK_ID_CURR")
    assert len(merged) == len(test) and np.allclose(merged.probability_x, merged.probability_y, atol=0)


def test_stream_equals_batch(spark, tiny_dir):
    batch = serving.score_loan_requests(spark, tiny_dir).toPandas()
    raw = pd.read_parquet(f"{tiny_dir}/loan_requests.parquet")
    assert batch.request_id.is_unique
    assert set(batch.request_id) <= set(raw.request_id)
    assert batch.probability.between(0, 1).all()
    stream = serving.score_loan_request_stream(spark, tiny_dir).toPandas()
    assert_same_rows(stream[list(batch.columns)], batch)
    # Running the stream job again resumes from its checkpoint and decides nothing twice.
    again = serving.score_loan_request_stream(spark, tiny_dir)
    assert again.count() == len(batch) == again.select("request_id").distinct().count()


def test_quarantine_and_decisions_cover_all_requests(spark, tiny_dir):
    raw = pd.read_parquet(f"{tiny_dir}/loan_requests.parquet")
    checked = serving.validate_loan_requests(spark, tiny_dir).toPandas()
    assert checked.request_id.is_unique and set(checked.request_id) == set(raw.request_id.dropna())
    decided = serving.score_loan_requests(spark, tiny_dir).select("request_id").toPandas()
    assert set(decided.request_id) == set(checked.loc[checked.valid, "request_id"])


def test_saved_preparation_keeps_vanished_categories(spark, tiny_dir, tmp_path):
    _, _, folder = models.served_model(spark, tiny_dir)
    for name in ("applications_test", "previous_application", "installments_payments", "pos_cash_balance", "credit_card_balance"):
        os.symlink(f"{tiny_dir}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    bureau = pd.read_parquet(f"{tiny_dir}/bureau.parquet")
    bureau[bureau.CREDIT_ACTIVE != "Closed"].to_parquet(f"{tmp_path}/bureau.parquet")
    # The new folder has no applications table, so nothing can be fitted again.
    rows = build_feature_matrix(spark, str(tmp_path), "applications_test", Preparation.load(spark, folder)).toPandas()
    assert set(rows.BUREAU_CLOSED.dropna()) == {0} and rows.BUREAU_CREDIT_COUNT.max() > 0
    scored = models.score_applicants(spark, folder, str(tmp_path)).toPandas()
    assert set(scored.SK_ID_CURR) == set(rows.SK_ID_CURR) and scored.probability.between(0, 1).all()


def test_stream_resumes_with_new_requests_and_a_copy(spark, tiny_dir, tmp_path):
    scorer = serving.RequestScorer.trained_on(spark, tiny_dir)
    requests = spark.read.parquet(f"{tiny_dir}/loan_requests.parquet").orderBy("received_at", "request_id").toPandas()
    half = len(requests) // 2
    # Made up: the last request before the stop is delivered again after it.
    parts = [requests[:half], requests[half - 1 :]]
    for session, part in zip((spark, spark.newSession()), parts):
        session.createDataFrame(part, REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/requests")
        drain(start_request_scoring(session, scorer, f"{tmp_path}/requests", *(f"{tmp_path}/{x}" for x in ("decisions", "quarantine", "checkpoints"))))
    sinks = [spark.read.parquet(f"{tmp_path}/{x}").select("request_id").toPandas().request_id for x in ("decisions", "quarantine")]
    decided = pd.concat(sinks)
    assert decided.is_unique and set(decided) == set(requests.request_id)
