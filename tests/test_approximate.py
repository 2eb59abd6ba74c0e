"""Sketch-based jobs against exact answers, within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from conftest import duck

from riskloom.plans import features


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_loan_counts_within_estimate_bounds(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    got = features.loan_counts_per_applicant(spark, base_dir).toPandas()
    want = duck(base_dir).execute(features.DISTINCT_LOANS_SQL).df()
    both = want.merge(got, on="SK_ID_CURR", suffixes=("_exact", ""))
    assert len(both) == len(want) == len(got)
    assert (both.rows == both.rows_exact).all()
    err = (both.loans - both.loans_exact).abs()
    assert (err <= 0.2 * both.loans_exact).all()
    assert (err <= 0.05 * both.loans_exact).mean() >= 0.95


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_installment_quantiles_rank_bounds(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    got = features.approx_installment_quantiles(spark, base_dir).toPandas()
    inst = pd.read_parquet(f"{base_dir}/installments_payments.parquet")
    inst["PAYMENT_DELAY"] = inst.DAYS_ENTRY_PAYMENT - inst.DAYS_INSTALMENT
    assert len(got) == 25
    for _, row in got.iterrows():
        v = np.sort(inst[row.column_name].dropna().to_numpy(dtype=float))
        assert row.n == len(v)
        lo, hi = np.searchsorted(v, row.value, "left"), np.searchsorted(v, row.value, "right")
        assert hi > lo, "value is not a value of the column"
        assert lo - 0.01 * len(v) <= row.p * len(v) <= hi + 0.01 * len(v)


def test_approx_serving_profile_within_rank_bounds(spark, small_dir):
    from riskloom.plans import inputs, serving

    got = serving.approx_serving_profile(spark, small_dir).toPandas().sort_values("position").set_index("feature")
    exact = serving.serving_default_profile(spark, small_dir).toPandas().sort_values("position").set_index("feature")
    matrix = inputs.feature_matrix(spark, small_dir).toPandas()
    assert list(got.index) == list(exact.index)
    assert (got.position == exact.position).all() and (got.kind == exact.kind).all()
    assert got.text_value.fillna("<none>").equals(exact.text_value.fillna("<none>"))
    for feature, row in got[got.kind == "numeric"].iterrows():
        v = np.sort(matrix[feature].dropna().to_numpy(dtype=float))
        if len(v) == 0:
            assert pd.isna(row.number_value)
            continue
        lo, hi = np.searchsorted(v, row.number_value, "left"), np.searchsorted(v, row.number_value, "right")
        assert hi > lo, feature
        assert lo - 0.001 * len(v) <= len(v) / 2 <= hi + 0.001 * len(v), feature
