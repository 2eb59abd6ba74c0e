"""Profiling and cleaning jobs against pandas on the same tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from riskloom.plans import eda, inputs


@pytest.fixture(scope="module")
def apps(small_dir):
    return pd.read_parquet(f"{small_dir}/applications.parquet")


def test_describe_matches_pandas(spark, small_dir, apps):
    got = eda.describe_applications(spark, small_dir).toPandas().set_index("column_name")
    numeric = [c for c in apps.columns if apps[c].dtype.kind in "if" and c != "SK_ID_CURR"]
    want = apps[numeric].describe().T
    for c in numeric:
        for mine, theirs in [("q25", "25%"), ("q50", "50%"), ("q75", "75%"), ("std", "std"), ("mean", "mean")]:
            x, y = got.loc[c, mine], want.loc[c, theirs]
            assert (pd.isna(x) and pd.isna(y)) or np.isclose(x, y, rtol=1e-12), (c, mine, x, y)


def test_matrix_correlations_match_pandas(spark, small_dir):
    m = inputs.feature_matrix(spark, small_dir).toPandas()
    numeric = [c for c in m.columns if m[c].dtype.kind in "if" and c != "SK_ID_CURR"]
    want = m[numeric].corr()
    got = eda.matrix_correlations(spark, small_dir).toPandas()
    assert len(got) == len(numeric) ** 2
    w = np.array([want.loc[a, b] for a, b in zip(got.col_a, got.col_b)])
    same = np.isclose(got.r.to_numpy(dtype=float), w, atol=1e-9) | (got.r.isna().to_numpy() & np.isnan(w))
    assert same.all()


def test_clean_applications_match_pandas(spark, small_dir, apps):
    got = eda.clean_applications_table(spark, small_dir).toPandas()
    keep = [c for c in apps.columns if c in ("SK_ID_CURR", "TARGET") or apps[c].isna().mean() * 100 <= 40]
    want = apps[keep].copy()
    for c in keep:
        if c in ("SK_ID_CURR", "TARGET"):
            continue
        if want[c].dtype.kind in "if":
            want[c] = want[c].fillna(want[c].median())
        else:
            counts = want[c].value_counts()
            want[c] = want[c].fillna(sorted(counts[counts == counts.max()].index)[0])
    assert got.isna().sum().sum() == 0
    got = got.sort_values("SK_ID_CURR").reset_index(drop=True)
    want = want.sort_values("SK_ID_CURR").reset_index(drop=True)
    pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)


def test_histograms_follow_edge_formula(spark, small_dir):
    m = inputs.feature_matrix(spark, small_dir).toPandas()
    got = eda.numeric_histograms(spark, small_dir).toPandas()
    for c in ["AMT_INCOME_TOTAL", "EXT_SOURCE_2", "DAYS_BIRTH"]:
        v = m[c].dropna().to_numpy(dtype=float)
        lo, hi = v.min(), v.max()
        width = hi - lo
        idx = np.minimum(np.floor((v - lo) / (width / 40)).astype(int), 39) if width > 0 else np.zeros(len(v), int)
        want = np.bincount(idx, minlength=40)
        mine = got[got.column_name == c].sort_values("bin")["count"].to_numpy()
        assert mine.sum() == len(v)
        # Values on a bin edge may fall either side of it under floating point; totals must agree
        # and at most a handful of rows may move between neighbouring bins.
        assert np.abs(mine - want).sum() <= 4, (c, mine, want)


def test_feature_matrix_keys_unique_and_complete(spark, odd_dir):
    m = inputs.feature_matrix(spark, odd_dir)
    apps = pd.read_parquet(f"{odd_dir}/applications.parquet")
    assert m.select("SK_ID_CURR").distinct().count() == m.count() == apps.SK_ID_CURR.nunique()
