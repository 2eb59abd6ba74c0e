"""The served boosted model on a table large enough to judge it, and the checks built on it."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.plans import models, oversight


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


def test_every_tree_has_the_learning_rate_and_ranking_is_useful(spark, large_dir):
    _, meta, _ = models.served_model(spark, large_dir)
    assert meta.weights == [0.05] * meta.best_round
    assert meta.last_round == min(meta.best_round + 50, 1000)
    assert meta.extra["test_auc"] >= 0.65


def test_saved_model_repeats_the_traced_validation_auc(spark, large_dir):
    pipeline, meta, _ = models.served_model(spark, large_dir)
    train, _ = models._split_rows(spark, large_dir, models.feature_matrix(spark, large_dir))
    rows = models._fit_valid(train)[1]
    assert models._auc(models.scored(pipeline, rows)) == pytest.approx(dict(meta.trace)[meta.best_round], abs=1e-6)


def test_calibration_bands(spark, large_dir):
    scored = models.train_boosted_default_model(spark, large_dir).toPandas().sort_values(["probability", "SK_ID_CURR"])
    scored["band"] = -(-10 * np.arange(1, len(scored) + 1) // len(scored))
    want = scored.groupby("band").agg(n=("TARGET", "size"), mean=("probability", "mean"), bad=("TARGET", "sum"))
    got = oversight.calibration_by_band(spark, large_dir).toPandas().sort_values("band").set_index("band")
    assert list(got.index) == list(want.index)
    assert (got.applicants == want.n).all() and (got.defaults == want.bad).all()
    np.testing.assert_allclose(got.gap, want["mean"] - want.bad / want.n)


def test_approvals_by_group(spark):
    rows = [(0.1, 0, "F"), (0.1, 1, "F"), (0.3, 0, "M"), (0.1, 0, "M"), (0.5, 1, "R"), (0.1, 0, "XNA"), (0.1, 0, None)]
    scored = spark.createDataFrame(rows, "probability double, TARGET int, g string")
    got = {r.segment_value: tuple(r)[2:] for r in oversight.approvals_by_group(scored, {"g": ("XNA",)}).collect()}
    assert got == {"F": (2, 100.0, 100.0, 50.0, 1.0), "M": (2, 50.0, 50.0, 0.0, 0.5), "R": (1, 0.0, None, None, 0.0)}
