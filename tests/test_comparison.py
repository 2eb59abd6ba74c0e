"""Comparing models: placements, the error of a gain in AUC, and the jobs built on the trained models."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from riskloom.operators import evaluate as ev
from riskloom.plans import explain, models


def _auc(label, score):
    wins = score[label == 1][:, None] - score[label == 0][None, :]
    return ((wins > 0) + (wins == 0) / 2).mean()


def test_error_of_a_gain_equals_redrawing_the_rows(spark):
    rng = np.random.default_rng(6)
    label = (rng.random(900) < 0.2).astype(int)
    base = np.round(label * 0.5 + rng.normal(size=900), 1)
    model = np.round(base * 0.7 + label * 0.4 + rng.normal(size=900) * 0.5, 1)
    frame = lambda score: spark.createDataFrame([(i, int(y), float(s)) for i, (y, s) in enumerate(zip(label, score))], "k int, label int, score double")
    placed = ev.placements(frame(model), "k").toPandas()
    assert np.allclose(placed.groupby("label").placement.mean(), _auc(label, model))
    draws = [rng.integers(0, 900, 900) for _ in range(1500)]
    lifts = [_auc(label[d], model[d]) - _auc(label[d], base[d]) for d in draws]
    assert ev.lift_error(frame(model), frame(base), "k") == pytest.approx(np.std(lifts), rel=0.1)
    assert ev.lift_error(frame(model).where("label = 1"), frame(base).where("label = 1"), "k") is None


def test_feature_interactions_rank_all_pairs(spark, tiny_dir):
    got = explain.feature_interactions(spark, tiny_dir).toPandas()
    features = models.served_model(spark, tiny_dir)[1].features
    assert len(got) == len(features) * (len(features) - 1) // 2 and (got.feature_a < got.feature_b).all()
    assert list(got["rank"]) == list(range(1, len(got) + 1)) and (np.diff(got.mean_abs_interaction) <= 0).all()
