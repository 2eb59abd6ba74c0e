"""Shapley jobs on the served model: attributions add up to its predictions."""

from __future__ import annotations

import numpy as np

from riskloom.plans import explain, models


def test_attributions_add_up_to_model_probability(spark, tiny_dir):
    phi = explain.shap_values(spark, tiny_dir).toPandas()
    scored = models.train_boosted_default_model(spark, tiny_dir).toPandas().set_index("SK_ID_CURR")
    totals = phi.groupby("SK_ID_CURR").agg(phi=("phi", "sum"), base=("base_value", "first"))
    assert set(totals.index) == set(scored.index)
    p = 1.0 / (1.0 + np.exp(-(totals.base + totals.phi)))
    assert np.allclose(p.to_numpy(), scored.loc[totals.index, "probability"].to_numpy(), atol=1e-9)
    # One attribution per applicant and model feature.
    assert (phi.groupby("SK_ID_CURR").size() == phi.feature.nunique()).all()


def test_importance_ranks_descend(spark, tiny_dir):
    imp = explain.shap_importance(spark, tiny_dir).toPandas().sort_values("rank")
    assert list(imp["rank"]) == list(range(1, len(imp) + 1))
    assert (np.diff(imp.mean_abs_phi.to_numpy()) <= 1e-15).all()


def test_waterfall_ends_at_the_margin(spark, tiny_dir):
    phi = explain.shap_values(spark, tiny_dir)
    ids = phi.select("SK_ID_CURR").distinct()
    steps = explain.waterfall(phi, ids, k=5).toPandas()
    pdf = phi.toPandas()
    margin = pdf.groupby("SK_ID_CURR").phi.sum() + pdf.groupby("SK_ID_CURR").base_value.first()
    last = steps.sort_values("position").groupby("SK_ID_CURR").last()
    assert np.allclose(last.running_total.to_numpy(), margin.loc[last.index].to_numpy(), atol=1e-9)
    # Base value first, five largest contributions, then the rest in one row.
    assert set(steps.position) == set(range(0, 7))
    assert (steps[steps.position == 0].feature == "base value").all()
    assert (steps[steps.position == 6].feature == "other features").all()
