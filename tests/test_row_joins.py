"""Reports over many rows join only their own small results, and agree with a plain computation."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.operators import evaluate, profile
from riskloom.operators.ordered import running_sums


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up scores with ties, gaps and one constant column.
    rng = np.random.default_rng(8)
    data = [(int(y), float(s) / 40, None if s % 7 == 0 else float(s) ** 3, 2.0) for y, s in zip(rng.integers(0, 2, 900), rng.integers(0, 41, 900))]
    return spark.createDataFrame(data, "label int, score double, wide double, flat double").repartition(4)


def test_previous_value_crosses_buckets(spark):
    frame = spark.createDataFrame([(i, i * i) for i in range(50)], "at long, v long").repartition(3)
    got = {r["at"]: r["prev_v"] for r in running_sums(frame, ["at"], ["v"], buckets=7, previous=["v"]).collect()}
    assert got == {i: (i - 1) ** 2 if i else None for i in range(50)}


def test_roc_curve_keeps_the_corners(rows):
    full = {tuple(r) for r in evaluate.roc_curve(rows, drop_intermediate=False).collect()}
    kept = sorted(tuple(r) for r in evaluate.roc_curve(rows).collect())
    assert set(kept) <= full
    area = lambda points: np.trapezoid([p[2] for p in points], [p[1] for p in points])
    assert area(kept[::-1]) == pytest.approx(area(sorted(full)[::-1]))


def test_histogram_and_box_agree_with_numpy(rows):
    data = rows.toPandas()
    got = profile.histograms(rows, ["wide", "flat"], 10).toPandas().sort_values("bin")
    for name in ("wide", "flat"):
        assert got[got.column_name == name]["count"].tolist() == np.histogram(data[name].dropna(), 10)[0].tolist()
    boxes = profile.box_stats(rows, ["wide", "flat"], "label").toPandas().set_index(["column_name", "label"])
    for (name, label), box in boxes.iterrows():
        v = data[data.label == label][name].dropna()
        q1, q3 = v.quantile([0.25, 0.75])
        inside = v[(v >= q1 - 1.5 * (q3 - q1)) & (v <= q3 + 1.5 * (q3 - q1))]
        assert tuple(box[["n", "q1", "q3", "lower_whisker", "upper_whisker", "outliers"]]) == (len(v), q1, q3, inside.min(), inside.max(), len(v) - len(inside))
    assert len(boxes) == 4


def test_histogram_plan_joins_after_counting(rows):
    plan = profile.histograms(rows, ["wide"], 10)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Aggregate", 1)
    assert "Join" in above and "Join" not in below
