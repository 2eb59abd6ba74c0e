"""Cutting trees back to a budget of leaves."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from riskloom.operators.pruning import Branch, prune, pruned_tree, weakest_link


def _leaf(weight, total):
    return Branch(None, weight, total)


def test_the_weakest_split_goes_first():
    strong = Branch(None, 20.0, 0.0, (_leaf(10.0, 30.0), _leaf(10.0, -30.0)))
    weak = Branch(None, 20.0, 40.0, (_leaf(10.0, 21.0), _leaf(10.0, 19.0)))
    root = Branch(None, 40.0, 40.0, (strong, weak))
    assert weakest_link(root, 0.0)[3] is weak
    prune(root, 3, 0.0)
    assert root.children and strong.children and not weak.children


def test_splits_that_gain_nothing_after_shrinkage_go():
    root = Branch(None, 4.0, 4.0, (_leaf(2.0, 2.1), _leaf(2.0, 1.9)))
    assert prune(root, 31, 5.0).children is None


def test_pruned_tree_meets_its_budget(spark):
    rng = np.random.default_rng(1)
    x = rng.random((3000, 3))
    rows = [(*map(float, r), float(np.floor(r[0] * 8) + 5 * (r[1] > 0.3) * r[2])) for r in x]
    data = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(spark.createDataFrame(rows, "a double, b double, c double, label double"))
    grown = RandomForestRegressor(numTrees=1, bootstrap=False, maxDepth=8, featureSubsetStrategy="all").fit(data).trees[0]
    leaves = lambda tree: (tree.numNodes + 1) // 2
    assert leaves(grown) > 64
    for budget in (31, 64):
        cut = pruned_tree(grown, budget, 0.0, shift=2.0)
        assert budget - 3 <= leaves(cut) <= budget
    # Without shrinkage the leaves keep the mean of their rows, here moved by the shift.
    found = cut.transform(data).select("prediction", "label").toPandas()
    means = found.groupby("prediction").label.mean()
    assert np.allclose(means.index - 2.0, means)
