"""Trees grown from histograms: the same for any layout of the rows, in few Spark jobs, and equal as a Spark model."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from riskloom.operators import boosting
from riskloom.operators.evaluate import roc_auc
from riskloom.operators.train import BoostedPreset

PRESET = BoostedPreset("test", leaves=20, max_depth=5, max_rounds=3)


def _state(spark, parts):
    # Made-up rows: two numbers, one of them with few values, and a category that decides most.
    rng = np.random.default_rng(3)
    x = np.column_stack([np.round(rng.normal(size=3000), 1), rng.integers(0, 3, 3000), rng.integers(0, 6, 3000)])
    y = rng.random(3000) < 1 / (1 + np.exp(2 - x[:, 0] - 2 * np.isin(x[:, 2], [1, 4])))
    rows = spark.createDataFrame([(i, int(b), *map(float, a)) for i, (a, b) in enumerate(zip(x, y))], "k long, y int, a double, b double, c double")
    frame = VectorAssembler(inputCols=list("abc"), outputCol="features").transform(rows).withColumns(
        {"_w": F.lit(1.0), "_judged": F.col("k") % 5 == 0})
    packed = boosting.packed_rows(frame.repartition(parts, "k"), "k", "y").rdd
    binning = boosting.fit_binning(packed, [0, 0, 6], 4000)
    return frame, binning, packed.mapPartitions(lambda part: boosting.binned(part, binning, -1.0)).persist()


def _shape(leaf):
    return (leaf.rows, leaf.total, [(leaf.node.feature, leaf.node.left_bins.tolist()), *map(_shape, leaf.children)] if leaf.children else None)


def test_trees_do_not_depend_on_the_layout(spark, monkeypatch):
    monkeypatch.setattr(boosting, "SMALL_NODE", 700)
    grown = {}
    for parts in (1, 5):
        _, binning, state = _state(spark, parts)
        trees, _ = boosting.grow_trees(state, binning, PRESET, range(1, 4), 5)
        grown[parts] = trees
    assert grown[1][0].children
    assert [_shape(t) for t in grown[1]] == [_shape(t) for t in grown[5]]


@pytest.mark.parametrize("parts", [1, 5])
def test_rounds_go_on_from_stored_rows(spark, monkeypatch, parts):
    monkeypatch.setattr(boosting, "SMALL_NODE", 700)
    _, binning, state = _state(spark, parts)
    at_once, _ = boosting.grow_trees(state, binning, PRESET, range(1, 5), 5)
    _, binning, state = _state(spark, parts)
    first, state = boosting.grow_trees(state, binning, PRESET, range(1, 3), 5)
    second, state = boosting.grow_trees(state, binning, PRESET, range(3, 5), 5)
    assert [_shape(t) for t in first + second] == [_shape(t) for t in at_once]
    assert len(boosting.judged_aucs(state)) == 2


def test_rows_are_not_stored_anew_for_every_tree(spark, monkeypatch):
    _, binning, state = _state(spark, 5)
    stored, persist = [], RDD.persist
    monkeypatch.setattr(RDD, "persist", lambda rdd, *level: stored.append(rdd) or persist(rdd, *level))
    boosting.grow_trees(state, binning, PRESET, range(1, 5), 5)
    assert len(stored) <= 2


def test_spark_model_gives_the_running_margins(spark):
    frame, binning, state = _state(spark, 2)
    trees, after = boosting.grow_trees(state, binning, PRESET, range(1, 4), 5)
    margin = F.lit(-1.0)
    for i, tree in enumerate(trees):
        frame = boosting.as_spark_tree(tree, binning, PRESET.shrinkage).setPredictionCol(f"t{i}").transform(frame)
        margin = margin + PRESET.step * F.col(f"t{i}")
    want = sorted(r[0] for r in frame.where("_judged").select(margin).collect())
    got = sorted(r.margin for r in boosting.judged_margins(after).where("round = 2").collect())
    assert got == pytest.approx(want)


@pytest.mark.parametrize("parts", [1, 5])
def test_aucs_of_all_rounds_take_few_jobs(spark, parts):
    _, binning, state = _state(spark, parts)
    _, after = boosting.grow_trees(state, binning, PRESET, range(1, 4), 5)
    want = roc_auc(boosting.judged_margins(after), "label", "margin", by=["round"]).orderBy("round").collect()
    spark.sparkContext.setJobGroup(f"aucs-{parts}", "aucs")
    got = boosting.judged_aucs(after)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(f"aucs-{parts}")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert got == [r["auc"] for r in want] and len(got) == 3 and None not in got
    assert len(jobs) <= 2


def test_auc_of_one_class_is_missing(spark):
    _, binning, state = _state(spark, 2)
    one_class = state.map(lambda b: replace(b, label=b.label * 0))
    _, after = boosting.grow_trees(one_class, binning, PRESET, range(1, 2), 5)
    assert boosting.judged_aucs(after) == [None]


def test_ten_rounds_on_few_rows_take_few_jobs(spark):
    _, binning, state = _state(spark, 1)
    spark.sparkContext.setJobGroup("ten-rounds", "ten rounds")
    trees, _ = boosting.grow_trees(state, binning, PRESET, range(1, 11), 5)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("ten-rounds")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(trees) == 10 and len(jobs) <= 3


def _block_of_many_features(rows, most=64):
    rng = np.random.default_rng(5)
    sizes = [2, 2, 3, 40, 64, most, 5, 2]
    bins = np.stack([rng.integers(0, n, rows) for n in sizes]).astype(np.min_scalar_type(most))
    label = (rng.random(rows) < 0.1).astype(float)
    return boosting.Block(np.arange(rows, dtype=np.uint64), label, np.ones(rows), np.zeros(rows, bool), bins, np.full(rows, -1.0)), sizes


@pytest.mark.parametrize(("rows", "weight", "most"), [(20_000, 1.0, 64), (20_000, 2.0**20, 64), (20_000, 1.0, 70_000), (900, 1.0, 64)])
def test_features_counted_together_keep_their_own_sums(rows, weight, most):
    block, sizes = _block_of_many_features(rows, most)
    sample = boosting.sample_of(replace(block, weight=block.weight * weight), PRESET, 0)
    root = boosting.Leaf(0, 0.0, 0.0)
    assert len(boosting._counted_together(np.arange(8), sizes, boosting.JOINT_CELLS)) < 8
    got = boosting.histograms(sample, root, 1, np.arange(8), sizes)[:, 0]
    want = [[np.bincount(block.bins[f][sample.rows], w, n) for f, n in enumerate(sizes)]
            for w in (np.ones(len(sample.rows)), sample.weight[sample.rows], sample.total[sample.rows])]
    assert np.array_equal(got, [np.concatenate(sums) for sums in want])


def test_rows_of_a_small_node_lie_feature_by_feature():
    block, _ = _block_of_many_features(1000)
    sample = boosting.sample_of(block, PRESET, 0)
    (number, (bins, weight, total)), = boosting.rows_by_node(sample, boosting.Leaf(3, 0.0, 0.0))
    assert number == 3 and len(weight) == len(total) == len(sample.rows)
    assert bins.flags.c_contiguous and np.array_equal(bins, block.bins[:, sample.rows])
