"""Boosted trees grown from histograms.

Every feature value is replaced once by the number of its bin, so that a partition of
rows becomes one compact ``Block``. Large nodes are split level by level: each block
adds up its gradients by node and bin, and the sum of these histograms, whose size
does not depend on the number of rows, gives the best split of each node. Once a node
has few rows, they are shuffled to one task, which grows all that is below it. Every
pass moves the margins on by the trees finished since the rows were last stored.

Gradients are rounded to a binary grid. Their sums are then exact, so a tree depends
neither on the order of the rows nor on the order in which histograms arrive.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.pruning import Branch, prune

GRID = 2.0**20
SUMMARY_SIZE = 1024
SMALL_NODE = 150_000
DIRECT_SUMS = 32
JOINT_CELLS = 4096
FEW_ROWS = 4096
PACKED = "key binary, label binary, weight binary, judged binary, features binary"
COUNT, WEIGHT, TOTAL = range(3)


@dataclass
class Block:
    """The rows of one partition: ``bins`` by feature and row, and ``trail``, the margins of judged rows by round."""

    keys: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    judged: np.ndarray
    bins: np.ndarray
    margin: np.ndarray | None = None
    trail: tuple[np.ndarray, ...] = ()


@dataclass
class Binning:
    """``cuts`` of every numeric feature (None for a categorical one) and the number of bins of all features."""

    cuts: list[np.ndarray | None]
    sizes: list[int]


@dataclass
class Split:
    """A split of a node: which bins of a feature go left, its gain, and count, weight and total on both sides."""

    feature: int
    left_bins: np.ndarray
    gain: float
    left: np.ndarray
    right: np.ndarray


@dataclass
class Leaf(Branch):
    """A node of a growing tree with its number of rows; ``node`` is its split, if it has one."""

    rows: int = 0


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each batch, holding its columns as arrays."""
    for b in batches:
        if b.num_rows:
            columns = [b.column(i).to_numpy(zero_copy_only=False) for i in range(4)] + [b.column(4).flatten().to_numpy()]
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], names=["key", "label", "weight", "judged", "features"])


def packed_rows(rows: DataFrame, key: str, label: str) -> DataFrame:
    """Rows with ``features``, ``_w`` and ``_judged``, packed by batch."""
    return rows.select(
        F.xxhash64(key), F.coalesce(F.col(label) == 1, F.lit(False)).cast("double"), F.col("_w").cast("double"),
        F.col("_judged").cast("double"), vector_to_array("features"),
    ).mapInArrow(pack, PACKED)


def _unpacked(row) -> tuple[Block, np.ndarray]:
    keys = np.frombuffer(row.key, np.int64).view(np.uint64)
    label, weight, judged = (np.frombuffer(c, np.float64) for c in (row.label, row.weight, row.judged))
    values = np.frombuffer(row.features, np.float64).reshape(len(keys), -1)
    return Block(keys, label, weight, judged > 0, np.empty(0)), values


def _summary(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and their counts; of very many, evenly spaced ones stand for those up to them."""
    found, counts = np.unique(values, return_counts=True)
    if len(found) > SUMMARY_SIZE:
        upto = np.cumsum(counts)
        at = np.unique(np.append(0, np.searchsorted(upto, np.linspace(0, upto[-1], SUMMARY_SIZE)[1:])))
        found, counts = found[at], np.diff(upto[at], prepend=0)
    return found, counts


def _cuts(summary: tuple[np.ndarray, np.ndarray], size: int) -> np.ndarray:
    """At most ``size`` - 1 cuts between values, with similar numbers of rows between them; the lowest value stays apart."""
    found, where = np.unique(summary[0], return_inverse=True)
    upto = np.cumsum(np.bincount(where, weights=summary[1]))
    at = np.arange(len(found) - 1)
    if len(found) > size:
        at = np.unique(np.append(0, np.searchsorted(upto, np.linspace(0, upto[-1], size)[1:-1])))
        at = at[at < len(found) - 1]
    return found[at] + (found[at + 1] - found[at]) / 2


def fit_binning(packed: RDD, arities: Sequence[int], max_bins: int) -> Binning:
    """Cuts from all rows that are not judged; ``arities`` has the number of categories, 0 for a numeric feature."""
    numeric = [f for f, n in enumerate(arities) if not n]

    def summaries(row):
        block, values = _unpacked(row)
        values = values[~block.judged]
        return [(f, _summary(values[:, f])) for f in numeric] if len(values) else []

    joined = packed.flatMap(summaries).reduceByKey(lambda a, b: tuple(np.concatenate(c) for c in zip(a, b)))
    found = joined.mapValues(lambda s: _cuts(s, max_bins)).collectAsMap()
    cuts = [None if n else found.get(f, np.empty(0)) for f, n in enumerate(arities)]
    return Binning(cuts, [n or len(c) + 1 for n, c in zip(arities, cuts)])


def binned(packed: Iterator, binning: Binning, margin: float) -> Iterator[Block]:
    """All rows of a partition as one block, starting from the same margin."""
    parts = []
    for row in packed:
        block, values = _unpacked(row)
        bins = np.empty(values.shape[::-1], np.min_scalar_type(max(binning.sizes)))
        for f, cuts in enumerate(binning.cuts):
            bins[f] = values[:, f] if cuts is None else np.searchsorted(cuts, values[:, f])
        parts.append((block.keys, block.label, block.weight, block.judged, bins))
    if parts:
        block = Block(*(np.concatenate(c, axis=-1) for c in zip(*parts)))
        yield replace(block, margin=np.full(len(block.label), margin))


def _drawn(keys: np.ndarray, seed: int, share: float) -> np.ndarray:
    """A repeatable draw of rows by their key."""
    x = keys ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x ^ (x >> np.uint64(31))) < np.uint64(int(share * (2**64 - 1)))


@dataclass
class Sample:
    """The drawn ``rows`` a tree is grown on, with their curvature (``weight``) and gradient (``total``)."""

    bins: np.ndarray
    weight: np.ndarray
    total: np.ndarray
    rows: np.ndarray


def sample_of(block: Block, preset, draw: int) -> Sample:
    p = 1 / (1 + np.exp(-2 * block.margin))
    weight = np.rint(block.weight * p * (1 - p) * GRID) / GRID
    total = np.rint(block.weight * (block.label - p) / 2 * GRID) / GRID
    fit = ~block.judged
    if preset.subsample < 1:
        fit = fit & _drawn(block.keys, preset.seed + draw, preset.subsample)
    return Sample(block.bins, weight, total, np.flatnonzero(fit))


def _reached(bins: np.ndarray, rows: np.ndarray, branch: Leaf) -> Iterator[tuple[Leaf, np.ndarray]]:
    """The leaves below ``branch`` with the rows that reach them."""
    if not branch.children:
        yield branch, rows
        return
    goes_left = branch.node.left_bins[bins[branch.node.feature][rows]]
    for child, part in zip(branch.children, (rows[goes_left], rows[~goes_left])):
        yield from _reached(bins, part, child)


def _open_rows(sample: Sample, root: Leaf) -> list[tuple[int, np.ndarray]]:
    """Rows of every leaf that is still open; its number stands in place of its split."""
    return [(leaf.node, rows) for leaf, rows in _reached(sample.bins, sample.rows, root) if leaf.node is not None]


def rows_by_node(sample: Sample, root: Leaf) -> list[tuple[int, tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Bins, weights and totals of the rows of every open leaf.

    The bins of a feature stay next to each other, as they are read feature by feature.
    """
    return [(i, (sample.bins.take(rows, axis=1), sample.weight[rows], sample.total[rows])) for i, rows in _open_rows(sample, root) if len(rows)]


def _counted_together(features: np.ndarray, sizes: Sequence[int], cells: int) -> list[list[int]]:
    """Places in ``features`` of those whose combined bins need at most ``cells`` cells, by group."""
    groups, used = [], cells + 1
    for i in sorted(range(len(features)), key=lambda i: sizes[features[i]]):
        used *= sizes[features[i]]
        if used > cells:
            groups.append([])
            used = sizes[features[i]]
        groups[-1].append(i)
    return groups


def histograms(sample: Sample, root: Leaf, open_leaves: int, features: np.ndarray, sizes: Sequence[int]) -> np.ndarray:
    """Counts, weights and totals by open leaf and bin of all ``features``.

    Adding up rows costs far more than adding up cells, so several features are
    counted by their combined bins in one go, and each one's sums are taken from those.
    With few rows the calls cost most, so all features share one.
    """
    parts = _open_rows(sample, root)
    rows = np.concatenate([part for _, part in parts])
    place = np.repeat([number for number, _ in parts], [len(part) for _, part in parts])
    weight, total, found = sample.weight[rows], sample.total[rows], [np.empty(0)] * len(features)
    if len(rows) <= FEW_ROWS:
        ends = np.cumsum([sizes[f] for f in features])
        starts, cells = np.append(0, ends[:-1]), open_leaves * ends[-1]
        at = (sample.bins[features[:, None], rows] + starts[:, None] + place * ends[-1]).ravel()
        sums = [np.bincount(at, minlength=cells), *(np.bincount(at, np.tile(w, len(features)), cells) for w in (weight, total))]
        return np.stack(sums).reshape(3, open_leaves, -1)
    # A row adds a unit above the sum of all weights, so that one sum holds both count and weight, if it stays exact.
    unit = 2.0 ** np.frexp(weight.sum())[1]
    packed = (len(rows) + 1) * unit * GRID <= 2.0**53
    counted = weight + unit if packed else weight
    own, joint, at = (np.empty(len(rows), kind) for kind in (sample.bins.dtype, np.min_scalar_type(max(JOINT_CELLS, *sizes)), np.int64))
    for group in _counted_together(features, sizes, min(JOINT_CELLS, len(rows) // (2 * open_leaves))):
        shape = [sizes[features[i]] for i in group]
        joint[:] = 0
        for i, size in zip(group, shape):
            np.take(sample.bins[features[i]], rows, out=own, mode="clip")
            np.multiply(joint, size, out=joint)
            np.add(joint, own, out=joint)
        width = math.prod(shape)
        cells = open_leaves * width
        np.multiply(place, width, out=at)
        np.add(at, joint, out=at)
        sums = [np.bincount(at, counted, cells), np.bincount(at, total, cells)]
        if packed:
            count = np.floor(sums[0] / unit)
            sums = [count, sums[0] - count * unit, sums[1]]
        else:
            sums = [np.bincount(at, minlength=cells), *sums]
        sums = np.stack(sums)
        for i, size in zip(group, shape):
            sums = sums.reshape(3, open_leaves, size, -1)
            found[i] = sums.sum(axis=3)
            sums = sums.sum(axis=2)
    return np.concatenate(found, axis=2)


def best_splits(sums: np.ndarray, features: np.ndarray, binning: Binning, min_rows: int, shrinkage: float) -> list[tuple[np.ndarray, Split | None]]:
    """Count, weight and total of each node, and its split with the highest gain; ``sums`` has them by node and bin.

    Categories are ordered by their mean gradient, and then cut like numbers.
    """
    sizes = np.array([binning.sizes[f] for f in features])
    starts = np.cumsum(sizes) - sizes
    order = np.tile(np.arange(sums.shape[2]), (sums.shape[1], 1))
    for f, start, size in zip(features, starts, sizes):
        if binning.cuts[f] is None:
            part = sums[:, :, start:start + size]
            order[:, start:start + size] = start + np.argsort(part[TOTAL] / (part[WEIGHT] + shrinkage + 1 / GRID), axis=1, kind="stable")
    upto = np.cumsum(np.take_along_axis(sums, order[None], axis=2), axis=2)
    before = np.where(starts > 0, upto[:, :, starts - 1], 0)
    whole = upto[:, :, sizes[0] - 1]
    left = upto - np.repeat(before, sizes, axis=2)
    right = whole[:, :, None] - left
    worth = lambda s: s[TOTAL] ** 2 / (s[WEIGHT] + shrinkage + 1 / GRID)
    gains = np.where((left[COUNT] >= min_rows) & (right[COUNT] >= min_rows), worth(left) + worth(right) - worth(whole)[:, None], 0)
    found = []
    for i, at in enumerate(np.argmax(gains, axis=1)):
        split = None
        if gains[i, at] > 0:
            which = int(np.searchsorted(starts, at, side="right")) - 1
            left_bins = np.zeros(sizes[which], bool)
            left_bins[order[i, starts[which]:at + 1] - starts[which]] = True
            split = Split(int(features[which]), left_bins, float(gains[i, at]), left[:, i, at], right[:, i, at])
        found.append((whole[:, i], split))
    return found


def _leaf(stats: np.ndarray) -> Leaf:
    return Leaf(None, float(stats[WEIGHT]), float(stats[TOTAL]), rows=int(stats[COUNT]))


def _numbered(leaves: Sequence[Leaf]) -> None:
    for i, leaf in enumerate(leaves):
        leaf.node = i


def _grow(root: Leaf, depth: int, sums_of: Callable, features: np.ndarray, binning: Binning, preset, small: int = 0) -> list[tuple[Leaf, int]]:
    """Split leaves level by level; those of at most ``small`` rows are left, and returned with the levels they may still grow.

    No tree within the budget has more than ``leaves`` - 1 splits, so only that many of a level are followed.
    Of two siblings only the smaller is summed up; the other has what remains of their parent's sums.
    """
    able = lambda leaf: leaf.rows >= 2 * preset.min_rows
    asked, siblings, left_over = [root], [None], []
    for levels in range(depth, 0, -1):
        _numbered(asked)
        sums, level = sums_of(root, len(asked)), []
        for i, (leaf, sibling) in enumerate(zip(asked, siblings)):
            leaf.node = None
            level.append((leaf, sums[:, i]))
            if sibling:
                level.append((sibling[0], sibling[1] - sums[:, i]))
        level = [(leaf, own) for leaf, own in level if leaf is root or (able(leaf) and leaf.rows > small)]
        best = best_splits(np.stack([own for _, own in level], axis=1), features, binning, preset.min_rows, preset.shrinkage)
        if level[0][0] is root:
            root.weight, root.total, root.rows = float(best[0][0][WEIGHT]), float(best[0][0][TOTAL]), int(best[0][0][COUNT])
        found = [(leaf, own, split) for (leaf, own), (_, split) in zip(level, best) if split]
        asked, siblings = [], []
        for leaf, own, split in sorted(found, key=lambda x: -x[2].gain)[:preset.leaves - 1]:
            leaf.node, leaf.children = split, (_leaf(split.left), _leaf(split.right))
            left_over += [(c, levels - 1) for c in leaf.children if able(c) and c.rows <= small and levels > 1]
            fewer, more = sorted(leaf.children, key=lambda c: c.rows)
            if able(more) and more.rows > small:
                asked.append(fewer)
                siblings.append((more, own))
        if not asked:
            break
    return left_over


def _grow_here(sample: Sample, depth: int, features: np.ndarray, binning: Binning, preset) -> Leaf:
    root = Leaf(None, 0.0, 0.0)
    _grow(root, depth, lambda tree, n: histograms(sample, tree, n, features, binning.sizes), features, binning, preset)
    return root


def _features(binning: Binning, preset, number: int) -> np.ndarray:
    """The features that tree ``number`` may use."""
    count, share = len(binning.sizes), 1.0 if preset.feature_subset == "all" else float(preset.feature_subset)
    return np.sort(np.random.default_rng([preset.seed, number]).permutation(count)[:max(1, round(share * count))])


def grow_tree(state: RDD, binning: Binning, preset, number: int, draw: int) -> Leaf:
    """One tree on the log-loss at the current margins, cut back to its budget of leaves.

    Large nodes are split by histograms summed over all blocks. The rows of each
    small node are then brought together, and what is below it grows in one task.
    """
    features, sizes = _features(binning, preset, number), binning.sizes

    def summed(tree: Leaf, open_leaves: int) -> np.ndarray:
        parts = state.map(lambda b: histograms(sample_of(b, preset, draw), tree, open_leaves, features, sizes))
        return parts.treeReduce(np.add, depth=1 if parts.getNumPartitions() <= DIRECT_SUMS else 2)

    root = Leaf(None, 0.0, 0.0)
    small = _grow(root, preset.max_depth, summed, features, binning, preset, SMALL_NODE)
    if small:
        _numbered([leaf for leaf, _ in small])
        levels = [depth for _, depth in small]

        def subtree(item):
            bins, weight, total = (np.concatenate(c, axis=-1) for c in zip(*item[1]))
            return item[0], _grow_here(Sample(bins, weight, total, np.arange(len(weight))), levels[item[0]], features, binning, preset)

        dealt = state.flatMap(lambda b: rows_by_node(sample_of(b, preset, draw), root))
        grown = dealt.groupByKey(min(len(small), 2 * state.getNumPartitions())).map(subtree).collectAsMap()
        for i, (leaf, _) in enumerate(small):
            leaf.node, leaf.children = grown[i].node, grown[i].children
    return prune(root, preset.leaves, preset.shrinkage)


def grow_trees(state: RDD, binning: Binning, preset, numbers: Sequence[int], redraw: int) -> tuple[list[Leaf], RDD]:
    """The trees of the given rounds, and the rows with their margins after them; rows are drawn anew every ``redraw`` rounds.

    Their trail has these rounds only. ``state`` is no longer stored afterwards.
    """
    if state.getNumPartitions() == 1:
        def rounds(block: Block) -> tuple[Block, list[Leaf]]:
            trees, block = [], replace(block, trail=())
            for n in numbers:
                root = _grow_here(sample_of(block, preset, (n - 1) // redraw), preset.max_depth, _features(binning, preset, n), binning, preset)
                trees.append(prune(root, preset.leaves, preset.shrinkage))
                block = advance(block, trees[-1], preset.step, preset.shrinkage)
            return block, trees

        grown = state.map(rounds).persist(StorageLevel.MEMORY_AND_DISK)
        trees = grown.map(lambda pair: pair[1]).first()
        state.unpersist()
        return trees, grown.map(lambda pair: pair[0]).persist(StorageLevel.MEMORY_AND_DISK)
    trees: list[Leaf] = []
    for n in numbers:
        trees.append(grow_tree(_moved_on(state, trees, preset), binning, preset, n, (n - 1) // redraw))
    after = _moved_on(state, trees, preset).persist(StorageLevel.MEMORY_AND_DISK)
    after.count()
    state.unpersist()
    return trees, after


def advance(block: Block, tree: Leaf, step: float, shrinkage: float) -> Block:
    """Move the margins on by one tree."""
    margin = block.margin.copy()
    for leaf, rows in _reached(block.bins, np.arange(len(margin)), tree):
        margin[rows] += step * leaf.value(shrinkage)
    return replace(block, margin=margin, trail=(*block.trail, margin[block.judged]))


def _unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label, trail in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            label = np.frombuffer(label, np.float64).astype(np.int32)
            for number, margin in enumerate(np.frombuffer(trail, np.float64).reshape(-1, len(label)) if len(label) else ()):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(label), number, np.int32)), pa.array(label), pa.array(margin)],
                                                 names=["round", "label", "margin"])


def judged_margins(blocks: RDD) -> DataFrame:
    """(round, label, margin) of the judged rows after each round of their trail."""
    packed = blocks.map(lambda b: (bytearray(b.label[b.judged].tobytes()), bytearray(np.concatenate(b.trail).tobytes())))
    return packed.toDF("label binary, trail binary").mapInArrow(_unfold, "round int, label int, margin double")


def _beaten_pairs(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[int, int, int]:
    """Twice the pairs whose positive has the higher margin, ties counting one half; positives; negatives."""
    margin, label = (np.concatenate(c) for c in zip(*parts))
    found, place = np.unique(margin, return_inverse=True)
    positives = np.bincount(place, label, len(found)).astype(np.int64)
    negatives = np.bincount(place, minlength=len(found)) - positives
    return int(positives @ (2 * np.cumsum(negatives) - negatives)), int(positives.sum()), int(negatives.sum())


def judged_aucs(blocks: RDD) -> list[float | None]:
    """Exact AUC of the judged rows after each round of their trail; None if a class is missing.

    Margins are dealt out by range, so that each task ranks a slice of them.
    """
    slices = blocks.getNumPartitions()
    edges = np.empty(0)
    if slices > 1:
        shares = np.arange(1, slices) / slices
        edges = np.median(blocks.map(lambda b: np.quantile(b.trail[-1], shares) if len(b.trail[-1]) else np.zeros(len(shares))).collect(), axis=0)

    def dealt(block: Block):
        label = block.label[block.judged]
        for number, margin in enumerate(block.trail):
            place = np.searchsorted(edges, margin)
            for i in range(slices):
                yield (number, i), (margin[place == i], label[place == i])

    found = dict(blocks.flatMap(dealt).groupByKey(slices).mapValues(_beaten_pairs).collect())
    aucs = []
    for number in range(1 + max((number for number, _ in found), default=-1)):
        pairs = positives = negatives = 0
        for i in range(slices):
            own, above, below = found[number, i]
            pairs += own + 2 * above * negatives
            positives, negatives = positives + above, negatives + below
        aucs.append(pairs / (2.0 * positives * negatives) if positives and negatives else None)
    return aucs


def _moved_on(state: RDD, trees: Sequence[Leaf], preset) -> RDD:
    """The rows after some more trees, which alone are in their trail.

    Following a few trees costs far less than storing all rows anew, so every pass does it for itself.
    """
    if not trees:
        return state
    trees = tuple(trees)
    return state.map(lambda b: reduce(lambda moved, tree: advance(moved, tree, preset.step, preset.shrinkage), trees, replace(b, trail=())))


def with_saved_margins(blocks: RDD, state: RDD) -> RDD:
    """``blocks`` with the margins of ``state``, which are written out so that later work need not repeat earlier rounds."""
    margins = state.map(lambda b: b.margin)
    margins.checkpoint()
    margins.count()
    state.unpersist()
    return blocks.zip(margins).map(lambda pair: replace(pair[0], margin=pair[1])).persist(StorageLevel.MEMORY_AND_DISK)


def as_spark_tree(tree: Leaf, binning: Binning, shrinkage: float, shift: float = 0.0) -> DecisionTreeRegressionModel:
    """The tree as a Spark ML model; ``shift`` is added to all leaf values."""
    context = SparkContext.getOrCreate()
    jvm, new_array = context._jvm, context._gateway.new_array
    nodes, calculator = jvm.org.apache.spark.ml.tree, jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator

    def doubles(values):
        out = new_array(jvm.double, len(values))
        for i, v in enumerate(values):
            out[i] = float(v)
        return out

    def built(leaf: Leaf):
        value = float(leaf.value(shrinkage) + shift)
        stats = calculator(doubles([leaf.weight, leaf.total, leaf.total**2 / leaf.weight if leaf.weight else 0.0]), leaf.rows)
        if not leaf.children:
            return nodes.LeafNode(value, 0.0, stats)
        feature, left_bins = leaf.node.feature, leaf.node.left_bins
        if binning.cuts[feature] is None:
            split = nodes.CategoricalSplit(feature, doubles(np.flatnonzero(left_bins)), len(left_bins))
        else:
            split = nodes.ContinuousSplit(feature, float(binning.cuts[feature][left_bins.sum() - 1]))
        return nodes.InternalNode(value, 0.0, leaf.node.gain / leaf.weight, *(built(c) for c in leaf.children), split, stats)

    model = jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel
    return DecisionTreeRegressionModel._from_java(model(f"grown_{uuid.uuid4().hex[:12]}", built(tree), len(binning.sizes)))
