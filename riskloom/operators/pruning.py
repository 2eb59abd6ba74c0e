"""Cutting a grown regression tree back to a budget of leaves.

Spark ML grows trees level by level and limits their depth only. A deep tree is
therefore grown first, and its weakest splits are undone: those that explain
least for each leaf they add, until the budget is met and every split is worth
its leaves. Leaf values are shrunk towards zero by ``shrinkage``, as if each leaf
held so much more weight without any gradient, so that small leaves say little.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import SparkContext
from pyspark.ml.regression import DecisionTreeRegressionModel


@dataclass
class Branch:
    """A node of a fitted tree: its Spark node, weight, weighted sum of targets, and children if it is split."""

    node: object
    weight: float
    total: float
    children: tuple[Branch, Branch] | None = None

    @classmethod
    def of(cls, node) -> Branch:
        weight, total, *_ = node.impurityStats().stats()
        split = node.subtreeDepth() > 0
        return cls(node, weight, total, (cls.of(node.leftChild()), cls.of(node.rightChild())) if split else None)

    def value(self, shrinkage: float) -> float:
        return self.total / (self.weight + shrinkage)

    def worth(self, shrinkage: float) -> float:
        """How much this node as a leaf lowers the loss (twice, in a second-order expansion)."""
        return self.total**2 / (self.weight + shrinkage)


def weakest_link(branch: Branch, shrinkage: float) -> tuple[int, float, float, Branch | None]:
    """Leaves below, their worth, and the split that gains least for each leaf it adds."""
    if not branch.children:
        return 1, branch.worth(shrinkage), float("inf"), None
    (n, left, a, x), (m, right, b, y) = (weakest_link(c, shrinkage) for c in branch.children)
    own = (left + right - branch.worth(shrinkage)) / (n + m - 1)
    return n + m, left + right, *min([(own, branch), (a, x), (b, y)], key=lambda link: link[0])


def prune(root: Branch, leaves: int, shrinkage: float) -> Branch:
    """Undo splits until at most ``leaves`` are left and each split gains something."""
    while True:
        count, _, gain, weakest = weakest_link(root, shrinkage)
        if weakest is None or (count <= leaves and gain > 0):
            return root
        weakest.children = None


def pruned_tree(tree: DecisionTreeRegressionModel, leaves: int, shrinkage: float, shift: float = 0.0) -> DecisionTreeRegressionModel:
    """The tree within its budget of leaves; ``shift`` is added to all leaf values."""
    jvm = SparkContext.getOrCreate()._jvm.org.apache.spark.ml

    def rebuilt(branch: Branch):
        node, value = branch.node, float(branch.value(shrinkage) + shift)
        if not branch.children:
            return jvm.tree.LeafNode(value, node.impurity(), node.impurityStats())
        left, right = (rebuilt(c) for c in branch.children)
        return jvm.tree.InternalNode(value, node.impurity(), node.gain(), left, right, node.split(), node.impurityStats())

    root = prune(Branch.of(tree._java_obj.rootNode()), leaves, shrinkage)
    return DecisionTreeRegressionModel._from_java(
        jvm.regression.DecisionTreeRegressionModel(f"pruned_{uuid.uuid4().hex[:12]}", rebuilt(root), tree.numFeatures)
    )
