"""Exact pairwise Shapley interactions of a tree ensemble, computed inside Spark tasks.

For one leaf with value v, a coalition S is worth v * prod_{i in S} o_i *
prod_{i not in S} z_i over the features on the leaf's path (see ``shapley``). The
interaction of features a and b is then v * (o_a - z_a) * (o_b - z_b) times the
weighted sum of prod o * prod z over all splits of the other path features into
two sets. The weights k! (m - k)! / (m + 1)! are the integrals of t^k (1 - t)^(m - k)
from 0 to 1, so the sum is the integral of prod_i (z_i (1 - t) + o_i t): a
polynomial, which a few Gauss-Legendre points integrate exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa

from riskloom.operators.shapley import patterns_of

INTERACTION_SCHEMA = "a int, b int, total double"
BATCH_ROWS = 1024


def interactions(prepared: list[dict], x: np.ndarray, num_features: int) -> np.ndarray:
    """Rows x features x features: the interaction of each pair, at its lower feature number first."""
    out = np.zeros((num_features, num_features, len(x)))
    for pt in prepared:
        for leaves, o, places in patterns_of(pt, x):
            depth = o.shape[2]
            feat, z = pt["feat"][leaves], pt["z"][leaves, :depth]
            points, weights = np.polynomial.legendre.leggauss(depth // 2 + 1)
            points, weights = (points + 1) / 2, weights / 2
            lift = o - z
            mixed = z[..., None] * (1 - points) + o[..., None] * points
            for a, b in combinations(range(depth), 2):
                others = [s for s in range(depth) if s not in (a, b)]
                both = (pt["v"][leaves] * lift[:, :, a] * lift[:, :, b] * (mixed[:, :, others].prod(axis=2) @ weights)).T
                for i, place in enumerate(places):
                    low, high = sorted((feat[i, a], feat[i, b]))
                    out[low, high] += both[i][place]
    return out.transpose(2, 0, 1)


def interaction_mapper(prepared: list[dict], num_features: int):
    """``mapInArrow`` function: feature arrays ``x`` -> sums of absolute interactions; pair (-1, -1) counts the rows."""

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((num_features, num_features)), 0
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, num_features)
            for at in range(0, len(x), BATCH_ROWS):
                total += np.abs(interactions(prepared, x[at : at + BATCH_ROWS], num_features)).sum(axis=0)
            rows += len(x)
        a, b = np.nonzero(total)
        columns = [np.append(a, -1).astype(np.int32), np.append(b, -1).astype(np.int32), np.append(total[a, b], rows)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "total"])

    return fn
