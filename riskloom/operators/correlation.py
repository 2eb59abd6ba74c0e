"""Pairwise-complete Pearson correlation for wide tables.

For k columns there are k*(k+1)/2 pairs, far too many for one SQL aggregate.
Each partition instead computes, with NumPy on an Arrow batch, the masked
cross-product sums of shifted values for all pairs (a few k-by-k matrix
products), emits them as rows, and a ``groupBy(pair)`` adds the partitions up.
Only pairs, not rows, are shuffled. Values are shifted by the column means
first so the sums do not cancel.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTIAL_SCHEMA = "a int, b int, n double, sa double, sb double, saa double, sbb double, sab double"


def _partial_sums(shift: np.ndarray):
    k = len(shift)

    def fn(batches):
        n = np.zeros((k, k))
        sa = np.zeros((k, k))
        saa = np.zeros((k, k))
        sab = np.zeros((k, k))
        seen = False
        for batch in batches:
            if batch.num_rows == 0:
                continue
            seen = True
            x = np.column_stack([
                np.asarray(batch.column(i).to_numpy(zero_copy_only=False), dtype=np.float64) for i in range(k)
            ])
            m = ~np.isnan(x)
            z = np.where(m, x - shift, 0.0)
            mf = m.astype(np.float64)
            n += mf.T @ mf
            sa += z.T @ mf
            saa += (z * z).T @ mf
            sab += z.T @ z
        if not seen:
            return
        ia, ib = np.triu_indices(k)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ia.astype(np.int32)), pa.array(ib.astype(np.int32)),
                pa.array(n[ia, ib]), pa.array(sa[ia, ib]), pa.array(sa[ib, ia]),
                pa.array(saa[ia, ib]), pa.array(saa[ib, ia]), pa.array(sab[ia, ib]),
            ],
            names=["a", "b", "n", "sa", "sb", "saa", "sbb", "sab"],
        )

    return fn


def correlation_matrix(df: DataFrame, cols: Sequence[str], rel_eps: float = 1e-12) -> DataFrame:
    """(col_a, col_b, r) for every ordered pair, diagonal included.

    r uses rows where both values are present; it is NULL with fewer than two
    such rows or when either column is constant on them.
    """
    cols = list(cols)
    spark = df.sparkSession
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    shift = np.array([means[f"m{i}"] if means[f"m{i}"] is not None else 0.0 for i in range(len(cols))])
    values = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(f"x{i}") for i, c in enumerate(cols)])
    partial = values.mapInArrow(_partial_sums(shift), _PARTIAL_SCHEMA)
    tot = partial.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ["n", "sa", "sb", "saa", "sbb", "sab"]])
    n, sa, sb, saa, sbb, sab = (F.col(c) for c in ["n", "sa", "sb", "saa", "sbb", "sab"])
    cov = n * sab - sa * sb
    va = n * saa - sa * sa
    vb = n * sbb - sb * sb
    tiny_a = va <= F.lit(rel_eps) * n * saa
    tiny_b = vb <= F.lit(rel_eps) * n * sbb
    r = F.when((n < 2) | tiny_a | tiny_b, F.lit(None).cast("double")).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(va * vb)))
    )
    r = F.when((F.col("a") == F.col("b")) & r.isNotNull(), F.lit(1.0)).otherwise(r)
    names = spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "i int, name string")
    upper = tot.select("a", "b", r.alias("r"))
    lower = upper.where(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "r")
    both = upper.unionByName(lower)
    na = names.select(F.col("i").alias("a"), F.col("name").alias("col_a"))
    nb = names.select(F.col("i").alias("b"), F.col("name").alias("col_b"))
    return both.join(F.broadcast(na), "a").join(F.broadcast(nb), "b").select("col_a", "col_b", "r")
