"""Operators on small built rows (with NULLs, ties and repeated keys) against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
from conftest import assert_same_rows
from pyspark.sql import functions as F

from riskloom.operators.correlation import correlation_matrix
from riskloom.operators.evaluate import roc_auc
from riskloom.operators.ordered import row_ranks
from riskloom.operators.quantiles import approx_quantiles, exact_quantiles, from_ordered_integer, modes, ordered_integer, to_long
from riskloom.operators.sampling import sample_rows, stratified_split, train_quotas


def _groups_frame(spark, seed=7, n=3000):
    rng = np.random.default_rng(seed)
    # Group "hot" holds most rows; values are rounded so ties are common.
    g = rng.choice(["hot", "b", "c", "single"], size=n, p=[0.7, 0.2, 0.0997, 0.0003])
    v = np.round(rng.normal(size=n) * 10, 0)
    v[rng.random(n) < 0.1] = np.nan
    rows = [(str(a), None if np.isnan(b) else float(b)) for a, b in zip(g, v)]
    rows += [("single", 4.0), ("empty", None)]
    return spark.createDataFrame(rows, "g string, v double"), pd.DataFrame(rows, columns=["g", "v"])


def test_exact_quantiles_match_numpy(spark):
    df, pdf = _groups_frame(spark)
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(df.where(F.col("v").isNotNull()), ["g"], "v", probs).toPandas()
    rows = []
    for g, part in pdf.dropna().groupby("g"):
        for p in probs:
            rows.append((g, p, len(part), float(np.quantile(part.v.to_numpy(), p))))
    want = pd.DataFrame(rows, columns=["g", "p", "n", "quantile"])
    assert_same_rows(got, want)


def test_exact_quantiles_of_extreme_values(spark):
    # Made up: neighbouring doubles, both signs, the smallest and largest sizes, and one value held by most rows.
    values = [0.0, 5e-324, -5e-324, 2.2e-308, 1e-310, 1.0, np.nextafter(1.0, 2), np.nextafter(1.0, 0), -1.0, 1e308, -1.7e308, 3.0, 7.25, 8.0] + [123456.789] * 40
    probs = [0.0, 0.03, 0.1, 0.15, 0.2, 0.25, 0.5, 1.0]
    got = exact_quantiles(spark.createDataFrame([(float(v),) for v in values], "v double"), [], "v", probs).toPandas()
    order = np.sort(values)
    for p, n, q in got.itertuples(index=False):
        low, high = order[int(np.floor(p * (n - 1)))], order[int(np.ceil(p * (n - 1)))]
        assert n == len(values) and low <= q <= high
    assert len(got) == len(probs) and got.loc[got.p == 0.5, "quantile"].item() == 123456.789


def test_ordered_integers_are_the_bits(spark):
    rng = np.random.default_rng(8)
    bits = rng.integers(0, 0x7FF << 52, 5000)
    values = np.concatenate([bits.view(np.float64), 2.0 ** np.arange(-1074, 1024), np.nextafter(2.0 ** np.arange(-1000, 1024), 0), [np.inf, 0.0]])
    values = np.concatenate([values, -values])
    frame = spark.createDataFrame(pd.DataFrame({"v": values}))
    got = frame.select("v", ordered_integer(F.col("v")).alias("k")).toPandas()
    assert (got.k == np.where(got.v < 0, -1, 1) * np.abs(got.v.to_numpy()).view(np.int64)).all()
    assert all(from_ordered_integer(k) == v for k, v in zip(got.k, got.v))


def test_modes_pick_smallest_most_frequent(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 1.0), ("b", 5.0), ("b", None)], "g string, v double")
    got = modes(df.where(F.col("v").isNotNull()), ["g"], "v").toPandas()
    assert dict(zip(got.g, got["mode"])) == {"a": 1.0, "b": 5.0}


def test_approx_quantiles_rank_error_and_counts(spark):
    df, pdf = _groups_frame(spark, n=20000)
    got = approx_quantiles(df, {"v": F.col("v"), "nothing": F.lit(None).cast("double")}, [0.01, 0.5, 0.99]).toPandas()
    v = np.sort(pdf.v.dropna().to_numpy())
    for _, r in got[got.column_name == "v"].iterrows():
        assert r.n == len(v)
        lo, hi = np.searchsorted(v, r.value, "left"), np.searchsorted(v, r.value, "right")
        assert hi > lo and lo - 0.01 * len(v) <= r.p * len(v) <= hi + 0.01 * len(v)
    empty = got[got.column_name == "nothing"]
    assert len(empty) == 3 and empty.value.isna().all() and (empty.n == 0).all()


def test_to_long_drops_nulls(spark):
    df = spark.createDataFrame([(1, 1.0, None), (2, None, 3)], "k int, a double, b int")
    got = to_long(df, ["a", "b"], ["k"]).toPandas()
    assert sorted(zip(got.k, got.column_name, got.value)) == [(1, "a", 1.0), (2, "b", 3.0)]


def test_correlation_matches_pandas_pairwise(spark):
    rng = np.random.default_rng(3)
    n = 500
    a = rng.normal(size=n)
    b = 2 * a + rng.normal(size=n)
    c = np.full(n, 5.0)  # constant column: r is undefined
    d = rng.normal(size=n)
    a[rng.random(n) < 0.2] = np.nan
    d[rng.random(n) < 0.5] = np.nan
    pdf = pd.DataFrame({"a": a, "b": b, "c": c, "d": d})
    df = spark.createDataFrame([tuple(None if np.isnan(x) else float(x) for x in row) for row in pdf.to_numpy()],
                               "a double, b double, c double, d double")
    got = correlation_matrix(df, ["a", "b", "c", "d"]).toPandas()
    want = pdf.corr()
    for _, r in got.iterrows():
        w = want.loc[r.col_a, r.col_b]
        if pd.isna(w):
            assert pd.isna(r.r)
        else:
            assert np.isclose(r.r, w, atol=1e-12)
    assert len(got) == 16


def test_row_ranks_dense_and_by_group(spark):
    rng = np.random.default_rng(5)
    rows = [(int(k), int(g), float(u)) for k, g, u in zip(range(2000), rng.integers(0, 3, 2000), rng.random(2000))]
    df = spark.createDataFrame(rows, "k long, g int, u double")
    got = row_ranks(df, ["u", "k"], ["g"]).toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "g", "u"]).sort_values(["g", "u", "k"])
    pdf["rank0"] = pdf.groupby("g").cumcount()
    merged = got.merge(pdf, on=["k", "g"], suffixes=("", "_want"))
    assert len(merged) == 2000 and (merged.rank0 == merged.rank0_want).all()


def test_train_quotas_largest_remainder():
    assert train_quotas({0: 373, 1: 27}) == {0: 298, 1: 22}
    q = train_quotas({0: 7, 1: 3, 2: 1}, 0.2)
    assert sum(q.values()) == 11 - 3


def test_stratified_split_sizes_and_repeatability(spark):
    rows = [(i, int(i % 13 == 0)) for i in range(1000)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int")
    first = stratified_split(df, "SK_ID_CURR", "TARGET").toPandas()
    again = stratified_split(df.repartition(5), "SK_ID_CURR", "TARGET").toPandas()
    assert_same_rows(first, again)
    quotas = train_quotas({0: sum(1 for _, t in rows if t == 0), 1: sum(1 for _, t in rows if t == 1)})
    train = first[first.split == "train"].groupby("TARGET").size().to_dict()
    assert train == quotas


def test_sample_rows_exact_size(spark):
    df = spark.range(0, 300).withColumnRenamed("id", "k")
    assert sample_rows(df, "k", n=50).count() == 50
    assert sample_rows(df, "k", n=1000).count() == 300


def test_auc_with_ties_matches_pairwise_count(spark):
    rng = np.random.default_rng(11)
    y = rng.integers(0, 2, 400)
    s = np.round(rng.random(400) + 0.3 * y, 1)  # coarse scores: many ties
    pos, neg = s[y == 1], s[y == 0]
    want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "label int, score double")
    got = roc_auc(df).toPandas()
    assert np.isclose(got.iloc[0][[c for c in got.columns if "auc" in c.lower()][0]], want, atol=1e-12)
