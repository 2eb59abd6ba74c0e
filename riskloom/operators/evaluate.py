"""Evaluation of default scores: ranking quality, cut-off tables and business cost.

Inputs are (label, score) rows, positive = default. Exact AUC and the ROC curve
work on per-distinct-score counts with bucketed running totals (no single-task
window over the rows); cut-off tables are one fused aggregation for the whole
grid, not a pass per threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ordered import running_sums
from riskloom.operators.profile import histograms

OUTCOME_NAMES = ("True Negative", "False Positive", "False Negative", "True Positive")


def score_counts(scored: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per distinct score (and group)."""
    return scored.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """(by..., auc, positives, negatives): exact AUC, ties counting one half; NULL if a class is empty."""
    by = list(by)
    d = score_counts(scored, label, score, by)
    c = running_sums(d, [score], ["neg"], by)
    pairs = F.col("pos").cast("decimal(38,0)") * (F.lit(2) * F.col("cum_neg") - F.col("neg")).cast("decimal(38,0)")
    agg = c.groupBy(*by).agg(
        F.sum(pairs).alias("_w"), F.sum("pos").alias("positives"), F.sum("neg").alias("negatives")
    )
    denom = F.lit(2.0) * F.col("positives").cast("double") * F.col("negatives").cast("double")
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_w").cast("double") / denom)
    return agg.select(*by, auc.alias("auc"), F.col("positives").cast("long"), F.col("negatives").cast("long"))


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score", drop_intermediate: bool = True) -> DataFrame:
    """(threshold, fpr, tpr) from +Infinity down to the lowest score; collinear inner points dropped."""
    d = score_counts(scored, label, score).withColumn("_one", F.lit(1).cast("long"))
    c = running_sums(d, [score], ["pos", "neg", "_one"], previous=["pos", "neg"])
    tot = d.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"), F.count(F.lit(1)).alias("_D")).first()
    j = c.select(
        "*", (F.col("cum__one") - 1).alias("_i"), F.lit(tot["_P"] or 0).alias("_P"), F.lit(tot["_N"] or 0).alias("_N"), F.lit(tot["_D"]).alias("_D")
    )
    tp = F.col("_P") - F.col("cum_pos") + F.col("pos")
    fp = F.col("_N") - F.col("cum_neg") + F.col("neg")
    keep = (
        (F.col("_i") == 0)
        | (F.col("_i") == F.col("_D") - 1)
        | (F.col("prev_pos") != F.col("pos"))
        | (F.col("prev_neg") != F.col("neg"))
    )
    pts = j.where(keep) if drop_intermediate else j
    curve = pts.select(
        F.col(score).cast("double").alias("threshold"),
        F.try_divide(fp.cast("double"), F.col("_N")).alias("fpr"),
        F.try_divide(tp.cast("double"), F.col("_P")).alias("tpr"),
    )
    origin = scored.sparkSession.range(1).select(
        F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(curve)


def roc_operating_points(curve: DataFrame, targets: Sequence[float] = (0.1, 0.3, 0.5)) -> DataFrame:
    """Curve point nearest each target threshold; the higher threshold wins a tie."""
    t = curve.select("*", F.explode(F.array(*[F.lit(float(x)) for x in targets])).alias("target"))
    best = t.groupBy("target").agg(
        F.min(F.struct(F.abs(F.col("threshold") - F.col("target")).alias("d"), (-F.col("threshold")).alias("nt"),
                       "threshold", "fpr", "tpr")).alias("_b")
    )
    return best.select("target", "_b.threshold", "_b.fpr", "_b.tpr")


def confusion_counts(scored: DataFrame, thresholds: Sequence[float], label: str = "label", score: str = "score") -> DataFrame:
    """(threshold, tn, fp, fn, tp) with predicted positive = score >= t, one pass for the grid."""
    y = F.col(label)
    s = F.col(score)
    aggs = []
    for i, t in enumerate(thresholds):
        p = s >= F.lit(float(t))
        aggs += [
            F.count_if((y == 0) & ~p).alias(f"tn{i}"), F.count_if((y == 0) & p).alias(f"fp{i}"),
            F.count_if((y == 1) & ~p).alias(f"fn{i}"), F.count_if((y == 1) & p).alias(f"tp{i}"),
        ]
    one = scored.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tn{i}").alias("tn"), F.col(f"fp{i}").alias("fp"),
                 F.col(f"fn{i}").alias("fn"), F.col(f"tp{i}").alias("tp"))
        for i, t in enumerate(thresholds)
    ])
    return one.select(F.inline(entries))


def _zdiv(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(scored: DataFrame, t: float = 0.5, label: str = "label", score: str = "score") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages."""
    c = confusion_counts(scored, [t], label, score)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    p0, r0 = _zdiv(tn, tn + fn), _zdiv(tn, tn + fp)
    p1, r1 = _zdiv(tp, tp + fp), _zdiv(tp, tp + fn)
    f0 = _zdiv(2 * p0 * r0, p0 + r0)
    f1 = _zdiv(2 * p1 * r1, p1 + r1)
    s0, s1 = tn + fp, tp + fn
    n = s0 + s1
    rows = F.array(
        F.struct(F.lit("0").alias("label"), p0.alias("precision"), r0.alias("recall"), f0.alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("label"), p1.alias("precision"), r1.alias("recall"), f1.alias("f1"), s1.alias("support")),
        F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), _zdiv(tp + tn, n).alias("f1"), n.alias("support")),
        F.struct(F.lit("macro avg").alias("label"), ((p0 + p1) / 2).alias("precision"), ((r0 + r1) / 2).alias("recall"),
                 ((f0 + f1) / 2).alias("f1"), n.alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), _zdiv(p0 * s0 + p1 * s1, n).alias("precision"),
                 _zdiv(r0 * s0 + r1 * s1, n).alias("recall"), _zdiv(f0 * s0 + f1 * s1, n).alias("f1"), n.alias("support")),
    )
    return c.select(F.inline(rows)).select("label", "precision", "recall", "f1", F.col("support").cast("long"))


def threshold_sweep(scored: DataFrame, grid: Sequence[float], label: str = "label", score: str = "score") -> DataFrame:
    """Confusion counts, precision, recall and accuracy per cut-off; empty denominators give 0."""
    c = confusion_counts(scored, grid, label, score)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    return c.select(
        "threshold", "tn", "fp", "fn", "tp",
        _zdiv(tp, tp + fp).alias("precision"), _zdiv(tp, tp + fn).alias("recall"),
        _zdiv(tp + tn, tn + fp + fn + tp).alias("accuracy"),
    )


def unit_economics(df: DataFrame, amount: str = "AMT_CREDIT", margin: float = 0.15, loss: float = 0.60) -> DataFrame:
    """Mean loan over the whole table, profit per good loan and loss per default."""
    return df.agg(F.avg(amount).alias("avg_loan")).select(
        "avg_loan", F.lit(margin).alias("margin"), F.lit(loss).alias("loss_rate"),
        (F.col("avg_loan") * margin).alias("profit_per_good_loan"), (F.col("avg_loan") * loss).alias("loss_per_default"),
    )


def cost_curve(scored: DataFrame, economics: DataFrame, grid: Sequence[float], label: str = "label", score: str = "score") -> DataFrame:
    """Cost of rejected good loans and accepted defaults, in millions, per cut-off."""
    econ = economics.select("avg_loan", "margin", "loss_rate").first()
    c = confusion_counts(scored, grid, label, score)
    avg_loan = F.lit(econ["avg_loan"]).cast("double")
    cfp = F.col("fp") * avg_loan * F.lit(econ["margin"]) / 1e6
    cfn = F.col("fn") * avg_loan * F.lit(econ["loss_rate"]) / 1e6
    return c.select("threshold", "fp", "fn", cfp.alias("cost_fp_millions"), cfn.alias("cost_fn_millions"),
                    (cfp + cfn).alias("total_cost_millions"))


def optimal_threshold(costs: DataFrame) -> DataFrame:
    """The cheapest cut-off; the lowest threshold wins a tie."""
    best = costs.agg(F.min(F.struct("total_cost_millions", "threshold", "fp", "fn")).alias("_b"))
    return best.select("_b.threshold", "_b.fp", "_b.fn", "_b.total_cost_millions")


def outcome_tag(label: str = "label", score: str = "score", t: float = 0.5):
    y = F.col(label)
    p = F.col(score) >= F.lit(float(t))
    return (
        F.when((y == 0) & ~p, OUTCOME_NAMES[0]).when((y == 0) & p, OUTCOME_NAMES[1])
        .when((y == 1) & ~p, OUTCOME_NAMES[2]).when((y == 1) & p, OUTCOME_NAMES[3])
    )


def outcome_counts(scored: DataFrame, t: float = 0.5, label: str = "label", score: str = "score") -> DataFrame:
    return scored.groupBy(outcome_tag(label, score, t).alias("outcome")).agg(F.count(F.lit(1)).alias("count"))


def error_profile(scored: DataFrame, cols: dict[str, str], t: float = 0.5, label: str = "label", score: str = "score") -> DataFrame:
    """Rows and column means per prediction outcome; ``cols`` maps output name to input column."""
    return scored.groupBy(outcome_tag(label, score, t).alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(name) for name, c in cols.items()]
    )


def score_histogram(scored: DataFrame, bins: int = 50, score: str = "score") -> DataFrame:
    """Equal-width histogram of the score over its observed range, empty bins included."""
    return histograms(scored, [score], bins).drop("column_name")


def borderline_cases(scored: DataFrame, t: float = 0.5, band: float = 0.02, score: str = "score") -> DataFrame:
    """Rows whose score lies strictly within ``band`` of the cut-off."""
    lo, hi = round(t - band, 10), round(t + band, 10)
    return scored.where((F.col(score) > F.lit(lo)) & (F.col(score) < F.lit(hi)))


def placements(scored: DataFrame, key: str, label: str = "label", score: str = "score") -> DataFrame:
    """(key, label, placement): the share of the other class that a row is ranked on the right side of, ties as half.

    Its mean over either class is the AUC.
    """
    counts = score_counts(scored, label, score)
    totals = counts.agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).first()
    below = running_sums(counts, [score], ["pos", "neg"])
    beaten = F.try_divide(F.col("cum_neg") - F.col("neg") / 2, F.lit(float(totals["neg"] or 0)))
    beating = F.try_divide(F.lit(float(totals["pos"] or 0)) - F.col("cum_pos") + F.col("pos") / 2, F.lit(float(totals["pos"] or 0)))
    ranked = scored.select(key, label, score).join(below.select(score, beaten.alias("_beaten"), beating.alias("_beating")), score)
    return ranked.select(key, label, F.when(F.col(label) == 1, F.col("_beaten")).otherwise(F.col("_beating")).alias("placement"))


def lift_error(model: DataFrame, baseline: DataFrame, key: str, label: str = "label", score: str = "score") -> float | None:
    """Standard error of the gain in AUC of one score over another on the same rows; None if a class is empty.

    This is the spread over redraws of the rows, taken from how much each row
    moves the gain (the infinitesimal jackknife), so nothing is drawn at random.
    """
    other = placements(baseline, key, label, score).select(key, F.col("placement").alias("_other"))
    moved = placements(model, key, label, score).join(other, key)
    spread = moved.groupBy(label).agg((F.var_pop(F.col("placement") - F.col("_other")) / F.count(F.lit(1))).alias("part")).collect()
    parts = [r["part"] for r in spread]
    return sum(parts) ** 0.5 if len(parts) == 2 and None not in parts else None
