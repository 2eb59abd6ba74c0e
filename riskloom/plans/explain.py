"""Explanation jobs: Shapley attributions of the served model and the views built on them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.interactions import INTERACTION_SCHEMA, interaction_mapper
from riskloom.operators.quantiles import exact_quantiles
from riskloom.operators.shapley import SHAP_SCHEMA, prepare, shap_mapper
from riskloom.operators.train import PRESETS, BoostedMeta
from riskloom.operators.trees import node_table, tree_arrays
from riskloom.plans.evaluation import SEED
from riskloom.plans.inputs import KEY, LABEL
from riskloom.plans.models import _boosted, scored, served_model, test_rows
from riskloom.session import input_key
from riskloom.sources.store import publish_table, stored_table

TOP_FEATURES = 20
WATERFALL_SIZE = 15


def attributions_for(spark: SparkSession, pipe: PipelineModel, meta: BoostedMeta, folder: str, rows: DataFrame) -> DataFrame:
    """Long (SK_ID_CURR, feature, value, phi, base_value) attributions of ``rows``."""
    ens = tree_arrays(node_table(spark, f"{folder}/gbt"), meta.weights, len(meta.weights))
    prepared = prepare(ens, scale=2.0)
    prep = PipelineModel(stages=pipe.stages[:-1])
    raw = F.array(*[F.col(c).cast("double") if c in meta.numeric else F.lit(None).cast("double") for c in meta.features])
    feats = prep.transform(rows).select(KEY, vector_to_array("features").alias("x"), raw.alias("raw"))
    return feats.mapInArrow(shap_mapper(prepared, meta.features, KEY), SHAP_SCHEMA)


def feature_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of features by how much the served model's margin depends on both together, over all test applicants."""
    pipe, meta, folder = served_model(spark, base_dir)
    prepared = prepare(tree_arrays(node_table(spark, f"{folder}/gbt"), meta.weights, len(meta.weights)), scale=2.0)
    rows = PipelineModel(stages=pipe.stages[:-1]).transform(test_rows(spark, base_dir)).select(vector_to_array("features").alias("x"))
    sums = rows.mapInArrow(interaction_mapper(prepared, len(meta.features)), INTERACTION_SCHEMA)
    found = {(r["a"], r["b"]): r["total"] for r in sums.groupBy("a", "b").agg(F.sum("total").alias("total")).collect()}
    applicants = found.pop((-1, -1), 0.0)
    pairs = [
        (*sorted((one, other)), found.get((i, j), 0.0) / applicants if applicants else None)
        for i, one in enumerate(meta.features) for j, other in enumerate(meta.features) if i < j
    ]
    ranked = sorted(pairs, key=lambda p: (-(p[2] or 0.0), p[0], p[1]))
    schema = "feature_a string, feature_b string, mean_abs_interaction double, rank int"
    return spark.createDataFrame([(*p, i) for i, p in enumerate(ranked, 1)], schema)


def shap_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Path-dependent Shapley values (log-odds) of the served model for every test applicant."""
    pipe, meta, folder = served_model(spark, base_dir)
    key = input_key("shap-v2", folder)
    return stored_table(spark, "shap_values", key, lambda: attributions_for(spark, pipe, meta, folder, test_rows(spark, base_dir)))


def mean_abs_importance(phi: DataFrame) -> DataFrame:
    """(feature, mean_abs_phi, rank): ranked by mean absolute attribution, ties by name."""
    imp = phi.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
    w = Window.orderBy(F.col("mean_abs_phi").desc(), F.col("feature"))
    return imp.select("feature", "mean_abs_phi", F.row_number().over(w).cast("int").alias("rank"))


def shap_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model features ranked by mean absolute Shapley value."""
    return mean_abs_importance(shap_values(spark, base_dir))


def shap_summary(spark: SparkSession, base_dir: str, k: int = TOP_FEATURES) -> DataFrame:
    """Attributions at low and high values (split at the median) of the top k features."""
    phi = shap_values(spark, base_dir)
    top = shap_importance(spark, base_dir).where(F.col("rank") <= k).select("feature")
    rows = phi.join(F.broadcast(top), "feature").where(F.col("value").isNotNull())
    med = exact_quantiles(rows, ["feature"], "value", [0.5], name="_med").select("feature", "_med")
    levelled = rows.join(med, "feature").withColumn(
        "level", F.when(F.col("value") <= F.col("_med"), "low").otherwise("high")
    )
    stats = levelled.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("rows"), F.avg("phi").alias("mean_phi"))
    mphi = exact_quantiles(levelled, ["feature", "level"], "phi", [0.5], name="median_phi").select(
        "feature", "level", "median_phi"
    )
    return stats.join(mphi, ["feature", "level"]).select("feature", "level", "rows", "mean_phi", "median_phi")


def interaction_scores(phi: DataFrame, feature: str, slices: int = 10) -> DataFrame:
    """(feature, candidate, score, rank): how well each other feature explains the spread
    of ``feature``'s attributions within quantile slices of its value.

    score = sum over slices of |corr(phi_feature, candidate value)| weighted by
    the share of the slice's rows where the candidate is present, with the
    correlation over rows where both are present (undefined slices add 0), so a
    feature present on few rows cannot win on a handful of points.
    """
    own = phi.where(F.col("feature") == feature).select(KEY, F.col("value").alias("_fv"), F.col("phi").alias("_fphi"))
    own = own.where(F.col("_fv").isNotNull())
    bounds = own.stat.approxQuantile("_fv", [i / slices for i in range(1, slices)], 0.001)
    sl = F.lit(0)
    for b in sorted(set(bounds)):
        sl = sl + F.when(F.col("_fv") > F.lit(b), 1).otherwise(0)
    own = own.withColumn("_slice", sl)
    others = phi.where((F.col("feature") != feature) & F.col("value").isNotNull()).select(
        KEY, F.col("feature").alias("candidate"), "value"
    )
    sizes = own.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    j = others.join(own, KEY)
    per = j.groupBy("candidate", "_slice").agg(
        F.regr_sxy("_fphi", "value").alias("sxy"), F.regr_sxx("_fphi", "value").alias("sxx"),
        F.regr_syy("_fphi", "value").alias("syy"), F.regr_count("_fphi", "value").alias("pairs"),
    ).join(F.broadcast(sizes), "_slice")
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    share = F.col("pairs") / F.col("_size")
    score = per.groupBy("candidate").agg(F.sum(F.coalesce(F.abs(r) * share, F.lit(0.0))).alias("score"))
    w = Window.orderBy(F.col("score").desc(), F.col("candidate"))
    return score.select(F.lit(feature).alias("feature"), "candidate", "score", F.row_number().over(w).cast("int").alias("rank"))


def _top_feature(spark: SparkSession, base_dir: str) -> str:
    return shap_importance(spark, base_dir).where(F.col("rank") == 1).first()["feature"]


def shap_interaction_partner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidates for the top feature's interaction partner, best first (rank 1 is the partner)."""
    return interaction_scores(shap_values(spark, base_dir), _top_feature(spark, base_dir))


def shap_dependence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value and attribution of the top feature with its partner's value, per test applicant."""
    phi = shap_values(spark, base_dir)
    feature = _top_feature(spark, base_dir)
    partner_row = interaction_scores(phi, feature).where(F.col("rank") == 1).first()
    partner = partner_row["candidate"] if partner_row else None
    own = phi.where(F.col("feature") == feature).select(KEY, "feature", "value", "phi")
    if partner is None:
        return own.select("*", F.lit(None).cast("string").alias("partner"), F.lit(None).cast("double").alias("partner_value"))
    pv = phi.where(F.col("feature") == partner).select(KEY, F.col("value").alias("partner_value"))
    return own.join(pv, KEY, "left").select(KEY, "feature", "value", "phi", F.lit(partner).alias("partner"), "partner_value")


def waterfall(phi: DataFrame, ids: DataFrame, k: int = WATERFALL_SIZE) -> DataFrame:
    """Base value, the k largest contributions, the rest, and running totals per applicant."""
    rows = phi.join(ids, KEY)
    w = Window.partitionBy(KEY).orderBy(F.abs("phi").desc(), F.col("feature"))
    ranked = rows.select(KEY, "feature", "phi", "base_value", F.row_number().over(w).alias("_r"))
    top = ranked.where(F.col("_r") <= k).select(KEY, F.col("_r").cast("int").alias("position"), "feature", "phi")
    rest = ranked.where(F.col("_r") > k).groupBy(KEY).agg(F.sum("phi").alias("phi")).select(
        KEY, F.lit(k + 1).alias("position"), F.lit("other features").alias("feature"), "phi"
    )
    base = ranked.groupBy(KEY).agg(F.first("base_value").alias("phi")).select(
        KEY, F.lit(0).alias("position"), F.lit("base value").alias("feature"), "phi"
    )
    allrows = base.unionByName(top).unionByName(rest)
    run = Window.partitionBy(KEY).orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return allrows.select(KEY, "position", "feature", "phi", F.sum("phi").over(run).alias("running_total"))


def explain_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Waterfall explanations of test applicants with probability strictly within 0.02 of 0.5."""
    pipe, _, _ = served_model(spark, base_dir)
    probs = scored(pipe, test_rows(spark, base_dir))
    ids = probs.where((F.col("probability") > 0.48) & (F.col("probability") < 0.52)).select(KEY)
    return waterfall(shap_values(spark, base_dir), ids)


def prune_and_retrain(spark: SparkSession, base_dir: str, q: float = 0.3, sample_size: int = 5000) -> DataFrame:
    """Weighted numeric model, pruning by mean |Shapley| on the attribution sample, two models retrained side by side."""
    from riskloom.operators.sampling import sample_rows
    from riskloom.plans.evaluation import split_table
    from riskloom.plans.inputs import feature_matrix

    pipe, meta, folder = _boosted(spark, base_dir, PRESETS["full_depthwise"])
    matrix = feature_matrix(spark, base_dir)
    train_ids = split_table(spark, base_dir).where(F.col("split") == "train").select(KEY, LABEL)
    sample = sample_rows(train_ids, KEY, sample_size, SEED).select(KEY)
    key = input_key("prune-attributions-v3", folder, sample_size)
    phi = stored_table(spark, "prune_attributions", key,
                       lambda: attributions_for(spark, pipe, meta, folder, matrix.join(sample, KEY)))
    imp = mean_abs_importance(phi)
    cut = exact_quantiles(imp.select(F.lit(0).alias("_k"), "mean_abs_phi"), ["_k"], "mean_abs_phi", [q], name="cut").first()["cut"]
    weak = {r["feature"] for r in imp.where(F.col("mean_abs_phi") < F.lit(cut)).collect()}
    kept = [c for c in meta.features if c not in weak]
    manifest = spark.createDataFrame([(i + 1, c) for i, c in enumerate(kept)], "position int, feature string")
    publish_table(spark, manifest, "retained_features")
    retrain = lambda name: _boosted(spark, base_dir, PRESETS[name], kept)[1]
    with ThreadPoolExecutor(2) as pool:
        jobs = [pool.submit(inheritable_thread_target(spark)(retrain), name) for name in ("pruned_depthwise", "pruned_leafwise")]
        m_depth, m_leaf = (job.result() for job in jobs)
    rows = [
        ("full", len(meta.features), meta.extra.get("test_auc")),
        ("pruned_depthwise", len(kept), m_depth.extra.get("test_auc")),
        ("pruned_leafwise", len(kept), m_leaf.extra.get("test_auc")),
    ]
    return spark.createDataFrame(rows, "model string, features int, test_auc double")


def model_evaluation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served model on the test rows: AUC, ROC points, cut-off tables, cost, optimum and error profile.

    Long form (section, name, threshold, value) so every part shares one schema.
    """
    from riskloom.operators import evaluate as ev
    from riskloom.plans.evaluation import COST_GRID, CONFUSION_GRID, ERROR_PROFILE_COLUMNS, SWEEP_GRID
    from riskloom.plans.inputs import table

    pipe, _, _ = served_model(spark, base_dir)
    rows = test_rows(spark, base_dir)
    s = scored(pipe, rows, keep=(KEY, LABEL, "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_BIRTH", "DAYS_EMPLOYED"))
    s = s.withColumnRenamed(LABEL, "label").withColumnRenamed("probability", "score").persist()
    none = F.lit(None).cast("double")

    def long(df: DataFrame, section: str, thr, metrics: list[str], name_prefix: str = "") -> DataFrame:
        entries = F.array(*[F.struct(F.lit(name_prefix + m).alias("name"), F.col(m).cast("double").alias("value")) for m in metrics])
        return df.select(F.lit(section).alias("section"), (thr if thr is not None else none).alias("threshold"), F.inline(entries))

    auc = ev.roc_auc(s)
    parts = [
        long(auc, "auc", None, ["auc", "positives", "negatives"]),
        long(ev.roc_curve(s), "roc_curve", F.col("threshold"), ["fpr", "tpr"]),
        long(ev.confusion_counts(s, CONFUSION_GRID), "confusion", F.col("threshold"), ["tn", "fp", "fn", "tp"]),
        long(ev.threshold_sweep(s, SWEEP_GRID), "sweep", F.col("threshold"), ["precision", "recall", "accuracy"]),
    ]
    econ = ev.unit_economics(table(spark, base_dir, "applications"))
    costs = ev.cost_curve(s, econ, COST_GRID)
    parts.append(long(costs, "cost", F.col("threshold"), ["cost_fp_millions", "cost_fn_millions", "total_cost_millions"]))
    parts.append(long(ev.optimal_threshold(costs), "optimal", F.col("threshold"), ["total_cost_millions", "fp", "fn"]))
    prof = ev.error_profile(s, ERROR_PROFILE_COLUMNS, 0.5)
    for outcome in ev.OUTCOME_NAMES:
        one = prof.where(F.col("outcome") == outcome)
        parts.append(long(one, "error_profile", F.lit(0.5), ["rows", *ERROR_PROFILE_COLUMNS], outcome + ": "))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
