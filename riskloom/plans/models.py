"""Model jobs: train, trace, score, compare and rank features.

Fitted models are stored below the workspace under a fingerprint of their input
tables, so a model is trained once per input and later jobs (scoring, Shapley
values, serving) load the same saved ``PipelineModel``.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import feature_family
from riskloom.operators.clean import numeric_columns, string_columns
from riskloom.operators.evaluate import roc_auc
from riskloom.operators.importance import annotate_importance, features_needed, with_shares
from riskloom.operators.sampling import stratified_split
from riskloom.operators.train import (
    PRESETS,
    BoostedMeta,
    BoostedPreset,
    LogisticMeta,
    coefficient_table,
    fit_boosted,
    fit_logistic_balanced,
    fit_logistic_baseline,
    load_boosted,
    probability_column,
    save_meta,
)
from riskloom.operators.trees import node_table, tree_importance
from riskloom.plans.evaluation import split_table
from riskloom.plans.inputs import (
    FEATURE_TABLES,
    KEY,
    LABEL,
    Preparation,
    build_feature_matrix,
    complete_preparation,
    feature_matrix,
    table,
    table_paths,
)
from riskloom.sources.store import (
    fingerprint,
    model_folder,
    new_model_folder,
    publish_table,
    read_text,
    write_marker,
    write_text,
)

VALID_SEED = 43


def _split_rows(spark: SparkSession, base_dir: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    split = split_table(spark, base_dir).select(KEY, "split")
    both = df.join(split, KEY)
    return both.where(F.col("split") == "train").drop("split"), both.where(F.col("split") == "test").drop("split")


def _fit_valid(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validation rows drawn from the train rows by a second stratified split, which is written out as fitting reads it often."""
    inner = publish_table(train.sparkSession, stratified_split(train.select(KEY, LABEL), KEY, LABEL, 0.2, VALID_SEED).select(KEY, "split"), "validation_split")
    both = train.join(inner, KEY)
    return both.where(F.col("split") == "train").drop("split"), both.where(F.col("split") == "test").drop("split")


def scored(pipeline: PipelineModel, df: DataFrame, keep=(KEY, LABEL)) -> DataFrame:
    """(keep..., probability) from a fitted pipeline."""
    out = probability_column(pipeline.transform(df))
    return out.select(*[c for c in keep if c in df.columns], "probability")


def _auc(df: DataFrame) -> float | None:
    return roc_auc(df, LABEL, "probability").first()["auc"]


def _boosted(spark: SparkSession, base_dir: str, preset: BoostedPreset, features: list[str] | None = None,
             judged: bool = True) -> tuple[PipelineModel, BoostedMeta, str]:
    """A boosted model with these settings, trained once per input; ``judged`` ones record their AUC on the test rows."""
    settings = json.dumps([asdict(preset), features])
    key = fingerprint(spark, table_paths(base_dir, FEATURE_TABLES), "boosted-v5", settings)
    folder = model_folder(spark, preset.name, key)
    if folder:
        pipe, meta = load_boosted(spark, folder)
        return pipe, meta, folder
    folder = new_model_folder(spark, preset.name, key)
    matrix = feature_matrix(spark, base_dir)
    if features is None:
        skip = [KEY, LABEL]
        numeric = numeric_columns(matrix, skip)
        categorical = [] if preset.numeric_only else string_columns(matrix, skip)
        features = [c for c in matrix.columns if c in numeric or c in categorical]
    else:
        numeric = [c for c in features if c in numeric_columns(matrix)]
        categorical = [c for c in features if c not in numeric]
    train, test = _split_rows(spark, base_dir, matrix)
    fit_rows, valid_rows = _fit_valid(train)
    pipe, meta = fit_boosted(spark, fit_rows, valid_rows, numeric, categorical, features, preset, folder)
    meta.extra["settings"] = asdict(preset)
    if judged:
        meta.extra["test_auc"] = _auc(scored(pipe, test))
        meta.extra["train_auc"] = _auc(scored(pipe, train))
    if preset.name == "served":
        complete_preparation(spark, base_dir).save(spark, folder)
    save_meta(spark, folder, meta)
    return pipe, meta, folder


def served_model(spark: SparkSession, base_dir: str) -> tuple[PipelineModel, BoostedMeta, str]:
    """The boosted default model served for decisions (trained once per input)."""
    return _boosted(spark, base_dir, PRESETS["served"])


def test_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _split_rows(spark, base_dir, feature_matrix(spark, base_dir))[1]


def train_boosted_default_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-row probabilities of the served boosted model at its best round."""
    pipe, _, _ = served_model(spark, base_dir)
    out = scored(pipe, test_rows(spark, base_dir))
    return out.select(KEY, F.col(LABEL).cast("int").alias(LABEL), "probability",
                      (F.col("probability") >= 0.5).cast("int").alias("predicted"))


def boosting_best_iteration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation AUC per round of the served model, with the best round marked."""
    _, meta, _ = served_model(spark, base_dir)
    rows = [(int(r), a, int(r) == meta.best_round) for r, a in meta.trace]
    return spark.createDataFrame(rows, "round int, valid_auc double, is_best boolean")


def score_applicants(spark: SparkSession, folder: str, base_dir: str, entity: str = "applications_test") -> DataFrame:
    """Default probability of the applicants in ``base_dir`` by the model saved in ``folder``.

    Their features are built with the preparation saved with the model: its fill
    values and columns, with a count of 0 for categories that no longer occur.
    """
    rows = build_feature_matrix(spark, base_dir, entity, Preparation.load(spark, folder))
    return scored(PipelineModel.load(f"{folder}/pipeline"), rows, keep=(KEY,)).select(
        KEY, "probability", (F.col("probability") >= 0.5).cast("int").alias("predicted")
    )


def score_new_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the unlabelled applicants with the saved model and preprocessing; written out."""
    _, _, folder = served_model(spark, base_dir)
    return publish_table(spark, score_applicants(spark, folder, base_dir), "scored_applications")


def _ranked_importance(imp: DataFrame) -> DataFrame:
    return with_shares(imp, "gain")


def tree_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total split gain, split count, share and running share per feature of the importance model."""
    _, meta, folder = _boosted(spark, base_dir, PRESETS["importance"])
    imp = tree_importance(node_table(spark, f"{folder}/gbt"), meta.features)
    return publish_table(spark, _ranked_importance(imp), "tree_feature_importance")


def importance_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the top features carry 90% and 95% of the importance model's split gain."""
    return features_needed(tree_feature_importance(spark, base_dir), (90.0, 95.0))


def annotated_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most important features in plain words from the feature glossary, or else by family."""
    return annotate_importance(tree_feature_importance(spark, base_dir), table(spark, base_dir, "feature_glossary"))


def importance_by_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of total split gain per feature family."""
    imp = tree_feature_importance(spark, base_dir)
    fam = imp.groupBy(feature_family("feature").alias("family")).agg(
        F.count(F.lit(1)).alias("features"), F.sum("gain").alias("gain")
    )
    return fam.select("family", "features", "gain",
                      (F.lit(100.0) * F.col("gain") / F.sum("gain").over(Window.partitionBy())).alias("share_pct"))


def _logistic(spark: SparkSession, base_dir: str, kind: str) -> tuple[PipelineModel, LogisticMeta, str]:
    key = fingerprint(spark, table_paths(base_dir, FEATURE_TABLES), "logistic-v3", kind)
    folder = model_folder(spark, f"logistic_{kind}", key)
    if folder:
        meta = LogisticMeta(**json.loads(read_text(spark, f"{folder}/meta.json")))
        return PipelineModel.load(f"{folder}/pipeline"), meta, folder
    folder = new_model_folder(spark, f"logistic_{kind}", key)
    source = table(spark, base_dir, "applications") if kind == "baseline" else feature_matrix(spark, base_dir)
    train, test = _split_rows(spark, base_dir, source)
    skip = [KEY, LABEL]
    numeric, categorical = numeric_columns(source, skip), string_columns(source, skip)
    fit = fit_logistic_baseline if kind == "baseline" else fit_logistic_balanced
    model, meta = fit(train, numeric, categorical)
    model.write().save(f"{folder}/pipeline")
    meta.extra["test_auc"] = _auc(scored(model, test))
    meta.extra["train_auc"] = _auc(scored(model, train))
    write_text(spark, f"{folder}/meta.json", json.dumps(asdict(meta)))
    write_marker(spark, folder)
    return model, meta, folder


def train_baseline_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the applications-only scaled logistic baseline (C = 1)."""
    model, meta, _ = _logistic(spark, base_dir, "baseline")
    return coefficient_table(spark, model, meta.feature_names)


def train_balanced_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the class-balanced one-hot logistic model, ranked by size."""
    model, meta, _ = _logistic(spark, base_dir, "balanced")
    coefs = coefficient_table(spark, model, meta.feature_names)
    feats = coefs.where(F.col("feature") != "(intercept)")
    w = Window.orderBy(F.abs("coefficient").desc(), F.col("feature"))
    ranked = feats.select("feature", "coefficient", F.row_number().over(w).cast("int").alias("rank"))
    icpt = coefs.where(F.col("feature") == "(intercept)").select("feature", "coefficient", F.lit(None).cast("int").alias("rank"))
    return ranked.unionByName(icpt)


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and test AUC of the three models with lift over the logistic baseline."""
    split = split_table(spark, base_dir)
    sizes = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    rows = []
    for name, (_, meta, _) in [("logistic_baseline", _logistic(spark, base_dir, "baseline")),
                               ("logistic_balanced", _logistic(spark, base_dir, "balanced")),
                               ("boosted", served_model(spark, base_dir))]:
        rows.append((name, meta.extra.get("train_auc"), meta.extra.get("test_auc"),
                     sizes.get("train", 0), sizes.get("test", 0)))
    df = spark.createDataFrame(rows, "model string, train_auc double, test_auc double, train_rows long, test_rows long")
    baseline = next(r[2] for r in rows if r[0] == "logistic_baseline")
    lift = F.col("test_auc") - F.lit(baseline).cast("double")
    return df.select(
        "model", "train_auc", "test_auc", "train_rows", "test_rows", lift.alias("lift"),
        F.try_divide(F.lit(100.0) * lift, F.lit(baseline).cast("double")).alias("lift_pct"), (F.col("test_auc") >= 0.75).alias("meets_target"),
    )
