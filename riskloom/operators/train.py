"""Model training on Spark ML: boosted trees with AUC early stopping and logistic models.

Every fitted artefact is a standard ``PipelineModel`` (SQL transformers for
fills and scaling, string indexers, an assembler and the classifier), so the
same preprocessing is saved with the model and replayed at scoring time.
Training data is hash-partitioned by key and sorted inside partitions before a
fit, so the fitted model does not depend on how the input files were laid out.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark import SparkContext, StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.boosting import as_spark_tree, binned, fit_binning, grow_trees, judged_aucs, packed_rows, with_saved_margins
from riskloom.operators.newton import fit_logistic
from riskloom.operators.quantiles import exact_medians, modes, to_long
from riskloom.operators.trees import early_stop
from riskloom.session import workspace
from riskloom.sources.store import read_text, write_marker, write_text

KEY = "SK_ID_CURR"
LABEL = "TARGET"
ROWS_PER_PARTITION = 50_000
PARTITIONS_PER_BLOCK = 20
MIN_BINS = 64
ROUNDS_PER_BLOCK = 10
ROUNDS_PER_DRAW = 5
ROUNDS_PER_SAVE = 50


def _q(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def _lit(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(float(v)) + "D"


def stable_partitioning(df: DataFrame, key: str = KEY) -> DataFrame:
    """Hash-partition by key and sort inside partitions.

    The number of partitions follows from the number of rows alone, so a fit
    depends neither on the file layout nor on the session's shuffle settings.
    """
    return df.repartition(max(1, -(-df.count() // ROWS_PER_PARTITION)), key).sortWithinPartitions(key)


def train_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    out: dict[str, float | None] = {c: None for c in cols}
    if cols:
        for r in exact_medians(to_long(df, cols), ["column_name"], "value").collect():
            out[r["column_name"]] = r["median"]
    return out


def train_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    out: dict[str, str | None] = {c: None for c in cols}
    if cols:
        for r in modes(to_long(df, cols, dtype="string"), ["column_name"], "value").collect():
            out[r["column_name"]] = r["mode"]
    return out


@dataclass
class BoostedPreset:
    """Boosted-tree settings: trees are grown to ``max_depth`` and cut back to ``leaves``.

    Leaves hold at least ``min_rows`` rows, and their values are shrunk by ``shrinkage``.
    """

    name: str
    leaves: int = 31
    max_depth: int = 8
    step: float = 0.05
    subsample: float = 0.8
    feature_subset: str = "0.8"
    max_rounds: int = 1000
    patience: int = 50
    min_rows: int = 20
    shrinkage: float = 10.0
    weighting: str = "none"
    numeric_only: bool = False
    seed: int = 42


PRESETS = {
    "served": BoostedPreset("served"),
    "importance": BoostedPreset("importance", step=0.1, subsample=1.0, feature_subset="all", max_rounds=500),
    "full_depthwise": BoostedPreset("full_depthwise", leaves=64, max_depth=6, max_rounds=500, patience=30,
                                    weighting="positive", numeric_only=True),
    "pruned_depthwise": BoostedPreset("pruned_depthwise", leaves=64, max_depth=6, max_rounds=500, patience=30,
                                      weighting="positive", numeric_only=True),
    "pruned_leafwise": BoostedPreset("pruned_leafwise", subsample=1.0, max_rounds=500, patience=30,
                                     weighting="positive", numeric_only=True),
}


@dataclass
class BoostedMeta:
    preset: str
    numeric: list[str]
    categorical: list[str]
    features: list[str]
    sentinels: dict[str, float]
    best_round: int
    last_round: int
    trace: list[list[float]] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    extra: dict = field(default_factory=dict)


def boosted_prep(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str], features: Sequence[str]):
    """Fill rule for gaps (a value below the training minimum per column) and the prep stages."""
    aggs = []
    for i, c in enumerate(numeric):
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = train.agg(*aggs).first() if aggs else None
    sentinels = {}
    for i, c in enumerate(numeric):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        sentinels[c] = -1.0 if lo is None else float(lo) - max(1.0, float(hi) - float(lo))
    fills = ", ".join(f"coalesce(CAST({_q(c)} AS DOUBLE), {_lit(s)}) AS {_q(c + '__f')}" for c, s in sentinels.items())
    stages = [SQLTransformer(statement=f"SELECT *{', ' + fills if fills else ''} FROM __THIS__")]
    if categorical:
        stages.append(StringIndexer(inputCols=list(categorical), outputCols=[c + "__idx" for c in categorical],
                                    handleInvalid="keep", stringOrderType="alphabetAsc"))
    inputs = [c + "__f" if c in sentinels else c + "__idx" for c in features]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    return sentinels, stages


def _weight_column(df: DataFrame, weighting: str, label: str) -> DataFrame:
    if weighting == "none":
        return df.withColumn("_w", F.lit(1.0))
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    neg, pos = counts.get(0, 0), counts.get(1, 0)
    ratio = float(neg) / pos if pos else 1.0
    return df.withColumn("_w", F.when(F.col(label) == 1, F.lit(ratio)).otherwise(F.lit(1.0)))


def _arities(prep_model: PipelineModel, categorical: Sequence[str]) -> dict[str, int]:
    """Number of categories of every text feature, one more for values not seen in training."""
    found = [labels for st in prep_model.stages if hasattr(st, "labelsArray") for labels in st.labelsArray]
    return {c: len(labels) + 1 for c, labels in zip(categorical, found)}


def _as_classifier(trees: Sequence[DecisionTreeRegressionModel], step: float) -> GBTClassificationModel:
    """Spark ML's boosted-tree model over the given trees, each weighted by the learning rate."""
    context = SparkContext.getOrCreate()
    jvm, new_array = context._jvm, context._gateway.new_array
    members = new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, len(trees))
    weights = new_array(jvm.double, len(trees))
    for i, tree in enumerate(trees):
        members[i], weights[i] = tree._java_obj, step
    model = jvm.org.apache.spark.ml.classification.GBTClassificationModel
    return GBTClassificationModel._from_java(model(f"boosted_{uuid.uuid4().hex[:12]}", members, weights, trees[0].numFeatures, 2))


def fit_boosted(
    spark: SparkSession,
    fit_rows: DataFrame,
    valid_rows: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    features: Sequence[str],
    preset: BoostedPreset,
    folder: str,
    label: str = LABEL,
) -> tuple[PipelineModel, BoostedMeta]:
    """Fit boosted trees, stopping once validation AUC has not improved for ``patience`` rounds.

    The ensemble grows by one tree a round. Validation rows are moved on with the
    others; the AUCs of ``ROUNDS_PER_BLOCK`` rounds come from one aggregation. Margins
    are saved every ``ROUNDS_PER_SAVE`` rounds, so that lost rows repeat only the rounds
    since then. The model kept is the ensemble cut after its best round.
    """
    workspace(spark)
    sentinels, stages = boosted_prep(fit_rows, numeric, categorical, features)
    prep = Pipeline(stages=stages).fit(fit_rows)
    arities = _arities(prep, categorical)

    def prepared(rows: DataFrame, judged: bool) -> DataFrame:
        return prep.transform(rows).select(KEY, label, "features", "_w", F.lit(judged).alias("_judged"))

    rows = prepared(_weight_column(fit_rows, preset.weighting, label), False).unionByName(prepared(valid_rows.withColumn("_w", F.lit(1.0)), True))
    packed = packed_rows(stable_partitioning(rows), KEY, label).persist()
    binning = fit_binning(packed.rdd, [arities.get(c, 0) for c in features], max([MIN_BINS, *arities.values()]))
    mass = {r[label]: r["mass"] for r in rows.where("NOT _judged").groupBy(label).agg((F.count(F.lit(1)) * F.first("_w")).alias("mass")).collect()}
    prior = math.log(mass[1] / mass[0]) / 2 if mass.get(1) and mass.get(0) else 0.0
    # A pass over the rows costs as much to start as to run, so each core gets one block.
    parts = packed.rdd.coalesce(max(spark.sparkContext.defaultParallelism, -(-packed.rdd.getNumPartitions() // PARTITIONS_PER_BLOCK)))
    blocks = parts.mapPartitions(lambda part: binned(part, binning, prior)).persist(StorageLevel.MEMORY_AND_DISK)
    blocks.checkpoint()
    blocks.count()
    packed.unpersist()

    state, trees, aucs, best, last = blocks, [], [], 0, 0
    while last - best < preset.patience and last < preset.max_rounds:
        numbers = range(len(trees) + 1, min(len(trees) + ROUNDS_PER_BLOCK, preset.max_rounds) + 1)
        grown, state = grow_trees(state, binning, preset, numbers, ROUNDS_PER_DRAW)
        trees += grown
        aucs += zip(numbers, judged_aucs(state))
        best, last = early_stop(aucs, preset.patience, preset.max_rounds)
        if len(trees) % ROUNDS_PER_SAVE == 0:
            state = with_saved_margins(blocks, state)
    state.unpersist()
    kept = [as_spark_tree(tree, binning, preset.shrinkage, 0.0 if i else prior / preset.step) for i, tree in enumerate(trees[:best])]
    final = _as_classifier(kept, preset.step)
    pipeline = PipelineModel(stages=[*prep.stages, final])
    pipeline.write().save(f"{folder}/pipeline")
    final.write().save(f"{folder}/gbt")
    trace = [[r, a] for r, a in aucs if r <= last]
    return pipeline, BoostedMeta(preset.name, list(numeric), list(categorical), list(features), sentinels, best, last,
                                 trace, list(final.treeWeights))


def save_meta(spark: SparkSession, folder: str, meta) -> None:
    write_text(spark, f"{folder}/meta.json", json.dumps(asdict(meta)))
    write_marker(spark, folder)


def load_boosted(spark: SparkSession, folder: str) -> tuple[PipelineModel, BoostedMeta]:
    meta = BoostedMeta(**json.loads(read_text(spark, f"{folder}/meta.json")))
    return PipelineModel.load(f"{folder}/pipeline"), meta


def probability_column(df: DataFrame, name: str = "probability") -> DataFrame:
    """Replace the probability vector by P(default) as a double."""
    from pyspark.ml.functions import vector_to_array

    return df.withColumn(name, vector_to_array(F.col("probability"))[1])


@dataclass
class LogisticMeta:
    kind: str
    numeric: list[str]
    categorical: list[str]
    feature_names: list[str]
    extra: dict = field(default_factory=dict)


def fit_logistic_baseline(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                          label: str = LABEL) -> tuple[PipelineModel, LogisticMeta]:
    """Median fill, sorted label codes, standard scaling, L2 logistic regression with C = 1."""
    med = train_medians(train, numeric)
    fills = [f"coalesce(CAST({_q(c)} AS DOUBLE), {_lit(med[c] or 0.0)}) AS {_q(c + '__f')}" for c in numeric]
    fills += [f"coalesce({_q(c)}, 'Missing') AS {_q(c + '__s')}" for c in categorical]
    fill = SQLTransformer(statement=f"SELECT *, {', '.join(fills)} FROM __THIS__")
    stages: list = [fill]
    coded = [c + "__f" for c in numeric]
    if categorical:
        stages.append(StringIndexer(inputCols=[c + "__s" for c in categorical], outputCols=[c + "__idx" for c in categorical],
                                    handleInvalid="keep", stringOrderType="alphabetAsc"))
        coded += [c + "__idx" for c in categorical]
    prep = Pipeline(stages=stages).fit(train)
    staged = prep.transform(train)
    stats = staged.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(coded)],
                       *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(coded)]).first()
    scaled = []
    for i, c in enumerate(coded):
        m = stats[f"m{i}"] or 0.0
        s = stats[f"s{i}"] or 0.0
        s = s if s > 0 else 1.0
        scaled.append(f"({_q(c)} - {_lit(m)}) / {_lit(s)} AS {_q(c + '__z')}")
    scale = SQLTransformer(statement=f"SELECT *, {', '.join(scaled)} FROM __THIS__")
    assemble = VectorAssembler(inputCols=[c + "__z" for c in coded], outputCol="features")
    ready = PipelineModel(stages=[*prep.stages, scale, assemble])
    model = PipelineModel(stages=[*ready.stages, fit_logistic(ready.transform(train), label)])
    names = list(numeric) + list(categorical)
    return model, LogisticMeta("baseline", list(numeric), list(categorical), names)


def fit_logistic_balanced(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                          label: str = LABEL) -> tuple[PipelineModel, LogisticMeta]:
    """Median and mode fill, one indicator per training category, class-balanced L2 logistic, C = 1."""
    med = train_medians(train, numeric)
    mod = train_modes(train, categorical)
    fills = [f"coalesce(CAST({_q(c)} AS DOUBLE), {_lit(med[c] or 0.0)}) AS {_q(c + '__f')}" for c in numeric]
    fills += [f"coalesce({_q(c)}, {_lit(mod[c] or "Missing")}) AS {_q(c + '__s')}" for c in categorical]
    counts = {r[label]: r["count"] for r in train.groupBy(label).count().collect()}
    n = sum(counts.values())
    w = {k: n / (2.0 * v) for k, v in counts.items()}
    weight = "CASE " + " ".join(f"WHEN {_q(label)} = {k} THEN {_lit(v)}" for k, v in w.items()) + " ELSE 1.0D END AS _w"
    stages: list = [SQLTransformer(statement=f"SELECT *, {', '.join(fills)}, {weight} FROM __THIS__")]
    inputs = [c + "__f" for c in numeric]
    if categorical:
        stages.append(StringIndexer(inputCols=[c + "__s" for c in categorical], outputCols=[c + "__idx" for c in categorical],
                                    handleInvalid="keep", stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCols=[c + "__idx" for c in categorical], outputCols=[c + "__oh" for c in categorical],
                                    dropLast=True, handleInvalid="error"))
        inputs += [c + "__oh" for c in categorical]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    prep = Pipeline(stages=stages).fit(train)
    model = PipelineModel(stages=[*prep.stages, fit_logistic(prep.transform(train), label, "_w")])
    names = list(numeric)
    for st in model.stages:
        if hasattr(st, "labelsArray"):
            for c, labels in zip(categorical, st.labelsArray):
                names += [f"{c}_{v}" for v in labels]
    return model, LogisticMeta("balanced", list(numeric), list(categorical), names)


def coefficient_table(spark: SparkSession, model: PipelineModel, names: Sequence[str]) -> DataFrame:
    """(feature, coefficient) per model input plus the (intercept) row."""
    lr = model.stages[-1]
    coefs = list(lr.coefficients.toArray())
    if len(coefs) != len(names):
        raise ValueError(f"{len(coefs)} coefficients for {len(names)} names")
    rows = [(n, float(c)) for n, c in zip(names, coefs)] + [("(intercept)", float(lr.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")
