"""Loading the loan tables of one data folder, the shared feature matrix, and what is fixed when it is built.

A ``Preparation`` holds everything that preparing an application or a request
takes from the training tables: fill values, the categories that became columns,
the values of every text column, the matrix columns and their default values. It
is saved with the model, so scoring neither reads the training tables nor fits
anything again.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.assemble import assemble_features, payment_features
from riskloom.operators.clean import FillRules, apply_cleaning, category_domain_table, fit_cleaning, numeric_columns, string_columns
from riskloom.operators.history import (
    bureau_features,
    credit_card_features,
    installment_features,
    observed_categories,
    pos_cash_features,
    previous_application_features,
)
from riskloom.operators.quantiles import exact_medians, modes, to_long
from riskloom.sources.store import fingerprint, model_folder, new_model_folder, read_text, stored_table, write_marker, write_text
from riskloom.sources.tables import HISTORY_TABLES, load_table

KEY = "SK_ID_CURR"
LABEL = "TARGET"
FEATURE_TABLES = ("applications", *HISTORY_TABLES)
PREPARATION_FILE = "preparation.json"

# History columns whose values are counted in a column each.
COUNTED = {"CREDIT_ACTIVE": "bureau", "NAME_CONTRACT_STATUS": "previous_application", "NAME_CONTRACT_TYPE": "previous_application"}


@dataclass
class Preparation:
    """What is fixed at training: ``categories`` by history column, ``domains`` by application text column."""

    cleaning: FillRules
    categories: dict[str, list[str]]
    domains: dict[str, list[str]]
    columns: dict[str, str] = field(default_factory=dict)
    profile: dict[str, float | str | None] = field(default_factory=dict)

    def save(self, spark: SparkSession, folder: str) -> None:
        write_text(spark, f"{folder}/{PREPARATION_FILE}", json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Preparation:
        saved = json.loads(read_text(spark, f"{folder}/{PREPARATION_FILE}"))
        return cls(**saved | {"cleaning": FillRules(**saved["cleaning"])})


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return load_table(spark, base_dir, name)


def table_paths(base_dir: str, names) -> list[str]:
    """Both files a table may be stored in, so that a change of either gives a new fingerprint."""
    return [f"{base_dir.rstrip('/')}/{n}.{kind}" for n in names for kind in ("parquet", "csv")]


def history_blocks(
    spark: SparkSession, base_dir: str, categories: dict[str, list[str]] | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bureau, previous-application and payment blocks, one row per applicant each.

    ``categories`` fixes which values are counted; without it they are those in the tables.
    """
    known = categories or {}
    bureau = bureau_features(table(spark, base_dir, "bureau"), known.get("CREDIT_ACTIVE"))
    prev = previous_application_features(
        table(spark, base_dir, "previous_application"), known.get("NAME_CONTRACT_STATUS"), known.get("NAME_CONTRACT_TYPE")
    )
    pay = payment_features(
        installment_features(table(spark, base_dir, "installments_payments")),
        pos_cash_features(table(spark, base_dir, "pos_cash_balance")),
        credit_card_features(table(spark, base_dir, "credit_card_balance")),
    )
    return bureau, prev, pay


def category_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """(column_name, position, value): the values of every application text column, stored for models and serving."""
    key = fingerprint(spark, table_paths(base_dir, ["applications"]), "domains-v1")
    apps = table(spark, base_dir, "applications")
    return stored_table(spark, "category_domains", key, lambda: category_domain_table(apps, string_columns(apps)))


def fit_preparation(spark: SparkSession, base_dir: str) -> Preparation:
    """Fill rules, counted categories and domains of the training tables, fitted once per input."""
    key = fingerprint(spark, table_paths(base_dir, FEATURE_TABLES), "preparation-v1")
    folder = model_folder(spark, "preparation", key)
    if folder:
        return Preparation.load(spark, folder)
    domains: dict[str, list[str]] = {}
    for row in category_domains(spark, base_dir).orderBy("column_name", "position").collect():
        domains.setdefault(row["column_name"], []).append(row["value"])
    categories = {column: observed_categories(table(spark, base_dir, name), column) for column, name in COUNTED.items()}
    fitted = Preparation(fit_cleaning(table(spark, base_dir, "applications")), categories, domains)
    folder = new_model_folder(spark, "preparation", key)
    fitted.save(spark, folder)
    write_marker(spark, folder)
    return fitted


def build_feature_matrix(spark: SparkSession, base_dir: str, entity: str, prepared: Preparation) -> DataFrame:
    """Cleaned applications left-joined to the bureau, previous and payment blocks."""
    apps = apply_cleaning(table(spark, base_dir, entity), prepared.cleaning)
    return assemble_features(apps, list(history_blocks(spark, base_dir, prepared.categories)))


def feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled feature matrix, built once per input and read from the workspace."""
    key = fingerprint(spark, table_paths(base_dir, FEATURE_TABLES), "matrix-v2")
    build = lambda: build_feature_matrix(spark, base_dir, "applications", fit_preparation(spark, base_dir))
    return stored_table(spark, "feature_matrix", key, build)


def default_profile(matrix: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """(position, feature, kind, number_value, text_value): median or mode of every feature."""
    spark = matrix.sparkSession
    feats = [c for c in matrix.columns if c not in (KEY, LABEL)]
    numeric = set(numeric_columns(matrix))
    text = set(string_columns(matrix))
    num_cols = [c for c in feats if c in numeric]
    txt_cols = [c for c in feats if c in text]
    names = spark.createDataFrame(
        [(i + 1, c, "numeric" if c in numeric else "categorical") for i, c in enumerate(feats)],
        "position int, feature string, kind string",
    )
    if approximate:
        long = to_long(matrix, num_cols)
        med = long.groupBy(F.col("column_name").alias("feature")).agg(
            F.percentile_approx("value", 0.5, accuracy).alias("number_value")
        )
    else:
        med = exact_medians(to_long(matrix, num_cols), ["column_name"], "value", "number_value").select(
            F.col("column_name").alias("feature"), "number_value"
        )
    mo = modes(to_long(matrix, txt_cols, dtype="string"), ["column_name"], "value", "text_value").select(
        F.col("column_name").alias("feature"), "text_value"
    )
    return names.join(med, "feature", "left").join(mo, "feature", "left").select(
        "position", "feature", "kind", "number_value", "text_value"
    )


def serving_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default value of every model feature (exact median or mode), stored once per input."""
    key = fingerprint(spark, table_paths(base_dir, FEATURE_TABLES), "profile-v2")
    return stored_table(spark, "serving_profile", key, lambda: default_profile(feature_matrix(spark, base_dir)))


def complete_preparation(spark: SparkSession, base_dir: str) -> Preparation:
    """The preparation with the matrix columns and their default values, as a served model needs it."""
    fitted = fit_preparation(spark, base_dir)
    fitted.columns = {f.name: f.dataType.simpleString() for f in feature_matrix(spark, base_dir).schema.fields}
    for row in serving_profile(spark, base_dir).collect():
        fitted.profile[row["feature"]] = row["number_value"] if row["kind"] == "numeric" else row["text_value"]
    return fitted
