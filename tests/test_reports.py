"""Column selection, placeholder exclusion and importance reports on built rows."""

from __future__ import annotations

import numpy as np

from riskloom.operators.clean import exclude_category, select_by_name
from riskloom.operators.importance import annotate_importance, features_needed, with_shares


def test_select_by_name_keeps_schema_order(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5)], "SK_ID_CURR long, BURO_A int, PREV_B int, BURO_C int, X_BURO int")
    assert select_by_name(df, prefix="BURO_").columns == ["BURO_A", "BURO_C"]
    assert select_by_name(df, contains="BURO").columns == ["BURO_A", "BURO_C", "X_BURO"]
    assert select_by_name(df, names=["PREV_B", "MISSING", "SK_ID_CURR"]).columns == ["SK_ID_CURR", "PREV_B"]
    assert select_by_name(df, prefix=("BURO_", "PREV_"), limit=2).columns == ["BURO_A", "PREV_B"]


def test_exclude_category_keeps_nulls(spark):
    df = spark.createDataFrame([("M",), ("F",), ("XNA",), (None,), ("xna",)], "g string")
    assert sorted(map(str, (r.g for r in exclude_category(df, "g", "XNA").collect()))) == ["F", "M", "None", "xna"]


def test_shares_and_features_needed(spark):
    gains = [("a", 50.0), ("b", 30.0), ("c", 10.0), ("d", 6.0), ("e", 4.0), ("f", 0.0)]
    ranked = with_shares(spark.createDataFrame(gains, "feature string, gain double"))
    pdf = ranked.toPandas().sort_values("rank")
    assert list(pdf.feature) == ["a", "b", "c", "d", "e", "f"]
    assert np.allclose(pdf.cumulative_pct, [50, 80, 90, 96, 100, 100])
    need = dict(features_needed(ranked, (90.0, 95.0, 100.0)).toPandas().values.tolist())
    # 90%: a, b, c stay within, so 3 + 1; 95%: still 3 + 1; 100%: all six stay within, so 6 + 1.
    assert need == {90.0: 4, 95.0: 4, 100.0: 7}


def test_annotate_importance_falls_back_to_family(spark):
    gains = [("EXT_SOURCE_2", 5.0), ("BUREAU_DAYS_CREDIT_MEAN", 3.0), ("PREV_COUNT", 2.0), ("AMT_CREDIT", 1.0)]
    ranked = with_shares(spark.createDataFrame(gains, "feature string, gain double"))
    # A near miss in lower case, an entry without a description and one of another model.
    entries = [("EXT_SOURCE_2", "External score 2"), ("bureau_days_credit_mean", "no"), ("PREV_COUNT", None), ("OTHER", "no")]
    glossary = spark.createDataFrame(entries, "feature string, description string")
    got = annotate_importance(ranked, glossary, k=3).orderBy("rank").collect()
    assert [(r.rank, r.feature, r.family, r.description) for r in got] == [
        (1, "EXT_SOURCE_2", "External Scores", "External score 2"),
        (2, "BUREAU_DAYS_CREDIT_MEAN", "Bureau", "Bureau"),
        (3, "PREV_COUNT", "Previous Apps", "Previous Apps"),
    ]
