"""CSV tables: found through the file system, and part of the input fingerprint."""

from __future__ import annotations

from riskloom.operators.decide import complete_features
from riskloom.plans.inputs import table_paths
from riskloom.sources.store import fingerprint
from riskloom.sources.tables import load_table


def test_csv_table_is_read_and_fingerprinted(spark, tmp_path):
    file = tmp_path / "applications.csv"
    file.write_text("SK_ID_CURR,NAME\n1,NA\n2,XNA\n")
    assert [tuple(r) for r in load_table(spark, str(tmp_path), "applications").collect()] == [(1, None), (2, "XNA")]
    before = fingerprint(spark, table_paths(str(tmp_path), ["applications"]))
    file.write_text("SK_ID_CURR,NAME\n1,NA\n2,XNA\n3,x\n")
    assert fingerprint(spark, table_paths(str(tmp_path), ["applications"])) != before


def test_median_defaults_keep_their_half(spark):
    requests = spark.createDataFrame([(1, 2.0)], "request_id long, AMT_CREDIT double")
    types = {"AMT_CREDIT": "double", "BUREAU_DAYS_CREDIT_MIN": "bigint", "CODE_GENDER": "string"}
    row = complete_features(requests, {"BUREAU_DAYS_CREDIT_MIN": -2540.5, "CODE_GENDER": "F"}, list(types), types, keep=["request_id"]).first()
    assert (row.BUREAU_DAYS_CREDIT_MIN, row.CODE_GENDER) == (-2540.5, "F")
