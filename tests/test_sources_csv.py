"""CSV import on made-up files: missing markers, quotes, line breaks and broken records."""

from __future__ import annotations

from riskloom.plans.imports import import_tables
from riskloom.sources.tables import read_csv, read_table

# Made up: a quoted comma, quotes, line breaks, white space, markers, and two broken records.
GOOD = 'k,amount,word\n1,2.5,"a, ""b""\nc"\n2,NA,XNA\n3,,  x \n4,1e3,n/a\n'
BROKEN = GOOD + "5,oops,y\n6,1\n"


def test_fields_come_back_unchanged(spark, tmp_path):
    (tmp_path / "t.csv").write_text(GOOD)
    got = read_table(spark, f"{tmp_path}/t.csv")
    assert [f.dataType.simpleString() for f in got.schema.fields] == ["bigint", "double", "string"]
    assert [tuple(r) for r in got.orderBy("k").collect()] == [(1, 2.5, 'a, "b"\nc'), (2, None, "XNA"), (3, None, "  x "), (4, 1000.0, None)]


def test_broken_records_are_set_aside(spark, tmp_path):
    (tmp_path / "t.csv").write_text(BROKEN)
    rows, broken = read_csv(spark, f"{tmp_path}/t.csv", read_schema("k int, amount double, word string"))
    assert sorted(r.k for r in rows.collect()) == [1, 2, 3, 4]
    assert sorted(r.record for r in broken.collect()) == ["5,oops,y", "6,1"]


def read_schema(text):
    from pyspark.sql import types as T

    return T.StructType.fromDDL(text)


def test_control_totals(spark, tmp_path):
    (tmp_path / "t.csv").write_text(BROKEN)
    got = import_tables(spark, str(tmp_path), {"t": read_schema("k int, amount double, word string")}).collect()
    assert {tuple(r)[1:] for r in got} == {
        ("k", "int", 4, 0, 10.0, None), ("amount", "double", 4, 2, 1002.5, None), ("word", "string", 4, 1, None, 3),
    }
