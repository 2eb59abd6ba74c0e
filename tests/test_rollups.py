"""A rollup that grew over several runs equals one built at once, and reads new files only."""

from __future__ import annotations

import uuid

import pytest

from riskloom.operators import rollups

SPECS = [("n", "count", "v"), ("total", "sum", "v"), ("mean", "mean", "v"), ("low", "min", "v"), ("high", "max", "v"), ("loans", "nunique", "loan")]
SCHEMA = "k long, loan long, v double"


def test_grown_rollup(spark, tmp_path, monkeypatch):
    # Made-up rows: repeated loans across files, NULL values, loans and keys.
    first = [(1, 10, 2.0), (1, 10, None), (2, 20, None), (None, 1, 1.0)]
    second = [(1, 10, 5.0), (1, 11, -1.0), (2, None, None), (3, 30, 4.0), (3, 30, 4.0)]
    path, name, read = f"{tmp_path}/t", uuid.uuid4().hex, []
    original = rollups.read_files
    monkeypatch.setattr(rollups, "read_files", lambda s, paths: read.append(len(paths)) or original(s, paths))
    save = lambda rows, mode: spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode(mode).parquet(path)
    run = lambda: {r["k"]: tuple(r)[1:] for r in rollups.grown_rollup(spark, path, name, "k", SPECS).collect()}

    save(first, "append")
    assert run() == {1: (1, 2.0, 2.0, 2.0, 2.0, 1), 2: (0, 0.0, None, None, None, 1)}
    save(second, "append")
    want = {1: (3, 6.0, 2.0, -1.0, 5.0, 2), 2: (0, 0.0, None, None, None, 1), 3: (2, 8.0, 4.0, 4.0, 4.0, 1)}
    assert run() == want and run() == want and read == [1, 1]
    save(second, "overwrite")
    assert run()[1] == (2, 4.0, pytest.approx(2.0), -1.0, 5.0, 2) and read == [1, 1, 1]
