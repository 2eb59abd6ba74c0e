"""Artefact store below the session workspace.

Feature tables and fitted models are written once per distinct input and reused
by later jobs. Each artefact lives in a fresh folder named after a fingerprint
of its inputs (paths, sizes and modification times), and is only used once it
is complete, so a crashed write is never read and nothing is overwritten.
All file access goes through Hadoop's FileSystem API, so the workspace can be
any filesystem the cluster shares.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import input_key, workspace

DONE_MARKER = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def qualified_path(spark: SparkSession, path: str) -> str:
    """The path with its file system, however it was written."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Every data file of a table with its size and time of change."""
    fs, p = _fs(spark, path)
    found, entries = {}, fs.listFiles(p, True)
    while entries.hasNext():
        entry = entries.next()
        if not entry.getPath().getName().startswith(("_", ".")):
            found[str(entry.getPath())] = f"{entry.getLen()}-{entry.getModificationTime()}"
    return found


def write_marker(spark: SparkSession, folder: str, text: str = "") -> None:
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, folder)
    out = fs.create(jvm.org.apache.hadoop.fs.Path(p, DONE_MARKER), False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def fingerprint(spark: SparkSession, paths: Sequence[str], *extra: object) -> str:
    """A key that changes whenever an input path, its size or its modification time does."""
    parts: list[object] = []
    for path in paths:
        fs, p = _fs(spark, path)
        if fs.exists(p):
            s = fs.getContentSummary(p)
            st = fs.getFileStatus(p)
            parts.append((str(fs.makeQualified(p)), int(s.getLength()), int(st.getModificationTime())))
        else:
            parts.append((path, -1, -1))
    return input_key(*parts, *extra)


def _complete_version(spark: SparkSession, base: str, key: str, marker: str) -> str | None:
    for name in list_children(spark, base):
        if name.startswith(key + "-") and path_exists(spark, f"{base}/{name}/{marker}"):
            return f"{base}/{name}"
    return None


def stored_table(spark: SparkSession, name: str, key: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the complete stored table ``name``/``key``, or build, write and read it."""
    base = f"{workspace(spark)}/tables/{name}"
    found = _complete_version(spark, base, key, "_SUCCESS")
    if found is None:
        found = f"{base}/{key}-{uuid.uuid4().hex[:8]}"
        build().write.parquet(found)
    return spark.read.parquet(found)


def publish_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a job's result to a new folder of the workspace and read it back."""
    path = f"{workspace(spark)}/tables/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def model_folder(spark: SparkSession, name: str, key: str) -> str | None:
    """Folder of a complete stored model, if any."""
    return _complete_version(spark, f"{workspace(spark)}/models/{name}", key, DONE_MARKER)


def new_model_folder(spark: SparkSession, name: str, key: str) -> str:
    return f"{workspace(spark)}/models/{name}/{key}-{uuid.uuid4().hex[:8]}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (model metadata) through Hadoop's FileSystem."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)
