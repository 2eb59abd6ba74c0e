"""Session helpers: a configured local session and the shared working folder.

Jobs that persist artefacts (feature tables, fitted models, stream checkpoints)
write them below one shared folder. On a cluster that folder is the one named by
``spark.checkpoint.dir`` (or ``spark.riskloom.workspace``); it must be visible
to every executor. Only a local session may fall back to a fresh folder of its
own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.riskloom.workspace"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "riskloom") -> SparkSession:
    """A local session with AQE on, the UI off and UTC time."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def workspace(spark: SparkSession) -> str:
    """The shared folder for artefacts of this session.

    Order of precedence: ``spark.riskloom.workspace``, ``spark.checkpoint.dir``,
    the context's checkpoint folder. A configured folder is used itself, so that
    later applications with the same setting find what earlier ones stored. A
    local session with none of them set gets a new folder under the system
    temporary directory, which then also becomes its checkpoint folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(WORKSPACE_CONF, None) or sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(f"{folder.rstrip('/')}/checkpoints")
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.riskloom.workspace) to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="riskloom-")
    sc.setCheckpointDir(folder)
    spark.conf.set(WORKSPACE_CONF, folder)
    return folder


def input_key(*parts: object) -> str:
    """A short stable key naming artefacts derived from the given inputs."""
    text = "|".join(str(p) for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]
