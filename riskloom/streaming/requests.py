"""Deciding loan requests as they arrive.

Requests are read as a file stream with a declared schema. A copy delivered
again shortly after the first is dropped by keyed state: requests are dealt to
``STATE_GROUPS`` groups by their key, and each group remembers the requests
received within ``REDELIVERY_WINDOW`` of the newest one it has seen. That time
comes from the data, so it stands still while the job is stopped, and as no
watermark is involved, late rows are decided like any other. Two queries share
the source: valid requests are scored and appended to a decisions sink, invalid
ones with their violations to a quarantine sink. Both are Parquet file sinks,
which commit each micro-batch exactly once through their metadata log, and each
query keeps its own checkpoint, so a stopped job resumes where it left off
without losing or repeating a request.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskloom.plans.serving import REQUEST_KEY, RequestScorer

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ext_source_2", T.LongType()),
    T.StructField("ext_source_3", T.LongType()),
    T.StructField("loan_amount", T.DoubleType()),
    T.StructField("monthly_payment", T.DoubleType()),
    T.StructField("age", T.LongType()),
    T.StructField("years_employed", T.DoubleType()),
    T.StructField("employer_type", T.StringType()),
    T.StructField("education", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("debt_ratio", T.LongType()),
    T.StructField("late_payment_rate", T.LongType()),
])

REDELIVERY_WINDOW = pd.Timedelta("15 minutes")
STATE_GROUPS = 256
STATE_SCHEMA = "requests array<bigint>, received array<bigint>"
DECISION_COLUMNS = ("request_id", "submitted_at", "received_at", "probability", "risk_score", "approved", "risk_band")


def _first_copies(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Let each request through once, and remember those received lately (in microseconds)."""
    known = dict(zip(*state.get, strict=True)) if state.exists else {}
    for batch in batches:
        new = batch.drop_duplicates(REQUEST_KEY)
        new = new[~new[REQUEST_KEY].isin(list(known))]
        known.update(zip(new[REQUEST_KEY].tolist(), new["_received"].tolist(), strict=True))
        yield new.drop(columns=["_group", "_received"])
    oldest = max(known.values()) - REDELIVERY_WINDOW // pd.Timedelta("1us")
    kept = {request: received for request, received in known.items() if received >= oldest}
    state.update((list(kept), list(kept.values())))


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests from a folder or glob of Parquet files, in file order, re-delivered copies dropped."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source)
    nan_free = raw.select(*[
        F.when(F.isnan(F.col(f.name)), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
        for f in REQUEST_SCHEMA.fields
    ])
    keyed = nan_free.withColumns({
        "_group": F.pmod(F.xxhash64(REQUEST_KEY), F.lit(STATE_GROUPS)), "_received": F.coalesce(F.unix_micros("received_at"), F.lit(0))
    })
    return keyed.groupBy("_group").applyInPandasWithState(_first_copies, REQUEST_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def start_request_scoring(
    spark: SparkSession,
    scorer: RequestScorer,
    source: str,
    decisions_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the decision and quarantine queries; returns both handles."""
    checked = scorer.validate(request_stream(spark, source, max_files_per_trigger))
    decisions = scorer.score_valid(checked.where(F.col("valid")), keep=(REQUEST_KEY, "submitted_at", "received_at"))
    decisions = decisions.select(*DECISION_COLUMNS)
    quarantine = checked.where(~F.col("valid")).drop("valid")

    def sink(df: DataFrame, path: str, name: str) -> StreamingQuery:
        w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{checkpoint_path}/{name}")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        return w.start(path)

    return sink(decisions, decisions_path, "decisions"), sink(quarantine, quarantine_path, "quarantine")


def drain(queries: tuple[StreamingQuery, ...]) -> None:
    """Wait for available-now queries to finish; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
