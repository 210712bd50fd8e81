"""Streaming consumers of the completion-message log.

Sources are Parquet folders read as file streams with declared schemas;
progress lives in a checkpoint folder, so a stopped job resumes where it
stopped.  Sinks are Parquet file sinks (exactly once) or idempotent
``foreachBatch`` writes keyed by batch id.  Payload decoding never raises:
unreadable messages are flagged, not fatal.

Deduplication is exact by default: the state holds one entry per message
id, on the executors' disks rather than in their memory.  For
very long-lived streams a ``lateness`` can bound it instead: every delivery
of a message carries the message's publish time, so a watermark on
``publish_time`` lets the state forget a message once passed, at the price
of dropping deliveries that arrive later than ``lateness`` behind the newest
one.  The deadline join always uses watermarks; deliveries pulled more than
the retention after publishing are never counted, so with deliveries read
in receipt order a one-hour lateness loses nothing it would count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from customer_value.config import COMPLETION_TIMEOUT_SECONDS, MESSAGE_RETENTION_SECONDS
from customer_value.functions.dates import seconds_between, strict_date
from customer_value.functions.status import decode_payload, success_date
from customer_value.operators.runs import deadline_verdicts, expected_run_dates, spans_in_time, time_span
from customer_value.sources.tables import read_if_present

PULLS_SCHEMA = T.StructType(
    [
        T.StructField("ack_id", T.StringType()),
        T.StructField(
            "message",
            T.StructType(
                [
                    T.StructField("data", T.StringType()),
                    T.StructField("message_id", T.StringType()),
                    T.StructField("publish_time", T.TimestampType()),
                    T.StructField("ordering_key", T.StringType()),
                ]
            ),
        ),
        T.StructField("delivery_attempt", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_date", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("trigger", T.StringType()),
        T.StructField("env", T.StringType()),
        T.StructField("dataset", T.StringType()),
    ]
)


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output and its progress."""

    sink: str
    checkpoint: str


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None) -> DataFrame:
    """A Parquet folder as a stream of arriving files, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def _dedupe(df: DataFrame, keys: list[str], lateness: str | None) -> DataFrame:
    if lateness is None:
        return df.dropDuplicates(keys)
    return df.withWatermark("publish_time", lateness).dropDuplicatesWithinWatermark(keys)


def decoded_messages(pulls: DataFrame, lateness: str | None = None) -> DataFrame:
    """One row per message id, decoded, from a stream (or batch) of deliveries."""
    messages = pulls.select(
        F.col("message.message_id").alias("message_id"),
        F.col("message.publish_time").alias("publish_time"),
        decode_payload(F.col("message.data")).alias("p"),
    )
    return (
        _dedupe(messages, ["message_id"], lateness)
        .select(
            "message_id",
            "publish_time",
            F.col("p.run_date").alias("run_date"),
            F.col("p.status").alias("status"),
            F.col("p.reason").isNotNull().alias("malformed"),
        )
    )


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query whose state lies in RocksDB, leaving the session's setting as it was.

    A query that resumes keeps the store that it began with.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def _run(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_status_stream(
    spark: SparkSession, pulls: DataFrame, paths: StreamPaths, lateness: str | None = None
) -> None:
    """Decode and deduplicate messages into a Parquet sink, draining what has landed."""
    writer = (
        decoded_messages(pulls, lateness)
        .writeStream.format("parquet")
        .option("path", paths.sink)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    _run(_start(spark, writer))


def read_status_sink(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    schema = "message_id STRING, publish_time TIMESTAMP, run_date STRING, status STRING, malformed BOOLEAN"
    return read_if_present(spark, paths.sink, schema)


def run_success_stream(spark: SparkSession, pulls: DataFrame, paths: StreamPaths) -> None:
    """Keep the log of success deliveries, by run date and message id, current.

    A redelivered message is logged again: its readers count distinct ids, so
    the stream has no state to keep.  Each micro-batch overwrites only its own ``batch=<id>`` partition, so a
    batch replayed after a failure replaces its earlier output.
    """
    successes = pulls.select(
        F.col("message.message_id").alias("message_id"),
        F.col("message.publish_time").alias("publish_time"),
        success_date(decode_payload(F.col("message.data"))).alias("run_date_text"),
    ).where(F.col("run_date_text").isNotNull())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select("run_date_text", "message_id", "publish_time")
            .write.mode("overwrite")
            .parquet(f"{paths.sink.rstrip('/')}/batch={batch_id}")
        )

    query = (
        successes.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def current_verdicts(spark: SparkSession, requests: DataFrame, paths: StreamPaths) -> DataFrame:
    """Verdict per expected run date from the success log written so far."""
    schema = "run_date_text STRING, message_id STRING, publish_time TIMESTAMP"
    log = read_if_present(spark, paths.sink, schema)
    per_date = log.groupBy("run_date_text").agg(
        F.count_distinct("message_id").alias("_messages"), F.count(F.lit(1)).alias("_rows")
    )
    expected = expected_run_dates(requests).withColumn("run_date_text", F.date_format("run_date", "yyyy-MM-dd"))
    return expected.join(per_date, "run_date_text", "left").select(
        "run_date",
        (F.coalesce(F.col("_rows"), F.lit(0)) > 0).alias("passed"),
        F.coalesce(F.col("_messages"), F.lit(0)).cast("long").alias("n_success"),
    )


def deadline_matches(
    requests: DataFrame,
    pulls: DataFrame,
    timeout_seconds: int = COMPLETION_TIMEOUT_SECONDS,
    retention_seconds: int = MESSAGE_RETENTION_SECONDS,
    lateness: str = "1 hour",
) -> DataFrame:
    """Stream-stream left join of requests to in-time success deliveries.

    Emits ``request_id, run_date, requested_at, passed`` once per request:
    as soon as a matching success arrives, or as failed once the watermark
    passes the request's deadline.  Both inputs carry watermarks, so the
    join state is bounded by ``timeout_seconds`` plus ``lateness``.
    """
    req = (
        requests.select(
            "request_id", "requested_at", strict_date(F.col("run_date")).alias("run_date")
        )
        .where(F.col("run_date").isNotNull())
        .withColumn("_rd", F.date_format("run_date", "yyyy-MM-dd"))
        .withColumn("_span", time_span(F.col("requested_at"), timeout_seconds))
        .withWatermark("requested_at", lateness)
    )
    ok = (
        pulls.select(
            success_date(decode_payload(F.col("message.data"))).alias("_sd"),
            F.col("message.publish_time").alias("_pt"),
            F.col("received_at").alias("_rt"),
        )
        .where(F.col("_sd").isNotNull() & (seconds_between(F.col("_pt"), F.col("_rt")) <= retention_seconds))
        .withColumn("_in_time_for", F.explode(spans_in_time(F.col("_pt"), timeout_seconds)))
        .withWatermark("_pt", lateness)
    )
    cond = (
        (req["_rd"] == ok["_sd"])
        & (ok["_pt"] >= req["requested_at"])
        & (ok["_pt"] <= req["requested_at"] + F.expr(f"INTERVAL {int(timeout_seconds)} SECONDS"))
        & (req["_span"] == ok["_in_time_for"])
    )
    return (
        req.join(ok, cond, "leftOuter")
        .select("request_id", "run_date", "requested_at", ok["_pt"].isNotNull().alias("passed"))
        .dropDuplicatesWithinWatermark(["request_id"])
    )


def run_deadline_stream(
    spark: SparkSession, requests: DataFrame, pulls: DataFrame, paths: StreamPaths, lateness: str = "1 hour"
) -> None:
    """Decide each request against its deadline, into a Parquet sink."""
    writer = (
        deadline_matches(requests, pulls, lateness=lateness)
        .writeStream.format("parquet")
        .option("path", paths.sink)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    _run(_start(spark, writer))


def streamed_deadline_verdicts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The verdicts that the stream has given so far."""
    schema = "request_id BIGINT, run_date DATE, requested_at TIMESTAMP, passed BOOLEAN"
    return read_if_present(spark, paths.sink, schema).dropDuplicates(["request_id"])


def final_deadline_verdicts(
    spark: SparkSession, requests: DataFrame, pulls: DataFrame, paths: StreamPaths
) -> DataFrame:
    """All verdicts once both inputs are complete.

    Requests whose deadline the watermark has not yet passed have no
    streamed verdict; at the end of the input they are decided on the
    complete tables, which is final since no delivery can still arrive.
    """
    streamed = streamed_deadline_verdicts(spark, paths)
    rest = deadline_verdicts(requests, pulls).join(streamed.select("request_id"), "request_id", "left_anti")
    return streamed.unionByName(rest)
