import os
import shutil
import tempfile

from pyspark.sql import functions as F

from customer_value.operators import runs as ops
from customer_value.plans import streams
from customer_value.streaming.status import StreamPaths
from tests.compare import as_bag, data_dir


def test_verdict_stream_equals_batch(spark):
    folder = data_dir("odd")
    req = spark.read.parquet(f"{folder}/run_requests.parquet")
    pulls = spark.read.parquet(f"{folder}/status_pulls.parquet")
    assert as_bag(streams.run_verdict_stream(spark, folder).collect()) == as_bag(ops.run_verdicts(req, pulls).collect())


def test_deadline_stream_equals_batch_once_per_request(spark):
    folder = data_dir("odd")
    req = spark.read.parquet(f"{folder}/run_requests.parquet")
    pulls = spark.read.parquet(f"{folder}/status_pulls.parquet")
    got = streams.run_deadline_stream(spark, folder)
    assert got.count() == got.select("request_id").distinct().count()
    assert as_bag(got.collect()) == as_bag(ops.deadline_verdicts(req, pulls).collect())


def test_status_stream_one_row_per_message(spark):
    folder = data_dir("odd")
    got = streams.status_stream(spark, folder)
    pulls = spark.read.parquet(f"{folder}/status_pulls.parquet")
    assert got.count() == got.select("message_id").distinct().count()
    assert got.count() == pulls.select("message.message_id").distinct().count()


def test_status_stream_resumes_after_stop(spark):
    """Deliveries land in two steps; the resumed stream equals one batch pass."""
    from customer_value.streaming.status import PULLS_SCHEMA, read_status_sink, read_stream, run_status_stream

    source = spark.read.parquet(data_dir("odd") + "/status_pulls.parquet")
    first, second = source.randomSplit([1.0, 1.0], seed=5)
    inbox = tempfile.mkdtemp(prefix="pulls-")
    work = tempfile.mkdtemp(prefix="status-")
    paths = StreamPaths(sink=f"{work}/out", checkpoint=f"{work}/_progress")
    first.coalesce(1).write.mode("append").parquet(inbox)
    run_status_stream(spark, read_stream(spark, inbox, PULLS_SCHEMA), paths)
    second.coalesce(1).write.mode("append").parquet(inbox)
    run_status_stream(spark, read_stream(spark, inbox, PULLS_SCHEMA), paths)
    got = read_status_sink(spark, paths)
    want = (
        ops.deliveries(source)
        .dropDuplicates(["message_id"])
        .select(
            "message_id", "publish_time", F.col("payload.run_date").alias("run_date"),
            F.col("payload.status").alias("status"), F.col("payload.reason").isNotNull().alias("malformed"),
        )
    )
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_deadline_stream_gives_verdicts_while_data_lands(spark):
    """Verdicts come from the stream once its clock passes a deadline, and none changes later.

    The requests and messages are made up for the test.
    """
    folder = tempfile.mkdtemp(prefix="landing-")
    payload = F.base64(F.to_json(F.struct("run_date", F.lit("success").alias("status"))).cast("binary"))

    def land(rows):
        """One request per row of (id, run date, hour, seconds until success or None)."""
        frame = spark.createDataFrame(rows, "request_id long, run_date string, hour int, wait int").withColumn(
            "requested_at", F.expr("timestamp '2022-07-04 00:00:00' + make_interval(0, 0, 0, 0, hour)")
        )
        frame.select(
            "request_id", "run_date", "requested_at", F.lit("schedule").alias("trigger"),
            F.lit("prod").alias("env"), F.lit("main").alias("dataset"),
        ).coalesce(1).write.mode("append").parquet(f"{folder}/run_requests.parquet")
        published = F.expr("requested_at + make_interval(0, 0, 0, 0, 0, 0, wait)")
        frame.where("wait IS NOT NULL").select(
            F.concat(F.lit("a"), "request_id").alias("ack_id"),
            F.struct(
                payload.alias("data"), F.col("request_id").cast("string").alias("message_id"),
                published.alias("publish_time"), F.lit("k").alias("ordering_key"),
            ).alias("message"),
            F.lit(1).alias("delivery_attempt"),
            published.alias("received_at"),
        ).coalesce(1).write.mode("append").parquet(f"{folder}/status_pulls.parquet")

    def verdicts():
        rows = streams.run_deadline_stream(spark, folder, work=f"{folder}/work", complete=False).collect()
        assert len({r["request_id"] for r in rows}) == len(rows)
        return {r["request_id"]: r["passed"] for r in rows}

    land([(1, "2022-01-02", 0, 600), (2, "2022-01-09", 0, 601), (3, "2022-01-16", 1, None)])
    first = verdicts()
    assert first == {1: True}
    land([(4, "2022-01-23", 9, 5), (5, "2022-01-30", 9, None)])
    second = verdicts()
    land([(6, "2022-02-06", 20, 5)])
    third = verdicts()
    assert first.items() <= second.items() <= third.items()
    assert third == {1: True, 2: False, 3: False, 4: True, 5: False, 6: True}
    final = streams.run_deadline_stream(spark, folder, work=f"{folder}/work")
    assert {r["request_id"]: r["passed"] for r in final.collect()} == third


def test_status_stream_keeps_its_state_in_rocksdb(spark):
    """The store is part of the saved progress, and the session's own setting stays."""
    work = tempfile.mkdtemp(prefix="status-")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    streams.status_stream(spark, data_dir("odd"), work)
    offsets = f"{work}/_progress/offsets/0"
    with open(offsets) as file:
        assert "RocksDBStateStoreProvider" in file.read()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
