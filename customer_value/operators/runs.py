"""Run requests and completion messages: triggers, verdicts and message audits.

Deliveries are pulled messages; a delivery copied into the log twice has the
same ``ack_id`` and is counted once.  A delivery is a success for run date X
when its payload decodes and reports status exactly ``success`` for exactly
X written ``YYYY-MM-DD``.  Unreadable payloads never raise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from customer_value.config import MESSAGE_RETENTION_SECONDS
from customer_value.functions.dates import seconds_between, strict_date
from customer_value.functions.status import decode_payload, encode_payload, success_date


def run_trigger(requests: DataFrame) -> DataFrame:
    """One row per request: accepted only for a well-formed run date text."""
    run_date = strict_date(F.col("run_date"))
    return requests.dropDuplicates(["request_id"]).select(
        "request_id",
        "requested_at",
        run_date.alias("run_date"),
        run_date.isNotNull().alias("accepted"),
    )


def request_counts(requests: DataFrame) -> DataFrame:
    """Accepted and rejected requests per environment, dataset and trigger kind."""
    accepted = strict_date(F.col("run_date")).isNotNull()
    return (
        requests.dropDuplicates(["request_id"])
        .groupBy("env", "dataset", "trigger")
        .agg(F.count_if(accepted).alias("accepted"), F.count_if(~accepted).alias("rejected"))
    )


def valid_requests(requests: DataFrame, dedupe: bool = True) -> DataFrame:
    """Requests with a well-formed run date, as DATE.

    Copies are removed unless ``dedupe`` is False, for consumers that only
    count distinct ids or take extremes and so need no extra shuffle.
    """
    rows = requests.dropDuplicates(["request_id"]) if dedupe else requests
    return (
        rows
        .select("request_id", "requested_at", strict_date(F.col("run_date")).alias("run_date"))
        .where(F.col("run_date").isNotNull())
    )


def env_routes(requests: DataFrame, base_schema: str = "biz_rfm") -> DataFrame:
    """Snapshot schema and export table for each (env, dataset) that requested runs.

    The schema is ``base`` for dataset ``main`` and ``base__dataset``
    otherwise; the export table is ``rfm`` in prod and ``rfm_<env>``
    elsewhere.  Values are used as given: no trimming, no case folding.
    """
    pairs = requests.select("env", "dataset").distinct()
    return pairs.select(
        "env",
        "dataset",
        F.when(F.col("dataset") == "main", F.lit(base_schema))
        .otherwise(F.concat(F.lit(base_schema + "__"), F.col("dataset")))
        .alias("snapshot_schema"),
        export_table_name(F.col("env")).alias("export_table"),
    )


def export_table_name(env):
    """``rfm`` for prod, else ``rfm_<env>``; ``env`` is a Column or a str."""
    if isinstance(env, str):
        return "rfm" if env == "prod" else f"rfm_{env}"
    return F.when(env == "prod", F.lit("rfm")).otherwise(F.concat(F.lit("rfm_"), env))


def deliveries(pulls: DataFrame, dedupe: bool = True) -> DataFrame:
    """Deliveries with their decoded payload in ``payload``.

    Copied rows share an ``ack_id`` and are removed unless ``dedupe`` is
    False (for consumers that count distinct ids or test existence).
    """
    rows = pulls.dropDuplicates(["ack_id"]) if dedupe else pulls
    return rows.select(
        "ack_id",
        F.col("message.message_id").alias("message_id"),
        F.col("message.publish_time").alias("publish_time"),
        "received_at",
        "delivery_attempt",
        decode_payload(F.col("message.data")).alias("payload"),
    )


def success_deliveries(pulls: DataFrame) -> DataFrame:
    """``run_date_text, message_id, publish_time, received_at`` of success deliveries.

    Copied delivery rows are kept: every consumer takes distinct message
    ids, existence or extremes, which copies do not change.
    """
    return (
        deliveries(pulls, dedupe=False)
        .select(
            success_date(F.col("payload")).alias("run_date_text"),
            "message_id",
            "publish_time",
            "received_at",
        )
        .where(F.col("run_date_text").isNotNull())
    )


def expected_run_dates(requests: DataFrame) -> DataFrame:
    """Distinct well-formed run dates named by requests."""
    return valid_requests(requests, dedupe=False).select("run_date").distinct()


def run_verdicts(requests: DataFrame, pulls: DataFrame) -> DataFrame:
    """Per requested run date: passed if any success delivery names it.

    ``n_success`` counts distinct message ids among those deliveries.
    """
    per_date = success_deliveries(pulls).groupBy("run_date_text").agg(
        F.count(F.lit(1)).alias("_deliveries"),
        F.count_distinct("message_id").alias("_messages"),
    )
    expected = expected_run_dates(requests).withColumn(
        "run_date_text", F.date_format("run_date", "yyyy-MM-dd")
    )
    return expected.join(per_date, "run_date_text", "left").select(
        "run_date",
        (F.coalesce(F.col("_deliveries"), F.lit(0)) > 0).alias("passed"),
        F.coalesce(F.col("_messages"), F.lit(0)).cast("long").alias("n_success"),
    )


def run_timeline(requests: DataFrame, pulls: DataFrame) -> DataFrame:
    """When each requested date was first requested and first announced."""
    req = valid_requests(requests, dedupe=False).groupBy("run_date").agg(
        F.count_distinct("request_id").alias("n_requests"),
        F.min("requested_at").alias("first_requested_at"),
    )
    first = success_deliveries(pulls).groupBy("run_date_text").agg(
        F.min("publish_time").alias("first_success_at")
    )
    return (
        req.withColumn("run_date_text", F.date_format("run_date", "yyyy-MM-dd"))
        .join(first, "run_date_text", "left")
        .select(
            "run_date",
            "n_requests",
            "first_requested_at",
            "first_success_at",
            seconds_between(F.col("first_requested_at"), F.col("first_success_at")).alias("wait_seconds"),
        )
    )


def missing_successes(scheduled: DataFrame, requests: DataFrame, pulls: DataFrame) -> DataFrame:
    """Scheduled run dates with no success delivery, and how often each was requested.

    ``scheduled`` has ``run_date`` and ``scheduled_at``.  ``n_requests``
    counts distinct requests whose run date text is exactly the date.
    """
    done = success_deliveries(pulls).select("run_date_text").distinct()
    todo = scheduled.withColumn("run_date_text", F.date_format("run_date", "yyyy-MM-dd")).join(
        done, "run_date_text", "left_anti"
    )
    asked = (
        requests.where(F.col("run_date").isNotNull())
        .groupBy(F.col("run_date").alias("run_date_text"))
        .agg(F.count_distinct("request_id").alias("n_requests"))
    )
    return todo.join(asked, "run_date_text", "left").select(
        "run_date", "scheduled_at", F.coalesce(F.col("n_requests"), F.lit(0)).cast("long").alias("n_requests")
    )


def malformed_deliveries(pulls: DataFrame) -> DataFrame:
    """Deliveries whose payload cannot be read, with the first failing reason."""
    return (
        deliveries(pulls)
        .where(F.col("payload.reason").isNotNull())
        .select("ack_id", "message_id", F.col("payload.reason").alias("reason"))
    )


def redeliveries(pulls: DataFrame) -> DataFrame:
    """Messages delivered under two or more distinct acknowledgement ids."""
    return (
        pulls.dropDuplicates(["ack_id"])
        .groupBy(F.col("message.message_id").alias("message_id"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.max("delivery_attempt").alias("max_attempt"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("deliveries") >= 2)
    )


def expired_deliveries(pulls: DataFrame, retention_seconds: int = MESSAGE_RETENTION_SECONDS) -> DataFrame:
    """Deliveries pulled more than ``retention_seconds`` after publishing."""
    age = seconds_between(F.col("message.publish_time"), F.col("received_at"))
    return (
        pulls.dropDuplicates(["ack_id"])
        .select("ack_id", F.col("message.message_id").alias("message_id"), age.alias("age_seconds"))
        .where(F.col("age_seconds") > retention_seconds)
    )


def completion_messages(run_dates: DataFrame, status: str = "success") -> DataFrame:
    """``run_date, data``: one encoded completion message per distinct run date."""
    return (
        run_dates.select("run_date")
        .distinct()
        .select("run_date", encode_payload(F.col("run_date"), F.lit(status)).alias("data"))
    )


def time_span(instant: Column, seconds: int) -> Column:
    """The number of the span of ``seconds`` that an instant lies in."""
    return F.floor(F.unix_micros(instant) / (seconds * 1_000_000))


def spans_in_time(published: Column, seconds: int) -> Column:
    """The spans of the requests that a message may answer: its own and the one before."""
    own = time_span(published, seconds)
    return F.array(own, own - 1)


def deadline_verdicts(
    requests: DataFrame,
    pulls: DataFrame,
    timeout_seconds: int = 600,
    retention_seconds: int = MESSAGE_RETENTION_SECONDS,
) -> DataFrame:
    """Per well-formed request: passed if a success for its date arrived in time.

    In time: published from ``requested_at`` to ``requested_at +
    timeout_seconds`` (both included) and pulled at most
    ``retention_seconds`` after publishing.  The join is an equi-join on the
    run date and a time span, so each request meets only the deliveries of
    its own date that came at about its time.
    """
    req = valid_requests(requests, dedupe=False).withColumn("_rd", F.date_format("run_date", "yyyy-MM-dd"))
    ok = success_deliveries(pulls).where(
        seconds_between(F.col("publish_time"), F.col("received_at")) <= retention_seconds
    )
    req = req.withColumn("_span", time_span(F.col("requested_at"), timeout_seconds))
    ok = ok.withColumn("_in_time_for", F.explode(spans_in_time(F.col("publish_time"), timeout_seconds)))
    cond = (
        (req["_rd"] == ok["run_date_text"])
        & (req["_span"] == ok["_in_time_for"])
        & (ok["publish_time"] >= req["requested_at"])
        & (ok["publish_time"] <= req["requested_at"] + F.expr(f"INTERVAL {int(timeout_seconds)} SECONDS"))
    )
    return (
        req.join(ok, cond, "left")
        .groupBy("request_id", "run_date", "requested_at")
        .agg(F.max(ok["publish_time"].isNotNull()).alias("passed"))
        .select("request_id", "run_date", "requested_at", "passed")
    )
