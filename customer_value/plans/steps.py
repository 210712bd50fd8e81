"""Each step of the scoring model as a query of its own.

These expose the intermediate results of a run (the window, the metrics,
the cut points, the single scores) and of the message handshake, for
inspection and for testing steps in isolation.  All read the order, request
or message tables and use the same operators as the full jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.config import CUSTOMER, ORDER_DATE, RUN_DATE, ScoringConfig
from customer_value.functions import scores
from customer_value.functions.dates import fire_instant, parse_run_date, strict_date, weekly_run_dates as calendar
from customer_value.functions.status import SUCCESS, encode_payload
from customer_value.operators import runs
from customer_value.operators.metrics import customer_metrics as metrics_of
from customer_value.operators.metrics import lookback
from customer_value.operators.quantiles import cutpoints
from customer_value.operators.scoring import attach_cutpoints as with_cuts
from customer_value.operators.scoring import materialize
from customer_value.plans.jobs import export_rows
from customer_value.plans.scoring import DEFAULT_RUN_DATE, customer_scores, read_orders
from customer_value.sources.tables import read_table


def lookback_filter(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Order rows dated in the 721-day window up to the run date."""
    d = parse_run_date(run_date)
    return lookback(read_orders(spark, tables_dir), d, ScoringConfig().lookback_days)


def customer_metrics(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Recency, frequency and monetary per customer key in the window."""
    d = parse_run_date(run_date)
    return metrics_of(read_orders(spark, tables_dir), d)


def latest_order(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Latest window order date per customer key."""
    d = parse_run_date(run_date)
    return (
        lookback(read_orders(spark, tables_dir), d)
        .groupBy(CUSTOMER)
        .agg(F.max(ORDER_DATE).alias("latest_order_date"))
    )


def recency_days(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Days from each customer's latest window order to the run date."""
    return customer_metrics(spark, tables_dir, run_date).select(CUSTOMER, "recency")


def order_frequency(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Window order rows per customer key, repeats counted."""
    return customer_metrics(spark, tables_dir, run_date).select(CUSTOMER, "frequency")


def monetary_total(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Sum of window amounts per customer key (NULL when none is known)."""
    return customer_metrics(spark, tables_dir, run_date).select(CUSTOMER, "monetary")


def _cuts(spark, tables_dir, run_date):
    d = parse_run_date(run_date)
    metrics = materialize(metrics_of(read_orders(spark, tables_dir), d))
    return metrics, cutpoints(metrics)


def quantile_cutpoints(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The four exact cut points r33, r67, m33, m67 of one run date."""
    _, cuts = _cuts(spark, tables_dir, run_date)
    return cuts.select(
        F.col("r_low").alias("r33"), F.col("r_high").alias("r67"),
        F.col("m_low").alias("m33"), F.col("m_high").alias("m67"),
    )


def attach_cutpoints(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Every customer's metrics beside the run date's four cut points."""
    metrics, cuts = _cuts(spark, tables_dir, run_date)
    return with_cuts(metrics, cuts).select(
        CUSTOMER, "recency", "frequency", "monetary",
        F.col("r_low").alias("r33"), F.col("r_high").alias("r67"),
        F.col("m_low").alias("m33"), F.col("m_high").alias("m67"),
    )


def recency_score(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Recency band per customer key."""
    return customer_scores(spark, tables_dir, run_date).select(CUSTOMER, "recency", "r_score")


def frequency_score(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Frequency band per customer key."""
    known = F.when(F.col(CUSTOMER).isNotNull(), F.col("frequency"))
    return customer_metrics(spark, tables_dir, run_date).select(
        CUSTOMER, known.alias("frequency"), scores.frequency_score(known).alias("f_score")
    )


def monetary_score(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Monetary band per customer key."""
    return customer_scores(spark, tables_dir, run_date).select(CUSTOMER, "monetary", "m_score")


def snapshot_stamp(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The stamped snapshot rows of one run: key, metrics, scores, run date."""
    return customer_scores(spark, tables_dir, run_date)


def order_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export's four typed columns of every order row."""
    return export_rows(spark, tables_dir)


def status_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct delivery with its payload read, or the reason it cannot be."""
    return runs.deliveries(read_table(spark, tables_dir, "status_pulls")).select(
        "ack_id", "message_id",
        F.col("payload.run_date").alias("run_date"),
        F.col("payload.status").alias("status"),
        F.col("payload.reason").alias("reason"),
    )


def status_classify(spark: SparkSession, tables_dir: str, expected_run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Each distinct delivery marked 'success' only for the expected run date."""
    expected = parse_run_date(expected_run_date).isoformat()
    decoded = runs.deliveries(read_table(spark, tables_dir, "status_pulls"))
    ok = (
        F.col("payload.reason").isNull()
        & (F.col("payload.status") == F.lit(SUCCESS))
        & (F.col("payload.run_date") == F.lit(expected))
    )
    return decoded.select(
        "ack_id", "message_id", F.when(ok, "success").otherwise("failed").alias("verdict")
    )


def run_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass or fail per requested run date (any success message passes it)."""
    return runs.run_verdicts(
        read_table(spark, tables_dir, "run_requests"), read_table(spark, tables_dir, "status_pulls")
    )


def status_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The success payload each stored run date would announce, base64 encoded."""
    history = read_table(spark, tables_dir, "rfm_snapshots")
    return (
        history.select(F.col(RUN_DATE).alias("run_date"))
        .distinct()
        .select("run_date", encode_payload(F.col("run_date"), F.lit(SUCCESS)).alias("data"))
    )


def weekly_run_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly schedule spanning the run dates requests named.

    Sundays from the first to the last Sunday on or before a well-formed
    requested date, with the instant each run fires (Monday 08:00 Sydney,
    eight days later).
    """
    requests = read_table(spark, tables_dir, "run_requests")
    span = (
        requests.select(strict_date(F.col("run_date")).alias("d"))
        .agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
        .first()
    )
    if span is None or span["lo"] is None:
        return spark.createDataFrame([], "run_date DATE, scheduled_at TIMESTAMP")
    first = span["lo"] - dt.timedelta(days=(span["lo"].weekday() + 1) % 7)
    last = span["hi"] - dt.timedelta(days=(span["hi"].weekday() + 1) % 7)
    return calendar(spark, first, last).withColumn("scheduled_at", fire_instant(F.col("run_date")))
