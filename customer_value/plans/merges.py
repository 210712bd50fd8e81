"""Jobs that merge into the snapshot history, run on a copy of the stored one.

``rfm_snapshots`` holds the history as an unpartitioned table.  Each query here
imports it, unchanged, into a fresh month-partitioned history, runs one job on
that and returns the history afterwards; the stored table is never written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.config import RUN_DATE
from customer_value.functions.dates import scheduled_run_dates
from customer_value.operators.history import last_stored
from customer_value.operators.metrics import collect_dates
from customer_value.operators.runs import deadline_verdicts, run_trigger
from customer_value.plans import jobs
from customer_value.plans.scoring import read_orders, score_calendar, score_orders, weekly_dates
from customer_value.session import fresh_folder
from customer_value.sources import snapshots, topics
from customer_value.sources.tables import read_columns, read_table


def import_history(spark: SparkSession, tables_dir: str) -> str:
    """A new month-partitioned history with the rows of the stored one."""
    path = fresh_folder(spark, "history")
    snapshots.write_snapshots(read_table(spark, tables_dir, "rfm_snapshots"), path)
    return path


def snapshot_range_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots of six weeks, read from their months only."""
    history = import_history(spark, tables_dir)
    return snapshots.read_snapshots(spark, history, dt.date(2022, 5, 15), dt.date(2022, 6, 12))


def snapshot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after scores of four run dates are merged into it."""
    history = import_history(spark, tables_dir)
    batch = score_calendar(read_orders(spark, tables_dir), weekly_dates("2022-06-19", "2022-07-10"))
    snapshots.upsert_snapshots(spark, batch, history, stored=True)
    return snapshots.read_snapshots(spark, history)


def snapshot_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after one run's scores replace all of it."""
    history = import_history(spark, tables_dir)
    snapshots.full_refresh(spark, score_orders(read_orders(spark, tables_dir), dt.date(2022, 9, 25)), history)
    return snapshots.read_snapshots(spark, history)


def snapshot_history_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history with one row per customer and run date."""
    history = import_history(spark, tables_dir)
    jobs.dedupe_snapshot_history(spark, history)
    return snapshots.read_snapshots(spark, history)


def pending_rerun_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after the snapshots that reruns stored aside are merged into it."""
    history = import_history(spark, tables_dir)
    snapshots.upsert_snapshots(spark, last_stored(read_table(spark, tables_dir, "snapshot_reruns")), history)
    return snapshots.read_snapshots(spark, history)


def weekly_score_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after the weekly job scored, merged and announced one run date."""
    history = import_history(spark, tables_dir)
    topic = fresh_folder(spark, "topic")
    jobs.run_weekly_scoring(spark, read_orders(spark, tables_dir), history, topic, "2022-06-26")
    return snapshots.read_snapshots(spark, history)


def late_data_rescore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after run dates that late orders changed are scored again."""
    history = import_history(spark, tables_dir)
    topic = fresh_folder(spark, "topic")
    orders = read_columns(spark, tables_dir, "order_summary", ["id_customer", "order_date", "sales_ar", "loaded_at"])
    jobs.rescore_late_dates(spark, orders, history, topic)
    return snapshots.read_snapshots(spark, history)


def catchup_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after all scheduled weeks without a success are scored."""
    history = import_history(spark, tables_dir)
    topic = fresh_folder(spark, "topic")
    jobs.catch_up(
        spark,
        read_orders(spark, tables_dir),
        read_table(spark, tables_dir, "run_requests"),
        read_table(spark, tables_dir, "status_pulls"),
        history,
        topic,
        "2022-01-02",
        dt.datetime(2023, 1, 2, tzinfo=dt.timezone.utc),
    )
    return snapshots.read_snapshots(spark, history)


def weekly_run_with_deadline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled cycle over 2022: trigger, score, merge, announce, judge.

    One row per scheduled Sunday whose trigger fired by 2023-01-02: how many
    scheduled or retried triggers were accepted, how many customers were
    scored and merged, whether our completion message was published, and
    whether the logged run met the 600-second deadline.
    """
    history = import_history(spark, tables_dir)
    topic = fresh_folder(spark, "topic")
    requests = read_table(spark, tables_dir, "run_requests")
    pulls = read_table(spark, tables_dir, "status_pulls")
    scheduled = scheduled_run_dates(spark, "2022-01-02", dt.datetime(2023, 1, 2, tzinfo=dt.timezone.utc))
    dates = collect_dates(scheduled, "run_date")
    scores = score_calendar(read_orders(spark, tables_dir), dates)
    jobs.merge_and_announce(spark, scores, dates, history, topic)
    triggers = (
        run_trigger(requests.where(F.col("trigger").isin("schedule", "retry")))
        .where("accepted")
        .groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("triggers"))
    )
    scored = scores.groupBy(F.col(RUN_DATE).alias("run_date")).agg(F.count(F.lit(1)).alias("scored_customers"))
    announced = (
        topics.read_topic(spark, topic)
        .select(F.to_date(F.get_json_object(F.unbase64("message.data").cast("string"), "$.run_date")).alias("run_date"))
        .distinct()
        .withColumn("announced", F.lit(True))
    )
    verdict = (
        deadline_verdicts(requests.where(F.col("trigger").isin("schedule", "retry")), pulls)
        .groupBy("run_date")
        .agg(F.max("passed").alias("passed"))
    )
    return (
        scheduled.join(triggers, "run_date", "left")
        .join(scored, "run_date", "left")
        .join(announced, "run_date", "left")
        .join(verdict, "run_date", "left")
        .select(
            "run_date",
            "scheduled_at",
            F.coalesce("triggers", F.lit(0)).cast("long").alias("triggers"),
            F.coalesce("scored_customers", F.lit(0)).cast("long").alias("scored_customers"),
            F.coalesce("announced", F.lit(False)).alias("announced"),
            F.coalesce("passed", F.lit(False)).alias("passed"),
        )
    )
