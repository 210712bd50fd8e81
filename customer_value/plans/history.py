"""Queries over the stored snapshot history, and comparisons with recomputes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.config import RUN_DATE
from customer_value.functions.dates import parse_run_date
from customer_value.operators import history as ops
from customer_value.operators import sketches
from customer_value.operators.metrics import collect_dates
from customer_value.plans.scoring import ORDER_COLUMNS, ORDERS_TABLE, read_orders, score_calendar, score_orders
from customer_value.session import fresh_folder
from customer_value.sources.tables import read_columns, read_table

HISTORY_TABLE = "rfm_snapshots"


def read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HISTORY_TABLE)


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows per run date and score combination."""
    return ops.score_distribution(read_history(spark, tables_dir))


def score_transitions(
    spark: SparkSession, tables_dir: str, first_day="2022-06-05", second_day="2022-06-26"
) -> DataFrame:
    """Customers moving between score combinations from one date to another."""
    return ops.score_transitions(
        read_history(spark, tables_dir), parse_run_date(first_day), parse_run_date(second_day)
    )


def snapshot_as_of(spark: SparkSession, tables_dir: str, day="2022-06-15") -> DataFrame:
    """Each customer's latest snapshot on or before a date."""
    return ops.snapshot_as_of(read_history(spark, tables_dir), parse_run_date(day))


def snapshot_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot keys held by more than one row."""
    return ops.snapshot_key_audit(read_history(spark, tables_dir))


def snapshot_score_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows breaking score rules that do not depend on cut points."""
    return ops.snapshot_score_check(read_history(spark, tables_dir))


def snapshot_rerun_diff(spark: SparkSession, tables_dir: str, run_date="2022-06-26") -> DataFrame:
    """What a rerun for one date would add, change, keep or leave stale."""
    d = parse_run_date(run_date)
    new = score_orders(read_orders(spark, tables_dir), d)
    old = read_history(spark, tables_dir).where(F.col(RUN_DATE) == F.lit(d))
    return ops.compare_with_history(new, old, by_date=False).select(
        "id_customer", "change", "old_rows"
    )


def history_drift_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per history date, keys a recompute from today's orders would add, remove, change or keep."""
    old = read_history(spark, tables_dir)
    dates = collect_dates(old, RUN_DATE)
    new = score_calendar(read_orders(spark, tables_dir), dates)
    return (
        ops.compare_with_history(new, old, by_date=True)
        .groupBy(RUN_DATE, "change")
        .agg(F.count(F.lit(1)).alias("n_keys"))
    )


def history_month_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, dates and NULL-key rows per month of the history."""
    return ops.month_inventory(read_history(spark, tables_dir))


def score_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of unchanged scores per customer."""
    return ops.score_periods(read_history(spark, tables_dir))


def score_segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per run date and score combination, as each rerun stored them."""
    return ops.segment_counts(read_table(spark, tables_dir, "snapshot_reruns"))


def score_backtest(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """Per stored run date and score combination, who ordered again and for how much."""
    return ops.returns_after_snapshots(read_history(spark, tables_dir), read_orders(spark, tables_dir), days)


def order_scores_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with the scores its customer had just before it."""
    orders = read_columns(spark, tables_dir, ORDERS_TABLE, ("order_nr", *ORDER_COLUMNS))
    return ops.orders_with_scores(orders, read_history(spark, tables_dir))


def span_percentiles(
    spark: SparkSession, tables_dir: str, percents: tuple[int, ...] = (10, 33, 50, 67, 90), target: str | None = None
) -> DataFrame:
    """Percentiles of recency and monetary value for each month and for the whole history.

    The dates' sketches are stored in ``target``, from which later calls can
    merge other spans.
    """
    history, folder = read_history(spark, tables_dir), target or fresh_folder(spark, "sketches")
    sketches.store_sketches(history, folder)
    stored = sketches.read_sketches(spark, folder)
    months = stored.select(F.trunc(RUN_DATE, "month").alias("first_day"), F.last_day(RUN_DATE).alias("last_day"))
    whole = stored.agg(F.min(RUN_DATE).alias("first_day"), F.max(RUN_DATE).alias("last_day"))
    return sketches.span_percentiles(stored, months.union(whole), list(percents))
