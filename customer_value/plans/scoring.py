"""Scoring queries over an order table: one run date, a calendar, cut points.

Each function takes ``(spark, tables_dir)`` plus parameters and returns a
DataFrame.  The run date is validated before anything is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.config import AMOUNT, CUSTOMER, ORDER_DATE, RUN_DATE, ScoringConfig
from customer_value.functions.dates import parse_run_date, strict_date
from customer_value.operators.metrics import (
    calendar_spans,
    collect_dates,
    customer_metrics,
    on_run_dates,
)
from customer_value.operators.metrics import orders_by_run_date as pair_orders
from customer_value.operators.quantiles import cutpoints, exact_quantiles
from customer_value.operators.scoring import materialize, score_metrics
from customer_value.sources.tables import read_columns, read_table

ORDERS_TABLE = "order_summary"
ORDER_COLUMNS = (CUSTOMER, ORDER_DATE, AMOUNT)

DEFAULT_RUN_DATE = "2022-09-25"
BACKFILL_START = "2022-01-02"
BACKFILL_END = "2022-12-25"
ALL_PERCENTS = tuple(range(101))


def read_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring columns of the order table, after checking they exist."""
    return read_columns(spark, tables_dir, ORDERS_TABLE, ORDER_COLUMNS)


def weekly_dates(start, end, step_days: int = 7) -> list[dt.date]:
    s, e = parse_run_date(start), parse_run_date(end)
    out = []
    while s <= e:
        out.append(s)
        s += dt.timedelta(days=step_days)
    return out


def score_orders(orders: DataFrame, run_date, config: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Snapshot of every customer with an order in the window up to ``run_date``."""
    d = parse_run_date(run_date)
    metrics = materialize(customer_metrics(orders, d, config))
    return score_metrics(metrics, (), config, run_date=d)


def stored_metrics(orders: DataFrame, run_dates, config: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Customer metrics for many run dates, read from stored spans of dates.

    Storage grows with the orders, not with customers times run dates.
    """
    run_dates = list(run_dates)
    return on_run_dates(materialize(calendar_spans(orders, run_dates, config), "spans"), run_dates)


def score_calendar(orders: DataFrame, run_dates, config: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Snapshots for many run dates in one job, each with its own cut points."""
    return score_metrics(stored_metrics(orders, run_dates, config), (RUN_DATE,), config)


def customer_scores(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Customer scores for one run date with exact percentile cut points."""
    d = parse_run_date(run_date)
    return score_orders(read_orders(spark, tables_dir), d)


def customer_scores_approx(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Customer scores with approximate (one-pass sketch) cut points."""
    d = parse_run_date(run_date)
    return score_orders(read_orders(spark, tables_dir), d, ScoringConfig().approximate())


def score_backfill(
    spark: SparkSession, tables_dir: str, start=BACKFILL_START, end=BACKFILL_END
) -> DataFrame:
    """Snapshots for every weekly run date from ``start`` to ``end``."""
    return score_calendar(read_orders(spark, tables_dir), weekly_dates(start, end))


def score_backfill_approx(
    spark: SparkSession, tables_dir: str, start=BACKFILL_START, end=BACKFILL_END
) -> DataFrame:
    """Weekly backfill with approximate cut points per run date."""
    return score_calendar(
        read_orders(spark, tables_dir), weekly_dates(start, end), ScoringConfig().approximate()
    )


def requested_run_dates(requests: DataFrame) -> DataFrame:
    """Distinct well-formed run dates named by trigger requests."""
    return (
        requests.select(strict_date(F.col("run_date")).alias("run_date"))
        .where(F.col("run_date").isNotNull())
        .distinct()
    )


def requested_date_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores for every run date anyone requested, in one job."""
    dates = collect_dates(requested_run_dates(read_table(spark, tables_dir, "run_requests")), "run_date")
    return score_calendar(read_orders(spark, tables_dir), dates)


def _vector(spark, tables_dir, run_date, column) -> DataFrame:
    metrics = materialize(customer_metrics(read_orders(spark, tables_dir), parse_run_date(run_date)))
    return exact_quantiles(metrics, column, (), ALL_PERCENTS)


def recency_quantiles(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Exact percentile boundaries 0..100 of customer recency."""
    return _vector(spark, tables_dir, run_date, "recency").select(
        F.col("k").cast("int").alias("k"), "recency"
    )


def monetary_quantiles(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Exact percentile boundaries 0..100 of non-NULL customer monetary totals."""
    return _vector(spark, tables_dir, run_date, "monetary").select(
        F.col("k").cast("int").alias("k"), "monetary"
    )


def quantile_vectors_approx(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Approximate percentile vectors 0..100 of recency and monetary, side by side."""
    d = parse_run_date(run_date)
    config = ScoringConfig().approximate()
    fractions = [k / 100 for k in ALL_PERCENTS]
    vectors = customer_metrics(read_orders(spark, tables_dir), d, config).agg(
        F.percentile_approx("recency", fractions, config.approx_accuracy).alias("recency"),
        F.percentile_approx("monetary", fractions, config.approx_accuracy).alias("monetary"),
    )
    return vectors.select(F.posexplode("recency").alias("k", "recency"), "monetary").select(
        "k", "recency", F.get("monetary", F.col("k")).alias("monetary")
    )


def cutpoint_history(
    spark: SparkSession, tables_dir: str, start=BACKFILL_START, end=BACKFILL_END
) -> DataFrame:
    """The four cut points and the customer count for each weekly run date."""
    metrics = stored_metrics(read_orders(spark, tables_dir), weekly_dates(start, end))
    counts = metrics.groupBy(RUN_DATE).agg(F.count(F.lit(1)).alias("n_customers"))
    cuts = cutpoints(metrics, (RUN_DATE,))
    return counts.join(cuts, RUN_DATE, "left").select(
        F.col(RUN_DATE).alias("run_date"),
        "n_customers",
        F.col("r_low").alias("r33"),
        F.col("r_high").alias("r67"),
        F.col("m_low").alias("m33"),
        F.col("m_high").alias("m67"),
    )


def orders_by_run_date(
    spark: SparkSession, tables_dir: str, start=BACKFILL_START, end=BACKFILL_END
) -> DataFrame:
    """Every order row paired with each weekly run date whose window holds it."""
    orders = read_columns(spark, tables_dir, ORDERS_TABLE, ("order_nr", CUSTOMER, ORDER_DATE, AMOUNT))
    return pair_orders(orders, weekly_dates(start, end))
