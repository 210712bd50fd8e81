"""Queries about customers over time: summaries, cohorts, segments, forecasts, effects of repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.config import CUSTOMER
from customer_value.functions.dates import parse_run_date
from customer_value.operators import customers as ops
from customer_value.operators import forecasts, segments
from customer_value.operators.history import changed_scores
from customer_value.operators.metrics import customer_metrics
from customer_value.operators.scoring import materialize
from customer_value.plans.scoring import DEFAULT_RUN_DATE, ORDER_COLUMNS, ORDERS_TABLE, read_orders, score_orders
from customer_value.session import fresh_folder
from customer_value.sources.tables import read_columns

REORDER_DAYS = 90
FORECAST_DAYS = 90


def customer_summaries(
    spark: SparkSession, tables_dir: str, day=DEFAULT_RUN_DATE, target: str | None = None
) -> DataFrame:
    """Write the lifetime and the last-12-month summary as tables; return them side by side."""
    day = parse_run_date(day)
    orders = read_orders(spark, tables_dir)
    folder = target or fresh_folder(spark, "summaries")
    ops.lifetime_summary(orders, day).write.parquet(f"{folder}/customer_lifetime")
    ops.last_year_summary(orders, day).write.parquet(f"{folder}/customer_last_12m")
    lifetime = spark.read.parquet(f"{folder}/customer_lifetime")
    year = spark.read.parquet(f"{folder}/customer_last_12m")
    return lifetime.join(year, lifetime[CUSTOMER].eqNullSafe(year[CUSTOMER]), "left").select(
        lifetime["*"], F.coalesce("last_12m_orders", F.lit(0)).alias("last_12m_orders"), "last_12m_amount"
    )


def reorder_prediction(
    spark: SparkSession, tables_dir: str, day=DEFAULT_RUN_DATE, target: str | None = None
) -> DataFrame:
    """Train and save a model of who orders again within 90 days; score current customers."""
    day = parse_run_date(day)
    orders = read_orders(spark, tables_dir)
    model = ops.fit_reorder_model(orders, day, REORDER_DAYS)
    model.save(target or fresh_folder(spark, "reorder_model"))
    return ops.reorder_probabilities(model, orders, day)


def repeated_order_impact(
    spark: SparkSession, tables_dir: str, day=DEFAULT_RUN_DATE, target: str | None = None
) -> DataFrame:
    """Write one row per order as a table; return the customers whose scores it changes."""
    day = parse_run_date(day)
    orders = read_columns(spark, tables_dir, ORDERS_TABLE, ("order_nr", *ORDER_COLUMNS, "loaded_at"))
    path = target or fresh_folder(spark, "clean_orders")
    ops.latest_order_rows(orders).write.parquet(path)
    return changed_scores(score_orders(orders, day), score_orders(spark.read.parquet(path), day))


def retention_cohorts(spark: SparkSession, tables_dir: str, first_day="2020-01-01", last_day="2022-12-31") -> DataFrame:
    """Customers by month of their first order, and who of them orders in each later month."""
    return ops.retention_cohorts(read_orders(spark, tables_dir), parse_run_date(first_day), parse_run_date(last_day))


def customer_segments(
    spark: SparkSession, tables_dir: str, day=DEFAULT_RUN_DATE, target: str | None = None
) -> DataFrame:
    """Find and save groups of similar customers; return each customer's group."""
    metrics = materialize(customer_metrics(read_orders(spark, tables_dir), parse_run_date(day)))
    model = segments.fit_segments(metrics)
    model.save(target or fresh_folder(spark, "segment_model"))
    return segments.assign_segments(model, metrics)


def customer_value_forecast(
    spark: SparkSession, tables_dir: str, day=DEFAULT_RUN_DATE, target: str | None = None
) -> DataFrame:
    """Train and save a model of orders in the next 90 days; forecast them and their worth."""
    day = parse_run_date(day)
    orders = read_orders(spark, tables_dir)
    model = forecasts.fit_order_model(orders, day, FORECAST_DAYS)
    model.save(target or fresh_folder(spark, "forecast_model"))
    return forecasts.forecast(model, orders, day, FORECAST_DAYS)
