"""Queries over the order source: scans, audits, profiles and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.config import CUSTOMER, ORDER_DATE
from customer_value.functions.dates import fire_instant, parse_run_date
from customer_value.functions.dates import week_anchors as anchors_of
from customer_value.operators import audits
from customer_value.operators.metrics import day_ranges, shift
from customer_value.operators.reconciliation import reconcile_exports
from customer_value.plans.scoring import BACKFILL_END, BACKFILL_START, DEFAULT_RUN_DATE, ORDERS_TABLE, weekly_dates
from customer_value.session import fresh_folder
from customer_value.sources.records import record_checks
from customer_value.sources.tables import read_columns, read_source, read_table


def source_scan(
    spark: SparkSession, tables_dir: str, source_name: str = "order_mart", table_name: str = "order_summary"
) -> DataFrame:
    """A logical source resolved through the registry: its required columns, every row."""
    return read_source(spark, tables_dir, source_name, table_name)


def table_scan(spark: SparkSession, tables_dir: str, table: str = ORDERS_TABLE) -> DataFrame:
    """Every row and column of a named table, as stored."""
    return read_table(spark, tables_dir, table)


def order_quality_audit(
    spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, target: str | None = None
) -> DataFrame:
    """Record how many order rows fail each data check before a run; return the counts."""
    path = target or fresh_folder(spark, "order_checks")
    record_checks(audits.order_quality_audit(read_table(spark, tables_dir, ORDERS_TABLE)), path, run_date)
    return spark.read.parquet(path).where(F.col("run_date") == F.lit(parse_run_date(run_date))).select("check", "n")


def customer_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer keys that differ only by case or surrounding white space."""
    return audits.customer_key_collisions(read_columns(spark, tables_dir, ORDERS_TABLE, [CUSTOMER]))


def order_load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily arrivals of order rows and their lateness."""
    return audits.order_load_profile(
        read_columns(spark, tables_dir, ORDERS_TABLE, ["loaded_at", ORDER_DATE])
    )


def week_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monday of the week, last Sunday and last Saturday for each order date."""
    return anchors_of(read_columns(spark, tables_dir, ORDERS_TABLE, [ORDER_DATE]))


def late_rows_per_run(orders: DataFrame, run_dates, days: int = 720) -> DataFrame:
    """Per run date: window rows loaded after the run fired, and their customers.

    A row is late for run date D when its order date is in D's window and it
    was loaded after D's trigger instant.  Rows loaded before the trigger of
    the earliest run date whose window holds them are late for none and are
    dropped before the fan-out to run dates.
    """
    spark = orders.sparkSession
    dates = sorted(parse_run_date(d) for d in run_dates)
    ranges = day_ranges(spark, dates, days)
    index = spark.createDataFrame(list(enumerate(dates)), "i INT, run_date DATE").withColumn(
        "fires_at", fire_instant(F.col("run_date"))
    )
    first_fire = index.select(F.col("i").alias("i_lo"), F.col("fires_at").alias("_first_fire"))
    span = orders.where(
        F.col(ORDER_DATE).between(F.lit(shift(dates[0], -days)), F.lit(dates[-1]))
    )
    candidates = (
        span.join(F.broadcast(ranges), F.col(ORDER_DATE) == F.col("day"))
        .join(F.broadcast(first_fire), "i_lo")
        .where(F.col("loaded_at") > F.col("_first_fire"))
    )
    late = (
        candidates.select(CUSTOMER, "loaded_at", F.explode(F.sequence("i_lo", "i_hi")).alias("i"))
        .join(F.broadcast(index), "i")
        .where(F.col("loaded_at") > F.col("fires_at"))
        .groupBy("i")
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.count_distinct(CUSTOMER).alias("late_customers"),
        )
    )
    return index.join(late, "i", "left").select(
        "run_date",
        "fires_at",
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("long").alias("late_rows"),
        F.coalesce(F.col("late_customers"), F.lit(0)).cast("long").alias("late_customers"),
    )


def stale_snapshot_dates(
    spark: SparkSession, tables_dir: str, start=BACKFILL_START, end=BACKFILL_END
) -> DataFrame:
    """For each weekly run date, order rows in its window that arrived after it fired."""
    orders = read_columns(spark, tables_dir, ORDERS_TABLE, [CUSTOMER, ORDER_DATE, "loaded_at"])
    return late_rows_per_run(orders, weekly_dates(start, end))


def export_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export run, the rows appended against the order rows loaded by its start."""
    orders = read_columns(spark, tables_dir, ORDERS_TABLE, ("loaded_at",))
    return reconcile_exports(read_table(spark, tables_dir, "export_files"), orders)
