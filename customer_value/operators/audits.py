"""Checks and profiles of the order source, run before scoring.

All of them are single aggregates (with map-side partial aggregation) over
the order table; a hot customer key costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from customer_value.functions.dates import utc_date

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def checks_to_rows(checks: DataFrame, names) -> DataFrame:
    """Turn a one-row frame of named counts into rows ``(check, n)``."""
    pairs = [F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("n")) for n in names]
    return checks.select(F.explode(F.array(*pairs)).alias("_c")).select("_c.check", "_c.n")


def normal_key(key: Column) -> Column:
    """Key with surrounding white space removed and ASCII letters lower-cased."""
    trimmed = F.regexp_replace(key, r"^\s+|\s+$", "")
    return F.translate(trimmed, _UPPER, _LOWER)


ORDER_CHECKS = (
    "null_customer",
    "untrimmed_customer",
    "null_order_date",
    "future_order_date",
    "null_sales_ar",
    "negative_sales_ar",
    "nan_sales_br",
    "repeated_row",
    "restated_order",
)


def order_quality_audit(orders: DataFrame) -> DataFrame:
    """Rows failing each data check, one row per check (zero allowed).

    Row-level checks share one aggregate.  Rows of one order number and load
    time are copies of each other, so repeated rows are total rows minus
    distinct pairs of the two, and whole rows needn't be compared; restated
    orders are order numbers seen with more than one load time.
    """
    cust = F.col("id_customer")
    row_checks = orders.agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(cust.isNull()).alias("null_customer"),
        F.count_if((cust == "") | cust.rlike(r"^\s|\s$")).alias("untrimmed_customer"),
        F.count_if(F.col("order_date").isNull()).alias("null_order_date"),
        F.count_if(F.col("order_date") > utc_date(F.col("loaded_at"))).alias("future_order_date"),
        F.count_if(F.col("sales_ar").isNull()).alias("null_sales_ar"),
        F.count_if(F.col("sales_ar") < 0).alias("negative_sales_ar"),
        F.count_if(F.isnan("sales_br")).alias("nan_sales_br"),
    )
    loads = orders.groupBy("order_nr", "loaded_at").agg(F.count(F.lit(1)).alias("_copies"))
    keys = (
        loads.groupBy("order_nr")
        .agg(F.count(F.lit(1)).alias("_loads"))
        .agg(
            F.coalesce(F.sum("_loads"), F.lit(0)).alias("_distinct"),
            F.count_if(F.col("_loads") > 1).alias("restated_order"),
        )
    )
    combined = (
        row_checks.crossJoin(keys)
        .withColumn("repeated_row", F.col("_total") - F.col("_distinct"))
    )
    return checks_to_rows(combined, ORDER_CHECKS)


def customer_key_collisions(orders: DataFrame) -> DataFrame:
    """Normal forms shared by two or more distinct raw customer keys."""
    per_key = (
        orders.where(F.col("id_customer").isNotNull())
        .groupBy("id_customer")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        per_key.groupBy(normal_key(F.col("id_customer")).alias("norm_key"))
        .agg(
            F.count(F.lit(1)).alias("n_variants"),
            F.sum("_rows").cast("long").alias("n_rows"),
        )
        .where(F.col("n_variants") >= 2)
    )


def order_load_profile(orders: DataFrame) -> DataFrame:
    """Rows landed per UTC load day, how many were late and the largest lag."""
    day = utc_date(F.col("loaded_at"))
    lag = F.datediff(F.col("load_day"), F.col("order_date"))
    return (
        orders.select(day.alias("load_day"), "order_date")
        .groupBy("load_day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("order_date").isNotNull() & (lag > 1)).alias("late_rows"),
            F.max(lag).cast("long").alias("max_lag_days"),
        )
    )
