"""Customer summaries, order clean-up and a model of who orders again."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from customer_value.config import AMOUNT, CUSTOMER, ORDER_DATE
from customer_value.operators.metrics import amount_column, lookback
from customer_value.operators.scoring import materialize

FEATURES = ("recency", "log_recency", "log_tenure", "log_orders", "log_orders_year", "log_orders_quarter")


def lifetime_summary(orders: DataFrame, day: dt.date) -> DataFrame:
    """First and last order date, orders and amount per customer up to ``day``."""
    return (
        orders.where(F.col(ORDER_DATE) <= F.lit(day))
        .groupBy(CUSTOMER)
        .agg(
            F.min(ORDER_DATE).alias("first_order_date"),
            F.max(ORDER_DATE).alias("last_order_date"),
            F.count("*").alias("lifetime_orders"),
            F.sum(amount_column(orders)).cast("decimal(28,2)").alias("lifetime_amount"),
        )
    )


def last_year_summary(orders: DataFrame, day: dt.date) -> DataFrame:
    """Orders and amount per customer in the twelve months that end on ``day``."""
    year_before = F.add_months(F.lit(day), -12)
    return (
        orders.where((F.col(ORDER_DATE) > year_before) & (F.col(ORDER_DATE) <= F.lit(day)))
        .groupBy(CUSTOMER)
        .agg(
            F.count("*").alias("last_12m_orders"),
            F.sum(amount_column(orders)).cast("decimal(28,2)").alias("last_12m_amount"),
        )
    )


def latest_order_rows(orders: DataFrame) -> DataFrame:
    """One row per order number: the one loaded last, so copies and restatements go."""
    kept = F.max_by(F.struct(CUSTOMER, ORDER_DATE, AMOUNT), "loaded_at").alias("kept")
    return orders.groupBy("order_nr").agg(kept).select("order_nr", "kept.*")


def retention_cohorts(orders: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Customers by month of their first order, and how many of them order in each later month.

    Orders are added up per customer and month first, so a customer with very
    many orders brings at most one row per month to the later steps.
    """
    monthly = (
        orders.where(F.col(ORDER_DATE).between(F.lit(first_day), F.lit(last_day)) & F.col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER, F.trunc(ORDER_DATE, "month").alias("order_month"))
        .agg(F.sum(amount_column(orders)).alias("amount"))
    )
    first_month = F.min("order_month").over(Window.partitionBy(CUSTOMER))
    joined = F.when(F.col("order_month") == F.col("cohort_month"), F.col("n_customers"))
    return (
        monthly.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "order_month")
        .agg(F.count("*").alias("n_customers"), F.sum("amount").cast("decimal(28,2)").alias("amount"))
        .withColumn("cohort_size", F.max(joined).over(Window.partitionBy("cohort_month")))
        .select("cohort_month", "order_month", "cohort_size", "n_customers", "amount")
    )


def order_habits(orders: DataFrame, day: dt.date) -> DataFrame:
    """What the model knows of each current customer on ``day``."""
    age = F.date_diff(F.lit(day), F.col(ORDER_DATE))
    return (
        lookback(orders, day)
        .where(F.col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER)
        .agg(
            F.min(age).alias("recency"),
            F.log1p(F.min(age)).alias("log_recency"),
            F.log1p(F.max(age)).alias("log_tenure"),
            F.log1p(F.count("*")).alias("log_orders"),
            F.log1p(F.count_if(age < 365)).alias("log_orders_year"),
            F.log1p(F.count_if(age < 90)).alias("log_orders_quarter"),
        )
    )


def fit_reorder_model(orders: DataFrame, day: dt.date, days: int) -> PipelineModel:
    """Learn from the customers of ``days`` ago which of them have ordered since.

    Nothing after ``day`` is read.  Raises ValueError if there was no customer then.
    """
    then = day - dt.timedelta(days=days)
    since = orders.where(F.col(ORDER_DATE).between(F.lit(then + dt.timedelta(days=1)), F.lit(day)))
    returned = since.select(CUSTOMER).distinct().withColumn("label", F.lit(1.0))
    known = order_habits(orders, then).join(returned, CUSTOMER, "left").fillna(0.0, ["label"])
    examples = materialize(known, "reorder_examples")
    if examples.isEmpty():
        raise ValueError(f"no customers to learn from on {then}")
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(family="binomial", regParam=0.001),
        ]
    ).fit(examples)


def reorder_probabilities(model: PipelineModel, orders: DataFrame, day: dt.date) -> DataFrame:
    """The chance that each current customer orders again after ``day``."""
    scored = model.transform(order_habits(orders, day))
    return scored.select(CUSTOMER, vector_to_array("probability")[1].alias("reorder_probability"))
