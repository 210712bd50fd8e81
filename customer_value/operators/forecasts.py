"""How many orders current customers will place, and what those will be worth.

Orders are expected at the rate of a customer's own past, corrected by what a
Poisson regression learns from the last completed period: customers who have
been silent for long, or whose orders came early in the window, order less
than their past rate says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from customer_value.config import CUSTOMER, ORDER_DATE
from customer_value.operators.metrics import amount_column, lookback
from customer_value.operators.scoring import materialize

WINDOW_DAYS = 721
#: Orders of an average customer that a customer's own mean amount is mixed with.
TYPICAL_ORDERS = 5.0
#: All between 0 and 1, so that no customer lies far outside what the model has seen.
FEATURES = ("silence", "tenure", "rareness", "year_share", "quarter_share")


def purchase_habits(orders: DataFrame, day: dt.date, days: int) -> DataFrame:
    """What is known of each current customer on ``day``; ``log_expected`` is its past rate."""
    age = F.date_diff(F.lit(day), F.col(ORDER_DATE))
    amount = amount_column(orders)
    n = F.count("*")
    return (
        lookback(orders, day, WINDOW_DAYS - 1)
        .where(F.col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER)
        .agg(
            (F.min(age) / WINDOW_DAYS).alias("silence"),
            (F.max(age) / WINDOW_DAYS).alias("tenure"),
            (1 / n).alias("rareness"),
            (F.count_if(age < 365) / n).alias("year_share"),
            (F.count_if(age < 90) / n).alias("quarter_share"),
            F.log(n * F.lit(days / WINDOW_DAYS)).alias("log_expected"),
            F.count(amount).alias("paid_orders"),
            F.coalesce(F.sum(amount).cast("double"), F.lit(0.0)).alias("paid"),
        )
    )


def fit_order_model(orders: DataFrame, day: dt.date, days: int) -> PipelineModel:
    """Learn from the customers of ``days`` ago how many orders they have placed since.

    Nothing after ``day`` is read.  Raises ValueError if there was no customer then.
    """
    then = day - dt.timedelta(days=days)
    since = orders.where(F.col(ORDER_DATE).between(F.lit(then + dt.timedelta(days=1)), F.lit(day)))
    placed = since.groupBy(CUSTOMER).agg(F.count("*").cast("double").alias("label"))
    known = purchase_habits(orders, then, days).join(placed, CUSTOMER, "left").fillna(0.0, ["label"])
    examples = materialize(known, "forecast_examples")
    if examples.isEmpty():
        raise ValueError(f"no customers to learn from on {then}")
    regression = GeneralizedLinearRegression(
        family="poisson", link="log", offsetCol="log_expected", regParam=0.001, predictionCol="expected_orders"
    )
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), regression]).fit(examples)


def forecast(model: PipelineModel, orders: DataFrame, day: dt.date, days: int) -> DataFrame:
    """Orders and amount to expect from each current customer in the ``days`` after ``day``.

    An order is expected to be worth the customer's mean amount, drawn towards
    that of all customers where it rests on few orders.
    """
    habits = materialize(purchase_habits(orders, day, days), "purchase_habits")
    typical = habits.agg((F.sum("paid") / F.sum("paid_orders")).alias("typical")).first()["typical"] or 0.0
    worth = (F.col("paid") + TYPICAL_ORDERS * typical) / (F.col("paid_orders") + TYPICAL_ORDERS)
    return model.transform(habits).select(
        CUSTOMER, "expected_orders", (F.col("expected_orders") * worth).alias("expected_amount")
    )
