"""The reorder model predicts later orders, and reads none of them."""

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from customer_value.operators import customers as ops
from customer_value.plans.customers import reorder_prediction
from customer_value.plans.scoring import read_orders
from tests.compare import data_dir

DAY = dt.date(2022, 9, 25)


def ranking_quality(scores, outcomes):
    """Share of (returned, not returned) pairs in the right order; ties count half."""
    yes = [s for s, o in zip(scores, outcomes) if o]
    no = [s for s, o in zip(scores, outcomes) if not o]
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_probabilities_beat_recency_and_base_rate(spark, tmp_path):
    folder = data_dir("sf0.01")
    orders = read_orders(spark, folder)
    saved = str(tmp_path / "model")
    scored = reorder_prediction(spark, folder, DAY, saved)
    later = orders.where(F.col("order_date").between(F.lit(DAY + dt.timedelta(1)), F.lit(DAY + dt.timedelta(90))))
    returned = later.select("id_customer").distinct().withColumn("returned", F.lit(1))
    habits = ops.order_habits(orders, DAY).select("id_customer", "recency")
    rows = habits.join(scored, "id_customer", "left").join(returned, "id_customer", "left").collect()
    outcomes = [r.returned or 0 for r in rows]
    chances = [r.reorder_probability for r in rows]
    assert all(0 <= c <= 1 for c in chances)
    assert ranking_quality(chances, outcomes) >= ranking_quality([-r.recency for r in rows], outcomes) - 0.02
    share = sum(outcomes) / len(outcomes)
    assert sum((c - o) ** 2 for c, o in zip(chances, outcomes)) / len(rows) < share * (1 - share)
    again = ops.reorder_probabilities(PipelineModel.load(saved), orders, DAY)
    assert again.agg(F.sum("reorder_probability")).first()[0] == pytest.approx(sum(chances))


def test_later_orders_do_not_matter(spark):
    orders = read_orders(spark, data_dir("sf0.001"))
    known = orders.where(F.col("order_date") <= F.lit(DAY))

    def chances(rows):
        scored = ops.reorder_probabilities(ops.fit_reorder_model(rows, DAY, 90), rows, DAY)
        return {r.id_customer: r.reorder_probability for r in scored.collect()}

    assert chances(orders) == pytest.approx(chances(known), abs=1e-6)


def test_no_customers_to_learn_from(spark):
    orders = read_orders(spark, data_dir("sf0.001")).where("false")
    with pytest.raises(ValueError, match="no customers"):
        ops.fit_reorder_model(orders, DAY, 90)
