"""Customer segments are tight, forecasts beat simple rules, and both models can be used again."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from customer_value.operators import forecasts, segments
from customer_value.operators.metrics import customer_metrics
from customer_value.plans.customers import customer_segments, customer_value_forecast
from customer_value.plans.scoring import read_orders
from tests.compare import data_dir

DAY = dt.date(2022, 9, 25)


def scaled_features(rows):
    money = np.array([float(r.monetary or 0) for r in rows])
    found = np.column_stack(
        [[r.recency for r in rows], np.log([r.frequency for r in rows]), np.sign(money) * np.log1p(abs(money))]
    )
    return (found - found.mean(0)) / found.std(0)


def plain_split(points, k, seed):
    """Sum of squared distances after plain k-means from a random start."""
    centres = points[np.random.default_rng(seed).choice(len(points), k, replace=False)]
    for _ in range(100):
        nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([points[nearest == i].mean(0) if (nearest == i).any() else centres[i] for i in range(k)])
    return ((points - centres[nearest]) ** 2).sum()


def test_segments_are_tight_and_can_be_assigned_again(spark, tmp_path):
    folder, saved = data_dir("sf0.01"), str(tmp_path / "model")
    found = customer_segments(spark, folder, DAY, saved)
    rows = found.collect()
    own = np.array([r.segment for r in rows])
    k = own.max()
    assert 3 <= k <= 8 and set(own) == set(range(1, k + 1))
    points = scaled_features(rows)
    means = np.array([points[own == i].mean(0) for i in range(1, k + 1)])
    distances = ((points[:, None] - means) ** 2).sum(2)
    mine = distances[np.arange(len(rows)), own - 1]
    assert (mine <= distances.min(1) + 1e-9).mean() >= 0.99
    assert mine.sum() <= 1.05 * min(plain_split(points, k, seed) for seed in range(20))
    metrics = customer_metrics(read_orders(spark, folder), DAY)
    assert len(rows) == metrics.where("id_customer IS NOT NULL").count()
    again = segments.assign_segments(PipelineModel.load(saved), metrics)
    assert again.exceptAll(found).isEmpty()


def test_too_few_customers_to_group(spark):
    orders = read_orders(spark, data_dir("sf0.001")).where("id_customer = 'CU999999999999'")
    with pytest.raises(ValueError, match="different customers"):
        segments.fit_segments(customer_metrics(orders, DAY))


def ranked_rightly(scores, amounts):
    """Share of pairs with different amounts that the scores put in the right order; ties count half."""
    right = pairs = 0.0
    for score, amount in zip(scores, amounts):
        below = amounts < amount
        right += (scores[below] < score).sum() + (scores[below] == score).sum() / 2
        pairs += below.sum()
    return right / pairs


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_beats_past_rate_and_past_amount(spark, tmp_path, scale):
    folder, saved = data_dir(scale), str(tmp_path / "model")
    orders = read_orders(spark, folder)
    found = customer_value_forecast(spark, folder, DAY, saved)

    def totals(first, last, name):
        rows = orders.where(F.col("order_date").between(F.lit(DAY + dt.timedelta(first)), F.lit(DAY + dt.timedelta(last))))
        amount = F.coalesce(F.sum("sales_ar"), F.lit(0)).cast("double")
        return rows.groupBy("id_customer").agg(F.count("*").alias(f"{name}_orders"), amount.alias(f"{name}_amount"))

    past, recent, later = totals(-720, 0, "past"), totals(-89, 0, "recent"), totals(1, 90, "later")
    joined = found.join(past, "id_customer").join(recent, "id_customer", "left").join(later, "id_customer", "left")
    rows = joined.fillna(0).toPandas()
    assert len(rows) == past.where("id_customer IS NOT NULL").count() == found.count()
    assert (rows.expected_orders > 0).all() and np.isfinite(rows.expected_amount).all()

    def loss(expected):
        return (expected - rows.later_orders * np.log(expected)).mean()

    assert loss(rows.expected_orders) < loss(rows.past_orders * 90 / 721)
    amounts = rows.later_amount.to_numpy()
    ranked = ranked_rightly(rows.expected_amount.to_numpy(), amounts)
    assert ranked >= ranked_rightly(rows.recent_amount.to_numpy(), amounts) - 0.02
    again = forecasts.forecast(PipelineModel.load(saved), orders, DAY, 90)
    assert again.agg(F.sum("expected_orders")).first()[0] == pytest.approx(rows.expected_orders.sum())


def test_later_orders_do_not_matter(spark):
    orders = read_orders(spark, data_dir("sf0.001"))

    def expected(rows):
        model = forecasts.fit_order_model(rows, DAY, 90)
        return {r.id_customer: r.expected_amount for r in forecasts.forecast(model, rows, DAY, 90).collect()}

    assert expected(orders) == pytest.approx(expected(orders.where(F.col("order_date") <= F.lit(DAY))), rel=1e-6)


def test_no_customers_to_learn_from(spark):
    with pytest.raises(ValueError, match="no customers"):
        forecasts.fit_order_model(read_orders(spark, data_dir("sf0.001")).where("false"), DAY, 90)
