import datetime as dt
import random
from decimal import Decimal

import pytest

from customer_value.config import ScoringConfig
from customer_value.operators.metrics import calendar_metrics, customer_metrics
from customer_value.operators.quantiles import exact_quantiles, rank_of
from customer_value.plans import scoring
from customer_value.plans.scoring import score_calendar, score_orders

ORDERS = "id_customer STRING, order_date DATE, sales_ar DECIMAL(18,2)"


def d(text):
    return dt.date.fromisoformat(text)


def golden_rows():
    """Window edges, ties, duplicates, a refund and NULLs; run date 2022-09-29."""
    spec = [
        ("A", "2022-09-29", "100.00", 2),
        ("A", "2022-01-01", "100.00", 3),
        ("B", "2022-09-19", "50.00", 4),
        ("C", "2022-08-30", "80.00", 1),
        ("C", "2022-06-01", "-30.00", 1),
        ("D", "2020-10-09", "10.00", 1),
        ("D", "2020-10-08", "999.00", 1),
        ("E", "2022-09-30", "70.00", 1),
        ("F", "2022-06-21", None, 1),
        ("G", "2022-03-13", "200.00", 1),
        ("H", None, "40.00", 1),
        (None, "2022-09-24", "500.00", 2),
    ]
    rows = []
    for cust, day, amount, copies in spec:
        rows += [(cust, d(day) if day else None, Decimal(amount) if amount else None)] * copies
    return rows


GOLDEN = {
    "A": (0, 5, Decimal("500.00"), 3, 3, 3),
    "B": (10, 4, Decimal("200.00"), 2, 2, 2),
    "C": (30, 2, Decimal("50.00"), 2, 2, 2),
    "D": (720, 1, Decimal("10.00"), 1, 1, 1),
    "F": (100, 1, None, 1, 1, 1),
    "G": (200, 1, Decimal("200.00"), 1, 1, 2),
    None: (5, None, None, 3, 1, 1),
}


def as_dict(df):
    return {r["id_customer"]: tuple(r)[1:7] for r in df.collect()}


def test_golden_fixture(spark):
    orders = spark.createDataFrame(golden_rows(), ORDERS)
    out = score_orders(orders, "2022-09-29")
    assert out.columns == [
        "id_customer", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "meta_created_at",
    ]
    assert as_dict(out) == GOLDEN
    assert {r[0] for r in out.select("meta_created_at").distinct().collect()} == {d("2022-09-29")}


def test_empty_window_gives_no_rows(spark):
    orders = spark.createDataFrame(golden_rows(), ORDERS)
    assert score_orders(orders, "2030-01-01").count() == 0


def test_lone_customer(spark):
    orders = spark.createDataFrame([("X", d("2022-09-01"), Decimal("5.00"))], ORDERS)
    assert as_dict(score_orders(orders, "2022-09-29")) == {"X": (28, 1, Decimal("5.00"), 1, 1, 3)}


def test_rank_rule_differs_from_float_percentile(spark):
    # Totals 1..1500: the 67th boundary is rank ceil(0.67 * 1500) = 1005.
    rows = [(f"c{i}", d("2022-09-01"), Decimal(i)) for i in range(1, 1501)]
    metrics = customer_metrics(spark.createDataFrame(rows, ORDERS), "2022-09-29")
    q = {r["k"]: r["monetary"] for r in exact_quantiles(metrics, "monetary", (), (33, 67)).collect()}
    assert q == {33: Decimal("495.00"), 67: Decimal("1005.00")}


def brute_quantile(values, k):
    vals = sorted(v for v in values if v is not None)
    return vals[rank_of(k, len(vals)) - 1] if vals else None


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    groups = ["g1", "g2", "g3"]
    rows = []
    for i in range(6000):
        g = rnd.choice(groups)
        kind = rnd.random()
        if kind < 0.3:
            v = Decimal("0.00")  # a heavy repeated value
        elif kind < 0.35:
            v = None
        elif kind < 0.4:
            v = Decimal(rnd.randint(-500000, -1)) / 100
        elif kind < 0.42:
            v = Decimal("999999999.99")
        else:
            v = Decimal(int(rnd.lognormvariate(8, 2))) / 100
        rows.append((g, v))
    df = spark.createDataFrame(rows, "g STRING, v DECIMAL(28,2)")
    percents = [0, 1, 33, 50, 67, 99, 100]
    got = {(r["g"], r["k"]): r["v"] for r in exact_quantiles(df, "v", ("g",), percents).collect()}
    for g in groups:
        vals = [v for gg, v in rows if gg == g]
        for k in percents:
            assert got[(g, k)] == brute_quantile(vals, k), (g, k)


def test_scores_are_monotone_and_in_range(spark):
    rnd = random.Random(7)
    rows = [
        (f"c{rnd.randint(1, 400)}", d("2022-01-01") + dt.timedelta(days=rnd.randint(0, 300)),
         Decimal(rnd.randint(-1000, 100000)) / 100)
        for _ in range(3000)
    ]
    out = score_orders(spark.createDataFrame(rows, ORDERS), "2022-10-30").collect()
    for metric, score, sign in (("recency", "r_score", -1), ("monetary", "m_score", 1), ("frequency", "f_score", 1)):
        pairs = sorted((r[metric], r[score]) for r in out if r[metric] is not None)
        assert all(1 <= s <= 3 for _, s in pairs)
        for (m1, s1), (m2, s2) in zip(pairs, pairs[1:]):
            if m2 > m1:
                assert (s2 - s1) * sign >= 0


def test_approximate_cut_points_stay_within_rank_error(spark):
    rnd = random.Random(11)
    rows = [
        (f"c{i}", d("2022-01-01") + dt.timedelta(days=rnd.randint(0, 600)), Decimal(rnd.randint(1, 10**7)) / 100)
        for i in range(5000)
    ]
    orders = spark.createDataFrame(rows, ORDERS)
    metrics = customer_metrics(orders, "2022-10-30").collect()
    approx = score_orders(orders, "2022-10-30", ScoringConfig().approximate()).collect()
    exact = {r["id_customer"]: r for r in score_orders(orders, "2022-10-30").collect()}
    monetary = sorted(r["monetary"] for r in metrics)
    n = len(monetary)
    tolerance = -(-n // 100)
    # Every approximate m_score boundary is a present value within the allowed rank error.
    for k, score in ((33, 2), (67, 3)):
        lowest = min(r["monetary"] for r in approx if r["m_score"] >= score)
        rank = monetary.index(lowest) + 1
        assert abs(rank - rank_of(k, n)) <= tolerance
    same = sum(1 for r in approx if r["m_score"] == exact[r["id_customer"]]["m_score"])
    assert same >= n - 4 * tolerance


def test_backfill_equals_single_runs(spark):
    rows = golden_rows() + [
        ("A", d("2022-09-10"), Decimal("1.00")),
        ("K", d("2022-09-16"), Decimal("3.00")),
        ("k ", d("2022-09-16"), Decimal("4.00")),
    ]
    orders = spark.createDataFrame(rows, ORDERS)
    dates = [d("2022-09-04") + dt.timedelta(days=7 * i) for i in range(5)]
    together = score_calendar(orders, dates).collect()
    singles = []
    for day in dates:
        singles += score_orders(orders, day).collect()
    assert sorted(map(tuple, together), key=repr) == sorted(map(tuple, singles), key=repr)


def test_calendar_metrics_match_per_date_metrics(spark):
    rnd = random.Random(5)
    base = d("2021-01-01")
    rows = [
        (rnd.choice(["a", "b", "c", None, ""]), base + dt.timedelta(days=rnd.randint(0, 900)),
         rnd.choice([None, Decimal(rnd.randint(-50, 500))]))
        for _ in range(400)
    ]
    orders = spark.createDataFrame(rows, ORDERS)
    dates = [d("2022-03-06"), d("2022-03-09"), d("2022-06-01"), d("2023-05-01")]
    got = {(r["meta_created_at"], r["id_customer"]): tuple(r)[2:] for r in calendar_metrics(orders, dates).collect()}
    want = {}
    for day in dates:
        for r in customer_metrics(orders, day).collect():
            want[(day, r["id_customer"])] = tuple(r)[1:]
    assert got == want


def test_far_apart_run_dates_stay_cheap(spark):
    from customer_value.operators.metrics import day_ranges

    dates = [d("1900-01-01"), d("2022-09-25"), d("9999-12-31")]
    assert day_ranges(spark, dates, 720).count() == 3 * 721
    orders = spark.createDataFrame(golden_rows(), ORDERS)
    out = score_calendar(orders, dates).collect()
    assert {r["meta_created_at"] for r in out} == {d("2022-09-25")}


def test_stored_metrics_grow_with_orders_not_run_dates(spark, monkeypatch):
    stored, store = [], scoring.materialize

    def keep(*args):
        stored.append(store(*args))
        return stored[-1]

    monkeypatch.setattr(scoring, "materialize", keep)
    orders = spark.createDataFrame(golden_rows(), ORDERS)
    dates = [d("2022-01-01") + dt.timedelta(days=i) for i in range(300)]
    assert score_calendar(orders, dates).count() > 1000
    assert 0 < sum(s.count() for s in stored) <= 2 * orders.count()
