import datetime as dt
import random
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from customer_value.operators.quantiles import exact_quantiles, rank_of
from customer_value.plans.scoring import score_orders

ORDERS = "id_customer STRING, order_date DATE, sales_ar DECIMAL(18,2)"


def test_scores_ignore_row_order_and_partitioning(spark):
    rnd = random.Random(21)
    rows = [
        (rnd.choice(["a", "b", "c", "A", " a", "", None] + [f"c{i}" for i in range(60)]),
         dt.date(2021, 1, 1) + dt.timedelta(days=rnd.randint(0, 700)),
         rnd.choice([None, Decimal(rnd.randint(-5000, 50000)) / 100]))
        for _ in range(2500)
    ]
    base = spark.createDataFrame(rows, ORDERS)
    shuffled = spark.createDataFrame(rnd.sample(rows, len(rows)), ORDERS)
    a = score_orders(base.repartition(7), "2022-10-01").collect()
    b = score_orders(shuffled.repartition(3, "id_customer"), "2022-10-01").collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))


values = st.lists(
    st.one_of(
        st.none(),
        st.integers(min_value=-10**9, max_value=10**11).map(lambda c: Decimal(c) / 100),
        st.sampled_from([Decimal("0.00"), Decimal("1.00"), Decimal("-1.00")]),
    ),
    min_size=1,
    max_size=300,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values)
def test_exact_quantiles_property(spark, vals):
    df = spark.createDataFrame([(v,) for v in vals], "v DECIMAL(28,2)")
    percents = [0, 1, 33, 50, 67, 99, 100]
    got = {r["k"]: r["v"] for r in exact_quantiles(df, "v", (), percents).collect()}
    present = sorted(v for v in vals if v is not None)
    if not present:
        assert got == {}
        return
    assert got == {k: present[rank_of(k, len(present)) - 1] for k in percents}
