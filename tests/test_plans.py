"""Plan shapes: filters reach the scan, no Python UDF, no ungrouped window."""

from customer_value.operators.metrics import calendar_metrics, customer_metrics
from customer_value.plans.scoring import read_orders, weekly_dates
from tests.compare import data_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_pushed_to_scan(spark):
    plan = plan_text(customer_metrics(read_orders(spark, data_dir("sf0.001")), "2022-09-25"))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan
    assert "ReadSchema: struct<id_customer:string,order_date:date,sales_ar:decimal(18,2)>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_calendar_plan_has_no_ungrouped_window(spark):
    plan = plan_text(calendar_metrics(read_orders(spark, data_dir("sf0.001")), weekly_dates("2022-01-02", "2022-12-25")))
    assert "PushedFilters" in plan
    assert "Window [" in plan and "id_customer" in plan.split("Window [", 1)[1].split("\n", 1)[0]
    assert "SinglePartition" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
