"""Jobs that write tables and announce runs, on small made-up logs."""

import base64
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from customer_value.functions.status import decode_payload
from customer_value.operators.audits import order_quality_audit
from customer_value.operators.runs import deadline_verdicts
from customer_value.plans.scoring import read_orders

UTC = dt.timezone.utc


def encoded(text):
    return base64.b64encode(text.encode()).decode()


def test_a_payload_is_one_object_and_nothing_else(spark):
    good = '{"run_date":"2022-01-02","status":"success"}'
    cases = {
        encoded(good): None,
        encoded(good.replace('"', "'")): None,
        encoded(f"  {good} "): None,
        encoded(good + " junk"): "not_object",
        encoded(good + good): "not_object",
        encoded(good + ',"more":{}'): "not_object",
        encoded("[1]"): "not_object",
        encoded("{}"): "missing_field",
        encoded(good) + "\n": "not_base64",
        encoded(good)[:-1]: "not_base64",
    }
    frame = spark.createDataFrame([(c,) for c in cases], "data string")
    got = {r.data: r.reason for r in frame.select("data", decode_payload(F.col("data"))["reason"].alias("reason")).collect()}
    assert got == cases


def pulls(spark, messages):
    """Made-up deliveries: run date, publish time and seconds until they were pulled."""
    rows = [
        (f"a{i}", (encoded(json.dumps({"run_date": d, "status": "success"})), f"m{i}", at, ""), 1, at + dt.timedelta(seconds=s))
        for i, (d, at, s) in enumerate(messages)
    ]
    schema = (
        "ack_id string, message struct<data:string,message_id:string,publish_time:timestamp,ordering_key:string>, "
        "delivery_attempt int, received_at timestamp"
    )
    return spark.createDataFrame(rows, schema)


def test_deadlines(spark):
    asked = dt.datetime(2022, 5, 2, 8, 9, 59, tzinfo=UTC)
    later = {1: (600, 5), 2: (600.000001, 5), 3: (10, 1201), 4: (0, 1200), 5: (-1, 5)}
    days = {i: f"2022-04-{10 + i}" for i in range(1, 8)}
    messages = [(days[i], asked + dt.timedelta(seconds=s), wait) for i, (s, wait) in later.items()]
    messages.append((days[1], asked + dt.timedelta(seconds=5), 5))
    requests = spark.createDataFrame(
        [(i, d, asked, "schedule", "prod", "main") for i, d in days.items()],
        "request_id bigint, run_date string, requested_at timestamp, trigger string, env string, dataset string",
    )
    got = {r.request_id: r.passed for r in deadline_verdicts(requests, pulls(spark, messages)).collect()}
    assert got == {1: True, 2: False, 3: False, 4: True, 5: False, 6: False, 7: False}


def test_order_checks_of_known_rows(spark):
    loaded = dt.datetime(2022, 1, 5, 12, tzinfo=UTC)
    day = dt.date(2022, 1, 4)
    rows = [
        ("SO1", "CU1", day, 1.0, 1.0, loaded),
        ("SO1", "CU1", day, 1.0, 1.0, loaded),
        ("SO1", "CU1", day, 0.5, 1.0, loaded + dt.timedelta(days=1)),
        ("SO2", None, None, None, float("nan"), loaded),
        ("SO3", " CU1", dt.date(2022, 1, 6), -1.0, None, loaded),
    ]
    frame = spark.createDataFrame(
        rows, "order_nr string, id_customer string, order_date date, sales_ar double, sales_br double, loaded_at timestamp"
    )
    got = {r["check"]: r["n"] for r in order_quality_audit(frame).collect()}
    assert got == dict.fromkeys(got, 1) and len(got) == 9
