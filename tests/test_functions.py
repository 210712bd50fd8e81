import base64
import datetime as dt

import pytest
from pyspark.sql import functions as F

from customer_value.functions import dates as D
from customer_value.functions.status import decode_payload, encode_payload


def b64(text: bytes) -> str:
    return base64.b64encode(text).decode()


# Payloads below are made up for the test.
PAYLOADS = [
    (b64(b"{'run_date': '2022-09-29', 'status': 'success'}"), ("2022-09-29", "success", None)),
    (b64(b'{"run_date":"2022-09-29","status":"success"}'), ("2022-09-29", "success", None)),
    (b64(b"{'run_date': '2022-09-22', 'status': 'success'}"), ("2022-09-22", "success", None)),
    (b64(b"{'run_date': '2022-09-29', 'status': 'SUCCESS'}"), ("2022-09-29", "SUCCESS", None)),
    (b64(b"{'run_date': '2022-09-29', 'status': \"can't\"}"), ("2022-09-29", "can't", None)),
    (b64(b"{'run_date': '2022-09-29', 'status': ' success ', 'note': 'x'}"), ("2022-09-29", " success ", None)),
    (b64(b"{'run_date': '2022-09-29'}"), (None, None, "missing_field")),
    (b64(b"{'run_date': '2022-09-29', 'status': 1}"), (None, None, "missing_field")),
    (b64(b"junk"), (None, None, "not_object")),
    (b64(b"[1, 2]"), (None, None, "not_object")),
    (b64("﻿{\"run_date\":\"2022-09-29\",\"status\":\"success\"}".encode()), (None, None, "not_object")),
    (b64(b"\xff\xfe{}"), (None, None, "not_utf8")),
    ("not base64 at all!", (None, None, "not_base64")),
    ("YWJj=", (None, None, "not_base64")),
    ("YW=j", (None, None, "not_base64")),
    (None, (None, None, "no_data")),
]


def test_decode_payload_reasons(spark):
    df = spark.createDataFrame([(p,) for p, _ in PAYLOADS], "data STRING")
    got = [tuple(r[0]) for r in df.select(decode_payload(F.col("data"))).collect()]
    assert got == [want for _, want in PAYLOADS]


def test_encode_decode_round_trip(spark):
    days = [dt.date(2022, 9, 25), dt.date(1999, 1, 1), dt.date(2030, 12, 31)]
    df = spark.createDataFrame([(x,) for x in days], "run_date DATE")
    enc = df.select("run_date", encode_payload(F.col("run_date"), F.lit("success")).alias("data"))
    rows = enc.select("run_date", "data", decode_payload(F.col("data")).alias("p")).collect()
    for r in rows:
        assert base64.b64decode(r["data"]).decode() == (
            '{"run_date":"' + r["run_date"].isoformat() + '","status":"success"}'
        )
        assert (r["p"]["run_date"], r["p"]["status"], r["p"]["reason"]) == (r["run_date"].isoformat(), "success", None)


def test_week_anchors(spark):
    df = spark.createDataFrame([(dt.date(2022, 9, 25),), (dt.date(2022, 9, 26),), (dt.date(2022, 9, 29),)], "order_date DATE")
    got = sorted(tuple(r) for r in D.week_anchors(df).collect())
    assert got == [
        (dt.date(2022, 9, 25), dt.date(2022, 9, 19), dt.date(2022, 9, 18), dt.date(2022, 9, 17)),
        (dt.date(2022, 9, 26), dt.date(2022, 9, 26), dt.date(2022, 9, 25), dt.date(2022, 9, 24)),
        (dt.date(2022, 9, 29), dt.date(2022, 9, 26), dt.date(2022, 9, 25), dt.date(2022, 9, 24)),
    ]


def test_fire_instant_follows_daylight_saving(spark):
    df = spark.createDataFrame(
        [(dt.date(2021, 12, 26),), (dt.date(2022, 9, 18),), (dt.date(2022, 9, 25),)], "run_date DATE"
    )
    got = [
        r[0]
        for r in df.select(F.date_format(D.fire_instant(F.col("run_date")), "yyyy-MM-dd HH:mm")).collect()
    ]
    # Monday 08:00 Sydney: 2022-01-03 -> 21:00 UTC the day before; after DST ends 22:00; 2022-10-03 DST again.
    assert got == ["2022-01-02 21:00", "2022-09-25 22:00", "2022-10-02 21:00"]


@pytest.mark.parametrize(
    "text, ok",
    [("2022-09-25", True), (" 2022-09-25 ", False), ("2022/09/25", False), ("2022-9-25", False),
     ("None", False), ("", False), (None, False), ("2022-02-30", False), ("2022-09-25'; drop table x; --", False)],
)
def test_strict_run_dates(spark, text, ok):
    got = spark.createDataFrame([(text,)], "t STRING").select(D.strict_date(F.col("t"))).first()[0]
    assert (got is not None) == ok
    if ok:
        assert got == dt.date.fromisoformat(text)
    with pytest.raises(ValueError) if not ok else _nothing():
        D.parse_run_date(text)


class _nothing:
    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False
