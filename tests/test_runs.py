"""Run and message queries against a brute-force Python reading of the log."""

import base64
import binascii
import datetime as dt
import json
import re
from collections import defaultdict

import pytest
from tests.compare import as_bag, data_dir

DATE_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def requote(text):
    """Rewrite single-quoted strings as JSON strings; other text unchanged."""
    out, i = [], 0
    while i < len(text):
        ch = text[i]
        if ch in "'\"":
            j, buf = i + 1, []
            while j < len(text) and text[j] != ch:
                if text[j] == "\\" and j + 1 < len(text):
                    buf.append(text[j:j + 2])
                    j += 2
                    continue
                buf.append(text[j])
                j += 1
            if j >= len(text):
                raise ValueError("unterminated string")
            body = "".join(buf)
            if ch == "'":
                body = body.replace('\\"', '"').replace("\\'", "'")
                out.append(json.dumps(json.loads('"' + body.replace('"', '\\"') + '"')))
            else:
                out.append('"' + body + '"')
            i = j + 1
        else:
            out.append(ch)
            i += 1
    return "".join(out)


def py_decode(data):
    """(run_date, status, reason) the way the library must read a payload."""
    if data is None:
        return None, None, "no_data"
    if not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", data) or len(data) % 4:
        return None, None, "not_base64"
    try:
        raw = base64.b64decode(data, validate=True)
    except binascii.Error:
        return None, None, "not_base64"
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return None, None, "not_utf8"
    if text.startswith("﻿"):
        return None, None, "not_object"
    try:
        obj = json.loads(requote(text))
    except ValueError:
        return None, None, "not_object"
    if not isinstance(obj, dict):
        return None, None, "not_object"
    rd, st = obj.get("run_date"), obj.get("status")
    if not isinstance(rd, str) or not isinstance(st, str):
        return None, None, "missing_field"
    return rd, st, None


def strict(text):
    if text is None or not DATE_TEXT.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


@pytest.fixture(scope="module")
def log(spark):
    folder = data_dir("odd")
    pulls = {r["ack_id"]: r for r in spark.read.parquet(f"{folder}/status_pulls.parquet").collect()}
    requests = {r["request_id"]: r for r in spark.read.parquet(f"{folder}/run_requests.parquet").collect()}
    return folder, pulls, requests


def successes(pulls):
    out = defaultdict(list)
    for r in pulls.values():
        rd, st, reason = py_decode(r["message"]["data"])
        if reason is None and st == "success":
            out[rd].append(r)
    return out


def test_status_decode_and_classify(spark, log):
    from customer_value.plans import steps

    folder, pulls, _ = log
    decoded = []
    classified = []
    for ack, r in pulls.items():
        rd, st, reason = py_decode(r["message"]["data"])
        decoded.append((ack, r["message"]["message_id"], rd, st, reason))
        ok = reason is None and st == "success" and rd == "2022-09-25"
        classified.append((ack, r["message"]["message_id"], "success" if ok else "failed"))
    assert as_bag(steps.status_decode(spark, folder).collect()) == as_bag(decoded)
    assert as_bag(steps.status_classify(spark, folder).collect()) == as_bag(classified)


def test_weekly_run_dates_span_requests(spark, log):
    from zoneinfo import ZoneInfo

    from customer_value.plans import steps

    folder, _, requests = log
    named = [d for d in (strict(r["run_date"]) for r in requests.values()) if d]
    sunday = lambda d: d - dt.timedelta(days=(d.weekday() + 1) % 7)
    day, last, want = sunday(min(named)), sunday(max(named)), []
    while day <= last:
        fire_day = day + dt.timedelta(days=8)
        fires = dt.datetime(fire_day.year, fire_day.month, fire_day.day, 8, tzinfo=ZoneInfo("Australia/Sydney"))
        want.append((day, fires.astimezone(dt.timezone.utc)))
        day += dt.timedelta(days=7)
    assert as_bag(steps.weekly_run_dates(spark, folder).collect()) == as_bag(want)
