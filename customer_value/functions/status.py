"""Run-completion messages: encoding and decoding of their payloads.

A payload is the UTF-8 text of an object ``{run_date, status}``, carried as
base64 in ``message.data``.  Older producers wrote Python dict text (single
quotes); both quote styles are read.  Decoding never raises: an unreadable
payload gets a reason instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCESS = "success"

# Reasons a payload cannot be read, in the order they are tested.
NO_DATA = "no_data"
NOT_BASE64 = "not_base64"
NOT_UTF8 = "not_utf8"
NOT_OBJECT = "not_object"
MISSING_FIELD = "missing_field"

_BYTE_ORDER_MARK = "﻿"


def is_standard_base64(data: Column) -> Column:
    """Standard alphabet, length a multiple of four, ``=`` padding only at the end.

    Written without repeated groups so that long payloads cannot exhaust the
    regex engine's stack.
    """
    return data.rlike(r"\A[A-Za-z0-9+/]*={0,2}\z") & (F.length(data) % 4 == 0)


def decode_payload(data: Column) -> Column:
    """Struct ``(run_date, status, reason)`` decoded from base64 ``data``.

    ``run_date`` and ``status`` are the payload's strings unchanged (no
    trimming, no case folding) and NULL when the payload is unreadable;
    ``reason`` is NULL for a readable payload.
    """
    b64_ok = is_standard_base64(data)
    text = F.try_to_binary(data, F.lit("base64")).cast("string")
    utf8_ok = F.is_valid_utf8(text)
    # A parser stops after the first object, so the text is put where anything
    # after its object breaks what encloses it.
    enclosed = F.concat(F.lit('{"payload":'), text, F.lit(',"end":1}'))
    parsed = F.from_json(enclosed, "payload map<string,variant>, end int")
    alone = F.size(F.from_json(enclosed, "map<string,string>")) == 2
    fields = parsed["payload"]
    is_object = F.coalesce(
        fields.isNotNull() & parsed["end"].isNotNull() & alone & ~text.startswith(_BYTE_ORDER_MARK),
        F.lit(False),
    )
    run_date_v = fields.getItem("run_date")
    status_v = fields.getItem("status")
    both_strings = (F.schema_of_variant(run_date_v) == F.lit("STRING")) & (
        F.schema_of_variant(status_v) == F.lit("STRING")
    )
    reason = (
        F.when(data.isNull(), F.lit(NO_DATA))
        .when(~b64_ok, F.lit(NOT_BASE64))
        .when(~utf8_ok, F.lit(NOT_UTF8))
        .when(~is_object, F.lit(NOT_OBJECT))
        .when(~F.coalesce(both_strings, F.lit(False)), F.lit(MISSING_FIELD))
    )
    readable = reason.isNull()
    return F.struct(
        F.when(readable, F.variant_get(run_date_v, "$", "string")).alias("run_date"),
        F.when(readable, F.variant_get(status_v, "$", "string")).alias("status"),
        reason.alias("reason"),
    )


def success_date(decoded: Column) -> Column:
    """The run date text a payload announces success for, else NULL."""
    return F.when(
        decoded["reason"].isNull() & (decoded["status"] == F.lit(SUCCESS)),
        decoded["run_date"],
    )


def encode_payload(run_date: Column, status: Column) -> Column:
    """Base64 of ``{"run_date":"YYYY-MM-DD","status":...}`` with no line breaks."""
    text = F.to_json(
        F.struct(
            F.date_format(run_date, "yyyy-MM-dd").alias("run_date"),
            status.alias("status"),
        )
    )
    return F.regexp_replace(F.base64(F.encode(text, "UTF-8")), "[\\r\\n]", "")
