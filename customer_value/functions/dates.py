"""Date columns and run-date handling.

Run dates arrive as text from triggers and logs.  They are parsed strictly
(exactly ``YYYY-MM-DD``, zero-padded, a real calendar date) and never passed
on as text, so no raw value can reach a query.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.config import SCHEDULE_DELAY_DAYS, SCHEDULE_HOUR, SCHEDULE_TZ

_RUN_DATE_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")

MICROS_PER_DAY = 86_400_000_000


def parse_run_date(value: str | dt.date) -> dt.date:
    """Parse a run date given as ``YYYY-MM-DD`` text or a date; raise otherwise."""
    if isinstance(value, dt.datetime):
        raise ValueError(f"run date must be a date, not a datetime: {value!r}")
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or not _RUN_DATE_TEXT.fullmatch(value):
        raise ValueError(f"run date must be YYYY-MM-DD text: {value!r}")
    try:
        return dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"run date names no calendar date: {value!r}") from exc


def strict_date(text: Column) -> Column:
    """DATE of a ``YYYY-MM-DD`` text naming a real date, else NULL.

    Nothing is trimmed or repaired: padded, slashed, unpadded or trailing
    text gives NULL.
    """
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    well_formed = text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(
        well_formed & (F.date_format(parsed, "yyyy-MM-dd") == text), parsed
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds with microsecond precision, as DOUBLE."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def monday_of_week(d: Column) -> Column:
    """The Monday on or before ``d`` (weeks start on Monday)."""
    return F.date_sub(d, F.weekday(d))


def last_sunday(d: Column) -> Column:
    """The Sunday before the Monday of ``d``'s week."""
    return F.date_sub(monday_of_week(d), 1)


def last_saturday(d: Column) -> Column:
    """The Saturday before the Monday of ``d``'s week."""
    return F.date_sub(monday_of_week(d), 2)


def week_anchors(dates: DataFrame, date_col: str = "order_date") -> DataFrame:
    """One row per distinct non-NULL date with its three weekly anchors."""
    d = F.col(date_col)
    return (
        dates.select(d.alias("order_date"))
        .where(F.col("order_date").isNotNull())
        .distinct()
        .select(
            "order_date",
            monday_of_week(F.col("order_date")).alias("monday_of_week"),
            last_sunday(F.col("order_date")).alias("last_sunday"),
            last_saturday(F.col("order_date")).alias("last_saturday"),
        )
    )


def fire_instant(
    run_date: Column,
    tz: str = SCHEDULE_TZ,
    hour: int = SCHEDULE_HOUR,
    delay_days: int = SCHEDULE_DELAY_DAYS,
) -> Column:
    """Instant the scheduled run for ``run_date`` fires.

    The weekly schedule fires at ``hour``:00 local time in ``tz`` at the end
    of the weekly interval that starts on the run date, ``delay_days`` later.
    Daylight saving is applied by the time zone rules.
    """
    day = F.date_add(run_date, delay_days)
    return F.make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.lit(hour), F.lit(0), F.lit(0), F.lit(tz),
    )


def weekly_run_dates(
    spark: SparkSession, start: str | dt.date, end: str | dt.date, step_days: int = 7
) -> DataFrame:
    """Run dates ``start, start + step, ...`` up to ``end``, one row each."""
    s, e = parse_run_date(start), parse_run_date(end)
    if e < s:
        return spark.range(0).select(F.lit(s).alias("run_date")).limit(0)
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(s), F.lit(e), F.expr(f"make_interval(0, 0, 0, {step_days})"))
        ).alias("run_date")
    )


def scheduled_run_dates(
    spark: SparkSession,
    first: str | dt.date,
    as_of: dt.datetime,
    step_days: int = 7,
) -> DataFrame:
    """Scheduled run dates from ``first`` whose trigger fired at or before ``as_of``.

    ``as_of`` is an aware or UTC-naive datetime.  The candidate range is cut
    on the driver from the date arithmetic alone (the trigger never fires
    before the run date), then filtered exactly on the fire instant.
    """
    s = parse_run_date(first)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    last = as_of.astimezone(dt.timezone.utc).date()
    cal = weekly_run_dates(spark, s, max(s, last), step_days)
    return cal.withColumn("scheduled_at", fire_instant(F.col("run_date"))).where(
        F.unix_micros(F.col("scheduled_at")) <= F.lit(_epoch_micros(as_of))
    )


def _epoch_micros(instant: dt.datetime) -> int:
    delta = instant.astimezone(dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
