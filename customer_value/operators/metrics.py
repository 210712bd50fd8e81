"""Per-customer recency, frequency and monetary metrics over a lookback window.

One aggregate computes all three metrics (latest order date, row count and
amount total) in a single pass with map-side partial aggregation, so a hot
customer key costs one partial row per task rather than a skewed shuffle.

For many run dates at once, each order would fall in up to ``lookback / step``
windows.  Rather than copying orders into every window, each order marks the
start and end of the block of run dates whose windows hold it, and running
sums over those change points give spans of run dates on which a customer's
orders are the same.  Spans number at most two per order, however many run
dates there are, so they are what is stored; reading turns them into rows.
"""

from __future__ import annotations

import bisect
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from customer_value.config import AMOUNT, CUSTOMER, ORDER_DATE, RUN_DATE, ScoringConfig
from customer_value.functions.dates import parse_run_date


def amount_column(df: DataFrame, name: str = AMOUNT) -> Column:
    """The amount as a decimal, so totals are exact and reproducible."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DecimalType):
        return F.col(name)
    return F.col(name).cast("decimal(18,2)")


def lookback(orders: DataFrame, run_date, days: int = 720) -> DataFrame:
    """Orders dated from ``run_date - days`` to ``run_date``, both included.

    NULL and future dates drop out.  The predicate is on the stored column,
    so it is pushed down to the Parquet scan.
    """
    d = parse_run_date(run_date)
    return orders.where(F.col(ORDER_DATE).between(F.lit(shift(d, -days)), F.lit(d)))


def customer_metrics(orders: DataFrame, run_date, config: ScoringConfig = ScoringConfig()) -> DataFrame:
    """``id_customer, recency, frequency, monetary`` as of one run date.

    Keys are compared exactly and NULL keys form one group.  Frequency counts
    rows (repeats included); monetary sums non-NULL amounts and is NULL when
    a customer has none.
    """
    d = parse_run_date(run_date)
    window = lookback(orders, d, config.lookback_days)
    return window.groupBy(CUSTOMER).agg(
        F.datediff(F.lit(d), F.max(ORDER_DATE)).cast("long").alias("recency"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(amount_column(orders)).cast("decimal(28,2)").alias("monetary"),
    )


def _calendar_list(run_dates) -> list[dt.date]:
    return sorted({parse_run_date(d) for d in run_dates})


def collect_dates(df: DataFrame, column: str) -> list[dt.date]:
    """Distinct non-NULL dates of a column.

    They number at most the days of the calendar, however many rows there are.
    """
    rows = df.select(F.col(column).alias("d")).where(F.col("d").isNotNull()).distinct().collect()
    return sorted(r["d"] for r in rows)


def shift(day: dt.date, days: int) -> dt.date:
    """``day + days``, clamped to the representable dates."""
    try:
        return day + dt.timedelta(days=days)
    except OverflowError:
        return dt.date.max if days > 0 else dt.date.min


def day_ranges(spark, dates: list[dt.date], days: int) -> DataFrame:
    """``(day, i_lo, i_hi)``: the calendar index range whose windows hold ``day``.

    One row per day inside at least one window ``[D - days, D]``; windows
    are merged first, so the table holds at most ``len(dates) * (days + 1)``
    rows however far apart the dates lie.
    """
    rows = []
    spans: list[list[dt.date]] = []
    for d in dates:
        start = shift(d, -days)
        if spans and start <= shift(spans[-1][1], 1):
            spans[-1][1] = max(spans[-1][1], d)
        else:
            spans.append([start, d])
    for start, end in spans:
        day = start
        while day <= end:
            i_lo = bisect.bisect_left(dates, day)
            i_hi = bisect.bisect_right(dates, shift(day, days)) - 1
            rows.append((day, i_lo, i_hi))
            if day == dt.date.max:
                break
            day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "day DATE, i_lo INT, i_hi INT")


def calendar_spans(orders: DataFrame, run_dates, config: ScoringConfig = ScoringConfig()) -> DataFrame:
    """``id_customer, i, i_next, frequency, monetary, latest``: run dates with the same orders.

    Calendar dates are indexed ``0..m-1``; a row covers the dates ``i`` to
    ``i_next - 1``, and a customer's rows never overlap.  The windows holding
    an order day form an index range ``[i_lo, i_hi]``.  Each order adds itself
    at ``i_lo`` and removes itself at ``i_hi + 1`` (a difference array), so:

    - one aggregate per (customer, index) merges the change events, with
      map-side partial aggregation;
    - running sums over a customer's change points (at most m + 1 of them,
      whatever the customer's order count) give frequency and monetary, and
      a running maximum of order dates gives the latest order on or before
      each run date.
    """
    spark = orders.sparkSession
    dates = _calendar_list(run_dates)
    if not dates:
        schema = f"{CUSTOMER} STRING, i INT, i_next INT, frequency BIGINT, monetary DECIMAL(28,2), latest DATE"
        return spark.createDataFrame([], schema)
    days = config.lookback_days
    ranges = day_ranges(spark, dates, days)
    span = orders.where(
        F.col(ORDER_DATE).between(
            F.lit(shift(dates[0], -days)), F.lit(dates[-1])
        )
    )
    amount = amount_column(orders).cast("decimal(18,2)")
    has_amount = F.when(amount.isNotNull(), 1).otherwise(0)
    start = F.struct(
        F.col("i_lo").alias("i"), F.lit(1).alias("dn"), amount.alias("da"),
        has_amount.alias("dk"), F.col(ORDER_DATE).alias("latest"),
    )
    stop = F.struct(
        (F.col("i_hi") + 1).alias("i"), F.lit(-1).alias("dn"), (-amount).alias("da"),
        (-has_amount).alias("dk"), F.lit(None).cast("date").alias("latest"),
    )
    events = span.join(F.broadcast(ranges), F.col(ORDER_DATE) == F.col("day")).select(
        CUSTOMER, F.explode(F.array(start, stop)).alias("e")
    )
    changes = events.groupBy(CUSTOMER, F.col("e.i").alias("i")).agg(
        F.sum("e.dn").alias("dn"),
        F.sum("e.da").alias("da"),
        F.sum("e.dk").alias("dk"),
        F.max("e.latest").alias("latest"),
    )
    upto = Window.partitionBy(CUSTOMER).orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    state = changes.select(
        CUSTOMER,
        "i",
        F.lead("i").over(Window.partitionBy(CUSTOMER).orderBy("i")).alias("i_next"),
        F.sum("dn").over(upto).alias("n"),
        F.sum("da").over(upto).alias("amt"),
        F.sum("dk").over(upto).alias("k"),
        F.max("latest").over(upto).alias("latest"),
    ).where(F.col("n") > 0)
    return state.select(
        CUSTOMER,
        "i",
        "i_next",
        F.col("n").cast("long").alias("frequency"),
        F.when(F.col("k") > 0, F.col("amt")).cast("decimal(28,2)").alias("monetary"),
        "latest",
    )


def on_run_dates(spans: DataFrame, run_dates) -> DataFrame:
    """``meta_created_at, id_customer, recency, frequency, monetary``: a row per date of each span.

    ``run_dates`` are those the spans were made for.  Rows come without a
    shuffle, so a stored table of spans can be read this way repeatedly.
    """
    dates = _calendar_list(run_dates)
    index = spans.sparkSession.createDataFrame(list(enumerate(dates)), f"i INT, {RUN_DATE} DATE")
    return (
        spans.withColumn("i", F.explode(F.sequence(F.col("i"), F.col("i_next") - 1)))
        .join(F.broadcast(index), "i")
        .select(
            RUN_DATE,
            CUSTOMER,
            F.datediff(F.col(RUN_DATE), F.col("latest")).cast("long").alias("recency"),
            "frequency",
            "monetary",
        )
    )


def calendar_metrics(
    orders: DataFrame, run_dates, config: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """``meta_created_at, id_customer, recency, frequency, monetary`` per run date.

    Equals ``customer_metrics`` run once per date and stacked, computed in
    one pass.  ``run_dates`` is an iterable of dates (or ``YYYY-MM-DD`` texts).
    """
    dates = _calendar_list(run_dates)
    return on_run_dates(calendar_spans(orders, dates, config), dates)


def orders_by_run_date(orders: DataFrame, run_dates, days: int = 720) -> DataFrame:
    """Each order row paired with every run date whose window holds it.

    Output: ``run_date`` then the order's columns unchanged; NULL dates pair
    with nothing and repeated rows stay repeated.  Uses the same day-to-index
    range table as ``calendar_metrics`` and a generator, not a range join.
    """
    spark = orders.sparkSession
    dates = _calendar_list(run_dates)
    cols = orders.columns
    if not dates:
        return orders.select(F.lit(None).cast("date").alias("run_date"), *cols).limit(0)
    ranges = day_ranges(spark, dates, days)
    index = spark.createDataFrame(list(enumerate(dates)), "i INT, run_date DATE")
    span = orders.where(
        F.col(ORDER_DATE).between(F.lit(shift(dates[0], -days)), F.lit(dates[-1]))
    )
    return (
        span.join(F.broadcast(ranges), F.col(ORDER_DATE) == F.col("day"))
        .select(*cols, F.explode(F.sequence("i_lo", "i_hi")).alias("i"))
        .join(F.broadcast(index), "i")
        .select("run_date", *cols)
    )
