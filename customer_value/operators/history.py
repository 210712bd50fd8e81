"""Reports and repairs over the snapshot history.

The history holds one row per customer and run date, but reruns of older
jobs left several NULL-customer rows per date.  Keys are
``(id_customer, meta_created_at)`` compared exactly, NULL equal to NULL.
Grouping by a key is bounded: one customer has at most one row per date
plus rerun leftovers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from customer_value.config import CUSTOMER, ORDER_DATE, RUN_DATE, SNAPSHOT_COLUMNS
from customer_value.operators.audits import checks_to_rows
from customer_value.operators.metrics import amount_column

SCORE_COLUMNS = ("r_score", "f_score", "m_score")
METRIC_COLUMNS = ("recency", "frequency", "monetary", *SCORE_COLUMNS)
VALUE_COLUMNS = tuple(c for c in SNAPSHOT_COLUMNS if c not in (CUSTOMER, RUN_DATE))


def score_distribution(history: DataFrame) -> DataFrame:
    """Rows per run date and score combination, every row counted."""
    return history.groupBy(RUN_DATE, "r_score", "f_score", "m_score").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def _single_row_scores(history: DataFrame, day) -> DataFrame:
    """Scores of customers holding exactly one row on ``day`` (NULL key excluded)."""
    return (
        history.where((F.col(RUN_DATE) == F.lit(day)) & F.col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.max("r_score").alias("r"),
            F.max("f_score").alias("f"),
            F.max("m_score").alias("m"),
        )
        .where(F.col("_n") == 1)
    )


def score_transitions(history: DataFrame, first_day, second_day) -> DataFrame:
    """How customers moved between score combinations from one date to another."""
    a = _single_row_scores(history, first_day).select(
        CUSTOMER, F.col("r").alias("from_r"), F.col("f").alias("from_f"), F.col("m").alias("from_m")
    )
    b = _single_row_scores(history, second_day).select(
        CUSTOMER, F.col("r").alias("to_r"), F.col("f").alias("to_f"), F.col("m").alias("to_m")
    )
    keys = ["from_r", "from_f", "from_m", "to_r", "to_f", "to_m"]
    return a.join(b, CUSTOMER).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_customers"))


def snapshot_as_of(history: DataFrame, day) -> DataFrame:
    """Each customer's latest snapshot on or before ``day``.

    A customer whose latest date holds several rows is left out; NULL keys
    never appear.  Two bounded aggregations, no join.
    """
    rows = history.where(F.col(CUSTOMER).isNotNull() & (F.col(RUN_DATE) <= F.lit(day)))
    per_date = rows.groupBy(CUSTOMER, RUN_DATE).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(*VALUE_COLUMNS)).alias("_row"),
    )
    latest = per_date.groupBy(CUSTOMER).agg(
        F.max_by(F.struct("_n", "_row", RUN_DATE), F.col(RUN_DATE)).alias("_s")
    )
    return latest.where(F.col("_s._n") == 1).select(
        CUSTOMER, *[F.col(f"_s._row.{c}").alias(c) for c in VALUE_COLUMNS],
        F.col(f"_s.{RUN_DATE}").alias(RUN_DATE),
    ).select(*SNAPSHOT_COLUMNS)


def snapshot_key_audit(history: DataFrame) -> DataFrame:
    """Keys held by more than one row, with their row and distinct-row counts."""
    return (
        history.groupBy(CUSTOMER, RUN_DATE)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(*SNAPSHOT_COLUMNS)).alias("n_distinct"),
        )
        .where(F.col("n_rows") > 1)
    )


SCORE_CHECKS = ("score_out_of_range", "recency_out_of_range", "f_score_mismatch", "null_key_scores")


def snapshot_score_check(history: DataFrame) -> DataFrame:
    """Rows failing each score rule that does not depend on cut points."""

    def out_of_range(c, lo, hi):
        return F.col(c).isNull() | (F.col(c) < lo) | (F.col(c) > hi)

    freq = F.col("frequency")
    expected_f = F.when(freq >= 5, 3).when(freq >= 2, 2).otherwise(1)
    counts = history.agg(
        F.count_if(
            out_of_range("r_score", 1, 3) | out_of_range("f_score", 1, 3) | out_of_range("m_score", 1, 3)
        ).alias("score_out_of_range"),
        F.count_if(out_of_range("recency", 0, 720)).alias("recency_out_of_range"),
        F.count_if(~F.col("f_score").eqNullSafe(expected_f)).alias("f_score_mismatch"),
        F.count_if(
            F.col(CUSTOMER).isNull()
            & ((F.col("f_score") != 1) | (F.col("m_score") != 1))
        ).alias("null_key_scores"),
    )
    return checks_to_rows(counts, SCORE_CHECKS)


def deduplicate_keys(history: DataFrame) -> DataFrame:
    """One row per key; a key with several rows keeps one of them whole.

    The kept row is the smallest by value, so reruns are deterministic.
    """
    return (
        history.groupBy(CUSTOMER, RUN_DATE)
        .agg(F.min(F.struct(*VALUE_COLUMNS)).alias("_row"))
        .select(CUSTOMER, *[F.col(f"_row.{c}").alias(c) for c in VALUE_COLUMNS], RUN_DATE)
        .select(*SNAPSHOT_COLUMNS)
    )


def compare_with_history(new: DataFrame, old: DataFrame, by_date: bool = True) -> DataFrame:
    """Per key: ``change`` (added, removed, same, changed) and ``old_rows``.

    ``new`` holds at most one row per key.  Keys match exactly with NULL
    equal to NULL; a key is 'same' only if every old row equals the new row
    in all six metric and score columns.
    """
    keys = [CUSTOMER, RUN_DATE] if by_date else [CUSTOMER]
    values = F.struct(*METRIC_COLUMNS)
    rows = old.select(*keys, values.alias("old")).unionByName(
        new.select(*keys, values.alias("new")), allowMissingColumns=True
    )
    per_key = rows.groupBy(*keys).agg(
        F.count("old").alias("old_rows"),
        F.min("old").alias("least"),
        F.max("old").alias("most"),
        F.max("new").alias("new"),
    )
    is_same = F.col("new").eqNullSafe(F.col("least")) & F.col("new").eqNullSafe(F.col("most"))
    change = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new").isNull(), "removed")
        .when(is_same, "same")
        .otherwise("changed")
    )
    return per_key.select(*keys, change.alias("change"), "old_rows")


def month_inventory(history: DataFrame) -> DataFrame:
    """Rows, snapshot dates and NULL-key rows per month partition.

    Counting per date first leaves one row per date to shuffle on.
    """
    per_date = history.groupBy(RUN_DATE).agg(
        F.count("*").alias("n_rows"), F.count_if(F.col(CUSTOMER).isNull()).alias("null_key_rows")
    )
    month = F.trunc(RUN_DATE, "month").alias("snapshot_month")
    return per_date.groupBy(month).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_dates"),
        F.sum("null_key_rows").alias("null_key_rows"),
    )


def score_periods(history: DataFrame) -> DataFrame:
    """Longest runs of successive snapshot dates with unchanged scores, per customer.

    A date without the customer ends a period.  NULL keys are left out, and so
    are customers whose scores on one date contradict each other.
    """
    dates = history.select(RUN_DATE).distinct()
    numbered = dates.withColumn("nth", F.row_number().over(Window.orderBy(RUN_DATE)))
    scores = F.struct(*SCORE_COLUMNS)
    per_date = (
        history.where(F.col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER, RUN_DATE)
        .agg(F.min(scores).alias("scores"), (F.min(scores) != F.max(scores)).alias("contradicts"))
        .withColumn("contradicts", F.max("contradicts").over(Window.partitionBy(CUSTOMER)))
        .where(~F.col("contradicts"))
    )
    # within a run, the date's number and the row's number grow together
    same_scores = Window.partitionBy(CUSTOMER, "scores").orderBy(RUN_DATE)
    return (
        per_date.join(numbered, RUN_DATE)
        .withColumn("period", F.col("nth") - F.row_number().over(same_scores))
        .groupBy(CUSTOMER, "scores", "period")
        .agg(
            F.min(RUN_DATE).alias("valid_from"),
            F.max(RUN_DATE).alias("valid_to"),
            F.count("*").alias("n_dates"),
        )
        .select(CUSTOMER, "valid_from", "valid_to", "scores.*", "n_dates")
    )


def segment_counts(reruns: DataFrame) -> DataFrame:
    """Customers per run date, rerun and score combination, as stored last.

    ``n_final`` counts those that no later rerun replaces.
    """
    stored = reruns.groupBy(CUSTOMER, RUN_DATE, "rerun").agg(
        F.max(F.struct("row_id", *SCORE_COLUMNS)).alias("last")
    )
    newest = F.max("last.row_id").over(Window.partitionBy(CUSTOMER, RUN_DATE))
    return (
        stored.select(RUN_DATE, "rerun", "last.*", newest.alias("newest"))
        .groupBy(RUN_DATE, "rerun", *SCORE_COLUMNS)
        .agg(
            F.count("*").alias("n_customers"),
            F.count_if(F.col("row_id") == F.col("newest")).alias("n_final"),
        )
    )


def returns_after_snapshots(history: DataFrame, orders: DataFrame, days: int) -> DataFrame:
    """Per run date and score combination, who ordered in the ``days`` after, and for how much.

    Orders are added up per customer and day before the join, so a customer
    with very many orders brings at most one row per day.
    """
    first, last = history.agg(F.min(RUN_DATE), F.max(F.date_add(RUN_DATE, days))).first()
    daily = (
        orders.where((F.col(ORDER_DATE) > F.lit(first)) & (F.col(ORDER_DATE) <= F.lit(last)))
        .groupBy(CUSTOMER, ORDER_DATE)
        .agg(F.sum(amount_column(orders)).alias("amount"))
    )
    segment = [RUN_DATE, *SCORE_COLUMNS]
    members = history.where(F.col(CUSTOMER).isNotNull()).select(CUSTOMER, *segment).distinct()
    later = (F.col(ORDER_DATE) > F.col(RUN_DATE)) & (F.col(ORDER_DATE) <= F.date_add(RUN_DATE, days))
    same_customer = members[CUSTOMER] == daily[CUSTOMER]
    return (
        members.join(daily, same_customer & later, "left")
        .groupBy(members[CUSTOMER], *segment)
        .agg(F.count(ORDER_DATE).alias("order_days"), F.sum("amount").alias("amount"))
        .groupBy(*segment)
        .agg(
            F.count("*").alias("n_customers"),
            F.count_if(F.col("order_days") > 0).alias("n_returned"),
            F.sum("amount").cast("decimal(28,2)").alias("later_amount"),
        )
    )


def changed_scores(stored: DataFrame, clean: DataFrame) -> DataFrame:
    """Customers whose scores differ between two snapshots of one date, or that one lacks."""
    scores = F.struct(*SCORE_COLUMNS)
    return (
        stored.select(CUSTOMER, scores.alias("stored"))
        .unionByName(clean.select(CUSTOMER, scores.alias("clean")), allowMissingColumns=True)
        .groupBy(CUSTOMER)
        .agg(F.max("stored").alias("stored"), F.max("clean").alias("clean"))
        .where(~F.col("stored").eqNullSafe(F.col("clean")))
        .select(CUSTOMER, "stored.*", *[F.col(f"clean.{c}").alias(f"clean_{c}") for c in SCORE_COLUMNS])
    )


def last_stored(reruns: DataFrame) -> DataFrame:
    """One snapshot per key: the one stored last, whichever rerun stored it, as it is."""
    return (
        reruns.groupBy(CUSTOMER, RUN_DATE)
        .agg(F.max_by(F.struct(*VALUE_COLUMNS), "row_id").alias("last"))
        .select(CUSTOMER, "last.*", RUN_DATE)
    )


def orders_with_scores(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Every order row with the scores its customer had on the latest date before it.

    A snapshot of the order's own day doesn't count.  Scores that contradict
    each other on that date are NULL.  The search runs over one row per
    customer and day, and its result is joined to the orders on both, so the
    orders of a very active customer spread over their days.
    """
    scores = F.struct(*SCORE_COLUMNS)
    days = (
        orders.select(CUSTOMER, F.col(ORDER_DATE).alias("day"))
        .unionByName(history.select(CUSTOMER, F.col(RUN_DATE).alias("day"), scores.alias("scores")), True)
        .where(F.col(CUSTOMER).isNotNull() & F.col("day").isNotNull())
        .groupBy(CUSTOMER, "day")
        .agg(F.min("scores").alias("least"), F.max("scores").alias("most"))
    )
    agreed = F.when(F.col("least") == F.col("most"), F.col("least")).alias("scores")
    snapshot = F.when(F.col("least").isNotNull(), F.struct(F.col("day").alias("snapshot_date"), agreed))
    before = Window.partitionBy(CUSTOMER).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select(
        F.col(CUSTOMER).alias("known_customer"), "day", F.last(snapshot, ignorenulls=True).over(before).alias("known")
    )
    same = (F.col(CUSTOMER) == F.col("known_customer")) & (F.col(ORDER_DATE) == F.col("day"))
    return orders.join(known, same, "left").select(*orders.columns, "known.snapshot_date", "known.scores.*")
