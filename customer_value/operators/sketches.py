"""Percentiles over any span of run dates from sketches stored per date.

A quantile sketch of one date's values is a few kilobytes, whatever the number
of customers, and sketches merge.  So a weekly run adds one row per date, and
percentiles over months or years never read the snapshots again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.config import RUN_DATE
from customer_value.sources.tables import read_if_present

#: Sketch size; ranks are off by less than half a percent of the values, nearly always.
SKETCH_SIZE = 800

VALUES = ("recency", "monetary")
SCHEMA = f"recency BINARY, monetary BINARY, {RUN_DATE} DATE"


def value_sketches(history: DataFrame) -> DataFrame:
    """One row per run date with a sketch of each value; null values don't count."""
    return history.groupBy(RUN_DATE).agg(
        *[F.kll_sketch_agg_double(F.col(v).cast("double"), SKETCH_SIZE).alias(v) for v in VALUES]
    )


def store_sketches(history: DataFrame, target: str) -> None:
    """Sketch all dates of ``history`` and store them; dates stored before are replaced."""
    (
        value_sketches(history.where(F.col(RUN_DATE).isNotNull()))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(RUN_DATE)
        .parquet(target)
    )


def read_sketches(spark: SparkSession, target: str) -> DataFrame:
    """The stored sketches, none if nothing was stored yet."""
    return read_if_present(spark, target, SCHEMA)


def span_percentiles(sketches: DataFrame, spans: DataFrame, percents: list[int]) -> DataFrame:
    """Percentiles of every value over each span of run dates.

    ``spans`` has ``first_day, last_day``, both included; spans may overlap.
    Returns ``first_day, last_day, value_name, n_values, percent, value``.
    A span without values has no rows.
    """
    inside = F.col(RUN_DATE).between(F.col("first_day"), F.col("last_day"))
    merged = (
        sketches.join(F.broadcast(spans.distinct()), inside)
        .groupBy("first_day", "last_day")
        .agg(*[F.kll_merge_agg_double(v).alias(v) for v in VALUES])
    )
    ranks = F.array(*[F.lit(p / 100) for p in percents])
    listed = F.array(*map(F.lit, percents))
    each = [
        merged.select("first_day", "last_day", F.lit(v).alias("value_name"), F.col(v).alias("sketch")) for v in VALUES
    ]
    return (
        reduce(DataFrame.unionByName, each)
        .withColumn("n_values", F.kll_sketch_get_n_double("sketch"))
        .where("n_values > 0")
        .withColumn("found", F.explode(F.arrays_zip(
            listed.alias("percent"), F.kll_sketch_get_quantile_double("sketch", ranks).alias("value")
        )))
        .select("first_day", "last_day", "value_name", "n_values", "found.percent", "found.value")
    )
