"""Percentiles from merged sketches against exact ranks."""

import datetime as dt
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from customer_value.config import SNAPSHOT_SCHEMA_DDL
from customer_value.operators import sketches
from customer_value.plans import history
from tests.compare import data_dir


def test_merged_percentiles_are_close_in_rank(spark):
    folder = data_dir("sf0.01")
    stored = spark.read.parquet(f"{folder}/rfm_snapshots.parquet").collect()
    rows = history.span_percentiles(spark, folder).collect()
    spans = {(r.first_day, r.last_day) for r in rows}
    assert len(spans) == 4 and len(rows) == len(spans) * 2 * 5
    for r in rows:
        inside = [s[r.value_name] for s in stored if r.first_day <= s.meta_created_at <= r.last_day]
        values = sorted(float(v) for v in inside if v is not None)
        assert r.n_values == len(values)
        below, upto = bisect_left(values, r.value), bisect_right(values, r.value)
        assert below / len(values) - 0.01 <= r.percent / 100 <= upto / len(values) + 0.01


def test_a_date_stored_again_replaces_itself(spark, tmp_path):
    def snapshots(day, values):
        rows = [("A", v, 1, None, 1, 1, 1, dt.date(2022, 5, day)) for v in values]
        return spark.createDataFrame(rows, SNAPSHOT_SCHEMA_DDL)

    target = str(tmp_path / "sketches")
    spans = spark.createDataFrame([(dt.date(2022, 5, 1), dt.date(2022, 5, 31))], "first_day date, last_day date")
    assert sketches.span_percentiles(sketches.read_sketches(spark, target), spans, [50]).count() == 0
    sketches.store_sketches(snapshots(1, [1, 2, 3]).unionByName(snapshots(8, [100])), target)
    sketches.store_sketches(snapshots(8, [4, None, 5]), target)
    found = sketches.span_percentiles(sketches.read_sketches(spark, target), spans, [50, 100]).orderBy("percent")
    # no amount is known, so only recency has percentiles
    assert [(r.value_name, r.n_values, r.value) for r in found.collect()] == [("recency", 5, 3.0), ("recency", 5, 5.0)]
    dates = sketches.read_sketches(spark, target).select(F.col("meta_created_at")).distinct()
    assert dates.count() == 2
