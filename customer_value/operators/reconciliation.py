"""Compare what export runs wrote with the rows their source held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from customer_value.operators.scoring import materialize


def rows_loaded_by(orders: DataFrame, instants: DataFrame) -> DataFrame:
    """``started_at, source_rows``: order rows loaded at or before each distinct instant.

    A running count over all rows would need one task, and a bulk load may
    put most rows into one hour or minute.  So the distinct load times are
    dealt into ranges of about equal size; rows are counted within each range,
    and only the ranges' totals are added up in order.
    """
    loads = orders.where("loaded_at IS NOT NULL").groupBy(F.col("loaded_at").alias("at")).agg(F.count("*").alias("n"))
    starts = instants.select(F.col("started_at").alias("at")).dropna().distinct()
    marks = loads.withColumn("is_start", F.lit(False)).unionByName(
        starts.select("at", F.lit(0).cast("long").alias("n"), F.lit(True).alias("is_start"))
    )
    dealt = materialize(marks.repartitionByRange("at").withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        dealt.groupBy("part")
        .agg(F.sum("n").alias("total"))
        .select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    )
    within = F.sum("n").over(Window.partitionBy("part").orderBy("at"))
    counted = dealt.withColumn("within", within).where("is_start")
    return counted.join(F.broadcast(before), "part").select(
        F.col("at").alias("started_at"), (F.col("before") + F.col("within")).alias("source_rows")
    )


def reconcile_exports(files: DataFrame, orders: DataFrame) -> DataFrame:
    """Per export run, the rows appended against the rows in the source."""
    runs = (
        files.dropDuplicates(["file_id"])
        .groupBy("export_table", "started_at")
        .agg(
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("appended_rows"),
            F.count_if(F.col("n_rows").isNull()).alias("uncommitted_files"),
        )
    )
    missing = F.col("source_rows") - F.col("appended_rows")
    outcome = F.when(missing > 0, "partial").when(missing == 0, "complete").otherwise("surplus")
    return runs.join(rows_loaded_by(orders, files), "started_at").select(
        "export_table", "started_at", "source_rows", "appended_rows", "uncommitted_files", outcome.alias("outcome")
    )
