"""The order export as a continuous stream over landing order files.

Each arriving row is projected to the export's declared schema and
appended exactly once: every micro-batch is a load of its own, named for the
stream and the batch, and one that is replayed after a stop replaces itself.
Batch exports can add to the same table.  The target schema is checked
before every write.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from customer_value.sources.typed import append_load, existing_schema, same_columns
from customer_value.streaming.status import StreamPaths, _run

ORDER_SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("order_nr", T.StringType()),
        T.StructField("id_customer", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("sales_ar", T.DecimalType(18, 2)),
        T.StructField("sales_br", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


class TargetSchemaError(ValueError):
    """The export target holds other columns or types than declared."""


def export_projection(orders: DataFrame, schema: T.StructType) -> DataFrame:
    return orders.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def run_export_stream(
    spark: SparkSession,
    orders: DataFrame,
    schema: T.StructType,
    paths: StreamPaths,
    available_now: bool = True,
):
    """Append the projection of every arriving order row to ``paths.sink``.

    Returns the running query when ``available_now`` is False; otherwise
    drains the files that have landed and returns None.
    """
    current = existing_schema(spark, paths.sink)
    if current is not None and not same_columns(current, schema):
        raise TargetSchemaError(f"export target {paths.sink!r} has another schema")
    stream = hashlib.sha256(paths.checkpoint.encode()).hexdigest()[:16]

    def append(batch: DataFrame, batch_id: int) -> None:
        if not append_load(batch, paths.sink, schema, f"{stream}-{batch_id}"):
            raise TargetSchemaError(f"export target {paths.sink!r} has another schema")

    writer = (
        export_projection(orders, schema)
        .writeStream.foreachBatch(append)
        .option("checkpointLocation", paths.checkpoint)
    )
    if available_now:
        _run(writer.trigger(availableNow=True).start())
        return None
    return writer.start()


def order_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Order files landing in ``folder``, read with the declared source schema."""
    reader = spark.readStream.schema(ORDER_SOURCE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)
