"""Streaming queries: each drains what has landed and returns its output table.

Output and progress folders default to fresh folders under the checkpoint
root; pass ``work`` to resume an earlier run from its saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from customer_value.operators.runs import export_table_name
from customer_value.plans.jobs import EXPORT_SCHEMA
from customer_value.session import fresh_folder
from customer_value.sources.tables import read_table, stream_table
from customer_value.sources.typed import read_typed
from customer_value.streaming import status
from customer_value.streaming.export import ORDER_SOURCE_SCHEMA, run_export_stream


def _paths(spark: SparkSession, name: str, work: str | None, sink_name: str = "out") -> status.StreamPaths:
    root = (work or fresh_folder(spark, name)).rstrip("/")
    return status.StreamPaths(sink=f"{root}/{sink_name}", checkpoint=f"{root}/_progress")


def status_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Every message once, decoded, with unreadable payloads flagged."""
    paths = _paths(spark, "status_stream", work)
    pulls = stream_table(spark, tables_dir, "status_pulls", status.PULLS_SCHEMA)
    status.run_status_stream(spark, pulls, paths)
    return status.read_status_sink(spark, paths)


def run_verdict_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Run verdicts kept current from the message stream."""
    paths = _paths(spark, "run_verdict_stream", work)
    pulls = stream_table(spark, tables_dir, "status_pulls", status.PULLS_SCHEMA)
    status.run_success_stream(spark, pulls, paths)
    return status.current_verdicts(spark, read_table(spark, tables_dir, "run_requests"), paths)


def run_deadline_stream(
    spark: SparkSession, tables_dir: str, work: str | None = None, complete: bool = True
) -> DataFrame:
    """Per request: did its success message arrive within the deadline?

    Say ``complete=False`` while more data is to land: requests that the
    stream can't decide yet then have no verdict, so none is ever revised.
    """
    paths = _paths(spark, "run_deadline_stream", work)
    requests = stream_table(spark, tables_dir, "run_requests", status.REQUESTS_SCHEMA)
    pulls = stream_table(spark, tables_dir, "status_pulls", status.PULLS_SCHEMA)
    status.run_deadline_stream(spark, requests, pulls, paths)
    if not complete:
        return status.streamed_deadline_verdicts(spark, paths)
    return status.final_deadline_verdicts(
        spark, read_table(spark, tables_dir, "run_requests"), read_table(spark, tables_dir, "status_pulls"), paths
    )


def order_export_stream(
    spark: SparkSession, tables_dir: str, env: str = "prod", work: str | None = None
) -> DataFrame:
    """The order export run as a stream over the order files."""
    paths = _paths(spark, "order_export_stream", work, export_table_name(env))
    orders = stream_table(spark, tables_dir, "order_summary", ORDER_SOURCE_SCHEMA)
    run_export_stream(spark, orders, EXPORT_SCHEMA, paths)
    return read_typed(spark, paths.sink, EXPORT_SCHEMA)
