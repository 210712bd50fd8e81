"""Schema-checked table writes and environment-routed publishing.

Appending to a Parquet folder does not check the schema, so ``write_typed``
compares column names and types itself before writing anything, and
reports the outcome as a boolean instead of raising.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from customer_value.config import RUN_DATE

#: The folders that hold a table's loads are named for this column.
LOAD = "load"

MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}


def existing_schema(spark: SparkSession, target: str) -> T.StructType | None:
    """Schema of the table stored at ``target``, without its loads' names, or None if there is none."""
    try:
        stored = spark.read.parquet(target).schema
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    return T.StructType([f for f in stored.fields if f.name != LOAD])


def same_columns(a: T.StructType, b: T.StructType) -> bool:
    """Same column names and types in the same order (nullability ignored)."""
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def write_typed(df: DataFrame, target: str, schema: T.StructType, if_exists: str = "append") -> bool:
    """Write ``df`` to ``target`` under the declared ``schema``.

    Returns False, writing nothing, when the batch or an existing target
    differs from the declared names or types, or when ``if_exists='fail'``
    and the target exists.  ``if_exists`` is 'append', 'replace' or 'fail'.
    """
    if if_exists not in MODES:
        raise ValueError(f"if_exists must be one of {sorted(MODES)}")
    if not same_columns(df.schema, schema):
        return False
    current = existing_schema(df.sparkSession, target)
    if current is not None:
        if if_exists == "fail" or not same_columns(current, schema):
            return False
    df.write.mode(MODES[if_exists]).parquet(target)
    return True


def append_load(df: DataFrame, target: str, schema: T.StructType, load: str) -> bool:
    """Append ``df`` as a load of its own, in the folder ``load=<name>`` of the table.

    A load that is repeated under its name replaces itself, so batch jobs and
    streams can share a table and retry.  Returns False, writing nothing, when
    the batch or the table differs from the declared schema.
    """
    current = existing_schema(df.sparkSession, target)
    if not same_columns(df.schema, schema) or (current is not None and not same_columns(current, schema)):
        return False
    df.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{LOAD}={load}")
    return True


def read_typed(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The declared columns of all rows in a table, whatever wrote them."""
    return spark.read.schema(schema).parquet(target).select(schema.fieldNames())


def schema_name(base: str, dataset: str) -> str:
    """``base`` for the main dataset, else ``base__dataset``."""
    return base if dataset == "main" else f"{base}__{dataset}"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    location: str,
    schema: str,
    table: str,
    labels: dict[str, str] | None = None,
    table_comment: str | None = None,
    column_comments: dict[str, str] | None = None,
) -> str:
    """Write ``df`` under ``location`` and register it as ``schema.table``.

    Labels become table properties named ``label.<key>``; the table and
    column descriptions are given by the caller.  Returns the table name.
    Raises ValueError for a name that isn't made of letters, digits and
    underscores: names become folders, and they may come from data.
    """
    if not all(re.fullmatch(r"\w+", name, re.ASCII) for name in (schema, table)):
        raise ValueError(f"{schema}.{table} is not a valid table name")
    path = f"{location.rstrip('/')}/{schema}.db/{table}"
    df.write.mode("overwrite").parquet(path)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION {_quote(location.rstrip('/') + '/' + schema + '.db')}"
    )
    name = f"`{schema}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    props = ", ".join(f"{_quote('label.' + k)} = {_quote(v)}" for k, v in (labels or {}).items())
    spark.sql(
        f"CREATE TABLE {name} USING parquet LOCATION {_quote(path)}"
        + (f" COMMENT {_quote(table_comment)}" if table_comment else "")
        + (f" TBLPROPERTIES ({props})" if props else "")
    )
    for column, comment in (column_comments or {}).items():
        spark.sql(f"ALTER TABLE {name} ALTER COLUMN `{column}` COMMENT {_quote(comment)}")
    return f"{schema}.{table}"


def publish_routed(
    spark: SparkSession,
    snapshots: DataFrame,
    runs: DataFrame,
    location: str,
    labels: dict[str, str] | None = None,
    table_comment: str | None = None,
    column_comments: dict[str, str] | None = None,
) -> list[str]:
    """Publish to every routed table the snapshots of the run dates requested for it.

    ``runs`` has ``snapshot_schema, export_table, run_date``; each pair of the
    first two names a table, and only those names reach the driver.  Labels
    and descriptions are attached to every table.  Raises ValueError, writing
    nothing, if schemas differ only by case and the session ignores case: one
    would replace the other.
    """
    names = runs.select("snapshot_schema", "export_table").dropna().distinct().collect()
    tables = sorted((r["snapshot_schema"], r["export_table"]) for r in names)
    folded = {(schema.lower(), table.lower()) for schema, table in tables}
    if len(folded) < len(tables) and spark.conf.get("spark.sql.caseSensitive") != "true":
        raise ValueError("schemas differ only by case; set spark.sql.caseSensitive to publish them")
    published = []
    for schema, table in tables:
        routed = (F.col("snapshot_schema") == schema) & (F.col("export_table") == table)
        dates = runs.where(routed).select(F.col("run_date").alias(RUN_DATE)).distinct()
        rows = snapshots.join(F.broadcast(dates), RUN_DATE, "left_semi").select(snapshots.columns)
        published.append(
            publish_table(spark, rows, location, schema, table, labels, table_comment, column_comments)
        )
    return published
