"""Reading stored tables by name, and resolving logical sources.

Tables are Parquet folders or files named ``<name>.parquet`` under a tables
folder.  A logical source ``(source_name, table_name)`` resolves through the
``source_tables`` registry to its stored table and the columns it must have.
Column checks happen on the schema alone, before any data is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

REGISTRY_TABLE = "source_tables"


class MissingTableError(LookupError):
    """A logical or stored table that does not exist."""


class MissingColumnError(LookupError):
    """A required column absent from a table."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Every row and column of a stored table, as stored.

    Nothing is filtered, deduplicated, trimmed or cast.
    """
    try:
        return spark.read.parquet(table_path(tables_dir, name))
    except AnalysisException as exc:
        raise MissingTableError(f"stored table {name!r} not found") from exc


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet files under a path, or no rows if nothing was written there yet.

    Any other failure is raised: taking it for an empty table would lose rows.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def require_columns(df: DataFrame, columns, table: str = "table") -> DataFrame:
    """Raise MissingColumnError naming the first required column ``df`` lacks."""
    present = set(df.columns)
    for c in columns:
        if c not in present:
            raise MissingColumnError(f"column {c!r} missing from {table!r}")
    return df


def read_columns(
    spark: SparkSession, tables_dir: str, name: str, columns
) -> DataFrame:
    """The named columns of a stored table, after checking that they exist."""
    df = read_table(spark, tables_dir, name)
    require_columns(df, columns, name)
    return df.select(*columns)


def resolve_source(
    spark: SparkSession, tables_dir: str, source_name: str, table_name: str
) -> tuple[str, list[str]]:
    """``(physical_name, required_columns)`` of a logical source table.

    The registry is a small fixed table keyed by source; at most one row
    matches, so only that row reaches the driver.
    """
    registry = read_table(spark, tables_dir, REGISTRY_TABLE)
    rows = (
        registry.where(
            (F.col("source_name") == F.lit(source_name))
            & (F.col("table_name") == F.lit(table_name))
        )
        .select("physical_name", "required_columns")
        .limit(2)
        .collect()
    )
    if not rows:
        raise MissingTableError(
            f"no registry entry for source {source_name!r}, table {table_name!r}"
        )
    if len(rows) > 1:
        raise MissingTableError(
            f"several registry entries for {source_name!r}.{table_name!r}"
        )
    return rows[0]["physical_name"], list(rows[0]["required_columns"] or [])


def read_source(
    spark: SparkSession, tables_dir: str, source_name: str, table_name: str
) -> DataFrame:
    """Scan a logical source: its required columns, in registry order.

    Fails with MissingTableError or MissingColumnError, naming the table or
    column, before any computation on the data.
    """
    physical, required = resolve_source(spark, tables_dir, source_name, table_name)
    df = read_table(spark, tables_dir, physical)
    require_columns(df, required, physical)
    return df.select(*required) if required else df


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """A stored table as a stream of its arriving files, with a declared schema.

    A table stored as a folder is streamed as that folder; a table stored as
    a single ``<name>.parquet`` file is streamed from the tables folder,
    filtered to that file name.
    """
    path = table_path(tables_dir, name)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if store.getFileStatus(place).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
