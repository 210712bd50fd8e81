"""Reading text tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.session import fresh_folder
from customer_value.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table as stored."""
    return read_table(spark, tables_dir, "documents")


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Just ``(doc_id, text)`` of a table; a null text reads as empty.

    Operators start here, so extra columns of the input, whatever their
    names, can't clash with the columns they add.
    """
    return docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


#: Removes a query's shuffle files when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: Folders that ``keep`` has made since the innermost ``removing_kept`` block began.
_KEPT: ContextVar[list[str] | None] = ContextVar("kept", default=None)


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back.

    Later reads neither repeat the work nor depend on an executor, so the
    shuffle files behind it go at once.
    """
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)


def keep(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored as a table in the shared checkpoint folder."""
    folder = fresh_folder(df.sparkSession, "kept")
    made = _KEPT.get()
    if made is not None:
        made.append(folder)
    return write_table(df, folder)


@contextmanager
def removing_kept(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``keep`` makes in this block when it ends.

    Write results inside the block: DataFrames that read from those tables
    can't be computed after it.
    """
    made: list[str] = []
    outer = _KEPT.set(made)
    try:
        yield
    finally:
        _KEPT.reset(outer)
        settings = spark._jsparkSession.sessionState().newHadoopConf()
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(settings).delete(path, True)


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in ``dropped``; null ids stay."""
    gone = dropped.select(F.col(dropped.columns[0]).alias("__dropped"))
    return docs.join(gone, docs[id_col] == gone["__dropped"], "left_anti")


def digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes as 32 bytes."""
    return F.unhex(F.sha2(text.cast("binary"), 256))
