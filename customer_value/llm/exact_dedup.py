"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table with one row per distinct text ever loaded,
bucketed and sorted by digest.  A load reduces its documents to digests,
anti-joins them with the index bucket by bucket, and appends the new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.llm.groups import join_groups
from customer_value.llm.tables import digest, keep, texts


class DigestIndex:
    """Digests of all texts loaded so far, with the document that stands for each.

    ``location`` is a folder on shared storage; a later session that opens
    the same folder, with the same number of buckets, goes on where this one
    stopped.  ``buckets`` should give files of some 100 MB at full size: one
    digest with its id takes about 45 bytes.
    """

    def __init__(self, spark: SparkSession, name: str, location: str, buckets: int):
        self.spark = spark
        self.name = name
        place = location.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{place}'"
        )

    def rows(self) -> DataFrame:
        """One row per distinct text: ``digest, keep_id``."""
        return self.spark.table(self.name)

    def load(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Add a load of documents; return ``(doc_id, digest)`` of each row.

        Texts the index doesn't hold yet are appended, each under the largest
        id that has it in this load.  Texts it holds keep their document, so
        loading the same rows again changes nothing.  A null text counts as
        empty, and a text whose ids are all null is held under a null id.
        """
        members = keep(
            texts(docs, id_col, text_col).select(
                F.col("doc_id").cast("long").alias("doc_id"), digest(F.col("text")).alias("digest")
            )
        )
        # stored, or the anti-join would move below the aggregate and shuffle every copy
        found = keep(members.groupBy("digest").agg(F.max("doc_id").alias("keep_id")))
        new = found.join(self.rows().hint("merge"), "digest", "left_anti")
        new.select("digest", "keep_id").write.insertInto(self.name)
        return members


def groups_of_equal_texts(members: DataFrame, index: DigestIndex) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``members`` is what loads returned.  ``group_size`` counts the rows of
    ``members`` with the same text.
    """
    sizes = members.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = keep(sizes.join(index.rows().hint("merge"), "digest"))
    return join_groups(members, groups, "digest", "group_size").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
