"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each is a function of the session, the
documents that are left and the folder of the stored tables; it returns the
next step's documents.  The last one returns where each document's pieces lie
in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.llm import decontamination, exact_dedup, near_dedup, packing, quality
from customer_value.llm.queries import GOOD_QUALITY, new_index, quality_model
from customer_value.llm.tables import documents, removing_kept, without, write_table
from customer_value.llm.tokenizing import tokenizer_file
from customer_value.session import fresh_folder
from customer_value.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = quality_model(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality.score_column(docs, model) >= GOOD_QUALITY)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    index = new_index(spark)
    members = index.load(docs)
    copies = exact_dedup.groups_of_equal_texts(members, index).where(~F.col("kept"))
    return without(docs, copies.select("doc_id"))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of texts at least 80 % alike: the one with the smallest id."""
    copies = near_dedup.near_duplicates(docs, percent=80).where(~F.col("kept"))
    return without(docs, copies.select("doc_id"))


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.contaminated(docs, read_table(spark, tables_dir, "benchmark"))
    return without(docs, leaks.select("doc_id").distinct())


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 2048 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("exact_copies", distinct_documents),
    ("near_copies", dissimilar_documents),
    ("benchmark_leaks", clean_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each to what the one before wrote.

    A stage's intermediate tables go once its result is written.
    """
    docs = documents(spark, tables_dir)
    folder = fresh_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        with removing_kept(spark):
            docs = write_table(stage(spark, docs, tables_dir), f"{folder}/{name}")
    return docs
