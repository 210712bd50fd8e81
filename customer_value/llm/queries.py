"""The text operators applied to whole stored tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.llm import (
    bpe,
    decontamination,
    exact_dedup,
    html_text,
    line_dedup,
    near_dedup,
    packing,
    pii,
    quality,
    secret_scan,
    token_counts,
    whitening,
)
from customer_value.llm.spans import count_of, listing
from customer_value.llm.tables import documents
from customer_value.llm.tokenizing import tokenizer_file
from customer_value.session import fresh_folder
from customer_value.sources.tables import read_table


def new_index(spark: SparkSession) -> exact_dedup.DigestIndex:
    """An empty digest index for one run, with as many buckets as shuffles have partitions."""
    folder = fresh_folder(spark, "digest_index")
    name = f"digest_index_{folder.rsplit('/', 1)[-1]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return exact_dedup.DigestIndex(spark, name, folder, buckets)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest id.

    The documents arrive in two loads, newest ids first, so the second load is
    held against the index that the first one left.
    """
    docs = documents(spark, tables_dir)
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = ((low or 0) + (high or 0)) // 2
    index = new_index(spark)
    newer = index.load(docs.where(F.col("doc_id") > middle))
    older = index.load(docs.where((F.col("doc_id") <= middle) | F.col("doc_id").isNull()))
    return exact_dedup.groups_of_equal_texts(newer.unionByName(older), index)


def _digested(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts by kind, the digest of the base spans and the list of all spans."""
    return found.select(
        "doc_id",
        *[count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(listing(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        listing(F.array_sort(F.concat("base", "extra"))).alias("spans"),
    )


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans."""
    return _digested(secret_scan.find_secrets(documents(spark, tables_dir)), secret_scan.KINDS)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    return _digested(pii.find_personal_data(documents(spark, tables_dir)), pii.KINDS)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens: one row per piece."""
    definition = tokenizer_file("word_bpe_49k.json")
    return packing.pack(documents(spark, tables_dir), definition, capacity=2048, end_id=0)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 1024 tokens."""
    counts = token_counts.count_tokens(
        documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 85 % alike."""
    return near_dedup.near_duplicates(documents(spark, tables_dir), percent=85)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and where."""
    return decontamination.contaminated(
        documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark")
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that an earlier document or line has."""
    return line_dedup.remove_repeated_lines(documents(spark, tables_dir))


def is_held_out(doc_id: Column) -> Column:
    """Documents that no classifier learns from: a quarter, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """A model of the quality labels outside the held-out quarter."""
    return quality.fit(docs, labels.where(~is_held_out(F.col("doc_id"))))


#: Documents with a lower score are taken for bad ones.
GOOD_QUALITY = 0.7


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, and whether it passes."""
    docs = documents(spark, tables_dir)
    model = quality_model(docs, read_table(spark, tables_dir, "labels"))
    return docs.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        quality.score_column(docs, model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    found = html_text.extract_text(read_table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its token ids and of what they decode to."""
    definition = tokenizer_file("word_bpe_49k.json")
    found = bpe.decode(bpe.encode(documents(spark, tables_dir), definition), definition)
    return found.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"), components=32)
