"""The whole corpus pipeline on tables with nulls, repeated rows and repeated keys."""

from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from customer_value.llm import shingles
from tests.compare import data_dir


def test_pipeline_keeps_distinct_clean_documents(spark):
    folder = data_dir("odd")
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in pieces}
    docs = spark.read.parquet(f"{folder}/documents.parquet").where(F.col("doc_id").isin(kept)).collect()
    texts = {r.doc_id: r.text or "" for r in docs}
    assert len(kept) > 100 and kept == set(texts)

    sets = {i: set(shingles.shingle_hashes(t).tolist()) for i, t in texts.items()}
    holders = defaultdict(list)
    for i, found in sets.items():
        for shingle in found:
            holders[shingle].append(i)
    close = {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}
    assert not [p for p in close if 10 * len(sets[p[0]] & sets[p[1]]) >= 8 * len(sets[p[0]] | sets[p[1]])]

    items = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if r.text]
    assert not [i for i, t in texts.items() for item in items if item in t]

    sequences, parts = defaultdict(list), defaultdict(list)
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
        parts[r.doc_id].append((r.start, r.length))
    for places in [*sequences.values(), *parts.values()]:
        end = 0
        for start, length in sorted(set(places)):
            assert start == end
            end += length


def test_pipeline_of_empty_tables(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
