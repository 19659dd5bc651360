"""Turn raw documents into training batches, in five stages.

Each stage reads what the one before it kept. ``run`` writes every stage's
result as Parquet in the shared folder and reads it again, so a failure costs
one stage at most::

    from corpus_pipeline import run
    batches = run(spark, "/data/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierarchy_engine.llm import decontamination, length_buckets, near_duplicates, quality, queries, secret_scan
from hierarchy_engine.llm.columns import unused_name
from hierarchy_engine.workspace import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier scores 0.7 or more."""
    model = quality.fit_quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality.good_documents(docs, model, least=0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its 5-word shingles.

    A document without an id is kept if its group has none with one.
    """
    row = unused_name(docs, "row")
    # Stored row numbers stand in for ids, which may be missing or repeated.
    rows = materialize(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col(row).alias("doc_id"), "text"))
    order = rows.select(F.col(row).alias("row"), F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), F.col(row).alias("row")).alias("place"))
    placed = groups.select(F.col("doc_id").alias("row"), "component_id").join(order, "row")
    kept = placed.groupBy("component_id").agg(F.min("place").alias("first")).select(F.col("first.row").alias(row))
    return rows.join(kept, row, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents without passages of the benchmark."""
    return decontamination.without_benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep every document, with a mark in place of each secret."""
    return secret_scan.redact(docs)


def batch_by_length(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign the token sequences of all documents to training batches of similar length."""
    counts = length_buckets.token_counts(docs, queries.tokenizer_file())
    return length_buckets.pack_by_length(counts, max_length=4096, n_buckets=16, token_budget=65536)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("length-bucketed batches", batch_by_length),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir`` and return the training batches."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
