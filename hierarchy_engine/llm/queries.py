"""The operators of this package applied to whole tables of a folder.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hierarchy_engine.llm import (
    decontamination,
    length_buckets,
    main_text,
    near_duplicates,
    nearest,
    packed_ids,
    periodic_runs,
    quality,
    repeated_passages,
    secret_scan,
    toxicity,
    vector_codes,
)
from hierarchy_engine.operators.answers import salted_join
from hierarchy_engine.workspace import materialize, scratch_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as a bit-packed token file, read it back and return a checksum per document."""
    path = scratch_dir(spark)
    packed_ids.write_token_file(_table(spark, tables_dir, "documents"), path, tokenizer_file(), end_id=2)
    return packed_ids.read_documents(spark, path)


def length_bucketed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training batches over all documents: sequences of up to 4,096 tokens in 16 buckets, 65,536 tokens a batch."""
    counts = length_buckets.token_counts(_table(spark, tables_dir, "documents"), tokenizer_file())
    return length_buckets.pack_by_length(counts, max_length=4096, n_buckets=16, token_budget=65536)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their 4-word shingles; the smallest id of a group is kept."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"), width=4, percent=80)


def benchmark_passages_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents repeat passages of the benchmark, with up to 5 % edits."""
    return decontamination.benchmark_passages(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts of the known forms, a digest of their spans, and all spans."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    names = F.array(*[F.lit(kind) for kind in secret_scan.KINDS])

    def of_kind(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        of_kind(0).alias("n_assign"),
        of_kind(1).alias("n_access"),
        of_kind(2).alias("n_hex"),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
        of_kind(3).alias("n_random"),
    )


def _held_out() -> Column:
    """A quarter of the documents, told by their id, is never trained on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from labelled documents outside the held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    model = quality.fit_quality_model(docs, _table(spark, tables_dir, "labels").where(~_held_out()))
    scored = quality.score_documents(docs, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without menus, adverts and other boilerplate."""
    return main_text.extract_main_text(_table(spark, tables_dir, "pages"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 embeddings with the highest inner product for every hundredth one."""
    return nearest.top_k_by_inner_product(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 or more words that occur earlier."""
    return repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents"), width=20)


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A four-byte code for every embedding, its error, and the errors of each label in total."""
    codes, entries = vector_codes.compress_vectors(_table(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, entries.reshape(-1).tolist())).encode()).hexdigest()
    # Rows without a label belong together, and joins never match nulls.
    group = {"_group": F.coalesce("label", F.lit(0)), "_unlabelled": F.col("label").isNull()}
    codes = materialize(codes.withColumns(group))
    totals = codes.groupBy(*group).agg(F.sum("error").alias("label_error"))
    return salted_join(codes, totals, list(group), ["vec_id"]).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: how many, the longest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs.collapse_periodic_runs(docs)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.array_join(lines, "").alias("lines"), "text").select(
        "doc_id",
        "n_runs",
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labelled documents outside the held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity_model(docs, _table(spark, tables_dir, "labels").where(~_held_out()))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
