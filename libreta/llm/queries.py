"""Each corpus operator applied to a folder of Parquet tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from libreta.llm import (byte_bpe, decontaminate, language_model, minhash, neighbours, passages,
                         personal_data, quality, repeated_lines, resampling, toxicity)
from libreta.llm.labels import fold_of, in_fold

RANKS_FILE = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, from labels outside the held-out fifth."""
    documents = _table(spark, tables_dir, "documents")
    model = toxicity.fit(documents, _table(spark, tables_dir, "labels"))
    return (toxicity.score(documents, model, out="score")
            .select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), "is_toxic"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, from labels outside the held-out fifth."""
    documents = _table(spark, tables_dir, "documents")
    model = quality.fit(documents, _table(spark, tables_dir, "labels"))
    return (quality.score(documents, model, out="score")
            .select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


def token_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes decoded from them.

    ``ranks_path`` is the rank file, by default the one in the folder TOKENIZER_DIR names.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = byte_bpe.encode(_table(spark, tables_dir, "documents").select("doc_id", "text"),
                              ranks_path)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return byte_bpe.decode(encoded, ranks_path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the exact patterns' spans in every document, a digest of them, and all spans."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.detect(documents, personal_data.fit(documents))
    exact = F.filter("spans", lambda s: s["exact"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in personal_data.KINDS),
                        F.sha2(joined(exact).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document is in, and whether it stands for the group."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return minhash.near_duplicates(documents, words=4, percent=80).select(
        "doc_id", "n_shingles", "component_id", "kept")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    return neighbours.search(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, also with other numbers, names or units."""
    return decontaminate.find_leaks(_table(spark, tables_dir, "documents"),
                                    _table(spark, tables_dir, "benchmark"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of the rows outside one seventh."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold_of("doc_id", 7) == 2, F.lit(False))
    model, counts = language_model.fit(documents.where(~held_out))
    return language_model.score(documents, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when passages of 50 bytes stay in their first document only."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return passages.remove_repeats(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def lines_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when lines of 40 characters stay in the last of 5 or more documents only."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.coalesce("text", F.lit("")).cast("binary")
    return repeated_lines.remove_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(kept, 256).alias("kept_sha256"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's importance for the benchmark's word distribution, and a tenth of them drawn by it."""
    return resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
