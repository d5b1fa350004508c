"""From raw documents to token ids: the stages of a training corpus, in order.

``run(spark, tables_dir)`` reads ``documents`` and passes it through ``STAGES``. Each stage takes
the rows that the one before it kept, is written as Parquet to the shared checkpoint folder and
read back. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from libreta.llm import byte_bpe, decontaminate, minhash, personal_data, toxicity
from libreta.llm.queries import RANKS_FILE
from libreta.session import checkpoint_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the toxicity classifier doesn't reject by their language's threshold."""
    model = toxicity.fit(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model, out="_score", decision="_toxic").where("not _toxic").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Rows are told apart by id and text, so rows without an id or with a repeated one are judged
    each on its own. Documents without words are no copies of each other.
    """
    groups = minhash.near_duplicates(docs, words=5, percent=80)
    wordless = F.when(F.col("n_shingles") == 0, F.struct("doc_id", "raw"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "raw")
    first = groups.groupBy("component_key", wordless.alias("wordless")).agg(F.min(order).alias("first")).select(
        F.xxhash64("first.doc_id", "first.raw").alias("_row"))
    # one key for the join and for repeated rows, so that the texts are shuffled once
    kept = docs.withColumn("_row", F.xxhash64("doc_id", F.xxhash64("text"))).join(first.hint("merge"), "_row", "left_semi")
    return kept.dropDuplicates(["_row", "doc_id", "text"]).drop("_row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return decontaminate.remove_leaks(docs, _table(spark, tables_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    clean = personal_data.redact(docs, personal_data.fit(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids, and whether they decode to the text's exact bytes."""
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks_path), ranks_path)
    same = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return decoded.withColumn("n_tokens", F.size("token_ids")).withColumn("exact", same).drop("decoded", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one wrote."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = _table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
