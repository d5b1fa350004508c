"""Removal of lines that many documents share, such as menus, notices and licence text.

A line's key is the line without ASCII white space at its ends and with A-Z lower-cased. A key of
at least ``least_length`` characters that at least ``least_documents`` documents hold is frequent:
it stays in the last of these documents only (the one with the largest id), and every other
document loses all its lines with that key.

1. Lines are exploded, and their keys become two 64-bit hashes; texts are not shuffled for this.
2. Documents are counted for each key, once each, with sums made before the shuffle.
3. Frequent keys meet the lines again in a join. A key that holds a ten-thousandth of all lines
   would fill one task, but there are at most ten thousand of those, so they are broadcast.
4. Each text is put together again from the positions of the lines that stay.

Defined cases: a null or empty text is one empty line. Rows that share an id are one document; a
row without an id is the same document as other rows without an id and with the same text, and
comes before all documents with an id. Repeated rows get equal results.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from libreta.llm.graphs import stored

WHITE = " \t\n\v\f\r"
#: A key on more than this share of all lines is joined by broadcast; at most 1 / share keys are.
HOT_SHARE = 1e-4


def line_key(stripped: Column) -> Column:
    """A stripped line with A-Z in lower case and all other letters as they are."""
    plain = F.octet_length(stripped) == F.char_length(stripped)
    return F.when(plain, F.lower(stripped)).otherwise(F.translate(stripped, ascii_uppercase, ascii_lowercase))


def _split(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def long_lines(df: DataFrame, least_length: int) -> DataFrame:
    """``doc_id, text_key, at, h1, h2``: the key's hashes and the position of every long enough line."""
    lines = df.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(_split("text")).alias("at", "line"))
    stripped = lines.select("doc_id", "text_key", "at", F.btrim("line", F.lit(WHITE)).alias("line"))
    key = line_key(F.col("line"))
    return stripped.where(F.char_length("line") >= least_length).select(
        "doc_id", "text_key", "at", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))


def frequent_keys(lines: DataFrame, least_documents: int) -> DataFrame:
    """``h1, h2, documents, keeper``: keys in enough documents, and the document that keeps them."""
    unnamed = F.when(F.col("doc_id").isNull(), F.col("text_key"))
    once = lines.select("h1", "h2", "doc_id", unnamed.alias("unnamed")).distinct()
    return once.groupBy("h1", "h2").agg(
        F.count("*").alias("documents"), F.max(F.struct("doc_id", "unnamed")).alias("keeper")
    ).where(F.col("documents") >= least_documents)


def _lost(lines: DataFrame, frequent: DataFrame) -> DataFrame:
    """The lines with a frequent key outside the document that keeps it."""
    hot = F.col("documents") >= HOT_SHARE * lines.count()
    common = F.broadcast(frequent.where(hot).select("h1", "h2", F.col("keeper").alias("hot_keeper")))
    marked = lines.join(common, ["h1", "h2"], "left")
    found = marked.where("hot_keeper is not null").withColumnRenamed("hot_keeper", "keeper").unionByName(
        marked.where("hot_keeper is null").drop("hot_keeper").join(
            frequent.where(~hot).select("h1", "h2", "keeper"), ["h1", "h2"]))
    stays = F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")) & (
        F.col("doc_id").isNotNull() | (F.col("text_key") == F.col("keeper.unnamed")))
    return found.where(~stays)


def remove_repeated_lines(df: DataFrame, doc_id: str = "doc_id", text: str = "text", least_length: int = 40,
                          least_documents: int = 5) -> DataFrame:
    """The same rows with frequent lines taken out of ``text``, and ``n_lines, n_dropped`` added.

    ``n_lines`` counts a row's lines before the removal. Both replace columns of these names;
    all other columns stay. A text that loses nothing stays as it was, null included.
    """
    lines = stored(long_lines(df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), least_length))
    frequent = stored(frequent_keys(lines, least_documents))
    lost = stored(_lost(lines, frequent).groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("lost"))
                  .select(F.col("doc_id").alias("lost_id"), F.col("text_key").alias("lost_key"), "lost"))
    rows = df.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    met = rows.join(lost, F.col("doc_id").eqNullSafe(F.col("lost_id")) & (F.xxhash64("text") == F.col("lost_key")), "left")
    parts = met.select("row", "text", "lost", _split("text").alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "lost")
    rest = F.array_join(F.transform(kept, lambda at: F.get("lines", at)), "\n")
    added = {text: F.when(F.col("lost").isNull(), F.col("text")).otherwise(rest),
             "n_lines": F.size("lines").cast("long"),
             "n_dropped": F.coalesce(F.size("lost"), F.lit(0)).cast("long")}
    return parts.select(*(added.pop(c).alias(c) if c in added else F.col("row")[c].alias(c) for c in df.columns),
                        *(value.alias(name) for name, value in added.items()))
