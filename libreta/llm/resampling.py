"""Importance resampling: draw the documents whose words look most like a target collection's.

Words are runs of letters and digits (A-Z lower-cased; every character beyond ASCII is a letter) and
fall into ``BUCKETS`` buckets by their CRC-32. A bucket's gain is the logarithm of how much more
common it is in the target than in the documents, and a document's weight is the mean gain of its
words, in thousandths. Each document's score adds Gumbel noise to its weight, so the documents with
the highest scores are a random draw without replacement, in proportion to their importance.

The noise comes from a hash of the id and a seed, so a rerun draws the same documents.

Scores are ranked by a radix sort from the least significant digit on. One pass puts the rows in
order of one digit and keeps the former order within it: rows are counted for each block of
``BLOCK`` neighbours and each digit, running totals of these counts say where a block's rows with a
digit begin, and a row's place follows from its place in the block. So no task gets more than a
block of any digit, however many rows share it. Digits that all rows share take no pass.

Defined cases: null texts are empty. Documents without words have the weight 0 and, like all
others with fewer than ``least_words`` words, are never drawn. Repeated rows are drawn each on their own.
Rows without an id share one noise value and come last among equal scores.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from libreta.llm.batches import FOLD, LETTERS, bound_arrow_batches, find_words, slices, text_bytes
from libreta.llm.graphs import stored

BUCKETS = 10_000
DIGIT_BITS = 16
BLOCK = 4096
#: Longer words are hashed one by one, so that a huge one doesn't hold up the rest.
SHORT_WORD = 48


def _crc_steps() -> np.ndarray:
    """What each value of the lowest byte adds to a CRC-32 (reflected polynomial EDB88320)."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


CRC_STEPS = _crc_steps()


def crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of bytes, all spans a byte at a time."""
    length = np.minimum(ends - starts, SHORT_WORD + 1)
    order = np.argsort(-length, kind="stable")
    begin, falling = starts[order], -length[order]
    state = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    for k in range(SHORT_WORD):
        active = int(np.searchsorted(falling, -k, "left"))
        if not active:
            break
        byte = data[begin[:active] + k]
        state[:active] = CRC_STEPS[(state[:active] ^ byte) & 255] ^ state[:active] >> 8
    out = np.empty_like(state)
    out[order] = ~state
    for word in np.flatnonzero(length > SHORT_WORD):
        out[word] = zlib.crc32(data[starts[word]:ends[word]])
    return out


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word, and the first word of each text (one more than texts)."""
    data, offsets = text_bytes(texts)
    starts, ends, firsts = find_words(data, offsets, LETTERS)
    return (crc32(FOLD[data], starts, ends) % BUCKETS).astype(np.int64), firsts


def bucket_counts(df: DataFrame, text: str = "text") -> np.ndarray:
    """How many words of all texts fall into each bucket."""
    bound_arrow_batches(df.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                total += np.bincount(word_buckets(part)[0], minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    counted = df.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long")
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and the documents."""
    of_documents, of_target = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * of_documents / ((s + 1) * of_target)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def _weigh(gain: np.ndarray):
    """A function of texts: their number of words and the floored mean gain of these."""
    kind = pa.struct([("n", pa.int64()), ("weight", pa.int64())])

    @F.arrow_udf("struct<n:bigint,weight:bigint>")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for part in slices(batch):
                buckets, firsts = word_buckets(part)
                sums = np.concatenate([[0], np.cumsum(gain[buckets])])[firsts]
                counts.append(np.diff(firsts))
                weights.append(np.diff(sums) // np.maximum(counts[-1], 1))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.array(np.concatenate(weights))],
                                             fields=list(kind))

    return weigh


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from the first 32 bits of a hash of the seed and the id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2**32)))


def _one_pass(rows: DataFrame, key: str, shift: int) -> DataFrame:
    """The rows with their slots in order of one digit, and in the former order within it."""
    digit = F.shiftrightunsigned(key, shift).bitwiseAND((1 << DIGIT_BITS) - 1)
    dealt = rows.withColumn("digit", digit).withColumn("block", F.floor(F.col("slot") / BLOCK))
    counts = dealt.groupBy("digit", "block").agg(F.count("*").alias("n"))
    earlier = (Window.unboundedPreceding, -1)
    lower = counts.groupBy("digit").agg(F.sum("n").alias("n")).select(  # one row a digit
        "digit", F.coalesce(F.sum("n").over(Window.orderBy("digit").rowsBetween(*earlier)), F.lit(0)).alias("lower"))
    in_digit = F.sum("n").over(Window.partitionBy("digit").orderBy("block").rowsBetween(*earlier))
    begins = counts.withColumn("before", F.coalesce(in_digit, F.lit(0))).join(F.broadcast(lower), "digit").select(
        "digit", "block", (F.col("lower") + F.col("before")).alias("begin"))
    place = F.row_number().over(Window.partitionBy("digit", "block").orderBy("slot")) - 1
    return (dealt.withColumn("place", place).join(begins, ["digit", "block"])
            .withColumn("slot", F.col("begin") + F.col("place")).select(*rows.columns))


def radix_ranks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows with a ``rank`` from 1 on, in order of ``keys``, the first key counting most.

    Keys are 64-bit numbers without a sign. Rows with equal keys get ranks in no set order.
    """
    rows = stored(rows.withColumn("slot", F.monotonically_increasing_id()))
    bits = rows.agg(*(F.bit_or(k).bitwiseXOR(F.bit_and(k)).alias(k) for k in keys)).first()
    passes = 0
    for key in reversed(keys):
        varying = (bits[key] or 0) & (1 << 64) - 1
        shift = (varying & -varying).bit_length() - 1
        while varying and shift < varying.bit_length():
            rows, shift, passes = stored(_one_pass(rows, key, shift)), shift + DIGIT_BITS, passes + 1
    if not passes:  # all keys are equal, so any order will do
        rows = _one_pass(rows, keys[0], 0)
    return rows.withColumn("rank", F.col("slot") + 1).drop("slot")


def resample(documents: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text",
             target_text: str = "text", percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; ``rank`` is null for those not drawn.

    Draws ``percent`` percent of the documents with at least ``least_words`` words, the first rank
    having the highest score, and the smaller id of two equal scores.
    """
    gain = gains(bucket_counts(documents, text), bucket_counts(target, target_text))
    weighed = documents.select(F.col(doc_id).alias("doc_id"), _weigh(gain)(F.col(text)).alias("w"))
    scored = stored(weighed.select("doc_id", F.col("w.n").alias("n_features"), "w.weight",
                                   (F.col("w.weight") + noise(F.col("doc_id"), seed)).alias("score")))
    enough = F.col("n_features") >= least_words
    size = scored.where(enough).agg(F.count("*").alias("n"), F.max("score").alias("top")).first()
    by_id = F.coalesce(F.col("doc_id").cast("long").bitwiseXOR(F.lit(-2**63)), F.lit(-1))
    ranked = radix_ranks(scored.where(enough).withColumn("falling", F.lit(size.top or 0) - F.col("score"))
                         .withColumn("by_id", by_id), ["falling", "by_id"])
    drawn = F.when(F.col("rank") <= percent * size.n // 100, F.col("rank"))
    return ranked.withColumn("rank", drawn).drop("falling", "by_id").unionByName(
        scored.where(~enough).withColumn("rank", F.lit(None).cast("long")))
