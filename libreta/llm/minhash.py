"""Near-duplicate documents: fast similarity sketches, banding, and exact verification.

A document's set holds the distinct runs of ``words`` words (A-Z lower-cased; words are
runs of anything but ASCII white space); a shorter document is one run. Two documents are
linked when their sets' Jaccard similarity reaches ``percent`` percent, and a group is
whatever links connect.

1. **Sketch.** Each of ``COORDINATES`` coordinates holds the least hash that fell into it.
   In each round every element falls into one bin, drawn by a hash; bins that are still
   empty wait for the next round, and in the second half of the rounds all elements fall
   into a fixed bin each round. So every coordinate fills, long documents need one round
   only, and the share of equal coordinates is concentrated around the similarity.
2. **Banding.** ``ROWS`` coordinates make one band key. Two sets at 80 percent miss all
   ``COORDINATES / ROWS`` bands with a probability of about 5e-8.
3. **Verification.** Within a band, each text is compared with two pivots instead of all
   others: the text with the most band mates, which is the original among edited copies, and
   one drawn by a hash that all bands share. Texts that verified links connect are one group.
   Then all texts that share a band but are still in different groups are compared with each
   other. So a group of many copies costs a few comparisons a copy, and no link that could
   join two groups is missed.

   A comparison first looks at the sizes and at four bits of each coordinate, which rules
   out sets further than five standard deviations from the wanted similarity. What is left
   is compared exactly, on the full sets.

Texts with the same word sequence are one text from the start. Texts go by 64-bit keys.

Defined cases: null texts and texts without words have an empty set and are linked with
nothing. Repeated rows get equal results. Rows without an id take part; a group without
any id has no component id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from libreta.llm.batches import bound_arrow_batches, hash_words, mix, slices
from libreta.llm.graphs import connected_components, stored

COORDINATES = 128
ROWS = 4


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of words of each text in order, and each text's first run."""
    hashes, firsts = hash_words(texts)
    counts = np.diff(firsts)
    runs = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    begins = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(texts)), runs)
    at = np.arange(begins[-1]) - begins[text] + firsts[text]
    ends = firsts[text + 1]
    out = np.full(len(at), 0x2545F4914F6CDD1D, np.uint64)
    padded = np.append(hashes, np.zeros(words, np.uint64))
    for k in range(words):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + np.where(at + k < ends, padded[at + k], 1 + k))
    return out, begins


def distinct_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sets of all texts: the number of each text, and its distinct hashes in order."""
    hashes, begins = shingles(texts, words)
    text = np.repeat(np.arange(len(texts)), np.diff(begins))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[fresh], hashes[fresh]


def similar(left: pa.Array, right: pa.Array, words: int, percent: int) -> np.ndarray:
    """Whether the two full sets of each pair of texts are similar enough."""
    a, b = distinct_shingles(left, words), distinct_shingles(right, words)
    pair, hashes = np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])
    order = np.lexsort((hashes, pair))
    same = (np.diff(pair[order]) == 0) & (np.diff(hashes[order]) == 0)
    common = np.bincount(pair[order][1:][same], minlength=len(left))
    return 100 * common >= percent * (np.bincount(pair, minlength=len(left)) - common)


def sketch(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One row of ``COORDINATES`` values for each non-empty set; repeats don't matter."""
    count = len(begins) - 1
    text = np.repeat(np.arange(count), np.diff(begins))
    out = np.full(count * COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for turn in range(2 * COORDINATES):
        drawn = mix(hashes + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        if turn < COORDINATES:
            place = (drawn % np.uint64(COORDINATES)).astype(np.int64)
        else:
            place = np.full(len(drawn), turn - COORDINATES)
        value = np.uint64(turn) << np.uint64(55) | drawn >> np.uint64(9)
        np.minimum.at(out, text * COORDINATES + place, value)
        open_texts = (out.reshape(count, COORDINATES) == np.iinfo(np.uint64).max).any(axis=1)
        left = open_texts[text]
        if not left.any():
            break
        hashes, text = hashes[left], text[left]
    return out.reshape(count, COORDINATES)


def bands(sketches: np.ndarray) -> np.ndarray:
    """One key for each run of ``ROWS`` coordinates; keys of different bands differ."""
    grid = sketches.reshape(len(sketches), COORDINATES // ROWS, ROWS)
    keys = np.broadcast_to(np.arange(1, grid.shape[1] + 1, dtype=np.uint64), grid.shape[:2])
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9FB21C651E98DF25) + grid[:, :, k])
    return keys.view(np.int64)


def digests(sketches: np.ndarray) -> np.ndarray:
    """Four bits of each coordinate, sixteen coordinates in a number."""
    bits = (sketches & np.uint64(15)).reshape(len(sketches), COORDINATES // 16, 16)
    return np.bitwise_or.reduce(bits << np.arange(0, 64, 4, dtype=np.uint64), axis=2).view(np.int64)


def _alike(left: str, right: str, percent: int) -> Column:
    """Whether two digests may belong to sets of the wanted similarity.

    Allows five standard deviations more differing coordinates than expected at ``percent``.
    """
    share = (1 - percent / 100) * 15 / 16
    most = COORDINATES * share + 5 * (COORDINATES * share * (1 - share)) ** 0.5

    def differing(a: Column, b: Column) -> Column:
        x = a.bitwiseXOR(b)
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseOR(
            F.shiftrightunsigned(x, 2)).bitwiseOR(F.shiftrightunsigned(x, 3))
        return F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))

    # a loop over the numbers: written out, the join's condition is too long for the JIT compiler
    return F.aggregate(F.zip_with(left, right, differing), F.lit(0), lambda total, n: total + n) <= most


def _signatures(words: int):
    """A function of texts: a key of the word sequence, the size of the set its band keys
    and its sketch's digest."""
    kind = pa.struct([("key", pa.int64()), ("n", pa.int64()), ("bands", pa.list_(pa.int64())),
                      ("digest", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<key:bigint,n:bigint,bands:array<bigint>,digest:array<bigint>>")
    def signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, names, full = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
            sketches = [np.zeros((0, COORDINATES), np.uint64)]
            for part in slices(batch):
                hashes, begins = shingles(part, words)
                filled = np.diff(begins) > 0
                text = np.repeat(np.arange(len(part)), np.diff(begins))
                name = np.zeros(len(part), np.uint64)
                if filled.any():
                    place = (np.arange(len(hashes)) - begins[text]).astype(np.uint64)
                    name[filled] = np.add.reduceat(mix(hashes ^ mix(place)), begins[:-1][filled])
                names.append(mix(name))
                sizes.append(np.bincount(distinct_shingles(part, words)[0], minlength=len(part)))
                sketches.append(sketch(hashes, np.append(begins[:-1][filled], begins[-1])))
                full.append(filled)
            grid, ends = np.concatenate(sketches), np.concatenate([[0], np.cumsum(np.concatenate(full))])

            def lists(values: np.ndarray) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array(ends * values.shape[1], pa.int32()),
                                                pa.array(values.ravel(), pa.int64()))

            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(names).view(np.int64)), pa.array(np.concatenate(sizes), pa.int64()),
                 lists(bands(grid)), lists(digests(grid))], fields=list(kind))

    return signatures


def _overlaps(words: int, percent: int):
    """A function of two texts' columns: whether their sets are similar enough."""

    @F.arrow_udf("boolean")
    def linked(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            found, begin = [np.zeros(0, bool)], 0
            for part in slices(left):
                end = begin + len(part)
                found.append(similar(part, right.slice(begin, len(part)), words, percent))
                begin = end
            yield pa.array(np.concatenate(found), pa.bool_())

    return linked


def _sets(words: int):
    """A function of texts: the distinct hashes of each full set."""

    @F.arrow_udf("array<bigint>")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, values = [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)]
            for part in slices(batch):
                text, hashes = distinct_shingles(part, words)
                sizes.append(np.bincount(text, minlength=len(part)))
                values.append(hashes)
            ends = np.cumsum(np.concatenate(sizes))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values).view(np.int64)))

    return sets


def _partners(rows: DataFrame, *more: str) -> DataFrame:
    """The rows as ``p``, to be met by band."""
    return rows.select(F.col("band").alias("p_band"), F.struct("text_key", "n", "digest", "bands", "group", *more).alias("p"))


def _may_link(percent: int) -> Column:
    """Whether sizes and sketches allow a link between a text and the text ``p`` of another group.

    True in the first band only that both share, so that each pair counts once. ``bands`` are sorted
    and hold at least all bands that a text shares.
    """
    return ((F.col("band") == F.col("p_band")) & (F.col("group") != F.col("p.group"))
            & (F.least("n", "p.n") * 100 >= F.greatest("n", "p.n") * percent)
            & _alike("digest", "p.digest", percent)
            & (F.get(F.array_intersect("bands", "p.bands"), F.lit(0)) == F.col("band")))


def _remaining_links(placed: DataFrame, bodies: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs of groups that a link joins, between texts that share a band.

    First each band keeps the texts only that have a possible partner there. These get their full sets, and the
    join that compares them gives links only. One text of each pair is outside the band's largest group,
    so that group isn't compared with itself.
    """
    mixed = stored(placed.groupBy("band", "group").agg(F.count("*").alias("size"))
                   .groupBy("band").agg(F.max(F.struct("size", "group")).alias("most"), F.count("*").alias("groups"))
                   .where("groups > 1").select("band", F.col("most.group").alias("largest")))
    spark = placed.sparkSession  # few bytes but many comparisons: small partitions stay apart
    tasks = 4 * max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    rows = placed.join(mixed, "band").repartition(tasks, "band")
    small, large = rows.where("group <> largest"), rows.where("group = largest")
    able = stored(small.join(_partners(rows), _may_link(percent), "left_semi").unionByName(
        large.join(_partners(small), _may_link(percent), "left_semi")))
    sets = stored(bodies.join(able.select("text_key").distinct(), "text_key")
                  .select("text_key", _sets(words)("text").alias("set")))
    full = able.join(sets, "text_key").repartition(tasks, "band")
    common = F.size(F.array_intersect("set", "p.set"))
    return full.where("group <> largest").join(
        _partners(full, "set", "largest"),
        _may_link(percent) & ((F.col("text_key") < F.col("p.text_key")) | (F.col("p.group") == F.col("p.largest")))
        & (common * (100 + percent) >= (F.col("n") + F.col("p.n")) * percent)
    ).select(F.col("group").alias("left"), F.col("p.group").alias("right")).distinct()


def _pivot_pairs(placed: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of a text and a pivot of one of its bands whose sizes and sketches allow a link."""
    def pivot(order: Column) -> Column:
        return F.min(F.struct(order.alias("o"), "text_key", "n", "digest"))

    pivots = placed.groupBy("band").agg(F.array(pivot(-F.col("mates")), pivot(F.xxhash64("text_key"))).alias("pivots"))
    pairs = placed.join(pivots, "band").withColumn("p", F.explode(F.array_distinct("pivots")))
    sizes = F.least("n", "p.n") * 100 >= F.greatest("n", "p.n") * percent
    return pairs.where((F.col("text_key") != F.col("p.text_key")) & sizes & _alike("digest", "p.digest", percent)).select(
        F.least("text_key", "p.text_key").alias("left"),
        F.greatest("text_key", "p.text_key").alias("right")).distinct()


def _regrouped(texts: DataFrame, links: DataFrame) -> DataFrame:
    """The texts with their groups joined along links between groups."""
    joined = connected_components(links).withColumnRenamed("node", "group")
    return stored(texts.join(joined, "group", "left")
                  .withColumn("group", F.coalesce("component", "group")).drop("component"))


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, text_key, component_key, raw`` of every row.

    ``component_id`` is the smallest id that links reach from the row; ``kept`` marks rows
    with that id. The keys name the row's text and the group's representative text, which
    tells rows apart that share an id. ``raw`` is the text's ``xxhash64``, which finds the row again.
    """
    bound_arrow_batches(df.sparkSession)
    rows = stored(df.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("raw"),
                            _signatures(words)(F.col(text)).alias("s"))
                  .select("doc_id", "raw", F.col("s.key").alias("text_key"), F.col("s.n").alias("n"),
                          "s.bands", "s.digest"))
    texts = stored(rows.where("n > 0").groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), F.min("raw").alias("raw"), F.first("n").alias("n"),
        F.first("bands").alias("bands"), F.first("digest").alias("digest")))
    spread = texts.select("text_key", F.explode("bands").alias("band"))
    members = stored(spread.withColumn("size", F.count("*").over(Window.partitionBy("band"))).where("size > 1"))
    shared = F.sort_array(F.collect_list("band")).alias("bands")
    involved = stored(members.groupBy("text_key").agg(F.sum("size").alias("mates"), shared)
                      .join(texts.select("text_key", "raw", "n", "digest"), "text_key"))
    bodies = stored(df.select(F.xxhash64(text).alias("raw"), F.col(text).alias("text"))
                    .join(involved.select("raw", "text_key"), "raw")
                    .dropDuplicates(["text_key"]).select("text_key", "text"))
    first = bodies.select(F.col("text_key").alias("left"), F.col("text").alias("a"))
    second = bodies.select(F.col("text_key").alias("right"), F.col("text").alias("b"))
    pairs = stored(_pivot_pairs(members.select("band", "text_key").join(involved, "text_key"), percent))
    found = (pairs.join(first, "left").join(second, "right")
             .where(_overlaps(words, percent)("a", "b")).select("left", "right"))
    groups = _regrouped(involved.withColumn("group", F.col("text_key")), found)
    placed = members.select("band", "text_key").join(groups, "text_key")
    groups = _regrouped(groups, _remaining_links(placed, bodies, words, percent))
    named = texts.select("text_key", "first_id").join(groups.select("text_key", "group"), "text_key", "left").withColumn(
        "group", F.coalesce("group", "text_key"))
    heads = stored(named.groupBy("group").agg(F.min(F.struct(
        F.coalesce("first_id", F.lit(2**63 - 1)).alias("o"), "text_key", "first_id")).alias("h")))
    labels = stored(named.join(heads, "group").select(
        "text_key", F.col("h.first_id").alias("component_id"), F.col("h.text_key").alias("component_key")))
    full = rows.where("n > 0").select("doc_id", "text_key", "n", "raw").join(labels, "text_key").select(
        "doc_id", "n", "component_id", "text_key", "component_key", "raw")
    empty = rows.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"),
                                       "text_key", F.col("text_key").alias("component_key"), "raw")
    return full.unionByName(empty).select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key", "component_key", "raw")
