"""Benchmark decontamination by template windows, in DataFrame functions only.

Numbers, names and units are replaced by typed placeholders, so a question that was reused
with other numbers or names has the same template as the original. Both sides are cut into
windows of ``WINDOW`` template words; equal windows meet in a hash join. A document leaks an
item when an occurrence of it holds at least ``least_share`` of the item's windows and the slots
agree: each value of the item always became the same value there, and different values stayed
different.

Windows belong to one occurrence when they lie equally far from their places in the item. Words
that were put in or left out shift the rest of a copy, so windows are also taken together when
they are shifted by nearly the same distance (``DRIFTS``), and once over the whole document.
One consistent occurrence is enough, whatever else the document holds.

The template of a window made mostly of placeholders says nothing, so such dense windows are equal
only with the same values. An item leaks by its share of all windows or of those that aren't dense:
the first finds copies of items full of numbers, the second finds them with other values. Items shorter than a
window are compared as a whole. The windows of the benchmark are broadcast when there are at
most ``BROADCAST_WINDOWS`` of them, and shuffled otherwise.

Defined cases: null and empty texts and items match nothing. Each row is judged by its own text,
so rows without an id or with a repeated one don't affect each other; repeated rows count once.
Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
BROADCAST_WINDOWS = 1_000_000
#: Widths, in words, of the overlapping ranges of shifts that count as one occurrence.
DRIFTS = (8, 64)
UNITS = "mm|cm|m|km|mg|g|kg|t|ml|l|s|min|h|mph|kmh|usd|eur|euros|dollars|percent|miles|feet|inches|hours|minutes|days|years"


def template_words(text: Column) -> Column:
    """Words with their slots marked: ``#name=...``, ``#num=...`` and ``#unit=...``.

    A name is a capitalised word that doesn't begin a sentence.
    """
    text = F.regexp_replace(text, r"(?<=[\p{Ll}\p{N},;] )(\p{Lu}\p{Ll}+)", "#name=$1")
    text = F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}\s#=]+", ""))
    text = F.regexp_replace(text, r"(?<!\S)(\p{N}+)", "#num=$1 ")
    text = F.regexp_replace(text, rf"(#num=\S+)\s+({UNITS})(?!\S)", "$1 #unit=$2")
    return F.filter(F.split(text, r"\s+"), lambda w: w != "")


def _windows(df: DataFrame, keys: list[str], text: str, sizes: list[int]) -> DataFrame:
    """``keys, at, window, slots, dense``: a hash of each template window and its slot values."""
    valued = df.select(*keys, template_words(F.col(text)).alias("valued"))
    marked = valued.select(*keys, "valued", F.exists("valued", lambda w: w.startswith("#")).alias("marked"))
    words = F.when(F.col("marked"), F.transform("valued", lambda w: F.when(
        w.startswith("#"), F.substring_index(w, "=", 1)).otherwise(w))).otherwise(F.col("valued"))
    ready = marked.select(*keys, "valued", "marked", words.alias("words"), F.size("valued").alias("n"))

    def cut(size: int) -> Column:
        def window(i: Column) -> Column:
            own = F.slice("words", i, size)
            slots = F.when(F.col("marked"), F.array_join(F.filter(
                F.slice("valued", i, size), lambda w: w.startswith("#")), " ")).otherwise("")
            return F.struct(i.alias("at"), F.xxhash64(own).alias("window"), slots.alias("slots"))
        return F.when(F.col("n") >= size, F.transform(F.sequence(F.lit(1), F.col("n") - size + 1), window))

    parts = [F.coalesce(cut(size), F.array().cast(
        "array<struct<at:int,window:bigint,slots:string>>")) for size in sizes]
    dense = F.when(F.col("w.slots") == "", False).otherwise(F.size(F.split("w.slots", " ")) > WINDOW // 2)
    window = F.when(F.col("dense"), F.xxhash64("w.window", "w.slots")).otherwise(F.col("w.window"))
    return (ready.select(*keys, F.explode(F.concat(*parts)).alias("w")).withColumn("dense", dense)
            .select(*keys, "w.at", window.alias("window"), "w.slots", "dense"))


def _counts(every: str, plain: str) -> list[Column]:
    """The number of different windows, and of those that aren't dense."""
    return [F.size(F.collect_set("window")).alias(every),
            F.size(F.collect_set(F.when(~F.col("dense"), F.col("window")))).alias(plain)]


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``item_id, at, window, slots, dense, windows, plain``: each item's windows, and how many
    there are in all and without the dense ones."""
    items = benchmark.where(F.col(text).isNotNull()).select(
        F.col(item_id).alias("item_id"), F.col(text).alias("text")).distinct()
    length = F.size(template_words(F.col("text")))
    short = [r.n for r in items.select(length.alias("n")).where(F.col("n").between(1, WINDOW - 1))
             .distinct().collect()]
    found = _windows(items.where(length >= WINDOW), ["item_id"], "text", [WINDOW])
    for size in sorted(short):
        found = found.unionByName(_windows(items.where(length == size), ["item_id"], "text", [size]))
    totals = found.groupBy("item_id").agg(*_counts("windows", "plain"))
    return found.join(totals, "item_id").withColumn("short", F.lit(",".join(map(str, sorted(short)))))


def _occurrences(shift: Column) -> Column:
    """Keys of the occurrences that a window of a text counts for; 0 is the whole document."""
    ranges = [(1, 0), *((width, start) for width in DRIFTS for start in (0, width // 2))]
    return F.array(F.lit(0).cast("long"), *(
        F.xxhash64(F.lit(width), F.lit(start), F.floor((shift + start) / width)) for width, start in ranges))


def find_leaks(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               least_share: float = 0.5) -> DataFrame:
    """``doc_id, item_id, matched, windows, changed, text_key``: the items that each document leaks.

    ``matched`` counts the windows of the fullest occurrence, and ``changed`` tells that its slots
    hold other values than in the benchmark. ``text_key`` is the text's ``xxhash64``, which tells rows
    with equal ids apart.
    """
    wanted = benchmark_windows(benchmark)
    head = wanted.agg(F.count("*").alias("n"), F.max("short").alias("short")).first()
    sizes = [WINDOW, *(int(x) for x in (head.short or "").split(",") if x)]
    wanted = wanted.select("item_id", "window", "windows", "plain", F.col("at").alias("item_at"), F.col("slots").alias("was"))
    if head.n <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    pairs = F.filter(F.arrays_zip(F.split("was", " ").alias("was"), F.split("slots", " ").alias("now")),
                     lambda p: p["was"] != "")
    hits = (_windows(rows, ["doc_id", "text_key"], "text", sizes).join(wanted, "window")
            .withColumn("occurrence", F.explode(_occurrences(F.col("at") - F.col("item_at"))))
            .groupBy("doc_id", "text_key", "item_id", "occurrence",
                     "window", "dense", "windows", "plain", "was", "slots").agg(F.count("*").alias("times"))
            .groupBy("doc_id", "text_key", "item_id", "occurrence").agg(
                *_counts("matched", "matched_plain"), F.max("windows").alias("windows"), F.max("plain").alias("plain"),
                F.array_distinct(F.flatten(F.collect_set(pairs))).alias("slots")))
    one_to_one = ((F.size(F.array_distinct(F.transform("slots", lambda p: p["was"]))) == F.size("slots"))
                  & (F.size(F.array_distinct(F.transform("slots", lambda p: p["now"]))) == F.size("slots")))
    same = ~F.exists("slots", lambda p: p["was"] != p["now"])
    enough = (F.col("matched") >= least_share * F.col("windows")) | (
        (F.col("plain") > 0) & (F.col("matched_plain") >= least_share * F.col("plain")))
    return (hits.where(enough & one_to_one)
            .groupBy("doc_id", "text_key", "item_id").agg(F.max(F.struct("matched", "windows", same.alias("same"))).alias("best"))
            .select("doc_id", "item_id", "best.matched", "best.windows", (~F.col("best.same")).alias("changed"),
                    "text_key"))


def remove_leaks(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows whose text leaks no benchmark item."""
    leaks = find_leaks(documents, benchmark, doc_id, text).select(
        F.col("doc_id").alias("_leaked_id"), F.col("text_key").alias("_leaked_text")).distinct()
    same = F.col(doc_id).eqNullSafe(F.col("_leaked_id")) & (F.xxhash64(text) == F.col("_leaked_text"))
    return documents.join(leaks, same, "left_anti")
