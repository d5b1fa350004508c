"""The trie of all conversations: turns that several conversations begin with are shared nodes.

Trained in one pass over the trie, a shared beginning costs its tokens only once, so the trie says how
many tokens packing by prefix saves and where conversations branch.

1. ``gather`` turns each conversation into its steps in order: a digest of each turn's role and text, and the
   turn's number of words. Texts go no further. Conversations with the same steps are counted as one path.
2. Splitters cut the sorted paths into shards of about ``SHARD_PATHS``. Only nodes that lie on a
   splitter's path can have members in several shards. These few nodes are the skeleton, and their trie
   is sent to all tasks.
3. Each task walks through its sorted shards, with the open nodes of one path in memory, and finishes
   every other node. For skeleton nodes it returns what the shard adds to them.
4. Sums over these parts give the skeleton's own counts, and sums along its paths those of the subtrees.

Defined cases: turns are ordered by ``turn``, null first, and equal ones by their digest. Null roles and texts are
empty. Turns without a conversation id belong to no conversation and are left out. An empty table has no
nodes, not even a root. All steps of a conversation have to fit into a task, at about 40 bytes each.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libreta.llm.graphs import stored

DIGEST = 32  # characters of a turn's digest
SHARD_PATHS = 5_000
#: Bounds of the skeleton, which all tasks hold: splitters, and the turns that count of each.
MOST_SHARDS = 4_096
SPLITTER_TURNS = 64
SAMPLED = 8  # paths looked at for each splitter
#: Ids of conversations that end in one node are packed by ranges of this many ids.
PACK = 4_096

COUNTS = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ending"]


def gather(turns: DataFrame) -> DataFrame:
    """``conv_id, steps``: each conversation's turns in order, as structs of ``digest`` and ``words``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    steps = F.sort_array(F.collect_list(F.struct("turn", digest.alias("digest"), words.alias("words"))))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(steps.alias("steps")).select(
        "conv_id", F.transform("steps", lambda s: F.struct(s["digest"].alias("digest"), s["words"].alias("words"))).alias("steps"))


def _steps(path: str) -> list[str]:
    return [path[k:k + DIGEST] for k in range(0, len(path), DIGEST)]


def splitters(paths: DataFrame) -> list[str]:
    """Beginnings of evenly spread paths, in order; shard k lies before splitter k."""
    shards = min(MOST_SHARDS, paths.count() // SHARD_PATHS + 1)
    if shards == 1:
        return []
    sample = sorted(r.path for r in paths.select(F.substring("path", 1, DIGEST * SPLITTER_TURNS).alias("path"))
                    .orderBy(F.xxhash64("path")).limit(SAMPLED * shards).collect())
    return sorted({sample[k * len(sample) // shards] for k in range(1, shards)})


def skeleton(cuts: list[str]) -> dict[tuple[int, str], int]:
    """The trie of the splitters' paths: the number of each node by its parent's and its turn; the root is 0."""
    nodes: dict[tuple[int, str], int] = {}
    for cut in cuts:
        at = 0
        for step in _steps(cut):
            at = nodes.setdefault((at, step), len(nodes) + 1)
    return nodes


@dataclass
class Node:
    """An open node of the path that a task is walking along."""

    depth: int
    step: str
    words: int
    core: int | None  # number in the skeleton
    n_convs: int = 0
    conv_id: int | None = None
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ending: int | None = None
    waiting: list[tuple] = field(default_factory=list)  # finished children, until this node's id is known

    def counts(self) -> tuple:
        return tuple(getattr(self, name) for name in COUNTS)

    def add(self, n: int, conv_id: int) -> None:
        self.n_convs += n
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)


SHARD_SCHEMA = ("conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ending long, "
                "parent_conv_id long, parent_core int, words long, line array<int>")
SHARD_TYPE = pa.schema([*((name, pa.int64()) for name in COUNTS), ("parent_conv_id", pa.int64()),
                        ("parent_core", pa.int32()), ("words", pa.int64()), ("line", pa.list_(pa.int32()))])


def _close(stack: list[Node]) -> Iterator[tuple]:
    """Take the deepest node off the stack and give the rows that are now complete."""
    node = stack.pop()
    above = stack[-1] if stack else None
    if above:
        above.add(node.n_convs, node.conv_id)
    if node.core is not None:
        line = [n.core for n in stack] + [node.core]
        yield *node.counts(), None, above.core if above else None, node.words, line
        return
    node.n_leaves = node.n_leaves or 1
    node.saved_tokens += (node.n_convs - 1) * node.words
    for row in node.waiting:
        yield *row, node.conv_id, None, None, None
    above.n_children += 1
    above.n_leaves += node.n_leaves
    above.saved_tokens += node.saved_tokens
    if above.core is None:
        above.waiting.append(node.counts())
    else:
        yield *node.counts(), None, above.core, None, None


def _walk(rows: Iterator[tuple], core: dict[tuple[int, str], int]) -> Iterator[tuple]:
    """Finished nodes and parts of skeleton nodes, from ``shard, path, words, n, conv_id`` in order."""
    stack, current = [], None
    for shard, path, words, n, conv_id in rows:
        if shard != current:
            while stack:
                yield from _close(stack)
            stack, current = [Node(0, "", 0, 0)], shard
        steps = _steps(path)
        shared = 0
        while shared < min(len(steps), len(stack) - 1) and stack[shared + 1].step == steps[shared]:
            shared += 1
        while len(stack) > shared + 1:
            yield from _close(stack)
        for depth in range(shared, len(steps)):
            above = stack[-1].core
            stack.append(Node(depth + 1, steps[depth], words[depth],
                              None if above is None else core.get((above, steps[depth]))))
        stack[-1].add(n, conv_id)
        stack[-1].ending = conv_id
    while stack:
        yield from _close(stack)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5_000) -> Iterator[pa.RecordBatch]:
    some: list[tuple] = []
    for row in rows:
        some.append(row)
        if len(some) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)
            some = []
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def trie_nodes(paths: DataFrame) -> DataFrame:
    """All nodes from ``path, words, n, conv_id``: each different path with its count and least id.

    ``ending`` is the smallest conversation that ends in the node.
    """
    cuts = splitters(paths)
    core = skeleton(cuts)

    @F.arrow_udf("int")
    def shard(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([bisect_right(cuts, path) for path in batch.to_pylist()], pa.int32())

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(_walk(_rows(batches), core), SHARD_TYPE)

    found = stored(paths.select(shard("path").alias("shard"), "path", "words", "n", "conv_id")
                   .repartition("shard").sortWithinPartitions("shard", "path").mapInArrow(finish, SHARD_SCHEMA))
    parts = found.where("line is not null").withColumn("core", F.element_at("line", -1))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    whole = parts.groupBy("core", "parent_core", "depth", "words", "line").agg(
        *sums, F.min("conv_id").alias("conv_id"), F.min("ending").alias("ending"))
    below = whole.groupBy(F.col("parent_core").alias("core")).agg(F.count("*").alias("inner"))
    own = stored(whole.join(below, "core", "left").withColumn("n_children", F.col("n_children") + F.coalesce("inner", F.lit(0)))
                 .withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
                 .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")))
    trees = own.select(F.explode("line").alias("core"), "n_leaves", "saved_tokens").groupBy("core").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    top = own.drop("n_leaves", "saved_tokens").join(trees, "core").select(*COUNTS, "parent_core")
    # the skeleton's size is bounded by the splitters
    names = F.broadcast(own.select(F.col("core").alias("parent_core"), F.col("conv_id").alias("core_conv_id")))
    rest = found.where("line is null").select(*COUNTS, "parent_core", "parent_conv_id")
    return rest.unionByName(top.withColumn("parent_conv_id", F.lit(None).cast("long"))).join(
        names, "parent_core", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "core_conv_id").alias("parent_conv_id"), *COUNTS[2:])


def ending_digests(conversations: DataFrame) -> DataFrame:
    """``ending, ends_sha256``: for the conversations of each ``path``, the smallest id and the SHA-256 of all ids.

    The ids are joined by commas in ascending order. They are hashed as they stream by, so a path
    of very many conversations takes no more memory than others.
    """
    packed = conversations.groupBy(F.md5(F.col("path").cast("binary")).alias("name"), F.floor(F.col("conv_id") / PACK).alias("pack")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
        F.min("conv_id").alias("least"))
    schema = pa.schema([("ending", pa.int64()), ("ends_sha256", pa.string())])

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        current, first, digest = None, None, None
        for name, _, ids, least in rows:
            if name == current:
                digest.update(b"," + ids.encode())
                continue
            if current is not None:
                yield first, digest.hexdigest()
            current, first, digest = name, least, hashlib.sha256(ids.encode())
        if current is not None:
            yield first, digest.hexdigest()

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(digests(_rows(batches)), schema)

    return packed.repartition("name").sortWithinPartitions("name", "pack").mapInArrow(
        stream, "ending long, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of ``conv_id, steps`` (see ``gather``), the root included.

    ``conv_id`` is the smallest conversation that begins with the node's turns, and with ``depth`` names the
    node; ``parent_conv_id`` names the node above. ``n_convs`` counts the conversations, ``n_children`` the
    nodes right below and ``n_leaves`` the childless nodes in the subtree. ``saved_tokens`` are the words that sharing saves in
    the subtree, and ``ends_sha256`` is a digest of the conversations that have no further turns.
    """
    paths = stored(conversations.select("conv_id", F.array_join("steps.digest", "").alias("path"),
                                        F.col("steps.words").alias("words")))
    distinct = stored(paths.groupBy("path").agg(F.first("words").alias("words"), F.count("*").alias("n"),
                                                F.min("conv_id").alias("conv_id")))
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return trie_nodes(distinct).join(ending_digests(paths), "ending", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", none).alias("ends_sha256"))
