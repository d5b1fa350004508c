"""The prefix trie against a brute-force one, on small chats made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from libreta.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, path string, depth int"


def _expected(chats):
    members, ends, kids, leaves, saved = defaultdict(list), defaultdict(list), Counter(), Counter(), Counter()
    for conv_id, turns in chats.items():
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for path in members:
        if path:
            kids[path[:-1]] += 1
    for path, who in members.items():
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(who) - 1) * len(path[-1][1].split()) if path else 0
            leaves[path[:depth]] += not kids[path]
    return sorted((min(who), len(path), min(members[path[:-1]]) if path else -1, len(who), kids[path], leaves[path], saved[path],
                   hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()) for path, who in members.items())


def _got(trie):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in trie.collect())


@pytest.mark.parametrize("shard", [3, 1000])
def test_equals_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD_PATHS", shard)
    monkeypatch.setattr(prefix_trie, "PACK", 4)
    rng = random.Random(shard)
    turns = [("user", "how are you"), ("user", "hello"), ("assistant", "fine thanks"), ("", ""), ("assistant", "fine  thanks a lot")]
    chats = {k: [rng.choice(turns) for _ in range(rng.randrange(1, 6))] for k in range(120)}
    chats |= {k: [turns[0]] * 3 for k in range(200, 260)} | {300: [turns[1]] * 150, 301: [turns[1]] * 149 + [turns[2]]}
    rows = [(c, k if k else None, role or None, text or None, "p", 0) for c, said in chats.items() for k, (role, text) in enumerate(said)]
    rows.append((None, 0, "user", "of no conversation", "p", 0))
    rng.shuffle(rows)
    trie = prefix_trie.prefix_trie(prefix_trie.gather(spark.createDataFrame(rows, SCHEMA)))
    assert _got(trie) == _expected(chats)


def test_conversations_without_turns_end_at_the_root(spark):
    kind = "conv_id long, steps array<struct<digest:string,words:int>>"
    trie = prefix_trie.prefix_trie(spark.createDataFrame([(4, []), (2, []), (9, [("d" * 32, 5)])], kind))
    assert _got(trie)[0] == (2, 0, -1, 3, 1, 1, 0, hashlib.sha256(b"2,4").hexdigest())
    assert prefix_trie.prefix_trie(spark.createDataFrame([], kind)).count() == 0
