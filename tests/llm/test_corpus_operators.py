"""Corpus operators against brute-force versions, round trips and held-out labels, on small rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from libreta.llm import (byte_bpe, decontaminate, labels, language_model, minhash, neighbours, passages,
                         personal_data, quality, toxicity)
from libreta.llm.queries import RANKS_FILE

SCHEMA = "doc_id long, text string, lang string, score double, spans string, band int"
BASE = " ".join(f"word{k} tale" for k in range(60))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: nulls, empty and repeated rows, copies, and columns with clashing names."""
    near = BASE.replace("word30", "other")
    texts = [(1, BASE), (2, near), (3, BASE.upper()), (3, BASE.upper()), (4, None), (5, ""), (6, " \n\t"),
             (7, "short text"), (None, "no id at all"), (8, "x" * 30_000), (9, "é " * 9_000), (10, near + " end")]
    return spark.createDataFrame([(i, t, None, 0.5, "s", 1) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def test_bpe_round_trip_keeps_every_byte(docs, empty, ranks):
    out = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    assert out.where(same).count() == docs.count()
    assert byte_bpe.decode(byte_bpe.encode(empty, ranks), ranks).count() == 0


def test_bpe_pieces_give_the_ids_of_the_whole_text(ranks):
    tokenizer, rng = byte_bpe.encoding(byte_bpe.read_ranks(ranks)), random.Random(4)
    for _ in range(300):
        text = "".join(rng.choice(["a", "don't", " ", "  ", "\n", "12", "é", "...", "\t", "'s"]) for _ in range(80))
        assert list(byte_bpe.encode_text(text, tokenizer, 5)) == tokenizer.encode_ordinary(text)


def _components(rows, words, percent):
    def runs(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()

    sets, group = [runs(t) for _, t in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    return sorted(((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group)), key=str)


def test_near_duplicate_groups_match_brute_force(docs, empty):
    got = minhash.near_duplicates(docs).collect()
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == _components(rows, 5, 80)
    assert {r.doc_id for r in got if not r.kept} == {2, 3, 10}
    assert minhash.near_duplicates(empty).count() == 0


def test_bands_shared_by_many_texts_that_are_no_links(spark):
    shared = [f"common{k}" for k in range(150)]
    rng = random.Random(3)
    rows = [(k, " ".join(shared + [f"own{k}x{j}" for j in range(rng.choice([25, 38, 60]))])) for k in range(60)]
    rows += [(100 + k, f"{rows[k][1]} tail") for k in range(0, 60, 7)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == _components(rows, 5, 80)


def test_near_copies_leave_rows_that_share_their_id(spark):
    near = BASE.replace("word30", "other")
    rows = [(1, BASE), (None, near), (None, "a text of its own"), (None, None), (2, near + " end"), (2, "another text"),
            (3, ""), (4, "one more text"), (4, "one more text")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, table, "").collect()]
    assert sorted(kept, key=str) == sorted([rows[k] for k in (0, 2, 3, 5, 6, 7)], key=str)


def test_repeated_passages_match_brute_force(docs, empty):
    rows = [(r.doc_id if r.doc_id is not None else 2**63 - 1, (r.text or "").encode()) for r in docs.collect()]
    first = {}
    for i, raw in rows:
        for p in range(len(raw) - 49):
            first[raw[p:p + 50]] = min(i, first.get(raw[p:p + 50], i))
    expected = []
    for i, raw in rows:
        gone = np.zeros(len(raw), bool)
        for p in range(len(raw) - 49):
            if first[raw[p:p + 50]] < i:
                gone[p:p + 50] = True
        expected.append(np.frombuffer(raw, np.uint8)[~gone].tobytes())
    got = [bytes(r.kept) for r in passages.remove_repeats(docs, blocks=2).collect()]
    assert sorted(got) == sorted(expected)
    assert passages.remove_repeats(empty, blocks=1).count() == 0


def test_leaks_are_found_with_other_numbers_and_names(spark, docs, empty):
    question = "the train to town left with 12 km to go and then it lost 12 more before noon came"
    bench = spark.createDataFrame([(1, question), (2, None), (3, ""), (4, "seven short words")], "item_id long, text string")
    reused = question.replace("12", "35")
    mixed = question.replace("12", "35", 1)
    texts = spark.createDataFrame([(1, f"intro {question} outro"), (2, reused), (3, mixed), (4, None), (5, "clean"),
                                   (6, "with seven short words in it")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed for r in decontaminate.find_leaks(texts, bench).collect()}
    assert found == {(1, 1): False, (2, 1): True, (6, 4): False}
    assert {r.doc_id for r in decontaminate.remove_leaks(texts, bench).collect()} == {3, 4, 5}
    assert decontaminate.find_leaks(empty, bench).count() == 0
    assert decontaminate.remove_leaks(docs, bench).count() == docs.count()


def test_leaks_are_judged_per_occurrence(spark):
    twice = "Ana has 3 red apples in the big blue box. Ana has 5 red apples in the big blue box."
    once = ("a farmer sold 12 baskets of ripe plums at the market and then walked home along the river "
            "with 7 empty baskets on a cart that an old grey horse pulled up the hill")
    bench = spark.createDataFrame([(1, twice), (2, once)], "item_id long, text string")
    other = once.replace("12", "40").replace("7", "9")
    longer = once.replace("12", "31").replace("home", "slowly back home")
    texts = spark.createDataFrame([
        (1, twice), (2, f"{other}. {once}"), (3, f"{other}. {once.replace('12', '40')}"), (4, f"{other}. {longer}"),
        (5, once.replace("7", "12")), (None, other), (None, once)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.changed) for r in decontaminate.find_leaks(texts, bench).collect()}
    assert found == {(1, 1, False), (2, 2, False), (3, 2, True), (4, 2, True), (None, 2, True), (None, 2, False)}
    drifted = spark.createDataFrame([(1, f"{longer}. {longer.replace('31', '50')}")], "doc_id long, text string")
    assert [r.item_id for r in decontaminate.find_leaks(drifted, bench).collect()] == [2]


def test_leaks_leave_rows_that_share_their_id(spark):
    item = "an old miller carried eight heavy sacks across the frozen river before the bell rang twice"
    half = item.split()
    rows = [(None, item), (None, "a clean text without an id"), (None, None), (7, item), (7, "another text of the same id"),
            (8, " ".join(half[:9])), (8, " ".join(half[9:])), (9, item), (9, item)]
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontaminate.remove_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[k] for k in (1, 2, 4, 5, 6)], key=str)


def test_leaks_of_items_full_of_numbers(spark):
    row, dense = "2 4 6 8 10 12 next", "add 3 kg 4 kg 5 kg 6 kg and 7 kg 8 kg 9 kg"
    mixed = dense + " of flour to the bowl and stir it well until no dry lumps are left"
    bench = spark.createDataFrame([(1, row), (2, dense), (3, mixed)], "item_id long, text string")
    texts = spark.createDataFrame([
        (1, f"what comes after {row} please"), (2, row.replace("12", "13")), (3, f"first {dense}"),
        (4, mixed.replace("3", "30").replace("8", "80")), (5, "1 2 3 4 5 6 7 8 9 10 11 12")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed for r in decontaminate.find_leaks(texts, bench).collect()}
    assert found == {(1, 1): False, (3, 2): False, (4, 3): True}


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(0)
    grid = np.round(rng.normal(size=(600, 16)), 3)
    grid[100:140] = 5 * grid[100]  # equal vectors that are each other's nearest
    rows = [(k, v.tolist()) for k, v in enumerate(grid)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16),
                                                            (903, [None] * 16), (904, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.search(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 600, 20):
        scores = (grid * grid[q]).sum(1)
        best = [k for k in np.lexsort((np.arange(600), -scores)) if k != q][:10]
        hits += len(set(best) & set(got[q]))
    assert hits >= 0.9 * 10 * 30
    assert got[100] == list(range(101, 111)) and got[120] == list(range(100, 110))
    assert neighbours.search(table.limit(0), F.col("vec_id") % 20 == 0, k=10).count() == 0


def test_personal_data_patterns_and_model(spark, docs, empty):
    # made-up contact data
    text = "mail ann.b@mail.example.com or 10.0.0.256 or 10.0.0.7, card 4111 1111 1111 1111, call +1 (555) 555-0100."
    assert [s[0] for s in personal_data.pattern_spans(text)] == ["email", "ip", "card", "phone"]
    rng = random.Random(1)
    model = personal_data.train([f"call +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} now" for _ in range(60)])
    assert [s[0] for s in model.best("call 1 (321) 555-2222 now")] == ["phone"]
    table = spark.createDataFrame([(1, text), (2, None), (3, "nothing 7")], "doc_id long, text string")
    assert [r.text for r in personal_data.redact(table, model).orderBy("doc_id").collect()][1:] == [None, "nothing 7"]
    assert personal_data.detect(docs, model).count() == docs.count()
    assert personal_data.detect(empty, personal_data.fit(empty)).count() == 0


def test_language_model_is_normalised_and_beats_frequencies(spark, docs, empty):
    rng = random.Random(2)
    lines = [" ".join(rng.choice(("red fox", "blue sea", "old man")) for _ in range(30)) for _ in range(80)]
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    model, counts = language_model.fit(table)
    table_of = language_model.log_probabilities(language_model._pack(model.parameters))
    assert np.allclose((10.0 ** table_of[:500]).sum(1), 1, atol=1e-3)
    total = language_model.score(table, model, counts).agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]
    assert language_model.score(docs, model, counts).count() == docs.count()
    model, counts = language_model.fit(empty.select("text"))
    assert language_model.score(docs, model, counts).where("score is null").count() == 0


@pytest.mark.parametrize("operator, column, least", [(toxicity, "toxic", 0.8), (quality, "quality", 0.9)])
def test_classifiers_rank_held_out_documents(spark, tables_root, docs, empty, operator, column, least):
    folder = os.path.join(tables_root, "sf0.1")
    table, labels = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels"))
    model = operator.fit(table, labels)
    held_out = labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    rows = operator.score(table, model, out="p").join(held_out, "doc_id").select("p", column).collect()
    good, bad = (np.array([r.p for r in rows if r[column] == v]) for v in (1, 0))
    assert np.mean(good[:, None] > bad) >= least
    scored = operator.score(docs, model, out="score").collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    none = operator.fit(empty, labels.limit(0))
    assert operator.score(empty, none).count() == 0


def test_dropping_copies_shuffles_the_texts_once(spark, docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Exchange" not in plan.split("Join")[0]
    assert kept.where("doc_id = 3").count() == 0 and kept.where("doc_id is null").count() == 1


def test_every_labelled_text_is_learned_from(spark, monkeypatch):
    # made-up texts: each of 5000 words is in two texts of one label only, far more than one part holds
    rows = spark.range(20_000).selectExpr("id as doc_id", "concat('word', id % 10000) as text", "int(id % 2) as toxic")
    known = labels.known_labels(rows, "toxic")
    parts = labels.labelled_parts(rows, rows, "toxic", F.length)
    assert parts.count() == known.count() > 15_000
    sizes = [r["count"] for r in parts.where("part >= 0").groupBy("part").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 1.2 * labels.PART_ROWS
    seen = labels.add_up(parts, (2, 1), lambda batches: sum(
        np.bincount(b["label"].to_numpy(), minlength=2)[:, None] for b in batches) + np.zeros((2, 1)))
    assert seen.sum() == known.count() and seen[1, 0] == known.where("label = 1").count()
    monkeypatch.setattr(toxicity, "ROUNDS", 1)
    scores = toxicity.score(rows, toxicity.fit(rows, rows)).where("doc_id < 10000")
    caught = scores.where("(toxicity >= 0.5) = (toxic = 1)").count()
    assert caught > 9_000


def test_sketches_fill_every_coordinate():
    hashes, begins = minhash.shingles(pa.array(["one", "a b c d e f g", BASE]), 5)
    sketches = minhash.sketch(hashes, begins)
    assert sketches.shape == (3, minhash.COORDINATES) and (sketches < np.iinfo(np.uint64).max).all()
