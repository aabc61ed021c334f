"""Operators on documents, each against a plain restatement over small made-up texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedwright.llm import (
    chat, decontamination, fingerprints, language_model, packing, quality, sharding, toxicity, urls,
)

SCHEMA = "doc_id long, text string, hash string, part int"  # the last two clash with names that jobs may use inside


def words_of(text):
    return (text or "").encode().lower().split()


def grams_of(text, n):
    w = words_of(text)
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else ({tuple(w)} if w else set())


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with near copies, exact copies, odd rows and one very long text."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(300)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    out = [prose(draw.randint(1, 120)) for _ in range(60)]
    for i in range(12):
        w = out[i * 3].split()
        w[draw.randrange(len(w))] = "Changed"
        out.append(" ".join(w))
    out += [None, "", " \t\n", "one", "One", "één É word", "x" * 5000, prose(30_000), out[4], out[4], "a\x1cb c d"]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "h", 1) for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_estimate_resemblance_and_merge(docs, texts, spark):
    rows = docs.select("doc_id", "text", fingerprints.sketch(F.col("text")).alias("sketch")).cache()
    kept = {r.doc_id: r.sketch for r in rows.collect()}
    assert kept[4] == kept[81] and kept[72] == [] and len(kept[79]) == fingerprints.KEPT
    one, two = rows.alias("one"), rows.alias("two")
    pairs = one.join(two, F.expr("one.doc_id < two.doc_id and two.doc_id < 72")).select(
        F.col("one.doc_id").alias("a"), F.col("two.doc_id").alias("b"),
        fingerprints.resemblance(F.col("one.sketch"), F.col("two.sketch")).alias("near"))
    for r in pairs.collect():
        x, y = grams_of(texts[r.a], 5), grams_of(texts[r.b], 5)
        assert abs(r.near - (len(x & y) / len(x | y) if x | y else 1)) < 0.15
    whole = fingerprints.merge_sketches(rows.withColumn("all", F.lit(1)), ["all"]).first()["sketch"]
    assert whole == sorted({h for s in kept.values() for h in s})[: fingerprints.KEPT]


def test_language_model_counts_like_a_plain_count(docs, texts):
    learn = F.pmod(F.col("doc_id"), F.lit(3)) != 0
    got = {r.doc_id: r for r in language_model.score_documents(docs, learn).collect()}
    tokens = {i: [*words_of(t), None] for i, t in texts.items()}
    count = Counter(w for i, own in tokens.items() if i % 3 for w in own)
    total = sum(count.values())
    for i, own in tokens.items():
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in count for w in own), total)
        assert abs(got[i].base_score - base) < 1e-6 * len(own) and got[i].score < 0
    held = [i for i in texts if i % 3 == 0]
    assert sum(got[i].score for i in held) > sum(got[i].base_score for i in held)


def test_language_model_learns_alike_however_documents_are_split(docs):
    one, many = (
        {r.doc_id: r.score for r in language_model.score_documents(docs.repartition(n, "doc_id"), F.lit(True)).collect()} for n in (1, 24)
    )
    assert one.keys() == many.keys() and all(math.isclose(one[i], many[i], rel_tol=1e-9) for i in one)


def test_decontamination_finds_every_window(spark, docs, texts):
    items = {"1": " ".join(texts[7].split()[:14]), "2": "ONE!", "3": None, "4": " ".join(texts[79].split()[100:130])}
    bench = spark.createDataFrame(list(items.items()), "item_id string, text string")
    split = lambda t: "".join(c if c.isascii() and c.isalnum() or not c.isascii() else " " for c in (t or "")).encode().lower().split()
    windows = defaultdict(set)
    for k, t in items.items():
        w = split(t)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[i : i + n])].add(k)
    for part_bytes in (1 << 20, 40):
        got = {r.doc_id: r for r in decontamination.benchmark_hits(docs, bench, part_bytes=part_bytes).collect()}
        for i, t in texts.items():
            w, hit, found = split(t), set(), set()
            for n in {len(x) for x in windows}:
                for j in range(len(w) - n + 1):
                    if tuple(w[j : j + n]) in windows:
                        hit |= set(range(j, j + n))
                        found |= windows[tuple(w[j : j + n])]
            assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(w), len(hit), sorted(found))
        clean = {r.doc_id for r in decontamination.without_benchmark(docs, bench, part_bytes=part_bytes).collect()}
        assert clean == {i for i, r in got.items() if not r.n_hit}


def test_short_item_within_a_longer_passage_counts_once(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k l c d e")], "doc_id long, text string")
    short, long = ("short", "c d e"), ("long", "a b c d e f g h i j")
    for items in ([short, long], [long, short]):
        bench = spark.createDataFrame(items, "item_id string, text string").coalesce(1)
        for part_bytes in (1 << 20, 8):
            r = decontamination.benchmark_hits(docs, bench, part_bytes=part_bytes).first()
            assert ([tuple(s) for s in r.spans], r.n_hit, r["items"]) == ([(0, 10), (12, 15)], 13, ["long", "short"])


def test_packing_keeps_all_ids_in_place(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = {(r.doc_id, r.piece): r for r in packing.token_pieces(docs, path, 256).collect()}
    for i, t in texts.items():
        own = [np.frombuffer(pieces[i, k].ids, dtype="<u4") for k in range(sum(d == i for d, _ in pieces))]
        assert np.concatenate(own).tolist() == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
    filled = defaultdict(list)
    for r in packing.pack_documents(docs, path, 256).collect():
        assert r.ids_crc32 == zlib.crc32(pieces[r.doc_id, r.piece].ids)
        filled[r.sequence_id].append((r.offset, r.length))
    for own in filled.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 256
    assert len(filled) <= 1 + 1.02 * sum(r.length for r in pieces.values()) / 256


def test_shards_grow_only_into_the_new_one(docs, texts):
    rows = sharding.shard_documents(docs, 5).collect()
    assert len(rows) == len(texts) and all(r.grown_shard in (r.shard, 5) for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    moved = sharding.jump_hash(np.arange(30_000), 9) != sharding.jump_hash(np.arange(30_000), 8)
    assert abs(moved.mean() - 1 / 9) < 0.01


def test_classifiers_learn_from_part_of_the_labels(spark, sf_dir):
    for job, label, least in ((quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.9)):
        scored = job(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id").filter("held_out")
        assert scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_classifiers_without_labels_and_odd_texts(spark, docs, texts):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scores = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    assert len(scores) == len(texts) and all(0 <= r.score <= 1 for r in scores)
    assert all(r.toxic < 0.5 for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect())


def test_layouts_become_the_same_turns_and_read_back(spark):
    # Made-up chats in several layouts, with texts that imitate control strings.
    tricky = r"\l <turn user> </turn> \\s >"
    rows = spark.createDataFrame(
        [(1, [("user", tricky), ("assistant", "A")], None, None, None, "x"), (2, None, tricky, None, "A", None),
         (3, None, "I", "more", "A", None), (4, None, None, None, None, "only an extra column"), (5, [], None, None, None, None)],
        "conv_id long, messages array<struct<role:string,content:string>>, instruction string, input string, output string, extra string")
    got = {r.conv_id: r for r in chat.with_format(chat.canonical_turns(rows)).withColumn("back", chat.read_turns(F.col("formatted")))
           .withColumn("learned", chat.learned_text(F.col("segments"))).collect()}
    assert [tuple(t) for t in got[1].back] == [tuple(t) for t in got[2].back] == [("user", tricky), ("assistant", "A")]
    assert got[3].layout == "instruction" and got[3].turns[0].text == "I\n\nmore" and got[3].learned == "A"
    assert got[4].layout is None and got[4].turns is None and got[5].back == []


def test_urls_follow_the_longest_rule_and_learned_templates(spark):
    # Made-up addresses: under one path most pages are blocked by a rule for part of it.
    rows = [(i, f"http://A.example.com/x/{i}?q") for i in range(30)] + [
        (100, None), (101, "no scheme/x"), (102, "https://n.net/a"), (103, "https://example.net/en/b#c"), (104, "http://b.org")]
    rules = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/x/1"), ("block", "example.com/x/2"))
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert len(got) == len(rows) and got[102].verdict == "block" and got[103].rule == "example.net/en/" and got[103].verdict == "allow"
    assert (got[100].host, got[100].path, got[101].host, got[104].path) == ("", "", "", "")
    assert got[5].rule is None and got[5].verdict == "block" and got[104].verdict == "allow"


def test_few_blocked_pages_do_not_block_other_rare_paths(spark):
    # Made-up hosts: only /de/ is blocked by a rule, on one page to eight; the last host has many blocked rare names.
    rows = [(100 * n + i, f"http://h{n}.example.com/de/{i}") for n in range(1, 9) for i in range(n)]
    rows += [(100 * n + 50 + i, f"http://h{n}.example.com/{name}/{i}") for n in range(1, 9) for i, name in enumerate(["fr", "fr", "es"])]
    rows += [(2000 + i, f"http://ads.example.com/{'new' if i == 0 else f'x{chr(97 + i)}'}/1") for i in range(21)]
    rules = (("block", "example.com/de/"), ("block", "ads.example.com/x"))
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()
    assert len(got) == len(rows)
    assert {r.verdict for r in got if "/de/" in r.path} == {"block"}
    assert {r.verdict for r in got if r.path.startswith(("/fr/", "/es/"))} == {"allow"}
    assert [r.verdict for r in got if r.page_id == 2000] == ["block"]


def test_digests_of_formatted_conversations(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", "b<"), (1, 0, "user", None), (1, 1, "assistant", "b<")], "conv_id long, turn long, role string, text string")
    r = chat.format_digests(chat.records_of_turn_rows(rows)).first()
    said = "user\n\nassistant\nb<\nassistant\nb<\n"
    assert (r.n_turns, r.turns_sha256, r.loss_chars) == (3, hashlib.sha256(said.encode()).hexdigest(), 4)
