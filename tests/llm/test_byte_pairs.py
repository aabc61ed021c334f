"""Token ids against those of the tokenizer library, and exact round trips."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedwright.llm import byte_pairs

SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, runs of one letter, odd white space, several scripts and the tokenizer's own special string."""
    draw = random.Random(11)
    parts = ["the", "ing", "er", "aaa", "ss", "tion", " ", "  ", "\n", "'s", "'S", "12", "é", "日本", "🙂", "<", "|", "\u0085", "​", "Zz", "."]
    some = ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(3000)]
    special = ["<|endoftext|>", " <|endoftext|>  a<|endoftext|><|endoftext|>", "<|endoftext|", "  <|endoftext|>"]
    return [*some, *special, "", " ", "a" * 20_000, "ab" * 3000, "\n" * 500 + "x", *(("a" * k) for k in range(60))]


def test_ids_are_those_of_the_library(path, library, texts):
    encoder = byte_pairs.Encoder(byte_pairs.Vocabulary(path))
    for _ in range(2):  # the second time all words are known
        ids, at = encoder.encode(texts)
        for i, coded in enumerate(library.encode_batch(texts, add_special_tokens=False)):
            assert ids[at[i] : at[i + 1]].tolist() == coded.ids


def test_neighbours_are_compatible_exactly_if_merging_keeps_them(path):
    vocabulary = byte_pairs.Vocabulary(path)
    draw = np.random.default_rng(3)
    one, two = draw.integers(0, 50_256, (2, 4000))
    short = draw.integers(0, 600, (2, 4000))  # frequent tokens have far more merges
    one, two = np.concatenate([one, short[0]]), np.concatenate([two, short[1]])
    good = vocabulary.compatible(one, two)
    assert 0 < good.sum() < len(good)
    for a, b, apart in zip(one.tolist(), two.tolist(), good.tolist()):
        assert (vocabulary.merged(vocabulary.strings[a] + vocabulary.strings[b]) == [a, b]) == apart


def test_documents_round_trip(spark, path, library, texts):
    own = [None, *texts[::40], texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(own)], SCHEMA).repartition(3)
    coded = byte_pairs.encode_documents(docs, path)
    rows = coded.withColumn("text", byte_pairs.decoded(F.col("ids"), path)).collect()
    assert len(rows) == len(own)
    for r in rows:
        assert r.text == (own[r.doc_id] or "") and r.ids == library.encode(own[r.doc_id] or "", add_special_tokens=False).ids
    assert byte_pairs.encode_documents(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_ids_that_are_no_text(spark, path, library):
    lists = [[220, 99_999, -1, None, 64], [447], [447, 64, 50_256], [], None]
    got = spark.createDataFrame([(x,) for x in lists], "ids array<int>").select(byte_pairs.decoded(F.col("ids"), path)).collect()
    known = [[i for i in x or () if i and 0 <= i < 50_257] for x in lists]
    assert [r[0] for r in got] == [*(library.decode(x, skip_special_tokens=False) for x in known[:-1]), None]


def test_vocabularies_whose_tokens_have_two_origins_are_refused(tmp_path):
    merges = [["a", "b"], ["b", "c"], ["ab", "c"], ["a", "bc"]]
    vocabulary = {chr(b): b for b in range(33, 127)} | {"ab": 200, "bc": 201, "abc": 202}
    file = tmp_path / "tokenizer.json"
    file.write_text(json.dumps({"added_tokens": [], "model": {"vocab": vocabulary, "merges": merges}}))
    with pytest.raises(ValueError):
        byte_pairs.Vocabulary(str(file))


def test_long_columns_are_decoded_in_pieces(monkeypatch):
    class Counting:
        most = 0

        def decode(self, ids, offsets):
            self.most = max(self.most, len(ids))
            return [" ".join(map(str, ids.slice(a, b - a).to_pylist())) for a, b in zip(offsets, offsets[1:])]

    monkeypatch.setattr(byte_pairs, "DECODED_IDS", 10)
    lists = [[i] * (i % 5) if i % 7 else None for i in range(100)] + [[1] * 25, []]
    vocabulary = Counting()
    got = byte_pairs.decode_lists(vocabulary, pa.array([[0], *lists], pa.list_(pa.int32())).slice(1)).to_pylist()
    assert got == [None if x is None else " ".join(map(str, x)) for x in lists] and vocabulary.most == 25
