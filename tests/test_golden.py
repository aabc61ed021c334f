"""Worked examples with known answers, one per operator family."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from feedwright.functions.keys import uniform
from feedwright.operators import listings as L
from feedwright.operators import reviews as R
from feedwright.operators import splits as S
from feedwright.operators import vocabulary as V

SET_A = [0, 10, 102399, 102400, 250000, 400000]
SET_B = [1, 2, 3]


def test_path_parsing(spark):
    files = spark.createDataFrame([(f"file:/r/train/pos/{n}",) for n in ["12_7.txt", "5_9_x.tar.gz", "notes"]],
                                  "filepath string")
    got = {r.filepath.rsplit("/", 1)[1]: (r.filename, r.extension, r.sample_id, r.sample_label)
           for r in R.parse_sample_paths(files).collect()}
    assert got == {"12_7.txt": ("12_7", "txt", "12", "7"), "5_9_x.tar.gz": ("5_9_x", "tar", "5", "9"),
                   "notes": ("notes", None, "notes", None)}


@pytest.mark.parametrize("sizes,max_files,max_bytes,shrink,bins", [
    (SET_A, 500, 10 * 1024**3, True, [0, 0, 0, 1, 2, 3]),
    (SET_A, 500, 204800, True, [0, 0, 1, 2, 3, 4]),
    (SET_A, 2, 0, True, [0, 0, 1, 1, 2, 2]),
    (SET_A, 0, 0, True, [0, 0, 0, 0, 0, 0]),
    (SET_B, 500, 10 * 1024**3, True, [0, 1, 2]),
    (SET_B, 500, 10 * 1024**3, False, [0, 0, 0]),
    (SET_B, 500, 1000, True, [1, 2, 3]),
])
def test_packing(spark, sizes, max_files, max_bytes, shrink, bins):
    files = spark.createDataFrame([("b", f"f{i}", s) for i, s in enumerate(sizes)],
                                  "bucket_name string, rel_path string, size long")
    got = {r.rel_path: r.bin for r in L.pack_bins(files, max_files, max_bytes, shrink_cap=shrink).collect()}
    assert [got[f"f{i}"] for i in range(len(sizes))] == bins


def write(root, rel, data=b""):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


@pytest.fixture
def tree(spark):
    from feedwright.session import scratch_path

    root = scratch_path(spark, "golden-tree").replace("file:", "")
    os.makedirs(root)
    write(root, "a.txt", b"x\r\ny\n")
    write(root, "zero.bin")
    write(root, "_hidden", b"h")
    write(root, "sub/b c+d.txt", b"bcd")
    write(root, "sub/deep/é.txt", b"e")
    os.makedirs(os.path.join(root, "empty"))
    return root


def test_splits_and_batches(spark):
    one = spark.createDataFrame([(0,)], "k long").select(uniform(12345, "split", F.col("k")).alias("u")).first().u
    assert one == 3160278230485886 / 2**52 == pytest.approx(0.7017227311414156, abs=0)
    rows = spark.createDataFrame([(f"r{i}",) for i in range(11)], "key string")
    held = S.holdout_exact(rows, "key", 42)
    assert sorted(r.subset for r in held.collect()).count("validation") == 2
    pos = S.hash_positions(rows, "key", 42, "batches")
    batches = S.batch_groups(pos, [], F.floor(F.col("position") / 4), ["key"]).collect()
    assert sorted(b.n_rows for b in batches) == [3, 4, 4]
    counts = spark.createDataFrame([(11, s) for s in range(2)], "n long, shard int").select(
        "shard", S.shard_counts(F.col("n"), 4, 2, F.col("shard")).alias("b")).collect()
    assert {r.shard: r.b for r in counts} == {0: 2, 1: 1}


def test_whole_word_encoding(spark):
    vocab = spark.createDataFrame([(t, i, None) for i, t in enumerate(["[PAD]", "[UNK]", "[CLS]", "[SEP]", "good", "film"])],
                                  "token string, id int, count long")
    texts = spark.createDataFrame([("k", "Good films")], "filepath string, value string")
    r = V.encode(texts, vocab, length=6).first()
    assert list(r.input_ids) == [2, 4, 1, 3, 0, 0] and list(r.input_mask) == [1, 1, 1, 1, 0, 0]
    assert list(r.type_ids) == [0] * 6
