"""Sketch estimates and shard numbers against plain counts and a plain walk."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from feedwright.llm import fingerprints, sharding


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_sketches_estimate_containment_and_size(spark):
    draw = random.Random(0)
    whole = " ".join(str(draw.randrange(10**6)) for _ in range(6000))
    part = whole[: len(whole) // 3]
    other = " ".join(str(draw.randrange(10**6)) for _ in range(3000))
    pairs = [(part, whole), (whole, part), (whole, other), (part + " " + other, whole), ("a b c d e f", "a b c d e f g"), ("", whole), (whole, "")]
    a, b = (fingerprints.sketch(F.col(c)).alias(c) for c in "ab")
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string").select("i", a, b).select(
        "i", fingerprints.containment(F.col("a"), F.col("b")), fingerprints.distinct_shingles(F.col("a")))
    for i, held, size in rows.collect():
        one, two = map(shingles, pairs[i])
        assert abs(held - (len(one & two) / len(one) if one else 1)) < 0.2
        assert size == len(one) if len(one) < fingerprints.KEPT else abs(size / len(one) - 1) < 0.3


def test_jump_hash_equals_a_plain_walk():
    def place(key: int, shards: int) -> int:
        at, following = -1, 0
        while following < shards:
            at = following
            key = (key * 2862933555777941757 + 1) % 2**64
            following = int((at + 1) * (2**31 / ((key >> 33) + 1)))
        return at

    keys = [0, 1, -1, 2**63 - 1, -(2**63), *random.Random(1).sample(range(10**12), 2000)]
    for shards in (1, 2, 8, 1000):
        assert sharding.jump_hash(np.array(keys), shards).tolist() == [place(k % 2**64, shards) for k in keys]
