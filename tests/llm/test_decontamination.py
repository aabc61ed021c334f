"""Rows and memory of the benchmark search whatever the benchmark's size."""

from __future__ import annotations

import random

from feedwright.llm.decontamination import Benchmark, benchmark_hits


def test_repeated_and_missing_ids_keep_their_rows_for_any_number_of_parts(spark):
    # Made-up documents; the same id has equal and different texts.
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "x a b c"), (None, "a b c"), (None, None), (None, ""), (2, None), (3, "b c d e a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([("i", "a b c"), ("j", "b c d e"), ("j", "b c d e"), (None, "c"), ("k", None)], "item_id string, text string")
    one, many = (sorted(map(str, benchmark_hits(docs, bench, part_bytes=size).collect())) for size in (1 << 20, 4))
    assert len(one) == len(rows) and one == many
    assert any("n_hit=7" in r and "items=['', 'i', 'j']" in r for r in one)


def test_tables_take_little_more_than_the_text():
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(20_000)]
    items = [(str(i), " ".join(draw.choices(words, k=200))) for i in range(1500)]
    size = sum(p.shift.nbytes + p.words.nbytes + p.items.nbytes + p.keys.nbytes + p.starts.nbytes + p.first_item.nbytes for p in Benchmark(items).patterns)
    assert size < 8 * sum(len(t) for _, t in items)
