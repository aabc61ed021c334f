"""Stages of the corpus pipeline on odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_one_row_of_copies_stays_also_with_repeated_or_no_ids(spark):
    # Made-up texts; a to d have no word in common.
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    rows = [(1, a), (1, a), (None, a), (7, a), (2, b), (2, c), (None, d), (None, d), (3, None), (3, None), (4, ""), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (2, c), (None, d), (3, None), (4, ""), (5, "")], key=str)
