"""Properties that must hold for any input: checked with Hypothesis on small generated tables."""

from __future__ import annotations

import os
import tempfile

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from feedwright.operators import listings as L
from feedwright.operators import splits as S
from tests.test_listings import brute_force_bins

SLOW = settings(max_examples=8, deadline=None)


@SLOW
@given(sizes=st.lists(st.integers(min_value=0, max_value=3_000_000), min_size=1, max_size=60),
       max_files=st.integers(min_value=1, max_value=7), max_mb=st.integers(min_value=1, max_value=4))
def test_bins_respect_limits(spark, sizes, max_files, max_mb):
    files = spark.createDataFrame([("b", f"p{i:03d}", s) for i, s in enumerate(sizes)],
                                  "bucket_name string, rel_path string, size long")
    got = L.pack_bins(files, max_files, max_mb * 1024 * 1024).toPandas()
    items = [((s // 102400 + 1) * 102400, f"p{i:03d}") for i, s in enumerate(sizes)]
    want = brute_force_bins(items, max_files, max_mb * 1024 * 1024)
    assert dict(zip(got.rel_path, got.bin)) == want
    cap = min(max_mb * 1024 * 1024, max(w for w, _ in items))
    for _, g in got.groupby("bin"):
        assert len(g) <= max_files and (g.weight.sum() <= cap or len(g) == 1)


@SLOW
@given(n=st.integers(min_value=0, max_value=300), parts=st.integers(min_value=1, max_value=9))
def test_exact_holdout_is_disjoint_complete_and_layout_free(spark, n, parts):
    df = spark.createDataFrame([(f"k{i}",) for i in range(n)], "key string")
    a = {r.key: r.subset for r in S.holdout_exact(df, "key", 42).collect()}
    b = {r.key: r.subset for r in S.holdout_exact(df.repartition(parts), "key", 42).collect()}
    assert a == b and len(a) == n
    assert sum(v == "validation" for v in a.values()) == n // 5


@SLOW
@given(n=st.integers(min_value=1, max_value=200), batch=st.integers(min_value=1, max_value=33))
def test_unbatching_undoes_batching(spark, n, batch):
    df = spark.createDataFrame([(i, f"v{i}" if i % 7 else None) for i in range(n)], "position long, value string")
    batches = S.batch_groups(df, [], F.floor(F.col("position") / batch), ["position", "value"]).collect()
    back = sorted((p, v) for b in batches for p, v in zip(b.position, b.value))
    assert back == [(i, f"v{i}" if i % 7 else None) for i in range(n)]
    assert all(b.n_rows == batch for b in batches if b._batch < max(x._batch for x in batches))
