"""Listing and copy-state jobs against reference SQL and brute-force statements."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from feedwright.operators import listings as L
from feedwright.plans import listings as P
from feedwright.session import scratch_path
from tests.frames import assert_same_rows

CASES = [
    (P.bucket_storage_summary, P.BUCKET_STORAGE_SUMMARY_SQL, ["bucket_name", "listed_at"]),
    (P.listing_changes, P.LISTING_CHANGES_SQL, ["bucket_name", "listed_at", "object_name"]),
    (P.object_catalog_upsert, P.OBJECT_CATALOG_SQL, ["bucket_name", "object_name"]),
    (P.checkpoint_state_upsert, P.CHECKPOINT_STATE_SQL, ["source_root", "dest_root", "rel_path"]),
    (P.sync_dataset_incremental, P.SYNC_PLAN_SQL, ["source_root", "dest_root", "rel_path"]),
    (P.sync_backlog_by_destination, P.SYNC_BACKLOG_SQL, ["source_root", "dest_root"]),
    (P.duplicate_content_groups, P.DUPLICATE_CONTENT_SQL, ["etag", "size"]),
    (P.listing_quality_report, P.LISTING_QUALITY_SQL, ["bucket_name"]),
    (P.list_bucket_tree, P.BUCKET_TREE_SQL, ["bucket_name", "rel_path"]),
    (P.object_inventory, P.OBJECT_INVENTORY_SQL, ["object_name"]),
    (P.pack_files, P.PACK_FILES_SQL, ["bucket_name", "rel_path"]),
    (P.sync_copy_bins, P.SYNC_COPY_BINS_SQL, ["source_root", "dest_root", "bin"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql, key):
    expected = duck.execute(sql).fetchdf()
    assert len(expected) > 0
    assert_same_rows(job(spark, sf_dir).toPandas(), expected, key)


def brute_force_bins(weights_and_paths, max_files, max_bytes):
    """File-by-file greedy packing of one bucket, as the operator promises."""
    items = sorted(weights_and_paths, key=lambda t: (t[0], t[1].encode("utf-8")))
    cap = min(max_bytes, max(w for w, _ in items))
    out, current, used, count = {}, 0, 0, 0
    for w, p in items:
        if used + w > cap or count >= max_files:
            current, used, count = current + 1, 0, 0
        out[p] = current
        used += w
        count += 1
    return out


def test_pack_example_sizes(spark):
    sizes = [0, 10, 102399, 102400, 250000, 400000]
    files = spark.createDataFrame(
        [("b", f"f{i}", s) for i, s in enumerate(sizes)], "bucket_name string, rel_path string, size long"
    )
    got = {r.rel_path: r.bin for r in L.pack_bins(files).collect()}
    assert [got[f"f{i}"] for i in range(len(sizes))] == [0, 0, 0, 1, 2, 3]


def test_pack_small_limits_match_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = []
    for b in ["hot", "cold", "tiny"]:
        n = {"hot": 3000, "cold": 200, "tiny": 1}[b]
        for i in range(n):
            size = rng.choice([0, 5, 102400 * rng.randint(0, 30), rng.randint(0, 4_000_000)])
            rows.append((b, f"d{i % 7}/é{i:05d} x", size))
    files = spark.createDataFrame(rows, "bucket_name string, rel_path string, size long")
    got = {(r.bucket_name, r.rel_path): (r.weight, r.bin) for r in L.pack_bins(files, 9, 3 * 1024 * 1024).collect()}
    for b in ["hot", "cold", "tiny"]:
        items = [((s // 102400 + 1) * 102400, p) for bb, p, s in rows if bb == b]
        want = brute_force_bins(items, 9, 3 * 1024 * 1024)
        for w, p in items:
            assert got[(b, p)] == (w, want[p]), (b, p)


def test_pack_files_whole_listing_matches_brute_force(spark, sf_dir):
    result = P.pack_files(spark, sf_dir).toPandas()
    files = L.current_files(P.listing(spark, sf_dir)).select("bucket_name", "rel_path", "size").toPandas()
    assert len(result) == len(files)
    got = {(r.bucket_name, r.rel_path): r.bin for r in result.itertuples()}
    for bucket, group in files.groupby("bucket_name"):
        items = [((s // 102400 + 1) * 102400, p) for p, s in zip(group.rel_path, group["size"])]
        want = brute_force_bins(items, L.MAX_FILES_PER_BIN, L.MAX_BYTES_PER_BIN)
        assert all(got[(bucket, p)] == want[p] for p in want)


def test_catalog_merge_is_idempotent(spark, sf_dir):
    root = scratch_path(spark, "catalog-test")
    rows = P.listing(spark, sf_dir)
    first = P.upsert_catalog(rows, root).toPandas()
    second = P.upsert_catalog(rows, root).toPandas()
    assert_same_rows(second, first, ["bucket_name", "object_name"])


def test_catalog_merge_in_listing_order(spark, sf_dir, duck):
    """Merging listing by listing gives the catalog of merging them all at once."""
    root = scratch_path(spark, "catalog-steps")
    rows = P.listing(spark, sf_dir)
    times = sorted({r.listed_at.month for r in rows.select("listed_at").distinct().collect()})
    from pyspark.sql import functions as F

    for month in times:
        last = P.upsert_catalog(rows.where(F.month("listed_at") == month), root)
    assert_same_rows(last.toPandas(), duck.execute(P.OBJECT_CATALOG_SQL).fetchdf(), ["bucket_name", "object_name"])


def test_size_quantiles_within_rank_tolerance(spark, sf_dir, duck):
    got = P.approx_size_quantiles_by_type(spark, sf_dir).toPandas()
    files = duck.execute(
        """WITH latest AS (SELECT bucket_name, max(listed_at) AS listed_at FROM object_listing GROUP BY 1)
           SELECT DISTINCT l.bucket_name, l.object_name, l.size, l.content_type
           FROM object_listing l JOIN latest USING (bucket_name, listed_at) WHERE NOT ends_with(object_name, '/')"""
    ).fetchdf()
    assert len(got) == files["content_type"].nunique(dropna=False)
    for row in got.itertuples():
        sizes = sorted(files[files.content_type.isna()]["size"] if row.content_type is None
                       else files[files.content_type == row.content_type]["size"])
        n = len(sizes)
        assert row.n_files == n
        for q, value in [(0.5, row.p50), (0.95, row.p95)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(sizes) if s == value]
            assert ranks, value
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_contents_within_five_percent(spark, sf_dir, duck):
    got = P.approx_distinct_contents_by_bucket(spark, sf_dir).toPandas().set_index("bucket_name")
    exact = duck.execute(
        """SELECT bucket_name, count(*) AS n_rows, count(DISTINCT etag) AS d FROM object_listing
           WHERE etag IS NOT NULL AND NOT ends_with(object_name, '/') GROUP BY 1"""
    ).fetchdf().set_index("bucket_name")
    assert set(got.index) == set(exact.index)
    for b, row in exact.iterrows():
        assert got.loc[b, "n_rows"] == row.n_rows
        assert abs(got.loc[b, "distinct_etags"] - row.d) <= 0.05 * row.d + 1


def test_tree_on_odd_rows(spark):
    """Made-up listing rows with doubled slashes, case variants and a hidden file."""
    from datetime import datetime

    t1, t2 = datetime(2024, 4, 1), datetime(2024, 8, 1)
    rows = [
        ("b", "a//b/c", t1, "e1", 5, "text/plain", t2),
        ("b", "a//b/c", t1, "e1", 5, "text/plain", t2),
        ("b", "Images/x", t1, None, 0, None, t2),
        ("b", "images/", t1, None, 0, None, t2),
        ("b", ".hidden", t1, "e2", 1, None, t2),
        ("b", "old", t1, "e3", 1, None, t1),
    ]
    df = spark.createDataFrame(
        rows, "bucket_name string, object_name string, last_modified timestamp, etag string, size long, "
              "content_type string, listed_at timestamp"
    )
    tree = {r.rel_path: (r.is_dir, r.size, r.depth) for r in L.bucket_tree(df).collect()}
    assert tree == {
        "a/": (True, 0, 1), "a//": (True, 0, 2), "a//b/": (True, 0, 3), "a//b/c": (False, 5, 4),
        "Images/": (True, 0, 1), "Images/x": (False, 0, 2), "images/": (True, 0, 1), ".hidden": (False, 1, 1),
    }


def test_sync_copy_bins_match_brute_force(spark, sf_dir):
    bins = P.sync_copy_bins(spark, sf_dir).toPandas()
    plan = P.sync_dataset_incremental(spark, sf_dir).toPandas()
    assert bins.n_files.sum() == len(plan) and bins.bytes.sum() == plan["size"].sum()
    for (src, dst), g in plan.groupby(["source_root", "dest_root"]):
        items = [((s // 102400 + 1) * 102400, p) for p, s in zip(g.rel_path, g["size"])]
        want = brute_force_bins(items, L.MAX_FILES_PER_BIN, L.MAX_BYTES_PER_BIN)
        counts = {}
        for b in want.values():
            counts[b] = counts.get(b, 0) + 1
        got = bins[(bins.source_root == src) & (bins.dest_root == dst)]
        assert dict(zip(got.bin, got.n_files)) == counts
        assert (got.n_files <= L.MAX_FILES_PER_BIN).all()


def test_a_bucket_spreads_over_tasks_when_its_latest_listing_is_found(spark, sf_dir):
    """The listing is never dealt by bucket, or bucket and time, alone."""
    import re

    from feedwright.operators import listings

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.read.parquet(f"{sf_dir}/object_listing.parquet")
        plan = listings.current_listing(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    dealt = [re.sub(r"#\d+", "", x) for x in re.findall(r"hashpartitioning\(([^)]*), \d+\)", plan)]
    assert any("object_name" in x for x in dealt) and any("_part" in x for x in dealt)
    assert "bucket_name, listed_at" not in dealt
