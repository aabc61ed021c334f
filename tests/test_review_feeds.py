"""Review tables, caches and feeds: the promises each job states about its output."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedwright.plans import reviews as P
from feedwright.sources.tables import SchemaConflict, publish_table
from feedwright.streaming import incremental as I
from tests.frames import assert_same_rows


def test_publish_merges_schema_and_rejects_type_change(spark, sf_dir):
    out = P.write_table_merge_schema(spark, sf_dir).toPandas()
    assert out["origin"].isna().all()
    assert out.filepath.is_unique and len(out) == P.reviews(spark, sf_dir).count()
    table = "feedwright_test.typed"
    publish_table(spark.createDataFrame([(1, "a")], "k int, v string"), table)
    with pytest.raises(SchemaConflict):
        publish_table(spark.createDataFrame([("1", "a")], "k string, v string"), table)


def test_compaction_keeps_the_multiset(spark, sf_dir):
    got = P.compact_review_files(spark, sf_dir)
    raw = P.review_files(spark, sf_dir)
    key = ["filepath", "content", "size_bytes", "modified"]
    a = Counter(tuple(r) for r in got.select(*key).collect())
    b = Counter(tuple(r) for r in raw.select(*key).collect())
    assert a == b and [f.dataType for f in got.schema.fields] == [raw.schema[c].dataType for c in got.columns]


def test_stream_ingest_resumes_without_loss_or_repeats(spark, sf_dir, duck):
    table = pq.read_table(os.path.join(sf_dir, "review_files.parquet"))
    folder = tempfile.mkdtemp(prefix="review-parts-")
    root = tempfile.mkdtemp(prefix="review-stream-")
    n = table.num_rows
    parts = [table.slice(i * n // 4, n // 4 + 1) for i in range(4)] + [table.slice(0, 50)]
    schema = spark.read.parquet(os.path.join(sf_dir, "review_files.parquet")).schema

    def run():
        source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
        return I.stream_review_ingest(spark, sf_dir, root, source=source)

    for i in range(2):
        pq.write_table(parts[i], os.path.join(folder, f"part-{i}.parquet"))
    run()
    for i in range(2, len(parts)):
        pq.write_table(parts[i], os.path.join(folder, f"part-{i}.parquet"))
    got = run().toPandas()
    assert_same_rows(got, duck.execute(P.INGEST_REVIEWS_SQL).fetchdf(), ["filepath"])


def test_folder_feed_batches(spark, sf_dir):
    feed = P.folder_training_feed(spark, sf_dir).toPandas()
    subsets = P.folder_subsets(spark, sf_dir).toPandas()
    for subset, g in feed.groupby("subset"):
        g = g.sort_values("batch_index")
        assert list(g.batch_index) == list(range(len(g)))
        assert (g.shard == g.batch_index % 2).all()
        assert all(n == 32 for n in g.n_rows.iloc[:-1]) and 0 < g.n_rows.iloc[-1] <= 32
        texts = [t for batch in g.texts for t in batch]
        assert Counter(texts) == Counter(subsets[subsets.subset == subset].text)
    n_train = (subsets.subset != "test").sum()
    assert (subsets.subset == "validation").sum() == n_train // 5


def test_cache_counts_and_contents(spark, sf_dir):
    counts = {(r.set, r.shard): r.n_rows for r in P.materialize_training_cache(spark, sf_dir).collect()}
    sizes = {r.set: r["count"] for r in P.reviews(spark, sf_dir).groupBy("set").count().collect()}
    for s, m in sizes.items():
        assert counts[(s, 0)] == math.ceil(m / 2) and counts[(s, 1)] == m // 2


def test_length_quantiles_within_rank_tolerance(spark, sf_dir):
    got = P.approx_review_length_quantiles(spark, sf_dir).collect()
    rows = P.reviews(spark, sf_dir).select("set", "label", "value").toPandas()
    rows["w"] = rows.value.str.split().apply(len)
    for r in got:
        counts = sorted(rows[(rows.set == r.set) & (rows.label == r.label)].w)
        n = len(counts)
        assert r.n_files == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            ranks = [i + 1 for i, c in enumerate(counts) if c == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)


def test_loader_parity_and_worker_partitions(spark, sf_dir):
    parity = {r.set: r for r in P.loader_parity_check(spark, sf_dir).collect()}
    assert set(parity) == {"train", "test"}
    for r in parity.values():
        assert r.match == (r.only_table == 0 and r.only_folder == 0)
    parts = P.repartition_for_workers(spark, sf_dir).toPandas()
    n = P.select_examples(spark, sf_dir).count()
    assert sorted(parts.partition) == list(range(8)) and parts.n_rows.sum() == n
    assert parts.n_rows.max() - parts.n_rows.min() <= 1


def test_step_budget_and_random_split(spark, sf_dir):
    sizes = {r.subset: r.n_rows for r in P.split_sizes(spark, sf_dir).select("subset", "n_rows").distinct().collect()}
    for r in P.step_budget(spark, sf_dir).collect():
        assert r.n_rows == sizes[r.subset] and r.global_batch == 128
        assert r.steps_per_epoch == r.n_rows // 128 and r.total_steps == 5 * r.steps_per_epoch
        assert r.warmup_steps == r.total_steps // 10 and r.learning_rate == pytest.approx(6e-5)
    split = {r.filepath: r.split for r in P.random_split_train_val(spark, sf_dir).collect()}
    n = len(split)
    val = sum(s == "val" for s in split.values())
    assert abs(val - 0.2 * n) <= 4 * math.sqrt(0.16 * n)
    assert split == {r.filepath: r.split for r in P.random_split_train_val(spark, sf_dir).collect()}


def test_table_feed_full_batches(spark):
    from tests.conftest import data_root

    feed = P.table_training_feed(spark, os.path.join(data_root(), "sf0.1")).toPandas()
    assert len(feed) > 0 and (feed.n_rows == 64).all()
    for (split, epoch), g in feed.groupby(["split", "epoch"]):
        texts = [t for batch in g.texts for t in batch]
        assert len(texts) == len(g) * 64
        steps = g.groupby("worker").step.apply(sorted)
        assert all(list(s) == list(range(len(s))) for s in steps) and steps.apply(len).nunique() == 1
    val = feed[feed.split == "val"]
    orders = val.sort_values(["epoch", "worker", "step"]).groupby("epoch").texts.apply(lambda s: tuple(map(tuple, s)))
    assert orders.nunique() == 1
