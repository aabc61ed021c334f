"""Listing streams: rows arriving in shuffled order over several batches, with a stop and a resume."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from feedwright.plans import listings as LP
from feedwright.plans import streams as SP
from feedwright.streaming import incremental as I
from tests.frames import assert_same_rows


def shuffled_parts(sf_dir: str, n_parts: int = 6) -> tuple[str, list]:
    """Split the listing into parquet parts in a scrambled row order, so late listings arrive last or first."""
    table = pq.read_table(os.path.join(sf_dir, "object_listing.parquet"))
    order = sorted(range(table.num_rows), key=lambda i: (i * 7919) % 104729)
    table = table.take(order)
    parts = [table.slice(i * table.num_rows // n_parts, table.num_rows // n_parts + 1) for i in range(n_parts)]
    return tempfile.mkdtemp(prefix="listing-parts-"), parts


def run_in_two_stops(spark, sf_dir, job):
    folder, parts = shuffled_parts(sf_dir)
    schema = spark.read.parquet(os.path.join(sf_dir, "object_listing.parquet")).schema
    root = tempfile.mkdtemp(prefix="listing-stream-")
    for i, part in enumerate(parts[:3]):
        pq.write_table(part, os.path.join(folder, f"part-{i}.parquet"))
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    job(spark, sf_dir, root, source=source)
    for i, part in enumerate(parts[3:], start=3):
        pq.write_table(part, os.path.join(folder, f"part-{i}.parquet"))
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    return job(spark, sf_dir, root, source=source), root


def test_stream_catalog_equals_batch_catalog(spark, sf_dir, duck):
    got, _ = run_in_two_stops(spark, sf_dir, I.stream_listing_catalog)
    assert_same_rows(got.toPandas(), duck.execute(LP.OBJECT_CATALOG_SQL).fetchdf(), ["bucket_name", "object_name"])


def test_stream_queue_has_each_version_once(spark, sf_dir, duck):
    got, root = run_in_two_stops(spark, sf_dir, I.stream_sync_queue)
    key = ["bucket_name", "object_name", "last_modified", "size", "etag"]
    expected = duck.execute(SP.SYNC_QUEUE_SQL).fetchdf()
    assert_same_rows(got.toPandas(), expected, key)
    requests = spark.read.parquet(f"{root}/requests/*").toPandas()
    assert len(requests) == len(expected)
    assert not requests.astype(str).duplicated(key).any()


def run_table_in_two_stops(spark, sf_dir, name, job, n_parts=6):
    """Feed one table to a stream as parts in stored order, with a stop halfway and repeats of earlier rows."""
    table = pq.read_table(os.path.join(sf_dir, f"{name}.parquet"))
    step = table.num_rows // n_parts + 1
    parts = [table.slice(i * step, step) for i in range(n_parts)]
    parts.append(table.slice(0, step // 2))
    data_dir = tempfile.mkdtemp(prefix="stream-data-")
    root = tempfile.mkdtemp(prefix="stream-root-")

    schema = spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet")).schema

    def write(i):
        pq.write_table(parts[i], os.path.join(data_dir, f"part-{i}.parquet"))

    def arriving():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(data_dir)

    for i in range(3):
        write(i)
    job(spark, sf_dir, root, source=arriving())
    for i in range(3, len(parts)):
        write(i)
    return job(spark, sf_dir, root, source=arriving())


def test_stream_eval_metrics_equal_batch_metrics(spark, sf_dir, duck):
    got = run_table_in_two_stops(spark, sf_dir, "eval_outputs", I.stream_eval_metrics)
    assert_same_rows(got.toPandas(), duck.execute(SP.STREAM_EVAL_METRICS_SQL).fetchdf(), ["run_id", "split"])


def test_stream_curves_equal_batch_curves(spark, sf_dir, duck):
    got = run_table_in_two_stops(spark, sf_dir, "train_log", I.stream_train_log_curves)
    assert_same_rows(got.toPandas(), duck.execute(SP.STREAM_CURVES_SQL).fetchdf(), ["run_id", "epoch"])


def test_a_table_streams_without_its_neighbours(spark, sf_dir):
    folder = tempfile.mkdtemp(prefix="stream-data-")
    table = pq.read_table(os.path.join(sf_dir, "train_log.parquet")).slice(0, 50)
    for name in ("train_log.parquet", "train_log.parquet.old"):
        pq.write_table(table, os.path.join(folder, name))
    seen = []
    I.run_available(I.stream_table(spark, folder, "train_log"), f"{folder}/state", lambda batch, _: seen.append(batch.count()))
    assert sum(seen) == 50
