"""Streaming jobs run to completion over everything available in a data folder.

Each run keeps its checkpoint and outputs in a new folder under the session's
shared folder; rerunning a query with the same folder resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.plans.evaluation import EVALUATE_BINARY_SQL, EVALUATE_MULTICLASS_SQL, LEARNING_CURVES_SQL
from feedwright.session import scratch_path
from feedwright.streaming import incremental as I


def stream_eval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.stream_eval_metrics(spark, data_dir, scratch_path(spark, "stream-eval"))


def stream_train_log_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.stream_train_log_curves(spark, data_dir, scratch_path(spark, "stream-curves"))


def stream_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.stream_review_ingest(spark, data_dir, scratch_path(spark, "stream-reviews"))


def stream_listing_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.stream_listing_catalog(spark, data_dir, scratch_path(spark, "stream-catalog"))


def stream_sync_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.stream_sync_queue(spark, data_dir, scratch_path(spark, "stream-queue"))


SYNC_QUEUE_SQL = """
SELECT bucket_name, object_name, last_modified, size, etag, min(listed_at) AS first_listed_at
FROM object_listing WHERE NOT ends_with(object_name, '/')
GROUP BY bucket_name, object_name, last_modified, size, etag
"""

# Once the whole table has arrived, the curves stream holds the batch learning curves.
STREAM_CURVES_SQL = LEARNING_CURVES_SQL

# Once the whole table has arrived, the metrics stream holds the batch evaluation of both run kinds.
STREAM_EVAL_METRICS_SQL = f"""
SELECT run_id, split, n, n_excluded, loss, accuracy FROM ({EVALUATE_BINARY_SQL})
UNION ALL
SELECT run_id, split, n, n_excluded, nll AS loss, accuracy FROM ({EVALUATE_MULTICLASS_SQL})
"""
