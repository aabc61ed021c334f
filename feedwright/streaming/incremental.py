"""Incremental jobs on Structured Streaming.

Sources are Parquet tables read as streams of arriving files.  Each job keeps
its progress in a checkpoint folder, so a restarted query resumes after the
last committed micro-batch.  Sinks written from ``foreachBatch`` write one
folder per batch id (``v<id>``), computed only from versions with a smaller id:
replaying a batch after a failure rewrites the same folder with the same rows,
which makes the output exactly-once without a transactional table format.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions import logits as L
from feedwright.operators import reviews as R
from feedwright.operators import training_log as T
from feedwright.session import list_children, path_exists


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table of a data folder read as a stream of its files, with the stored schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A stream takes a pattern, not a single file; this one fits the table's path alone.
    return reader.parquet(path[:-1] + "[t]")


def version_name(batch_id: int) -> str:
    return f"v{batch_id:012d}"


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Folder of the newest committed version under ``root`` (with id < ``before``)."""
    names = [n for n in list_children(spark, root) if n.startswith("v") and n[1:].isdigit()]
    if before is not None:
        names = [n for n in names if int(n[1:]) < before]
    names = [n for n in names if path_exists(spark, f"{root}/{n}/_SUCCESS")]
    return f"{root}/{max(names)}" if names else None


def run_available(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now through ``handler`` and stop."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# Evaluation metrics ---------------------------------------------------------------


def eval_contributions(rows: DataFrame) -> DataFrame:
    """Per scored example: kept flag, loss and hit for binary and ten-class runs."""
    z = L.as_doubles(F.col("logits"))
    binary = F.size("logits") == 1
    z0 = F.get(z, 0)
    y = F.col("label")
    kept = y.isNotNull() & ~L.has_nan(F.col("logits"))
    bce = L.binary_cross_entropy(z0, y.cast("double"))
    nll = F.when(y.between(0, F.size("logits") - 1), L.nll_at(z, y))
    loss = F.when(binary, bce).otherwise(nll)
    hit = F.when(binary, (z0 > 0.5) == (y == 1)).otherwise(L.argmax(z) == y).cast("double")
    return rows.select("run_id", "split", kept.alias("_kept"), loss.alias("_loss"), hit.alias("_hit"))


def eval_metrics(contrib: DataFrame) -> DataFrame:
    kept = F.col("_kept")
    return contrib.groupBy("run_id", "split").agg(
        F.count(F.when(kept, 1)).alias("n"),
        F.count(F.when(~kept, 1)).alias("n_excluded"),
        F.avg(F.when(kept, F.col("_loss"))).alias("loss"),
        F.avg(F.when(kept, F.col("_hit"))).alias("accuracy"),
    )


def stream_eval_metrics(spark: SparkSession, data_dir: str, root: str, max_files: int | None = None,
                        source: DataFrame | None = None) -> DataFrame:
    """Running metrics per run and split; repeats across batches are dropped by streaming state."""
    src = source if source is not None else stream_table(spark, data_dir, "eval_outputs", max_files)
    distinct = src.dropDuplicates(["run_id", "sample_key"])
    metrics = eval_metrics(eval_contributions(distinct))
    out = f"{root}/metrics"

    q = (
        metrics.writeStream.outputMode("complete")
        .foreachBatch(lambda df, bid: df.write.mode("overwrite").parquet(f"{out}/{version_name(bid)}"))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    latest = latest_version(spark, out)
    return spark.read.parquet(latest)


# Training-log curves --------------------------------------------------------------


def stream_train_log_curves(spark: SparkSession, data_dir: str, root: str, max_files: int | None = None,
                            source: DataFrame | None = None) -> DataFrame:
    """Learning curves kept current: merge each batch into the resolved log, then
    recompute and upsert only the (run, epoch) rows the batch touched."""
    state_root = f"{root}/resolved"
    out_root = f"{root}/curves"

    def handle(batch: DataFrame, batch_id: int) -> None:
        prev_state = latest_version(spark, state_root, batch_id)
        rows = T.upsert_rows(batch, one_accuracy=True)
        if prev_state:
            rows = spark.read.parquet(prev_state).unionByName(rows)
        state_path = f"{state_root}/{version_name(batch_id)}"
        T.merge_resolved(rows).write.mode("overwrite").parquet(state_path)
        state = spark.read.parquet(state_path)
        touched = batch.select("run_id", "epoch").distinct()
        fresh = T.curves(T.resolved_view(state.join(touched, ["run_id", "epoch"], "left_semi")))
        prev_out = latest_version(spark, out_root, batch_id)
        merged = fresh
        if prev_out:
            kept = spark.read.parquet(prev_out).join(touched, ["run_id", "epoch"], "left_anti")
            merged = kept.unionByName(fresh)
        merged.write.mode("overwrite").parquet(f"{out_root}/{version_name(batch_id)}")

    stream = source if source is not None else stream_table(spark, data_dir, "train_log", max_files)
    run_available(stream, f"{root}/checkpoint", handle)
    return spark.read.parquet(latest_version(spark, out_root))


# Review ingestion ------------------------------------------------------------------


def stream_review_ingest(spark: SparkSession, data_dir: str, root: str, max_files: int | None = None,
                         source: DataFrame | None = None) -> DataFrame:
    """Append newly arrived review files to the review table, each filepath once.

    The table is partitioned by the batch that added the rows; a batch keeps
    only files absent from earlier batches, so a replay after a restart
    rewrites its own partition and never duplicates a file.
    """
    table = f"{root}/reviews"
    quarantine = f"{root}/unreadable"

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = f"batch_id={batch_id}"
        rows = R.review_table(batch)
        if path_exists(spark, table) and latest_batch_exists(spark, table, batch_id):
            seen = spark.read.parquet(table).where(F.col("batch_id") < batch_id).select("filepath")
            rows = rows.join(seen, "filepath", "left_anti")
        rows.write.mode("overwrite").parquet(f"{table}/{part}")
        R.unreadable_labelled_files(batch).write.mode("overwrite").parquet(f"{quarantine}/{part}")

    stream = source if source is not None else stream_table(spark, data_dir, "review_files", max_files)
    run_available(stream, f"{root}/checkpoint", handle)
    return spark.read.parquet(table).drop("batch_id")


def latest_batch_exists(spark: SparkSession, table: str, batch_id: int) -> bool:
    return any(
        n.startswith("batch_id=") and int(n.split("=")[1]) < batch_id for n in list_children(spark, table)
    )


# Object listings ------------------------------------------------------------------

CATALOG_STATE_COLS = ["bucket_name", "object_name", "last_modified", "size", "etag", "content_type", "first_seen", "last_seen"]
VERSION_KEY = ["bucket_name", "object_name", "last_modified", "size", "etag"]


def stream_listing_catalog(spark: SparkSession, data_dir: str, root: str, max_files: int | None = None,
                           source: DataFrame | None = None) -> DataFrame:
    """Object catalog kept current from arriving listing rows, in any arrival order.

    Each batch merges its rows into the previous catalog version with the
    associative, idempotent catalog merge, so a late row can only lower
    ``first_seen`` or lose to a later listing; ``present`` is recomputed from
    the merged sightings.  Versions are per batch id, so a replay rewrites its
    own folder.
    """
    from feedwright.operators import listings as LS

    out = f"{root}/catalog"

    def handle(batch: DataFrame, batch_id: int) -> None:
        entries = LS.catalog_rows(batch)
        prev = latest_version(spark, out, batch_id)
        if prev:
            entries = entries.unionByName(spark.read.parquet(prev).select(*CATALOG_STATE_COLS))
        LS.merge_catalog(entries).write.mode("overwrite").parquet(f"{out}/{version_name(batch_id)}")

    stream = source if source is not None else stream_table(spark, data_dir, "object_listing", max_files)
    run_available(stream, f"{root}/checkpoint", handle)
    return spark.read.parquet(latest_version(spark, out))


def stream_sync_queue(spark: SparkSession, data_dir: str, root: str, max_files: int | None = None,
                      source: DataFrame | None = None) -> DataFrame:
    """One copy request per new file version (bucket, name, time, size, etag; nulls equal).

    A batch appends requests only for versions absent from the queue so far;
    an earlier listing of a queued version arriving late lowers its
    ``first_listed_at`` in the queue's next version instead of adding a row.
    """
    from feedwright.operators.listings import is_marker

    out = f"{root}/queue"
    requests = f"{root}/requests"

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = batch.where(~is_marker(F.col("object_name"))).groupBy(*VERSION_KEY).agg(
            F.min("listed_at").alias("first_listed_at"))
        prev = latest_version(spark, out, batch_id)
        if prev:
            old = spark.read.parquet(prev)
            fresh = seen.join(old, [seen[c].eqNullSafe(old[c]) for c in VERSION_KEY], "left_anti")
            queue = old.unionByName(seen).groupBy(*VERSION_KEY).agg(F.min("first_listed_at").alias("first_listed_at"))
        else:
            fresh, queue = seen, seen
        fresh.write.mode("overwrite").parquet(f"{requests}/{version_name(batch_id)}")
        queue.write.mode("overwrite").parquet(f"{out}/{version_name(batch_id)}")

    stream = source if source is not None else stream_table(spark, data_dir, "object_listing", max_files)
    run_available(stream, f"{root}/checkpoint", handle)
    return spark.read.parquet(latest_version(spark, out))
