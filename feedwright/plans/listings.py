"""Jobs over object-store listings (``object_listing``) and saved copy state
(``copy_checkpoint``, ``copy_targets``) of a data folder.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that keep a
table (the object catalog, the compacted copy state) write versions under the
session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators import listings as L
from feedwright.session import scratch_path
from feedwright.sources.tables import read_latest_version, read_table, write_new_version

INVENTORY_BUCKET = "shared-vision-corpus"
INVENTORY_PREFIX = "images/"


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "object_listing")


def checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "copy_checkpoint")


def bucket_storage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.storage_summary(listing(spark, data_dir))


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.changes(listing(spark, data_dir))


def upsert_catalog(listing_rows: DataFrame, root: str) -> DataFrame:
    """Merge listing rows into the versioned catalog at ``root`` and return the new version."""
    spark = listing_rows.sparkSession
    entries = L.catalog_rows(listing_rows)
    previous = read_latest_version(spark, root, L.merge_catalog(entries).schema)
    if previous is not None:
        entries = entries.unionByName(previous.drop("present"))
    return write_new_version(L.merge_catalog(entries), root)


def object_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert_catalog(listing(spark, data_dir), scratch_path(spark, "object-catalog"))


def upsert_state(checkpoint_rows: DataFrame, root: str) -> DataFrame:
    """Compact saved copy state into a new version at ``root``; the old version stays readable."""
    return write_new_version(L.compact_state(checkpoint_rows), root)


def checkpoint_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert_state(checkpoint(spark, data_dir), scratch_path(spark, "copy-state"))


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.compact_state(checkpoint(spark, data_dir))


def sync_dataset_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.sync_plan(listing(spark, data_dir), current_state(spark, data_dir), state_pairs(spark, data_dir))


def state_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source_root, dest_root) pairs holding state, from two columns of the raw copy state."""
    return checkpoint(spark, data_dir).select("source_root", "dest_root").distinct()


def sync_backlog_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.sync_backlog(listing(spark, data_dir), current_state(spark, data_dir), state_pairs(spark, data_dir))


def approx_size_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.approx_size_quantiles(listing(spark, data_dir))


def approx_distinct_contents_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.approx_distinct_contents(listing(spark, data_dir))


def duplicate_content_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.duplicate_contents(listing(spark, data_dir))


def listing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.quality_report(listing(spark, data_dir))


def list_bucket_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.bucket_tree(listing(spark, data_dir))


def object_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.inventory(listing(spark, data_dir), INVENTORY_BUCKET, INVENTORY_PREFIX)


def pack_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files = L.current_files(listing(spark, data_dir)).select("bucket_name", "rel_path", "size")
    return L.pack_bins(files)


# Reference SQL (DuckDB dialect, tables registered as views under their names).
# Each states the full answer of the job of the same name without Spark, for tests.

_CURRENT = """
latest AS (SELECT bucket_name, max(listed_at) AS listed_at FROM object_listing GROUP BY bucket_name),
cur AS (SELECT DISTINCT l.* FROM object_listing l JOIN latest USING (bucket_name, listed_at))"""

_STATE = """
state AS (
  SELECT source_root, dest_root, rel_path,
         arg_max({'m': mtime_ms, 's': size}, saved_at) AS v
  FROM copy_checkpoint GROUP BY source_root, dest_root, rel_path),
files AS (
  SELECT 's3://' || bucket_name || '/' AS source_root, object_name AS rel_path, size,
         epoch_us(last_modified) // 1000 AS mtime_ms
  FROM cur WHERE NOT ends_with(object_name, '/')),
dests AS (SELECT DISTINCT source_root, dest_root FROM state),
plan AS (
  SELECT f.source_root, d.dest_root, f.rel_path, f.size, f.mtime_ms,
         CASE WHEN s.rel_path IS NULL THEN 'new' ELSE 'changed' END AS reason
  FROM files f JOIN dests d USING (source_root)
  LEFT JOIN state s ON s.source_root = f.source_root AND s.dest_root = d.dest_root AND s.rel_path = f.rel_path
  WHERE s.rel_path IS NULL OR s.v.m IS NULL OR s.v.m <> f.mtime_ms OR s.v.s <> f.size)"""

BUCKET_STORAGE_SUMMARY_SQL = """
WITH rows AS (SELECT DISTINCT * FROM object_listing)
SELECT bucket_name, listed_at,
       count(*) FILTER (WHERE NOT ends_with(object_name, '/')) AS n_files,
       count(*) FILTER (WHERE ends_with(object_name, '/')) AS n_markers,
       coalesce(sum(size) FILTER (WHERE NOT ends_with(object_name, '/')), 0) AS total_bytes,
       count(*) FILTER (WHERE NOT ends_with(object_name, '/') AND size = 0) AS n_empty,
       max(size) FILTER (WHERE NOT ends_with(object_name, '/')) AS max_size
FROM rows GROUP BY bucket_name, listed_at
"""

LISTING_CHANGES_SQL = """
WITH rows AS (SELECT DISTINCT bucket_name, listed_at, object_name, last_modified, size, etag FROM object_listing),
times AS (
  SELECT bucket_name, listed_at, lag(listed_at) OVER (PARTITION BY bucket_name ORDER BY listed_at) AS prev_at
  FROM (SELECT DISTINCT bucket_name, listed_at FROM object_listing)),
new AS (SELECT r.* FROM rows r JOIN times t USING (bucket_name, listed_at) WHERE t.prev_at IS NOT NULL),
old AS (
  SELECT r.bucket_name, t.listed_at, r.object_name, r.last_modified, r.size, r.etag
  FROM rows r JOIN times t ON r.bucket_name = t.bucket_name AND r.listed_at = t.prev_at)
SELECT coalesce(n.bucket_name, o.bucket_name) AS bucket_name,
       coalesce(n.listed_at, o.listed_at) AS listed_at,
       coalesce(n.object_name, o.object_name) AS object_name,
       CASE WHEN o.object_name IS NULL THEN 'added' WHEN n.object_name IS NULL THEN 'removed' ELSE 'changed' END AS change,
       n.last_modified, n.size, n.etag
FROM new n FULL JOIN old o
  ON n.bucket_name = o.bucket_name AND n.listed_at = o.listed_at AND n.object_name = o.object_name
WHERE o.object_name IS NULL OR n.object_name IS NULL
   OR n.last_modified IS DISTINCT FROM o.last_modified OR n.size IS DISTINCT FROM o.size
   OR n.etag IS DISTINCT FROM o.etag
"""

OBJECT_CATALOG_SQL = """
WITH rows AS (SELECT DISTINCT * FROM object_listing),
latest AS (SELECT bucket_name, max(listed_at) AS m FROM rows GROUP BY bucket_name),
merged AS (
  SELECT bucket_name, object_name,
         arg_max({'lm': last_modified, 's': size, 'e': etag, 'ct': content_type}, listed_at) AS v,
         min(listed_at) AS first_seen, max(listed_at) AS last_seen
  FROM rows GROUP BY bucket_name, object_name)
SELECT bucket_name, object_name, v.lm AS last_modified, v.s AS size, v.e AS etag, v.ct AS content_type,
       first_seen, last_seen, last_seen = m AS present
FROM merged JOIN latest USING (bucket_name)
"""

CHECKPOINT_STATE_SQL = """
SELECT source_root, dest_root, rel_path,
       arg_max({'m': mtime_ms, 's': size}, saved_at).m AS mtime_ms,
       arg_max({'m': mtime_ms, 's': size}, saved_at).s AS size,
       max(saved_at) AS saved_at, CAST(count(DISTINCT saved_at) AS INTEGER) AS n_saves
FROM copy_checkpoint GROUP BY source_root, dest_root, rel_path
"""

SYNC_PLAN_SQL = f"""
WITH {_CURRENT},{_STATE}
SELECT * FROM plan
"""

SYNC_BACKLOG_SQL = f"""
WITH {_CURRENT},{_STATE},
agg AS (
  SELECT source_root, dest_root, count(*) FILTER (WHERE reason = 'new') AS n_new,
         count(*) FILTER (WHERE reason = 'changed') AS n_changed, sum(size) AS bytes_to_copy
  FROM plan GROUP BY source_root, dest_root),
orphans AS (
  SELECT s.source_root, s.dest_root, count(*) AS n_orphaned FROM state s
  WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.source_root = s.source_root AND f.rel_path = s.rel_path)
  GROUP BY s.source_root, s.dest_root)
SELECT d.source_root, d.dest_root, coalesce(n_new, 0) AS n_new, coalesce(n_changed, 0) AS n_changed,
       coalesce(bytes_to_copy, 0) AS bytes_to_copy, coalesce(n_orphaned, 0) AS n_orphaned
FROM dests d LEFT JOIN agg USING (source_root, dest_root) LEFT JOIN orphans USING (source_root, dest_root)
"""

DUPLICATE_CONTENT_SQL = f"""
WITH {_CURRENT},
files AS (
  SELECT DISTINCT bucket_name, object_name, etag, size FROM cur
  WHERE NOT ends_with(object_name, '/') AND etag IS NOT NULL AND size > 0)
SELECT etag, size, count(*) AS n_copies, count(DISTINCT bucket_name) AS n_buckets,
       size * (count(*) - 1) AS wasted_bytes
FROM files GROUP BY etag, size HAVING count(*) >= 2
"""

LISTING_QUALITY_SQL = """
WITH grouped AS (
  SELECT bucket_name, object_name, last_modified, etag, size, content_type, listed_at, count(*) AS c
  FROM object_listing GROUP BY ALL),
counts AS (
  SELECT bucket_name, sum(c) AS n_rows, sum(c - 1) AS n_repeated,
         coalesce(sum(c) FILTER (WHERE last_modified > listed_at), 0) AS n_future,
         coalesce(sum(c) FILTER (WHERE etag IS NULL), 0) AS n_null_etag,
         coalesce(sum(c) FILTER (WHERE content_type IS NULL), 0) AS n_null_type
  FROM grouped GROUP BY bucket_name),
odd AS (
  SELECT bucket_name, count(DISTINCT object_name) AS n_odd_names FROM object_listing
  WHERE contains(object_name, '//') OR starts_with(object_name, ' ') OR ends_with(object_name, ' ')
     OR regexp_matches(regexp_replace(object_name, '/+$', ''), '(^|/)[._][^/]*$')
  GROUP BY bucket_name)
SELECT bucket_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_repeated AS BIGINT) AS n_repeated,
       CAST(n_future AS BIGINT) AS n_future, CAST(n_null_etag AS BIGINT) AS n_null_etag,
       CAST(n_null_type AS BIGINT) AS n_null_type, coalesce(n_odd_names, 0) AS n_odd_names
FROM counts LEFT JOIN odd USING (bucket_name)
"""

BUCKET_TREE_SQL = f"""
WITH {_CURRENT},
entries AS (
  SELECT bucket_name, object_name AS rel_path, ends_with(object_name, '/') AS is_dir,
         CASE WHEN ends_with(object_name, '/') THEN 0 ELSE size END AS size, last_modified AS modified
  FROM cur
  UNION ALL
  SELECT bucket_name,
         unnest(list_transform(range(1, len(string_split(object_name, '/'))),
                lambda i: array_to_string(string_split(object_name, '/')[1:i], '/') || '/')) AS rel_path,
         true, 0, NULL
  FROM cur WHERE contains(object_name, '/'))
SELECT bucket_name, rel_path, bool_or(is_dir) AS is_dir, max(size) AS size, max(modified) AS modified,
       CAST(length(regexp_replace(rel_path, '/$', '')) - length(replace(regexp_replace(rel_path, '/$', ''), '/', '')) + 1
            AS INTEGER) AS depth
FROM entries GROUP BY bucket_name, rel_path
"""

OBJECT_INVENTORY_SQL = f"""
WITH latest AS (SELECT max(listed_at) AS m FROM object_listing WHERE bucket_name = '{INVENTORY_BUCKET}')
SELECT DISTINCT object_name, last_modified, etag, size, content_type
FROM object_listing, latest
WHERE bucket_name = '{INVENTORY_BUCKET}' AND listed_at = latest.m AND starts_with(object_name, '{INVENTORY_PREFIX}')
"""


def sync_copy_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incremental sync plan packed into copy tasks: per source and destination, one row per bin.

    Each (source_root, dest_root) pair is packed on its own with the copy limits
    (500 files and 10 GiB of block-rounded weight per bin, lightest first), the
    way the sync job hands work to its tasks; n_files, weight and bytes size
    each task before anything is copied.
    """
    plan = L.sync_plan(listing(spark, data_dir), current_state(spark, data_dir), state_pairs(spark, data_dir))
    key = F.concat_ws("\u0000", "source_root", "dest_root")
    placed = L.pack_bins(plan.select(key.alias("bucket_name"), "rel_path", "size", "source_root", "dest_root"),
                         carry=("size", "source_root", "dest_root"))
    return placed.groupBy("source_root", "dest_root", "bin").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("weight").alias("weight"), F.sum("size").alias("bytes"),
    )

PACK_FILES_SQL = f"""
WITH RECURSIVE {_CURRENT},
files AS (
  SELECT DISTINCT ON (bucket_name, object_name) bucket_name, object_name AS rel_path,
         (size // 102400 + 1) * 102400 AS weight
  FROM cur WHERE NOT ends_with(object_name, '/')),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY bucket_name ORDER BY weight, encode(rel_path)) AS rn,
         least(10737418240, max(weight) OVER (PARTITION BY bucket_name)) AS cap
  FROM files),
fold AS (
  SELECT DISTINCT bucket_name, 0 AS rn, 0 AS bin, CAST(0 AS BIGINT) AS used, 0 AS n FROM ordered
  UNION ALL
  SELECT o.bucket_name, o.rn,
         CASE WHEN f.used + o.weight > o.cap OR f.n >= 500 THEN f.bin + 1 ELSE f.bin END,
         CASE WHEN f.used + o.weight > o.cap OR f.n >= 500 THEN o.weight ELSE f.used + o.weight END,
         CASE WHEN f.used + o.weight > o.cap OR f.n >= 500 THEN 1 ELSE f.n + 1 END
  FROM fold f JOIN ordered o ON o.bucket_name = f.bucket_name AND o.rn = f.rn + 1)
SELECT o.bucket_name, o.rel_path, o.weight, CAST(f.bin AS INTEGER) AS bin
FROM ordered o JOIN fold f USING (bucket_name, rn)
"""

SYNC_COPY_BINS_SQL = f"""
WITH RECURSIVE {_CURRENT}, {_STATE},
ordered AS (
  SELECT source_root, dest_root, size, (size // 102400 + 1) * 102400 AS weight,
         row_number() OVER (PARTITION BY source_root, dest_root
                            ORDER BY (size // 102400 + 1) * 102400, encode(rel_path)) AS rn,
         least(10737418240, max((size // 102400 + 1) * 102400) OVER (PARTITION BY source_root, dest_root)) AS cap
  FROM plan),
fold AS (
  SELECT DISTINCT source_root, dest_root, 0 AS rn, 0 AS bin, CAST(0 AS BIGINT) AS used, 0 AS n FROM ordered
  UNION ALL
  SELECT o.source_root, o.dest_root, o.rn,
         CASE WHEN f.used + o.weight > o.cap OR f.n >= 500 THEN f.bin + 1 ELSE f.bin END,
         CASE WHEN f.used + o.weight > o.cap OR f.n >= 500 THEN o.weight ELSE f.used + o.weight END,
         CASE WHEN f.used + o.weight > o.cap OR f.n >= 500 THEN 1 ELSE f.n + 1 END
  FROM fold f JOIN ordered o ON o.source_root = f.source_root AND o.dest_root = f.dest_root AND o.rn = f.rn + 1)
SELECT source_root, dest_root, CAST(f.bin AS INTEGER) AS bin, count(*) AS n_files, sum(o.weight) AS weight,
       sum(o.size) AS bytes
FROM ordered o JOIN fold f USING (source_root, dest_root, rn)
GROUP BY source_root, dest_root, f.bin
"""
