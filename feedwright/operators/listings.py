"""Object-store listings and saved copy state as tables.

A listing row is one object of one bucket as seen at one listing time
(``listed_at``).  Names ending in '/' are directory markers.  Every job here is
a declarative plan: aggregations are keyed by bucket *and* object name (or by a
content digest) so a bucket holding a large share of all objects still spreads
over many tasks, and per-bucket results come from partial (map-side)
aggregates.  Small tables (a few rows per bucket or listing) are joined back
with plain joins: adaptive execution measures them at run time and broadcasts
them only under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.paths import depth, dir_prefixes

LISTING_KEY = ["bucket_name", "listed_at", "object_name"]
STATE_KEY = ["source_root", "dest_root", "rel_path"]
BLOCK_BYTES = 102400
MAX_FILES_PER_BIN = 500
MAX_BYTES_PER_BIN = 10 * 1024**3


def is_marker(name: Column) -> Column:
    return name.endswith("/")


def distinct_rows(listing: DataFrame) -> DataFrame:
    """One row per (bucket, listing, object); rows sharing that key are copies."""
    return listing.dropDuplicates(LISTING_KEY)


SPREAD = 32  # parts into which a bucket's rows are dealt when a few rows per bucket are joined to them


def join_per_bucket(rows: DataFrame, small: DataFrame, keys: list[str], name: str, how: str = "inner") -> DataFrame:
    """Join a table with a few rows per bucket so that one bucket's rows spread over many tasks.

    Rows are dealt by a hash of their object's ``name``; the small table is repeated for each part.
    """
    part = F.pmod(F.xxhash64(name), F.lit(SPREAD)).cast("int")
    repeated = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return rows.withColumn("_part", part).join(repeated, [*keys, "_part"], how).drop("_part")


def listing_times(listing: DataFrame) -> DataFrame:
    """Distinct (bucket, listed_at): a few rows per bucket, aggregated map-side."""
    return listing.select("bucket_name", "listed_at").distinct()


def current_listing(listing: DataFrame) -> DataFrame:
    """Rows of each bucket's latest listing, one per object."""
    latest = listing.groupBy("bucket_name").agg(F.max("listed_at").alias("listed_at"))
    return distinct_rows(join_per_bucket(listing, latest, ["bucket_name", "listed_at"], "object_name", "left_semi"))


def storage_summary(listing: DataFrame) -> DataFrame:
    """Files, markers, bytes, empty files and largest file per bucket and listing."""
    rows = distinct_rows(listing)
    file_size = F.when(~is_marker(F.col("object_name")), F.col("size"))
    return rows.groupBy("bucket_name", "listed_at").agg(
        F.count(file_size).alias("n_files"),
        F.count(F.when(is_marker(F.col("object_name")), 1)).alias("n_markers"),
        F.coalesce(F.sum(file_size), F.lit(0)).cast("long").alias("total_bytes"),
        F.count(F.when(file_size == 0, 1)).alias("n_empty"),
        F.max(file_size).cast("long").alias("max_size"),
    )


def changes(listing: DataFrame) -> DataFrame:
    """Objects added, removed or changed between consecutive listings of each bucket.

    Every row is emitted twice: as the new side at its own listing time and
    as the old side at the bucket's next listing time (from the small table of
    listing times).  One aggregation keyed by (bucket, later time, name) then
    pairs both sides and absorbs repeated rows, so the whole comparison costs a
    single shuffle with map-side combining.
    """
    order = Window.partitionBy("bucket_name").orderBy("listed_at")
    times = listing_times(listing).select(
        "bucket_name", "listed_at",
        F.lag("listed_at").over(order).alias("_prev"), F.lead("listed_at").over(order).alias("_next"),
    )
    values = F.struct("last_modified", "size", "etag")
    tagged = join_per_bucket(
        listing.select("bucket_name", "listed_at", "object_name", values.alias("_v")), times, ["bucket_name", "listed_at"], "object_name")
    as_new = tagged.where(F.col("_prev").isNotNull()).select(
        "bucket_name", "listed_at", "object_name", F.col("_v").alias("_new"), F.lit(None).cast(tagged.schema["_v"].dataType).alias("_old"))
    as_old = tagged.where(F.col("_next").isNotNull()).select(
        "bucket_name", F.col("_next").alias("listed_at"), "object_name", F.lit(None).cast(tagged.schema["_v"].dataType).alias("_new"),
        F.col("_v").alias("_old"))
    both = as_new.unionByName(as_old).groupBy(*LISTING_KEY).agg(F.max("_new").alias("_new"), F.max("_old").alias("_old"))
    new, old = F.col("_new"), F.col("_old")
    change = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(
            ~new["last_modified"].eqNullSafe(old["last_modified"]) | ~new["size"].eqNullSafe(old["size"])
            | ~new["etag"].eqNullSafe(old["etag"]),
            "changed",
        )
    )
    return both.select(
        *LISTING_KEY, change.alias("change"), new["last_modified"].alias("last_modified"),
        new["size"].alias("size"), new["etag"].alias("etag"),
    ).where(F.col("change").isNotNull())


def catalog_rows(listing: DataFrame) -> DataFrame:
    """Listing rows in the catalog's shape: each row is a catalog entry seen once, copies included."""
    return listing.select(
        "bucket_name", "object_name", "last_modified", "size", "etag", "content_type",
        F.col("listed_at").alias("first_seen"), F.col("listed_at").alias("last_seen"),
    )


CATALOG_VALUES = ["last_modified", "size", "etag", "content_type"]


def merge_catalog(entries: DataFrame) -> DataFrame:
    """Collapse catalog-shaped rows (raw listing rows or earlier catalogs) per object.

    Values come from the entry seen last; first and last sightings are the
    extremes; ``present`` compares the last sighting with the bucket's latest
    listing.  The operation is associative and idempotent, so merging the same
    listings again, or merging in any grouping, gives the same catalog.
    """
    latest = F.max_by(F.struct(*CATALOG_VALUES), F.col("last_seen"))
    merged = entries.groupBy("bucket_name", "object_name").agg(
        latest.alias("_v"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    bucket_latest = entries.groupBy("bucket_name").agg(F.max("last_seen").alias("_bucket_latest"))
    return join_per_bucket(merged, bucket_latest, ["bucket_name"], "object_name").select(
        "bucket_name", "object_name", *[F.col(f"_v.{c}").alias(c) for c in CATALOG_VALUES],
        "first_seen", "last_seen", (F.col("last_seen") == F.col("_bucket_latest")).alias("present"),
    )


def compact_state(checkpoint: DataFrame) -> DataFrame:
    """One current row per (source_root, dest_root, rel_path): the latest save wins."""
    return checkpoint.groupBy(*STATE_KEY).agg(
        F.max_by(F.struct("mtime_ms", "size"), F.col("saved_at")).alias("_v"),
        F.max("saved_at").alias("saved_at"),
        F.count_distinct("saved_at").cast("int").alias("n_saves"),
    ).select(*STATE_KEY, "_v.mtime_ms", "_v.size", "saved_at", "n_saves")


def source_root(bucket: Column) -> Column:
    return F.concat(F.lit("s3://"), bucket, F.lit("/"))


def current_files(listing: DataFrame) -> DataFrame:
    """Files (not markers) of each bucket's current listing as a copy manifest."""
    cur = current_listing(listing).where(~is_marker(F.col("object_name")))
    return cur.select(
        "bucket_name",
        source_root(F.col("bucket_name")).alias("source_root"),
        F.col("object_name").alias("rel_path"),
        "size",
        F.unix_millis("last_modified").alias("mtime_ms"),
        "last_modified",
    )


def sync_plan(listing: DataFrame, state: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Files to copy per (source_root, dest_root): new without state, changed when
    the saved modification time (whole ms) or size differ, or the saved time is null.

    Destinations of a bucket are the dest roots holding state for it; that
    table has a few rows per bucket, so adaptive execution broadcasts it.  The state join is keyed
    by the full path triple, so a hot bucket spreads over all tasks.
    """
    files = current_files(listing)
    dests = pairs if pairs is not None else state.select("source_root", "dest_root").distinct()
    targets = join_per_bucket(files, dests, ["source_root"], "rel_path")
    saved = state.select(*STATE_KEY, F.col("mtime_ms").alias("_saved_ms"), F.col("size").alias("_saved_size"),
                         F.lit(True).alias("_has_state"))
    joined = targets.join(saved, STATE_KEY, "left")
    same = (F.col("_saved_ms") == F.col("mtime_ms")) & (F.col("_saved_size") == F.col("size"))
    reason = F.when(F.col("_has_state").isNull(), "new").when(~F.coalesce(same, F.lit(False)), "changed")
    return joined.select(*STATE_KEY, "size", "mtime_ms", reason.alias("reason")).where(F.col("reason").isNotNull())


def sync_backlog(listing: DataFrame, state: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Files and bytes to copy per (source_root, dest_root), and orphaned state paths.

    One full outer join of the current files (paired with their destinations)
    and the state, keyed by the path triple, classifies every path at once:
    a file without state is new, a file whose state differs is changed, state
    without a file is orphaned.  ``pairs`` (source_root, dest_root) may come
    from a cheap scan of the raw copy state instead of the compacted one.
    """
    files = current_files(listing)
    pairs = pairs if pairs is not None else state.select("source_root", "dest_root").distinct()
    targets = join_per_bucket(files, pairs, ["source_root"], "rel_path").select(*STATE_KEY, "size", "mtime_ms", F.lit(True).alias("_file"))
    saved = state.select(*STATE_KEY, F.col("mtime_ms").alias("_saved_ms"), F.col("size").alias("_saved_size"),
                         F.lit(True).alias("_state"))
    both = targets.join(saved, STATE_KEY, "full_outer")
    is_file, has_state = F.col("_file").isNotNull(), F.col("_state").isNotNull()
    same = F.coalesce((F.col("_saved_ms") == F.col("mtime_ms")) & (F.col("_saved_size") == F.col("size")), F.lit(False))
    new = is_file & ~has_state
    changed = is_file & has_state & ~same
    return both.groupBy("source_root", "dest_root").agg(
        F.count(F.when(new, 1)).alias("n_new"),
        F.count(F.when(changed, 1)).alias("n_changed"),
        F.coalesce(F.sum(F.when(new | changed, F.col("size"))), F.lit(0)).cast("long").alias("bytes_to_copy"),
        F.count(F.when(has_state & ~is_file, 1)).alias("n_orphaned"),
    )


def approx_size_quantiles(listing: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile file size per content type over current listings.

    ``percentile_approx`` keeps a mergeable sketch per group, so one pass with
    map-side partial aggregation; its rank error is at most n / accuracy.
    """
    files = current_listing(listing).where(~is_marker(F.col("object_name")))
    return files.groupBy("content_type").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.percentile_approx("size", [0.5, 0.95], accuracy).alias("_q"),
    ).select("content_type", "n_files", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p95"))


def approx_distinct_contents(listing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct digests per bucket (HyperLogLog++ sketch)."""
    files = listing.where(F.col("etag").isNotNull() & ~is_marker(F.col("object_name")))
    return files.groupBy("bucket_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("etag", rsd).cast("long").alias("distinct_etags"),
    )


def duplicate_contents(listing: DataFrame) -> DataFrame:
    """Groups of current files with equal digest and size stored under two or more names."""
    files = current_listing(listing).where(
        ~is_marker(F.col("object_name")) & F.col("etag").isNotNull() & (F.col("size") > 0)
    )
    groups = files.groupBy("etag", "size").agg(
        F.count(F.lit(1)).alias("n_copies"), F.count_distinct("bucket_name").alias("n_buckets")
    )
    return groups.where(F.col("n_copies") >= 2).select(
        "etag", "size", "n_copies", "n_buckets", (F.col("size") * (F.col("n_copies") - 1)).alias("wasted_bytes")
    )


def odd_name(name: Column) -> Column:
    """Names that trip copy tools: '//', edge spaces, or a hidden or '_' last segment."""
    last = F.element_at(F.split(F.regexp_replace(name, "/+$", ""), "/", -1), -1)
    return (
        (F.instr(name, "//") > 0)
        | name.startswith(" ")
        | name.endswith(" ")
        | last.startswith(".")
        | last.startswith("_")
    )


def quality_report(listing: DataFrame) -> DataFrame:
    """Per bucket: rows, repeated rows, future times, null digests and types, odd names."""
    cols = listing.columns
    per_row = listing.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    counts = per_row.groupBy("bucket_name").agg(
        F.sum("_copies").alias("n_rows"),
        F.sum(F.col("_copies") - 1).alias("n_repeated"),
        F.sum(F.when(F.col("last_modified") > F.col("listed_at"), F.col("_copies")).otherwise(0)).alias("n_future"),
        F.sum(F.when(F.col("etag").isNull(), F.col("_copies")).otherwise(0)).alias("n_null_etag"),
        F.sum(F.when(F.col("content_type").isNull(), F.col("_copies")).otherwise(0)).alias("n_null_type"),
    )
    odd = (
        listing.select("bucket_name", "object_name").where(odd_name(F.col("object_name"))).distinct()
        .groupBy("bucket_name").agg(F.count(F.lit(1)).alias("n_odd_names"))
    )
    return counts.join(odd, "bucket_name", "left").select(
        "bucket_name",
        *[F.col(c).cast("long").alias(c) for c in ["n_rows", "n_repeated", "n_future", "n_null_etag", "n_null_type"]],
        F.coalesce("n_odd_names", F.lit(0)).cast("long").alias("n_odd_names"),
    )


def bucket_tree(listing: DataFrame) -> DataFrame:
    """Every file and directory of each bucket's current tree, the root left out.

    Directories are listed markers plus every '/'-ending prefix of a listed
    name; implied ones carry no time.  Deduplication is keyed by (bucket, path).
    """
    cur = current_listing(listing)
    listed = cur.select(
        "bucket_name", F.col("object_name").alias("rel_path"), is_marker(F.col("object_name")).alias("is_dir"),
        F.when(is_marker(F.col("object_name")), F.lit(0)).otherwise(F.col("size")).cast("long").alias("size"),
        F.col("last_modified").alias("modified"),
    )
    implied = cur.where(F.instr("object_name", "/") > 0).select(
        "bucket_name", F.explode(dir_prefixes(F.col("object_name"))).alias("rel_path")
    ).select(
        "bucket_name", "rel_path", F.lit(True).alias("is_dir"), F.lit(0).cast("long").alias("size"),
        F.lit(None).cast("timestamp").alias("modified"),
    )
    entries = listed.unionByName(implied).groupBy("bucket_name", "rel_path").agg(
        F.max("is_dir").alias("is_dir"), F.max("size").alias("size"), F.max("modified").alias("modified")
    )
    return entries.select("bucket_name", "rel_path", "is_dir", "size", "modified", depth(F.col("rel_path")).alias("depth"))


def inventory(listing: DataFrame, bucket: str, prefix: str) -> DataFrame:
    """Objects of a bucket's current listing whose names start with ``prefix``."""
    rows = current_listing(listing.where(F.col("bucket_name") == bucket))
    return rows.where(F.col("object_name").startswith(prefix)).select("object_name", "last_modified", "etag", "size", "content_type")


def _fold_weight_runs(max_files: int, max_bytes: int, shrink_cap: bool = True):
    """Per bucket: walk its (weight, n) histogram in weight order, placing whole runs.

    The first ``room`` files of a run fill the open bin; the rest start new bins
    holding ``per_bin`` files each.  This is file-by-file greedy packing, done
    once per distinct weight instead of once per file.  A limit of 0 or less
    is no limit; with ``shrink_cap`` the byte limit is lowered to the bucket's
    largest weight.
    """
    import math

    import pandas as pd

    unbounded = 2**62

    def fold(hist: pd.DataFrame) -> pd.DataFrame:
        hist = hist.sort_values("weight", kind="mergesort")
        if max_bytes <= 0:
            cap = math.inf
        else:
            cap = min(max_bytes, int(hist["weight"].max())) if shrink_cap else max_bytes
        file_limit = max_files if max_files > 0 else math.inf
        current, used, count = 0, 0, 0
        first_bins, rooms, per_bins = [], [], []
        for w, n in zip(hist["weight"].tolist(), hist["n"].tolist()):
            by_bytes = (cap - used) // w if cap != math.inf else math.inf
            room = int(max(0, min(n, by_bytes, file_limit - count)))
            per_bin = max(1, min(cap // w if cap != math.inf else math.inf, file_limit))
            per_bin = unbounded if per_bin == math.inf else int(per_bin)
            first_bins.append(current)
            rooms.append(room)
            per_bins.append(per_bin)
            if n == room:
                used += n * w
                count += n
            else:
                current = current + 1 + (n - 1 - room) // per_bin
                count = (n - room - 1) % per_bin + 1
                used = count * w
        return pd.DataFrame({
            "bucket_name": hist["bucket_name"].to_numpy(), "weight": hist["weight"].to_numpy(),
            "_bin0": first_bins, "_room": rooms, "_per_bin": per_bins,
        })

    return fold


def pack_bins(files: DataFrame, max_files: int = MAX_FILES_PER_BIN, max_bytes: int = MAX_BYTES_PER_BIN,
              block: int = BLOCK_BYTES, shrink_cap: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Assign files (bucket_name, rel_path, size) to copy bins, lightest first.

    weight = (size div block + 1) * block; a bin holds at most ``max_files``
    files and min(max_bytes, the bucket's largest weight) bytes of weight.
    Only the histogram of distinct weights per bucket (at most about
    sqrt(2 * total blocks) rows) goes through the sequential fold; each file's
    bin then follows from its rank within its weight run, computed by a
    distributed sort, so no task ever holds a whole bucket.  The input plan is
    evaluated once: the histogram is counted from the ranked rows, which the
    sort keeps in the checkpoint folder.  ``carry`` columns pass through.
    """
    from feedwright.operators.ranks import sorted_positions

    weighted = files.select(
        "bucket_name", "rel_path", (((F.col("size") / block).cast("long") + 1) * F.lit(block)).alias("weight"), *carry
    )
    ranked = sorted_positions(weighted, ["bucket_name", "weight"], ["rel_path"], "_i")
    hist = ranked.groupBy("bucket_name", "weight").agg(F.count(F.lit(1)).alias("n"))
    runs = hist.groupBy("bucket_name").applyInPandas(
        _fold_weight_runs(max_files, max_bytes, shrink_cap),
        "bucket_name string, weight long, _bin0 long, _room long, _per_bin long",
    )
    placed = ranked.join(runs, ["bucket_name", "weight"], "inner")
    bin_of = F.when(F.col("_i") < F.col("_room"), F.col("_bin0")).otherwise(
        F.col("_bin0") + 1 + F.floor((F.col("_i") - F.col("_room")) / F.col("_per_bin"))
    )
    return placed.select("bucket_name", "rel_path", "weight", bin_of.cast("int").alias("bin"), *carry)


def prunable_markers(listing: DataFrame) -> DataFrame:
    """Directory markers of current listings with no file anywhere below them.

    A file lies below marker M exactly when M is one of the file's '/'-ending
    prefixes, so the markers to keep are the distinct prefixes of files; the
    rest is an anti join, which equals pruning bottom-up until nothing changes.
    """
    cur = current_listing(listing)
    markers = cur.where(is_marker(F.col("object_name"))).select("bucket_name", F.col("object_name").alias("rel_path"))
    occupied = (
        cur.where(~is_marker(F.col("object_name")) & (F.instr("object_name", "/") > 0))
        .select("bucket_name", F.explode(dir_prefixes(F.col("object_name"))).alias("rel_path"))
        .distinct()
    )
    return markers.join(occupied, ["bucket_name", "rel_path"], "left_anti").select(
        "bucket_name", "rel_path", depth(F.col("rel_path")).alias("depth")
    )


def resume_status(listing: DataFrame, state: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per (source_root, dest_root) with state: current files, those up to date, and those left to copy."""
    files = current_files(listing)
    pairs = pairs if pairs is not None else state.select("source_root", "dest_root").distinct()
    targets = join_per_bucket(files, pairs, ["source_root"], "rel_path")
    saved = state.select(*STATE_KEY, F.col("mtime_ms").alias("_saved_ms"), F.col("size").alias("_saved_size"))
    joined = targets.join(saved, STATE_KEY, "left")
    current = (F.col("_saved_ms") == F.col("mtime_ms")) & (F.col("_saved_size") == F.col("size"))
    counts = joined.groupBy("source_root", "dest_root").agg(
        F.count(F.lit(1)).alias("n_files"), F.count(F.when(F.coalesce(current, F.lit(False)), 1)).alias("n_current")
    )
    return pairs.join(counts, ["source_root", "dest_root"], "left").select(
        "source_root", "dest_root",
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        F.coalesce("n_current", F.lit(0)).cast("long").alias("n_current"),
        (F.coalesce("n_files", F.lit(0)) - F.coalesce("n_current", F.lit(0))).cast("long").alias("n_to_copy"),
    )


def tree_entries(listing: DataFrame, bucket: str, prefix: str = "") -> DataFrame:
    """Files and listed markers of a bucket's current listing under ``prefix``, once each."""
    cur = current_listing(listing.where(F.col("bucket_name") == bucket))
    if prefix:
        cur = cur.where(F.col("object_name").startswith(prefix))
    return cur.select(
        F.col("object_name").alias("rel_path"), is_marker(F.col("object_name")).alias("is_dir"),
        F.when(is_marker(F.col("object_name")), F.lit(0)).otherwise(F.col("size")).cast("long").alias("size"),
        F.unix_millis("last_modified").alias("mtime_ms"),
    )
