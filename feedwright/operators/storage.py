"""Comparing bucket listings with what storage holds.

Buckets are the folders directly below one root.  Their entries come from a fresh
crawl (:func:`feedwright.sources.filesystem.list_files`); joins are keyed by bucket
and object name, so one large bucket spreads over many tasks.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators.copying import CHUNK_BYTES, _filesystem, physical
from feedwright.operators.listings import current_listing, is_marker
from feedwright.session import scratch_path, ship_package
from feedwright.sources.filesystem import list_files


def bucket_entries(spark: SparkSession, root: str, recursive: bool = True, roots: dict[str, str] | None = None) -> DataFrame:
    """Every entry below each bucket's folder in ``root``, as storage holds it now.

    Directories end in '/', have size 0 and no time.  ``top_level`` marks what lies directly
    in the bucket's folder; ``recursive=False`` lists only that.  A missing root is an error.
    """
    found = list_files(spark, root, roots=roots, levels=None if recursive else 2)
    cut = F.instr("rel_path", "/")
    rel = F.expr("substring(rel_path, instr(rel_path, '/') + 1)")
    inner = found.where((cut > 0) & (rel != "")).select(
        F.substring_index("rel_path", "/", 1).alias("bucket_name"), rel.alias("rel_path"), "path", "is_dir", "size",
        F.when(~F.col("is_dir"), F.timestamp_seconds(F.floor(F.col("mtime_ms") / 1000))).alias("modified"),
    )
    return inner.withColumn("top_level", F.instr(F.rtrim(F.col("rel_path"), F.lit("/")), "/") == 0)


def _listed_files(listing: DataFrame) -> DataFrame:
    return current_listing(listing).where(~is_marker(F.col("object_name"))).select(
        "bucket_name", "object_name", "etag", F.col("size").alias("listed_size"),
        F.date_trunc("second", "last_modified").alias("listed_modified"),
    )


def _stored_files(entries: DataFrame) -> DataFrame:
    return entries.where(~F.col("is_dir")).select(
        "bucket_name", F.col("rel_path").alias("object_name"), "path", F.col("size").alias("stored_size"),
        F.col("modified").alias("stored_modified"),
    )


def _differs() -> Column:
    return ~(F.col("listed_size").eqNullSafe(F.col("stored_size")) & F.col("listed_modified").eqNullSafe(F.col("stored_modified")))


def listing_drift(listing: DataFrame, entries: DataFrame) -> DataFrame:
    """Files on one side only, or with another size or time, between the latest listings and storage."""
    both = _listed_files(listing).withColumn("_listed", F.lit(True)).join(
        _stored_files(entries).withColumn("_stored", F.lit(True)), ["bucket_name", "object_name"], "full")
    drift = (
        F.when(F.col("_stored").isNull(), "not_stored")
        .when(F.col("_listed").isNull(), "not_listed")
        .when(_differs(), "changed")
    )
    return both.select(
        "bucket_name", "object_name", drift.alias("drift"), "listed_size", "stored_size", "listed_modified", "stored_modified",
    ).where(F.col("drift").isNotNull())


def _digests(roots: dict[str, str] | None):
    def digest(path: str) -> str | None:
        try:
            fs, inner = _filesystem(physical(path, roots))
            total = hashlib.md5(usedforsecurity=False)
            with fs.open_input_stream(inner, compression=None) as reader:
                while chunk := reader.read(CHUNK_BYTES):
                    total.update(chunk)
            return total.hexdigest()
        except OSError:  # reported as an unreadable file
            return None

    def read(batches):
        for pdf in batches:
            yield pd.DataFrame({"path": pdf["path"], "md5": [digest(p) for p in pdf["path"]]})

    return read


def verified_files(listing: DataFrame, entries: DataFrame, roots: dict[str, str] | None = None) -> DataFrame:
    """Every stored file with the MD5 digest of its bytes and how it compares with the latest listing.

    ``status`` is the first that applies: 'unreadable', 'unlisted', 'changed' (size or time),
    'unchecked' (the listing has no plain digest), 'intact' or 'damaged'.
    """
    spark = entries.sparkSession
    ship_package(spark)
    stored = _stored_files(entries)
    path = scratch_path(spark, "digests")
    # Round-robin over tasks: files of one folder often lie together and may be the largest.
    spread = stored.select("path").repartition(max(8, spark.sparkContext.defaultParallelism * 4))
    spread.mapInPandas(_digests(roots), "path string, md5 string").write.parquet(path)
    listed = _listed_files(listing).withColumn("_listed", F.lit(True))
    joined = stored.join(spark.read.parquet(path), "path").join(listed, ["bucket_name", "object_name"], "left")
    plain = F.coalesce(F.col("etag").rlike("^[0-9A-Fa-f]{32}$"), F.lit(False))
    status = (
        F.when(F.col("md5").isNull(), "unreadable")
        .when(F.col("_listed").isNull(), "unlisted")
        .when(_differs(), "changed")
        .when(~plain, "unchecked")
        .when(F.lower("etag") == F.col("md5"), "intact")
        .otherwise("damaged")
    )
    return joined.select("bucket_name", "object_name", F.col("stored_size").alias("size"), "md5", status.alias("status"))
