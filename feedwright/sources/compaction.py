"""Compaction: rewrite a table of many small files into few files of a target size.

The new files are written to a fresh folder first; only when that write has
finished is the catalog table pointed at it, so readers never see a half
rewritten table and a failed run leaves the old files untouched.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from feedwright.session import data_file_count, path_bytes, scratch_path

TARGET_FILE_BYTES = 128 * 1024 * 1024


def files_for(total_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    return max(1, math.ceil(total_bytes / target_bytes))


def compact_path(spark: SparkSession, src: str, dest: str | None = None,
                 target_bytes: int = TARGET_FILE_BYTES) -> str:
    """Rewrite the Parquet data under ``src`` into ``dest`` as files near ``target_bytes``.

    The number of files comes from the stored bytes (file-system metadata, no
    scan); rows are dealt round-robin so every file gets an equal share.
    Returns the new folder; ``src`` is left as it is for the caller to retire.
    """
    dest = dest or scratch_path(spark, "compacted")
    n_files = files_for(path_bytes(spark, src), target_bytes)
    df = spark.read.parquet(src)
    df.repartition(n_files).write.mode("errorifexists").parquet(dest)
    return dest


def compact_table(spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES) -> str:
    """Compact a catalog table stored as Parquet and switch it to the new files.

    Returns the folder of the files the table used before, which the caller
    may delete when it created that folder itself.
    """
    old = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()[1]
    if data_file_count(spark, old) == files_for(path_bytes(spark, old), target_bytes):
        return old
    new = compact_path(spark, old, target_bytes=target_bytes)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new}'")
    spark.catalog.refreshTable(table)
    return old


def read_compacted(spark: SparkSession, src: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    return spark.read.parquet(compact_path(spark, src, target_bytes=target_bytes))
