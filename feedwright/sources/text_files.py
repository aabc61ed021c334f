"""Trees of real text files as tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.text import uniform_line_ends
from feedwright.operators.storage import bucket_entries
from feedwright.sources.filesystem import list_files, with_bytes


def _utf8(content: str) -> Column:
    """Bytes as text, null where they are not UTF-8."""
    return F.try_validate_utf8(F.col(content).cast("string"))


def read_text_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file anywhere under ``root``: ``filepath``, ``content``, ``size_bytes`` and ``modified``.

    ``content`` is the whole text as stored, line ends included, and null where the
    bytes are not UTF-8.  Empty and hidden files have rows too.  Names are as on
    storage, blanks and ``%`` included.
    """
    files = list_files(spark, root, files_only=True)
    return with_bytes(files.select("path", "size", "mtime_ms")).select(
        F.col("path").alias("filepath"), _utf8("bytes").alias("content"),
        F.col("size").alias("size_bytes"), F.timestamp_millis("mtime_ms").alias("modified"),
    )


def read_bucket_texts(spark: SparkSession, root: str, suffix: str = ".txt") -> DataFrame:
    """The visible files below each bucket's folder in ``root`` whose names end in ``suffix``, in any case.

    Line ends become ``\\n``, and a final one is removed.  ``n_lines`` counts lines: a final
    line end starts none, and an empty file has none.  ``readable`` is false and text and
    lines are null where the bytes are not UTF-8.
    """
    name = F.col("rel_path")
    hidden = name.rlike(r"(^|/)[._]")
    files = bucket_entries(spark, root).where(~F.col("is_dir") & F.endswith(F.lower(name), F.lit(suffix.lower())) & ~hidden)
    read = with_bytes(files.select("bucket_name", "rel_path", "path", "size"))
    breaks = F.length("text") - F.length(F.replace(F.col("text"), F.lit("\n"), F.lit("")))
    return read.withColumn("text", uniform_line_ends(_utf8("bytes"))).select(
        "bucket_name", name.alias("object_name"), "path", "size", F.col("text").isNotNull().alias("readable"), "text",
        F.when(F.col("text").isNotNull(), F.when(F.col("size") == 0, 0).otherwise(breaks + 1)).cast("int").alias("n_lines"),
    )
