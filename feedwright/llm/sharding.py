"""Dealing rows to numbered shards by jump consistent hashing.

A row's shard depends on its key and the number of shards alone, without any
table of shards.  When one more shard is appended, about one key in ``shards +
1`` moves, and only into the new shard; every other row stays where it is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators.ranks import default_buckets, rank_rows
from feedwright.session import shared_dir, ship_package

SHARDS = 8


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key.

    Every key walks through the shard counts at which it would have moved; each
    jump comes from the next number of the key's own random sequence, and the
    last shard below ``shards`` is its place.
    """
    state = keys.astype(np.uint64)
    place = np.zeros(len(state), dtype=np.int64)
    following = np.zeros(len(state), dtype=np.int64)
    live = np.arange(len(state))
    while len(live):
        place[live] = following[live]
        state[live] = state[live] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[live] >> np.uint64(33)).astype(np.float64) + 1
        following[live] = ((place[live] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        live = live[following[live] < shards]
    return place


def shard_of(keys: list[str], shards: int) -> Column:
    """Shard number from 0 for the values of the key columns; null is a value like any other."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def place(key: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(key.to_numpy(), shards).astype(np.int32))

    return place(F.xxhash64(*keys))


def with_slots(rows: DataFrame, keys: list[str], shard: str = "shard") -> DataFrame:
    """Number the rows of each shard from 0 without a gap, in column ``slot``.

    Numbering goes by hash buckets of the keys with one offset each, so no task
    sorts a whole shard.  ``rows`` is read twice and should be cheap to read.
    """
    buckets = default_buckets(rows.sparkSession)
    bucket = F.pmod(F.xxhash64(*keys, F.lit("slot")), F.lit(buckets)).cast("int")
    return rank_rows(rows, [F.col(k) for k in keys], bucket, [shard], "slot")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place of every document: its shard, its slot there and its shard if one more were appended.

    Returns one row per row of ``docs`` with ``doc_id``, ``size`` (UTF-8 bytes of
    the text plus one for its end), ``text_crc32``, ``law``, ``shard``, ``slot`` and
    ``grown_shard``.  A null text has no bytes.  Equal texts under different ids
    are placed apart, as only the id decides; rows with equal ids share a shard
    and take neighbouring slots in the order of size and checksum.
    """
    ship_package(docs.sparkSession)
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(["doc_id"], shards).alias("shard"),
        shard_of(["doc_id"], shards + 1).alias("grown_shard"),
    ).checkpoint()
    return with_slots(placed, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the documents as one folder per shard, ``shard=0`` and so on, each of as many files as its rows need."""
    ship_package(docs.sparkSession)
    docs.withColumn("shard", shard_of(["doc_id"], shards)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards."""
    return shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
