"""From raw documents to packed training sequences, in five stages.

Toxic and low-quality documents are rejected, one document of each group of near
copies stays, documents with benchmark passages go, and the rest is packed.  Every
stage takes all documents that the one before kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.decontamination import without_benchmark
from feedwright.llm.filtering import accepted
from feedwright.llm.packing import pack_documents
from feedwright.llm.quality import fit_quality, passage_features
from feedwright.llm.similarity import parted_by_keys, similar_documents
from feedwright.llm.toxicity import fit_toxicity
from feedwright.session import scratch_path


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is below one half."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return accepted(docs, lambda texts: model.scores(texts)[:, -1] < 0.5)


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is at least one half."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return accepted(docs, lambda texts: model.forward(*passage_features(texts))["score"] >= 0.5)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by sharing 80 % of their five-word shingles, the one with the smallest id.

    Rows are told apart by id and text together: of rows equal in both one stays, and
    different texts under one id are compared like any others.  So are rows without an
    id, which stay only if no similar row has one.
    """
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    linked = similar_documents(keyed.select(F.col("row_key").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row_key")
    rows = keyed.groupBy("row_key").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("times"))
    path = scratch_path(spark, "near-copies")
    rows.join(linked, "row_key").write.parquet(path)
    rows = spark.read.parquet(path)
    order = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "row_key")
    first = rows.groupBy("component_id").agg(F.min(order).alias("first")).select("first.row_key")
    copies = rows.join(first, "row_key", "left_anti").select("row_key")
    repeated = rows.filter("times > 1").select("row_key")
    known = copies.unionByName(repeated)
    single, listed = parted_by_keys(keyed, "row_key", known)
    kept = single.unionByName(listed.join(known, "row_key", "left_anti"))
    if not repeated.isEmpty():
        once = listed.join(repeated.join(first, "row_key", "left_semi"), "row_key", "left_semi").dropDuplicates(["row_key"])
        kept = kept.unionByName(once)
    return kept.select(*docs.columns)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word passage of a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every remaining document's pieces in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("quality", reject_low_quality),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", remove_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing what each keeps in the shared folder."""
    folder = scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
