"""Whole-word vocabulary, fixed-length token ids and vocabulary coverage.

Words are counted with one grouped count (combined map-side); the top of the
ranking is a bounded top-k (``orderBy().limit()`` plans as a per-partition
top-k merged once), so only ``size`` rows ever reach one task.  The resulting
vocabulary has at most ``size + 4`` rows by construction, which is what makes
broadcasting it to the encoding and coverage joins safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.text import vocabulary_words

# Special tokens and their ids, in id order.
SPECIAL_TOKENS = ["[PAD]", "[UNK]", "[CLS]", "[SEP]"]
PAD, UNK, CLS, SEP = 0, 1, 2, 3
SEQUENCE_LENGTH = 128


def word_counts(texts: DataFrame, text_col: str = "value") -> DataFrame:
    words = texts.select(F.explode(vocabulary_words(F.col(text_col))).alias("token"))
    return words.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def build_vocabulary(texts: DataFrame, size: int = 20000, text_col: str = "value") -> DataFrame:
    """Special tokens with ids 0..3, then the ``size`` most frequent words (ties by word)."""
    top = word_counts(texts, text_col).orderBy(F.col("count").desc(), F.col("token").cast("binary")).limit(size)
    order = Window.orderBy(F.col("count").desc(), F.col("token").cast("binary"))
    ranked = top.select("token", (F.row_number().over(order) + F.lit(len(SPECIAL_TOKENS) - 1)).cast("int").alias("id"), "count")
    spark = texts.sparkSession
    specials = spark.createDataFrame(
        [(t, i, None) for i, t in enumerate(SPECIAL_TOKENS)], "token string, id int, count bigint"
    )
    return specials.unionByName(ranked)


def encode(texts: DataFrame, vocab: DataFrame, key: str = "filepath", text_col: str = "value",
           length: int = SEQUENCE_LENGTH) -> DataFrame:
    """[CLS] + first (length - 2) word ids + [SEP], padded with [PAD] to ``length``."""
    body = length - 2
    words = texts.select(key, F.posexplode(F.slice(vocabulary_words(F.col(text_col)), 1, body)).alias("pos", "token"))
    known = F.broadcast(vocab.where(F.col("id") >= len(SPECIAL_TOKENS)).select("token", "id"))
    ids = words.join(known, "token", "left").select(key, "pos", F.coalesce("id", F.lit(UNK)).alias("id"))
    per_text = ids.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("pos", "id"))).alias("_ids"))
    all_keys = texts.select(key).join(per_text, key, "left")
    word_ids = F.coalesce(F.transform("_ids", lambda s: s["id"]), F.array().cast("array<int>"))
    seq = F.concat(F.array(F.lit(CLS)), word_ids, F.array(F.lit(SEP)))
    n = F.size(seq)
    padded = F.concat(seq, F.array_repeat(F.lit(PAD), F.lit(length) - n))
    mask = F.concat(F.array_repeat(F.lit(1), n), F.array_repeat(F.lit(0), F.lit(length) - n))
    return all_keys.select(
        key,
        padded.cast("array<int>").alias("input_ids"),
        mask.cast("array<int>").alias("input_mask"),
        F.array_repeat(F.lit(0), length).cast("array<int>").alias("type_ids"),
    )


def coverage(texts: DataFrame, vocab: DataFrame, group_col: str = "set", text_col: str = "value",
             truncate_at: int = SEQUENCE_LENGTH - 2) -> DataFrame:
    """Word occurrences, those in the vocabulary, and texts longer than ``truncate_at`` words, per group."""
    tokens = texts.select(group_col, vocabulary_words(F.col(text_col)).alias("_w"))
    per_text = tokens.select(group_col, (F.size("_w") > truncate_at).cast("int").alias("_long"))
    long_counts = per_text.groupBy(group_col).agg(F.sum("_long").cast("long").alias("n_texts_truncated"))
    known = F.broadcast(vocab.where(F.col("id") >= len(SPECIAL_TOKENS)).select("token", F.lit(1).alias("_k")))
    exploded = tokens.select(group_col, F.explode("_w").alias("token"))
    # Count per (group, word) first: the join then sees each distinct word once per group.
    per_word = exploded.groupBy(group_col, "token").agg(F.count(F.lit(1)).alias("_n"))
    counted = per_word.join(known, "token", "left").groupBy(group_col).agg(
        F.sum("_n").cast("long").alias("n_words"),
        F.sum(F.when(F.col("_k") == 1, F.col("_n")).otherwise(0)).cast("long").alias("n_known"),
    )
    out = long_counts.join(counted, group_col, "left").fillna(0, ["n_words", "n_known"])
    return out.select(
        group_col,
        "n_words",
        "n_known",
        F.when(F.col("n_words") > 0, F.col("n_known") / F.col("n_words")).alias("coverage"),
        "n_texts_truncated",
    )
