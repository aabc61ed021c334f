"""Scoring documents by an interpolated n-gram language model.

The probability of a word after the word before it mixes three estimates: the
pair's relative frequency, the word's relative frequency and a uniform one.  How
much each counts depends on how often the context was seen; these weights are
learned by expectation-maximisation on counts from which a document's own words
are deleted, so every document is held out from its own estimates.

Work goes by blocks of documents.  A block numbers its words once and sends each
different word and pair to the task that counts it, whatever their frequency in
the block; the totals come back in the order in which they were asked for.  So
frequent words cost no more than rare ones, and no task needs the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from feedwright.llm.training import fold_of
from feedwright.llm.words import SPACED, find_words, mixed, packed, slices, unpacked
from feedwright.session import scratch_path, ship_package

BLOCK_BYTES = 6 << 20
COUNTED = 1_000_000  # words of the corpus for each counting task
AT_ONCE = 1 << 17  # tokens, up to the end of a document, whose own counts are deleted at a time
ROUNDS = 15
END = np.uint64(0x5BF0A8B1)  # stands for a text's end, and for the context of its first word
BUCKETS = 40
STEPS = 8  # size classes of estimates for every halving
KEY_BITS = 56


class Block(NamedTuple):
    """The tokens of some documents end to end: numbers into ``words``, which starts with the end mark."""

    token: np.ndarray
    doc: np.ndarray
    words: np.ndarray

    def grams(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Keys of all different words and of all different pairs in ascending order, each with every token's place there."""
        before = np.concatenate([[0], self.token[:-1]])
        pair, which = np.unique(before * len(self.words) + self.token, return_inverse=True)
        pairs = mixed(self.words[pair // len(self.words)] * np.uint64(0xD6E8FEB86659FD93) + self.words[pair % len(self.words)])
        out = []
        for keys, place in ((self.words, self.token), (pairs, which)):
            order = np.argsort(keys)
            rank = np.empty(len(order), dtype=np.int64)
            rank[order] = np.arange(len(order))
            out.append((keys[order] >> np.uint64(64 - KEY_BITS), rank[place]))
        return out


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time, as a block's row takes megabytes."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _block(row: dict) -> Block:
    size = np.array(row["sizes"], dtype=np.int64)
    return Block(unpacked(row["tokens"], 4).astype(np.int64), np.repeat(np.arange(len(size)), size), np.frombuffer(row["words"], dtype=np.uint64))


def _write_blocks(docs: DataFrame, learn: Column, path: str) -> None:
    """Tokenize all texts and store them by blocks."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b in slices(batch.column(1), BLOCK_BYTES):
                found = find_words(batch.column(1).slice(a, b - a), SPACED)
                sizes = np.diff(found.offsets) + 1
                ends = np.cumsum(sizes) - 1
                keys = np.full(int(sizes.sum()), END)
                inside = np.ones(len(keys), dtype=bool)
                inside[ends] = False
                keys[inside] = found.hashes
                words, token, count = np.unique(keys, return_inverse=True, return_counts=True)
                order = np.lexsort((-count, words != END))  # the end mark first, then frequent words
                rank = np.empty(len(order), dtype=np.int64)
                rank[order] = np.arange(len(order))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number]),
                        pa.array([batch.column(0).slice(a, b - a).to_pylist()], pa.list_(batch.schema.field(0).type)),
                        pa.array([batch.column(2).slice(a, b - a).to_pylist()], pa.list_(pa.bool_())),
                        pa.array([sizes], pa.list_(pa.int64())),
                        pa.array([packed(rank[token], 4)]),
                        pa.array([words[order].tobytes()]),
                        pa.array([len(keys)]),
                    ],
                    names=["block", "docs", "learn", "sizes", "tokens", "words", "n"],
                )
                number += 1

    schema = f"block long, docs array<{kind}>, learn array<boolean>, sizes array<long>, tokens binary, words binary, n long"
    docs.select("doc_id", "text", learn.alias("learn")).mapInArrow(blocks, schema).write.option("compression", "zstd").parquet(path)


def _write_totals(blocks: DataFrame, parts: int, path: str) -> None:
    """For every block, how often each of its words and pairs occurs in all learned documents."""

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _block(row)
            learned = np.array(row["learn"], dtype=float)[block.doc]
            for kind, (keys, place) in enumerate(block.grams()):
                count = np.bincount(place, weights=learned, minlength=len(keys))
                part = (keys >> np.uint64(KEY_BITS - 32)) * np.uint64(parts) >> np.uint64(32)
                cut = np.append(np.flatnonzero(np.diff(part, prepend=np.uint64(parts))), len(keys))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(cut) - 1, row["block"])), pa.array(np.full(len(cut) - 1, kind, dtype=np.int32)),
                        pa.array(part[cut[:-1]].astype(np.int64)),
                        pa.array([packed(np.diff(keys[a:b], prepend=np.uint64(0)), 7) for a, b in zip(cut[:-1], cut[1:])]),
                        pa.array([packed(count[a:b], 4) for a, b in zip(cut[:-1], cut[1:])]),
                    ],
                    names=["block", "kind", "part", "keys", "counts"],
                )

    def answered(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(unpacked(k, 7), dtype=np.uint64) for k in rows["keys"]]
        counts = np.concatenate([unpacked(c, 4) for c in rows["counts"]])
        different, which = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(which, weights=counts, minlength=len(different)).astype(np.uint64)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        seen = np.zeros(len(rows), dtype=np.int64)
        seen[0] = np.count_nonzero(total)
        totals = [packed(t, 6) for t in np.split(total[which], ends)]
        return pd.DataFrame({"block": rows["block"], "kind": rows["kind"], "part": rows["part"], "totals": totals, "seen": seen})

    (
        blocks.select("block", "learn", "sizes", "tokens", "words")
        .mapInArrow(asked, "block long, kind int, part long, keys binary, counts binary")
        .groupBy("kind", "part").applyInPandas(answered, "block long, kind int, part long, totals binary, seen long")
        .write.option("compression", "zstd").parquet(path)
    )


def _with_totals(blocks: DataFrame, totals: DataFrame) -> DataFrame:
    """Blocks with the totals of their words and pairs, in the order of their keys."""
    own = totals.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("kind", "part", "totals"))).alias("totals"))
    return blocks.join(own, "block")


def _counted(row: dict) -> tuple[Block, list[tuple[np.ndarray, np.ndarray]]]:
    """A block, and for words and pairs every token's place among the different ones and their totals."""
    block = _block(row)
    totals = [
        np.concatenate([unpacked(t["totals"], 6) for t in row["totals"] if t["kind"] == kind]).astype(np.float64) for kind in (0, 1)
    ]
    return block, [(place, total) for (_, place), total in zip(block.grams(), totals)]


class Weights:
    """Shares of the pair, word and uniform estimates for each bucket of context frequency."""

    def __init__(self, n: int, words: int) -> None:
        self.n, self.uniform = max(n, 1), 1 / (words + 1)
        self.share = np.tile([0.4, 0.4, 0.2], (BUCKETS, 1))

    def estimates(self, pair: np.ndarray, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bucket of every token's context, and its three estimates."""
        bucket = np.zeros(len(context), dtype=np.int64)
        seen = context > 0
        bucket[seen] = np.minimum(1 + np.log2(context[seen]).astype(np.int64), BUCKETS - 1)
        by_pair = np.divide(pair, context, out=np.zeros(len(pair)), where=seen)
        return bucket, np.stack([by_pair, word / self.n, np.full(len(word), self.uniform)], axis=1)

    def responsibilities(self, bucket: np.ndarray, estimates: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Expected number of tokens that each estimate accounts for, by bucket; each row stands for ``times`` tokens."""
        mix = self.share[bucket] * estimates
        mix *= (times / mix.sum(1))[:, None]
        return np.stack([np.bincount(bucket, weights=column, minlength=BUCKETS) for column in mix.T], axis=1)


def _bins(estimates: np.ndarray) -> np.ndarray:
    """Number of each estimate's size class: 0 for none, then ``STEPS`` classes for every halving."""
    halvings = -np.log2(estimates, out=np.zeros(len(estimates)), where=estimates > 0)
    return np.where(estimates > 0, 1 + (halvings * STEPS).astype(np.int64), 0)


def _learn_weights(counted: DataFrame, weights: Weights, rounds: int) -> None:
    """Expectation-maximisation over the tokens of all learned documents, each without its own document's counts.

    Tokens whose context is in one bucket and whose estimates are of one size are
    alike to the weights.  So the tokens are counted by size, with the mean of their
    estimates: two million classes at most, however large the corpus.
    """

    def deleted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block, grams = _counted(row)
            end = grams[0][1][grams[0][0][-1]] - 1
            starts = np.cumsum([0, *row["sizes"]])
            cut = starts[:-1][np.diff(starts[:-1] // AT_ONCE, prepend=-1) > 0]
            for a, b in zip(cut, np.append(cut[1:], starts[-1])):
                doc, rest = block.doc[a:b], []
                for place, total in grams:
                    _, which, own = np.unique(doc * len(total) + place[a:b], return_inverse=True, return_counts=True)
                    rest.append(total[place[a:b]] - own[which])
                # A word's context count is that of the word before it; a text's first word follows an end mark.
                first = np.concatenate([[True], doc[1:] != doc[:-1]])
                context = np.where(first, end, np.concatenate([[0], rest[0][:-1]]))
                learned = np.array(row["learn"], dtype=bool)[doc]
                bucket, estimates = weights.estimates(rest[1][learned], context[learned], rest[0][learned])
                by_pair, by_word, _ = estimates.T
                kind, which, tokens = np.unique(
                    (bucket << 40) + (_bins(by_pair) << 20) + _bins(by_word), return_inverse=True, return_counts=True
                )
                sums = (pa.array(np.bincount(which, weights=x, minlength=len(kind))) for x in (by_pair, by_word))
                yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(tokens), *sums], names=["kind", "tokens", "pair", "word"])

    alike = counted.mapInArrow(deleted, "kind long, tokens long, pair double, word double").groupBy("kind").agg(
        F.sum("tokens").alias("tokens"), F.sum("pair").alias("pair"), F.sum("word").alias("word")
    ).toArrow()
    kind, tokens, pair, word = (alike[c].to_numpy() for c in alike.column_names)
    estimates = np.stack([pair / tokens, word / tokens, np.full(len(kind), weights.uniform)], axis=1)
    for _ in range(rounds):
        # One token more for each estimate keeps all of them possible.
        total = 1 + weights.responsibilities(kind >> 40, estimates, tokens)
        share = total / total.sum(1, keepdims=True)
        settled = np.abs(share - weights.share).max() < 1e-3
        weights.share = share
        if settled:
            break


def score_documents(docs: DataFrame, learn: Column, rounds: int = ROUNDS) -> DataFrame:
    """Score every document's whole text by a model learned from those for which ``learn`` is true.

    Words are parted by white space, A-Z count as a-z, and a text's end is a token
    too; null reads as an empty text.  Returns one row per row of ``docs``:
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens that the learned documents have),
    ``train_tokens``, ``base_score`` (log10 probability by word counts plus one) and
    ``score`` (log10 probability by the model).  Without any learned document all
    tokens are unknown and equally likely.

    Blocks and counts are stored in the cluster's shared folder.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = scratch_path(spark, "language-model")
    _write_blocks(docs, F.coalesce(learn, F.lit(False)), f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    size = blocks.agg(F.sum("n"), F.sum(F.aggregate(
        F.arrays_zip("learn", "sizes"), F.lit(0).cast("long"), lambda n, d: n + F.when(d["learn"], d["sizes"]).otherwise(0)
    ))).first()
    every, learned = size[0] or 0, size[1] or 0
    _write_totals(blocks, 1 + every // COUNTED, f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")
    different = totals.filter("kind = 0").agg(F.sum("seen")).first()[0] or 0

    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    weights = Weights(learned, different)
    _learn_weights(_with_totals(blocks, totals), weights, rounds)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block, ((word_at, words), (pair_at, pairs)) = _counted(row)
            word = words[word_at]
            end = words[word_at[-1]]  # the last token is an end mark
            bucket, estimates = weights.estimates(pairs[pair_at], np.concatenate([[end], word[:-1]]), word)
            chance = (weights.share[bucket] * estimates).sum(1)
            by_doc = lambda x: np.bincount(block.doc, weights=x, minlength=len(row["docs"]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["docs"], id_type),
                    pa.array(row["sizes"], pa.int64()),
                    pa.array(by_doc(word > 0).astype(np.int64)),
                    pa.array(np.full(len(row["docs"]), learned)),
                    pa.array(by_doc(np.log10((word + 1) / (learned + different + 1)))),
                    pa.array(by_doc(np.log10(chance))),
                ],
                names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _with_totals(blocks.drop("learn", "n"), totals).mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents, learning from all but a seventh that is held out by id."""
    held_out = fold_of("doc_id", 7) == 2
    scored = score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
