"""Packing tokenized documents into training sequences of a fixed length.

Documents become token ids with an end mark each; only those longer than a
sequence are cut.  Pieces are then packed by best-two-fit: a sequence is filled
greedily with the longest piece that fits, and when nothing fits any more, its
shortest piece is exchanged for two waiting pieces that fill the larger gap
more tightly.

Packing needs only lengths.  Pieces are dealt by hash to groups of some ten
thousand, each packed by one task, which leaves one sequence per group partly
empty at most where short pieces are at hand.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.words import SPACED, find_words, mixed, slices, text_bytes
from feedwright.session import shared_dir, ship_package

SEQUENCE = 2048
GROUP = 50_000
END = 0


LETTER = np.zeros(256, dtype=bool)
LETTER[65:91] = LETTER[97:123] = True
MARK = np.zeros(256, dtype=bool)
MARK[33:127] = True
MARK[48:58] = MARK[65:91] = MARK[97:123] = MARK[39] = False


class WordEncoder:
    """Token ids of texts, with every different word encoded once.

    The tokenizer lower-cases texts and never joins characters across white
    space, nor a letter with a following or preceding mark other than an
    apostrophe, so texts can be cut there and known pieces reused.  Texts that
    may hold the tokenizer's own special strings are cut at white space only.
    """

    REMEMBERED = 1_000_000
    TOGETHER = 500

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)  # sorted hashes, with the place of each word's ids in the pool
        self.place = np.zeros(0, dtype=np.int64)
        self.size = np.zeros(0, dtype=np.int64)
        self.pool = np.zeros(0, dtype=np.uint32)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words laid end to end, and how many each has."""
        ids, sizes = [np.zeros(0, dtype=np.uint32)], [np.zeros(0, dtype=np.int64)]
        groups = [words[i : i + self.TOGETHER] for i in range(0, len(words), self.TOGETHER)]
        for group, coded in zip(groups, self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)):
            starts = np.cumsum([0] + [len(w) + 1 for w in group])
            at = np.array([a for a, _ in coded.offsets], dtype=np.int64)
            ids.append(np.array(coded.ids, dtype=np.uint32))
            sizes.append(np.diff(np.searchsorted(at, starts, "left")))
        return np.concatenate(ids), np.concatenate(sizes)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, size = self.encode_words(words)
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known)
        self.place = np.concatenate([self.place, len(self.pool) + np.cumsum(size) - size])[order]
        self.size = np.concatenate([self.size, size])[order]
        self.known, self.pool = known[order], np.concatenate([self.pool, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts laid end to end, each closed by the end mark, and where each text's ids start."""
        raw = text_bytes(texts)[0].tobytes()
        special = b"<|" in raw
        words = find_words(texts, SPACED, not special, None if special else ((LETTER, MARK), (MARK, LETTER)))
        hashes = mixed(words.hashes + np.uint64(1)) if special else words.hashes
        different, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > self.REMEMBERED:
            self.forget()
        new = ~np.isin(different, self.known, assume_unique=True)
        at = first[new]
        self.learn(different[new], [
            raw[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())
        ])
        entry = np.searchsorted(self.known, different)[which]

        # Every text's ids are followed by its end mark.
        size = self.size[entry]
        before = np.concatenate([[0], np.cumsum(size)])
        text_at = before[words.offsets] + np.arange(len(words.offsets))
        ids = np.full(int(text_at[-1]), END, dtype=np.uint32)
        text_of = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
        inner = np.arange(int(before[-1]), dtype=np.int64)
        source = np.repeat(self.place[entry] - before[:-1], size) + inner
        ids[np.repeat(text_of, size) + inner] = self.pool[source]
        return ids, text_at


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """Token ids of every document's whole text, in pieces of at most ``sequence`` ids.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's
    ids before it), ``length`` and ``ids`` (little-endian unsigned 32-bit).  A null
    or empty text gives one piece that holds the end mark alone; repeated rows
    give their pieces once per row.
    """
    ship_package(docs.sparkSession)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                ids, at = encoder.encode(batch.column(1).slice(a, b - a))
                total = np.diff(at)
                n = -(-total // sequence)
                row = np.repeat(np.arange(b - a), n)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                start = piece * sequence
                length = np.minimum(total[row] - start, sequence)
                raw = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(row),
                    [None, pa.py_buffer(np.concatenate([[0], np.cumsum(length)]) * 4), pa.py_buffer(ids.astype("<u4"))],
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a).take(pa.array(row)), pa.array(piece.astype(np.int32)),
                     pa.array(start), pa.array(length), raw.cast(pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids binary"
    )


def _closest(free: int, room: int) -> int:
    """Largest length up to ``room`` that is waiting; ``free`` has one bit per length.  0: none."""
    return max(0, (free & ((1 << (room + 1)) - 1)).bit_length() - 1)


def best_two_fit(lengths: np.ndarray, sequence: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece."""
    order = np.argsort(lengths, kind="stable")
    count = np.bincount(lengths, minlength=sequence + 1)
    last = np.cumsum(count)  # pieces of a length are taken from the end of their run in ``order``
    waiting = count.tolist()
    free = sum(1 << int(size) for size in np.flatnonzero(count))
    number = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)

    def take(size: int) -> None:
        nonlocal free
        waiting[size] -= 1
        if not waiting[size]:
            free &= ~(1 << size)

    def tighter_pair(room: int, above: int) -> tuple[int, int] | None:
        """Two waiting lengths with the largest sum up to ``room``, if that is over ``above``."""
        best, pair = above, None
        one = _closest(free, room - 1)
        while one and 2 * one > best:
            take(one)
            other = _closest(free, min(one, room - one))
            back(one)
            if other and one + other > best:
                best, pair = one + other, (one, other)
                if best == room:
                    break
            one = _closest(free, one - 1)
        return pair

    def back(size: int) -> None:
        nonlocal free
        waiting[size] += 1
        free |= 1 << size

    at = 0
    while free:
        room, held = sequence, []
        while size := _closest(free, room):
            take(size)
            held.append(size)
            room -= size
        if room and free and len(held) > 1:
            if pair := tighter_pair(room + held[-1], held[-1]):
                room += held[-1] - sum(pair)
                back(held.pop())
                for size in pair:
                    take(size)
                    held.append(size)
        filled = 0
        for size in held:
            last[size] -= 1
            piece = order[last[size]]
            number[piece], offset[piece] = at, filled
            filled += size
        at += 1
    return number, offset


def pack_pieces(pieces: DataFrame, sequence: int = SEQUENCE, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``sequence``.

    ``pieces`` is read twice and should hold no token ids: join those by document
    and piece.  Sequence ids are unique, with gaps between groups.
    """
    if "sequence_id" in pieces.columns or "offset" in pieces.columns:
        pieces = pieces.drop("sequence_id", "offset")
    ship_package(pieces.sparkSession)
    shared_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    groups = max(1, -(-pieces.count() // group))
    columns = pieces.columns

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        number, offset = best_two_fit(rows["length"].to_numpy(), sequence)
        return rows[columns].assign(sequence_id=number + (key[0] << 32), offset=offset)

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInPandas(packed, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """Place every piece of every document in a sequence.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (checksum of the
    piece's ids), ``sequence_id`` and ``offset``.  An empty table gives no row.
    """
    pieces = token_pieces(docs, tokenizer_file, sequence)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), sequence)


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed for training; the tokenizer's file lies in the folder that TOKENIZER_DIR names."""
    return pack_documents(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
