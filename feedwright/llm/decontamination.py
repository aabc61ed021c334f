"""Finding benchmark passages in documents by Wu-Manber search over words.

Patterns are all windows of ten consecutive words of the test items.  For every
block of two words a shift table says how far the search may jump when it reads
that block; blocks that no pattern holds skip almost a whole window.  Where the
shift is zero the block may end a pattern: the patterns in the bucket of that
ending are then compared with the document word by word.

Test items shorter than a window are searched as one pattern of their own
length, with tables of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.llm.filtering import accepted
from feedwright.llm.words import ALPHANUMERIC, Words, find_words, mixed, runs, slices
from feedwright.session import ship_package

WINDOW = 10
PART_BYTES = 16 << 20  # text of the test items searched in one pass over the documents; its tables take some 100 MB
SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each first to before its last end to end, and which range each comes from."""
    size = last - first
    which = np.repeat(np.arange(len(size)), size)
    return np.arange(len(which)) + (first - np.cumsum(size) + size)[which], which


class Patterns:
    """Shift table and suffix buckets for word patterns of one length.

    ``words`` are those of all items end to end, ``starts`` the first word of every
    pattern there and ``items`` the number of the item that has it.
    """

    def __init__(self, length: int, words: np.ndarray, starts: np.ndarray, items: np.ndarray) -> None:
        self.length, self.block, self.words = length, min(2, length), words
        self.farthest = length - self.block + 1
        self.bits = int(np.clip(np.ceil(np.log2(8 * len(starts))), 10, 26))
        place = self._places(words)
        self.shift = np.full(1 << self.bits, self.farthest, dtype=np.uint8)
        for i in range(self.farthest):  # later blocks of a pattern allow shorter jumps only
            self.shift[place[starts + i]] = self.farthest - 1 - i
        key, content = self._keys(words, place, starts)
        order = np.lexsort((items, content, key))
        key, content, starts, self.items = key[order], content[order], starts[order], items[order].astype(np.int32)
        fresh = np.flatnonzero(np.concatenate([[True], (content[1:] != content[:-1]) | (key[1:] != key[:-1])]))
        self.keys, self.starts, self.first_item = key[fresh], starts[fresh].astype(np.int32), np.append(fresh, len(key)).astype(np.int32)

    def _places(self, words: np.ndarray) -> np.ndarray:
        return (runs(words, self.block) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _keys(self, words: np.ndarray, place: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort keys of the patterns at ``starts``: the bucket of the last block, then a hash of all words; and that hash."""
        content = words[starts]
        for k in range(1, self.length):
            content = mixed(content * np.uint64(0xD6E8FEB86659FD93) + words[starts + k])
        bucket = place[starts + self.farthest - 1].astype(np.uint64)
        return bucket << np.uint64(64 - self.bits) | content >> np.uint64(self.bits), content

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word of every place where a pattern occurs, and the pattern's number."""
        place = self._places(words)
        jumps, at, ends = self.shift[place].tolist(), self.farthest - 1, []
        while at < len(jumps):
            if jump := jumps[at]:
                at += jump
            else:
                ends.append(at)
                at += 1
        start = np.array(ends, dtype=np.int64) - (self.farthest - 1)
        key, _ = self._keys(words, place, start)
        pattern, which = _ranges(np.searchsorted(self.keys, key, "left"), np.searchsorted(self.keys, key, "right"))
        start = start[which]
        same = np.ones(len(start), dtype=bool)
        for k in range(self.length):
            same &= words[start + k] == self.words[self.starts[pattern] + k]
        return start[same], pattern[same]

    def items_of(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the items that have each pattern, and which of ``patterns`` each belongs to."""
        at, which = _ranges(self.first_item[patterns].astype(np.int64), self.first_item[patterns + 1].astype(np.int64))
        return self.items[at], which


class Benchmark:
    """Patterns of all lengths of some test items, given as (id, text)."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW) -> None:
        names, number = np.unique(np.array([item for item, _ in items], dtype=object), return_inverse=True)
        self.names = pa.array(names, pa.string())  # in order, so that numbers are too
        found = find_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        size = np.diff(found.offsets)
        self.patterns = []
        for length in np.unique(np.minimum(size[size > 0], window)).tolist():
            own = np.flatnonzero(np.minimum(size, window) == length)
            starts, which = _ranges(found.offsets[own], found.offsets[own + 1] - length + 1)
            self.patterns.append(Patterns(length, found.hashes, starts, number[own[which]]))

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, first word and word after the last of every occurrence; and all pairs of a text and an item found there."""
        spans, pairs = [np.zeros((3, 0), dtype=np.int64)], [np.zeros((2, 0), dtype=np.int64)]
        for patterns in self.patterns:
            start, pattern = patterns.occurrences(words.hashes)
            row = np.searchsorted(words.offsets, start, "right") - 1
            inside = start + patterns.length <= words.offsets[row + 1]
            start, pattern, row = start[inside], pattern[inside], row[inside]
            spans.append(np.stack([row, start - words.offsets[row], start - words.offsets[row] + patterns.length]))
            row, pattern = np.unique(np.stack([row, pattern]), axis=1)
            item, which = patterns.items_of(pattern)
            pairs.append(np.stack([row[which], item]))
        return *np.concatenate(spans, axis=1), *np.unique(np.concatenate(pairs, axis=1), axis=1)


def _lists(rows: int, row: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Values as one list for each row; they come in the order of rows."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), values)


def merged_spans(rows: int, row: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.ListArray:
    """Each row's spans in order and apart; spans that overlap or touch become one."""
    order = np.lexsort((first, row))
    row, first, last = row[order], first[order], last[order]
    above = row * (int(last.max(initial=0)) + 1)  # keeps rows apart
    reach = np.maximum.accumulate(last + above)
    fresh = np.ones(len(row), dtype=bool)
    fresh[1:] = (first + above)[1:] > reach[:-1]
    fresh[1:] |= row[1:] != row[:-1]
    at = np.flatnonzero(fresh)
    ends = (reach - above)[np.append(at[1:], len(row)) - 1] if len(at) else last
    return _lists(rows, row[at], pa.StructArray.from_arrays([pa.array(first[at]), pa.array(ends)], ["first", "last"])).cast(SPANS)


def _parts(benchmark: DataFrame, window: int, part_bytes: int) -> Iterator[Benchmark]:
    """All test items, in parts of about ``part_bytes`` of text."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.coalesce("text", F.lit("")).alias("text")
    )
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    for i in range(parts):
        yield Benchmark([(r.item, r.text) for r in items.filter(part == i).toLocalIterator()], window)


def _search(docs: DataFrame, part: Benchmark) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(part)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                words = find_words(batch.column(1).slice(a, b - a), ALPHANUMERIC)
                *spans, row, item = shared.value.hits(words)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(a, b - a), batch.column(2).slice(a, b - a), pa.array(np.diff(words.offsets)),
                        merged_spans(b - a, *spans), _lists(b - a, row, shared.value.names.take(pa.array(item))),
                    ],
                    names=["doc_id", "digest", "n_words", "spans", "items"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, digest long, n_words long, spans array<struct<first:long,last:long>>, items array<string>"
    return docs.select("doc_id", "text", F.xxhash64("text").alias("digest")).mapInArrow(search, schema)


@F.arrow_udf(T.ArrayType(T.StructType().add("first", T.LongType()).add("last", T.LongType())))
def _merged(lists: pa.Array) -> pa.Array:
    """Spans from several searches of one document, in order and apart."""
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    spans = lists.flatten()
    return merged_spans(len(lists), row, *(spans.field(k).to_numpy(False) for k in ("first", "last")))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """Every document's words that lie in an occurrence of a benchmark window.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and
    ``text``.  Words are runs of letters, digits and non-ASCII characters, with
    A-Z as a-z.  Returns one row per row of ``docs``, repeated and missing ids
    included, with ``n_words``, ``n_hit``, ``spans`` (word positions, each past its
    last word, in order and apart) and ``items`` (ids as strings, sorted).  Null and
    empty texts have no words and match nothing; items without words are ignored,
    repeated items count once.

    Test items go to the tasks in parts of a bounded size.  A larger benchmark is
    searched part by part and the hits are joined by document.
    """
    ship_package(docs.sparkSession)
    searches = [_search(docs, part) for part in _parts(benchmark, window, part_bytes)]
    found = searches[0]
    if len(searches) > 1:
        for other in searches[1:]:
            found = found.unionByName(other)
        # Rows equal in id and text have equal hits: they are joined here and repeated below.
        found = found.groupBy("doc_id", "digest", "n_words").agg(
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            (F.count(F.lit(1)) / len(searches)).cast("int").alias("times"),
        )
        found = found.withColumn("spans", _merged("spans")).withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times"))))
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select("doc_id", "n_words", covered.alias("n_hit"), "spans", "items")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns."""
    for part in _parts(benchmark, window, part_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(part)

        def clean(texts: pa.Array, shared=shared) -> np.ndarray:
            row, *_ = shared.value.hits(find_words(texts, ALPHANUMERIC))
            return np.bincount(row, minlength=len(texts)) == 0

        docs = accepted(docs, clean)
    return docs


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document comes from the benchmark, and from which items."""
    hits = benchmark_hits(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
