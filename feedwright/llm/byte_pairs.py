"""Byte-pair encoding of documents, and back.

Byte-pair encoding builds the tokens of a word by many merges, one after the
other.  Here all new words of some texts are first cut by guessing: the longest
known token at every place, from left to right.  A guess is right exactly if no
two neighbours in it would have been merged differently.  That is checked for
all neighbours at once by undoing their merges from the last to the first.  Only
the few words whose check fails are merged step by step.

Words already seen are looked up, so the work grows with different words rather
than with text.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.words import slices, text_bytes
from feedwright.session import ship_package

# How byte-level vocabularies split a text into words: contractions, then letters, numbers or other characters with
# the space before them, then white space.
WORDS = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?(?:\p{L}++|\p{N}++|[^\s\p{L}\p{N}]++)|\s+(?!\S)|\s+")
REMEMBERED = 250_000
ENCODED_BYTES = 1 << 20  # text encoded at a time
DECODED_IDS = 1 << 18  # ids decoded at a time
NEVER = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in a vocabulary file: printable ones for themselves, the rest from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens and merges of a byte-level tokenizer file."""

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as file:
            stored = json.load(file)
        letters = _byte_letters()
        number = stored["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        size = 1 + max([*number.values(), *self.special.values()])
        self.strings = [b""] * size
        for token, i in number.items():
            self.strings[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.strings[i] = token.encode()
        self.spelled = pa.array([*self.strings, b""], pa.large_binary())
        self.of_byte = np.zeros(256, dtype=np.int64)
        for i in number.values():
            if len(self.strings[i]) == 1:
                self.of_byte[self.strings[i][0]] = i

        # Every merged token has two parts and the rank of the merge that makes it; a byte has rank -1.
        self.left, self.right = np.arange(size), np.arange(size)
        self.rank = np.full(size, -1, dtype=np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(stored["model"]["merges"]):
            one, two = merge.split(" ") if isinstance(merge, str) else merge
            a, b, made = number[one], number[two], number[one + two]
            if self.rank[made] >= 0:
                raise ValueError("a token that two different merges make cannot be checked by its parts")
            self.left[made], self.right[made], self.rank[made] = a, b, rank
            self.merges[a, b] = rank, made
        pairs = np.array([[a * size + b, rank] for (a, b), (rank, _) in sorted(self.merges.items())], dtype=np.int64).reshape(-1, 2)
        self.pairs, self.pair_rank = np.append(pairs[:, 0], NEVER), np.append(pairs[:, 1], NEVER)
        self._plant(sorted(number.values()))

    def _plant(self, tokens: list[int]) -> None:
        """Build the prefix tree of all tokens that their own bytes are encoded to; no others can be in a result."""
        whole = self.compatible(self.left, self.right, self.rank) | (self.rank < 0)
        for _, token in sorted(self.merges.values()):
            whole[token] &= whole[self.left[token]] and whole[self.right[token]]
        steps: dict[int, int] = {}
        token_at = [-1]
        for token in tokens:
            node = 0
            for byte in self.strings[token] if whole[token] else b"":
                key = node << 8 | byte
                node = steps.get(key, 0)
                if not node:
                    node = steps[key] = len(token_at)
                    token_at.append(-1)
            if node:
                token_at[node] = token
        order = np.array(sorted(steps.items()), dtype=np.int64).reshape(-1, 2)
        self.steps, self.next_node = np.append(order[:, 0], NEVER), np.append(order[:, 1], 0)
        self.token_at = np.array(token_at)

    def compatible(self, one: np.ndarray, two: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether merging leaves neighbours ``one`` and ``two`` apart up to rank ``until``, for each pair.

        Goes back in time: of the two tokens at the border, the one made last is
        parted again.  At no time may the two have a merge that comes before the
        merges that used them.  Of equal merges the left one comes first.
        """
        good = np.ones(len(one), dtype=bool)
        one, two = one.copy(), two.copy()
        used_one, used_two = (np.broadcast_to(until, len(one)).copy() for _ in range(2))
        live = np.arange(len(one))
        while len(live):
            a, b = one[live], two[live]
            key = a * len(self.rank) + b
            at = np.searchsorted(self.pairs, key)
            merge = np.where(self.pairs[at] == key, self.pair_rank[at], NEVER)
            apart = (merge >= used_one[live]) | (merge > used_two[live])
            good[live[~apart]] = False
            made_a, made_b = self.rank[a], self.rank[b]
            more = apart & ((made_a >= 0) | (made_b >= 0))
            of_one, of_two = live[more & (made_a > made_b)], live[more & (made_a <= made_b)]
            used_one[of_one], one[of_one] = self.rank[one[of_one]], self.right[one[of_one]]
            used_two[of_two], two[of_two] = self.rank[two[of_two]], self.left[two[of_two]]
            live = live[more]
        return good

    def guessed(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest token at each place in turn and where it starts; ``ends`` has the end of every byte's word."""
        token, size = self.of_byte[data], np.ones(len(data), dtype=np.int64)
        live, node, depth = np.arange(len(data)), np.zeros(len(data), dtype=np.int64), 0
        while len(live):
            key = node << 8 | data[live + depth]
            at = np.searchsorted(self.steps, key)
            found = self.steps[at] == key
            live, node, depth = live[found], self.next_node[at[found]], depth + 1
            here = self.token_at[node]
            token[live[here >= 0]], size[live[here >= 0]] = here[here >= 0], depth
            inside = live + depth < ends[live]
            live, node = live[inside], node[inside]
        steps, starts, at = size.tolist(), [], 0
        while at < len(steps):
            starts.append(at)
            at += steps[at]
        starts = np.array(starts, dtype=np.int64)
        return token[starts], starts

    def merged(self, word: bytes) -> list[int]:
        """The tokens of one word by merging its bytes in the order of ranks, of equal ones the left first."""
        token = self.of_byte[np.frombuffer(word, dtype=np.uint8)].tolist()
        before, after = list(range(-1, len(token) - 1)), list(range(1, len(token) + 1))
        waiting = [(self.merges[pair][0], i) for i, pair in enumerate(zip(token, token[1:])) if pair in self.merges]
        heapq.heapify(waiting)
        while waiting:
            rank, i = heapq.heappop(waiting)
            j = after[i]
            now = self.merges.get((token[i], token[j])) if j < len(token) else None
            if not now or now[0] != rank:
                continue  # one of the two has been merged since
            token[i], token[j], after[i] = now[1], -1, after[j]
            if after[i] < len(token):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(token) and (token[k], token[after[k]]) in self.merges:
                    heapq.heappush(waiting, (self.merges[token[k], token[after[k]]][0], k))
        return [t for t in token if t >= 0]

    def decode(self, ids: pa.Array, offsets: np.ndarray) -> list[str]:
        """The texts whose ids lie end to end, each from one offset to the next."""
        known = ids.to_numpy(False)
        known = np.where((known >= 0) & (known < len(self.strings)), known, len(self.strings)).astype(np.int64)
        spelled = self.spelled.take(pa.array(known))
        ends = np.frombuffer(spelled.buffers()[1], dtype=np.int64)[: len(ids) + 1]
        data = memoryview(spelled.buffers()[2] or b"")
        cuts = ends[offsets].tolist()
        return [str(data[a:b], "utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


class Encoder:
    """Token ids of texts; every different word is encoded once."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})") if longest_first else None
        self.forget()

    def forget(self) -> None:
        special = self.vocabulary.special
        self.known = {word: i for i, word in enumerate(special)}  # each word's number, and by number its ids in the pool
        self.pool = np.array(list(special.values()), dtype=np.int32)
        self.place, self.size = np.arange(len(special)), np.ones(len(special), dtype=np.int64)

    def words(self, text: str) -> list[str]:
        """The parts of a text that are encoded by themselves; the tokenizer's special strings are parts of their own."""
        if self.special is None or not self.special.search(text):
            return WORDS.findall(text)
        return [w for i, part in enumerate(self.special.split(text)) for w in ([part] if i % 2 else WORDS.findall(part))]

    def learn(self, words: list[str]) -> None:
        data, offsets = text_bytes(pa.array(words, pa.large_string()))
        token, start = self.vocabulary.guessed(data, np.repeat(offsets[1:], np.diff(offsets)))
        word = np.searchsorted(offsets, start, "right") - 1
        apart = self.vocabulary.compatible(token[:-1], token[1:]) | (word[1:] != word[:-1])
        size = np.bincount(word, minlength=len(words))
        place = np.cumsum(size) - size
        failed = np.unique(word[1:][~apart]).tolist()
        exact = [self.vocabulary.merged(words[i].encode()) for i in failed]
        size[failed] = [len(x) for x in exact]
        place[failed] = len(token) + np.cumsum(size[failed]) - size[failed]
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.place = np.concatenate([self.place, len(self.pool) + place])
        self.size = np.concatenate([self.size, size])
        self.pool = np.concatenate([self.pool, token.astype(np.int32), np.array(list(chain(*exact)), dtype=np.int32)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts laid end to end, and where each text's ids start; one more offset marks the end."""
        found = [self.words(t) for t in texts]
        words = list(chain.from_iterable(found))
        if len(self.known) > REMEMBERED:
            self.forget()
        if new := list(set(words) - self.known.keys()):
            self.learn(new)
        entry = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        size = self.size[entry]
        before = np.concatenate([[0], np.cumsum(size)])
        ids = self.pool[np.repeat(self.place[entry] - before[:-1], size) + np.arange(before[-1])]
        return ids, before[np.cumsum([0, *map(len, found)])]


@lru_cache(maxsize=1)
def _vocabulary(tokenizer_file: str) -> Vocabulary:
    return Vocabulary(tokenizer_file)


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> Encoder:
    return Encoder(_vocabulary(tokenizer_file))


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every document's whole text: ``doc_id`` and ``ids``, one row per row of ``docs``.

    ``tokenizer_file`` is a byte-level tokenizer file that every machine can read.
    Its special strings become their own ids wherever a text holds them; nothing is
    added, cut or filled up.  A null or empty text has no ids.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for a, b in slices(texts, ENCODED_BYTES):
                ids, at = encoder.encode(texts.slice(a, b - a).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids))], names=["doc_id", "ids"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_lists(vocabulary: Vocabulary, lists: pa.Array) -> pa.Array:
    """The text of each list of ids, some lists at a time; a list longer than ``DECODED_IDS`` is decoded alone."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    pieces, at = [pa.array([], pa.string())], 0
    while at < len(lists):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + DECODED_IDS, "right")) - 1)
        part = lists.slice(at, to - at)
        texts = vocabulary.decode(part.flatten(), offsets[at : to + 1] - offsets[at])
        pieces.append(pa.array(texts, pa.string(), mask=part.is_null().to_numpy(False)))
        at = to
    return pa.concat_arrays(pieces)


def decoded(ids: Column, tokenizer_file: str) -> Column:
    """The text that token ids stand for.

    Ids that the file doesn't know and null ids stand for nothing; bytes that are
    not UTF-8 become U+FFFD.  A null list gives null.
    """

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return decode_lists(_vocabulary(tokenizer_file), lists)

    return decode(ids)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of all documents' token ids and of the texts decoded from them; TOKENIZER_DIR names the tokenizer's folder."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), path), 256).alias("decoded_sha256"),
    )
