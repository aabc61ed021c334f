"""Words of whole texts as 64-bit hashes, computed for a column of texts at once.

Several jobs compare documents by words: they need each document's words in
order, not the strings.  ``find_words`` reads the UTF-8 bytes of an Arrow text
column, lower-cases A-Z and returns a hash per word with the words of all
documents laid end to end.  It works through the bytes in blocks, so memory
beyond the result does not depend on how long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 17

# Bytes that end a word: white space only, or everything but letters, digits and non-ASCII text.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_BASE = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = []


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their high and low parts can serve as hashes."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers and their inverses modulo 2**64, for ``n`` positions at least."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, BLOCK + 4096)
        steps = [np.full(size, base, dtype=np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64))]
        for step in steps:
            step[0] = 1
        _POWERS[:] = [np.cumprod(step, dtype=np.uint64) for step in steps]
    return _POWERS[0], _POWERS[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and where each text starts (one more offset marks the end); null reads as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


class Words(NamedTuple):
    """The words of several texts laid end to end."""

    hashes: np.ndarray
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    offsets: np.ndarray  # first word of each text; one more marks the end


def marked(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each byte is one that the table of 256 booleans marks."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), dtype=bool)


def _spans(data: np.ndarray, cuts: np.ndarray, in_word: np.ndarray, parts: tuple | None) -> tuple[np.ndarray, np.ndarray]:
    inside = marked(data, in_word)
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[cuts] = True
    for left, right in parts or ():
        edge[1:-1] |= marked(data[:-1], left) & marked(data[1:], right)
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))


def find_words(
    texts: pa.Array, in_word: np.ndarray = SPACED, same_case: bool = True, parts: tuple | None = None
) -> Words:
    """All words of a text column in order.

    ``in_word`` tells the bytes that words consist of.  With ``same_case`` the
    letters A-Z count as a-z.  ``parts`` cuts words further: between two bytes
    that a pair of its tables marks as left and right.
    """
    data, offsets = text_bytes(texts)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    at = 0
    while at < len(data):
        to = min(len(data), at + BLOCK)
        if to < len(data) and in_word[data[to - 1]] and in_word[data[to]]:
            # Cut between words: go back to the last separator, or on to the next when the block is one word.
            gaps = np.flatnonzero(~in_word[data[at:to]])
            if len(gaps):
                to = at + int(gaps[-1]) + 1
            while to < len(data) and in_word[data[to - 1]] and in_word[data[to]]:
                more = np.flatnonzero(~in_word[data[to : to + BLOCK]])
                to = to + int(more[0]) if len(more) else min(len(data), to + BLOCK)
        cuts = offsets[np.searchsorted(offsets, at, "left") : np.searchsorted(offsets, to, "right")] - at
        first, last = _spans(data[at:to], cuts, in_word, parts)
        power, inverse = _powers(to - at)
        letters = np.frombuffer(data[at:to].tobytes().lower(), dtype=np.uint8) if same_case else data[at:to]
        total = np.zeros(to - at + 1, dtype=np.uint64)
        np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * power[: to - at], out=total[1:])
        found.append((mixed((total[last] - total[first]) * inverse[first]), first + at, last + at))
        at = to
    if not found:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets, "left"))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words; position i covers words i to i + length - 1."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, length):
        out = mixed(out * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + n])
    return out


def packed(values: np.ndarray, width: int) -> bytes:
    """Numbers below 256**width by bytes of equal rank, which compresses well when high bytes are mostly zero."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    """The numbers that ``packed`` was given."""
    planes = np.frombuffer(data, dtype=np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel()


def slices(texts: pa.Array, limit: int = 1 << 22, rows: int = 4096) -> Iterator[tuple[int, int]]:
    """Cut a text column into row ranges of at most ``rows`` texts and about ``limit`` bytes; a longer text is a range of its own."""
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
        to = min(max(at + 1, to), at + rows, len(texts))
        yield at, to
        at = to
