"""Texts and their words inside Arrow tasks, as byte arrays.

A word is a run of bytes other than ASCII white space, which is also what ``bytes.split()`` returns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so multiplying by it loses nothing
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def texts_of(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every value; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that memory follows ``max_bytes`` or one long text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            used = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, used + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


@dataclass
class Words:
    """All words of several texts, joined by single spaces into one byte string."""

    joined: bytes
    starts: np.ndarray  # byte position of each word
    ends: np.ndarray
    counts: np.ndarray  # words of each text

    def owners(self) -> np.ndarray:
        """The index of the text that holds each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit number per word from its length and first and last eight bytes.

        Equal words have equal numbers; the reverse must be checked on the words themselves.
        """
        padded = np.frombuffer(b"\0" * 8 + self.joined + b"\0" * 8, np.uint8)
        eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        length = self.ends - self.starts
        kept = _LOW_BYTES[np.minimum(length, 8)]
        head = eight[self.starts + 8] & kept
        tail = np.where(length > 8, eight[self.ends], np.uint64(0))
        return scatter(scatter(head + length.astype(np.uint64)) ^ tail)


def locate_words(texts: list[bytes]) -> Words:
    split = [text.split() for text in texts]
    joined = b" ".join([b" ".join(words) for words in split if words])
    counts = np.fromiter(map(len, split), np.int64, len(split))
    if not joined:
        return Words(b"", np.zeros(0, np.int64), np.zeros(0, np.int64), counts)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    return Words(joined, np.append(0, spaces + 1), np.append(spaces, len(joined)), counts)


def scatter(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over their range."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """One number for each run of ``length`` consecutive words, equal for equal runs."""
    if len(hashes) < length:
        return hashes[:0]
    if length == 1:
        return hashes
    half = length // 2
    halves = hash_runs(hashes, half)
    runs = scatter(halves[:len(halves) - half]) * _MIX + halves[half:]
    return runs if length == 2 * half else scatter(runs[:-1]) * _MIX + hashes[length - 1:]


def sliding_least(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of each ``length`` consecutive values."""
    if len(values) < length:
        return values[:0]
    width, least = 1, values
    while 2 * width <= length:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = length - width
    return np.minimum(least[:-rest], least[rest:]) if rest else least


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def first_equal(strings: list[bytes]) -> np.ndarray:
    """For each string the number of the first equal one."""
    first: dict[bytes, int] = {}
    return np.fromiter((first.setdefault(string, n) for n, string in enumerate(strings)), np.int64, len(strings))
