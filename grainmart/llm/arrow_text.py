"""Text columns as numpy arrays of bytes and words, cut into pieces so that memory in Python tasks stays bounded."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20
MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
BYTES = np.arange(256)
#: Bytes of words that white space (space, tab to carriage return) separates.
SPACED = ~((BYTES == 0x20) | ((BYTES >= 0x09) & (BYTES <= 0x0D)))
#: Bytes of words made of digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = ((BYTES >= 0x30) & (BYTES <= 0x39)) | ((BYTES >= 0x61) & (BYTES <= 0x7A)) | (BYTES >= 0x80)
#: A-Z to a-z, other bytes unchanged.
LOWER = np.where((BYTES >= 0x41) & (BYTES <= 0x5A), BYTES + 32, BYTES).astype(np.uint8)


def pieces(texts: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of at most ``max_bytes`` of text; one longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def encoded(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8, nulls as empty texts."""
    return pc.fill_null(texts.cast(pa.large_binary()), b"").to_pylist()


@dataclass
class Words:
    """Words of several texts: byte range of each word in ``data``, and the range of words of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # words of text t are bounds[t] to bounds[t + 1]

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = False) -> Words:
        texts_utf8 = encoded(texts)
        data = np.frombuffer(b"\n".join([*texts_utf8, b""]), np.uint8)
        data = LOWER[data] if lower else data.copy()
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = word_bytes[data]
        edges = np.flatnonzero(np.diff(inside))
        text_starts = np.cumsum([0, *(len(t) + 1 for t in texts_utf8)])
        return cls(data, edges[::2], edges[1::2], np.searchsorted(edges[::2], text_starts))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        """Number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.per_text)

    def hashes(self) -> np.ndarray:
        """A 64-bit polynomial hash of each word."""
        return mixed(slice_sums(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends))

    def joined(self, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of the kept words, each followed by one space, and the number of these bytes in each text."""
        starts, ends = self.starts[keep], self.ends[keep]
        steps = np.zeros(len(self.data) + 1, np.int8)
        steps[starts] = 1
        data = self.data.copy()
        data[ends] = 0x20
        ends = ends + 1  # a word that follows after one separator starts where this one ends
        np.subtract.at(steps, ends, 1)
        kept = np.cumsum(steps[:-1], dtype=np.int8).astype(bool)
        sizes = np.concatenate([[0], np.cumsum(ends - starts)])
        return data[kept], np.diff(sizes[np.concatenate([[0], np.cumsum(keep)])[self.bounds]])


def powers(base: int, n: int) -> np.ndarray:
    """base^0 to base^(n-1) modulo 2^64, kept for the next call."""
    if len(_POWERS.get(base, ())) < n:
        out = np.full(max(n, PIECE_BYTES + PIECE_BYTES // 8), base, np.uint64)
        out[0] = 1
        _POWERS[base] = np.multiply.accumulate(out)
    return _POWERS[base][:n]


_POWERS: dict[int, np.ndarray] = {}


def slice_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes: sum of values[i] * BASE^(i - start) over each range, modulo 2^64."""
    running = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=running[1:])
    return (running[ends] - running[starts]) * powers(pow(BASE, -1, 1 << 64), len(values) + 1)[starts]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` consecutive words of one text."""
    at = np.flatnonzero(np.arange(len(words)) + size <= words.bounds[1:][words.text_of])
    return at, mixed(slice_sums(words.hashes(), at, at + size))


def strings(data: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow array of texts or byte strings from their joined bytes and their sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(kind, len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
