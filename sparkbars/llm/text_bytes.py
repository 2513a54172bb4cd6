"""Vectorised kernels over the UTF-8 bytes of Arrow string columns.

A word is a maximal run of ASCII letters, digits and non-ASCII characters. Every byte of a non-ASCII character is at
least 0x80, so words can be found byte by byte without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
LETTER = UPPER | (_BYTES >= ord("a")) & (_BYTES <= ord("z"))
DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
WORD = LETTER | DIGIT | (_BYTES >= 0x80)
LOWER = np.where(UPPER, _BYTES + 32, _BYTES).astype(np.uint8)

_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_VALUES = [np.random.default_rng(seed).integers(1, 2**63, 256, np.uint64) for seed in (1, 2)]


class _Powers:
    """Powers of an odd multiplier and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, multiplier: int):
        self.factors = multiplier, pow(multiplier, -1, 2**64)
        self.tables = [np.ones(1, np.uint64)] * 2

    def upto(self, n: int) -> list[np.ndarray]:
        if len(self.tables[0]) < n:
            steps = [np.full(max(n, 1 << 20), factor, np.uint64) for factor in self.factors]
            for step in steps:
                step[0] = 1
            self.tables = [np.cumprod(step, dtype=np.uint64) for step in steps]
        return self.tables


_POWERS = [_Powers(multiplier) for multiplier in _MULTIPLIERS]


def mix(key: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit keys over all their bits."""
    key = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return key ^ (key >> np.uint64(32))


#: Ranges above this many bytes are digested. Polynomials modulo 2**64 can be made to collide from 1024 bytes on, whatever their multiplier.
LONGEST = 512


class RangeHash:
    """Hashes of any byte ranges of `data`, in constant time each for all but long ranges, from prefix sums of a polynomial."""

    def __init__(self, data: np.ndarray, lower: bool = False, variant: int = 0):
        self.data, self.lower, self.variant = data, lower, variant
        values = _VALUES[variant][LOWER] if lower else _VALUES[variant]
        power, self.inverse = _POWERS[variant].upto(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * power[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        hashes = mix((self.sums[end] - self.sums[start]) * self.inverse[start])
        for i in np.flatnonzero(end - start > LONGEST):
            content = self.data[start[i] : end[i]]
            content = LOWER[content] if self.lower else np.ascontiguousarray(content)
            hashes[i] = int.from_bytes(blake2b(content, digest_size=8, salt=bytes([self.variant])).digest(), "little")
        return hashes


class Spans(NamedTuple):
    """Byte ranges in text order; those of text `i` are `first[i]` up to `first[i + 1]`."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array (null counts as empty), and the offsets of its texts in them."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    size = int(at[-1] - at[0])
    return np.frombuffer(data, np.uint8, size, int(at[0])) if size else np.zeros(0, np.uint8), at - at[0]


def pieces(batch: pa.RecordBatch, column: str, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `most` bytes of text, so that memory doesn't follow the batch size."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = (np.cumsum(sizes, dtype=np.int64) - sizes) // most
    borders = [0, *(np.flatnonzero(np.diff(group)) + 1), len(sizes)]
    for start, end in zip(borders, borders[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def runs(member: np.ndarray, offsets: np.ndarray, cut: np.ndarray | None = None) -> Spans:
    """Maximal runs of bytes for which `member` holds; none crosses a text's border or a place where `cut` holds."""
    border = np.zeros(len(member) + 1, bool)
    if cut is not None:
        border[:-1] = cut
    border[offsets] = True
    joined = np.zeros(len(member) + 1, bool)
    joined[1:-1] = member[1:] & member[:-1]
    joined &= ~border
    start = np.flatnonzero(member & ~joined[:-1])
    return Spans(start, np.flatnonzero(member & ~joined[1:]) + 1, np.searchsorted(start, offsets))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[Spans, np.ndarray]:
    """The words of each text, and a hash of each word with A-Z lower-cased."""
    spans = runs(WORD[data], offsets)
    return spans, RangeHash(data, lower=True)(spans.start, spans.end)


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)
