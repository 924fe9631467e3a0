"""Vectorised word and shingle hashes over Arrow string columns.

Texts are cut into words by a class of bytes and hashed without a Python loop
over words: a prefix sum of byte values times powers of an odd base gives the
hash of any stretch of bytes, since the base has an inverse modulo 2**64.
Work proceeds in blocks of whole texts, so memory follows the block size and
the longest text rather than the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Fixed pseudo-random values per byte, so that runs of equal bytes do not cancel out.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def byte_class(excluded: list[tuple[int, int]]) -> np.ndarray:
    """Bytes that belong to words: all but the ``excluded`` closed ranges."""
    keep = np.ones(256, bool)
    for low, high in excluded:
        keep[low : high + 1] = False
    return keep


#: Words end at ASCII white space only.
SPACED_WORDS = byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
PLAIN_WORDS = byte_class([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), _BASE if kind == "base" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass
class Words:
    """Words of consecutive texts; those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    first: int  # row of the first text in the batch
    bounds: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``size`` words within a text, and their bounds per text.

        A text with fewer words, but at least one, has its whole word sequence as its one shingle.
        """
        counts = np.diff(self.bounds)
        h, out = self.hashes, np.zeros(max(0, len(self.hashes) - size + 1), np.uint64)
        for k in range(size):
            out = out * np.uint64(_BASE) + h[k : k + len(out)]
        owner = np.repeat(np.arange(len(counts)), counts)
        keep = owner[: len(out)] == owner[size - 1 :][: len(out)]
        out, of = mix(out[keep]), owner[: len(out)][keep]
        short = np.flatnonzero((counts > 0) & (counts < size))
        if len(short):
            whole = np.zeros(len(short), np.uint64)
            for k in range(size - 1):
                here = counts[short] > k
                whole[here] = whole[here] * np.uint64(_BASE) + h[self.bounds[short[here]] + k]
            out, of = np.concatenate([out, mix(whole ^ np.uint64(size))]), np.concatenate([of, short])
            order = np.argsort(of, kind="stable")
            out, of = out[order], of[order]
        return out, np.searchsorted(of, np.arange(len(counts) + 1))


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return offsets, np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


def hashed_words(texts: pa.Array, letters: np.ndarray) -> Iterator[Words]:
    """Hash the words of every text, A-Z read as a-z; NULL counts as an empty text."""
    offsets, data = _bytes(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        at = offsets[row : end + 1] - offsets[row]
        raw = data[offsets[row] : offsets[end]]
        word = letters[raw]
        starts, ends = word.copy(), word.copy()
        starts[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        inner = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(raw))]
        starts[inner] = word[inner]
        ends[inner - 1] = word[inner - 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[_LOWER[raw]] * _power("base", len(raw)), out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * _power("inverse", len(raw) + 1)[starts])
        yield Words(row, np.searchsorted(starts, at), hashes)
        row = end


@dataclass
class Lines:
    """Stripped lines of consecutive texts, empty ones included."""

    text: np.ndarray  # row of each line's text in the batch
    number: np.ndarray  # place of the line in its text
    chars: np.ndarray
    hash_a: np.ndarray
    hash_b: np.ndarray


def hashed_lines(texts: pa.Array) -> Iterator[Lines]:
    """Hash every line without its ASCII white space at both ends, A-Z read as a-z; two independent hashes."""
    offsets, data = _bytes(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        at = offsets[row : end + 1] - offsets[row]
        raw = data[offsets[row] : offsets[end]]
        breaks = np.flatnonzero(raw == 10)
        starts = np.sort(np.concatenate([at[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([at[1:], breaks]), kind="stable")
        solid = np.append(np.flatnonzero(SPACED_WORDS[raw]), len(raw) + 1)
        first = np.minimum(solid[np.searchsorted(solid, starts)], ends)
        last = np.searchsorted(solid, ends) - 1
        last = np.where(first < ends, solid[np.maximum(last, 0)] + 1, first)
        chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        hashes = []
        for values in (_BYTE_VALUES, _BYTE_VALUES[::-1]):
            sums = np.zeros(len(raw) + 1, np.uint64)
            np.cumsum(values[_LOWER[raw]] * _power("base", len(raw)), out=sums[1:])
            hashes.append(mix((sums[last] - sums[first]) * _power("inverse", len(raw) + 1)[first]))
        counts = np.diff(np.searchsorted(breaks, at)) + 1
        number = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
        yield Lines(row + np.repeat(np.arange(end - row), counts), number, chars[last] - chars[first], *hashes)
        row = end


def long_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow list column of the stretches ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def hashed_trigrams(texts: pa.Array, buckets: int) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    """Sparse rows of hashed byte trigrams: columns and values of unit length, for blocks of texts from a first row."""
    offsets, data = _bytes(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        raw = data[offsets[row] : offsets[end]].astype(np.uint32)
        codes = (raw[:-2] << np.uint32(16)) + (raw[1:-1] << np.uint32(8)) + raw[2:] if len(raw) > 2 else raw[:0]
        columns = (codes * np.uint32(2654435761) >> np.uint32(8)) % np.uint32(buckets)
        out = []
        for a, b in zip(offsets[row:end] - offsets[row], offsets[row + 1 : end + 1] - offsets[row], strict=True):
            counts = np.bincount(columns[a : max(a, b - 2)], minlength=0)
            found = np.flatnonzero(counts)
            values = np.sqrt(counts[found])
            out.append((found, values / max(np.linalg.norm(values), 1e-9)))
        yield row, out
        row = end
