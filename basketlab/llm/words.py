"""Words, shingles and their hashes, computed on the raw UTF-8 bytes of Arrow text columns.

A word is a maximal run of characters other than the space and U+0009 to
U+000D. Those six are single bytes in UTF-8, so words are found with array
operations on a whole block of texts at once, without a Python object per
word. Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
"""Text bytes handled at once; one longer text is handled alone."""

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * _ODD_2
    x = (x ^ (x >> np.uint64(32))) * _ODD_2
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of a block of texts: row r has words bounds[r] to bounds[r + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """One hash per word, of its bytes and their number."""
        return hash_spans(self.data, self.starts, self.ends)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about max_bytes of text, in their order."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def lower_case(data: np.ndarray) -> np.ndarray:
    """Map A-Z (and nothing else) to a-z."""
    return _LOWER[data]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of each text; lower maps A-Z (and nothing else) to a-z."""
    data, offsets = utf8(texts)
    inside = ~SPACE[data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    first, last = offsets[:-1][offsets[:-1] < len(data)], offsets[1:][offsets[1:] > 0] - 1
    begin[first], end[last] = inside[first], inside[last]
    starts = np.flatnonzero(begin)
    return Words(_LOWER[data] if lower else data, starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per span of bytes, eight bytes at a time over all spans."""
    packed = np.zeros((len(data) + 23) // 8 * 8, np.uint8)
    packed[: len(data)] = data
    packed = packed.view("<u8")
    left = ends - starts
    hashed = left.astype(np.uint64) * _ODD
    at, open_ = starts, None
    while len(at):
        word, shift = at >> 3, ((at & 7) << 3).astype(np.uint64)
        eight = (packed[word] >> shift) | ((packed[word + 1] << (np.uint64(63) - shift)) << np.uint64(1))
        eight &= _FIRST_BYTES[np.minimum(left, 8)]
        if open_ is None:
            hashed = mix(hashed ^ eight)
            open_ = np.flatnonzero(left > 8)
            at, left = starts[open_] + 8, left[open_] - 8
        else:
            hashed[open_] = mix((hashed[open_] + _ODD) ^ eight)
            more = left > 8
            open_, at, left = open_[more], at[more] + 8, left[more] - 8
    return hashed


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of size words within each row, and the bounds of the rows.

    A row with fewer words, but at least one, gives one hash of all its words.
    """
    counts = np.diff(bounds)
    ends = np.repeat(bounds[1:], counts)
    place = np.arange(len(hashes))
    taken = np.minimum(size, np.repeat(counts, counts))
    whole = (place + taken <= ends) & ((taken == size) | (place == np.repeat(bounds[:-1], counts)))
    place, taken = place[whole], taken[whole]
    found = hashes[place] + taken.astype(np.uint64) * _ODD
    short = len(taken) and taken.min() < size
    for k in range(1, size):
        step = found * _ODD_2 + hashes[np.minimum(place + k, len(hashes) - 1)]
        found = np.where(taken > k, step, found) if short else step
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(found), np.concatenate([[0], np.cumsum(kept)])
