"""Words and lines of Arrow text columns as 64-bit hashes, computed with NumPy.

A word is a run of bytes other than space and the controls 9 to 13; since UTF-8
never uses those bytes inside a character, working on bytes equals working on
characters. Hashes depend on a token's bytes only, so they agree between tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
# Bytes hashed at a time: bounds the temporary arrays, whatever a text's length.
PIECE_BYTES = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (one to one)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15
CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column in one byte array, and where each begins (one more entry than texts).

    A null text counts as empty.
    """
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], pa.large_binary())
    array = pc.fill_null(array.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
    if not len(array) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(array) + 1, np.int64)
    return np.frombuffer(array.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the index of each text's first word (one more entry than texts)."""
    space = SPACE[data]
    before, after = np.append(True, space), np.append(space, True)
    before[offsets] = after[offsets] = True
    starts = np.flatnonzero(~space & before[:-1])
    return starts, np.flatnonzero(~space & after[1:]) + 1, np.searchsorted(starts, offsets)


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    r"""Byte starts and ends of all ``\n``-separated lines, empty ones included, and each text's first line."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    return starts, ends, np.searchsorted(breaks, offsets) + np.arange(len(offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes; spans must be in order and not overlap."""
    out = np.zeros(len(starts), np.uint64)
    inverse, size, i = pow(BASE, -1, 1 << 64), 0, 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + PIECE_BYTES, "right")))
        low, high = starts[i], ends[j - 1]
        if high - low + 1 > size:
            size = max(int(high - low + 1), min(PIECE_BYTES, len(data)) + 1)
            powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(size - 1, BASE, np.uint64)))
            inverses = np.multiply.accumulate(np.append(np.uint64(1), np.full(size - 1, inverse, np.uint64)))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(CODES[data[low:high]] * powers[: high - low], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = mix((sums[e] - sums[s]) * inverses[s] + (e - s).astype(np.uint64))
        i = j
    return out


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of ``size`` tokens within one text begins, and the run's hash."""
    total = max(0, len(hashes) - size + 1)
    rolled = np.zeros(total, np.uint64)
    for j in range(size):
        rolled = rolled * np.uint64(BASE) + hashes[j : j + total]
    last = np.repeat(first[1:], np.diff(first))[:total]
    at = np.flatnonzero(np.arange(total) + size <= last)
    return at, mix(rolled[at])


def join_kept(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray,
              keep: np.ndarray, separator: bytes) -> pa.Array:
    """Each text's kept tokens, joined by a one-byte ``separator``."""
    order = np.flatnonzero(keep)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))[order]
    inner = order[:-1][owner[1:] == owner[:-1]]  # another kept token of the same text follows
    edges = np.bincount(starts[order], minlength=len(data) + 1) - np.bincount(ends[order], minlength=len(data) + 1)
    mask = np.cumsum(edges)[: len(data)] > 0
    data = data.copy()
    data[ends[inner]], mask[ends[inner]] = separator[0], True
    sizes = np.append(0, np.cumsum(mask))[offsets]
    buffers = [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[mask])]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def portions(batches, text: str, most: int = 4 << 20):
    """Arrow batches in slices of about ``most`` bytes of text, so that a task's arrays stay small."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``size`` words of each text as hashes, and where each text's begin.

    A text with fewer words has one run, of all its words; one without words has none.
    """
    data, offsets = text_bytes(column)
    starts, ends, first = word_spans(data, offsets)
    hashes = hash_spans(data, starts, ends)
    at, runs = windows(hashes, first, size)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < size))
    whole = np.array([np.bitwise_xor.reduce(mix(hashes[first[i] : first[i + 1]] + np.arange(first[i + 1] - first[i], dtype=np.uint64))) for i in short], np.uint64)
    who, runs = np.concatenate([owner[at], short]), np.concatenate([runs, whole])
    order = np.lexsort((runs, who))
    who, runs = who[order], runs[order]
    new = np.append(True, (runs[1:] != runs[:-1]) | (who[1:] != who[:-1]))[: len(runs)]
    return runs[new], np.searchsorted(who[new], np.arange(len(first)))


class Lookup:
    """Find values by 64-bit keys, mostly with one look at a hashed slot instead of a search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        """``keys`` must be sorted and distinct."""
        self.keys, self.values = keys, values
        self.shift = np.uint64(64 - max(10, (4 * len(keys)).bit_length()))
        self.slots = np.zeros(1 << (64 - int(self.shift)), np.int32)
        self.slots[self.slot(keys)] = np.arange(len(keys))

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(BASE)) >> self.shift).astype(np.int64)

    def __getitem__(self, wanted: np.ndarray) -> np.ndarray:
        """Values of keys that are all known."""
        if not len(wanted):
            return self.values[:0]
        at = self.slots[self.slot(wanted)]
        other = np.flatnonzero(self.keys[at] != wanted)
        at[other] = np.searchsorted(self.keys, wanted[other])
        return self.values[at]


def count(keys: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each is ``counted``."""
    seen, n = np.unique(keys[counted], return_counts=True)
    every = np.union1d(seen, np.unique(keys[~counted]))
    sums = np.zeros(len(every), np.int64)
    sums[np.searchsorted(every, seen)] = n
    return every, sums
