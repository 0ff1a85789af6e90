"""Text columns as flat numpy arrays: byte buffers, word spans and 64-bit hashes.

Tasks receive Arrow batches and work on a few megabytes of text at a time, so
memory does not depend on the number of rows.  White space is ``[\\x20\\x09-\\x0D]``
everywhere; bytes of longer UTF-8 characters never collide with it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xD6E8FEB86659FD93)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_LONG_SPAN = 64


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds ``max_bytes`` of text at most, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    # A worker waits for other tasks after this one; what it has freed should go back to the system.
    pa.default_memory_pool().release_unused()


def flat_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and the offsets of each text; a null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    return LOWER[data] if lower else data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each text's range in that list of words.

    ``space`` tells for each byte value whether it stands between words.
    """
    word = ~space[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads] = word[heads]
    last[tails] = word[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A pseudo-random 64-bit value for each value; every seed gives another order."""
    values = (values ^ np.uint64(seed * 0xA24BAED4963EE407 % 2**64)) * _ODD
    values ^= values >> np.uint64(32)
    values *= _ODD_2
    return values ^ (values >> np.uint64(29))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    length = ends - starts
    out = mixed(length.astype(np.uint64))
    rows = np.flatnonzero(length <= _LONG_SPAN)
    at = 0
    while len(rows):
        chunk = eight[starts[rows] + at] & _MASKS[np.minimum(length[rows] - at, 8)]
        out[rows] = mixed(out[rows] ^ chunk)
        at += 8
        rows = rows[length[rows] > at]
    for row in np.flatnonzero(length > _LONG_SPAN):
        out[row] = xxhash.xxh64_intdigest(data[starts[row]:ends[row]].tobytes())
    return out


def run_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive values, built by doubling run lengths."""
    if len(values) < size:
        return np.empty(0, np.uint64)
    total, done, power, width = None, 0, values, 1
    while True:
        if size & width:
            if total is None:
                total = power
            else:
                n = len(values) - done - width + 1
                total = mixed(total[:n] * _ODD_2 + power[done:done + n])
            done += width
        if done == size:
            return total
        power = mixed(power[:-width] * _ODD_2 + power[width:], 1)
        width *= 2


def whole_runs(ranges: np.ndarray, size: int) -> np.ndarray:
    """Positions of the runs of ``size`` words that stay inside one text."""
    text = np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))
    return np.flatnonzero(text[:len(text) - size + 1] == text[size - 1:]) if len(text) >= size else np.empty(0, np.int64)


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in a run of ``size`` that begins at one of ``starts``."""
    edge = np.zeros(length + 1, dtype=np.int32)
    edge[starts] += 1
    edge[starts + size] -= 1
    return np.cumsum(edge[:-1]) > 0


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` in each range of ``offsets``; empty ranges give 0."""
    out = np.zeros(len(offsets) - 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    filled = np.flatnonzero(offsets[1:] > offsets[:-1])
    if len(filled):
        out[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=out.dtype)
    return out


def repeated(values: np.ndarray) -> np.ndarray:
    """The values that occur more than once, sorted."""
    order = np.sort(values)
    return np.unique(order[1:][order[1:] == order[:-1]])


def members(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Positions of the values that the sorted ``table`` of hashes holds.

    A bit map of the leading bits sorts out most values before the search.
    """
    if not len(table):
        return np.empty(0, np.int64)
    maybe = np.zeros(1 << 22, dtype=bool)
    maybe[table >> np.uint64(42)] = True
    rows = np.flatnonzero(maybe[values >> np.uint64(42)])
    near = np.minimum(np.searchsorted(table, values[rows]), len(table) - 1)
    return rows[table[near] == values[rows]]


class HashTable:
    """Numbers by distinct 64-bit keys, for looking up many at once.

    Keys whose slot is taken by an earlier one go to the next, smaller table.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.tables = []
        while len(keys):
            bits = (2 * len(keys)).bit_length()
            slot = self._slots(keys, len(self.tables), bits)
            holder = np.full(1 << bits, -1, dtype=np.int32)
            holder[slot[::-1]] = np.arange(len(keys), dtype=np.int32)[::-1]
            own = holder[slot] == np.arange(len(keys))
            # A free slot holds a key that is never looked for there.
            held, number = np.full(1 << bits, keys[own][0], dtype=np.uint64), np.zeros(1 << bits)
            held[slot[own]], number[slot[own]] = keys[own], values[own]
            self.tables.append((bits, held, number))
            keys, values = keys[~own], values[~own]

    @staticmethod
    def _slots(keys: np.ndarray, seed: int, bits: int) -> np.ndarray:
        return (mixed(keys, seed) >> np.uint64(64 - bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each key, 0 for those that the table lacks, and the positions of these."""
        out, rows = np.zeros(len(keys)), np.arange(len(keys))
        for seed, (bits, held, number) in enumerate(self.tables):
            slot = self._slots(keys[rows], seed, bits)
            found = held[slot] == keys[rows]
            out[rows[found]] = number[slot[found]]
            rows = rows[~found]
        return out, rows
