"""Words and word windows of Arrow text columns as NumPy arrays.

A word is a run of characters other than space and the controls U+0009 to
U+000D. These are single bytes in UTF-8, so words are found on the raw bytes of
a whole batch at once, without a Python object per word. Hashes are 64 bits:
polynomials modulo 2^64 over bytes or words, read off prefix sums, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at a time; a longer single text is handled alone.
CHUNK_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C17
_powers: dict[int, np.ndarray] = {}


def _power(base: int, count: int) -> np.ndarray:
    """base^0 to base^(count-1) modulo 2^64, kept for the next chunk."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if len(known) <= 4 * CHUNK_BYTES:
            _powers[base] = known
    return known[:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """Hashes slices of ``values``; a hash depends on the slice's content alone."""

    def __init__(self, values: np.ndarray):
        self.prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(values)), out=self.prefix[1:])
        self.back = _power(pow(_BASE, -1, 1 << 64), len(values) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.prefix[ends] - self.prefix[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each slice ``values[start:end]``."""
    return SpanHasher(values)(starts, ends)


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice's texts hold at most ``max_bytes`` together, or are a single text."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False),
                          dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its texts; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``flags`` within each text."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


class Words:
    """The words of a chunk of texts.

    ``start`` and ``end`` are byte positions in ``data``, ``hash`` identifies a
    word, ``first[i]:first[i + 1]`` are the words of text ``i``, and ``text``
    and ``last`` give each word's text and the end of that text's words.
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        self.data, self.offsets = utf8_bytes(column)
        if lower:
            self.data = LOWER[self.data]
        inside = ~IS_SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        outside_before, outside_after = edge[:-1].copy(), edge[1:].copy()
        outside_before[1:] |= ~inside[:-1]
        outside_after[:-1] |= ~inside[1:]
        self.start = np.flatnonzero(inside & outside_before)
        self.end = np.flatnonzero(inside & outside_after) + 1
        self.hash = span_hashes(self.data, self.start, self.end)
        self.first = np.searchsorted(self.start, self.offsets)
        self.count = np.diff(self.first)
        self.text = np.repeat(np.arange(len(self.count)), self.count)
        self.last = np.repeat(self.first[1:], self.count)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the hash of every run of ``size`` words within one text."""
        at = np.flatnonzero(self.last - np.arange(len(self.last)) >= size)
        return at, span_hashes(self.hash, at, at + size)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether an earlier one is equal, and whether any other one is."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return again, shared


def covered(count: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``count`` positions lie in any of the half-open spans."""
    depth = np.bincount(starts, minlength=count + 1) - np.bincount(ends, minlength=count + 1)
    return np.cumsum(depth[:count]) > 0


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from its concatenated values and the length of each list."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


class KeyIndex:
    """Looks up many 64-bit keys at once among a fixed set: open addressing in one array."""

    def __init__(self, keys: np.ndarray):
        keys = np.asarray(keys, np.uint64)
        self.shift = np.uint64(64 - max(4, int(len(keys) * 4).bit_length()))
        slots = 1 << (64 - int(self.shift))
        self.keys, self.place = np.zeros(slots + 64, np.uint64), np.full(slots + 64, -1, np.int32)
        self.probes = 0
        left = np.arange(len(keys))
        while len(left):
            if self.probes == 64:
                raise ValueError("too many equal keys")
            at = (mix(keys[left]) >> self.shift).astype(np.int64) + self.probes
            free = self.place[at] < 0
            self.place[at[free]] = left[free]  # of several keys that want a slot, the last one gets it
            left = left[self.place[at] != left]
            self.probes += 1
        taken = self.place >= 0
        self.keys[taken] = keys[self.place[taken]]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key in the set, or -1."""
        found = np.full(len(keys), -1, np.int32)
        home = (mix(keys) >> self.shift).astype(np.int64)
        for step in range(self.probes):
            hit = (self.keys[home + step] == keys) & (self.place[home + step] >= 0)
            found[hit] = self.place[home[hit] + step]
        return found


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``key`` so that all rows of a key come in the same one."""
    held: list[pa.RecordBatch] = []  # rows of the last key so far, which may go on
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if not last and held and held[0].column(key)[0].as_py() == keys[0]:
            held.append(batch)
            continue
        if held or last:
            yield pa.concat_batches([*held, batch.slice(0, last)])
        held = [batch.slice(last)]
    if held:
        yield pa.concat_batches(held)


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    start, text = words.start[keep], words.text[keep]
    later = np.zeros(len(start), np.int64)
    later[1:] = text[1:] == text[:-1]
    sizes = words.end[keep] - start + later
    stop = np.cumsum(sizes)
    at = np.repeat(start - later - (stop - sizes), sizes) + np.arange(stop[-1] if len(stop) else 0)
    data = words.data[at]
    data[(stop - sizes)[later > 0]] = 32
    offsets = np.zeros(len(words.count) + 1, np.int64)
    np.cumsum(np.bincount(text, weights=sizes, minlength=len(words.count)), out=offsets[1:])
    return pa.LargeStringArray.from_buffers(len(words.count), pa.py_buffer(offsets), pa.py_buffer(data)).cast(
        pa.string())
