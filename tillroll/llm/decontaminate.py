"""Search for benchmark items inside documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import acos, ceil, comb, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_arrays import KeyIndex, Words, chunks

SHINGLE = 5
#: The chance that a window as similar as asked for has a fingerprint outside the search radius.
MISS_RATE = 1e-6
#: Pairs of a window and an item that are compared at a time.
PAIRS = 1 << 20

LEAKS = "id long, item_id long, similarity double, first_word int, n_words int"


def search_radius(percent: int, miss_rate: float = MISS_RATE) -> int:
    """How many of 64 bits may differ between texts of ``percent`` percent similarity, but for ``miss_rate`` of them.

    Texts of equal size that share the part j of all shingles have shingle counts at an angle with the cosine
    2j / (1 + j), and each bit of their fingerprints differs with a chance of that angle / pi.
    """
    share = percent / 100
    differs = acos(2 * share / (1 + share)) / pi
    outside, radius = 1.0, -1
    while outside > miss_rate and radius < 63:
        radius += 1
        outside -= comb(64, radius) * differs**radius * (1 - differs) ** (64 - radius)
    return radius


def _bit_sums(hashes: np.ndarray) -> np.ndarray:
    """For each bit of the shingle hashes, how many of the shingles before each place have it set."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:], dtype=np.int32)
    return sums


def _fingerprints(sums: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """SimHash of each run of shingles: the bits that most of them have, a repeated shingle counting each time."""
    votes = 2 * (sums[start + count] - sums[start]) > count[:, None]
    return np.packbits(votes, axis=1).view(np.uint64)[:, 0]


class BenchmarkIndex:
    """A block of benchmark items: all their shingles, and their fingerprints by item size."""

    def __init__(self, items: pa.Table):
        items = items.combine_chunks()
        words = Words(items.column("text").combine_chunks() if items.num_rows else pa.array([], pa.string()), lower=True)
        at, hashes = words.windows(SHINGLE)
        distinct = np.unique(hashes)
        self.shingles = KeyIndex(distinct)
        count = np.maximum(words.count - SHINGLE + 1, 0)
        start = np.cumsum(count) - count
        usable = np.flatnonzero(count)
        ids = items.column("item_id").to_numpy()
        prints = _fingerprints(_bit_sums(hashes), start[usable], count[usable])
        self.bags = {int(i): Counter(hashes[start[i]:start[i] + count[i]].tolist()) for i in usable}
        self.ids = ids
        # Each shingle of each item under one key, to tell whether an item has a shingle.
        owner = np.repeat(np.arange(len(count)), count)
        self.owned = KeyIndex(np.unique(self.owned_key(owner, np.searchsorted(distinct, hashes))))
        self.by_size = {int(size): (usable[count[usable] == size], prints[count[usable] == size])
                        for size in np.unique(count[usable])}


    @staticmethod
    def owned_key(item: np.ndarray, shingle: np.ndarray) -> np.ndarray:
        return (item.astype(np.uint64) << np.uint64(32)) | shingle.astype(np.uint64)


def _within_radius(windows: np.ndarray, items: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of a window and an item whose fingerprints differ in at most ``radius`` bits, some windows at a time.

    Fingerprints are cut into one block more than the radius, so that such a pair is equal in a whole block.
    """
    cuts = np.linspace(0, 64, radius + 2).astype(int)
    blocks = [(np.uint64(low), np.uint64((1 << int(high - low)) - 1)) for low, high in zip(cuts, cuts[1:], strict=False)]
    orders = [np.argsort((items >> shift) & mask) for shift, mask in blocks]
    step = max(1, PAIRS // len(items))
    for first in range(0, len(windows), step):
        part = windows[first:first + step]
        met = np.zeros((len(part), len(items)), bool)
        for (shift, mask), order in zip(blocks, orders, strict=True):
            key, own = ((items >> shift) & mask)[order], (part >> shift) & mask
            for value in np.unique(own):
                low, high = np.searchsorted(key, value), np.searchsorted(key, value, side="right")
                met[np.ix_(own == value, order[low:high])] = True
        window, item = np.nonzero(met)
        near = np.bitwise_count(part[window] ^ items[item]) <= radius
        yield first + window[near], item[near]


def _may_match(index: BenchmarkIndex, shingle: np.ndarray, start: np.ndarray, count: np.ndarray, item: np.ndarray,
               size: int, percent: int) -> np.ndarray:
    """Whether a window's first shingles leave room for the similarity: too many that the item lacks rule it out."""
    lacking = size - ceil(2 * percent * size / (100 + percent))
    possible = np.zeros(len(start), bool)
    for place in range(lacking + 1):
        left = np.flatnonzero(~possible)
        own = shingle[start[left] + np.minimum(place, count[left] - 1)]
        left, own = left[own >= 0], own[own >= 0]
        possible[left[index.owned.find(index.owned_key(item[left], own)) >= 0]] = True
    return possible


def _search(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex, percent: int) -> Iterator[pa.RecordBatch]:
    radius = search_radius(percent)
    for batch in chunks(batches):
        words = Words(batch.column("text"), lower=True)
        at, hashes = words.windows(SHINGLE)
        text = words.text[at]
        shingle = index.shingles.find(hashes)
        known = shingle >= 0
        # A window can't reach the similarity without as large a share of benchmark shingles.
        least = percent * min(index.by_size, default=0) / 100
        promising = np.bincount(text[known], minlength=batch.num_rows) >= max(1, least)
        use = promising[text]
        hashes, shingle, known, text = hashes[use], shingle[use], known[use], text[use]
        if not len(hashes):
            continue
        first = np.searchsorted(text, text)
        last = np.searchsorted(text, text, side="right")
        hits = np.concatenate([[0], np.cumsum(known)])
        sums = _bit_sums(hashes)
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for size, (items, prints) in index.by_size.items():
            start = np.arange(len(hashes))
            count = np.minimum(size, last - first)
            start = start[(start + count <= last)]
            count = count[start]
            rich = 100 * (hits[start + count] - hits[start]) >= percent * size
            start, count = start[rich], count[rich]
            if not len(start):
                continue
            for w, i in _within_radius(_fingerprints(sums, start, count), prints, radius):
                possible = _may_match(index, shingle, start[w], count[w], items[i], int(size), percent)
                for w, i in zip(w[possible], i[possible], strict=True):
                    window = Counter(hashes[start[w]:start[w] + count[w]].tolist())
                    item = index.bags[int(items[i])]
                    common = (window & item).total()
                    similarity = common / (window.total() + item.total() - common)
                    place = int(text[start[w]]), int(items[i])
                    if 100 * similarity >= percent and similarity > best.get(place, (0,))[0]:
                        best[place] = similarity, int(start[w] - first[start[w]]), int(count[w]) + SHINGLE - 1
        if best:
            docs, found = np.array(list(best)).T
            similarity, start, size = zip(*best.values(), strict=True)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(docs)), pa.array(index.ids[found], pa.int64()),
                pa.array(similarity, pa.float64()), pa.array(start, pa.int32()), pa.array(size, pa.int32())],
                ["id", "item_id", "similarity", "first_word", "n_words"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 75, block_chars: int = 16_000_000) -> DataFrame:
    """Find benchmark items (item_id, text) that a document contains, word for word or nearly.

    Every window of a document as long as an item is compared with it. The
    search radius of their SimHash fingerprints follows from ``percent``: one in
    a million windows that are just similar enough lies outside. Fingerprints
    within the radius always agree in one of their blocks, under which items are
    looked up; the pairs found are then compared exactly, by the five-word
    shingles in lower case with their number of occurrences. They match when common shingles make up ``percent`` percent of
    all. Windows with fewer benchmark shingles than that need no fingerprint. A
    document shorter than the item is one window.

    Returns a row per document and item found: ``id_col``, item_id, similarity,
    first_word and n_words of the best window. Items of under five words are too
    short to tell and never match; null texts contain nothing. Repeated
    documents are each reported.

    Items are the query set: they are sent to all tasks in blocks of about
    ``block_chars`` characters, and a larger benchmark takes more passes over the
    documents.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("text")).where(
        "item_id is not null and text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars) or 1
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(BenchmarkIndex(part.toArrow()))
        found.append(texts.mapInArrow(lambda batches, index=index: _search(batches, index.value, percent), LEAKS))
    return reduce(DataFrame.union, found).withColumnRenamed("id", id_col)
