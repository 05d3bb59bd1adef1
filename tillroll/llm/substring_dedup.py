"""Removal of passages that already occur in earlier documents, by factoring documents against reference blocks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_arrays import Words, chunks, covered, joined, span_hashes, whole_groups

#: Words of the phrase that names a reference block.
PHRASE = 6
#: Bytes kept of a window's hash; together with its phrase's 8 bytes they identify the window.
WINDOW_BYTES = 6

PARSED = "phrase long, id long, start int, windows binary, stop int"
SPANS = "id long, start int, stop int"


def _sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbours; the last ones count fewer."""
    pad = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    low, width = np.concatenate([x, pad]), 1
    while 2 * width <= size:
        low[:-width] = np.minimum(low[:-width], low[width:])
        width *= 2
    return np.minimum(low[:len(x)], low[size - width:size - width + len(x)])


def _later(group: np.ndarray, window: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows repeat one of an earlier place; all come in the order of their places within a group."""
    order = np.lexsort((start, doc, window, group))
    g, w, d, s = group[order], window[order], doc[order], start[order]
    new = np.ones(len(order), bool)
    new[1:] = (g[1:] != g[:-1]) | (w[1:] != w[:-1])
    source = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = np.zeros(len(order), bool)
    later[order] = (d != d[source]) | (s != s[source])
    return later


def _factors(doc: np.ndarray, start: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join neighbouring repeated windows into the longest spans: document, first word, end."""
    if not len(doc):
        return doc, start, start
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1
    return doc[first], start[first], start[last] + window


def _parse(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Split each document into runs of windows that share their lowest phrase.

    Equal windows have equal phrases, so all places where a window can occur
    meet under its phrase. Repeats within the chunk become spans at once, and a
    run that holds nothing else isn't looked up again.
    """
    for batch in chunks(b.sort_by("id") for b in batches):
        words = Words(batch.column("text"))
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        at, hashes = words.windows(window)
        if not len(at):
            continue
        phrases = np.full(len(words.start), np.iinfo(np.uint64).max, np.uint64)
        phrase_at, phrase_hash = words.windows(PHRASE)
        phrases[phrase_at] = phrase_hash
        phrase = _sliding_min(phrases, window - PHRASE + 1)[at]
        doc, start = ids[words.text[at]], at - words.first[words.text[at]]
        repeat = _later(np.zeros(len(at), np.int8), hashes, doc, start)
        span_doc, span_start, span_stop = _factors(doc[repeat], start[repeat], window)

        new = np.ones(len(at), bool)
        new[1:] = (phrase[1:] != phrase[:-1]) | (at[1:] != at[:-1] + 1)
        run = np.flatnonzero(new)
        size = np.diff(np.append(run, len(at)))
        fresh = np.add.reduceat(~repeat, run) > 0
        sent = np.repeat(fresh, size)
        data = np.ascontiguousarray(hashes[sent].view(np.uint8).reshape(-1, 8)[:, :WINDOW_BYTES])
        offsets = np.zeros(int(fresh.sum()) + 1, np.int32)
        np.cumsum(size[fresh] * WINDOW_BYTES, out=offsets[1:])
        runs = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        names = ["phrase", "id", "start", "windows", "stop"]
        yield pa.RecordBatch.from_arrays([
            pa.array(phrase[run][fresh].view(np.int64)), pa.array(doc[run][fresh], pa.int64()),
            pa.array(start[run][fresh], pa.int32()), runs, pa.nulls(len(runs), pa.int32())], names)
        yield pa.RecordBatch.from_arrays([
            pa.array(span_hashes(span_start, np.arange(len(span_doc)), np.arange(len(span_doc)) + 1).view(np.int64)),
            pa.array(span_doc, pa.int64()), pa.array(span_start, pa.int32()), pa.nulls(len(span_doc), pa.binary()),
            pa.array(span_stop, pa.int32())], names)


def _match(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Within each phrase's reference block, find the windows that occur at an earlier place."""
    for batch in whole_groups(batches, "phrase"):
        found = batch.filter(batch.column("stop").is_valid())
        yield found.select(["id", "start", "stop"])
        batch = batch.filter(batch.column("stop").is_null())
        phrase = batch.column("phrase").to_numpy()
        same = np.zeros(len(phrase) + 1, bool)
        same[1:-1] = phrase[1:] == phrase[:-1]
        batch = batch.filter(pa.array(same[1:] | same[:-1]))
        if not batch.num_rows:
            continue
        runs = batch.column("windows")
        _, offsets, data = runs.buffers()
        offsets = np.frombuffer(offsets, np.int32)[runs.offset:runs.offset + len(runs) + 1]
        data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]].reshape(-1, WINDOW_BYTES)
        hashes = np.zeros((len(data), 8), np.uint8)
        hashes[:, :WINDOW_BYTES] = data
        size = np.diff(offsets) // WINDOW_BYTES
        row = np.repeat(np.arange(len(size)), size)
        step = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        doc = batch.column("id").to_numpy()[row]
        start = batch.column("start").to_numpy()[row] + step
        repeat = _later(batch.column("phrase").to_numpy()[row], hashes.view(np.uint64)[:, 0], doc, start)
        doc, start, stop = _factors(doc[repeat], start[repeat], window)
        yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(start, pa.int32()),
                                          pa.array(stop, pa.int32())], ["id", "start", "stop"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out the words that lie in any span."""
    for batch in chunks(batches):
        words = Words(batch.column("text"))
        spans = batch.column("spans")
        owner = np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()) * spans.is_valid().to_numpy(False))
        parts = spans.flatten()
        limit = words.first[owner + 1]
        start = np.minimum(words.first[owner] + parts.field("start").to_numpy(zero_copy_only=False), limit)
        stop = np.minimum(words.first[owner] + parts.field("stop").to_numpy(zero_copy_only=False), limit)
        gone = covered(len(words.start), start.astype(np.int64), stop.astype(np.int64))
        removed = np.bincount(words.text[gone], minlength=batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(words.count, pa.int64()), pa.array(removed),
                                          joined(words, ~gone)], ["id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 20) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also start at an earlier place.

    Earlier means a smaller id, or the same document further to the front.
    Windows are judged on the texts as given, so a passage is kept exactly once.

    Documents are factored as in relative Lempel-Ziv parsing. The reference is
    cut into blocks, one for each phrase, which hold every window whose lowest
    phrase that is. A document is looked up in just the blocks that its own
    windows belong to. Neighbouring windows found in earlier text grow into the
    longest factors. At a factor's ends the windows that only partly overlap it
    are checked one by one, so no repeat is lost between two factors.

    Each task settles the repeats within its own chunks first and sends one row
    per phrase, so a passage that a third of all documents share reaches a block
    once per chunk.

    Returns ``id_col``, n_words, n_removed and kept_text, the words left joined
    by one space. A null text has no words. A document without an id is neither
    searched nor searched for. Rows with the same id count as one document
    stored several times.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spans = (
        texts.where(F.col("id").isNotNull() & F.col("text").isNotNull())
        .mapInArrow(partial(_parse, window=window), PARSED)
        .repartition("phrase").sortWithinPartitions("phrase")
        .mapInArrow(partial(_match, window=window), SPANS)
        .groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    return (
        texts.join(spans, "id", "left")
        .mapInArrow(_cut, "id long, n_words long, n_removed long, kept_text string")
        .withColumnRenamed("id", id_col))
