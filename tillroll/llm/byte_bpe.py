"""Byte-level BPE: texts to token ids and back, by the ranks of a published vocabulary."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator
from itertools import chain
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.codepoints import SPACE, codepoint_classes, codepoints
from tillroll.llm.text_arrays import chunks, lists

#: What a character means for the split, given those right after it: a letter, a number, another sign, an apostrophe
#: that opens a contraction of one or two letters, the space or other white space that ends a run before a word,
#: and white space inside a run.
(A_LETTER, A_NUMBER, A_SIGN, SHORT_FORM, LONG_FORM, LAST_SPACE, LAST_WHITE, WHITE) = range(8)
#: What is open after a character: nothing, a run of letters, numbers or signs, a space that joins the next run,
#: a contraction that lacks one or two letters, a run of white space.
(NOTHING, LETTERS, NUMBERS, SIGNS, JOINING, LACKS_ONE, LACKS_TWO, WHITES) = range(8)

#: Memory for the tokens of slices met before, and the longest slice worth it.
CACHE_BYTES, CACHED_LENGTH = 96 << 20, 100
#: Text encoded, and documents decoded, at a time.
ENCODE_BYTES, DECODE_ROWS = 1 << 18, 500
#: What a dictionary needs for an entry, besides its key and value.
SLOT_BYTES = 100


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character, and whether a new slice starts at it."""
    if kind == A_LETTER and state in (LACKS_ONE, LACKS_TWO):
        return (NOTHING if state == LACKS_ONE else LACKS_ONE), False
    if kind in (A_LETTER, A_NUMBER):
        run = LETTERS if kind == A_LETTER else NUMBERS
        return run, state not in (run, JOINING)
    if kind in (A_SIGN, SHORT_FORM, LONG_FORM):
        if state in (SIGNS, JOINING):
            return SIGNS, False
        return {A_SIGN: SIGNS, SHORT_FORM: LACKS_ONE, LONG_FORM: LACKS_TWO}[kind], True
    if kind == WHITE:
        return WHITES, state != WHITES
    return (JOINING if kind == LAST_SPACE else NOTHING), True


class Splitter:
    """Finds where slices start, with a scan over transition functions.

    Each character maps the state before it to the state after it. Such
    functions can be composed in any grouping, and all compositions are among a
    few dozen functions. So the text is cut into lanes that are composed side by
    side, the lanes' functions are scanned in the same way, and each lane then
    runs from its known first state.
    """

    LANE = 64

    def __init__(self):
        self.classes = codepoint_classes()
        maps = [tuple(_step(s, k)[0] for s in range(8)) for k in range(8)]
        maps += [(m[NOTHING],) * 8 for m in maps]  # the first character of a text forgets what came before
        known = {m: i for i, m in reversed(list(enumerate(maps)))}
        names, todo = [known[m] for m in maps], list(known)
        functions = list(maps)
        while todo:
            one = todo.pop()
            for generator in maps:
                both = tuple(generator[s] for s in one)
                if both not in known:
                    known[both] = len(functions)
                    functions.append(both)
                    todo.append(both)
        self.names = np.array(names, np.uint8)
        self.apply = np.array(functions, np.uint8)
        self.compose = np.array([[known[tuple(b[s] for s in a)] for b in functions] for a in functions], np.uint8)
        self.starts = np.array([[_step(s, k)[1] for k in range(8)] for s in range(8)])

    def kinds(self, points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        classes = self.classes[points]
        after = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(points)) - 1  # characters up to the text's end
        one, two = np.append(points[1:], 0), np.append(points[2:], [0, 0])[:len(points)]
        kinds = np.array([A_LETTER, A_NUMBER, A_SIGN, WHITE], np.uint8)[classes]
        last = (classes == SPACE) & (after > 0) & (np.append(classes[1:], SPACE) != SPACE)
        kinds[last] = np.where(points[last] == 32, LAST_SPACE, LAST_WHITE)
        quote = np.flatnonzero((points == 39) & (after > 0))
        kinds[quote[np.isin(one[quote], [ord(c) for c in "stmd"])]] = SHORT_FORM
        quote = quote[after[quote] > 1]
        pairs = one[quote].astype(np.int64) << 32 | two[quote].astype(np.int64)
        kinds[quote[np.isin(pairs, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG_FORM
        return kinds

    def _states(self, names: np.ndarray, state: int) -> np.ndarray:
        """The state before each of a row of functions."""
        if len(names) <= self.LANE:
            states = []
            for name in names:
                states.append(state)
                state = self.apply[name, state]
            return np.array(states, np.uint8)
        lanes = -(-len(names) // self.LANE)
        steps = np.resize(names, lanes * self.LANE).reshape(lanes, self.LANE).T.copy()
        whole = steps[0]
        for step in steps[1:]:
            whole = self.compose[whole, step]
        now = self._states(whole, state)
        out = np.empty_like(steps)
        for k, step in enumerate(steps):
            out[k] = now
            now = self.apply[step, now]
        return out.T.reshape(-1)[:len(names)]

    def split(self, points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The positions at which a slice starts."""
        kinds = self.kinds(points, offsets)
        first = np.zeros(len(points) + 1, np.uint8)
        first[offsets] = 8
        states = self._states(self.names[kinds + first[:-1]], NOTHING)
        return np.flatnonzero(self.starts[states, kinds] | (first[:-1] > 0))


class SliceCache(dict):
    """The tokens of slices met lately, within ``limit`` bytes.

    Slices are looked up in this dictionary once ``fetch`` has been told of them. When it has grown to half of the
    limit, it becomes the old half, from which slices come back when they are met again; the rest is forgotten.
    """

    def __init__(self, merge: Callable[[bytes], tuple[int, ...]], limit: int = CACHE_BYTES):
        super().__init__()
        self.merge, self.limit, self.old, self.held, self.long = merge, limit, {}, 0, []

    def fetch(self, slices: list[str]) -> None:
        for text in self.long:
            del self[text]
        if self.held > self.limit // 2:
            self.old, self.held = dict(self), 0
            self.clear()
        new = set(slices).difference(self)
        self.long = [text for text in new if len(text) > CACHED_LENGTH]
        for text in new:
            ids = self[text] = self.old.get(text) or self.merge(text.encode())
            self.held += SLOT_BYTES + getsizeof(text) + getsizeof(ids)


class ByteBPE:
    """A vocabulary of byte strings, each with its rank, which is also its id."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.sizes = np.array([len(t) for t in self.tokens], np.int32)
        self.splitter = Splitter()
        self.cache = SliceCache(self.merge)

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Join the neighbours of lowest rank, the leftmost first, until no two can be joined."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        rank, end = self.ranks.get, len(piece)
        after, before = list(range(1, end + 1)), list(range(-1, end))
        heap = [(r, i, i + 2) for i in range(end - 1) if (r := rank(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        gone = bytearray(end + 1)
        while heap:
            _, left, stop = heapq.heappop(heap)
            if gone[left] or (middle := after[left]) == end or after[middle] != stop:
                continue
            gone[middle], after[left], before[stop] = 1, stop, left
            if stop < end and (r := rank(piece[left:after[stop]])) is not None:
                heapq.heappush(heap, (r, left, after[stop]))
            if left and (r := rank(piece[before[left]:stop])) is not None:
                heapq.heappush(heap, (r, before[left], stop))
        ids, at = [], 0
        while at < end:
            ids.append(self.ranks[piece[at:after[at]]])
            at = after[at]
        return tuple(ids)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and their number per text."""
        points, offsets = codepoints(texts)
        if not len(points):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        starts = self.splitter.split(points, offsets)
        whole = "".join(texts)
        bounds = starts.tolist()
        slices = [whole[a:b] for a, b in zip(bounds, [*bounds[1:], len(whole)], strict=True)]
        self.cache.fetch(slices)
        parts = [self.cache[s] for s in slices]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        ids = np.fromiter(chain.from_iterable(parts), np.int32, int(sizes.sum()))
        total = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, offsets)]
        return ids, np.diff(total)


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts with the byte-level BPE vocabulary in the file ``vocabulary``.

    The file has a base64 token and its rank per line. Texts are first split
    into slices: contractions, and runs of letters, numbers or other signs with
    the space before them. Each distinct slice is merged once and remembered.
    Special tokens are ordinary text.

    Returns ``id_col``, tokens (the ids) and ends, the byte offset at which each
    token ends. A null or empty text has no tokens. Repeated rows and null ids
    are encoded like any other.
    """
    bpe = docs.sparkSession.sparkContext.broadcast(ByteBPE(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, max_bytes=ENCODE_BYTES):
            ids, count = bpe.value.encode(pc.fill_null(batch.column("text"), "").to_pylist())
            ends = np.cumsum(bpe.value.sizes[ids], dtype=np.int64)
            before = np.concatenate([[0], ends])[np.cumsum(count) - count]
            ends = (ends - np.repeat(before, count)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists(ids, count, pa.int32()),
                                              lists(ends, count, pa.int32())], ["id", "tokens", "ends"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encode, "id long, tokens array<int>, ends array<int>").withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id") -> DataFrame:
    """Turn tokens back into bytes: all columns of ``encode_texts`` and ``decoded``.

    The offsets show where each token's bytes end, so a row whose ids and
    offsets don't fit together is an error.
    """
    bpe = ByteBPE(vocabulary)
    parts = encoded.sparkSession.sparkContext.broadcast((bpe.tokens, bpe.sizes))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, sizes = parts.value
        for batch in (b.slice(at, DECODE_ROWS) for b in batches for at in range(0, b.num_rows, DECODE_ROWS)):
            decoded = []
            for ids, ends in zip(batch.column("tokens"), batch.column("ends"), strict=True):
                ids, ends = ids.values.to_numpy(), ends.values.to_numpy()
                if not np.array_equal(np.diff(ends, prepend=0), sizes[ids]):
                    raise ValueError("tokens and their offsets don't fit together")
                decoded.append(b"".join([tokens[i] for i in ids.tolist()]))
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    return encoded.select(F.col(id_col).alias("id"), "tokens", "ends").mapInArrow(
        decode, "id long, tokens array<int>, ends array<int>, decoded binary").withColumnRenamed("id", id_col)
