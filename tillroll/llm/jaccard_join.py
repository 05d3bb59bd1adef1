"""Groups of documents whose sets of five-word shingles overlap by a given share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.tables import written
from tillroll.llm.text_arrays import Words, chunks, lists, mix, per_text, span_hashes, whole_groups

SHINGLE = 5
#: Neighbouring pairs of a document's lowest shingles under which it looks for similar ones.
PAIRS = 40
#: Minima per document, kept as 4 bits each, and how many of them similar documents share at least.
MINIMA, SHARED_MINIMA = 64, 24
#: Shingles and documents in one block of a group's matrix.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 500_000, 5_000

SIGNATURE = "id long, n_shingles long, set_a long, set_b long, minima binary, keys array<long>"
_SEEDS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
_EQUAL_HALVES = np.array([(x & 15 == 0) + (x >> 4 == 0) for x in range(256)], np.uint8)


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in rising order, and their number per text."""
    words = Words(column, lower=True)
    at, hashes = words.windows(SHINGLE)
    short = np.flatnonzero((words.count > 0) & (words.count < SHINGLE))
    text = np.concatenate([words.text[at], short])
    hashes = np.concatenate([hashes, span_hashes(words.hash, words.first[short], words.first[short + 1])])
    order = np.argsort(hashes)
    small = np.uint16 if len(words.count) < 1 << 16 else np.int64
    order = order[np.argsort(text[order].astype(small), kind="stable")]
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.bincount(text[new], minlength=len(words.count))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        hashes, count = _shingles(batch.column("text"))
        offsets = np.concatenate([[0], np.cumsum(count)])
        full = np.flatnonzero(count)
        minima = np.zeros((len(count), MINIMA), np.uint8)
        if len(full):
            for k, seed in enumerate(_SEEDS):
                low = np.minimum.reduceat((hashes ^ (seed >> np.uint64(7))) * seed, offsets[full])
                minima[full, k] = mix(low) >> np.uint64(60)
        packed = minima[:, ::2] << 4 | minima[:, 1::2]
        rank = np.arange(len(hashes)) - np.repeat(offsets[:-1], count)
        at = np.flatnonzero((rank < PAIRS) & (rank + 1 < np.repeat(count, count)))
        sums = [per_text(mix(hashes ^ np.uint64(salt)).view(np.int64), offsets) for salt in (1, 2)]
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array(count), *map(pa.array, sums),
            pa.array([x.tobytes() for x in packed], pa.binary()),
            lists(span_hashes(hashes, at, at + 2).view(np.int64), np.minimum(np.maximum(count - 1, 0), PAIRS),
                  pa.int64())], ["id", "n_shingles", "set_a", "set_b", "minima", "keys"])


def _alike(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    return _EQUAL_HALVES[one ^ others].sum(axis=-1, dtype=np.int32) >= SHARED_MINIMA


def _reach(minima: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all documents that a chain of alike ones connects."""
    links, rest = [], np.arange(len(minima))
    while len(rest):
        stack, rest = [rest[0]], rest[1:]
        while stack and len(rest):
            one = stack.pop()
            near = _alike(minima[one], minima[rest])
            links += [(one, x) for x in rest[near]]
            stack += list(rest[near])
            rest = rest[~near]
    return links


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the documents under each key whose minima are alike."""
    for batch in whole_groups(batches, "key"):
        key, node = batch.column("key").to_numpy(), batch.column("id").to_numpy()
        minima = np.frombuffer(b"".join(batch.column("minima").to_pylist()), np.uint8).reshape(len(key), -1)
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(np.append(first, len(key)))
        leader = np.repeat(first, size)
        member = np.flatnonzero(leader != np.arange(len(key)))
        near = _alike(minima[leader[member]], minima[member])
        links = [np.stack([node[leader[member[near]]], node[member[near]]], axis=1)]
        for start in np.unique(leader[member[~near]]):
            group = slice(start, start + size[np.searchsorted(first, start)])
            links.append(node[group][np.array(_reach(minima[group]), np.int64).reshape(-1, 2)])
        links = np.unique(np.concatenate(links), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        hashes, count = _shingles(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("component"), batch.column("blocks"),
             lists(hashes.view(np.int64), count, pa.int64())], ["id", "component", "blocks", "shingles"])


def _group_matrix(table: pa.Table, percent: int) -> pa.Table:
    """The links within one group of similar documents.

    The group's shared shingles are the columns of a matrix, its documents the
    rows. A document that has too few of them can't reach ``percent`` with any
    other one and isn't opened. The products of the rows left are the sizes of
    all intersections.
    """
    table = table.combine_chunks()
    node = table.column("id").to_numpy()
    sets = table.column("shingles").combine_chunks()
    size = np.diff(sets.offsets.to_numpy())
    tokens, column, seen = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(size)), size)
    shared = seen[column] > 1
    open_rows = np.flatnonzero(100 * np.bincount(row[shared], minlength=len(size)) >= percent * size)
    place = np.full(len(size), -1)
    place[open_rows] = np.arange(len(open_rows))
    use = shared & (place[row] >= 0)
    row, column = place[row[use]], column[use]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]])) if len(column) else column
    overlap = np.zeros((len(open_rows), len(open_rows)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        block = np.zeros((len(open_rows), width), np.float32)
        block[row[part], column[part] - start] = 1
        overlap += block @ block.T
    size, node = size[open_rows], node[open_rows]
    links, rest = [], np.arange(len(node))
    while len(rest):
        stack, rest = [rest[0]], rest[1:]
        while stack and len(rest):
            one = stack.pop()
            common = overlap[one, rest].astype(np.int64)
            near = 100 * common >= percent * (size[one] + size[rest] - common)
            links += [(node[one], x) for x in node[rest[near]]]
            stack += list(rest[near])
            rest = rest[~near]
    links = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Join each document to all it is linked with, directly or through others.

    A document's set holds its distinct five-word shingles in lower case, or
    its whole word sequence if that is shorter. Two documents are linked when
    their intersection has at least ``percent`` percent (75 or more) of their union.

    1. Documents with equal sets are one from here on, however many they are.
    2. Similar documents are put into groups. Where three quarters of a union
       are common, two neighbours in hash order soon are: documents meet under
       such pairs, and those with like minima go into one group. Linked
       documents always meet if they have up to 40 shingles; longer ones miss
       each other with a probability below 1e-9.
    3. A group is a matrix of its shared shingles and its documents. Documents
       with too few of these shingles stay closed; the rest are compared
       exactly. A large group is compared block by block, each pair of blocks in
       a task of its own.

    Returns ``id_col``, n_shingles and component_id, the smallest id that links
    reach. A text without words, or null, has no shingles and stays alone.
    Repeated rows get the same result; a null id stays null and links nothing.
    """
    if percent < 75:
        raise ValueError("percent must be 75 or more")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signatures = written(texts.mapInArrow(_signatures, SIGNATURE), "signatures")
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = written(
        signatures.where("n_shingles > 0 and id is not null").groupBy(*same_set).agg(F.min("id").alias("class_id")),
        "set-classes")
    heads = signatures.join(classes.select(F.col("class_id").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    near = (
        heads.select("id", "minima", F.explode("keys").alias("key"))
        .repartition("key").sortWithinPartitions("key", "id").mapInArrow(_neighbours, "a long, b long"))
    groups = connected_components(near)

    sizes = groups.join(heads.select(F.col("id").alias("node"), "n_shingles"), "node")
    blocks = written(sizes.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).cast("int")
        .alias("blocks")), "group-blocks")
    members = written(groups.join(blocks, "component").select(F.col("node").alias("id"), "component", "blocks"),
                      "group-members")
    own, other = F.pmod(F.xxhash64("id"), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    links = (
        texts.join(members.hint("merge"), "id")  # members grow with the corpus, so they are never broadcast
        .mapInArrow(_sets, "id long, component long, blocks int, shingles array<long>")
        .withColumn("own", own).withColumn("other", other)
        .groupBy("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .applyInArrow(lambda group: _group_matrix(group, percent), "a long, b long"))
    components = connected_components(links)
    named = classes.join(components.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        *same_set, F.coalesce("component", "class_id").alias("component_id"))
    return signatures.drop("minima", "keys").join(written(named, "set-components"), same_set, "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
