"""Hard negatives: for each anchor and positive, the differently labelled vectors that score almost as high.

Scores are exact whole numbers. They come from float32 matrix products modulo a few small primes, which are fast and
never round, joined by the Chinese remainder theorem.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import written

#: Whole numbers up to here are exact in float32.
FLOAT_EXACT = 1 << 24
#: What a task compares at once: a block of anchors with a slice of all rows, a few anchors at a time.
ANCHOR_BLOCK, ROW_SLICE, TILE = 4096, 4096, 128
#: Tasks of a comparison; with more groups than this, a task handles several.
MAX_TASKS = 10_000
#: The key of a pair that can't be chosen.
UNFIT = np.iinfo(np.int64).min


def prime_moduli(size: int, largest_score: int) -> list[int]:
    """Primes under which products of vectors of ``size`` parts stay exact, enough to tell all scores apart."""
    limit = 2 * int((FLOAT_EXACT / max(size, 1)) ** 0.5)
    sieve = np.ones(limit + 1, bool)
    for n in range(2, int(limit ** 0.5) + 1):
        sieve[n * n::n] = False
    primes, product = [], 1
    for prime in np.flatnonzero(sieve)[:2:-1].tolist():
        if product > 2 * largest_score:
            return primes
        primes.append(prime)
        product *= prime
    raise ValueError("scores are too large for vectors of this length")


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The matrix modulo each prime, with remainders of either sign and at most half of the prime."""
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """All inner products of two sets of vectors, given by their residues."""
    score, product = np.zeros((len(left[0]), len(right[0])), np.int64), 1
    for a, b, p in zip(left, right, primes, strict=True):
        digit = ((a @ b.T).astype(np.int32) - (score % p).astype(np.int32)) % p * pow(product, -1, p) % p
        score += digit.astype(np.int64) * product
        product *= p
    score[score > product // 2] -= product
    return score


def _matrix(table: pa.Table, size: int) -> np.ndarray:
    """The vectors of a table as rows of ``size`` parts; what short ones lack is 0."""
    parts = table["parts"].combine_chunks()
    counts = parts.value_lengths().to_numpy()
    matrix = np.zeros((len(counts), size), np.int64)
    matrix[np.arange(size) < counts[:, None]] = parts.flatten().to_numpy()
    return matrix


def best_rows(anchors: pa.Table, rows: pa.Table, size: int, primes: list[int], fit: Callable, count: int) -> pa.Table:
    """The ``count`` best of the rows that ``fit`` allows each anchor, by score and then by the smaller id.

    Returns the anchors' columns but for their vectors, once for each row found, with found_id and found_score.
    """
    rows = rows.sort_by("id")
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    left, right = (residues(_matrix(side, size), primes) for side in (anchors, rows))
    earlier, count = np.arange(len(ids))[::-1], min(count, len(ids))
    places, found, scores = [], [], []
    for at in range(0, len(anchors) if count else 0, TILE):
        score = exact_products([a[at:at + TILE] for a in left], right, primes)
        keys = np.where(fit(anchors.slice(at, TILE), ids, labels, score), score * len(ids) + earlier, UNFIT)
        chosen = np.argpartition(keys, len(ids) - count, axis=1)[:, len(ids) - count:]
        row, column = np.nonzero(np.take_along_axis(keys, chosen, 1) != UNFIT)
        places.append(row + at)
        found.append(ids[chosen[row, column]])
        scores.append(score[row, chosen[row, column]])
    none = [np.zeros(0, np.int64)]
    return anchors.drop_columns(["parts"]).take(np.concatenate(places or none)).append_column(
        "found_id", pa.array(np.concatenate(found or none))).append_column(
        "found_score", pa.array(np.concatenate(scores or none)))


def _in_grid(anchors: DataFrame, blocks: int, rows: DataFrame, slices: int, compare: Callable, schema: str) -> DataFrame:
    """Compare every block of anchors with every slice of rows. Each pair is a group of its own, of bounded size."""
    def spread(side: DataFrame, own: str, count: int, other: str, others: int) -> GroupedData:
        return side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).repartition(
            min(blocks * slices, MAX_TASKS), "block", "slice").groupBy("block", "slice")

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not (anchors.num_rows and rows.num_rows):
            return pa.schema(fields).empty_table()
        return compare(anchors.select(names), rows)

    names = anchors.columns
    fields = [(field.split()[0], pa.int64()) for field in schema.split(", ")]
    return spread(anchors, "block", blocks, "slice", slices).cogroup(
        spread(rows, "slice", slices, "block", blocks)).applyInArrow(run, schema)


def _first(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("found_score"), "found_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   scale: int = 256) -> DataFrame:
    """Find the ``negatives`` best rows of another label for each anchor and each of its ``positives``.

    Each part of a vector becomes a whole number, floor(scale * part), and a score is an inner product of these. An
    anchor's positives are the best other rows of its label. A negative's score must be between ``least`` and ``most``
    percent of the positive's. Equal scores are ordered by the smaller id.

    Rows without an id or a label, or with a missing, infinite or undefined part, take no part. Short vectors are
    filled with zeros. Of rows that share an id, the one with the least label and vector counts. Scores of about 2^48
    and more are an error.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Anchors meet all
    rows in blocks of bounded size, so a label or a vector that very many rows share does no harm.
    """
    def usable(part: Column) -> Column:
        return part.isNotNull() & ~F.isnan(part) & (F.abs(part) < F.lit(float("inf")))

    vector = F.col(vector_col)
    row = F.struct(F.col(label_col).cast("long").alias("label"),
                   F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("parts"))
    rows = written(
        vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vector.isNotNull()
                      & F.forall(vector, usable))
        .groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(row).alias("row"), F.max(is_anchor).alias("anchor"))
        .select("id", "row.*", "anchor"), "vectors")
    square = F.aggregate("parts", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    total, anchor_count, size, largest = rows.agg(
        F.count("*"), F.count_if("anchor"), F.max(F.size("parts")), F.max(square)).first()
    if (largest or 0) * 2 * ROW_SLICE >= 1 << 62:
        raise ValueError("scores are too large to be compared exactly")
    size = max(size or 0, 1)
    primes = prime_moduli(size, int(largest or 0))  # no score exceeds the largest vector's with itself
    slices, blocks = total // ROW_SLICE + 1, anchor_count // ANCHOR_BLOCK + 1

    def same_label(anchors: pa.Table, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return (labels == anchors["label"].to_numpy()[:, None]) & (ids != anchors["id"].to_numpy()[:, None])

    def almost_as_high(anchors: pa.Table, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
        bar = anchors["positive_score"].to_numpy()[:, None]
        return (labels != anchors["label"].to_numpy()[:, None]) & (100 * scores >= least * bar) & (
            100 * scores <= most * bar)

    anchors = rows.where("anchor").drop("anchor")
    others = rows.drop("anchor").toDF("id", "label", "parts")  # columns of its own, as both sides come from one table
    near = _in_grid(anchors, blocks, others, slices, lambda a, b: best_rows(a, b, size, primes, same_label, positives),
                    "id long, label long, found_id long, found_score long")
    pairs = written(_first(near, ["id"], positives).select(
        "id", F.col("found_id").alias("positive_id"), F.col("found_score").alias("positive_score")).join(
        anchors, "id"), "positives")
    found = _in_grid(pairs, blocks * positives, others, slices,
                     lambda a, b: best_rows(a, b, size, primes, almost_as_high, negatives),
                     "id long, positive_id long, positive_score long, label long, found_id long, found_score long")
    return _first(found, ["id", "positive_id"], negatives).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("found_score").alias("negative_score"))
