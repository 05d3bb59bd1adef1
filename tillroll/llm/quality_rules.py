"""Quality rules for web text, with line frequencies taken over all documents of a host."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.jaccard_join import jaccard_groups
from tillroll.llm.tables import written
from tillroll.llm.text_arrays import Words, chunks, covered, lists, mix, per_text, repeated, span_hashes

#: Characters that mark up, separate or decorate rather than write.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

PROFILE = ("id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, text_key long, lines array<long>, line_words array<int>")


def _profile(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The measures of each text, and its distinct lines with their number of words."""
    raw = Words(batch.column("text"))
    lowered = Words(batch.column("text"), lower=True)
    n = batch.num_rows
    starts_character = (raw.data & 0xC0) != 0x80
    in_word = covered(len(raw.data), raw.start, raw.end)

    breaks = np.flatnonzero(raw.data == 10)
    line_start = np.unique(np.concatenate([raw.offsets[:-1], breaks + 1]))
    line_start = line_start[line_start < len(raw.data)]
    line_end = np.append(line_start[1:], len(raw.data))
    line_end -= (line_end > line_start) & (raw.data[np.maximum(line_end - 1, 0)] == 10)
    word_from, word_to = np.searchsorted(raw.start, line_start), np.searchsorted(raw.start, line_end)
    full = word_to > word_from
    line_start, line_end, word_from, word_to = (x[full] for x in (line_start, line_end, word_from, word_to))
    owner = raw.text[word_from]
    salt = mix(owner.astype(np.uint64))
    again, _ = repeated(span_hashes(raw.data, line_start, line_end) ^ salt)

    at, window = raw.windows(REPEAT_WINDOW)
    _, shared = repeated(window ^ mix(raw.text[at].astype(np.uint64)))
    in_repeat = covered(len(raw.start), at[shared], at[shared] + REPEAT_WINDOW)

    normal = span_hashes(lowered.hash, word_from, word_to)
    seen, _ = repeated(normal ^ salt)
    count = np.bincount(owner[~seen], minlength=n)
    return pa.RecordBatch.from_arrays([
        batch.column("id"), batch.column("host"), pa.array(raw.count, pa.int64()),
        pa.array(per_text(in_word & starts_character, raw.offsets)),
        pa.array(per_text(np.isin(raw.data, np.frombuffer(SYMBOLS, np.uint8)), raw.offsets)),
        pa.array(np.bincount(owner[again], minlength=n)),
        pa.array(per_text(in_repeat, raw.first)),
        batch.column("text_key"),
        lists(normal[~seen].view(np.int64), count, pa.int64()), lists((word_to - word_from)[~seen], count, pa.int32()),
    ], ["id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "text_key", "lines",
        "line_words"])


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_profile, chunks(batches))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                  max_host_percent: int = 8, max_host_documents: int = 5, min_words: int = 10,
                  max_repeat_percent: int = 20, min_left_percent: int = 50) -> DataFrame:
    """Judge every document by its own text and by how often its lines recur on its host.

    Lines are compared as lower-cased words, whatever the spacing. A line that
    more than ``max_host_percent`` percent of a host's different texts contain,
    and more than ``max_host_documents`` of them, counts as boilerplate there
    and is removed. Copying a good page doesn't turn it into boilerplate: exact
    copies of a text count once, and the line must also pass the percentage, on
    two texts at least, when near copies count once. A document fails as
    depleted when what is left has under ``min_words`` words or under
    ``min_left_percent`` percent of its distinct lines' words. It fails by
    itself when it has under ``min_words`` words or when over
    ``max_repeat_percent`` percent of them lie in repeated five-word windows.

    Returns a row per input row: ``id_col``, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, n_boilerplate_words. A null
    text has no words and fails. Rows without a host form one host. Repeated
    rows are judged alike, and other columns are ignored.

    Line counts are combined in each task before they are shuffled, so a line
    on a third of all pages is one row per task. Frequent lines are joined back
    from a written table, which Spark broadcasts when it is small.
    """
    profiles = written(
        docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(host_col, F.lit("")).alias("host"),
                    F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
        .mapInArrow(_profiles, PROFILE).withColumn("row", F.monotonically_increasing_id()), "line-profiles")
    one_each = profiles.groupBy("host", "text_key").agg(F.min("row").alias("row"))
    texts = one_each.groupBy("host").agg(F.count("*").alias("texts"))
    lines = profiles.join(one_each.select("row"), "row", "left_semi").select(
        "host", "text_key", F.explode("lines").alias("line"))
    common = written(
        lines.groupBy("host", "line").count().where(F.col("count") > max_host_documents).join(texts, "host")
        .where(100 * F.col("count") > max_host_percent * F.col("texts")).select("host", "line"), "common-lines")
    carriers = written(lines.join(common, ["host", "line"]), "common-line-texts")
    alike = jaccard_groups(
        docs.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
        .join(carriers.select("text_key"), "text_key", "left_semi").dropDuplicates(["text_key"]), id_col="text_key")
    grouped = written(carriers.join(alike.select("text_key", "component_id"), "text_key"), "grouped-texts")
    copies = (
        grouped.select("host", "component_id", "text_key").distinct()
        .groupBy("host", "component_id").agg((F.count("*") - 1).alias("copies"))
        .groupBy("host").agg(F.sum("copies").alias("copies")))
    frequent = written(
        grouped.select("host", "line", "component_id").distinct().groupBy("host", "line").count()
        .join(texts, "host").join(copies, "host")
        .where((F.col("count") > 1) & (100 * F.col("count") > max_host_percent * (F.col("texts") - F.col("copies"))))
        .select("host", "line"), "frequent-lines")
    removed = (
        profiles.select("row", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("part"))
        .select("row", "host", F.col("part.lines").alias("line"), F.col("part.line_words").alias("words"))
        .join(frequent, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("removed")))
    distinct_words = F.aggregate("line_words", F.lit(0).cast("long"), lambda total, x: total + x)
    judged = profiles.withColumn("distinct_words", distinct_words).drop("lines", "line_words").join(
        removed, "row", "left")
    gone = F.coalesce("removed", F.lit(0).cast("long"))
    left = F.col("distinct_words") - gone
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    depleted = (gone > 0) & ((left < min_words) | (100 * left < min_left_percent * F.col("distinct_words")))
    return judged.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", failed.alias("base_failed"), (~failed & ~depleted).alias("kept"),
                         gone.alias("n_boilerplate_words"))
