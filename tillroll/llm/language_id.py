"""Language identification by unigram pieces, summed over all ways to cut a word."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.codepoints import LETTER, codepoint_classes, codepoints
from tillroll.llm.text_arrays import KeyIndex, SpanHasher, chunks, span_hashes

WORD_START = "▁"
#: Documents are sampled by the slot that their id's hash falls in.
HASH_SLOTS = 1 << 50
#: Longer words are read in parts of this many letters.
MAX_LETTERS = 32
MAX_PIECE = 12
#: What a letter costs that no known piece covers.
UNKNOWN = 1e-7
UNDETERMINED = "und"
#: Distinct words whose scores a task remembers.
CACHE_WORDS = 500_000


def letter_pieces(model_file: str) -> list[str]:
    """The pieces of a published SentencePiece vocabulary that are made of letters, in lower case."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if len(p) <= MAX_PIECE and (p.removeprefix(WORD_START) or "a").isalpha())


class PieceModel:
    """Piece probabilities of each language. A word's probability is the sum over all its segmentations."""

    def __init__(self, pieces: list[str], languages: list[str]):
        self.languages = languages
        points, offsets = codepoints(pieces)
        self.index = KeyIndex(span_hashes(points, offsets[:-1], offsets[1:]))
        self.longest = max(map(len, pieces))
        self.chance = np.full((len(pieces) + 2, len(languages)), 1 / len(pieces))
        self.chance[-2] = UNKNOWN
        self.chance[-1] = 0
        self.is_letter = codepoint_classes() == LETTER
        self.known: dict[int, np.ndarray] = {}

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The letter runs of lower-cased texts: code points, first and last place, text."""
        points, offsets = codepoints([t.lower() for t in texts])
        letter = np.zeros(len(points) + 2, bool)
        letter[1:-1] = self.is_letter[points]
        edge = np.zeros(len(points) + 1, bool)
        edge[offsets] = True
        start = np.flatnonzero(letter[1:] & (~letter[:-1] | edge))
        end = np.flatnonzero(letter[:-1] & (~letter[1:] | edge))
        parts = -(-(end - start) // MAX_LETTERS)
        step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start = np.repeat(start, parts) + step * MAX_LETTERS
        end = np.minimum(np.repeat(end, parts), start + MAX_LETTERS)
        return points, start, end, np.searchsorted(offsets, start, side="right") - 1

    def lattice(self, points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For words of one length: the piece from each place (0 is the word's start mark) of each length, or -1."""
        size = int(end[0] - start[0]) + 1
        grid = np.full((len(start), size), ord(WORD_START), np.uint32)
        grid[:, 1:] = points[start[:, None] + np.arange(size - 1)]
        hashes, base = SpanHasher(grid.reshape(-1)), np.arange(len(start)) * size
        found = np.full((size, self.longest + 1, len(start)), -1, np.int32)
        for place in range(size):
            for length in range(1, min(self.longest, size - place) + 1):
                found[place, length] = self.index.find(hashes(base + place, base + place + length))
            lone = found[place, 1] < 0
            found[place, 1, lone] = len(self.chance) - 2
        return found

    def forward(self, lattice: np.ndarray) -> np.ndarray:
        """The probability of all segmentations of the first letters, for each word and language."""
        size = len(lattice)
        total = np.zeros((size + 1, lattice.shape[2], len(self.languages)))
        total[0] = 1
        for place in range(size):
            for length in range(1, min(self.longest, size - place) + 1):
                piece = lattice[place, length]
                if (piece >= 0).any():
                    total[place + length] += total[place] * self.chance[piece]
        return total

    def score(self, points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The log-probability of each word in each language."""
        scores = np.zeros((len(start), len(self.languages)))
        for size in np.unique(end - start):
            at = np.flatnonzero(end - start == size)
            scores[at] = np.log(self.forward(self.lattice(points, start[at], end[at]))[-1])
        return scores

    def fit(self, words: list[str], counts: np.ndarray, rounds: int = 4) -> None:
        """Expectation maximisation on word counts (words by languages)."""
        points, offsets = codepoints(words)
        start, end = offsets[:-1], offsets[1:]
        groups = [np.flatnonzero(end - start == size) for size in np.unique(end - start)]
        lattices = [self.lattice(points, start[at], end[at]) for at in groups]
        for _ in range(rounds):
            expected = np.zeros_like(self.chance)
            for at, lattice in zip(groups, lattices, strict=True):
                size = len(lattice)
                before = self.forward(lattice)
                after = np.zeros_like(before)
                after[size] = counts[at] / before[size]
                for place in range(size - 1, -1, -1):
                    for length in range(1, min(self.longest, size - place) + 1):
                        piece = lattice[place, length]
                        known = np.flatnonzero(piece >= 0)
                        if len(known):
                            part = self.chance[piece[known]] * after[place + length, known]
                            after[place, known] += part
                            part = part * before[place, known]
                            for k in range(part.shape[1]):
                                expected[:, k] += np.bincount(piece[known], part[:, k], len(expected))
            pieces = expected[:-2] + 0.01
            self.chance[:-2] = pieces / pieces.sum(axis=0)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability among all languages."""
        points, start, end, text = self.words(texts)
        if not len(start) or not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        names, first, same = np.unique(span_hashes(points, start, end), return_index=True, return_inverse=True)
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        names = names.tolist()
        new = np.array([i for i, name in enumerate(names) if name not in self.known], np.int64)
        self.known.update(zip((names[i] for i in new), self.score(points, start[first[new]], end[first[new]]),
                              strict=True))
        scores = np.array([self.known[name] for name in names])
        total = np.stack([np.bincount(text, scores[same, k], len(texts)) for k in range(len(self.languages))], axis=1)
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        empty = np.bincount(text, minlength=len(texts)) == 0
        share[empty] = 0
        return [UNDETERMINED if e else self.languages[b] for e, b in zip(empty, best, strict=True)], share


def sample_limit(documents: int, wanted: int) -> int:
    """The hash slots that hold about ``wanted`` of so many documents."""
    return max(1, min(HASH_SLOTS, HASH_SLOTS * wanted // documents))


def train_language_model(labelled: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                         lang_col: str = "lang", sample_documents: int = 500) -> PieceModel:
    """Fit the piece probabilities of every language in ``lang_col``.

    About ``sample_documents`` documents of each language are used, chosen by a
    hash of their id, so the word counts that reach the driver don't grow with
    the corpus. Rows without a language or a text teach nothing.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("lang is not null")
    documents = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(documents)
    pieces = letter_pieces(model_file)
    model = PieceModel(pieces, languages)
    if not languages:
        return model
    limits = F.create_map(*[F.lit(x) for lang, n in documents.items() for x in (lang, sample_limit(n, sample_documents))])
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(HASH_SLOTS)) < limits[F.col("lang")]).where("text is not null")
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            points, start, end, text = shared.value.words(batch.column("text").to_pylist())
            langs, whole = batch.column("lang").to_pylist(), points.tobytes().decode("utf-32-le", "surrogatepass")
            found: dict[tuple[str, str], int] = defaultdict(int)
            for a, b, t in zip(start.tolist(), end.tolist(), text.tolist(), strict=True):
                found[langs[t], whole[a:b]] += 1
            if found:
                lang, word = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(word), pa.array(found.values(), pa.int64())],
                                                 ["lang", "word", "n"])

    counted = (sample.select("lang", "text").mapInArrow(count, "lang string, word string, n long")
               .groupBy("lang", "word").agg(F.sum("n").alias("n")).toArrow())
    words = pc.unique(counted.column("word")).sort()
    counts = np.zeros((len(words), len(languages)))
    counts[pc.index_in(counted.column("word"), words).to_numpy(),
           pc.index_in(counted.column("lang"), pa.array(languages)).to_numpy()] = counted.column("n").to_numpy()
    if len(words):
        model.fit(words.to_pylist(), counts)
    return model


def identify_languages(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    The text's letter runs are scored in each language with a forward pass over
    all their segmentations into pieces of the vocabulary.

    Returns ``id_col``, which may be of any type, even a struct of the whole row,
    lang_pred and score, the language's probability among the model's. ``und`` with score 0 stands for a null text, one without a letter,
    and a model that has learned no language. Equal scores go to the language
    first in the alphabet. Repeated rows and null ids are judged like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            langs, scores = shared.value.predict(pc.fill_null(batch.column("text"), "").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(langs, pa.string()), pa.array(scores)],
                                             ["id", "lang_pred", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    result = StructType([texts.schema["id"]]).add("lang_pred", "string").add("score", "double")
    return texts.mapInArrow(predict, result).withColumnRenamed("id", id_col)
