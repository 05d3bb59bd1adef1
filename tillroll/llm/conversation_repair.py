"""Repair of conversations whose turns are missing, repeated, empty or out of order.

A repaired conversation is empty, or has an optional system turn and then user and assistant turns in alternation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that a task hands on at a time.
BATCH = 1000

BLANKS = " \t\n\x0b\f\r"

#: What a conversation's turns so far end with, and where the next role leads.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The role that a new or renamed turn gets after each of them.
ADDED = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns to add at the end, so that it is complete.
LACKING = (0, 2, 1, 0)

INSERT_COST, NEW_ROLE_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1
#: Letters of the edits as digits, in their ASCII order. Three digits belong to each turn: up to two insertions before
#: it and its own edit. Digits not needed stay 0, so that an edit list which ends earlier comes first.
DIGIT = {"D": 1, "I": 2, "K": 3, "R": 4}
LETTER = {digit: letter for letter, digit in DIGIT.items()}
BITS = 9
#: Turns whose digits one weight holds.
BLOCK = 64

#: Of a turn's kind: its role's initial, whether it must go, and whether it is truncated.
INITIALS = ("s", "u", "a", "")
MUST_GO, TRUNCATED = 4, 8


def _digits(letters: str) -> int:
    return sum(DIGIT[letter] << (6 - 3 * place) for place, letter in enumerate(letters))


def _letters(digits: int, turns: int) -> str:
    places = (digits >> 3 * place & 7 for place in range(3 * turns - 1, -1, -1))
    return "".join(LETTER[digit] for digit in places if digit)


def _edges(kind: int) -> list[tuple[int, int, int, int]]:
    """The cheapest edits for a turn of this kind: state before, state after, cost and digits."""
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for before in range(4):
        state = before
        for inserted in range(3):
            ways = [(state, DELETE_COST, "D")]
            if not kind & MUST_GO:
                extra = TRUNCATED_COST if kind & TRUNCATED else 0
                if (initial := INITIALS[kind & 3]) in NEXT[state]:
                    ways.append((NEXT[state][initial], extra, "K"))
                ways.append((ADDED[state], extra + NEW_ROLE_COST, "R"))
            for after, cost, letter in ways:
                new = cost + INSERT_COST * inserted, _digits("I" * inserted + letter)
                best[before, after] = min(new, best.get((before, after), new))
            state = ADDED[state]
    return [(before, after, *way) for (before, after), way in best.items()]


EDGES = [_edges(kind) for kind in range(16)]


class CheapestRepair:
    """Finds the cheapest edits of one conversation, and of equally cheap ones those that come first in ASCII order.

    The edits form an acyclic graph: from each state before a turn to each state after it. A weight is one whole
    number. Its high digits are the cost, its low digits the letters of the edits, at a fixed place for each turn, so
    the least sum decides both. After each block of turns, the letters are put aside and replaced by their rank among
    the states, which keeps weights short however long the conversation is.
    """

    def __init__(self):
        self.weights = {NOTHING: 0}
        self.ranks = [NOTHING]  # the states at the start of the block, by their letters so far
        self.blocks: list[dict[int, tuple[int, str]]] = []
        self.turns: list[int] = []

    def add(self, kind: int) -> None:
        self.turns.append(kind)
        if len(self.turns) == BLOCK:
            self._close_block()

    def _close_block(self) -> None:
        size = BITS * len(self.turns)
        weights = {state: weight << size for state, weight in self.weights.items()}
        for place, kind in enumerate(self.turns, 1):
            shift, after = size - BITS * place, {}
            for start, end, cost, digits in EDGES[kind]:
                if start in weights:
                    weight = weights[start] + (cost << size + 2) + (digits << shift)
                    if end not in after or weight < after[end]:
                        after[end] = weight
            weights = after
        history = {state: weight & (1 << size + 2) - 1 for state, weight in weights.items()}
        self.blocks.append({state: (self.ranks[low >> size], _letters(low & (1 << size) - 1, len(self.turns)))
                            for state, low in history.items()})
        self.ranks = sorted(history, key=history.get)
        self.weights = {state: (weights[state] >> size + 2 << 2) + rank for rank, state in enumerate(self.ranks)}
        self.turns = []

    def result(self) -> tuple[int, str]:
        """The cost and the initials of the edits."""
        if self.turns:
            self._close_block()
        weight, state = min(((w + (INSERT_COST * LACKING[state] << 2) << BITS) + _digits("I" * LACKING[state]), state)
                            for state, w in self.weights.items())
        parts = ["I" * LACKING[state]]
        for block in reversed(self.blocks):
            state, letters = block[state]
            parts.append(letters)
        return weight >> BITS + 2, "".join(reversed(parts))


#: Pairs of neighbouring roles' initials that a sound conversation can have.
LEGAL = {"su", "ua", "au"}
BLANK, DUPLICATE, CUT_SHORT = 1, 2, 3


def _plan(turns: Iterator[tuple]) -> Iterator[tuple]:
    """The faults and the cheapest edits of each conversation."""
    for conv, rows in groupby(turns, key=itemgetter(0)):
        repair, faults, illegal, distinct = CheapestRepair(), [0, 0, 0, 0], 0, 0
        first = last = before = None
        for _, turn, initial, fault in rows:
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            illegal += before is not None and before + initial not in LEGAL
            before = initial
            faults[fault] += 1
            kind = INITIALS.index(initial) if initial in INITIALS else len(INITIALS) - 1
            repair.add(kind + (MUST_GO if fault in (BLANK, DUPLICATE) else TRUNCATED if fault else 0))
        yield conv, last - first + 1 - distinct if distinct else 0, *faults[1:], illegal, *repair.result()


def _apply(turns: Iterator[tuple]) -> Iterator[tuple]:
    """The turns of each repaired conversation, whose first row brings the edits."""
    for conv, rows in groupby(turns, key=itemgetter(0)):
        edits, state, place = iter(next(rows)[1]), NOTHING, 0
        for edit in edits:
            _, _, role, text = next(rows) if edit != "I" else (None, None, None, "")
            if edit == "D":
                continue
            state = NEXT[state][role[0]] if edit == "K" else ADDED[state]
            yield conv, place, edit, role if edit == "K" else ROLES[state], text
            place += 1


def _digest(turns: Iterator[tuple]) -> Iterator[tuple]:
    for conv, rows in groupby(turns, key=itemgetter(0)):
        sha = hashlib.sha256()
        for _, place, _, role, text in rows:
            sha.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield conv, sha.hexdigest()


def _streamed(rows: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Run ``work`` over each partition's rows, which pass through in small batches."""
    names = [field.split()[0] for field in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string()}
    target = pa.schema([(name, types[field.split()[1]]) for name, field in zip(names, schema.split(", "), strict=True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(at, BATCH) for batch in batches for at in range(0, batch.num_rows, BATCH))
        out = work(row for part in parts for row in zip(*(column.to_pylist() for column in part.columns), strict=True))
        while held := list(islice(out, BATCH)):
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in held], schema=target)

    return rows.mapInArrow(run, schema)


def _ordered(rows: DataFrame, *first: str) -> DataFrame:
    """Each conversation's rows in one task, in the order of their turns. They are sorted on disk and never gathered."""
    return rows.repartition("conv").sortWithinPartitions("conv", *first, F.asc_nulls_first("turn"), "role", "digest")


def _turns(turns: DataFrame, id_col: str) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(F.col(id_col).cast("long").alias("conv"), F.col("turn").cast("long").alias("turn"),
                        role.alias("role"), text.alias("text"), F.unhex(F.md5(text)).alias("digest"))


def plan_repairs(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Find the faults of each conversation and its cheapest repair.

    ``turns`` has the columns ``id_col``, turn, role and text. Turns are taken in their order, those without a number
    first; equal numbers are ordered by role and content. Null roles and texts count as empty, and turns without a
    conversation form one of their own.

    A turn is blank, a duplicate (same role and text as an earlier one), or truncated (no final full stop, question or
    exclamation mark); the first that applies counts. Blank and duplicate turns must go. Keeping a turn costs nothing,
    a new role 2, deletion 3, an added empty turn 2, and a truncated turn that stays 1.

    Returns ``id_col``, gaps (turn numbers missing between the first and the last), blank, duplicate, truncated,
    illegal (neighbours whose roles can't follow each other), cost, and audit: the initials of the edits Keep, Rerole,
    Delete and Insert in order, the first in ASCII order of those that cost least.
    """
    rows = _turns(turns, id_col)
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    again = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    judged = rows.select("conv", "turn", "role", "digest", end.alias("end")).withColumn("again", again)
    fault = F.when(F.col("end") == "", BLANK).when(F.col("again"), DUPLICATE).when(
        ~F.col("end").isin(*".!?"), CUT_SHORT).otherwise(0)
    kinds = _ordered(judged.withColumn("fault", fault)).select(
        "conv", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")
    return _streamed(kinds, _plan, "conv long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                   "cost long, audit string").withColumnRenamed("conv", id_col)


def repaired_turns(turns: DataFrame, plans: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Apply the edits of ``plan_repairs``.

    Returns the turns that each conversation then has: ``id_col``, place (from 0), edit, role and text. Rows come in order within a partition, which holds whole conversations.
    """
    edits = plans.select(F.col(id_col).alias("conv"), F.col("audit").alias("role"), F.lit(False).alias("is_turn"))
    both = _turns(turns, id_col).withColumn("is_turn", F.lit(True)).unionByName(edits, allowMissingColumns=True)
    rows = _ordered(both, "is_turn").select(
        "conv", F.when(~F.col("is_turn"), F.col("role")).alias("edits"), "role", "text")
    return _streamed(rows, _apply, "conv long, place long, edit string, role string, text string").withColumnRenamed(
        "conv", id_col)


def conversation_digests(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The SHA-256 of each conversation's lines ``role:text``, in the order in which ``repaired_turns`` leaves them."""
    return _streamed(repaired, _digest, "conv long, sha256 string").withColumnRenamed("conv", id_col)
