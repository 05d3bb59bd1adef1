"""Conversation repair against a search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tillroll.llm import conversation_repair as repair

WORD = re.compile(r"[^\x20\x09-\x0D]")
SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, conv string, audit string, place string, edits string"


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        signs = WORD.findall(text)
        found.append("blank" if not signs else "duplicate" if (role, text) in seen else
                     "truncated" if signs[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(turns):
    """The least (cost, edits) and the repaired turns, by trying edits in the order of their cost and letters."""
    found = faults(turns)
    todo = [(0, "", 0, ())]
    seen = set()
    while todo:
        cost, audit, at, out = heapq.heappop(todo)
        initials = "".join(role[:1] for role, _ in out)
        if at == len(turns) and SOUND.fullmatch(initials):
            return cost, audit, out
        state = at, initials[-1:], audit.endswith("II")
        if state in seen:
            continue
        seen.add(state)
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[initials[-1:]]
        new = [r for r in ("user", "assistant") if r[0] in follows]
        todo_more = [(cost + 2, audit + "I", at, (*out, (r, ""))) for r in new]
        if at < len(turns):
            role, text = turns[at]
            todo_more.append((cost + 3, audit + "D", at + 1, out))
            if found[at] not in ("blank", "duplicate"):
                extra = found[at] == "truncated"
                if role and role[0] in follows:
                    todo_more.append((cost + extra, audit + "K", at + 1, (*out, turns[at])))
                todo_more += [(cost + extra + 2, audit + "R", at + 1, (*out, (r, text))) for r in new]
        for one in todo_more:
            heapq.heappush(todo, one)


def conversations():
    """Made-up turns: any roles, blanks, repeats, missing numbers and full stops, one long conversation."""
    rng = random.Random(5)
    made = {}
    for conv in range(150):
        size = rng.randint(1, 9) if conv else 200
        made[conv] = [(None if rng.random() < 0.1 else rng.randint(0, 12 if conv else 500),
                       rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                       rng.choice(["Yes.", "No", " \n", "Why? \t", None, "So be it!", f"It is {rng.random()}."]))
                      for _ in range(size)]
    made[200] = [(0, "user", "x" * 300_000 + "."), (1, "assistant", "Good.")]
    return made


@pytest.fixture(scope="module")
def rows(spark):
    made = conversations()
    return made, spark.createDataFrame([(conv, *turn, "a", "b", "c", "d") for conv, turns in made.items()
                                        for turn in turns], SCHEMA).repartition(7)


def test_equals_a_search_over_all_edits(spark, rows):
    made, df = rows
    plans = repair.plan_repairs(df)
    repaired = repair.repaired_turns(df, plans)
    digests = {r.conv_id: r.sha256 for r in repair.conversation_digests(repaired).collect()}
    results = {r.conv_id: r for r in plans.collect()}
    assert set(results) == set(made)
    for conv, turns in made.items():
        turns = sorted(((t, role or "", text or "") for t, role, text in turns),
                       key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).digest()))
        plain, numbers = [t[1:] for t in turns], [t[0] for t in turns if t[0] is not None]
        found, got = faults(plain), results[conv]
        cost, audit, out = cheapest(plain)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(plain, plain[1:])]
        assert (got.cost, got.audit) == (cost, audit)
        assert (got.blank, got.duplicate, got.truncated) == tuple(map(found.count, ("blank", "duplicate", "truncated")))
        assert got.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        text = "\n".join(f"{role}:{text}" for role, text in out)
        assert digests.get(conv, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest()


def test_empty_table_and_turns_without_a_conversation(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair.plan_repairs(none).count() == 0
    assert repair.repaired_turns(none, repair.plan_repairs(none)).count() == 0
    lost = spark.createDataFrame([(None, 0, "user", "Hello.", "", "", "", ""), (None, 1, "user", "Hello?", "", "", "", "")], SCHEMA)
    plan = repair.plan_repairs(lost).collect()
    assert [(r.conv_id, r.cost, r.audit) for r in plan] == [(None, 2, "KR")]
    assert [r.role for r in repair.repaired_turns(lost, repair.plan_repairs(lost)).collect()] == ["user", "assistant"]
