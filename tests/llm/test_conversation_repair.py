"""Conversation repair against a search that keeps whole audits; all chat turns are made up."""

import hashlib
import random
import re

import pytest

from stowage.llm.conversation_repair import plan_repairs, report_repairs

TURNS = "conv_id long, turn long, role string, text string, part string, code int"  # the last two names clash


def plain_report(turns):
    """The report of one conversation; every state keeps its least (cost, audit) and the lines so far."""
    numbers = {t for t, _, _ in turns if t is not None}
    seen, faults = set(), []
    for _, role, text in turns:
        filled = re.search(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not filled else "duplicate" if (role, text) in seen else
                      "truncated" if text.rstrip(" \t\n\v\f\r")[-1] not in ".!?" else None)
        seen.add((role, text))
    states = {"": (0, "", ())}

    def add(found, state, cost, audit, lines):
        if state not in found or (cost, audit) < found[state][:2]:
            found[state] = (cost, audit, lines)

    def due(state):
        return "assistant" if state == "u" else "user"

    def with_inserts():
        found = dict(states)
        for _ in range(2):
            for state, (cost, audit, lines) in list(found.items()):
                add(found, due(state)[0], cost + 5, audit + "I", lines + (due(state) + ":",))
        return found

    for (_, role, text), fault in zip(turns, faults):
        found = {}
        for state, (cost, audit, lines) in with_inserts().items():
            add(found, state, cost + 2, audit + "D", lines)
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                if role[:1] == due(state)[0] or (state == "" and role[:1] == "s"):
                    add(found, role[0], cost + more, audit + "K", lines + (f"{role}:{text}",))
                add(found, due(state)[0], cost + 1 + more, audit + "R", lines + (f"{due(state)}:{text}",))
        states = found
    cost, audit, lines = min((v for k, v in with_inserts().items() if k in ("", "a")), key=lambda v: v[:2])
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def _check(spark, conversations):
    rows = [(c, t, r, x, "x", 0) for c, turns in conversations.items() for t, r, x in turns]
    random.Random(0).shuffle(rows)
    df = spark.createDataFrame(rows, TURNS)
    got = {r[0]: tuple(r)[1:] for r in report_repairs(df).collect()}
    in_order = lambda t: (t[0] is not None, t[0] or 0, t[1] or "", hashlib.md5((t[2] or "").encode()).digest())
    assert got == {c: plain_report([(t, r or "", x or "") for t, r, x in sorted(turns, key=in_order)])
                   for c, turns in conversations.items()}


def _random_turn(rng, turn):
    return (rng.choice([turn, turn, turn, None]), rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]),
            rng.choice(["Yes.", "No!", "Cut off", "", " \n", None, f"Answer {turn}.", f"Answer {turn}. \n", f"Half {turn}"]))


def test_short_conversations(spark):
    rng = random.Random(3)
    conversations = {c: [_random_turn(rng, t) for t in range(rng.randint(1, 9))] for c in range(300)}
    conversations[None] = [(0, "user", "Without an id."), (0, "user", "Without an id."), (1, "assistant", "Fine.")]
    _check(spark, conversations)


@pytest.fixture()
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_a_conversation_that_spans_tasks(spark, many_ranges):
    rng = random.Random(4)
    conversations = {c: [_random_turn(rng, t) for t in range(6)] for c in range(8)}
    conversations[4] = [_random_turn(rng, t) for t in range(700)]
    conversations[5] = [(t, "user", f"Always the user {t}.") for t in range(100)]
    _check(spark, conversations)


def test_plan_of_one_conversation(spark):
    turns = [(1, 0, "user", "Hello?", "x", 0), (1, 1, "user", "Anyone?", "x", 0), (1, 2, "user", "So long.", "x", 0)]
    plan = plan_repairs(spark.createDataFrame(turns, TURNS)).orderBy("ends", "turn").collect()
    assert [(r.edit, r.inserts, r.due, r.illegal) for r in plan] == [
        ("D", 0, "user", False), ("K", 0, "user", True), ("R", 0, "assistant", True), (".", 0, "user", False)]


def test_no_turns(spark):
    assert report_repairs(spark.createDataFrame([], TURNS)).collect() == []
