"""Repair the structure of chat conversations with the cheapest edits.

A repaired conversation is empty, or has an optional system turn and then user and
assistant turns in alternation.  ``repair_path`` finds the edits.  It needs one
short code per turn, not the text: turns are sorted by conversation over all
tasks, and each task solves its own stretch.  A conversation may stretch over
several tasks.  What such a stretch costs between any two states is worked out
first, and the stretches are joined by these few numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.llm import repair_path as P
from stowage.llm.ordering import range_sorted

_TURN = "conv_id long, ends boolean, turn long, role string, digest binary"
_KEYS = ["conv_id", "ends", "turn", "role", "digest"]
_DUE_ROLE = ["user", "user", "assistant", "user"]


def _with_keys(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return turns.select(F.col("conv_id").cast("long"), F.lit(False).alias("ends"), F.col("turn").cast("long"),
                        role.alias("role"), F.unhex(F.md5(text.cast("binary"))).alias("digest"), text.alias("text"))


def judge_turns(turns: DataFrame) -> DataFrame:
    """Each different turn once, with ``copies`` and its first fault; one more row ends each conversation.

    ``fault`` is ``blank``, ``duplicate`` (role and text seen earlier in the
    conversation), ``truncated`` (the last character isn't ``.``, ``!`` or
    ``?``) or null.  Further copies of a turn are always duplicates.
    """
    keyed = _with_keys(turns)
    once = keyed.groupBy(*_KEYS).agg(
        F.count("*").alias("copies"), F.first(F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("filled"),
        F.first(F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("finished"))
    place = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    again = (once.groupBy("conv_id", "role", "digest").agg(F.count("*").alias("n"), F.min(place).alias("earliest"))
             .where("n > 1").select(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d"), "earliest"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    fault = (F.when(~F.col("filled"), "blank").when(place > F.col("earliest"), "duplicate")
             .when(~F.col("finished"), "truncated"))
    judged = once.join(again, same, "left").select(*_KEYS, "copies", fault.alias("fault"))
    return judged.unionByName(judged.select("conv_id").distinct().withColumn("ends", F.lit(True)).withColumn(
        "copies", F.lit(1)), allowMissingColumns=True)


def _code() -> Column:
    """The turn's place in ``repair_path.CODES``."""
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = (F.when(F.col("ends"), ".").when(F.col("fault").isin("blank", "duplicate"), "D")
            .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    return (F.position(code, F.lit(P.CODES)) - 1).cast("int")


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What one stretch of turns costs, from its start to the first end and from the last end on."""
    first = next(batches, None)
    if first is None:
        return
    table = pa.Table.from_batches([first, *batches])
    if not table.num_rows:
        return
    codes = table["code"].to_numpy()
    ends = np.flatnonzero(codes == P.END)
    head = P.costs_to_go(codes[:ends[0] + 1], [0] + 3 * [P.NEVER])[0].tolist() if len(ends) else None
    costs, ranks = P.crossings(codes[ends[-1] + 1:] if len(ends) else codes)
    yield pa.RecordBatch.from_pydict({
        "part": pa.array([table["part"][0].as_py()], pa.int32()), "head": pa.array([head], pa.list_(pa.int64())),
        "costs": pa.array([costs.ravel().tolist()], pa.list_(pa.int64())),
        "ranks": pa.array([ranks.ravel().tolist()], pa.list_(pa.int64())),
        "role": pa.array([None if codes[-1] == P.END else table["initial"][-1].as_py()], pa.string())})


def _join_stretches(stretches: list) -> dict[int, tuple[int, int, str | None]]:
    """For each stretch the states before and after it and the role initial before it, on the least path."""
    after, exits = [0] + 3 * [P.NEVER], {}
    for s in reversed(stretches):
        best = []
        for state in range(4):
            options = [(s.costs[4 * state + t] + after[t], s.ranks[4 * state + t], t) for t in range(4)]
            best.append(min(options))
        exits[s.part] = best
        after = [min(c, P.NEVER) for c in s.head] if s.head else [min(b[0], P.NEVER) for b in best]
    state, role, out = P.START, None, {}
    for s in stretches:
        leaves = exits[s.part][P.START if s.head else state][2]
        out[s.part] = (state, leaves, role)
        state, role = leaves, s.role
    return out


def _planner(borders: dict[int, tuple[int, int, str | None]]) -> Callable:
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        first, last, role = borders[table["part"][0].as_py()]
        codes, initials = table["code"].to_numpy(), table["initial"].to_pylist()
        edits, inserts, states = P.least_path(codes, first, last)
        before = [role] + [None if c == P.END else r for c, r in zip(codes[:-1], initials)]
        illegal = [c != P.END and b is not None and b + r not in ("su", "ua", "au")
                   for b, r, c in zip(before, initials, codes)]
        out = table.drop_columns(["part", "code", "initial"])
        letters = pa.array(list(P.LETTERS)).take(pa.array(edits))
        for name, column in (("edit", letters), ("inserts", pa.array(inserts, pa.int32())),
                             ("due", pa.array(_DUE_ROLE).take(pa.array(states))), ("illegal", pa.array(illegal))):
            out = out.append_column(name, column)
        yield from out.to_batches()
    return plan


_PLAN = f"{_TURN}, copies long, fault string, edit string, inserts int, due string, illegal boolean"


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The edit of every different turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken by number, null first; turns of one number by role and a
    digest of the text.  A null role or text counts as empty, and turns
    without ``conv_id`` form one conversation.  Other columns are ignored.

    ``edit`` is ``D`` (delete), ``K`` (keep) or ``R`` (take the role that is due).
    Before the turn, ``inserts`` empty turns are inserted; ``due`` is the role that
    is due before them, and user and assistant alternate from there.  Of ``copies``
    equal turns of one number all but the first are deleted.  ``illegal`` marks a
    role that can't follow the one before it.  Each conversation has one more
    row, with ``ends`` set, for what is inserted at its end.
    """
    order = [F.col("conv_id"), F.col("ends"), F.col("turn"), F.col("role"), F.col("digest")]
    coded = judge_turns(turns).select("*", _code().alias("code"), F.substring("role", 1, 1).alias("initial"))
    stretches = range_sorted(coded, order)
    # One row per partition reaches the driver.
    summaries = stretches.select("part", "code", "initial").mapInArrow(
        _summaries, "part int, head array<long>, costs array<long>, ranks array<long>, role string").collect()
    borders = _join_stretches(sorted(summaries, key=lambda s: s.part))
    return stretches.select(*_KEYS, "copies", "fault", "part", "code", "initial").mapInArrow(_planner(borders), _PLAN)


def _roles_from(due: str, n: int) -> list[str]:
    return [("user", "assistant")[(k + (due == "assistant")) % 2] for k in range(n)]


def _report(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
    """Faults, edits and the digest of the repaired text of one conversation, read turn by turn."""
    sha, lines, audit, cost = hashlib.sha256(), 0, [], 0
    counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
    numbers, lowest, highest, waiting = 0, None, None, None

    def write(role: str, text: str) -> None:
        nonlocal lines
        sha.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
        lines += 1

    for _, ends, turn, role, _, text, copies, fault, edit, inserts, due, illegal in rows:
        if edit is None:
            if waiting is not None:
                write(waiting, text)
                waiting = None
            continue
        new = _roles_from(due, inserts + 1)
        for inserted in new[:-1]:
            write(inserted, "")
        audit.append("I" * inserts + ("" if ends else edit + "D" * (copies - 1)))
        cost += P.COST["I"] * inserts
        if ends:
            continue
        if turn is not None and turn != highest:
            numbers, lowest, highest = numbers + 1, turn if lowest is None else lowest, turn
        if fault:
            counts[fault] += 1
        counts["blank" if fault == "blank" else "duplicate"] += copies - 1
        counts["illegal"] += illegal + copies - 1
        cost += P.COST[edit] + P.COST["D"] * (copies - 1) + (P.CUT_OFF if fault == "truncated" and edit != "D" else 0)
        waiting = None if edit == "D" else role if edit == "K" else new[-1]
    gaps = highest - lowest + 1 - numbers if numbers else 0
    return (conv_id, gaps, *counts.values(), cost, "".join(audit), sha.hexdigest())


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def _reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    reports = (_report(conv_id, turns) for conv_id, turns in groupby(rows, itemgetter(0)))
    names = [c.split()[0] for c in REPORT.split(", ")]
    while some := list(islice(reports, 5000)):
        yield pa.RecordBatch.from_pydict({n: pa.array(c, pa.string() if n in names[-2:] else pa.int64())
                                          for n, c in zip(names, zip(*some))})


def report_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, what the repair costs, its edits and a digest of the result.

    ``gaps`` counts the missing turn numbers between the lowest and the highest;
    ``audit`` joins the letters of all edits in order; ``repaired_sha256`` is that
    of the repaired turns as ``role:text``, joined by newlines.

    The digest needs a conversation's turns one after another, so they pass
    through one task, but as a stream: none of them is kept.
    """
    plan = plan_repairs(turns).select(*_KEYS, F.lit(None).cast("string").alias("text"), "copies", "fault", "edit",
                                      "inserts", "due", "illegal")
    both = plan.unionByName(_with_keys(turns), allowMissingColumns=True)
    # Each turn's edit comes before its text.
    return (both.repartition("conv_id").sortWithinPartitions(*_KEYS, F.col("edit").isNull())
            .mapInArrow(_reports, REPORT))
