"""Cheapest edits that bring a sequence of chat roles into legal order.

Turns are read one after another by an automaton whose state is the last role
kept: none yet, system, user or assistant.  An edit is one letter: ``D`` deletes
a turn, ``K`` keeps it, ``R`` gives it the role that is due, and ``I`` inserts the
turn that is due before it.  Every conversation ends with an END turn, which can be
read only at a legal end and leads back to the first state, so any number of
conversations form one sequence.

First the cheapest cost from every node (turn, state) to the end is worked out.
The arcs that keep to it spell the audits to choose from.  Prefix doubling ranks
the nodes by their least audits of 1, 2, 4, ... letters, and the pointers doubled
with them lead along the least path.  No two edits of a node share a letter, and no
audit is the beginning of another one, so an audit belongs to one path only.
"""

from __future__ import annotations

import numpy as np

START, SYSTEM, USER, ASSISTANT = range(4)
#: Turns by the initial of their role (x: any other), in capitals if cut off; D must be deleted.
CODES = "suaxSUAXD."
END = CODES.index(".")
LETTERS = ".DIKR"  # in ASCII order; the end has a letter of its own
COST = {"D": 2, "K": 0, "R": 1, "I": 5}
CUT_OFF = 5
NEVER = 1 << 40
DUE = [USER, USER, ASSISTANT, USER]  # the state after the turn that is due


def _arcs(code: str, state: int) -> dict[str, tuple[int, int]]:
    """Cost and next state of every edit that reads one turn."""
    if code == ".":
        return {".": (0, START)} if state in (START, ASSISTANT) else {}
    arcs = {"D": (COST["D"], state)}
    if code != "D":
        extra = CUT_OFF if code.isupper() else 0
        own = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(code.lower())
        if own == DUE[state] or (own == SYSTEM and state == START):
            arcs["K"] = (COST["K"] + extra, own)
        arcs["R"] = (COST["R"] + extra, DUE[state])
    return arcs


_ARCS = [[_arcs(code, state) for state in range(4)] for code in CODES]
_COSTS = np.array([[[arcs.get(x, (NEVER, 0))[0] for x in LETTERS] for arcs in row] for row in _ARCS])
_NEXT = np.array([[[arcs.get(x, (0, 0))[1] for x in LETTERS] for arcs in row] for row in _ARCS])
_STEPS = [[tuple(arcs.values()) for arcs in row] for row in _ARCS]


def costs_to_go(codes: np.ndarray, end: list[int]) -> np.ndarray:
    """Cheapest cost from every (turn, state) to the end of ``codes``, where a state costs ``end``."""
    out = np.empty((len(codes) + 1, 4), np.int64)
    out[-1] = after = end
    insert = COST["I"]
    for i in range(len(codes) - 1, -1, -1):
        none, system, user, assistant = (
            min([cost + after[to] for cost, to in steps], default=NEVER) for steps in _STEPS[codes[i]])
        user, assistant = min(user, assistant + insert), min(assistant, user + insert)
        after = [min(none, user + insert), min(system, user + insert), user, assistant]
        out[i] = after
    return np.minimum(out, NEVER)


def _least_arcs(codes: np.ndarray, to_go: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each node's arcs that keep to the cheapest cost, the least letter and where it leads.

    Node 4 * i + s is state s before turn i; nodes after the last turn stay where they are.
    """
    n = len(codes)
    nodes = np.arange(4 * n + 4)
    letter, leads = np.zeros(4 * n + 4, np.int64), nodes.copy()
    unset = np.ones((n, 4), bool)
    for at, name in enumerate(LETTERS):
        if name == "I":
            to = np.arange(n)[:, None] * 4 + np.array(DUE)
            cost = COST["I"] + to_go[:-1][:, DUE]
        else:
            state = _NEXT[codes, :, at]
            to = (np.arange(n)[:, None] + 1) * 4 + state
            cost = _COSTS[codes, :, at] + np.take_along_axis(to_go[1:], state, 1)
        best = unset & (cost == to_go[:-1]) & (cost < NEVER)
        letter[:4 * n][best.ravel()] = at + 1
        leads[:4 * n][best.ravel()] = to[best]
        unset &= ~best
    return letter, leads


def crossings(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of states before and after ``codes``, the cheapest cost and the rank of the least audit.

    Ranks compare audits from the same state to different ones.
    """
    costs, letters, leads, size = [], [], [], 4 * len(codes) + 4
    for end in range(4):
        to_go = costs_to_go(codes, [0 if s == end else NEVER for s in range(4)])
        letter, to = _least_arcs(codes, to_go)
        costs.append(to_go[0])
        letters.append(letter)
        leads.append(to + end * size)
    rank, jump, length = np.concatenate(letters), np.concatenate(leads), 1
    while length < 3 * len(codes):
        _, rank = np.unique(rank * (len(rank) + len(LETTERS) + 1) + rank[jump], return_inverse=True)
        jump, length = jump[jump], 2 * length
    return np.array(costs).T, rank.reshape(4, size)[:, :4].T


def least_path(codes: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The least of the cheapest audits from state ``first`` to state ``last``.

    Returns for every turn its edit (a place in ``LETTERS``), the number of turns
    inserted before it, and the state before those.
    """
    letter, jump = _least_arcs(codes, costs_to_go(codes, [0 if s == last else NEVER for s in range(4)]))
    path = np.array([first])
    while path[-1] < 4 * len(codes):
        path, jump = np.concatenate((path, jump[path])), jump[jump]
    path = path[path < 4 * len(codes)]
    turn, edit = path // 4, letter[path] - 1
    inserts = edit == LETTERS.index("I")
    begins = np.append(True, turn[1:] != turn[:-1]) if len(turn) else inserts
    return edit[~inserts], np.bincount(turn[inserts], minlength=len(codes)), path[begins] % 4
