"""Incrementally find the minimum-cost edits that put a conversation's turns in a valid order.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs. Roles are
identified by their first letter. The repaired conversation is modelled as a four-state machine, and dynamic
programming keeps the best path to each state. Cost ties are broken by the lexicographic order of the edit codes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

# Edit codes: D deletes a turn, I inserts an empty turn, K keeps a turn, R reassigns it to the expected speaker.
EDIT_COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
TRUNCATED_COST = 5
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# A move is the edits applied at one turn ("I" alone follows the last turn). It packs into a byte with its source state.
MOVES = ("D", "I", "IK", "IR", "K", "R")
MOVE_BITS = 3

# The best path to each state so far, as (state, cost relative to the minimum), ordered by the paths' edit codes.
Frontier = tuple[tuple[int, int], ...]
INITIAL_FRONTIER: Frontier = ((START, 0),)

# The cheapest path can match any other path's continuation for at most this extra cost. Paths beyond the margin
# are therefore pruned, which keeps the number of possible frontiers finite.
_PRUNING_MARGIN = 2 * EDIT_COSTS["I"] + EDIT_COSTS["D"]


def encode_backpointer(state: int, move: str) -> int:
    return state << MOVE_BITS | MOVES.index(move)


def _get_expected_speaker(state: int) -> tuple[str, int]:
    """Return the expected speaker's role initial and the state after their turn."""
    return ("a", AFTER_ASSISTANT) if state == AFTER_USER else ("u", AFTER_USER)


def _iter_transitions(
    state: int, initial: str, fault: str
) -> Iterator[tuple[str, int]]:
    """Yield the candidate (move, next state) pairs for a turn.

    Insert-then-delete is omitted because it is equivalent to inserting after the deletion.
    """
    yield "D", state
    if fault in (BLANK, DUPLICATE):
        return
    for prefix, from_state in (("", state), ("I", _get_expected_speaker(state)[1])):
        speaker, next_state = _get_expected_speaker(from_state)
        yield prefix + ("K" if initial == speaker else "R"), next_state
    if state == START and initial == "s":
        yield "K", AFTER_SYSTEM


@cache
def advance(frontier: Frontier, initial: str, fault: str) -> tuple[Frontier, int]:
    """Return the frontier after one more turn, and that turn's backpointers packed as one byte per state."""
    best: dict[int, tuple[int, int, str, int]] = {}
    for rank, (state, path_cost) in enumerate(frontier):
        for move, next_state in _iter_transitions(state, initial, fault):
            cost = sum(map(EDIT_COSTS.get, move)) + TRUNCATED_COST * (
                fault == TRUNCATED and move != "D"
            )
            candidate = (path_cost + cost, rank, move, state)
            best[next_state] = min(best.get(next_state, candidate), candidate)
    min_cost = min(best.values())[0]
    ranked = sorted(
        (rank, move, next_state, cost - min_cost)
        for next_state, (cost, rank, move, _) in best.items()
    )
    pointers = sum(
        encode_backpointer(state, move) << 8 * next_state
        for next_state, (_, _, move, state) in best.items()
    )
    return (
        tuple(
            (next_state, excess)
            for _, _, next_state, excess in ranked
            if excess <= _PRUNING_MARGIN
        ),
        pointers,
    )


def get_best_final_state(frontier: Frontier) -> int:
    """Return the final state of the best path. Ending on a user turn adds the cost of inserting an assistant turn."""
    final_costs = {START: 0, AFTER_ASSISTANT: 0, AFTER_USER: EDIT_COSTS["I"]}
    candidates = (
        (cost + final_costs[state], rank, state)
        for rank, (state, cost) in enumerate(frontier)
        if state in final_costs
    )
    return min(candidates)[2]


def trace_back(backpointers: Sequence[int], state: int) -> tuple[list[int], int]:
    """Trace the path ending in `state`, returning its backpointer at each turn and its starting state."""
    path = []
    for pointers in reversed(backpointers):
        path.append(pointers >> 8 * state & 0xFF)
        state = path[-1] >> MOVE_BITS
    return path[::-1], state
