"""Reference implementation of conversation repair using exhaustive search."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

from workflow_audit.llm.turn_order import EditCosts

WHITESPACE = " \t\n\x0b\x0c\r"


def group_sorted_turns(rows: Iterable[tuple]) -> dict[object, list[tuple]]:
    """Group ``(conv_id, turn, role, text)`` rows by conversation into sorted lists of ``(turn, role, text)``."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    return conversations


def detect_faults(turns: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in turns:
        last_char = text.rstrip(WHITESPACE)[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        faults.append(next(filter(checks.get, checks), None))
        seen.add((role, text))
    return faults


def find_min_cost_repair(
    turns: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Return the cost, edit script and repaired turns of the cheapest repair.

    Edit scripts are explored in ``(cost, edits)`` order until one produces a valid role sequence.
    """
    faults = detect_faults(turns)
    heap = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, edits, position, repaired = heapq.heappop(heap)
        role_sequence = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", role_sequence)
            or (position, role_sequence) in visited
        ):
            continue
        visited.add((position, role_sequence))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_sequence):
            return cost, edits, repaired
        candidates = [
            (costs.insert, "I", [(role, "")]) for role in ("user", "assistant")
        ]
        if position < len(turns):
            _, role, text = turns[position]
            candidates.append((costs.delete, "D", []))
            if faults[position] in (None, "truncated"):
                penalty = costs.truncated if faults[position] else 0
                candidates.append((penalty, "K", [(role, text)]))
                candidates += [
                    (penalty + costs.rerole, "R", [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit, new_turns in candidates:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    edits + edit,
                    position + (edit != "I"),
                    (*repaired, *new_turns),
                ),
            )


def build_report_row(
    conv_id: object, turns: list[tuple], costs: EditCosts = EditCosts()
) -> tuple:
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = map(detect_faults(turns).count, ("blank", "duplicate", "truncated"))
    invalid_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(turns)
    )
    cost, edits, repaired = find_min_cost_repair(turns, costs)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return conv_id, gaps, *fault_counts, invalid_transitions, cost, edits, digest
