"""Repair conversations so that each consists of an optional system turn followed by user/assistant pairs.

Turns are shuffled once, by conversation, and sorted by turn. Window functions detect each row's faults. The rows then
stream through ``mapInPandas``, where a dynamic program (``turn_order``) carries its state across batches. The
minimum-cost edits are known only at the end of a conversation, so its rows are held in a ``SpillableBuffer``, which
spills to shared storage. A single task processes each conversation, however long, with only a few batches in memory.

The input has ``conv_id`` (an integer or a string), an integer ``turn``, ``role`` and ``text``; other columns are
ignored. Rows are ordered by turn, nulls first, with ties broken by role and then text. A null role or text is treated
as empty, rows with a null ``conv_id`` form one conversation, and texts are never truncated. Roles are identified by
their first letter. Empty input produces empty output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workflow_audit.functions.control import first_matching_case
from workflow_audit.llm import turn_order
from workflow_audit.llm.backlog import SpillableBuffer
from workflow_audit.llm.ragged import Ragged
from workflow_audit.llm.turn_order import CONTINUES, Aligner, EditCosts, trace_back
from workflow_audit.llm.words import WHITESPACE
from workflow_audit.llm.workers import prepare_workers
from workflow_audit.session import create_scratch_dir
from workflow_audit.sources.folders import Folder

FAULT_TYPES = ("blank", "duplicate", "truncated")
MAX_IN_MEMORY_BATCHES = 8

_SENTENCE_TERMINATORS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_METRIC_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")
# Pass IDs and turn numbers as strings, because pandas converts integer columns containing nulls to floats.
_EDITS_SCHEMA = """
    conv_id STRING, step LONG, edit STRING, role STRING, text STRING, cost LONG,
    turn STRING, given_role STRING, fault STRING, gap LONG, illegal BOOLEAN, is_last BOOLEAN"""
_REPORT_SCHEMA = f"conv_id STRING, {' LONG, '.join(_METRIC_COLUMNS)} LONG, audit STRING, repaired_sha256 STRING"

Batches = Iterator[pd.DataFrame]


def diagnose_turns(turns: DataFrame) -> DataFrame:
    """Return every turn with diagnostic columns added, sorted within each partition.

    ``fault`` is the first match, or null: blank (only whitespace), duplicate (an earlier row has the same role and
    text) or truncated (no sentence terminator at the end). ``gap`` counts the turn numbers missing just before the row,
    and ``illegal`` flags a role that cannot follow the previous row's role.
    """

    def sanitize_column(name: str) -> Column:
        return F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)

    turns_df = turns.select(
        "conv_id",
        F.col("turn").cast("long"),
        sanitize_column("role"),
        sanitize_column("text"),
    ).repartition("conv_id")
    duplicate_rank = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    sort_columns = ["turn", "role", "text", "copy"]
    turn_window = Window.partitionBy("conv_id").orderBy(*sort_columns)

    last_char = F.right(F.rtrim("text", F.lit(WHITESPACE.decode())), F.lit(1))
    fault = first_matching_case(
        blank=last_char == "",
        duplicate=F.col("copy") > 1,
        truncated=~last_char.isin(*_SENTENCE_TERMINATORS),
    )
    skipped_turns = F.try_subtract("turn", F.lag("turn").over(turn_window)) - 1
    role_initial = F.left("role", F.lit(1))
    role_transition = F.concat(F.lag(role_initial).over(turn_window), role_initial)
    diagnostics = {
        "fault": fault,
        "gap": F.greatest(skipped_turns, F.lit(0)),
        "illegal": role_transition.isin(*_VALID_ROLE_TRANSITIONS).eqNullSafe(False),
        "is_last": F.lead("copy").over(turn_window).isNull(),
    }
    return (
        turns_df.withColumn("copy", duplicate_rank)
        .withColumns(diagnostics)
        .sortWithinPartitions("conv_id", *sort_columns)
        .drop("copy")
    )


def compute_repair_edits(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    held_batches: int = MAX_IN_MEMORY_BATCHES,
) -> DataFrame:
    """Return the minimum-cost edits, with one row per input turn and one per empty turn to insert.

    ``step`` numbers a conversation's edits from 0. ``edit`` is K (keep), R (relabel with the expected role), D (delete)
    or I (insert), and ``role`` and ``text`` hold the result. Blank and duplicate rows are always deleted. Ties in cost
    go to the lexicographically smallest edit sequence. ``turn``, ``given_role`` and the diagnostic columns from
    ``diagnose_turns`` describe the input row.

    Args:
        held_batches: Number of batches of an incomplete conversation to keep in memory. Does not affect the result.
    """
    edits_df = _map_turn_batches(
        turns, _make_edit_mapper(turns, costs, held_batches), _EDITS_SCHEMA
    )
    return edits_df.withColumn("turn", F.col("turn").cast("long")).drop("is_last")


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    held_batches: int = MAX_IN_MEMORY_BATCHES,
) -> DataFrame:
    """Return the repaired turns as ``conv_id``, ``role`` and ``text``, with ``step`` giving their order."""
    return (
        compute_repair_edits(turns, costs, held_batches)
        .where("edit != 'D'")
        .select("conv_id", "step", "role", "text")
    )


def build_repair_report(
    turns: DataFrame,
    expected: DataFrame | None = None,
    costs: EditCosts = EditCosts(),
    held_batches: int = MAX_IN_MEMORY_BATCHES,
) -> DataFrame:
    """Aggregate the rows of ``compute_repair_edits`` to one row per conversation, in the task that produces them.

    Each row has the counts of ``gaps``, each fault type and ``illegal`` role transitions, the total ``cost``, the edit
    sequence as the string ``audit``, and ``repaired_sha256``, a hash of the repaired ``role:text`` lines. A ``conv_id``
    that is in ``expected`` but has no turns is reported as an empty conversation.
    """
    edit_mapper = _make_edit_mapper(turns, costs, held_batches)
    report_df = _map_turn_batches(
        turns, lambda batches: _summarize_edits(edit_mapper(batches)), _REPORT_SCHEMA
    )
    if expected is None:
        return report_df
    expected_ids_df = expected.select(F.col("conv_id").alias("known_id")).distinct()
    joined_df = report_df.join(
        expected_ids_df, F.col("conv_id").eqNullSafe(F.col("known_id")), "full"
    )
    defaults = dict.fromkeys(_METRIC_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return (
        joined_df.withColumn("conv_id", F.coalesce("conv_id", "known_id"))
        .drop("known_id")
        .fillna(defaults)
    )


def _make_edit_mapper(
    turns: DataFrame, costs: EditCosts, held_batches: int
) -> Callable[[Batches], Batches]:
    spill_uri = Folder(
        turns.sparkSession, create_scratch_dir(turns.sparkSession, "backlog")
    ).uri
    return partial(_generate_edit_batches, costs, spill_uri, held_batches)


def _map_turn_batches(
    turns: DataFrame, map_func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    prepare_workers(turns.sparkSession)
    fault = F.col("fault")
    role_kind = F.array_position(
        F.lit(list(turn_order.ROLE_INITIALS[1:])), F.left("role", F.lit(1))
    )
    kind = F.when(fault.isNull(), role_kind).when(
        fault == "truncated", role_kind + turn_order.TRUNCATED
    )
    string_casts = {name: F.col(name).cast("string") for name in ("conv_id", "turn")}
    diagnosed_df = diagnose_turns(turns).withColumns(
        string_casts | {"kind": kind.otherwise(turn_order.DOOMED)}
    )
    return diagnosed_df.mapInPandas(map_func, schema).withColumn(
        "conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType)
    )


def _generate_edit_batches(
    costs: EditCosts, spill_uri: str, held_batches: int, batches: Batches
) -> Batches:
    aligner = Aligner(costs)
    buffer = SpillableBuffer(spill_uri, held_batches)
    next_step = 0
    try:
        for rows, states_before, states_after in _align_batches(
            batches, aligner, buffer
        ):
            edits = _build_edits(rows, states_before, states_after, aligner)
            lengths = np.diff(
                np.flatnonzero(edits["is_last"]) + 1, prepend=0, append=len(edits)
            )
            start_steps = np.append(next_step, np.zeros_like(lengths[1:]))
            next_step = start_steps[-1] + lengths[-1]
            yield edits.assign(step=Ragged.ranges(start_steps, lengths).values)
    finally:
        buffer.clear()


def _align_batches(
    batches: Batches, aligner: Aligner, buffer: SpillableBuffer
) -> Iterator[tuple]:
    """Yield ordered chunks of rows, with the states before and after each row on its conversation's optimal path."""
    for batch in batches:
        backpointers, final_states = aligner.forward(
            batch["kind"].to_numpy(), batch["is_last"].to_numpy()
        )
        completed_end = np.flatnonzero(final_states != CONTINUES).max(initial=-1) + 1
        if completed_end:
            states_before, states_after = trace_back(
                backpointers[:completed_end], final_states[:completed_end]
            )
            yield from _backtrack_and_flush(buffer, states_before[0])
            yield batch[:completed_end], states_before, states_after
        if completed_end < len(batch):
            buffer.add(batch[completed_end:], backpointers[completed_end:])


def _backtrack_and_flush(buffer: SpillableBuffer, final_state: int) -> Iterator[tuple]:
    """Flush a buffer ending in ``final_state``: backtrack using only the backpointers, then yield the rows in order."""

    def backtrack_chunk(
        chunk_index: int, end_state: int
    ) -> tuple[np.ndarray, np.ndarray]:
        backpointers = buffer.pointers(chunk_index)
        return trace_back(
            backpointers,
            np.append(np.full(len(backpointers) - 1, CONTINUES), end_state),
        )

    end_states = [final_state] * len(buffer)
    for chunk_index in reversed(range(1, len(buffer))):
        end_states[chunk_index - 1] = backtrack_chunk(
            chunk_index, end_states[chunk_index]
        )[0][0]
    for chunk_index, end_state in enumerate(end_states):
        yield buffer.rows(chunk_index), *backtrack_chunk(chunk_index, end_state)
    buffer.clear()


def _build_edits(
    rows: pd.DataFrame,
    states_before: np.ndarray,
    states_after: np.ndarray,
    aligner: Aligner,
) -> pd.DataFrame:
    transition = rows["kind"].to_numpy(), states_before, states_after
    inserts_before = aligner.inserts[transition]
    inserts_after = turn_order.MISSING_TURNS[states_after] * rows["is_last"].to_numpy()
    # A row's own edit is at offset 0. Insertions before it have negative offsets and those after it positive ones.
    edit_offsets = Ragged.ranges(-inserts_before, inserts_before + 1 + inserts_after)
    row_index = edit_offsets.owners
    offset = edit_offsets.values
    is_last_offset = offset == inserts_after[row_index]

    def expand_to_edits(
        values: pd.Series | np.ndarray, fill_value: object
    ) -> np.ndarray:
        return np.where(offset == 0, np.asarray(values)[row_index], fill_value)

    edit_codes = expand_to_edits(aligner.letters[transition], "I")
    is_assistant_choices = [
        states_before[row_index] == turn_order.AFTER_USER,
        states_after[row_index] == turn_order.AFTER_ASSISTANT,
    ]
    expected_role = np.where(
        np.select([offset < 0, offset == 0], is_assistant_choices, is_last_offset),
        "assistant",
        "user",
    )
    columns = {
        "conv_id": rows["conv_id"].to_numpy()[row_index],
        "edit": edit_codes,
        "role": np.where(
            np.isin(edit_codes, ["I", "R"]),
            expected_role,
            expand_to_edits(rows["role"], None),
        ),
        "text": expand_to_edits(rows["text"], ""),
        "cost": expand_to_edits(aligner.prices[transition], aligner.costs.insert),
        "turn": expand_to_edits(rows["turn"], None),
        "given_role": expand_to_edits(rows["role"], None),
        "fault": expand_to_edits(rows["fault"], None),
        "gap": expand_to_edits(rows["gap"], 0),
        "illegal": expand_to_edits(rows["illegal"], False),
        "is_last": is_last_offset & rows["is_last"].to_numpy()[row_index],
    }
    return pd.DataFrame(columns)


def _summarize_edits(batches: Batches) -> Batches:
    """Aggregate edits to one report row per conversation, carrying only totals, edit codes and a hash across batches."""
    totals = 0
    audit_parts = []
    digest = hashlib.sha256()
    separator = ""
    for edits in batches:
        edit_codes = "".join(edits["edit"])
        is_last = edits["is_last"].to_numpy()
        conv_ids, roles, texts = (
            edits[name].tolist() for name in ("conv_id", "role", "text")
        )
        bounds = np.union1d([0, len(edits)], np.flatnonzero(is_last) + 1)
        metrics = [
            edits["gap"],
            *(edits["fault"] == fault for fault in FAULT_TYPES),
            edits["illegal"],
            edits["cost"],
        ]
        report_rows = []
        for (start, end), sums in zip(
            pairwise(bounds), np.add.reduceat(np.column_stack(metrics), bounds[:-1])
        ):
            totals = totals + sums
            audit_parts.append(edit_codes[start:end])
            for i in range(start, end):
                if edit_codes[i] != "D":
                    digest.update(f"{separator}{roles[i]}:{texts[i]}".encode())
                    separator = "\n"
            if is_last[end - 1]:
                report_rows.append(
                    (
                        conv_ids[start],
                        *totals.tolist(),
                        "".join(audit_parts),
                        digest.hexdigest(),
                    )
                )
                totals = 0
                audit_parts = []
                digest = hashlib.sha256()
                separator = ""
        if report_rows:
            yield pd.DataFrame(
                report_rows,
                columns=["conv_id", *_METRIC_COLUMNS, "audit", "repaired_sha256"],
            )
