"""Test conversation repair against an exhaustive search. All chat turns are synthetic."""

import random
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.llm import plain_repair
from tests.llm.corpus import CONFLICTING_COLUMNS, to_multiset
from workflow_audit.llm.backlog import SpillableBuffer
from workflow_audit.llm.conversation_repair import (
    repair_conversations,
    compute_repair_edits,
    build_repair_report,
)
from workflow_audit.llm.turn_order import EditCosts

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
ROLES = (
    ["user"] * 4
    + ["assistant"] * 4
    + ["system"] * 2
    + ["tool", "agent", "User", "", None]
)
TEXTS = [
    None,
    "",
    " \t\n",
    "Again.",
    "Again.",
    "cut sho",
    "Fine?\r\n",
    "漢字🚀!",
    "No-break space.\u00a0",
]
EDGE_CASE_ROWS = [
    *[(2**62 + 1, 2**60 + 1, "user", "long " * 50_000)] * 2,
    (2**62 + 1, None, "system", "Be brief."),
    (None, 0, "user", "Who am I?"),
    (None, 4, "assistant", "Nobody knows."),
    (-1, None, None, None),
]


def random_turns(seed: int, conv_id: int, num_turns: int) -> list[tuple]:
    rng = random.Random(seed)
    turn_numbers = [
        rng.choice([n] * 8 + [n + 1, n + 3, None]) for n in range(num_turns)
    ]
    return [
        (
            conv_id,
            n,
            rng.choice(ROLES),
            rng.choice([f"Turn {rng.random()}."] * 12 + TEXTS),
        )
        for n in turn_numbers
    ]


def create_turns_df(spark, rows, id_type="LONG"):
    extra_columns = (
        F.lit(name).alias(name)
        for name in [
            *CONFLICTING_COLUMNS,
            "fault",
            "kind",
            "step",
            "copy",
            "cost",
            "known_id",
        ]
    )
    return spark.createDataFrame(
        rows, f"conv_id {id_type}, turn LONG, role STRING, text STRING"
    ).select("*", *extra_columns)


@pytest.fixture(scope="module")
def rows():
    return [
        row for n in range(600) for row in random_turns(n, n, 1 + n % 9)
    ] + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    "costs",
    [
        EditCosts(),
        EditCosts(rerole=1, delete=1, insert=1, truncated=0),
        EditCosts(9, 2, 5, 1),
    ],
)
def test_report_matches_exhaustive_search(spark, rows, costs):
    expected = [
        plain_repair.build_report_row(*conversation, costs)
        for conversation in plain_repair.group_sorted_turns(rows).items()
    ]
    assert to_multiset(
        build_repair_report(create_turns_df(spark, rows), costs=costs)
    ) == to_multiset(expected)


def test_batch_boundaries_and_spilling_do_not_change_results(spark, sql_conf):
    rows = [
        row
        for n, num_turns in enumerate([150, 2, 7, 60, 14, 1])
        for row in random_turns(n, n, num_turns)
    ]
    conversations = plain_repair.group_sorted_turns(rows)
    turns_df = create_turns_df(spark, rows)
    sql_conf(SMALL_BATCH_CONF | {"spark.sql.shuffle.partitions": "2"})

    assert to_multiset(build_repair_report(turns_df, held_batches=1)) == to_multiset(
        plain_repair.build_report_row(*c) for c in conversations.items()
    )
    repaired = sorted(repair_conversations(turns_df, held_batches=0).collect())
    for conv_id, input_turns in conversations.items():
        _, edits, expected = plain_repair.find_min_cost_repair(input_turns)
        steps = [step for step, edit in enumerate(edits) if edit != "D"]
        assert [row[1:] for row in repaired if row[0] == conv_id] == [
            (n, *turn) for n, turn in zip(steps, expected)
        ]


def test_edits_include_original_turn_and_fault(spark):
    input_turns = [
        (0, "assistant", "Hi!"),
        (1, "user", " "),
        (4, "user", "Is it"),
        (5, "tool", "Yes."),
        (6, "user", "Ok."),
    ]
    edits_df = compute_repair_edits(
        create_turns_df(spark, [("chat", *row) for row in input_turns], "STRING")
    ).orderBy("step")
    assert [tuple(row) for row in edits_df.drop("conv_id", "step").collect()] == [
        ("I", "user", "", 3, None, None, None, 0, False),
        ("K", "assistant", "Hi!", 0, 0, "assistant", None, 0, False),
        ("D", "user", " ", 4, 1, "user", "blank", 0, False),
        ("K", "user", "Is it", 3, 4, "user", "truncated", 2, True),
        ("R", "assistant", "Yes.", 3, 5, "tool", None, 0, True),
        ("K", "user", "Ok.", 0, 6, "user", None, 0, True),
        ("I", "assistant", "", 3, None, None, None, 0, False),
    ]


def test_empty_conversations_are_reported_only_if_expected(spark):
    empty_df = create_turns_df(spark, [])
    assert (
        build_repair_report(empty_df).isEmpty()
        and repair_conversations(empty_df).isEmpty()
    )
    conversations = plain_repair.group_sorted_turns(EDGE_CASE_ROWS)
    expected = [
        plain_repair.build_report_row(conv_id, turns if conv_id is None else [])
        for conv_id, turns in conversations.items()
    ]
    assert to_multiset(
        build_repair_report(
            create_turns_df(spark, EDGE_CASE_ROWS[3:5]),
            create_turns_df(spark, EDGE_CASE_ROWS),
        )
    ) == to_multiset(expected)


def test_report_uses_single_shuffle(spark):
    assert (
        build_repair_report(create_turns_df(spark, EDGE_CASE_ROWS))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )


def test_buffer_spills_excess_batches_and_cleans_up_files(tmp_path: Path):
    buffer = SpillableBuffer(tmp_path.as_uri(), held=2)
    for batch_id in range(5):
        buffer.add(
            pd.DataFrame({"text": ["skipped", str(batch_id)]})[1:], bytes([batch_id])
        )

    assert [file.stat().st_size for file in tmp_path.glob("*/*.pointers")] == [1, 1, 1]
    assert [(*buffer.rows(n)["text"], *buffer.pointers(n)) for n in range(5)] == [
        (str(n), n) for n in range(5)
    ]
    buffer.clear()
    assert len(buffer) == 0 and not list(tmp_path.iterdir())
