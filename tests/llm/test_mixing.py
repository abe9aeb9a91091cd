"""Test source mixing against a reference budget redistribution and a brute-force subset search."""

import random
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    edge_case_rows,
    random_prose,
    split_words,
)
from workflow_audit.llm import queries
from workflow_audit.llm.knapsack import allocate_budget
from workflow_audit.llm.mixing import (
    mix,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    targets, remaining = {}, 1.5 * sum(sizes.values())
    while capped_sources := [
        name
        for name, weight in weights.items()
        if remaining * weight / sum(weights.values()) > 2 * sizes[name]
    ]:
        for name in capped_sources:
            targets[name], remaining = 2 * sizes[name], remaining - 2 * sizes[name]
            del weights[name]
    return targets | {
        name: remaining * weight / sum(weights.values())
        for name, weight in weights.items()
    }


def assert_valid_plan(plan: list, rows: list[tuple]) -> None:
    """Assert that sizes and targets are correct and that no selection of whole documents is closer to a target."""
    expected_sizes = [
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    ]
    assert to_multiset(
        (row.doc_id, row.size, row.source) for row in plan
    ) == to_multiset(expected_sizes)
    rows_by_source = {
        source: [row for row in plan if row.source == source] for _, _, source in rows
    }
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows, reachable_bitset = rows_by_source[source], 1
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 2
            for row in source_rows
        )
        for row in source_rows:
            reachable_bitset |= reachable_bitset << row.size
        subset_sums = np.flatnonzero(
            np.array(list(bin(reachable_bitset)[:1:-1])) == "1"
        )
        min_error = np.abs(subset_sums - target % (sizes[source] or 1)).min()
        assert abs(sum(row.taken for row in source_rows) - target) <= min_error + 1e-6


def mixed_rows() -> list[tuple]:
    rng = random.Random(4)
    sources = ["hot"] * 12 + ["B", "a", "", "é", "\uffff", "🚀", None]
    rows = [
        (n, random_prose(rng, rng.randint(1, 300)), rng.choice(sources))
        for n in range(400)
    ]
    return [
        *rows,
        *[(1, "one of many", "copies")] * 900,
        (2, "", "void"),
        *((*row, "hot") for row in edge_case_rows()),
    ]


histograms = st.dictionaries(
    st.integers(1, 40) | st.integers(1, 3000), st.integers(1, 4), min_size=1, max_size=5
)


@settings(max_examples=300, deadline=None, database=None)
@given(histograms, st.floats(0, 1))
def test_allocation_matches_brute_force_optimum(histogram, budget_fraction):
    lengths, counts = np.array(list(histogram.items())).T
    budget = budget_fraction * (lengths @ counts)
    allocation = allocate_budget(lengths, counts, budget)

    assert ((0 <= allocation) & (allocation <= counts)).all()
    min_error = min(
        abs(lengths @ subset - budget)
        for subset in product(*(range(count + 1) for count in counts))
    )
    assert abs(lengths @ allocation - budget) == pytest.approx(min_error, abs=1e-6)


def test_large_source_meets_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(3, 20_000, 7)
    counts = 10**10 // lengths
    budget = int(0.37 * (lengths @ counts))
    allocation = allocate_budget(lengths, counts, budget)
    assert lengths @ allocation == budget and np.allclose(
        allocation / counts, 0.37, atol=1e-4
    )


def test_unbounded_reserve_finds_exact_allocation_missed_by_default():
    lengths = np.array([20_000, 20_001])
    counts = np.array([5000, 5000])
    budget = 20_000 * 2000
    assert lengths @ allocate_budget(lengths, counts, budget) != budget
    assert allocate_budget(lengths, counts, budget, max_reserve=np.inf).tolist() == [
        2000,
        0,
    ]


def test_plan_meets_targets_and_matches_mix_of_reordered_input(spark):
    rows = mixed_rows()
    weight = round_robin_weights([3, 1, 2])
    plan = plan_mix(create_documents_df(spark, rows, "source"), weight, 1.5).collect()
    assert_valid_plan(plan, rows)

    docs = create_documents_df(spark, rows[::-1], "source")
    mixed_df = mix(docs, weight, 1.5)
    assert mixed_df.columns == docs.columns
    assert to_multiset(mixed_df, "doc_id", "source") == to_multiset(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )


def test_seed_changes_sample_and_unweighted_source_is_excluded(spark):
    docs = create_documents_df(
        spark, [(n, "two words", "ab"[n % 2]) for n in range(200)], "source"
    )
    plans = [
        plan_mix(docs, weights_by_name({"a": 1}), 0.25, seed=seed).where("taken > 0")
        for seed in (0, 1)
    ]
    first_sample, second_sample = (
        to_multiset(plan, "doc_id", "source") for plan in plans
    )
    assert (
        first_sample != second_sample
        and len(first_sample) == len(second_sample) == 50
        and {source for _, source in first_sample + second_sample} == {"a"}
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_handles_empty_and_all_null_input(spark, rows):
    plan = plan_mix(
        create_documents_df(spark, rows, "source"), round_robin_weights([1])
    )
    assert to_multiset(plan) == to_multiset((None, 0, 0, 0.0, 0, None, 0) for _ in rows)


def test_query_meets_source_targets(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_valid_plan(queries.source_mix(spark, sample_dir).collect(), rows)
