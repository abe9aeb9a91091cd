"""Tests for passage deduplication, compared against brute-force matching of all paragraphs and windows."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby
from operator import mul

import numpy as np
import pytest

from tests.llm.corpus import (
    to_multiset,
    connected_components,
    create_documents_df,
    mixed,
    edge_case_rows,
    random_prose,
    run_sql,
    shingles,
    random_words,
    split_words,
    word_hash,
)
from workflow_audit.llm import linking, queries
from workflow_audit.llm.minhash import Banding, sliding_minimum
from workflow_audit.llm.passage_dedup import remove_repeated_passages
from workflow_audit.llm.ragged import Ragged


def find_anchors(text: str | None, width: int) -> list[int]:
    words = split_words(text)
    raw_words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    starts = range(len(words) - width + 1)
    powers = [pow(0x9E3779B97F4A7C15, n, 2**64) for n in range(width)]
    word_hashes = [word_hash(word.encode()) for word in words]
    ngram_hashes = [
        mixed(sum(map(mul, word_hashes[start : start + width], powers)))
        for start in starts
    ]
    minimizers = {
        min(starts[start : start + width], key=ngram_hashes.__getitem__)
        for start in range(len(starts) - width + 1)
    }
    return [
        n
        for n in starts
        if n in minimizers
        or raw_words[n][0].isupper()
        or words[n + width - 1][-1] in ".!?"
    ]


def find_duplicate_spans(
    texts: list[str | None], sort_keys: list[int], min_words: int, within: bool
) -> list[list[int]]:
    """Return [row, start, end] for each long span of duplicated anchor n-grams, merging across small gaps."""
    words = list(map(split_words, texts))
    width = min_words // 4
    occurrences = defaultdict(set)
    spans = []
    anchors = [
        (row, start)
        for row, text in enumerate(texts)
        for start in find_anchors(text, width)
    ]
    for row, start in anchors:
        occurrences[tuple(words[row][start : start + width])].add(
            (sort_keys[row], start * within)
        )
    for row, start in anchors:
        if len(occurrences[tuple(words[row][start : start + width])]) > 1:
            if not spans or spans[-1][0] != row or spans[-1][2] + 2 * width < start:
                spans.append([row, start, None])
            spans[-1][2] = start + width
    return [span for span in spans if span[2] - span[1] >= min_words]


def reference_dedup(
    rows: list[tuple], min_words: int = 50, within: bool = False
) -> list[tuple]:
    """Return (id, repeated word count, removed word count, removed spans, remaining words) for each row."""
    sort_keys = [2**63 - 1 if doc_id is None else doc_id for doc_id, _ in rows]
    words = [split_words(text) for _, text in rows]
    passages = defaultdict(list)
    for row, (_, text) in enumerate(rows):
        start = 0
        for line in filter(None, map(split_words, (text or "").split("\n"))):
            passages[shingles(line, 5)].append((row, start, len(line)))
            start += len(line)
    for row, start, end in find_duplicate_spans(
        [text for _, text in rows], sort_keys, min_words, within
    ):
        passages[shingles(words[row][start:end], 5)].append((row, start, end - start))
    shingle_sets = list(passages)
    inverted_index = defaultdict(list)
    for set_id, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(set_id)
    overlaps = Counter(
        pair for set_ids in inverted_index.values() for pair in combinations(set_ids, 2)
    )
    edges = [
        (m, n)
        for (m, n), overlap in overlaps.items()
        if 9 * overlap >= 4 * (len(shingle_sets[m]) + len(shingle_sets[n]))
    ]
    components = set(map(frozenset, connected_components(len(shingle_sets), edges)))
    clusters = [
        [passage for n in component for passage in passages[shingle_sets[n]]]
        for component in components
    ]
    windows = defaultdict(list)
    for row, doc_words in enumerate(words):
        for start in range(len(doc_words) - min_words + 1):
            windows[tuple(doc_words[start : start + min_words])].append(
                (row, start, min_words)
            )

    is_repeated, is_later_copy = (
        [np.zeros(len(doc_words), bool) for doc_words in words] for _ in range(2)
    )
    for cluster_id, cluster in enumerate([*clusters, *windows.values()]):
        ranks = [(sort_keys[row], start if within else 0) for row, start, _ in cluster]
        (first_doc, first_start), length = min(
            zip(ranks, (count for *_, count in cluster))
        )
        # A paragraph overlapping the first one is the same occurrence. An overlapping window is a repeat in periodic text.
        earliest = first_doc, first_start + (length - 1) * (
            within and cluster_id < len(clusters)
        )
        for rank, (row, start, count) in zip(ranks, cluster):
            is_repeated[row][start : start + count] |= earliest < max(ranks)
            is_later_copy[row][start : start + count] |= rank > earliest

    def find_long_runs(mask: np.ndarray) -> list[list[int]]:
        runs = (
            list(run)
            for is_marked, run in groupby(range(len(mask)), mask.__getitem__)
            if is_marked
        )
        return [run for run in runs if len(run) >= min_words]

    result = []
    for row, (doc_id, text) in enumerate(rows):
        matches, removed_runs = list(
            re.finditer(r"[^\x20\x09-\x0D]+", text or "")
        ), find_long_runs(is_later_copy[row])
        spans, removed_indices = [
            (matches[run[0]].start(), matches[run[-1]].end()) for run in removed_runs
        ], set().union(*removed_runs)
        remaining = [
            word for n, word in enumerate(words[row]) if n not in removed_indices
        ]
        result.append(
            (
                doc_id,
                sum(map(len, find_long_runs(is_repeated[row]))),
                len(removed_indices),
                spans,
                remaining,
            )
        )
    return result


def test_removed_passages_match_reference(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_LOAD", 4000)
    rng = random.Random(3)

    def make_line(n_words: int) -> str:
        return " ".join(random_words(rng, n_words))

    def replace_one_word(text: str) -> str:
        words = text.split(" ")
        words[rng.randrange(len(words))] = make_line(1)
        return " ".join(words)

    paragraph = make_line(200)
    passage = random_prose(rng, 50)
    too_short = make_line(49)
    footer = make_line(12)
    article = random_prose(rng, 300)
    texts = [
        *(
            f"{random_prose(rng, 30)}\n{replace_one_word(paragraph)}\n{footer}"
            for _ in range(40)
        ),
        *(
            f"{make_line(rng.randint(0, 90))} {passage} {make_line(rng.randint(0, 90))}"
            for _ in range(25)
        ),
        *(f"{n} {too_short} {n} {make_line(20)}\n{footer}" for n in range(4)),
        *[
            article,
            article,
            article.upper(),
            replace_one_word(article),
            "\n".join([make_line(30)] * 5),
        ],
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *edge_case_rows(),
        (None, article),
        (700, f"{passage} é"),
        (700, f"{passage} é"),
    ]
    unique_1, unique_2, unique_3 = (f"w{n} {make_line(40)} w{n}" for n in "123")
    rows += [
        (
            701,
            f" {unique_1}  {passage} {unique_2}\n{paragraph}\n{unique_3} {passage}\nFour.\n",
        )
    ]
    actual = remove_repeated_passages(create_documents_df(spark, rows)).collect()

    assert to_multiset(
        (*row[:-1], split_words(row.text)) for row in actual
    ) == to_multiset(reference_dedup(rows))
    assert sum(row.n_removed_words > 0 for row in actual) > 65
    assert to_multiset(
        (row.doc_id, row.text) for row in actual if not row.removed
    ) <= to_multiset(rows)
    assert [row.text for row in actual if row.doc_id == 701] == [
        f" {unique_1} {unique_2}\n{unique_3}\nFour.\n"
    ]


def test_removes_near_duplicates_regardless_of_line_breaks_and_keeps_dissimilar_passages(
    spark,
):
    rng, rows, expected = random.Random(9), [], []

    def wrap_lines(words: list[str], width: int) -> str:
        return "\n".join(
            " ".join(words[start : start + width])
            for start in range(0, len(words), width)
        )

    for case in range(40):
        original = random_prose(rng, 95).split()
        edit_positions = [[47], [47], [47], [20, 47, 70]][case % 4]
        edited = [
            f"new{case}" if position in edit_positions else word
            for position, word in enumerate(original)
        ]
        padding = [f"own{case}-{n}" for n in range(60)]
        edited_text = (
            wrap_lines(edited, 12)
            if case % 4 != 1
            else " ".join(padding[:30] + edited + padding[30:])
        )
        rows += [
            (2 * case, wrap_lines(original, [95, 95, 9, 95][case % 4])),
            (2 * case + 1, edited_text),
        ]
        expected += [(2 * case, 0), (2 * case + 1, 95 * (len(edit_positions) == 1))]
    assert to_multiset(
        remove_repeated_passages(create_documents_df(spark, rows)),
        "doc_id",
        "n_removed_words",
    ) == to_multiset(expected)


def test_query_matches_reference(spark, sample_dir):
    actual = queries.passage_dedup(spark, sample_dir).collect()
    expected = reference_dedup(
        run_sql("SELECT doc_id, text FROM documents", sample_dir, "documents")
    )
    assert to_multiset(
        (*row[:-1], split_words(row.text)) for row in actual
    ) == to_multiset(expected)


def test_removes_duplicates_within_documents_when_enabled(spark):
    rng = random.Random(4)

    def make_line(n_words: int) -> str:
        return " ".join(random_words(rng, n_words))

    passage = make_line(50)
    paragraph = make_line(200)
    too_short = make_line(49)
    shared = make_line(70)
    texts = [
        f"one {passage} two {passage} three",
        f"{paragraph} one\n{make_line(9)}\n{paragraph} two",
        f"one {too_short} two {too_short} three",
        f"{make_line(80)} {shared} one {shared}",
        f"{shared} two {shared}",
        *(
            " ".join([make_line(period)] * repeats)
            for period, repeats in [
                (1, 51),
                (2, 27),
                (7, 40),
                (26, 5),
                (30, 3),
                (60, 2),
            ]
        ),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (99, texts[7]), *edge_case_rows()]
    actual = remove_repeated_passages(
        create_documents_df(spark, rows), within_documents=True
    ).collect()

    assert to_multiset(
        (*row[:-1], split_words(row.text)) for row in actual
    ) == to_multiset(reference_dedup(rows, within=True))
    assert {row.doc_id for row in actual if row.removed} == {0, 1, *range(3, 11), 99}
    assert [row.text for row in actual if row.doc_id == 0] == [
        f"one {passage} two three"
    ] * 2


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " "), (3, "few words"), (4, "few words")]]
)
def test_input_without_passages_is_unchanged(spark, rows):
    assert to_multiset(
        remove_repeated_passages(create_documents_df(spark, rows))
    ) == to_multiset((n, 0, 0, (), text) for n, text in rows)


def test_tuned_banding_meets_recall_at_threshold_and_rejects_dissimilar_sets():
    banding, n_pairs = Banding.tuned(0.8, 0.995), 4000

    def measure_collision_rate(n_shared: int, n_unique: int) -> float:
        hashes = np.random.default_rng(0).integers(
            0, 2**64, (n_pairs, n_shared + 2 * n_unique), np.uint64
        )
        sizes = [n_shared + n_unique] * n_pairs
        sides = (
            Ragged.of_lengths(side.ravel(), sizes)
            for side in (hashes[:, n_unique:], hashes[:, :-n_unique])
        )
        return (
            np.equal(*(banding.keys(side).values for side in sides))
            .reshape(n_pairs, -1)
            .any(axis=1)
            .mean()
        )

    assert (
        measure_collision_rate(80, 10) > 0.99 and measure_collision_rate(20, 40) < 0.03
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(0.01, 0.999)


@pytest.mark.parametrize("width", [1, 2, 7, 26, 40, 41, 99])
def test_sliding_minimum(width):
    values = np.random.default_rng(width).permutation(40)
    assert sliding_minimum(values, width).tolist() == [
        values[n : n + width].min() for n in range(41 - width)
    ]
