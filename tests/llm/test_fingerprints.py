"""Test Merkle fingerprints against a pure-Python reference implementation."""

import hashlib
import random
import re
from collections import Counter
from itertools import chain

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    edge_case_rows,
    random_prose,
)
from tests.support.plans import executed_plan, get_shuffle_row_counts
from workflow_audit.llm.fingerprints import (
    compare_texts,
    compare_versions,
    fingerprint_documents,
)
from workflow_audit.session import materialize


def split_paragraphs(text: str | None) -> list[str]:
    return re.findall(r"[^\r\n]+[\r\n]*|[\r\n]+", text or "")


def split_phrases(text: str | None) -> list[str]:
    pattern = re.compile(r"[^.!?]{1,64}[.!?]*\s*|[.!?]+\s*", re.ASCII)
    return [
        phrase
        for paragraph in split_paragraphs(text)
        for phrase in pattern.findall(paragraph)
    ]


def reference_hashes(text: str | None) -> list[str]:
    """Return the root, section and paragraph hashes, in that order."""

    def digest(level: str, content: str) -> str:
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = []
    for paragraph in split_paragraphs(text):
        if not sections or paragraph.startswith("#") or sections[-1][-1][0] in "01":
            sections.append([])
        sections[-1].append(digest("paragraph", paragraph))
    section_hashes = [digest("section", "".join(section)) for section in sections]
    return [
        digest("document", "".join(section_hashes)),
        *section_hashes,
        *chain(*sections),
    ]


def plain_root(text: str | None) -> str:
    return reference_hashes(text)[0]


def reference_similarity(old_text: str | None, new_text: str | None) -> float:
    old_nodes, new_nodes = (
        {*reference_hashes(text), *split_phrases(text)} for text in (old_text, new_text)
    )
    return 2 * len(old_nodes & new_nodes) / (len(old_nodes) + len(new_nodes))


def mutate_text(rng: random.Random, text: str | None) -> str:
    """Randomly leave the text unchanged, duplicate it, shuffle its lines or replace a span."""
    text = text or ""
    lines, (start, end) = split_paragraphs(text), sorted(
        rng.choices(range(len(text) + 1), k=2)
    )
    return rng.choice(
        [
            text,
            text * 2,
            "".join(rng.sample(lines, len(lines))),
            text[:start] + "new" + text[end:],
        ]
    )


def test_root_hashes_match_reference_and_distinguish_similar_texts(spark):
    similar_texts = [
        "a\nb",
        "a\nb\n",
        "a\r\nb",
        "a\n\nb",
        "b\na",
        "ab",
        "\na\nb",
        "# a\n# b",
        "a\n" * 3000,
    ]
    rows = [*edge_case_rows(), *enumerate(similar_texts)]
    assert to_multiset(
        fingerprint_documents(create_documents_df(spark, rows)), "doc_id", "fingerprint"
    ) == to_multiset((n, plain_root(t)) for n, t in rows)
    assert len(set(map(plain_root, similar_texts))) == len(
        similar_texts
    ) and plain_root(None) == plain_root("")


def test_similarity_is_dice_coefficient_of_tree_nodes(spark):
    rng = random.Random(3)
    texts = (
        [text for _, text in edge_case_rows()]
        + [random_prose(rng, rng.randint(1, 900)) for _ in range(80)]
        + ["x. " * 40_000]
    )
    rows = [
        (n, text, mutate_text(rng, text), rng.choice(texts))
        for n, text in enumerate(texts)
    ]
    docs = create_documents_df(spark, rows, "second", "third")
    actual = sorted(
        compare_texts(
            docs, ["doc_id"], edited=F.col("second"), other=F.col("third")
        ).collect()
    )

    assert [row[1:5] for row in actual] == [
        (len(row[1] or ""), *map(plain_root, row[1:])) for row in rows
    ]
    assert [row.near_edited for row in actual] == pytest.approx(
        [reference_similarity(row[1], row[2]) for row in rows]
    )
    assert [row.near_other for row in actual] == pytest.approx(
        [reference_similarity(row[1], row[3]) for row in rows]
    )


def test_tree_diff_matches_full_phrase_comparison(spark):
    rng = random.Random(4)
    old_texts = [text or "" for _, text in edge_case_rows()] + [
        random_prose(rng, rng.randint(1, 900)) for _ in range(60)
    ]
    new_texts = [mutate_text(rng, text) for text in old_texts]
    changes_df = compare_versions(
        *(
            fingerprint_documents(create_documents_df(spark, enumerate(texts)))
            for texts in (old_texts, new_texts)
        )
    )

    for row, old_text, new_text in zip(
        sorted(changes_df.collect()), old_texts, new_texts, strict=True
    ):
        for spans, text, other_text in (
            (row.removed, old_text, new_text),
            (row.added, new_text, old_text),
        ):
            unmatched_phrases = Counter(split_phrases(text)) - Counter(
                split_phrases(other_text)
            )
            assert sorted("".join(text[start:end] for start, end in spans)) == sorted(
                "".join(unmatched_phrases.elements())
            )
        assert row.likeness == pytest.approx(reference_similarity(old_text, new_text))


def test_persisted_trees_locate_edits_without_source_text(spark, tmp_path):
    prefix, suffix = (random_prose(random.Random(seed), 3000) for seed in (1, 2))
    old_rows = [
        (1, f"{prefix} 🚀 was here. {suffix}"),
        (2, "Same."),
        (3, "Gone."),
        (5, "a\nb\n"),
        (None, "a\n"),
        (6, None),
    ]
    new_rows = [
        (1, f"{prefix} Now. This. {suffix}"),
        (2, "Same."),
        (4, "New."),
        (5, "b\na\n"),
        (None, "a\na\n"),
        (6, ""),
    ]
    fingerprint_documents(
        create_documents_df(spark, old_rows + old_rows[:2])
    ).write.parquet(f"{tmp_path}/old")
    changes_df = compare_versions(
        spark.read.parquet(f"{tmp_path}/old"),
        fingerprint_documents(create_documents_df(spark, new_rows)),
    )

    offset = len(prefix) + 1
    assert to_multiset(changes_df.drop("likeness")) == to_multiset(
        [
            (1, "edited", [(offset, offset + 12)], [(offset, offset + 11)]),
            (2, "unchanged", [], []),
            (3, "removed", [(0, 5)], []),
            (4, "added", [], [(0, 4)]),
            (5, "edited", [], []),
            (6, "unchanged", [], []),
            (None, "edited", [], [(2, 4)]),
        ]
    )


def test_trees_with_matching_root_hashes_are_not_shuffled(spark):
    old_rows = [(doc_id, f"Page {doc_id}.") for doc_id in range(2000)]
    new_rows = [*old_rows[:-2], (1998, "Page 1998. More."), (1999, "Another page.")]
    changes_df = compare_versions(
        *(
            materialize(fingerprint_documents(create_documents_df(spark, rows)))
            for rows in (old_rows, new_rows)
        )
    )

    assert (
        not re.search("Python|Arrow|Pandas", executed_plan(changes_df))
        and max(get_shuffle_row_counts(changes_df)) < 20
    )
    assert Counter(row.change for row in changes_df.collect()) == {
        "unchanged": 1998,
        "edited": 2,
    }


def test_fingerprinting_uses_no_python_udfs_or_shuffles(spark):
    empty_df = spark.range(0).select(
        F.col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    comparison_df = compare_texts(empty_df, ["doc_id"], other=F.lower("text"))
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        comparison_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert (
        comparison_df.isEmpty()
        and compare_versions(
            fingerprint_documents(empty_df), fingerprint_documents(empty_df)
        ).isEmpty()
    )
