"""Test the filter audit against a brute-force reference that applies every filter permutation to every document."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    edge_case_rows,
    random_prose,
    run_sql,
)
from workflow_audit.llm import filter_audit, queries, queries_sql


def get_failed_filters(rows: list[tuple]) -> list[set[str]]:
    """Return the IDs of the filters that each row fails. Rows must be sorted by document ID."""
    seen_texts, failed_filters = set(), []
    for _, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search("[#$%&*|]", text),
            "E": text in seen_texts,
        }
        seen_texts.add(text)
        failed_filters.append(set(filter(fails.get, fails)))
    return failed_filters


def reference_audit(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[2] or ""))
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    flagged_rows = list(zip(rows, get_failed_filters(rows)))
    result = []
    for source in {row[2] or "" for row in rows}:
        docs, steps, shapley = (
            [
                (row[0], fails)
                for row, fails in flagged_rows
                if (row[2] or "") == source
            ],
            [],
            Counter(),
        )
        for order in map("".join, permutations("ABCDE")):
            remaining, already_removed = docs, []
            for step, filter_id in enumerate(order, 1):
                removed, remaining = [
                    doc for doc in remaining if filter_id in doc[1]
                ], [doc for doc in remaining if filter_id not in doc[1]]
                redundant = sum(filter_id in f for _, f in already_removed)
                unique_fails = sum(f == {filter_id} for _, f in docs)
                removed_by_label = [
                    sum(doc_id in labelled_ids for doc_id, _ in removed)
                    for labelled_ids in (good_ids, toxic_ids)
                ]
                steps.append(
                    (
                        source,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique_fails,
                        *removed_by_label,
                    )
                )
                shapley[filter_id] += len(removed)
                already_removed = already_removed + removed
        result += [(*row, shapley[row[1][row[2] - 1]]) for row in steps]
    return result


def test_query_matches_brute_force_and_sql_references(spark, sample_dir):
    rows = run_sql(
        "SELECT doc_id, text, source FROM documents", sample_dir, "documents"
    )
    labels = run_sql("SELECT doc_id, quality, toxic FROM labels", sample_dir, "labels")
    result_df = queries.filter_interactions(spark, sample_dir)

    count_columns = (
        "kept removed redundant unique_fails good_lost toxic_lost shapley".split()
    )
    assert result_df.dtypes == [
        ("part", "string"),
        ("filter_order", "string"),
        ("step", "int"),
    ] + [(name, "bigint") for name in count_columns]
    sql_rows = run_sql(
        queries_sql.FILTER_INTERACTIONS, sample_dir, "documents", "labels"
    )
    assert (
        to_multiset(result_df)
        == to_multiset(reference_audit(rows, labels))
        == to_multiset(sql_rows)
    )


def test_handles_all_filter_combinations_and_edge_case_rows_and_labels(spark, tmp_path):
    rng = random.Random(5)
    rows = [(*row, None) for row in edge_case_rows()]
    for doc_id in range(300):
        # Synthetic texts that are short, repetitive, uppercase or contain symbols, in every combination.
        text = random_prose(rng, rng.choice([20, 49, 50, 90])) * rng.choice(
            [1, 1, 2]
        ) + rng.choice(["", "", " |", " &"])
        text = rng.choice([text, text, text.upper(), rng.choice(rows)[1]])
        rows.append((doc_id, text, rng.choice(["web", "web", "books", "", None])))
    labels = [
        (rng.choice([None, *range(320)]), *rng.choices([0, 1, None], k=2))
        for _ in range(400)
    ] + [(None, 1, 1)]
    create_documents_df(spark, rows, "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id LONG, quality INT, toxic INT").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    assert to_multiset(
        queries.filter_interactions(spark, str(tmp_path))
    ) == to_multiset(reference_audit(rows, labels))


def test_audits_custom_filters_without_labels(spark):
    filters = {"y": F.col("doc_id") > 1, "x": F.col("text") == "drop"}
    docs = create_documents_df(
        spark, [(1, "drop"), (2, "drop"), (3, "stay"), (None, None)]
    )
    assert to_multiset(
        filter_audit.audit_filters(docs, filters, F.lit("all")).drop("part")
    ) == to_multiset(
        [
            ("xy", 1, 2, 2, 0, 1, 3),
            ("xy", 2, 1, 1, 1, 1, 3),
            ("yx", 1, 2, 2, 0, 1, 3),
            ("yx", 2, 1, 1, 1, 1, 3),
        ]
    )
    assert filter_audit.audit_filters(
        create_documents_df(spark, []), filters, F.lit("all")
    ).isEmpty()


def test_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="1 to 7 filters"):
        filter_audit.audit_filters(
            create_documents_df(spark, []),
            dict.fromkeys("abcdefgh", F.lit(True)),
            F.lit(""),
        )
