"""End-to-end tests of the pipeline from documents to token files, using a synthetic corpus with known cases."""

import random
import subprocess
import sys
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    edge_case_rows,
    random_prose,
    split_words,
)
from workflow_audit.llm.token_store import read_tokens
from workflow_audit.sources.folders import Folder


@pytest.fixture
def tables(spark, tmp_path):
    def write_tables(document_rows: list[tuple], benchmark_rows: list[tuple]) -> str:
        create_documents_df(spark, document_rows, "source").write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        spark.createDataFrame(
            benchmark_rows, "item_id LONG, text STRING"
        ).write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_only_its_target_rows(spark, tables, tmp_path):
    rng = random.Random(11)
    benchmark_text = random_prose(rng, 30)
    clean = [
        (n, random_prose(rng, rng.randint(100, 200)), rng.choice(["a", "b", "c", None]))
        for n in range(120)
    ]
    # Synthetic test data: all-caps and blank texts, duplicates, and texts that quote a benchmark item.
    junk = [
        *(
            (200 + n, "!! ".join(random_prose(rng, 80).upper().split()), "a")
            for n in range(20)
        ),
        (None, None, None),
    ]
    duplicates = [
        clean[0],
        (300, clean[1][1], "b"),
        (301, f"{clean[2][1]} And more.", "c"),
    ]
    contaminated = [
        (400 + n, f"{random_prose(rng, 90)} {benchmark_text}", "a") for n in range(3)
    ]
    junk += [
        (*row, "a")
        for row in edge_case_rows()
        if not split_words(row[1]) or row[1] == "a" * 70_000
    ]
    clean += [
        (*row, "a")
        for row in dict.fromkeys(edge_case_rows())
        if len(split_words(row[1])) >= 40
    ]
    input_dir = tables(
        clean + junk + duplicates + contaminated, [(1, benchmark_text), (None, None)]
    )

    result_df = corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    filtered, deduplicated, decontaminated, mixed = (
        to_multiset(df, "doc_id", "text", "source") for df in stage_dfs
    )

    assert all(
        df.schema == spark.read.parquet(f"{input_dir}/documents.parquet").schema
        for df in stage_dfs
    )
    assert (filtered, deduplicated, decontaminated) == (
        to_multiset(clean + duplicates + contaminated),
        to_multiset(clean + contaminated),
        to_multiset(clean),
    )
    assert set(mixed) <= set(decontaminated) and max(mixed.values()) == 2
    word_counts = [
        sum(len(split_words(text)) for _, text, _ in rows.elements())
        for rows in (mixed, decontaminated)
    ]
    assert word_counts[0] == pytest.approx(1.5 * word_counts[1], rel=0.1)
    assert to_multiset(result_df, "doc_id") == to_multiset(
        row[:1] for row in mixed.elements()
    )
    assert to_multiset(
        read_tokens(spark, f"{tmp_path}/out/token_files").drop("token_ids")
    ) == to_multiset(result_df.drop("ids_crc32"))


def test_empty_input_returns_no_rows(spark, tables):
    assert corpus_pipeline.run(spark, tables([], [])).isEmpty()


def test_every_stage_handles_edge_case_rows(spark, tables):
    rows = [(*row, [None, "a"][len(row[1] or "") % 2]) for row in edge_case_rows()]
    input_dir = tables([], [(1, "x")])
    docs_df = create_documents_df(spark, rows, "source")
    *stage_dfs, encoded_df = (
        stage(spark, docs_df, input_dir) for _, stage in corpus_pipeline.STAGES
    )
    filtered, deduplicated, decontaminated, mixed = (
        to_multiset(df, "doc_id", "text", "source") for df in stage_dfs
    )
    non_blank_rows = [row for row in rows if split_words(row[1])]

    assert all(df.columns == docs_df.columns for df in stage_dfs)
    assert (
        to_multiset(row for row in rows if len(split_words(row[1])) >= 40) <= filtered
    )
    assert filtered <= to_multiset(
        row for row in non_blank_rows if row[1] != "a" * 70_000
    )
    assert deduplicated == to_multiset(set(rows)) and decontaminated == to_multiset(
        row for row in rows if row[1] != "x"
    )
    assert mixed and mixed <= to_multiset(non_blank_rows * 2)
    assert to_multiset(encoded_df, "doc_id") == to_multiset(row[:1] for row in rows)


def test_interrupted_run_resumes_without_repeating_completed_work(
    spark, tables, tmp_path, monkeypatch
):
    calls = []
    input_dir = tables([(1, "Some words.", "a"), (2, None, None)], [])
    original_move = Folder.move

    def spy_stage(spark, docs_df, sf_dir):
        calls.append(docs_df)
        return docs_df

    def fail_on_final_move(output: Folder, staging_name: str, name: str) -> None:
        if name == "tokens":
            raise InterruptedError
        original_move(output, staging_name, name)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", spy_stage), corpus_pipeline.STAGES[-1]]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", fail_on_final_move)
        corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out")
    token_files = sorted(tmp_path.rglob("*.rans"))

    assert to_multiset(
        corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out"), "doc_id"
    ) == to_multiset([(1,), (2,)])
    assert (
        len(calls) == 1
        and token_files
        and sorted(tmp_path.rglob("*.rans")) == token_files
    )


def test_pipeline_imports_without_tokenizers_library():
    script = "import sys; sys.modules['tokenizers'] = None; import corpus_pipeline"
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(corpus_pipeline.__file__).parent,
        check=True,
    )
