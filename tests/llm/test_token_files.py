"""Tests for token files: lossless round trips, random access and corruption detection."""

import io
import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    edge_case_rows,
    random_prose,
)
from workflow_audit.llm import queries, token_store, tokenizing
from workflow_audit.llm.ragged import Ragged
from workflow_audit.llm.token_file import (
    BLOCK_TOKENS,
    CorruptTokenFileError,
    TokenFile,
    write_token_file,
)
from workflow_audit.llm.token_store import read_tokens, write_tokens
from workflow_audit.llm.tokenizing import TextEncoder

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path(tokenizer_name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def serialize_token_ids(ids: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    write_token_file(
        buffer, pa.array([7]), [Ragged.of_lengths(ids.astype(np.uint32), [len(ids)])]
    )
    return buffer.getvalue()


lengths = st.integers(1, 99) | st.integers(BLOCK_TOKENS - 1, 3 * BLOCK_TOKENS)


@settings(max_examples=40, deadline=None, database=None)
@given(lengths, st.sampled_from([1, 2, 300, 10**6]), st.data())
def test_any_token_range_round_trips(length, vocab_size, data):
    ids = np.random.default_rng(length).zipf(1.2, length) % vocab_size
    token_file = TokenFile(io.BytesIO(serialize_token_ids(ids)))
    start = data.draw(st.integers(0, length - 1))
    end = data.draw(st.integers(start + 1, length))
    assert np.array_equal(token_file.tokens(0, length), ids) and np.array_equal(
        token_file.tokens(start, end), ids[start:end]
    )


def test_file_size_is_close_to_entropy_bound():
    ids = np.random.default_rng(0).zipf(1.3, 2_500_000) % 1000
    counts = np.unique(ids, return_counts=True)[1]
    content = serialize_token_ids(ids)
    assert len(content) < 1.03 * -(counts @ np.log2(counts / len(ids))) / 8
    assert np.array_equal(TokenFile(io.BytesIO(content)).tokens(0, len(ids)), ids)


def test_corruption_is_detected_and_isolated_to_its_block():
    ids = np.random.default_rng(0).integers(0, 500, 3 * BLOCK_TOKENS)
    content = serialize_token_ids(ids)

    # Simulate corruption by flipping a single bit or truncating the file.
    def flip_bit(offset: int) -> io.BytesIO:
        return io.BytesIO(
            content[:offset] + bytes([content[offset] ^ 16]) + content[offset + 1 :]
        )

    for corrupted in (
        flip_bit(0),
        flip_bit(11),
        flip_bit(100),
        flip_bit(len(content) - 99),
        io.BytesIO(content[:-4]),
    ):
        with pytest.raises(CorruptTokenFileError):
            TokenFile(corrupted).tokens(0, len(ids))
    assert np.array_equal(
        TokenFile(flip_bit(len(content) - 99)).tokens(0, 2 * BLOCK_TOKENS),
        ids[: 2 * BLOCK_TOKENS],
    )


def test_per_word_encoding_matches_full_text_encoding_across_cache_evictions(
    monkeypatch,
):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 20_000)
    rng = random.Random(8)
    fragments = [
        *"aAsJ'1.! \n\t\x0b\x1c\x85\u00a0\u0301\u030cİΣ漢🚀",
        "'s",
        "word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(2998)),
    ]
    encoder = TextEncoder(tokenizer_path(BY_WORD).read_text(), end_id=2, by_word=True)
    batches = [
        encoder.encode(pa.array(texts[start : start + 100]))
        for start in range(0, 3000, 100)
    ]
    assert [
        ids for batch in batches for ids in batch.to_arrow().to_pylist()
    ] == reference_token_ids(BY_WORD, texts)


def test_per_word_encoding_rejects_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="independently"):
        TextEncoder(tokenizer_path(BY_BYTE).read_text(), end_id=2, by_word=True)


@pytest.mark.parametrize("name", [BY_WORD, BY_BYTE])
def test_corpus_round_trips_in_order_across_multiple_files(
    spark, tmp_path, monkeypatch, sql_conf, name
):
    monkeypatch.setattr(token_store, "PART_TOKENS", 700)
    sql_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    rng = random.Random(8)
    rows = [
        *((n * 7919 % 300, random_prose(rng, 60)) for n in range(300)),
        *edge_case_rows(),
    ]
    write_args = (
        str(tmp_path / "my tokens"),
        str(tokenizer_path(name)),
        2,
        name == BY_WORD,
        3000,
    )
    manifest = write_tokens(create_documents_df(spark, rows), *write_args).collect()
    (tmp_path / "my tokens/0000000-0000-of-a-lost-task.rans").write_bytes(b"unfinished")
    actual = read_tokens(spark, write_args[0]).orderBy("start").collect()

    assert len(manifest) > 10
    assert to_multiset((row.doc_id, row.token_ids) for row in actual) == to_multiset(
        zip(
            (doc_id for doc_id, _ in rows),
            reference_token_ids(name, [text for _, text in rows]),
        )
    )
    assert [row.doc_id for row in actual] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda n: (n is None, n)
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    with pytest.raises(FileExistsError):
        write_tokens(create_documents_df(spark, rows), *write_args)


def test_corrupt_file_fails_the_job(spark, tmp_path):
    [manifest_row] = write_tokens(
        create_documents_df(spark, [(1, "a b")]),
        str(tmp_path),
        str(tokenizer_path(BY_WORD)),
        2,
    ).collect()
    (tmp_path / manifest_row.file).write_bytes(b"cut")
    with pytest.raises(PythonException, match="cut short"):
        read_tokens(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    queries.store_tokens(create_documents_df(spark, []), str(tmp_path))
    assert queries.read_token_summary(spark, str(tmp_path)).isEmpty()


def test_query_offsets_and_checksums_match_reference_tokenizer(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    )
    ids_per_doc = reference_token_ids(BY_WORD, [row.text for row in rows])
    expected = [
        (row.doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for row, token_ids, start in zip(
            rows, ids_per_doc, accumulate(map(len, ids_per_doc), initial=0)
        )
    ]
    assert to_multiset(queries.token_files(spark, sample_dir)) == to_multiset(expected)
