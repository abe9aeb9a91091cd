"""Binary file format for compressed token ids. All numbers are little-endian.

=============  ===================================================================================================
header         ``RANSTOK1``, then 32-bit counts of distinct token ids, documents, blocks and tokens per block
frequencies    per distinct token id: the id and its frequency, 32 bits each; shared by all blocks
documents      per document: id (64 bits), id validity flag (8) and token count (32)
checkpoints    per block: end offset in words (64 bits), CRC-32 of its token ids (32) and 32 rANS states (64 each)
checksum       CRC-32 of all preceding sections
words          the encoded 32-bit words of each block, in block order
=============  ===================================================================================================

Documents are concatenated and may span block boundaries. The last block is padded with the most frequent token id.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from workflow_audit.llm.ragged import Ragged, prefix_sums
from workflow_audit.llm.rans import LANES, FrequencyTable

BLOCK_TOKENS = 2**15
_BLOCKS_PER_BATCH = 64

_MAGIC = b"RANSTOK1"
_HEADER = struct.Struct("<8s4I")
_CHECKSUM = struct.Struct("<I")
_FREQUENCY_DTYPE = np.dtype([("id", "<u4"), ("frequency", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_CHECKPOINT_DTYPE = np.dtype(
    [("words_end", "<i8"), ("checksum", "<u4"), ("states", "<i8", LANES)]
)


class CorruptTokenFileError(ValueError):
    """Raised when a file is truncated, fails checksum validation or is not a token file."""


def write_token_file(
    file: BinaryIO, doc_ids: pa.Array, token_batches: Sequence[Ragged]
) -> None:
    """Compress and write batches of tokenized documents. The batches must contain at least one token in total."""
    vocab_size = max(int(batch.values.max(initial=0)) for batch in token_batches) + 1
    counts = sum(
        np.bincount(batch.values, minlength=vocab_size) for batch in token_batches
    )
    table = FrequencyTable.of_counts(counts)
    total_tokens = int(counts.sum())
    block_count = -(-total_tokens // BLOCK_TOKENS)
    block_length = -(-total_tokens // (block_count * LANES)) * LANES
    padding = np.full(
        block_count * block_length - total_tokens, counts.argmax(), np.uint32
    )
    blocks = np.concatenate(
        [*(batch.values for batch in token_batches), padding]
    ).reshape(block_count, block_length)

    encoded = [
        table.encode(blocks[start : start + _BLOCKS_PER_BATCH])
        for start in range(0, block_count, _BLOCKS_PER_BATCH)
    ]
    end_offsets = np.cumsum(np.concatenate([words.lengths for _, words in encoded]))
    doc_lengths = np.concatenate([batch.lengths for batch in token_batches])
    sections = [
        _build_structured_array(_FREQUENCY_DTYPE, table.ids, table.frequencies),
        _build_structured_array(
            _DOCUMENT_DTYPE, doc_ids.fill_null(0), doc_ids.is_valid(), doc_lengths
        ),
        _build_structured_array(
            _CHECKPOINT_DTYPE,
            end_offsets,
            _compute_checksums(blocks),
            np.vstack([states for states, _ in encoded]),
        ),
    ]
    metadata = _HEADER.pack(_MAGIC, *map(len, sections), block_length) + b"".join(
        section.tobytes() for section in sections
    )
    file.write(metadata + _CHECKSUM.pack(zlib.crc32(metadata)))
    for _, words in encoded:
        file.write(words.values.astype("<u4").tobytes())


class TokenFile:
    """Random-access token file reader that decodes only the blocks covering a requested range.

    Attributes:
        doc_ids: Document ids in file order.
        bounds: The offset of each document's first token, followed by the end offset of the last document.
    """

    def __init__(self, file: BinaryIO):
        self._file, self._size = file, file.seek(0, 2)
        magic, *counts, self._block_length = _HEADER.unpack(self._read(0, _HEADER.size))
        if magic != _MAGIC:
            raise CorruptTokenFileError("This is not a token file.")
        dtypes = (_FREQUENCY_DTYPE, _DOCUMENT_DTYPE, _CHECKPOINT_DTYPE)
        offsets = np.cumsum(
            [
                _HEADER.size,
                *(count * dtype.itemsize for count, dtype in zip(counts, dtypes)),
            ]
        ).tolist()
        metadata = self._read(0, offsets[-1])
        self._words_start = offsets[-1] + _CHECKSUM.size
        if _CHECKSUM.unpack(self._read(len(metadata), _CHECKSUM.size)) != (
            zlib.crc32(metadata),
        ):
            raise CorruptTokenFileError("The file's tables fail their checksum.")

        frequencies, documents, self._checkpoints = (
            np.frombuffer(metadata, *section)
            for section in zip(dtypes, counts, offsets)
        )
        self._table = FrequencyTable(
            frequencies["id"].copy(), frequencies["frequency"].copy()
        )
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.bounds = prefix_sums(documents["n_tokens"])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Decode the token ids in the non-empty range ``[start, end)``, verifying each block's checksum."""
        start_block = start // self._block_length
        end_block = -(-end // self._block_length)
        checkpoints = self._checkpoints[start_block:end_block]
        bounds = np.append(0, self._checkpoints["words_end"])[
            start_block : end_block + 1
        ]
        data = self._read(
            self._words_start + 4 * int(bounds[0]), 4 * int(bounds[-1] - bounds[0])
        )
        words = Ragged(np.frombuffer(data, "<u4"), bounds - bounds[0])
        blocks = self._table.decode(checkpoints["states"], words, self._block_length)
        corrupt_blocks = np.flatnonzero(
            _compute_checksums(blocks) != checkpoints["checksum"]
        )
        if len(corrupt_blocks):
            raise CorruptTokenFileError(
                f"Block {start_block + corrupt_blocks[0]} fails its checksum."
            )
        return blocks.ravel()[start - start_block * self._block_length :][: end - start]

    def _read(self, offset: int, size: int) -> bytes:
        if offset + size > self._size:
            raise CorruptTokenFileError("The file is cut short.")
        self._file.seek(offset)
        return self._file.read(size)


def _build_structured_array(dtype: np.dtype, *columns) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns):
        records[name] = column
    return records


def _compute_checksums(blocks: np.ndarray) -> np.ndarray:
    return np.array(
        [zlib.crc32(block.astype("<u4", copy=False)) for block in blocks], np.uint32
    )
