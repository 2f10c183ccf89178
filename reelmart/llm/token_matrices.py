"""Binary training batches: token ids packed by best-fit decreasing (Ding et al., "Fewer Truncations", 2024).

Each task tokenizes its documents and packs them in pools of bounded size, so tokens are never shuffled.
A pool fills thousands of rows, and best-fit packing leaves only a few of them partially filled.
"""

import io
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from reelmart.llm.batches import lengths_to_offsets, iter_row_chunks, share
from reelmart.llm.columns import doc_id, whole_text
from reelmart.llm.tokenizer import TOKENIZE_CHUNK_BYTES, Tokenizer
from reelmart.sources.files import create_writer

POOL_TOKENS = 1 << 24
# Rows are large and unique. Small row groups bound memory use for both the writer and readers.
_PARQUET_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 4,
    "parquet.enable.dictionary": False,
}

MATRIX_SCHEMA = pa.schema(
    {
        "n_rows": pa.int32(),
        "n_tokens": pa.int64(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.list_(pa.int32())),
        "doc_ids": pa.list_(pa.list_(pa.int64())),
        "pieces": pa.list_(pa.list_(pa.int32())),
    }
)

Piece = tuple[int | None, int, np.ndarray]


class OpenBins:
    """Bins indexed by free space, with a segment tree that finds the best fit in O(log n)."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(self._leaves)]

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )

    def put(self, bin_idx: int, free_space: int) -> None:
        self._bins[free_space].append(bin_idx)
        self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for `length` and return its index and free space, or None if no bin fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        bin_idx = self._bins[free_space].pop()
        self._update(free_space)
        return bin_idx, free_space


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the items in each bin as indices into `lengths`. Items of equal length are packed in input order."""
    bins, open_bins = [], OpenBins(capacity)
    for item_idx in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        bin_idx, free_space = open_bins.take_tightest(lengths[item_idx]) or (
            len(bins),
            capacity,
        )
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(item_idx)
        open_bins.put(bin_idx, free_space - lengths[item_idx])
    return bins


def _serialize_matrix(matrix: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, matrix)
    return buffer.getvalue()


def load_matrix(serialized: bytes) -> np.ndarray:
    """Deserialize an `input_ids` or `position_ids` value into a NumPy array."""
    return np.load(io.BytesIO(serialized))


def _build_matrix_record(
    rows: Sequence[list[Piece]], max_length: int, pad_id: int
) -> dict:
    input_ids = np.full((len(rows), max_length), pad_id, rows[0][0][2].dtype)
    position_ids = np.zeros(input_ids.shape, np.min_scalar_type(max_length - 1))
    doc_ids, piece_indices, segments = zip(*(zip(*row) for row in rows))
    cu_seqlens = [
        lengths_to_offsets([len(segment) for segment in row]) for row in segments
    ]
    for row_idx, (row, offsets) in enumerate(zip(segments, cu_seqlens)):
        input_ids[row_idx, : offsets[-1]] = np.concatenate(row)
        position_ids[row_idx, : offsets[-1]] = np.arange(offsets[-1]) - np.repeat(
            offsets[:-1], np.diff(offsets)
        )
    values = (
        len(rows),
        sum(offsets[-1] for offsets in cu_seqlens),
        _serialize_matrix(input_ids),
        _serialize_matrix(position_ids),
    )
    return dict(
        zip(
            MATRIX_SCHEMA.names,
            (
                *values,
                [offsets.tolist() for offsets in cu_seqlens],
                doc_ids,
                piece_indices,
            ),
        )
    )


def _iter_pools(pieces: Iterable[Piece], pool_tokens: int) -> Iterator[list[Piece]]:
    pool, n_tokens = [], 0
    for piece in pieces:
        pool.append(piece)
        n_tokens += len(piece[2])
        if n_tokens >= pool_tokens:
            yield pool
            pool, n_tokens = [], 0
    yield pool


def build_token_matrices(
    documents: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2048,
    rows_per_matrix: int = 16,
    end_id: int = 0,
    pad_id: int = 0,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Pack all documents into matrices of up to `rows_per_matrix` rows of `max_length` token ids.

    `input_ids` and `position_ids` are serialized NumPy arrays (see `load_matrix`) with the smallest unsigned
    dtype that fits. Positions reset to 0 for each segment and are 0 for padding. For each row, `cu_seqlens`
    holds 0 followed by the end offset of each segment; `doc_ids` and `pieces` identify the segments.

    `end_id` is appended to every document, so empty or NULL text yields one token. Only documents longer than
    a row are split, and concatenating their pieces in order reconstructs them. Duplicate rows and rows with
    NULL ids are packed like any other.
    """
    shared_tokenizer = share(documents.sparkSession, tokenizer)
    id_dtype = np.min_scalar_type(max(tokenizer.size - 1, end_id, pad_id))

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for chunk in iter_row_chunks(batches, size=TOKENIZE_CHUNK_BYTES):
            token_ids, pieces = shared_tokenizer.value.pieces(
                chunk["text"], max_length, end_id
            )
            segments = np.split(
                token_ids.astype(id_dtype), np.cumsum(pieces["length"])[:-1]
            )
            yield from zip(
                chunk["doc_id"].take(pieces["text"]).to_pylist(),
                pieces["piece"].tolist(),
                segments,
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in _iter_pools(tokenize_and_split(batches), pool_tokens):
            bins = best_fit_decreasing(
                [len(segment) for _, _, segment in pool], max_length
            )
            for rows in batched(
                ([pool[i] for i in indices] for indices in bins), rows_per_matrix
            ):
                yield pa.RecordBatch.from_pylist(
                    [_build_matrix_record(rows, max_length, pad_id)], MATRIX_SCHEMA
                )

    return documents.select(doc_id(), whole_text()).mapInArrow(
        pack_partition, from_arrow_schema(MATRIX_SCHEMA)
    )


def write_token_matrices(matrices: DataFrame, location: str) -> DataFrame:
    """Assign each matrix a unique `matrix_id`, write to a new Parquet directory and return the stored table."""
    matrices_with_id = matrices.select(
        monotonically_increasing_id().alias("matrix_id"), "*"
    )
    create_writer(matrices_with_id).options(**_PARQUET_OPTIONS).parquet(location)
    return matrices.sparkSession.read.schema(matrices_with_id.schema).parquet(location)
