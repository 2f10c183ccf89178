from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelmart.llm import queries
from reelmart.llm.token_matrices import (
    best_fit_decreasing,
    load_matrix,
    build_token_matrices,
    write_token_matrices,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    read_corpus_rows,
    encode_text,
)
from tests.support import assert_same_rows


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
def test_segment_tree_packing_matches_linear_search(case):
    capacity, lengths = case
    free_space = []
    for length in sorted(lengths, reverse=True):
        if not any(space >= length for space in free_space):
            free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    bins = best_fit_decreasing(lengths, capacity)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert sorted(
        capacity - sum(lengths[item] for item in items) for items in bins
    ) == sorted(free_space)


def _extract_segments(matrices, seq_len, pad_id):
    for matrix in matrices:
        input_ids = load_matrix(matrix.input_ids)
        position_ids = load_matrix(matrix.position_ids)
        assert (
            input_ids.shape == position_ids.shape == (matrix.n_rows, seq_len)
            and input_ids.dtype == np.uint16
        )
        assert matrix.n_tokens == sum(offsets[-1] for offsets in matrix.cu_seqlens)
        for row, offsets in enumerate(matrix.cu_seqlens):
            assert (
                offsets[0] == 0
                and (input_ids[row, offsets[-1] :] == pad_id).all()
                and not position_ids[row, offsets[-1] :].any()
            )
            for doc_id, piece_index, (start, end) in zip(
                matrix.doc_ids[row], matrix.pieces[row], pairwise(offsets), strict=True
            ):
                assert position_ids[row, start:end].tolist() == list(range(end - start))
                yield doc_id, piece_index, input_ids[row, start:end].tolist()


def _expected_pieces(rows, seq_len, eos_id):
    for doc_id, text in rows:
        token_ids = [*encode_text(text), eos_id]
        for piece_index, (start, end) in enumerate(
            pairwise(
                [
                    0,
                    *range(
                        (len(token_ids) - 1) % seq_len + 1, len(token_ids) + 1, seq_len
                    ),
                ]
            )
        ):
            yield doc_id, piece_index, token_ids[start:end]


@pytest.mark.parametrize("pool_tokens", [500, 1 << 24])
def test_written_matrices_round_trip_all_documents(
    spark, tokenizer, tmp_path, pool_tokens
):
    boundary_rows = [(20 + count, " a" * count) for count in (62, 63, 64, 127)]
    rows = (
        EDGE_CASE_ROWS
        + boundary_rows
        + [(200 + seed, prose(seed, seed % 9)) for seed in range(60)]
    )
    matrices_df = build_token_matrices(
        documents(spark, rows), tokenizer, 64, 5, 50256, 65000, pool_tokens
    )
    matrices = write_token_matrices(matrices_df, str(tmp_path / "matrices")).collect()
    assert len({matrix.matrix_id for matrix in matrices}) == len(matrices)
    assert_same_rows(
        _extract_segments(matrices, 64, 65000), _expected_pieces(rows, 64, 50256)
    )


def test_packs_entire_corpus_with_little_padding(spark, medium):
    matrices = queries.packed_token_matrices(spark, medium).collect()
    assert_same_rows(
        _extract_segments(matrices, 2048, 0),
        _expected_pieces(
            read_corpus_rows(medium, "documents", "doc_id", "text"), 2048, 0
        ),
    )
    assert sum(matrix.n_tokens for matrix in matrices) > 0.98 * 2048 * sum(
        matrix.n_rows for matrix in matrices
    )
