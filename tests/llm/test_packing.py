import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import queries
from reelmart.llm.packing import (
    best_two_fit,
    pack_documents,
    pack_pieces,
    assemble_sequences,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    read_corpus_rows,
    encode_text,
)
from tests.support import assert_same_rows, create_df


def _reference_bin_packing(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        bin_items = []
        for length in list(remaining):
            if sum(bin_items) + length <= capacity:
                bin_items.append(length)
                remaining.remove(length)
        gap = capacity - sum(bin_items[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if bin_items[-1] < sum(pair) <= gap
        ]
        if len(bin_items) > 1 and pairs:
            best_pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (
                    Counter([*remaining, bin_items.pop()]) - Counter(best_pair)
                ).elements(),
                reverse=True,
            )
            bin_items += best_pair
        yield sorted(bin_items)


def _bins(lengths, capacity):
    patterns = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pattern.elements())
        for pattern, num_bins in patterns
        for _ in range(num_bins)
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 30).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=15)
        )
    )
)
def test_histogram_packing_matches_bin_by_bin_reference(case):
    capacity, lengths = case
    for copies in (1, 5):
        assert _bins(lengths * copies, capacity) == list(
            _reference_bin_packing(lengths * copies, capacity)
        )


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert _bins([5, 4, 3, 3, 3, 2], 10) == [[2, 3, 5], [3, 3, 4]]


def _expected_pieces(rows, seq_len):
    for doc_id, text in rows:
        token_ids = np.array([*encode_text(text), 0], "<u4")
        for piece_index, end in enumerate(
            range((len(token_ids) - 1) % seq_len + 1, len(token_ids) + 1, seq_len)
        ):
            start = max(end - seq_len, 0)
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def _lengths_by_sequence(pieces, seq_len):
    by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset
            == sum(by_sequence[piece.sequence_id])
            <= seq_len - piece.length
        )
        by_sequence[piece.sequence_id].append(piece.length)
    return [sorted(by_sequence[sequence_id]) for sequence_id in range(len(by_sequence))]


def test_edge_case_rows_are_split_losslessly_and_packed_contiguously(
    spark, tokenizer, as_if_large
):
    rows = (
        EDGE_CASE_ROWS
        + [(100 + seed, prose(seed, seed % 40)) for seed in range(90)]
        + [(5, "tie")] * 50
    )
    packed_df = pack_documents(documents(spark, rows), tokenizer, 256)
    expected = list(_expected_pieces(rows, 256))
    pieces = packed_df.collect()
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert _lengths_by_sequence(pieces, 256) == _bins(
        [piece[3] for piece in expected], 256
    )
    unpacked = [
        (doc_id, sequence.ids[4 * (end - length) : 4 * end])
        for sequence in assemble_sequences(packed_df).collect()
        for doc_id, length, end in zip(
            sequence.doc_ids, sequence.lengths, accumulate(sequence.lengths)
        )
    ]
    assert_same_rows(unpacked, [(piece[0], piece[4]) for piece in expected])


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(
            create_df(spark, "doc_id long, piece int, length long", [(1, 0, length)]),
            10,
        )


def test_sequence_layout_uses_near_optimal_sequence_count(spark, medium):
    pieces = queries.sequence_layout(spark, medium).collect()
    expected = _expected_pieces(
        read_corpus_rows(medium, "documents", "doc_id", "text"), 2048
    )
    assert_same_rows(
        [piece[:5] for piece in pieces],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert (
        len(_lengths_by_sequence(pieces, 2048))
        <= math.ceil(sum(piece.length for piece in pieces) / 2048) + 1
    )
