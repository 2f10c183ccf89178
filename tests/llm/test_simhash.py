from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from reelmart.llm import pigeonring, queries
from reelmart.llm.pigeonring import PigeonringConfig, find_spanning_edges
from reelmart.llm.simhash import drop_near_duplicates, near_duplicate_groups
from reelmart.session import overridden
from tests.by_hand import connected_components
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    prose,
    split_on_whitespace,
    read_corpus_rows,
)
from tests.support import assert_same_rows, create_df, collect_rows

NEAR_DUPLICATES = [
    (500 + seed, f"{prose('copied', 900).upper()} {prose(seed, seed % 5)}")
    for seed in range(25)
]


def _reference_simhash(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _cluster_fingerprints(fingerprints, max_distance=3):
    pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return list(connected_components([*pairs, *zip(fingerprints, fingerprints)]))


def _groups(rows):
    hashed_docs = [(doc_id, _reference_simhash(text)) for doc_id, text in rows]
    for group in _cluster_fingerprints({simhash for _, simhash in hashed_docs}):
        members = [
            (doc_id, simhash) for doc_id, simhash in hashed_docs if simhash in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield [
            (doc_id, simhash, min_doc_id, len(members)) for doc_id, simhash in members
        ]


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringConfig(),
        PigeonringConfig(3, 4, 1),
        PigeonringConfig(3, 8, 7),
        PigeonringConfig(3, 7, 4),
        PigeonringConfig(2, 6, 5),
        PigeonringConfig(0, 1, 1),
    ],
)
def test_bucket_and_chain_filters_have_no_false_negatives(ring):
    flipped_bits = (
        bits
        for count in range(ring.max_distance + 1)
        for bits in combinations(range(64), count)
    )
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in flipped_bits], np.uint64
    )
    matched = np.zeros(len(differences), bool)
    for start, mask in ring.probes():
        chain_checks = [
            np.bitwise_count(differences & masks[start]) <= threshold
            for threshold, masks in ring.chain_masks().items()
        ]
        matched |= np.all([differences & np.uint64(mask) == 0, *chain_checks], axis=0)
    assert matched.all()


@pytest.mark.parametrize("block_size", [8, 512])
def test_spanning_edges_give_exact_components_for_skewed_buckets(
    spark, as_if_large, monkeypatch, block_size
):
    monkeypatch.setattr(pigeonring, "BLOCK_SIZE", block_size)
    monkeypatch.setattr(pigeonring, "SIZING_STEP", 2)
    rng = Random(0)
    skewed_hashes = {rng.getrandbits(18) << 23 for _ in range(300)}
    nearby_hashes = {
        -12345 ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(2, 4)))
        for _ in range(300)
    }
    fingerprints_df = create_df(
        spark,
        "fingerprint long",
        [(simhash,) for simhash in skewed_hashes | nearby_hashes],
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        edges = collect_rows(find_spanning_edges(fingerprints_df, PigeonringConfig()))
    expected = {
        frozenset(group)
        for group in _cluster_fingerprints(skewed_hashes | nearby_hashes)
        if len(group) > 1
    }
    assert (
        len(expected) > 20
        and set(map(frozenset, connected_components(edges))) == expected
    )


def test_groups_match_reference_for_edge_cases_and_near_duplicates(spark, as_if_large):
    rows = EDGE_CASE_ROWS + NEAR_DUPLICATES
    expected_groups = list(_groups(rows))
    assert any(
        len({simhash for _, simhash, *_ in group}) > 3 for group in expected_groups
    )
    actual = [
        (doc_id, simhash % 2**64, *rest)
        for doc_id, simhash, *rest in collect_rows(
            near_duplicate_groups(documents(spark, rows))
        )
    ]
    assert_same_rows(actual, sum(expected_groups, []))


def test_groups_match_reference_for_corpus(spark, medium):
    expected = sum(_groups(read_corpus_rows(medium, "documents", "doc_id", "text")), [])
    expected_hex = [
        (doc_id, f"{simhash:016x}", *rest) for doc_id, simhash, *rest in expected
    ]
    assert_same_rows(queries.simhash_groups(spark, medium), expected_hex)


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    rows = (
        EDGE_CASE_ROWS
        + NEAR_DUPLICATES
        + [(500, prose("same id, other group", 50)), (None, prose("lowest", 25))]
    )
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [
        next(member[:2] for member in group if member[0] == member[2])
        for group in _groups(rows)
    ]
    assert_same_rows(
        [
            (doc_id, _reference_simhash(text))
            for doc_id, text in collect_rows(deduplicated_df.select("doc_id", "text"))
        ],
        expected,
    )
