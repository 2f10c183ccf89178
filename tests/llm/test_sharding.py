import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from reelmart.llm import queries
from reelmart.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    read_shards,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, collect_rows


def _jump_consistent_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def _expected_shard(key, num_shards):
    return _jump_consistent_hash(
        (
            42
            if key is None
            else xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
        ),
        num_shards,
    )


@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_scalar_reference(keys, num_shards):
    assert jump_hash(np.array(keys, np.int64), num_shards).tolist() == [
        _jump_consistent_hash(key % 2**64, num_shards) for key in keys
    ]


def test_shards_are_balanced_and_adding_a_shard_moves_minimal_rows(spark):
    input_df = spark.range(82_000).toDF("doc_id")
    sizes = dict(assign_shards(input_df, 40).groupBy("shard").count().collect())
    assert (
        sorted(sizes) == list(range(40))
        and 1850 < min(sizes.values()) < max(sizes.values()) < 2250
    )
    ((new_shard, moved_count),) = (
        find_rows_to_reshard(input_df, 40, 41).groupBy("new_shard").count().collect()
    )
    assert new_shard == 40 and 1800 < moved_count < 2200


def test_writes_all_rows_to_contiguous_slots_with_hot_key(spark, as_if_large, tmp_path):
    rows = (
        EDGE_CASE_ROWS
        + [(doc_id, "text") for doc_id in range(100, 300)]
        + [(77, "hot")] * 150
    )
    input_df = documents(spark, rows)
    write_shards(input_df, 5, str(tmp_path / "shards"))
    sharded_df = read_shards(spark, str(tmp_path / "shards"))
    assert sorted(sharded_df.columns) == sorted(input_df.columns)
    expected = [
        (doc_id, text, _expected_shard(doc_id, 5), "extra") for doc_id, text in rows
    ]
    assert_same_rows(sharded_df.select("doc_id", "text", "shard", "position"), expected)
    sizes = Counter(_expected_shard(doc_id, 5) for doc_id, _ in rows)
    assert_same_rows(
        sharded_df.select("shard", "slot"),
        [(shard, slot) for shard in sizes for slot in range(sizes[shard])],
    )


def test_shard_files_are_sorted_by_slot_regardless_of_input_partitioning(
    spark, as_if_large, tmp_path
):
    input_df = spark.range(500, numPartitions=2).toDF("doc_id")
    write_shards(input_df, 2, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    expected_df = assign_shards(input_df.repartition(7), 2).orderBy("shard", "slot")
    assert len(files) > 2 and written_ids == [
        doc_id for doc_id, *_ in collect_rows(expected_df)
    ]


def test_duplicate_rows_with_hot_key_are_distributed_across_tasks(
    spark, as_if_large, tmp_path
):
    write_shards(
        spark.range(600, numPartitions=12).selectExpr("7 AS doc_id"),
        4,
        str(tmp_path / "shards"),
    )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("shards/shard=*/*.parquet")
        )
        <= 300
    )
    assert_same_rows(
        read_shards(spark, str(tmp_path / "shards")),
        [(7, _expected_shard(7, 4), slot) for slot in range(600)],
    )


def test_int_and_long_keys_map_to_same_shard(spark):
    sharded_df = assign_shards(spark.range(-20, 20).selectExpr("int(id) AS doc_id"), 7)
    assert all(
        shard == _expected_shard(doc_id, 7)
        for doc_id, shard, _ in collect_rows(sharded_df)
    )
    with pytest.raises(ValueError):
        assign_shards(sharded_df, 0)


def test_shard_layout_query_matches_reference(spark, odd_corpus):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (
            doc_id,
            len(text) + 16,
            zlib.crc32(text),
            "key",
            _expected_shard(doc_id, 40),
            _expected_shard(doc_id, 41),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(queries.shard_layout(spark, odd_corpus).drop("slot"), expected)
