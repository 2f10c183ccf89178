"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, so no lookup table is needed. Going from n shards
to n + 1 moves 1 / (n + 1) of the rows, all into the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from reelmart.operators.joins import lookup_join
from reelmart.sources.files import Folder, create_writer
from reelmart.sources.scratch import materialize, new_scratch_path

# The multiplier of the linear congruential generator in the published algorithm.
_LCG_MULTIPLIER = 2862933555777941757
# `monotonically_increasing_id` stores the row number in this many low bits, and the partition id in the upper bits.
_ROW_BITS = 33
_SCHEMA_FILE = "_schema.json"


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each 64-bit key: its last in-range target after about ln(num_shards) jumps."""
    state = keys.astype(np.uint64)
    active_indices = np.arange(len(keys))
    shard_ids = np.zeros(len(keys), np.int32)
    while active_indices.size:
        state = state * np.uint64(_LCG_MULTIPLIER) + 1
        target = np.floor(
            (shard_ids[active_indices] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        )
        in_range = target < num_shards
        state = state[in_range]
        active_indices = active_indices[in_range]
        shard_ids[active_indices] = target[in_range]
    return shard_ids


def stable_key_hash(df: DataFrame, key: str) -> Column:
    """Return a 64-bit hash of the key column that is independent of integer width. All NULL keys share one hash."""
    is_integral = isinstance(df.schema[key].dataType, IntegralType)
    return xxhash64(col(key).cast("bigint") if is_integral else key)


def compute_shard_id(hashed_key: Column, num_shards: int) -> Column:
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    @arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), num_shards))

    return jump_hash_udf(hashed_key)


def write_shards(
    df: DataFrame, num_shards: int, location: str, key: str = "doc_id"
) -> None:
    """Write Parquet to a new directory, with one `shard=N` partition for each non-empty shard.

    Rows are shuffled once and written once. They are sorted by key hash, which gives each shard a deterministic
    pseudorandom order, recorded in `slot_order`. Range partitioning means no task has to hold a whole shard, and
    hot keys are split by source partition. Rows with the same key, including NULL, are adjacent in the same shard.
    Existing `shard`, `slot` or `slot_order` columns are replaced.
    """
    payload_df = df.drop("shard", "slot", "slot_order")
    sort_cols = ("shard", "hash", "origin")
    hashed_df = payload_df.select(
        struct("*").alias("given"), stable_key_hash(payload_df, key).alias("hash")
    )
    sharded_df = hashed_df.withColumns(
        {
            "shard": compute_shard_id(col("hash"), num_shards),
            "origin": spark_partition_id(),
        }
    )
    sorted_df = sharded_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    output_df = sorted_df.select(
        "given.*", monotonically_increasing_id().alias("slot_order"), "shard"
    )
    create_writer(output_df).partitionBy("shard").parquet(location)
    Folder(df.sparkSession, location).write_note(
        output_df.schema.jsonValue(), _SCHEMA_FILE
    )


def read_shards(spark: SparkSession, location: str) -> DataFrame:
    """Read the possibly empty output of `write_shards`, with each row's `shard` and consecutive `slot` within it.

    Rows written by one task to one shard are already numbered consecutively, so each such run only needs to be
    counted and offset.
    """
    schema = StructType.fromJson(Folder(spark, location).read_note(_SCHEMA_FILE))
    sharded_df = spark.read.schema(schema).parquet(location)
    task_id = shiftright("slot_order", _ROW_BITS).alias("task")
    runs_df = sharded_df.groupBy("shard", task_id).agg(
        count("*").alias("size"), F.max("slot_order").alias("last")
    )
    last_slot = F.sum("size").over(Window.partitionBy("shard").orderBy("task")) - 1
    offsets_df = materialize(
        runs_df.select("shard", "task", (last_slot - col("last")).alias("shift"))
    )
    keyed_df = sharded_df.select(
        struct("*").alias("given"), "shard", task_id, "slot_order"
    )
    joined_df = lookup_join(
        keyed_df, offsets_df, ["shard", "task"], spread_by="slot_order"
    )
    return joined_df.select(
        "given.*", (col("slot_order") + col("shift")).alias("slot")
    ).drop("slot_order")


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's `shard` and `slot` by writing the shards as an intermediate table."""
    location = new_scratch_path(df.sparkSession, "shards")
    write_shards(df, num_shards, location, key)
    return read_shards(df.sparkSession, location)


def find_rows_to_reshard(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with `shard` and `new_shard`. Requires no shuffle."""
    hashed_key = stable_key_hash(df, key)
    sharded_df = df.withColumns(
        {
            "shard": compute_shard_id(hashed_key, num_shards),
            "new_shard": compute_shard_id(hashed_key, new_num_shards),
        }
    )
    return sharded_df.filter("shard != new_shard")
