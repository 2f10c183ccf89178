"""Row numbers, running aggregates and lag over a global ordering, without a single-partition window.

`with_global_position` range-partitions the rows into evenly sized, sorted partitions. Each partition
is processed independently, and only one aggregate per partition is propagated to later partitions.
Partitioning on the full sort key avoids skew: a group with a third of the rows spans a third of the
partitions.
"""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    from_json,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
)

from reelmart.functions.numbers import trunc_div
from reelmart.operators.joins import lookup_join
from reelmart.sources.scratch import materialize

SLICE = "_slice"
POSITION = "position"
NEIGHBOUR_BLOCK = 65_536

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_IN_SLICE = (1 << 33) - 1


def _partition_prefix_aggregate(
    df: DataFrame, agg_expr: Column, combine: Callable[[int, int], int], start: int
) -> Column:
    """Return a column that combines `start` with the aggregates of all preceding partitions."""
    agg_by_partition = dict(df.groupBy(SLICE).agg(agg_expr).collect())
    partition_aggs = (
        agg_by_partition.get(partition_id)
        for partition_id in range(max(agg_by_partition, default=0))
    )
    prefix_aggs = accumulate(
        partition_aggs,
        lambda acc, x: acc if x is None else combine(acc, x),
        initial=start,
    )
    return from_json(lit(json.dumps(list(prefix_aggs))), "array<bigint>")[col(SLICE)]


def with_global_position(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add a consecutive, 1-based `position` column sorted by `order`, which must have no ties.

    The rows are materialized so that positions stay stable across repeated reads.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    index_in_partition = monotonically_increasing_id().bitwiseAND(_ROW_IN_SLICE)
    materialized_df = materialize(
        sorted_df.withColumns(
            {SLICE: spark_partition_id(), POSITION: index_in_partition}
        )
    )
    return materialized_df.withColumn(
        POSITION,
        col(POSITION)
        + _partition_prefix_aggregate(materialized_df, count("*"), add, 1),
    )


def _running_window() -> WindowSpec:
    return (
        Window.partitionBy(SLICE)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def with_running_sum(ordered_df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add the running sum of the integer column `value`, including the current row."""
    sum_expr = F.sum(value)
    return ordered_df.withColumn(
        name,
        _partition_prefix_aggregate(ordered_df, sum_expr, add, 0)
        + sum_expr.over(_running_window()),
    )


def with_running_max(
    ordered_df: DataFrame, name: str, value: Column, start: int
) -> DataFrame:
    """Add the running maximum of the integer column `value`, seeded with `start` and including the current row."""
    max_expr = F.max(value)
    prefix_max = _partition_prefix_aggregate(ordered_df, max_expr, max, start)
    return ordered_df.withColumn(
        name, greatest(prefix_max, max_expr.over(_running_window()))
    )


def number_rows_across_runs(
    df: DataFrame, run: Sequence[str], counter_col: str, name: str, start: int
) -> DataFrame:
    """Number rows consecutively from `start`, ordered by the `run` columns and then by `counter_col`.

    `counter_col` must be gap-free within each run. Only the per-run aggregates are sorted.
    """
    runs_df = df.groupBy(*run).agg(
        count("*").alias("size"), F.max(counter_col).alias("last")
    )
    runs_df = with_running_sum(
        with_global_position(runs_df, *run), "so_far", col("size")
    )
    offsets_df = runs_df.select(
        *run, (col("so_far") + (start - 1) - col("last")).alias("_shift")
    )
    joined_df = lookup_join(df, offsets_df, run, spread_by=counter_col)
    return joined_df.select((col(counter_col) + col("_shift")).alias(name), "*").drop(
        "_shift"
    )


def with_previous_row(ordered_df: DataFrame, *columns: str) -> DataFrame:
    """Add a `previous` struct holding `columns` from the preceding row, or NULL for the first row.

    The window is partitioned into fixed-size blocks. The last row of each block is duplicated into
    the next block so that `lag` works across block boundaries.
    """
    current_block, next_row_block = (
        trunc_div(col(POSITION) + offset, NEIGHBOUR_BLOCK) for offset in (0, 1)
    )
    exploded_df = ordered_df.withColumn(
        "_block", explode(sequence(current_block, next_row_block))
    )
    previous_row = lag(struct(*columns)).over(
        Window.partitionBy("_block").orderBy(POSITION)
    )
    return (
        exploded_df.withColumn("previous", previous_row)
        .filter(col("_block") == current_block)
        .drop("_block")
    )
