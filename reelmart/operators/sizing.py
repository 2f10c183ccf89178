"""Broadcast and partitioning heuristics based on Spark's size estimates. They never affect results."""

from pyspark.sql import DataFrame

from reelmart.session import shuffle_partitions

# Below this much compressed input, the overhead of another task outweighs the benefit.
MIN_BYTES_PER_TASK = 256 * 1024
# A sort or aggregation task needs tens of times its compressed input size in memory.
MAX_BYTES_PER_TASK = 4 * 1024 * 1024
# Larger estimates come from sources of unknown size.
_MAX_PLAUSIBLE_BYTES = 1 << 50
# Spark's minimum split size for a file scan (`spark.sql.files.openCostInBytes`).
_MIN_BYTES_PER_SPLIT = 4 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables. Spark's estimate for a join would be the product of its sides."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def choose_partition_count(df: DataFrame) -> int:
    """Return the session's shuffle partition count, or fewer for a small table. Use for work that must not be coalesced."""
    return min(
        shuffle_partitions(df.sparkSession),
        estimate_size_bytes(df) // MIN_BYTES_PER_TASK + 1,
    )


def choose_bounded_partition_count(df: DataFrame, weight: float = 1.0) -> int:
    """Return a partition count that keeps partition size bounded as the source tables grow.

    `weight` is the size of the shuffled data as a multiple of the source size.
    """
    size_bytes = _estimate_source_bytes(df)
    spark = df.sparkSession
    if size_bytes > _MAX_PLAUSIBLE_BYTES:
        return shuffle_partitions(spark)
    parallelism = min(
        size_bytes // MIN_BYTES_PER_TASK + 1,
        shuffle_partitions(spark),
        spark.sparkContext.defaultParallelism,
    )
    return max(parallelism, int(size_bytes * weight / MAX_BYTES_PER_TASK) + 1)


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that is too small to use all cores, ahead of expensive per-row work.

    A scan with a split for every core is returned unchanged, so this never shuffles large inputs.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(num_cores, size_bytes // MIN_BYTES_PER_TASK + 1)
    return (
        df.repartition(num_tasks, key)
        if num_tasks > 1 and size_bytes < num_cores * _MIN_BYTES_PER_SPLIT // 2
        else df
    )
