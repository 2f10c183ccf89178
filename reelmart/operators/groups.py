"""Per-group row selection and aggregation. Every operator here reduces hot groups before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, row_number

from reelmart.operators.frames import union_by_name
from reelmart.operators.joins import HotKeys
from reelmart.operators.sizing import choose_bounded_partition_count


def aggregate_small_groups(
    df: DataFrame, key: str, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an aggregation that groups by `key` (and possibly other columns) where most groups have a single row.

    Partial aggregation of such groups only wastes task memory, so rows are first shuffled into bounded-size partitions.
    This also co-locates the results for each key, which makes later aggregations on that key cheap.
    """
    if (num_partitions := choose_bounded_partition_count(df)) == 1:
        return agg_fn(df)
    return union_by_name(
        map(
            agg_fn,
            HotKeys.of(df, [key], num_partitions).gather(df, key, num_partitions),
        )
    )


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep the first row per key by the unique column `order_col`, with the key's row count in `copies`."""
    value_aggs = [
        min_by(name, order_col).alias(name)
        for name in df.columns
        if name not in (key, order_col)
    ]
    return df.groupBy(key).agg(
        F.min(order_col).alias(order_col), *value_aggs, count("*").alias("copies")
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `position`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, each task shuffles only its
    local top rows per group, so no single task receives an entire hot group.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("position", position).filter(col("position") <= n)
