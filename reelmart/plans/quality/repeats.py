"""Users who rated a movie more than once, and how their score changed between ratings.

The ratings of a user-movie pair are split into one or more consecutive id ranges (the `stretch` column). A run
is a sequence of equal scores; the first and last runs of a range may continue into the adjacent ranges.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    when,
)

from reelmart.operators.frames import union_by_name
from reelmart.operators.joins import HotKeys
from reelmart.operators.sizing import choose_bounded_partition_count
from reelmart.operators.star import drop_null_foreign_keys
from reelmart.session import shuffle_partitions

_USER_MOVIE_KEYS = ["user_id", "movie_id"]


def _filter_repeated_pairs(ratings: DataFrame) -> DataFrame:
    """Drop pairs with a single rating, which are the majority, so that tasks hold no aggregation state for them."""
    window = Window.partitionBy(*_USER_MOVIE_KEYS).orderBy("id")
    is_repeated = coalesce(
        lag("score").over(window), lead("score").over(window)
    ).isNotNull()
    return (
        ratings.withColumn("repeated", is_repeated).filter("repeated").drop("repeated")
    )


def _aggregate_id_ranges(ratings: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_USER_MOVIE_KEYS, "stretch").orderBy("id")
    score_changed = coalesce(col("score") != lag("score").over(window), lit(False))
    numbered = ratings.withColumns(
        {"step": row_number().over(window).cast("long"), "changed": score_changed}
    )
    run_start = F.max(when(col("changed"), col("step")).otherwise(1)).over(window)
    numbered = numbered.withColumn("run", col("step") - run_start + 1)
    return numbered.groupBy(*_USER_MOVIE_KEYS, "stretch").agg(
        count("*").alias("ratings"),
        min_by("score", "id").alias("first_score"),
        max_by("score", "id").alias("last_score"),
        count_if("changed").alias("changes"),
        count_if(col("run") == col("step")).alias("first_run"),
        max_by("run", "id").alias("last_run"),
        F.max("run").alias("longest_run"),
    )


def _merge_range_aggregates(range_aggregates: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_USER_MOVIE_KEYS).orderBy("stretch")
    changed_at_boundary = coalesce(
        col("first_score") != lag("last_score").over(window), lit(False)
    )
    with_offsets = range_aggregates.withColumns(
        {
            "breaks": changed_at_boundary,
            "before": F.sum("ratings").over(window) - col("ratings"),
        }
    )
    starts_new_run = col("breaks") | (col("changes") > 0)
    last_run_offset = when(
        starts_new_run, col("before") + col("ratings") - col("last_run")
    )
    # The number of ratings before the run that is still open at the start of a range.
    open_run_offset = F.max(last_run_offset).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_run_length = (
        col("before") - coalesce(open_run_offset, lit(0)) + col("first_run")
    )
    with_merged_runs = with_offsets.withColumn(
        "carried_run", when(~col("breaks"), merged_run_length)
    )
    return with_merged_runs.groupBy(*_USER_MOVIE_KEYS).agg(
        F.sum("ratings").alias("ratings"),
        min_by("first_score", "stretch").alias("first_score"),
        max_by("last_score", "stretch").alias("last_score"),
        (F.sum("changes") + count_if("breaks")).alias("score_changes"),
        F.max(greatest("longest_run", "carried_run")).alias("longest_run"),
    )


def repeat_ratings(ratings: DataFrame) -> DataFrame:
    """Summarise the score changes of each user-movie pair with multiple ratings.

    A regular pair forms one id range and is shuffled once. Hot pairs are split into equal-sized ranges.
    """
    scored = drop_null_foreign_keys(ratings).filter("score IS NOT NULL")
    num_partitions = choose_bounded_partition_count(scored)
    num_ranges = max(num_partitions, shuffle_partitions(ratings.sparkSession))
    is_hot = HotKeys.of(scored, _USER_MOVIE_KEYS, num_ranges).is_hot()
    regular_df = _filter_repeated_pairs(
        scored.filter(~is_hot).repartition(num_partitions, *_USER_MOVIE_KEYS)
    ).withColumn("stretch", lit(0))
    hot_df = (
        scored.filter(is_hot)
        .repartitionByRange(num_ranges, *_USER_MOVIE_KEYS, "id")
        .withColumn("stretch", spark_partition_id())
    )
    hot_df = hot_df.repartitionById(num_ranges, "stretch")
    return union_by_name(
        _merge_range_aggregates(_aggregate_id_ranges(df)) for df in (regular_df, hot_df)
    ).filter("ratings > 1")
