"""Approximate aggregations using Spark's mergeable, bounded-size sketches and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from reelmart.functions.ratings import in_score_range, sum_columns
from reelmart.functions.text import trim
from reelmart.operators.groups import top_n_per_group
from reelmart.operators.joins import lookup_join, lookup_join_pairs
from reelmart.operators.ordering import with_global_position
from reelmart.operators.star import (
    join_movies_and_users,
    join_movies,
    join_users,
    join_rating_totals,
)
from reelmart.session import shuffle_partitions
from reelmart.sources.scratch import materialize

# 2^14 registers or retained hashes: a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
MIN_GENRE_RATINGS = 100
AGE_PERCENTILES = (10, 25, 50, 75, 90)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
# Tracking this many items keeps the count error under 0.04% of all rows, so a 0.45% threshold
# includes every value with at least 0.5% of the rows and none with less than 0.4%.
MAX_TRACKED_ITEMS = 10_000
HOT_KEY_MIN_SHARE = 0.0045
MERGE_FAN_IN = 256
SAMPLE_SIZE = 1000


def rater_sketches(
    movies: DataFrame, users: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the rating count and a HyperLogLog sketch of raters for each genre and country."""
    enriched = join_movies_and_users(movies, users, ratings, ["genre"], ["country"])
    sketch = hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch")
    return enriched.groupBy("genre", "country").agg(
        count("*").alias("total_ratings"), sketch
    )


def estimate_distinct_raters(sketches: DataFrame) -> DataFrame:
    """Roll up `rater_sketches` to per-genre and overall estimates without rescanning the ratings."""
    grain = (
        when(grouping("genre") == 1, "all")
        .when(grouping("country") == 1, "genre")
        .otherwise("genre_country")
    )
    raters = hll_sketch_estimate(hll_union_agg("sketch")).alias("raters")
    rolled_up = sketches.rollup("genre", "country").agg(
        grain.alias("grain"), *sum_columns("total_ratings"), raters
    )
    return rolled_up.select("grain", "genre", "country", "total_ratings", "raters")


def genre_audience_overlap(
    movies: DataFrame, ratings: DataFrame, min_ratings: int = MIN_GENRE_RATINGS
) -> DataFrame:
    """Estimate the number of shared raters for each pair of genres with at least `min_ratings` ratings each.

    Intersects per-genre theta sketches to avoid a self-join on users; only the output genre pairs are generated.
    """
    genre_ratings = join_movies(
        ratings.filter("user_id IS NOT NULL"),
        movies.filter("genre IS NOT NULL"),
        "genre",
    )
    sketches = genre_ratings.groupBy("genre").agg(
        count("*").alias("ratings"),
        theta_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch"),
    )
    genres = with_global_position(
        sketches.filter(col("ratings") >= min_ratings), "genre"
    ).select("position", "genre", "sketch")
    pairs = genres.filter("position > 1").selectExpr(
        "explode(sequence(1, position - 1)) AS a", "position AS b"
    )
    pairs = pairs.repartition(shuffle_partitions(pairs.sparkSession), "a", "b")
    shared_raters = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    return lookup_join_pairs(pairs, genres, "position").select(
        "genre_a", "genre_b", shared_raters.alias("shared_raters")
    )


def rater_age_quantiles(
    movies: DataFrame, users: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return approximate rater age percentiles over each genre's ratings, excluding unknown ages."""
    ages = join_movies_and_users(
        movies, users.filter("age > 0"), ratings, ["genre"], ["age"]
    )
    quantiles = percentile_approx(
        "age", [pct / 100 for pct in AGE_PERCENTILES], PERCENTILE_ACCURACY
    )
    by_genre = ages.groupBy("genre").agg(
        count("*").alias("ratings"), quantiles.alias("ages")
    )
    exploded = by_genre.select(
        "*", inline(arrays_zip(lit(list(AGE_PERCENTILES)), "ages")).alias("pct", "age")
    )
    return exploded.select("genre", "pct", "ratings", "age")


def find_hot_keys(raw_ratings: DataFrame) -> DataFrame:
    """Find the raw movie and user ids that account for about 0.5% of the rows or more, in one pass.

    Per-task frequent-item sketches are merged in two stages, so no single task has to merge them all.
    """
    values = raw_ratings.unpivot(
        [], ["movie_id", "user_id"], "column_name", "value"
    ).withColumn("value", trim("value"))
    shards = values.withColumn("shard", spark_partition_id() % MERGE_FAN_IN).groupBy(
        "column_name", "shard"
    )
    shards = shards.agg(
        expr(f"approx_top_k_accumulate(value, {MAX_TRACKED_ITEMS}) AS sketch"),
        count("*").alias("rows"),
    )
    merged = shards.groupBy("column_name").agg(
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS}) AS sketch"),
        *sum_columns("rows"),
    )
    estimates = expr(f"approx_top_k_estimate(sketch, {int(2 / HOT_KEY_MIN_SHARE)})")
    frequent_items = merged.select("*", inline(estimates).alias("value", "ratings"))
    return frequent_items.filter(
        col("ratings") >= col("rows") * HOT_KEY_MIN_SHARE
    ).select("column_name", "value", "ratings")


def sampled_country_mart(
    users: DataFrame, ratings: DataFrame, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Estimate each country's mean score from a uniform sample of the `size` ratings with the lowest id hashes.

    Rows are prefiltered by hash to reduce the shuffle. The filter keeps `2 * size + 1000` rows per country
    on average, so the probability of keeping too few is below 10^-100.
    """
    valid_ratings = ratings.filter(in_score_range("score"))
    group_key = struct("country").alias("group")
    totals = materialize(
        join_rating_totals(users, "user_id", valid_ratings)
        .groupBy(group_key)
        .agg(*sum_columns("total_ratings"))
    )
    population = lookup_join(
        join_users(valid_ratings, users, group_key), totals, "group", spread_by="id"
    )
    population = population.withColumn("draw", xxhash64("id") / 2.0**64 + 0.5)
    candidates = population.filter(
        col("draw") * col("total_ratings") <= 2 * size + 1000
    )
    sample = top_n_per_group(candidates, ["group"], ["draw", "id"], size).groupBy(
        "group", "total_ratings"
    )
    means = sample.agg(count("*").alias("sample_size"), avg("score").alias("avg_score"))
    return means.select("group.country", "total_ratings", "sample_size", "avg_score")
