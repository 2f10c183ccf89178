"""Per-movie and per-user metrics, and the distribution of ratings across movies and users."""

from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from reelmart.functions.numbers import trunc_div, rounded_ratio
from reelmart.functions.ratings import (
    TOTAL_COLUMNS,
    avg_score,
    or_zero,
    score_total_aggs,
    sum_columns,
)
from reelmart.operators.frames import labelled
from reelmart.operators.joins import lookup_join
from reelmart.operators.ordering import with_global_position
from reelmart.operators.star import (
    select_dimension,
    get_latest_votes,
    drop_null_foreign_keys,
)
from reelmart.schemas import MAX_SCORE, MIN_SCORE
from reelmart.sources.scratch import materialize

# Prior weight in the weighted ranking: the number of pseudo-votes at the global mean added to every movie.
PRIOR_VOTES = 25

_STAR_COLUMNS = {score: f"stars_{score}" for score in range(MIN_SCORE, MAX_SCORE + 1)}


def weighted_movie_ranking(
    movies: DataFrame, ratings: DataFrame, prior_votes: int = PRIOR_VOTES
) -> DataFrame:
    """Rank every rated movie by Bayesian average, counting only each user's latest vote for it."""
    vote_totals = (
        get_latest_votes(ratings)
        .groupBy("movie_id")
        .agg(F.sum("score").alias("points"), count("*").alias("votes"))
    )
    vote_totals = materialize(
        vote_totals.join(select_dimension(movies, "movie_id", "title"), "movie_id")
    )
    mean_expr = F.round(
        try_divide(F.sum("points").cast("decimal(19,0)"), F.sum("votes")), 2
    )
    global_mean = vote_totals.agg(mean_expr).first()[0] or 0
    smoothed_sum = col("points").cast("decimal(19,0)") + lit(global_mean * prior_votes)
    scored = vote_totals.withColumn(
        "weighted_score",
        rounded_ratio(smoothed_sum, col("votes") + prior_votes, places=6),
    )
    ranked = with_global_position(
        scored, desc("weighted_score"), desc("votes"), "movie_id"
    )
    return ranked.select("movie_id", "title", "votes", "weighted_score", "position")


def movie_score_distribution(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each movie's score histogram, and derive the median and standard deviation from it without a sort."""
    histogram = ratings.groupBy("movie_id").agg(
        *(
            count_if(col("score") == score).alias(name)
            for score, name in _STAR_COLUMNS.items()
        )
    )
    score_counts = {score: col(name) for score, name in _STAR_COLUMNS.items()}
    *cumulative_counts, total_count = accumulate(score_counts.values())

    def get_score_at_rank(rank: Column) -> Column:
        return sum(
            (
                (cumulative_count < rank).cast("int")
                for cumulative_count in cumulative_counts
            ),
            lit(MIN_SCORE),
        )

    median = (
        get_score_at_rank(trunc_div(total_count + 1, 2))
        + get_score_at_rank(trunc_div(total_count + 2, 2))
    ) / 2
    # Summing pairwise squared differences gives exactly 0 when all scores are equal.
    sum_squared_diffs = sum(
        score_counts[low].cast("double") * score_counts[high] * (high - low) ** 2
        for low, high in combinations(score_counts, 2)
    )
    return (
        select_dimension(movies, "movie_id")
        .join(histogram, "movie_id", "left")
        .select("movie_id", *map(or_zero, _STAR_COLUMNS.values()))
        .withColumn("median_score", when(total_count > 0, median))
        .withColumn(
            "score_stddev",
            sqrt(
                try_divide(
                    sum_squared_diffs, total_count.cast("double") * (total_count - 1)
                )
            ),
        )
    )


def user_rating_profiles(
    movies: DataFrame, users: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Summarize each user's ratings, aggregating by movie, then genre, then user to avoid distinct counts."""
    per_movie = (
        drop_null_foreign_keys(ratings)
        .groupBy("user_id", "movie_id")
        .agg(*score_total_aggs(), F.max("id").alias("last_id"))
    )
    movie_dim = select_dimension(movies, "movie_id", "genre")
    enriched = lookup_join(
        per_movie, movie_dim, "movie_id", spread_by="user_id", keys_like=ratings
    )
    per_genre = enriched.groupBy("user_id", "genre").agg(
        *sum_columns(*TOTAL_COLUMNS),
        count("*").alias("movies"),
        F.max("last_id").alias("last_id"),
        max_by("movie_id", "last_id").alias("last_movie_id"),
    )
    genre_sort_key = when(
        col("genre").isNotNull(), struct(-col("total_ratings"), "genre")
    )
    per_user = per_genre.groupBy("user_id").agg(
        *sum_columns(*TOTAL_COLUMNS, "movies"),
        count("genre").alias("genres"),
        F.min(genre_sort_key)["genre"].alias("favourite_genre"),
        max_by("last_movie_id", "last_id").alias("last_movie_id"),
    )
    return (
        select_dimension(users, "user_id")
        .join(per_user, "user_id", "left")
        .select(
            "user_id",
            or_zero("total_ratings"),
            avg_score(),
            or_zero("movies"),
            or_zero("genres"),
            "favourite_genre",
            "last_movie_id",
        )
    )


def rating_concentration(ratings: DataFrame) -> DataFrame:
    """Compute the cumulative share of ratings for the top 1%, 2%, ... of movies and of users by rating count.

    Ids are bucketed by rating count instead of being ranked individually. N ratings produce at
    most sqrt(2N) buckets, so the window partitions stay small.
    """
    counts = {
        side: ratings.filter(f"{side}_id IS NOT NULL")
        .groupBy(f"{side}_id")
        .count()
        .select("count")
        for side in ("movie", "user")
    }
    buckets = (
        labelled("side", counts)
        .groupBy("side", col("count").alias("each"))
        .agg(count("*").alias("members"))
    )
    side_window = Window.partitionBy("side")
    cumulative_window = side_window.orderBy(desc("each"))
    rating_count = F.sum(col("each") * col("members"))
    buckets = buckets.withColumns(
        {
            "last_rank": F.sum("members").over(cumulative_window),
            "held": rating_count.over(cumulative_window),
            "all_ids": F.sum("members").over(side_window),
            "all_ratings": rating_count.over(side_window),
        }
    )
    first_percent = (
        trunc_div((col("last_rank") - col("members")) * 100, col("all_ids")) + 1
    )
    last_percent = trunc_div(col("last_rank") * 100, col("all_ids"))
    cutoffs = buckets.filter(first_percent <= last_percent)
    cutoffs = cutoffs.withColumn(
        "top_percent", explode(sequence(first_percent, last_percent))
    )
    top_id_count = trunc_div(col("all_ids") * col("top_percent") + 99, 100)
    cumulative_ratings = col("held") - (col("last_rank") - top_id_count) * col("each")
    return cutoffs.select(
        "side",
        col("top_percent").cast("int"),
        top_id_count.alias("ids"),
        cumulative_ratings.alias("ratings"),
        col("each").alias("min_ratings"),
        (cumulative_ratings / col("all_ratings")).alias("rating_share"),
    )
