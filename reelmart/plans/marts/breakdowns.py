"""Marts that aggregate ratings across multiple dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, struct, try_divide, when

from reelmart.functions.ratings import (
    TOTAL_COLUMNS,
    age_group,
    avg_score,
    or_zero,
    score_total_aggs,
    sum_columns,
)
from reelmart.operators.groups import top_n_per_group
from reelmart.operators.joins import lookup_join
from reelmart.operators.star import (
    select_dimension,
    join_movies_and_users,
    join_movies,
    join_users,
    join_rating_totals,
)
from reelmart.plans.marts import core
from reelmart.schemas import COLUMNS
from reelmart.sources.scratch import materialize


def ratings_wide(movies: DataFrame, users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Denormalize ratings by joining in their movie and user attributes."""
    movie_cols = ["title", "genre", "year"]
    user_cols = ["age", "country"]
    enriched = join_movies_and_users(movies, users, ratings, movie_cols, user_cols)
    return enriched.select(*COLUMNS["ratings"], *movie_cols, *user_cols, age_group())


def _with_share(
    df: DataFrame, counts: DataFrame, group_col: str, spread_by: str
) -> DataFrame:
    """Add `<group_col>_share`: each row's fraction of its group's ratings in `counts`. The join is null-safe."""
    group_key = struct(group_col).alias("group")
    group_totals = counts.groupBy(group_key).agg(F.sum("total_ratings").alias("whole"))
    joined = lookup_join(
        df.select("*", group_key), group_totals, "group", spread_by=spread_by
    )
    return joined.select(
        *df.columns, try_divide("total_ratings", "whole").alias(f"{group_col}_share")
    )


def top_movies_per_genre(
    movies: DataFrame, ratings: DataFrame, count: int = core.TOP_MOVIES_LIMIT
) -> DataFrame:
    title_scores = core.avg_score_by(
        join_rating_totals(movies, "movie_id", ratings), "genre", "title"
    )
    top_titles = top_n_per_group(
        title_scores, ["genre"], core.order_by_score_and_count("title"), count
    )
    return top_titles.select("genre", "position", "title", "avg_score", "total_ratings")


def most_rated_movies_per_country(
    movies: DataFrame,
    users: DataFrame,
    ratings: DataFrame,
    count: int = core.MOST_RATED_LIMIT,
) -> DataFrame:
    """Return each country's most-rated titles. Titles are joined after aggregation to avoid shuffling them per rating."""
    ratings_with_country = join_users(ratings, users, "country")
    per_movie = ratings_with_country.groupBy("country", "movie_id").agg(
        F.count("*").alias("total_ratings")
    )
    with_titles = lookup_join(
        per_movie,
        select_dimension(movies, "movie_id", "title"),
        "movie_id",
        spread_by="country",
        keys_like=ratings,
    )
    counts = materialize(core.count_ratings_by(with_titles, "country", "title"))
    top_titles = top_n_per_group(
        counts, ["country"], core.order_by_count("title"), count
    )
    return _with_share(
        top_titles.select("country", "position", "title", "total_ratings"),
        counts,
        "country",
        "title",
    )


def best_genre_per_audience(
    movies: DataFrame, users: DataFrame, ratings: DataFrame
) -> DataFrame:
    audience_cols = ["country", "age_group"]
    enriched = join_movies_and_users(
        movies, users, ratings, ["genre"], ["country", age_group()]
    )
    totals = enriched.groupBy(*audience_cols, "genre").agg(*score_total_aggs())
    genre_scores = totals.select(*audience_cols, "genre", avg_score(), "total_ratings")
    return top_n_per_group(
        genre_scores, audience_cols, core.order_by_score_and_count("genre"), 1
    ).drop("position")


def rating_cube(movies: DataFrame, users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute all subtotals over genre, country and age group, with exact distinct rater counts.

    Each user has one country and one age group, so rater counts are additive across those dimensions.
    They are not additive across genres, so each user is aggregated once per genre and once over all
    genres. This avoids the 8x expansion of rating rows that a cube with a distinct count would shuffle.
    """
    per_genre = (
        join_movies(ratings, movies, "genre")
        .groupBy("user_id", "genre")
        .agg(*score_total_aggs())
    )
    per_user = per_genre.groupingSets(
        [["user_id", "genre"], ["user_id"]], "user_id", "genre"
    ).agg(grouping("genre").alias("all_genres"), *sum_columns(*TOTAL_COLUMNS))
    user_dim = select_dimension(users, "user_id", "country", age_group())
    enriched = lookup_join(
        per_user, user_dim, "user_id", spread_by="genre", keys_like=ratings
    )
    base_totals = enriched.groupBy("all_genres", "genre", "country", "age_group").agg(
        *sum_columns(*TOTAL_COLUMNS), F.count("*").alias("raters")
    )
    grouping_sets = [
        ["all_genres", "genre", *audience_cols]
        for audience_cols in (["country", "age_group"], ["country"], ["age_group"], [])
    ]
    grouping_id = (
        col("all_genres") * 4 + grouping("country") * 2 + grouping("age_group")
    )
    cube = base_totals.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        grouping_id.alias("rolled_up"), *sum_columns(*TOTAL_COLUMNS, "raters")
    )
    return cube.select(
        "rolled_up",
        "genre",
        "country",
        "age_group",
        avg_score(),
        "total_ratings",
        "raters",
    )


def genre_by_decade(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate movies and ratings by genre and release decade. A year of 0 or less gives a NULL decade."""
    year = col("year")
    decade = when(year > 0, year - year % 10).alias("decade")
    totals = (
        join_rating_totals(movies, "movie_id", ratings, "left")
        .groupBy("genre", decade)
        .agg(
            F.count("*").alias("movies"),
            F.count("total_ratings").alias("rated_movies"),
            *sum_columns(*TOTAL_COLUMNS),
        )
    )
    stats = materialize(
        totals.select(
            "genre",
            "decade",
            "movies",
            "rated_movies",
            avg_score(),
            or_zero("total_ratings"),
        )
    )
    return _with_share(stats, stats, "decade", "genre")
