"""Shared star-schema joins and aggregations on the ratings fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by

from reelmart.functions.ratings import score_total_aggs
from reelmart.operators.groups import aggregate_small_groups
from reelmart.operators.joins import lookup_join

Columns = Sequence[Column | str]


def select_dimension(
    dimension: DataFrame, foreign_key: str, *columns: Column | str
) -> DataFrame:
    """Select dimension columns, aliasing `id` to the foreign key name used by ratings."""
    return dimension.select(col("id").alias(foreign_key), *columns)


def join_rating_totals(
    dimension: DataFrame, foreign_key: str, ratings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each dimension row to its rating totals.

    Ratings are pre-aggregated, so the join is one-to-one regardless of how many ratings a key has.
    """
    totals = ratings.groupBy(col(foreign_key).alias("id")).agg(*score_total_aggs())
    return dimension.join(totals, "id", how)


def join_movies(
    ratings: DataFrame, movies: DataFrame, *columns: Column | str
) -> DataFrame:
    """Inner join ratings to movies, adding the given movie columns."""
    return lookup_join(
        ratings,
        select_dimension(movies, "movie_id", *columns),
        "movie_id",
        spread_by="id",
    )


def join_users(
    ratings: DataFrame, users: DataFrame, *columns: Column | str
) -> DataFrame:
    """Inner join ratings to users, adding the given user columns."""
    return lookup_join(
        ratings, select_dimension(users, "user_id", *columns), "user_id", spread_by="id"
    )


def join_movies_and_users(
    movies: DataFrame,
    users: DataFrame,
    ratings: DataFrame,
    of_movie: Columns,
    of_user: Columns,
) -> DataFrame:
    """Inner join ratings to users and movies, adding the given columns from each.

    Movies are joined last so that their titles, the longest strings, are never shuffled with every rating.
    """
    with_users = join_users(ratings, users, *of_user)
    movie_dim = select_dimension(movies, "movie_id", *of_movie)
    joined = lookup_join(
        with_users, movie_dim, "movie_id", spread_by="id", keys_like=ratings
    )
    return joined.select(
        *dict.fromkeys(
            [
                "user_id",
                "movie_id",
                *ratings.columns,
                *movie_dim.columns,
                *with_users.columns,
            ]
        )
    )


def drop_null_foreign_keys(ratings: DataFrame) -> DataFrame:
    """Drop ratings with a NULL `user_id` or `movie_id`."""
    return ratings.filter("user_id IS NOT NULL AND movie_id IS NOT NULL")


def get_user_movie_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct (user_id, movie_id) pairs, regardless of score."""
    return aggregate_small_groups(
        drop_null_foreign_keys(ratings).select("user_id", "movie_id"),
        "user_id",
        lambda pairs: pairs.distinct(),
    )


def get_latest_votes(ratings: DataFrame) -> DataFrame:
    """Return the latest non-NULL `score` for each user and movie."""
    scored = drop_null_foreign_keys(ratings).filter("score IS NOT NULL")
    latest_score = max_by("score", "id").alias("score")
    return aggregate_small_groups(
        scored,
        "user_id",
        lambda df: df.groupBy("user_id", "movie_id").agg(latest_score),
    )
