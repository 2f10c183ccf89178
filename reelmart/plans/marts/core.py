"""The standard marts.

All of them derive from two small tables of additive aggregates, one by title and genre and one by
country and age group. Batch jobs compute these from the ratings, and streaming jobs keep them up to date.
Ties are broken by the grouping columns, so top-N results are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    lit,
)

from reelmart.functions.ratings import TOTAL_COLUMNS, age_group, avg_score, sum_columns
from reelmart.operators.star import join_rating_totals

TOP_MOVIES_LIMIT = 10
MOST_RATED_LIMIT = 5

# Column aliases that the analysts' queries use for the average score and rating count.
ANALYST_COLUMN_NAMES = {
    "avg_score": "media_avaliacao",
    "total_ratings": "total_avaliacoes",
}


def aggregate_by_title(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate ratings by title and genre. Movies that share both count as one movie."""
    return (
        join_rating_totals(movies, "movie_id", ratings)
        .groupBy("title", "genre")
        .agg(*sum_columns(*TOTAL_COLUMNS))
    )


def aggregate_by_audience(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate ratings by user country and age group."""
    return (
        join_rating_totals(users, "user_id", ratings)
        .groupBy("country", age_group())
        .agg(*sum_columns(*TOTAL_COLUMNS))
    )


def avg_score_by(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up pre-aggregated totals to (keys, avg_score, total_ratings)."""
    return (
        totals.groupBy(*keys)
        .agg(*sum_columns(*TOTAL_COLUMNS))
        .select(*keys, avg_score(), "total_ratings")
    )


def count_ratings_by(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys).agg(*sum_columns("total_ratings"))


def order_by_count(*tiebreakers: str) -> list[Column]:
    return [desc("total_ratings"), *map(asc_nulls_last, tiebreakers)]


def order_by_score_and_count(*tiebreakers: str) -> list[Column]:
    """Order by rounded average score, then count, descending. NULL averages sort first, as in PostgreSQL."""
    return [desc_nulls_first("avg_score"), *order_by_count(*tiebreakers)]


def order_by_score(tiebreaker: str) -> list[Column]:
    return [desc_nulls_first("avg_score"), asc_nulls_last(tiebreaker)]


def top_movies(title_totals: DataFrame, count: int = TOP_MOVIES_LIMIT) -> DataFrame:
    return (
        avg_score_by(title_totals, "title", "genre")
        .orderBy(*order_by_score_and_count("title", "genre"))
        .limit(count)
    )


def best_genre(title_totals: DataFrame) -> DataFrame:
    return (
        avg_score_by(title_totals, "genre")
        .orderBy(*order_by_score_and_count("genre"))
        .limit(1)
    )


def most_rated_movies(
    title_totals: DataFrame, count: int = MOST_RATED_LIMIT
) -> DataFrame:
    return (
        count_ratings_by(title_totals, "title")
        .orderBy(*order_by_count("title"))
        .limit(count)
    )


def avg_rating_by_country(audience_totals: DataFrame) -> DataFrame:
    return avg_score_by(audience_totals, "country").orderBy(*order_by_score("country"))


def avg_rating_by_age_group(audience_totals: DataFrame) -> DataFrame:
    return avg_score_by(audience_totals, "age_group").orderBy(
        *order_by_score("age_group")
    )


def top_country(audience_totals: DataFrame) -> DataFrame:
    return (
        count_ratings_by(audience_totals, "country")
        .orderBy(*order_by_count("country"))
        .limit(1)
    )


def compare_marts(old_mart: DataFrame, new_mart: DataFrame, join_key: str) -> DataFrame:
    """Full outer join two snapshots of a mart. A key missing from one side gets a count of 0 and a NULL average there."""
    old_prefixed = old_mart.select(
        *(
            col(name).alias(f"old_{name}")
            for name in (join_key, "avg_score", "total_ratings")
        )
    )
    joined = old_prefixed.join(
        new_mart, col(f"old_{join_key}").eqNullSafe(col(join_key)), "full"
    )
    metric_cols = ["old_avg_score", "old_total_ratings", "avg_score", "total_ratings"]
    comparison = joined.select(
        coalesce(join_key, f"old_{join_key}").alias(join_key), *metric_cols
    )
    return comparison.fillna(0, ["old_total_ratings", "total_ratings"])


def as_listing(mart: DataFrame) -> DataFrame:
    """Project a mart to a common schema: its first column as `label`, then genre, avg_score and total_ratings."""
    renamed = mart.withColumnRenamed(mart.columns[0], "label")
    genre_col = col("genre") if "genre" in renamed.columns else lit(None).cast("string")
    avg_score_col = (
        col("avg_score") if "avg_score" in renamed.columns else lit(None).cast("double")
    )
    return renamed.select(
        "label",
        genre_col.alias("genre"),
        avg_score_col.alias("avg_score"),
        "total_ratings",
    )
