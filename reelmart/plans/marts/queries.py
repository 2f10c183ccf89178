"""Mart and report queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from reelmart.functions.ratings import age_group
from reelmart.operators.frames import bind_to_session, labelled
from reelmart.operators.star import join_rating_totals
from reelmart.plans.marts import breakdowns, core, profiles, views
from reelmart.plans.marts.report import Report
from reelmart.sources.database import configured_database
from reelmart.sources.dataset import (
    create_empty_warehouse,
    read_table,
    read_tables,
    read_warehouse_tables,
    create_working_warehouse,
)
from reelmart.sources.exports import ResultExport
from reelmart.sources.scratch import new_scratch_path


def _movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    movies, ratings = read_tables(spark, data_dir, "dw_movies", "dw_ratings")
    return join_rating_totals(movies, "movie_id", ratings)


def _user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    users, ratings = read_tables(spark, data_dir, "dw_users", "dw_ratings")
    return join_rating_totals(users, "user_id", ratings).select("*", age_group())


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by average score. Movies with the same title and genre count as one."""
    return core.top_movies(_movie_totals(spark, data_dir))


def avg_rating_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average score and rating count by user country, highest average first."""
    return core.avg_rating_by_country(_user_totals(spark, data_dir))


def avg_rating_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average score and rating count by user age group, highest average first."""
    return core.avg_rating_by_age_group(_user_totals(spark, data_dir))


def best_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre with the highest average score."""
    return core.best_genre(_movie_totals(spark, data_dir))


def best_genre_adhoc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-rated genre, using the analysts' column names."""
    return best_genre(spark, data_dir).withColumnsRenamed(core.ANALYST_COLUMN_NAMES)


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five titles with the most ratings, regardless of genre."""
    return core.most_rated_movies(_movie_totals(spark, data_dir)).withColumnsRenamed(
        core.ANALYST_COLUMN_NAMES
    )


def top_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country with the most ratings."""
    return core.top_country(_user_totals(spark, data_dir)).withColumnsRenamed(
        core.ANALYST_COLUMN_NAMES
    )


def top_country_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country with the most ratings, using the load report's column names."""
    return core.top_country(_user_totals(spark, data_dir)).withColumnRenamed(
        "total_ratings", "total_reviews"
    )


def register_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four marts as views, then load the ratings and query each view with SQL."""
    warehouse = create_working_warehouse(spark, data_dir, "movies", "users")
    views.register_marts(warehouse)
    warehouse.append("ratings", read_table(spark, data_dir, "dw_ratings"))
    marts = {
        name: core.as_listing(warehouse.sql(f"SELECT * FROM {name}"))
        for name in views.MART_VIEWS
    }
    return bind_to_session(spark, labelled("view_name", marts))


def analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load report as one table: top movies, best genre, top country and average score by age group."""
    return (
        Report.run(**read_warehouse_tables(spark, data_dir))
        .deliver(new_scratch_path(spark, "report"))
        .rows
    )


def adhoc_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysts' SQL script against the warehouse and union the results of all its statements."""
    results = views.run_script(
        views.create_session_with_views(read_warehouse_tables(spark, data_dir)),
        views.read_bundled_script(),
    )
    combined = labelled(
        "statement",
        {
            number: df.withColumnRenamed(df.columns[0], "label")
            for number, df in enumerate(results, 1)
        },
    )
    window = Window.partitionBy("statement").orderBy(desc("total_avaliacoes"), "label")
    return bind_to_session(
        spark,
        combined.select(
            "statement",
            row_number().over(window).alias("position"),
            *combined.columns[1:],
        ),
    )


def export_sql_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full result of a SQL query over tables and marts: the average score by country and title."""
    export = ResultExport(spark, new_scratch_path(spark, "export"))
    export.write(
        views.create_session_with_views(read_warehouse_tables(spark, data_dir)).sql(
            views.read_bundled_script("country_titles")
        )
    )
    return export.read()


def ratings_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ratings with their movie and user attributes as one denormalized table for reporting tools."""
    return create_empty_warehouse(spark).store(
        "ratings_wide",
        breakdowns.ratings_wide(**read_warehouse_tables(spark, data_dir)),
    )


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by average score in each genre."""
    return breakdowns.top_movies_per_genre(
        **read_warehouse_tables(spark, data_dir, "movies", "ratings")
    )


def most_rated_movies_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's five most-rated titles, with their share of that country's ratings."""
    return breakdowns.most_rated_movies_per_country(
        **read_warehouse_tables(spark, data_dir)
    )


def best_genre_per_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre with the highest average score for each country and age group."""
    return breakdowns.best_genre_per_audience(**read_warehouse_tables(spark, data_dir))


def rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all subtotals over genre, country and age group, with exact distinct rater counts."""
    return create_empty_warehouse(spark).store(
        "rating_cube", breakdowns.rating_cube(**read_warehouse_tables(spark, data_dir))
    )


def genre_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count, rating count and average score by genre and release decade."""
    return breakdowns.genre_by_decade(
        **read_warehouse_tables(spark, data_dir, "movies", "ratings")
    )


def weighted_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by Bayesian average of deduplicated votes, so repeat votes or a few high scores cannot inflate a rank."""
    return profiles.weighted_movie_ranking(
        **read_warehouse_tables(spark, data_dir, "movies", "ratings")
    )


def movie_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's score histogram, median and standard deviation."""
    return profiles.movie_score_distribution(
        **read_warehouse_tables(spark, data_dir, "movies", "ratings")
    )


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating, movie and genre counts, average score, most-rated genre and last rated movie."""
    return profiles.user_rating_profiles(**read_warehouse_tables(spark, data_dir))


def rating_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of ratings for the most-rated movies and most active users, by percentile."""
    return profiles.rating_concentration(read_table(spark, data_dir, "dw_ratings"))
