"""Entry points that backfill each streaming job from a dataset directory, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.etl.cleaning import clean_movies, clean_users
from reelmart.sources.dataset import read_table, read_tables, create_working_lake
from reelmart.sources.drops import write_drops
from reelmart.sources.scratch import new_scratch_path
from reelmart.streaming.activity import RatingSessions, Resubmissions, SignupActivation
from reelmart.streaming.dashboards import (
    LiveCatalog,
    LiveMarts,
    RequestOutcomes,
    TrendingMovies,
)
from reelmart.streaming.job import backfill, split_into_batches
from reelmart.streaming.loading import (
    CleanRatings,
    RatingFiles,
    RatingIntake,
    UserIntake,
)


def _history(spark: SparkSession, data_dir: str, table: str) -> list[DataFrame]:
    """Read a table and split it into batches by its first column, which defines arrival order."""
    df = read_table(spark, data_dir, table)
    return split_into_batches(df, df.columns[0])


def stream_add_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of rating requests into the lake and return the appended ratings."""
    job = RatingIntake(
        spark, new_scratch_path(spark, "intake"), create_working_lake(spark, data_dir)
    )
    return backfill(job, _history(spark, data_dir, "rating_requests"))


def stream_add_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of sign-ups and return the responses. Accepted users get their requested id or the next one."""
    job = UserIntake(
        spark,
        new_scratch_path(spark, "signups"),
        create_working_lake(spark, data_dir, "users"),
    )
    return backfill(job, _history(spark, data_dir, "user_requests"))


def stream_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of lake ratings, producing the same table as a full refresh."""
    movies_df, users_df = read_tables(spark, data_dir, "lake_movies", "lake_users")
    parents = {"movies": clean_movies(movies_df), "users": clean_users(users_df)}
    job = CleanRatings(spark, new_scratch_path(spark, "cleaning"), parents)
    return backfill(job, _history(spark, data_dir, "lake_ratings"))


def stream_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid records from each ratings file in the landing directory exactly once."""
    job = RatingFiles(spark, new_scratch_path(spark, "rating-files"))
    landing_dir = job.folder.path("landing")
    job.folder.create("landing")
    for drops_df in _history(spark, data_dir, "csv_drops"):
        write_drops(drops_df.filter("entity = 'ratings'"), landing_dir)
        job.run(job.watch(landing_dir))
    return job.result()


def stream_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each movie's average rating and rating count in the catalog as raw ratings arrive."""
    job = LiveCatalog(
        spark,
        new_scratch_path(spark, "catalog"),
        read_table(spark, data_dir, "lake_movies"),
    )
    return backfill(job, _history(spark, data_dir, "lake_ratings"))


def stream_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the four standard marts as ratings are loaded."""
    job = LiveMarts(
        spark,
        new_scratch_path(spark, "marts"),
        *read_tables(spark, data_dir, "dw_movies", "dw_users")
    )
    return backfill(job, _history(spark, data_dir, "dw_ratings"))


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rating requests by hour and outcome (accepted, or the rejection reason)."""
    job = RequestOutcomes(
        spark,
        new_scratch_path(spark, "outcomes"),
        read_table(spark, data_dir, "lake_movies"),
    )
    return backfill(job, _history(spark, data_dir, "rating_requests"))


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five movies by accepted requests in each 24-hour window, sliding every six hours."""
    job = TrendingMovies(
        spark,
        new_scratch_path(spark, "trending"),
        read_table(spark, data_dir, "lake_movies"),
    )
    return backfill(job, _history(spark, data_dir, "rating_requests"))


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each named user's rating requests, counting requests and distinct movies per session."""
    return backfill(
        RatingSessions(spark, new_scratch_path(spark, "sessions")),
        _history(spark, data_dir, "rating_requests"),
    )


def stream_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating requests resubmitted within ten seconds, each paired with the request it duplicates."""
    job = Resubmissions(spark, new_scratch_path(spark, "resubmissions"))
    return backfill(job, _history(spark, data_dir, "rating_requests"))


def stream_signup_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sign-up, count the ratings sent under the same name in the next hour and identify the first."""
    job = SignupActivation(spark, new_scratch_path(spark, "activation"))
    return backfill(
        job,
        _history(spark, data_dir, "user_requests"),
        _history(spark, data_dir, "rating_requests"),
    )
