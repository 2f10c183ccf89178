"""Entry points that run the data quality checks on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.quality import lake_checks, repeats, warehouse_checks
from reelmart.sources.dataset import (
    read_lake_table,
    read_lake_tables,
    read_table,
    read_warehouse_tables,
)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate or unparseable lake ids, and whether their rows conflict."""
    return lake_checks.check_primary_key(read_lake_tables(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lake rows that are missing the title or name required by the warehouse."""
    return lake_checks.check_not_null(
        read_lake_tables(spark, data_dir, "movies", "users")
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lake ratings that reference a user or movie missing from the lake."""
    return lake_checks.check_foreign_key(read_lake_tables(spark, data_dir))


def check_score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lake ratings with a score below 1 or above 5."""
    return lake_checks.check_score_range(read_lake_table(spark, data_dir, "ratings"))


def profile_lake_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each lake column: missing, padded, numeric and distinct counts, and the most frequent value."""
    return lake_checks.profile_columns(read_lake_tables(spark, data_dir))


def lake_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in the lake's id sequences, which may indicate lost rows, and the next id in each sequence."""
    return lake_checks.find_id_gaps(read_lake_tables(spark, data_dir))


def catalog_mart_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies whose rating count or average differs between the catalog and the warehouse."""
    return lake_checks.catalog_mart_mismatches(read_lake_tables(spark, data_dir))


def country_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a canonical spelling for each country, since every variant becomes a separate row in the marts."""
    return warehouse_checks.country_spelling_variants(
        read_table(spark, data_dir, "dw_users")
    )


def duplicate_movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate movie records that differ by case, accents or typos."""
    return warehouse_checks.duplicate_movie_clusters(
        read_table(spark, data_dir, "dw_movies")
    )


def unrated_movies_and_idle_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies and users that have no ratings and therefore appear in no mart."""
    return warehouse_checks.unrated_movies_and_idle_users(
        **read_warehouse_tables(spark, data_dir)
    )


def repeat_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-movie pairs with multiple ratings, and how often the score changed."""
    return repeats.repeat_ratings(read_table(spark, data_dir, "dw_ratings"))


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each constraint in the stored tables, since Parquet does not enforce constraints."""
    return warehouse_checks.audit_constraints(read_warehouse_tables(spark, data_dir))


def avg_rating_by_unified_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the country mart with each country normalised to its canonical spelling."""
    return warehouse_checks.avg_rating_by_unified_country(
        **read_warehouse_tables(spark, data_dir, "users", "ratings")
    )


def merged_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's mean score after merging the ratings of its duplicate records."""
    return warehouse_checks.merged_movie_scores(
        **read_warehouse_tables(spark, data_dir, "movies", "ratings")
    )
