"""Entry points that run the approximate queries against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.estimates import sketches
from reelmart.sources.dataset import (
    create_empty_warehouse,
    read_table,
    read_warehouse_tables,
)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a distinct-rater sketch per genre and country, then estimate all rollup counts from the sketches."""
    rater_sketches = sketches.rater_sketches(**read_warehouse_tables(spark, data_dir))
    return sketches.estimate_distinct_raters(
        create_empty_warehouse(spark).store("rater_sketches", rater_sketches)
    )


def approx_genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of raters shared by each pair of genres."""
    return sketches.genre_audience_overlap(
        **read_warehouse_tables(spark, data_dir, "movies", "ratings")
    )


def approx_rater_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th to 90th percentiles of rater age per genre, with a rank error of at most 0.1%."""
    return sketches.rater_age_quantiles(**read_warehouse_tables(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys among the movie and user IDs in the raw ratings, with their approximate row counts."""
    return sketches.find_hot_keys(read_table(spark, data_dir, "lake_ratings"))


def sampled_country_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's mean score from a deterministic sample of 1,000 of its ratings."""
    return sketches.sampled_country_mart(
        **read_warehouse_tables(spark, data_dir, "users", "ratings")
    )
