"""Listing and file scan queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.listings import catalog
from reelmart.schemas import COLUMNS
from reelmart.sources import drops
from reelmart.sources.dataset import read_for_parsing, read_table, create_working_lake
from reelmart.sources.lake import Lake
from reelmart.sources.scratch import new_scratch_path


def movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every movie row in the CSV lake with its floored average score and rating count."""
    lake = create_working_lake(spark, data_dir, "movies", "ratings")
    movies = lake.read_or_empty("movies")
    ratings = lake.read_or_empty("ratings")
    return catalog.export_catalog(movies, ratings, new_scratch_path(spark, "catalog"))


def list_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every user row in the lake as a JSON record of trimmed strings."""
    return catalog.export_users(
        read_table(spark, data_dir, "lake_users"), new_scratch_path(spark, "users")
    )


def overwrite_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake's movies to a CSV table in overwrite mode, and read it back."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    lake.overwrite(
        "movies",
        read_table(spark, data_dir, "lake_movies"),
        ["line_no", *COLUMNS["movies"]],
    )
    return lake.read("movies").fillna("")


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the records of all CSV drops in one table, regardless of header spelling and column order."""
    return drops.scan_csv(read_for_parsing(spark, data_dir, "csv_drops"))


def scan_csv_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every cell of the CSV drops as a trimmed string, with its source header field."""
    return drops.scan_csv_raw(read_for_parsing(spark, data_dir, "csv_drops"))


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header field of the CSV drops to its canonical column, and show which fields are ignored."""
    return drops.normalize_columns(read_for_parsing(spark, data_dir, "csv_drops"))


def lake_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV drop arrived, has records, has ragged rows, or duplicates an earlier file."""
    return drops.build_file_inventory(read_for_parsing(spark, data_dir, "csv_drops"))
