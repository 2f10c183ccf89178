"""Entry points that run the ingest jobs on a dataset directory, appending to a working copy of its lake."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.frames import union_with_table_name
from reelmart.operators.ordering import with_global_position
from reelmart.plans.ingest import decode, deliveries, jobs
from reelmart.schemas import TABLES
from reelmart.session import run_concurrently
from reelmart.sources.dataset import (
    create_empty_warehouse,
    create_lake_with_batches,
    read_for_parsing,
    read_table,
    read_request_tables,
    create_working_lake,
)
from reelmart.sources.scratch import new_scratch_path


def decode_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode JSON and form bodies into request tables, and report which ones failed to decode."""
    bodies = read_for_parsing(spark, data_dir, "request_bodies")
    return decode.decode_request_bodies(bodies, new_scratch_path(spark, "requests"))


def add_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted movie requests to the lake with consecutive ids, and return a response per request."""
    return jobs.add_movies(
        read_table(spark, data_dir, "movie_requests"),
        create_working_lake(spark, data_dir, "movies"),
    )


def add_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted user requests with their supplied or next available id, and return a response per request."""
    return jobs.add_users(
        read_table(spark, data_dir, "user_requests"),
        create_working_lake(spark, data_dir, "users"),
    )


def get_or_create_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the user for each rating request, and append a user for each new name."""
    requests = read_table(spark, data_dir, "rating_requests")
    return jobs.get_or_create_users(
        requests, create_working_lake(spark, data_dir, "users")
    )


def add_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted rating requests and their new users to the lake, and return a response per request."""
    return jobs.add_ratings(
        read_table(spark, data_dir, "rating_requests"),
        create_working_lake(spark, data_dir),
    )


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process movie, user and rating requests as a single queue, in which later requests see earlier writes."""
    return jobs.replay_requests(
        read_request_tables(spark, data_dir), create_working_lake(spark, data_dir)
    )


def ingest_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full write path: decode raw bodies, append accepted requests, and return a response per request."""
    bodies = read_for_parsing(spark, data_dir, "request_bodies")
    return jobs.ingest_request_bodies(bodies, create_working_lake(spark, data_dir))


def absorb_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the delivered files halfway through the rating requests, and trace each new lake row to the warehouse."""
    requests = with_global_position(
        read_table(spark, data_dir, "rating_requests"), "seq"
    )
    is_first_half = requests["position"] <= requests.count() // 2
    earlier_requests, later_requests = (
        requests.filter(condition).drop("position")
        for condition in (is_first_half, ~is_first_half)
    )
    file_drops = read_table(spark, data_dir, "csv_drops")
    lake = create_working_lake(spark, data_dir)
    return deliveries.absorb_late_deliveries(
        earlier_requests,
        file_drops,
        later_requests,
        lake,
        create_empty_warehouse(spark),
    )


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each table's source file and appended batches into one CSV copy, and return its rows with positions."""
    lake = create_lake_with_batches(spark, data_dir)
    run_concurrently(spark, TABLES, lake.compact)
    compacted_df = union_with_table_name(
        {table: lake.read(table).fillna("") for table in TABLES}
    )
    return compacted_df.withColumn(
        "line_no", compacted_df["line_no"] - 1
    ).withColumnRenamed("line_no", "position")
