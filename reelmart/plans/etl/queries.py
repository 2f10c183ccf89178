"""ETL jobs that run against a dataset directory. They write to working copies in the shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from reelmart.operators.frames import union_with_table_name
from reelmart.operators.star import join_movies_and_users
from reelmart.plans.etl import bulk, cleaning, incremental, recovery, refresh
from reelmart.plans.ingest import jobs as ingest
from reelmart.plans.marts.core import compare_marts
from reelmart.schemas import COLUMNS, TABLES
from reelmart.session import run_concurrently
from reelmart.sources.database import configured_database
from reelmart.sources.dataset import (
    create_empty_warehouse,
    read_lake_table,
    read_lake_tables,
    read_table,
    read_warehouse_tables,
    create_working_lake,
    create_working_warehouse,
)
from reelmart.sources.exports import export_parquet
from reelmart.sources.scratch import materialize, new_scratch_path


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the CSV lake and return per-table counts covering every lake row."""
    return refresh.refresh_warehouse(
        create_working_lake(spark, data_dir), create_empty_warehouse(spark)
    ).counts


def refresh_warehouse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only if the lake has no invalid rows, and report validation failures and final row counts."""
    warehouse = create_working_warehouse(spark, data_dir)
    try:
        faults, replaced = (
            refresh.refresh_warehouse(
                create_working_lake(spark, data_dir), warehouse, strict=True
            ).faults,
            True,
        )
    except refresh.LoadRefused as error:
        faults, replaced = error.faults, False
    row_counts = union_with_table_name(
        {
            table: df.agg(count("*").alias("rows_after"))
            for table, df in warehouse.tables().items()
        }
    )
    return faults.withColumn("replaced", lit(replaced)).join(row_counts, "table_name")


def resume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a refresh before it writes ratings, resume it, and return the loaded ratings."""
    lake = create_working_lake(spark, data_dir)
    warehouse = create_working_warehouse(spark, data_dir)
    interrupted_job = refresh.RefreshJob(lake, warehouse)
    interrupted_job.check()
    interrupted_job.write(["movies", "users"])
    refresh.refresh_warehouse(lake, warehouse)
    ratings = join_movies_and_users(
        **warehouse.tables(), of_movie=["title"], of_user=["country"]
    )
    return ratings.select(*COLUMNS["ratings"], "title", "country")


def _load_one_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    warehouse = create_empty_warehouse(spark)
    refresh.load_table(table, read_lake_table(spark, data_dir, table), warehouse)
    return warehouse.table(table)


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie dimension: cast types, trim text, fill defaults and keep the first row per id."""
    return _load_one_table(spark, data_dir, "movies")


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user dimension: cast types, trim text, fill defaults and keep the first row per id."""
    return _load_one_table(spark, data_dir, "users")


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table, keeping the first row per id with four numeric fields and a score from 1 to 5."""
    return _load_one_table(spark, data_dir, "ratings")


def lake_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every lake row that a refresh would reject, and return each with its reject reason."""
    cleaned = cleaning.clean_lake(read_lake_tables(spark, data_dir), store_lines=True)
    quarantine_dir = new_scratch_path(spark, "quarantine")

    def quarantine_rejects(table: str) -> DataFrame:
        rejects = export_parquet(cleaned[table].rejects(), f"{quarantine_dir}/{table}")
        return rejects.selectExpr(
            "line_no", "raw.id AS raw_id", "reason", "first_line_no"
        )

    return union_with_table_name(run_concurrently(spark, TABLES, quarantine_rejects))


def recover_rejected_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh, then recover the valid ratings it rejected for duplicate ids or unknown users or movies."""
    lake = create_working_lake(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    refresh.refresh_warehouse(lake, warehouse)
    return recovery.recover_rejected_ratings(warehouse, lake.top_id("ratings"))


def bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append delivered files to the warehouse without cleaning, rejecting any file that has a bad record."""
    return bulk.bulk_load(
        read_table(spark, data_dir, "csv_drops"),
        create_working_warehouse(spark, data_dir),
    )


def ingest_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the country mart before and after ingesting and loading the pending rating requests."""
    lake = create_working_lake(spark, data_dir)
    warehouse = create_empty_warehouse(spark)

    def refresh_and_snapshot_mart() -> DataFrame:
        refresh.refresh_warehouse(lake, warehouse)
        return materialize(
            warehouse.sql("SELECT * FROM avg_rating_by_country"), into=spark
        )

    mart_before = refresh_and_snapshot_mart()
    ingest.add_ratings(read_table(spark, data_dir, "rating_requests"), lake)
    return compare_marts(mart_before, refresh_and_snapshot_mart(), "country")


def upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the lake's cleaned movies into the warehouse and report the merge action for each id."""
    movies = cleaning.clean_movies(read_lake_table(spark, data_dir, "movies"))
    return incremental.upsert(
        "movies", movies, create_working_warehouse(spark, data_dir, "movies")
    )


def merge_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the lake's cleaned users into the user history, preserving earlier versions (SCD Type 2)."""
    users = cleaning.clean_users(read_lake_table(spark, data_dir, "users"))
    return incremental.merge_user_history(
        users, create_working_warehouse(spark, data_dir, "users")
    )


def append_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cleaned ratings that are new and satisfy the constraints, and report each rating's outcome."""
    cleaned = {
        table: cleaning.Cleaning.of(table, raw).loaded()
        for table, raw in read_lake_tables(spark, data_dir).items()
    }
    return incremental.append_new_ratings(
        cleaned, create_working_warehouse(spark, data_dir)
    )


def update_genre_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the lake's ratings and incrementally update a materialized genre mart."""
    warehouse = create_working_warehouse(spark, data_dir, "movies", "ratings")
    incremental.build_genre_mart(warehouse)
    ratings = cleaning.clean_ratings(read_lake_table(spark, data_dir, "ratings"))
    return incremental.update_genre_mart(ratings, warehouse)


def reconcile_lake_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a refresh, reporting how many ids it would add, remove and change, and in which columns."""
    cleaned = cleaning.clean_lake(read_lake_tables(spark, data_dir))
    valid_rows = {table: cleaned[table].loaded() for table in TABLES}
    return incremental.reconcile(valid_rows, read_warehouse_tables(spark, data_dir))
