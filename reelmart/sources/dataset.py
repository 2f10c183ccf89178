"""Readers for a dataset directory, which holds one `<table>.parquet` per table in `schemas.DATASET_SCHEMAS`.

Datasets are read-only. Jobs that modify a lake or a warehouse operate on a working copy.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, percentile_approx

from reelmart.operators.ordering import with_global_position
from reelmart.operators.sizing import repartition_small_scan
from reelmart.schemas import DATASET_SCHEMAS, REQUEST_TABLES, TABLES
from reelmart.session import run_concurrently
from reelmart.sources.csv_files import write_csv
from reelmart.sources.lake import Lake
from reelmart.sources.scratch import new_scratch_path
from reelmart.sources.warehouse import Warehouse


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw text table with enough partitions to parse it on all cores."""
    return repartition_small_scan(
        read_table(spark, data_dir, name), DATASET_SCHEMAS[name].fieldNames()[0]
    )


def read_lake_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, f"lake_{table}")


def read_lake_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Read raw lake tables, keyed by name. Defaults to movies, users and ratings."""
    return {
        table: read_lake_table(spark, data_dir, table) for table in tables or TABLES
    }


def read_warehouse_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Read typed warehouse tables, keyed by name. Defaults to movies, users and ratings."""
    return {
        table: read_table(spark, data_dir, f"dw_{table}") for table in tables or TABLES
    }


def read_request_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read pending write requests, keyed by target table."""
    return {
        table: read_table(spark, data_dir, name)
        for table, name in REQUEST_TABLES.items()
    }


def create_working_lake(spark: SparkSession, data_dir: str, *tables: str) -> Lake:
    """Create a CSV lake in shared scratch storage from the dataset's lake tables, for jobs that read or append to one."""
    return Lake.holding(
        spark,
        new_scratch_path(spark, "lake"),
        read_lake_tables(spark, data_dir, *tables),
        compressed=True,
    )


def _find_split_line(raw_df: DataFrame, min_rows_after: int) -> int:
    """Return a line number near the median, no lower than the first, leaving `min_rows_after` rows after it if possible."""
    first_line_no, median_line_no = raw_df.agg(
        F.min("line_no"), percentile_approx("line_no", 0.5, 1000)
    ).first()
    last_lines = (
        raw_df.select("line_no").orderBy(desc("line_no")).take(min_rows_after + 1)
    )
    return (
        max(first_line_no, min(median_line_no, last_lines[-1].line_no))
        if last_lines
        else 0
    )


def create_lake_with_batches(
    spark: SparkSession, data_dir: str, batches: int = 12
) -> Lake:
    """Simulate an incrementally loaded lake: about half the rows as the initial delivery, the rest as appended batches."""
    lake = Lake.holding(spark, new_scratch_path(spark, "lake"), {}, compressed=True)

    def populate_table(table: str) -> None:
        raw_df = read_table(spark, data_dir, f"lake_{table}")
        is_initial_load = col("line_no") <= _find_split_line(raw_df, batches)
        initial_df = raw_df.filter(is_initial_load).orderBy("line_no").drop("line_no")
        write_csv(initial_df, lake.delivered_path(table), compressed=True)
        incremental_df = with_global_position(
            raw_df.filter(~is_initial_load), "line_no"
        ).select("position", *raw_df.drop("line_no").columns)
        position = incremental_df["position"]
        incremental_count = incremental_df.count()
        for offset, end in pairwise(
            sorted(
                {
                    incremental_count * batch_index // batches
                    for batch_index in range(batches + 1)
                }
            )
        ):
            batch_df = incremental_df.filter(
                position.between(offset + 1, end)
            ).withColumn("position", position - offset)
            lake.append(table, batch_df, lake.marks(table))

    run_concurrently(spark, TABLES, populate_table)
    return lake


def create_working_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    """Create a warehouse in shared scratch storage from the dataset's typed tables, for jobs that modify one."""
    return Warehouse.holding(
        spark,
        new_scratch_path(spark, "warehouse"),
        read_warehouse_tables(spark, data_dir, *tables),
    )


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))
