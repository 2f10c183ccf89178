"""Ingest late-arriving files into a lake that is already accepting requests, and track each new row's lineage."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelmart.operators.frames import union_with_table_name, union_by_name
from reelmart.plans.etl.refresh import quarantine_of, refresh_warehouse
from reelmart.plans.ingest.jobs import add_ratings
from reelmart.plans.ingest.validation import accepted
from reelmart.schemas import TABLES
from reelmart.session import run_concurrently
from reelmart.sources.drops import write_drops
from reelmart.sources.lake import Lake, Marks
from reelmart.sources.warehouse import Warehouse


def land_drops(file_drops: DataFrame, lake: Lake) -> None:
    """Write files (file_id, entity, csv_text) unchanged to each table's landing path. Unknown entities are ignored."""
    by_entity = {table: file_drops.filter(col("entity") == table) for table in TABLES}
    run_concurrently(
        lake.spark,
        TABLES,
        lambda table: write_drops(by_entity[table], lake.drops_path(table)),
    )


def _map_requests_to_lines(
    responses: DataFrame, start_watermarks: Mapping[str, Marks]
) -> DataFrame:
    """Return (table_name, line_no, seq) for the rows appended by rating requests.

    Ids and line numbers increment together from the high-water marks.
    """

    def get_appended_lines(table: str, id_column: str) -> DataFrame:
        assigned_id = col(id_column).try_cast("long")
        watermarks = start_watermarks[table]
        created_df = responses.filter(accepted() & (assigned_id > watermarks.top_id))
        line_no = (assigned_id - watermarks.top_id + watermarks.last_line).alias(
            "line_no"
        )
        return created_df.groupBy(line_no).agg(F.min("seq").alias("seq"))

    return union_with_table_name(
        {
            "users": get_appended_lines("users", "user_id"),
            "ratings": get_appended_lines("ratings", "id"),
        }
    )


def absorb_late_deliveries(
    earlier_requests: DataFrame,
    file_drops: DataFrame,
    later_requests: DataFrame,
    lake: Lake,
    warehouse: Warehouse,
) -> DataFrame:
    """Process the earlier rating requests, land the files, process the later requests, and refresh the warehouse.

    Returns the lineage of each new lake row: its table and `position`, its source file or request,
    its raw id, and whether the refresh `loaded` it.
    """
    start_watermarks = run_concurrently(lake.spark, TABLES, lake.marks)
    start_counts = run_concurrently(lake.spark, TABLES, lake.count)
    request_lines = [
        _map_requests_to_lines(
            add_ratings(earlier_requests, lake, start_watermarks), start_watermarks
        )
    ]
    land_drops(file_drops, lake)
    updated_watermarks = run_concurrently(lake.spark, TABLES, lake.marks)
    request_lines.append(
        _map_requests_to_lines(
            add_ratings(later_requests, lake, updated_watermarks), updated_watermarks
        )
    )
    refresh_warehouse(lake, warehouse)

    def trace_new_rows(table: str) -> DataFrame:
        is_new = col("line_no") > start_watermarks[table].last_line
        rejected_df = (
            warehouse.table(quarantine_of(table))
            .filter(is_new)
            .select("line_no", "reason")
        )
        new_rows = lake.added_since(table, start_watermarks[table]).select(
            "line_no", "id"
        )
        joined_df = new_rows.join(lake.drop_ids(table), "line_no", "left").join(
            rejected_df, "line_no", "left"
        )
        return joined_df.withColumn(
            "position",
            col("line_no") - start_watermarks[table].last_line + start_counts[table],
        )

    lineage_df = union_with_table_name(
        run_concurrently(lake.spark, TABLES, trace_new_rows)
    ).join(union_by_name(request_lines), ["table_name", "line_no"], "left")
    return lineage_df.selectExpr(
        *("table_name", "position", "IF(seq IS NULL, 'file', 'request') AS source"),
        *(
            "coalesce(seq, file_id) AS source_id",
            "coalesce(id, '') AS id",
            "reason IS NULL AS loaded",
        ),
    )
