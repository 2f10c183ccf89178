"""Full refresh: replace the warehouse tables with cleaned lake data in a single release."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from reelmart.operators.frames import union_with_table_name
from reelmart.plans.etl.cleaning import (
    BAD_NUMBER,
    DUPLICATE,
    OUT_OF_RANGE,
    VIOLATIONS,
    Cleaning,
)
from reelmart.plans.marts.report import Report
from reelmart.plans.marts.views import register_marts
from reelmart.schemas import COLUMNS, REQUIRED_TEXT_COLUMNS, TABLES
from reelmart.session import run_concurrently
from reelmart.sources.exports import export_parquet
from reelmart.sources.files import Folder
from reelmart.sources.lake import Lake
from reelmart.sources.scratch import new_scratch_path
from reelmart.sources.warehouse import Load, Warehouse, get_compression_codec

# Rejection reasons that fail a strict load. Out-of-range scores and duplicate ids are dropped without failing it.
ERROR_REASONS = (BAD_NUMBER, *VIOLATIONS)

_LOADED = "loaded"


def quarantine_of(table: str) -> str:
    """Return the name of the quarantine table holding the rows rejected by the last load of `table`."""
    return f"quarantined_{table}"


class LoadRefused(Exception):
    """Raised when a strict refresh finds invalid rows. `faults` counts them by table; the rows are quarantined."""

    def __init__(self, faults: DataFrame):
        super().__init__(
            "the lake has faulty rows, so the warehouse was left as it was"
        )
        self.faults = faults


@dataclass(frozen=True)
class RefreshResult:
    faults: DataFrame
    counts: DataFrame
    report: Report


def count_rows_by_stage(
    loaded: Mapping[str, DataFrame], rejected: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows extracted, rejected at each stage, and loaded for each table."""
    outcomes = {
        table: rejected[table]
        .select("reason")
        .union(loaded[table].select(lit(_LOADED)))
        for table in loaded
    }
    stages = {
        BAD_NUMBER: [BAD_NUMBER],
        OUT_OF_RANGE: [OUT_OF_RANGE],
        DUPLICATE: [DUPLICATE],
        "violating": VIOLATIONS,
        _LOADED: [_LOADED],
    }
    counts = (
        count_if(col("reason").isin(*reasons)).alias(stage)
        for stage, reasons in stages.items()
    )
    return (
        union_with_table_name(outcomes, padded=True)
        .groupBy("table_name")
        .agg(count("reason").alias("extracted"), *counts)
    )


def count_errors(rejected: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's error count and the line number of its first error."""
    errors = {
        table: df.filter(col("reason").isin(*ERROR_REASONS)).select("line_no")
        for table, df in rejected.items()
    }
    by_table = union_with_table_name(errors, padded=True).groupBy("table_name")
    return by_table.agg(
        count("line_no").alias("faults"), F.min("line_no").alias("first_fault_line")
    )


def _write_stage_counts(load: Load, tables: Sequence[str]) -> DataFrame:
    loaded = {table: load.read(table) for table in tables}
    rejected = {table: load.read(quarantine_of(table)) for table in tables}
    return export_parquet(
        count_rows_by_stage(loaded, rejected), load.report_location("row_counts")
    )


def load_table(table: str, raw_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Clean and replace a single table, quarantine its rejected rows, and return its row counts by stage."""
    cleaning = Cleaning.of(table, raw_df, store_lines=True)
    load = Load(warehouse)
    load.write(quarantine_of(table), cleaning.rejects())
    load.write(table, cleaning.all_but(load.read(quarantine_of(table))))
    load.publish([table, quarantine_of(table)])
    return _write_stage_counts(load, [table])


class RefreshJob:
    """A resumable full refresh. Each step skips work completed by an interrupted run over the same lake."""

    def __init__(self, lake: Lake, warehouse: Warehouse):
        warehouse.create()
        self._spark = warehouse.spark
        self._lake = lake
        self._load = Load(warehouse, source=lake.fingerprint())
        self._cleaned: dict[str, Cleaning] = {}

    def check(self) -> None:
        """Clean and validate all three tables, and quarantine the rejected rows."""
        pending = [
            table
            for table in TABLES
            if not (self._load.has(table) or self._has_checked_lines(table))
        ]
        run_concurrently(self._spark, pending, self._clean)
        if "ratings" in pending:
            dimensions = {table: self._loaded(table) for table in REQUIRED_TEXT_COLUMNS}
            self._cleaned["ratings"] = (
                self._cleaned["ratings"]
                .referring_to(dimensions)
                .storing_with(self._keep_checked)
            )
            self._quarantine(self._cleaned["ratings"])

    def _has_checked_lines(self, table: str) -> bool:
        checkpoint_path = (
            self._load.note()
            if table == "ratings" and self._load.has(quarantine_of(table))
            else None
        )
        return (
            checkpoint_path is not None
            and Folder(self._spark, checkpoint_path).exists()
        )

    def _keep_checked(self, validated_df: DataFrame) -> DataFrame:
        """Checkpoint the ratings and record the path. While it exists, a restart skips parsing and shuffling them."""
        checkpoint_path = new_scratch_path(self._spark, "table")
        validated_df.write.parquet(
            checkpoint_path, compression=get_compression_codec("ratings")
        )
        self._load.leave_note(checkpoint_path)
        return self._spark.read.schema(validated_df.schema).parquet(checkpoint_path)

    def _clean(self, table: str) -> None:
        """Clean a table, materializing its rows unless the lake just did so or an interrupted run validated them."""
        should_materialize = self._lake.reads_csv(table) and not self._load.has(
            quarantine_of(table)
        )
        self._cleaned[table] = Cleaning.of(
            table, self._lake.read(table), should_materialize
        )
        if table in REQUIRED_TEXT_COLUMNS:
            self._quarantine(self._cleaned[table])

    def _loaded(self, table: str) -> DataFrame:
        if self._load.has(table):
            return self._load.read(table)
        if self._has_checked_lines(table):
            return (
                self._spark.read.parquet(self._load.note())
                .filter("reason IS NULL")
                .select(*COLUMNS[table])
            )
        return self._cleaned[table].all_but(self._load.read(quarantine_of(table)))

    def _quarantine(self, cleaning: Cleaning) -> None:
        if not self._load.has(quarantine_of(cleaning.table)):
            self._load.write(quarantine_of(cleaning.table), cleaning.rejects())

    def faults(self) -> DataFrame:
        return count_errors(
            {table: self._load.read(quarantine_of(table)) for table in TABLES}
        )

    def write(self, tables: Sequence[str]) -> None:
        """Stage the validated tables alongside the current ones. Readers do not see them until they are published."""
        pending = [table for table in tables if not self._load.has(table)]
        run_concurrently(
            self._spark,
            pending,
            lambda table: self._load.write(table, self._loaded(table)),
        )

    def refuse(self) -> None:
        """Publish only the quarantine tables, for inspection."""
        self._load.publish(map(quarantine_of, TABLES))

    def publish(self) -> RefreshResult:
        """Publish the staged tables, register the marts and run the report."""
        warehouse = self._load.warehouse
        self._load.publish([*TABLES, *map(quarantine_of, TABLES)])
        steps = {
            "marts": lambda: register_marts(warehouse),
            "counts": lambda: _write_stage_counts(self._load, TABLES),
            "report": lambda: Report.run(**warehouse.tables()).store(
                self._load.report_location("analytics")
            ),
        }
        results = run_concurrently(self._spark, steps, lambda step: steps[step]())
        return RefreshResult(self.faults(), results["counts"], results["report"])


def refresh_warehouse(
    lake: Lake, warehouse: Warehouse, strict: bool = False
) -> RefreshResult:
    """Replace the movies, users and ratings tables with cleaned lake data.

    Invalid rows are quarantined. If `strict` is set, any error in `ERROR_REASONS` raises `LoadRefused`.
    Call this again to resume an interrupted run.
    """
    job = RefreshJob(lake, warehouse)
    job.check()
    if strict and not job.faults().filter("faults > 0").isEmpty():
        job.refuse()
        raise LoadRefused(job.faults())
    job.write(TABLES)
    return job.publish()
