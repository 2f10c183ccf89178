"""Run corpus stages sequentially with checkpoints, so that an interrupted run resumes after its last completed stage.

    <location>/<stage>-<attempt>/  a stage's Parquet output table
    <location>/log/<n>.json        stage n's name, output table, row counts and source corpus fingerprint

A table is committed only once the log references it, so partial output from an interrupted attempt is never read.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from reelmart.llm.corpus import TABLES, read_documents, read_table
from reelmart.operators.frames import union_by_name
from reelmart.sources.files import Folder, generate_unique_name, create_writer
from reelmart.sources.scratch import scratch_scope

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


class RunMismatchError(ValueError):
    """Raised when a run directory contains checkpoints for different stages or a different corpus."""


class _StageCheckpoint(NamedTuple):
    stage: str
    rows_in: int
    rows_out: int
    table: str
    corpus: int | None


def _corpus_fingerprint(spark: SparkSession, data_dir: str) -> int | None:
    """Hash the paths, sizes and modification times of all files that contain rows, without reading data columns."""
    tables = (read_table(spark, data_dir, name) for name in TABLES)
    files_df = union_by_name(
        df.select(df.metadataColumn("_metadata").alias("file")) for df in tables
    )
    hashes_df = files_df.select(
        xxhash64(
            "file.file_path", "file.file_size", "file.file_modification_time"
        ).alias("hash")
    )
    return hashes_df.distinct().agg(bit_xor("hash")).first()[0]


class StagedRun:
    """A resumable pipeline run. Stages are identified by name only, so use a new directory after changing one."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)

    def _finished(self) -> list[_StageCheckpoint]:
        num_completed, _ = self._folder.latest_note("log")
        return [
            _StageCheckpoint(*self._folder.read_numbered_note(index + 1, "log"))
            for index in range(num_completed)
        ]

    def _read(self, table: str) -> DataFrame:
        return self._spark.read.parquet(self._folder.path(table))

    def apply(self, stages: Sequence[Stage], data_dir: str) -> DataFrame:
        """Run the remaining stages, each on the previous stage's stored output, and return the final table.

        A stage's intermediate tables are cleaned up when it ends. Raises `RunMismatchError` if the completed stages
        are not a prefix of `stages`, or if a corpus file has changed since they ran.
        """
        fingerprint = _corpus_fingerprint(self._spark, data_dir)
        checkpoints = self._finished()
        if [(checkpoint.stage, checkpoint.corpus) for checkpoint in checkpoints] != [
            (name, fingerprint) for name, _ in stages[: len(checkpoints)]
        ]:
            raise RunMismatchError(
                f"{self._folder.location} holds a run of other stages or over other files"
            )
        documents = (
            self._read(checkpoints[-1].table)
            if checkpoints
            else read_documents(self._spark, data_dir)
        )
        for stage_number, (name, stage) in enumerate(
            stages[len(checkpoints) :], len(checkpoints) + 1
        ):
            table = generate_unique_name(name)
            rows_in = documents.count()
            with scratch_scope(self._spark):
                create_writer(stage(self._spark, documents, data_dir)).parquet(
                    self._folder.path(table)
                )
            documents = self._read(table)
            self._folder.write_numbered_note(
                _StageCheckpoint(name, rows_in, documents.count(), table, fingerprint),
                stage_number,
                "log",
            )
        return documents

    def report(self) -> DataFrame:
        """Return the input row count, output row count and output location of each completed stage, in order."""
        rows = [
            (
                checkpoint.stage,
                checkpoint.rows_in,
                checkpoint.rows_out,
                self._folder.path(checkpoint.table),
            )
            for checkpoint in self._finished()
        ]
        return self._spark.createDataFrame(
            rows, "stage STRING, rows_in BIGINT, rows_out BIGINT, location STRING"
        )
