"""Streaming jobs that load data into the lake and the warehouse."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from reelmart.plans.etl.cleaning import BAD_NUMBER, Cleaning, parse_columns
from reelmart.plans.ingest.jobs import add_ratings, add_users
from reelmart.schemas import COLUMNS, TABLES
from reelmart.session import run_concurrently
from reelmart.sources.drops import files_to_drops, scan_csv
from reelmart.sources.lake import Lake, Marks
from reelmart.sources.scratch import materialize
from reelmart.streaming.job import StreamJob
from reelmart.streaming.tables import merge_keep_first

_RATING_SCHEMA = "id BIGINT, user_id BIGINT, movie_id BIGINT, score INT"
_RAW_RATING_SCHEMA = (
    "raw STRUCT<id: STRING, user_id: STRING, movie_id: STRING, score: STRING>"
)


class Intake(StreamJob):
    """Ingests requests into the lake and stores each response. Requests must arrive in ascending `seq` order."""

    # Set by subclasses: the lake tables a request depends on, the batch handler, and the DDL of extra response columns.
    tables: Sequence[str]
    handle: Callable[[DataFrame, Lake, Mapping[str, Marks], str], DataFrame]
    answer: str

    def __init__(self, spark: SparkSession, location: str, lake: Lake):
        super().__init__(spark, location)
        self._lake = lake
        self._answers = self.table(
            "answers",
            f"seq BIGINT, status INT, reason STRING, id BIGINT, {self.answer}",
        )

    def _marks_before(self, batch_id: int) -> dict[str, Marks]:
        """Return the lake's high-water marks, saved on the batch's first attempt so retries start at the same point."""
        marks_path = ("marks", f"{batch_id:010d}.json")
        if not self.folder.exists(*marks_path):
            marks = run_concurrently(self.spark, self.tables, self._lake.marks)
            self.folder.write_note(
                {table: asdict(mark) for table, mark in marks.items()}, *marks_path
            )
        return {
            table: Marks(**mark)
            for table, mark in self.folder.read_note(*marks_path).items()
        }

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        idempotency_token = self.folder.path(str(batch_id))
        self._answers.write(
            batch_id,
            self.handle(
                batch_df, self._lake, self._marks_before(batch_id), idempotency_token
            ),
        )

    def result(self) -> DataFrame:
        return self._answers.read()

    def rejected(self) -> DataFrame:
        return (
            self._answers.read()
            .filter("reason IS NOT NULL")
            .select("seq", "status", "reason")
        )


class UserIntake(Intake):
    """Ingests sign-up requests. The result contains the response to every request."""

    tables, handle, answer = (
        ["users"],
        staticmethod(add_users),
        "name STRING, age STRING, country STRING",
    )


class RatingIntake(Intake):
    """Ingests rating requests, creating users as needed. The result contains the appended ratings."""

    tables, handle, answer = (
        TABLES,
        staticmethod(add_ratings),
        "user_id STRING, movie_id STRING, score DOUBLE",
    )

    def result(self) -> DataFrame:
        return super().result().filter("reason IS NULL").drop("status", "reason")


class CleanRatings(StreamJob):
    """Maintains the cleaned ratings table from lake rows that may arrive out of order.

    Rows are deduplicated by id, keeping the lowest `line_no`. That row is stored even if it references
    an unknown user or movie, because it must still suppress later duplicates.
    """

    def __init__(
        self, spark: SparkSession, location: str, parents: Mapping[str, DataFrame]
    ):
        """`parents` holds the cleaned `movies` and `users` tables used for foreign key checks."""
        super().__init__(spark, location)
        self._parents = run_concurrently(
            spark, parents, lambda table: materialize(parents[table].select("id"))
        )
        schema = f"{_RATING_SCHEMA}, line_no BIGINT, reason STRING"
        self._firsts = self.table("ratings", schema, merge_keep_first("id", "line_no"))
        self._quarantine = self.table(
            "quarantine", f"line_no BIGINT, {_RAW_RATING_SCHEMA}"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        cleaning = Cleaning.of("ratings", batch_df, store_lines=True).referring_to(
            self._parents
        )
        self._quarantine.write(
            batch_id, cleaning.lines.filter(col("reason") == BAD_NUMBER)
        )
        self._firsts.write(batch_id, cleaning.firsts())

    def result(self) -> DataFrame:
        return self._firsts.read().filter("reason IS NULL").drop("reason")

    def quarantined(self) -> DataFrame:
        return self._quarantine.read()


class RatingFiles(StreamJob):
    """Stages ratings from `ratings-<file_id>.csv` files in a landing directory, parsing each with its own header."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._staged = self.table(
            "staged", f"file_id BIGINT, record_no BIGINT, {_RATING_SCHEMA}"
        )
        self._quarantine = self.table(
            "quarantine",
            f"file_id BIGINT, record_no BIGINT, {_RAW_RATING_SCHEMA}, reason STRING",
        )

    def watch(self, landing_dir: str) -> DataFrame:
        """Return a file stream over `landing_dir` to use as the job's input."""
        return files_to_drops(
            self.spark.readStream.text(
                landing_dir, wholetext=True, pathGlobFilter="ratings-*.csv"
            )
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        columns = COLUMNS["ratings"]
        records_df = scan_csv(batch_df).select(
            "file_id", "record_no", "surplus", *columns, struct(*columns).alias("raw")
        )
        reason = when(col("surplus"), "surplus_fields").otherwise(col("reason"))
        validated_df = materialize(
            parse_columns("ratings", records_df).withColumn("reason", reason)
        )
        self._quarantine.write(batch_id, validated_df.filter("reason IS NOT NULL"))
        self._staged.write(batch_id, validated_df.filter("reason IS NULL"))

    def result(self) -> DataFrame:
        return self._staged.read()

    def quarantined(self) -> DataFrame:
        return self._quarantine.read()
