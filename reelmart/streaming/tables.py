"""Merge-on-read Parquet tables written one micro-batch at a time.

Each micro-batch writes only its changes, to a directory named after its batch id. Retries skip batches
that are already committed, which gives the jobs exactly-once semantics. Reads merge the batch directories.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from reelmart.functions.ratings import sum_columns
from reelmart.operators.frames import create_empty_df
from reelmart.operators.groups import deduplicate_by_key
from reelmart.sources.files import (
    SUCCESS_MARKER,
    Folder,
    generate_unique_name,
    create_writer,
)

# Tiered compaction: every 8th batch compacts the last 8, every 64th the last 64, and so on. This keeps
# both read and write amplification logarithmic in the number of batches.
# Changing this value breaks existing tables.
MERGE_EVERY = 8

_BATCH = "_batch"

Merge = Callable[[DataFrame], DataFrame]


def keeping_all(rows: DataFrame) -> DataFrame:
    return rows


def merge_by_sum(key: Sequence[str], total_cols: Sequence[str]) -> Merge:
    return lambda rows: rows.groupBy(*key).agg(
        *sum_columns(*total_cols), F.max(_BATCH).alias(_BATCH)
    )


def merge_keep_latest(*key: str) -> Merge:
    def merge(rows: DataFrame) -> DataFrame:
        latest_values = (
            max_by(name, _BATCH).alias(name) for name in rows.columns if name not in key
        )
        return rows.groupBy(*key).agg(*latest_values)

    return merge


def merge_keep_first(key: str, order: str) -> Merge:
    return lambda rows: deduplicate_by_key(rows, key, order)


class StreamTable:
    """A merge-on-read streaming sink. Every micro-batch must write to it, even if it has no rows to write."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        merge: Merge | None = keeping_all,
    ):
        """`merge` combines rows across batches; if None, each batch replaces the whole table."""
        self.spark = spark
        self._folder = Folder(spark, location)
        self._schema = StructType.fromDDL(f"{schema}, {_BATCH} BIGINT")
        self._merge = merge

    def _location(self, batch_id: int) -> str | None:
        """Return the path of the batch's successful write attempt, or None if there is none."""
        attempts = self._folder.marked(SUCCESS_MARKER, str(batch_id))
        return self._folder.path(str(batch_id), attempts[0]) if attempts else None

    def _first_in(self, batch_id: int) -> int:
        """Return the id of the earliest batch covered by this batch's directory."""
        span = 1
        while (batch_id + 1) % (span * MERGE_EVERY) == 0:
            span *= MERGE_EVERY
        return batch_id + 1 - span if self._merge else 0

    def _covering(self, start: int, before: int) -> list[int]:
        """Return the ids of the batch directories that cover the range [`start`, `before`)."""
        return (
            [before - 1, *self._covering(start, self._first_in(before - 1))]
            if before > start
            else []
        )

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            return create_empty_df(self.spark, self._schema)
        return self.spark.read.schema(self._schema).parquet(
            *map(self._location, batch_ids)
        )

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write one micro-batch's changes idempotently. `rows` must already be merged within the batch."""
        if self._location(batch_id):
            return
        rows = rows.withColumn(_BATCH, lit(batch_id)).to(self._schema)
        if self._merge and (
            batches_to_compact := self._covering(self._first_in(batch_id), batch_id)
        ):
            rows = self._merge(rows.union(self._scan(batches_to_compact))).to(
                self._schema
            )
        create_writer(rows).parquet(
            self._folder.path(str(batch_id), generate_unique_name("attempt"))
        )

    def read(self, before: int | None = None, where: Column | None = None) -> DataFrame:
        """Read the table snapshot preceding batch `before`, or the latest snapshot by default.

        `where` is applied before merging, so predicate pushdown can skip old batches using Parquet statistics.
        """
        if before is None:
            committed_ids = (
                int(attempt.partition("/")[0])
                for attempt in self._folder.marked(SUCCESS_MARKER, depth=2)
            )
            before = max(committed_ids, default=-1) + 1
        batch_ids = self._covering(0, before)
        rows = (
            self._scan(batch_ids)
            if where is None
            else self._scan(batch_ids).filter(where)
        )
        return (
            (self._merge(rows) if len(batch_ids) > 1 else rows)
            .select(*self._schema.fieldNames())
            .drop(_BATCH)
        )
