"""Base class for streaming jobs, and helpers to backfill them from historical data."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from reelmart.session import run_concurrently, is_local, overridden
from reelmart.sources.files import Folder
from reelmart.sources.scratch import scratch_scope
from reelmart.streaming.tables import Merge, StreamTable, keeping_all

NUM_BATCHES = 3


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `location` and resumes from them on restart."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    def table(
        self, name: str, schema: str, merge: Merge | None = keeping_all
    ) -> StreamTable:
        return StreamTable(self.spark, self.folder.path(name), schema, merge)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent, as a batch may be retried."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the latest micro-batch."""

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.absorb(batch_df, batch_id)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that processes available data and stops, or triggers at interval `every` (e.g. '5 minutes')."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._handle)
        )
        with overridden(self.spark, self._defaults()):
            return (
                writer.option("checkpointLocation", self.folder.path("progress"))
                .trigger(**trigger)
                .start()
            )

    def run(self, *streams: DataFrame) -> None:
        """Process all available data, blocking until the output is written."""
        with overridden(self.spark, self._defaults()):
            self.start(*streams).awaitTermination()

    def _defaults(self) -> dict[str, str]:
        """Return parallelism settings for local mode.

        State stores and file listings are not sized adaptively, and Spark's defaults only suit a cluster.
        """
        num_cores = str(self.spark.sparkContext.defaultParallelism)
        conf_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        )
        return (
            {key: self.spark.conf.get(key, num_cores) for key in conf_keys}
            if is_local(self.spark)
            else {}
        )


def split_into_batches(
    df: DataFrame, order_col: str, num_batches: int = NUM_BATCHES
) -> list[DataFrame]:
    """Split `df` into batches of roughly equal size, covering consecutive ranges of `order_col`."""
    bounds = df.approxQuantile(
        order_col, [i / num_batches for i in range(1, num_batches)], 0.01
    ) or [0] * (num_batches - 1)
    predicates = [lit(True), *(col(order_col) > bound for bound in bounds), lit(False)]
    return [
        df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(predicates)
    ]


def backfill(job: StreamJob, *sources: Sequence[DataFrame]) -> DataFrame:
    """Replay historical data through a job, given one sequence of batches per input stream.

    Each source's batches are moved into its landing directory one at a time. The job starts, processes
    the new files and stops, so every run after the first is a restart from the checkpoint.
    """
    batches = {
        f"{source_id}/{batch_index}": df
        for source_id, source in enumerate(sources)
        for batch_index, df in enumerate(source)
    }
    run_concurrently(
        job.spark,
        batches,
        lambda subdir: batches[subdir].write.parquet(
            job.folder.path("pending", subdir)
        ),
    )
    for batch_index, batch_dfs in enumerate(zip(*sources, strict=True)):
        streams = []
        for source_id, df in enumerate(batch_dfs):
            job.folder.move(
                f"pending/{source_id}/{batch_index}",
                f"landing/{source_id}/{batch_index}",
            )
            reader = job.spark.readStream.schema(df.schema).option(
                "recursiveFileLookup", "true"
            )
            streams.append(reader.parquet(job.folder.path(f"landing/{source_id}")))
        job.run(*streams)
    return job.result()
