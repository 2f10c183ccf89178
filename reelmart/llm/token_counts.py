"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive: an insert adds a document's counts, a delete subtracts them, and an update does both.
The cost of a batch depends only on its own size and the size of the totals; the corpus is never recounted.
"""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, lit, octet_length, zeroifnull
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reelmart.llm.batches import apply_in_chunks, share
from reelmart.llm.columns import doc_id, whole_text
from reelmart.llm.tokenizer import TOKENIZE_CHUNK_BYTES, Tokenizer
from reelmart.operators.frames import create_empty_df
from reelmart.sources.files import Folder, generate_unique_name, create_writer

KEY_COLUMNS = ("source", "lang", "tokenizer_version")
METRIC_COLUMNS = ("n_documents", "n_tokens", "n_bytes")
TOTALS_SCHEMA = StructType(
    [
        StructField(name, StringType() if name in KEY_COLUMNS else LongType())
        for name in KEY_COLUMNS + METRIC_COLUMNS
    ]
)


class InconsistentBatchError(ValueError):
    """Raised when a batch subtracts documents or tokens that are not in the stored totals."""


def count_tokens(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return doc_id, source, lang, tokenizer_version, n_tokens and n_bytes per row. Both counts are 0 for NULL text."""
    shared_tokenizer = share(documents.sparkSession, tokenizer)
    token_count = apply_in_chunks(
        lambda texts: shared_tokenizer.value.count(texts),
        whole_text(),
        "bigint",
        TOKENIZE_CHUNK_BYTES,
    )
    return documents.select(
        doc_id(),
        col("source").cast("string"),
        col("lang").cast("string"),
        lit(tokenizer.version).alias("tokenizer_version"),
        token_count.alias("n_tokens"),
        octet_length(whole_text()).cast("bigint").alias("n_bytes"),
    )


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    metrics = counts.withColumn("n_documents", lit(1))
    return metrics.select(
        *KEY_COLUMNS,
        *(
            (sign * zeroifnull(name)).cast("bigint").alias(name)
            for name in METRIC_COLUMNS
        ),
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas from the counts of inserted documents. Rows are not deduplicated."""
    return _to_signed_deltas(counts, +1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas from the last committed counts of deleted documents."""
    return _to_signed_deltas(counts, -1)


def build_update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas for documents whose text, source, language or tokenizer changed."""
    return build_delete_deltas(old_counts).union(build_insert_deltas(new_counts))


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy(*KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in METRIC_COLUMNS)
    )
    return totals.filter(" OR ".join(f"{name} != 0" for name in METRIC_COLUMNS))


def _commit_marker_path(batch_id: str) -> str:
    return f"receipts/{sha256(batch_id.encode()).hexdigest()}"


class TokenRollup:
    """Persisted token totals with a commit log of the applied batches.

    A commit writes a new snapshot of the totals and then publishes one small log entry. A commit that fails
    before publishing has no visible effect, and if two writers race for the same log version, one fails.
    Every batch except the latest has a commit marker, written before the next batch is published, so a
    replayed batch is detected without scanning the log, regardless of its length.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)

    def _latest(self) -> tuple[int, str | None, str | None]:
        """Return the log version (the number of commits), the latest batch id and its snapshot directory."""
        version, entry = self._folder.latest_note("log")
        return version, *(entry or (None, None))

    def _read(self, snapshot_dir: str | None) -> DataFrame:
        if snapshot_dir is None:
            return create_empty_df(self._spark, TOTALS_SCHEMA)
        return self._spark.read.schema(TOTALS_SCHEMA).parquet(
            self._folder.path(snapshot_dir)
        )

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return [
            self._folder.read_numbered_note(i + 1, "log")[0]
            for i in range(self._latest()[0])
        ]

    def totals(self) -> DataFrame:
        """Return one row per source, language and tokenizer version with documents. NULL keys form their own groups."""
        return self._read(self._latest()[2])

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply a batch of deltas atomically. If `batch_id` is already committed, do nothing and return False."""
        version, last_batch_id, current_snapshot = self._latest()
        if batch_id == last_batch_id or self._folder.exists(
            _commit_marker_path(batch_id)
        ):
            return False
        new_snapshot = generate_unique_name("totals")
        create_writer(
            _aggregate_deltas(self._read(current_snapshot).unionByName(deltas))
        ).parquet(self._folder.path(new_snapshot))
        if (
            invalid_row := self._read(new_snapshot)
            .filter("n_documents <= 0 OR n_tokens < 0 OR n_bytes < 0")
            .first()
        ):
            raise InconsistentBatchError(
                f"batch {batch_id!r} would leave {invalid_row.asDict()}"
            )
        if last_batch_id is not None:
            self._folder.create(_commit_marker_path(last_batch_id))
        self._folder.write_numbered_note((batch_id, new_snapshot), version + 1, "log")
        return True

    def follow(self, stream_name: str, deltas: DataFrame) -> DataStreamWriter:
        """Return a writer that commits each micro-batch exactly once, even across restarts with the same `stream_name`.

        The checkpoint is stored with the totals, so micro-batch ids cannot reset while the totals exist.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.commit(f"streams/{stream_name}/{batch_id}", batch_df)

        checkpoint_path = self._folder.path("streams", stream_name)
        return deltas.writeStream.option(
            "checkpointLocation", checkpoint_path
        ).foreachBatch(commit_batch)

    def subtotals(self) -> DataFrame:
        """Return totals per tokenizer version at each grouping `level`: source_lang, source, lang and all."""
        level = lit(["source_lang", "source", "lang", "all"])[
            2 * grouping("source") + grouping("lang")
        ]
        grouping_sets = [
            [*columns, "tokenizer_version"]
            for columns in (["source", "lang"], ["source"], ["lang"], [])
        ]
        sums = (F.sum(name).alias(name) for name in METRIC_COLUMNS)
        return (
            self.totals()
            .groupingSets(grouping_sets, *KEY_COLUMNS)
            .agg(level.alias("level"), *sums)
        )
