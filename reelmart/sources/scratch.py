"""Intermediate tables stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from reelmart.session import is_local
from reelmart.sources.files import Folder, generate_unique_name

_application_folders: dict[str, str] = {}
_lock = threading.Lock()
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmart-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            _application_folders[app_id] = Folder(
                spark, get_checkpoint_dir(spark)
            ).create_until_exit("reelmart")
    return _application_folders[app_id]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the enclosing `scratch_scope` or the application exits."""
    return f"{_current_scope.get() or _get_application_folder(spark)}/{generate_unique_name(prefix)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's intermediate tables on exit. Results must be written or collected inside it."""
    with Folder(spark, _get_application_folder(spark)).create_for_block(
        "scope"
    ) as scope_dir:
        reset_token = _current_scope.set(scope_dir)
        try:
            yield
        finally:
            _current_scope.reset(reset_token)


def materialize(
    df: DataFrame,
    into: SparkSession | None = None,
    split_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write `df` to Parquet and read it back to truncate its lineage, optionally in another session (`into`).

    Unlike a checkpoint, Parquet provides size statistics for join planning and supports column pruning.
    `split_by` partitions the output by that column, which enables partition pruning.
    """
    spark = into or df.sparkSession
    location = new_scratch_path(spark, "table")
    df.write.parquet(location, partitionBy=split_by, compression=compression)
    return spark.read.schema(df.schema).parquet(location)


def with_row_keys(df: DataFrame, key_column: str) -> DataFrame:
    """Add a unique integer key to every row, including duplicates. The result is materialized to keep keys stable."""
    return materialize(df.withColumn(key_column, monotonically_increasing_id()))
