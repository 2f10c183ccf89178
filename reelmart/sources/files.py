"""File listing and metadata file utilities for any file system Spark can read."""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from reelmart.session import create_isolated_session

SUCCESS_MARKER = "_SUCCESS"

# Spark's default file open cost is 4 MB, which packs only a few small files into each task.
_SMALL_FILES_CONF = {
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.sources.ignoreDataLocality": "true",
}


def create_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for a new directory that emits a success marker regardless of the cluster default.

    This library never overwrites a directory. Tables are replaced by writing a new version alongside the old one.
    """
    return df.write.mode("errorifexists").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def generate_unique_name(prefix: str) -> str:
    """Return a name that is unique to one write attempt."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@dataclass(frozen=True, order=True, slots=True)
class FileInfo:
    path: str
    size: int
    modified: int


class Folder:
    """A location on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()
        root_path = self._hadoop_path(str(location))
        self._system = root_path.getFileSystem(self._settings)
        self.location = self._system.makeQualified(root_path).toString().rstrip("/")

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)

    def path(self, *segments: str) -> str:
        return "/".join([self.location, *segments])

    def _resolve(self, *segments: str) -> Any:
        return self._hadoop_path(self.path(*segments))

    def exists(self, *segments: str) -> bool:
        return self._system.exists(self._resolve(*segments))

    def marked(self, marker: str, *segments: str, depth: int = 1) -> list[str]:
        """Return the sorted relative paths of subdirectories at `depth` that contain a file named `marker`."""
        parent = _escape_glob(self.path(*segments))
        statuses = (
            self._system.globStatus(
                self._hadoop_path(f"{parent}/{'*/' * depth}{marker}")
            )
            or []
        )
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth - 1 : -1])
            for status in statuses
        )

    def data_files(self, *segments: str) -> Iterator[FileInfo]:
        """List a single file or a directory's files, non-recursively and unordered, skipping hidden files."""
        for status in (
            self._system.listStatus(self._resolve(*segments))
            if self.exists(*segments)
            else ()
        ):
            path = status.getPath().toString()
            if status.isFile() and not path.rpartition("/")[2].startswith(("_", ".")):
                yield FileInfo(path, status.getLen(), status.getModificationTime())

    def small_files(self, paths: Iterable[str]) -> DataFrame:
        """Read files or directories as (path, length, modificationTime, content) in an isolated session.

        Each task can read thousands of files. Empty and hidden files are skipped.
        """
        return (
            create_isolated_session(self.spark, _SMALL_FILES_CONF)
            .read.format("binaryFile")
            .load(list(map(_escape_glob, paths)))
        )

    def filled_files(self, *segments: str) -> list[FileInfo]:
        """List the non-empty `data_files` with one Spark job instead of several JVM calls per file."""
        if not self.exists(*segments):
            return []
        files_df = self.small_files([self.path(*segments)]).selectExpr(
            "path", "length", "unix_millis(modificationTime)"
        )
        return list(
            map(
                FileInfo, *(column.to_pylist() for column in files_df.toArrow().columns)
            )
        )

    def first_line(self, path: str) -> str:
        """Return the first non-blank line of a plain or compressed file, or '' if there is none."""
        file_path = self._hadoop_path(path)
        codec = self._java("org.apache.hadoop.io.compress.CompressionCodecFactory")(
            self._settings
        ).getCodec(file_path)
        stream = (
            self._system.open(file_path)
            if codec is None
            else codec.createInputStream(self._system.open(file_path))
        )
        stream_reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
        with closing(self._java("java.io.BufferedReader")(stream_reader)) as reader:
            lines = (
                line.removeprefix("\ufeff") for line in iter(reader.readLine, None)
            )
            return next((line for line in lines if line.strip()), "")

    def read_note(self, *segments: str) -> Any:
        return json.loads(self.first_line(self.path(*segments)))

    def write_note(self, content: Any, *segments: str) -> None:
        """Atomically write a new single-line JSON file."""
        temp_path = "/".join([*segments[:-1], generate_unique_name(".draft")])
        with closing(self._system.create(self._resolve(temp_path))) as stream:
            stream.write(bytearray(json.dumps(content).encode()))
        self.move(temp_path, "/".join(segments))

    def write_numbered_note(self, content: Any, version: int, *segments: str) -> None:
        """Append an entry to a log. If two writers use the same version, one fails."""
        self.write_note(content, *segments, f"{version:09d}.json")

    def read_numbered_note(self, version: int, *segments: str) -> Any:
        return self.read_note(*segments, f"{version:09d}.json")

    def latest_note(self, *segments: str) -> tuple[int, Any]:
        """Return the latest log entry as (version, content), or (0, None). Versions are consecutive from 1."""

        def is_missing(version: int) -> bool:
            return not self.exists(*segments, f"{version:09d}.json")

        upper_bound = next(filter(is_missing, (1 << power for power in count())))
        version = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        return version, self.read_numbered_note(version, *segments) if version else None

    def move(self, source: str, target: str) -> None:
        """Move a fully written file or directory to `target`, which must not exist."""
        self._system.mkdirs(self._resolve(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._resolve(source), self._resolve(target)
        ):
            raise FileExistsError(
                f"another writer has already created {self.path(target)}"
            )

    def create(self, *segments: str) -> None:
        self._system.mkdirs(self._resolve(*segments))

    def _create_fresh(self, prefix: str) -> str:
        name = generate_unique_name(prefix)
        self.create(name)
        return name

    def create_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = self._create_fresh(prefix)
        self._system.deleteOnExit(self._resolve(name))
        return self.path(name)

    @contextmanager
    def create_for_block(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        name = self._create_fresh(prefix)
        try:
            yield self.path(name)
        finally:
            self._system.delete(self._resolve(name), True)
