"""The CSV lake: raw movies, users and ratings in arrival order.

    <root>/movies.csv                    a source file of any size, or a directory of source files
    <root>/movies/drops/movies-<n>.csv   drop files: small source files, each with its own header
    <root>/movies/part-<id>/             rows that were appended, rewritten or ingested from source files
    <root>/movies/_log/<n>.json          commit log listing the table's parts; the highest version is current

A table consists of its parts, followed by any source files pending ingestion. Reads never modify the lake. Pending
files are ingested exactly once, before an append, so `line_no` is stable and new ids account for every file.
Each write creates new directories and then commits one log entry, so a failed write leaves the table unchanged.
Concurrency is optimistic: if two writers start from the same version, one fails to commit.
"""

import hashlib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType

from reelmart.functions.numbers import cut
from reelmart.operators.frames import create_empty_df, quoted, union_by_name
from reelmart.schemas import COLUMNS, LAKE, TABLES
from reelmart.session import run_concurrently
from reelmart.sources import csv_files, drops
from reelmart.sources.files import FileInfo, Folder, generate_unique_name, create_writer

# Lookup keys for requests. These columns are also stored as Parquet so that appends avoid parsing CSV.
KEY_COLUMNS = {"movies": ["id"], "users": ["id", "name"]}

_LOG, _DROPS = "_log", "drops"


class DeliveryChanged(Exception):
    """Raised when an ingested source file is modified after later rows were added to the table."""


@dataclass(frozen=True)
class Marks:
    """High-water marks of a lake table: its last line number and maximum numeric id, each 0 if there is none."""

    last_line: int
    top_id: int

    @classmethod
    def of(cls, raw_df: DataFrame) -> "Marks":
        last_line, max_id = raw_df.agg(*_ends(raw_df)).first()
        return cls(max(last_line or 0, 0), max_id or 0)


def _ends(df: DataFrame) -> tuple[Column, Column]:
    numeric_id = (
        col("id") if isinstance(df.schema["id"].dataType, IntegralType) else cut("id")
    )
    return F.max("line_no").alias("last_line"), F.max(numeric_id).alias("top_id")


@dataclass(frozen=True)
class _Part:
    """A data directory: Parquet if ingested (`delivered`), otherwise CSV. `keys` is the directory of its key columns.

    Older log entries omit the row count, `rows`.
    """

    folder: str
    keys: str
    columns: list[str]
    delivered: bool
    last_line: int | None
    top_id: int | None
    rows: int | None = None


@dataclass(frozen=True)
class _LogEntry:
    """A commit. `taken` names the manifest of ingested files; `token` is the last append's idempotency token."""

    number: int = 0
    parts: list[_Part] = field(default_factory=list)
    taken: str | None = None
    token: str | None = None

    @property
    def marks(self) -> Marks:
        max_id = max(
            (part.top_id for part in self.parts if part.top_id is not None), default=0
        )
        return Marks(max([0, *(part.last_line or 0 for part in self.parts)]), max_id)


class Lake:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_names: Mapping[str, str] | None = None,
        compressed: bool = False,
    ):
        """`file_names` overrides the default source file name, `<table>.csv`, per table.

        If `compressed` is set, new CSV parts are gzipped. A table may mix compressed and uncompressed parts.
        """
        self.spark = spark
        self.folder = Folder(spark, root)
        self._compressed = compressed
        self._file_names = {table: f"{table}.csv" for table in TABLES} | dict(
            file_names or {}
        )

    @classmethod
    def holding(
        cls,
        spark: SparkSession,
        root: str,
        tables: Mapping[str, DataFrame],
        compressed: bool = False,
    ) -> "Lake":
        """Create a lake from the given raw tables."""
        lake = cls(spark, root, compressed=compressed)
        lake.folder.create()
        run_concurrently(
            spark, tables, lambda table: lake.overwrite(table, tables[table])
        )
        return lake

    def delivered_path(self, table: str) -> str:
        return self.folder.path(self._file_names[table])

    def drops_path(self, table: str) -> str:
        return self.folder.path(table, _DROPS)

    def _state(self, table: str) -> _LogEntry:
        if not self.folder.exists():
            raise FileNotFoundError(f"there is no lake at {self.folder.location}")
        entry = self.folder.latest_note(table, _LOG)[1]
        return (
            _LogEntry(**entry | {"parts": [_Part(**part) for part in entry["parts"]]})
            if entry
            else _LogEntry()
        )

    def _publish(self, table: str, state: _LogEntry, **changes: object) -> _LogEntry:
        new_state = replace(state, number=state.number + 1, **changes)
        self.folder.write_numbered_note(
            asdict(new_state), new_state.number, table, _LOG
        )
        return new_state

    def _deliveries(self, table: str) -> dict[str, FileInfo]:
        """Return all source files, keyed by path relative to the lake root. Empty drop files are skipped."""
        files = [
            *self.folder.data_files(self._file_names[table]),
            *self.folder.filled_files(table, _DROPS),
        ]
        return {
            file.path.removeprefix(self.folder.location): file
            for file in sorted(files, key=attrgetter("path"))
        }

    def _taken(self, table: str, state: _LogEntry) -> dict[str, list[int]]:
        return self.folder.read_note(table, state.taken) if state.taken else {}

    def _note_taken(
        self, table: str, state: _LogEntry, files: Mapping[str, FileInfo]
    ) -> str | None:
        if not files:
            return state.taken
        file_stats = {name: [file.size, file.modified] for name, file in files.items()}
        manifest_name = generate_unique_name("_taken")
        self.folder.write_note(
            self._taken(table, state) | file_stats, table, manifest_name
        )
        return manifest_name

    def _state_and_news(self, table: str) -> tuple[_LogEntry, dict[str, FileInfo]]:
        """Return the table state and the source files pending ingestion.

        If the table contains only ingested data, modifying or removing a source file resets its state.
        """
        state = self._state(table)
        files = self._deliveries(table)
        ingested = self._taken(table, state)
        changed = [
            name
            for name in ingested.keys() & files
            if ingested[name] != [files[name].size, files[name].modified]
        ]
        if (changed or ingested.keys() - files) and all(
            part.delivered for part in state.parts
        ):
            return _LogEntry(state.number), files
        if changed:
            raise DeliveryChanged(
                f"{files[min(changed)].path} has changed, but the lake holds its earlier rows and others after them; "
                f"move it away, and deliver new rows in a new file or in {self.drops_path(table)}"
            )
        return state, {
            name: file for name, file in files.items() if name not in ingested
        }

    def _new_rows(
        self,
        table: str,
        state: _LogEntry,
        pending_files: Mapping[str, FileInfo],
        strict: bool,
    ) -> list[DataFrame]:
        """Read pending files, numbering rows after the table's last line: large files by name, then drops by number."""
        drop_paths = [
            file.path
            for file in pending_files.values()
            if file.path.startswith(f"{self.drops_path(table)}/")
        ]
        large_files = [
            file
            for file in pending_files.values()
            if not file.path.startswith(f"{self.drops_path(table)}/")
        ]
        first_line_no = max(state.marks.last_line, 1) + 1
        dfs = csv_files.read_delivered(
            self.folder,
            large_files,
            COLUMNS[table] if strict else [],
            strict,
            first_line_no,
        )
        if drop_paths:
            dfs.append(
                drops.to_lake_rows(
                    self.spark,
                    drop_paths,
                    table,
                    first_line_no + sum(df.count() for df in dfs),
                )
            )
        return dfs

    def _stored_rows(self, table: str, state: _LogEntry) -> list[DataFrame]:
        paths_by_layout = defaultdict(list)
        for part in state.parts:
            paths_by_layout[part.delivered, tuple(part.columns)].append(
                self.folder.path(table, part.folder)
            )
        return [
            (
                self._read_parquet(paths, columns)
                if delivered
                else csv_files.read_written(self.spark, paths, columns)
            )
            for (delivered, columns), paths in paths_by_layout.items()
        ]

    def _read_parquet(self, paths: Sequence[str], columns: Sequence[str]) -> DataFrame:
        schema = csv_files.text_schema(
            [name for name in columns if name != "line_no"]
        ).add("line_no", "long")
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _whole(self, table: str, dfs: Sequence[DataFrame]) -> DataFrame:
        return union_by_name([create_empty_df(self.spark, LAKE[table]), *dfs])

    def fingerprint(self) -> str:
        """Return a hash that changes whenever the lake's contents may have changed."""
        snapshots = run_concurrently(
            self.spark,
            TABLES,
            lambda table: (self._state(table), self._deliveries(table)),
        )
        return hashlib.sha256(
            repr((self.folder.location, snapshots)).encode()
        ).hexdigest()

    def read(self, table: str) -> DataFrame:
        """Read a table for loading: `line_no` plus the other columns as strings with normalised names.

        Raises if a file or column is missing, or if a large file pending ingestion has an extra field.
        """
        state, pending_files = self._state_and_news(table)
        if not (
            state.parts or pending_files or any(self.folder.data_files(table, _DROPS))
        ):
            raise FileNotFoundError(f"the lake has no {self.delivered_path(table)}")
        for part in state.parts:
            csv_files.require_columns(
                self.folder.path(table, part.folder), part.columns, COLUMNS[table]
            )
        return self._whole(
            table,
            self._stored_rows(table, state)
            + self._new_rows(table, state, pending_files, strict=True),
        )

    def read_or_empty(self, table: str) -> DataFrame:
        """Read a table for listings and appends, tolerating missing files and columns. The lake must exist."""
        state, pending_files = self._state_and_news(table)
        return self._whole(
            table,
            self._stored_rows(table, state)
            + self._new_rows(table, state, pending_files, strict=False),
        )

    def count(self, table: str) -> int:
        """Return the row count of `read_or_empty` without scanning parts whose count is in the log."""
        state, pending_files = self._state_and_news(table)
        uncounted_state = replace(
            state, parts=[part for part in state.parts if part.rows is None]
        )
        uncounted_dfs = self._stored_rows(table, uncounted_state) + self._new_rows(
            table, state, pending_files, strict=False
        )
        return sum(part.rows or 0 for part in state.parts) + sum(
            df.count() for df in uncounted_dfs
        )

    def added_since(self, table: str, marks: Marks) -> DataFrame:
        """Return rows appended or ingested after `marks`, without scanning earlier parts or listing drop files."""
        state = self._state(table)
        pruned_state = replace(
            state,
            parts=[
                part for part in state.parts if (part.last_line or 0) > marks.last_line
            ],
        )
        return self._whole(table, self._stored_rows(table, pruned_state)).filter(
            col("line_no") > marks.last_line
        )

    def reads_csv(self, table: str) -> bool:
        """Return whether every scan of the table parses CSV. Source files are parsed only once, at read time."""
        return not all(part.delivered for part in self._state(table).parts)

    def keys(self, table: str, marks: Marks) -> DataFrame:
        """Return `line_no` and the `KEY_COLUMNS` of movies or users, up to the given high-water marks."""
        paths = [
            self.folder.path(table, part.keys) for part in self._state(table).parts
        ]
        return self._read_parquet(paths, KEY_COLUMNS[table]).filter(
            col("line_no") <= marks.last_line
        )

    def drop_ids(self, table: str) -> DataFrame:
        """Return (line_no, file_id) for rows ingested from drop files since the table was last rewritten."""
        paths = [
            self.folder.path(table, part.folder)
            for part in self._state(table).parts
            if part.delivered
        ]
        df = self._read_parquet(paths, [drops.ORIGIN_COLUMN])
        return df.select(
            "line_no", col(drops.ORIGIN_COLUMN).cast("long").alias("file_id")
        ).filter("file_id IS NOT NULL")

    def _write_part(self, table: str, df: DataFrame, delivered: bool = False) -> _Part:
        """Write a new part, collecting its row count and high-water marks in the same pass."""
        part_dir = generate_unique_name("part")
        columns = csv_files.column_names(df.columns)
        observation = Observation()
        aligned_df = (
            self._whole(table, [df.toDF(*columns)])
            if set(COLUMNS[table]) - set(columns)
            else df.toDF(*columns)
        )
        observed_df = aligned_df.observe(
            observation, *_ends(aligned_df), F.count("*").alias("rows")
        )
        output_df = observed_df.select(*map(quoted, columns)).toDF(*df.columns)
        keys_dir = (
            f"{part_dir}-keys" if table in KEY_COLUMNS and not delivered else part_dir
        )

        def write_directory(name: str) -> None:
            if name != part_dir:
                key_columns = (
                    col(column).cast("string") for column in KEY_COLUMNS[table]
                )
                create_writer(aligned_df.select("line_no", *key_columns)).parquet(
                    self.folder.path(table, name)
                )
            elif delivered:
                create_writer(output_df).parquet(self.folder.path(table, name))
            else:
                csv_files.write_csv(
                    output_df, self.folder.path(table, name), self._compressed
                )

        run_concurrently(self.spark, {part_dir, keys_dir}, write_directory)
        return _Part(
            part_dir,
            keys_dir,
            [name for name in columns if name != drops.ORIGIN_COLUMN],
            delivered,
            **observation.get,
        )

    def _take_in(self, table: str) -> _LogEntry:
        state, pending_files = self._state_and_news(table)
        if not pending_files and state == self._state(table):
            return state
        dfs = self._new_rows(table, state, pending_files, strict=False)
        new_parts = (
            [self._write_part(table, union_by_name(dfs), delivered=True)] if dfs else []
        )
        return self._publish(
            table,
            state,
            parts=state.parts + new_parts,
            taken=self._note_taken(table, state, pending_files),
        )

    def marks(self, table: str) -> Marks:
        """Ingest any pending source files and return the table's high-water marks."""
        return self._take_in(table).marks

    def top_id(self, table: str) -> int:
        """Return the maximum numeric id, or 0 if there is none, without modifying the lake."""
        state, pending_files = self._state_and_news(table)
        return (
            Marks.of(self.read_or_empty(table)) if pending_files else state.marks
        ).top_id

    def append(
        self, table: str, df: DataFrame, expected_marks: Marks, token: str | None = None
    ) -> None:
        """Append rows in order of their 1-based `position`. The table must still be at `expected_marks`.

        Repeating the last append with the same `token` is a no-op, so retries are idempotent.
        """
        state = self._state(table)
        if token is not None and token == state.token:
            return
        if state.marks != expected_marks:
            raise FileExistsError(
                f"another writer has added to {table} since line {expected_marks.last_line}"
            )
        numbered_df = df.select(
            (col("position") + expected_marks.last_line).alias("line_no"), "*"
        ).drop("position")
        if (part := self._write_part(table, numbered_df)).last_line is not None:
            self._publish(table, state, parts=[*state.parts, part], token=token)

    def overwrite(
        self, table: str, df: DataFrame, columns: Sequence[str] | None = None
    ) -> None:
        """Overwrite a table in the given column order, superseding its current source files. Requires `line_no`."""
        df = df.select(*map(quoted, columns or df.columns))
        if "line_no" not in csv_files.column_names(df.columns):
            raise ValueError(
                "a lake table needs a line_no column to keep its rows in order"
            )
        self.folder.create()
        state = self._state(table)
        manifest_name = self._note_taken(table, state, self._deliveries(table))
        self._publish(
            table, state, parts=[self._write_part(table, df)], taken=manifest_name
        )

    def compact(self, table: str) -> None:
        """Compact source files and appended batches into one sorted part, preserving values and line numbers."""
        if (state := self._take_in(table)).parts:
            sorted_df = self._whole(table, self._stored_rows(table, state)).orderBy(
                "line_no"
            )
            max_id = max(
                (part.top_id for part in state.parts if part.top_id is not None),
                default=None,
            )
            self._publish(
                table,
                state,
                parts=[replace(self._write_part(table, sorted_df), top_id=max_id)],
            )
