"""The warehouse: typed Parquet tables with atomic multi-table commits.

    <location>/<table>/<load>/     the files written for a table by one load
    <location>/_releases/<n>.json  manifest of each table's directories; the highest number is current

Every load, whether overwrite or append, writes alongside the current tables and then publishes one release manifest,
so readers never see a partial load and a failed load needs no cleanup. Old directories are left for a retention policy
to remove. For SQL access, the tables are registered as external tables in a Spark catalog database.
"""

import hashlib
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart.schemas import TABLES, WAREHOUSE_SCHEMAS
from reelmart.session import run_concurrently, create_isolated_session
from reelmart.sources.files import Folder, generate_unique_name, create_writer

_RELEASES_DIR = "_releases"
_NOTES_DIR = "_notes"
_SCHEMA_FILE = "_schema.json"


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def get_compression_codec(table: str) -> str | None:
    """Return zstd for ratings. Other tables use the session codec, since their size drives broadcast join planning."""
    return "zstd" if table == "ratings" else None


class Warehouse:
    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.database = database or f"reelmart_{_short_hash(self.folder.location)}"
        self._queried_release: int | None = None

    @classmethod
    def holding(
        cls, spark: SparkSession, location: str, tables: Mapping[str, DataFrame]
    ) -> "Warehouse":
        """Create a warehouse from the given tables without cleaning them."""
        warehouse = cls(spark, location)
        warehouse.replace(tables)
        return warehouse

    def release(self) -> tuple[int, dict[str, list[str]]]:
        """Return the current release number and each table's directories, relative to the warehouse root."""
        release_number, manifest = self.folder.latest_note(_RELEASES_DIR)
        return release_number, manifest or {}

    def table_names(self) -> list[str]:
        return list(self.release()[1])

    def _current(self, *tables: str) -> list[list[str]]:
        manifest = self.release()[1]
        if missing_tables := [table for table in tables if table not in manifest]:
            raise FileNotFoundError(
                f"the warehouse at {self.folder.location} lacks the tables {missing_tables}"
            )
        return [manifest[table] for table in tables]

    def versions(self) -> list[str]:
        """List the fully written directories of all tables, including unpublished ones."""
        return self.folder.marked(_SCHEMA_FILE, depth=2)

    def schema_of(self, version: str) -> StructType:
        return StructType.fromJson(self.folder.read_note(version, _SCHEMA_FILE))

    def read_versions(self, versions: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema_of(versions[0])).parquet(
            *map(self.folder.path, versions)
        )

    def table(self, table: str) -> DataFrame:
        """Return a snapshot of a table that is unaffected by later appends and loads."""
        return self.read_versions(*self._current(table))

    def tables(self) -> dict[str, DataFrame]:
        """Return movies, users and ratings from the same release."""
        return dict(zip(TABLES, map(self.read_versions, self._current(*TABLES))))

    def location_of(self, table: str) -> str:
        """Return the table's current path, or a glob pattern if appends have added more directories."""
        dir_names = [version.partition("/")[2] for version in self._current(table)[0]]
        return self.folder.path(
            table, dir_names[0] if len(dir_names) == 1 else f"{{{','.join(dir_names)}}}"
        )

    def create(self) -> None:
        """Create empty, typed movies, users and ratings tables if they do not exist."""
        if missing_tables := WAREHOUSE_SCHEMAS.keys() - self.table_names():
            load = Load(self)
            for table in missing_tables:
                load.write_empty(table)
            load.publish(missing_tables)

    def replace(self, tables: Mapping[str, DataFrame]) -> "Load":
        """Create or replace tables in a single release. The new data may be derived from the tables it replaces."""
        load = Load(self)
        run_concurrently(
            self.spark, tables, lambda table: load.write(table, tables[table])
        )
        load.publish(tables)
        return load

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """Create or replace one table and read it back."""
        return self.replace({table: df}).read(table)

    def append(self, table: str, df: DataFrame) -> None:
        """Atomically append rows to a table, matching columns by name."""
        load = Load(self)
        load.append(table, df)
        load.publish([table])

    def superseded(self) -> list[str]:
        """List the table directories that the current release does not reference."""
        current_versions = {
            version for versions in self.release()[1].values() for version in versions
        }
        return [
            self.folder.path(version)
            for version in self.versions()
            if version not in current_versions
        ]

    def register(self) -> None:
        """Create or update the catalog tables to point at the current release."""
        # Give the database a separate directory, because dropping a database deletes its location.
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {self.folder.path('managed')!r}"
        )
        for table, versions in self.release()[1].items():
            qualified_name = f"{self.database}.{table}"
            location = self.location_of(table)
            if self.spark.catalog.tableExists(qualified_name):
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} SET LOCATION {location!r}"
                )
            else:
                self.spark.catalog.createTable(
                    qualified_name, location, "parquet", self.schema_of(versions[0])
                )

    @cached_property
    def _session(self) -> SparkSession:
        session = create_isolated_session(self.spark)
        session.catalog.setCurrentDatabase(self.database)
        return session

    def sql(self, statement: str) -> DataFrame:
        """Run SQL in the warehouse's isolated session, where its tables and views resolve by unqualified name."""
        release_number, manifest = self.release()
        if release_number != self._queried_release:
            self.register()
            for table in manifest if self._queried_release else ():
                self._session.catalog.refreshTable(table)
            self._queried_release = release_number
        return self._session.sql(statement)


class Load:
    """Stages tables for the next warehouse release.

    Loads of the same `source` share a name until one of them is published, so a restarted overwrite
    can reuse the tables that the previous attempt finished writing.
    """

    def __init__(self, warehouse: Warehouse, source: str | None = None):
        self.warehouse = warehouse
        release_number, self._current = warehouse.release()
        self._release = release_number + 1
        self._name = f"{self._release:09d}-{_short_hash(source or uuid.uuid4().hex)}"
        staged_versions = (
            [version for version in warehouse.versions() if self._name in version]
            if source
            else []
        )
        self._finished = {
            version.partition("/")[0]: [version] for version in staged_versions
        }

    def has(self, table: str) -> bool:
        return table in self._finished

    def _versions(self, table: str) -> list[str]:
        if table not in self._current | self._finished:
            raise FileNotFoundError(
                f"the warehouse at {self.warehouse.folder.location} lacks the table {table}"
            )
        return (self._current | self._finished)[table]

    def read(self, table: str) -> DataFrame:
        """Read a table, including any changes staged by this load."""
        return self.warehouse.read_versions(self._versions(table))

    def note(self) -> str | None:
        """Return the latest note saved by this load or by an interrupted load of the same source."""
        return self.warehouse.folder.latest_note(_NOTES_DIR, self._name)[1]

    def leave_note(self, text: str) -> None:
        folder = self.warehouse.folder
        folder.write_numbered_note(
            text,
            folder.latest_note(_NOTES_DIR, self._name)[0] + 1,
            _NOTES_DIR,
            self._name,
        )

    def report_location(self, report: str) -> str:
        return self.warehouse.folder.path("reports", f"{self._release:09d}", report)

    def _store(
        self, table: str, schema: StructType, df: DataFrame | None = None
    ) -> str:
        """Write a new version directory. Its schema file also serves as the completion marker."""
        version = generate_unique_name(f"{table}/{self._name}")
        if df is not None:
            create_writer(df).parquet(
                self.warehouse.folder.path(version),
                compression=get_compression_codec(table),
            )
        self.warehouse.folder.write_note(
            schema.toNullable().jsonValue(), version, _SCHEMA_FILE
        )
        return version

    def write(self, table: str, df: DataFrame) -> None:
        typed_df = df.to(WAREHOUSE_SCHEMAS[table]) if table in WAREHOUSE_SCHEMAS else df
        self._finished[table] = [self._store(table, typed_df.schema, typed_df)]

    def write_empty(self, table: str) -> None:
        self._finished[table] = [self._store(table, WAREHOUSE_SCHEMAS[table])]

    def append(self, table: str, df: DataFrame) -> None:
        versions = self._versions(table)
        schema = self.warehouse.schema_of(versions[0])
        self._finished[table] = [*versions, self._store(table, schema, df.to(schema))]

    def publish(self, tables: Iterable[str]) -> None:
        """Commit the given tables as a new release. Fails if another load was published since this one started."""
        manifest = self._current | {table: self._finished[table] for table in tables}
        self.warehouse.folder.write_numbered_note(
            manifest, self._release, _RELEASES_DIR
        )
        if self.warehouse.spark.catalog.databaseExists(self.warehouse.database):
            self.warehouse.register()
