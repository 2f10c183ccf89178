"""JDBC access to a copy of the warehouse in an external relational database."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import (
    AbstractContextManager,
    closing,
    contextmanager,
    nullcontext,
    suppress,
)
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmart.schemas import (
    FOREIGN_KEYS,
    MAX_SCORE,
    MIN_SCORE,
    TABLES,
    WAREHOUSE_SCHEMAS,
)
from reelmart.session import is_local
from reelmart.sources.scratch import materialize

# Session settings under this prefix are JDBC options: url, user, password, numPartitions and so on.
SETTINGS_PREFIX = "spark.reelmart.jdbc."
DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "10000", "fetchsize": "10000"}
INSERT_ATTEMPTS = 3

TABLE_DEFINITIONS = {
    "movies": "id BIGINT PRIMARY KEY, title {text} NOT NULL, genre {text}, {year} INTEGER",
    "users": "id BIGINT PRIMARY KEY, name {text} NOT NULL, age INTEGER, country {text}",
    "ratings": (
        "id BIGINT PRIMARY KEY, user_id BIGINT, movie_id BIGINT, "
        f"score INTEGER CHECK (score BETWEEN {MIN_SCORE} AND {MAX_SCORE})"
    ),
}
_ADD_FOREIGN_KEYS = [
    f"ALTER TABLE ratings ADD FOREIGN KEY ({key}) REFERENCES {table} (id)"
    for key, table in FOREIGN_KEYS.items()
]

# Disable the embedded database's log file and increase its page cache from the 4 MB default.
_EMBEDDED_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.pageCacheSize": "8000",
}


@dataclass(frozen=True)
class Dialect:
    """A database's identifier casing, text type, and SQL templates to convert text for exact comparison and back."""

    stored_name: Callable[[str], str]
    text_type: str
    exact_text: str
    plain_text: str


POSTGRESQL = Dialect(str.lower, "TEXT", '{0} COLLATE "C"', "{0}")
# Derby compares only VARCHAR (up to 32,672 characters) and ignores trailing spaces unless a sentinel is appended.
DERBY = Dialect(
    str.upper,
    "CLOB",
    "CAST({0} || '\0' AS VARCHAR(32672))",
    "SUBSTR({0}, 1, LENGTH({0}) - 1)",
)


class Database:
    """JDBC client for the movies, users and ratings tables in a PostgreSQL or Derby database."""

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.url = url
        self.options = {**DEFAULT_OPTIONS, **(options or {})}
        self.dialect = DERBY if url.startswith("jdbc:derby:") else POSTGRESQL

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        properties = self.spark._jvm.java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        with closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            finally:
                connection.rollback()

    def _execute(self, statements: Iterable[str]) -> None:
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def _describe(
        self, method_name: str, table: str, column: str, *args: object
    ) -> list[str]:
        """Call a JDBC DatabaseMetaData method for a table and return one column of the result set."""
        with self._transaction() as connection:
            metadata_method = getattr(connection.getMetaData(), method_name)
            result_set = metadata_method(
                None, connection.getSchema(), self.dialect.stored_name(table), *args
            )
            return [result_set.getString(column) for _ in iter(result_set.next, False)]

    def _has(self, relation: str) -> bool:
        return self.dialect.stored_name(relation) in self._describe(
            "getTables", relation, "TABLE_NAME", None
        )

    def _definition(self, table: str, physical_name: str) -> str:
        template_params = {
            "text": self.dialect.text_type,
            "year": f'"{self.dialect.stored_name("year")}"',
        }
        return f"CREATE TABLE {physical_name} ({TABLE_DEFINITIONS[table].format(**template_params)})"

    def create(self) -> None:
        """Create the three tables with their constraints if they do not exist."""
        missing_table_ddl = {
            table: self._definition(table, table)
            for table in TABLES
            if not self._has(table)
        }
        self._execute(
            [
                *missing_table_ddl.values(),
                *(_ADD_FOREIGN_KEYS if "ratings" in missing_table_ddl else ()),
            ]
        )

    def query(self, statement: str) -> DataFrame:
        """Push a query down to the database and return the result as a DataFrame."""
        return self.spark.read.jdbc(
            self.url, f"({statement}) answer", properties=self.options
        )

    def _number(self, statement: str) -> int | None:
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(statement)
            return result_set.getLong(1) if result_set.next() else None

    def _id_ranges(self, table: str) -> list[str]:
        """Build predicates that partition a table at id quantiles, found in a single pass over its primary key."""
        rows_per_partition = (
            self._number(f"SELECT COUNT(*) FROM {table}")
            // int(self.options["numPartitions"])
            + 1
        )
        lower_bounds = ["1 = 1"]
        offset_clause = (
            f"ORDER BY id OFFSET {rows_per_partition} ROWS FETCH FIRST ROW ONLY"
        )
        while (
            boundary_id := self._number(
                f"SELECT id FROM {table} WHERE {lower_bounds[-1]} {offset_clause}"
            )
        ) is not None:
            lower_bounds.append(f"id >= {boundary_id}")
        return [
            f"{start} AND NOT ({end})"
            for start, end in pairwise([*lower_bounds, "1 = 0"])
        ]

    def table(self, table: str, physical_name: str | None = None) -> DataFrame:
        """Read a table in parallel, in evenly sized partitions. `physical_name` overrides its name in the database."""
        predicates = self._id_ranges(physical_name or table)
        df = self.spark.read.jdbc(
            self.url,
            physical_name or table,
            predicates=predicates,
            properties=self.options,
        )
        return df.select(
            *(
                col(field.name).cast(field.dataType)
                for field in WAREHOUSE_SCHEMAS[table]
            )
        )

    def _insert(self, table: str, df: DataFrame) -> None:
        partitioned_df = df.repartitionByRange(
            int(self.options["numPartitions"]), "id"
        ).sortWithinPartitions("id")
        partitioned_df.write.jdbc(self.url, table, "append", self.options)

    def fill(self, table: str, df: DataFrame, physical_name: str | None = None) -> None:
        """Insert rows into an empty table in parallel. `physical_name` overrides its name in the database.

        Each task commits independently. If an executor is lost just after committing, the retried task
        violates the primary key and the write fails; it is then retried with only the missing ids.
        """
        pending_df = df
        for attempts_left in reversed(range(INSERT_ATTEMPTS)):
            try:
                return self._insert(physical_name or table, pending_df)
            except (Py4JJavaError, PySparkException) as error:
                if not attempts_left or "duplicate key" not in str(error):
                    raise
                pending_df = materialize(
                    df.join(self.table(table, physical_name), "id", "left_anti")
                )

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically overwrite the contents of the three tables.

        Spark loads staging tables. A single transaction then copies their rows to the target tables, preserving views
        and grants. Foreign keys are validated once at the end, to avoid locking a hot parent row for every rating.
        """
        self.create()
        staging_tables = {
            table: f"{table}_staging_{uuid.uuid4().hex[:12]}" for table in TABLES
        }
        self._execute(map(self._definition, staging_tables, staging_tables.values()))
        try:
            for table, name in staging_tables.items():
                self.fill(table, tables[table], name)
            foreign_keys = self._describe("getImportedKeys", "ratings", "FK_NAME")
            self._execute(
                [
                    *(
                        f'ALTER TABLE ratings DROP CONSTRAINT "{key}"'
                        for key in foreign_keys
                    ),
                    *(f"TRUNCATE TABLE {table}" for table in TABLES),
                    *(
                        f"INSERT INTO {table} SELECT * FROM {name}"
                        for table, name in staging_tables.items()
                    ),
                    *_ADD_FOREIGN_KEYS,
                ]
            )
        finally:
            self._execute(f"DROP TABLE {name}" for name in staging_tables.values())

    def replace_views(self, queries: Mapping[str, str]) -> None:
        """Create or replace views by name, in one transaction."""
        drop_statements = [f"DROP VIEW {name}" for name in queries if self._has(name)]
        self._execute(
            [
                *drop_statements,
                *(f"CREATE VIEW {name} AS {query}" for name, query in queries.items()),
            ]
        )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database. Requires local mode, as only this process can access it."""
    if not is_local(spark):
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url to a database that every executor can reach"
        )
    for key, value in _EMBEDDED_PROPERTIES.items():
        spark._jvm.System.setProperty(key, value)
    url = f"jdbc:derby:memory:reelmart_{uuid.uuid4().hex}"
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")


def configured_database(
    spark: SparkSession, url: str | None = None
) -> AbstractContextManager[Database]:
    """Use the database at `url`, falling back to `spark.reelmart.jdbc.url` and then to an embedded database."""
    options = {
        key.removeprefix(SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTINGS_PREFIX)
    }
    configured_url = options.pop("url", None)
    return (
        nullcontext(Database(spark, url or configured_url, options))
        if url or configured_url
        else embedded_database(spark)
    )
