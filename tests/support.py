"""Test helpers for building small datasets and comparing results regardless of row order."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.schemas import DATASET_SCHEMAS

DATASETS = ("small", "awkward", "empty")

# Force small tables through the large-data code paths: salted joins and multi-partition sorts.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.fieldNames(), row)) for row in rows], to_arrow_schema(schema)
    )


def write_dataset(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write one Parquet file per table. Omitted tables are empty, and short rows are padded with NULLs."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.pop(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Return the rows of a dataset table, sorted by the first column."""
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet",
        columns=DATASET_SCHEMAS[table_name].fieldNames(),
    )
    return sorted(arrow_to_rows(table), key=lambda row: row[0])


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def arrow_to_rows(table: pa.Table) -> list[tuple]:
    return list(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return arrow_to_rows(df.toArrow())


def query_duckdb(
    query: str, data_dir: str, columns: Sequence[str] | None = None
) -> list[tuple]:
    """Run a DuckDB query against a dataset, validating the result's column names if `columns` is given."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in DATASET_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.sql(query).to_arrow_table()
    assert columns is None or result.column_names == list(
        columns
    ), f"{result.column_names} != {columns}"
    return arrow_to_rows(result)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left!r}, expected {right!r}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(function(df["value"])))]


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable[..., pa.Table]
) -> Iterator[Callable[..., pa.Table]]:
    """Run a module's selected test cases in a thread pool and yield a function that looks up their results.

    Cases run concurrently because a single case leaves most cores idle.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        unique_cases = {frozenset(case.items()): case for case in cases}
        futures = {
            key: pool.submit(run_case, **case) for key, case in unique_cases.items()
        }
        yield lambda **case: futures[frozenset(case.items())].result()
        pool.shutdown(cancel_futures=True)
