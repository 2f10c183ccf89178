"""Check every query against its documented schema and, where one exists, its DuckDB reference query."""

import re
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from reelmart.registry import Query, all_queries
from tests.support import (
    LARGE_DATA_CONF,
    DATASETS,
    arrow_to_rows,
    assert_same_rows,
    query_duckdb,
    run_cases_concurrently,
)


def _get_reference_sql(query: Query) -> str | None:
    module_name = query.__module__.removesuffix("queries") + "sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if _get_reference_sql(query)
}
DOCUMENTATION = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def results(spark, request):
    data_dirs = {kind: request.getfixturevalue(kind) for kind in DATASETS}

    def run_query(name: str, kind: str) -> pa.Table:
        session = spark.newSession()
        for key, value in LARGE_DATA_CONF.items() if kind == "awkward" else ():
            session.conf.set(key, value)
        return all_queries()[name](session, data_dirs[kind]).toArrow()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("reelmart.operators.joins.SAMPLED_SHARE", 1.0)
        yield from run_cases_concurrently(request, run_query)


@pytest.mark.parametrize("kind", DATASETS)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, kind):
    result = results(name=name, kind=kind)
    expected = query_duckdb(
        _get_reference_sql(QUERIES_WITH_SQL[name]),
        request.getfixturevalue(kind),
        result.column_names,
    )
    assert_same_rows(arrow_to_rows(result), expected)


@pytest.mark.parametrize("kind", ["empty"])
@pytest.mark.parametrize("name", all_queries())
def test_query_matches_documented_schema(results, name, kind):
    schema = from_arrow_schema(results(name=name, kind=kind).schema)
    documented_schema = re.search(
        rf"^\| `{name}` \|.*\| (.*) \|$", DOCUMENTATION, re.MULTILINE
    )[1]
    assert (
        ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
        == documented_schema
    )
