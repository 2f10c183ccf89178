import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelmart.session import build_session, overridden
from reelmart.sources.database import Database, embedded_database
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_DATA_CONF, DATASETS, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run hundreds of tiny jobs, too short to benefit from the optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A UTC+05:45 offset exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    monkeypatch.setattr("reelmart.operators.joins.SAMPLED_SHARE", 1.0)
    with overridden(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def database(spark: SparkSession) -> Iterator[Database]:
    with embedded_database(spark) as db:
        yield db


def _get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the datasets sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small() -> str:
    return _get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return _get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


def _resolve_fixture(request: pytest.FixtureRequest) -> str:
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture(params=DATASETS)
def dataset(request: pytest.FixtureRequest) -> str:
    """Parametrize over typical data, skewed edge-case data (run with large-data settings) and empty tables."""
    return _resolve_fixture(request)


@pytest.fixture(params=["medium", "awkward", "empty"])
def larger_dataset(request: pytest.FixtureRequest) -> str:
    """Like `dataset`, but with ten times the typical data, for jobs that detect rare cases."""
    return _resolve_fixture(request)
