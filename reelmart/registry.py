"""Query registry. A query takes a SparkSession and a dataset directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "reelmart.plans.marts",
    "reelmart.plans.etl",
    "reelmart.plans.listings",
    "reelmart.plans.ingest",
    "reelmart.plans.quality",
    "reelmart.streaming",
    "reelmart.plans.discovery",
    "reelmart.plans.estimates",
    "reelmart.plans.models",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = (import_module(f"{package}.queries") for package in PACKAGES)
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
