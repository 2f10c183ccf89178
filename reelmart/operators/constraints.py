"""Warehouse constraint checks. Parquet does not enforce constraints, so each check queries for violating rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import IntegralType

from reelmart.functions.ratings import in_score_range
from reelmart.operators.frames import quoted, union_by_name
from reelmart.operators.groups import aggregate_small_groups
from reelmart.operators.joins import KeySample, lookup_join, with_membership_flag
from reelmart.schemas import FOREIGN_KEYS, REQUIRED_TEXT_COLUMNS


class ConstraintViolation(Exception):
    """Raised when rows about to be written violate a constraint."""


def check_primary_key(df: DataFrame, key: str = "id") -> DataFrame:
    """Return NULL or duplicate keys with their `count`."""
    counts = aggregate_small_groups(
        df.select(key), key, lambda keys: keys.groupBy(key).count()
    )
    return counts.filter((col("count") > 1) | col(key).isNull())


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(col(column).isNull())


def check_foreign_key(
    df: DataFrame, column: str, parent_df: DataFrame, row_key: str = "id"
) -> DataFrame:
    """Return rows whose `column` has no matching `id` in the parent table. NULLs are allowed."""
    non_null_df = df.filter(col(column).isNotNull())
    parent_ids = parent_df.select(col("id").alias(column))
    if not all(
        isinstance(side.schema[column].dataType, IntegralType)
        for side in (non_null_df, parent_ids)
    ):
        return lookup_join(
            non_null_df, parent_ids, column, "left_anti", spread_by=row_key
        )
    flagged_df = with_membership_flag(
        non_null_df, parent_ids, "_known", spread_by=row_key
    )
    return flagged_df.filter("NOT _known").select(
        column, *map(quoted, df.drop(column).columns)
    )


def check_score_range(ratings: DataFrame) -> DataFrame:
    """Return ratings with a score outside the range 1 to 5. NULLs are allowed."""
    return ratings.filter(~in_score_range("score"))


def check_constraints(
    tables: Mapping[str, DataFrame],
) -> dict[tuple[str, str], DataFrame]:
    """Return the violating rows in the movies, users and ratings tables, keyed by (table, rule)."""
    results = {
        (table, "primary_key"): check_primary_key(df) for table, df in tables.items()
    }
    for table, column in REQUIRED_TEXT_COLUMNS.items():
        results[table, f"{column}_not_null"] = check_not_null(tables[table], column)
    for column, parent_table in FOREIGN_KEYS.items():
        results["ratings", f"{column}_exists"] = check_foreign_key(
            tables["ratings"], column, tables[parent_table]
        )
    results["ratings", "score_in_range"] = check_score_range(tables["ratings"])
    return results


def violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all `check_constraints` results into one DataFrame of (table_name, rule, id)."""
    return union_by_name(
        df.select(lit(table).alias("table_name"), lit(rule).alias("rule"), "id")
        for (table, rule), df in check_constraints(tables).items()
    )


def require_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise `ConstraintViolation` with a few example rows if `violations_df` is not empty."""
    examples = violations_df.take(5)
    if examples:
        raise ConstraintViolation(f"{message}, for example: {examples}")


def with_foreign_key_flags(
    ratings: DataFrame,
    parent_tables: Mapping[str, DataFrame],
    row_key: str = "id",
    sample: KeySample | None = None,
) -> DataFrame:
    """Add `user_known` and `movie_known` flags. The `users` and `movies` parent tables must have unique ids."""
    flagged_df = ratings
    sample = sample or KeySample(ratings.select(*FOREIGN_KEYS))
    for column, parent_table in FOREIGN_KEYS.items():
        parent_ids = parent_tables[parent_table].select(col("id").alias(column))
        flag_column = column.replace("_id", "_known")
        flagged_df = with_membership_flag(
            flagged_df, parent_ids, flag_column, spread_by=row_key, keys_like=sample
        )
    return flagged_df


def is_orphan() -> Column:
    """Return a predicate for ratings that reference a missing user or movie. Apply `with_foreign_key_flags` first."""
    return expr(
        "(user_id IS NOT NULL AND NOT user_known) OR (movie_id IS NOT NULL AND NOT movie_known)"
    )
