"""Merge cleaned rows into an existing warehouse without a full reload. All merges are idempotent."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from reelmart.functions.ratings import TOTAL_COLUMNS, avg_score, sum_columns
from reelmart.operators.constraints import (
    check_primary_key,
    require_no_violations,
    with_foreign_key_flags,
)
from reelmart.operators.frames import union_with_table_name, union_by_name
from reelmart.operators.joins import KeySample, prefilter_by_keys
from reelmart.operators.star import join_movies, join_rating_totals
from reelmart.plans.etl.cleaning import foreign_key_reject_reason
from reelmart.plans.marts.core import compare_marts
from reelmart.schemas import COLUMNS, REQUIRED_TEXT_COLUMNS, TABLES
from reelmart.session import run_concurrently
from reelmart.sources.scratch import materialize
from reelmart.sources.warehouse import Load, Warehouse

USER_HISTORY = "user_history"
GENRE_MART = "genre_mart"
REJECTED_RATINGS = "refused_ratings"


def _values_struct(table: str) -> Column:
    """Pack a table's non-id columns into a struct, whose fields are compared with null-safe equality."""
    return struct(*COLUMNS[table][1:])


def _join_new_and_old(
    table: str, new_df: DataFrame, old_df: DataFrame, how: str
) -> DataFrame:
    """Join on id, with each side's values in the `new` and `old` structs. An unmatched side is NULL."""
    return new_df.select("id", _values_struct(table).alias("new")).join(
        old_df.select("id", _values_struct(table).alias("old")), "id", how
    )


def _merge_by_id(table: str, cleaned: DataFrame, existing: DataFrame) -> DataFrame:
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .when(col("new") == col("old"), "unchanged")
        .otherwise("updated")
    )
    joined = _join_new_and_old(table, cleaned, existing, "full")
    merged = joined.select(
        "id", coalesce("new", "old").alias("values"), action.alias("action")
    )
    return merged.select("id", "values.*", "action")


def upsert(table: str, cleaned: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert movies or users into their table by id. Returns the merged rows, each with its `action`."""
    merged = materialize(_merge_by_id(table, cleaned, warehouse.table(table)))
    require_no_violations(
        check_primary_key(merged), f"the merge would repeat ids in {table}"
    )
    warehouse.replace({table: merged})
    return merged


def _load_user_history(warehouse: Warehouse) -> DataFrame:
    """Read the user history, adding an initial version for each existing user who has none."""
    initial_versions = warehouse.table("users").withColumns(
        {"version": lit(1), "is_current": lit(True)}
    )
    if USER_HISTORY not in warehouse.table_names():
        return initial_versions
    history = warehouse.table(USER_HISTORY)
    return history.unionByName(initial_versions.join(history, "id", "left_anti"))


def merge_user_history(cleaned: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert users and record changes as new versions (SCD Type 2). Returns the full history."""
    cleaned = materialize(cleaned)
    history = _load_user_history(warehouse)
    current = history.filter("is_current").select(
        "id", "version", _values_struct("users").alias("old")
    )
    joined = cleaned.select("id", _values_struct("users").alias("new")).join(
        current, "id", "full"
    )
    is_changed = col("new").isNotNull() & ~col("new").eqNullSafe(col("old"))

    def build_version(
        values_column: str, version: Column, is_current: Column
    ) -> Column:
        return struct(
            version.alias("version"),
            col(values_column).alias("values"),
            is_current.alias("is_current"),
        )

    versions = array(
        when(col("old").isNotNull(), build_version("old", col("version"), ~is_changed)),
        when(
            is_changed,
            build_version("new", coalesce("version", lit(0)) + 1, is_changed),
        ),
    )
    latest_versions = joined.select("id", inline(array_compact(versions))).select(
        "id", "version", "values.*", "is_current"
    )
    warehouse.replace(
        {
            USER_HISTORY: latest_versions.unionByName(history.filter("NOT is_current")),
            "users": _merge_by_id("users", cleaned, warehouse.table("users")),
        }
    )
    return warehouse.table(USER_HISTORY)


def append_new_ratings(
    cleaned: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Append the movies, users and ratings whose ids are new. Returns each rating with its `outcome`.

    Existing rows are never updated. Ratings with conflicting ids or unknown foreign keys go to `refused_ratings`.
    All tables are published atomically in one release, so a failure adds nothing.
    """
    load = Load(warehouse)

    def append_new_ids(table: str) -> None:
        load.append(table, cleaned[table].join(load.read(table), "id", "left_anti"))

    run_concurrently(warehouse.spark, REQUIRED_TEXT_COLUMNS, append_new_ids)
    existing = {table: load.read(table) for table in COLUMNS}
    incoming = materialize(cleaned["ratings"])
    conflict_candidates = prefilter_by_keys(existing["ratings"], incoming, "id")
    joined = _join_new_and_old("ratings", incoming, conflict_candidates, "left").select(
        "*", "new.*"
    )
    outcome = (
        when(col("new") == col("old"), "already_loaded")
        .when(col("old").isNotNull(), "id_conflict")
        .otherwise(coalesce(foreign_key_reject_reason(), lit("appended")))
    )
    flagged = with_foreign_key_flags(joined, existing, sample=KeySample(incoming))
    outcomes = materialize(
        flagged.select(*COLUMNS["ratings"], outcome.alias("outcome"))
    )
    new_ratings = outcomes.filter("outcome = 'appended'")
    require_no_violations(
        check_primary_key(union_by_name([conflict_candidates, new_ratings])),
        "the append would repeat rating ids",
    )
    load.append("ratings", new_ratings)
    load.write(
        REJECTED_RATINGS,
        outcomes.filter("outcome NOT IN ('appended', 'already_loaded')"),
    )
    load.publish([*existing, REJECTED_RATINGS])
    return outcomes


def _signed_genre_totals(
    movies: DataFrame, ratings: DataFrame, sign: int = 1
) -> DataFrame:
    totals = join_rating_totals(movies, "movie_id", ratings)
    return totals.select(
        "genre", *((col(name) * sign).alias(name) for name in TOTAL_COLUMNS)
    )


def _aggregate_genre_mart(*partial_totals: DataFrame) -> DataFrame:
    totals = (
        union_by_name(partial_totals).groupBy("genre").agg(*sum_columns(*TOTAL_COLUMNS))
    )
    return totals.filter("total_ratings > 0").select("*", avg_score())


def build_genre_mart(warehouse: Warehouse) -> None:
    """Rebuild the genre mart from scratch. Must be rerun after any other job changes ratings or movies."""
    totals = _signed_genre_totals(warehouse.table("movies"), warehouse.table("ratings"))
    warehouse.replace({GENRE_MART: _aggregate_genre_mart(totals)})


def update_genre_mart(cleaned: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert ratings of known movies and apply the resulting deltas to the genre mart.

    Ratings and mart are published in one release. Returns each genre's metrics before and after.
    """
    movies, existing, old_mart = (
        warehouse.table(table) for table in ("movies", "ratings", GENRE_MART)
    )
    incoming = materialize(join_movies(cleaned, movies))
    replaced = existing.join(incoming, "id", "left_semi")
    warehouse.replace(
        {
            "ratings": existing.join(incoming, "id", "left_anti").unionByName(incoming),
            GENRE_MART: _aggregate_genre_mart(
                old_mart,
                _signed_genre_totals(movies, incoming),
                _signed_genre_totals(movies, replaced, -1),
            ),
        }
    )
    return compare_marts(old_mart, warehouse.table(GENRE_MART), "genre")


def reconcile(
    cleaned: Mapping[str, DataFrame], existing: Mapping[str, DataFrame]
) -> DataFrame:
    """Diff the cleaned and existing tables, counting ids by table, change type and changed columns."""
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("new") == col("old"), "same")
        .otherwise("changed")
    )

    def diff_table(table: str) -> DataFrame:
        column_diffs = (
            when(~expr(f"new.{name} <=> old.{name}"), name)
            for name in COLUMNS[table][1:]
        )
        changed_columns = when(
            change_type == "changed", concat_ws(",", *column_diffs)
        ).otherwise("")
        joined = _join_new_and_old(table, cleaned[table], existing[table], "full")
        return joined.select(
            "id", change_type.alias("change"), changed_columns.alias("changed_columns")
        )

    grouped_changes = union_with_table_name(
        {table: diff_table(table) for table in TABLES}
    ).groupBy("table_name", "change", "changed_columns")
    return grouped_changes.agg(count("*").alias("ids"), F.min("id").alias("min_id"))
