"""Test that warehouse loads are atomic, idempotent and resumable."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id

from reelmart.operators.constraints import violations
from reelmart.plans.etl import cleaning, incremental
from reelmart.plans.etl.recovery import recover_rejected_ratings
from reelmart.plans.etl.refresh import (
    LoadRefused,
    RefreshJob,
    quarantine_of,
    refresh_warehouse,
)
from reelmart.plans.marts import views
from reelmart.schemas import DATASET_SCHEMAS, TABLES, WAREHOUSE_SCHEMAS
from reelmart.sources.dataset import (
    read_lake_tables,
    read_warehouse_tables,
    create_working_lake,
    create_working_warehouse,
)
from reelmart.sources.files import Folder
from reelmart.sources.scratch import materialize
from reelmart.sources.warehouse import Load, Warehouse
from tests.support import assert_same_rows, create_df, collect_rows, write_dataset

OLD_TABLES = {
    "movies": [(9, "Old", None, None)],
    "users": [(9, "Old", None, None)],
    "ratings": [(9, 9, 9, 1)],
}
NEW_TABLES = {
    "movies": [(1, "Alba", "Unknown", 0)],
    "users": [(1, "Ana", 0, "Unknown")],
    "ratings": [(1, 1, 1, 3)],
}


@pytest.fixture
def stores(spark, tmp_path):
    """Return a lake that passes strict validation (one rating ID with scores 9, 3.9 and 5) and an unrelated warehouse."""
    dataset = write_dataset(
        tmp_path,
        lake_movies=[(2, "01", " Alba\t", "NA", "")],
        lake_users=[(2, "1", "Ana")],
        lake_ratings=[
            (line_no, "1", "1", "1", score, "remark")
            for line_no, score in enumerate(["9", "3.9", "5"], 2)
        ],
        **{f"dw_{table}": rows for table, rows in OLD_TABLES.items()},
    )
    return create_working_lake(spark, dataset), create_working_warehouse(spark, dataset)


def _collect_tables(warehouse, tables=TABLES):
    return {
        table: sorted(collect_rows(warehouse.table(table)), key=repr)
        for table in tables
    }


def test_strict_refresh_tolerates_out_of_range_scores_and_duplicates_and_is_idempotent(
    stores,
):
    lake, warehouse = stores
    for _ in range(2):
        result = refresh_warehouse(lake, warehouse, strict=True)
        assert _collect_tables(warehouse) == NEW_TABLES
    assert ("ratings", 3, 0, 1, 1, 0, 1) in collect_rows(result.counts)
    assert result.report.section("top_country").first().asDict() == {
        "country": "Unknown",
        "total_reviews": 1,
    }


def test_rejected_refresh_leaves_tables_unchanged_and_quarantines_invalid_row(
    spark, stores
):
    lake, warehouse = stores
    lake.overwrite(
        "ratings",
        create_df(
            spark,
            DATASET_SCHEMAS["lake_ratings"],
            [(7, "1", "0", "1", "5", "anonymous")],
        ),
    )
    with pytest.raises(LoadRefused) as exc_info:
        refresh_warehouse(lake, warehouse, strict=True)
    assert _collect_tables(warehouse) == OLD_TABLES
    assert ("ratings", 1, 7) in collect_rows(exc_info.value.faults)
    quarantined = warehouse.table(quarantine_of("ratings"))
    assert collect_rows(quarantined.select("reason", "raw.comment")) == [
        ("unknown_user", "anonymous")
    ]


@pytest.mark.parametrize("written", [[], ["movies"], ["movies", "users"], list(TABLES)])
def test_interrupted_refresh_is_not_published_and_resumes_without_rewriting(
    stores, monkeypatch, written
):
    lake, warehouse = stores
    interrupted_job = RefreshJob(lake, warehouse)
    interrupted_job.check()
    interrupted_job.write(written)
    assert _collect_tables(warehouse) == OLD_TABLES
    written_on_resume, original_write = [], Load.write
    monkeypatch.setattr(
        Load,
        "write",
        lambda load, table, df: (
            written_on_resume.append(table),
            original_write(load, table, df),
        ),
    )
    refresh_warehouse(lake, warehouse)
    assert _collect_tables(warehouse) == NEW_TABLES
    assert set(written_on_resume) == set(TABLES) - set(written)


def test_interrupted_refresh_is_not_resumed_after_lake_changes(spark, stores):
    lake, warehouse = stores
    interrupted_job = RefreshJob(lake, warehouse)
    interrupted_job.check()
    interrupted_job.write(["movies"])
    lake.overwrite(
        "movies",
        create_df(spark, DATASET_SCHEMAS["lake_movies"], [(2, "1", "Renamed")]),
    )
    refresh_warehouse(lake, warehouse)
    assert collect_rows(warehouse.table("movies").select("title")) == [("Renamed",)]


def test_refreshed_warehouse_satisfies_all_constraints(spark, awkward):
    warehouse = create_working_warehouse(spark, awkward)
    assert not violations(warehouse.tables()).isEmpty()
    refresh_warehouse(create_working_lake(spark, awkward), warehouse)
    assert violations(warehouse.tables()).isEmpty()


def test_concurrent_loads_publish_only_first_commit(spark, stores):
    _, warehouse = stores
    stale_load = Load(warehouse)
    stale_load.write("movies", create_df(spark, WAREHOUSE_SCHEMAS["movies"], []))
    warehouse.replace(
        {"movies": create_df(spark, WAREHOUSE_SCHEMAS["movies"], NEW_TABLES["movies"])}
    )
    with pytest.raises(FileExistsError):
        stale_load.publish(["movies"])
    assert (
        collect_rows(Warehouse(spark, warehouse.folder.location).table("movies"))
        == NEW_TABLES["movies"]
    )
    assert len(warehouse.superseded()) == 2


def test_append_failing_before_commit_adds_no_rows_and_can_be_retried(
    spark, stores, monkeypatch
):
    _, warehouse = stores
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "write_numbered_note")
        warehouse.append(
            "users", create_df(spark, WAREHOUSE_SCHEMAS["users"], NEW_TABLES["users"])
        )
    assert _collect_tables(warehouse) == OLD_TABLES
    warehouse.append(
        "users", create_df(spark, WAREHOUSE_SCHEMAS["users"], NEW_TABLES["users"])
    )
    assert_same_rows(
        warehouse.table("users"), OLD_TABLES["users"] + NEW_TABLES["users"]
    )


def test_recovery_preserves_loaded_rows_and_constraints_and_is_idempotent(
    spark, awkward, tmp_path
):
    lake = create_working_lake(spark, awkward)
    warehouse = Warehouse(spark, str(tmp_path))
    refresh_warehouse(lake, warehouse)
    tables_before = _collect_tables(warehouse)
    lake_fingerprint = lake.fingerprint()
    recovered = recover_rejected_ratings(warehouse, lake.top_id("ratings"))
    tables_after = _collect_tables(warehouse)
    assert (
        all(set(tables_before[table]) < set(tables_after[table]) for table in TABLES)
        and violations(warehouse.tables()).isEmpty()
    )
    assert (
        len(tables_after["ratings"])
        == len(tables_before["ratings"]) + recovered.count()
    )
    assert {
        row[1:] for row in set(tables_after["users"]) - set(tables_before["users"])
    } == {("Unknown", 0, "Unknown")}
    assert recover_rejected_ratings(warehouse, lake.top_id("ratings")).isEmpty()
    assert (
        _collect_tables(warehouse) == tables_after
        and lake.fingerprint() == lake_fingerprint
    )


def test_views_reflect_appends_and_replacements(spark, stores):
    _, warehouse = stores
    views.register_marts(warehouse)
    assert collect_rows(warehouse.sql("SELECT * FROM top_movies")) == [
        ("Old", None, 1.0, 1)
    ]
    warehouse.append(
        "ratings",
        create_df(
            spark, "score int, movie_id long, user_id long, id long", [(4, 9, None, 10)]
        ),
    )
    assert collect_rows(warehouse.sql("SELECT * FROM top_movies")) == [
        ("Old", None, 2.5, 2)
    ]
    warehouse.replace(
        {
            table: create_df(spark, WAREHOUSE_SCHEMAS[table], rows)
            for table, rows in NEW_TABLES.items()
        }
    )
    assert collect_rows(warehouse.sql("SELECT * FROM top_movies")) == [
        ("Alba", "Unknown", 3.0, 1)
    ]


def test_script_splitting_ignores_semicolons_in_quotes_and_comments(stores):
    script = "SELECT ';', 'it\\'s;' AS `a;b`; -- and; then\n/* one; more */ SELECT name FROM users;;\n-- the end"
    assert [collect_rows(result) for result in views.run_script(stores[1], script)] == [
        [(";", "it's;")],
        [("Old",)],
    ]


def test_incremental_merge_is_idempotent(spark, awkward):
    warehouse = create_working_warehouse(spark, awkward)
    raw_tables = read_lake_tables(spark, awkward)
    cleaned_tables = {
        table: materialize(cleaning.Cleaning.of(table, raw_tables[table]).loaded())
        for table in TABLES
    }
    snapshots = []
    for _ in range(2):
        incremental.upsert("movies", cleaned_tables["movies"], warehouse)
        incremental.merge_user_history(cleaned_tables["users"], warehouse)
        initial_count = warehouse.table("ratings").count()
        appended_count = (
            incremental.append_new_ratings(cleaned_tables, warehouse)
            .filter("outcome = 'appended'")
            .count()
        )
        assert warehouse.table("ratings").count() == initial_count + appended_count
        snapshots.append(
            _collect_tables(warehouse, [*TABLES, incremental.USER_HISTORY])
        )
    assert snapshots[0] == snapshots[1]


def test_history_keeps_every_version(spark, stores):
    _, warehouse = stores
    for age in (20, 21):
        history = incremental.merge_user_history(
            create_df(spark, WAREHOUSE_SCHEMAS["users"], [(9, "Old", age, None)]),
            warehouse,
        )
    assert_same_rows(
        history.select("version", "age", "is_current"),
        [(1, None, False), (2, 20, False), (3, 21, True)],
    )


def test_history_merge_preserves_users_added_by_another_job(spark, stores):
    _, warehouse = stores
    empty_df = create_df(spark, WAREHOUSE_SCHEMAS["users"], [])
    incremental.merge_user_history(empty_df, warehouse)
    warehouse.append(
        "users", create_df(spark, WAREHOUSE_SCHEMAS["users"], NEW_TABLES["users"])
    )
    history = incremental.merge_user_history(empty_df, warehouse)
    assert_same_rows(
        warehouse.table("users"), OLD_TABLES["users"] + NEW_TABLES["users"]
    )
    assert_same_rows(
        history.select("id", "version", "is_current"), [(1, 1, True), (9, 1, True)]
    )


def test_incremental_genre_mart_update_matches_full_rebuild(spark, awkward):
    warehouse = create_working_warehouse(spark, awkward)
    incremental.build_genre_mart(warehouse)
    for _ in range(2):
        changes = incremental.update_genre_mart(
            cleaning.clean_ratings(read_lake_tables(spark, awkward)["ratings"]),
            warehouse,
        )
    assert all(row[1:3] == row[3:] for row in collect_rows(changes))
    updated_mart = warehouse.table(incremental.GENRE_MART)
    incremental.build_genre_mart(warehouse)
    assert_same_rows(updated_mart, warehouse.table(incremental.GENRE_MART))


def test_database_load_resumes_after_partial_commit(spark, awkward, database):
    users = read_warehouse_tables(spark, awkward)["users"]
    database.create()
    database.fill("users", users.filter("id < 10"))
    database.fill("users", users)
    assert_same_rows(database.table("users"), users)


def test_database_enforces_foreign_keys_after_load(spark, database):
    database.replace(
        {
            table: create_df(spark, WAREHOUSE_SCHEMAS[table], rows)
            for table, rows in NEW_TABLES.items()
        }
    )
    with pytest.raises(Py4JJavaError, match="foreign key"):
        database.fill(
            "ratings",
            create_df(spark, WAREHOUSE_SCHEMAS["ratings"], OLD_TABLES["ratings"]),
        )


def _create_dfs(spark, tables):
    return {
        table: create_df(spark, WAREHOUSE_SCHEMAS[table], rows)
        for table, rows in tables.items()
    }


def test_views_are_replaced_atomically(database):
    database.replace_views({"kept": "SELECT 1 AS one FROM sysibm.sysdummy1"})
    with pytest.raises(Py4JJavaError):
        database.replace_views(
            {
                "kept": "SELECT 2 AS two FROM sysibm.sysdummy1",
                "broken": "SELECT * FROM nowhere",
            }
        )
    assert collect_rows(database.query("SELECT * FROM kept")) == [(1,)]


def test_outlier_id_does_not_skew_jdbc_read_partitions(spark, database):
    database.create()
    database.fill(
        "users",
        create_df(
            spark,
            WAREHOUSE_SCHEMAS["users"],
            [(user_id, "name") for user_id in [*range(799), 2**62]],
        ),
    )
    partition_sizes = dict(
        database.table("users").groupBy(spark_partition_id()).count().collect()
    )
    assert sum(partition_sizes.values()) == 800 and max(partition_sizes.values()) <= 101
