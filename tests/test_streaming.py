"""Test that streaming results are independent of arrival order, batch boundaries and failures."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from reelmart.plans.etl.cleaning import clean_movies, clean_users
from reelmart.schemas import DATASET_SCHEMAS
from reelmart.sources.dataset import read_table, create_working_lake
from reelmart.streaming import activity, dashboards, loading, sql, tables
from reelmart.streaming.job import StreamJob, backfill, split_into_batches
from tests.by_hand import SequentialRequestHandler
from tests.support import (
    assert_same_rows,
    query_duckdb,
    create_df,
    collect_rows,
    read_table_rows,
)

REQUEST_TABLES = ["rating_requests"]

# Job class -> (static input loader, streaming source tables, SQL for the expected result).
JOBS = {
    loading.CleanRatings: (
        lambda read: [
            {
                "movies": clean_movies(read("lake_movies")),
                "users": clean_users(read("lake_users")),
            }
        ],
        ["lake_ratings"],
        sql.STREAM_CLEAN_RATINGS,
    ),
    dashboards.LiveCatalog: (
        lambda read: [read("lake_movies")],
        ["lake_ratings"],
        sql.STREAM_MOVIE_CATALOG,
    ),
    dashboards.LiveMarts: (
        lambda read: [read("dw_movies"), read("dw_users")],
        ["dw_ratings"],
        sql.STREAM_MARTS,
    ),
    dashboards.RequestOutcomes: (
        lambda read: [read("lake_movies")],
        REQUEST_TABLES,
        sql.STREAM_REQUEST_OUTCOMES,
    ),
    dashboards.TrendingMovies: (
        lambda read: [read("lake_movies")],
        REQUEST_TABLES,
        sql.STREAM_TRENDING_MOVIES,
    ),
    activity.RatingSessions: (
        lambda read: [],
        REQUEST_TABLES,
        sql.STREAM_RATING_SESSIONS,
    ),
    activity.Resubmissions: (lambda read: [], REQUEST_TABLES, sql.STREAM_RESUBMISSIONS),
    activity.SignupActivation: (
        lambda read: [],
        ["user_requests", *REQUEST_TABLES],
        sql.STREAM_SIGNUP_ACTIVATION,
    ),
}


def _fail_once_and_restart(job: StreamJob, failing_batch: int) -> list[int]:
    """Patch a job to fail once between writing a batch and committing its checkpoint, then restart."""
    processed_batch_ids = []
    original_absorb = job.absorb
    original_run = job.run

    def process_batch_then_fail(batch_df, batch_id):
        original_absorb(batch_df, batch_id)
        processed_batch_ids.append(batch_id)
        if processed_batch_ids.count(failing_batch) == 1:
            raise RuntimeError("lost before saving progress")

    def run_with_retry(*streams):
        try:
            original_run(*streams)
        except StreamingQueryException:
            original_run(*streams)

    job.absorb, job.run = process_batch_then_fail, run_with_retry
    return processed_batch_ids


@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.__name__)
def test_result_is_unaffected_by_out_of_order_data_and_batch_replay(
    spark, awkward, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(tables, "MERGE_EVERY", 2)
    load_static_inputs, source_tables, expected_sql = JOBS[kind]
    job = kind(
        spark,
        str(tmp_path),
        *load_static_inputs(lambda name: read_table(spark, awkward, name)),
    )
    processed_batch_ids = _fail_once_and_restart(job, failing_batch=1)
    source_dfs = [read_table(spark, awkward, name) for name in source_tables]
    unordered_batches = (
        [df.filter(pmod(F.hash(df[0]), lit(4)) == batch_id) for batch_id in range(4)]
        for df in source_dfs
    )
    assert_same_rows(
        backfill(job, *unordered_batches), query_duckdb(expected_sql, awkward)
    )
    assert processed_batch_ids == [0, 1, 1, 2, 3]


def test_replayed_batch_does_not_append_duplicates_to_lake(spark, awkward, tmp_path):
    lake = create_working_lake(spark, awkward)
    job = loading.RatingIntake(spark, str(tmp_path), lake)
    processed_batch_ids = _fail_once_and_restart(job, failing_batch=1)
    accepted = backfill(
        job, split_into_batches(read_table(spark, awkward, "rating_requests"), "seq")
    )
    assert processed_batch_ids == [0, 1, 1, 2]
    assert_same_rows(accepted, query_duckdb(sql.STREAM_ADD_RATINGS, awkward))
    assert (
        lake.read("ratings").count()
        == len(read_table_rows(awkward, "lake_ratings")) + accepted.count()
    )
    assert accepted.count() + job.rejected().count() == len(
        read_table_rows(awkward, "rating_requests")
    )


def test_replayed_signup_batch_does_not_conflict_with_its_own_users(
    spark, awkward, tmp_path
):
    lake = create_working_lake(spark, awkward, "users")
    handler = SequentialRequestHandler(awkward)
    job = loading.UserIntake(spark, str(tmp_path), lake)
    processed_batch_ids = _fail_once_and_restart(job, failing_batch=1)
    responses = backfill(
        job, split_into_batches(read_table(spark, awkward, "user_requests"), "seq")
    )
    expected = [
        (seq, *handler.user(*fields)[:3])
        for seq, _, *fields in read_table_rows(awkward, "user_requests")
    ]
    assert processed_batch_ids == [0, 1, 1, 2]
    assert_same_rows(responses.select("seq", "status", "reason", "id"), expected)
    stored_users = collect_rows(lake.read("users").orderBy("line_no").drop("line_no"))
    assert (
        stored_users[len(read_table_rows(awkward, "lake_users")) :]
        == handler.appended["users"]
    )


def test_landing_file_is_staged_once_and_bad_records_are_quarantined(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = loading.RatingFiles(spark, str(tmp_path / "job"))
    _fail_once_and_restart(job, failing_batch=0)
    (landing_dir / "movies-1.csv").write_text("id,title,genre,year\n1,1,1,1\n")
    for file_id in (8, 2):
        (landing_dir / f"ratings-{file_id}.csv").write_text(
            "Score,ID,User-Id,Movie Id\n4.5,1,2,3\n9,1,2,3\nx\n1,1,1,1,1\n"
        )
        job.run(job.watch(str(landing_dir)))
    assert_same_rows(job.result(), [(2, 1, 1, 2, 3, 4), (8, 1, 1, 2, 3, 4)])
    reasons = job.quarantined().filter("file_id = 8").select("record_no", "reason")
    assert_same_rows(
        reasons, [(2, "out_of_range"), (3, "bad_number"), (4, "surplus_fields")]
    )


def test_late_arriving_row_is_not_dropped(spark, tmp_path):
    def create_request_df(day):
        return create_df(
            spark,
            DATASET_SCHEMAS["rating_requests"],
            [(day, datetime(2025, 3, day, tzinfo=UTC), "1", "Ana", "5")],
        )

    movies = create_df(spark, DATASET_SCHEMAS["lake_movies"], [(2, "1")])
    job = dashboards.TrendingMovies(spark, str(tmp_path), movies)
    assert backfill(job, [create_request_df(30), create_request_df(1)]).count() == 8


def test_stream_table_compacts_batches_and_supports_time_travel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_EVERY", 3)
    table = tables.StreamTable(
        spark,
        str(tmp_path),
        "key STRING, total BIGINT",
        tables.merge_by_sum(["key"], ["total"]),
    )
    assert table.read().isEmpty()
    for batch_id in range(13):
        table.write(
            batch_id,
            create_df(spark, "key STRING, total BIGINT", [(None, 2**batch_id)]),
        )
    for num_batches in range(1, 14):
        assert collect_rows(table.read(before=num_batches)) == [
            (None, 2**num_batches - 1)
        ]
    assert len({file.split("/")[-2] for file in table.read().inputFiles()}) == 3
