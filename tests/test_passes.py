"""Test how often jobs materialize or scan their largest table, with broadcasts disabled to simulate large inputs."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from reelmart.plans.etl.refresh import refresh_warehouse
from reelmart.plans.marts import queries as marts
from reelmart.plans.quality import queries as quality
from reelmart.sources import csv_files, scratch
from reelmart.sources.dataset import read_table, create_working_lake
from reelmart.sources.lake import Lake
from reelmart.sources.warehouse import Warehouse
from reelmart.streaming.job import backfill, split_into_batches
from reelmart.streaming.loading import RatingIntake

NUM_RATINGS = 3000


@pytest.fixture
def rows_stored(spark, as_if_large, monkeypatch):
    """Return a function that runs a job and counts the rows it writes to intermediate tables."""
    monkeypatch.setattr("reelmart.operators.joins.SAMPLED_SHARE", 0.01)

    def count_materialized_rows(job) -> int:
        with scratch.scratch_scope(spark):
            job()
            scratch_dir = Path(
                urlparse(scratch.new_scratch_path(spark, "unused")).path
            ).parent
            return sum(
                pq.read_metadata(file).num_rows
                for file in scratch_dir.rglob("*.parquet")
            )

    return count_materialized_rows


@pytest.mark.parametrize("compacted", [False, True])
def test_refresh_materializes_ratings_once(spark, rows_stored, tmp_path, compacted):
    (tmp_path / "movies.csv").write_text("id,title,genre,year\n1,Alba,,\n")
    (tmp_path / "users.csv").write_text("id,name,age,country\n1,Ana,,\n")
    records = "".join(f"{rating_id},1,1,4\n" for rating_id in range(NUM_RATINGS))
    (tmp_path / "ratings.csv").write_text(f"id,user_id,movie_id,score\n{records}")
    lake = Lake(spark, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path / "house"))
    if compacted:
        lake.compact("ratings")
    assert (
        NUM_RATINGS
        <= rows_stored(lambda: refresh_warehouse(lake, warehouse))
        < 1.05 * NUM_RATINGS
    )
    assert warehouse.table("ratings").count() == NUM_RATINGS


def test_adhoc_analytics_materializes_no_rows(spark, rows_stored, small):
    assert rows_stored(lambda: marts.adhoc_analytics(spark, small).collect()) == 0


def test_foreign_key_check_scans_ratings_once(spark, as_if_large, small):
    spark.sparkContext.setJobGroup("planning", "build the plan")
    plan = (
        quality.check_foreign_key(spark, small)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("planning") == []
    assert (
        plan.count("user_id:string,movie_id:string") == 1
        and plan.count("FileScan") == 3
    )


def test_request_micro_batches_do_not_parse_csv(
    spark, as_if_large, awkward, tmp_path, monkeypatch
):
    job = RatingIntake(spark, str(tmp_path), create_working_lake(spark, awkward))
    for reader in ("read_written", "read_delivered"):
        monkeypatch.delattr(csv_files, reader)
    assert not backfill(
        job, split_into_batches(read_table(spark, awkward, "rating_requests"), "seq", 2)
    ).isEmpty()
