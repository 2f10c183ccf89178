from reelmart.plans.etl.refresh import RefreshJob
from reelmart.session import overridden
from reelmart.sources.dataset import create_empty_warehouse, create_working_lake
from tests.costs import collect_job_metrics, write_random_lake
from tests.support import assert_same_rows

NUM_RATINGS = 20_000


def test_resumed_refresh_writes_only_missing_table(spark, tmp_path):
    lake = create_working_lake(spark, write_random_lake(tmp_path, NUM_RATINGS))
    warehouse = create_empty_warehouse(spark)

    def run_refresh(tables):
        job = RefreshJob(lake, warehouse)
        job.check()
        job.write(tables)

    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        run_refresh(["movies", "users"])
        metrics = collect_job_metrics(spark, lambda: run_refresh(["ratings"]))
    assert 0 < metrics.shuffled_bytes + metrics.written_bytes < 8 * NUM_RATINGS


def test_resumed_refresh_does_not_shuffle_ratings_when_broadcast_is_disabled(
    spark, as_if_large, tmp_path
):
    lake = create_working_lake(spark, write_random_lake(tmp_path, NUM_RATINGS))
    warehouse = create_empty_warehouse(spark)
    interrupted_job = RefreshJob(lake, warehouse)
    interrupted_job.check()
    interrupted_job.write(["movies", "users"])
    resumed_job = RefreshJob(lake, warehouse)
    assert (
        collect_job_metrics(
            spark, lambda: (resumed_job.check(), resumed_job.write(["ratings"]))
        ).shuffled_rows
        == 0
    )
    resumed_job.publish()
    assert_same_rows(
        warehouse.table("ratings").select("id"),
        [(rating_id,) for rating_id in range(NUM_RATINGS)],
    )
