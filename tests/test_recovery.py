from reelmart.plans.etl.recovery import recover_rejected_ratings
from reelmart.plans.etl.refresh import refresh_warehouse
from reelmart.session import overridden
from reelmart.sources.dataset import create_empty_warehouse, create_working_lake
from tests.costs import collect_job_metrics, write_random_lake
from tests.support import assert_same_rows

NUM_RATINGS = 20_000


def test_recovery_limits_shuffled_rows_per_task(spark, tmp_path, monkeypatch):
    warehouse = create_empty_warehouse(spark)
    refresh_warehouse(
        create_working_lake(spark, write_random_lake(tmp_path, NUM_RATINGS)), warehouse
    )
    monkeypatch.setattr(
        "reelmart.operators.sizing.MAX_BYTES_PER_TASK", 6000, raising=False
    )
    expected = [(NUM_RATINGS + 2, 0, NUM_RATINGS, 50, 1, 4, True, False)]
    with overridden(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "4k",
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        metrics = collect_job_metrics(
            spark,
            lambda: assert_same_rows(
                recover_rejected_ratings(warehouse, NUM_RATINGS - 1), expected
            ),
        )
    assert 0 < metrics.most_rows_shuffled_to_a_task < NUM_RATINGS / 5
