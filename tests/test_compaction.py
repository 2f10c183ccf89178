from reelmart.sources.dataset import create_lake_with_batches
from tests.costs import collect_job_metrics, write_random_lake

NUM_RATINGS = 20_000


def test_append_and_compaction_stay_within_io_budget(spark, tmp_path):
    dataset = write_random_lake(tmp_path, NUM_RATINGS)
    metrics = collect_job_metrics(
        spark,
        lambda: create_lake_with_batches(spark, dataset, batches=2).compact("ratings"),
    )
    assert metrics.shuffled_bytes + metrics.written_bytes < 110 * NUM_RATINGS
