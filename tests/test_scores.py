from reelmart.operators.sizing import estimate_size_bytes
from reelmart.plans.discovery.reputation import build_score_edges
from reelmart.plans.models.scores import ScoreModel
from reelmart.session import overridden
from reelmart.sources.scratch import materialize
from tests.costs import collect_job_metrics, generate_random_ratings


def test_fit_shuffles_weights_instead_of_wider_partial_sums(spark, monkeypatch):
    monkeypatch.setattr("reelmart.operators.sizing.MIN_BYTES_PER_TASK", 1000)
    monkeypatch.setattr("reelmart.operators.joins.SAMPLED_SHARE", 1.0)
    ratings = generate_random_ratings(spark, users=1000, each=20, movies=300)
    with overridden(spark, {"spark.sql.shuffle.partitions": "4"}):
        metrics = collect_job_metrics(spark, lambda: ScoreModel.fit(ratings))
    assert metrics.shuffled_bytes < 150 * 20_000


def test_weight_replication_does_not_grow_with_task_count(spark, monkeypatch):
    monkeypatch.setattr("reelmart.operators.sizing.MIN_BYTES_PER_TASK", 1000)
    monkeypatch.setattr("reelmart.operators.joins.SAMPLED_SHARE", 1.0)
    ratings = generate_random_ratings(spark, users=1000, each=20, movies=300)

    def count_shuffled_rows(bytes_per_task: int) -> int:
        monkeypatch.setattr(
            "reelmart.operators.sizing.MAX_BYTES_PER_TASK", bytes_per_task
        )
        return collect_job_metrics(spark, lambda: ScoreModel.fit(ratings)).shuffled_rows

    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        size_bytes = estimate_size_bytes(materialize(build_score_edges(ratings)))
        assert count_shuffled_rows(size_bytes // 60) < 1.1 * count_shuffled_rows(
            size_bytes
        )
