from reelmart.operators import cooccurrence
from reelmart.plans.discovery.similarity import similar_movies
from reelmart.session import overridden
from tests.costs import collect_job_metrics, generate_random_ratings


def test_user_movie_lists_are_not_shuffled_once_per_movie(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "PRODUCTS_PER_BLOCK", 100_000)
    ratings = generate_random_ratings(spark, users=200, each=100, movies=400)
    metrics = collect_job_metrics(spark, lambda: similar_movies(ratings).collect())
    assert metrics.shuffled_bytes < 60 * 20_000


def test_user_movie_list_replication_does_not_grow_with_blocks_per_task(
    spark, monkeypatch
):
    ratings = generate_random_ratings(spark, users=200, each=100, movies=400)
    results = []

    def count_shuffled_rows(products_per_block: int) -> int:
        monkeypatch.setattr(cooccurrence, "PRODUCTS_PER_BLOCK", products_per_block)
        return collect_job_metrics(
            spark, lambda: results.append(sorted(similar_movies(ratings).collect()))
        ).shuffled_rows

    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert count_shuffled_rows(10_000) < count_shuffled_rows(1_000_000) + 3000
    assert results[0] == results[1]
