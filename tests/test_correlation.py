from functools import partial

import pytest

from reelmart.operators import cooccurrence
from reelmart.plans.discovery.similarity import movie_score_correlation
from tests.costs import collect_job_metrics, generate_random_ratings
from tests.support import create_df, collect_rows


def test_shuffle_size_is_not_quadratic_in_ratings_per_user(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "PRODUCTS_PER_BLOCK", 100_000)
    ratings_df = generate_random_ratings(spark, users=200, each=100, movies=400)
    metrics = collect_job_metrics(
        spark, lambda: movie_score_correlation(ratings_df).collect()
    )
    assert metrics.shuffled_bytes < 70 * 20_000


def test_integer_scores_shuffle_fewer_bytes_than_doubles_with_same_sums(
    spark, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "PRODUCTS_PER_BLOCK", 250_000)
    monkeypatch.setattr(cooccurrence, "MAX_BLOCKS_PER_TASK", 1)
    ratings_df = generate_random_ratings(spark, users=200, each=100, movies=400)
    results = []

    def measure_shuffle_bytes(data_type: str) -> int:
        typed_df = ratings_df.withColumn("score", ratings_df["score"].cast(data_type))
        compute_sums = partial(
            cooccurrence.shared_groups,
            typed_df,
            "user_id",
            "movie_id",
            20,
            value="score",
        )
        return collect_job_metrics(
            spark, lambda: results.append(sorted(compute_sums().collect()))
        ).shuffled_bytes

    assert measure_shuffle_bytes("int") < measure_shuffle_bytes("double") - 20_000
    assert results[0] == results[1] != []


@pytest.mark.parametrize(
    ("kind", "x", "y"),
    [("int", -(2**31), 2**31 - 1), ("long", 2**40, -3), ("double", 0.5, -2.5)],
)
def test_preserves_negative_large_and_fractional_values(spark, kind, x, y):
    input_df = create_df(spark, f"g long, i long, v {kind}", [(1, 1, x), (1, 2, y)])
    expected_sums = map(float, (x, y, x * x, y * y, x * y))
    assert collect_rows(
        cooccurrence.shared_groups(input_df, "g", "i", 1, value="v")
    ) == [(1, 2, 1, *expected_sums)]
