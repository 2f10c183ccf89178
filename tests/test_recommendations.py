from reelmart.plans.models import recommendations
from reelmart.schemas import WAREHOUSE_SCHEMAS
from tests.costs import collect_job_metrics, generate_random_ratings
from tests.support import assert_same_rows, create_df


def test_candidates_are_shuffled_as_arrays_not_individual_rows(spark):
    ratings = generate_random_ratings(spark, users=1000, each=20, movies=300)
    metrics = collect_job_metrics(
        spark, lambda: recommendations.recommend_movies(ratings).collect()
    )
    assert metrics.shuffled_rows < 4 * 20_000


def test_recommendations_fall_back_to_popular_movies_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_RANKS_PER_BLOCK", 2)
    rated_movies = [movie for movie in range(1, 7) for _ in range(movie)]
    ratings = create_df(
        spark,
        WAREHOUSE_SCHEMAS["ratings"],
        [(user, user, movie, 3) for user, movie in enumerate(rated_movies)],
    )
    top_movies_per_user = [
        [candidate for candidate in range(6, 0, -1) if candidate != movie][:4]
        for movie in rated_movies
    ]
    expected = [
        (user, *entry)
        for user, movies in enumerate(top_movies_per_user)
        for entry in enumerate(movies, start=1)
    ]
    assert_same_rows(recommendations.recommend_movies(ratings, length=4), expected)
