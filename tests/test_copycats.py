from reelmart.plans.discovery import copycats
from reelmart.plans.discovery.fraud import detect_rating_fraud
from reelmart.schemas import WAREHOUSE_SCHEMAS
from tests.costs import collect_job_metrics, generate_random_ratings
from tests.support import assert_same_rows, create_df


def test_fraud_scoring_stays_within_io_budget(spark, monkeypatch):
    monkeypatch.setattr("reelmart.operators.cooccurrence.PRODUCTS_PER_BLOCK", 20_000)
    movies_df, users_df = (
        create_df(spark, WAREHOUSE_SCHEMAS[table], []) for table in ("movies", "users")
    )
    ratings_df = generate_random_ratings(spark, users=100, each=200, movies=1000)
    metrics = collect_job_metrics(
        spark, lambda: detect_rating_fraud(movies_df, users_df, ratings_df).collect()
    )
    assert metrics.shuffled_bytes + metrics.written_bytes < 120 * 20_000


def test_set_exceeding_task_size_limit_still_matches_smaller_set(spark, monkeypatch):
    monkeypatch.setattr(copycats, "MAX_SET_IN_A_TASK", 12)
    movie_sets = [range(12), range(14), range(10, 30)]
    rows = [
        (100 * user + movie, user, movie, 3)
        for user, movies in enumerate(movie_sets)
        for movie in movies
    ]
    assert_same_rows(
        copycats.find_copycat_raters(
            create_df(spark, WAREHOUSE_SCHEMAS["ratings"], rows)
        ),
        [(0, 1, 12, 12 / 14)],
    )
