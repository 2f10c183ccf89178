"""Test model accuracy on held-out rows and check that those rows do not leak into training."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from reelmart.functions.sql import AGE_GROUP
from reelmart.plans.models import queries
from reelmart.plans.models.segments import build_genre_profiles
from tests.support import (
    assert_same_rows,
    query_duckdb,
    collect_rows,
    read_table_rows,
    write_dataset,
)

_RATINGS_WITH_KEYS_SQL = "dw_ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL"
_SCORED_RATINGS_SQL = f"{_RATINGS_WITH_KEYS_SQL} AND score BETWEEN 1 AND 5"
_VALID_FOREIGN_KEYS_SQL = (
    "user_id IN (SELECT id FROM dw_users) AND movie_id IN (SELECT id FROM dw_movies)"
)
_GENRE_LABELS_SQL = (
    "SELECT id, if(genre IN ('', 'Unknown'), NULL, genre) AS label FROM dw_movies"
)
_AGE_LABELS_SQL = f"SELECT id, if(age > 0, {AGE_GROUP}, NULL) AS label FROM dw_users WHERE id IN (SELECT user_id FROM dw_ratings)"

# Maps each model to the SQL for the rows it must score and the predicate its predictions must satisfy.
PREDICTION_CHECKS = {
    queries.predict_scores: (
        f"SELECT * FROM {_SCORED_RATINGS_SQL} AND id % 5 = 0",
        "predicted_score BETWEEN 1 AND 5",
    ),
    queries.predict_cold_start_likes: (
        f"SELECT id, score >= 4 FROM {_SCORED_RATINGS_SQL} AND {_VALID_FOREIGN_KEYS_SQL} AND id % 5 = 0",
        "like_probability BETWEEN 0 AND 1",
    ),
    queries.predict_movie_genres: (
        f"FROM ({_GENRE_LABELS_SQL}) WHERE label IS NULL OR id % 5 = 0",
        "predicted_genre NOT IN ('', 'Unknown')",
    ),
    queries.predict_age_groups: (
        f"FROM ({_AGE_LABELS_SQL}) WHERE label IS NULL OR id % 5 = 0",
        "predicted_age_group IN ('under 20', '20s', '30s', '40s', '50+')",
    ),
    queries.taste_segments: (
        f"SELECT user_id, count(*) FROM {_RATINGS_WITH_KEYS_SQL} AND movie_id IN (SELECT id FROM dw_movies) GROUP BY 1",
        "segment BETWEEN 0 AND 7",
    ),
}


@pytest.mark.parametrize("query", PREDICTION_CHECKS)
def test_every_eligible_row_gets_a_valid_prediction(spark, dataset, query):
    expected_sql, validity_predicate = PREDICTION_CHECKS[query]
    result = query(spark, dataset)
    expected = [(*row, True) for row in query_duckdb(expected_sql, dataset)]
    assert_same_rows(
        result.selectExpr(*result.columns[:-1], validity_predicate), expected
    )


def test_predicted_scores_beat_movie_mean_baseline(spark, medium):
    means = dict(
        query_duckdb(
            f"SELECT movie_id, avg(score) FROM {_SCORED_RATINGS_SQL} AND id % 5 != 0 GROUP BY ROLLUP (1)",
            medium,
        )
    )
    rows = collect_rows(queries.predict_scores(spark, medium))
    errors = np.array(
        [
            (predicted - score, means.get(movie, means[None]) - score)
            for *_, movie, score, predicted in rows
        ]
    )
    model_rmse, baseline_rmse = np.sqrt((errors**2).mean(axis=0))
    assert model_rmse < 0.82 * baseline_rmse


def test_like_probabilities_rank_likes_above_dislikes(spark, medium):
    pdf = queries.predict_cold_start_likes(spark, medium).toArrow().to_pandas()
    num_likes = pdf.liked.sum()
    roc_auc = (pdf.like_probability.rank()[pdf.liked].mean() - (num_likes + 1) / 2) / (
        len(pdf) - num_likes
    )
    assert roc_auc > 0.68


@pytest.mark.parametrize(
    ("query", "labels"),
    [
        (queries.predict_movie_genres, _GENRE_LABELS_SQL),
        (queries.predict_age_groups, _AGE_LABELS_SQL),
    ],
    ids=["genres", "ages"],
)
def test_predicted_labels_beat_majority_class_baseline(spark, medium, query, labels):
    [(majority_class,)] = query_duckdb(
        f"SELECT mode(label) FROM ({labels}) WHERE id % 5 != 0", medium
    )
    held_out = [
        row[1:] for row in collect_rows(query(spark, medium)) if row[1] is not None
    ]
    assert (
        np.mean(
            [
                (actual == predicted) - (actual == majority_class)
                for actual, predicted in held_out
            ]
        )
        > 0.25
    )


def test_segments_converge_to_compact_clusters(spark, medium):
    genres_sql = "SELECT user_id, hash(genre) FROM dw_ratings JOIN dw_movies m ON m.id = movie_id WHERE user_id NOTNULL"
    profiles = pd.crosstab(
        *map(np.array, zip(*query_duckdb(genres_sql, medium))), normalize="index"
    )
    assignments = {
        user: segment
        for user, _, segment in collect_rows(queries.taste_segments(spark, medium))
    }
    segment = pd.Series(assignments)[profiles.index]
    centroids = profiles.groupby(segment).mean()
    assert list(centroids.index) == list(range(8))
    squared_distances = (
        (profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segment).mean() > 0.97
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    assert (
        squared_distances[np.arange(len(segment)), segment].sum()
        < 0.8 * total_sum_of_squares
    )


def _movies_by_user(dataset, condition):
    statement = f"SELECT user_id, list(movie_id) FROM {_RATINGS_WITH_KEYS_SQL} AND {condition} GROUP BY 1"
    return {user: set(movies) for user, movies in query_duckdb(statement, dataset)}


def _collect_recommendations(spark, dataset):
    recs = defaultdict(list)
    for user, position, movie in sorted(
        collect_rows(queries.recommend_movies(spark, dataset))
    ):
        recs[user].append(movie)
        assert position == len(recs[user])
    return recs


def test_recommends_up_to_ten_unrated_movies_per_user(spark, dataset):
    rated = _movies_by_user(dataset, "id % 5 != 0")
    recs = _collect_recommendations(spark, dataset)
    catalog = set().union(*rated.values())
    assert set(recs) <= set(rated)
    for user, movies in rated.items():
        assert (
            len(recs[user])
            == len(set(recs[user]) & (catalog - movies))
            == min(10, len(catalog - movies))
        )


def test_recommendations_beat_popularity_baseline_on_hits_and_coverage(spark, medium):
    rated = _movies_by_user(medium, "id % 5 != 0")
    held_out = _movies_by_user(medium, "id % 5 = 0")
    popular = [
        movie
        for movie, _ in Counter(
            movie for movies in rated.values() for movie in movies
        ).most_common()
    ]
    baseline = {
        user: [movie for movie in popular if movie not in movies][:10]
        for user, movies in rated.items()
    }

    def count_hits(recs):
        return sum(
            movie in held_out.get(user, ())
            for user, movies in recs.items()
            for movie in movies
        )

    def count_distinct_movies(recs):
        return len(set().union(*recs.values()))

    recommended = _collect_recommendations(spark, medium)
    assert count_hits(recommended) > 1.1 * count_hits(baseline)
    assert count_distinct_movies(recommended) > 4 * count_distinct_movies(baseline)


@pytest.mark.parametrize(
    ("query", "table", "altered"),
    [
        (
            queries.predict_scores,
            "dw_ratings",
            lambda row: (*row[:3], row[3] and 6 - row[3]),
        ),
        (
            queries.predict_cold_start_likes,
            "dw_ratings",
            lambda row: (*row[:3], row[3] and 6 - row[3]),
        ),
        (queries.recommend_movies, "dw_ratings", lambda row: (row[0], row[1], 3, 5)),
        (
            queries.predict_movie_genres,
            "dw_movies",
            lambda row: (*row[:2], "Other", row[3]),
        ),
        (queries.predict_age_groups, "dw_users", lambda row: (*row[:2], 45, row[3])),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, small, tmp_path, query, table, altered
):
    tables = {
        name: read_table_rows(small, name)
        for name in ("dw_movies", "dw_users", "dw_ratings")
    }
    tables[table] = [altered(row) if row[0] % 5 == 0 else row for row in tables[table]]
    before, after = (
        collect_rows(query(spark, dataset))
        for dataset in (small, write_dataset(tmp_path, **tables))
    )
    assert sorted((row[0], row[-1]) for row in before) == sorted(
        (row[0], row[-1]) for row in after
    )


def test_genre_profiles_have_one_dimension_per_genre_at_high_cardinality(spark):
    movies = spark.range(2000).selectExpr("id", "nullif(string(id), '0') AS genre")
    ratings = spark.range(2000).selectExpr(
        "id", "id AS user_id", "id AS movie_id", "3 AS score"
    )
    vectors = [row.features for row in build_genre_profiles(movies, ratings).collect()]
    assert sorted((vector.size, *vector.indices) for vector in vectors) == [
        (2000, index) for index in range(2000)
    ]
