from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from reelmart.operators import cooccurrence
from reelmart.plans.discovery import queries, similarity, sql
from reelmart.plans.models.queries import recommend_movies
from tests.by_hand import connected_components
from tests.support import (
    assert_same_rows,
    query_duckdb,
    collect_rows,
    read_table_rows,
    write_dataset,
)


def _links(dataset):
    return [
        (user, movie)
        for _, user, movie, _ in read_table_rows(dataset, "dw_ratings")
        if None not in (user, movie)
    ]


def _write_ratings_dataset(data_dir, ratings):
    return write_dataset(
        data_dir,
        dw_ratings=[(rating_id, *rating) for rating_id, rating in enumerate(ratings)],
    )


def test_rating_graph_components(spark, larger_dataset):
    edges = _links(larger_dataset)
    expected = []
    for nodes in connected_components(
        (("user", user), ("movie", movie)) for user, movie in edges
    ):
        movies = {node_id for node_type, node_id in nodes if node_type == "movie"}
        rating_count = sum(movie in movies for _, movie in edges)
        expected.append(
            (min(movies), len(nodes) - len(movies), len(movies), rating_count)
        )
    assert_same_rows(queries.rating_graph_components(spark, larger_dataset), expected)


@pytest.mark.parametrize(
    "name", ["similar_movies", "movie_score_correlation", "liked_together_rules"]
)
def test_results_are_exact_for_high_activity_users(spark, small, monkeypatch, name):
    monkeypatch.setattr(cooccurrence, "CHUNK_SIZE", 5)
    monkeypatch.setattr(similarity, "LIKES_PER_CHUNK", 3)
    monkeypatch.setattr(cooccurrence, "GIANT_WEIGHT", 0)
    monkeypatch.setattr(cooccurrence, "PRODUCTS_PER_SHARD", 100)
    monkeypatch.setattr(cooccurrence, "PRODUCTS_PER_BLOCK", 500)
    expected = query_duckdb(getattr(sql, name.upper()), small)
    assert expected
    assert_same_rows(getattr(queries, name)(spark, small), expected)


def test_avoids_pair_explosion_when_one_user_rates_entire_catalog(spark, tmp_path):
    """Enumerating all 20 billion movie pairs for this user would never finish."""
    ratings = [(0, movie, 3) for movie in range(200_000)] + [
        (1, 7, 3),
        (1, 8, 3),
        (2, 8, 3),
    ]
    similar_df = queries.similar_movies(
        spark, _write_ratings_dataset(tmp_path, ratings)
    )
    assert_same_rows(similar_df, [(7, 1, 8, 2, 2 / 3), (8, 1, 7, 2, 2 / 3)])


def test_avoids_pair_explosion_when_high_activity_users_overlap(spark, tmp_path):
    """Four users rate 50,000 movies each, so billions of movie pairs have two raters in common."""
    ratings = [
        (user, 10_000 * user + movie, 3) for user in range(4) for movie in range(50_000)
    ]
    dataset = _write_ratings_dataset(
        tmp_path, [*ratings, (9, 35_000, 3), (9, 45_000, 3)]
    )
    similar_pdf = queries.similar_movies(spark, dataset).toArrow().to_pandas()
    assert len(similar_pdf) == 10 * 60_000
    neighbors_pdf = similar_pdf[similar_pdf.movie_id == 35_000].sort_values("position")
    assert neighbors_pdf.other_movie_id.tolist() == [45_000, *range(30_000, 30_009)]
    assert neighbors_pdf.similarity.tolist() == [1.0, *[4 / 5] * 9]
    assert recommend_movies(spark, dataset).count() == 5 * 10
    assert queries.detect_rating_fraud(spark, dataset).count() == 5 + 80_000


def _expected_similar_accounts(dataset):
    movies_by_user = defaultdict(set)
    for user, movie in _links(dataset):
        movies_by_user[user].add(movie)
    for a, b in combinations(
        sorted(user for user in movies_by_user if len(movies_by_user[user]) >= 10), 2
    ):
        intersection_size = len(movies_by_user[a] & movies_by_user[b])
        union_size = len(movies_by_user[a] | movies_by_user[b])
        if 10 * intersection_size >= 7 * union_size:
            yield a, b, intersection_size, intersection_size / union_size


def test_copycat_raters(spark, larger_dataset):
    assert_same_rows(
        queries.approx_copycat_raters(spark, larger_dataset),
        _expected_similar_accounts(larger_dataset),
    )


@pytest.fixture
def imitators(tmp_path):
    """Write synthetic accounts: duplicates, variants near the Jaccard threshold, and one that rated every movie."""
    rng = Random(0)
    movie_sets = (
        [range(12)] * 30
        + [rng.sample(range(16), rng.randint(9, 15)) for _ in range(450)]
        + [range(900)]
    )
    return _write_ratings_dataset(
        tmp_path,
        [
            (user, movie, None)
            for user, movies in enumerate(movie_sets)
            for movie in movies
        ],
    )


def test_copycat_detection_is_exact_with_many_similar_accounts(
    spark, as_if_large, imitators
):
    assert_same_rows(
        queries.approx_copycat_raters(spark, imitators),
        _expected_similar_accounts(imitators),
    )


def _modularity(edges, community_by_node):
    internal_edge_count = sum(
        community_by_node["user", user] == community_by_node["movie", movie]
        for user, movie in edges
    )
    user_degree_sums = Counter(community_by_node["user", user] for user, _ in edges)
    movie_degree_sums = Counter(community_by_node["movie", movie] for _, movie in edges)
    return (
        internal_edge_count / len(edges)
        - sum(
            user_degree_sums[label] * movie_degree_sums[label]
            for label in user_degree_sums
        )
        / len(edges) ** 2
    )


def test_each_connected_node_has_one_community_and_correct_degrees(spark, dataset):
    rows = collect_rows(queries.taste_communities(spark, dataset))
    community_by_node = {
        (node_type, node_id): label for node_type, node_id, label, *_ in rows
    }
    degrees, internal_degrees = Counter(), Counter()
    for user, movie in set(_links(dataset)):
        for node in (("user", user), ("movie", movie)):
            degrees[node] += 1
            internal_degrees[node] += (
                community_by_node["user", user] == community_by_node["movie", movie]
            )
    assert_same_rows(
        rows,
        [
            (*node, community_by_node[node], degrees[node], internal_degrees[node])
            for node in degrees
        ],
    )


def test_communities_have_high_modularity(spark, medium):
    community_by_node = {
        (node_type, node_id): label
        for node_type, node_id, label, *_ in collect_rows(
            queries.taste_communities(spark, medium)
        )
    }
    assert _modularity(set(_links(medium)), community_by_node) > 0.3


def test_recovers_planted_communities_despite_movie_rated_by_all_users(spark, tmp_path):
    rng = Random(0)
    ratings = [
        (user, user % 3 * 100 + movie, 4)
        for user in range(150)
        for movie in rng.sample(range(20), 8)
    ]
    dataset = _write_ratings_dataset(
        tmp_path, ratings + [(user, 999, 5) for user in range(150)]
    )
    user_communities = collect_rows(
        queries.taste_communities(spark, dataset)
        .where("kind = 'user'")
        .select("id", "community")
    )
    assert sorted(user_communities) == [(user, user % 3 * 100) for user in range(150)]


def test_flags_injected_fraud_but_not_legitimate_users(spark, tmp_path):
    """The ballot-stuffing account, collusion ring and copycat account are synthetic."""
    rng = Random(0)
    legitimate_ratings = [
        (user, movie, 2) for user in range(300) for movie in rng.sample(range(200), 12)
    ]
    repeated_ratings = [(1000, 7, 5)] * 200
    collusion_ratings = [
        (user, movie, 5)
        for user in range(2000, 2006)
        for movie in (900, 901, 902, 903, user % 200)
    ]
    copied_ratings = [
        (3000, movie, score) for user, movie, score in legitimate_ratings if user == 5
    ]
    scores_df = queries.detect_rating_fraud(
        spark,
        _write_ratings_dataset(
            tmp_path,
            legitimate_ratings + repeated_ratings + collusion_ratings + copied_ratings,
        ),
    )
    expected_flagged = [("user", user) for user in (5, 1000, *range(2000, 2006), 3000)]
    expected_flagged += [("movie", movie) for movie in (7, 900, 901, 902, 903)]
    assert_same_rows(
        scores_df.where("suspicious").select("kind", "id"), expected_flagged
    )
    targeted_movie = scores_df.where("kind = 'movie' AND id = 7").first()
    assert targeted_movie.avg_score > 4.5 and targeted_movie.trusted_score == 2


def test_detects_injected_fraud_with_high_precision_and_recall(spark, medium, tmp_path):
    """Inject synthetic ballot stuffing, collusion rings and copycats. Accounts flagged in the baseline are excluded."""
    rng = Random(1)
    baseline_ratings = [row[1:] for row in read_table_rows(medium, "dw_ratings")]
    baseline_flagged = set(
        collect_rows(
            queries.detect_rating_fraud(spark, medium)
            .where("suspicious")
            .select("kind", "id")
        )
    )
    movies = sorted({movie for _, movie in _links(medium)})
    user_degrees = Counter(user for user, _ in set(_links(medium)))
    copied_users = rng.sample(
        sorted(user for user in user_degrees if user_degrees[user] >= 20), 8
    )
    injected_ratings = [
        (10**6 + n, movie, 5)
        for n, movie in enumerate(rng.sample(movies, 8))
        for _ in range(12 + 9 * n)
    ]
    for ring_id, ring_size in enumerate((6, 9, 15)):
        for user in range(
            2 * 10**6 + 100 * ring_id, 2 * 10**6 + 100 * ring_id + ring_size
        ):
            injected_ratings += [
                (user, 10**6 + 10 * ring_id + movie, 5) for movie in range(7)
            ] + [(user, rng.choice(movies), 2)]
    injected_ratings += [
        (3 * 10**6 + user, *rest)
        for user, *rest in baseline_ratings
        if user in copied_users and rng.random() < 0.9
    ]
    scores_df = queries.detect_rating_fraud(
        spark, _write_ratings_dataset(tmp_path, baseline_ratings + injected_ratings)
    )
    flagged = (
        set(
            collect_rows(
                scores_df.where("suspicious AND kind = 'user'").select("kind", "id")
            )
        )
        - baseline_flagged
    )
    expected_flagged = {
        ("user", user)
        for user in [*copied_users, *(user for user, _, _ in injected_ratings)]
    } - baseline_flagged
    assert len(flagged & expected_flagged) >= 0.95 * len(expected_flagged) and len(
        flagged & expected_flagged
    ) >= 0.95 * len(flagged)
    assert len(baseline_flagged) < 0.05 * (len(user_degrees) + len(movies))


def test_fraud_scores_cover_all_connected_users_and_movies(spark, dataset):
    scores_df = queries.detect_rating_fraud(spark, dataset)
    nodes = {
        node
        for user, movie in _links(dataset)
        for node in (("user", user), ("movie", movie))
    }
    assert_same_rows(
        scores_df.where("risk BETWEEN 0 AND 1").select("kind", "id"), nodes
    )
