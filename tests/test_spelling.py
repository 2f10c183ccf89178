"""Test the spelling checks against a brute-force pairwise comparison."""

from collections import Counter, defaultdict
from itertools import combinations

from reelmart.plans.quality import queries
from tests.by_hand import connected_components, fold, rounded_mean, within_one_edit
from tests.support import assert_same_rows, read_table_rows


def _expected_suggestions(dataset):
    counts = Counter(
        country
        for *_, country in read_table_rows(dataset, "dw_users")
        if country is not None
    )
    normalized = {country: fold(country) for country in counts}
    for country, count in counts.items():
        candidates = [
            other
            for other in counts
            if within_one_edit(normalized[country], normalized[other])
        ]
        suggested = min(
            candidates, key=lambda candidate: (-counts[candidate], candidate)
        )
        yield country, count, suggested, counts[suggested]


def _expected_clusters(dataset):
    movies = [
        (movie_id, fold(title), year or 0)
        for movie_id, title, _, year in read_table_rows(dataset, "dw_movies")
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left_title, left_year), (
            right_id,
            right_title,
            right_year,
        ) in combinations(movies, 2)
        if left_year == right_year > 0
        and left_title
        and right_title
        and within_one_edit(left_title, right_title)
    ]
    clusters = connected_components(
        edges + [(movie_id, movie_id) for movie_id, *_ in movies]
    )
    return [
        (movie_id, min(cluster), len(cluster))
        for cluster in clusters
        for movie_id in cluster
    ]


def test_country_spelling_variants(spark, larger_dataset):
    assert_same_rows(
        queries.country_spelling_variants(spark, larger_dataset),
        _expected_suggestions(larger_dataset),
    )


def test_duplicate_movie_clusters(spark, larger_dataset):
    assert_same_rows(
        queries.duplicate_movie_clusters(spark, larger_dataset),
        _expected_clusters(larger_dataset),
    )


def _expected_rating_stats(dataset, key_index, id_to_group):
    """Return (avg_score, total_ratings) per group, mapping the user or movie ID at ``key_index`` to its group."""
    scores = defaultdict(list)
    for rating in read_table_rows(dataset, "dw_ratings"):
        if rating[key_index] in id_to_group:
            scores[id_to_group[rating[key_index]]].append(rating[3])
    return {
        group: (rounded_mean(values), len(values)) for group, values in scores.items()
    }


def test_avg_rating_by_unified_country(spark, larger_dataset):
    canonical_names = {
        country: suggested
        for country, _, suggested, _ in _expected_suggestions(larger_dataset)
    }
    country_by_user = {
        user_id: country
        for user_id, _, _, country in read_table_rows(larger_dataset, "dw_users")
    }
    variant_counts = Counter(
        map(
            canonical_names.get,
            _expected_rating_stats(larger_dataset, 1, country_by_user),
        )
    )
    stats = _expected_rating_stats(
        larger_dataset,
        1,
        {
            user_id: canonical_names.get(country)
            for user_id, country in country_by_user.items()
        },
    )
    expected = [
        (country, variant_counts[country], *stats[country]) for country in stats
    ]
    assert_same_rows(
        queries.avg_rating_by_unified_country(spark, larger_dataset), expected
    )


def test_merged_movie_scores(spark, larger_dataset):
    titles = {
        movie_id: title
        for movie_id, title, *_ in read_table_rows(larger_dataset, "dw_movies")
    }
    cluster_by_movie = {
        movie_id: (canonical_id, titles[canonical_id], size)
        for movie_id, canonical_id, size in _expected_clusters(larger_dataset)
    }
    expected = [
        (*cluster, *stats)
        for cluster, stats in _expected_rating_stats(
            larger_dataset, 2, cluster_by_movie
        ).items()
    ]
    assert_same_rows(queries.merged_movie_scores(spark, larger_dataset), expected)
