from reelmart.operators.bipartite import MOVIE, USER, RatingGraph
from reelmart.plans.discovery.communities import taste_communities
from reelmart.schemas import WAREHOUSE_SCHEMAS
from tests.support import assert_same_rows, create_df


def test_initial_assignment_and_merges_skip_message_passing(spark, monkeypatch):
    recorded_sides = []
    original_carrying = RatingGraph.carrying

    def record_call(graph, values, side):
        recorded_sides.append(side)
        return original_carrying(graph, values, side)

    monkeypatch.setattr(RatingGraph, "carrying", record_call)
    ratings_df = create_df(
        spark,
        WAREHOUSE_SCHEMAS["ratings"],
        [(user, user, user % 2, 4) for user in range(4)],
    )
    expected = [("user", user, user % 2, 1, 1) for user in range(4)] + [
        ("movie", movie, movie, 2, 2) for movie in (0, 1)
    ]
    assert_same_rows(taste_communities(ratings_df), expected)
    assert recorded_sides == [USER, MOVIE, USER]
