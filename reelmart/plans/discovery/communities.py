"""Connected components and community detection on the rating graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least, struct

from reelmart.functions.ratings import or_zero, sum_columns
from reelmart.operators.bipartite import MOVIE, OPPOSITE_SIDE, USER, RatingGraph
from reelmart.operators.components import connected_components
from reelmart.operators.frames import labelled, union_by_name
from reelmart.operators.joins import lookup_join, lookup_join_pairs
from reelmart.operators.star import get_user_movie_pairs, drop_null_foreign_keys
from reelmart.sources.scratch import materialize

# Stop iterating once merges gain less modularity than this. Every earlier iteration reduces the community count.
MIN_MODULARITY_GAIN = 0.005


def find_movie_components(pairs: DataFrame) -> DataFrame:
    """Return (movie_id, component, user_count, ratings) from rows of (user_id, movie_id, total_ratings).

    Each user is first contracted into their lowest-ID movie and counted there, which leaves a much smaller
    movie-only graph.
    """
    anchor_movies = materialize(pairs.groupBy(USER).agg(F.min(MOVIE).alias("home")))
    edges = (
        lookup_join(pairs, anchor_movies, USER, spread_by=MOVIE)
        .groupBy("home", MOVIE)
        .agg(*sum_columns("total_ratings"))
    )
    edges = materialize(edges)
    rating_counts = edges.groupBy(MOVIE).agg(F.sum("total_ratings").alias("ratings"))
    user_counts = anchor_movies.groupBy(col("home").alias(MOVIE)).agg(
        count("*").alias("user_count")
    )
    components = connected_components(edges.select("home", MOVIE)).withColumnRenamed(
        "node", MOVIE
    )
    return components.join(user_counts, MOVIE, "left").join(rating_counts, MOVIE)


def rating_graph_components(ratings: DataFrame) -> DataFrame:
    """Return user, movie and rating counts for each connected component, identified by its lowest movie ID."""
    pairs = materialize(
        drop_null_foreign_keys(ratings)
        .groupBy(USER, MOVIE)
        .agg(count("*").alias("total_ratings"))
    )
    size_aggs = [
        *sum_columns("user_count"),
        count("*").alias("movie_count"),
        *sum_columns("ratings"),
    ]
    components = find_movie_components(pairs).groupBy(col("component").alias("label"))
    return components.agg(F.min(MOVIE).alias("component"), *size_aggs).drop("label")


def _compute_community_volumes(nodes: DataFrame, output_col: str) -> DataFrame:
    return nodes.groupBy("community").agg(F.sum("links").alias(output_col))


def _find_candidate_communities(
    graph: RatingGraph, neighbours: DataFrame, side: str
) -> DataFrame:
    """Count the edges (`inside_links`) from each node opposite `side` to each of its neighbouring communities."""
    node_col = OPPOSITE_SIDE[side]
    edges = graph.carrying(neighbours.select(side, "community"), side)
    parts = graph.gathered(
        edges.select(node_col, col(f"{node_col}_links").alias("links"), "community"),
        node_col,
    )
    return union_by_name(
        part.groupBy(*part.columns).agg(count("*").alias("inside_links"))
        for part in parts
    )


def _select_best_candidates(
    candidates: DataFrame, node_col: str, edge_count: int
) -> DataFrame:
    """Assign each node to the community where its edge count most exceeds the count expected by chance."""
    excess_edges = col("inside_links") - col("links") * (col("volume") / edge_count)
    best = F.min(struct(-excess_edges, "community", "inside_links")).alias("best")
    assignments = candidates.groupBy(node_col, "links").agg(best)
    return materialize(
        assignments.select(node_col, "links", "best.community", "best.inside_links")
    )


def _choose_communities(
    candidates: DataFrame, neighbours: DataFrame, node_col: str, edge_count: int
) -> DataFrame:
    volumes = materialize(_compute_community_volumes(neighbours, "volume"))
    return _select_best_candidates(
        lookup_join(
            candidates, volumes, "community", spread_by=node_col, keys_like=neighbours
        ),
        node_col,
        edge_count,
    )


def _choose_singleton_communities(edges: DataFrame, edge_count: int) -> DataFrame:
    """Assign users to single-movie communities. Each edge is one candidate and already carries its volume."""
    candidate_exprs = [
        f"{MOVIE} AS community",
        f"{MOVIE}_links AS volume",
        "1L AS inside_links",
    ]
    return _select_best_candidates(
        edges.selectExpr(USER, f"{USER}_links AS links", *candidate_exprs),
        USER,
        edge_count,
    )


def _find_best_merges(
    candidates: DataFrame, users: DataFrame, movies: DataFrame, edge_count: int
) -> DataFrame:
    """Find each community's merge target: the larger community with the highest positive modularity gain, if any."""
    movie_communities = movies.selectExpr(MOVIE, "community AS own").hint(
        "shuffle_hash"
    )
    community_edges = candidates.selectExpr(
        MOVIE, "community", "inside_links AS count"
    ).join(movie_communities, MOVIE)
    inter_community_edges = community_edges.filter("community != own").groupBy(
        least("community", "own").alias("a"), greatest("community", "own").alias("b")
    )
    volumes = union_by_name(
        [
            _compute_community_volumes(users, "users"),
            _compute_community_volumes(movies, "movies"),
        ]
    ).fillna(0)
    volumes = materialize(
        volumes.groupBy("community").agg(*sum_columns("users", "movies"))
    )
    pairs = lookup_join_pairs(
        materialize(inter_community_edges.agg(*sum_columns("count"))),
        volumes,
        "community",
    )
    expected_edges = (
        expr("DOUBLE(users_a) * movies_b + DOUBLE(users_b) * movies_a") / edge_count
    )
    by_volume = expr(
        "IF((users_a + movies_a, a) < (users_b + movies_b, b), array(a, b), array(b, a))"
    )
    gain = ((col("count") - expected_edges) / edge_count).alias("gain")
    candidates = pairs.select(
        by_volume[0].alias("community"),
        struct(gain, by_volume[1].alias("target")).alias("merge"),
    )
    best_merges = (
        candidates.filter("merge.gain > 0")
        .groupBy("community")
        .agg(F.max("merge").alias("merge"))
    )
    return materialize(best_merges.select("community", "merge.*"))


def _with_degrees(pairs: DataFrame) -> DataFrame:
    """Add movie and user degrees to each edge. Users are joined last so that each user's edges stay co-located."""
    edges = pairs
    for side in (MOVIE, USER):
        degrees = materialize(
            pairs.groupBy(side).agg(count("*").alias(f"{side}_links"))
        )
        edges = lookup_join(
            edges, degrees, side, spread_by=OPPOSITE_SIDE[side], keys_like=pairs
        )
    return edges


def taste_communities(ratings: DataFrame) -> DataFrame:
    """Return each user and movie with its community, degree (`links`) and intra-community edge count.

    Optimizes Barber's bipartite modularity following LPAb+ (Liu and Murata, 2010). Each movie starts as a
    singleton community, label propagation alternates between users and movies, and communities merge when
    that increases modularity. Edge counts are compared with those expected by chance, so a very popular
    movie does not collapse the graph into one community. Communities are identified by their lowest movie ID.
    """
    with RatingGraph(
        _with_degrees(materialize(get_user_movie_pairs(ratings)))
    ) as graph:
        edge_count = max(1, graph.edges.count())
        users = _choose_singleton_communities(graph.edges, edge_count)
        while True:
            candidates = materialize(_find_candidate_communities(graph, users, USER))
            movies = _choose_communities(candidates, users, MOVIE, edge_count)
            merges = _find_best_merges(candidates, users, movies, edge_count)
            merged = lookup_join(movies, merges, "community", "left", spread_by=MOVIE)
            movies = materialize(
                merged.select(
                    MOVIE, "links", coalesce("target", "community").alias("community")
                )
            )
            users = _choose_communities(
                _find_candidate_communities(graph, movies, MOVIE),
                movies,
                USER,
                edge_count,
            )
            if (merges.agg(F.sum("gain")).first()[0] or 0) < MIN_MODULARITY_GAIN:
                break
        community_edge_counts = _find_candidate_communities(graph, users, USER).drop(
            "links"
        )
        movies = materialize(
            movies.join(community_edge_counts, [MOVIE, "community"], "left")
        )
    nodes_by_kind = {
        "user": users.withColumnRenamed(USER, "id"),
        "movie": movies.withColumnRenamed(MOVIE, "id"),
    }
    community_ids = movies.groupBy("community").agg(F.min(MOVIE).alias("name"))
    assignments = lookup_join(
        labelled("kind", nodes_by_kind), community_ids, "community", spread_by="id"
    )
    return assignments.select(
        "kind", "id", col("name").alias("community"), "links", or_zero("inside_links")
    )
