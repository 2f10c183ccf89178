"""Item-based nearest-neighbour recommendations, with popular movies as a fallback."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    desc_nulls_last,
    expr,
    get,
    posexplode,
    sort_array,
    struct,
)

from reelmart.operators.cooccurrence import find_top_similar_items
from reelmart.operators.frames import union_by_name
from reelmart.operators.groups import top_n_per_group
from reelmart.operators.joins import HotKeys, lookup_join
from reelmart.operators.ordering import with_global_position
from reelmart.operators.sizing import choose_bounded_partition_count
from reelmart.operators.star import get_user_movie_pairs
from reelmart.plans.discovery.similarity import MIN_COMMON_RATERS
from reelmart.sources.scratch import materialize

LIST_LENGTH = 10
NEIGHBOURS = 10
# Asymmetric cosine (Aiolli, RecSys 2013): 1 is the plain share of common raters, 0.5 favours niche titles.
ASYMMETRY = 0.75
# Added to a movie's rater count to shrink similarities that are based on few raters.
SHRINKAGE = 5

_RANKS_PER_BLOCK = 4096


def _with_nearest_neighbours(pairs: DataFrame, count: int) -> DataFrame:
    """Join each user-movie pair to the movie's nearest `neighbours`, if any, and their similarities (`affinities`)."""

    def asymmetric_cosine(common_raters, rater_count, other_rater_count):
        return common_raters / (
            (rater_count + SHRINKAGE) ** ASYMMETRY
            * other_rater_count ** (1 - ASYMMETRY)
        )

    similar_movies = find_top_similar_items(
        pairs, "user_id", "movie_id", asymmetric_cosine, MIN_COMMON_RATERS, count
    )
    # Scale to integer millionths, so that sums and therefore ties do not depend on the order of addition.
    affinity = ceil(col("closeness") * 1e6).cast("int").alias("affinity")
    neighbours = collect_list(struct(col("b").alias("movie_id"), affinity)).alias(
        "neighbours"
    )
    model = similar_movies.groupBy(col("a").alias("movie_id")).agg(neighbours)
    model = model.selectExpr(
        "movie_id",
        "neighbours.affinity AS affinities",
        "neighbours.movie_id AS neighbours",
    )
    return lookup_join(
        pairs, materialize(model), "movie_id", "left", spread_by="user_id"
    )


def _popular_candidates(pairs: DataFrame, length: int) -> DataFrame:
    """Return enough of the most-rated movies per user to include `length` that the user has not rated.

    Each row holds one movie and its popularity `rank`, with the next-ranked movies packed into `neighbours`.
    """
    popular = with_global_position(
        pairs.groupBy("movie_id").count(), desc("count"), "movie_id"
    )
    rank_limits = materialize(
        pairs.groupBy("user_id").agg((F.count("*") + length).alias("depth"))
    )
    top_movies = popular.filter(
        col("position") <= (rank_limits.agg(F.max("depth")).first()[0] or 0)
    )
    by_block = top_movies.groupBy(
        expr(f"position - (position - 1) % {_RANKS_PER_BLOCK} AS rank")
    )
    blocks = by_block.agg(
        sort_array(collect_list(struct("position", "movie_id")))["movie_id"].alias(
            "movies"
        )
    )
    user_blocks = rank_limits.selectExpr(
        "*", f"explode(sequence(1, depth, {_RANKS_PER_BLOCK})) AS rank"
    )
    candidates = lookup_join(
        user_blocks, materialize(blocks), "rank", spread_by="user_id"
    )
    neighbours_expr = (
        f"slice(movies, 2, int(least(depth - rank, {_RANKS_PER_BLOCK}))) AS neighbours"
    )
    return candidates.selectExpr(
        "user_id", "rank", "movies[0] AS movie_id", neighbours_expr
    )


def _select_top_candidates(candidate_lists: DataFrame, length: int) -> DataFrame:
    """Return each user's top `length` unrated candidates, ordered by total affinity and then popularity `rank`."""
    movies = concat(array("movie_id"), coalesce("neighbours", array()))
    candidates = candidate_lists.select(
        "user_id", "rank", "affinities", posexplode(movies).alias("place", "movie_id")
    )
    scored = candidates.groupBy("user_id", "movie_id").agg(
        F.sum(get("affinities", col("place") - 1)).alias("affinity"),
        F.min(col("rank") + col("place")).alias("rank"),
        F.max(expr("place = 0 AND rank IS NULL")).alias("rated"),
    )
    sort_order = [desc_nulls_last("affinity"), asc_nulls_last("rank"), "movie_id"]
    top_candidates = top_n_per_group(
        scored.filter("NOT rated"), ["user_id"], sort_order, length
    )
    return top_candidates.select("user_id", "position", "movie_id")


def recommend_movies(
    ratings: DataFrame, length: int = LIST_LENGTH, num_neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Return a ranked list of movies for every user, excluding those they have already rated.

    This is an item-based k-nearest-neighbour model (Deshpande and Karypis, 2004) with k = `num_neighbours`. The
    exact k nearest neighbours of each rated movie are scored, and a larger k favours popular titles over niche ones.
    A user's candidate count scales with their number of ratings, not with the size of the catalog.
    """
    pairs = materialize(get_user_movie_pairs(ratings))
    candidate_lists = union_by_name(
        [
            _with_nearest_neighbours(pairs, num_neighbours),
            _popular_candidates(pairs, length),
        ]
    )
    # Repartition by user before exploding the candidate arrays. Hot users are spread across tasks to avoid skew.
    num_partitions = choose_bounded_partition_count(
        pairs, weight=(num_neighbours + 2) / 3
    )
    splits = HotKeys.of(pairs, ["user_id"], num_partitions).gather(
        candidate_lists, "user_id", num_partitions
    )
    return union_by_name(_select_top_candidates(split, length) for split in splits)
