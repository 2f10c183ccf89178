"""Movie similarity by audience overlap, score correlation and association rules.

All users are included, regardless of how many movies they rated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    get,
    pmod,
    sort_array,
    sqrt,
    try_divide,
)

from reelmart.functions.ratings import MIN_LIKED_SCORE
from reelmart.operators.cooccurrence import find_top_similar_items, shared_groups
from reelmart.operators.joins import lookup_join, lookup_join_pairs
from reelmart.operators.sizing import choose_partition_count
from reelmart.operators.star import get_user_movie_pairs, get_latest_votes
from reelmart.sources.scratch import materialize, with_row_keys

SIMILAR_MOVIES = 10
MIN_COMMON_RATERS = 2
MIN_COMMON_VOTERS = 20
# Minimum support: a frequent itemset is liked by at least MIN_FANS users and at least one in ONE_FAN_IN users.
MIN_FANS = 10
ONE_FAN_IN = 1000
LIKES_PER_CHUNK = 256


def similar_movies(ratings: DataFrame, count: int = SIMILAR_MOVIES) -> DataFrame:
    """Return each movie's `count` most similar movies by the Jaccard similarity of their audiences."""

    def jaccard(overlap, size_a, size_b):
        return overlap / (size_a + size_b - overlap)

    pairs = materialize(get_user_movie_pairs(ratings))
    top_matches = find_top_similar_items(
        pairs, "user_id", "movie_id", jaccard, MIN_COMMON_RATERS, count
    )
    return top_matches.toDF(
        "movie_id", "position", "other_movie_id", "common_raters", "similarity"
    )


def movie_score_correlation(
    ratings: DataFrame, at_least: int = MIN_COMMON_VOTERS
) -> DataFrame:
    """Compute the Pearson correlation of each movie pair's scores over the users who rated both."""

    def scaled_covariance(x: str, y: str) -> Column:
        """Compute the scaled covariance in integer arithmetic, so that a zero covariance or variance is exactly 0."""
        sum_xy, sum_x, sum_y = (
            col(f"sum_{suffix}").cast("decimal(38,0)") for suffix in (x + y, x, y)
        )
        return (col("common") * sum_xy - sum_x * sum_y).cast("double")

    denominator = sqrt(scaled_covariance("a", "a") * scaled_covariance("b", "b"))
    pair_stats = shared_groups(
        materialize(get_latest_votes(ratings)),
        "user_id",
        "movie_id",
        at_least,
        value="score",
    )
    return pair_stats.select(
        col("a").alias("movie_a"),
        col("b").alias("movie_b"),
        col("common").alias("common_raters"),
        try_divide(scaled_covariance("a", "b"), denominator).alias("correlation"),
    )


def _find_frequent_triples(
    likes: DataFrame, pairs: DataFrame, min_support: int
) -> DataFrame:
    """Return frequent triples as (a, b, c, fans), combining frequent pairs with the same first movie as in Apriori.

    Pairs are directed from the less liked to the more liked movie to keep the adjacency lists short. List
    length is bounded by the number of frequent movies: at most `ONE_FAN_IN` times the mean likes per user.
    Each user's likes are intersected with the lists in chunks, so no task holds all likes of a very active user.
    """
    by_support = expr("IF((fans_a, a) < (fans_b, b), array(a, b), array(b, a))")
    directed_pairs = with_row_keys(
        pairs.select(by_support[0].alias("movie_id"), by_support[1].alias("follower")),
        "pair",
    )
    adjacency_lists = materialize(
        directed_pairs.groupBy("movie_id").agg(
            collect_list("follower").alias("followers")
        )
    )
    paired_movies = directed_pairs.select(
        explode(array("movie_id", "follower")).alias("movie_id")
    ).distinct()
    candidate_likes = lookup_join(
        likes, paired_movies, "movie_id", "left_semi", spread_by="user_id"
    )
    basket_sizes = candidate_likes.groupBy("user_id").count().filter("count > 2")
    candidate_likes = lookup_join(
        candidate_likes, basket_sizes, "user_id", spread_by="movie_id", keys_like=likes
    )
    candidate_likes = with_row_keys(
        candidate_likes.withColumn("chunks", ceil(col("count") / LIKES_PER_CHUNK)),
        "like",
    )

    chunk = pmod(F.hash("movie_id"), "chunks").alias("chunk")
    baskets = candidate_likes.groupBy("user_id", chunk).agg(
        collect_list("movie_id").alias("basket")
    )
    replicated_likes = candidate_likes.selectExpr(
        "user_id", "explode(sequence(0, chunks - 1)) AS chunk", "movie_id", "like"
    )
    with_baskets = replicated_likes.repartition(
        choose_partition_count(candidate_likes), "user_id", "chunk"
    ).join(baskets, ["user_id", "chunk"])
    with_adjacency = lookup_join(
        with_baskets,
        adjacency_lists,
        "movie_id",
        spread_by="like",
        keys_like=candidate_likes,
    )
    liked_pairs = with_adjacency.selectExpr(
        "like", "movie_id", "explode(array_intersect(followers, basket)) AS follower"
    )
    liked_pairs = lookup_join(
        liked_pairs, directed_pairs, ["movie_id", "follower"], spread_by="like"
    ).select("like", "pair")
    cooccurrences = materialize(
        shared_groups(materialize(liked_pairs), "like", "pair", min_support)
    )
    triples = lookup_join_pairs(cooccurrences, directed_pairs, "pair")
    return triples.select("movie_id_a", "follower_a", "follower_b", "common").toDF(
        "a", "b", "c", "fans"
    )


def liked_together_rules(ratings: DataFrame, min_support: int = MIN_FANS) -> DataFrame:
    """Mine association rules from all frequent itemsets of two or three liked movies."""
    likes = materialize(
        get_user_movie_pairs(ratings.filter(col("score") >= MIN_LIKED_SCORE))
    )
    user_count = likes.select("user_id").distinct().count()
    min_support = max(min_support, -(-user_count // ONE_FAN_IN))
    frequent_movies = materialize(
        likes.groupBy("movie_id")
        .agg(F.count("*").alias("fans"))
        .filter(col("fans") >= min_support)
    )
    pairs = materialize(
        shared_groups(likes, "user_id", "movie_id", min_support).withColumnRenamed(
            "common", "fans"
        )
    )
    triples = _find_frequent_triples(
        likes, lookup_join_pairs(pairs, frequent_movies, "movie_id"), min_support
    )

    def to_itemsets(df: DataFrame, *item_cols: str) -> DataFrame:
        return df.select(sort_array(array(*item_cols)).alias("movies"), "fans")

    rules = to_itemsets(pairs, "a", "b").union(to_itemsets(triples, "a", "b", "c"))
    rules = rules.withColumn("then_movie", explode("movies"))
    rules = materialize(
        rules.withColumn("condition", array_except("movies", array("then_movie")))
    )
    antecedents = (
        to_itemsets(frequent_movies, "movie_id")
        .union(to_itemsets(pairs, "a", "b"))
        .toDF("condition", "condition_fans")
    )
    with_support = lookup_join(rules, antecedents, "condition", spread_by="then_movie")
    consequents = frequent_movies.toDF("then_movie", "then_fans")
    with_support = lookup_join(
        with_support, consequents, "then_movie", spread_by="movies", keys_like=rules
    )
    confidence = col("fans") / col("condition_fans")
    return with_support.select(
        get("condition", 0).alias("if_movie_1"),
        get("condition", 1).alias("if_movie_2"),
        "then_movie",
        "fans",
        confidence.alias("confidence"),
        (confidence * user_count / col("then_fans")).alias("lift"),
    )
