"""Set similarity join to find accounts that rated nearly the same movies.

Identical movie sets are deduplicated first, so any number of exact duplicates costs one comparison. Two
sets that meet the Jaccard threshold must share two of their rarest movies (the prefix filter of Chaudhuri,
Ganti and Kaushik, ICDE 2006), which yields few candidates and no false negatives. Each candidate is then
verified against the full sets, so the result is exact at any scale.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    row_number,
    xxhash64,
)

from reelmart.operators.cooccurrence import shared_groups
from reelmart.operators.frames import union_by_name
from reelmart.operators.joins import lookup_join, lookup_join_pairs
from reelmart.operators.ordering import with_global_position
from reelmart.operators.sizing import (
    choose_bounded_partition_count,
    choose_partition_count,
)
from reelmart.operators.star import get_user_movie_pairs
from reelmart.sources.scratch import materialize

MIN_MOVIES = 10
MIN_SIMILARITY = Fraction(7, 10)
# Sets larger than this are sorted across multiple tasks. The result is the same either way.
MAX_SET_IN_A_TASK = 65_536


def _meets_similarity_threshold(common: Column, union_size: Column) -> Column:
    return common * MIN_SIMILARITY.denominator >= union_size * MIN_SIMILARITY.numerator


def group_identical_sets(pairs: DataFrame) -> DataFrame:
    """Group accounts with identical movie sets, returning (user_id, size, original, copies).

    `original` is the lowest user ID in the group, and `copies` is the number of accounts in it.
    """
    fingerprint = [
        bit_xor(xxhash64(lit(seed), "movie_id")).alias(f"hash_{seed}")
        for seed in (1, 2)
    ]
    sets = pairs.groupBy("user_id").agg(count("*").alias("size"), *fingerprint)
    sets = materialize(sets.filter(col("size") >= MIN_MOVIES))
    dedup_keys = sets.drop("user_id").columns
    representatives = sets.groupBy(*dedup_keys).agg(
        F.min("user_id").alias("original"), count("*").alias("copies")
    )
    matched = lookup_join(sets, representatives, dedup_keys, spread_by="user_id")
    return materialize(matched.select("user_id", "size", "original", "copies"))


def _apply_size_filter(sizes: DataFrame) -> DataFrame:
    """Drop sets with no other set in the same or an adjacent size bucket, e.g. an account that rated everything."""
    size_bucket = floor(log2("size"))
    counts = dict(sizes.groupBy(size_bucket).count().collect())
    candidate_buckets = [
        bucket
        for bucket in counts
        if sum(counts.get(bucket + offset, 0) for offset in (-1, 0, 1)) > 1
    ]
    return sizes.filter(size_bucket.isin(candidate_buckets))


def _rank_across_partitions(members: DataFrame) -> DataFrame:
    ordered = with_global_position(members, "user_id", "popularity", "movie_id")
    user_offsets = ordered.groupBy("user_id").agg(F.min("position").alias("start"))
    with_offsets = lookup_join(ordered, user_offsets, "user_id", spread_by="movie_id")
    return with_offsets.select(
        *members.columns, (col("position") - col("start") + 1).alias("rank")
    )


def _select_prefix_movies(members: DataFrame) -> DataFrame:
    """Select each set's rarest movies as its prefix, taking two more than a similar set could be missing."""
    popularity = materialize(
        members.groupBy("movie_id").agg(count("*").alias("popularity"))
    )
    with_popularity = lookup_join(members, popularity, "movie_id", spread_by="user_id")
    is_large = col("size") > MAX_SET_IN_A_TASK
    repartitioned = with_popularity.filter(~is_large).repartition(
        choose_bounded_partition_count(members), "user_id"
    )
    rarity_window = Window.partitionBy("user_id").orderBy("popularity", "movie_id")
    ranked = repartitioned.withColumn("rank", row_number().over(rarity_window))
    if not members.filter(is_large).isEmpty():
        ranked = union_by_name(
            [ranked, _rank_across_partitions(with_popularity.filter(is_large))]
        )
    in_prefix = _meets_similarity_threshold(col("size") - col("rank") + 2, col("size"))
    return ranked.filter(in_prefix).select("user_id", "movie_id")


def find_similar_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return (a, b, common_movies, similarity) for pairs of similar but non-identical movie sets.

    `sets` is the output of `group_identical_sets`. Only each group's representative (`original`) is compared.
    """
    sizes = _apply_size_filter(
        sets.filter("user_id = original").select("user_id", "size")
    )
    members = materialize(
        lookup_join(
            pairs.select("user_id", "movie_id"), sizes, "user_id", spread_by="movie_id"
        )
    )
    prefixes = materialize(_select_prefix_movies(members))
    prefix_matches = materialize(
        shared_groups(prefixes, "movie_id", "user_id", at_least=2).drop("common")
    )
    has_similar_size = _meets_similarity_threshold(
        least("size_a", "size_b"), greatest("size_a", "size_b")
    )
    candidates = materialize(
        lookup_join_pairs(prefix_matches, sizes, "user_id").filter(has_similar_size)
    )
    overlap_counts = (
        lookup_join(
            members.selectExpr("user_id AS a", "movie_id"),
            candidates,
            "a",
            spread_by="movie_id",
        )
        .join(
            members.selectExpr("user_id AS b", "movie_id"),
            ["b", "movie_id"],
            "left_semi",
        )
        .groupBy("a", "b", "size_a", "size_b")
        .agg(count("*").alias("common_movies"))
    )
    union_size = col("size_a") + col("size_b") - col("common_movies")
    verified = overlap_counts.filter(
        _meets_similarity_threshold(col("common_movies"), union_size)
    )
    return materialize(
        verified.select(
            "a",
            "b",
            "common_movies",
            (col("common_movies") / union_size).alias("similarity"),
        )
    )


def find_copycat_raters(ratings: DataFrame) -> DataFrame:
    """Return all pairs of similar accounts. Deduplicated accounts are expanded again only for the output."""
    pairs = materialize(get_user_movie_pairs(ratings))
    sets = group_identical_sets(pairs)
    exact_matches = sets.filter("user_id = original AND copies > 1").select(
        "original", "original", "size", lit(1.0)
    )
    matches = find_similar_sets(pairs, sets).union(exact_matches)
    left_expanded = lookup_join(
        sets.selectExpr("original AS a", "user_id AS one"),
        matches,
        "a",
        spread_by="one",
    )
    left_expanded = left_expanded.repartition(choose_partition_count(pairs), "one")
    account_pairs = lookup_join(
        left_expanded,
        sets.selectExpr("original AS b", "user_id AS other"),
        "b",
        spread_by="one",
    )
    return account_pairs.filter("a != b OR one < other").selectExpr(
        "least(one, other) AS user_a",
        "greatest(one, other) AS user_b",
        "common_movies",
        "similarity",
    )
