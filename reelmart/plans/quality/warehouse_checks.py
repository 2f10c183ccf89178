"""Warehouse data quality checks: constraint violations, and valid data that still distorts the marts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    struct,
    when,
    zeroifnull,
)

from reelmart.functions.ratings import TOTAL_COLUMNS, avg_score, sum_columns
from reelmart.functions.text import fold
from reelmart.operators.components import connected_components
from reelmart.operators.constraints import check_constraints
from reelmart.operators.frames import union_with_table_name, union_by_name
from reelmart.operators.joins import lookup_join
from reelmart.operators.sizing import choose_partition_count
from reelmart.operators.spelling import EDIT_KEY, with_edit_keys
from reelmart.operators.star import select_dimension, join_rating_totals
from reelmart.sources.scratch import materialize


def audit_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per star schema constraint with its violation count and lowest violating id."""

    def summarize_violations(table: str, rule: str, violations: DataFrame) -> DataFrame:
        violation_count = (
            zeroifnull(F.sum("count")) if rule == "primary_key" else count("*")
        )
        totals = violations.agg(
            violation_count.alias("violations"), F.min("id").alias("first_id")
        )
        return totals.select(
            lit(table).alias("table_name"), lit(rule).alias("rule"), "*"
        )

    return union_by_name(
        summarize_violations(*constraint, violations)
        for constraint, violations in check_constraints(tables).items()
    )


def unrated_movies_and_idle_users(
    movies: DataFrame, users: DataFrame, ratings: DataFrame
) -> DataFrame:
    def find_unreferenced(
        dimension: DataFrame, foreign_key: str, label_column: str
    ) -> DataFrame:
        referenced_ids = ratings.select(col(foreign_key).alias("id")).distinct()
        return dimension.select("id", col(label_column).alias("label")).join(
            referenced_ids, "id", "left_anti"
        )

    return union_with_table_name(
        {
            "movies": find_unreferenced(movies, "movie_id", "title"),
            "users": find_unreferenced(users, "user_id", "name"),
        }
    )


def country_spelling_variants(users: DataFrame) -> DataFrame:
    """Map each country spelling to the most frequent spelling within edit distance 1 after normalisation."""
    spellings = (
        users.filter("country IS NOT NULL")
        .groupBy("country")
        .agg(count("*").alias("user_count"))
    )
    edit_keys = materialize(
        with_edit_keys(spellings.withColumn("folded", fold("country")), "folded")
    )
    frequency_sort_key = struct((-col("user_count")).alias("rarity"), "country")
    best_per_key = edit_keys.groupBy(*EDIT_KEY).agg(
        F.min(frequency_sort_key).alias("best")
    )
    best_match = F.min("best")
    return (
        lookup_join(edit_keys, best_per_key, EDIT_KEY, spread_by="country")
        .groupBy("country", "user_count")
        .agg(
            best_match["country"].alias("suggested"),
            (-best_match["rarity"]).alias("suggested_user_count"),
        )
    )


def avg_rating_by_unified_country(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build the country mart grouped by canonical spelling, with the number of merged variants in `spellings`."""
    by_spelling = (
        join_rating_totals(users, "user_id", ratings)
        .groupBy("country")
        .agg(*sum_columns(*TOTAL_COLUMNS))
    )
    unified = by_spelling.join(country_spelling_variants(users), "country", "left")
    totals = unified.groupBy(col("suggested").alias("country")).agg(
        *sum_columns(*TOTAL_COLUMNS), count("*").alias("spellings")
    )
    return totals.select("country", "spellings", avg_score(), "total_ratings")


def _build_similar_title_edges(titles: DataFrame) -> DataFrame:
    """Build edges from each node to the minimum node in each of its (edit key, year) groups."""
    edit_keys = with_edit_keys(
        titles.repartition(choose_partition_count(titles), "node"), "title"
    )
    min_node = first("node").over(Window.partitionBy(*EDIT_KEY, "year").orderBy("node"))
    return edit_keys.select("node", min_node.alias("smallest")).filter(
        "node != smallest"
    )


def duplicate_movie_clusters(movies: DataFrame) -> DataFrame:
    """Cluster same-year movies whose normalised titles are transitively linked by an edit distance of at most 1.

    Identical titles are deduplicated first into a single node, identified by their minimum id.
    Each node is then linked only to the minimum node for each of its edit keys.
    """
    year = when(col("year") > 0, col("year"))
    normalized_movies = materialize(
        movies.select("id", year.alias("year"), fold("title").alias("title"))
    )
    titles = normalized_movies.filter("year IS NOT NULL AND title != ''").groupBy(
        "year", "title"
    )
    titles = materialize(
        titles.agg(F.min("id").alias("node"), count("*").alias("copies"))
    )
    components = connected_components(_build_similar_title_edges(titles.drop("copies")))
    members = titles.join(components, "node", "left")
    members = materialize(
        members.withColumn("component", coalesce("component", "node"))
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.sum("copies").alias("cluster_size")
    )
    clustered = lookup_join(members, clusters, "component", spread_by="node")
    return lookup_join(
        normalized_movies, clustered, ["year", "title"], "left", spread_by="id"
    ).select(
        col("id").alias("movie_id"),
        coalesce("cluster_id", "id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def merged_movie_scores(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the average score and rating count per rated movie cluster, using the id and title of its lowest-id entry."""
    clusters = duplicate_movie_clusters(movies).withColumnRenamed("movie_id", "id")
    by_cluster = join_rating_totals(clusters, "movie_id", ratings).groupBy(
        col("cluster_id").alias("movie_id"), col("cluster_size").alias("entries")
    )
    totals_with_title = by_cluster.agg(*sum_columns(*TOTAL_COLUMNS)).join(
        select_dimension(movies, "movie_id", "title"), "movie_id"
    )
    return totals_with_title.select(
        "movie_id", "title", "entries", avg_score(), "total_ratings"
    )
