"""Entry points that run the graph analytics jobs against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.discovery import (
    communities,
    copycats,
    fraud,
    reputation,
    similarity,
)
from reelmart.sources.dataset import read_table, read_warehouse_tables


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten most similar movies by the Jaccard similarity of their raters."""
    return similarity.similar_movies(read_table(spark, data_dir, "dw_ratings"))


def movie_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score correlation for every pair of movies with at least twenty raters in common."""
    return similarity.movie_score_correlation(read_table(spark, data_dir, "dw_ratings"))


def liked_together_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from one or two liked movies to another, with confidence and lift."""
    return similarity.liked_together_rules(read_table(spark, data_dir, "dw_ratings"))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components. They share no raters, so their scores are not comparable."""
    return communities.rating_graph_components(
        read_table(spark, data_dir, "dw_ratings")
    )


def taste_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users and movies to communities with more internal ratings than expected by chance."""
    return communities.taste_communities(read_table(spark, data_dir, "dw_ratings"))


def movie_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's PageRank in the rating graph, with edges weighted by score."""
    return reputation.movie_pagerank(read_table(spark, data_dir, "dw_ratings"))


def bias_adjusted_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's score after correcting for rater bias."""
    return reputation.bias_adjusted_movie_scores(
        read_table(spark, data_dir, "dw_ratings")
    )


def rater_trust_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a trust weight for each user that decreases as their votes deviate from the consensus."""
    return reputation.rater_trust_weights(read_table(spark, data_dir, "dw_ratings"))


def approx_copycat_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts with at least ten rated movies each and a Jaccard similarity of 0.7 or more."""
    return copycats.find_copycat_raters(read_table(spark, data_dir, "dw_ratings"))


def detect_rating_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud risk of each account and movie, along with the underlying signals."""
    return fraud.detect_rating_fraud(**read_warehouse_tables(spark, data_dir))
