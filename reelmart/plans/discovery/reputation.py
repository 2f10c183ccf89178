"""Iterative algorithms for mutually dependent movie and rater metrics: PageRank, bias and trust."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from reelmart.functions.ratings import in_score_range
from reelmart.operators.bipartite import MOVIE, USER, RatingGraph
from reelmart.operators.star import get_latest_votes, drop_null_foreign_keys

DAMPING = 0.85
PAGERANK_ITERATIONS = 20
BIAS_ITERATIONS = 10
TRUST_ITERATIONS = 10
# Pseudo-count of unbiased ratings that shrinks each bias estimate towards zero.
BIAS_SHRINKAGE = 5


def movie_pagerank(ratings: DataFrame) -> DataFrame:
    """Compute movie PageRank on the undirected rating graph, weighting each edge by the user's latest score.

    Movie ranks depend only on the previous iteration's user ranks, and vice versa, so each iteration
    only needs to update one side of the graph.
    """
    with RatingGraph(
        get_latest_votes(ratings.filter(in_score_range("score")))
    ) as graph:
        uniform_rank = 1 / max(
            1, graph.nodes(USER).count().union(graph.nodes(MOVIE).count()).count()
        )
        weight = F.sum("score").alias("weight")
        incoming_rank = F.sum(col("pagerank") * col("score") / col("weight"))
        pagerank = ((1 - DAMPING) * uniform_rank + DAMPING * incoming_rank).alias(
            "pagerank"
        )

        def update_ranks(edges: GroupedData) -> DataFrame:
            return edges.agg(pagerank, weight)

        initial_ranks = (
            graph.nodes(MOVIE).agg(weight).withColumn("pagerank", lit(uniform_rank))
        )
        movies, _ = graph.alternate(
            initial_ranks, MOVIE, update_ranks, update_ranks, PAGERANK_ITERATIONS // 2
        )
    return movies.select(MOVIE, "pagerank")


def build_score_edges(ratings: DataFrame) -> DataFrame:
    """Build one edge per user-movie pair with its score count (`given`) and score sum (`points`)."""
    scored = drop_null_foreign_keys(ratings).filter("score IS NOT NULL")
    return scored.groupBy(USER, MOVIE).agg(
        count("*").alias("given"), F.sum("score").alias("points")
    )


def mean_score(edges: DataFrame, default: float) -> float:
    score_sum, score_count = edges.agg(F.sum("points"), F.sum("given")).first()
    return score_sum / score_count if score_count else default


def bias_adjusted_movie_scores(ratings: DataFrame) -> DataFrame:
    """Return the global mean plus each movie's bias, fitting movie and user biases alternately."""
    with RatingGraph(build_score_edges(ratings)) as graph:
        global_mean = mean_score(graph.edges, default=0.0)
        residual_sum = F.sum(col("points") - col("given") * (col("bias") + global_mean))
        bias_aggs = [
            (residual_sum / (F.sum("given") + BIAS_SHRINKAGE)).alias("bias"),
            F.sum("given").alias("ratings"),
        ]

        def fit_biases(edges: GroupedData) -> DataFrame:
            return edges.agg(*bias_aggs)

        initial_movie_biases = fit_biases(
            graph.edges.withColumn("bias", lit(0.0)).groupBy(MOVIE)
        )
        movies, _ = graph.alternate(
            initial_movie_biases, MOVIE, fit_biases, fit_biases, BIAS_ITERATIONS - 1
        )
    return movies.select(
        MOVIE, "ratings", (col("bias") + global_mean).alias("adjusted_score")
    )


def rater_trust_weights(ratings: DataFrame) -> DataFrame:
    """Compute user trust, which decreases with the mean squared deviation from the trust-weighted consensus."""
    consensus = (F.sum(col("trust") * col("score")) / F.sum("trust")).alias("consensus")
    deviation = col("score") - col("consensus")
    trust_aggs = [
        count("*").alias("votes"),
        (1 / (1 + avg(deviation * deviation))).alias("trust"),
    ]
    with RatingGraph(get_latest_votes(ratings)) as graph:
        initial_trust = graph.nodes(USER).agg(lit(1.0).alias("trust"))
        users, _ = graph.alternate(
            initial_trust,
            USER,
            lambda votes: votes.agg(consensus),
            lambda votes: votes.agg(*trust_aggs),
            TRUST_ITERATIONS,
        )
    return users
