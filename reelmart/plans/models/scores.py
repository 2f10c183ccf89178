"""Score prediction by matrix factorisation with biases, fitted by alternating least squares.

MLlib's ALS is not used because it supports only 32-bit ids, has no biases, and shuffles all ratings of a
movie to one task. Here the least-squares problem for each user or movie reduces to a few sums, which
Spark computes with partial aggregation regardless of the number of ratings.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    greatest,
    least,
    lit,
    xxhash64,
)

from reelmart.operators.bipartite import MOVIE, USER, BlockedRatingGraph
from reelmart.operators.joins import lookup_join
from reelmart.plans.discovery.reputation import mean_score, build_score_edges
from reelmart.schemas import MAX_SCORE, MIN_SCORE

NUM_FACTORS = 4
# The iteration count is a hyperparameter, independent of data size: early stopping regularises the factors.
NUM_ITERATIONS = 4
BIAS_REGULARIZATION = 3.0
# The L2 penalty on each factor: a constant plus a term proportional to the user's or movie's rating count.
FACTOR_PENALTY = 2.0
FACTOR_PENALTY_PER_RATING = 0.06


def _solve_ridge(xtx: Column, xty: Column) -> Column:
    """Solve a ridge regression for each row, given the upper triangle of X'X and the vector X'y."""
    num_weights = NUM_FACTORS + 1

    @arrow_udf("array<double>")
    def solve(xtx_batch: pa.Array, xty_batch: pa.Array) -> pa.Array:
        rows, columns = np.triu_indices(num_weights)
        matrices = np.empty((len(xtx_batch), num_weights, num_weights))
        matrices[:, rows, columns] = matrices[:, columns, rows] = (
            xtx_batch.flatten().to_numpy().reshape(-1, len(rows))
        )
        factor_indices = np.arange(1, num_weights)
        matrices[:, factor_indices, factor_indices] += (
            FACTOR_PENALTY + FACTOR_PENALTY_PER_RATING * matrices[:, :1, 0]
        )
        matrices[:, 0, 0] += BIAS_REGULARIZATION
        weights = np.linalg.solve(
            matrices, xty_batch.flatten().to_numpy().reshape(-1, num_weights, 1)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(xtx_batch) + 1) * num_weights, weights.ravel()
        )

    return solve(xtx, xty)


@dataclass(frozen=True)
class ScoreModel:
    """Matrix factorisation model. `users` and `movies` hold a `weights` array per id: the bias, then the factors."""

    mean: float
    users: DataFrame
    movies: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame) -> "ScoreModel":
        with BlockedRatingGraph(build_score_edges(ratings)) as graph:
            mean = mean_score(graph.edges, default=(MIN_SCORE + MAX_SCORE) / 2)
            regressors = [
                "1D",
                *(f"weights[{index}]" for index in range(1, NUM_FACTORS + 1)),
            ]
            xtx_exprs = (
                f"sum(given * {x} * {y})"
                for x, y in combinations_with_replacement(regressors, 2)
            )
            xty_exprs = (
                f"sum((points - given * ({mean}D + weights[0])) * {x})"
                for x in regressors
            )
            aggregates = [
                array(*map(expr, xtx_exprs)).alias("products"),
                array(*map(expr, xty_exprs)).alias("targets"),
            ]
            weights = _solve_ridge(col("products"), col("targets"))

            def update_weights(edges: GroupedData) -> DataFrame:
                return (
                    edges.agg(*aggregates)
                    .withColumn("weights", weights)
                    .drop("products", "targets")
                )

            initial_factors = (
                xxhash64(lit(index), MOVIE) / 2.0**64 for index in range(NUM_FACTORS)
            )
            initial_weights = (
                graph.edges.select(MOVIE)
                .distinct()
                .withColumn("weights", array(lit(0.0), *initial_factors))
            )
            movies, users = graph.alternate(
                initial_weights, MOVIE, update_weights, update_weights, NUM_ITERATIONS
            )
        return cls(mean, users, movies)

    def predict(self, ratings: DataFrame) -> DataFrame:
        """Add `predicted_score`. For an unseen user or movie, fall back to the global mean plus any known bias."""
        joined = lookup_join(
            ratings, self.users.toDF(USER, "of_user"), USER, "left", spread_by="id"
        )
        joined = lookup_join(
            joined,
            self.movies.toDF(MOVIE, "of_movie"),
            MOVIE,
            "left",
            spread_by="id",
            keys_like=ratings,
        )
        terms = [
            "of_user[0]",
            "of_movie[0]",
            *(f"of_user[{i}] * of_movie[{i}]" for i in range(1, NUM_FACTORS + 1)),
        ]
        estimate = (
            expr(" + ".join(f"coalesce({term}, 0D)" for term in terms)) + self.mean
        )
        clamped = least(lit(MAX_SCORE), greatest(lit(MIN_SCORE), estimate))
        return joined.select(
            *ratings.columns, F.round(clamped, 4).alias("predicted_score")
        )
