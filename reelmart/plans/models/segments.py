"""Audience segmentation: k-means over the genre distribution of each user's ratings."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructField, StructType

from reelmart.operators.joins import lookup_join
from reelmart.operators.ordering import with_global_position
from reelmart.operators.star import join_movies
from reelmart.sources.scratch import materialize

NUM_SEGMENTS = 8
# Fitting ends when no centroid moves further than the tolerance, or with a warning after this many iterations.
MAX_ITERATIONS = 200
TOLERANCE = 2e-3


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse MLlib vector via its JSON representation, so that evaluation stays in the JVM."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(field.alias(name) for name, field in fields.items())).alias(
        "vector"
    )
    return from_json(
        to_json(struct(vector)), StructType([StructField("vector", VectorUDT())])
    )["vector"]


def build_genre_profiles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return (user_id, ratings, features) per user who rated a known movie. Each genre, even NULL, is a feature."""
    movie_genres = movies.select("id", struct("genre").alias("label"))
    genre_index = with_global_position(
        movie_genres.select("label").distinct(), "label"
    ).selectExpr("label", "position - 1 AS dimension")
    indexed_movies = materialize(
        lookup_join(movie_genres, genre_index, "label", spread_by="id").drop("label")
    )
    indexed_ratings = join_movies(
        ratings.filter("user_id IS NOT NULL"), indexed_movies, "dimension"
    )
    profiles = (
        indexed_ratings.groupBy("user_id", "dimension")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("ratings"),
            sort_array(collect_list(struct("dimension", "count"))).alias("mix"),
        )
    )
    genre_shares = transform("mix.count", lambda count: count / col("ratings"))
    features = _sparse_vector(genre_index.count(), col("mix.dimension"), genre_shares)
    return profiles.select("user_id", "ratings", features.alias("features"))


def taste_segments(
    movies: DataFrame, ratings: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    profiles = materialize(build_genre_profiles(movies, ratings))
    if profiles.isEmpty():
        return profiles.select("user_id", "ratings", lit(0).alias("segment"))
    k_means = KMeans(
        k=num_segments,
        seed=0,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        predictionCol="segment",
    )
    model = k_means.fit(profiles)
    if model.summary.numIter >= MAX_ITERATIONS:
        warnings.warn(
            f"the segments were still moving after {MAX_ITERATIONS} iterations",
            stacklevel=2,
        )
    return model.transform(profiles).select("user_id", "ratings", "segment")
