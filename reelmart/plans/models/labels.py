"""Naive Bayes imputation of missing labels: movie genres and user age groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    log1p,
    regexp_extract_all,
    sqrt,
    struct,
    xxhash64,
)

from reelmart.functions.ratings import AGE_GROUPS
from reelmart.functions.text import fold
from reelmart.operators.frames import union_by_name
from reelmart.operators.joins import lookup_join
from reelmart.operators.star import get_user_movie_pairs, select_dimension
from reelmart.sources.scratch import materialize

# Each feature is smoothed with this many pseudo-observations from the overall label distribution.
SMOOTHING = 10.0


def predict_naive_bayes(
    features: DataFrame, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Add a `predicted` label to `test_df` (id), given `features` (id, clue, weight) and `train_df` (id, label).

    The model is a sparse table of feature-label co-occurrences. MLlib's model is a dense matrix held in
    one process, which does not scale to free-text labels and one feature per user. Rows with no feature
    seen in training get the most frequent label.
    """
    features = materialize(features)
    cooccurrences = (
        lookup_join(features, train_df, "id", spread_by="clue")
        .groupBy("clue", "label")
        .agg(F.sum("weight").alias("seen"))
    )
    cooccurrences = materialize(cooccurrences)
    label_stats = union_by_name(
        [train_df.select("label", lit(1).alias("example")), cooccurrences]
    ).groupBy("label")
    label_stats = materialize(
        label_stats.agg(count("example").alias("examples"), F.sum("seen").alias("mass"))
    )
    most_frequent_label = F.min(struct(-col("examples"), "label"))["label"]
    total_weight, default_label = label_stats.agg(
        F.sum("mass"), most_frequent_label
    ).first()

    log_ratio = log1p(col("seen") * total_weight / (SMOOTHING * col("mass"))).alias(
        "support"
    )
    model = lookup_join(cooccurrences, label_stats, "label", spread_by="clue").select(
        "clue", "label", "examples", log_ratio
    )
    test_features = lookup_join(
        features, test_df.select("id"), "id", "left_semi", spread_by="clue"
    )
    contributions = lookup_join(
        test_features, materialize(model), "clue", spread_by="id", keys_like=features
    )
    log_score = F.round(
        log("examples") + F.sum(col("weight") * col("support")), 6
    ).alias("odds")
    scored = contributions.groupBy("id", "label", "examples").agg(log_score)
    predictions = scored.groupBy("id").agg(
        F.min(struct(-col("odds"), "label"))["label"].alias("predicted")
    )
    return test_df.join(predictions, "id", "left").withColumn(
        "predicted", coalesce("predicted", lit(default_label))
    )


def _extract_features(
    df: DataFrame, id_column: str, feature_column: str, weight: Column | float = 1.0
) -> DataFrame:
    """Hash the values of `feature_column` into (id, clue, weight) rows keyed by `id_column`."""
    return df.select(
        id_column, xxhash64(lit(feature_column), feature_column), lit(weight)
    ).toDF("id", "clue", "weight")


def predict_genres(
    movies: DataFrame, ratings: DataFrame, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Predict each movie's genre from the words in its title and the users who rated it."""
    words = array_distinct(regexp_extract_all(fold("title"), lit(r"\p{L}+"), 0))
    title_words = movies.select("id", explode(words).alias("word"))
    features = union_by_name(
        [
            _extract_features(title_words, "id", "word"),
            _extract_features(get_user_movie_pairs(ratings), "movie_id", "user_id"),
        ]
    )
    return predict_naive_bayes(features, train_df, test_df)


def predict_age_groups(
    movies: DataFrame,
    users: DataFrame,
    ratings: DataFrame,
    train_df: DataFrame,
    test_df: DataFrame,
) -> DataFrame:
    """Predict each user's age group from their country and the genres they rate.

    Each additional movie in a genre is less informative, so genres are weighted by the square root of the count.
    """
    genres = select_dimension(movies, "movie_id", "genre")
    rated_genres = lookup_join(
        get_user_movie_pairs(ratings),
        genres,
        "movie_id",
        spread_by="user_id",
        keys_like=ratings,
    )
    genre_counts = rated_genres.groupBy("user_id", "genre").count()
    features = union_by_name(
        [
            _extract_features(genre_counts, "user_id", "genre", sqrt("count")),
            _extract_features(users, "id", "country"),
        ]
    )
    return predict_naive_bayes(features, train_df, test_df).fillna(
        AGE_GROUPS[len(AGE_GROUPS) // 2], ["predicted"]
    )
