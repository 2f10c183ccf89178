"""Entry points that run the models on a dataset directory.

For evaluation, every fifth id is held out of the training set and predicted instead.
Each input row is used for either training or prediction.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reelmart.functions.ratings import age_group, in_score_range
from reelmart.functions.text import UNKNOWN
from reelmart.operators.star import drop_null_foreign_keys
from reelmart.plans.models import labels, likes, recommendations, segments
from reelmart.plans.models.scores import ScoreModel
from reelmart.sources.dataset import read_table, read_warehouse_tables
from reelmart.sources.scratch import materialize

HOLDOUT_MODULUS = 5


def _is_holdout() -> Column:
    return col("id") % HOLDOUT_MODULUS == 0


def _train_test_split(df: DataFrame, label: Column) -> tuple[DataFrame, DataFrame]:
    """Split into (id, label) training and test sets. The test set contains the held-out and unlabelled rows."""
    labelled = df.select("id", label.alias("label"))
    is_test = col("label").isNull() | _is_holdout()
    return labelled.filter(~is_test), labelled.filter(is_test)


def predict_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out rating with the score predicted by matrix factorisation."""
    ratings = drop_null_foreign_keys(read_table(spark, data_dir, "dw_ratings")).filter(
        in_score_range("score")
    )
    return ScoreModel.fit(ratings.filter(~_is_holdout())).predict(
        ratings.filter(_is_holdout())
    )


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen movies to each user using item-based collaborative filtering."""
    return recommendations.recommend_movies(
        read_table(spark, data_dir, "dw_ratings").filter(~_is_holdout())
    )


def predict_cold_start_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out rating is a like, using only genre, year, age and country."""
    movies, users, ratings = read_warehouse_tables(spark, data_dir).values()
    examples = likes.build_labeled_examples(
        movies, users, ratings.filter(in_score_range("score"))
    )
    predictions = likes.predict_likes(
        examples.filter(~_is_holdout()), examples.filter(_is_holdout())
    )
    return predictions.select("id", "liked", "like_probability")


def predict_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for movies that have none or are held out. Include the actual genre where known."""
    movies, ratings = read_warehouse_tables(
        spark, data_dir, "movies", "ratings"
    ).values()
    train_df, test_df = _train_test_split(
        movies, when(~col("genre").isin("", UNKNOWN), col("genre"))
    )
    return labels.predict_genres(movies, ratings, train_df, test_df).toDF(
        "movie_id", "known_genre", "predicted_genre"
    )


def predict_age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an age group for raters who have no age or are held out. Include the actual group where known."""
    movies, users, ratings = read_warehouse_tables(spark, data_dir).values()
    raters = materialize(
        users.join(
            ratings.select(col("user_id").alias("id")).distinct(), "id", "left_semi"
        )
    )
    train_df, test_df = _train_test_split(raters, when(col("age") > 0, age_group()))
    predictions = labels.predict_age_groups(movies, raters, ratings, train_df, test_df)
    return predictions.toDF("user_id", "known_age_group", "predicted_age_group")


def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster raters into eight segments by the genre distribution of their ratings."""
    return segments.taste_segments(
        **read_warehouse_tables(spark, data_dir, "movies", "ratings")
    )
