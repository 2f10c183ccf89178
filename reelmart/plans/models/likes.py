"""Cold-start like prediction from attributes alone, for users and movies that have no ratings yet."""

import warnings
from itertools import combinations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, when, xxhash64

from reelmart.functions.ratings import MIN_LIKED_SCORE, age_group
from reelmart.operators.star import join_movies_and_users
from reelmart.sources.scratch import materialize, new_scratch_path

FEATURE_COLUMNS = ("genre", "decade", "age_group", "country")
NUM_HASHED_FEATURES = 1 << 16
# The precision of the Gaussian prior on each coefficient.
PRIOR_PRECISION = 20.0
# Fitting ends when the loss and its gradient are within the tolerance, or with a warning after this many iterations.
MAX_ITERATIONS = 100
TOLERANCE = 1e-3


def build_labeled_examples(
    movies: DataFrame, users: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return (id, liked) with each rating's movie and user attributes. Placeholder values are treated as unknown."""
    decade = when(col("year") > 0, floor(col("year") / 10)).alias("decade")
    user_age_group = when(col("age") > 0, age_group()).alias("age_group")
    joined = join_movies_and_users(
        movies, users, ratings, ["genre", decade], [user_age_group, "country"]
    )
    return joined.select(
        "id", (col("score") >= MIN_LIKED_SCORE).alias("liked"), *FEATURE_COLUMNS
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Hash the attributes and their pairwise crosses into `features`, so that free text needs no vocabulary."""
    column_groups = [
        *combinations(FEATURE_COLUMNS, 1),
        *combinations(FEATURE_COLUMNS, 2),
    ]
    terms = array(
        *(xxhash64(lit(index), *group) for index, group in enumerate(column_groups))
    )
    hasher = HashingTF(
        numFeatures=NUM_HASHED_FEATURES, inputCol="terms", outputCol="features"
    )
    return hasher.transform(df.withColumn("terms", terms))


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the session, which is not serialisable once it has observed any metrics.
    """
    model_path = new_scratch_path(spark, "model")
    model.write().session(spark).save(model_path)
    return LogisticRegressionModel.read().session(spark).load(model_path)


def predict_likes(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Add `like_probability` to rows from `build_labeled_examples` using logistic regression.

    Identical training examples are aggregated into one weighted example, so the ratings are scanned only once.
    """
    examples = materialize(
        train_df.groupBy(
            *FEATURE_COLUMNS, col("liked").cast("double").alias("label")
        ).count()
    )
    label_counts = dict(examples.groupBy("label").sum("count").collect())
    total = sum(label_counts.values())
    if len(label_counts) < 2:
        return test_df.withColumn(
            "like_probability", lit((label_counts.get(1.0, 0) + 1) / (total + 2))
        )
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_PRECISION / total,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    model = regression.setTol(TOLERANCE).fit(_with_features(examples))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        warnings.warn(
            f"the regression had not converged after {MAX_ITERATIONS} iterations",
            stacklevel=2,
        )
    predictions = _strip_training_summary(test_df.sparkSession, model).transform(
        _with_features(test_df)
    )
    return predictions.select(
        *test_df.columns,
        F.round(vector_to_array("probability")[1], 4).alias("like_probability"),
    )
