from pyspark.sql import Observation
from pyspark.sql.functions import count

from reelmart.plans.models.likes import predict_likes
from reelmart.sources.scratch import materialize
from tests.support import create_df, collect_rows


def test_predict_likes_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), count("*")).collect()
    schema = (
        "liked boolean, genre string, decade long, age_group string, country string"
    )
    df = create_df(spark, schema, [(True, "Drama"), (False, "Farce")] * 50)
    probabilities = dict(
        collect_rows(predict_likes(df, df).select("genre", "like_probability"))
    )
    assert probabilities["Drama"] > 0.5 > probabilities["Farce"]


def test_model_is_serializable_in_session_with_observed_metrics(spark):
    """Materialize the input, because Spark scores local in-memory rows without launching a task."""
    spark.range(1).observe(Observation(), count("*")).collect()
    schema = (
        "liked boolean, genre string, decade long, age_group string, country string"
    )
    df = materialize(create_df(spark, schema, [(True, "Drama"), (False, "Farce")] * 50))
    probabilities = dict(
        collect_rows(predict_likes(df, df).select("genre", "like_probability"))
    )
    assert probabilities["Drama"] > 0.5 > probabilities["Farce"]
