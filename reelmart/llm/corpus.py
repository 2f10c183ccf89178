"""Read a corpus folder and train models on its labels.

The folder contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic) for a subset of
the documents, and `benchmark` (item_id, text), each stored as `<name>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmart.llm.columns import doc_id
from reelmart.llm.labels import resolve_binary_labels, in_fold
from reelmart.llm.quality_classifier import (
    Discriminant,
    fit_discriminant,
    measure_documents,
)
from reelmart.llm.span_labels import spans_from_labels
from reelmart.llm.toxicity import ToxicityModel, fit_toxicity
from reelmart.operators.joins import prefilter_by_keys
from reelmart.operators.sizing import repartition_small_scan
from reelmart.sources.scratch import materialize

TABLES = ("documents", "labels", "benchmark")
# (number of folds, index of the held-out fold) for each model.
TOXICITY_HOLDOUT = (5, 0)
QUALITY_HOLDOUT = (3, 1)
LANGUAGE_HOLDOUT = (10, 0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def read_training_labels(
    spark: SparkSession, data_dir: str, column: str, holdout: tuple[int, int]
) -> DataFrame:
    return resolve_binary_labels(
        read_table(spark, data_dir, "labels").filter(~in_fold(*holdout)), column
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels_df = read_training_labels(spark, data_dir, "toxic", TOXICITY_HOLDOUT)
    return fit_toxicity(spans_from_labels(read_documents(spark, data_dir), labels_df))


def fit_quality_discriminant(features_df: DataFrame, data_dir: str) -> Discriminant:
    return fit_discriminant(
        features_df,
        read_training_labels(
            features_df.sparkSession, data_dir, "quality", QUALITY_HOLDOUT
        ),
    )


def quality_model(spark: SparkSession, data_dir: str) -> Discriminant:
    """Fit the quality discriminant from raw text. If the labels can be broadcast, only labelled texts are featurized."""
    labels_df = materialize(
        read_training_labels(spark, data_dir, "quality", QUALITY_HOLDOUT)
    )
    labelled_df = prefilter_by_keys(
        read_documents(spark, data_dir).select(doc_id(), "text"), labels_df, "doc_id"
    )
    return fit_discriminant(measure_documents(labelled_df), labels_df)
