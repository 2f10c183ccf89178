"""Training label resolution and holdout fold assignment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, crc32

from reelmart.llm.columns import doc_id


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of doc_id as a string, modulo `n_folds`, equals `fold`. NULL ids are in no fold."""
    return (crc32(doc_id().cast("string")) % n_folds).eqNullSafe(fold)


def resolve_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one (doc_id, label) per id by majority vote, dropping NULL ids, ties and values other than 0 and 1."""
    votes = labels.select(doc_id(), col(label_col).cast("int").alias("vote"))
    valid_votes = votes.filter("doc_id IS NOT NULL AND vote IN (0, 1)")
    positive_rates = (
        valid_votes.groupBy("doc_id")
        .agg(avg("vote").alias("share"))
        .filter("share != 0.5")
    )
    return positive_rates.select(
        "doc_id", (col("share") > 0.5).cast("int").alias("label")
    )
