"""Expressions for the `doc_id` and `text` columns that operators read from a documents table."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def whole_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8 text, replacing NULL with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias("text")
