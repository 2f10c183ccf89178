"""The movie catalog and user list. Both read the raw lake, so appended rows are visible immediately.

Rows are not deduplicated or range-checked, and ids are joined as strings, so metrics differ from the marts.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, nullif, when

from reelmart.functions.numbers import NUMBER_TYPE, floor_div, number
from reelmart.functions.ratings import or_zero
from reelmart.functions.text import TRIM_CHARS, trim
from reelmart.operators.frames import quoted, with_columns_once
from reelmart.operators.joins import lookup_join
from reelmart.sources.exports import export_json

# Catalog placeholders for a movie with no year and for one with no parseable score.
NO_YEAR = "s/ano"
NO_RATING = "—"

# Maps the catalog's metric columns to their JSON field names.
JSON_FIELD_NAMES = {"avg_rating": "avgRating", "ratings_count": "ratingsCount"}


def trim_columns(df: DataFrame) -> DataFrame:
    """Trim all column names and string values, replacing NULL strings with ''."""
    trimmed_cols = (
        trim(quoted(name)) if dtype == "string" else quoted(name)
        for name, dtype in df.dtypes
    )
    return df.select(*trimmed_cols).toDF(
        *(name.strip(TRIM_CHARS) for name in df.columns)
    )


def parse_score_lenient(col_name: str) -> Column:
    """Parse a raw score for the catalog: empty values become 0, and other non-numeric values become NULL."""
    return when(trim(col_name) == "", lit(0).cast(NUMBER_TYPE)).otherwise(
        number(col_name)
    )


def aggregate_raw_scores(raw_ratings: DataFrame) -> DataFrame:
    """Aggregate raw scores by `movie_id` string. Supports batch and streaming DataFrames.

    Nearly all scores are a single digit and are summed as integers. The rest may be very large, so their
    integer and fractional parts are summed separately to preserve precision and avoid overflow.
    """
    is_digit = col("score").isin(*string.digits)
    scores = with_columns_once(
        raw_ratings,
        movie_id=trim("movie_id"),
        digit=when(is_digit, col("score").try_cast("long")),
        other=when(is_digit, None).otherwise(parse_score_lenient("score")),
    )
    return scores.groupBy("movie_id").agg(
        count("*").alias("ratings_count"),
        (count("digit") + count("other")).alias("usable"),
        F.sum("digit").alias("digits"),
        expr(
            "sum(CAST(floor(other) AS DECIMAL(28, 0))) FILTER (WHERE other IS NOT NULL) AS wholes"
        ),
        expr(
            "sum(CAST(pmod(other, 1) AS DECIMAL(28, 20))) FILTER (WHERE other IS NOT NULL) AS fractions"
        ),
    )


def movies_with_stats(raw_movies: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the floored average score and the rating count to every movie row, preserving extra columns."""
    score_sum = expr("coalesce(digits, 0) + coalesce(wholes + floor(fractions), 0)")
    avg_rating = floor_div(score_sum, nullif("usable", lit(0)))
    stats = totals.select(
        col("movie_id").alias("id"),
        avg_rating.cast("string").alias("avg_rating"),
        "ratings_count",
    )
    movies = trim_columns(raw_movies).replace("", NO_YEAR, ["year"])
    return lookup_join(movies, stats, "id", "left", spread_by="line_no").select(
        *map(quoted, movies.columns),
        coalesce("avg_rating", lit(NO_RATING)).alias("avg_rating"),
        or_zero("ratings_count"),
    )


def movie_catalog(raw_movies: DataFrame, raw_ratings: DataFrame) -> DataFrame:
    return movies_with_stats(raw_movies, aggregate_raw_scores(raw_ratings))


def export_catalog(
    raw_movies: DataFrame, raw_ratings: DataFrame, output_path: str
) -> DataFrame:
    """Write the catalog as JSON records in source file order, and return them with the catalog's column names."""
    records = (
        movie_catalog(raw_movies, raw_ratings)
        .withColumnsRenamed(JSON_FIELD_NAMES)
        .orderBy("line_no")
    )
    return export_json(records, output_path).withColumnsRenamed(
        {json_name: name for name, json_name in JSON_FIELD_NAMES.items()}
    )


def export_users(raw_users: DataFrame, output_path: str) -> DataFrame:
    """Write every user row as a JSON record of trimmed strings, in source file order, and return the records."""
    return export_json(trim_columns(raw_users).orderBy("line_no"), output_path)
