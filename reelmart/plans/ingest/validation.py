"""Request validation. Each validator adds a rejection `reason` column, which is NULL for a valid request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from reelmart.functions.numbers import number
from reelmart.functions.ratings import in_score_range
from reelmart.functions.text import is_empty, trim
from reelmart.operators.frames import union_by_name, with_columns_once
from reelmart.operators.joins import lookup_join, prefilter_by_keys

MISSING_FIELD = "missing_field"
BAD_ID = "bad_id"
BAD_SCORE = "bad_score"
UNKNOWN_MOVIE = "unknown_movie"
ID_EXISTS = "id_exists"

# Valid format for a caller-supplied id: up to 18 digits without leading zeros.
_CANONICAL_ID_PATTERN = r"\A(?:0|[1-9][0-9]{0,17})\z"


def accepted() -> Column:
    return col("reason").isNull()


def status() -> Column:
    """Map a request's `reason` to its HTTP status code."""
    reason = col("reason")
    status_code = (
        when(accepted(), 201)
        .when(reason == UNKNOWN_MOVIE, 404)
        .when(reason == ID_EXISTS, 409)
    )
    return status_code.otherwise(400).alias("status")


def _parse_canonical_id(raw_id: Column) -> Column:
    return when(raw_id.rlike(_CANONICAL_ID_PATTERN), raw_id.try_cast("long"))


def validate_movie_requests(requests: DataFrame) -> DataFrame:
    return requests.withColumn(
        "reason", when(is_empty("title") | is_empty("genre"), MISSING_FIELD)
    )


def validate_user_requests(requests: DataFrame, lake_users: DataFrame) -> DataFrame:
    """Validate user requests and parse `id` into the integer column `supplied`.

    A supplied id is rejected if it already exists in the lake or in an earlier request. Collisions with
    auto-generated ids can only be detected later, once those ids are assigned.
    """
    field_error = when(is_empty("name"), MISSING_FIELD).when(
        ~is_empty("id") & ~col("id").rlike(_CANONICAL_ID_PATTERN), BAD_ID
    )
    validated = requests.withColumn("reason", field_error).withColumn(
        "supplied", when(accepted(), _parse_canonical_id(col("id")))
    )
    existing_ids = lake_users.select(
        _parse_canonical_id(trim("id")).alias("supplied"), lit(True).alias("in_lake")
    )
    grouped_by_id = union_by_name(
        [
            validated.select("supplied", "seq"),
            prefilter_by_keys(existing_ids, validated, "supplied"),
        ]
    ).groupBy("supplied")
    id_usage = grouped_by_id.agg(
        F.min("seq").alias("first_seq"), F.max("in_lake").alias("in_lake")
    )
    joined = lookup_join(
        validated,
        id_usage.filter("first_seq IS NOT NULL"),
        "supplied",
        "left",
        spread_by="seq",
    )
    is_duplicate_id = col("in_lake") | (col("seq") > col("first_seq"))
    reason = coalesce("reason", when(is_duplicate_id, ID_EXISTS))
    return joined.select(
        "seq", "supplied", "name", "age", "country", reason.alias("reason")
    )


def validate_rating_fields(requests: DataFrame) -> DataFrame:
    """Run the field-level checks that need no lookup, add the trimmed `name` and parse `score` as a decimal."""
    parsed = with_columns_once(requests, value=number("score"), name=trim("user_name"))
    reason = when(is_empty("movie_id") | col("score").isNull(), MISSING_FIELD).when(
        col("value").isNull() | ~in_score_range("value"), BAD_SCORE
    )
    return parsed.withColumns({"reason": reason, "score": col("value")}).drop(
        "value", "user_name"
    )


def get_known_movie_ids(lake_movies: DataFrame) -> DataFrame:
    """Return the lake's distinct movie id strings as `movie_id`, with a NULL `added_at`."""
    return (
        lake_movies.select(trim("id").alias("movie_id"))
        .distinct()
        .withColumn("added_at", lit(None).cast("long"))
    )


def reject_unknown_movies(
    validated: DataFrame, movies: DataFrame, row_key: str = "seq"
) -> DataFrame:
    """Reject rows whose `movie_id` string has no match in `movies` (see `get_known_movie_ids`)."""
    joined = lookup_join(
        validated,
        movies.withColumn("listed", lit(True)),
        "movie_id",
        "left",
        spread_by=row_key,
    )
    reason = coalesce("reason", when(col("listed").isNull(), UNKNOWN_MOVIE))
    return joined.withColumn("reason", reason).drop("listed")


def validate_rating_requests(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Validate rating requests. A movie counts as unknown if the request's `seq` precedes its `added_at`."""
    validated = reject_unknown_movies(validate_rating_fields(requests), movies)
    reason = coalesce("reason", when(col("seq") < col("added_at"), UNKNOWN_MOVIE))
    return validated.select("seq", "movie_id", "name", "score", reason.alias("reason"))
