"""Jobs that resolve a batch of requests, append the accepted ones to the lake, and return a response for each."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit, when

from reelmart.functions.numbers import format_decimal
from reelmart.functions.text import or_empty, trim
from reelmart.operators.frames import labelled, union_by_name
from reelmart.plans.ingest import decisions, decode
from reelmart.plans.ingest.replay import resolve_all_requests
from reelmart.plans.ingest.validation import accepted, status
from reelmart.schemas import COLUMNS, TABLES
from reelmart.session import run_concurrently
from reelmart.sources.lake import Lake, Marks
from reelmart.sources.scratch import materialize


def _append(
    lake: Lake,
    table: str,
    resolved_df: DataFrame,
    watermarks: Marks,
    token: str | None = None,
) -> None:
    """Append the accepted rows. Users created from only a name get empty strings for their missing columns."""
    missing_columns = [
        name for name in COLUMNS[table] if name not in resolved_df.columns
    ]
    accepted_df = resolved_df.filter(accepted()).withColumns(
        dict.fromkeys(missing_columns, lit(""))
    )
    if table == "ratings":
        accepted_df = accepted_df.withColumn("score", format_decimal("score"))
    lake.append(
        table, accepted_df.select("position", *COLUMNS[table]), watermarks, token
    )


def _answers(
    resolved_df: DataFrame, *columns: str, **derived_columns: Column
) -> DataFrame:
    """Build responses (seq, status, reason, id, ...). The id and any extra columns are NULL for rejected requests."""
    values = {name: col(name) for name in ("id", *columns)} | derived_columns
    return resolved_df.select(
        "seq",
        status(),
        "reason",
        *(when(accepted(), v).alias(name) for name, v in values.items())
    )


def add_movies(requests: DataFrame, lake: Lake) -> DataFrame:
    """Append each request (seq, title, genre, year) that has a title and a genre, assigning it the next id."""
    watermarks = lake.marks("movies")
    resolved_df = decisions.resolve_movie_requests(requests, watermarks.top_id)
    _append(lake, "movies", resolved_df, watermarks)
    return _answers(resolved_df, "title", "genre", "year")


def add_users(
    requests: DataFrame,
    lake: Lake,
    as_of: Mapping[str, Marks] | None = None,
    token: str | None = None,
) -> DataFrame:
    """Append each request (seq, id, name, age, country) that has a name and no conflicting id.

    Requests without an id get the next one. `as_of` and `token` make retries idempotent; see `add_ratings`.
    """
    watermarks = as_of["users"] if as_of else lake.marks("users")
    resolved_df = decisions.resolve_user_requests(
        requests, lake.keys("users", watermarks), watermarks.top_id
    )
    _append(lake, "users", resolved_df, watermarks, token)
    return _answers(
        resolved_df, "name", age=or_empty("age"), country=or_empty("country")
    )


def get_or_create_users(requests: DataFrame, lake: Lake) -> DataFrame:
    """Resolve each request (seq, user_name) to a user id, appending one user for each name not in the lake."""
    watermarks = lake.marks("users")
    trimmed_requests = requests.select("seq", trim("user_name").alias("name"))
    names = decisions.resolve_user_names(
        trimmed_requests, lake.keys("users", watermarks), watermarks.top_id
    )
    _append(lake, "users", names, watermarks)
    outcome = (
        when(col("name") == "", "anonymous")
        .when(col("known_id").isNotNull(), "known")
        .when(col("seq") == col("first_seq"), "created")
        .otherwise("reused")
    )
    resolved_df = decisions.with_user_ids(
        trimmed_requests,
        names.selectExpr("name", "user_id", "known_id", "seq AS first_seq"),
    )
    return resolved_df.select("seq", "user_id", outcome.alias("outcome"))


def add_ratings(
    requests: DataFrame,
    lake: Lake,
    as_of: Mapping[str, Marks] | None = None,
    token: str | None = None,
) -> DataFrame:
    """Append each valid request (seq, movie_id, user_name, score), creating its user if needed.

    To make retries idempotent, save the lake's high-water marks before the batch. A retry with the
    same `as_of` and `token` produces the same results and appends no duplicates.
    """
    watermarks = as_of or run_concurrently(lake.spark, TABLES, lake.marks)
    movies, users = (
        lake.keys(table, watermarks[table]) for table in ("movies", "users")
    )
    names, ratings = decisions.resolve_rating_requests(
        requests,
        movies,
        users,
        watermarks["users"].top_id,
        watermarks["ratings"].top_id,
    )
    _append(lake, "users", names, watermarks["users"], token)
    _append(lake, "ratings", ratings, watermarks["ratings"], token)
    return _answers(ratings, "user_id", "movie_id", score=col("score").cast("double"))


def replay_requests(requests: Mapping[str, DataFrame], lake: Lake) -> DataFrame:
    """Process movie, user and rating requests as a single queue, and return each response with its `kind`."""
    watermarks = run_concurrently(lake.spark, TABLES, lake.marks)
    top_ids = {table: watermarks[table].top_id for table in TABLES}
    movies, users = (
        lake.keys(table, watermarks[table]) for table in ("movies", "users")
    )
    resolved_by_table = resolve_all_requests(requests, movies, users, top_ids)
    for table in TABLES:
        _append(lake, table, resolved_by_table[table], watermarks[table])
    return labelled(
        "kind",
        {
            "movie": _answers(resolved_by_table["movies"]),
            "user": _answers(resolved_by_table["users"].filter("NOT by_rating")),
            "rating": _answers(resolved_by_table["ratings"], "user_id"),
        },
    )


def ingest_request_bodies(bodies: DataFrame, lake: Lake) -> DataFrame:
    """Decode raw bodies and replay them. Undecodable bodies get an error response with a NULL `kind`."""
    decoded_df = materialize(decode.decode(bodies))
    status_codes = create_map(
        *(lit(part) for entry in decode.DECODE_ERROR_STATUSES.items() for part in entry)
    )
    undecodable_df = decoded_df.filter("status != 'ok'").select(
        "seq", col("status").alias("reason")
    )
    responses = replay_requests(decode.split_requests_by_table(decoded_df), lake)
    return union_by_name(
        [responses, undecodable_df.withColumn("status", status_codes[col("reason")])]
    )
