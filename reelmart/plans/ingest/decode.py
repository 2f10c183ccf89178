"""Decode raw request bodies into the request tables consumed by the ingest jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from reelmart.functions.bodies import parse_form_fields, parse_json_fields
from reelmart.operators.frames import with_columns_once
from reelmart.schemas import REQUEST_TABLES
from reelmart.session import run_concurrently
from reelmart.sources.exports import export_parquet
from reelmart.sources.scratch import materialize

JSON = "application/json"
FORM = "application/x-www-form-urlencoded"

# Maps each API route to its target table and a {request column: body field} mapping.
ROUTES = {
    "/api/movies": ("movies", {"title": "title", "genre": "genre", "year": "year"}),
    "/api/users": (
        "users",
        {"id": "id", "name": "name", "age": "age", "country": "country"},
    ),
    "/api/ratings": (
        "ratings",
        {"movie_id": "movieId", "user_name": "user", "score": "score"},
    ),
}
# HTTP status code returned for each decode error.
DECODE_ERROR_STATUSES = {"unknown_route": 404, "unsupported": 400, "malformed": 400}
QUARANTINE_TABLE = "undecodable_bodies"


def _extract_request_fields() -> dict[str, Column]:
    is_ok = col("status") == "ok"
    return {
        column: when(is_ok & (col("route") == route), col("members")[field])
        for route, (_, field_map) in ROUTES.items()
        for column, field in field_map.items()
    }


def decode(bodies: DataFrame) -> DataFrame:
    """Add a decode `status` and, where it is 'ok', the route's request fields. Field values are not validated."""
    field_names = [
        field for _, field_map in ROUTES.values() for field in field_map.values()
    ]
    body = col("body")
    content_type = col("content_type")
    parsed_fields = when(content_type == JSON, parse_json_fields(body, field_names))
    parsed_fields = parsed_fields.when(
        content_type == FORM, parse_form_fields(body, field_names)
    )
    status = (
        when(col("route").isNull() | ~col("route").isin(*ROUTES), "unknown_route")
        .when(content_type.isNull() | ~content_type.isin(JSON, FORM), "unsupported")
        .when(body.isNull() | col("members").isNull(), "malformed")
        .otherwise("ok")
    )
    return (
        with_columns_once(bodies, members=parsed_fields)
        .withColumn("status", status)
        .withColumns(_extract_request_fields())
        .drop("members")
    )


def split_requests_by_table(decoded_df: DataFrame) -> dict[str, DataFrame]:
    requests = decoded_df.filter("status = 'ok'")
    return {
        table: requests.filter(col("route") == route).select(
            "seq", "sent_at", *field_map
        )
        for route, (table, field_map) in ROUTES.items()
    }


def decode_request_bodies(bodies: DataFrame, output_dir: str) -> DataFrame:
    """Write a dataset directory with one request table per route and a quarantine table of raw undecodable bodies."""
    decoded_df = materialize(decode(bodies))
    tables = {
        REQUEST_TABLES[table]: df
        for table, df in split_requests_by_table(decoded_df).items()
    }
    tables[QUARANTINE_TABLE] = decoded_df.filter("status != 'ok'").select(
        *bodies.columns, "status"
    )
    run_concurrently(
        bodies.sparkSession,
        tables,
        lambda table: export_parquet(tables[table], f"{output_dir}/{table}.parquet"),
    )
    return decoded_df.select("seq", "status", *_extract_request_fields())
