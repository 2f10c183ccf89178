"""Schema definitions for the warehouse, lake and request tables."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()

MIN_SCORE, MAX_SCORE = 1, 5


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _lake(*columns: str) -> StructType:
    return _schema(line_no=BIGINT, **dict.fromkeys(columns, TEXT))


def _requests(*columns: str) -> StructType:
    return _schema(seq=BIGINT, sent_at=TimestampType(), **dict.fromkeys(columns, TEXT))


# Star schema tables in load order: ratings has foreign keys to movies and users.
WAREHOUSE_SCHEMAS = {
    "movies": _schema(id=BIGINT, title=TEXT, genre=TEXT, year=INT),
    "users": _schema(id=BIGINT, name=TEXT, age=INT, country=TEXT),
    "ratings": _schema(id=BIGINT, user_id=BIGINT, movie_id=BIGINT, score=INT),
}
TABLES = tuple(WAREHOUSE_SCHEMAS)
COLUMNS = {table: schema.fieldNames() for table, schema in WAREHOUSE_SCHEMAS.items()}
LAKE = {table: _lake(*columns) for table, columns in COLUMNS.items()}
REQUIRED_TEXT_COLUMNS = {"movies": "title", "users": "name"}
FOREIGN_KEYS = {"user_id": "users", "movie_id": "movies"}
REQUEST_TABLES = {
    "movies": "movie_requests",
    "users": "user_requests",
    "ratings": "rating_requests",
}

# Schemas of the Parquet tables in a dataset directory.
DATASET_SCHEMAS = {
    "lake_movies": LAKE["movies"],
    "lake_users": LAKE["users"],
    "lake_ratings": _lake(*COLUMNS["ratings"], "comment"),
    "csv_drops": _schema(file_id=BIGINT, entity=TEXT, csv_text=TEXT),
    "dw_movies": WAREHOUSE_SCHEMAS["movies"],
    "dw_users": WAREHOUSE_SCHEMAS["users"],
    "dw_ratings": WAREHOUSE_SCHEMAS["ratings"],
    "movie_requests": _requests("title", "genre", "year"),
    "user_requests": _requests("id", "name", "age", "country"),
    "rating_requests": _requests("movie_id", "user_name", "score"),
    "request_bodies": _requests("route", "content_type", "body"),
}
