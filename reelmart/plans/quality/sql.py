"""DuckDB reference queries for the data quality checks, run against the dataset's tables.

The spelling checks need Unicode normalisation, and are tested by all-pairs comparison instead.
"""

from reelmart.functions.sql import (
    AVG_SCORE,
    truncate_to_bigint,
    is_missing,
    number,
    strip,
)
from reelmart.plans.etl.sql import CLEANED_LAKE_CTES
from reelmart.plans.listings.sql import MOVIE_CATALOG
from reelmart.schemas import (
    COLUMNS,
    DATASET_SCHEMAS,
    FOREIGN_KEYS,
    REQUIRED_TEXT_COLUMNS,
    TABLES,
)

CHECK_PRIMARY_KEY = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, key AS id, count(*) AS row_count,
           count(DISTINCT [{", ".join(COLUMNS[table][1:])}]) AS variants,
           min(line_no) AS first_line, max(line_no) AS last_line
    FROM (SELECT *, {truncate_to_bigint("id")} AS key FROM lake_{table}) GROUP BY key HAVING count(*) > 1 OR key IS NULL"""
    for table in TABLES
)

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, line_no, id AS raw_id, {column} AS raw_value
    FROM lake_{table} WHERE {is_missing(column)}"""
    for table, column in REQUIRED_TEXT_COLUMNS.items()
)

CHECK_FOREIGN_KEY = " UNION ALL ".join(f"""
    SELECT * FROM (
        SELECT line_no, '{column}' AS column_name, {truncate_to_bigint(column)} AS missing_id, id AS raw_id FROM lake_ratings
    ) ANTI JOIN (SELECT {truncate_to_bigint("id")} AS missing_id FROM lake_{parent}) USING (missing_id)
    WHERE missing_id IS NOT NULL""" for column, parent in FOREIGN_KEYS.items())

CHECK_SCORE_RANGE = f"""
SELECT line_no, id AS raw_id, score AS raw_score, value::VARCHAR::DOUBLE AS score,
       trunc(value) BETWEEN 1 AND 5 AS kept_by_cleaning
FROM (SELECT *, {number("score")} AS value FROM lake_ratings) WHERE value NOT BETWEEN 1 AND 5"""


def _column_profile_sql(table: str, column: str) -> str:
    most_frequent_clause = f"""
        FROM lake_{table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1"""
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({is_missing(column)}) AS missing_count,
           count(*) FILTER ({strip(column)} != {column}) AS padded_count,
           count({number(column)}) AS number_count, count(DISTINCT {column}) AS distinct_count,
           max(length({column}))::INT AS max_length, (SELECT {column} {most_frequent_clause}) AS top_value,
           coalesce((SELECT count(*) {most_frequent_clause}), 0) AS top_count
    FROM lake_{table}"""


PROFILE_LAKE_COLUMNS = " UNION ALL ".join(
    _column_profile_sql(table, column)
    for table in TABLES
    for column in DATASET_SCHEMAS[f"lake_{table}"].fieldNames()[1:]
)

LAKE_ID_GAPS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, key + 1 AS gap_start, lead(key) OVER (ORDER BY key) - 1 AS gap_end
    FROM (SELECT DISTINCT {truncate_to_bigint("id")} AS key FROM lake_{table}) QUALIFY gap_end >= gap_start
    UNION ALL SELECT '{table}', coalesce(max({truncate_to_bigint("id")}), 0) + 1, NULL FROM lake_{table}"""
    for table in TABLES
)

CATALOG_MART_MISMATCHES = f"""{CLEANED_LAKE_CTES},
mart AS (
    SELECT m.id, m.line_no, {AVG_SCORE} AS mart_avg, count(score) AS mart_count,
           coalesce((sum(score) // count(score))::VARCHAR, '—') AS whole_stars
    FROM judged_movies m LEFT JOIN ratings ON movie_id = m.id WHERE reason IS NULL GROUP BY m.id, m.line_no
)
SELECT mart.id, avg_rating AS catalog_avg, ratings_count AS catalog_count, mart_avg, mart_count,
       ratings_count != mart_count AS count_differs, avg_rating != whole_stars AS avg_differs
FROM mart JOIN ({MOVIE_CATALOG}) USING (line_no) WHERE count_differs OR avg_differs"""

UNRATED_MOVIES_AND_IDLE_USERS = """
SELECT 'movies' AS table_name, id, title AS label FROM dw_movies m
WHERE NOT EXISTS (FROM dw_ratings WHERE movie_id = m.id)
UNION ALL SELECT 'users', id, name FROM dw_users u WHERE NOT EXISTS (FROM dw_ratings WHERE user_id = u.id)"""

REPEAT_RATINGS = """
WITH runs AS (
    SELECT user_id, movie_id, score, min(id) AS first_id, count(*) AS length
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY id)
                  - row_number() OVER (PARTITION BY user_id, movie_id, score ORDER BY id) AS run
        FROM dw_ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND score IS NOT NULL
    ) GROUP BY user_id, movie_id, score, run
)
SELECT user_id, movie_id, sum(length)::BIGINT AS ratings, arg_min(score, first_id) AS first_score,
       arg_max(score, first_id) AS last_score, count(*) - 1 AS score_changes, max(length) AS longest_run
FROM runs GROUP BY user_id, movie_id HAVING sum(length) > 1"""

_VIOLATION_CLAUSES = {
    **{
        (
            table,
            "primary_key",
        ): "QUALIFY count(*) OVER (PARTITION BY id) > 1 OR id IS NULL"
        for table in TABLES
    },
    ("movies", "title_not_null"): "WHERE title IS NULL",
    ("users", "name_not_null"): "WHERE name IS NULL",
    (
        "ratings",
        "user_id_exists",
    ): "WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM dw_users)",
    (
        "ratings",
        "movie_id_exists",
    ): "WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT id FROM dw_movies)",
    ("ratings", "score_in_range"): "WHERE score NOT BETWEEN 1 AND 5",
}

AUDIT_WAREHOUSE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS violations, min(id) AS first_id
    FROM (SELECT id FROM dw_{table} {clause})"""
    for (table, rule), clause in _VIOLATION_CLAUSES.items()
)
