"""DuckDB reference SQL for the expected results of the ETL queries over the dataset's tables."""

from reelmart.functions.sql import (
    RATING_METRICS,
    truncate_to_bigint,
    is_missing,
    strip,
    top_id,
    trim,
)
from reelmart.plans.ingest.sql import ACCEPTED_RATING_REQUESTS
from reelmart.schemas import COLUMNS, TABLES


def _validated_dimension_sql(
    source: str, required_col: str, optional_col: str, numeric_col: str
) -> str:
    return f"""
    SELECT *, CASE WHEN unreadable THEN 'bad_number' WHEN line_no > first_line THEN 'duplicate'
                   WHEN {required_col} IS NULL THEN 'missing_text' END AS reason
    FROM (
        SELECT *, id IS NULL OR {numeric_col} IS NULL AS unreadable,
               min(line_no) OVER (PARTITION BY id, {numeric_col} IS NULL) AS first_line
        FROM (
            SELECT line_no, id AS raw_id, {truncate_to_bigint("id")} AS id,
                   if({is_missing(required_col)}, NULL, {strip(required_col)}) AS {required_col},
                   if({is_missing(optional_col)}, 'Unknown', {strip(optional_col)}) AS {optional_col},
                   if({is_missing(numeric_col)}, 0, TRY_CAST({truncate_to_bigint(numeric_col)} AS INT)) AS {numeric_col}
            FROM {source}
        )
    )"""


def _cleaned_lake_ctes(
    users_table: str = "lake_users", ratings_table: str = "lake_ratings"
) -> str:
    """Build the CTEs judged_<table> (all lake rows), clean_ratings, and <table> (the rows a refresh loads)."""
    return f"""
    WITH judged_movies AS ({_validated_dimension_sql("lake_movies", "title", "genre", "year")}),
    judged_users AS ({_validated_dimension_sql(users_table, "name", "country", "age")}),
    movies AS (SELECT id, title, genre, year FROM judged_movies WHERE reason IS NULL),
    users AS (SELECT id, name, age, country FROM judged_users WHERE reason IS NULL),
    typed_ratings AS (
        SELECT *, CASE WHEN id IS NULL OR user_id IS NULL OR movie_id IS NULL OR score IS NULL THEN 'bad_number'
                       WHEN score NOT BETWEEN 1 AND 5 THEN 'out_of_range' END AS fault
        FROM (SELECT line_no, id AS raw_id, {", ".join(f"{truncate_to_bigint(name)} AS {name}" for name in COLUMNS["ratings"])}
              FROM {ratings_table})
    ),
    judged_ratings AS (
        SELECT *, CASE WHEN fault IS NOT NULL THEN fault WHEN line_no > first_line THEN 'duplicate'
                       WHEN user_id NOT IN (SELECT id FROM users) THEN 'unknown_user'
                       WHEN movie_id NOT IN (SELECT id FROM movies) THEN 'unknown_movie' END AS reason
        FROM (SELECT *, min(line_no) OVER (PARTITION BY id, fault) AS first_line FROM typed_ratings)
    ),
    clean_ratings AS (
        SELECT id, user_id, movie_id, score::INT AS score FROM judged_ratings
        WHERE fault IS NULL AND line_no = first_line
    ),
    ratings AS (SELECT id, user_id, movie_id, score::INT AS score FROM judged_ratings WHERE reason IS NULL)"""


CLEANED_LAKE_CTES = _cleaned_lake_ctes()


def _union_all_tables(select_template: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, {select_template.format(table=table)}"
        for table in TABLES
    )


def _compare_marts_sql(old_sql: str, new_sql: str, join_key: str) -> str:
    return f"""
    SELECT coalesce(o.{join_key}, n.{join_key}) AS {join_key},
           o.avg_score AS old_avg_score, coalesce(o.total_ratings, 0) AS old_total_ratings,
           n.avg_score, coalesce(n.total_ratings, 0) AS total_ratings
    FROM ({old_sql}) o FULL JOIN ({new_sql}) n ON o.{join_key} IS NOT DISTINCT FROM n.{join_key}"""


CLEAN_MOVIES = f"{CLEANED_LAKE_CTES} SELECT * FROM movies"

CLEAN_USERS = f"{CLEANED_LAKE_CTES} SELECT * FROM users"

CLEAN_RATINGS = f"{CLEANED_LAKE_CTES} SELECT * FROM clean_ratings"

REFRESH_WAREHOUSE = CLEANED_LAKE_CTES + _union_all_tables("""
    count(*) AS extracted, count(*) FILTER (reason = 'bad_number') AS bad_number,
    count(*) FILTER (reason = 'out_of_range') AS out_of_range, count(*) FILTER (reason = 'duplicate') AS duplicate,
    count(*) FILTER (reason IN ('missing_text', 'unknown_user', 'unknown_movie')) AS violating,
    count(*) FILTER (reason IS NULL) AS loaded
    FROM judged_{table}""")

_FAULTS = _union_all_tables("""
    count(*) AS faults, min(line_no) AS first_fault_line,
    (SELECT count(*) FROM {table}) AS new_rows, (SELECT count(*) FROM dw_{table}) AS old_rows
    FROM judged_{table} WHERE reason NOT IN ('out_of_range', 'duplicate')""")

REFRESH_WAREHOUSE_STRICT = f"""{CLEANED_LAKE_CTES}
SELECT table_name, faults, first_fault_line, replaced, if(replaced, new_rows, old_rows) AS rows_after
FROM (SELECT *, sum(faults) OVER () = 0 AS replaced FROM ({_FAULTS}))"""

RESUME_REFRESH = f"""{CLEANED_LAKE_CTES}
SELECT r.*, title, country FROM ratings r JOIN movies m ON m.id = r.movie_id JOIN users u ON u.id = r.user_id"""

LAKE_REJECTS = CLEANED_LAKE_CTES + _union_all_tables("""
    line_no, raw_id, reason, if(reason = 'duplicate', first_line, NULL) AS first_line_no
    FROM judged_{table} WHERE reason IS NOT NULL""")

LOAD_EXTERNAL_DATABASE = """
SELECT 'movies' AS table_name, count(*) AS row_count, 2 * count(*) - count(genre) - count(year) AS null_cells,
       coalesce(sum(length(concat(title, genre))), 0)::BIGINT AS text_chars,
       coalesce(sum(year), 0)::BIGINT AS number_sum
FROM dw_movies
UNION ALL SELECT 'users', count(*), 2 * count(*) - count(age) - count(country),
                 coalesce(sum(length(concat(name, country))), 0)::BIGINT, coalesce(sum(age), 0)::BIGINT
FROM dw_users
UNION ALL SELECT 'ratings', count(*), 3 * count(*) - count(user_id) - count(movie_id) - count(score),
                 0, coalesce(sum(score), 0)::BIGINT
FROM dw_ratings
WHERE (user_id IS NULL OR user_id IN (SELECT id FROM dw_users))
  AND (movie_id IS NULL OR movie_id IN (SELECT id FROM dw_movies)) AND coalesce(score, 1) BETWEEN 1 AND 5"""

_COUNTRY_MART = f"SELECT country, {RATING_METRICS} FROM ratings JOIN users ON users.id = user_id GROUP BY country"

INGEST_AND_REFRESH = f"""
WITH added AS ({ACCEPTED_RATING_REQUESTS}),
grown_users AS (
    SELECT * FROM lake_users
    UNION ALL SELECT (SELECT coalesce(max(line_no), 0) FROM lake_users) + row_number() OVER (ORDER BY seq),
                     user_id, {trim("user_name")}, '', ''
              FROM added WHERE outcome = 'created'
), grown_ratings AS (
    SELECT * EXCLUDE (comment) FROM lake_ratings
    UNION ALL SELECT (SELECT coalesce(max(line_no), 0) FROM lake_ratings) + row_number() OVER (ORDER BY seq),
                     id::VARCHAR, user_id, movie_id, score::VARCHAR
              FROM added
)""" + _compare_marts_sql(
    CLEANED_LAKE_CTES + _COUNTRY_MART,
    _cleaned_lake_ctes("grown_users", "grown_ratings") + _COUNTRY_MART,
    "country",
)

UPSERT_MOVIES = f"""{CLEANED_LAKE_CTES}
SELECT *, 'inserted' AS action FROM movies WHERE id NOT IN (SELECT id FROM dw_movies)
UNION ALL SELECT *, 'kept' FROM dw_movies WHERE id NOT IN (SELECT id FROM movies)
UNION ALL SELECT *, 'unchanged' FROM (FROM movies INTERSECT FROM dw_movies)
UNION ALL SELECT *, 'updated' FROM (FROM movies EXCEPT FROM dw_movies) WHERE id IN (SELECT id FROM dw_movies)"""

MERGE_USER_HISTORY = f"""{CLEANED_LAKE_CTES}
SELECT id, row_number() OVER (PARTITION BY id ORDER BY turn)::INT AS version, name, age, country,
       turn = max(turn) OVER (PARTITION BY id) AS is_current
FROM (SELECT *, 1 AS turn FROM dw_users UNION ALL SELECT *, 2 FROM (FROM users EXCEPT FROM dw_users))"""

APPEND_NEW_RATINGS = f"""{CLEANED_LAKE_CTES}
SELECT *, CASE WHEN id IN (SELECT id FROM (FROM clean_ratings INTERSECT FROM dw_ratings)) THEN 'already_loaded'
               WHEN id IN (SELECT id FROM dw_ratings) THEN 'id_conflict'
               WHEN user_id NOT IN (SELECT id FROM users UNION SELECT id FROM dw_users) THEN 'unknown_user'
               WHEN movie_id NOT IN (SELECT id FROM movies UNION SELECT id FROM dw_movies) THEN 'unknown_movie'
               ELSE 'appended' END AS outcome
FROM clean_ratings"""


def _genre_mart_sql(ratings_table: str) -> str:
    return f"SELECT genre, {RATING_METRICS} FROM {ratings_table} JOIN dw_movies m ON m.id = movie_id GROUP BY genre"


UPDATE_GENRE_MART = f"""{CLEANED_LAKE_CTES},
incoming AS (SELECT * FROM clean_ratings WHERE movie_id IN (SELECT id FROM dw_movies)),
upserted AS (FROM incoming UNION ALL FROM dw_ratings WHERE id NOT IN (SELECT id FROM incoming))
{_compare_marts_sql(_genre_mart_sql("dw_ratings"), _genre_mart_sql("upserted"), "genre")}"""


def _table_diff_sql(table: str) -> str:
    diff_exprs = ", ".join(
        f"if(n.{name} IS DISTINCT FROM o.{name}, '{name}', NULL)"
        for name in COLUMNS[table][1:]
    )
    return f"""
    SELECT '{table}' AS table_name, coalesce(n.id, o.id) AS id,
           if(n.id = o.id, concat_ws(',', {diff_exprs}), '') AS changed_columns,
           CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed'
                WHEN changed_columns = '' THEN 'same' ELSE 'changed' END AS change
    FROM {table} n FULL JOIN dw_{table} o ON n.id = o.id"""


RECONCILE_LAKE_WAREHOUSE = f"""{CLEANED_LAKE_CTES}
SELECT table_name, change, changed_columns, count(*) AS ids, min(id) AS min_id
FROM ({" UNION ALL ".join(map(_table_diff_sql, TABLES))}) GROUP BY ALL"""

RECOVER_REJECTED_RATINGS = f"""{CLEANED_LAKE_CTES},
distinct_ratings AS (
    SELECT *, line_no > first_line AS clashes FROM judged_ratings WHERE fault IS NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY id, user_id, movie_id)
)
SELECT line_no, id AS old_id,
       if(clashes, {top_id("lake_ratings")} + row_number() OVER (PARTITION BY clashes ORDER BY line_no), id) AS id,
       user_id, movie_id, score::INT AS score,
       user_id NOT IN (SELECT id FROM users) AS placeholder_user,
       movie_id NOT IN (SELECT id FROM movies) AS placeholder_movie
FROM distinct_ratings WHERE reason IS NOT NULL"""
