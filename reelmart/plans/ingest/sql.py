"""DuckDB reference SQL for the expected results of the ingest queries over the dataset's tables.

Queries in which each id depends on earlier ones are tested against a sequential implementation instead.
"""

from reelmart.functions.sql import number, top_id, trim
from reelmart.schemas import DATASET_SCHEMAS, TABLES

ADD_MOVIES = f"""
SELECT seq, if(id IS NULL, 400, 201) AS status, if(id IS NULL, 'missing_field', NULL) AS reason,
       id, added.title, added.genre, added.year
FROM movie_requests LEFT JOIN (
    SELECT seq, {top_id("lake_movies")} + row_number() OVER (ORDER BY seq) AS id,
           title, genre, coalesce(year, '') AS year
    FROM movie_requests WHERE title != '' AND genre != ''
) added USING (seq)"""

VALIDATED_RATING_REQUESTS = f"""
SELECT * REPLACE ({number("score")} AS score),
       CASE WHEN coalesce(movie_id, '') = '' OR score IS NULL THEN 'missing_field'
            WHEN ({number("score")} BETWEEN 1 AND 5) IS NOT TRUE THEN 'bad_score'
            WHEN movie_id NOT IN (SELECT {trim("id")} FROM lake_movies) THEN 'unknown_movie' END AS reason
FROM rating_requests"""


def _resolved_users_sql(requests_table: str) -> str:
    return f"""
    WITH named AS (
        SELECT seq, name, known_id, min(seq) OVER (PARTITION BY name) AS first_seq
        FROM (SELECT seq, {trim("user_name")} AS name FROM {requests_table})
        LEFT JOIN (
            SELECT {trim("name")} AS name, arg_min({trim("id")}, line_no) AS known_id FROM lake_users GROUP BY 1
        ) USING (name)
    )
    SELECT seq, '0' AS user_id, 'anonymous' AS outcome FROM named WHERE name = ''
    UNION ALL SELECT seq, known_id, 'known' FROM named WHERE name != '' AND known_id IS NOT NULL
    UNION ALL SELECT seq, ({top_id("lake_users")} + dense_rank() OVER (ORDER BY first_seq))::VARCHAR,
                     if(seq = first_seq, 'created', 'reused')
              FROM named WHERE name != '' AND known_id IS NULL"""


GET_OR_CREATE_USERS = _resolved_users_sql("rating_requests")

ACCEPTED_RATING_REQUESTS = f"""
WITH accepted AS (SELECT * FROM ({VALIDATED_RATING_REQUESTS}) WHERE reason IS NULL)
SELECT seq, {top_id("lake_ratings")} + row_number() OVER (ORDER BY seq) AS id,
       user_id, movie_id, score, user_name, outcome
FROM accepted JOIN ({_resolved_users_sql("accepted")}) USING (seq)"""

ADD_RATINGS = f"""
SELECT seq, CASE WHEN reason IS NULL THEN 201 WHEN reason = 'unknown_movie' THEN 404 ELSE 400 END AS status,
       reason, id, user_id, added.movie_id, added.score::VARCHAR::DOUBLE AS score
FROM ({VALIDATED_RATING_REQUESTS}) LEFT JOIN ({ACCEPTED_RATING_REQUESTS}) added USING (seq)"""

COMPACT_LAKE = " UNION ALL BY NAME ".join(f"""
    SELECT '{table}' AS table_name, row_number() OVER (ORDER BY line_no) AS position,
           {", ".join(f"coalesce({name}, '') AS {name}" for name in DATASET_SCHEMAS[f"lake_{table}"].fieldNames()[1:])}
    FROM lake_{table}""" for table in TABLES)
