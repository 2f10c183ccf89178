"""DuckDB reference queries that compute each streaming job's expected final output from the dataset tables."""

from reelmart.functions.sql import rounded_ratio, trim
from reelmart.plans.etl.sql import CLEANED_LAKE_CTES
from reelmart.plans.ingest.sql import ADD_RATINGS, VALIDATED_RATING_REQUESTS
from reelmart.plans.listings.sql import MOVIE_CATALOG
from reelmart.plans.marts.sql import REGISTER_MARTS


def _named_requests_sql(table: str, name_col: str) -> str:
    return f"(SELECT *, {trim(name_col)} AS who FROM {table} WHERE sent_at IS NOT NULL AND who != '')"


STREAM_ADD_RATINGS = (
    f"SELECT seq, id, user_id, movie_id, score FROM ({ADD_RATINGS}) WHERE status = 201"
)

STREAM_CLEAN_RATINGS = f"""{CLEANED_LAKE_CTES}
SELECT id, user_id, movie_id, score::INT AS score, line_no FROM judged_ratings WHERE reason IS NULL"""

STREAM_MOVIE_CATALOG = (
    f"SELECT line_no, id, title, avg_rating, ratings_count FROM ({MOVIE_CATALOG})"
)

STREAM_MARTS = f"SELECT view_name AS mart, label, genre, avg_score, total_ratings FROM ({REGISTER_MARTS})"

STREAM_REQUEST_OUTCOMES = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(sent_at))) AS hour_start, coalesce(reason, 'accepted') AS outcome,
       count(*) AS requests, count(*) FILTER ({trim("user_name")} = '') AS anonymous
FROM ({VALIDATED_RATING_REQUESTS}) WHERE sent_at IS NOT NULL GROUP BY 1, 2"""

STREAM_TRENDING_MOVIES = f"""
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movie_id)::INT AS position,
       movie_id, count(*) AS ratings, {rounded_ratio("sum(billionths)", "(count(*) * 1000000000)")} AS avg_score
FROM (
    SELECT time_bucket(INTERVAL 6 HOUR, make_timestamp(epoch_us(sent_at))) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start,
           movie_id, (score * 1000000000)::BIGINT AS billionths
    FROM ({VALIDATED_RATING_REQUESTS}) WHERE sent_at IS NOT NULL AND reason IS NULL
) GROUP BY window_start, movie_id QUALIFY position <= 5"""

STREAM_RATING_SESSIONS = f"""
SELECT who AS user_name, make_timestamp(epoch_us(min(sent_at))) AS session_start,
       make_timestamp(epoch_us(max(sent_at))) AS session_end,
       count(*) AS requests, count(DISTINCT nullif(movie_id, '')) AS movies
FROM (
    SELECT *, count(*) FILTER (idle > 1800000000) OVER (PARTITION BY who ORDER BY sent_at) AS visit
    FROM (SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY who ORDER BY sent_at) AS idle
          FROM {_named_requests_sql("rating_requests", "user_name")})
) GROUP BY who, visit"""

STREAM_RESUBMISSIONS = """
SELECT seq, lag(seq) OVER alike AS previous_seq, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER alike AS gap_micros
FROM rating_requests WHERE sent_at IS NOT NULL AND user_name != ''
WINDOW alike AS (PARTITION BY movie_id, user_name, score ORDER BY sent_at, seq)
QUALIFY gap_micros <= 10000000"""

STREAM_SIGNUP_ACTIVATION = f"""
SELECT s.seq AS signup_seq, count(r.seq) AS ratings, first(r.seq ORDER BY r.sent_at, r.seq) AS first_rating_seq
FROM {_named_requests_sql("user_requests", "name")} s LEFT JOIN {_named_requests_sql("rating_requests", "user_name")} r
  ON s.who = r.who AND epoch_us(r.sent_at) - epoch_us(s.sent_at) BETWEEN 0 AND 3600000000
GROUP BY s.seq"""
