"""DuckDB reference SQL for the mart queries, run against the dataset's tables."""

from reelmart.functions.sql import AGE_GROUP, AVG_SCORE, RATING_METRICS, rounded_ratio

_RATINGS_JOIN_MOVIES = "dw_ratings r JOIN dw_movies m ON m.id = r.movie_id"
_RATINGS_JOIN_USERS = "dw_ratings r JOIN dw_users u ON u.id = r.user_id"
_RATINGS_JOIN_DIMENSIONS = f"{_RATINGS_JOIN_MOVIES} JOIN dw_users u ON u.id = r.user_id"
_ORDER_BY_SCORE_AND_COUNT = "avg_score DESC NULLS FIRST, total_ratings DESC"

TOP_MOVIES = f"""
SELECT title, genre, {RATING_METRICS} FROM {_RATINGS_JOIN_MOVIES} GROUP BY title, genre
ORDER BY {_ORDER_BY_SCORE_AND_COUNT}, title, genre NULLS LAST LIMIT 10"""

AVG_RATING_BY_COUNTRY = (
    f"SELECT country, {RATING_METRICS} FROM {_RATINGS_JOIN_USERS} GROUP BY country"
)

AVG_RATING_BY_AGE_GROUP = f"SELECT {AGE_GROUP} AS age_group, {RATING_METRICS} FROM {_RATINGS_JOIN_USERS} GROUP BY 1"

BEST_GENRE = f"""
SELECT genre, {RATING_METRICS} FROM {_RATINGS_JOIN_MOVIES} GROUP BY genre ORDER BY {_ORDER_BY_SCORE_AND_COUNT}, genre NULLS LAST LIMIT 1"""

BEST_GENRE_ADHOC = f"""
SELECT genre, avg_score AS media_avaliacao, total_ratings AS total_avaliacoes FROM ({BEST_GENRE})"""

MOST_RATED_MOVIES = f"""
SELECT title, count(*) AS total_avaliacoes FROM {_RATINGS_JOIN_MOVIES} GROUP BY title ORDER BY 2 DESC, 1 LIMIT 5"""

TOP_COUNTRY = f"""
SELECT country, count(*) AS total_avaliacoes FROM {_RATINGS_JOIN_USERS} GROUP BY country
ORDER BY 2 DESC, 1 NULLS LAST LIMIT 1"""

TOP_COUNTRY_REVIEWS = (
    f"SELECT country, total_avaliacoes AS total_reviews FROM ({TOP_COUNTRY})"
)

REGISTER_MARTS = f"""
SELECT 'top_movies' AS view_name, title AS label, genre, avg_score, total_ratings FROM ({TOP_MOVIES})
UNION ALL SELECT 'avg_rating_by_country', country, NULL, avg_score, total_ratings
          FROM ({AVG_RATING_BY_COUNTRY})
UNION ALL SELECT 'avg_rating_by_age_group', age_group, NULL, avg_score, total_ratings
          FROM ({AVG_RATING_BY_AGE_GROUP})
UNION ALL SELECT 'best_genre', genre, NULL, avg_score, total_ratings FROM ({BEST_GENRE})"""

ANALYTICS_REPORT = f"""
SELECT 1 AS section, row_number() OVER (ORDER BY {_ORDER_BY_SCORE_AND_COUNT}, title, genre NULLS LAST)::INT AS position,
       title AS label, genre, avg_score, total_ratings
FROM ({TOP_MOVIES})
UNION ALL SELECT 2, 1, genre, NULL, avg_score, total_ratings FROM ({BEST_GENRE})
UNION ALL SELECT 3, 1, country, NULL, NULL, total_avaliacoes FROM ({TOP_COUNTRY})
UNION ALL SELECT 4, row_number() OVER (ORDER BY avg_score DESC NULLS FIRST, age_group)::INT,
                 age_group, NULL, avg_score, total_ratings
          FROM ({AVG_RATING_BY_AGE_GROUP})"""

ADHOC_ANALYTICS = f"""
SELECT 1 AS statement, 1 AS position, genre AS label, media_avaliacao, total_avaliacoes
FROM ({BEST_GENRE_ADHOC})
UNION ALL SELECT 2, row_number() OVER (ORDER BY total_avaliacoes DESC, title)::INT, title, NULL, total_avaliacoes
          FROM ({MOST_RATED_MOVIES})
UNION ALL SELECT 3, 1, country, NULL, total_avaliacoes FROM ({TOP_COUNTRY})"""

RATINGS_WIDE = f"""
SELECT r.id, user_id, movie_id, score, title, genre, year, age, country, {AGE_GROUP} AS age_group
FROM {_RATINGS_JOIN_DIMENSIONS}"""

TOP_MOVIES_PER_GENRE = f"""
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY {_ORDER_BY_SCORE_AND_COUNT}, title)::INT AS position,
       title, avg_score, total_ratings
FROM (SELECT genre, title, {RATING_METRICS} FROM {_RATINGS_JOIN_MOVIES} GROUP BY genre, title)
QUALIFY position <= 10"""

MOST_RATED_MOVIES_PER_COUNTRY = f"""
SELECT country, row_number() OVER (PARTITION BY country ORDER BY total_ratings DESC, title)::INT AS position,
       title, total_ratings, total_ratings / sum(total_ratings) OVER (PARTITION BY country) AS country_share
FROM (SELECT country, title, count(*) AS total_ratings FROM {_RATINGS_JOIN_DIMENSIONS} GROUP BY country, title)
QUALIFY position <= 5"""

BEST_GENRE_PER_AUDIENCE = f"""
SELECT * FROM (SELECT country, age_group, genre, {RATING_METRICS} FROM ({RATINGS_WIDE}) GROUP BY 1, 2, 3)
QUALIFY row_number() OVER (PARTITION BY country, age_group ORDER BY {_ORDER_BY_SCORE_AND_COUNT}, genre NULLS LAST) = 1"""

RATING_CUBE = f"""
SELECT grouping(genre, country, age_group)::INT AS rolled_up, genre, country, age_group,
       {RATING_METRICS}, count(DISTINCT user_id) AS raters
FROM ({RATINGS_WIDE}) GROUP BY CUBE (genre, country, age_group) HAVING count(*) > 0"""

GENRE_BY_DECADE = f"""
SELECT *, total_ratings / nullif(sum(total_ratings) OVER (PARTITION BY decade), 0) AS decade_share
FROM (
    SELECT genre, CASE WHEN year > 0 THEN year // 10 * 10 END AS decade, count(DISTINCT m.id) AS movies,
           count(DISTINCT r.movie_id) AS rated_movies, {AVG_SCORE} AS avg_score, count(r.id) AS total_ratings
    FROM dw_movies m LEFT JOIN dw_ratings r ON m.id = r.movie_id GROUP BY 1, 2
)"""

WEIGHTED_MOVIE_RANKING = f"""
WITH votes AS (
    SELECT movie_id, title, score FROM {_RATINGS_JOIN_MOVIES} WHERE user_id IS NOT NULL AND score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY r.id DESC) = 1
), scored AS (
    SELECT movie_id, title, count(*) AS votes,
           100 * sum(score) + 25 * (SELECT round(100 * {AVG_SCORE})::BIGINT FROM votes) AS hundredths
    FROM votes GROUP BY movie_id, title
)
SELECT movie_id, title, votes, {rounded_ratio("hundredths", "(100 * (votes + 25))", 6)} AS weighted_score,
       row_number() OVER (ORDER BY weighted_score DESC, votes DESC, movie_id) AS position
FROM scored"""

MOVIE_SCORE_DISTRIBUTION = f"""
SELECT m.id AS movie_id,
       {", ".join(f"count(*) FILTER (score = {score}) AS stars_{score}" for score in range(1, 6))},
       median(score)::DOUBLE AS median_score, stddev_samp(score) AS score_stddev
FROM dw_movies m LEFT JOIN dw_ratings r ON m.id = r.movie_id AND score BETWEEN 1 AND 5 GROUP BY m.id"""

USER_RATING_PROFILES = f"""
WITH rated AS (SELECT r.*, genre FROM {_RATINGS_JOIN_MOVIES})
SELECT u.id AS user_id, count(r.id) AS total_ratings, {AVG_SCORE} AS avg_score,
       count(DISTINCT movie_id) AS movies, count(DISTINCT genre) AS genres,
       (SELECT genre FROM rated WHERE user_id = u.id AND genre IS NOT NULL
        GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 1) AS favourite_genre,
       arg_max(movie_id, r.id) AS last_movie_id
FROM dw_users u LEFT JOIN rated r ON r.user_id = u.id GROUP BY u.id"""

RATING_CONCENTRATION = """
WITH counts AS (
    SELECT 'movie' AS side, count(*) AS n FROM dw_ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
    UNION ALL SELECT 'user', count(*) FROM dw_ratings WHERE user_id IS NOT NULL GROUP BY user_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY side ORDER BY n DESC) AS place FROM counts
), cuts AS (
    SELECT side, unnest(range(1, 101))::INT AS top_percent, count(*) AS all_ids, sum(n) AS all_ratings
    FROM counts GROUP BY side
)
SELECT cuts.side, top_percent, count(*) AS ids, sum(n)::BIGINT AS ratings, min(n) AS min_ratings,
       sum(n) / all_ratings AS rating_share
FROM cuts JOIN ranked ON ranked.side = cuts.side AND place <= (all_ids * top_percent + 99) // 100
GROUP BY cuts.side, top_percent, all_ratings"""

EXPORT_SQL_RESULT = f"""
SELECT titles.*, mart.avg_score AS country_avg_score
FROM (SELECT country, title, {RATING_METRICS} FROM {_RATINGS_JOIN_DIMENSIONS} GROUP BY country, title) titles
JOIN ({AVG_RATING_BY_COUNTRY}) mart ON mart.country IS NOT DISTINCT FROM titles.country"""

PUBLISH_EXTERNAL_MARTS = f"""
WITH admissible AS (
    SELECT * FROM dw_ratings
    WHERE (score BETWEEN 1 AND 5) IS NOT FALSE
      AND (user_id IS NULL OR user_id IN (SELECT id FROM dw_users))
      AND (movie_id IS NULL OR movie_id IN (SELECT id FROM dw_movies))
)
{REGISTER_MARTS.replace("dw_ratings", "admissible")}"""
