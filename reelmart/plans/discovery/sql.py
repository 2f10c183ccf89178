"""DuckDB reference queries that define the expected graph analytics results over the dataset's tables.

These queries compare all pairs, so they are only suitable for small datasets.
"""

_LINKING = "dw_ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL"
_PAIRS = f"SELECT DISTINCT user_id, movie_id FROM {_LINKING}"


def _latest_votes_sql(condition: str) -> str:
    return f"SELECT user_id, movie_id, arg_max(score, id) AS score FROM {_LINKING} AND {condition} GROUP BY ALL"


SIMILAR_MOVIES = f"""
WITH pairs AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience FROM ({_PAIRS}))
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id)::INT AS position,
       other_movie_id, common_raters, similarity
FROM (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS common_raters,
           count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.audience, b.audience HAVING count(*) >= 2
) QUALIFY position <= 10"""

MOVIE_SCORE_CORRELATION = f"""
WITH votes AS ({_latest_votes_sql("score IS NOT NULL")})
SELECT movie_a, movie_b, count(*) AS common_raters,
       CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN NULL
            WHEN count(*) * sum(x * y) = sum(x) * sum(y) THEN 0 ELSE corr(x, y) END AS correlation
FROM (SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, a.score::BIGINT AS x, b.score AS y
      FROM votes a JOIN votes b ON a.user_id = b.user_id AND a.movie_id < b.movie_id)
GROUP BY movie_a, movie_b HAVING count(*) >= 20"""

LIKED_TOGETHER_RULES = f"""
WITH likes AS ({_PAIRS} AND score >= 4),
everyone AS (SELECT count(DISTINCT user_id) AS n, greatest(10, n / 1000) AS needed FROM likes),
ones AS (SELECT movie_id, count(*) AS fans FROM likes GROUP BY movie_id),
liked_twos AS (
    SELECT a.user_id, a.movie_id AS x, b.movie_id AS y, count(*) OVER (PARTITION BY x, y) AS fans
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
    QUALIFY fans >= (SELECT needed FROM everyone)
),
twos AS (SELECT DISTINCT x, y, fans FROM liked_twos),
threes AS (
    SELECT a.x, a.y, b.y AS z, count(*) AS fans
    FROM liked_twos a JOIN liked_twos b ON a.user_id = b.user_id AND a.y = b.x
    GROUP BY ALL HAVING count(*) >= (SELECT needed FROM everyone)
),
rules (if_movie_1, if_movie_2, then_movie, fans) AS (
    SELECT x, y, z, fans FROM threes UNION ALL SELECT x, z, y, fans FROM threes
    UNION ALL SELECT y, z, x, fans FROM threes
    UNION ALL SELECT x, NULL, y, fans FROM twos UNION ALL SELECT y, NULL, x, fans FROM twos
)
SELECT rules.*, rules.fans / coalesce(twos.fans, given.fans) AS confidence,
       confidence / (wanted.fans / (SELECT n FROM everyone)) AS lift
FROM rules JOIN ones given ON given.movie_id = if_movie_1 JOIN ones wanted ON wanted.movie_id = then_movie
LEFT JOIN twos ON x = if_movie_1 AND y = if_movie_2"""


def _unroll_iterations(step: str, iterations: int) -> str:
    return ", ".join(
        step.format(now=iteration, before=iteration - 1)
        for iteration in range(1, iterations + 1)
    )


_WALK = """rank_{now} AS MATERIALIZED (
    SELECT target AS node, 0.15 / (SELECT count(*) FROM rank_0) + 0.85 * sum(value * share) AS value
    FROM arcs JOIN rank_{before} USING (node) GROUP BY target)"""

MOVIE_PAGERANK = f"""
WITH votes AS ({_latest_votes_sql("score BETWEEN 1 AND 5")}),
arcs AS MATERIALIZED (
    SELECT node, target, score / sum(score) OVER (PARTITION BY node) AS share
    FROM (SELECT 'u' || user_id AS node, 'm' || movie_id AS target, score FROM votes
          UNION ALL SELECT 'm' || movie_id, 'u' || user_id, score FROM votes)
),
rank_0 AS MATERIALIZED (SELECT node, 1 / count(*) OVER () AS value FROM arcs GROUP BY node),
{_unroll_iterations(_WALK, 20)}
SELECT node[2:]::BIGINT AS movie_id, value AS pagerank FROM rank_20 WHERE node LIKE 'm%'"""

_FIT = """movies_{now} AS MATERIALIZED (
    SELECT movie_id, count(*) AS ratings, sum(rest - bias) / (count(*) + 5) AS bias
    FROM centred JOIN users_{before} USING (user_id) GROUP BY movie_id
), users_{now} AS MATERIALIZED (
    SELECT user_id, sum(rest - bias) / (count(*) + 5) AS bias
    FROM centred JOIN movies_{now} USING (movie_id) GROUP BY user_id)"""

BIAS_ADJUSTED_MOVIE_SCORES = f"""
WITH centred AS MATERIALIZED (SELECT *, score - avg(score) OVER () AS rest FROM {_LINKING} AND score IS NOT NULL),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM centred),
{_unroll_iterations(_FIT, 10)}
SELECT movie_id, ratings, (SELECT avg(score) FROM centred) + bias AS adjusted_score FROM movies_10"""

_WEIGH = """movies_{now} AS MATERIALIZED (
    SELECT movie_id, sum(trust * score) / sum(trust) AS consensus
    FROM cast_votes JOIN users_{before} USING (user_id) GROUP BY movie_id
), users_{now} AS MATERIALIZED (
    SELECT user_id, count(*) AS votes, 1 / (1 + avg((score - consensus) ** 2)) AS trust
    FROM cast_votes JOIN movies_{now} USING (movie_id) GROUP BY user_id)"""

RATER_TRUST_WEIGHTS = f"""
WITH cast_votes AS MATERIALIZED ({_latest_votes_sql("score IS NOT NULL")}),
users_0 AS (SELECT DISTINCT user_id, 1::DOUBLE AS trust FROM cast_votes),
{_unroll_iterations(_WEIGH, 10)}
SELECT * FROM users_10"""
