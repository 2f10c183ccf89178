"""DuckDB reference SQL for the listing queries, run against the dataset's tables.

The CSV drop scans are tested against a character-by-character CSV reader instead.
"""

from reelmart.functions.sql import number, trim

MOVIE_CATALOG = f"""
WITH totals AS (
    SELECT id, count(*) AS ratings_count, count(score) AS usable, floor(sum(score))::HUGEINT AS points
    FROM (SELECT {trim("movie_id")} AS id, if({trim("score")} = '', 0, {number("score")}) AS score
          FROM lake_ratings)
    GROUP BY id
)
SELECT line_no, id, title, genre, if(year = '', 's/ano', year) AS year,
       coalesce(((points - (points % usable + usable) % usable) // usable)::VARCHAR, '—') AS avg_rating,
       coalesce(ratings_count, 0) AS ratings_count
FROM (SELECT line_no, {", ".join(f"{trim(name)} AS {name}" for name in ("id", "title", "genre", "year"))}
      FROM lake_movies)
LEFT JOIN totals USING (id)"""

LIST_USERS = f"""
SELECT line_no, {", ".join(f"{trim(name)} AS {name}" for name in ("id", "name", "age", "country"))}
FROM lake_users"""

OVERWRITE_CSV = """
SELECT line_no, coalesce(id, '') AS id, coalesce(title, '') AS title,
       coalesce(genre, '') AS genre, coalesce(year, '') AS year
FROM lake_movies"""
