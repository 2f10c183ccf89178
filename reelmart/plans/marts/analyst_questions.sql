-- Which genre is rated best?
WITH per_movie AS (
    SELECT movie_id AS id, sum(score) AS points, count(score) AS scored, count(*) AS given
    FROM ratings GROUP BY movie_id
)
SELECT genre,
       CAST(round(try_divide(CAST(sum(points) AS DECIMAL(19, 0)), sum(scored)), 2) AS DOUBLE) AS media_avaliacao,
       sum(given) AS total_avaliacoes
FROM per_movie JOIN movies USING (id)
GROUP BY genre
ORDER BY media_avaliacao DESC NULLS FIRST, total_avaliacoes DESC, genre NULLS LAST
LIMIT 1;

-- Which five titles are rated most often?
WITH per_movie AS (SELECT movie_id AS id, count(*) AS given FROM ratings GROUP BY movie_id)
SELECT title, sum(given) AS total_avaliacoes
FROM per_movie JOIN movies USING (id)
GROUP BY title
ORDER BY total_avaliacoes DESC, title
LIMIT 5;

-- Which country rates most often?
WITH per_user AS (SELECT user_id AS id, count(*) AS given FROM ratings GROUP BY user_id)
SELECT country, sum(given) AS total_avaliacoes
FROM per_user JOIN users USING (id)
GROUP BY country
ORDER BY total_avaliacoes DESC, country NULLS LAST
LIMIT 1;
