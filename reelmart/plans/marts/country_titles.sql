-- The country mart broken down by title, beside each country's overall mean.
SELECT titles.country, title, titles.avg_score, titles.total_ratings, mart.avg_score AS country_avg_score
FROM (
    SELECT country, title, count(*) AS total_ratings,
           CAST(round(try_divide(CAST(sum(score) AS DECIMAL(19, 0)), count(score)), 2) AS DOUBLE) AS avg_score
    FROM ratings
    JOIN users ON users.id = user_id
    JOIN movies ON movies.id = movie_id
    GROUP BY country, title
) titles
JOIN avg_rating_by_country mart ON mart.country <=> titles.country
