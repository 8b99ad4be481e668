"""DuckDB reference queries for the `factors` plans that can be expressed in SQL."""

from tastemill.plans.ratings_sql import VALID_RATINGS

BASELINE_ERRORS = f"""
WITH train AS (
    SELECT *, rating - avg(rating) OVER () AS gap FROM ({VALID_RATINGS}) WHERE year(rated_at) < 2024
), by_movie AS (
    SELECT movie_id, sum(gap) / (count(*) + 10) AS movie_bias FROM train GROUP BY movie_id
), by_user AS (
    SELECT user_id, sum(gap - movie_bias) / (count(*) + 10) AS user_bias
    FROM train JOIN by_movie USING (movie_id) GROUP BY user_id
), test AS (
    FROM ({VALID_RATINGS}) LEFT JOIN by_movie USING (movie_id) LEFT JOIN by_user USING (user_id)
    WHERE year(rated_at) >= 2024
), estimates AS (
    SELECT predictor, rating,
           mean + with_movie * coalesce(movie_bias, 0) + with_user * coalesce(user_bias, 0) AS raw,
           rating - CASE WHEN raw < 1 THEN 1 WHEN raw > 5 THEN 5 ELSE raw END AS miss
    FROM (VALUES ('mean', 0, 0), ('movie', 1, 0), ('movie_user', 1, 1))
         predictors(predictor, with_movie, with_user)
    CROSS JOIN (SELECT avg(rating) AS mean FROM train)
    LEFT JOIN test ON true
)
SELECT predictor, count(rating) AS test_rows, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM estimates GROUP BY predictor
"""
