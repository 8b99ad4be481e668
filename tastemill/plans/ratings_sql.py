"""DuckDB reference queries for the `ratings` plans."""

# Ratings with a non-null user ID and a rating that is neither null nor NaN.
VALID_RATINGS = "SELECT * FROM ratings WHERE user_id IS NOT NULL AND NOT isnan(rating)"

# Each user's latest five-star rating in the given ratings table.
_FAVORITES_TEMPLATE = """
    SELECT user_id, movie_id, rated_at FROM {log} WHERE user_id IS NOT NULL AND rating = 5
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, movie_id) = 1
"""
FAVORITES = _FAVORITES_TEMPLATE.format(log="ratings")

# CTEs for the catalog joined to the filtered ratings, the popular titles and their matrix cells.
WITH_MATRIX_WHERE = f"""
WITH RECURSIVE log AS (
    SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating) FROM ratings WHERE {{condition}}
), joined AS (
    FROM movies LEFT JOIN log USING (movie_id)
), popular AS (
    SELECT title FROM joined GROUP BY title HAVING count(*) > 1000
), cells AS (
    SELECT user_id, title, avg(rating) AS rating, count(*) AS rating_count
    FROM joined SEMI JOIN popular USING (title)
    WHERE user_id IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
), favorites AS ({_FAVORITES_TEMPLATE.format(log="log")})"""

WITH_MATRIX = WITH_MATRIX_WHERE.format(condition="true")

MOVIES_WITH_RATINGS = f"""{WITH_MATRIX}
SELECT *, count(*) OVER (PARTITION BY title) <= 1000 AS is_rare FROM joined
"""

TITLE_RATING_COUNTS = f"""{WITH_MATRIX}
SELECT title, row_number() OVER (ORDER BY count(*) DESC, title) AS rank,
       count(DISTINCT movie_id) AS movie_count, count(*) AS row_count,
       count(DISTINCT user_id) AS raters, count(*) <= 1000 AS is_rare
FROM joined GROUP BY title
"""

USER_TITLE_MATRIX = f"{WITH_MATRIX} FROM cells"

USER_TITLE_MATRIX_WIDE = f"{WITH_MATRIX} SELECT user_id, title, rating FROM cells"

USER_WATCH_LISTS = f"""{WITH_MATRIX}
SELECT user_id, count(*) AS watched, string_agg(title, chr(10) ORDER BY title) AS titles,
       count(*) * 60 / 100 AS overlap_threshold
FROM cells GROUP BY user_id
"""

TITLE_RATING_VECTORS = f"""{WITH_MATRIX}
SELECT title, user_id, rating FROM cells SEMI JOIN title_requests USING (title)
"""

TITLE_KEYWORD_SEARCH = f"""{WITH_MATRIX}
SELECT DISTINCT asked.title AS keyword, known.title
FROM title_requests asked
JOIN (SELECT DISTINCT title FROM cells) known ON contains(known.title, asked.title)
"""

RATING_LOOKUP = f"""{WITH_MATRIX}
SELECT request_id, user_id, movie_id, title, rating
FROM pair_requests LEFT JOIN movies USING (movie_id) LEFT JOIN cells USING (user_id, title)
"""

LATEST_FAVORITES = f"""
SELECT user_id, movie_id, title, rated_at FROM ({FAVORITES}) LEFT JOIN movies USING (movie_id)
"""

CHOSEN_TITLE_TRAINING_SET = f"""
SELECT user_id, movie_id, title, rating, rating BETWEEN 1 AND 5 AS in_scale
FROM ({VALID_RATINGS}) JOIN movies USING (movie_id) WHERE title IN (SELECT title FROM title_requests)
"""
