"""DuckDB reference queries for the final results of the `streams` plans."""

from tastemill.plans.ratings_sql import FAVORITES, USER_TITLE_MATRIX, WITH_MATRIX
from tastemill.plans.services_sql import SELECT_PAIR_RULES, WITH_BASKETS, WITH_RULES

STREAM_MONTHLY_BASKETS = f"""{WITH_BASKETS}
SELECT basket_id, string_agg(DISTINCT service, ',' ORDER BY service) AS services,
       count(*) AS purchases, max(created_at) AS last_purchase
FROM (SELECT DISTINCT * FROM purchases) GROUP BY basket_id
"""

STREAM_SERVICE_PAIR_RULES = f"""{WITH_BASKETS}
, held AS (SELECT basket_id, service AS item FROM members){SELECT_PAIR_RULES}"""

STREAM_PURCHASE_RECOMMENDATIONS = f"""{WITH_RULES}
SELECT DISTINCT user_id, service, created_at, recommended, lift
FROM purchases LEFT JOIN lists ON seed = service AND rank = 1
"""

STREAM_TITLE_POPULARITY = f"""{WITH_MATRIX}
SELECT title, count(*) AS row_count, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at,
       title IN (FROM popular) AS is_popular
FROM log JOIN movies USING (movie_id) GROUP BY title
"""

STREAM_RATING_CELLS = USER_TITLE_MATRIX

STREAM_LATEST_FAVORITES = f"""
FROM ({FAVORITES})
JOIN (SELECT user_id, count(*) AS top_ratings FROM ratings WHERE rating = 5 GROUP BY user_id)
USING (user_id)
"""
