"""DuckDB reference queries for `collaborative`, using brute-force all-pairs comparison."""

from tastemill.plans.ratings_sql import VALID_RATINGS, WITH_MATRIX, WITH_MATRIX_WHERE

_PEARSON = """CASE WHEN min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
                THEN corr(a.rating, b.rating) END"""

# CTEs for title correlations, each title's top five neighbors, and favorite-based recommendations.
_TITLE_CTES = f"""
, title_pairs AS (
    SELECT a.title AS seed_title, b.title, count(*) AS shared_users,
           round({_PEARSON}, 9) + 0 AS correlation
    FROM cells a JOIN cells b USING (user_id) GROUP BY 1, 2
), title_lists AS (
    SELECT *, (row_number() OVER (PARTITION BY seed_title
                                  ORDER BY correlation DESC, title))::INT AS rank
    FROM title_pairs WHERE correlation IS NOT NULL AND title <> seed_title QUALIFY rank <= 5
), fans AS (
    SELECT user_id, title AS seed_title FROM favorites JOIN movies USING (movie_id)
), offers AS (
    FROM fans JOIN title_lists USING (seed_title)
)"""

# CTEs that compare each requested user with every other user who shares a title.
_USER_CTES = f"""
, asking AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS watched
    FROM cells SEMI JOIN user_requests USING (user_id)
), user_pairs AS (
    SELECT a.user_id, watched, b.user_id AS neighbor_id, count(*) AS shared_titles,
           {_PEARSON} AS correlation
    FROM asking a JOIN cells b ON a.title = b.title AND a.user_id <> b.user_id GROUP BY 1, 2, 3
), settings(setting, shared_above, percent_above, min_correlation, score_above, top) AS (
    VALUES ('default', 0, 60, 0.65::DOUBLE, 3.5::DOUBLE, NULL),
           ('shared_count', 20, 0, 0.65, 3.5, NULL),
           ('strict', 0, 60, 0.70, 4, NULL),
           ('top_five', 0, 60, 0.65, 3.5, 5),
           ('hybrid', 0, 80, 0.55, 1, 5)
), scores AS (
    SELECT setting, top, p.user_id, movie_id, title, round(avg(correlation * rating), 9) AS score
    FROM user_pairs p
    JOIN settings ON shared_titles > shared_above AND shared_titles * 100 > watched * percent_above
                 AND round(correlation, 9) >= min_correlation
    JOIN joined ON joined.user_id = neighbor_id
    GROUP BY 1, 2, 3, 4, 5, score_above HAVING score > score_above
), picks AS (
    SELECT setting, user_id,
           (row_number() OVER (PARTITION BY setting, user_id
                               ORDER BY score DESC, movie_id))::INT AS rank,
           movie_id, title, score
    FROM scores QUALIFY top IS NULL OR rank <= top
)"""

_SELECT_UNIQUE_PAIRS = """
SELECT seed_title AS title_1, title AS title_2, shared_users, correlation
FROM title_pairs WHERE seed_title < title
"""

TITLE_CORRELATIONS = f"{WITH_MATRIX}{_TITLE_CTES}{_SELECT_UNIQUE_PAIRS}"

REQUESTED_TITLE_CORRELATIONS = f"""{WITH_MATRIX}{_TITLE_CTES}
FROM title_pairs WHERE seed_title IN (SELECT title FROM title_requests)
"""

ITEM_BASED_RECOMMENDATIONS = f"""{WITH_MATRIX}{_TITLE_CTES}
SELECT seed_title,
       (row_number() OVER (PARTITION BY seed_title ORDER BY correlation DESC, title))::INT AS rank,
       title, correlation, shared_users
FROM title_pairs WHERE correlation IS NOT NULL QUALIFY rank <= 10
"""

REQUESTED_TITLE_RECOMMENDATIONS = f"""
FROM ({ITEM_BASED_RECOMMENDATIONS}) WHERE seed_title IN (SELECT title FROM title_requests)
"""

FAVORITE_BASED_RECOMMENDATIONS = f"""{WITH_MATRIX}{_TITLE_CTES}
SELECT user_id, rank, seed_title AS favorite_title, title, correlation FROM offers
"""

TITLE_EXPOSURE = f"""{WITH_MATRIX}{_TITLE_CTES}
SELECT title,
       (SELECT count(*) FROM fans WHERE seed_title = popular.title) AS favorite_of,
       (SELECT count(*) FROM offers WHERE title = popular.title) AS shown_to,
       (SELECT count(*) FROM offers WHERE title = popular.title AND rank = 1) AS shown_first
FROM popular
"""

_WITH_TRAIN_MATRIX = WITH_MATRIX_WHERE.format(condition="year(rated_at) < 2024")

FAVORITE_BACKTEST = f"""{_WITH_TRAIN_MATRIX}{_TITLE_CTES}
, later AS (
    SELECT user_id, title, max(rating) AS best FROM ({VALID_RATINGS}) JOIN movies USING (movie_id)
    WHERE year(rated_at) >= 2024 GROUP BY ALL
)
SELECT rank::INT AS rank, count(title) AS offers, count(best) AS rated,
       count(*) FILTER (best >= 4) AS liked
FROM range(1, 6) ranks(rank) LEFT JOIN offers USING (rank) LEFT JOIN later USING (user_id, title)
GROUP BY 1
"""

CORRELATED_TITLE_GROUPS = f"""{WITH_MATRIX}{_TITLE_CTES}
, reached(start, seed_title) AS (
    SELECT title, title FROM popular
    UNION
    SELECT start, title FROM reached JOIN title_pairs USING (seed_title)
    WHERE shared_users > 20 AND correlation >= 0.65
)
SELECT start AS title, min(seed_title) AS group_title,
       count(*) OVER (PARTITION BY min(seed_title)) AS group_size
FROM reached GROUP BY start
"""

_WITH_INITIAL_MATRIX = WITH_MATRIX_WHERE.format(
    condition="year(rated_at) < 2024 OR rated_at IS NULL"
)

REFRESH_TITLE_CORRELATIONS = f"""
SELECT fresh.*, earlier.correlation AS old_correlation
FROM ({TITLE_CORRELATIONS}) fresh
LEFT JOIN ({_WITH_INITIAL_MATRIX}{_TITLE_CTES}{_SELECT_UNIQUE_PAIRS}) earlier USING (title_1, title_2)
"""

OVERLAP_HISTOGRAM = f"""{WITH_MATRIX}{_USER_CTES}
, overlap AS (
    SELECT user_id, coalesce(shared_titles, 0) AS shared_titles, watched
    FROM (SELECT DISTINCT user_id, watched FROM asking)
    CROSS JOIN (SELECT DISTINCT user_id AS neighbor_id FROM cells)
    LEFT JOIN user_pairs USING (user_id, watched, neighbor_id)
    WHERE user_id <> neighbor_id
)
SELECT *, count(*) AS users, shared_titles = watched AS is_full FROM overlap GROUP BY 1, 2, 3
"""

OVERLAP_CANDIDATES = f"""{WITH_MATRIX}{_USER_CTES}
SELECT user_id, neighbor_id AS candidate_id, watched, shared_titles
FROM user_pairs WHERE shared_titles * 100 > watched * 60
"""

USER_NEIGHBORS = f"""{WITH_MATRIX}{_USER_CTES}
SELECT user_id, neighbor_id,
       row_number() OVER (PARTITION BY user_id ORDER BY correlation DESC, neighbor_id) AS rank,
       shared_titles, correlation
FROM (SELECT * REPLACE (round(correlation, 9) AS correlation) FROM user_pairs)
WHERE shared_titles * 100 > watched * 60 AND correlation >= 0.65
"""

DISTINCT_CORRELATION_VALUES = f"""{WITH_MATRIX}{_USER_CTES}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY correlation) AS position,
       correlation, min(neighbor_id) AS first_candidate, count(*) AS candidates
FROM (SELECT * REPLACE (round(correlation, 9) + 0 AS correlation) FROM user_pairs)
WHERE shared_titles * 100 > watched * 60 AND correlation IS NOT NULL
GROUP BY user_id, correlation
"""

CANDIDATE_PAIR_CORRELATIONS = f"""{WITH_MATRIX}{_USER_CTES}
, members(target_id, user_id) AS (
    SELECT user_id, user_id FROM asking
    UNION
    SELECT user_id, neighbor_id FROM user_pairs
    WHERE shared_titles > 20 AND shared_titles * 100 > watched * 80
), member_cells AS (
    SELECT target_id, cells.* FROM members JOIN cells USING (user_id)
    JOIN asking ON asking.user_id = target_id AND asking.title = cells.title
)
SELECT target_id, a.user_id AS user_id_1, b.user_id AS user_id_2, count(*) AS shared_titles,
       round({_PEARSON}, 9) + 0 AS correlation
FROM member_cells a JOIN member_cells b USING (target_id, title)
WHERE a.user_id <= b.user_id GROUP BY 1, 2, 3
"""

USER_BASED_RECOMMENDATIONS = f"""{WITH_MATRIX}{_USER_CTES}
SELECT user_id, movie_id, rank, title, score FROM picks WHERE setting = 'default'
"""

USER_BASED_UNSEEN_RECOMMENDATIONS = f"""{WITH_MATRIX}{_USER_CTES}
SELECT user_id, movie_id, (row_number() OVER (PARTITION BY user_id ORDER BY rank))::INT AS rank,
       title, score
FROM picks ANTI JOIN ratings USING (user_id, movie_id) WHERE setting = 'default'
"""

USER_BASED_OTHER_SETTINGS = f"""{WITH_MATRIX}{_USER_CTES}
FROM picks WHERE setting IN ('shared_count', 'strict', 'top_five')
"""

HYBRID_RECOMMENDATIONS = f"""{WITH_MATRIX}{_TITLE_CTES}{_USER_CTES}
SELECT user_id, 'user' AS source, rank, title, score FROM picks WHERE setting = 'hybrid'
UNION ALL
SELECT user_id, 'item', rank, title, correlation FROM offers SEMI JOIN user_requests USING (user_id)
"""

UNSEEN_RECOMMENDATIONS_ALL_USERS = f"""{WITH_MATRIX}
, able AS (
    FROM cells QUALIFY count(*) OVER (PARTITION BY user_id) > 20
), neighbors AS (
    SELECT a.user_id, b.user_id AS neighbor_id, {_PEARSON} AS correlation
    FROM able a JOIN able b ON a.title = b.title AND a.user_id <> b.user_id
    GROUP BY 1, 2 HAVING count(*) > 20 AND round(correlation, 9) >= 0.65
), scores AS (
    SELECT n.user_id, movie_id, round(avg(correlation * rating), 9) AS score
    FROM neighbors n JOIN joined ON joined.user_id = neighbor_id GROUP BY 1, 2 HAVING score > 3.5
), picks AS (
    SELECT user_id, array_to_string(list(movie_id ORDER BY score DESC, movie_id)[:5], ',') AS ids
    FROM scores ANTI JOIN ratings USING (user_id, movie_id) GROUP BY user_id
)
SELECT user_id, count(neighbor_id) AS neighbors, coalesce(ids, '') AS movie_ids
FROM (SELECT DISTINCT user_id FROM cells)
LEFT JOIN neighbors USING (user_id) LEFT JOIN picks USING (user_id)
GROUP BY user_id, ids
"""

NEIGHBORHOOD_RATING_ESTIMATES = f"""{WITH_MATRIX}{_TITLE_CTES}
, averages AS (
    SELECT title, avg(rating) AS average FROM cells GROUP BY title
), asked AS (
    FROM pair_requests LEFT JOIN movies USING (movie_id) LEFT JOIN averages USING (title)
), evidence AS (
    SELECT request_id, count(*) AS titles,
           sum(correlation * (rating - a.average)) / sum(correlation) AS shift,
           first(c.title ORDER BY correlation DESC, c.title) AS because_of
    FROM asked
    JOIN cells c USING (user_id)
    JOIN title_pairs p ON p.seed_title = asked.title AND p.title = c.title
    JOIN averages a ON a.title = c.title
    WHERE correlation > 0 AND c.title <> asked.title GROUP BY request_id
)
SELECT request_id, user_id, movie_id, coalesce(titles, 0) AS evidence_titles,
       if(average IS NULL, NULL, least(greatest(average + coalesce(shift, 0), 1), 5)) AS estimate,
       because_of
FROM asked LEFT JOIN evidence USING (request_id)
"""
