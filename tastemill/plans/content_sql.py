"""DuckDB reference queries for `content`, using brute-force all-pairs comparison."""

from tastemill.plans.deliveries_sql import LOAD_METADATA_FILES
from tastemill.plans.ratings_sql import FAVORITES

# CTEs for TF-IDF weights, cosine scores of all row pairs sharing a term, and requested seed scores.
WITH_SCORES = r"""
WITH RECURSIVE counts AS (
    SELECT row_no, term, count(*) AS occurrences
    FROM (SELECT row_no, unnest(regexp_extract_all(lower(overview), '[\pL\pN_]{2,}')) AS term
          FROM movie_metadata)
    WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY ALL
), terms AS (
    SELECT term, count(*) AS df, sum(occurrences)::BIGINT AS occurrences,
           ln((1 + (SELECT count(*) FROM movie_metadata)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term
), weights AS (
    SELECT row_no, term, occurrences,
           weight / sqrt(sum(weight * weight) OVER (PARTITION BY row_no)) AS unit_weight
    FROM (SELECT counts.*, counts.occurrences * idf AS weight FROM counts JOIN terms USING (term))
), scores AS (
    SELECT a.row_no AS seed, b.row_no, round(sum(a.unit_weight * b.unit_weight), 9) AS score
    FROM weights a JOIN weights b USING (term) GROUP BY ALL
), seed_scores AS (
    SELECT seed_title, seed, row_no, title, coalesce(score, 0) AS score
    FROM (SELECT title AS seed_title, max(row_no) AS seed FROM movie_metadata
          WHERE title IN (SELECT title FROM title_requests) GROUP BY title)
    CROSS JOIN movie_metadata LEFT JOIN scores USING (seed, row_no)
)"""

TYPED_METADATA = r"""
WITH texts AS (
    SELECT row_no, title, coalesce(overview, '') AS overview,
           nullif(nullif(trim(budget, ' '), ''), 'NA') AS b,
           nullif(nullif(trim(popularity, ' '), ''), 'NA') AS p,
           nullif(nullif(trim(release_date, ' '), ''), 'NA') AS d
    FROM movie_metadata
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(b, '[+-]?\d+') THEN try_cast(b AS BIGINT) END AS budget,
           CASE WHEN regexp_full_match(p, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(p AS DOUBLE)) THEN try_cast(p AS DOUBLE) END AS popularity,
           CASE WHEN regexp_full_match(d, '\d{4}-\d\d-\d\d') AND d >= '0001'
                THEN try_cast(d AS DATE) END AS release_date
    FROM texts
)
SELECT row_no, title, overview, budget, popularity, release_date,
       concat_ws(',', CASE WHEN b IS NOT NULL AND budget IS NULL THEN 'budget' END,
                 CASE WHEN p IS NOT NULL AND popularity IS NULL THEN 'popularity' END,
                 CASE WHEN d IS NOT NULL AND release_date IS NULL THEN 'release_date' END
       ) AS failed_columns
FROM typed
"""

METADATA_TITLE_INDEX = """
SELECT title, row_no, movie_id, count(*) OVER (PARTITION BY title) AS copies
FROM movie_metadata WHERE title IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY title)
"""

OVERVIEW_VOCABULARY = f"""{WITH_SCORES}
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, df, occurrences, idf FROM terms
"""

OVERVIEW_TERM_WEIGHTS = f"{WITH_SCORES} FROM weights"

CONTENT_RECOMMENDATIONS = f"""{WITH_SCORES}
SELECT seed_title,
       (row_number() OVER (PARTITION BY seed ORDER BY score DESC, row_no))::INT AS rank,
       row_no, title, score
FROM seed_scores WHERE row_no <> seed QUALIFY rank <= 10
"""

STORED_CONTENT_RECOMMENDATIONS = f"""
SELECT request_id, lists.* FROM title_requests JOIN ({CONTENT_RECOMMENDATIONS}) lists
ON seed_title = title_requests.title
"""

MATCH_DELIVERED_DESCRIPTIONS = rf"""{WITH_SCORES}
, delivered AS (
    SELECT file_name, record_no, term, count(*) * any_value(idf) AS weight
    FROM (SELECT *, unnest(regexp_extract_all(lower(overview), '[\pL\pN_]{{2,}}')) AS term
          FROM ({LOAD_METADATA_FILES}))
    JOIN terms USING (term) GROUP BY ALL
), scaled AS (
    SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY file_name, record_no)) AS unit
    FROM delivered
)
SELECT file_name, record_no,
       (row_number() OVER (PARTITION BY file_name, record_no ORDER BY score DESC, row_no))::INT
           AS rank,
       row_no, score
FROM (SELECT file_name, record_no, row_no, round(sum(unit * unit_weight), 9) AS score
      FROM scaled JOIN weights USING (term) GROUP BY ALL)
WHERE score > 0 QUALIFY rank <= 10
"""

LINK_CATALOG_DESCRIPTIONS = r"""
WITH named AS (
    SELECT movie_id, title, lower(trim(title, ' ')) AS plain,
           regexp_replace(plain[:-8], '(?s)^(.*), (the|a|an)$', '\2 \1') AS name,
           CASE WHEN regexp_matches(plain, ' \(\d{4}\)$') THEN plain[-5:-2] END AS year
    FROM movies
)
SELECT m.movie_id, m.title, count(row_no) AS matches, max(row_no) AS row_no,
       arg_max(m.movie_id IS NOT DISTINCT FROM d.movie_id, row_no) AS id_agrees
FROM named m
LEFT JOIN movie_metadata d ON name = lower(trim(d.title, ' ')) AND year = left(release_date, 4)
GROUP BY ALL
"""

OVERVIEW_SCORES_FOR_TITLES = (
    f"{WITH_SCORES} SELECT seed_title, row_no, score FROM seed_scores"
)

SIMILAR_OVERVIEW_PAIRS = f"""{WITH_SCORES}
SELECT seed AS row_no_1, row_no AS row_no_2, score FROM scores WHERE seed < row_no AND score >= 0.3
"""

OVERVIEW_NEIGHBORS_ALL = f"""{WITH_SCORES}
SELECT seed AS row_no,
       (row_number() OVER (PARTITION BY seed ORDER BY score DESC, scores.row_no))::INT AS rank,
       scores.row_no AS similar_row_no, score
FROM scores WHERE seed <> scores.row_no AND score > 0 QUALIFY rank <= 10
"""

FAVORITE_CONTENT_RECOMMENDATIONS = f"""{WITH_SCORES}
, described AS (
    SELECT movie_id, max(row_no) AS row_no FROM movie_metadata
    WHERE movie_id IS NOT NULL GROUP BY movie_id
), offers AS (
    SELECT user_id, own.movie_id AS favorite_id, other.movie_id, score
    FROM ({FAVORITES}) JOIN described own USING (movie_id)
    JOIN scores ON seed = own.row_no
    JOIN described other ON other.row_no = scores.row_no
    WHERE score > 0
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id))::INT AS rank,
       favorite_id, movie_id, score
FROM offers ANTI JOIN ratings USING (user_id, movie_id) QUALIFY rank <= 5
"""

COLD_START_MATCHES = f"""{WITH_SCORES}
, rated AS (
    SELECT row_no, movie_id, count(ratings.movie_id) AS n
    FROM movie_metadata LEFT JOIN ratings USING (movie_id) GROUP BY ALL
)
SELECT seed AS row_no,
       (row_number() OVER (PARTITION BY seed ORDER BY score DESC, warm.row_no))::INT AS rank,
       warm.row_no AS warm_row_no, warm.movie_id AS warm_movie_id, score
FROM scores
JOIN rated cold ON cold.row_no = seed
JOIN rated warm ON warm.row_no = scores.row_no
WHERE cold.n = 0 AND warm.n > 1000 AND score > 0 QUALIFY rank <= 5
"""

STORY_FAMILIES = f"""{WITH_SCORES}
, reached(start, seed) AS (
    SELECT row_no, row_no FROM movie_metadata
    UNION
    SELECT start, row_no FROM reached JOIN scores USING (seed) WHERE score >= 0.5
)
SELECT start AS row_no, min(seed) AS family_id,
       count(*) OVER (PARTITION BY min(seed)) AS family_size
FROM reached GROUP BY start
"""
