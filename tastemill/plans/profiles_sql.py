"""DuckDB reference queries for the `profiles` plans."""

from tastemill.plans.ratings_sql import WITH_MATRIX

RATING_QUALITY_REPORT = f"""{WITH_MATRIX}
, counts AS (
    SELECT count(*) AS total,
           count(*) - count(user_id) AS no_user,
           count(*) - count(rating) AS no_rating,
           count(*) - count(rated_at) AS no_time,
           count(*) FILTER (rating < 1 OR rating > 5) AS off_scale,
           count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM log)) AS repeated_row,
           count(user_id) - count(DISTINCT user_id || '_' || movie_id) AS repeated_pair
    FROM log
)
SELECT check_name, failing, failing / nullif(total, 0) AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total) INTO NAME check_name VALUE failing)
"""

_SHAPE_AGGREGATES = "count(*) AS row_count, count(DISTINCT user_id) AS users, count(DISTINCT title) AS titles"

DATASET_SHAPES = f"""{WITH_MATRIX}
SELECT 'ratings' AS stage, {_SHAPE_AGGREGATES} FROM ratings LEFT JOIN movies USING (movie_id)
UNION ALL SELECT 'catalogued', {_SHAPE_AGGREGATES} FROM joined
UNION ALL SELECT 'popular', {_SHAPE_AGGREGATES} FROM joined SEMI JOIN popular USING (title)
UNION ALL SELECT 'cells', {_SHAPE_AGGREGATES} FROM cells
"""

_PROFILE_TEMPLATE = """
SELECT '{table}' AS table_name, column_name, ordinal_position::INT AS position,
       CASE data_type WHEN 'BIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float'
                      WHEN 'VARCHAR' THEN 'text' ELSE 'time' END AS kind,
       (SELECT count(*) FROM {table}) AS row_count,
       count(value) FILTER (data_type <> 'DOUBLE' OR value NOT LIKE '%nan') AS non_null,
       count(DISTINCT value) FILTER (data_type <> 'DOUBLE' OR value NOT LIKE '%nan')
           AS distinct_values,
       non_null > 0 AS has_values
FROM information_schema.columns
LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table})
           ON COLUMNS(*) INTO NAME column_name VALUE value) USING (column_name)
WHERE columns.table_name = '{table}'
GROUP BY column_name, ordinal_position, data_type
"""

COLUMN_PROFILE = "UNION ALL".join(
    _PROFILE_TEMPLATE.format(table=table)
    for table in ("ratings", "movies", "movie_metadata", "service_purchases")
)

_SUMMARY_TEMPLATE = """
SELECT '{table}' AS table_name, '{column}' AS column_name, count(x) AS value_count, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS minimum, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM (SELECT if(isnan({column}), NULL, {column}::DOUBLE) AS x FROM {table})
"""

NUMERIC_SUMMARY = "UNION ALL".join(
    _SUMMARY_TEMPLATE.format(table=table, column=column)
    for table, column in (
        ("service_purchases", "user_id"),
        ("service_purchases", "service_id"),
        ("service_purchases", "category_id"),
        ("ratings", "rating"),
    )
)

METADATA_HEAD_AND_TAIL = """
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY row_no) AS position, row_no, title, overview
    FROM movie_metadata
)
(SELECT 'head' AS side, * FROM numbered ORDER BY position LIMIT 5)
UNION ALL
(SELECT 'tail', * FROM numbered ORDER BY position DESC LIMIT 5)
"""
