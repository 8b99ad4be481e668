"""DuckDB reference queries for the `deliveries` plans, parsing CSV with regular expressions."""

# CTEs that split a dataset's files into records, each with a record number and field list `f`.
_WITH_RECORDS = r"""
WITH files AS (
    SELECT file_name,
           list_filter(regexp_extract_all(content || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1),
                       lambda line: line <> '')[2:] AS lines
    FROM csv_deliveries WHERE dataset = '{dataset}'
), records AS (
    SELECT file_name, record_no,
           [nullif(nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), ''), 'NA')
            FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS f
    FROM (SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS record_no
          FROM files)
)"""


def _parse_field_sql(field_index: int, pattern: str, data_type: str) -> str:
    field_expr = f"f[{field_index}]"
    return f"CASE WHEN regexp_full_match({field_expr}, '{pattern}') THEN try_cast({field_expr} AS {data_type}) END"


def _parse_id_sql(field_index: int) -> str:
    return _parse_field_sql(field_index, r"\d+", "BIGINT")


def _parse_number_sql(field_index: int) -> str:
    return _parse_field_sql(
        field_index, r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", "DOUBLE"
    )


def _parse_date_sql(field_index: int) -> str:
    return _parse_field_sql(field_index, r"\d{4}-\d\d-\d\d", "DATE")


def _parse_time_sql(field_index: int) -> str:
    return _parse_field_sql(
        field_index, r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d", "TIMESTAMP"
    )


LOAD_RATING_FILES = f"""{_WITH_RECORDS.format(dataset="ratings")}
SELECT file_name, {_parse_id_sql(1)} AS user_id, {_parse_id_sql(2)} AS movie_id, {_parse_number_sql(3)} AS rating,
       {_parse_time_sql(4)} AS rated_at,
       CASE WHEN f IS NULL THEN 'bad_shape'
            WHEN list_count(f) > list_count([user_id, movie_id, rating, epoch(rated_at)])
            THEN 'bad_value' ELSE 'ok' END AS status
FROM (SELECT file_name, CASE WHEN len(f) = 4 THEN f END AS f FROM records)
"""

STREAM_RATING_FILES = f"""
SELECT file_name, count(*) AS records, count(*) FILTER (status = 'ok') AS accepted,
       count(*) FILTER (status <> 'ok') AS rejected
FROM ({LOAD_RATING_FILES}) GROUP BY file_name
"""

LOAD_PURCHASE_FILES = f"""{_WITH_RECORDS.format(dataset="purchases")}
SELECT file_name, {_parse_id_sql(1)} AS user_id, {_parse_time_sql(4)} AS created_at,
       {_parse_id_sql(2)} || '_' || {_parse_id_sql(3)} AS service, strftime(created_at, '%Y-%m') AS month,
       user_id || '_' || month AS basket_id
FROM records WHERE len(f) = 4 AND service IS NOT NULL AND basket_id IS NOT NULL
"""

LOAD_METADATA_FILES = f"""{_WITH_RECORDS.format(dataset="metadata")}
SELECT file_name, record_no, {_parse_id_sql(1)} AS movie_id, f[2] AS title, f[3] AS overview,
       {_parse_date_sql(4)} AS release_date, {_parse_number_sql(5)} AS popularity
FROM records WHERE len(f) = 5
"""

MERGE_CATALOG_FILES = f"""{_WITH_RECORDS.format(dataset="movies")}
, entries AS (
    SELECT {_parse_id_sql(1)} AS movie_id, f[2] AS title, f[3] AS genres FROM records
    WHERE len(f) = 3 AND movie_id IS NOT NULL AND title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, record_no DESC) = 1
)
SELECT e.*,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN e.title <> m.title OR e.genres IS DISTINCT FROM m.genres THEN 'updated'
            ELSE 'unchanged' END AS change
FROM entries e LEFT JOIN movies m ON e.movie_id = m.movie_id
UNION ALL
SELECT *, 'unchanged' FROM movies ANTI JOIN entries USING (movie_id)
"""
