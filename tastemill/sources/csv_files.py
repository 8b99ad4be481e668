"""Read CSV files with headers into typed records, each with a record number and validation status.

Records are split into string fields before type conversion, so one invalid value does not null out
the whole record and a wrong field count can be distinguished from an invalid value.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_except,
    array_position,
    array_size,
    col,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from tastemill.functions.parsing import (
    null_if_missing,
    parse_date,
    parse_decimal,
    parse_id,
    parse_time,
)
from tastemill.sources.csv_records import scan_lines, split_records
from tastemill.sources.scratch import materialize

# Maps field names, in file order, to their parsers; None leaves the field as a string.
Layout = Mapping[str, Callable[[Column], Column] | None]

RATING_FIELDS: Layout = {
    "user_id": parse_id,
    "movie_id": parse_id,
    "rating": parse_decimal,
    "rated_at": parse_time,
}
PURCHASE_FIELDS: Layout = {
    "user_id": parse_id,
    "service_id": parse_id,
    "category_id": parse_id,
    "created_at": parse_time,
}
REQUEST_FIELDS: Layout = {
    "request_id": parse_id,
    "user_id": parse_id,
    "movie_id": parse_id,
}
MOVIE_FIELDS: Layout = {"movie_id": parse_id, "title": None, "genres": None}
DESCRIPTION_FIELDS: Layout = {
    "movie_id": parse_id,
    "title": None,
    "overview": None,
    "release_date": parse_date,
    "popularity": parse_decimal,
}

OK = "ok"
BAD_HEADER = "bad_header"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
MISSING_VALUE = "missing_value"

# Maximum number of distinct column names across all headers in one load.
MAX_COLUMNS = 2000

# Lineage and validation columns added to every record.
METADATA_COLUMNS = ("file_name", "record_no", "status", "record")


def _materialize_records(
    records_df: DataFrame, value_columns: Mapping[str, Column], error_status: Column
) -> DataFrame:
    """Add the status and materialize, so valid and invalid records come from a single scan."""
    result_df = records_df.withColumn("status", error_status.otherwise(OK)).select(
        "file_name",
        "record_no",
        *(column.alias(name) for name, column in value_columns.items()),
        "status",
        when(col("status") != OK, col("record")).alias("record"),
    )
    return materialize(result_df)


def parse_records(
    lines_df: DataFrame, layout: Layout, required: tuple[str, ...] = ()
) -> DataFrame:
    """Parse `scan_lines` rows into `file_name`, `record_no`, typed values, `status` and `record`.

    `status` is `bad_shape` for a wrong field count (all values are then null), `bad_value` if a
    field fails to parse (only that value is null), `missing_value` if a required field is empty,
    and otherwise `ok`. `record` holds the raw text of invalid records.
    """
    has_expected_field_count = array_size("fields").eqNullSafe(len(layout))
    field_indices = range(len(layout))
    raw_columns = {name: col(f"text_{i}") for i, name in enumerate(layout)}
    typed_columns = {name: col(f"value_{i}") for i, name in enumerate(layout)}
    raw_exprs = (
        when(has_expected_field_count, null_if_missing(get("fields", i)))
        for i in field_indices
    )
    parsed_exprs = (
        parser(raw_columns[name]) if parser else raw_columns[name]
        for name, parser in layout.items()
    )
    # Project values as columns so each is parsed once, however often the status references it.
    records_df = (
        split_records(lines_df)
        .filter(col("record_no") > 0)
        .withColumns({f"text_{i}": expr for i, expr in enumerate(raw_exprs)})
        .withColumns({f"value_{i}": expr for i, expr in enumerate(parsed_exprs)})
    )
    error_status = when(~has_expected_field_count, BAD_SHAPE)
    for name in filter(layout.get, layout):
        error_status = error_status.when(
            raw_columns[name].isNotNull() & typed_columns[name].isNull(), BAD_VALUE
        )
    for name in required:
        error_status = error_status.when(raw_columns[name].isNull(), MISSING_VALUE)
    return _materialize_records(records_df, typed_columns, error_status)


def read_records(
    spark: SparkSession, path: str, layout: Layout, required: tuple[str, ...] = ()
) -> DataFrame:
    """Read typed records from a file, directory or glob pattern; see `parse_records`."""
    return parse_records(scan_lines(spark.read, path), layout, required)


def _merge_header_names(headers_df: DataFrame) -> list[str]:
    """Return the distinct column names across all headers, in order of first occurrence."""
    exploded_df = headers_df.select("file", posexplode("header").alias("place", "name"))
    first_occurrences_df = exploded_df.groupBy("name").agg(
        F.min(struct("file", "place")).alias("first")
    )
    column_names = [
        row["name"]
        for row in first_occurrences_df.orderBy("first").take(MAX_COLUMNS + 1)
    ]
    if len(column_names) > MAX_COLUMNS:
        raise ValueError(f"the headers name more than {MAX_COLUMNS} columns")
    if len({name.lower() for name in (*column_names, *METADATA_COLUMNS)}) < len(
        column_names
    ) + len(METADATA_COLUMNS):
        raise ValueError(
            f"in any case, column names must differ, also from {METADATA_COLUMNS}"
        )
    return column_names


def read_by_header(
    spark: SparkSession, path: str, column_names: Sequence[str] | None = None
) -> DataFrame:
    """Like `read_records`, but keep values as strings and resolve columns by each file's header.

    If a header is malformed or lacks any of `column_names`, all records in that file, including the
    header, get the status `bad_header`; other files are unaffected. Without `column_names`, the
    union of all columns is read, with nulls where a file lacks one. Duplicate header names resolve
    to the first occurrence.
    """
    records_df = split_records(scan_lines(spark.read, path))
    headers_df = materialize(
        records_df.filter(col("record_no") == 0)
        .groupBy("file")
        .agg(any_value("fields").alias("header"))
    )
    missing_columns = array_except(lit(list(column_names or ())), "header")
    headers_df = headers_df.withColumn(
        "is_fit", array_size(missing_columns).eqNullSafe(0)
    )

    has_valid_header = col("is_fit")
    is_well_formed = has_valid_header & array_size("fields").eqNullSafe(size("header"))
    column_names = column_names or _merge_header_names(headers_df)
    field_indices = transform(
        lit(list(column_names)), lambda name: array_position("header", name) - 1
    )
    headers_df = headers_df.withColumn("places", field_indices.cast("array<int>"))
    raw_columns = {
        name: when(is_well_formed, null_if_missing(get("fields", col("places")[i])))
        for i, name in enumerate(column_names)
    }
    data_df = records_df.join(headers_df, "file").filter(
        (col("record_no") > 0) | ~has_valid_header
    )
    return _materialize_records(
        data_df,
        raw_columns,
        when(~has_valid_header, BAD_HEADER).when(~is_well_formed, BAD_SHAPE),
    )


def accepted(records_df: DataFrame) -> DataFrame:
    """Return the valid records, without the `status` and `record` columns."""
    return records_df.filter(col("status") == OK).drop("status", "record")


def rejected(records_df: DataFrame) -> DataFrame:
    """Return the invalid records for a quarantine table, with `status` renamed to `reason`."""
    return records_df.filter(col("status") != OK).withColumnRenamed("status", "reason")
