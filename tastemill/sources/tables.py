"""Schemas and readers for the input tables.

A source can be Parquet files, CSV files with a header, or a Spark catalog table. Wherever Parquet is
expected, the path of a `StoredTable` written by an ingestion job is also accepted. Every job starts
with one of these readers, so they call `apply_default_settings` to configure externally created
sessions.

Every invalid CSV record is passed to a `quarantine` callback, whether the reader drops it or keeps
the fields it could parse. Jobs store these records with their output; the default callback logs
their count.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tastemill.functions.parsing import parse_id
from tastemill.operators.catalog import last_entries
from tastemill.operators.ranking import rank_rows
from tastemill.session import shuffle_partition_count, apply_default_settings
from tastemill.sources import csv_files
from tastemill.sources.folders import escape_glob, is_file
from tastemill.sources.stored import StoredTable

InputFormat = Literal["parquet", "csv", "table"]

# Callback that receives an input table's name and its `csv_files.rejected` records.
Quarantine = Callable[[str, DataFrame], None]

# Approximate input bytes per shuffle partition in each streaming micro-batch.
BATCH_BYTES_PER_TASK = 128 << 20

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz",
    "movies": "movie_id bigint, title string, genres string",
    "movie_metadata": (
        "row_no bigint, movie_id bigint, title string, overview string, original_language string,"
        " release_date string, budget string, popularity string, tagline string"
    ),
    "service_purchases": (
        "user_id bigint, service_id bigint, category_id bigint, create_date string"
    ),
    "retail_lines": (
        "workbook string, sheet string, sheet_row bigint, invoice string, stock_code string,"
        " description string, quantity bigint, invoice_date timestamp_ntz, price double,"
        " customer_id bigint, country string"
    ),
    "csv_deliveries": "file_name string, dataset string, content string",
    "pair_requests": "request_id bigint, user_id bigint, movie_id bigint",
    "user_requests": "request_id bigint, user_id bigint",
    "title_requests": "request_id bigint, title string",
    "stop_words": "word string",
}

# Maps each table to its CSV fields and its required (non-null) fields.
_CSV_LAYOUTS = {
    "ratings": (csv_files.RATING_FIELDS, ("movie_id",)),
    "movies": (csv_files.MOVIE_FIELDS, ("movie_id", "title")),
    "service_purchases": (csv_files.PURCHASE_FIELDS, ()),
    "pair_requests": (csv_files.REQUEST_FIELDS, ("request_id",)),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of table `name` in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table `name` from `data_dir`."""
    return read_with_schema(spark, name, table_path(data_dir, name))


def read_with_schema(
    spark: SparkSession, name: str, source: str, input_format: InputFormat = "parquet"
) -> DataFrame:
    """Read Parquet files or a catalog table using the schema declared for `name`."""
    if input_format == "table":
        return (
            apply_default_settings(spark)
            .table(source)
            .to(StructType.fromDDL(SCHEMAS[name]))
        )
    if input_format != "parquet":
        raise ValueError(f"{name} cannot be read as {input_format!r}")
    return apply_default_settings(spark).read.schema(SCHEMAS[name]).parquet(source)


def stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader with bounded micro-batches, so a restart reprocesses little data."""
    reader = apply_default_settings(spark).readStream
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger", BATCH_BYTES_PER_TASK * shuffle_partition_count(spark)
    )


def read_stream(
    spark: SparkSession, name: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files as a stream using the schema declared for `name`."""
    if is_file(spark, path):
        # The file source accepts only folders and globs, so express a single file as a glob.
        folder, separator, file_name = escape_glob(path).rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return stream_reader(spark, files_per_batch).schema(SCHEMAS[name]).parquet(path)


def _single_column_df(
    spark: SparkSession, name: str, values: Iterable | DataFrame, data_type: pa.DataType
) -> DataFrame:
    if isinstance(values, DataFrame):
        return values.select(name)
    return spark.createDataFrame(pa.table({name: pa.array(list(values), data_type)}))


def to_id_df(
    spark: SparkSession, name: str, ids: Iterable[int] | DataFrame
) -> DataFrame:
    """Select column `name` from a DataFrame, or build that column from an iterable of ids."""
    return _single_column_df(spark, name, ids, pa.int64())


def to_text_df(
    spark: SparkSession, name: str, texts: Iterable[str] | DataFrame
) -> DataFrame:
    """Select column `name` from a DataFrame, or build that column from an iterable of strings."""
    return _single_column_df(spark, name, texts, pa.string())


def _log_invalid_records(name: str, records: DataFrame) -> None:
    if count := records.count():
        logging.getLogger("tastemill").warning(
            "%d records of %s are faulty", count, name
        )


def _read_stored_table(
    spark: SparkSession, source: str, input_format: InputFormat
) -> DataFrame | None:
    """Read the `StoredTable` at `source`, or return None if the source is not one."""
    table = StoredTable(apply_default_settings(spark), source)
    return table.read() if input_format == "parquet" and table.exists() else None


def _read_typed_records(
    spark: SparkSession,
    name: str,
    source: str,
    input_format: InputFormat,
    quarantine: Quarantine,
) -> DataFrame | None:
    """Read typed records from CSV files or a stored table. Return None for any other source."""
    fields, required_fields = _CSV_LAYOUTS[name]
    if input_format == "csv":
        records = csv_files.read_records(
            apply_default_settings(spark), source, fields, required_fields
        )
        quarantine(name, csv_files.rejected(records))
    elif (records := _read_stored_table(spark, source, input_format)) is None:
        return None
    return records.dropna(subset=required_fields) if required_fields else records


def read_ratings(
    spark: SparkSession,
    source: str,
    input_format: InputFormat,
    quarantine: Quarantine = _log_invalid_records,
) -> DataFrame:
    """Read the rating log. Unparseable CSV values become null; CSV records require a `movie_id`."""
    records = _read_typed_records(spark, "ratings", source, input_format, quarantine)
    if records is None:
        return read_with_schema(spark, "ratings", source, input_format)
    return records.select(*csv_files.RATING_FIELDS)


def read_pair_requests(
    spark: SparkSession,
    source: str,
    input_format: InputFormat,
    quarantine: Quarantine = _log_invalid_records,
) -> DataFrame:
    """Read the user-movie pairs to score. CSV records require a `request_id`."""
    records = _read_typed_records(
        spark, "pair_requests", source, input_format, quarantine
    )
    if records is None:
        return read_with_schema(spark, "pair_requests", source, input_format)
    return records.select(*csv_files.REQUEST_FIELDS)


def read_movies(
    spark: SparkSession,
    source: str,
    input_format: InputFormat,
    quarantine: Quarantine = _log_invalid_records,
) -> DataFrame:
    """Read the movie catalog, deduplicating CSV input to the last valid record per movie."""
    records = _read_typed_records(spark, "movies", source, input_format, quarantine)
    if records is None:
        return read_with_schema(spark, "movies", source, input_format)
    latest_df = last_entries(records) if input_format == "csv" else records
    return latest_df.select(*csv_files.MOVIE_FIELDS)


def read_purchases(
    spark: SparkSession,
    source: str,
    input_format: InputFormat,
    quarantine: Quarantine = _log_invalid_records,
) -> DataFrame:
    """Read the raw purchase log. All CSV records are kept, with nulls for unparseable values."""
    records = _read_typed_records(
        spark, "service_purchases", source, input_format, quarantine
    )
    if records is None:
        return read_with_schema(spark, "service_purchases", source, input_format)
    create_date = col("created_at").cast("string").alias("create_date")
    return records.select("user_id", "service_id", "category_id", create_date)


def read_description_files(
    spark: SparkSession, source: str, quarantine: Quarantine = _log_invalid_records
) -> DataFrame:
    """Read well-formed CSV records as `file_name`, `record_no`, `movie_id`, `title` and `overview`.

    Columns are resolved from each file's own header, which must contain `id`, `title` and
    `overview`. Extra columns are allowed, and column order does not matter.
    """
    records = csv_files.read_by_header(
        apply_default_settings(spark), source, ["id", "title", "overview"]
    )
    quarantine("movie_metadata", csv_files.rejected(records))
    return csv_files.accepted(records).select(
        "file_name",
        "record_no",
        parse_id(col("id")).alias("movie_id"),
        "title",
        "overview",
    )


def read_descriptions(
    spark: SparkSession,
    source: str,
    input_format: InputFormat,
    quarantine: Quarantine = _log_invalid_records,
) -> DataFrame:
    """Read movie descriptions as `row_no`, `movie_id`, `title` and `overview`.

    If the source has no `row_no`, records are numbered by file name, then by position in the file.
    """
    columns = ["movie_id", "title", "overview"]
    order_columns = ["file_name", "record_no"]
    if input_format == "csv":
        records = read_description_files(spark, source, quarantine)
    elif (records := _read_stored_table(spark, source, input_format)) is None:
        records = read_with_schema(spark, "movie_metadata", source, input_format)
    if "row_no" not in records.columns:
        records = rank_rows(
            records.select(*order_columns, *columns), [], order_columns, "row_no"
        )
    return records.select("row_no", *columns)
