"""Jobs that ingest a directory of raw files into typed tables.

Each run reads the whole directory and overwrites its tables, so reruns create no duplicates.
Rejected records are written to `quarantine` with their file name, position and rejection reason.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, isnotnull

from tastemill.jobs.output import Output
from tastemill.operators.baskets import with_basket_keys
from tastemill.operators.catalog import last_entries, merge_entries
from tastemill.operators.descriptions import (
    MIXED_TYPES,
    convert_columns,
    link_to_catalog,
)
from tastemill.sources import csv_files, workbooks
from tastemill.sources.csv_files import accepted, read_records, rejected
from tastemill.sources.scratch import clears_scratch, materialize
from tastemill.sources.tables import InputFormat, read_with_schema, read_movies


@clears_scratch
def load_ratings(spark: SparkSession, folder: str, output: str) -> Output:
    """Load rating CSV files.

    Writes `ratings` and `quarantine`. Quarantined records retain any values that could be parsed.
    """
    output_store = Output(spark, output)
    records_df = read_records(spark, folder, csv_files.RATING_FIELDS)
    output_store.write("ratings", accepted(records_df))
    output_store.write("quarantine", rejected(records_df))
    return output_store


@clears_scratch
def load_purchases(spark: SparkSession, folder: str, output: str) -> Output:
    """Load purchase CSV files, adding the keys needed for association rule mining.

    Writes `purchases` and `quarantine`. All purchase fields are required.
    """
    output_store = Output(spark, output)
    fields = csv_files.PURCHASE_FIELDS
    records_df = read_records(spark, folder, fields, required=tuple(fields))
    output_store.write("purchases", with_basket_keys(accepted(records_df)))
    output_store.write("quarantine", rejected(records_df))
    return output_store


@clears_scratch
def load_descriptions(spark: SparkSession, folder: str, output: str) -> Output:
    """Load description CSV files with multi-line text.

    Writes `descriptions` and `quarantine`. Only records with the wrong field count are quarantined;
    values that fail type conversion become null.
    """
    output_store = Output(spark, output)
    records_df = read_records(spark, folder, csv_files.DESCRIPTION_FIELDS)
    is_malformed = col("status") == csv_files.BAD_SHAPE
    output_store.write(
        "descriptions", records_df.filter(~is_malformed).drop("status", "record")
    )
    output_store.write("quarantine", rejected(records_df.filter(is_malformed)))
    return output_store


@clears_scratch
def load_by_header(
    spark: SparkSession,
    folder: str,
    output: str,
    *,
    types: str = f"row_no bigint, movie_id bigint, {MIXED_TYPES}",
) -> Output:
    """Load CSV files with any number and order of columns, using each file's own header.

    Writes `records`, `quarantine` and a `report`. Columns listed in `types` are cast, and all
    others remain strings. Values that fail to cast become null and are listed in `failed_columns`.
    Only records whose field count differs from the header's are quarantined.
    """
    output_store = Output(spark, output)
    records_df = csv_files.read_by_header(spark, folder)
    loaded_df = output_store.write(
        "records", convert_columns(accepted(records_df), types)
    )
    malformed_df = output_store.write(
        "quarantine", rejected(records_df.select(*csv_files.METADATA_COLUMNS))
    )
    output_store.report(records=loaded_df.count(), quarantined=malformed_df.count())
    return output_store


@clears_scratch
def link_descriptions(
    spark: SparkSession, movies: str, descriptions: str, output: str
) -> Output:
    """Match each catalog movie to its description by name and year, without relying on ids.

    Writes `links`, one row per movie. Both inputs are Parquet.
    """
    output_store = Output(spark, output)
    metadata_df = read_with_schema(spark, "movie_metadata", descriptions)
    output_store.write(
        "links", link_to_catalog(read_movies(spark, movies, "parquet"), metadata_df)
    )
    return output_store


@clears_scratch
def merge_catalog(
    spark: SparkSession,
    folder: str,
    movies: str,
    output: str,
    *,
    input_format: InputFormat = "parquet",
) -> Output:
    """Upsert catalog CSV files into the stored catalog, initialized from `movies` on the first run.

    Writes `catalog`, `quarantine`, and `changes` with each movie's change type for this run.
    """
    output_store = Output(spark, output)
    records_df = read_records(
        spark, folder, csv_files.MOVIE_FIELDS, required=("movie_id", "title")
    )
    if output_store.table("catalog").exists():
        current_df = output_store["catalog"]
    else:
        current_df = read_movies(spark, movies, input_format, output_store.quarantine)
    output_store.write("quarantine", rejected(records_df))
    changes_df = output_store.write(
        "changes", merge_entries(current_df, last_entries(accepted(records_df)))
    )
    output_store.write("catalog", changes_df.drop("change"))
    return output_store


@clears_scratch
def load_workbooks(
    spark: SparkSession,
    folder: str,
    output: str,
    *,
    sheet: str = workbooks.RETAIL_SHEET,
    columns: str = workbooks.RETAIL_COLUMNS,
) -> Output:
    """Load one sheet from every workbook in a directory, using the schema given in `columns`.

    Writes `lines`, and `skipped_workbooks` listing workbooks that lack the sheet or are unreadable.
    """
    output_store = Output(spark, output)
    sheet_df = materialize(workbooks.read_sheet(spark, folder, sheet, columns))
    errors_df = sheet_df.filter(isnotnull("problem")).select("workbook", "problem")
    skipped_df = output_store.write("skipped_workbooks", errors_df)
    output_store.write(
        "lines", sheet_df.drop("problem").join(skipped_df, "workbook", "left_anti")
    )
    return output_store
