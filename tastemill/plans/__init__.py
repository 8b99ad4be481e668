"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

A data directory holds the tables of `sources.tables.SCHEMAS` as `<name>.parquet`. Queries that run
a full job write its tables to the application's scratch directory; call the job directly to persist
them. Each module has a companion `_sql` module with the DuckDB reference queries used by the tests.
"""

# Backtest split date: train on data before this day and evaluate on the rest.
CUTOFF = "2024-01-01"
