"""Read and write the tables in a job's output directory."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastemill.session import single_row_df
from tastemill.sources.stored import Export, StoredTable

logger = logging.getLogger("tastemill")


@dataclass
class Output:
    """A directory of named `StoredTable`s. Read a table with `output_store["name"]`.

    `paths` maps each written table to its plain Parquet directory, for use by external readers.
    `quarantined` holds the number of invalid records in each CSV input.
    """

    spark: SparkSession
    folder: str
    written: dict[str, DataFrame] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)
    quarantined: dict[str, int] = field(default_factory=dict)
    figures: dict[str, Any] = field(default_factory=dict)

    def table(self, name: str) -> StoredTable:
        """Return a handle to the table `name`, which may not exist yet."""
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def write(self, name: str, rows: DataFrame | Export) -> DataFrame:
        """Overwrite a table with `rows` and return a DataFrame over the stored data."""
        self.written[name] = self.table(name).replace(rows)
        [self.paths[name]] = self.table(name).folders()
        logger.info("wrote %s to %s", name, self.paths[name])
        return self.written[name]

    def quarantine(self, name: str, invalid_df: DataFrame) -> None:
        """Write the invalid records of the input `name` to the table `quarantine_<name>`."""
        self.quarantined[name] = self.write(f"quarantine_{name}", invalid_df).count()
        if self.quarantined[name]:
            logger.warning("%d records of %s are faulty", self.quarantined[name], name)

    def report(self, **metrics: Any) -> None:
        """Log this run's metrics and write them to the single-row table `report`."""
        self.figures = metrics
        logger.info(
            "%s", ", ".join(f"{name}={value}" for name, value in metrics.items())
        )
        columns = (
            (lit(None).cast("double") if value is None else lit(value)).alias(name)
            for name, value in metrics.items()
        )
        self.write("report", single_row_df(self.spark).select(*columns))

    def __getitem__(self, name: str) -> DataFrame:
        return self.written[name] if name in self.written else self.table(name).read()
