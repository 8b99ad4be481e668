"""Versioned result tables that support overwrite and append without deleting files.

A table is a folder of versioned Parquet outputs. An output becomes visible only once it has a
`_SUCCESS` marker, so readers never see a partial write. Only the latest attempt at each version is
read, so retrying a write after a failure is idempotent. A `full` output supersedes earlier versions,
and a `part` output appends to them.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastemill.session import empty_df
from tastemill.sources.folders import escape_glob, list_completed_outputs

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_OUTPUT_NAME = re.compile(r"(\d+)-(full|part)-\d+")


@dataclass(frozen=True)
class Export:
    """A dataset with a custom `write` function that creates a Parquet folder and marks it complete."""

    schema: StructType
    write: Callable[[str], None]


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at `path`. If `schema` is set, it reads as empty before the first write."""

    spark: SparkSession
    path: str
    schema: str | None = None

    def replace(
        self, data: DataFrame | Export, version: int | None = None
    ) -> DataFrame:
        """Overwrite the table with `data`, and return the written rows."""
        return self._write(
            data, self.last_number() + 1 if version is None else version, "full"
        )

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Append `df` as `version`, and return the written rows."""
        return self._write(df, version, "part")

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, which defaults to the latest."""
        if folders := self.folders(version):
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*map(escape_glob, folders))
        if self.schema is None:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        return empty_df(self.spark, self.schema)

    def last_number(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((int(match[1]) for match in self._names()), default=-1)

    def awaits(self, version: int) -> bool:
        """Return True if `version` is next and False if already committed; raise on a version gap."""
        next_version = self.last_number() + 1
        if version > next_version:
            raise ValueError(
                f"batch {next_version} has to be applied before batch {version}"
            )
        return version == next_version

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.last_number() >= 0

    def folders(self, version: int | None = None) -> list[str]:
        """Return the table's Parquet folders as of `version`. There is only one after `replace`."""
        latest_attempts = {int(match[1]): match for match in self._names()}
        folders = []
        for output_version, match in latest_attempts.items():
            if version is None or output_version <= version:
                folders = [
                    *(folders if match[2] == "part" else ()),
                    f"{self.path}/{match[0]}",
                ]
        return folders

    def superseded(self) -> list[str]:
        """Return the folders that the current version does not use, for a retention policy to delete."""
        return sorted(
            {f"{self.path}/{match[0]}" for match in self._names()} - set(self.folders())
        )

    def _names(self) -> list[re.Match]:
        matches = map(
            _OUTPUT_NAME.fullmatch,
            sorted(list_completed_outputs(self.spark, self.path)),
        )
        return list(filter(None, matches))

    def _write(
        self, data: DataFrame | Export, version: int, output_type: str
    ) -> DataFrame:
        path = f"{self.path}/{version:08d}-{output_type}-{time.time_ns()}"
        if isinstance(data, Export):
            data.write(path)
        else:
            data.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path)
        return self.spark.read.schema(data.schema).parquet(escape_glob(path))
