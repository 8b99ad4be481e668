"""Write delivered files to a landing folder that Spark's file readers can consume.

Spark ignores, decompresses or rejects files based on their names, so unsafe characters in a file
name are percent-encoded on write and decoded on read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substring_index,
    try_url_decode,
)

from tastemill.sources.folders import make_folder

_UNSAFE_NAME_CHARS = re.compile(r"^[._]|\.(?!(?:csv|xlsx)\Z)|[^A-Za-z0-9._-]")


def _encode_name(name: str) -> str:
    return _UNSAFE_NAME_CHARS.sub(
        lambda match: "".join(f"%{b:02X}" for b in match[0].encode()), name
    )


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def original_file_name(file_uri: Column) -> Column:
    """Return the file's original name, decoding twice because the URI adds its own encoding."""
    return _percent_decode(_percent_decode(substring_index(file_uri, "/", -1)))


def land_files(files_df: DataFrame, folder: str) -> None:
    """Write each (`file_name`, `content`) row as a file in a shared folder, from the executors.

    Each file is written to a temporary path and then renamed, so a stream watching the folder never
    reads a partial file. Files that already exist from an earlier run or attempt are skipped.
    """
    uri = re.sub(r"^s3[an]:", "s3:", make_folder(files_df.sparkSession, folder))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                target_path = f"{root}/{_encode_name(name.as_py())}"
                if file_system.get_file_info(target_path).type != FileType.NotFound:
                    continue
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, target_path)
            yield batch.select(["file_name"])

    written_df = files_df.select("file_name", "content").mapInArrow(
        write_partition, "file_name string"
    )
    written_df.write.format("noop").mode("append").save()


def land_deliveries(deliveries_df: DataFrame, dataset: str, folder: str) -> None:
    """Write one dataset's files from a deliveries table to the landing folder."""
    land_files(deliveries_df.filter(col("dataset") == dataset), folder)
