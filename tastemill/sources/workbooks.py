"""Read a named sheet from multiple .xlsx workbooks into a single typed DataFrame.

Spark distributes the files across executors. Each task streams the sheet XML and emits rows in Arrow
batches, so a sheet is never fully decompressed in memory.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import islice
from typing import IO, Any
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.sources.landing import original_file_name

RETAIL_SHEET = "Year 2009-2010"
RETAIL_COLUMNS = (
    "invoice string, stock_code string, description string, quantity bigint,"
    " invoice_date timestamp_ntz, price double, customer_id bigint, country string"
)

MISSING_SHEET = "missing_sheet"
UNREADABLE = "unreadable"

# Epochs of Excel's 1900 and 1904 date systems.
EPOCH_1900 = datetime(1899, 12, 30)
EPOCH_1904 = datetime(1904, 1, 1)

# Raised for corrupt, truncated or encrypted archives, unsupported compression, or malformed XML.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    RuntimeError,
    ElementTree.ParseError,
    LookupError,
    ValueError,
)

_BATCH_ROWS = 10_000
_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _iter_elements(stream: IO[bytes], tag: str) -> Iterator[ElementTree.Element]:
    tag_suffix = "}" + tag
    for _, element in ElementTree.iterparse(stream):
        if element.tag.endswith(tag_suffix):
            yield element
            element.clear()


def _extract_text(element: ElementTree.Element) -> str:
    """Extract plain or rich text from a string element, skipping phonetic runs."""
    text = ""
    for child in element:
        if child.tag.endswith("}t"):
            text += _ESCAPED_CHARACTER.sub(
                lambda match: chr(int(match[1], 16)), child.text or ""
            )
        elif child.tag.endswith("}r"):
            text += _extract_text(child)
    return text


def _parse_column_index(cell_ref: str) -> int:
    column_number = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1


def _extract_cell_texts(
    row: ElementTree.Element, shared_strings: list[str]
) -> dict[int, str]:
    """Return the text of a row's non-empty cells, keyed by column index."""
    cell_texts, column_index = {}, -1
    for cell in row:
        cell_ref, cell_type = cell.get("r"), cell.get("t")
        column_index = _parse_column_index(cell_ref) if cell_ref else column_index + 1
        for child in cell:
            if child.tag.endswith("}is"):
                cell_texts[column_index] = _extract_text(child)
            elif child.tag.endswith("}v") and child.text and cell_type != "e":
                cell_texts[column_index] = (
                    shared_strings[int(child.text)] if cell_type == "s" else child.text
                )
    return cell_texts


def _make_converter(data_type: pa.DataType, epoch: datetime) -> Callable[[str], Any]:
    """Build a function that parses cell text as `data_type`, returning None for invalid values."""
    if pa.types.is_string(data_type):
        return str
    int_bound = 1 << (data_type.bit_width - 1)
    is_integer = pa.types.is_integer(data_type)
    is_float = pa.types.is_floating(data_type)

    def convert(text: str) -> Any:
        try:
            if is_float:
                return float(text)
            if is_integer:
                number = Decimal(text)
                return (
                    int(number)
                    if -int_bound <= number < int_bound and number % 1 == 0
                    else None
                )
            if ":" in text:
                return datetime.fromisoformat(text).replace(tzinfo=None)
            return epoch + timedelta(seconds=round(float(text) * 86_400))
        except (ValueError, ArithmeticError):
            return None

    return convert


def _iter_sheet_rows(
    archive: zipfile.ZipFile, sheet_name: str, schema: pa.Schema
) -> Iterator[dict]:
    workbook_xml = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    sheet_element = next(
        (
            s
            for s in workbook_xml.iterfind(".//{*}sheet")
            if s.get("name") == sheet_name
        ),
        None,
    )
    if sheet_element is None:
        yield {"problem": MISSING_SHEET}
        return
    relationship_id = next(
        value for name, value in sheet_element.items() if name.endswith("}id")
    )
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {rel.get("Id"): rel.get("Target") for rel in relationships}
    sheet_path = posixpath.normpath(
        posixpath.join("/xl", targets[relationship_id])
    ).lstrip("/")
    uses_1904_epoch = any(
        p.get("date1904") in ("1", "true")
        for p in workbook_xml.iterfind("{*}workbookPr")
    )
    epoch = EPOCH_1904 if uses_1904_epoch else EPOCH_1900
    shared_strings = []
    if "xl/sharedStrings.xml" in archive.namelist():
        shared_strings = [
            _extract_text(item)
            for item in _iter_elements(archive.open("xl/sharedStrings.xml"), "si")
        ]

    column_names = schema.names
    converters = [_make_converter(data_type, epoch) for data_type in schema.types]
    data_rows = islice(_iter_elements(archive.open(sheet_path), "row"), 1, None)
    for line_no, row in enumerate(data_rows, start=1):
        cell_texts = _extract_cell_texts(row, shared_strings).items()
        record = {
            column_names[i]: converters[i](text)
            for i, text in cell_texts
            if i < len(column_names)
        }
        yield {"line_no": line_no, **record}


def _iter_workbook_rows(
    file_name: str, content: bytes, sheet_name: str, schema: pa.Schema
) -> Iterator[dict]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for row in _iter_sheet_rows(archive, sheet_name, schema):
                yield {"workbook": file_name, **row}
    except _CORRUPT_WORKBOOK_ERRORS:
        yield {"workbook": file_name, "problem": UNREADABLE}


def read_sheet(
    spark: SparkSession, folder: str, sheet_name: str, columns_ddl: str
) -> DataFrame:
    """Read a sheet from each workbook as `workbook`, `line_no`, the declared columns and `problem`.

    Columns in `columns_ddl` are matched by position and may be strings, integers, floats or
    `timestamp_ntz`. `problem` is null for data rows; a workbook that lacks the sheet or is unreadable
    produces one row with the error code in `problem`.
    """
    schema = StructType.fromDDL(
        f"workbook string, line_no bigint, {columns_ddl}, problem string"
    )
    sheet_schema = to_arrow_schema(StructType.fromDDL(columns_ddl))
    output_schema = to_arrow_schema(schema)

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file_name, content in zip(batch["workbook"], batch["content"])
            for row in _iter_workbook_rows(
                file_name.as_py(), content.as_py(), sheet_name, sheet_schema
            )
        )
        while chunk := list(islice(rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, output_schema)

    files_df = spark.read.format("binaryFile").load(folder)
    file_name = original_file_name(col("_metadata.file_path"))
    return files_df.select(file_name.alias("workbook"), "content").mapInArrow(
        parse_workbooks, schema
    )
