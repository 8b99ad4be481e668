"""Tests for CSV and workbook ingestion. All file contents, valid or malformed, are synthetic."""

import csv
import io
import random
import re
import zipfile
from datetime import date, datetime
from itertools import cycle

import pytest
from pyspark.errors import PySparkException

from tastemill.jobs import loading
from tastemill.jobs.output import Output
from tastemill.sources import csv_files, csv_records
from tastemill.sources.csv_records import scan_lines
from tastemill.sources.landing import land_files
from tastemill.sources.tables import read_descriptions, read_ratings
from tests.support import assert_rows

TIMESTAMP_TEXT = "2023-03-12 02:30:00"
TIMESTAMP = datetime(2023, 3, 12, 2, 30)


def write_files(tmp_path, **files):
    folder = tmp_path / "landing"
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / f"{name}.csv").write_bytes(content.encode())
    return str(folder)


def test_landing_round_trips_arbitrary_content_and_file_names(spark, table, tmp_path):
    rng = random.Random(1)
    fragments = [*"a ,\"\n\r\\#\t'", "\r\n", "\n\n", "é東", "NA", "long " * 900]
    names = [
        "plain.csv",
        "_hidden",
        ".dot.csv",
        "a b+c%41.csv",
        "x/../y:z.gz",
        "[é]*.csv",
    ]
    files, expected = [], []
    for name in names:
        buffer = io.StringIO(newline="")
        buffer.write(rng.choice(["", "\n", "\r\n"]) + "a,b,c\n")
        for record_no in range(1, 120):
            fields = [
                "".join(rng.choices(fragments, k=rng.randrange(4)))
                for _ in range(rng.choice([1, 2, 3, 3, 3, 4]))
            ]
            line_ending = rng.choice(["\n", "\r\n"])
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerow(
                fields
            )
            buffer.write(line_ending * (rng.random() < 0.1))
            values = (
                [None if f in ("", "NA") else f for f in fields]
                if len(fields) == 3
                else [None] * 3
            )
            expected.append(
                (name, record_no, *values, "ok" if len(fields) == 3 else "bad_shape")
            )
        files.append((name, buffer.getvalue().removesuffix("\n").removesuffix("\r")))
    files += [("header-only.csv", "a,b,c\r\n"), ("empty.csv", "")]
    land_files(table("file_name string, content string", files), str(tmp_path))
    records_df = csv_files.read_records(spark, str(tmp_path), dict.fromkeys("abc"))
    assert_rows(records_df.drop("record"), expected)


@pytest.fixture
def small_pieces(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


EDGE_CASE_LINES = [
    '"a,""b""",\\,"c"\r\n',
    "\r\n",
    "\n",
    " \n",
    '""\n',
    "#,NA,\r\n",
    "1,2,3,4\n",
    " x , y , z \r\n",
]
MULTILINE_RECORDS = [
    '1,"two\nlines",3\n',
    '"a\r\n\r\n""b""\n","c\n\nd","e\n"\r\n',
    '"' + "longer than a piece\n" * 50 + '",,\n',
    '"too\nshort"\n',
]
STRAY_QUOTES = ['1,a 5" disk,3\n', '12" x,"first\nsecond",7" y\n', '"a"b"",c"d","\r"\n']


def make_long_csv(edge_cases):
    numbered = (f"{n},,\n{record}" for n, record in zip(range(100), cycle(edge_cases)))
    return "a,b,c\n" + "".join(numbered) * 3


def make_fuzzed_csv(seed):
    """Generate CSV text with random quotes and newlines. The suffix closes any open quote."""
    fragments = random.Random(seed).choices([*'aa,,,"\n', '""', "\r\n"], k=3000)
    return "a,b,c\n" + "".join(fragments) + 'x"\n'


@pytest.mark.parametrize("in_pieces", [False, True])
def test_records_match_stdlib_csv_reader_regardless_of_file_splits(
    spark, tmp_path, request, many_partitions, in_pieces
):
    if in_pieces:
        request.getfixturevalue("small_pieces")
    files = {
        "plain": make_long_csv(EDGE_CASE_LINES),
        "spanning": make_long_csv(EDGE_CASE_LINES + MULTILINE_RECORDS)
        + '1,"no final\nline end",3',
        "stray": make_long_csv(EDGE_CASE_LINES + STRAY_QUOTES),
        **{f"garbled{seed}": make_fuzzed_csv(seed) for seed in range(3)},
    }
    expected = []
    for name, content in files.items():
        _, *rows = filter(None, csv.reader(io.StringIO(content, newline="")))
        for record_no, fields in enumerate(rows, 1):
            values = [None if field in ("", "NA") else field for field in fields]
            parsed = (
                (*values, "ok") if len(fields) == 3 else (None, None, None, "bad_shape")
            )
            expected.append((f"{name}.csv", record_no, *parsed))
    folder = write_files(tmp_path, **files)
    assert scan_lines(spark.read, folder).filter("piece > 0").isEmpty() != in_pieces
    records_df = csv_files.read_records(spark, folder, dict.fromkeys("abc"))
    assert_rows(records_df.drop("record"), expected)


def test_numbering_single_line_records_avoids_udfs_shuffles_and_copies(
    spark, tmp_path, small_pieces
):
    lines_df = scan_lines(
        spark.read, write_files(tmp_path, plain=make_long_csv(EDGE_CASE_LINES))
    )
    records_df = csv_records.split_records(lines_df)
    plan = records_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange hashpartitioning", plan)
    materialized_df = spark.read.parquet(
        *(file for file in records_df.inputFiles() if ".parquet" in file)
    )
    assert materialized_df.count() == lines_df.select("piece").distinct().count() > 1


def test_shuffle_and_broadcast_joins_assign_same_record_numbers(
    spark, tmp_path, small_pieces, many_partitions, monkeypatch
):
    lines_df = scan_lines(
        spark.read,
        write_files(tmp_path, a=make_fuzzed_csv(7), b=make_fuzzed_csv(8) + '"'),
    )
    expected = csv_records.split_records(lines_df).drop("fields").collect()
    monkeypatch.setattr(csv_records, "BROADCAST_STRETCHES", 0)
    assert_rows(csv_records.split_records(lines_df).drop("fields"), expected)


def test_raises_when_file_changes_between_scans(spark, tmp_path):
    lines_df = scan_lines(spark.read, write_files(tmp_path, a="a\n12345\n"))
    records_df = csv_records.split_records(lines_df)
    write_files(tmp_path, a="a\n1\n2\n3\n")
    with pytest.raises(PySparkException, match="a.csv changed"):
        records_df.collect()


def test_lines_after_unclosed_quote_are_quarantined_individually(spark, tmp_path):
    folder = write_files(tmp_path, a='a,b\n1,"x\r"\r\n2,"open\n3,y\n', b="a,b\n4,z\n")
    records_df = csv_files.read_records(spark, folder, dict.fromkeys("ab")).drop(
        "file_name", "a"
    )
    malformed = [(2, None, "bad_shape", line) for line in ('2,"open', "3,y")]
    assert_rows(records_df, [(1, "x\r", "ok", None), *malformed, (1, "z", "ok", None)])


def test_load_ratings_quarantines_invalid_records_and_is_idempotent(spark, tmp_path):
    lines = [
        "userId,movieId,rating,timestamp",
        f"1,2,4.5,{TIMESTAMP_TEXT}",
        'NA,2,"",',
        f'1,2,"4,5",{TIMESTAMP_TEXT}',
        "1,2",
    ]
    folder = write_files(tmp_path, a="\r\n".join(lines))
    loading.load_ratings(spark, folder, str(tmp_path / "out"))
    out = loading.load_ratings(spark, folder, str(tmp_path / "out"))
    assert_rows(
        out.table("ratings").read(),
        [("a.csv", 1, 1, 2, 4.5, TIMESTAMP), ("a.csv", 2, None, 2, None, None)],
    )
    assert_rows(
        out.table("quarantine").read(),
        [
            ("a.csv", 3, 1, 2, None, TIMESTAMP, "bad_value", lines[3]),
            ("a.csv", 4, None, None, None, None, "bad_shape", lines[4]),
        ],
    )


def test_load_purchases_requires_all_fields_and_derives_keys(spark, tmp_path):
    folder = write_files(
        tmp_path,
        a=f"u,s,c,t\n07,002,0,{TIMESTAMP_TEXT}\n7,NA,0,{TIMESTAMP_TEXT}\n7,2,0,soon\n",
    )
    out = loading.load_purchases(spark, folder, str(tmp_path / "out"))
    assert_rows(
        out["purchases"],
        [("a.csv", 1, 7, 2, 0, TIMESTAMP, "2_0", "2023-03", "7_2023-03")],
    )
    assert_rows(
        out["quarantine"].select("record_no", "reason"),
        [(2, "missing_value"), (3, "bad_value")],
    )


def test_load_descriptions_nulls_invalid_values_and_preserves_record_numbers(
    spark, tmp_path
):
    folder = write_files(
        tmp_path, a='h,h,h,h,h\n1,short\nx,T,"one\n\ntwo\\",1999-01-02,"1,5"\n'
    )
    out = loading.load_descriptions(spark, folder, str(tmp_path / "out"))
    assert_rows(
        out["descriptions"],
        [("a.csv", 2, None, "T", "one\n\ntwo\\", date(1999, 1, 2), None)],
    )
    assert_rows(out["quarantine"].select("record_no", "record"), [(1, "1,short")])


def test_read_descriptions_resolves_columns_from_each_file_header(spark, tmp_path):
    first_csv = (
        'adult,overview,id,budget,title\r\nno,"a\nb",5,0,A\r\nno,,6,0,B\r\ncut,short'
    )
    folder = write_files(tmp_path, a=first_csv, b="id,title,overview\nx,C,third\n")
    output_dir = tmp_path / "out"
    output = Output(spark, str(output_dir))
    expected = [(1, 5, "A", "a\nb"), (2, 6, "B", None), (3, None, "C", "third")]
    assert_rows(read_descriptions(spark, folder, "csv", output.quarantine), expected)
    assert output.quarantined == {"movie_metadata": 1}
    assert_rows(output["quarantine_movie_metadata"].select("record"), [("cut,short",)])


def test_file_with_invalid_header_is_quarantined_while_others_load(spark, tmp_path):
    files = {
        "a": "id,title,overview\n1,A,plot\n",
        "b": "id,title\n2,B\n",
        "c": 'id,"title\n3,C\n',
    }
    output = Output(spark, str(tmp_path / "out"))
    loaded_df = read_descriptions(
        spark, write_files(tmp_path, **files), "csv", output.quarantine
    )
    assert_rows(loaded_df, [(1, 1, "A", "plot")])
    assert_rows(
        output["quarantine_movie_metadata"].select("file_name", "reason", "record"),
        [
            (f"{name}.csv", "bad_header", line)
            for name in "bc"
            for line in files[name].split()
        ],
    )


def test_read_ratings_quarantines_all_invalid_records(spark, tmp_path):
    folder = write_files(
        tmp_path, a=f"u,m,r,t\n1,2,4,{TIMESTAMP_TEXT}\n1,,4,\n1,3,good,\n1\n"
    )
    output = Output(spark, str(tmp_path / "out"))
    ratings_df = read_ratings(spark, folder, "csv", output.quarantine)
    assert_rows(ratings_df, [(1, 2, 4, TIMESTAMP), (1, 3, None, None)])
    quarantine_df = spark.read.parquet(output.paths["quarantine_ratings"]).select(
        "record_no", "reason"
    )
    assert_rows(
        quarantine_df, [(2, "missing_value"), (3, "bad_value"), (4, "bad_shape")]
    )


def test_load_by_header_merges_schemas_and_casts_types(spark, tmp_path):
    folder = write_files(
        tmp_path, a="n,a.b,day\n 7 ,x,soon\n1,2\n", b="more,n\nNA,1.5\ny,NA\n"
    )
    for _ in range(2):
        out = loading.load_by_header(
            spark, folder, str(tmp_path / "o"), types="n bigint, day date"
        )
    loaded_df = spark.read.parquet(out.paths["records"]).drop("file_name", "record_no")
    assert loaded_df.columns == ["n", "a.b", "day", "more", "failed_columns"]
    expected = [
        (7, "x", None, None, "day"),
        (*[None] * 4, "n"),
        (None, None, None, "y", ""),
    ]
    assert_rows(loaded_df, expected)
    assert out.figures == {"records": 3, "quarantined": 1}


def test_merge_catalog_upserts_latest_valid_record_and_is_idempotent(
    spark, table, tmp_path
):
    movies_path = str(tmp_path / "movies")
    output_dir = str(tmp_path / "out")
    table("movies", [(1, "A", None), (2, "B", "Drama"), (3, "C", "")]).write.parquet(
        movies_path
    )
    folder = write_files(
        tmp_path,
        a="h,h,h\n2,First,X\n4,Early,X\n1,A,\n",
        b="h,h,h\n2,B2,X\n2,B,NA\n4,,X\n",
    )
    catalog = [(1, "A", None), (2, "B", None), (3, "C", ""), (4, "Early", "X")]
    changes = ["unchanged", "updated", "unchanged", "inserted"]
    first_run = loading.merge_catalog(spark, folder, movies_path, output_dir)
    assert_rows(
        first_run["changes"],
        [(*entry, change) for entry, change in zip(catalog, changes)],
    )
    assert_rows(
        first_run["quarantine"].select("file_name", "reason"),
        [("b.csv", "missing_value")],
    )
    second_run = loading.merge_catalog(spark, folder, movies_path, output_dir)
    assert_rows(second_run.table("catalog").read(), catalog)
    assert_rows(second_run["changes"].select("change").distinct(), [("unchanged",)])


def write_workbook(path, sheets, shared_strings=(), properties=""):
    """Write a minimal XLSX workbook containing only the parts the reader uses."""
    namespaces = 'xmlns="urn:main" xmlns:r="urn:links"'
    sheet_entries = "".join(
        f'<sheet name="{name}" sheetId="9" r:id="r{n}"/>'
        for n, name in enumerate(sheets)
    )
    targets = (f"/xl/s{n}.xml" if n % 2 else f"s{n}.xml" for n in range(len(sheets)))
    relationships = "".join(
        f'<Relationship Id="r{n}" Target="{target}"/>'
        for n, target in enumerate(targets)
    )
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {namespaces}>{properties}<sheets>{sheet_entries}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {namespaces}>{''.join(shared_strings)}</sst>"
        )
        for n, rows in enumerate(sheets.values()):
            data = "".join(f"<row>{row}</row>" for row in ["<c><v>0</v></c>", *rows])
            archive.writestr(
                f"xl/s{n}.xml",
                f"<worksheet {namespaces}><sheetData>{data}</sheetData></worksheet>",
            )


def test_load_workbooks_reads_named_sheet_and_reports_skipped_files(spark, tmp_path):
    folder = tmp_path / "books"
    folder.mkdir()
    rows = [
        '<c r="A2" t="s"><v>0</v></c><c r="B2"><v>3.0</v></c><c r="C2"><v>40148.5</v></c>',
        '<c r="A3"><v>85048</v></c><c r="C3" t="d"><v>2010-01-02T03:04:05</v></c>'
        '<c r="AA3"><v>1</v></c>',
        '<c t="inlineStr"><is><t>a_x000D_b</t></is></c><c><v>2.5</v></c><c t="e"><v>#N/A</v></c>',
    ]
    rich_text = (
        "<si><r><t>Tea &amp; </t></r><r><t>Café </t></r><rPh><t>guide</t></rPh></si>"
    )
    write_workbook(
        folder / "a.xlsx", {"Other": ["<c><v>1</v></c>"], "Wanted": rows}, [rich_text]
    )
    serial_date_rows = ['<c r="C2"><v>1</v></c>']
    write_workbook(
        folder / "b.xlsx",
        {"Wanted": serial_date_rows},
        properties='<workbookPr date1904="1"/>',
    )
    write_workbook(folder / "c.xlsx", {"wanted": rows})
    (folder / "d.xlsx").write_text("not a workbook")
    # e.xlsx has a corrupt first byte in its first deflate stream; f.xlsx, a bad shared string index.
    corrupted = bytearray((folder / "a.xlsx").read_bytes())
    corrupted[corrupted.index(b"workbook.xml") + len("workbook.xml")] = 0xFF
    (folder / "e.xlsx").write_bytes(corrupted)
    write_workbook(folder / "f.xlsx", {"Wanted": ['<c t="s"><v>x</v></c>']})

    schema = "code string, quantity bigint, at timestamp_ntz"
    out = loading.load_workbooks(
        spark, str(folder), str(tmp_path / "out"), sheet="Wanted", columns=schema
    )
    assert_rows(
        out["lines"],
        [
            ("a.xlsx", 1, "Tea & Café ", 3, datetime(2009, 12, 1, 12)),
            ("a.xlsx", 2, "85048", None, datetime(2010, 1, 2, 3, 4, 5)),
            ("a.xlsx", 3, "a\rb", None, None),
            ("b.xlsx", 1, None, None, datetime(1904, 1, 2)),
        ],
    )
    unreadable = [(f"{name}.xlsx", "unreadable") for name in "def"]
    assert_rows(out["skipped_workbooks"], [("c.xlsx", "missing_sheet"), *unreadable])
