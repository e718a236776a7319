"""Test the SQL reader for delimited files with per-file headers against Python's ``csv`` module."""

import csv
import datetime as dt
import io
import json
import random
import re
from collections import defaultdict

import pytest

from tablewright.frames import as_schema
from tablewright.functions.names import snake_case_names
from tablewright.functions.text import NULL_TOKENS, NUMBER_PATTERN
from tablewright.plans.intake import (
    ingest_with_schema_merge,
    ingest_delimited,
    ingest_folder,
)
from tablewright.queries import landed_files
from tablewright.sinks.output import OutputFolder
from tablewright.sources import delimited
from tablewright.tables import SALE_SCHEMA
from tests.comparison import assert_same_rows, rows

FILE_SCHEMA = "file_id bigint, file_name string, content string"
BYTE_ORDER_MARK = chr(0xFEFF)


def parse_delimited_files(files):
    """Yield the file ID, header and data records of each delimited file that has a header."""
    for file_id, name, content in files:
        delimiter = {".csv": ",", ".tsv": "\t"}.get(name[-4:].lower())
        buffer = io.StringIO(content.removeprefix(BYTE_ORDER_MARK), newline="")
        if delimiter and (
            records := [
                record for record in csv.reader(buffer, delimiter=delimiter) if record
            ]
        ):
            yield file_id, records[0], records[1:]


def get_cell_value(record, position):
    return (
        record[position]
        if position is not None
        and position < len(record)
        and record[position] not in NULL_TOKENS
        else None
    )


def expected_records(files, columns):
    for file_id, header, records in parse_delimited_files(files):
        positions = {
            name: position for position, name in enumerate(snake_case_names(header))
        }
        for record in records:
            yield file_id, *[
                get_cell_value(record, positions.get(name)) for name in columns
            ], len(record) != len(header)


def is_iso_datetime(text, pattern):
    try:
        return re.fullmatch(pattern, text) and dt.datetime.fromisoformat(text)
    except ValueError:
        return False


def expected_types(files):
    type_checks = {
        "bigint": lambda text: re.fullmatch("[+-]?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63,
        "double": lambda text: re.fullmatch(NUMBER_PATTERN, text),
        "boolean": lambda text: text.lower() in ("true", "false"),
        "date": lambda text: is_iso_datetime(text, r"\d{4}-\d\d-\d\d"),
        "timestamp": lambda text: is_iso_datetime(
            text, r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d"
        ),
    }
    for file_id, header, records in parse_delimited_files(files):
        for position, name in enumerate(snake_case_names(header)):
            cells = [
                value
                for record in records
                if (value := get_cell_value(record, position)) is not None
            ]
            dtype = next(
                (
                    dtype
                    for dtype, check in type_checks.items()
                    if cells and all(map(check, cells))
                ),
                "string",
            )
            yield file_id, position, name, dtype, len(cells)


@pytest.fixture
def landed(duck):
    return duck.sql("SELECT file_id, file_name, content FROM landed_files").fetchall()


@pytest.fixture
def awkward_files():
    rng = random.Random(2)
    fragments = [
        "a",
        "é😀",
        ",",
        "\t",
        '"',
        '""',
        "\n",
        "\r\n",
        " ",
        "\\",
        "N/A",
        "",
        "1",
        "2.5",
    ]
    files = [
        (100, "empty.csv", ""),
        (101, "blank.csv", "\r\n\n"),
        (102, "header.csv", "A,B"),
        (103, "other.xml", "a\n1"),
    ]
    for file_id in range(60):
        name, delimiter = rng.choice([("x.csv", ","), ("x.CSV", ","), ("x.tsv", "\t")])
        buffer = io.StringIO(newline="")
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer,
            delimiter=delimiter,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=quoting,
        )
        writer.writerow(rng.sample(["A", " b,", "a!", 'C"\n', "備考"], 3))
        for _ in range(rng.randint(0, 6)):
            writer.writerow(
                [
                    "".join(rng.choices(fragments, k=rng.randint(0, 3)))
                    for _ in range(rng.choice([0, 1, 3, 3, 4]))
                ]
            )
        files.append(
            (file_id, name, rng.choice(["", BYTE_ORDER_MARK, "\n"]) + buffer.getvalue())
        )
    return files


def test_reader_matches_csv_module_on_edge_cases(frame, awkward_files):
    files_df = frame(FILE_SCHEMA, awkward_files)
    columns = ["a", "b", "c", "a_2", "absent"]
    assert_same_rows(
        delimited.read_records(files_df, columns),
        expected_records(awkward_files, columns),
    )
    assert_same_rows(
        delimited.infer_file_column_types(files_df), expected_types(awkward_files)
    )


def test_reader_handles_long_cells_and_malformed_quoting(frame):
    long_cell = 'say "x",\n' * 100_000
    escaped_cell = long_cell.replace('"', '""')
    files_df = frame(
        FILE_SCHEMA,
        [
            (1, "a.csv", f'a,b\n"{escaped_cell}",1'),
            (2, "b.csv", 'a,b\n5" nail,2\n"open,3\nlast,4\n'),
        ],
    )
    assert rows(delimited.read_records(files_df, ["a", "b"]), "b", "a") == [
        ("1", long_cell),
        ("2", '5" nail'),
        ("3", '"open'),
        ("4", "last"),
    ]


def test_landed_records(spark, data_dir, landed):
    assert_same_rows(
        landed_files.ingest_delimited_files(spark, data_dir),
        expected_records(landed, as_schema(SALE_SCHEMA).names),
    )


def test_landed_headers(spark, data_dir, landed):
    expected = [
        (file_id, position, *names)
        for file_id, header, _ in parse_delimited_files(landed)
        for position, names in enumerate(zip(header, snake_case_names(header)))
    ]
    assert_same_rows(landed_files.normalize_header_names(spark, data_dir), expected)


def test_landed_column_types(spark, data_dir, landed):
    expected = [
        (file_id, position, dtype, non_null_count)
        for file_id, position, _, dtype, non_null_count in expected_types(landed)
    ]
    assert_same_rows(landed_files.infer_column_types(spark, data_dir), expected)


def test_union_with_schema_drift_preserves_all_values(spark, data_dir, landed):
    stats_by_column = defaultdict(list)
    total_rows = sum(len(records) for _, _, records in parse_delimited_files(landed))
    for _, _, name, dtype, non_null_count in expected_types(landed):
        stats_by_column[name].append((dtype, non_null_count))
    expected = []
    for name, file_stats in stats_by_column.items():
        dtypes = {dtype for dtype, count in file_stats if count}
        non_null_count = sum(count for _, count in file_stats)
        merged_type = (
            "double"
            if dtypes == {"bigint", "double"}
            else dtypes.pop() if len(dtypes) == 1 else "string"
        )
        expected.append(
            (
                name,
                merged_type,
                len(file_stats),
                non_null_count,
                total_rows - non_null_count,
            )
        )
    assert_same_rows(landed_files.union_drifted_files(spark, data_dir), expected)


def test_folder_ingestion_loads_records_and_writes_reports(spark, tmp_path):
    folder = tmp_path / "landing zone"
    output = OutputFolder(spark, tmp_path / "out")
    folder.mkdir()
    contents = {
        "a+b 1%.csv": "File Id,Qty\n1,2\n3\n",
        "é.tsv": "QTY\tragged\n0.5\tx\n",
        "empty.xml": "",
        "c.xml": "<a/>",
    }
    for name, content in contents.items():
        (folder / name).write_text(content, encoding="utf-8")
    assert rows(
        ingest_delimited(spark, folder, ["qty"], output.root), "qty", "ragged"
    ) == [
        (None, True),
        ("0.5", False),
        ("2", False),
    ]
    assert rows(output.report("unsupported_files"), "file_name") == [
        ("c.xml",),
        ("empty.xml",),
    ]
    assert rows(output.report("ragged_records"), "records", "ragged_records") == [
        (1, 0),
        (2, 1),
    ]
    assert rows(ingest_with_schema_merge(spark, folder, output.root)) == [
        ("file_id", "bigint", 1, 2, 1),
        ("qty", "double", 2, 2, 1),
        ("ragged", "string", 1, 1, 2),
    ]
    with pytest.raises(FileNotFoundError):
        ingest_delimited(spark, tmp_path / "nowhere", ["qty"], output.root)


def parse_json_parts(name, content):
    """Yield a list of objects per NDJSON line or whole JSON file, or None if that part is malformed."""
    is_ndjson = name.lower().endswith(".ndjson")
    for text in filter(str.strip, content.split("\n") if is_ndjson else [content]):
        try:
            value = json.loads(text.removeprefix(BYTE_ORDER_MARK))
        except ValueError:
            value = None
        objects = value if isinstance(value, list) and not is_ndjson else [value]
        yield objects if all(isinstance(entry, dict) for entry in objects) else None


def test_ingestion_audit_covers_every_landed_file(spark, data_dir, landed):
    expected = []
    for file_id, name, content in landed:
        parts = (
            list(parse_json_parts(name, content))
            if name.lower().endswith((".json", ".ndjson"))
            else []
        )
        row_values, ragged_count, malformed_count = (
            [entry.values() for part in parts for entry in part or []],
            0,
            parts.count(None),
        )
        for _, header, records in parse_delimited_files([(file_id, name, content)]):
            row_values = [
                [get_cell_value(record, position) for position in range(len(header))]
                for record in records
            ]
            ragged_count = sum(len(record) != len(header) for record in records)
        status = [["empty", "failed"], ["loaded", "partial"]][bool(row_values)][
            bool(ragged_count + malformed_count)
        ]
        status = (
            status
            if name.lower().endswith((".csv", ".tsv", ".json", ".ndjson"))
            else "unsupported"
        )
        non_null_count = sum(
            value is not None for record in row_values for value in record
        )
        expected.append(
            (
                file_id,
                status,
                len(row_values),
                non_null_count,
                ragged_count,
                malformed_count,
            )
        )
    assert_same_rows(landed_files.landing_folder_job(spark, data_dir), expected)


def test_ingestion_widens_types_across_formats_and_is_idempotent(
    spark, frame, tmp_path
):
    record = {
        "n": 2.5,
        "N": True,
        "code": "007",
        "day": "2025-01-02",
        "tags": {"a": [1]},
        "gap": None,
    }
    files_df = frame(
        FILE_SCHEMA,
        [
            (1, "a.csv", "n,Code,day\n1,8,2025-01-01\n"),
            (2, "b.json", json.dumps([record, {}])),
        ],
    )
    for _ in range(2):
        assert rows(
            ingest_folder(spark, files_df, tmp_path), "rows_loaded", "values_loaded"
        ) == [(1, 3), (2, 5)]
    assert rows(
        OutputFolder(spark, tmp_path).warehouse.table("landed_records"),
        "n",
        "n_2",
        "code",
        "day",
        "tags",
    ) == [
        (None,) * 5,
        (1.0, None, "8", dt.date(2025, 1, 1), None),
        (2.5, True, "007", dt.date(2025, 1, 2), '{"a":[1]}'),
    ]
    with pytest.raises(FileNotFoundError):
        ingest_folder(spark, tmp_path / "nowhere", tmp_path)


def test_maps_each_file_to_target_schema_by_headers_and_sample_values(
    spark, data_dir, landed
):
    expected = []
    target_by_prefix = {"TX": "sale_ref", "CU": "buyer_ref", "PR": "item_ref"}
    for file_id, header, records in parse_delimited_files(landed):
        positions = {}
        for position, name in enumerate(snake_case_names(header)):
            prefixes = set(
                [
                    value[:2]
                    for record in records
                    if (value := get_cell_value(record, position))
                ][:5]
            )
            target = (
                target_by_prefix.get(prefixes.pop()) if len(prefixes) == 1 else None
            )
            positions.setdefault(target or name.split("_")[-1], position)
        expected += [
            (
                file_id,
                *[
                    get_cell_value(row, positions.get(name))
                    for name in landed_files.TARGET_COLUMNS
                ],
            )
            for row in records
        ]
    assert_same_rows(landed_files.target_mapping_job(spark, data_dir), expected)
