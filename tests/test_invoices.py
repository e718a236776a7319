"""Invoice extraction and validation tests. All invoices and malformed transcripts are synthetic."""

import json

from pyspark.sql.types import StructType

from tablewright.models.documents import extract_documents
from tablewright.models.offline import embedded_record_provider
from tablewright.models.router import ModelRouter
from tablewright.operators.invoices import (
    INVOICE_SCHEMA,
    LINE_ITEM_SCHEMA,
    validate_invoices,
    flatten_nested,
    find_duplicate_invoices,
    totals_by_currency,
)
from tablewright.plans.invoices import run_invoice_job
from tablewright.sinks.output import OutputFolder
from tests.comparison import collect_by_key, rows


def make_scanned_image(transcript) -> bytes:
    text = transcript if isinstance(transcript, str) else json.dumps(transcript)
    return b"\x89PNG\r\n\x1a\n\xff<record>" + text.encode() + b"</record>\xfe"


def extract_from_scans(frame, content_by_name, schema=INVOICE_SCHEMA):
    scans_df = frame("name string, content binary", list(content_by_name.items()))
    return collect_by_key(
        extract_documents(scans_df, schema, ModelRouter(embedded_record_provider())),
        "name",
    )


def test_missing_fields_use_defaults(frame):
    record = {
        "vendor_name": " Acmé",
        "total": "12.5",
        "stamp": 1,
        "line_items": [{"description": "Nail"}],
    }
    extracted = extract_from_scans(
        frame,
        {
            "full": make_scanned_image(
                f"```json\n{json.dumps(record, ensure_ascii=False)}\n```"
            ),
            "bare": make_scanned_image({}),
        },
    )
    assert extracted["full"][1:-1] == (
        False,
        " Acmé",
        "",
        "",
        "",
        "",
        [("Nail", 1.0, 0.0, 0.0)],
        0.0,
        0.0,
        12.5,
        "USD",
        "",
        None,
    )
    assert extracted["bare"].line_items == [] and extracted["full"].tokens_used > 0


def test_invalid_documents_produce_row_level_errors(frame):
    content_by_error = {
        "nothing legible": b"",
        "not JSON": make_scanned_image('{"total": 1'),
        "reply is not of type struct": make_scanned_image([]),
        "due_date is not of type string": make_scanned_image({"due_date": None}),
        "total is not of type double": make_scanned_image({"total": "see overleaf"}),
        "tax is not of type double": make_scanned_image({"tax": True}),
        "line_items is not of type array": make_scanned_image({"line_items": {}}),
        "line_items[] is not of type struct": make_scanned_image(
            {"line_items": [None]}
        ),
        "description is missing": make_scanned_image(
            {"line_items": [{"description": "a"}, {"total": 1}]}
        ),
    }
    for expected_error, row in extract_from_scans(frame, content_by_error).items():
        assert row.failed and expected_error in row.error_text
        assert all(row[name] is None for name in INVOICE_SCHEMA.names)


def test_extraction_supports_custom_schema(frame):
    schema = StructType.fromDDL("pages int, signed boolean, parties array<string>")
    extracted = extract_from_scans(
        frame,
        {
            "lease": make_scanned_image(
                {"pages": 3, "signed": True, "parties": ["A", "B"]}
            )
        },
        schema,
    )
    assert extracted["lease"][1:5] == (False, 3, True, ["A", "B"])


def test_validation_flags_missing_fields_and_inconsistent_totals(frame):
    schema = (
        f"id string, vendor_name string, invoice_number string, line_items array<{LINE_ITEM_SCHEMA.simpleString()}>, "
        "subtotal double, tax double, total double"
    )
    invoices = [
        (
            "fine",
            "V",
            "1",
            [("a", 2.0, 5.0, 10.0), ("b", None, 3.0, 3.005)],
            13.0,
            1.0,
            14.0,
        ),
        ("no lines", " ", "2", [], 13.0, -1.0, 99.0),
        ("wrong", "V", "3", [None, ("a", 2.0, 5.0, 9.0)], 13.0, None, 15.0),
        ("blank", None, "", None, None, None, None),
    ]
    assert rows(validate_invoices(frame(schema, invoices), "id")) == [
        ("blank", "missing_field", "invoice_number", 0, "warning", None),
        ("blank", "missing_field", "vendor_name", 0, "warning", None),
        ("blank", "zero_total", "total", 0, "critical", None),
        ("wrong", "line_item_mismatch", "line_items", 2, "warning", 10.0),
        ("wrong", "total_calculation", "total", 0, "critical", 13.0),
        ("wrong", "total_mismatch", "subtotal", 0, "warning", 9.0),
    ]


def test_flatten_distinguishes_null_from_empty_arrays(frame):
    flat_df = flatten_nested(
        frame(
            "id int, lines array<struct<n: int>>", [(1, None), (2, []), (3, [(None,)])]
        )
    )
    assert flat_df.columns == ["id", "lines_count", "lines_json"]
    assert rows(flat_df) == [(1, None, None), (2, 0, "[]"), (3, 1, '[{"n":null}]')]


def test_totals_include_grand_total_even_for_empty_input(frame):
    invoices_df = frame(
        "currency string, total double, error_text string",
        [(" eur", 2.0, None), ("EUR", float("nan"), None), (None, None, "torn")],
    )
    assert rows(totals_by_currency(invoices_df)) == [
        (False, "", 1, 1, *[None] * 4),
        (False, "EUR", 2, 0, *[2.0] * 4),
        (True, "ALL", 3, 1, *[2.0] * 4),
    ]
    assert rows(totals_by_currency(invoices_df.limit(0))) == [
        (True, "ALL", 0, 0, *[None] * 4)
    ]


def test_invoice_job_loads_directory_and_reports_failures_and_issues(spark, tmp_path):
    scans_dir = tmp_path / "scans"
    output = OutputFolder(spark, tmp_path / "out")
    scans_dir.mkdir()
    valid_scan = make_scanned_image(
        {"vendor_name": " Acme ", "invoice_number": "7", "total": 5}
    )
    for name, content in {
        "a.png": valid_scan,
        "b.jpg": make_scanned_image({"vendor_name": "V", "invoice_number": "8"}),
        "c.png": b"",
        "d.PNG": valid_scan,
    }.items():
        (scans_dir / name).write_bytes(content)

    loaded_df = run_invoice_job(
        spark, scans_dir, output.root, ModelRouter(embedded_record_provider())
    )
    assert rows(
        loaded_df,
        "source_file",
        "failed",
        "vendor_name",
        "line_items_json",
        "critical_count",
    ) == [
        ("a.png", False, "Acme", "[]", 0),
        ("b.jpg", False, "V", "[]", 1),
        ("c.png", True, None, None, None),
    ]
    assert rows(output.report("invoice_failures"), "source_file") == [("c.png",)]
    assert rows(output.report("invoice_issues"), "source_file", "issue_type") == [
        ("b.jpg", "zero_total")
    ]
    assert rows(
        output.report("invoice_totals").filter("is_total"), "invoice_count", "total_sum"
    ) == [(3, 5.0)]


def test_invoice_job_writes_nothing_without_images(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("no scans today")
    assert run_invoice_job(
        spark, tmp_path, tmp_path / "out", ModelRouter(embedded_record_provider())
    ).isEmpty()
    assert not (tmp_path / "out").exists()


def test_finds_all_duplicates_when_half_of_invoices_are_resubmitted(frame):
    schema = ", ".join(
        ["id int", *(f"{name} string" for name in INVOICE_SCHEMA.names[:5])]
    )
    originals = [(i, "Acme", "Old Row", f"N{i}", "2025-01-01", None) for i in range(20)]
    resubmissions = [
        (100 + i, "Acme ", "New Quay", f"N{i}", "2025-01-01", None) for i in range(10)
    ]
    blank_key_rows = [
        (200 + i, "", "Old Row", None, "2025-01-01", None) for i in range(2)
    ]
    duplicates_df = find_duplicate_invoices(
        frame(schema, originals + resubmissions + blank_key_rows), "id"
    )
    assert rows(duplicates_df) == [
        (offset + i, i, 2) for offset in (0, 100) for i in range(10)
    ]
