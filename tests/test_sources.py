"""The truncated and mistyped inputs in this module are synthetic test data."""

import csv
import datetime as dt
import io
import json
import random
import zipfile

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    left,
    lit,
    repeat,
    spark_partition_id,
    substring_index,
)

from tablewright.functions.json_values import split_json_objects
from tablewright.plans.intake import ingest_json, take_in_workbooks
from tablewright.queries.landed_files import ingest_workbooks
from tablewright.session import override_settings
from tablewright.sinks.output import OutputFolder
from tablewright.sources import api, html
from tablewright.sources.delimited import read_records
from tablewright.sources.fetch import UNREACHABLE_STATUS, as_text_files, fetch_responses
from tablewright.sources.files import from_records, read_file, read_files
from tablewright.sources.folders import describe_scans, pdf_pages, read_scans
from tablewright.sources.json_files import read_objects
from tablewright.tables import RESPONSE_SCHEMA
from tests.comparison import assert_same_rows, rows

NOON = dt.datetime(2025, 1, 1, 12, tzinfo=dt.UTC)


@pytest.fixture
def responses(frame):
    """Return a factory for response DataFrames with sequential IDs, given (url, body[, status]) tuples."""

    def build(entries, content_type="application/json"):
        response_rows = [
            (response_id, url, content_type, *(status or [200]), body, NOON)
            for response_id, (url, body, *status) in enumerate(entries)
        ]
        return frame(RESPONSE_SCHEMA, response_rows)

    return build


def test_csv_schema_is_inferred_from_all_values_ignoring_null_tokens(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text(
        'id,price,rating,day,note\n1,N/A,5,2025-01-01,"two\nlines"\n2,2.5,ok,-, x ,surplus\n3\n'
    )
    df = read_file(spark, path)
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "date",
        "string",
    ]
    assert rows(df) == [
        (1, None, "5", dt.date(2025, 1, 1), "two\nlines"),
        (2, 2.5, "ok", None, " x "),
        (3, None, None, None, None),
    ]


def test_schema_is_matched_to_headers_by_normalized_name(spark, tmp_path):
    path = tmp_path / "sales.tsv"
    path.write_text(
        f"{chr(0xFEFF)}Unit Price ($)\tTILL NO.\tID\n3d\t4\t007\n1.5\t4\t8\n",
        encoding="utf-8",
    )
    assert rows(
        read_file(spark, tmp_path, "id string, unit_price double, absent int")
    ) == [
        ("007", None, None),
        ("8", 1.5, None),
    ]


def test_mixed_format_files_are_unioned_by_name(spark, tmp_path):
    contents = {
        "a.json": '[\n{"n": 1},\n{"n": 2}\n]',
        "b.ndjson": '{"n": 2.5, "s": "x"}\n',
        "c.csv": "s\nGröße\n",
    }
    contents["empty.ndjson"] = ""
    for name, content in contents.items():
        (tmp_path / name).write_text(content, encoding="latin-1")
    combined_df = read_files(
        spark, [tmp_path / name for name in contents], encoding="ISO-8859-1"
    )
    assert rows(combined_df) == [(None, "Größe"), (1.0, None), (2.0, None), (2.5, "x")]


def test_read_file_rejects_missing_paths_unknown_formats_and_mismatched_headers(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        read_file(spark, tmp_path / "*.csv")
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n1,2\n")
    with pytest.raises(ValueError, match="xml"):
        read_file(spark, tmp_path, file_format="xml")
    with pytest.raises(Exception, match="header does not conform"):
        read_file(spark, tmp_path / "*.csv")


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "UTF-8"), ("\r\n", "ISO-8859-1")]
)
def test_large_multiline_csv_is_read_in_parallel(spark, tmp_path, line_end, encoding):
    rng = random.Random(4)
    path = tmp_path / "large.csv"
    fragments = ["a", "é", ",", '"', "\n", "\n\n", "\r\n", " ", "\\", "id,left,right"]
    records = [
        (key, *("".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in "12"))
        for key in range(1_500)
    ]
    records.insert(700, (-1, 'a cell of many "splits",\n' * 200, "x"))
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [[], ("id", "left", "right"), *records, []]
        )
        file.write(f'-2,5" nail,x{line_end}-3,short{line_end}')
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_file(
            spark,
            path,
            "id int, left string, right string",
            encoding=encoding,
            problem_column="problem",
        )
        assert df.select(spark_partition_id()).distinct().count() > 10
        irregular_rows = [(-2, '5" nail', "x", None), (-3, "short", None, "ragged")]
        assert_same_rows(df, [(*record, None) for record in records] + irregular_rows)
        (tmp_path / "other.csv").write_text("id,right,left\n1,2,3\n")
        with pytest.raises(Exception, match="header does not conform"):
            read_file(spark, tmp_path, encoding=encoding)


def test_ragged_mistyped_and_malformed_records_are_flagged(spark, tmp_path):
    contents = {
        "a.csv": "n,s,t\n1,a,b\n2,a,b,c\nx,a,b\n",
        "b.json": '[{"n": 1}, {"n"',
        "c.ndjson": '{"n": "x", "s": "a"}\n{',
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    flagged_dfs = [
        read_file(spark, tmp_path / name, "n int, s string", problem_column="problem")
        for name in contents
    ]
    assert list(map(rows, flagged_dfs)) == [
        [(None, "a", "mistyped n"), (1, "a", None), (2, "a", "ragged")],
        [(None, None, "malformed")],
        [(None, None, "malformed"), (None, "a", "mistyped")],
    ]
    (tmp_path / "empty.csv").touch()
    for name, ragged_count in [("a.csv", 1), ("empty.csv", 0)]:
        assert (
            read_file(spark, tmp_path / name, "s string", problem_column="p")
            .filter("p = 'ragged'")
            .count()
            == ragged_count
        )
    with pytest.raises(Exception, match="malformed JSON"):
        read_file(spark, tmp_path / "b.json", "n int").collect()


def test_json_array_exceeding_variant_size_limit_is_fully_parsed(spark):
    element = json.dumps({"n": 1, "s": "é" + "x" * 10_000}, ensure_ascii=False) + ","
    content = concat(lit("["), repeat(lit(element), col("id")), lit('{"n": 2}]')).alias(
        "content"
    )
    files_df = spark.range(14_000, 14_001, numPartitions=1).select(
        lit(1), lit("large.json"), content
    )
    records_df = read_objects(
        files_df.toDF("file_id", "file_name", "content"), "n int, s string"
    )
    assert rows(records_df.groupBy("n", left("s", lit(2))).count()) == [
        (1, "éx", 14_000),
        (2, None, 1),
    ]


def test_split_json_objects_requires_valid_array_of_objects(frame):
    invalid_inputs = ['[{}, "{}"]', "[{}, null]", "[{}, 1]", "[[{}]]", "{}"]
    invalid_inputs += ["[{}] x", "[{}],[{}]", "[{},", "[{'a': 1}]", '[{"a": NaN}]']
    split_df = frame("text string", [*invalid_inputs, ' [{"a": [1]}, {}] ']).select(
        split_json_objects(col("text")).alias("parts")
    )
    assert [list(map(json.loads, parts)) for (parts,) in rows(split_df.dropna())] == [
        [{"a": [1]}, {}]
    ]


def test_duplicate_json_keys_are_parsed_regardless_of_session_config(spark, responses):
    with override_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        pages_df = api.parse_pages(responses([("a", '{"n": 1, "n": 2}')]), "n bigint")
        assert rows(api.explode_page_records(pages_df), "n") == [(2,)]


def test_from_records_builds_dataframe_from_dicts(spark):
    assert rows(
        from_records(spark, [{"a": 1, "extra": 2}, {"b": "x"}], "a int, b string")
    ) == [(None, "x"), (1, None)]


def test_malformed_json_is_quarantined_and_mistyped_values_become_null(
    spark, frame, tmp_path
):
    contents = {
        "array.json": '[{"n": 1, "s": 2}, {"n": "3", "s": "N/A", "N": 4}]',
        "one.JSON": '{"n": 5}',
        "lines.ndjson": '{"n": 6}\r\n\n{"n": \n[{"n": 7}]\n{"n": 8} {"n": 9}',
        "mixed.json": '[{"n": 1}, 2]',
        "none.json": "[]",
        "blank.json": " \n",
    }
    files_df = frame(
        "file_id bigint, file_name string, content string",
        [(0, *entry) for entry in contents.items()],
    )
    records_df = ingest_json(spark, files_df, "n double, s string", tmp_path)
    assert rows(records_df.filter("NOT malformed"), "n", "s") == [
        (None, "N/A"),
        (1.0, None),
        (5.0, None),
        (6.0, None),
    ]
    quarantined_rows = rows(
        OutputFolder(spark, tmp_path).report("malformed_json"), "malformed_text"
    )
    assert quarantined_rows == [
        ('[{"n": 1}, 2]',),
        ('[{"n": 7}]',),
        ('{"n": ',),
        ('{"n": 8} {"n": 9}',),
    ]


def test_api_records_come_from_latest_valid_response(responses):
    responses_df = responses(
        [
            ("a", '{"results": [{"n": 0}]}'),
            ("a", '{"results": [{"n": 1}, 7, {"n": 2.5}]}'),
            ("a", '{"results": [{"n": '),
            ("a", '{"n": 9}', 500),
            ("b", '[{"n": 3}]'),
            ("c", '{"n": 4}'),
            ("d", '{"results": null, "n": 5}'),
            ("e", '"text"'),
            ("f", None),
        ]
    )
    pages_df = api.parse_pages(responses_df, "n bigint")
    assert rows(api.explode_page_records(api.get_latest_pages(pages_df))) == [
        (1, 1, 1),
        (1, 3, None),
        (4, 1, 3),
        (5, 1, 4),
    ]
    assert rows(api.get_failed_pages(pages_df), "response_id", "problem") == [
        (2, "unreadable"),
        (3, "failed"),
        (7, "unreadable"),
        (8, "unreadable"),
    ]


def test_follow_pagination_matches_sequential_traversal(responses):
    links = {
        "one?page=1": "",
        "self?page=1": "self?page=1",
        "lost?page=1": "nowhere",
        "orphan": "orphan",
    }
    for name, page_count, last_link in [
        ("long", 19, None),
        ("even", 8, None),
        ("ring", 7, "ring?page=1"),
        ("tail", 9, "tail?page=4"),
    ]:
        urls = [
            f"{name}?page={page_number}" for page_number in range(1, page_count + 1)
        ]
        links |= dict(zip(urls, [*urls[1:], last_link]))
    links |= {"joins?page=1": "long?page=5", "enters?page=1": "tail?page=7"}

    expected = []
    for start_url in (url for url in links if url.endswith("page=1")):
        visited = [start_url]
        while (link := links[visited[-1]]) in links and link not in visited:
            visited.append(link)
        stop_reason = "end" if not link else "loop" if link in visited else "missing"
        expected.append(
            (
                start_url,
                len(visited),
                sum(len(url) % 3 for url in visited),
                visited[-1],
                stop_reason,
            )
        )

    responses_df = responses(
        [
            (url, json.dumps({"results": [{}] * (len(url) % 3), "next": link}))
            for url, link in links.items()
        ]
    )
    assert rows(
        api.summarize_listings(
            api.follow_pagination(api.parse_pages(responses_df, "n bigint"))
        )
    ) == sorted(expected)


def test_html_rows_are_padded_or_truncated_to_header_length(responses):
    page = (
        "<TABLE id=1><tr><TH>A</TH><th> <b>B</b>\n</th></tr>"
        "<tr><td>1 &amp; 2</td></tr><tr><td>3</td><td>4</td><td>5</td></tr></TABLE>"
        "<table><tr><th>no rows</th></tr></table><table><tr><td>x</td></tr><tr><td>y</td><td>z</td></tr></table>"
    )
    pages_df = html.filter_html_pages(
        responses(
            [("a", page), ("b", "<p>none</p>"), ("c", None), ("d", page, 404)],
            "text/html",
        )
    )
    assert rows(html.extract_table_rows(pages_df, [])) == [
        (0, 0, ["A", "B"], ["1 &amp; 2", ""]),
        (0, 1, ["A", "B"], ["3", "4"]),
        (2, 0, ["col_0"], ["x"]),
        (2, 1, ["col_0"], ["y"]),
    ]
    assert rows(
        html.extract_table_rows(pages_df, [], table_index=0).select(
            html.get_cell_by_header("b"), html.get_cell_by_header("c")
        )
    ) == [("", None), ("4", None)]


def test_fetch_follows_only_same_host_links(frame, tmp_path):
    contents = {
        "1.json": {"results": [{"n": 1}], "next": "2.json"},
        "2.json": {"results": [{"n": 2}], "next": "1.json"},
        "3.json": {"results": [{"n": 3}], "next": "https://elsewhere.example/4.json"},
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(json.dumps(content))
    (tmp_path / "open.csv").write_text("Full Name\nAda\n")
    urls_df = frame(
        "url string",
        [
            (tmp_path / name).as_uri()
            for name in ("1.json", "3.json", "open.csv", "gone.json")
        ],
    )

    responses_df = fetch_responses(urls_df, next_key="next", schemes=["file"])
    assert rows(responses_df, "status_code") == [(UNREACHABLE_STATUS,)] + [(200,)] * 4
    assert rows(
        api.explode_page_records(api.parse_pages(responses_df, "n bigint")), "n"
    ) == [(1,), (2,), (3,)]
    assert rows(
        read_records(as_text_files(responses_df), ["full_name"]), "full_name"
    ) == [("Ada",)]
    assert (
        rows(fetch_responses(urls_df), "status_code", "body")
        == [(UNREACHABLE_STATUS, None)] * 4
    )


def test_read_scans_includes_empty_files(spark, tmp_path):
    for name, content in {
        "a.png": b"\xff\xd8..",
        "b.PDF": b"%PDF-1",
        "empty scan.jpg": b"",
        "d.PNG": b"GIF8",
    }.items():
        (tmp_path / name).write_bytes(content)
    scans_df = read_scans(spark, tmp_path)
    assert rows(describe_scans(scans_df).drop("scan_id")) == [
        ("a.png", 4, "image/jpeg", True, None),
        ("b.PDF", 6, "application/pdf", False, 1),
        ("d.PNG", 4, "image/gif", False, None),
        ("empty scan.jpg", 0, None, True, None),
    ]
    assert rows(pdf_pages(scans_df), "file_name", "page", "size_bytes") == [
        ("b.PDF", 1, 6)
    ]
    assert rows(read_scans(spark, tmp_path, "*.png"), "file_name") == [("a.png",)]


def make_workbook(*sheets, from_1904=False):
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    sheet_elements = "".join(
        f'<sheet name="S{index}" r:id="r{index}"/>' for index in range(len(sheets))
    )
    relationships = "".join(
        f'<Relationship Id="r{index}" Target="/xl/{index}.xml"/>'
        for index in range(len(sheets))
    )
    parts = {
        "xl/workbook.xml": f"""<workbook {xmlns} xmlns:r="urn:r">
            <workbookPr date1904="{from_1904:d}"/><sheets>{sheet_elements}</sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "xl/sharedStrings.xml": f"""<sst {xmlns}>
            <si><t>Sold On</t></si><si><r><t>No</t></r><r><t>te</t></r></si><si><t>N/A</t></si></sst>""",
        "xl/styles.xml": f"""<styleSheet {xmlns}><numFmts><numFmt numFmtId="164" formatCode="dd.mm.yyyy"/>
            <numFmt numFmtId="165" formatCode="0&quot; days&quot;;[Red]0"/></numFmts><cellXfs><xf numFmtId="0"/>
            <xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>""",
    }
    parts |= {
        f"xl/{index}.xml": f"<worksheet {xmlns}><sheetData>{sheet}</sheetData></worksheet>"
        for index, sheet in enumerate(sheets)
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def test_matching_sheets_are_cast_to_schema_and_corrupt_workbooks_are_skipped(
    spark, frame, tmp_path
):
    header_row = """<row><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c><c r="AB1" t="str"><v>Paid</v></c></row>"""
    sales_sheet = f"""{header_row}<row/>
        <row><c r="A3" s="1"><v>45658</v></c><c r="C3" t="inlineStr"><is><t>a_x000D_b</t></is></c>
            <c r="AB3" t="b"><v>1</v></c></row>
        <row><c t="e"><v>#DIV/0!</v></c><c/><c t="s"><v>2</v></c></row>"""
    title_row = '<row><c t="str"><v>Weekly figures</v></c></row>'
    titled_sheet = f"""{title_row}{header_row}<row><c t="str"><v>01/31/2025</v></c><c/><c s="2"><v>45658.5</v></c></row>"""
    date1904_sheet = f"""{header_row}<row><c s="2"><v>44196</v></c><c/><c s="3"><v>7</v></c></row>
        <row><c t="str"><v>soon</v></c><c/><c><v>8</v></c></row>"""
    files = {
        "a.XLSX": make_workbook(sales_sheet, title_row, titled_sheet),
        "b.xlsx": make_workbook(date1904_sheet, from_1904=True),
        "cut.xlsx": make_workbook(sales_sheet, sales_sheet + "<row><c"),
        "empty.xlsx": b"",
        "old.xls": b"",
    }
    scans_df = frame(
        "scan_id bigint, file_name string, content binary",
        [(0, *file) for file in files.items()],
    )
    records_df = take_in_workbooks(
        spark,
        scans_df,
        "note string, sold_on date, paid boolean, total double",
        tmp_path,
    )
    assert rows(records_df.drop("scan_id", "file_name", "sheet_name")) == [
        (None, None, None, None),
        ("2025-01-01 12:00:00", dt.date(2025, 1, 31), None, None),
        ("7", dt.date(2025, 1, 1), None, None),
        ("8", None, None, None),
        ("a\rb", dt.date(2025, 1, 1), True, None),
    ]
    output = OutputFolder(spark, tmp_path)
    assert rows(output.report("mistyped_cells"), "file_name", "misfit", "count") == [
        ("b.xlsx", "sold_on", 1)
    ]
    skip_reason = substring_index("skipped", ":", 1)
    assert rows(
        output.report("skipped_sheets").select("file_name", "sheet_name", skip_reason)
    ) == [
        ("a.XLSX", "S1", "no matching header"),
        ("cut.xlsx", None, "damaged file"),
        ("empty.xlsx", None, "damaged file"),
        ("old.xls", None, "unsupported file type"),
    ]


def test_workbook_transaction_dates_are_close_to_landing_date(spark, data_dir):
    landed_df = spark.read.parquet(f"{data_dir}/landed_workbooks.parquet").select(
        "workbook_id", "landed_at"
    )
    sales_df = ingest_workbooks(spark, data_dir).join(landed_df, "workbook_id")
    recent_fraction, sheets_per_file = sales_df.selectExpr(
        "count_if(datediff(landed_at, txn_date) BETWEEN -1 AND 60) / count(*)",
        "count(DISTINCT workbook_id, sheet_name) / count(DISTINCT workbook_id)",
    ).first()
    assert recent_fraction > 0.9 and sheets_per_file > 1
