import datetime as dt
import json
import random
import sys

import pytest
import regex
from pyspark.sql.functions import col

from tablewright.functions import json_values
from tablewright.functions.cell_types import (
    compatible_type_mask,
    infer_type,
    widest_type,
)
from tablewright.functions.columns import row_digest, finite_or_null
from tablewright.functions.dates import epoch_micros, parse_date, utc_date, utc_month
from tablewright.functions.media import media_type
from tablewright.functions.names import snake_case_header, snake_case_names
from tablewright.functions.text import (
    WHITESPACE,
    has_suffix,
    is_padded,
    parse_number,
    trim_whitespace,
)
from tablewright.session import override_settings


@pytest.fixture
def check(frame):
    """Return a helper that asserts a column function maps each input in a dict to its expected value."""

    def assert_cases(column_fn, cases, input_type="string"):
        results = (
            frame(f"value {input_type}", list(cases))
            .select(column_fn(col("value")))
            .collect()
        )
        assert {value: result for value, (result,) in zip(cases, results)} == cases

    return assert_cases


def test_whitespace_matches_unicode_property():
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assert list(WHITESPACE) == regex.findall(r"\p{White_Space}", all_chars)


def test_trim_removes_only_leading_and_trailing_whitespace(check):
    cases = {
        f"{WHITESPACE}a  é{WHITESPACE}": "a  é",
        "à": "à",
        "😀\t": "😀",
        " ": "",
        "": "",
        "\x1fa": "\x1fa",
        None: None,
    }
    cases |= {text: "x" for space in WHITESPACE for text in (f"{space}x", f"x{space}")}
    check(trim_whitespace, cases)
    check(
        is_padded,
        {
            text: None if text is None else text != trimmed
            for text, trimmed in cases.items()
        },
    )


def test_parse_number_accepts_only_decimal_and_scientific_notation(check):
    invalid = dict.fromkeys(
        ["4/5", "4,5", "3d", "NaN", "Infinity", " 4", "4\n", "", ".", "٣", "0x10", None]
    )
    check(
        parse_number, {"10.5": 10.5, "-.5": -0.5, "+3.": 3.0, "1e2": 100.0, **invalid}
    )


def test_parse_date_requires_valid_date_and_exact_format(check):
    valid = dict.fromkeys(
        ["2024-02-29", "02/29/2024", "29-Feb-2024", "29-FEB-2024", "29-feb-2024"],
        dt.date(2024, 2, 29),
    )
    invalid = [
        "2025-02-30",
        "2025-3-7",
        "2025",
        "13/01/2025",
        "31-Foo-2025",
        "2025-01-01 10:00",
        "0000-01-01",
        "2025-01-01\n",
    ]
    check(parse_date, {**valid, **dict.fromkeys([*invalid, "", None])})
    check(
        lambda text: parse_date(text, ["dd.MM.yyyy"]),
        {"07.03.2025": dt.date(2025, 3, 7), "2025-03-07": None},
    )


def test_date_functions_ignore_session_time_zone(spark):
    with override_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        times_df = spark.sql(
            "SELECT TIMESTAMP '2025-06-30 23:59:59.5Z' AS instant, "
            "TIMESTAMP_NTZ '2025-06-30 23:59:59.5' AS wall, DATE '1970-01-02' AS day"
        )
        day, month = times_df.select(
            utc_date(col("instant")), utc_month(col("instant"))
        ).first()
        timestamp_micros, ntz_micros, date_micros = times_df.select(
            *[epoch_micros(col(f.name), f.dataType) for f in times_df.schema]
        ).first()
    assert (day, month) == (dt.date(2025, 6, 30), "2025-06")
    assert timestamp_micros == ntz_micros and date_micros == 86_400_000_000


def test_parse_json_requires_single_complete_value(check):
    malformed = [
        '{"a": 1} thanks',
        '{"a": 1}]',
        '{"a": 1}, 2',
        '{"a": ',
        "{'a': 1}",
        "",
        "NaN",
        None,
    ]
    check(
        lambda text: json_values.serialize_json(json_values.parse_json(text)),
        {' {"a": [1]}\n': '{"a":[1]}', **dict.fromkeys(malformed)},
    )


def test_json_strings_and_keys_round_trip_regardless_of_default_charset(check):
    rng = random.Random(9)
    fragments = [
        "é",
        "😀",
        "備",
        "\x7f",
        "007f",
        "\\",
        "u",
        "00e9",
        '"',
        "\n",
        "\x01",
        " ",
        "$1",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in range(500)]
    cases = {
        json.dumps({"größe😀": text}, ensure_ascii=escaped): text
        for text in texts
        for escaped in (True, False)
    }
    cases |= dict.fromkeys(
        [
            '{"größe😀": "\\é"}',
            '{"größe😀": "\x01"}',
            '{"größe😀": "\\u00"}',
            '{"größe😀": é}',
        ]
    )

    def extract_field(text):
        return json_values.as_string(
            json_values.get_json_field(json_values.parse_json(text), "größe😀")
        )

    check(extract_field, cases)
    check(
        lambda text: extract_field(
            json_values.serialize_json(json_values.parse_json(text))
        ),
        cases,
    )


def test_code_fences_are_removed(check):
    cases = {
        " ```json\n[1]\n``` bye": "[1]\n",
        "```\n[1]": "[1]",
        '```\n"```"\n```': '"```"\n',
        "```[1]```": "",
        "[1] ```": "[1] ```",
    }
    check(json_values.strip_code_fence, cases)


def test_json_accessors_respect_value_types(check):
    def with_parsed_json(accessor):
        return lambda text: accessor(json_values.parse_json(text))

    check(
        with_parsed_json(json_values.as_string),
        {'"7"': "7", '""': "", "7": None, "true": None, "null": None, '["7"]': None},
    )
    check(
        with_parsed_json(json_values.as_integer),
        {"7": 7, "7.0": None, "7e0": None, '"7"': None, "true": None, str(2**63): None},
    )
    check(
        with_parsed_json(json_values.as_number),
        {
            "7": 7.0,
            "28.49": 28.49,
            "1e2": 100.0,
            str(2**70): 2.0**70,
            '"7"': None,
            "true": None,
        },
    )
    check(
        with_parsed_json(json_values.coerce_number),
        {'"7.5"': 7.5, "7": 7.0, '"high"': None},
    )
    check(
        with_parsed_json(json_values.is_object),
        {"{}": True, "[]": False, '"{}"': False, "null": False, None: False},
    )


def test_headers_are_normalized_to_unique_snake_case(frame):
    raw = [
        "First Name",
        "Last-Name",
        " Unit Price ($) ",
        "備考",
        "notes",
        "Notes!",
        "NOTES",
        "",
    ]
    expected = [
        "first_name",
        "last_name",
        "unit_price",
        "col_3",
        "notes",
        "notes_2",
        "notes_3",
        "col_7",
    ]
    assert snake_case_names(raw) == expected
    assert (
        frame("header array<string>", [raw])
        .select(snake_case_header(col("header")))
        .first()[0]
        == expected
    )
    colliding = ["a", "a", "a_2", "A", "a_2"]
    unique = ["a", "a_3", "a_2", "a_4", "a_2_2"]
    assert snake_case_names(colliding) == unique
    assert (
        frame("header array<string>", [colliding])
        .select(snake_case_header(col("header")))
        .first()[0]
        == unique
    )


def test_infers_first_type_compatible_with_all_values(frame):
    cases = {
        ("1", "-20", None): "bigint",
        ("1", "2.5", "1e3"): "double",
        ("9223372036854775808",): "double",
        ("TRUE", "false"): "boolean",
        ("2024-02-29",): "date",
        ("2025-01-01 23:59:59", "2025-01-01T00:00:00"): "timestamp",
        **dict.fromkeys(
            [
                ("1", "true"),
                ("3d",),
                (" 1",),
                ("2025-02-30",),
                ("2025-01-01 24:00:00",),
                (None,),
            ],
            "string",
        ),
    }
    cells_df = frame(
        "number int, cell string",
        [(index, cell) for index, values in enumerate(cases) for cell in values],
    )
    inferred_df = cells_df.groupBy("number").agg(
        infer_type(compatible_type_mask(col("cell")))
    )
    assert dict(inferred_df.collect()) == dict(enumerate(cases.values()))


@pytest.mark.parametrize(
    ("types", "widest"),
    [
        (["date", "date"], "date"),
        (["int", "bigint"], "bigint"),
        (["bigint", "double"], "double"),
        (["bigint", "date"], "string"),
        ([], "string"),
    ],
)
def test_widest_type_returns_common_supertype(types, widest):
    assert widest_type(types) == widest


def test_media_type_is_detected_from_magic_bytes(check):
    image_cases = {
        b"\x89PNG\r\n\x1a\n..": "image/png",
        b"\xff\xd8": "image/jpeg",
        b"GIF89a": "image/gif",
        b"RIFF\n\0\0\0WEBP": "image/webp",
    }
    check(
        media_type,
        {
            **image_cases,
            b"%PDF-1.5": "application/pdf",
            b"RIFF0000WAVE": None,
            b"\x89PNG": None,
            b"": None,
        },
        "binary",
    )


def test_has_suffix_matches_only_final_extension(check):
    check(
        lambda name: has_suffix(name, "csv"),
        {"a.CSV": True, "a.csv.gz": False, "acsv": False, "a.csv\n": False},
    )


def test_finite_or_null_replaces_nan_and_infinity(check):
    check(
        finite_or_null,
        {
            1.5: 1.5,
            float("nan"): None,
            float("inf"): None,
            float("-inf"): None,
            None: None,
        },
        "double",
    )


def test_row_digests_match_only_for_equal_rows(frame):
    distinct_rows = [
        ("a", None, 1.0),
        (None, "a", 1.0),
        ("a", "", 1.0),
        ("a", "null", 1.0),
        ("a", "b", 0.0),
    ]
    df = frame("x string, y string, z double", [*distinct_rows, ("a", "b", -0.0)])
    assert df.select(row_digest(df, df.columns)).distinct().count() == len(
        distinct_rows
    )
