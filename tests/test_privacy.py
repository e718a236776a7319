"""All names, addresses and numbers in this module are synthetic test data."""

import random
import re

import pytest
from pyspark.sql.functions import col, concat, inline, lit, transform

from tablewright.operators import pii
from tablewright.operators.joins import BROADCAST_SETTING
from tablewright.operators.phrases import mask_phrases
from tablewright.session import override_settings
from tests.comparison import assert_same_rows, rows

TEXT_FRAGMENTS = [
    "jo.k+1@mail.example",
    "(555) 010-4477",
    "+1 555.010.4477",
    "000-12-3456",
    "4000 0000 0000 0002",
    "192.0.2.7",
    "٥٥٥-٠١٠-٤٤٧٧",
    "555\xa0010\xa04477",
    "4000000000000002",
    "é",
    "_",
    "7",
    "-",
    ".",
    "@",
    " ",
    " ",
    "\n",
    "$1\\",
]


@pytest.fixture
def texts():
    rng = random.Random(11)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 6))) for _ in range(600)
    ]
    return list(enumerate([*random_texts, "word " * 50_000 + TEXT_FRAGMENTS[0], None]))


def test_entities_match_python_unicode_regex_search(frame, texts):
    expected = [
        (key, "text", pii_type, match_number, matched_text)
        for key, text in texts
        for pii_type, pattern in pii.PATTERNS.items()
        for match_number, matched_text in enumerate(re.findall(pattern, text or ""), 1)
    ]
    df = frame("id int, text string", texts)
    assert {pii_type for _, _, pii_type, _, _ in expected} == set(pii.PATTERNS)
    assert_same_rows(pii.find_entities(df, ["id"]), expected)
    assert_same_rows(
        df.select("id", inline(pii.detect_pii_types(df))),
        [entity[:3] for entity in expected],
    )
    assert_same_rows(
        df.filter(pii.contains_pii(col("text"))).select("id"),
        {entity[:1] for entity in expected},
    )


def test_redaction_matches_sequential_regex_substitution(frame, texts):
    expected = []
    for key, text in texts:
        total = 0
        for pattern in pii.PATTERNS.values() if text else []:
            text, count = re.subn(pattern, "[$1]", text)
            total += count
        expected.append((key, text, total))
    assert_same_rows(
        pii.redact(
            frame("id int, text string", texts), mask="[$1]", count_column="count"
        ),
        expected,
    )


def test_redacts_all_string_columns_in_wide_table(frame):
    column_names = [f"note {i}.txt" for i in range(45)]
    wide_df = (
        frame("text string", ["at 192.0.2.7", "nothing"])
        .repartition(1)
        .select(*["text"] * 45)
        .toDF(*column_names)
    )
    assert rows(pii.redact(wide_df, count_column="count").filter("count > 0")) == [
        (*["at ***"] * 45, 45)
    ]


def test_entity_summary_contains_only_counts(frame):
    df = frame(
        "note string, size int",
        [("192.0.2.7 and 192.0.2.7", 1), ("192.0.2.8", 2), (None, 3)],
    )
    assert rows(pii.summarize_entities(pii.find_entities(df))) == [
        ("note", "ip_address", 3, 2, 2)
    ]
    assert pii.find_entities(df.select("size")).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [10**8, 6_000, 0])
def test_phrase_masking_uses_leftmost_longest_match_at_any_broadcast_threshold(
    spark, frame, broadcast_bytes
):
    rng = random.Random(5)
    phrases = sorted(
        {"".join(rng.choices("ab😀*", k=rng.randint(2, 9))) for _ in range(60)},
        key=len,
        reverse=True,
    )
    texts = [
        "".join(rng.choices([*"ab😀* A", *phrases[:5]], k=rng.randint(0, 25)))
        for _ in range(80)
    ]
    texts += [texts[0]] * 40
    expected = [
        re.subn("|".join(map(re.escape, phrases)), "***", text) for text in texts
    ]
    with override_settings(spark, {BROADCAST_SETTING: str(broadcast_bytes)}):
        masked_df = mask_phrases(
            frame("text string", [*texts, None]),
            "text",
            frame("name string", [*phrases, phrases[0], "", None]),
        )
        assert_same_rows(masked_df, [*expected, (None, 0)])


def test_empty_phrase_dictionary_leaves_text_unchanged(frame):
    assert rows(
        mask_phrases(frame("text string", ["a"]), "text", frame("name string", [""]))
    ) == [("a", 0)]


def test_detected_pii_types_match_regex_search_without_prefilter(frame):
    df = frame(
        "note string",
        [
            None,
            *(f"{left} {right}" for left in TEXT_FRAGMENTS for right in TEXT_FRAGMENTS),
        ],
    )
    expected_type_arrays = [
        transform(pii.matches(col("note"), pii_type), lambda _: lit(pii_type))
        for pii_type in pii.PATTERNS
    ]
    comparison_rows = df.select(
        pii.detect_pii_types(df)["pii_type"], concat(*expected_type_arrays)
    ).collect()
    assert all(actual == (expected or []) for actual, expected in comparison_rows)
