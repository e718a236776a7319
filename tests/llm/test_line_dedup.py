from collections import defaultdict
from os.path import commonprefix

import pytest

from tablewright.llm.line_dedup import drop_shared_lines, remove_shared_lines
from tablewright.llm.patience import find_common_blocks
from tablewright.llm.queries import documents_without_shared_lines
from tests.comparison import assert_same_rows, rows
from tests.llm.samples import DOCUMENT_SCHEMA, random_prose


def find_matching_spans(earlier, later):
    for start, line in enumerate(later):
        for earlier_start in (
            pos for pos, earlier_line in enumerate(earlier) if earlier_line == line
        ):
            yield range(
                start,
                start + len(commonprefix([earlier[earlier_start:], later[start:]])),
            )


def brute_force_line_dedup(docs):
    """Deduplicate each document against all earlier ones sharing a line, by alignment and by matching at every offset."""
    doc_ids_by_line = defaultdict(set)
    lines_by_doc = {}
    for doc_id, text in sorted(docs):
        lines = lines_by_doc[doc_id] = [
            line.strip(" \t\v\f\r") for line in text.split("\n")
        ]
        removed = set()
        for source_id in set().union(*(doc_ids_by_line[line] for line in lines)):
            for block in [
                *find_common_blocks(lines_by_doc[source_id], lines),
                *find_matching_spans(lines_by_doc[source_id], lines),
            ]:
                removed.update(
                    block if sum(len(lines[pos]) for pos in block) >= 40 else ()
                )
        for line in lines:
            doc_ids_by_line[line].add(doc_id)
        yield doc_id, "\n".join(
            line for pos, line in enumerate(text.split("\n")) if pos not in removed
        ), sorted(removed)


def test_removes_aligned_blocks_from_later_document_only(frame, draw):
    a, b, c, d, e = random_prose(draw, 5, 12).split("\n")
    docs = {
        1: [a, "", "--", b, c],
        2: [d, f"  {a}\r", "", "--", b, e, "--"],
        3: [c, a, "", "--", b],
        4: [d, c],
        5: ["--", "Yes."],
    }
    result = remove_shared_lines(
        frame(
            DOCUMENT_SCHEMA,
            [(doc_id, "\n".join(lines)) for doc_id, lines in docs.items()],
        )
    )
    assert rows(result, "doc_id", "text", "removed", "source_ids") == [
        (1, "\n".join(docs[1]), [], []),
        (2, f"{d}\n{e}\n--", [1, 2, 3, 4], [1]),
        (3, "", [0, 1, 2, 3, 4], [1]),
        (4, "", [0, 1], [1, 2]),
        (5, "--\nYes.", [], []),
    ]


def test_keeps_only_first_occurrence_of_shared_phrase_and_passage(
    frame, draw, no_broadcasts
):
    phrase = random_prose(draw, 1, 12)
    passage = random_prose(draw, 3, 20)
    unique_lines = [random_prose(draw, 1) for _ in range(12)]
    docs = [
        (doc_id, f"{line}\n{passage if doc_id % 2 else phrase}")
        for doc_id, line in enumerate(unique_lines)
    ]
    expected = [
        (doc_id, unique_lines[doc_id] if doc_id > 1 else text) for doc_id, text in docs
    ]
    assert rows(drop_shared_lines(frame(DOCUMENT_SCHEMA, docs))) == expected


@pytest.mark.parametrize("holders", [50, 5_000])
def test_removes_shared_line_regardless_of_document_frequency(
    frame, holders, either_join
):
    docs = [(doc_id, f"Text {doc_id}\n{'x' * 50}") for doc_id in range(holders)]
    expected = [docs[0], *((doc_id, f"Text {doc_id}") for doc_id in range(1, holders))]
    assert_same_rows(drop_shared_lines(frame(DOCUMENT_SCHEMA, docs)), expected)


def test_removes_block_whose_lines_first_occur_in_separate_documents(frame):
    a, b, long_line = "a" * 36, "b" * 37, "c" * 60
    docs = [
        a,
        b,
        f"{a}\n{b}",
        f"Mine\n{a}\n{b}",
        long_line,
        f"{long_line}\n{a}",
        f"{long_line}\n{a}\nOurs",
    ]
    result = remove_shared_lines(frame(DOCUMENT_SCHEMA, list(enumerate(docs)))).filter(
        "n_removed_lines > 0"
    )
    assert rows(result, "doc_id", "text", "source_ids") == [
        (3, "Mine", [2]),
        (5, a, [4]),
        (6, "Ours", [4, 5]),
    ]


def test_removes_reordered_and_repeated_blocks(frame):
    a, b, c = "a" * 60, "b" * 60, "c" * 60
    docs = [f"{a}\n{b}", f"{b}\n{a}", f"1\n{c}\n2\n{c}\n3", f"4\n{c}\n5\n{c}\n6"]
    result = drop_shared_lines(frame(DOCUMENT_SCHEMA, list(enumerate(docs))))
    assert rows(result) == [(0, docs[0]), (2, docs[2]), (3, "4\n5\n6")]


def test_deduplication_of_random_lines_matches_brute_force(frame, draw, small_batches):
    line_pool = [
        letter * size
        for letter, size in zip("abcdefghij", [0, 0, 1, 5, 13, 19, 20, 21, 39, 40])
    ]
    docs = [
        (doc_id, "\n".join(draw.choices(line_pool, k=draw.randint(1, 14))))
        for doc_id in range(200)
    ]
    result = remove_shared_lines(frame(DOCUMENT_SCHEMA, docs)).select(
        "doc_id", "text", "removed"
    )
    assert_same_rows(result, brute_force_line_dedup(docs))


def test_drops_duplicate_documents_but_keeps_repeated_rows_and_null_ids(frame, draw):
    text = random_prose(draw)
    docs = [(None, text), (1, text), (1, text), (2, text), (3, None), (4, "")]
    assert rows(drop_shared_lines(frame(DOCUMENT_SCHEMA, docs))) == [
        doc for doc in docs if doc[0] != 2
    ]


def test_query_matches_brute_force(spark, data_dir, duck):
    result = documents_without_shared_lines(spark, data_dir).select(
        "doc_id", "text", "removed"
    )
    assert_same_rows(
        result,
        brute_force_line_dedup(
            duck.sql("SELECT doc_id, text FROM documents").fetchall()
        ),
    )
