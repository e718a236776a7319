import pytest

from tablewright.llm.passage_dedup import remove_repeated_passages
from tablewright.llm.queries import documents_without_repeated_passages
from tests.comparison import rows
from tests.llm.samples import DOCUMENT_SCHEMA, random_words, split_words


def assert_matches_brute_force_dedup(result_df, docs, window_size):
    seen = set()
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert len(rows_by_id) == len(docs)
    for doc_id, text in sorted(docs):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            window_hash = hash(tuple(words[start : start + window_size]))
            removed_positions.update(
                range(start, start + window_size) if window_hash in seen else ()
            )
            seen.add(window_hash)
        row = rows_by_id[doc_id]
        assert [
            position for span in row.removed for position in range(*span)
        ] == sorted(removed_positions)
        assert split_words(row.text) == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        assert (row.n_words, row.n_removed_words) == (
            len(words),
            len(removed_positions),
        ) and (removed_positions or row.text == text)


@pytest.mark.parametrize(
    ("seed_words", "block_suffixes"), [(1, 4), (4, 512), (5, 2), (9, 3)]
)
def test_finds_all_duplicate_windows_regardless_of_tuning(
    frame, draw, small_batches, seed_words, block_suffixes
):
    passage = random_words(draw, 10)
    texts = [draw.choices("ab", k=draw.randint(0, 40)) for _ in range(50)]
    texts += [
        draw.choices("abc", k=6) + passage + draw.choices("abc", k=6) for _ in range(30)
    ]
    texts += [["z"] * 30, ["y", "z"] * 20, passage[1:], passage]
    draw.shuffle(texts)
    docs = list(enumerate(map(" ".join, texts), -9))
    result_df = remove_repeated_passages(
        frame(DOCUMENT_SCHEMA, docs[::-1]), 10, seed_words, block_suffixes
    )
    assert_matches_brute_force_dedup(result_df, docs, 10)


def test_removes_only_passage_and_trailing_whitespace(frame):
    docs = [
        (1, "é b c"),
        (2, " x\té\nb  c \n y "),
        (3, "w é b c\n"),
        (4, "é b c"),
        (None, "é b c"),
        (1, "é b c"),
    ]
    assert rows(
        remove_repeated_passages(frame(DOCUMENT_SCHEMA, docs), 3, 2), "doc_id", "text"
    ) == [
        (None, "é b c"),
        (1, "é b c"),
        (1, "é b c"),
        (2, " x\ty "),
        (3, "w "),
        (4, ""),
    ]


def test_passage_dedup_query_matches_brute_force(spark, data_dir, duck):
    docs = duck.sql("SELECT doc_id, text FROM documents").fetchall()
    assert_matches_brute_force_dedup(
        documents_without_repeated_passages(spark, data_dir), docs, 50
    )
