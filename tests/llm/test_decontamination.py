import pytest

from tablewright.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from tablewright.llm.queries import benchmark_contamination
from tablewright.llm.queries_sql import BENCHMARK_HITS
from tests.comparison import assert_same_rows, get_physical_plan, rows
from tests.llm.samples import DOCUMENT_SCHEMA, random_words

ITEM_SCHEMA = "item_id bigint, text string"


def find_maximal_matches(doc, item):
    """Yield ``(doc_start, item_start, length)`` for the longest match starting at each pair of word offsets."""
    doc, item = doc.split(), item.split()
    for doc_start in range(len(doc)):
        for item_start in range(len(item)):
            is_match = [
                doc_word == item_word
                for doc_word, item_word in zip(doc[doc_start:], item[item_start:])
            ]
            yield doc_start, item_start, [*is_match, False].index(False)


@pytest.fixture
def sample(draw):
    docs = [
        (doc_id, " ".join(draw.choices("abc", k=draw.randint(0, 50))))
        for doc_id in range(40)
    ]
    items = [
        (item_id, " ".join(draw.choices("abcd", k=draw.randint(3, 15))))
        for item_id in range(12)
    ]
    return [*docs, (40, "a " * 30)], [*items, (12, "a " * 9)]


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 250])
def test_contamination_hits_match_brute_force(
    frame, sample, small_batches, block_bytes
):
    docs, items = sample
    expected = []
    for doc_id, text in docs:
        matches = [
            (item_id, range(start, start + length))
            for item_id, item in items
            for start, _, length in find_maximal_matches(text, item)
            if length >= min(len(item.split()), 5)
        ]
        hit_positions = {pos for _, span in matches for pos in span}
        longest = max((len(s) for _, s in matches), default=0)
        expected.append(
            (
                doc_id,
                len(hit_positions),
                longest,
                sorted({item_id for item_id, _ in matches}),
            )
        )
    result = find_contamination(
        frame(DOCUMENT_SCHEMA, docs),
        frame(ITEM_SCHEMA, items),
        window=5,
        block_bytes=block_bytes,
    )
    assert rows(result, "doc_id", "n_hit", "longest_match", "item_ids") == expected


def test_finds_longest_match_per_item_across_shards(frame, sample, small_batches):
    docs, items = sample
    result = rows(
        find_longest_matches(
            frame(DOCUMENT_SCHEMA, docs),
            frame(ITEM_SCHEMA, [*items, (99, "unheard of")]),
        )
    )
    for (item_id, length, item_start, doc_id, doc_start), (_, item) in zip(
        result, items, strict=True
    ):
        assert length == max(
            size for _, text in docs for _, _, size in find_maximal_matches(text, item)
        )
        assert (doc_start, item_start, length) in find_maximal_matches(
            docs[doc_id][1], items[item_id][1]
        )


def test_drops_documents_at_five_percent_overlap_ignoring_case_and_punctuation(
    frame, draw
):
    item = random_words(draw, 13)
    quoted = ", ".join(word.replace("a", "A") for word in item)
    texts = [
        f"{quoted}! {'x ' * 247}",
        f"{quoted} {'x ' * 248}",
        " ".join(item[:6]),
        " ".join(item[6:]),
        None,
    ]
    benchmark = frame(
        ITEM_SCHEMA, [(1, " ".join(item)), (2, None), (3, "..."), (None, "x")]
    )
    docs = frame(DOCUMENT_SCHEMA, list(enumerate(texts)))
    assert rows(drop_contaminated(docs, benchmark), "doc_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert drop_contaminated(docs, frame(ITEM_SCHEMA, [])).count() == 5


def test_query_matches_reference_sql(spark, data_dir, duck):
    assert_same_rows(
        benchmark_contamination(spark, data_dir).drop("longest_match"),
        duck.sql(BENCHMARK_HITS),
    )


def test_corpus_is_not_shuffled(frame):
    assert "Exchange" not in get_physical_plan(
        drop_contaminated(
            frame(DOCUMENT_SCHEMA, [(1, "a")]), frame(ITEM_SCHEMA, [(1, "b")])
        )
    )
