from itertools import combinations

import pytest

from tablewright.llm import candidates
from tablewright.llm.batches import map_groups
from tablewright.llm.candidates import BlockSize
from tablewright.llm.jaccard_join import JaccardJoin
from tablewright.llm.minhash import SimilarityConfig
from tablewright.llm.queries import near_duplicate_classes
from tests.comparison import assert_same_rows, rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    ascii_lower,
    replace_random_words,
    random_words,
    split_words,
)


def brute_force_similar_pairs(docs):
    def build_shingles(words):
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    shingles = {
        doc_id: build_shingles(words)
        for doc_id, text in sorted(docs)
        if (words := split_words(ascii_lower(text)))
    }
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if (
            jaccard := overlap / (len(shingles[left]) + len(shingles[right]) - overlap)
        ) >= 0.8:
            yield left, right, jaccard


def brute_force_classes(docs):
    classes, counts = {doc_id: doc_id for doc_id, _ in docs}, {
        doc_id: 0 for doc_id, _ in docs
    }
    for left, right, _ in brute_force_similar_pairs(docs):
        counts[left] += 1
        counts[right] += 1
        min_id, max_id = sorted([classes[left], classes[right]])
        classes = {
            doc_id: min_id if class_id == max_id else class_id
            for doc_id, class_id in classes.items()
        }
    return [(doc_id, classes[doc_id], counts[doc_id]) for doc_id in classes]


@pytest.fixture
def docs(draw):
    base = random_words(draw, 150)
    passage = random_words(draw, 60)
    chain = [random_words(draw, 120)]
    for _ in range(12):
        chain.append(replace_random_words(draw, chain[-1], 2))
    texts = [
        replace_random_words(draw, base, draw.randint(0, 3)) for _ in range(70)
    ] + chain
    texts += [passage + random_words(draw, draw.randint(2, 30)) for _ in range(40)]
    texts = [
        *map(" ".join, texts),
        "Two words",
        "two\nWORDS",
        "two",
        None,
        "",
        " ",
        None,
    ]
    draw.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.mark.parametrize(
    "size", [BlockSize(), BlockSize(texts=3), BlockSize(8, shingles=700)], ids=str
)
def test_pairs_and_classes_match_brute_force(frame, docs, small_batches, size):
    join = JaccardJoin(frame(DOCUMENT_SCHEMA, docs), block_size=size)
    assert_same_rows(join.classes(), brute_force_classes(docs))
    canonical_ids = {canonical_id for _, canonical_id in rows(join.membership())}
    assert_same_rows(
        join.pairs(),
        brute_force_similar_pairs([doc for doc in docs if doc[0] in canonical_ids]),
    )


def test_large_near_duplicate_cluster_is_tiled_once_with_bounded_tile_size(
    frame, draw, monkeypatch
):
    base, tile_sizes = random_words(draw, 300), []

    def map_groups_spy(tiles, *args):
        tile_sizes.extend(size for _, size in rows(tiles.groupBy("tile").count()))
        return map_groups(tiles, *args)

    monkeypatch.setattr(candidates, "map_groups", map_groups_spy)
    docs = frame(
        DOCUMENT_SCHEMA,
        [
            (doc_id, " ".join(replace_random_words(draw, base, 1)))
            for doc_id in range(400)
        ],
    )
    assert rows(JaccardJoin(docs, block_size=BlockSize(40)).classes()) == [
        (doc_id, 0, 399) for doc_id in range(400)
    ]
    assert max(tile_sizes) < 3 * 40 and sum(tile_sizes) < 2 * 400 * 10


def test_similarity_threshold_is_inclusive(frame, draw):
    words = random_words(draw, 104)
    docs = frame(
        DOCUMENT_SCHEMA,
        [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))],
    )
    assert rows(JaccardJoin(docs).pairs()) == [(1, 2, 0.8)]
    assert (
        len(
            rows(
                JaccardJoin(
                    docs, SimilarityConfig(threshold=0.5, band_values=3)
                ).pairs()
            )
        )
        == 3
    )
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


def test_deduplication_keeps_one_row_per_class_and_rows_with_null_ids(frame):
    docs = [
        (2, "a b", "x"),
        (1, "a b", "y"),
        (1, "a b", "y"),
        (None, "a b", "z"),
        (3, None, None),
        (4, "", ""),
    ]
    join = JaccardJoin(frame(f"{DOCUMENT_SCHEMA}, class_id string", docs))
    assert rows(join.classes()) == [(1, 1, 1), (2, 1, 1), (3, 3, 0), (4, 4, 0)]
    assert rows(join.deduplicated()) == [
        (None, "a b", "z"),
        (1, "a b", "y"),
        (3, None, None),
        (4, "", ""),
    ]


def test_query_matches_brute_force(spark, data_dir, duck):
    docs = duck.sql("SELECT doc_id, text FROM documents").fetchall()
    assert_same_rows(near_duplicate_classes(spark, data_dir), brute_force_classes(docs))
