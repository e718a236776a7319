import math
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablewright.llm.packing import (
    Capacity,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from tablewright.llm.queries import TOKENIZER_FILE_NAME, packed_documents
from tablewright.llm.tokenizing import (
    TOKEN_TYPE,
    Encoder,
    tokenize_documents,
    resolve_tokenizer_path,
)
from tests.comparison import assert_same_rows, rows
from tests.llm.samples import DOCUMENT_SCHEMA, random_prose

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def reference_token_ids(texts, name=TOKENIZER_FILE_NAME):
    encodings = Tokenizer.from_file(resolve_tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def collect_and_check_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    for lengths in map(np.array, sequences.values()):
        assert (
            np.array([lengths.sum(), len(lengths), lengths @ lengths])
            <= capacity.limits
        ).all()
    return sequences


@pytest.mark.parametrize("name", [TOKENIZER_FILE_NAME, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(draw, name):
    parts = [
        *"   \n\t\xa0\N{EM SPACE}\x1c\x85a",
        "The",
        "é",
        "語",
        "😀",
        "'s",
        "'",
        "1",
        "!",
    ]
    texts = [
        "".join(draw.choices([*parts, "<|endoftext|>"], k=draw.randint(0, 25)))
        for _ in range(3_000)
    ]
    ids, offsets = Encoder(
        Path(resolve_tokenizer_path(name)).read_text("utf-8")
    ).encode(pa.array(texts))
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts, name)


def test_documents_round_trip_through_packed_sequences(frame, draw):
    texts = [random_prose(draw, 1, draw.randint(1, 60)) for _ in range(40)] + [
        "",
        " a" * 63,
        " a" * 64,
    ]
    pieces_df = tokenize_documents(
        frame(DOCUMENT_SCHEMA, list(enumerate(texts))),
        resolve_tokenizer_path(TOKENIZER_FILE_NAME),
        64,
    )
    packed_df = pack_pieces(pieces_df, Capacity(64), pool_pieces=30)
    sequences = {
        sequence_id: np.frombuffer(ids, TOKEN_TYPE)
        for sequence_id, ids, *_ in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for doc_id, start, length, sequence_id, offset in rows(
        packed_df, "doc_id", "start", "length", "sequence_id", "offset"
    ):
        assert start == len(restored[doc_id]) and (start == 0 or length == 64)
        restored[doc_id] += sequences[sequence_id][offset : offset + length].tolist()
    assert list(restored.values()) == [[*ids, 0] for ids in reference_token_ids(texts)]


@pytest.mark.parametrize("selection", ["residual_norm", "dot_product"])
@pytest.mark.parametrize(
    "capacity", [Capacity(100), Capacity(100, 3), Capacity(100, 50, 2_600)], ids=str
)
def test_packing_respects_capacity_limits_and_is_near_optimal(
    frame, draw, capacity, selection
):
    lengths = np.array([draw.randint(1, 50) for _ in range(600)])
    pieces_df = frame(
        PIECE_SCHEMA,
        [(doc_id, 0, int(length)) for doc_id, length in enumerate(lengths)],
    )
    sequences = collect_and_check_sequences(
        pack_pieces(pieces_df, capacity, selection), capacity
    )
    lower_bound = max(
        np.array([lengths.sum(), len(lengths), lengths @ lengths]) / capacity.limits
    )
    assert (
        sum(map(len, sequences.values())) == 600
        and len(sequences) <= 1.05 * lower_bound
    )


def test_token_and_attention_weights_control_bin_selection():
    lengths = np.array([70, 40, 40, 10])
    capacity = Capacity(100)
    assert pack_best_fit(lengths, capacity, "residual_norm", (1, 0, 0))[0].tolist() == [
        0,
        1,
        1,
        1,
    ]
    assert pack_best_fit(lengths, capacity, "residual_norm", (0, 0, 1))[0].tolist() == [
        0,
        1,
        1,
        0,
    ]


def test_tie_breaking_is_independent_of_partitioning(frame):
    pieces_df = frame(PIECE_SCHEMA, [(doc_id, 0, 30) for doc_id in range(50)])
    first_df, second_df = (
        pack_pieces(df, Capacity(100), pool_pieces=20)
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert rows(first_df) == rows(second_df)
    with pytest.raises(ValueError, match="at most 20"):
        pack_pieces(pieces_df, Capacity(100, attention=400))


def test_packing_query_returns_all_pieces_with_near_minimal_sequence_count(
    spark, data_dir, duck
):
    doc_ids, texts = zip(*duck.sql("SELECT doc_id, text FROM documents").fetchall())
    expected = []
    for doc_id, ids in zip(doc_ids, reference_token_ids(texts)):
        lengths = [len(ids) % 2048 + 1] + [2048] * (len(ids) // 2048)
        for piece, (stop, length) in enumerate(zip(accumulate(lengths), lengths)):
            checksum = zlib.crc32(np.array([*ids, 0][stop - length : stop], TOKEN_TYPE))
            expected.append((doc_id, piece, stop - length, length, checksum))
    packed_df = packed_documents(spark, data_dir)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        len(collect_and_check_sequences(packed_df, Capacity()))
        <= math.ceil(sum(row[3] for row in expected) / 2048) + 1
    )
