"""The array code that runs inside tasks, against plain Python."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.arrays import mix64
from tablewright.llm.bloom_counts import build_filter, estimate_counts
from tablewright.llm.boosted_trees import fit_trees
from tablewright.llm.minhash import SimilarityConfig, compute_signatures
from tablewright.llm.patience import align, find_common_blocks
from tablewright.llm.suffix_array import SuffixArray
from tablewright.llm.words import ALPHANUMERIC, Words, hash_phrases
from tests.llm.samples import ascii_lower, split_words

deterministic = settings(deadline=None, derandomize=True, database=None)
texts = st.lists(
    st.none() | st.text("aB \n\t\x00\x1c\xa0é😀,1", max_size=40), max_size=6
)
symbols = st.lists(st.integers(0, 3), max_size=200)


@deterministic
@given(texts)
def test_words_are_split_like_their_patterns_and_hashed_by_their_spelling(batch):
    column = pa.array(["skipped", *batch], pa.string())[1:]
    plain = Words.of(column)
    folded = Words.of(column, ALPHANUMERIC, fold_case=True)
    expected = [word.encode() for text in batch for word in split_words(text)]
    assert plain.spellings().to_pylist() == expected
    assert plain.counts.tolist() == [len(split_words(text)) for text in batch]
    assert (
        len(set(zip(expected, plain.hashes())))
        == len(set(expected))
        == len(set(plain.hashes()))
    )
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    assert folded.spellings().to_pylist() == [
        w.encode() for t in batch for w in re.findall(pattern, ascii_lower(t))
    ]


def test_a_phrase_hashes_alike_wherever_it_stands_but_not_in_another_order():
    hashes = Words.of(pa.array(["a b c x a b c b a c"])).hashes()
    first, again, reordered = hash_phrases(hashes, np.array([0, 4, 7]), 3)
    assert first == again != reordered


@deterministic
@given(symbols, symbols)
def test_a_suffix_array_is_sorted_and_finds_every_occurrence(text, phrase):
    text = [*text, *text, 2**20]
    suffixes = SuffixArray(np.array(text))
    assert suffixes.order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    phrase = phrase[:12]
    found = {
        (start, length): sorted(suffixes.order[low:high])
        for length, *matches in suffixes.search(np.array([*phrase, -1]))
        for start, low, high in zip(*matches)
    }
    for start in range(len(phrase)):
        for length in range(1, len(phrase) - start + 1):
            places = [
                at
                for at in range(len(text))
                if text[at : at + length] == phrase[start : start + length]
            ]
            assert found.get((start, length), []) == places


@deterministic
@given(st.lists(st.integers(0, 12)), st.lists(st.integers(0, 12)))
def test_an_alignment_pairs_equal_values_in_order(left, right):
    matches = align(left, right)
    assert all(left[here] == right[there] for here, there in matches)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
    assert align(left, left) == list(zip(*[range(len(left))] * 2))


def test_patience_follows_the_longest_chain_of_unique_lines_and_fills_its_gaps():
    assert find_common_blocks("xa--bcyz", "zqa--bcp") == [range(2, 7)]
    assert find_common_blocks("abc", "aXbc") == [range(0, 1), range(2, 4)]


def test_signatures_agree_as_often_as_sets_overlap():
    values = mix64(np.arange(1, 200 * 50 + 1, dtype=np.uint64)).reshape(200, 50)
    bounds = np.arange(201) * 45
    left, right = (
        compute_signatures(part.ravel(), bounds, 160)
        for part in (values[:, :45], values[:, 5:])
    )
    agreement = (left == right).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx((0.8 * 0.2 / 160) ** 0.5, rel=0.2)


def test_a_pair_is_dropped_exactly_when_its_posterior_falls_below_the_tolerance():
    similarity = SimilarityConfig()
    grid = np.linspace(0, 1, 200_001)

    def chance(agreed, compared):
        density = grid**agreed * (1 - grid) ** (compared - agreed)
        return density[grid >= similarity.threshold].sum() / density.sum()

    for compared in (32, 96, 160):
        least = similarity.least_agreement(compared)
        assert (
            chance(least - 1, compared)
            < similarity.tolerance
            <= chance(least, compared)
        )


def test_the_filter_never_underestimates_a_level_and_seldom_overestimates():
    keys = mix64(np.arange(40_000, dtype=np.uint64))
    counts = np.random.default_rng(1).zipf(1.5, 20_000)
    estimates = estimate_counts(build_filter(keys[:20_000], counts, 10), keys)
    typical = (3 * 2.0 ** np.floor(np.log2(counts)) - 1) / 2
    assert (estimates[:20_000] >= typical).all()
    assert (estimates != np.append(typical, np.zeros(20_000))).mean() < 0.03


def test_boosted_trees_learn_what_no_single_feature_tells():
    features = np.random.default_rng(1).random((4_000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    predicted = (
        fit_trees(features[:3_000], labels[:3_000] * 1.0).probabilities(
            features[3_000:]
        )
        > 0.5
    )
    assert (predicted == labels[3_000:]).mean() > 0.97
