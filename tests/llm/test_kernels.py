"""Test the executor-side data structures against their definitions."""

import operator
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from wayledger.llm.kernels import logistic, patricia, suffix_array, suffix_automaton

property_test_settings = settings(max_examples=400, deadline=None, database=None)


def byte_strings(alphabet, **size_limits):
    return st.lists(st.sampled_from(alphabet), **size_limits).map(bytes)


@property_test_settings
@given(st.lists(byte_strings(b"ab\0", min_size=1, max_size=6)), st.integers(0, 5000))
def test_trie_emits_each_key_once_across_spills(keys, max_size):
    trie = patricia.PatriciaTrie(operator.add)
    for key in keys:
        trie.insert(key, 1)
    first_spill = dict(trie.spill(max_size))
    assert trie.size <= max_size
    final_spill = dict(trie.spill())
    assert not {key[0] for key in first_spill} & {key[0] for key in final_spill}
    assert {**first_spill, **final_spill} == Counter(keys) and trie.size == 0


@property_test_settings
@given(byte_strings(b"ab", min_size=1, max_size=90) | st.binary(min_size=1))
@example(b"\0" * 700)
@example(b"abaababaabaab" * 80 + b"\xff")
def test_suffix_array_and_lcp_match_brute_force(data):
    offsets = suffix_array.suffix_array(data)
    assert offsets.tolist() == sorted(range(len(data)), key=lambda start: data[start:])
    expected_lcp = [
        len(commonprefix([data[a:], data[b:]])) for a, b in pairwise(offsets)
    ]
    assert suffix_array.compute_permuted_lcp(data, offsets)[offsets].tolist() == [
        0,
        *expected_lcp,
    ]


@property_test_settings
@given(
    byte_strings(b"abc", min_size=1),
    st.lists(byte_strings(b"abcd", min_size=1), min_size=1),
)
def test_suffix_automaton_matches_greedy_longest_match_parsing(reference, texts):
    def count_phrases(text):
        match_lengths = [
            size for size in range(1, len(text) + 1) if text[:size] in reference
        ]
        return len(text) and 1 + count_phrases(text[max(match_lengths, default=1) :])

    blocks, text_indices = suffix_automaton.split_into_blocks(texts, 7)
    counts = suffix_automaton.count_phrases(
        suffix_automaton.build_transitions(reference), blocks
    )
    expected = [
        sum(count_phrases(text[n : n + 7]) for n in range(0, len(text), 7))
        for text in texts
    ]
    assert np.bincount(text_indices, counts).tolist() == expected


def test_calibration_recovers_true_log_odds():
    rng = np.random.default_rng(1)
    margins = rng.normal(size=20_000)
    labels = (rng.random(20_000) < logistic.sigmoid(3 * margins - 1)).astype(int)
    assert logistic.calibrate(margins, labels) == pytest.approx((3, -1), abs=0.1)
