from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.fm_index import FMIndex
from landfall.llm.suffixes import compute_bucket_pointers

deterministic = settings(deadline=None, database=None, derandomize=True)


@deterministic
@given(
    st.lists(st.sampled_from([0, 1, 70_000]), max_size=120),
    st.none() | st.integers(1, 60),
)
def test_bucket_pointers_count_smaller_suffixes(symbols, depth):
    suffixes = [symbols[start:][:depth] for start in range(len(symbols))]
    expected = [sum(other < suffix for other in suffixes) for suffix in suffixes]
    assert (
        compute_bucket_pointers(np.array(symbols, np.int64), depth).tolist() == expected
    )


@deterministic
@given(st.lists(st.integers(1, 5), min_size=1, max_size=300), st.data())
def test_fm_index_finds_all_occurrences(symbols, data):
    phrase_strategy = st.lists(st.sampled_from(symbols), min_size=1, max_size=4)
    phrases = data.draw(st.lists(phrase_strategy, min_size=1, max_size=8))
    padded = np.array([phrase + [0] * (4 - len(phrase)) for phrase in phrases])
    assert sorted(zip(*FMIndex(np.array(symbols)).find(padded))) == [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]
