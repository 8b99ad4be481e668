from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import words
from tests.llm.samples import split_words

TEXTS = st.lists(
    st.none() | st.text("abA \n\t\x0b\x00\xa0é世", max_size=40), min_size=1, max_size=8
)


@settings(deadline=None)
@given(TEXTS)
def test_splits_on_ascii_whitespace_and_hashes_all_word_bytes(texts):
    tokenized = words.split(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    indices = np.arange(len(expected))
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    assert tokenized.spelled(indices, indices + 1) == [
        f"{word} ".encode() for word in expected
    ]
    hashes = tokenized.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_word_hashes_are_sensitive_to_byte_value_and_order():
    variants = ["a" * i + "b" + "a" * (39 - i) for i in range(40)]
    assert len(set(words.split(pa.array(variants)).hashes().tolist())) == 40


@settings(deadline=None)
@given(TEXTS)
def test_segments_concatenate_to_original_text(texts):
    segments, offsets = words.split_segments(pa.array(texts, pa.string()))
    parts = segments.to_pylist()
    assert ["".join(parts[a:b]) for a, b in pairwise(offsets)] == [
        text or "" for text in texts
    ]


def test_normalize_text_handles_non_ascii_case_and_punctuation():
    tokenized = words.split(
        words.normalize_text(pa.array(["“ÉTÉ”\xa0—Да。ok, 2!"])), words.ALPHANUMERIC
    )
    assert tokenized.data.tobytes().decode() == "été да ok 2 "
