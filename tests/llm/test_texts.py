"""Tests for word splitting on flat byte arrays against a regex reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import lowered
from trackside.llm import ragged
from trackside.llm.texts import ALPHANUMERIC, TextArray


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aZ9é@[`{ \n\x00🙂", max_size=8)))
def test_words_do_not_span_text_boundaries(texts):
    # Use a sliced array, since the chunks of a batch are also slices.
    column = pa.array(["skipped", *texts], pa.string())[1:]
    words, offsets = TextArray.of(column).lowered().words(ALPHANUMERIC)
    assert ragged.to_list_array(words.to_arrow(), offsets).to_pylist() == [
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text)) for text in texts
    ]


def test_oversized_list_gets_its_own_batch():
    batch_slices = ragged.iter_batch_slices(np.array([2, 3, 9, 0, 1]), budget=5)
    assert list(batch_slices) == [slice(0, 2), slice(2, 3), slice(3, 5)]


def test_empty_segments_reduce_to_zero():
    reduced = ragged.reduce_segments(
        np.maximum, np.array([-3, -1, -7]), np.array([0, 0, 2, 2, 3, 3])
    )
    assert reduced.tolist() == [0, -1, 0, -7, 0]
