"""Tests comparing vectorised word splitting with Python's built-in split."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ratebook.llm.tasks import slice_batches
from ratebook.llm.words import CASE_SENSITIVE_TABLE, Words

texts = st.lists(
    st.none() | st.text(" \n\tab\0é\u00a0", max_size=60), min_size=1, max_size=6
)


@settings(deadline=None, database=None, derandomize=True)
@given(texts, st.integers(1, 4))
def test_window_fingerprints_match_iff_words_match(texts, width):
    tokenized = Words(pa.array(texts, pa.string()), CASE_SENSITIVE_TABLE)
    words_per_text = [(text or "").encode().split() for text in texts]
    expected = [
        b" ".join(words[start : start + width])
        for words in words_per_text
        for start in range(len(words) - width + 1)
    ]
    window_starts = tokenized.windows(width)
    fingerprints = tokenized.fingerprints(window_starts, width).tolist()
    assert tokenized.counts.tolist() == list(map(len, words_per_text))
    assert [
        tokenized.phrase(window_start, width) for window_start in window_starts
    ] == expected
    assert (
        len(set(fingerprints))
        == len(set(expected))
        == len(set(zip(fingerprints, expected)))
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = [
        "a" * position + "b" + "a" * (39 - position) for position in range(40)
    ] + ["a" * length for length in range(1, 41)]
    assert len(
        set(Words(pa.array(variants), CASE_SENSITIVE_TABLE).hashes.tolist())
    ) == len(variants)


def test_slice_batches_preserves_rows_and_limits_byte_size():
    values = ["x" * 30, None, "", "y" * 500, *["z" * 40] * 10]
    batches = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": values})], "text", 100)
    ]
    assert [value for batch in batches for value in batch] == values
    assert all(
        sum(len(value or "") for value in batch[:-1]) <= 100 for batch in batches
    )
