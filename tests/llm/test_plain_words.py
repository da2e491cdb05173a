"""Tests for the tokenization fast paths: plain words and cached segments. All texts are synthetic."""

import json
import re
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ratebook.llm.plain_words import LETTERS
from ratebook.llm.queries import BYTE_TOKENIZER, tokenizer_file
from ratebook.llm.token_files import TextEncoder

WORDS = [
    f" un{letter}{vowel}ing"
    for letter in "abcdefghijklmnopqrstuvwxyzéÿßжλ来"
    for vowel in "aeiou"
]


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(tokenizer_file(BYTE_TOKENIZER)).read_text(encoding="utf-8")


def assert_ids_match_reference(definition: str, *batches: list[str]) -> None:
    encoder = TextEncoder(definition)
    reference = Tokenizer.from_str(definition)
    for texts in batches:
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_calls_full_tokenizer_only_for_uncached_non_plain_segments(definition):
    encoder = TextEncoder(definition)
    reference = Tokenizer.from_str(definition)
    text = "".join([*WORDS, " 4th"])
    encoder._tokenizer = tokenizer_spy = Mock(wraps=reference, model=reference.model)
    for _ in range(2):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            reference.encode(text).ids
        ]
    assert [
        segment
        for call in tokenizer_spy.encode.call_args_list
        for segment in call.args[0]
    ] == [" 4th"]


def test_reference_tokenizer_treats_all_plain_word_characters_as_letters(definition):
    letters = re.findall(f"[{LETTERS}]", "".join(map(chr, range(0x10000))))
    assert (
        len(
            Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str(
                "".join(letters)
            )
        )
        == 1
    )
    assert_ids_match_reference(definition, [" a".join(letters)])


@pytest.mark.parametrize("count", [0, 1, 31, 32, 33, 64])
def test_ids_match_reference_across_word_counts(definition, count):
    assert_ids_match_reference(definition, ["".join(WORDS[:count])])


def test_ids_match_reference_around_line_breaks(definition):
    texts = [
        "".join(chars) for chars in product([*"\n\r s'.\u00a0\u2003\x1f"], repeat=5)
    ]
    assert_ids_match_reference(definition, texts)


def test_matches_added_token_inside_word(definition):
    reference = Tokenizer.from_str(definition)
    reference.add_tokens(["nqu"])
    assert_ids_match_reference(reference.to_str(), WORDS)


def test_encodes_words_individually_when_model_ignores_merges(definition):
    config = json.loads(definition)
    config["model"] |= {"ignore_merges": True, "merges": []}
    assert_ids_match_reference(json.dumps(config), ["the whole words"])


def test_cache_slot_collisions_do_not_affect_ids(definition):
    colliding_segments = [f" {'a' * 10}{letter}{'a' * 40}" for letter in "bcd"]
    assert_ids_match_reference(
        definition, colliding_segments[:2], colliding_segments, colliding_segments[::-1]
    )
