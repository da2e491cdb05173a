"""Byte-level BPE fast path for plain words: letters with an optional leading space.

The standard pre-tokenizer never splits these words, and on short texts the tokenizers library spends more time
on setup and pre-tokenization than on merges. Plain words are therefore passed directly to the library's model,
many per string, delimited by a byte that appears in no merge.
"""

import codecs
import re
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ratebook.llm.tasks import to_list_array
from ratebook.llm.words import concat_with_delimiters

# Latin, Greek, Cyrillic, Hebrew, Arabic, kana, Han and Hangul letters that are stable across Unicode versions.
LETTERS = (
    "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0391-\u03a1\u03a3-\u03ce\u0400-\u045f\u05d0-\u05ea"
    "\u0621-\u063a\u0641-\u064a\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3"
)

_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
# The character that represents each byte in byte-level vocabularies.
_BYTE_LEVEL_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
# Safe as a delimiter because this byte never occurs in valid UTF-8.
_WORD_END = 0xFF
_WORDS_PER_RUN = 32
_RUNS_PER_BATCH = 64


def supports_plain_words(config: dict) -> bool:
    """Return whether `encode_plain` reproduces a tokenizer's ids, assuming the standard byte-level pre-tokenizer."""
    model = config["model"]
    added_tokens = config.get("added_tokens") or []
    delimiter = _BYTE_LEVEL_ALPHABET[_WORD_END]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and [token for token in model["vocab"] if delimiter in token] == [delimiter]
        and not any(
            re.fullmatch(f" ?[{LETTERS}]*", token["content"]) for token in added_tokens
        )
    )


def plain_word_mask(segments: pa.Array) -> np.ndarray:
    """Return a boolean mask of the UTF-8 segments that are plain words."""
    mask = pc.match_substring_regex(
        segments.cast(pa.large_string()), rf"\A ?[{LETTERS}]+\z"
    )
    return mask.to_numpy(zero_copy_only=False)


def encode_plain(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return the token ids of each plain word."""
    bpe_tokenizer, (data, offsets) = Tokenizer(tokenizer.model), concat_with_delimiters(
        words, after=bytes([_WORD_END])
    )
    byte_level_text = codecs.charmap_decode(data, "strict", _BYTE_LEVEL_ALPHABET)[0]
    starts = offsets[::_WORDS_PER_RUN].tolist()
    runs = (
        byte_level_text[start:end] for start, end in zip(starts, [*starts[1:], None])
    )
    id_chunks = []
    for batch in batched(runs, _RUNS_PER_BATCH):
        # Pass a single input so that encoding stays on the task's own core.
        (encoding,) = bpe_tokenizer.encode_batch_fast(
            [list(batch)], is_pretokenized=True, add_special_tokens=False
        )
        id_chunks.append(np.array(encoding.ids, np.int32))
    ids = np.concatenate(id_chunks)
    is_delimiter = ids == bpe_tokenizer.token_to_id(_BYTE_LEVEL_ALPHABET[_WORD_END])
    return to_list_array(
        ids[~is_delimiter], np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1
    )
