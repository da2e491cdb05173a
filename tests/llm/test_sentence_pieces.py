"""Tests comparing the transducer-based codec with the reference SentencePiece library."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from ratebook.llm.piece_model import PieceModel
from ratebook.llm.queries import PIECE_MODEL, tokenizer_file
from ratebook.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_clashing_columns

# Protobuf fragments that override a model's settings when appended to the serialized model.
REMOVE_EXTRA_WHITESPACE = b"\x1a\x02\x20\x01"
NO_PREFIX = b"\x1a\x02\x18\x00"
UNIGRAM = b"\x12\x02\x18\x01"
NFKC_CASEFOLD = (
    SentencePieceNormalizer(rule_name="nmt_nfkc_cf").serialized_model_proto()
    + REMOVE_EXTRA_WHITESPACE
)
WORD_MODEL = b"\x12\x02\x18\x03"
VARIANTS = {
    "as_given": b"",
    "squeezing": REMOVE_EXTRA_WHITESPACE,
    "no_prefix": NO_PREFIX,
    "nfkc": NFKC_CASEFOLD,
}

awkward = st.text(
    " ▁\n\taeinrstAE\u0301\ufb01\u3000\u00a8=-.é😀中\u0378<s>", max_size=40
)
text_lists = st.lists(awkward | st.text(max_size=30), min_size=1, max_size=8)


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(tokenizer_file(PIECE_MODEL)).read_bytes()


@pytest.fixture(scope="module", params=VARIANTS.values(), ids=VARIANTS)
def both(request, model):
    model_proto = model + request.param
    return PieceCodec(PieceModel.parse(model_proto)), SentencePieceProcessor(
        model_proto=model_proto
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(text_lists)
def test_encode_matches_reference(both, texts):
    codec, reference = both
    assert codec.encode(pa.array(texts)).to_pylist() == [
        reference.encode(text) for text in texts
    ]


def test_repeated_character_merges_match_reference(both):
    codec, reference = both
    texts = [f"x{char * count}y" for char in " =a-" for count in (*range(1, 40), 3001)]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        reference.encode(text) for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705), max_size=12
    )
)
def test_decode_matches_reference(both, ids):
    codec, reference = both
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids)
    ]


def test_unigram_segmentation_score_matches_reference(model):
    reference = SentencePieceProcessor(model_proto=model + UNIGRAM)
    texts = [
        "internationalisation of thermodynamics",
        "Überraschung, naïveté 😀\n",
        "abracadabra",
    ]
    for text, ids in zip(
        texts,
        PieceCodec(PieceModel.parse(model + UNIGRAM))
        .encode(pa.array(texts))
        .to_pylist(),
    ):
        assert reference.decode(ids) == text
        assert sum(map(reference.get_score, ids)) == sum(
            map(reference.get_score, reference.encode(text))
        )


def test_rejects_unsupported_model_type(model):
    with pytest.raises(ValueError, match="word or character model"):
        PieceModel.parse(model + WORD_MODEL)


def test_encodes_and_decodes_dataframes(spark, model):
    model_path = tokenizer_file(PIECE_MODEL)
    reference = SentencePieceProcessor(model_proto=model)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long text. " * 100_000, "a▁b"]),
        (None, "no id"),
        (4, "one"),
    ]
    encoded_df = encode_pieces(
        with_clashing_columns(documents(spark, rows)), model_path
    )
    ids_per_doc = [reference.encode(text or "") for _, text in rows]
    assert collect_sorted_rows(encoded_df) == sort_rows(
        (doc_id, ids, len(ids), text != "a▁b")
        for (doc_id, text), ids in zip(rows, ids_per_doc)
    )
    assert collect_sorted_rows(decode_pieces(encoded_df, model_path)) == sort_rows(
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows
    )
    assert encode_pieces(documents(spark, []), model_path).isEmpty()

    invalid_ids_df = spark.createDataFrame(
        [(1, None), (2, [None, 99_999])], "doc_id long, ids array<int>"
    )
    assert collect_sorted_rows(decode_pieces(invalid_ids_df, model_path)) == [
        (1, ""),
        (2, " ⁇  ⁇ "),
    ]
