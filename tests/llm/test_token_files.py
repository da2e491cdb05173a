"""Tests for the range coder and token files. Some blocks and files are deliberately corrupted."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratebook.llm import token_files
from ratebook.llm.queries import BYTE_TOKENIZER, tokenizer_file
from ratebook.llm.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from ratebook.llm.token_files import TextEncoder, read_token_files, write_token_files
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns

RNG = np.random.default_rng(0)
SEQUENCES = {
    "none": [],
    "one": [7],
    "constant": [5] * (BLOCK_IDS + 1),
    "all_distinct": RNG.integers(0, 2**32, 2 * BLOCK_IDS),
    "zipf": RNG.zipf(1.3, 3 * BLOCK_IDS - 5) % 50_000,
    "surprises": np.where(
        RNG.random(BLOCK_IDS) < 0.002, 2**32 - 1, np.arange(BLOCK_IDS) % 3
    ),
}

fragments = st.sampled_from(
    [*" \n\t\r.,'<|>1é\u00a0\u2003\u3000\u0085\x1f", "'s", "word", "<|endoftext|>"]
)
text_lists = st.lists(
    st.lists(fragments, max_size=20).map("".join) | st.text(max_size=20),
    min_size=1,
    max_size=5,
)


@pytest.mark.parametrize("name", SEQUENCES)
def test_range_coder_round_trips_ids(name):
    ids = np.array(SEQUENCES[name], np.uint32)
    assert np.array_equal(decode_blocks(encode_blocks(ids)), ids)


def test_blocks_are_encoded_and_decoded_independently():
    ids = SEQUENCES["zipf"].astype(np.uint32)
    blocks = encode_blocks(ids)
    middle_ids = ids[BLOCK_IDS : 2 * BLOCK_IDS]
    assert encode_blocks(middle_ids) == blocks[1:2] and np.array_equal(
        decode_blocks(blocks[1:2]), middle_ids
    )


def test_compression_uses_every_context_order():
    def compute_bits_per_id(ids) -> float:
        return (
            8
            * len(encode_blocks(np.resize(ids, BLOCK_IDS).astype(np.uint32))[0])
            / BLOCK_IDS
        )

    # Every pair of the 16 symbols occurs once in this cycle, so predicting the next symbol needs an order-2 context.
    pair_cycle = [
        symbol
        for low in range(16)
        for high in range(low, 16)
        for symbol in {low: 0, high: 0}
    ]
    assert 4 < compute_bits_per_id(RNG.integers(0, 16, BLOCK_IDS)) < 4.2
    assert compute_bits_per_id(RNG.geometric(0.5, BLOCK_IDS)) < 2.4
    assert compute_bits_per_id(RNG.permutation(16)) < 0.2
    assert compute_bits_per_id(pair_cycle) < 0.6


def test_detects_truncated_or_corrupted_block():
    (block,) = encode_blocks(SEQUENCES["zipf"][:200].astype(np.uint32))
    for offset in range(0, len(block) - 8, 5):
        for corrupt_block in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 0x11]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_blocks([corrupt_block])


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_path = tokenizer_file(request.param)
    return TextEncoder(
        Path(tokenizer_path).read_text(encoding="utf-8")
    ), Tokenizer.from_file(tokenizer_path)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(text_lists)
def test_segmented_encoding_matches_whole_text_encoding(encoders, texts):
    encoder, reference = encoders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_token_files_round_trip_documents_in_order(spark, tmp_path):
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER)
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 20_000), *[prose(2, 40)] * 20], -5),
        (25, prose(2, 40)),
    ]
    manifest_df = write_token_files(
        with_clashing_columns(documents(spark, rows[::-1])),
        str(tmp_path),
        tokenizer_path,
        0,
        500,
    )
    (tmp_path / "shards" / "left-by-a-lost-task.tokens").write_bytes(b"never listed")

    reference = Tokenizer.from_file(tokenizer_path)
    ids_per_doc = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in rows
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    checksums = (zlib.crc32(np.array(ids, "<u4")) for ids in ids_per_doc)
    expected = list(
        zip(
            (doc_id for doc_id, _ in rows),
            offsets,
            map(len, ids_per_doc),
            checksums,
            ids_per_doc,
        )
    )
    assert manifest_df.count() > 3
    assert (
        sorted(
            read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
        )
        == expected
    )

    shard_path = tmp_path / "shards" / manifest_df.first().name
    shard_path.write_bytes(shard_path.read_bytes()[:-40])
    with pytest.raises(Exception, match="CorruptBlockError"):
        read_token_files(spark, str(tmp_path)).collect()


def test_task_decodes_shards_in_bounded_batches(spark, tmp_path, monkeypatch):
    docs_df = documents(spark, [(doc_id, prose(doc_id, 200)) for doc_id in range(7)])
    manifest_df = write_token_files(
        docs_df, str(tmp_path), tokenizer_file(BYTE_TOKENIZER), 0, 100
    )
    shard_names = sorted(row.name for row in manifest_df.collect())
    batch_sizes = []
    shards = [pa.record_batch({"name": shard_names, "start": [0] * len(shard_names)})]
    expected = [
        row.ids_crc32
        for row in sorted(read_token_files(spark, str(tmp_path)).collect())
    ]

    def decode_and_count(blocks):
        batch_sizes.append(len(blocks))
        return decode_blocks(blocks)

    monkeypatch.setattr(token_files, "decode_blocks", decode_and_count)
    monkeypatch.setattr(token_files, "_BLOCKS_AT_ONCE", 4, raising=False)
    assert [
        crc
        for columns in token_files._read_shards(str(tmp_path), False, shards)
        for crc in columns[3]
    ] == expected
    assert batch_sizes == [4, 3]

    corrupt_shard_path = tmp_path / "shards" / shard_names[2]
    corrupt_shard_path.write_bytes(corrupt_shard_path.read_bytes()[:-40] + bytes(40))
    with pytest.raises(CorruptBlockError, match=shard_names[2]):
        list(token_files._read_shards(str(tmp_path), False, shards))


def test_handles_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_file(BYTE_TOKENIZER), 0
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
