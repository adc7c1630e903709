"""Test that token IDs match the tokenizer and round-trip through bit packing and the token store."""

from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.normalizers import Prepend

from linernotes.llm import tokens
from linernotes.llm.token_format import (
    TokenFile,
    pack_bits,
    unpack_bits,
    write_token_file,
)
from linernotes.llm.token_store import read_token_store, write_token_store
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    make_documents,
    sort_by_id,
    prose,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\u00a0\u0085\u2003\u3000\u1680\u0301aAéΣ日.,;'1",
    "'s",
    "the",
    "<|endoftext|>",
]


def encode_texts(encoder, texts):
    ids, offsets, _ = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def encode_unsplit_texts(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(file, monkeypatch):
    monkeypatch.setattr(tokens, "_KNOWN_BYTES", 3000)
    encoder = tokens.build_encoder(tokens.load_tokenizer(file))
    assert encoder.by_word

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
            | st.text()
        )
    )
    def check_encoding(texts):
        assert encode_texts(encoder, texts) == encode_unsplit_texts(
            encoder.tokenizer, texts
        )
        assert sum(array.nbytes for array in encoder.known.values()) <= 3000

    check_encoding()


def test_falls_back_to_full_text_encoding_when_tokenizer_adds_prefix():
    tokenizer = tokens.load_tokenizer("byte_bpe_50k.json")
    tokenizer.normalizer = Prepend("_")
    encoder = tokens.build_encoder(tokenizer)
    assert not encoder.by_word
    assert encode_texts(encoder, EDGE_CASE_TEXTS[1:]) == encode_unsplit_texts(
        tokenizer, EDGE_CASE_TEXTS[1:]
    )


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_is_lossless_and_minimal(width):
    for count in (0, 1, 8, 29):
        ids = np.random.default_rng(count).integers(0, 1 << width, count, np.uint32)
        expected_int = sum(int(value) << i * width for i, value in enumerate(ids))
        packed = pack_bits(ids, width)
        assert packed == expected_int.to_bytes((count * width + 7) // 8, "little")
        assert unpack_bits(packed, width, count).tolist() == ids.tolist()


def test_pack_bits_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


def test_token_file_supports_arbitrary_range_reads():
    token_ids = np.arange(40, dtype=np.uint32) * 50
    sink = pa.BufferOutputStream()
    write_token_file(
        sink, zip([None, 0, 5], np.split(token_ids, [1, 26])), width=11, block_ids=7
    )
    content = sink.getvalue()
    token_file = TokenFile(pa.BufferReader(content))
    assert token_file.doc_ids.to_pylist() == [None, 0, 5]
    assert token_file.document(1).tolist() == token_ids[1:26].tolist()
    for start in range(41):
        for stop in range(start, 41):
            assert (
                token_file.ids(start, stop).tolist() == token_ids[start:stop].tolist()
            )
    with pytest.raises(IndexError):
        token_file.ids(0, 41)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(content[:-1]))


def test_token_store_round_trips_documents_in_order(spark, tmp_path):
    tokenizer = tokens.load_tokenizer("word_bpe_49k.json")
    store_path = f"{tmp_path}/store"
    docs_df = make_documents(spark, make_edge_case_rows())
    write_token_store(docs_df, store_path, tokenizer, file_documents=8)
    doc_ids, texts = zip(*sort_by_id(make_edge_case_rows()))
    token_arrays = [
        np.array([*ids, 1], "<u4") for ids in encode_unsplit_texts(tokenizer, texts)
    ]
    token_counts = list(map(len, token_arrays))
    expected = zip(
        doc_ids,
        accumulate(token_counts, initial=0),
        token_counts,
        map(np.ndarray.tobytes, token_arrays),
    )
    assert_rows_equal(read_token_store(spark, store_path), expected)
    file_sizes = [file.stat().st_size for file in (tmp_path / "store/tokens").iterdir()]
    assert len(file_sizes) > 2 and sum(file_sizes) < 2 * sum(token_counts) + 2000
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, store_path, tokenizer)


def test_sections_follow_doc_id_order_regardless_of_input_partitioning(spark):
    rows = [(n**5, prose(n, 2)) for n in range(2000)]
    single_partition_rows, multi_partition_rows = (
        tokens.partition_into_sections(make_documents(spark, rows, n), 100).collect()
        for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows and [
        row.doc_id for row in single_partition_rows
    ] == [doc_id for doc_id, _ in rows]
    assert np.bincount([row.section for row in single_partition_rows]).max() < 250
