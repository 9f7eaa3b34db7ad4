import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from quartercast.llm.bpe import BytePairCodec, parse_ranks
from quartercast.llm.chunks import ID_TYPE, SPLIT_PATTERN, ChunkEncoder
from quartercast.llm.pair_merging import PieceMerger, merge_pairs
from quartercast.llm.queries import RANKS_FILE, byte_pair_round_trip, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
)
from tests.support import assert_same_rows, plan_of, table

RANKS = parse_ranks(Path(get_tokenizer_path(RANKS_FILE)).read_bytes())
REFERENCE_ENCODING = tiktoken.Encoding(
    "own", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
MERGER = PieceMerger(RANKS)


def encode_with_tiktoken(text) -> bytes:
    return np.array(REFERENCE_ENCODING.encode_ordinary(text or ""), ID_TYPE).tobytes()


def test_ties_merge_leftmost_first():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3}
    assert merge_pairs(b"aaa", ranks) == [2, 0]
    assert merge_pairs(b"aaab", ranks) == [2, 3]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("aetns -é東", min_size=1, max_size=12), st.integers(1, 20)),
        max_size=6,
    )
)
def test_batch_merge_matches_per_piece_merge(piece_specs):
    pieces = [text.encode() * n_repeats for text, n_repeats in piece_specs]
    assert [ids.tolist() for ids in MERGER(pieces)] == [
        merge_pairs(piece, RANKS) for piece in pieces
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text("ast'él1.  \n\t\x1c\x85\xa0 \u2003’\u3000東", max_size=14), max_size=4
    )
)
def test_chunked_encoding_matches_full_text_encoding(texts):
    encoder = ChunkEncoder(
        lambda chunks: [REFERENCE_ENCODING.encode_ordinary(chunk) for chunk in chunks]
    )
    assert encoder(pa.array(texts, pa.string())).to_pylist() == [
        encode_with_tiktoken(text) for text in texts
    ]


def test_chunk_cache_evicts_least_recently_used(monkeypatch):
    monkeypatch.setattr("quartercast.llm.chunks._MAX_REMEMBERED_CHUNKS", 2)
    cache_misses = []

    def encode_chunks(chunks):
        cache_misses.extend(chunks)
        return [REFERENCE_ENCODING.encode_ordinary(chunk) for chunk in chunks]

    encoder = ChunkEncoder(encode_chunks)
    for text in [" one two one", " three one", "", " two three one"]:
        assert encoder(pa.array([text])).to_pylist() == [encode_with_tiktoken(text)]
    assert cache_misses == [" one", " two", " three", " two"]


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a" * 20001,
        " " * 999,
        "".join(filter(str.isalpha, generate_text(4000, 1))),
        generate_text(50000, 2),
    ]
    codec = BytePairCodec(spark, get_tokenizer_path(RANKS_FILE))
    encoded_df = documents(spark, texts, "ids").select(
        "doc_id", codec.encode("text"), codec.decode(codec.encode("text"))
    )
    assert_same_rows(
        encoded_df,
        [
            (n, encode_with_tiktoken(text), (text or "").encode())
            for n, text in enumerate(texts)
        ],
    )
    assert documents(spark, []).select(codec.encode("text")).collect() == []


def test_decode_raises_on_unknown_token_id(spark):
    ids_df = table(spark, [(np.array([10**6], ID_TYPE).tobytes(),)], "ids binary")
    with pytest.raises(PythonException, match="not in the vocabulary"):
        ids_df.select(
            BytePairCodec(spark, get_tokenizer_path(RANKS_FILE)).decode("ids")
        ).collect()


def test_sample_documents_match_tiktoken_without_shuffle(spark, data_root):
    expected = [
        (
            doc_id,
            len(ids := encode_with_tiktoken(text)) // 4,
            *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode())),
        )
        for doc_id, text in load_sample_texts(data_root / "sf0.001").items()
    ]
    result_df = byte_pair_round_trip(spark, data_root / "sf0.001")
    assert_same_rows(result_df, expected)
    assert "Exchange" not in plan_of(result_df)
    assert plan_of(result_df).count("over_slices(text") == 1
