"""Byte-level byte-pair encoding (BPE) and decoding using a given rank table."""

from __future__ import annotations

import base64
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession

from quartercast.llm.arrays import RaggedArray, lengths_to_offsets
from quartercast.llm.chunks import ID_TYPE, SPLIT_PATTERN, ChunkEncoder
from quartercast.llm.pair_merging import PieceMerger
from quartercast.llm.runtime import make_struct_array, make_text_udf

_SLICE_BYTES = 4 << 20


class BytePairCodec:
    """BPE column functions for the vocabulary in ``ranks_path``, which has one base64 token and rank per line.

    The file is read on the driver and broadcast; its size depends only on the vocabulary. Each row is processed
    whole and independently, without a shuffle, so duplicate rows and other columns do not affect the result.
    """

    def __init__(self, spark: SparkSession, ranks_path: str) -> None:
        content = Path(ranks_path).read_bytes()
        if sum(len(token) == 1 for token in parse_ranks(content)) < 256:
            raise ValueError(
                f"{ranks_path} lacks a rank for some single bytes, so it cannot encode every text."
            )
        self._content = spark.sparkContext.broadcast(content)

    def encode(self, text: Column | str) -> Column:
        """Encode text as packed little-endian uint32 ids. There are no special tokens; null is treated as empty."""
        content = self._content
        return make_text_udf(
            lambda column: _build_encoder(content.value)(column), "binary", _SLICE_BYTES
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token ids to bytes. Null is treated as empty, and an unknown id raises an error."""
        content = self._content
        return make_text_udf(
            lambda column: _decode(_tokens(content.value), column), "binary"
        )(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the text's token ``ids`` and the bytes ``decoded`` from them.

        Selecting both `encode` and `decode` gives the same result, but Spark then encodes every text twice.
        """
        content = self._content

        def encode_and_decode(column: pa.Array) -> pa.Array:
            ids = _build_encoder(content.value)(column)
            return make_struct_array(
                ids=ids, decoded=_decode(_tokens(content.value), ids)
            )

        return make_text_udf(
            encode_and_decode, "ids binary, decoded binary", _SLICE_BYTES
        )(text)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    entries = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


@lru_cache(maxsize=1)
def _build_encoder(content: bytes) -> ChunkEncoder:
    merge = PieceMerger(parse_ranks(content))
    pretokenize = regex.compile(SPLIT_PATTERN).findall

    def encode_chunks(chunks: list[str]) -> RaggedArray:
        pieces_by_chunk = [pretokenize(chunk) for chunk in chunks]
        ids = merge([piece.encode() for pieces in pieces_by_chunk for piece in pieces])
        return RaggedArray(
            ids.values,
            ids.offsets[
                lengths_to_offsets([len(pieces) for pieces in pieces_by_chunk])
            ],
        )

    return ChunkEncoder(encode_chunks)


@lru_cache(maxsize=1)
def _tokens(content: bytes) -> pa.Array:
    tokens_by_id = {rank: token for token, rank in parse_ranks(content).items()}
    return pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
        pa.large_binary(),
    )


def _decode(vocabulary: pa.Array, column: pa.Array) -> pa.Array:
    ids = RaggedArray.from_binary(column, ID_TYPE)
    if (
        ids.values.max(initial=0) >= len(vocabulary)
        or (tokens := vocabulary.take(ids.values)).null_count
    ):
        raise ValueError("Some ids are not in the vocabulary.")
    token_bytes = RaggedArray.from_binary(tokens)
    return RaggedArray(token_bytes.values, token_bytes.offsets[ids.offsets]).to_binary()
