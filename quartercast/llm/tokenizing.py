"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32, inline_outer
from tokenizers import Tokenizer

from quartercast.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from quartercast.llm.chunks import ID_TYPE, ChunkEncoder
from quartercast.llm.runtime import make_struct_array, make_text_udf

_SLICE_BYTES = 4 << 20
_PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Encode each text with a ``tokenizers`` file, append ``end_id``, and split into pieces of up to ``max_tokens``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``, the packed
    ``ids`` and their checksum ``ids_crc32``. Only a document's first piece can be shorter than ``max_tokens``.
    Special token strings in the input are encoded as ordinary text.

    Null or empty text yields one piece containing only ``end_id``. Every row is encoded, even if its id is null
    or duplicated, and other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batch(column: pa.Array) -> pa.Array:
        return _split_into_pieces(
            RaggedArray.from_binary(_build_encoder(definition.value)(column), ID_TYPE),
            max_tokens,
            end_id,
        )

    # Every text yields at least one piece. inline_outer avoids a second UDF evaluation to filter out empty arrays.
    pieces = docs.select(
        "doc_id",
        inline_outer(
            make_text_udf(tokenize_batch, _PIECES_SCHEMA, _SLICE_BYTES)("text")
        ),
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


@lru_cache(maxsize=1)
def _build_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    def encode_unchunked(column: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.array(ids, ID_TYPE).tobytes()
                for ids in encode(column.fill_null("").to_pylist())
            ]
        )

    return (
        ChunkEncoder(encode)
        if _splits_by_pattern(json.loads(definition))
        else encode_unchunked
    )


def _splits_by_pattern(definition: dict) -> bool:
    """Return whether the ByteLevel regex split is the only preprocessing, so chunks can be encoded independently."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _split_into_pieces(ids: RaggedArray, max_tokens: int, end_id: int) -> pa.Array:
    n_pieces = ids.lengths // max_tokens + 1
    first_lengths = ids.lengths % max_tokens + 1
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    first_lengths = np.repeat(first_lengths, n_pieces)
    lengths = np.where(piece_indices == 0, first_lengths, max_tokens)
    pieces = make_struct_array(
        piece=piece_indices,
        start=first_lengths + piece_indices * max_tokens - lengths,
        length=lengths,
        ids=RaggedArray(
            np.insert(ids.values, ids.offsets[1:], end_id), lengths_to_offsets(lengths)
        ).to_binary(),
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(n_pieces).astype(np.int32), pieces
    )
