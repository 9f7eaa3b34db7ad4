"""Cached tokenization that encodes each distinct chunk of text once.

Byte-level tokenizers split text with `SPLIT_PATTERN` and encode each match independently. Some match boundaries
can be detected from two adjacent bytes, so texts are split there into *chunks* without running the regex. Most
chunks are words that are already cached.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quartercast.llm.arrays import IS_SPACE, RaggedArray

# The pre-tokenization pattern of GPT-2-style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are stored as little-endian uint32, the format that training data loaders memory-map.
ID_TYPE = np.dtype("<u4")

_MAX_REMEMBERED_CHUNKS = 500_000
_MAX_CACHED_CHUNK_BYTES = 48
_CHUNKS_PER_CALL = 16_384

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_ENDS_LETTERS = (_BYTES < 0x80) & ~_IS_LETTER
# In UTF-8, non-ASCII whitespace starts with one of these four lead bytes.
_STARTS_VISIBLE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


class ChunkEncoder:
    """Encode texts chunk by chunk, calling ``encode_chunks`` only for cache misses.

    The LRU cache is stored in Arrow arrays, which use a fraction of the memory of a dict.
    """

    def __init__(
        self, encode_chunks: Callable[[list[str]], Sequence[Sequence[int]]]
    ) -> None:
        self._encode_chunks = encode_chunks
        self._remembered = self._encode(pa.array([], pa.binary()))

    def __call__(self, column: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. Null is treated as empty."""
        texts = RaggedArray.from_binary(column)
        boundaries = _find_chunk_boundaries(texts)
        chunks = RaggedArray(texts.values, boundaries).to_binary().dictionary_encode()
        ids = RaggedArray.from_binary(
            self._recall_or_encode(chunks.dictionary).take(chunks.indices)
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        ).to_binary()

    def _recall_or_encode(self, distinct_chunks: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._remembered["chunk"], distinct_chunks)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_chunks)), hits)
        encoded = pa.concat_batches(
            [
                self._remembered.filter(match_indices.is_valid()),
                self._encode(distinct_chunks.take(misses)),
            ]
        )

        cacheable = encoded.filter(
            pc.less_equal(pc.binary_length(encoded["chunk"]), _MAX_CACHED_CHUNK_BYTES)
        )
        unused = self._remembered.filter(match_indices.is_null())
        self._remembered = pa.concat_batches([cacheable, unused])[
            :_MAX_REMEMBERED_CHUNKS
        ]
        return encoded["ids"].take(np.argsort(np.concatenate([hits, misses])))

    def _encode(self, chunks: pa.Array) -> pa.RecordBatch:
        packed_ids = [
            np.asarray(ids, ID_TYPE).tobytes()
            for start in range(0, len(chunks), _CHUNKS_PER_CALL)
            for ids in self._encode_chunks(
                chunks[start : start + _CHUNKS_PER_CALL].cast(pa.string()).to_pylist()
            )
        ]
        return pa.record_batch(
            {"chunk": chunks, "ids": pa.array(packed_ids, pa.large_binary())}
        )


def _find_chunk_boundaries(texts: RaggedArray) -> np.ndarray:
    """Find guaranteed match starts: at the last whitespace before a visible character, and after a run of letters."""
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _IS_LETTER[data[:-1]] & _ENDS_LETTERS[data[1:]]
    is_boundary[:-2] |= IS_SPACE[data[:-1]] & _STARTS_VISIBLE[data[1:]]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
