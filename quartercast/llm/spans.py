"""Column functions for removing byte spans from text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from quartercast.llm.arrays import (
    RaggedArray,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
)
from quartercast.llm.runtime import make_struct_array, make_text_udf

SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def remove_byte_spans(text: Column | str, spans: Column | str) -> Column:
    """Return a struct of the merged ``spans`` and the ``kept`` bytes that remain after removing them."""
    return make_text_udf(_remove_byte_spans, f"spans {SPANS_SCHEMA}, kept binary")(
        text, spans
    )


def remove_text_spans(text: Column | str, spans: Column | str) -> Column:
    """Remove every character that overlaps one of the UTF-8 byte spans. Null text stays null."""
    return make_text_udf(_remove_text_spans, "string")(text, spans)


def group_spans_by_row(
    n_rows: int, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Group spans into one list per row. The input must be sorted by row."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, make_struct_array(start=starts, end=ends))


def _remove_byte_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    texts = RaggedArray.from_binary(column)
    rows, starts, ends = _merge_row_spans(*_flatten_spans(texts, spans))
    merged = group_spans_by_row(
        len(texts), rows, starts - texts.offsets[rows], ends - texts.offsets[rows]
    )
    return make_struct_array(
        spans=merged, kept=_remove_ranges(texts, rows, starts, ends)
    )


def _remove_text_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    texts = RaggedArray.from_binary(column)
    rows, starts, ends = _flatten_spans(texts, spans)
    is_continuation_byte = np.append(texts.values >> 6 == 0b10, False)
    for _ in range(3):
        starts = starts - is_continuation_byte[starts]
        ends = ends + is_continuation_byte[ends]
    return pc.if_else(
        column.is_valid(),
        _remove_ranges(texts, *_merge_row_spans(rows, starts, ends)),
        None,
    )


def _flatten_spans(
    texts: RaggedArray, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index and its start and end offsets in the concatenated byte buffer."""
    rows = np.repeat(np.arange(len(texts)), spans.value_lengths().fill_null(0))
    flat_spans = spans.flatten()
    row_offsets = texts.offsets[rows]
    return (
        rows,
        row_offsets + flat_spans.field("start").to_numpy(),
        row_offsets + flat_spans.field("end").to_numpy(),
    )


def _merge_row_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Offset spans by their row index so that spans from adjacent rows are never merged.
    order = np.argsort(starts + rows)
    shifted_starts = (starts + rows)[order]
    starts, ends = merge_spans(shifted_starts, (ends + rows)[order])
    rows = rows[order][np.searchsorted(shifted_starts, starts)]
    return rows, starts - rows, ends - rows


def _remove_ranges(
    texts: RaggedArray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    n_removed = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    remaining_bytes = np.delete(texts.values, concat_ranges(starts, ends - starts))
    return RaggedArray(
        remaining_bytes, lengths_to_offsets(texts.lengths - n_removed)
    ).to_binary()
