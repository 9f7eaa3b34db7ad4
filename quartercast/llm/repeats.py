"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A *window* is a substring of the minimum match length, and its *anchor* (minimizer) is the smallest hash among its
substrings of a given shorter length. Equal windows have equal anchors, so sharding by anchor puts all occurrences
of a window in the same suffix array. Consecutive windows with the same anchor are grouped into one *piece*. Since
several windows can end at the same byte, a piece owns only those that start in its first ``n_starts`` bytes.

Three optimisations keep the shards small and balanced without changing the result:

- a piece whose anchor occurs once cannot contain a repeat, so its bytes are never fetched;
- identical pieces are deduplicated before the shuffle, and enter the suffix array once with their count;
- the pieces of a skewed anchor that would exceed the shard size are resharded by longer anchors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    flatten,
    inline,
    lit,
    md5,
    octet_length,
    pmod,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from quartercast.llm.arrays import (
    RaggedArray,
    merge_spans,
    concat_ranges,
    slice_by_bytes,
)
from quartercast.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from quartercast.llm.runtime import (
    lasting_table,
    prepare_workers,
    scratch_tables,
    text_or_empty,
    unique_column_name,
)
from quartercast.llm.spans import (
    SPANS_SCHEMA,
    remove_byte_spans,
    remove_text_spans,
    group_spans_by_row,
)
from quartercast.llm.windows import Window
from quartercast.workspace import materialize, materialize_with_metrics

MIN_BYTES = 400
SHARD_BYTES = 1 << 20

_HASH_BATCH_SIZE = 1 << 16
_PIECE_SCHEMA = "key binary, offset long, length long, n_starts long, anchor long, hits long, digest binary"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including the first. Occurrences may be in the same text and may overlap, but
    never cross document boundaries. Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte
    offsets, and the ``kept`` bytes for each row.

    Null text is treated as empty. Duplicate rows match each other, ids may be null or duplicated, and other columns
    are ignored. ``shard_bytes`` sets the size of the suffix arrays and has no effect on the result.
    """
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    with_spans = _with_repeated_spans(
        docs, "found", Window(min_bytes), shard_bytes
    ).withColumn("cut", remove_byte_spans("text", "found"))
    return with_spans.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        "cut.spans",
        "cut.kept",
    )


def remove_repeated_text(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove the spans that `remove_repeated_bytes` finds from ``text``, preserving all rows and columns.

    If ``min_words`` is set, shorter repeats are also removed when they have that many words, as counted by `Window`.
    Partially covered characters are removed entirely, so the text stays valid UTF-8. Null text stays null.
    """
    spans_col = unique_column_name(docs, "found")
    with_spans = _with_repeated_spans(
        docs, spans_col, Window(min_bytes, min_words), shard_bytes
    )
    return with_spans.withColumn("text", remove_text_spans("text", spans_col)).drop(
        spans_col
    )


def _with_repeated_spans(
    docs: DataFrame, spans_col: str, window: Window, shard_bytes: int
) -> DataFrame:
    """Add a column with each text's repeated spans (unsorted, possibly overlapping), or null if it has none."""
    prepare_workers(docs.sparkSession)
    key_col = unique_column_name(docs, "key")
    eligible_docs = docs.filter(octet_length("text") >= window.fewest_bytes)
    strings = eligible_docs.select(
        _row_key().alias("key"),
        col("text").cast("binary").alias("data"),
        octet_length("text").alias("n_starts"),
    )
    with scratch_tables(docs.sparkSession):
        spans = lasting_table(
            _find_repeated_spans(strings, window, window.first_anchor(), shard_bytes)
        )
    return (
        docs.withColumn(key_col, _row_key())
        .join(spans.toDF(key_col, spans_col), key_col, "left")
        .drop(key_col)
    )


def _row_key() -> Column:
    """Hash id and text into a join key that distinguishes duplicate texts as well as null or duplicate ids."""
    return unhex(
        md5(
            concat(
                text_or_empty(col("doc_id").cast("string")), lit(":"), text_or_empty()
            )
        )
    )


def _find_repeated_spans(
    strings: DataFrame, window: Window, anchor: Window, shard_bytes: int
) -> DataFrame:
    """Return ``(key, spans)`` for each ``(key, data, n_starts)`` row that contains repeated windows.

    Both sides of each anchor or digest join are materialized, so that adaptive query execution can split skewed keys.
    """
    pieces = materialize(_split_into_pieces(strings, window, anchor))
    # Once the anchor covers the whole window, its pieces are identical and deduplicate to one row.
    is_skewed = (F.sum("length") > shard_bytes) & lit(anchor != window)
    anchor_stats = pieces.groupBy("anchor").agg(
        F.sum("hits").alias("hits"), is_skewed.alias("crowded")
    )
    candidates = materialize(
        pieces.join(materialize(anchor_stats.filter("hits > 1").drop("hits")), "anchor")
    )

    distinct_pieces, metrics = materialize_with_metrics(
        _deduplicate_pieces(candidates, strings),
        n_bytes=F.sum(when(~col("crowded"), octet_length("data"))),
        n_crowded=count_if("crowded"),
    )
    n_shards = math.ceil((metrics["n_bytes"] or 1) / shard_bytes)
    piece_spans = _search_shards(
        distinct_pieces.filter("NOT crowded"), window, n_shards
    )
    if metrics["n_crowded"]:
        piece_spans = piece_spans.union(
            _search_skewed_pieces(
                distinct_pieces.filter("crowded"), window, anchor, shard_bytes
            )
        )

    occurrences = candidates.select("key", "digest", "offset").join(
        materialize(piece_spans), "digest"
    )
    shifted_spans = transform(
        "spans",
        lambda span: struct(span.start + col("offset"), span.end + col("offset")),
    )
    return occurrences.groupBy("key").agg(
        flatten(collect_list(shifted_spans.cast(SPANS_SCHEMA))).alias("spans")
    )


def _split_into_pieces(strings: DataFrame, window: Window, anchor: Window) -> DataFrame:
    """Return each piece's position, anchor, anchor occurrence count and 128-bit content digest."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [
                _split_batch(batch[rows], window, anchor)
                for rows in slice_by_bytes(batch["data"], _HASH_BATCH_SIZE)
            ]
            yield pa.concat_batches(parts)

    return strings.mapInArrow(split_batches, _PIECE_SCHEMA)


def _split_batch(
    batch: pa.RecordBatch, window: Window, anchor: Window
) -> pa.RecordBatch:
    texts = RaggedArray.from_binary(batch["data"])
    max_starts = window.n_bytes - anchor.n_bytes + 1
    lengths = window.lengths(texts.values)
    remaining = texts.remaining()
    hashes, anchors = window.anchors(texts.values, lengths, anchor)
    is_valid = (lengths <= remaining) & texts.leading(batch["n_starts"].to_numpy())
    continues_run = np.zeros(len(is_valid) + 1, bool)
    continues_run[1:-1] = is_valid[1:] & is_valid[:-1] & (anchors[1:] == anchors[:-1])
    continues_run[texts.offsets] = False
    run_first = np.flatnonzero(is_valid & ~continues_run[:-1])
    run_last = np.flatnonzero(is_valid & ~continues_run[1:])

    # Periodic text keeps the same anchor indefinitely, so split long runs to bound the piece length.
    n_parts = (run_last - run_first) // max_starts + 1
    starts = np.repeat(run_first, n_parts) + max_starts * concat_ranges(
        np.zeros_like(run_first), n_parts
    )
    last_starts = np.minimum(starts + max_starts - 1, np.repeat(run_last, n_parts))
    # A match can extend through the last word of its last window, up to just before the next window would end.
    tail_lengths = (
        np.clip(
            np.append(lengths, 0)[last_starts + 1],
            lengths[last_starts],
            remaining[last_starts],
        )
        - lengths[last_starts]
    )
    if anchor == window:
        # The anchor cannot grow to distinguish tails, so emit one piece per tail length, anchored by its digest.
        starts = last_starts = np.repeat(starts, tail_lengths + 1)
        tail_lengths = concat_ranges(np.zeros_like(tail_lengths), tail_lengths + 1)
    ends = last_starts + lengths[last_starts] + tail_lengths
    n_starts = last_starts - starts + 1
    # If the minimum hash is unchanged after the anchor slides out, the anchor recurs and the piece may match itself.
    recurrences = np.flatnonzero(continues_run[1:] & (hashes == anchors))
    hits = (
        1
        + np.searchsorted(recurrences, last_starts)
        - np.searchsorted(recurrences, starts)
    )
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    data = texts.values.data
    extents = zip(starts.tolist(), ends.tolist(), n_starts.tolist())
    digests = [
        xxhash.xxh3_128_digest(data[start:end], seed=n_owned)
        for start, end, n_owned in extents
    ]
    return pa.record_batch(
        {
            "key": batch["key"].take(rows),
            "offset": starts - texts.offsets[rows],
            "length": ends - starts,
            "n_starts": n_starts,
            "anchor": (
                np.frombuffer(b"".join(digests), np.int64)[::2]
                if anchor == window
                else anchors[starts]
            ),
            "hits": hits,
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _deduplicate_pieces(candidates: DataFrame, strings: DataFrame) -> DataFrame:
    """Return each distinct piece with its occurrence count and its bytes, read from a single occurrence."""
    piece_counts = candidates.groupBy(
        "digest", "anchor", "crowded", "length", "n_starts"
    ).agg(count("*").alias("copies"), F.min(struct("key", "offset")).alias("source"))
    request = struct(
        "digest", "anchor", "crowded", "copies", "source.offset", "length", "n_starts"
    )
    requests = piece_counts.groupBy("source.key").agg(
        collect_list(request).alias("requests")
    )
    data = substring("data", col("offset") + 1, col("length")).alias("data")
    joined = strings.join(requests, "key").select("data", inline("requests"))
    return joined.select("digest", "anchor", "crowded", "copies", "n_starts", data)


def _search_shards(pieces: DataFrame, window: Window, n_shards: int) -> DataFrame:
    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, window)

    sharded = pieces.withColumn("shard", pmod(xxhash64("anchor"), lit(n_shards)))
    return sharded.groupBy("shard").applyInArrow(
        search, f"digest binary, spans {SPANS_SCHEMA}"
    )


def _search_shard(shard: pa.Table, window: Window) -> pa.Table:
    """Find spans where suffixes share a prefix of at least one window. Duplicated pieces match in full."""
    pieces = RaggedArray.from_binary(shard["data"])
    is_duplicated = shard["copies"].to_numpy() > 1
    # Map bytes to symbols 2 to 257, reserving 1 as the piece terminator and 0 as the end-of-text sentinel.
    symbols = np.insert(pieces.values.astype(np.int16) + 2, pieces.offsets[1:], 1)
    terminated = RaggedArray(symbols, pieces.offsets + np.arange(len(pieces) + 1))
    n_starts = shard["n_starts"].to_numpy()
    is_owned = terminated.leading(n_starts)
    positions = np.flatnonzero(is_owned)

    # Skip suffix sorting for anchors whose pieces are all duplicated, since they already match in full.
    anchors = shard["anchor"].to_numpy()
    needs_sort = np.repeat(
        np.isin(anchors, anchors[~is_duplicated]), terminated.lengths
    )
    match_lengths = np.zeros(len(positions), np.int32)
    match_lengths[needs_sort[is_owned]] = _longest_matches(
        symbols[needs_sort], is_owned[needs_sort]
    )

    remaining = np.repeat(terminated.offsets[1:] - 1, n_starts) - positions
    match_lengths = np.where(
        np.repeat(is_duplicated, n_starts),
        remaining,
        np.minimum(match_lengths, remaining),
    )
    is_repeat = match_lengths >= window.lengths(pieces.values)[pieces.leading(n_starts)]
    starts, ends = merge_spans(
        positions[is_repeat], (positions + match_lengths)[is_repeat]
    )
    rows = np.searchsorted(terminated.offsets, starts, "right") - 1
    spans = group_spans_by_row(
        len(shard),
        rows,
        starts - terminated.offsets[rows],
        ends - terminated.offsets[rows],
    )
    return pa.table({"digest": shard["digest"], "spans": spans}).take(np.unique(rows))


def _longest_matches(symbols: np.ndarray, is_owned: np.ndarray) -> np.ndarray:
    """Return each owned suffix's longest common prefix (LCP) length with either owned neighbour in sorted order."""
    text = np.append(symbols, np.int16(0))
    suffix_array = build_suffix_array(text)
    _, permuted_lcp = compute_permuted_lcp(text, suffix_array)
    ranks = np.flatnonzero(np.append(is_owned, False).take(suffix_array))
    # The zeros at both ends are padding for the missing neighbours of the first and last owned suffixes.
    adjacent_lcp = np.minimum.reduceat(
        np.append(permuted_lcp.take(suffix_array), np.int32(0)), np.append(0, ranks + 1)
    )
    match_lengths = np.zeros(len(symbols), np.int32)
    match_lengths[suffix_array.take(ranks)] = np.maximum(
        adjacent_lcp[:-1], adjacent_lcp[1:]
    )
    return match_lengths[is_owned]


def _search_skewed_pieces(
    pieces: DataFrame, window: Window, anchor: Window, shard_bytes: int
) -> DataFrame:
    """Search skewed pieces recursively as a separate corpus, since they contain every occurrence of their windows."""
    strings = pieces.select(col("digest").alias("key"), "data", "n_starts")
    piece_spans = _find_repeated_spans(
        strings, window, window.anchor_after(anchor), shard_bytes
    )
    full_span = array(struct(lit(0), octet_length("data"))).cast(SPANS_SCHEMA)
    singleton_keys = pieces.filter("copies = 1").select(col("digest").alias("key"))
    return piece_spans.join(singleton_keys, "key", "left_semi").union(
        pieces.filter("copies > 1").select("digest", full_span)
    )
