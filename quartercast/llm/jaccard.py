"""Jaccard similarity join on documents' word n-gram sets, using MinHash locality-sensitive hashing (LSH).

Documents with identical sets are first deduplicated to one *representative*. Representatives that match on a band
of their MinHash signatures share a bucket. Buckets with the same smallest member form a *bucket group* (the
``home`` column), so a set is shuffled once per group rather than once per band. Each candidate pair is verified
exactly once, in the group of its first matching band.

Pairs are never materialized as rows. Each group is split into blocks of bounded size, and a task compares two
blocks and emits only each member's link count and a spanning forest. Counting the links among ``m`` distinct
near-duplicates still takes ``m * m / 2`` comparisons, but they are distributed over as many tasks as needed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from quartercast.llm.arrays import (
    RaggedArray,
    EncodedWords,
    chain,
    lengths_to_offsets,
    concat_ranges,
)
from quartercast.llm.runtime import (
    lasting_table,
    scratch_tables,
    make_struct_array,
    make_text_udf,
    unique_column_name,
)
from quartercast.operators.linkage import find_connected_components
from quartercast.workspace import materialize

_MATRIX_CELLS = 1 << 22
_MEMBERS_PER_BLOCK = 1024


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for linking documents whose ``n_words``-gram sets have a Jaccard similarity of at least ``threshold``.

    ``recall`` is the minimum probability of finding a pair exactly at the threshold; more similar pairs are more
    likely to be found. Signatures have at most ``max_hashes`` values. ``block_ngrams`` controls the work per task
    and does not affect the result.
    """

    n_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_ngrams: int = 1 << 20

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                "n_words must be positive, threshold in (0, 1] and recall in (0, 1)."
            )

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band) that meet the recall target, maximising rows to minimise false positives."""
        for n_rows in range(self.max_hashes, 0, -1):
            for n_bands in range(1, self.max_hashes // n_rows + 1):
                if 1 - (1 - self.threshold**n_rows) ** n_bands >= self.recall:
                    return n_bands, n_rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}."
        )


def cluster_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id`` and ``n_links`` for each document.

    ``n_links`` counts the other documents that meet the similarity threshold, including exact duplicates.
    ``class_id`` is the smallest id in the document's connected component. Words are split on ASCII whitespace and
    lowercased, and n-grams are compared by their 64-bit hashes.

    A text shorter than one n-gram counts as a single n-gram. Null and blank texts have no links. Rows with a null
    id are dropped, rows that share an id are deduplicated to one of their texts, and other columns are ignored.
    """
    docs = docs.select("doc_id", "text").filter(col("doc_id").isNotNull())
    docs = docs.withColumn("text_hash", xxhash64("text"))
    sketch_udf = make_text_udf(
        partial(_compute_sketches, settings.n_words, *settings.banding()),
        "digest binary, size long, bands array<long>",
    )
    with scratch_tables(docs.sparkSession):
        sketches = docs.select(
            "doc_id", "text_hash", sketch_udf("text").alias("sketch")
        )
        deduplicated = sketches.groupBy("doc_id").agg(
            F.min(struct("text_hash", "sketch")).alias("row")
        )
        sketches = materialize(
            deduplicated.select("doc_id", "row.text_hash", "row.sketch.*")
        )
        sets = materialize(_deduplicate_ngram_sets(sketches))
        matches = materialize(
            _verify_candidates(
                _assign_bucket_groups(sets), _join_texts(sets, docs), settings
            )
        )

        components = find_connected_components(
            matches.select(col("node").alias("a"), col("root").alias("b"))
        )
        link_counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        clusters = sets.join(components, "node", "left").join(
            link_counts, "node", "left"
        )
        clusters = clusters.select(
            "digest",
            coalesce("root", "node").alias("class_id"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        # Both sides are materialized, so adaptive query execution can handle skew from a heavily duplicated digest.
        non_blank_docs = sketches.filter("size > 0").join(
            materialize(clusters), "digest"
        )
        blank_docs = sketches.filter("size = 0").select("doc_id", "doc_id", lit(0))
        return lasting_table(
            non_blank_docs.select("doc_id", "class_id", "n_links").union(blank_docs)
        )


def deduplicate_by_similarity(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep one row for the smallest id in each cluster, plus all rows with a null id. All columns are preserved."""
    canonical_ids = (
        cluster_near_duplicates(docs, settings)
        .filter("doc_id = class_id")
        .select("doc_id")
    )
    rank_col = unique_column_name(docs, "number")
    ranked = docs.join(canonical_ids, "doc_id", "left_semi").withColumn(
        rank_col,
        row_number().over(Window.partitionBy("doc_id").orderBy(xxhash64("text"))),
    )
    return docs.filter(col("doc_id").isNull()).unionByName(
        ranked.filter(col(rank_col) == 1).drop(rank_col)
    )


def _deduplicate_ngram_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty n-gram set, with its representative's id as ``node``."""
    grouped = sketches.filter("size > 0").groupBy("digest", "size", "bands")
    return grouped.agg(
        F.min("doc_id").alias("node"),
        min_by("text_hash", "doc_id").alias("text_hash"),
        count("*").alias("copies"),
    )


def _assign_bucket_groups(sets: DataFrame) -> DataFrame:
    """Return each representative's bucket groups and the bands assigned to each. Singleton buckets are dropped."""
    entries = sets.select("node", "size", posexplode("bands").alias("band", "bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("home"), count("*").alias("n_members")
    )
    assignments = entries.join(
        materialize(buckets.filter("n_members > 1").drop("n_members")), "bucket"
    )
    return materialize(
        assignments.groupBy("node", "size", "home").agg(
            collect_list("band").alias("own_bands")
        )
    )


def _join_texts(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each representative to its text."""
    texts = docs.select(
        col("doc_id").alias("node"), col("text_hash").alias("own_hash"), "text"
    )
    # Compare hashes in a filter, not as a second join key, so rows stay partitioned by node for the next join.
    is_same_text = col("text_hash").bitwiseXOR(col("own_hash")) == 0
    return (
        texts.join(sets, "node")
        .filter(is_same_text)
        .select("node", "copies", "bands", "text")
    )


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Compare every pair of blocks in each bucket group and return ``(node, root, n_links)`` for linked members."""
    min_blocks = greatest(
        F.sum("size") / settings.block_ngrams, count("*") / _MEMBERS_PER_BLOCK
    )
    groups = materialize(
        assignments.groupBy("home").agg(
            least(ceil(min_blocks), count("*")).alias("n_blocks")
        )
    )
    assignments = assignments.join(groups, "home").groupBy("node")
    assignments = assignments.agg(
        collect_list(struct("home", "n_blocks", "own_bands")).alias("seats")
    )

    ngrams = make_text_udf(
        lambda column: _ngram_sets(column, settings.n_words).to_binary(), "binary"
    )
    members = texts.join(assignments, "node").select(
        "node", "copies", "bands", "seats", ngrams("text").alias("ngrams")
    )
    members = members.select("*", inline("seats")).withColumn(
        "block", pmod(xxhash64("node"), "n_blocks")
    )
    members = members.withColumn(
        "other", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    pair_columns = {"low": least("block", "other"), "high": greatest("block", "other")}
    block_pairs = (
        members.withColumns(pair_columns)
        .drop("seats", "n_blocks", "other")
        .groupBy("home", "low", "high")
    )

    def compare_block_pair(block_pair: pa.Table) -> pa.Table:
        return _compare_blocks(block_pair, settings.threshold)

    id_type = texts.schema["node"].dataType.simpleString()
    return block_pairs.applyInArrow(
        compare_block_pair, f"node {id_type}, root {id_type}, n_links long"
    )


def _ngram_sets(column: pa.Array, n_words: int) -> RaggedArray:
    """Return the sorted distinct n-gram hashes of each text."""
    words = EncodedWords.of(RaggedArray.from_binary(pc.utf8_lower(column))).hashes()
    padding = np.where(words.lengths > 0, np.maximum(n_words - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
    words = RaggedArray(padded, lengths_to_offsets(words.lengths + padding))
    hashes = padded
    for shift in range(1, n_words):
        hashes = chain(hashes, np.roll(padded, -shift))

    ngrams = RaggedArray(
        hashes[words.fits(n_words)],
        lengths_to_offsets(np.maximum(words.lengths - n_words + 1, 0)),
    )
    for row in range(len(ngrams)):
        ngrams[row].sort()
    is_first = np.append(ngrams.values != np.roll(ngrams.values, 1), True)
    is_first[ngrams.offsets] = True
    return RaggedArray(
        ngrams.values[is_first[:-1]], lengths_to_offsets(is_first)[ngrams.offsets]
    )


def _compute_sketches(
    n_words: int, n_bands: int, n_rows: int, column: pa.Array
) -> pa.Array:
    sets = _ngram_sets(column, n_words)
    non_empty_rows = np.flatnonzero(sets.lengths)
    starts = sets.offsets[non_empty_rows]
    hashes32 = sets.values.astype(np.uint32)
    seeds = np.arange(1, n_bands * n_rows + 1, dtype=np.uint64)
    multipliers = chain(seeds, seeds).astype(np.uint32).reshape(
        n_rows, n_bands
    ) | np.uint32(1)

    bands = np.tile(seeds[:n_bands], (len(sets), 1))
    for row in multipliers:
        min_hashes = [
            np.minimum.reduceat(hashes32 * multiplier, starts) for multiplier in row
        ]
        bands[non_empty_rows] = chain(
            bands[non_empty_rows], np.column_stack(min_hashes)
        )
    return make_struct_array(
        digest=[xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))],
        size=sets.lengths,
        bands=pa.FixedSizeListArray.from_arrays(bands.view(np.int64).ravel(), n_bands),
    )


def _compare_blocks(table: pa.Table, threshold: float) -> pa.Table:
    # Deduplicate by node, since duplicate input rows reach this point more than once.
    table = table.take(pc.index_in(table["node"].unique(), table["node"]))
    first, second = _find_candidate_pairs(table)
    sets = RaggedArray.from_binary(table["ngrams"], np.uint64)
    intersection_sizes = _intersection_sizes(sets, first, second)
    is_similar = (
        intersection_sizes
        / (sets.lengths[first] + sets.lengths[second] - intersection_sizes)
        >= threshold
    )
    first = first[is_similar]
    second = second[is_similar]
    n_copies = table["copies"].to_numpy()

    n_links = np.bincount(first, n_copies[second], len(table)) + np.bincount(
        second, n_copies[first], len(table)
    )
    members = np.flatnonzero(n_links)
    nodes = table["node"]
    roots = _find_component_roots(len(table), first, second)[members]
    return pa.table(
        {
            "node": nodes.take(members),
            "root": nodes.take(roots),
            "n_links": n_links[members].astype("i8"),
        }
    )


def _find_candidate_pairs(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of rows, one from each block, whose first matching band belongs to this bucket group."""
    low = table["low"][0].as_py()
    high = table["high"][0].as_py()
    block_ids = table["block"].to_numpy()
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    bands = pc.list_flatten(table["bands"]).to_numpy().reshape(len(table), -1)
    group_bands = table["own_bands"].combine_chunks()
    is_group_band = np.zeros(bands.shape, bool)
    is_group_band[
        group_bands.value_parent_indices().to_numpy(), group_bands.flatten().to_numpy()
    ] = True

    band_matches = bands[left, None, :] == bands[None, right, :]
    is_candidate = (
        band_matches.any(axis=2)
        & is_group_band[left[:, None], band_matches.argmax(axis=2)]
    )
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if low == high else is_candidate
    )
    return left[rows], right[columns]


def _intersection_sizes(
    sets: RaggedArray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Compute exact intersection sizes by multiplying incidence matrices of the n-grams found in multiple sets."""
    if not len(first):
        return np.zeros(0, np.int64)
    left, right = (np.flatnonzero(np.bincount(side)) for side in (first, second))
    members = np.union1d(left, right)
    ngrams = sets.values[concat_ranges(sets.offsets[members], sets.lengths[members])]
    order = np.argsort(ngrams)
    equals_previous = np.append(False, np.diff(ngrams[order]) == 0)
    is_shared = equals_previous | np.roll(equals_previous, -1)
    rows = np.repeat(members.astype(np.int32), sets.lengths[members])[order[is_shared]]
    columns = np.cumsum(~equals_previous[is_shared], dtype=np.int32) - 1

    n_columns = columns.max(initial=-1) + 1
    chunk_size = math.ceil(_MATRIX_CELLS / len(sets))
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection_sizes[
        np.searchsorted(left, first), np.searchsorted(right, second)
    ]


def _find_component_roots(
    n_nodes: int, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, using union-find with path compression."""
    roots = np.arange(n_nodes)
    while (roots[first] != roots[second]).any():
        endpoint_roots = roots[first], roots[second]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
