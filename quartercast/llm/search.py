"""Exact top-k search by integer inner product, on an impact-ordered index (Anh and Moffat, 2006).

Within each index shard, the postings of each dimension are grouped into *segments* by their quantised value.
Queries process segments score-at-a-time in descending impact order, maintaining an upper bound on every vector's
score. The scan terminates early once only a few candidates can still reach the k-th best score seen, and those
are then scored exactly. Quantisation therefore affects how many postings are read, but never the result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from quartercast.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from quartercast.llm.runtime import prepare_workers
from quartercast.workspace import materialize, materialize_with_metrics

SHARD_POSTINGS = 1 << 19
QUERY_BLOCK_COMPONENTS = 1 << 17

_LEVELS = 64
_ARRAY_DTYPES = {
    "ids": np.int64,
    "vectors": np.int64,
    "postings": np.int32,
    "sizes": np.int64,
    "dimensions": np.int64,
    "lowest": np.int64,
    "highest": np.int64,
}


@dataclass(frozen=True)
class ImpactIndex:
    """A materialized index with one row per shard. ``largest`` is the maximum absolute value of any component."""

    shards: DataFrame
    n_shards: int
    largest: int

    def top_k(
        self, queries: DataFrame, k: int, block_components: int = QUERY_BLOCK_COMPONENTS
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for up to ``k`` top matches per query.

        Queries use the input schema of `build_index` and never match the vector with their own id. Ties are broken
        by ascending ``vec_id``. Query blocks are cogrouped with every shard, so neither side must fit on one machine.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        queries, metrics = _get_valid_vectors(queries)
        if 4 * metrics["width"] * metrics["largest"] * self.largest >= 1 << 63:
            raise ValueError(
                "These inner products could overflow 64 bits. Quantise the vectors more coarsely."
            )
        n_blocks = metrics["n_rows"] * metrics["width"] // block_components + 1

        def search(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_block(shard, block, k)

        shards = self.shards.withColumn("block", _explode_group_ids(n_blocks))
        blocks = queries.withColumn("block", _assign_hash_group(n_blocks)).withColumn(
            "shard", _explode_group_ids(self.n_shards)
        )
        cogrouped = shards.groupBy("shard", "block").cogroup(
            blocks.groupBy("shard", "block")
        )
        candidates = cogrouped.applyInArrow(
            search, "query_id long, vec_id long, score long"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def quantise(embedding: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if the vector or any component is null or not finite."""
    all_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return when(
        all_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def build_index(
    vectors: DataFrame, shard_postings: int = SHARD_POSTINGS
) -> ImpactIndex:
    """Build an index from ``vec_id`` and integer ``vector`` columns, hash-partitioned into shards by id.

    Rows with a null id, vector or component are dropped. Duplicate ids keep the lexicographically smallest vector.
    Shorter vectors are zero-padded, and other columns are ignored.
    """
    prepare_workers(vectors.sparkSession)
    vectors, metrics = _get_valid_vectors(vectors)
    n_shards = metrics["n_rows"] * metrics["width"] // shard_postings + 1

    def build_shard(rows: pa.Table) -> pa.Table:
        arrays = vars(
            _Shard.of(
                rows["vec_id"].to_numpy(), _to_matrix(rows["vector"], metrics["width"])
            )
        )
        serialized = {
            name: [arrays[name].astype(dtype).tobytes()]
            for name, dtype in _ARRAY_DTYPES.items()
        }
        return pa.table({"shard": rows["shard"][:1], **serialized})

    schema = ", ".join(["shard long", *(f"{name} binary" for name in _ARRAY_DTYPES)])
    shards = (
        vectors.withColumn("shard", _assign_hash_group(n_shards))
        .groupBy("shard")
        .applyInArrow(build_shard, schema)
    )
    return ImpactIndex(materialize(shards), n_shards, metrics["largest"])


@dataclass(frozen=True)
class _Shard:
    """An in-memory index shard: vectors sorted by id, plus each segment's size, dimension and value range."""

    ids: np.ndarray
    vectors: np.ndarray
    postings: np.ndarray
    sizes: np.ndarray
    dimensions: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> _Shard:
        ids, vectors = np.sort(ids), vectors[np.argsort(ids)]
        value_order = np.argsort(vectors.T, axis=1)
        values = np.take_along_axis(vectors.T, value_order, axis=1)
        dimensions = np.nonzero(values)[0]
        is_nonzero = values != 0
        values = values[is_nonzero]
        step = np.abs(vectors).max() // _LEVELS + 1
        offsets = run_offsets(dimensions * (2 * _LEVELS + 1) + values // step)
        first, last = offsets[:-1], offsets[1:] - 1
        return cls(
            ids,
            vectors,
            value_order[is_nonzero],
            np.diff(offsets),
            dimensions[first],
            values[first],
            values[last],
        )

    def top_k(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = self.possible_members(
            query, np.flatnonzero(self.ids != query_id), k
        )
        scores = self.vectors[candidates] @ query
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return self.ids[candidates[top_indices]], scores[top_indices]

    def possible_members(
        self, query: np.ndarray, eligible: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the top-k candidates, scanning segments until the score bounds prune all but a few eligible rows."""
        if len(eligible) <= k:
            return eligible
        weights = query[self.dimensions]
        starts = lengths_to_offsets(self.sizes)
        max_impacts = np.maximum(weights * self.lowest, weights * self.highest)
        unread = np.argsort(-np.abs(max_impacts))[: np.count_nonzero(weights)]
        partial_bounds = np.zeros(len(self.ids), np.int64)
        target_candidates = max(4 * k, len(self.ids) // 32)
        segments_per_round = len(unread) // 8 + 1
        while True:
            segments = unread[:segments_per_round]
            unread = unread[segments_per_round:]
            rows = self.postings[concat_ranges(starts[segments], self.sizes[segments])]
            np.add.at(
                partial_bounds,
                rows,
                np.repeat(max_impacts[segments], self.sizes[segments]),
            )

            # A vector has at most one posting per dimension, so the best unread segment bounds what a dimension adds.
            remaining_bounds = np.zeros(len(query), np.int64)
            np.maximum.at(
                remaining_bounds, self.dimensions[unread], max_impacts[unread]
            )
            upper_bounds = partial_bounds[eligible] + remaining_bounds.sum()
            top_rows = eligible[
                np.argpartition(-upper_bounds, min(4 * k, len(eligible) - 1))[: 4 * k]
            ]
            candidates = eligible[
                upper_bounds >= np.sort(self.vectors[top_rows] @ query)[-k]
            ]
            if len(candidates) <= target_candidates or not len(unread):
                return candidates


def _get_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, dict]:
    """Return vectors without nulls, deduplicated by id, with their count, maximum length and maximum absolute value."""
    vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    deduplicated, metrics = materialize_with_metrics(
        valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector")),
        n_rows=count("*"),
        width=greatest(F.max(size("vector")), lit(1)),
        lowest=F.min(array_min("vector")),
        highest=F.max(array_max("vector")),
    )
    return deduplicated, metrics | {
        "largest": max(abs(metrics[key] or 0) for key in ("lowest", "highest"))
    }


def _assign_hash_group(n_groups: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_groups))


def _explode_group_ids(n_groups: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n_groups - 1).cast("long")))


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one vector per row, zero-padded or truncated to ``width``."""
    vectors = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _search_block(stored: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(stored) and len(queries):
        arrays = {
            name: np.frombuffer(stored[name][0].as_py(), dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        }
        shard = _Shard(
            **arrays | {"vectors": arrays["vectors"].reshape(len(arrays["ids"]), -1)}
        )
        for query_id, query in zip(
            queries["vec_id"].to_numpy(),
            _to_matrix(queries["vector"], shard.vectors.shape[1]),
        ):
            ids, scores = shard.top_k(query, query_id, k)
            results.append(np.array([np.full(len(ids), query_id), ids, scores]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(results))))
