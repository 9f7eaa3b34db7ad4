"""Histogram-based gradient boosting on all rows with squared-error loss, following MLlib's ``GBTRegressor``.

Features are binned once, shuffled at about one byte per value and stored in columnar layout. At each tree level,
every partition is aggregated by node, feature and bin, and only these histograms are sent over the network. For large
sibling nodes, only the smaller is aggregated; the larger is derived by histogram subtraction (Ke et al., 2017).

If the partitions fit in a task group's memory, the group trains all trees in one stage. Otherwise Spark caches the
partitions and runs one job per tree level, which is several times slower but produces identical trees.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode

from quartercast.models.teams import AllGather, TaskGroupRunner

# Pickle this module by value into task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A tree is an array of nodes, parents first. ``sums`` holds the count, sum and sum of squares of the node's targets.
# ``left`` is the index of the left child, or 0 for a leaf. The right child is at ``left + 1``.
NODE_DTYPE = np.dtype(
    [
        ("sums", float, 3),
        ("left", int),
        ("slot", int),
        ("last_bin", int),
        ("threshold", float),
        ("gain", float),
    ]
)

# One partition's bin indices (one array row per feature), labels and current predictions.
_Block = tuple[np.ndarray, np.ndarray, np.ndarray]

# Above this row count, a node's histogram is derived by subtracting its sibling's from its parent's.
_BLOCK_ROWS = 1 << 16
# Sized so that a batch's working arrays fit in the CPU cache.
_BATCH_ROWS = 1 << 14
_MIN_ROWS_FOR_EDGES = 10_000
_HISTOGRAMS_PER_SUM = 128
# Periodically recompute predictions from the shuffled rows to keep the lineage short without checkpointing.
_TREES_PER_REPLAY = 25


@dataclass(frozen=True)
class Booster:
    """Gradient boosting trainer. The first tree fits labels; later trees fit residuals, scaled by ``learning_rate``."""

    label: str
    n_trees: int
    learning_rate: float
    depth: int
    min_leaf_rows: int
    bins: int
    seed: int

    def __post_init__(self) -> None:
        if (
            min(self.n_trees, self.depth + 1, self.min_leaf_rows, self.bins - 1) < 1
            or not 0 < self.learning_rate <= 2
        ):
            raise ValueError(f"No trees can be grown with these settings: {self}")

    @property
    def weights(self) -> list[float]:
        """Per-tree weights. The rate is halved because later trees fit the negative gradient, twice the residual."""
        return [1.0] + [self.learning_rate / 2] * (self.n_trees - 1)

    def fit(
        self,
        examples: DataFrame,
        depths: Sequence[int],
        n_rows: int,
        n_tasks: int,
        n_samplers: int,
        runner: TaskGroupRunner,
    ) -> tuple[list[list[np.ndarray]], int]:
        """Fit one ensemble per depth, and return the ensembles and the number of features.

        ``examples`` must have ``inputs``, the label column and ``_hash``. Partitioning by that hash avoids skew from
        long series and makes the fit independent of file layout.
        """
        boosters = [replace(self, depth=depth) for depth in depths]
        edges = self._edges(examples, n_rows, n_samplers)
        bin_dtype = np.min_scalar_type(max(map(len, edges)))
        record_dtype = np.dtype(
            [("hash", np.int64), ("label", float), ("bins", bin_dtype, (len(edges),))]
        )
        n_workers = runner.size(n_tasks, n_rows * record_dtype.itemsize)
        shuffled_rdd = (
            examples.select(
                "_hash",
                "inputs",
                col(self.label).cast("double"),
                pmod(F.hash("_hash"), n_tasks),
            )
            .mapInArrow(partial(_pack, edges, record_dtype), "task int, records binary")
            .repartitionById(n_workers or n_tasks, col("task") % (n_workers or n_tasks))
            .rdd
        )

        def fit_ensemble(booster: Booster) -> list[np.ndarray]:
            if n_workers:
                return runner.run(
                    shuffled_rdd,
                    partial(
                        booster._boost_in_memory,
                        edges,
                        record_dtype,
                        n_tasks,
                        n_workers,
                    ),
                )
            return booster._boost_by_jobs(
                edges, shuffled_rdd.mapPartitions(partial(_unpack_rows, record_dtype))
            )

        try:
            return list(map(fit_ensemble, boosters)), len(edges)
        finally:
            shuffled_rdd.cleanShuffleDependencies(blocking=True)

    def _edges(
        self, examples: DataFrame, n_rows: int, n_samplers: int
    ) -> list[np.ndarray]:
        """Compute each feature's bin edges from about ``bins`` squared rows, as in MLlib. All rows are still binned."""
        fraction = min(max(self.bins**2, _MIN_ROWS_FOR_EDGES) / n_rows, 1)
        n_bins = min(self.bins, n_rows)
        sample = (
            self._sample(examples, fraction, n_samplers)
            if fraction < 1
            else examples.withColumn("count", lit(1))
        )

        def compute_feature_edges(group: pa.Table) -> pa.Table:
            group = group.sort_by("col")
            edges = _quantile_bin_edges(
                group["col"].to_numpy(),
                group["count"].to_numpy(),
                fraction * n_rows,
                n_bins,
            )
            return pa.table(
                {
                    "pos": group["pos"][:1],
                    "edges": pa.array([edges], pa.list_(pa.float64())),
                }
            )

        value_counts = (
            sample.select(posexplode("inputs"), "count")
            .groupBy("pos", "col")
            .agg(F.sum("count").alias("count"))
        )
        edges_df = value_counts.groupBy("pos").applyInArrow(
            compute_feature_edges, "pos int, edges array<double>"
        )
        return [np.array(edges) for _, edges in sorted(edges_df.collect())]

    def _sample(
        self, examples: DataFrame, fraction: float, n_samplers: int
    ) -> DataFrame:
        """Return the ``inputs`` that MLlib would sample from the hash-partitioned rows, each with its ``count``.

        Only the hashes are repartitioned. The JVM sampler is used because Python's selects different rows for the
        same seed.
        """
        spark = examples.sparkSession
        hashes = (
            examples.select("_hash")
            .repartition(n_samplers, "_hash")
            .sortWithinPartitions("_hash")
            ._jdf
        )
        seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            self.seed
        ).nextInt()
        sample_jdf = spark._jsparkSession.createDataFrame(
            hashes.rdd().sample(False, fraction, seed), hashes.schema()
        )
        counts = spark.createDataFrame(
            DataFrame(sample_jdf, spark).groupBy("_hash").count().toArrow()
        )
        hashes.rdd().cleanShuffleDependencies(True)
        matched_df = examples.join(broadcast(counts), "_hash")
        return matched_df.groupBy("_hash", "count").agg(F.min("inputs").alias("inputs"))

    def _boost_by_jobs(
        self, edges: Sequence[np.ndarray], blocks: RDD
    ) -> list[np.ndarray]:
        trees = []
        cached = []
        root_counts = None
        n_bins = max(map(len, edges)) + 1
        try:
            for iteration in range(self.n_trees):
                source, start = (
                    (cached[-1], iteration - 1)
                    if iteration % _TREES_PER_REPLAY
                    else (blocks, 0)
                )
                current = source.mapPartitions(
                    partial(
                        _update_predictions,
                        trees[start:],
                        self.weights[start:iteration],
                    )
                )
                cached.append(current.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                compute_histograms = partial(
                    _aggregate_task_histograms, current, n_bins, not iteration
                )
                tree, root_counts = self._grow(edges, compute_histograms, root_counts)
                trees.append(tree)
                if iteration:
                    cached.pop(0).unpersist()
        finally:
            for rdd in cached:
                rdd.unpersist()
        return trees

    def _boost_in_memory(
        self,
        edges: Sequence[np.ndarray],
        record: np.dtype,
        n_blocks: int,
        n_workers: int,
        rows: Iterable,
        all_gather: AllGather,
    ) -> list[np.ndarray]:
        """Run one worker's training loop over every ``n_workers``-th block.

        Blocks are aggregated separately, so the result does not depend on the task group size.
        """
        packed = defaultdict(bytearray)
        for block_id, records in rows:
            packed[block_id] += records
        block_ids = range(TaskContext.get().partitionId(), n_blocks, n_workers)
        states = [
            _BlockState(*_unpack(record, packed.pop(block_id, b"")))
            for block_id in block_ids
        ]
        trees = []
        root_counts = None
        n_bins = max(map(len, edges)) + 1

        def compute_histograms(*request) -> np.ndarray:
            gathered = all_gather(
                np.array(
                    [state.histograms(n_bins, not trees, *request) for state in states]
                )
            )
            return _sum_in_groups(
                [gathered[i % n_workers][i // n_workers] for i in range(n_blocks)]
            )

        for weight in self.weights:
            tree, root_counts = self._grow(edges, compute_histograms, root_counts)
            trees.append(tree)
            for state in states:
                state.add(tree, weight)
        return trees

    def _grow(
        self,
        edges: Sequence[np.ndarray],
        compute_histograms: Callable[..., np.ndarray],
        root_counts: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Grow one tree level by level, and return it with its root's bin counts for the next tree to reuse.

        ``compute_histograms`` takes the partial tree and the nodes to aggregate.
        """
        tree, nodes_to_aggregate, nodes_to_derive = np.zeros(1, NODE_DTYPE), [0], []
        for level in range(max(self.depth, 1)):
            histograms = dict(
                zip(nodes_to_aggregate, compute_histograms(tree, nodes_to_aggregate))
            )
            if not level:
                histograms[0][0] = root_counts = (
                    histograms[0][0] if root_counts is None else root_counts
                )
            for node, sibling, parent_histogram in nodes_to_derive:
                difference = parent_histogram - histograms[sibling]
                histograms[node] = difference * (difference[0] > 0)
            nodes_to_aggregate, nodes_to_derive = [], []
            for node, histogram in sorted(histograms.items()):
                left = histogram.cumsum(axis=2)
                right = left[:, :, -1:] - left
                if not level:
                    tree["sums"] = (left + right)[
                        :,
                        np.argmax([len(feature_edges) > 0 for feature_edges in edges]),
                        0,
                    ]
                gains = self._gains(tree["sums"][node], left, right)
                feature, last_bin = np.unravel_index(gains.argmax(), gains.shape)
                if (
                    level == self.depth
                    or gains.max() <= 0
                    or (level and not self._can_split(tree["sums"][node]))
                ):
                    continue
                children = np.zeros(2, NODE_DTYPE)
                children["sums"] = (
                    left[:, feature, last_bin],
                    right[:, feature, last_bin],
                )
                tree[node] = (
                    tree["sums"][node],
                    len(tree),
                    feature,
                    last_bin,
                    edges[feature][last_bin],
                    gains.max(),
                )
                smaller, larger = (
                    len(tree) + children["sums"][:, 0].argsort()
                ).tolist()
                tree = np.concatenate([tree, children])
                if tree["sums"][larger, 0] > _BLOCK_ROWS:
                    nodes_to_aggregate.append(smaller)
                    nodes_to_derive.append((larger, smaller, histogram))
                else:
                    nodes_to_aggregate += [
                        child
                        for child in (smaller, larger)
                        if self._can_split(tree["sums"][child])
                    ]
            if not nodes_to_aggregate:
                break
        return tree, root_counts

    def _can_split(self, sums: np.ndarray) -> bool:
        return (
            sums[0] >= 2 * self.min_leaf_rows
            and abs(variance(sums)) >= sys.float_info.epsilon
        )

    def _gains(
        self, parent: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the variance reduction of each candidate split, or -1 if either child would have too few rows."""
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                variance(parent)
                - left[0] / parent[0] * variance(left)
                - right[0] / parent[0] * variance(right)
            )
        return np.where(
            (np.minimum(left[0], right[0]) >= self.min_leaf_rows) & ~np.isnan(gains),
            gains,
            -1,
        )


def variance(sums: np.ndarray) -> np.ndarray:
    count, total, sum_of_squares = sums
    return (sum_of_squares - total * total / count) / count


def _quantile_bin_edges(
    values: np.ndarray, counts: np.ndarray, n_expected: float, n_bins: int
) -> np.ndarray:
    """Return edges for approximately equal-frequency bins, chosen from midpoints between sorted distinct values.

    As in MLlib, the count of zeros is inferred as the expected row count minus the count of nonzero values.
    """
    values, counts = values[values != 0], counts[values != 0].astype(float)
    if (
        n_zeros := n_expected - counts.sum()
    ) > 100 * sys.float_info.epsilon * counts.sum():
        index = values.searchsorted(0)
        values = np.insert(values, index, 0)
        counts = np.insert(counts, index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    cumulative_counts = counts.cumsum().tolist()
    stride = n_expected / n_bins
    edge_indices, target = [], stride
    for index, (current_count, next_count) in enumerate(
        zip(cumulative_counts, cumulative_counts[1:])
    ):
        if abs(current_count - target) < abs(next_count - target):
            edge_indices.append(index)
            target += stride
    return midpoints[edge_indices]


def _pack(
    edges: Sequence[np.ndarray], record: np.dtype, batches: Iterable
) -> Iterator[pa.RecordBatch]:
    """Bin each batch and serialize its rows into one packed array per destination task."""
    for hashes, features, labels, tasks in (
        batch.columns for batch in batches if len(batch)
    ):
        values = (
            features.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(edges))
        )
        records = np.empty(len(values), record)
        records["hash"], records["label"] = hashes.to_numpy(), labels.to_numpy(
            zero_copy_only=False
        )
        if not (np.isfinite(values).all() and np.isfinite(records["label"]).all()):
            raise ValueError("Inputs and labels must not be null, NaN or infinite.")
        for feature, feature_edges in enumerate(edges):
            records["bins"][:, feature] = feature_edges.searchsorted(values[:, feature])
        task_ids, counts = np.unique(tasks.to_numpy(), return_counts=True)
        chunks = np.split(
            records.take(tasks.to_numpy().argsort()), counts.cumsum()[:-1]
        )
        yield pa.record_batch(
            {"task": task_ids, "records": [chunk.tobytes() for chunk in chunks]}
        )


def _unpack_rows(record: np.dtype, rows: Iterable) -> list[_Block]:
    return [_unpack(record, b"".join(packed for _, packed in rows))]


def _unpack(record: np.dtype, packed: bytes) -> _Block:
    """Deserialize a block, sorting its rows by hash so that the summation order is deterministic."""
    records = np.frombuffer(packed, record)
    records = records.take(records["hash"].argsort())
    return records["bins"].T.copy(), records["label"].copy(), np.zeros(len(records))


class _BlockState:
    """A block and its row-to-leaf assignments in the current tree, so each split processes only its node's rows.

    The leaf reached by always taking the larger child stores a boolean mask. All other leaves store row indices.
    """

    def __init__(
        self, bins: np.ndarray, labels: np.ndarray, predictions: np.ndarray
    ) -> None:
        self.bins = bins
        self.labels = labels
        self.predictions = predictions
        self._rows = {0: np.ones(len(labels), bool)}

    def histograms(
        self, n_bins: int, is_first_tree: bool, tree: np.ndarray, nodes: list[int]
    ) -> np.ndarray:
        """Return the count, sum and sum of squares of the targets by node, feature and bin.

        Root counts are computed only for the first tree.
        """
        self._follow(tree)
        counts, sums = (
            np.zeros((len(nodes), len(self.bins), n_bins), dtype)
            for dtype in (np.int64, complex)
        )
        for i, node in enumerate(nodes):
            for bins, targets in self._residuals(node):
                targets *= 1 if is_first_tree else 2
                # Pack each target and its square into a complex number to accumulate both in one pass.
                moments = np.empty(len(targets), complex)
                moments.real, moments.imag = targets, targets * targets
                for feature, feature_bins in enumerate(bins):
                    bin_indices = feature_bins.astype(np.intp)
                    np.add.at(sums[i, feature], bin_indices, moments)
                    if is_first_tree or node:
                        counts[i, feature] += np.bincount(bin_indices, minlength=n_bins)
        return np.stack([counts, sums.real, sums.imag], axis=1)

    def add(self, tree: np.ndarray, weight: float) -> None:
        """Add a fitted tree's weighted output to the predictions, and reassign all rows to the root."""
        self._follow(tree)
        node_values = tree["sums"][:, 1] / tree["sums"][:, 0] * weight
        *indexed_leaves, masked_leaf = sorted(
            self._rows, key=lambda leaf: self._rows[leaf].dtype == bool
        )
        outputs = np.full(len(self.labels), node_values[masked_leaf])
        for leaf in indexed_leaves:
            outputs[self._rows[leaf]] = node_values[leaf]
        self.predictions += outputs
        self._rows = {0: np.ones(len(self.labels), bool)}

    def _follow(self, tree: np.ndarray) -> None:
        """Route the rows of newly split nodes to their children."""
        for node, (left, feature, last_bin) in enumerate(
            tree[["left", "slot", "last_bin"]].tolist()
        ):
            if not left or (rows := self._rows.pop(node, None)) is None:
                continue
            if rows.dtype == bool:
                right_mask = (self.bins[feature] > last_bin) & rows
                child_rows = [rows ^ right_mask, right_mask]
                smaller = tree["sums"][left : left + 2, 0].argmin()
                child_rows[smaller] = np.flatnonzero(child_rows[smaller])
            else:
                right_mask = self.bins[feature].take(rows, mode="wrap") > last_bin
                child_rows = [rows.compress(~right_mask), rows.compress(right_mask)]
            self._rows[left], self._rows[left + 1] = child_rows

    def _residuals(
        self, node: int
    ) -> Iterator[tuple[Iterable[np.ndarray], np.ndarray]]:
        """Yield batches of bins and residuals for a leaf's rows, in row order."""
        if not node:
            for rows in (
                slice(start, start + _BATCH_ROWS)
                for start in range(0, len(self.labels), _BATCH_ROWS)
            ):
                yield self.bins[:, rows], self.labels[rows] - self.predictions[rows]
            return
        row_indices = (
            np.flatnonzero(self._rows[node])
            if self._rows[node].dtype == bool
            else self._rows[node]
        )
        for rows in (
            row_indices[start : start + _BATCH_ROWS]
            for start in range(0, len(row_indices), _BATCH_ROWS)
        ):
            bins = (feature_bins.take(rows, mode="wrap") for feature_bins in self.bins)
            yield bins, self.labels.take(rows, mode="wrap") - self.predictions.take(
                rows, mode="wrap"
            )


def _update_predictions(
    trees: Sequence[np.ndarray], weights: Sequence[float], blocks: Iterable[_Block]
) -> Iterator[_Block]:
    """Yield each block with the weighted outputs of ``trees`` added to its predictions."""
    for bins, labels, predictions in blocks:
        state = _BlockState(bins, labels, predictions.copy())
        for tree, weight in zip(trees, weights):
            state.add(tree, weight)
        yield bins, labels, state.predictions


def _sum_in_groups(partials: Sequence[np.ndarray]) -> np.ndarray:
    """Sum partial histograms in the same order as `_aggregate_task_histograms`, so floating-point rounding matches."""
    while len(partials) > _HISTOGRAMS_PER_SUM:
        partials = [
            sum(partials[i : i + _HISTOGRAMS_PER_SUM])
            for i in range(0, len(partials), _HISTOGRAMS_PER_SUM)
        ]
    return sum(partials)


def _aggregate_task_histograms(blocks: RDD, *request) -> np.ndarray:
    """Sum the histograms of all tasks in task order, using tree aggregation on executors when there are many."""

    def sum_in_order(
        indexed_histograms: Iterable[tuple[int, np.ndarray]],
    ) -> np.ndarray:
        return sum(
            histogram
            for _, histogram in sorted(indexed_histograms, key=lambda pair: pair[0])
        )

    def compute_task_histograms(
        task_id: int, task_blocks: Iterable[_Block]
    ) -> list[tuple[int, np.ndarray]]:
        return [
            (task_id, _BlockState(*block).histograms(*request)) for block in task_blocks
        ]

    partials = blocks.mapPartitionsWithIndex(compute_task_histograms)
    n_partitions = blocks.getNumPartitions()
    while n_partitions > _HISTOGRAMS_PER_SUM:
        n_partitions = (n_partitions - 1) // _HISTOGRAMS_PER_SUM + 1
        partials = partials.groupBy(
            lambda pair: pair[0] // _HISTOGRAMS_PER_SUM, n_partitions
        ).mapValues(sum_in_order)
    return sum_in_order(partials.collect())
