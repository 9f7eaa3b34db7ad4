"""Updatable Parquet tables that use atomic commits to stay readable if a write is interrupted."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import DateType, StructType

from quartercast.config import BUCKET_ROWS
from quartercast.operators.ordered import get_latest_per_key
from quartercast.sources.files import Folder, RemovableFolder
from quartercast.sources.tables import literal_table
from quartercast.workspace import materialize_with_metrics

# Extra shuffle partitions keep buckets from sharing a task. Spark coalesces empty ones and splits large ones.
_PARTITIONS_PER_BUCKET = 8
_RETAINED_VERSIONS = 3

# Maps each bucket ID to its runs as (folder name, row count) pairs, oldest first.
RunsByBucket = dict[str, list[tuple[str, int]]]


class StoredTable:
    """A merge-on-read table, updated by ``key`` and hash-bucketed by ``group_by``, a subset of the key columns.

    As in an LSM tree, an update appends its rows as a new *run* in each affected bucket, and readers resolve
    each key from its latest run. A new run is compacted with preceding runs up to twice its size, so a bucket has
    few runs and write amplification is logarithmic. The table is rebucketed when the average bucket size exceeds
    `BUCKET_ROWS`. Keys must not be null.

    An update becomes visible when its commit file is published; until then, readers see the previous version.
    Concurrent writers are not supported. A writer deletes the folders it created once none of the last three
    versions references them, and `superseded` lists those left behind by earlier jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        group_by: Sequence[str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.group_by = list(group_by or key)
        self._run_schema = StructType.fromDDL(
            f"{schema}, _version int, _is_marker boolean"
        )
        self._commits = Folder(spark, f"{self.path}/commits")
        self._known_commit = {
            "version": 0,
            "n_buckets": 1,
            "stacks": {},
            "batch_id": None,
        }
        self._own_folders: list[RemovableFolder] = []
        self._recently_needed: deque[set[str]] = deque(maxlen=_RETAINED_VERSIONS)

    def read(self) -> DataFrame:
        return self._rows(self._last_commit()["stacks"])

    def read_groups(self, groups: DataFrame) -> DataFrame:
        """Return the stored rows for ``groups``, scanning only the matching buckets."""
        buckets = groups.agg(collect_set(self._bucket())).first()[0]
        return self._rows(self._stacks(buckets)).join(
            groups, self.group_by, "left_semi"
        )

    def n_stored_rows(self) -> int:
        """Return the row count across all runs, including superseded rows, using only commit metadata."""
        return sum(
            size for runs in self._last_commit()["stacks"].values() for _, size in runs
        )

    def replace(
        self,
        rows: DataFrame,
        keys: DataFrame | None = None,
        batch_id: int | None = None,
        expected_rows: int = 0,
    ) -> DataFrame:
        """Overwrite the stored rows for each key in ``rows``, and delete any ``keys`` that are absent from ``rows``.

        The input is materialized and counted in one pass, and the affected keys are returned from that copy. A new
        table only needs the count to choose its number of buckets, so an ``expected_rows`` estimate skips this step.
        """
        commit = self._last_commit()
        updates = rows.to(self.schema).withColumn("_is_marker", lit(False))
        if keys is not None:
            tombstones = keys.select(*self.key, lit(True).alias("_is_marker"))
            updates = updates.unionByName(tombstones, allowMissingColumns=True)
        updates = updates.withColumn("_version", lit(commit["version"] + 1))
        if expected_rows and not commit["stacks"]:
            sizes = {0: expected_rows}
        else:
            updates, metrics = materialize_with_metrics(
                updates, sizes=_bucket_sizes(self._bucket(), commit["n_buckets"])
            )
            sizes = dict(metrics["sizes"])
        if sizes:
            self._add_runs(
                updates, sizes, commit["batch_id"] if batch_id is None else batch_id
            )
        return updates.select(*self.key)

    def update(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> DataFrame:
        """Overwrite the keys in ``changes`` with ``merge(matching stored rows, changes)``, and return those keys.

        If ``merge`` is not idempotent, pass a monotonically increasing ``batch_id`` so that batches that were
        already committed are skipped.
        """
        last_batch_id = self._last_commit()["batch_id"]
        if None in (batch_id, last_batch_id) or batch_id > last_batch_id:
            date_keys = [
                name for name in self.key if self.schema[name].dataType == DateType()
            ]
            min_dates = {
                f"first_{name}": F.min(col(name).cast("date")) for name in date_keys
            }
            changes, metrics = materialize_with_metrics(
                changes, buckets=collect_set(self._bucket()), **min_dates
            )
            existing = self._rows(self._stacks(metrics["buckets"]))
            # Rows dated before the earliest change cannot match, so filter them out before the joins shuffle them.
            for name in date_keys:
                existing = existing.filter(col(name) >= lit(metrics[f"first_{name}"]))
            self.replace(
                merge(existing.join(changes, self.key, "left_semi"), changes),
                batch_id=batch_id,
            )
        return changes.select(*self.key)

    def upsert(self, rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Upsert ``rows``, keeping the latest row per key by ``order_by`` across stored and incoming rows.

        Upserts are idempotent and order-independent. Returns the distinct keys of ``rows`` from a materialized
        copy, so using them does not recompute ``rows``.
        """

        def merge(existing: DataFrame, changes: DataFrame) -> DataFrame:
            return get_latest_per_key(existing.unionByName(changes), self.key, order_by)

        latest = get_latest_per_key(rows.to(self.schema), self.key, order_by)
        if self._last_commit()["stacks"]:
            return self.update(latest, merge)
        return self.replace(latest)

    def superseded(self) -> list[str]:
        """List folders the latest commit does not reference. Delete them only when no reader or writer is active."""
        referenced = _run_folders(self._last_commit()["stacks"])
        version_paths = Folder(self.spark, self.path).matching("version-*")
        return [
            path for path in version_paths if path.rpartition("/")[2] not in referenced
        ]

    def _add_runs(
        self, updates: DataFrame, sizes: dict[int, int], batch_id: int | None
    ) -> None:
        commit = self._last_commit()
        n_buckets, active, to_compact = commit["n_buckets"], dict(commit["stacks"]), {}
        n_rows = sum(sizes.values()) + self.n_stored_rows()
        if n_rows > n_buckets * BUCKET_ROWS.of(self.spark):
            n_buckets, active, to_compact = (
                math.ceil(2 * n_rows / BUCKET_ROWS.of(self.spark)),
                {},
                active,
            )
        for bucket, runs in self._stacks(sizes if active else ()).items():
            n_retained, size = len(runs), sizes[int(bucket)]
            while n_retained and runs[n_retained - 1][1] <= 2 * size:
                n_retained, size = n_retained - 1, size + runs[n_retained - 1][1]
            active[bucket], to_compact[bucket] = runs[:n_retained], runs[n_retained:]

        folder = RemovableFolder(
            self.spark, self.path, f"version-{commit['version'] + 1}"
        )
        self._own_folders.append(folder)
        # A deleted key needs its tombstone only while the bucket still has an older run.
        has_older_run = col("bucket").isin(
            [int(bucket) for bucket in to_compact if active.get(bucket)]
        )
        observation = Observation()
        (
            self._newest(to_compact)
            .join(updates, self.key, "left_anti")
            .unionByName(updates)
            .withColumn("bucket", self._bucket(n_buckets))
            .filter(~col("_is_marker") | has_older_run)
            .hint(
                "rebalance",
                _PARTITIONS_PER_BUCKET * (len(sizes) if active else n_buckets),
                "bucket",
            )
            .observe(
                observation, _bucket_sizes(col("bucket"), n_buckets).alias("sizes")
            )
            .sortWithinPartitions("bucket", xxhash64(*self.group_by))
            .write.parquet(folder.path, partitionBy="bucket")
        )
        for bucket, size in observation.get["sizes"]:
            active[str(bucket)] = [*active.get(str(bucket), ()), (folder.name, size)]
        self._commit(
            {
                "version": commit["version"] + 1,
                "n_buckets": n_buckets,
                "stacks": active,
                "batch_id": batch_id,
            }
        )

    def _commit(self, commit: dict) -> None:
        self._commits.publish_json(f"{commit['version']}.json", commit)
        self._recently_needed.append(_run_folders(commit["stacks"]))
        referenced = set().union(*self._recently_needed)
        for folder in [
            folder for folder in self._own_folders if folder.name not in referenced
        ]:
            folder.remove()
            self._own_folders.remove(folder)

    def _bucket(self, n_buckets: int | None = None) -> Column:
        keys = (col(name).cast(self.schema[name].dataType) for name in self.group_by)
        return pmod(
            xxhash64(*keys), lit(n_buckets or self._last_commit()["n_buckets"])
        ).cast("int")

    def _last_commit(self) -> dict:
        """Return the latest commit. Versions are contiguous, so an exponential search avoids listing them all."""
        version, stride = self._known_commit["version"], 1
        while stride:
            if self._commits.has(f"{version + stride}.json"):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._known_commit["version"]:
            self._known_commit = self._commits.read_json(f"{version}.json")
        return self._known_commit

    def _stacks(self, buckets: Iterable[int]) -> RunsByBucket:
        bucket_runs = self._last_commit()["stacks"]
        return {bucket: bucket_runs.get(bucket, []) for bucket in map(str, buckets)}

    def _rows(self, bucket_runs: RunsByBucket) -> DataFrame:
        return (
            self._newest(bucket_runs)
            .filter(~col("_is_marker"))
            .select(*self.schema.names)
        )

    def _newest(self, bucket_runs: RunsByBucket) -> DataFrame:
        """Return each key's rows from the latest run that contains it. Only the small delta runs are aggregated."""

        def get_run_paths(start: int) -> list[str]:
            return [
                f"{self.path}/{run}/bucket={bucket}"
                for bucket, runs in bucket_runs.items()
                for run, _ in runs[start:]
            ]

        df = _read_folders(self.spark, get_run_paths(0), self._run_schema)
        if not get_run_paths(1):
            return df
        deltas = _read_folders(self.spark, get_run_paths(1), self._run_schema)
        df = df.join(
            deltas.groupBy(*self.key).agg(F.max("_version").alias("_newest")),
            self.key,
            "left",
        )
        return df.filter("_newest IS NULL OR _version = _newest").drop("_newest")


class BatchLog:
    """An append-only table with one folder per batch. Appends are idempotent per batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._folder = Folder(spark, path)

    def has_batch(self, batch_id: int) -> bool:
        return self._folder.has(f"batch-{batch_id}/_SUCCESS")

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch unless it is already committed, and return the stored batch."""
        if not self.has_batch(batch_id):
            rows.to(self.schema).write.mode("overwrite").parquet(
                self._batch_path(batch_id)
            )
        return self.read_batch(batch_id)

    def read_batch(self, batch_id: int) -> DataFrame:
        return _read_folders(self.spark, [self._batch_path(batch_id)], self.schema)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        committed_paths = [
            marker.rpartition("/")[0]
            for marker in self._folder.matching("batch-*/_SUCCESS")
        ]
        return _read_folders(self.spark, committed_paths, self.schema)

    def _batch_path(self, batch_id: int) -> str:
        return f"{self._folder.path}/batch-{batch_id}"


def _bucket_sizes(bucket: Column, n_buckets: int) -> Column:
    """Compute (bucket, row count) pairs in a single aggregate, since observations do not support grouping.

    The counts are exact: ``approx_top_k`` only approximates when the distinct values exceed its tracking limit.
    """
    return call_function("approx_top_k", bucket, lit(n_buckets), lit(n_buckets))


def _run_folders(bucket_runs: RunsByBucket) -> set[str]:
    return {run for runs in bucket_runs.values() for run, _ in runs}


def _read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else literal_table(spark, [], schema)
    )
