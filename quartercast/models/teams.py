"""Groups of barrier-stage tasks that keep their partitions in memory and exchange small results over many steps.

Spark's built-in ``allGather`` takes a second per call, so results are exchanged through the shared folder instead.
"""

from __future__ import annotations

import itertools
import math
import os
import sys
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, BarrierTaskContext, cloudpickle
from pyspark.sql import SparkSession

from quartercast.config import MAX_RESIDENT_BYTES
from quartercast.sources.files import Folder, RemovableFolder
from quartercast.workspace import shared_folder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes one task's array, waits for the other tasks, and returns all arrays in task order.
AllGather = Callable[[np.ndarray], list[np.ndarray]]

# Every task reads every other task's results, so communication would outweigh computation in a larger group.
_MAX_MEMBERS = 128
_POLL_SECONDS = 0.001


@dataclass(frozen=True)
class TaskGroupRunner:
    """Sizes and runs barrier task groups on a session's executors."""

    spark: SparkSession

    def size(self, n_parts: int, n_bytes: int) -> int:
        """Return the fewest tasks that process ``n_parts`` partitions in as few rounds as the largest group.

        A single partition always gets one task. Otherwise, return 0 if no group can run or the data exceeds
        the group's memory limit.
        """
        if n_parts == 1:
            return 1
        max_tasks = self._largest()
        n_tasks = max_tasks and math.ceil(n_parts / math.ceil(n_parts / max_tasks))
        return n_tasks if n_bytes <= n_tasks * MAX_RESIDENT_BYTES.of(self.spark) else 0

    def run(self, rdd: RDD, task_fn: Callable[[Iterable, AllGather], list]) -> list:
        """Run ``task_fn`` on all partitions concurrently and return the first partition's result.

        Every task must make the same number of all-gather calls.
        """
        if rdd.getNumPartitions() == 1:
            return rdd.mapPartitions(
                lambda partition: task_fn(partition, lambda array: [array])
            ).collect()
        temp_dir = RemovableFolder(self.spark, shared_folder(self.spark), "team")
        path = temp_dir.mounted_path()

        def run_task(partition_id: int, partition: Iterable) -> list:
            result = task_fn(partition, _join_task_group(path))
            return [] if partition_id else [result]

        try:
            # Spark retries a failed barrier stage only if a shuffle follows it.
            return (
                rdd.barrier()
                .mapPartitionsWithIndex(run_task)
                .repartition(1)
                .collect()[0]
            )
        finally:
            temp_dir.remove()

    def _largest(self) -> int:
        """Return the maximum group size, or 0 if dynamic allocation is enabled or the shared folder is not mounted."""
        context = self.spark.sparkContext._jsc.sc()
        uses_dynamic_allocation = context.getConf().getBoolean(
            "spark.dynamicAllocation.enabled", False
        )
        if (
            uses_dynamic_allocation
            or not Folder(self.spark, shared_folder(self.spark)).mounted_path()
        ):
            return 0
        n_slots = context.maxNumConcurrentTasks(
            context.resourceProfileManager().defaultResourceProfile()
        )
        return min(n_slots, _MAX_MEMBERS)


def _join_task_group(folder: str) -> AllGather:
    """Register this task with its group and return its all-gather function.

    Tasks get new IDs on each stage attempt, so files from a failed attempt are never read.
    """
    os.makedirs(folder, exist_ok=True)
    task_id = uuid.uuid4().hex
    step_counter = itertools.count()
    member_ids = BarrierTaskContext.get().allGather(task_id)

    def all_gather(local_array: np.ndarray) -> list[np.ndarray]:
        step = next(step_counter)
        np.save(f"{folder}/{task_id}.npy", local_array)
        os.rename(f"{folder}/{task_id}.npy", f"{folder}/{task_id}-{step}")
        files = [f"{member_id}-{step}" for member_id in member_ids]
        # Poll the directory listing: network filesystems cache failed file lookups but revalidate listings.
        while not set(files).issubset(os.listdir(folder)):
            time.sleep(_POLL_SECONDS)
        if step:
            os.remove(f"{folder}/{task_id}-{step - 1}")
        return [np.load(f"{folder}/{file}") for file in files]

    return all_gather
