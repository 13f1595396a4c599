"""Distributed proportionate-fair (Pfair) block scheduling (Baruah et al., 1996).

Block ``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and has its deadline
at ``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline,
with ties broken by lowest source index. After any number of slots, each source deviates from its
target share by less than one block.

Tasks run independently. All blocks due by a task's first slot have already been scheduled, and
each source has at most one extra block, in a slot left free by the due blocks. Free slots can be
derived from release times alone, with a lookback of at most ``1 / min(w)`` slots.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopsignals.llm.tasks import arrow_schema, ship_package, to_batch

# Number of slots per chunk in the lookback scan.
_SCAN_SLOTS = 1 << 16
_SCHEDULE_SCHEMA = "slot bigint, number bigint, block bigint"


class PfairSchedule:
    """A block schedule for sources identified by their index in ``weights``.

    Weights are not rounded. Floats are converted to exact fractions from their decimal strings.
    """

    def __init__(self, weights: Sequence[float | Fraction]) -> None:
        exact_weights = [Fraction(str(weight)) for weight in weights]
        scale = math.lcm(*(weight.denominator for weight in exact_weights))
        quotas = (int(weight * scale) for weight in exact_weights)
        self._quotas = {source: quota for source, quota in enumerate(quotas) if quota}
        self._whole = sum(self._quotas.values()) or 1

    def share(self, source: int) -> float:
        """Return the fraction of slots allocated to ``source``."""
        return self._quotas.get(source, 0) / self._whole

    def table(self, spark: SparkSession, slots: int, task_slots: int) -> DataFrame:
        """Return one row per ``slot`` with its source ``number`` and that source's ``block``."""
        schema = arrow_schema(_SCHEDULE_SCHEMA)
        slots = slots if self._quotas else 0

        def assign_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                assignments = self.turns(start, min(start + task_slots, slots))
                yield to_batch(dict(zip(schema.names, zip(*assignments))), schema)

        ship_package(spark)
        n_partitions = max(-(-slots // task_slots), 1)
        return spark.range(0, slots, task_slots, n_partitions).mapInArrow(
            assign_slots, _SCHEDULE_SCHEMA
        )

    def turns(self, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """Yield ``(slot, source, block)`` for each slot in ``[start, end)``."""
        next_block = {
            source: start * quota // self._whole
            for source, quota in self._quotas.items()
        }
        pending = sorted(
            (self._release(source, block), source)
            for source, block in next_block.items()
        )
        free_slots = self._free_slots(next_block, pending[0][0], start)
        released: list[tuple[int, int]] = []
        for slot in (*free_slots, *range(start, end)):
            while pending and pending[0][0] <= slot:
                _, source = heapq.heappop(pending)
                heapq.heappush(
                    released, (self._deadline(source, next_block[source]), source)
                )
            _, source = heapq.heappop(released)
            if slot >= start:
                yield slot, source, next_block[source]
            next_block[source] += 1
            heapq.heappush(pending, (self._release(source, next_block[source]), source))

    def _release(self, source: int, block: int) -> int:
        return block * self._whole // self._quotas[source]

    def _deadline(self, source: int, block: int) -> int:
        return -(-(block + 1) * self._whole // self._quotas[source])

    def _free_slots(
        self, due_counts: dict[int, int], first_slot: int, end_slot: int
    ) -> list[int]:
        """Return the slots in ``[first_slot, end_slot)`` not used by any source's due blocks."""
        free_slots: list[int] = []
        for start in range(first_slot, end_slot, _SCAN_SLOTS):
            stop = min(start + _SCAN_SLOTS, end_slot)
            slack = start
            arrivals = np.zeros(stop - start, np.int64)
            for source, quota in self._quotas.items():
                low, high = (
                    min(-(-t * quota // self._whole), due_counts[source])
                    for t in (start, stop)
                )
                slack -= low
                if low < high:
                    arrivals[self._releases_after(start, source, range(low, high))] += 1
            cumulative_free = np.maximum.accumulate(
                np.append(len(free_slots), slack + np.cumsum(1 - arrivals))
            )
            free_slots += (start + np.flatnonzero(np.diff(cumulative_free))).tolist()
        return free_slots

    def _releases_after(self, start: int, source: int, blocks: range) -> np.ndarray:
        """Return each block's release slot as an offset from ``start``."""
        quota = self._quotas[source]
        times = np.arange(len(blocks)) * (self._whole / quota)
        times += (blocks[0] * self._whole - start * quota) / quota
        offsets = times.astype(np.int64)
        # Recompute near-integer times exactly, since floating-point error could shift the slot.
        for index in np.flatnonzero(np.abs(times - times.round()) < 1e-6).tolist():
            offsets[index] = self._release(source, blocks[index]) - start
        return offsets
