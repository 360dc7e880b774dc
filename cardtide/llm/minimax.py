"""Split an ordered sequence of indivisible groups into contiguous partitions, minimizing the largest partition.

A capacity is feasible if greedily filling each partition covers all groups, and binary search finds the smallest
such capacity. The greedy pass only needs the group boundaries near its split points, so the cumulative sizes stay
in a table and the search iteratively refines the ranges it visits, collecting a bounded number of offsets per scan.
"""

from bisect import bisect_right
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardtide.operators.relational import with_range_buckets
from cardtide.session import get_shuffle_partitions
from cardtide.sources.workspace import stage

CELLS_PER_SCAN = 4096

_GAPS_PER_SCAN = 96


class Partition(NamedTuple):
    capacity: int
    # The minimum key of each partition after the first. Any remaining partitions are empty.
    first_keys: list


class _GroupBoundaries:
    """Driver-side cache of the group offsets fetched so far. Boundaries in the gaps between them are unknown."""

    def __init__(
        self, offsets_df: DataFrame, total_size: int, cells_per_scan: int
    ) -> None:
        self.total = total_size
        self._ledger = offsets_df
        self._cells = cells_per_scan
        self._end_of = {0: 0, total_size: total_size}
        self._starts = sorted(self._end_of)
        # Unresolved gaps visited by the current pass, each identified by the index of the preceding group.
        self.doubts: list[int] = []

    def around(self, offset: int, hopeful: bool = True) -> tuple[int, int]:
        """Return the nearest boundaries at or before and at or after ``offset``.

        If ``offset`` is in a gap, record the gap as unresolved; ``hopeful`` then assumes a boundary at ``offset``.
        """
        offset = min(max(offset, 0), self.total)
        index = bisect_right(self._starts, offset) - 1
        start = self._starts[index]
        end = self._end_of[self._starts[index]]
        if offset in (start, end):
            return offset, offset
        if offset < end:
            return start, end
        self.doubts.append(index)
        return (offset, offset) if hopeful else self._gap(index)

    def look_closer(self) -> None:
        """Split the unresolved gaps and their neighbors into cells, and fetch each cell's first and last group."""
        gap_indices = [index + step for step in (0, -1, 1) for index in self.doubts]
        gaps = [
            self._gap(index)
            for index in dict.fromkeys(gap_indices)
            if 0 <= index < len(self._starts) - 1
        ]
        gaps = [(low, high) for low, high in gaps if low < high][:_GAPS_PER_SCAN]
        cell_width = sum(high - low for low, high in gaps) // self._cells + 1
        gap_groups_df = self._ledger.filter(
            " OR ".join(f"start >= {low} AND start < {high}" for low, high in gaps)
        )
        grouped_by_cell = gap_groups_df.groupBy(F.expr(f"start div {cell_width}"))
        cell_bounds_df = grouped_by_cell.agg(
            F.min("start"), F.min("end"), F.max("start"), F.max("end")
        )
        for _, first_start, first_end, last_start, last_end in cell_bounds_df.collect():
            self._end_of |= {first_start: first_end, last_start: last_end}
        self._starts = sorted(self._end_of)

    def _gap(self, index: int) -> tuple[int, int]:
        return self._end_of[self._starts[index]], self._starts[index + 1]


def _ledger(groups_df: DataFrame) -> DataFrame:
    """Compute each group's ``start`` and ``end`` offsets in ``key`` order with a prefix sum over even range buckets."""
    bucketed_df = stage(with_range_buckets(groups_df, ["key"]))
    totals_df = bucketed_df.groupBy("slice").agg(F.sum("size").alias("total"))
    bucket_offsets_df = totals_df.select(
        "slice",
        (F.sum("total").over(Window.orderBy("slice")) - F.col("total")).alias("shift"),
    )
    window = (
        Window.partitionBy("slice")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_df = bucketed_df.repartitionById(
        get_shuffle_partitions(groups_df.sparkSession), "slice"
    ).withColumn("within", F.sum("size").over(window))
    end = F.col("shift") + F.col("within")
    # Safe to broadcast: there is at most one bucket offset per shuffle partition.
    joined_df = cumulative_df.join(F.broadcast(bucket_offsets_df), "slice")
    return stage(
        joined_df.select("key", (end - F.col("size")).alias("start"), end.alias("end"))
    )


def _reaches_end(
    boundaries: _GroupBoundaries, capacity: int, num_partitions: int, hopeful: bool
) -> bool:
    offset = 0
    for _ in range(num_partitions):
        offset = boundaries.around(offset + capacity, hopeful)[0]
    return offset == boundaries.total


def _is_feasible(
    boundaries: _GroupBoundaries, capacity: int, num_partitions: int
) -> bool:
    """Check whether all groups fit into ``num_partitions`` partitions of the given ``capacity``.

    Return True if the known boundaries suffice, and False if the groups would not fit even with a boundary at
    every offset in the gaps. Otherwise, fetch more boundaries and retry.
    """
    while True:
        boundaries.doubts.clear()
        if not _reaches_end(boundaries, capacity, num_partitions, hopeful=True):
            return False
        if _reaches_end(boundaries, capacity, num_partitions, hopeful=False):
            return True
        boundaries.look_closer()


def _choose_split_points(
    boundaries: _GroupBoundaries, capacity: int, num_partitions: int
) -> list[int]:
    """Choose split offsets within ``capacity``, balancing sizes where possible to avoid empty trailing partitions."""
    min_splits = [boundaries.total]
    for _ in range(num_partitions - 1):
        min_splits.append(boundaries.around(min_splits[-1] - capacity)[1])
    splits = [0]
    for remaining in range(num_partitions, 1, -1):
        target = splits[-1] + (boundaries.total - splits[-1]) // remaining
        before, after = boundaries.around(target)
        nearest = before if target - before <= after - target else after
        next_boundary = boundaries.around(splits[-1] + 1)[1]
        max_split = boundaries.around(splits[-1] + capacity)[0]
        splits.append(
            min(max(nearest, next_boundary, min_splits[remaining - 1]), max_split)
        )
    return splits[1:]


def minimax_partition(
    groups_df: DataFrame, num_partitions: int, cells_per_scan: int = CELLS_PER_SCAN
) -> Partition:
    """Compute the exact minimax split of ``groups_df`` into ``num_partitions`` partitions in key order.

    Each group must have a unique ``key`` and a positive ``size``. ``cells_per_scan`` is the approximate number of
    rows collected per table scan; it does not affect the result.
    """
    offsets_df = _ledger(groups_df)
    total_size, max_group_size = offsets_df.agg(
        F.max("end"), F.max(F.col("end") - F.col("start"))
    ).first()
    if total_size is None:
        return Partition(0, [])

    boundaries = _GroupBoundaries(offsets_df, total_size, cells_per_scan)
    target_size = -(-total_size // num_partitions)
    low = max(target_size, max_group_size)
    high = target_size + max_group_size
    while low < high:
        mid = (low + high) // 2
        low, high = (
            (low, mid)
            if _is_feasible(boundaries, mid, num_partitions)
            else (mid + 1, high)
        )

    while True:
        boundaries.doubts.clear()
        splits = _choose_split_points(boundaries, low, num_partitions)
        if not boundaries.doubts:
            break
        boundaries.look_closer()
    key_by_offset = dict(
        offsets_df.filter(F.col("start").isin(splits)).select("start", "key").collect()
    )
    return Partition(
        low, [key_by_offset[offset] for offset in splits if offset < total_size]
    )
