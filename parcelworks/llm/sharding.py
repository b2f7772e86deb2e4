"""Shards of nearly equal size from whole groups of rows, by minimax contiguous partition.

Groups lie in the order of a hash. The smallest shard capacity for which
consecutive groups fit into the shards is found by binary search; a capacity is
checked by filling one shard after the other. The search runs on group
boundaries that Spark summarises for it: a few thousand at first, then all that
matter near the cuts, so neither the groups nor their sizes reach the driver.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.sources.tables import materialize

#: Boundaries asked for at a time.
PARTS = 16_384
RANGE_BITS = 12
ROWS_PER_NUMBERING = 100_000


@dataclass
class Boundaries:
    """Some of the places where groups end, in order, and between which of them others may lie."""

    total: int
    known: list[int] = field(default_factory=list)
    hidden: set[int] = field(default_factory=set)

    def __post_init__(self) -> None:
        self.known, self.hidden = [0, self.total], {0}

    def reach(self, start: int, capacity: int, shards: int, hopeful: bool = False) -> list[int]:
        """Where each shard ends if filled as far as known boundaries allow; ``hopeful`` supposes that hidden ones fit exactly."""
        path = []
        for _ in range(shards):
            below = self.known[bisect_right(self.known, start + capacity) - 1]
            start = min(start + capacity, self.total) if hopeful and below in self.hidden else below
            path.append(start)
        return path

    def least_capacity(self, shards: int, hopeful: bool) -> int:
        low, high = -(-self.total // shards), self.total
        while low < high:
            middle = (low + high) // 2
            if self.reach(0, middle, shards, hopeful)[-1] >= self.total:
                high = middle
            else:
                low = middle + 1
        return low

    def unclear(self, shards: int, low: int, high: int) -> list[tuple[int, int]]:
        """Ranges with hidden boundaries in which a shard may end at capacities from ``low`` to ``high``."""
        ranges: list[tuple[int, int]] = []
        for a, b in sorted(zip(self.reach(0, low, shards), self.reach(0, high, shards, True), strict=True)):
            first, last = bisect_right(self.known, a) - 1, max(bisect_left(self.known, b), bisect_right(self.known, a))
            spans = [(x, y) for x, y in zip(self.known[first:last], self.known[first + 1 : last + 1], strict=False) if x in self.hidden]
            if spans and ranges and spans[0][0] < ranges[-1][1]:
                ranges[-1] = (ranges[-1][0], max(ranges[-1][1], spans[-1][1]))
            elif spans:
                ranges.append((spans[0][0], spans[-1][1]))
        return ranges

    def learn(self, low: int, high: int, parts: list[tuple[int, int, int]]) -> None:
        """Takes in the first and last boundary and the number of boundaries of each part of (``low``, ``high``]."""
        keep = [x for x in self.known if x <= low or x >= high]
        self.hidden = {x for x in self.hidden if x < low or x >= high} | {a for a, b, n in parts if n > 2}
        self.known = sorted({*keep, *(x for a, b, _ in parts for x in (a, b))})


def summarise(ends: DataFrame, ranges: list[tuple[int, int]]) -> dict[int, list[tuple[int, int, int]]]:
    """For each range, the first and last group end and the number of ends in each of its equal parts."""
    which, part = F.lit(None).cast("int"), F.lit(None).cast("long")
    for i, (low, high) in enumerate(ranges):
        width = max(1, -(-(high - low) * len(ranges) // PARTS))
        here = (F.col("upto") > low) & (F.col("upto") <= high)
        which = F.when(here, F.lit(i)).otherwise(which)
        part = F.when(here, F.floor((F.col("upto") - low - 1) / F.lit(width))).otherwise(part)
    found = ends.select("upto", which.alias("range"), part.alias("part")).filter("range IS NOT NULL")
    rows = found.groupBy("range", "part").agg(F.min("upto"), F.max("upto"), F.count("*")).collect()
    out: dict[int, list] = {i: [] for i in range(len(ranges))}
    for i, _, first, last, count in sorted(rows):
        out[i].append((first, last, count))
    return out


def cut_points(ends: DataFrame, total: int, shards: int) -> list[int]:
    """Where shards end: no shard exceeds the least possible capacity, and sizes are otherwise as even as known boundaries allow."""
    at = Boundaries(total)
    while (low := at.least_capacity(shards, True)) < (high := at.least_capacity(shards, False)):
        ranges = at.unclear(shards, low, high)
        for i, parts in summarise(ends, ranges).items():
            at.learn(*ranges[i], parts)
    cuts, start = [], 0
    for left in range(shards - 1, 0, -1):
        even = start + (total - start) / (left + 1)
        i = bisect_left(at.known, even)
        near = [x for x in at.known[max(0, i - 1) : i + 1] if start < x <= start + high and at.reach(x, high, left)[-1] >= total]
        start = min(near, key=lambda x: abs(x - even)) if near else at.reach(start, high, 1)[0]
        cuts.append(start)
    return cuts


def assign_shards(rows: DataFrame, shards: int, size: Column, group: Column, id_column: str) -> DataFrame:
    """``rows`` (all columns kept) with ``shard`` and ``slot``.

    Rows that are equal in ``group`` share a shard. ``size`` is positive. Slots
    number the rows of a shard from 0 without gaps. A group larger than an even
    share sets the capacity, and the other shards divide what is left. Without
    rows the result is empty; with fewer groups than shards some stay empty.
    A column of ``rows`` already named ``shard`` or ``slot`` is replaced.
    """
    kept = rows.drop("shard", "slot")
    rows = materialize(kept.select(F.struct("*").alias("row"), size.cast("long").alias("size"), F.xxhash64(group).alias("place"), F.xxhash64(id_column).alias("spread")))

    groups = rows.groupBy("place").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    groups = materialize(groups.withColumn("range", F.shiftright("place", 64 - RANGE_BITS)))
    before, total, count = [], 0, 0
    for at, sized, n in sorted(groups.groupBy("range").agg(F.sum("size"), F.sum("n")).collect()):
        before.append((at, total))
        total, count = total + sized, count + n
    # One row for each of the 4096 ranges of the hash.
    offsets = rows.sparkSession.createDataFrame(before, "range long, before long")
    running = F.sum("size").over(Window.partitionBy("range").orderBy("place"))
    ends = groups.withColumn("upto", running).join(F.broadcast(offsets), "range").select("place", (F.col("upto") + F.col("before")).alias("upto"))
    ends = materialize(ends)

    cuts = cut_points(ends, total, shards) if total else []
    places = dict(ends.filter(F.col("upto").isin(cuts)).select("upto", "place").collect()) if cuts else {}
    shard = sum((F.when(F.col("place") > places[x], 1).otherwise(0) for x in cuts if x < total), F.lit(0))

    # A shard is numbered in parts of bounded size, each from where the one before it ends.
    parts = count // (shards * ROWS_PER_NUMBERING) + 8
    rows = rows.withColumn("shard", shard.cast("int")).withColumn("part", F.pmod("spread", F.lit(parts)))
    sizes = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    ahead = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = rows.withColumn("nth", F.row_number().over(Window.partitionBy("shard", "part").orderBy("spread")))
    numbered = numbered.join(sizes.select("shard", "part", ahead.alias("ahead")), ["shard", "part"])
    return numbered.select("row.*", "shard", (F.col("nth") - 1 + F.col("ahead")).cast("long").alias("slot"))
