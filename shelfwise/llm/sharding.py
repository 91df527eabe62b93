"""Shards of nearly equal size in which equal texts stay together.

The minimax contiguous partition: over an ordered list of atomic groups, a
binary search finds the smallest shard capacity for which filling shards one
after the other works out, and the shards are cut under that capacity."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.config import checkpointed
from shelfwise.llm.positions import numbered

# Atomic groups are ranges of text hashes; their number, and with it the plan
# made on the driver, does not grow with the corpus.
GROUPS = 1 << 16
OVERHEAD_BYTES = 8


def smallest_capacity(sizes: Sequence[int], shards: int) -> int:
    """The smallest capacity under which ``sizes``, in order, fit ``shards`` runs."""
    ends = list(accumulate(sizes))

    def fits(capacity: int) -> bool:
        filled = 0
        for _ in range(shards):
            upto = bisect_right(ends, filled + capacity)
            if upto == len(ends):
                return True
            filled = ends[upto - 1] if upto else 0
        return False

    low, high = max(sizes, default=0), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def contiguous_shards(sizes: Sequence[int], shards: int) -> list[int]:
    """The shard of each group, in order, with no shard above the smallest
    feasible capacity.  Under it, each cut is placed as near as possible to an
    even share of what is left, so that the last shards are not left short."""
    capacity = smallest_capacity(sizes, shards)
    ends = [0, *accumulate(sizes)]
    # earliest[s]: from this group on, the rest fits the last s shards
    earliest = [len(sizes)]
    for _ in range(shards):
        start = earliest[-1]
        while start and ends[earliest[-1]] - ends[start - 1] <= capacity:
            start -= 1
        earliest.append(start)
    out, begin = [], 0
    for shard in range(shards):
        left = shards - shard
        aim = ends[begin] + (ends[-1] - ends[begin]) / left
        end = max(begin, earliest[left - 1])
        while end < len(sizes) and ends[end + 1] - ends[begin] <= capacity and abs(ends[end + 1] - aim) <= abs(ends[end] - aim):
            end += 1
        end = len(sizes) if left == 1 else end
        out += [shard] * (end - begin)
        begin = end
    return out


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, size, text_crc32, shard and slot.

    ``size`` is the UTF-8 length of the text plus ``OVERHEAD_BYTES`` (a null
    text has no bytes and the checksum of an empty one).  Equal texts share a
    shard.  ``slot`` numbers the rows of a shard from 0 without gaps.  Groups
    larger than half a shard come first in the order, so that the others can be
    cut evenly after them.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = checkpointed(docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + F.lit(OVERHEAD_BYTES)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("_group")))
    groups = rows.groupBy("_group").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    half = sum(g["size"] for g in groups) / shards / 2
    groups.sort(key=lambda g: (-g["size"] if g["size"] > half else 0, g["_group"]))
    shard_of = contiguous_shards([g["size"] for g in groups], shards)
    plan = docs.sparkSession.createDataFrame(
        [(g["_group"], s) for g, s in zip(groups, shard_of)], "_group int, shard int")
    placed = rows.join(F.broadcast(plan), "_group").drop("_group")
    return (numbered(placed, ["shard"], ["doc_id", "text_crc32"], sum(g["n"] for g in groups), "slot")
            .select("doc_id", "size", "text_crc32", "shard", "slot"))
