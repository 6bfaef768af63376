"""Shards of near-equal size whose largest is as small as can be.

Rows of equal text form atomic groups, ordered by their smallest id. The smallest capacity at
which a greedy walk over the groups fills no more than the wanted number of shards is found by
binary search, and the groups are cut there. The walk needs only the places where a shard can
end. They are counted in buckets of the running total; a bucket is opened, in ever finer steps,
only where a cut may fall, so that what reaches the program stays small at every data size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm.running import running_totals
from opsframe.session import ensure_checkpoint_dir

BUCKETS = 1 << 18


class CutPoints:
    """The ordered ends of groups, known exactly where asked for and by bucket elsewhere.

    ``fetch(low, high, width)`` gives the first end, last end and number of ends of each filled
    bucket of ``width`` between ``low`` (excluded) and ``high``, as three rows of an array.
    """

    def __init__(self, total: int, fetch: Callable[[int, int, int], np.ndarray]):
        self.fetch = fetch
        self.spans = np.concatenate([[[0], [0], [1]], fetch(0, total, -(-total // BUCKETS))], axis=1)

    def last_upto(self, limit: int) -> int:
        """The last end at or before ``limit``."""
        while True:
            at = int(np.searchsorted(self.spans[0], limit, side="right")) - 1
            first, last, ends = self.spans[:, at].tolist()
            if last <= limit:
                return last
            if ends == 2:
                return first
            finer = self.fetch(first - 1, last, -(-(last - first + 1) // BUCKETS))
            self.spans = np.concatenate([self.spans[:, :at], finer, self.spans[:, at + 1 :]], axis=1)


def cut_places(cuts: CutPoints, total: int, largest: int, shards: int) -> list[int]:
    """Where each shard ends, for the smallest capacity that ``shards`` shards can keep to."""

    def walk(capacity: int) -> list[int]:
        ends = [0]
        while len(ends) <= shards and ends[-1] < total:
            ends.append(cuts.last_upto(ends[-1] + capacity))
        return ends[1:]

    low = max(largest, -(-total // shards))
    high = min(total, -(-total // shards) + largest)
    while low < high:
        middle = (low + high) // 2
        ends = walk(middle)
        low, high = (low, middle) if ends and ends[-1] == total else (middle + 1, high)
    return walk(low)


def assign_shards(docs: DataFrame, shards: int = 8, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``size`` (bytes of the text plus one),
    ``text_crc32``, ``shard`` from 0 and ``slot``, its place in the shard from 0.

    Equal texts share a shard, a null text counting as empty. Rows may share an id or lack one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(id).cast("long").alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.sha2(body.cast("binary"), 256).alias("group"),
    )
    groups = rows.groupBy("group").agg(F.min("doc_id").alias("first_id"), F.sum("size").alias("group_size"))
    placed = running_totals(groups, ["first_id", "group"], {"begin": F.col("group_size")}).checkpoint()
    total, largest = placed.agg(F.sum("group_size"), F.max("group_size")).first()

    def fetch(low: int, high: int, width: int) -> np.ndarray:
        end = F.col("begin") + F.col("group_size")
        inside = placed.where((end > low) & (end <= high)).select(end.alias("end"))
        bucket = F.floor((F.col("end") - low - 1) / width)
        found = inside.groupBy(bucket).agg(F.min("end").alias("first"), F.max("end").alias("last"), F.count("end").alias("ends")).toArrow()
        spans = np.array([found[name].to_numpy() for name in ("first", "last", "ends")])
        return spans[:, np.argsort(spans[0])]

    ends = cut_places(CutPoints(total, fetch), total, largest, shards) if total else []
    number = F.lit(0)
    for end in ends[:-1]:
        number = number + (F.col("begin") >= end).cast("int")
    sharded = rows.join(placed.select("group", "begin", number.alias("shard")), "group")
    # Rows that share id and text are told apart by a number that only matters within the group.
    numbered = running_totals(sharded.withColumn("copy", F.monotonically_increasing_id()), ["begin", "doc_id", "copy"], {"place": F.lit(1)})
    numbered = numbered.checkpoint()
    starts = numbered.groupBy("shard").agg(F.min("place").alias("shard_start"))
    slot = (F.col("place") - F.col("shard_start")).alias("slot")
    return numbered.join(F.broadcast(starts), "shard").select("doc_id", "size", "text_crc32", "shard", slot)
