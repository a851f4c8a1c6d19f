"""Division of documents into shards of nearly equal size, with equal texts kept together."""

from __future__ import annotations

from bisect import bisect_right
from typing import NamedTuple

from pyspark.sql import DataFrame, Window, functions as F

from storepulse.llm.storage import stored

#: A group with more than 1 / LARGE of a shard's fair share is placed by itself, so there are LARGE x shards of them at most.
LARGE = 64
#: Bits of a group's place. Where a cut may lie, the groups' sizes are looked at by MORE_BITS more of them each time.
PLACE_BITS, MORE_BITS = 62, 5
#: Rows of a shard are numbered in slices; there are enough slices that each has about this many rows at most.
SLICE_ROWS = 1_000_000


class Run(NamedTuple):
    """Groups that follow each other, with places from `first` up to `end`; `single` if they are one group."""

    size: int
    first: int
    end: int
    single: bool


class Line:
    """Runs of groups in order, to be cut into shards."""

    def __init__(self, runs: list[Run]) -> None:
        self.runs, self.begins = runs, [0]
        for run in runs:
            self.begins.append(self.begins[-1] + run.size)

    def ends(self, capacity: int, shards: int, whole: bool) -> list[int]:
        """Where each shard ends if it takes all that fits; unless `whole`, runs of several groups are cut anywhere."""
        found, at = [], 0
        for _ in range(shards):
            run = bisect_right(self.begins, at + capacity) - 1
            at = self.begins[run] if whole or run == len(self.runs) or self.runs[run].single else at + capacity
            found.append(at)
        return found

    def least_capacity(self, shards: int, whole: bool) -> int:
        """The smallest capacity with which the shards hold everything, by halving."""
        low, high = -(-self.begins[-1] // shards), self.begins[-1]
        while low < high:
            middle = (low + high) // 2
            if self.ends(middle, shards, whole)[-1] == self.begins[-1]:
                high = middle
            else:
                low = middle + 1
        return low

    def unclear(self, shards: int) -> set[Run]:
        """The runs inside which a cut may lie, once their groups are known one by one."""
        least, most = self.least_capacity(shards, whole=False), self.least_capacity(shards, whole=True)
        spans = list(zip(self.ends(least, shards, whole=True), self.ends(most, shards, whole=False), strict=True))[:-1]
        placed = zip(self.runs, self.begins, self.begins[1:], strict=False)
        return {run for run, begin, end in placed if not run.single and any(low < end and begin < high for low, high in spans)}


def _sizes(groups: DataFrame, bits: int) -> list[Run]:
    """The groups by place, as one run where the first `bits` of their places agree."""
    width = 1 << (PLACE_BITS - bits)
    runs = groups.groupBy(F.shiftright("place", PLACE_BITS - bits).alias("run")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    return [Run(int(r["size"]), r["run"] * width, (r["run"] + 1) * width, r["n"] == 1) for r in runs.orderBy("run").collect()]


def cut(groups: DataFrame, shards: int) -> tuple[dict[int, int], int, list[int]]:
    """The shard of each large group; the first shard with small groups, and the places at which each later one begins.

    The order of `groups` (place, size) is: large ones by falling size, then small ones by place.
    A group that fills a shard's fair share of what is left has a shard for itself. The others
    are cut, in their order, at the smallest capacity with which the remaining shards hold them.
    Only sums over ranges of places come to the driver; a range in which a cut may lie is split
    again until its groups are known, so the capacity is exact.
    """
    total = int(groups.agg(F.sum("size")).first()[0] or 0)
    limit = total // (shards * LARGE)
    rows = groups.where(F.col("size") > limit).orderBy(F.desc("size"), "place").collect()
    large = [Run(int(r["size"]), r["place"], r["place"] + 1, True) for r in rows]
    alone = 0
    while alone < min(len(large), shards - 1) and large[alone].size * (shards - alone) >= total:
        total -= large[alone].size
        alone += 1
    shard_of = {run.first: shard for shard, run in enumerate(large[:alone])}
    large, shards = large[alone:], shards - alone

    small = groups.where(F.col("size") <= limit)
    bits = min(PLACE_BITS, (LARGE * shards).bit_length() + 1)
    runs = _sizes(small, bits)
    while unclear := Line(large + runs).unclear(shards):
        bits = min(PLACE_BITS, bits + MORE_BITS)
        ranges: list[list[int]] = []
        for run in sorted(unclear, key=lambda run: run.first):
            if ranges and ranges[-1][1] == run.first:
                ranges[-1][1] = run.end
            else:
                ranges.append([run.first, run.end])
        inside = " or ".join(f"place between {first} and {end - 1}" for first, end in ranges)
        runs = sorted([run for run in runs if run not in unclear] + _sizes(small.where(inside), bits), key=lambda run: run.first)

    line = Line(large + runs)
    ends = line.ends(line.least_capacity(shards, whole=True), shards, whole=True)
    shard_of |= {run.first: alone + bisect_right(ends, begin) for run, begin in zip(large, line.begins, strict=False)}
    cuts: list[int] = []
    for run, begin in zip(runs, line.begins[len(large) :], strict=False):
        cuts += [run.first] * (bisect_right(ends, begin) - len(cuts))
    return shard_of, alone, cuts


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for each row of `docs`, with shards from 0 to `shards` - 1.

    `size` is the text's length in UTF-8 bytes plus 1. Equal texts get into one shard; a null
    text counts as an empty one. Under this rule and in the order that `cut` states, the largest
    shard is as small as it can be; a text whose copies exceed a fair share has its own.
    Some shards stay empty where there are fewer texts. `slot` numbers the rows of each shard
    from 0 without gaps. Rows with equal or null doc_id each count. No other columns are read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - PLACE_BITS).alias("place"),
    ))
    shard_of, first, cuts = cut(stored(rows.groupBy("place").agg(F.sum("size").alias("size"))), shards)
    shard = F.lit(first)
    for place in cuts:
        shard += (F.col("place") >= place).cast("int")
    large = docs.sparkSession.createDataFrame(list(shard_of.items()), "place long, own int")
    placed = rows.join(F.broadcast(large), "place", "left").withColumn("shard", F.coalesce("own", shard))

    slices = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // SLICE_ROWS)
    placed = placed.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices)))
    counts = placed.groupBy("shard", "slice").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id"))
    numbered = placed.withColumn("within", within).join(counts, ["shard", "slice"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot"))
