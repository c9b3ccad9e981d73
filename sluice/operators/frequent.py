"""Frequent items and frequent pairs in bounded memory.

``top_items`` keeps a summary of fixed size per group, however many distinct items there are.
``frequent_pairs`` counts pairs in a table of fixed size first, so that only pairs which can be
frequent ever leave the task that sees them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Counters of the pair table; its bitmap takes 2 MB.
TABLE = 1 << 24
#: Parts in which the summaries of one group are merged before they meet.
PARTS = 32


class Summary:
    """Counts of one group's most frequent items, each too low by at most ``error``.

    Whenever more than twice ``size`` items are held, all but the ``size`` largest go and the rest lose the
    largest count that went.  Every such step takes that count from more than ``size`` items, so ``error``
    stays below the number of all occurrences divided by ``size``.  Merging two summaries adds both.
    """

    def __init__(self, size: int):
        self.size, self.error = size, 0
        self.counts: Counter[str] = Counter()

    def add(self, counts: dict[str, int], error: int = 0) -> None:
        self.counts.update(counts)
        self.error += error
        if len(self.counts) > 2 * self.size:
            self.shrink()

    def shrink(self) -> None:
        if len(self.counts) > self.size:
            ranked = sorted(self.counts.items(), key=lambda item: (-item[1], item[0]))
            lost = ranked[self.size][1]
            self.counts = Counter({item: n - lost for item, n in ranked[: self.size]})
            self.error += lost


def _merged(rows: DataFrame, group: str, item: str, size: int) -> DataFrame:
    """One summary per group and partition: items with counts, and the error in the row whose item is NULL."""
    kind = dict(rows.dtypes)

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict = defaultdict(lambda: Summary(size))
        for frame in frames:
            for key, own in frame.groupby(group, dropna=False, sort=False):
                named = own[own[item].notna()]
                held[None if pd.isna(key) else key].add(named.groupby(item, sort=False)["n"].sum().to_dict(), int(own["n"][own[item].isna()].sum()))
        for key, summary in held.items():
            summary.shrink()
            items = [None, *summary.counts]
            yield pd.DataFrame({group: pd.Series([key] * len(items), dtype=object), item: pd.Series(items, dtype=object), "n": [summary.error, *summary.counts.values()]})

    return rows.mapInPandas(merge, f"`{group}` {kind[group]}, `{item}` {kind[item]}, n long")


def top_items(rows: DataFrame, group: str, item: str, k: int = 10, size: int = 2000) -> DataFrame:
    """The ``k`` most frequent items of each group: ``group``, ``rank``, ``item`` and ``estimate``.

    An estimate is never below the exact count, and above it by less than the group's occurrences
    divided by ``size``.  Every item whose count exceeds the k-th largest by more than that is returned.
    Groups with fewer than ``k`` items return them all; NULL items are not counted.
    """
    rows = rows.where(F.col(item).isNotNull()).select(group, item, F.lit(1).cast("long").alias("n"))
    parts = _merged(rows, group, item, size).withColumn("_part", F.spark_partition_id() % PARTS)
    parts = _merged(parts.repartition(F.col(group), F.col("_part")).drop("_part"), group, item, size)
    whole = _merged(parts.repartition(group), group, item, size)
    error = F.max(F.when(F.col(item).isNull(), F.col("n"))).over(Window.partitionBy(group))
    found = whole.withColumn("estimate", F.col("n") + error).where(F.col(item).isNotNull())
    rank = F.row_number().over(Window.partitionBy(group).orderBy(F.desc("estimate"), item))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(group, "rank", item, "estimate")


def _pair_slots(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each item of a basket but the last: its place, and the slots of its pairs with the later ones."""
    for at in range(len(codes) - 1):
        mixed = (codes[at] * np.uint64(0x9E3779B97F4A7C15) + codes[at + 1 :]) * np.uint64(0xBF58476D1CE4E5B9)
        yield at, (mixed >> np.uint64(40)).astype(np.int64)


def frequent_pairs(rows: DataFrame, basket: str, item: str, least: int = 2) -> DataFrame:
    """Pairs of different items that ``least`` or more baskets hold together: ``first`` < ``second`` and ``baskets``.

    Repeated rows count once, and rows with a NULL basket or item not at all.  Items of fewer than ``least``
    baskets are dropped first.  A pair is then counted in one of 2^24 slots, within the task that holds its
    basket; only pairs of slots that reach ``least`` over all tasks are written out and counted exactly.
    """
    rows = rows.where(F.col(basket).isNotNull() & F.col(item).isNotNull()).select(F.col(basket).alias("basket"), F.col(item).alias("item")).distinct()
    common = rows.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("item")
    baskets = rows.join(common, "item").groupBy("basket").agg(F.array_sort(F.collect_list("item")).alias("items")).where(F.size("items") > 1)
    baskets = baskets.select("items", F.transform("items", lambda i: F.xxhash64(i)).alias("codes")).checkpoint()

    def slots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(TABLE, np.int32)
        for frame in frames:
            for codes in frame["codes"]:
                for _, found in _pair_slots(np.asarray(codes, np.int64).view(np.uint64)):
                    np.add.at(table, found, 1)
        met = np.flatnonzero(table)
        yield pd.DataFrame({"slot": met, "n": table[met]})

    full = baskets.select("codes").mapInPandas(slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.col("slot") + 1
    bits = full.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bitmap = np.zeros(TABLE >> 3, np.uint8)
    for part in bits.toLocalIterator():
        bitmap[(part.part - 1) * 4096 :][:4096] = np.frombuffer(part.bits, np.uint8)
    reached = rows.sparkSession.sparkContext.broadcast(np.unpackbits(bitmap, bitorder="little").view(bool))

    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for items, codes in zip(frame["items"], frame["codes"]):
                for at, found in _pair_slots(np.asarray(codes, np.int64).view(np.uint64)):
                    later = np.asarray(items, dtype=object)[at + 1 :][reached.value[found]]
                    if len(later):
                        yield pd.DataFrame({"first": items[at], "second": later})

    kind = dict(rows.dtypes)["item"]
    found = baskets.mapInPandas(pairs, f"first {kind}, second {kind}")
    return found.groupBy("first", "second").agg(F.count("*").alias("baskets")).where(F.col("baskets") >= least)
