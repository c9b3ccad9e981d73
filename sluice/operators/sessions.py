"""Gap-based sessions per key without putting a key's rows in one task.

A session is a maximal run of a key's events in time order in which each
event is less than ``gap`` seconds after the previous one.  The obvious plan,
``lag`` over ``Window.partitionBy(key).orderBy(ts)``, sends every event of a
key to one task; a client sending a third of all requests would then be one
task.  Here the work is split by time:

1. events are dealt by key and stretch of time; a stretch is no longer than the gap, so that
   a key's events in it belong to one session;
2. the first and last times of a key's stretches, few as they are, tell when the session of
   each stretch began;
3. events are counted per session, first of all within their stretches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.timecols import MICROS


def sessions(
    events: DataFrame, key: str, time_col: str, item: str, gap_s: int, count: Column | None = None, chunk_s: int = 3600
) -> DataFrame:
    """One row per session: ``key``, ``session_start``, ``session_end``, ``requests`` and ``distinct_items``.

    ``count`` tells how many events a row stands for (default: one).  Events with equal times stay
    together, those with a NULL key make sessions of their own, those with a NULL time are left
    out.  NULL items are not counted as distinct ones.  Stretches are at most ``chunk_s`` long.
    """
    gap = gap_s * MICROS
    t = F.unix_micros(F.col(time_col))
    stretch = t - F.pmod(t, F.lit(max(1, min(gap, chunk_s * MICROS))))
    # NULL keys become '' and others get a space in front: a join on equal keys then keeps them all and needs no other partitions.
    dealt = events.select(
        F.coalesce(F.concat(F.lit(" "), F.col(key)), F.lit("")).alias("_key"), stretch.alias("_stretch"), F.col(item).alias("_item"), t.alias("_t"),
        (F.lit(1) if count is None else count).alias("_n"),
    ).where("_stretch IS NOT NULL AND _n > 0").repartition("_key", "_stretch")

    # The filter holds for every stretch.  With it both uses of the events need the same columns, so Spark reads them once and shares the shuffle.
    edges = dealt.groupBy("_key", "_stretch").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.max(F.hash("_item", "_n")).alias("_columns")
    ).where("_columns IS NOT NULL")
    per_key = Window.partitionBy("_key").orderBy("_stretch")
    before = F.lag("_last").over(per_key)
    edges = edges.withColumn("_opens", F.when(before.isNull() | (F.col("_first") - before >= gap), F.col("_first")))
    begun = edges.select("_key", "_stretch", F.max("_opens").over(per_key).alias("_session"))

    return dealt.join(begun, ["_key", "_stretch"]).groupBy("_key", "_session").agg(
        F.max("_t").alias("_end"), F.sum("_n").cast("bigint").alias("requests"), F.count_distinct("_item").alias("distinct_items")
    ).select(
        F.expr("IF(_key = '', NULL, substring(_key, 2))").cast(events.schema[key].dataType).alias(key), F.timestamp_micros("_session").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"), "requests", "distinct_items",
    )
