"""Error-ratio alarm verdicts over windowed success and failure counts.

Rule: a window is judged only when ``success + failure > min_events``; it is
in alarm when ``failure / success > threshold``.  The test is written as
``failure > threshold * success`` so that a window with failures and no
successes alarms (the ratio would be infinite) and no division is needed.
The reported ratio is NULL when there are no successes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSUFFICIENT = "INSUFFICIENT_DATA"
ALARM = "ALARM"
OK = "OK"


def failure_ratio(success: Column, failure: Column) -> Column:
    """``failure / success`` as DOUBLE, NULL when ``success`` is 0."""
    return F.when(success != 0, failure.cast("double") / success.cast("double"))


def in_alarm(success: Column, failure: Column, threshold: float) -> Column:
    return failure > F.lit(threshold) * success


def verdict(success: Column, failure: Column, min_events: int | None, threshold: float) -> Column:
    """``INSUFFICIENT_DATA``, ``ALARM`` or ``OK``; with no ``min_events`` every window is judged."""
    judged = in_alarm(success, failure, threshold)
    state = F.when(judged, F.lit(ALARM)).otherwise(F.lit(OK))
    if min_events is None:
        return state
    return F.when(success + failure <= min_events, F.lit(INSUFFICIENT)).otherwise(state)


def with_verdicts(
    counts: DataFrame, min_events: int | None = 100, threshold: float = 0.5
) -> DataFrame:
    """Add ``ratio`` and ``state`` to a DataFrame with ``success`` and ``failure`` counts."""
    s, f = F.col("success"), F.col("failure")
    return counts.withColumn("ratio", failure_ratio(s, f)).withColumn(
        "state", verdict(s, f, min_events, threshold)
    )


def state_changes(segments: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Window ends where ``state`` differs from the state one slide earlier.

    ``segments`` holds ``seg_start``, ``seg_stop`` and ``state`` per run of
    window ends (see ``sliding_segments``), contiguous in time.  A state can
    change only where a segment starts, and the segment holding the end one
    slide earlier is the one that stops there, so an equi-join on
    ``seg_stop = seg_start`` pairs each segment with its predecessor without
    ordering the whole series in one task.  The first end reports a NULL
    previous state.
    """
    keys = keys or []
    cur = segments.select(*keys, "seg_start", "state")
    prev = segments.select(
        *[F.col(k).alias(f"_p_{k}") for k in keys],
        F.col("seg_stop").alias("_p_stop"),
        F.col("state").alias("previous_state"),
    )
    cond = cur["seg_start"] == prev["_p_stop"]
    for k in keys:
        cond = cond & cur[k].eqNullSafe(prev[f"_p_{k}"])
    return (
        cur.join(prev, cond, "left")
        .where(F.col("previous_state").isNull() | (F.col("previous_state") != F.col("state")))
        .select(*keys, F.timestamp_seconds("seg_start").alias("window_end"), "state", "previous_state")
    )


def episodes(segments: DataFrame, slide_s: int) -> DataFrame:
    """Merge runs of alarm window ends spaced one slide apart into incidents.

    Input: segments with ``seg_start``, ``seg_stop``, ``success``, ``failure``,
    ``ratio`` and ``state``.  An alarm segment opens an incident unless another
    alarm segment stops where it starts.  Incidents are numbered by a running
    count over alarm segments only (a series bounded by the time span, not by
    the number of log lines).
    """
    alarm = segments.where(F.col("state") == ALARM).select(
        "seg_start", "seg_stop", "failure", "ratio"
    )
    stops = alarm.select(F.col("seg_stop").alias("_stop"))
    opened = alarm.join(stops, alarm["seg_start"] == stops["_stop"], "left").select(
        alarm["*"], F.col("_stop").isNull().alias("_opens")
    )
    w = Window.orderBy("seg_start").rowsBetween(Window.unboundedPreceding, 0)
    labelled = opened.withColumn("_episode", F.sum(F.col("_opens").cast("int")).over(w))
    return labelled.groupBy("_episode").agg(
        F.timestamp_seconds(F.min("seg_start")).alias("first_end"),
        F.timestamp_seconds(F.max("seg_stop") - slide_s).alias("last_end"),
        F.sum(((F.col("seg_stop") - F.col("seg_start")) / slide_s).cast("bigint")).alias("windows"),
        F.max("failure").alias("max_failure"),
        F.max("ratio").alias("peak_ratio"),
    ).drop("_episode")


def overlap_segments(spans: DataFrame, segments: DataFrame, bucket_s: int) -> DataFrame:
    """Clip keyed ``segments`` to the window ends covered by ``spans`` (both as segments).

    A range join made an equi-join: both sides are exploded into the time
    buckets they touch and joined on the bucket; each overlap is clipped to its
    bucket so that no window end is reported twice.  Both inputs hold
    ``seg_start``/``seg_stop``; the result keeps the columns of ``segments``.
    """
    def buckets(df: DataFrame) -> DataFrame:
        b = F.explode(
            F.sequence(
                F.floor(F.col("seg_start") / bucket_s).cast("long"),
                F.floor((F.col("seg_stop") - 1) / bucket_s).cast("long"),
            )
        )
        return df.withColumn("_b", b)

    s = buckets(spans).select(
        F.col("seg_start").alias("_s0"), F.col("seg_stop").alias("_s1"), F.col("_b").alias("_sb")
    )
    g = buckets(segments)
    joined = g.join(s, g["_b"] == s["_sb"])
    lo = F.greatest(F.col("seg_start"), F.col("_s0"), F.col("_b") * bucket_s)
    hi = F.least(F.col("seg_stop"), F.col("_s1"), (F.col("_b") + 1) * bucket_s)
    other = [c for c in segments.columns if c not in ("seg_start", "seg_stop")]
    return joined.where(lo < hi).select(*other, lo.alias("seg_start"), hi.alias("seg_stop"))
