"""Sliding-window counts that scale with the output, not with window/slide.

A window ends at ``e``, a multiple of the slide ``S`` in epoch seconds, and
holds items with ``e - W <= t < e``.  Spark's ``window(ts, W, S)`` copies
every row ``W/S`` times; at the ratios used here (300 and 3000) that is the
whole cost of the job.  This module counts the way an incremental stream
processor does instead:

1. **Panes.**  Items are counted per key and pane of ``g = gcd(W, S)``
   seconds (a partial aggregate before the shuffle, so a hot key costs one
   row per pane however many items it holds).
2. **Enter and expire.**  A pane adds its counts at the first window end that
   holds it and subtracts them after the last one: two delta rows per pane.
3. **Running sums.**  A running sum of the deltas in end order gives each
   key's counts, constant between consecutive delta points: a *segment*.
   The running sum is split by time chunk, so one key never lands in a
   single task.  A pane goes to each chunk that has windows over it, so a
   chunk needs nothing of those before it.  Only where windows without items
   are kept do offsets come from a small per-chunk table.
4. **Expand.**  Only segments that reports need are turned into one row per
   window end, so the work is proportional to the rows returned.
"""

from __future__ import annotations

from functools import reduce
from math import gcd
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.timecols import MICROS

# Window ends per running-sum chunk: bounds the rows one task sorts per key.
CHUNK_ENDS = 4096
# Window ends that one piece of a segment stands for at most when it is expanded.
PIECE_ENDS = 256
# Window ends of the parts in which keys that cannot rank are dropped.  Most keys of a five-minute window stay for a whole part.
PART_ENDS = 128
# Partitions over which the keys of one stretch of time are spread at most, so that a busy hour isn't one task.
SHARES = 2


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    cond = None
    for lc, rc in pairs:
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else cond & c
    return cond


def prefix_sums(
    rows: DataFrame,
    keys: list[str],
    order: str,
    measures: list[str],
    chunk_size: int = CHUNK_ENDS,
    with_next: bool = False,
) -> DataFrame:
    """Running sums of ``measures`` per key in ascending ``order`` (a LONG column).

    ``rows`` may hold several rows per ``(keys, order)``; the result has one row
    per distinct ``(keys, order)`` with the inclusive running sums, and with
    ``with_next`` the next larger ``order`` of the same key (NULL for the last).

    The scan runs in two levels so that no key needs one task: rows are
    partitioned by ``(keys, chunk)``, chunk totals get their offsets from a
    window over the per-key chunk table (one row per key and chunk), and each
    chunk then sums locally.
    """
    chunk = F.floor(F.col(order) / F.lit(chunk_size))
    part = rows.withColumn("_chunk", chunk).repartition(*keys, "_chunk")
    points = part.groupBy(*keys, "_chunk", order).agg(
        *[F.sum(m).alias(m) for m in measures]
    )
    chunk_tab = points.groupBy(*keys, "_chunk").agg(
        *[F.sum(m).alias(m) for m in measures], F.min(order).alias("_first")
    )
    wk = Window.partitionBy(*keys).orderBy("_chunk") if keys else Window.orderBy("_chunk")
    earlier = wk.rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_tab.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col("_chunk").alias("_c"),
        *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"_off_{m}") for m in measures],
        F.lead("_first").over(wk).alias("_next_first"),
    )
    pairs = [(k, f"_k_{k}") for k in keys] + [("_chunk", "_c")]
    joined = points.join(offsets, _null_safe_on(points, offsets, pairs))
    wc = Window.partitionBy(*keys, "_chunk").orderBy(order)
    upto = wc.rowsBetween(Window.unboundedPreceding, 0)
    cols = [F.col(k) for k in keys] + [F.col(order)]
    cols += [(F.col(f"_off_{m}") + F.sum(m).over(upto)).alias(m) for m in measures]
    if with_next:
        cols.append(F.coalesce(F.lead(order).over(wc), F.col("_next_first")).alias(f"next_{order}"))
    return joined.select(*cols)


def sliding_segments(
    df: DataFrame,
    time_col: Column,
    keys: list[str],
    window_s: int,
    slide_s: int,
    measures: dict[str, Column],
    keep_empty: bool = False,
    spread: bool = False,
    ranked: bool = False,
) -> DataFrame:
    """Per-key window counts as constant segments of window ends.

    Returns ``keys``, ``seg_start`` and ``seg_stop`` (epoch seconds; the segment
    covers ends ``seg_start, seg_start + S, ..., seg_stop - S``) and one LONG
    sum per measure over each of those windows.  Rows with a NULL time are in
    no window.  Segments whose measures are all zero are dropped unless
    ``keep_empty``; kept, they make the ends dense between the first window
    after the earliest item and the last window holding the latest item.
    With ``spread``, segments that are not ``keep_empty`` stay in as many
    partitions as shuffles have, in order of time stretch and key, so that they
    can be expanded in place.  With ``ranked``, such segments come cut at piece
    edges and partitioned by ``_piece``, a further column, so that
    ``ranked_windows`` need not shuffle them.
    """
    if window_s <= 0 or slide_s <= 0:
        raise ValueError("window and slide must be positive")
    g = gcd(window_s, slide_s)
    names = list(measures)
    panes = (
        df.where(time_col.isNotNull())
        .select(
            *keys,
            F.floor(F.unix_micros(time_col) / F.lit(g * MICROS)).cast("long").alias("_pane"),
            *[c.cast("long").alias(n) for n, c in measures.items()],
        )
        .groupBy(*keys, "_pane")
        .agg(*[F.sum(n).alias(n) for n in names])
    )
    # Window ends k*S that hold pane p: (p+1)*g <= k*S <= p*g + W.
    first_k = F.expr(f"CAST(ceil((_pane + 1) * {g} / {slide_s}) AS BIGINT)")
    stop_k = F.expr(f"CAST(floor((_pane * {g} + {window_s}) / {slide_s}) AS BIGINT) + 1")
    enter = F.struct(first_k.alias("_k"), *[F.col(n).alias(n) for n in names])
    leave = F.struct(stop_k.alias("_k"), *[(-F.col(n)).alias(n) for n in names])
    if keep_empty:
        deltas = panes.select(*keys, F.explode(F.array(enter, leave)).alias("_d")).select(*keys, "_d.*")
        segs = prefix_sums(deltas, keys, "_k", names, with_next=True).where(F.col("next__k").isNotNull())
    else:
        ends = PIECE_ENDS if ranked else max(0 if spread else CHUNK_ENDS, 4 * window_s // slide_s, PIECE_ENDS)
        held = panes.select(*keys, *names, first_k.alias("_first"), stop_k.alias("_stop")).where("_first < _stop")
        segs = _chunk_segments(held, keys, names, ends, spread, ranked)
    return segs.select(
        *keys,
        (F.col("_k") * slide_s).alias("seg_start"),
        (F.col("next__k") * slide_s).alias("seg_stop"),
        *names,
        *([F.col("_chunk").alias("_piece")] if ranked and not keep_empty else []),
    )


def _chunk_segments(panes: DataFrame, keys: list[str], names: list[str], ends: int, spread: bool, ranked: bool) -> DataFrame:
    """Nonzero sums of ``names`` from each ``_k`` to ``next__k``, cut at every ``ends`` window ends.

    A pane counts from ``_first`` to before ``_stop``.  The rows of a key and chunk share a partition.  With
    ``spread`` there is an explicit number of them, which adaptive execution keeps, and each holds few chunks, one
    after the other: expanded, its rows repeat the same window ends key by key, which files store in little space.
    With ``ranked`` all keys of a chunk share a partition.
    """
    chunks = F.sequence(F.floor(F.col("_first") / ends), F.floor((F.col("_stop") - 1) / ends))
    rows = panes.select("*", F.explode(chunks).alias("_chunk"))
    group = ["_chunk", *keys]
    parts = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if spread:
        group = ["_chunk", "_share", *keys]
        rows = rows.withColumn("_share", F.pmod(F.hash(F.lit(0), *keys), F.lit(SHARES))).repartition(parts, "_chunk", "_share")
    elif ranked:
        # These tasks sum up and rank, so each gets half as much.
        rows = rows.repartition(2 * parts, "_chunk")
    else:
        rows = rows.repartition(*group)
    enter = F.struct(F.greatest("_first", F.col("_chunk") * ends).alias("_k"), *names)
    leave = F.struct(F.least("_stop", (F.col("_chunk") + 1) * ends).alias("_k"), *[(-F.col(n)).alias(n) for n in names])
    deltas = rows.select(*group, F.explode(F.array(enter, leave)).alias("_d")).select(*group, "_d.*")
    points = deltas.groupBy(*group, "_k").agg(*[F.sum(n).alias(n) for n in names])
    order = Window.partitionBy(*group).orderBy("_k")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    sums = points.select("_chunk", *keys, "_k", F.lead("_k").over(order).alias("next__k"), *[F.sum(n).over(upto).alias(n) for n in names])
    return sums.where(F.col("next__k").isNotNull() & reduce(or_, [F.col(n) != 0 for n in names]))


def expand_segments(
    segments: DataFrame,
    slide_s: int,
    end_name: str = "window_end",
    piece_ends: int = PIECE_ENDS,
    keep_piece: bool = False,
) -> DataFrame:
    """One row per window end of each segment, ``end_name`` as TIMESTAMP.

    A segment can stand for thousands of window ends while the deltas behind
    it are small, so adaptive execution may pack many segments in one task.
    Segments are therefore cut at aligned time edges into pieces of at most
    ``piece_ends`` ends and hash-partitioned by piece (an explicit partition
    count, which adaptive execution keeps) before they are expanded.  All rows
    of one window end then share a partition; with ``keep_piece`` the piece
    column ``_piece`` is kept so that per-window work can partition by
    ``(_piece, window_end)`` without another shuffle.
    """
    rows = _expanded(_pieces(segments, slide_s, piece_ends), slide_s, end_name)
    return rows if keep_piece else rows.drop("_piece")


def _pieces(segments: DataFrame, slide_s: int, piece_ends: int) -> DataFrame:
    """Segments cut at piece edges, partitioned by ``_piece``."""
    parts = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _cut(segments, slide_s, piece_ends, "_piece").repartition(parts, "_piece")


def _cut(segments: DataFrame, slide_s: int, ends: int, name: str) -> DataFrame:
    """Segments cut at every ``ends`` window ends, numbered by ``name``."""
    step = slide_s * ends
    other = [c for c in segments.columns if c not in ("seg_start", "seg_stop")]
    first = F.floor(F.col("seg_start") / step).cast("long")
    last = F.floor((F.col("seg_stop") - 1) / step).cast("long")
    cut = segments.select(*other, "seg_start", "seg_stop", F.explode(F.sequence(first, last)).alias(name))
    lo = F.greatest(F.col("seg_start"), F.col(name) * step)
    hi = F.least(F.col("seg_stop"), (F.col(name) + 1) * step)
    return cut.select(*other, lo.alias("seg_start"), hi.alias("seg_stop"), name)


def _expanded(segments: DataFrame, slide_s: int, end_name: str = "window_end") -> DataFrame:
    """One row per window end of each segment, in the partition of the segment."""
    other = [c for c in segments.columns if c not in ("seg_start", "seg_stop")]
    ends = F.explode(F.sequence("seg_start", F.col("seg_stop") - slide_s, F.lit(slide_s).cast("long")))
    return segments.select(ends.alias("_end"), *other).select(F.timestamp_seconds("_end").alias(end_name), *other)


def ranked_windows(segments: DataFrame, slide_s: int, key: str, measure: str, k: int) -> DataFrame:
    """Top ``k`` keys per window end, by ``measure`` descending then key ascending.

    Rows of one window end share a partition (see ``expand_segments``), so
    the ranking runs where the rows are.  Where ``k`` other keys rank before a
    segment at every end of a part, even with their least counts in it, the
    segment ranks nowhere; it is dropped before it is expanded, so that rarely
    seen keys do not cost a row per window end.
    """
    pieces = segments if "_piece" in segments.columns else _pieces(segments, slide_s, PIECE_ENDS)
    parts = _cut(pieces, slide_s, PART_ENDS, "_part")
    of_key = Window.partitionBy("_part", "_piece", key)
    throughout = F.sum(F.col("seg_stop") - F.col("seg_start")).over(of_key) == slide_s * PART_ENDS
    least = F.row_number().over(of_key.orderBy(measure)) == 1
    parts = parts.withColumn("_rival", F.when(throughout & least, 1).otherwise(0))
    before = F.sum("_rival").over(Window.partitionBy("_part", "_piece").orderBy(F.desc(measure), F.asc(key)))
    # A key may be among those counted itself.
    rows = parts.withColumn("_before", before).where(F.col("_before") <= k).drop("_part", "_rival", "_before")
    ranked = top_k(_expanded(rows, slide_s), ["window_end", "_piece"], [F.desc(measure), F.asc(key)], k)
    return ranked.drop("_piece")


def sliding_counts(
    df: DataFrame,
    time_col: Column,
    keys: list[str],
    window_s: int,
    slide_s: int,
    measures: dict[str, Column] | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """``window_end``, keys and measure sums for every window end (see module doc).

    With no ``measures`` the single measure ``count`` counts rows.
    """
    measures = measures or {"count": F.lit(1)}
    segs = sliding_segments(df, time_col, keys, window_s, slide_s, measures, keep_empty, spread=True)
    # Without empty windows, segments are short and spread over the partitions already.
    return expand_segments(segs, slide_s) if keep_empty else _expanded(segs, slide_s)


def top_k(
    df: DataFrame,
    partition_by: list[str],
    order_by: list[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each partition in ``order_by`` order, numbered 1..k.

    The order must be total inside a partition (break ties by the key) so that
    ranks have no gaps and no repeats.  Spark plans a rank filter over
    ``row_number`` as a group limit, so each task pre-trims its rows before the
    shuffle.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
