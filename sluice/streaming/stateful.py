"""Streams that keep state and let go of it: closed windows, ended sessions, redeliveries, silent servers.

Each result is written once, when event time shows that it is complete, and also after a restart: the
state and the watermark live in the query's checkpoint.  The last results of an input that ends wait
for a newer row.  ``close_input`` gives them one: a row that counts for nothing but its time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sluice.functions import logs as L
from sluice.functions import posts as P
from sluice.operators.sliding import top_k
from sluice.plans.logs import SESSION_GAP_S, SILENCE_S
from sluice.sources.tables import STATUS_COLUMNS
from sluice.streaming.jobs import JSON_TIME_FORMAT, _start, write_batch

MARKS = "at timestamp"


def close_input(spark: SparkSession, marks_dir: str, at: str) -> None:
    """Tell the streams that read ``marks_dir`` that event time has reached ``at``."""
    spark.sql("SELECT CAST(:at AS TIMESTAMP) AS at", {"at": at}).write.mode("append").parquet(marks_dir)


def _with_marks(rows: DataFrame, time_col: str, marks_dir: str | None, delay_s: int) -> DataFrame:
    """``rows`` with a watermark, to which the marks in ``marks_dir`` add rows that are NULL but for the time."""
    if marks_dir:
        marks = rows.sparkSession.readStream.schema(MARKS).parquet(marks_dir).select(F.col("at").alias(time_col))
        rows = rows.unionByName(marks, allowMissingColumns=True)
    return rows.withWatermark(time_col, f"{delay_s} seconds")


def _seen(value: Column, time_col: str) -> Column:
    """``value``, tied to the time column: Spark would move filters on it below the watermark, which all rows must reach."""
    return F.when(F.col(time_col).isNotNull(), value)


def closed_hashtag_windows(
    posts: DataFrame, counts_dir: str, top_dir: str, marks_dir: str | None = None, window_s: int = 3600, slide_s: int = 300,
    delay_s: int = 600, k: int = 10, checkpoint: str | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Hashtags of English posts in sliding windows: all counts and the top ``k``, once a window is closed.

    A window closes when a post is ``delay_s`` newer than its end; later occurrences do not count in it.
    """
    english = posts.where(P.lang_is(F.col("lang"), "en") & F.col("text").isNotNull() & F.col("created_at").isNotNull())
    english = _with_marks(english.select("created_at", "text"), "created_at", marks_dir, delay_s)
    tags = english.select("created_at", F.explode(_seen(P.hashtags(F.col("text")), "created_at")).alias("hashtag"))
    window = F.window("created_at", f"{window_s} seconds", f"{slide_s} seconds")
    counts = tags.groupBy(window, "hashtag").agg(F.count("*").alias("count")).select(F.col("window.end").alias("window_end"), "hashtag", "count")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch, counts_dir, batch_id)
        write_batch(top_k(batch, ["window_end"], [F.desc("count"), F.asc("hashtag")], k), top_dir, batch_id)
        batch.unpersist()

    return _start(counts, "closed_hashtag_windows", checkpoint, handle, available_now=available_now)


def client_session_log(
    lines: DataFrame, out_dir: str, marks_dir: str | None = None, delay_s: int = 6 * 3600, gap_s: int = SESSION_GAP_S,
    checkpoint: str | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Each client's sessions, once they have been idle for ``gap_s``; lines more than ``delay_s`` late are left out."""
    rows = L.parsed_lines(lines).where(F.col("ts").isNotNull()).select("ts", "host", "url")
    rows = _with_marks(rows, "ts", marks_dir, delay_s).withColumn("host", _seen(F.col("host"), "ts")).where("host IS NOT NULL")
    found = rows.groupBy(F.session_window("ts", f"{gap_s} seconds"), "host").agg(
        F.max("ts").alias("session_end"), F.count("url").alias("requests"), F.size(F.collect_set("url")).cast("long").alias("distinct_urls")
    )
    found = found.select("host", F.col("session_window.start").alias("session_start"), "session_end", "requests", "distinct_urls")
    return _start(found, "client_session_log", checkpoint, lambda b, i: write_batch(b, out_dir, i), available_now=available_now)


def deliveries_once(
    posts: DataFrame, out_dir: str, horizon_s: int = 86400, delay_s: int = 3600, checkpoint: str | None = None, available_now: bool = True
) -> StreamingQuery:
    """Posts without their redeliveries within ``horizon_s``.

    The state holds one time per post and forgets it ``horizon_s`` after the last delivery.  Rows may come
    up to ``delay_s`` out of order.
    """
    columns = posts.select(*STATUS_COLUMNS).schema
    written = {"timestampFormat": JSON_TIME_FORMAT, "ignoreNullFields": "false"}
    rows = posts.withWatermark("received_at", f"{delay_s} seconds").select(
        "status_id", "received_at", F.unix_micros("received_at").alias("at"), F.to_json(F.struct(*STATUS_COLUMNS), written).alias("row")
    )

    def first_ones(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        last = state.get[0] if state.exists else None
        arrived, kept = pd.concat(frames).sort_values("at", kind="stable"), []
        for at in arrived["at"].tolist():
            kept.append(last is None or at > last + horizon_s * 1_000_000)
            last = at if last is None else max(last, at)
        state.update((last,))
        state.setTimeoutTimestamp(max(last // 1000 + horizon_s * 1000, state.getCurrentWatermarkMs()) + 1)
        yield arrived.loc[kept, ["row"]]

    found = rows.groupBy("status_id").applyInPandasWithState(first_ones, "row string", "last long", "append", GroupStateTimeout.EventTimeTimeout)
    found = found.select(F.from_json("row", columns, {"timestampFormat": JSON_TIME_FORMAT}).alias("row")).select("row.*")
    return _start(found, "deliveries_once", checkpoint, lambda b, i: write_batch(b, out_dir, i), available_now=available_now)


def silence_alarms(
    lines: DataFrame, out_dir: str, marks_dir: str | None = None, silence_s: int = SILENCE_S, delay_s: int = 60,
    checkpoint: str | None = None, available_now: bool = True,
) -> StreamingQuery:
    """An alarm for each server that has sent no line for ``silence_s``, while it lasts, and a row that clears it later.

    Lines of other servers tell the time.  ``read_silences`` joins alarms with their ends.
    """
    rows = lines.select("received_at", L.server_of(F.col("file_name")).alias("server"))
    rows = _with_marks(rows, "received_at", marks_dir, delay_s).withColumn("server", _seen(F.col("server"), "received_at"))
    edges = rows.where("server IS NOT NULL").withColumn("at", F.unix_micros("received_at"))

    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, raised = state.get if state.exists else (None, False)
        found = []
        if state.hasTimedOut:
            found, raised = [(last, None)], True
        else:
            for at in sorted({at for frame in frames for at in frame["at"].tolist()}):
                if last is not None and at > last + silence_s * 1_000_000:
                    found.append((last, at))
                if last is None or at > last:
                    last, raised = at, False
        state.update((last, raised))
        if not raised:
            state.setTimeoutTimestamp(max(last // 1000 + silence_s * 1000, state.getCurrentWatermarkMs()) + 1)
        times = pd.DataFrame(found, columns=["last_line", "resumed_at"], dtype="Int64")
        yield times.assign(server=key[0])[["server", "last_line", "resumed_at"]]

    found = edges.groupBy("server").applyInPandasWithState(
        watch, "server string, last_line long, resumed_at long", "last long, raised boolean", "append", GroupStateTimeout.EventTimeTimeout
    )
    last = F.timestamp_micros("last_line")
    found = found.select("server", last.alias("last_line"), (last + F.make_dt_interval(secs=F.lit(silence_s))).alias("alarm_at"), F.timestamp_micros("resumed_at").alias("resumed_at"))
    return _start(found, "silence_alarms", checkpoint, lambda b, i: write_batch(b, out_dir, i), available_now=available_now)


def read_silences(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per silence, with its end if the server has come back."""
    return spark.read.parquet(out_dir).groupBy("server", "last_line", "alarm_at").agg(F.max("resumed_at").alias("resumed_at"))
