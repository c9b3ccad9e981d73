"""Batch reports over raw access-log lines (the ``access_lines`` table).

Every report parses lines with the common grammar (see
``sluice.functions.logs``).  Line time is the bracketed time with its offset
applied; reports "on arrival time" place every row, parsed or not, by
``received_at`` instead, as a socket-fed job sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions import logs as L
from sluice.functions.timecols import lag_seconds, utc_day, utc_hour
from sluice.operators import alarm as A
from sluice.operators.sessions import sessions
from sluice.operators.sliding import (
    expand_segments,
    ranked_windows,
    sliding_counts,
    sliding_segments,
    top_k,
)
from sluice.sources.tables import access_lines

TOP_URLS_WINDOW_S = 300
ALARM_WINDOW_S = 3000
SLIDE_S = 1
SESSION_GAP_S = 1800
SILENCE_S = 300


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.parsed_lines(access_lines(spark, tables_dir))


def _is_success(status):
    return F.when(status.between(200, 299), 1).otherwise(0)


def _is_failure(status):
    return F.when(status.between(500, 599), 1).otherwise(0)


def _success_failure(status):
    return {"success": _is_success(status), "failure": _is_failure(status)}


# --- field extraction -------------------------------------------------------


def log_line_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its validity flag, host, request, status, URL and status class."""
    df = L.parsed_lines(access_lines(spark, tables_dir), keep_invalid=True)
    return df.select(
        "file_name",
        "line_no",
        F.col("valid").alias("is_valid"),
        "host",
        "request",
        "status",
        "url",
        L.status_class(F.coalesce(F.col("status"), F.lit(0))).alias("status_class"),
    )


def typed_access_log(lines: DataFrame) -> DataFrame:
    """Typed access-log rows (one per parsed line) with the UTC ``day`` for partitioning."""
    df = L.parsed_lines(lines)
    return df.select(
        "host",
        "ident",
        "user",
        "ts",
        L.bracket_zone(F.col("time_text")).alias("tz"),
        "request",
        "status",
        "bytes",
        "file_name",
        "line_no",
        "received_at",
        utc_day(F.col("ts")).alias("day"),
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not parse under the common grammar."""
    return lines.where(~L.matches_common(F.col("value"))).select("file_name", "line_no", "value")


def access_log_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed access-log table: host, ident, user, ts, tz, request, status, bytes, day."""
    return typed_access_log(access_lines(spark, tables_dir))


def parse_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: lines, lines parsed by each grammar, and lines parsed by neither."""
    df = access_lines(spark, tables_dir).select(
        "file_name",
        L.matches_common(F.col("value")).alias("c"),
        L.matches_zoned(F.col("value")).alias("z"),
    )
    return df.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("c")).alias("common_ok"),
        F.count_if(F.col("z")).alias("zoned_ok"),
        F.count_if(~F.col("c") & ~F.col("z")).alias("rejected"),
    )


def zoned_status_dates(lines: DataFrame) -> DataFrame:
    """``status`` and ``date`` of lines whose bracket holds a zone; other lines dropped."""
    g = L.capture_groups(lines.select("value"), "value", L.ZONED_JAVA, 9, "_z")
    z = L.zoned_status_date(F.col("_z"))
    return g.where(F.col("_z").isNotNull()).select(z.status.alias("status"), z.date.alias("date"))


def log_status_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and time of every line with a zoned time, through a named SQL view."""
    zoned_status_dates(access_lines(spark, tables_dir)).createOrReplaceTempView("log_status")
    return spark.sql("SELECT * FROM log_status")


STATUS_COUNT_SQL = "SELECT status, count(*) AS lines FROM log_status GROUP BY status"


def status_count_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per status code of zoned-grammar lines, by SQL over the named view."""
    zoned_status_dates(access_lines(spark, tables_dir)).createOrReplaceTempView("log_status")
    return spark.sql(STATUS_COUNT_SQL)


# --- sliding URL counts -----------------------------------------------------


def url_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-URL line counts for every 300 s window sliding by 1 s, on line time."""
    counts = sliding_counts(_parsed(spark, tables_dir), F.col("ts"), ["url"], TOP_URLS_WINDOW_S, SLIDE_S)
    return counts.select("window_end", "url", "count")


def _top(df: DataFrame, time_col: str, key: str, window_s: int, slide_s: int, k: int) -> DataFrame:
    # Pieces of windows a second apart last minutes; of rarer windows they last days, too long for one task to sum up all keys.
    segs = sliding_segments(df, F.col(time_col), [key], window_s, slide_s, {"count": F.lit(1)}, ranked=slide_s == SLIDE_S)
    ranked = ranked_windows(segs, slide_s, key, "count", k)
    return ranked.select("window_end", F.col("rank").cast("int").alias("rank"), key, "count")


def top_urls_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten URLs per 300 s window sliding by 1 s, on line time."""
    return _top(_parsed(spark, tables_dir), "ts", "url", TOP_URLS_WINDOW_S, SLIDE_S, 10)


def _arrival_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = access_lines(spark, tables_dir).select("received_at", "value")
    df = L.parsed_lines(lines, keep_invalid=True)
    return df.select(
        "received_at", "url", F.coalesce(F.col("status"), F.lit(0)).alias("status")
    )


def arrival_time_top_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten URLs per 300 s window sliding by 1 s on arrival time; bad lines count as ``[Error]``."""
    return _top(_arrival_lines(spark, tables_dir), "received_at", "url", TOP_URLS_WINDOW_S, SLIDE_S, 10)


def top_client_hosts_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten client hosts per hour-long window sliding by ten minutes."""
    return _top(_parsed(spark, tables_dir), "ts", "host", 3600, 600, 10)


# --- error-ratio alarms -----------------------------------------------------


def _alarm_segments(df: DataFrame, time_col: str, window_s: int, slide_s: int) -> DataFrame:
    segs = sliding_segments(
        df, F.col(time_col), [], window_s, slide_s, _success_failure(F.col("status")), keep_empty=True
    )
    return A.with_verdicts(segs)


def _alarm_rows(segs: DataFrame) -> DataFrame:
    return expand_segments(segs, SLIDE_S).select("window_end", "success", "failure", "ratio", "state")


def error_ratio_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success, failure, ratio and verdict for every 3000 s window end (1 s slide), quiet ones included."""
    return _alarm_rows(_alarm_segments(_parsed(spark, tables_dir), "ts", ALARM_WINDOW_S, SLIDE_S))


def arrival_time_error_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error-ratio alarm on arrival time; lines that do not parse have status 0."""
    segs = _alarm_segments(_arrival_lines(spark, tables_dir), "received_at", ALARM_WINDOW_S, SLIDE_S)
    return _alarm_rows(segs)


def alarm_state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window ends where the error-ratio alarm changes state, with the state before and after."""
    segs = _alarm_segments(_parsed(spark, tables_dir), "ts", ALARM_WINDOW_S, SLIDE_S)
    return A.state_changes(segs)


def alarm_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive alarm windows merged into incidents."""
    segs = _alarm_segments(_parsed(spark, tables_dir), "ts", ALARM_WINDOW_S, SLIDE_S)
    return A.episodes(segs, SLIDE_S)


def failing_urls_in_alarm_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each alarm window, the three URLs with the most failed requests."""
    parsed = _parsed(spark, tables_dir)
    alarm = _alarm_segments(parsed, "ts", ALARM_WINDOW_S, SLIDE_S).where(F.col("state") == A.ALARM)
    failures = sliding_segments(
        parsed.where(F.col("status").between(500, 599)),
        F.col("ts"),
        ["url"],
        ALARM_WINDOW_S,
        SLIDE_S,
        {"failures": F.lit(1)},
    )
    # Whole incidents, not the many short segments inside them, meet the failures.
    incidents = A.episodes(alarm, SLIDE_S).select(
        F.unix_seconds("first_end").alias("seg_start"), (F.unix_seconds("last_end") + SLIDE_S).alias("seg_stop")
    )
    both = A.overlap_segments(incidents, failures, ALARM_WINDOW_S)
    ranked = ranked_windows(both, SLIDE_S, "url", "failures", 3)
    return ranked.select("window_end", F.col("rank").cast("int").alias("rank"), "url", "failures")


def per_url_error_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL verdicts over hour-long windows sliding by five minutes, for URLs with over 20 judged lines."""
    segs = sliding_segments(
        _parsed(spark, tables_dir), F.col("ts"), ["url"], 3600, 300, _success_failure(F.col("status"))
    ).where(F.col("success") + F.col("failure") > 20)
    segs = A.with_verdicts(segs, min_events=None)
    return expand_segments(segs, 300).select("window_end", "url", "success", "failure", "ratio", "state")


def server_error_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web server verdicts over 3000 s windows sliding by one minute."""
    df = _parsed(spark, tables_dir).withColumn("server", L.server_of(F.col("file_name")))
    measures = {"lines": F.lit(1), **_success_failure(F.col("status"))}
    segs = sliding_segments(df, F.col("ts"), ["server"], ALARM_WINDOW_S, 60, measures)
    segs = A.with_verdicts(segs)
    return expand_segments(segs, 60).select("window_end", "server", "success", "failure", "ratio", "state")


# --- whole-log summaries ----------------------------------------------------


def url_status_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL over the whole log: lines, successes, failures and other outcomes."""
    s = F.col("status")
    return (
        _parsed(spark, tables_dir)
        .groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(s.between(200, 299)).alias("success"),
            F.count_if(s.between(500, 599)).alias("failure"),
            F.count_if(~s.between(200, 299) & ~s.between(500, 599)).alias("other"),
        )
    )


def status_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines per UTC day of line time and status code (NULL day for untimed lines)."""
    return (
        _parsed(spark, tables_dir)
        .groupBy(utc_day(F.col("ts")).alias("day"), "status")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def request_method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests per method and status class; malformed request lines show as ``[Error]``."""
    df = _parsed(spark, tables_dir)
    return df.groupBy(
        L.request_method(F.col("request")).alias("method"),
        L.status_class(F.col("status")).alias("status_class"),
    ).agg(F.count(F.lit(1)).alias("lines"))


def bytes_served_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL: requests, bytes served in total and at most, and requests without a byte count."""
    b = F.col("bytes")
    return (
        _parsed(spark, tables_dir)
        .groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.coalesce(F.sum(b), F.lit(0)).cast("bigint").alias("bytes_total"),
            F.count_if(b.isNull()).alias("bytes_missing"),
            F.max(b).alias("max_bytes"),
        )
    )


def hourly_traffic_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server and UTC hour of line time: lines, status classes, unparsed lines and bytes."""
    df = L.parsed_lines(access_lines(spark, tables_dir), keep_invalid=True)
    s, ok = F.col("status"), F.col("valid")
    return df.groupBy(
        L.server_of(F.col("file_name")).alias("server"), utc_hour(F.col("ts")).alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok & s.between(200, 299)).alias("success"),
        F.count_if(ok & s.between(500, 599)).alias("failure"),
        F.count_if(ok & ~s.between(200, 299) & ~s.between(500, 599)).alias("other_status"),
        F.count_if(~ok).alias("unparsed"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def top_urls_per_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five URLs per web server and UTC day of line time."""
    df = _parsed(spark, tables_dir).where(F.col("ts").isNotNull())
    counts = df.groupBy(
        L.server_of(F.col("file_name")).alias("server"), utc_day(F.col("ts")).alias("day"), "url"
    ).agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, ["server", "day"], [F.desc("count"), F.asc("url")], 5).select(
        "server", "day", F.col("rank").cast("int").alias("rank"), "url", "count"
    )


def silent_server_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times in which a web server sent no log line for more than five minutes, and when its lines came back.

    A silence at the end counts if other servers went on for as long.  Of each stretch half as long as a
    silence, only the first and the last line matter, so a server's lines are never sorted in one task.
    """
    at = F.unix_micros("received_at")
    edges = access_lines(spark, tables_dir).groupBy(
        L.server_of(F.col("file_name")).alias("server"), F.floor(at / F.lit(SILENCE_S * 500_000)).alias("_stretch")
    ).agg(F.min(at).alias("_first"), F.max(at).alias("_last"))
    following = F.lead("_first").over(Window.partitionBy("server").orderBy("_stretch"))
    newest = access_lines(spark, tables_dir).agg(F.max(F.unix_micros("received_at"))).scalar()
    silent = edges.withColumn("_next", following).where(F.coalesce("_next", newest) - F.col("_last") > SILENCE_S * 1_000_000)
    return silent.select(
        "server", F.timestamp_micros("_last").alias("last_line"), F.timestamp_micros(F.col("_last") + SILENCE_S * 1_000_000).alias("alarm_at"), F.timestamp_micros("_next").alias("resumed_at")
    )


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server and hour of line time: lines, lines later than a minute and an hour, and the largest lag."""
    df = _parsed(spark, tables_dir).where(F.col("ts").isNotNull())
    lag = lag_seconds(F.col("received_at"), F.col("ts"))
    return (
        df.select(
            L.server_of(F.col("file_name")).alias("server"),
            utc_hour(F.col("ts")).alias("hour"),
            lag.alias("lag"),
        )
        .groupBy("server", "hour")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("lag") > 60).alias("late_60s"),
            F.count_if(F.col("lag") > 3600).alias("late_1h"),
            F.max("lag").alias("max_lag_s"),
        )
    )


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client host sessions: runs of requests less than 30 minutes apart."""
    return sessions(_parsed(spark, tables_dir), "host", "ts", "url", SESSION_GAP_S).withColumnRenamed("distinct_items", "distinct_urls")


# --- decoded paths ----------------------------------------------------------


def decoded_path_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per URL path after decoding percent and backslash-x escapes.

    Lines are first counted per raw path (a partial aggregate before the
    shuffle), so only distinct raw paths go through the decoder, which is a
    small vectorised Python helper; the counts are then summed per decoded path.
    """
    df = _parsed(spark, tables_dir).where(F.col("url") != "[Error]")
    raw = df.groupBy(F.substring_index(F.col("url"), "?", 1).alias("raw")).agg(F.count(F.lit(1)).alias("n"))
    return raw.groupBy(L.unescaped(F.col("raw")).alias("path")).agg(F.sum("n").cast("bigint").alias("lines"))


# --- approximate summaries ---------------------------------------------------


def approx_url_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-URL counts for every 300 s window sliding by 1 s, reported as ``estimate``.

    The counts come from the exact sliding-segment operator, whose memory per
    task is bounded by its time chunks rather than by the window; exact counts
    never undercount and meet any overcount bound.
    """
    return url_window_counts(spark, tables_dir).select("window_end", "url", F.col("count").alias("estimate"))


def approx_distinct_clients_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of line time: exact lines and approximate distinct client hosts (HyperLogLog++)."""
    df = _parsed(spark, tables_dir).where(F.col("ts").isNotNull())
    return df.groupBy(utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("host", 0.01).alias("distinct_hosts")
    )


def approx_bytes_quantiles_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL with at least 100 byte counts: the count and approximate median and 95th percentile."""
    df = _parsed(spark, tables_dir).where(F.col("bytes").isNotNull())
    q = F.percentile_approx("bytes", [0.5, 0.95], 10000)
    return (
        df.groupBy("url")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .where(F.col("n") >= 100)
        .select("url", "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p95"))
    )


def learned_error_baseline_alarm(
    spark: SparkSession,
    tables_dir: str,
    min_history_days: int = 3,
    min_lines: int = 20,
    deviations: float = 3.0,
) -> DataFrame:
    """Hourly per-server failure share judged against the server's own history at that hour of day.

    For every (server, UTC hour of line time) the failure share is
    ``failure / (success + failure)``.  Its baseline is the mean and standard
    deviation of the shares of the same server at the same hour of day on
    earlier days only (a window over at most one row per day, so the history
    grows with the calendar, not with traffic).  The state is
    ``INSUFFICIENT_DATA`` with fewer than ``min_lines`` judged lines or fewer
    than ``min_history_days`` earlier days, ``ALARM`` when the share exceeds
    the baseline mean by more than ``deviations`` standard deviations (and by
    at least one failure in twenty), else ``OK``.
    """
    from pyspark.sql import Window

    df = _parsed(spark, tables_dir).where(F.col("ts").isNotNull())
    hourly = df.groupBy(L.server_of(F.col("file_name")).alias("server"), utc_hour(F.col("ts")).alias("hour")).agg(
        F.count_if(F.col("status").between(200, 299)).alias("success"),
        F.count_if(F.col("status").between(500, 599)).alias("failure"),
    )
    judged = F.col("success") + F.col("failure")
    hourly = hourly.withColumn("share", F.when(judged > 0, F.col("failure") / judged)).withColumn(
        "hour_of_day", F.hour(F.col("hour"))
    )
    w = Window.partitionBy("server", F.pmod(F.floor(F.unix_seconds("hour") / 3600), 24)).orderBy("hour")
    history = w.rowsBetween(Window.unboundedPreceding, -1)
    with_base = hourly.select(
        "server", "hour", "success", "failure", "share",
        F.avg("share").over(history).alias("baseline_share"),
        F.stddev_samp("share").over(history).alias("baseline_std"),
        F.count("share").over(history).alias("history_days"),
    )
    limit = F.col("baseline_share") + F.greatest(F.lit(deviations) * F.coalesce(F.col("baseline_std"), F.lit(0.0)), F.lit(0.05))
    state = (
        F.when((F.col("success") + F.col("failure") < min_lines) | (F.col("history_days") < min_history_days), "INSUFFICIENT_DATA")
        .when(F.col("share") > limit, "ALARM")
        .otherwise("OK")
    )
    return with_base.withColumn("state", state)
