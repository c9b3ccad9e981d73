"""Batch reports over the typed post feed (the ``statuses`` table).

English posts are rows whose ``lang`` is exactly ``en``.  Hashtags and
mentions are space-separated pieces of the text (``sluice.functions.posts``).
Arrival batches are epoch-aligned buckets of ``received_at``, the way a
micro-batch stream cuts the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.config import new_folder
from sluice.functions import posts as P
from sluice.functions.timecols import MICROS, lag_seconds, utc_day, utc_hour
from sluice.operators.frequent import frequent_pairs, top_items
from sluice.operators.sliding import prefix_sums, ranked_windows, sliding_counts, sliding_segments, top_k
from sluice.sources.tables import STATUS_COLUMNS, replay_table, statuses

HASHTAG_WINDOW_S = 3600
HASHTAG_SLIDE_S = 300


def _english(df: DataFrame, need_text: bool = True) -> DataFrame:
    df = df.where(P.lang_is(F.col("lang"), "en"))
    return df.where(F.col("text").isNotNull()) if need_text else df


def _tag_rows(df: DataFrame, extract=P.hashtags, name: str = "hashtag") -> DataFrame:
    return df.select("*", F.explode(extract(F.col("text"))).alias(name))


def _ranked(df: DataFrame, parts: list[str], key: str, count: str, k: int, key_desc: bool = False):
    order = [F.desc(count), F.desc(key) if key_desc else F.asc(key)]
    return top_k(df, parts, order, k).withColumn("rank", F.col("rank").cast("int"))


def _batch_index(ts, seconds: int):
    return F.floor(F.unix_micros(ts) / F.lit(seconds * MICROS)).cast("long")


# --- capture, preview and archive ------------------------------------------


def english_posts(posts: DataFrame) -> DataFrame:
    """Rows whose language is exactly ``en``, all columns unchanged, repeats kept."""
    return posts.where(P.lang_is(F.col("lang"), "en"))


def capture_english_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English posts as the capture job archives them."""
    return english_posts(statuses(spark, tables_dir)).select(*STATUS_COLUMNS)


def batch_preview(posts: DataFrame, batch_s: int = 5) -> DataFrame:
    """First row by ``(received_at, status_id)`` of every non-empty arrival batch.

    An aggregate, not a sort: ``min`` over a struct led by the ordering
    columns, combined partially before the shuffle.
    """
    first = F.min(F.struct("received_at", "status_id", *[c for c in STATUS_COLUMNS if c not in ("received_at", "status_id")]))
    batch_end = F.timestamp_seconds((_batch_index(F.col("received_at"), batch_s) + 1) * batch_s)
    return (
        posts.groupBy(batch_end.alias("batch_end"))
        .agg(first.alias("_f"))
        .select("batch_end", *[F.col(f"_f.{c}").alias(c) for c in STATUS_COLUMNS])
    )


def english_batch_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first English post of every five-second arrival batch."""
    return batch_preview(english_posts(statuses(spark, tables_dir)))


def escape_line(text):
    """Backslash, CR and LF escaped so that every text is exactly one line."""
    return F.replace(F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("\r"), F.lit("\\r")), F.lit("\n"), F.lit("\\n"))


def capped_batches(rows: DataFrame, batch_s: int, cap: int) -> DataFrame:
    """Rows of the arrival batches archived under a running cap, with ``batch_ms``.

    A batch is kept whole iff the rows of all earlier batches number at most
    ``cap``; so the batch that first crosses the cap is kept and no later one.
    """
    b = rows.withColumn("_b", _batch_index(F.col("received_at"), batch_s))
    per_batch = b.groupBy("_b").agg(F.count(F.lit(1)).alias("n"))
    running = prefix_sums(per_batch.select("_b", F.col("n").alias("upto")), [], "_b", ["upto"])
    ok = running.join(per_batch, "_b").where(F.col("upto") - F.col("n") <= cap)
    return b.join(ok.select("_b"), "_b", "left_semi").withColumn(
        "batch_ms", (F.col("_b") + 1) * batch_s * 1000
    ).drop("_b")


def archive_hindi_text_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Escaped Hindi post texts of the five-second batches archived before the cap of 1000 is passed."""
    rows = statuses(spark, tables_dir).where(P.lang_is(F.col("lang"), "hi") & F.col("text").isNotNull())
    kept = capped_batches(rows, 5, 1000)
    return kept.select(F.col("batch_ms").cast("bigint").alias("batch_ms"), escape_line(F.col("text")).alias("line"))


def archive_rows(posts: DataFrame) -> DataFrame:
    """Posts with the archive partition columns ``lang_key`` and ``day`` (UTC arrival day)."""
    key = F.lower(F.regexp_replace("lang", r"(?U)^\s+|\s+$", ""))
    lang_key = F.when(key.isNull() | (key == ""), F.lit("unknown")).otherwise(key)
    return posts.select(*STATUS_COLUMNS, lang_key.alias("lang_key"), utc_day(F.col("received_at")).alias("day"))


def archive_posts_by_language_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered post with its archive partition: normalized language and arrival day."""
    return archive_rows(statuses(spark, tables_dir))


def write_archive(rows: DataFrame, path: str, files_per_day: int = 8) -> None:
    """Write archive rows as Parquet partitioned by ``lang_key`` and ``day``.

    Dynamic partition overwrite replaces only the partitions present in
    ``rows``, so rerunning days already archived replaces them.  A day of one
    language is spread over ``files_per_day`` tasks and files by post.
    """
    (
        rows.repartition("lang_key", "day", F.pmod(F.xxhash64("status_id"), F.lit(files_per_day)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("lang_key", "day")
        .parquet(path)
    )


# --- running length ---------------------------------------------------------


def batch_lengths(posts: DataFrame, keys: list[str], batch_s: int = 1) -> DataFrame:
    """Posts and UTF-16 characters of each non-empty arrival batch, numbered by ``batch``."""
    return posts.groupBy(*keys, _batch_index(F.col("received_at"), batch_s).alias("batch")).agg(
        F.count(F.lit(1)).alias("total_posts"), F.sum(P.utf16_length(F.col("text"))).cast("bigint").alias("total_chars")
    )


def running_totals(lengths: DataFrame, keys: list[str], batch_s: int = 1) -> DataFrame:
    """Running count, characters and truncated average from ``batch_lengths``; parts of one batch are added up."""
    sums = prefix_sums(lengths, keys, "batch", ["total_posts", "total_chars"])
    return sums.select(
        *keys,
        F.timestamp_seconds((F.col("batch") + 1) * batch_s).alias("batch_end"),
        F.col("total_posts").cast("bigint").alias("total_posts"),
        F.col("total_chars").cast("bigint").alias("total_chars"),
        F.expr("total_chars div total_posts").alias("avg_length"),
    )


def running_length(posts: DataFrame, keys: list[str], batch_s: int = 1) -> DataFrame:
    """Running post count, UTF-16 character total and truncated average after each non-empty batch."""
    return running_totals(batch_lengths(posts, keys, batch_s), keys, batch_s)


def running_english_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count, UTF-16 total and average length of English posts after each one-second batch."""
    return running_length(_english(statuses(spark, tables_dir)), [])


def running_length_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running length report per stored language code."""
    posts = statuses(spark, tables_dir).where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    return running_length(posts, ["lang"]).select("lang", "batch_end", "total_posts", "total_chars", "avg_length")


# --- sliding hashtag and mention counts ------------------------------------


def _english_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = _english(statuses(spark, tables_dir)).where(F.col("created_at").isNotNull())
    return _tag_rows(posts.select("created_at", "text"))


def hashtag_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag counts of English posts for every hour-long window sliding by five minutes."""
    counts = sliding_counts(
        _english_tags(spark, tables_dir), F.col("created_at"), ["hashtag"], HASHTAG_WINDOW_S, HASHTAG_SLIDE_S
    )
    return counts.select("window_end", "hashtag", "count")


def top_hashtags(posts: DataFrame, window_s: int, slide_s: int, k: int = 10) -> DataFrame:
    """Top ``k`` hashtags of the given posts in each sliding window on ``created_at``."""
    tags = _tag_rows(posts.where(F.col("created_at").isNotNull()).select("created_at", "text"))
    segs = sliding_segments(tags, F.col("created_at"), ["hashtag"], window_s, slide_s, {"count": F.lit(1)})
    ranked = ranked_windows(segs, slide_s, "hashtag", "count", k)
    return ranked.select("window_end", F.col("rank").cast("int").alias("rank"), "hashtag", "count")


def top_hashtags_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten hashtags of English posts per hour-long window sliding by five minutes."""
    return top_hashtags(_english(statuses(spark, tables_dir)), HASHTAG_WINDOW_S, HASHTAG_SLIDE_S)


def top_mentions_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten mentioned accounts per hour-long window sliding by five minutes, all languages."""
    posts = statuses(spark, tables_dir).where(F.col("text").isNotNull() & F.col("created_at").isNotNull())
    rows = _tag_rows(posts.select("created_at", "text"), P.mentions, "mention")
    segs = sliding_segments(rows, F.col("created_at"), ["mention"], HASHTAG_WINDOW_S, HASHTAG_SLIDE_S, {"count": F.lit(1)})
    ranked = ranked_windows(segs, HASHTAG_SLIDE_S, "mention", "count", 10)
    return ranked.select("window_end", F.col("rank").cast("int").alias("rank"), "mention", "count")


def watermarked_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding hashtag counts as a stream with a ten-minute watermark reports them.

    Micro-batches are five-second buckets of arrival time.  A batch's
    watermark is the largest ``created_at`` of earlier batches minus 600 s; an
    occurrence counts only in windows ending after its batch's watermark.
    """
    delay_s, batch_s = 600, 5
    w, s = HASHTAG_WINDOW_S, HASHTAG_SLIDE_S
    posts = _english(statuses(spark, tables_dir)).where(F.col("created_at").isNotNull())
    posts = posts.select("created_at", "text", _batch_index(F.col("received_at"), batch_s).alias("_b"))
    per_batch = posts.groupBy("_b").agg(F.max(F.unix_micros("created_at")).alias("_mx"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select("_b", (F.max("_mx").over(earlier) - delay_s * MICROS).alias("_wm"))
    tags = _tag_rows(posts).join(marks, "_b")
    t = F.unix_micros("created_at")
    first_end = (F.floor(t / F.lit(s * MICROS)) + 1) * s
    last_end = F.floor((t + F.lit(w * MICROS)) / F.lit(s * MICROS)) * s
    open_from = F.floor(F.col("_wm") / F.lit(s * MICROS)) * s + s
    start = F.when(F.col("_wm").isNull(), first_end).otherwise(F.greatest(first_end, open_from))
    seq = F.sequence(start.cast("long"), last_end.cast("long"), F.lit(s).cast("long"))
    ends = tags.select("hashtag", F.explode(F.when(start <= last_end, seq)).alias("_e"))
    return ends.groupBy(F.timestamp_seconds("_e").alias("window_end"), "hashtag").agg(F.count(F.lit(1)).alias("count"))


# --- per-day and per-hour hashtag reports -----------------------------------


def top_hashtags_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten hashtags per stored language code and UTC day of ``created_at``."""
    posts = statuses(spark, tables_dir).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("created_at").isNotNull()
    )
    counts = _tag_rows(posts).groupBy("lang", utc_day(F.col("created_at")).alias("day"), "hashtag").agg(
        F.count(F.lit(1)).alias("count")
    )
    return _ranked(counts, ["lang", "day"], "hashtag", "count", 10).select("lang", "day", "rank", "hashtag", "count")


def hashtag_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hashtag: first appearance (time and post), uses and distinct posts, all languages."""
    posts = statuses(spark, tables_dir).where(F.col("text").isNotNull() & F.col("created_at").isNotNull())
    first = F.min(F.struct("created_at", "status_id"))
    return (
        _tag_rows(posts.select("status_id", "created_at", "text"))
        .groupBy("hashtag")
        .agg(first.alias("_f"), F.count(F.lit(1)).alias("uses"), F.count_distinct("status_id").alias("posts"))
        .select("hashtag", F.col("_f.created_at").alias("first_seen"), F.col("_f.status_id").alias("first_status_id"), "uses", "posts")
    )


def distinct_authors_per_hashtag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hashtag of English posts: uses, distinct posts and distinct authors."""
    tags = _tag_rows(_english(statuses(spark, tables_dir)).select("status_id", "author", "text"))
    return tags.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("uses"),
        F.count_distinct("status_id").alias("posts"),
        F.count_distinct("author.user_id").alias("authors"),
    )


def trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the five English hashtags that grew most against the previous hour."""
    posts = _english(statuses(spark, tables_dir)).where(F.col("created_at").isNotNull())
    counts = _tag_rows(posts.select("created_at", "text")).groupBy(
        utc_hour(F.col("created_at")).alias("hour"), "hashtag"
    ).agg(F.count(F.lit(1)).alias("count"))
    prev = counts.select(
        (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("_h"), F.col("hashtag").alias("_t"), F.col("count").alias("_pc")
    )
    joined = counts.where(F.col("count") >= 5).join(
        prev, (F.col("hour") == F.col("_h")) & (F.col("hashtag") == F.col("_t")), "left"
    )
    scored = joined.select(
        "hour", "hashtag", "count",
        F.coalesce(F.col("_pc"), F.lit(0)).cast("bigint").alias("prev_count"),
    ).withColumn("growth", F.col("count").cast("double") / (F.col("prev_count") + 1))
    ranked = top_k(scored, ["hour"], [F.desc("growth"), F.desc("count"), F.asc("hashtag")], 5)
    return ranked.select("hour", F.col("rank").cast("int").alias("rank"), "hashtag", "count", "prev_count", "growth")


def approx_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the ten most used English hashtags per UTC day, from a summary of 2,000 counters a day.

    Estimates exceed exact counts by less than a two-thousandth of the day's hashtags and never fall below them.
    """
    posts = _english(statuses(spark, tables_dir)).where(F.col("created_at").isNotNull())
    tags = _tag_rows(posts.select(utc_day(F.col("created_at")).alias("day"), "text"))
    return top_items(tags, "day", "hashtag", k=10, size=2000)


def hashtag_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many English posts hold each pair of different hashtags, for pairs that two posts or more hold."""
    tags = _tag_rows(_english(statuses(spark, tables_dir)).select("status_id", "text"))
    pairs = frequent_pairs(tags, "status_id", "hashtag", least=2)
    return pairs.select(F.col("first").alias("tag_a"), F.col("second").alias("tag_b"), F.col("baskets").alias("posts"))


def approx_distinct_hashtags_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: English posts holding a hashtag, and an estimate of distinct hashtags (HyperLogLog++)."""
    posts = _english(statuses(spark, tables_dir)).where(F.col("created_at").isNotNull())
    tags = posts.select(utc_hour(F.col("created_at")).alias("hour"), P.hashtags(F.col("text")).alias("tags"))
    tags = tags.where(F.size("tags") > 0)
    per_post = tags.groupBy("hour").agg(F.count(F.lit(1)).alias("posts"))
    distinct = tags.select("hour", F.explode("tags").alias("t")).groupBy("hour").agg(
        F.approx_count_distinct("t", 0.01).alias("distinct_tags")
    )
    return per_post.join(distinct, "hour").select("hour", "posts", "distinct_tags")


# --- languages, lengths and volumes -----------------------------------------


def late_post_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of ``created_at`` and stored language: posts and posts later than a minute, hour, day."""
    posts = statuses(spark, tables_dir).where(F.col("created_at").isNotNull())
    lag = lag_seconds(F.col("received_at"), F.col("created_at"))
    return posts.select(utc_day(F.col("created_at")).alias("day"), "lang", lag.alias("lag")).groupBy("day", "lang").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("lag") > 60).alias("late_60s"),
        F.count_if(F.col("lag") > 3600).alias("late_1h"),
        F.count_if(F.col("lag") > 86400).alias("late_1d"),
        F.max("lag").alias("max_lag_s"),
    )


def post_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per language and UTF-16 length bucket of twenty (280 and longer share one bucket)."""
    posts = statuses(spark, tables_dir).where(F.col("text").isNotNull())
    n = P.utf16_length(F.col("text"))
    bucket = F.least(F.floor(n / 20) * 20, F.lit(280)).cast("int")
    return posts.groupBy("lang", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("posts"))


def post_volume_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour and stored language: deliveries, distinct posts and distinct authors."""
    posts = statuses(spark, tables_dir).where(F.col("created_at").isNotNull())
    return posts.groupBy(utc_hour(F.col("created_at")).alias("hour"), "lang").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("status_id").alias("posts"),
        F.count_distinct("author.user_id").alias("authors"),
    )


def approx_post_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: posts and approximate 50th, 90th and 99th percentile of UTF-16 length."""
    posts = statuses(spark, tables_dir).where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    n = P.utf16_length(F.col("text"))
    q = F.percentile_approx(n, [0.5, 0.9, 0.99], 10000)
    return posts.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"), q.alias("_q")).select(
        "lang", "posts",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_distinct_authors_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored language and UTC day: exact posts and approximate distinct authors."""
    posts = statuses(spark, tables_dir).where(F.col("created_at").isNotNull() & F.col("author.user_id").isNotNull())
    return posts.groupBy("lang", utc_day(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.approx_count_distinct("author.user_id", 0.01).alias("authors"),
    )


# --- authors, reposts and deliveries ----------------------------------------


def top_posting_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten authors by distinct posts per UTC day."""
    posts = statuses(spark, tables_dir).where(
        F.col("author.user_id").isNotNull() & F.col("created_at").isNotNull()
    )
    counts = posts.groupBy(utc_day(F.col("created_at")).alias("day"), F.col("author.user_id").alias("user_id")).agg(
        F.count_distinct("status_id").alias("posts")
    )
    return _ranked(counts, ["day"], "user_id", "posts", 10).select("day", "rank", "user_id", "posts")


def top_reposted_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of the repost, the ten originals reposted by the most distinct posts."""
    posts = statuses(spark, tables_dir).where(
        F.col("repost_of_status_id").isNotNull() & F.col("created_at").isNotNull()
    )
    counts = posts.groupBy(utc_day(F.col("created_at")).alias("day"), "repost_of_status_id").agg(
        F.count_distinct("status_id").alias("reposts")
    )
    return _ranked(counts, ["day"], "repost_of_status_id", "reposts", 10).select(
        "day", "rank", "repost_of_status_id", "reposts"
    )


def first_deliveries(posts: DataFrame) -> DataFrame:
    """One row per ``status_id``: the earliest delivery, with the number of deliveries."""
    first = F.min(F.struct("received_at", *[c for c in STATUS_COLUMNS if c != "received_at"]))
    return posts.groupBy("status_id").agg(first.alias("_f"), F.count(F.lit(1)).alias("deliveries")).select(
        *[F.col(f"_f.{c}").alias(c) for c in STATUS_COLUMNS], "deliveries"
    )


def dedupe_status_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered posts collapsed to their first delivery, with the delivery count."""
    return first_deliveries(statuses(spark, tables_dir))


def redeliveries_dropped(posts: DataFrame, horizon_s: int = 86400, new: str | None = None) -> DataFrame:
    """Rows with no earlier delivery of the same post within ``horizon_s`` before them.

    Identical ``(status_id, received_at)`` rows are copies and give one row.
    With ``new``, a BOOLEAN column, only rows where it is true are returned; the
    others are earlier deliveries to compare with.
    """
    order = [F.col("received_at"), F.col(new)] if new else [F.col("received_at")]
    w = Window.partitionBy("status_id").orderBy(*order)
    distinct = posts.dropDuplicates(["status_id", "received_at", *([new] if new else [])])
    gap = lag_seconds(F.col("received_at"), F.col("_prev"))
    first = distinct.withColumn("_prev", F.lag("received_at").over(w)).where(F.col("_prev").isNull() | (gap > horizon_s))
    return (first.where(F.col(new)) if new else first).select(*STATUS_COLUMNS)


def stream_dedupe_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts without redeliveries inside a 24-hour horizon."""
    return redeliveries_dropped(statuses(spark, tables_dir))


# --- reply threads and hashtag clusters -------------------------------------


def _reply_forest(posts: DataFrame) -> DataFrame:
    """One node per post with its parent, when the parent post is in the table."""
    nodes = posts.groupBy("status_id").agg(
        F.first("in_reply_to_status_id", ignorenulls=True).alias("reply_to"),
        F.first("author.user_id", ignorenulls=True).alias("user_id"),
    )
    ids = nodes.select(F.col("status_id").alias("_pid"))
    return nodes.join(ids, nodes["reply_to"] == ids["_pid"], "left").select(
        F.col("status_id").alias("id"), F.col("_pid").alias("parent"), "user_id"
    )


def reply_thread_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post: its depth in its reply thread and the thread's root post."""
    from sluice.operators.graph import chain_roots

    forest = _reply_forest(statuses(spark, tables_dir))
    roots = chain_roots(forest.select("id", "parent"))
    return roots.select(F.col("id").alias("status_id"), "depth", F.col("root").alias("root_status_id"))


def reply_thread_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reply thread with at least one reply: posts, deepest level and distinct authors."""
    from sluice.operators.graph import chain_roots

    forest = _reply_forest(statuses(spark, tables_dir))
    roots = chain_roots(forest.select("id", "parent")).where(F.col("root").isNotNull())
    authors = statuses(spark, tables_dir).select(F.col("status_id").alias("id"), F.col("author.user_id").alias("uid"))
    sizes = roots.groupBy(F.col("root").alias("root_status_id")).agg(
        F.count(F.lit(1)).alias("posts"), F.max("depth").cast("int").alias("max_depth")
    ).where(F.col("posts") >= 2)
    distinct_authors = roots.join(authors, "id").groupBy(F.col("root").alias("root_status_id")).agg(
        F.count_distinct("uid").alias("authors")
    )
    return sizes.join(distinct_authors, "root_status_id", "left").select(
        "root_status_id", "posts", "max_depth", F.coalesce(F.col("authors"), F.lit(0)).cast("bigint").alias("authors")
    )


def hashtag_cooccurrence_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags of English posts grouped into clusters linked by sharing a post.

    Each post links its hashtags to the post's smallest hashtag (a star, so
    a post with many hashtags adds edges linear in their number); the stars
    connect exactly the same clusters as all pairs would.
    """
    from sluice.operators.graph import connected_components

    tags = _english(statuses(spark, tables_dir)).select(P.hashtags(F.col("text")).alias("tags"))
    tags = tags.where(F.size("tags") > 0).select(F.array_min("tags").alias("hub"), F.explode("tags").alias("tag"))
    edges = tags.where(F.col("tag") != F.col("hub")).select(F.col("tag").alias("src"), F.col("hub").alias("dst"))
    vertices = tags.select(F.col("tag").alias("v"))
    comps = connected_components(edges, vertices)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("v").alias("hashtag"), F.col("component").alias("cluster"), F.col("cluster_size").cast("bigint")
    )


POSTS_BY_LANGUAGE_SQL = "SELECT lang, count(*) AS posts, count(text) AS with_text FROM posts GROUP BY lang"


def stream_sql_over_posts(spark: SparkSession, tables_dir: str, query: str = POSTS_BY_LANGUAGE_SQL) -> DataFrame:
    """Stream the post table through a named view ``posts`` and run SQL over it continuously.

    The feed is replayed as a file stream with its declared schema, whether
    the table is one file or a folder of them.  The SQL result is kept as a
    table in the shared folder and returned once the stream has taken all
    available files.  Each call has its own folders.
    """
    from sluice.streaming.jobs import run_until_idle, sql_over_stream

    folder = new_folder(spark, "post_sql")
    stream = replay_table(spark, tables_dir, "statuses")
    run_until_idle(sql_over_stream(stream, "posts", query, "post_sql", f"{folder}/table", "complete", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/table")


def hourly_hashtag_rollup_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly hashtag counts of English posts, kept up to date by a stream over the feed, late posts included."""
    from sluice.streaming import jobs

    folder = new_folder(spark, "hourly_hashtags")
    stream = replay_table(spark, tables_dir, "statuses")
    jobs.run_until_idle(jobs.hourly_hashtag_rollup(stream, f"{folder}/table", f"{folder}/checkpoint"))
    return jobs.read_hourly_rollup(spark, f"{folder}/table")


def compact_post_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of an archive of English posts that merges the small files of finished days, built by a stream over the feed."""
    from sluice.streaming import jobs, stored

    folder = new_folder(spark, "post_archive")
    stream = replay_table(spark, tables_dir, "statuses")
    # Nobody else reads this archive, so replaced files can go at once.
    jobs.run_until_idle(stored.compacting_archive(stream, f"{folder}/archive", f"{folder}/checkpoint", keep_s=0))
    return stored.archive_days(spark, f"{folder}/archive")


def normalized_hashtag_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top twenty hashtags per day over all languages, with spellings of one tag counted together."""
    posts = statuses(spark, tables_dir).where(F.col("text").isNotNull() & F.col("created_at").isNotNull())
    tags = posts.select(utc_day(F.col("created_at")).alias("day"), F.explode(P.folded_hashtags(F.col("text"))).alias("tag"))
    counts = tags.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("count"))
    return _ranked(counts, ["day"], "tag", "count", 20).select("day", "rank", "tag", "count")


def post_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post: its replies and reposts, the authors behind them, and the seconds to the first of them."""
    parts = ["created_at", F.col("author.user_id").alias("author_id"), "in_reply_to_status_id", "repost_of_status_id"]
    posts = statuses(spark, tables_dir).groupBy("status_id").agg(F.min_by(F.struct(*parts), "received_at").alias("p"))
    posts = posts.select("status_id", "p.*")
    links = F.array(
        F.struct(F.col("in_reply_to_status_id").alias("target"), F.lit(1).alias("reply")),
        F.struct(F.col("repost_of_status_id").alias("target"), F.lit(0).alias("reply")),
    )
    responses = posts.select("status_id", "created_at", "author_id", F.inline(links)).where("target <> status_id")
    per_post = responses.groupBy("target").agg(
        F.sum("reply").alias("replies"),
        F.sum(1 - F.col("reply")).alias("reposts"),
        F.count_distinct("author_id").alias("responders"),
        F.min("created_at").alias("first"),
    )
    waited = (F.unix_micros("first") - F.unix_micros("created_at")) / MICROS
    return posts.join(per_post, F.col("status_id") == F.col("target"), "left").select(
        "status_id",
        "author_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("replies", "reposts", "responders")],
        waited.cast("double").alias("first_response_s"),
    )
