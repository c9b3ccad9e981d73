"""Reports that follow the traffic of the web servers: as it arrives, and beside the posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.config import new_folder
from sluice.functions import logs as L
from sluice.functions import posts as P
from sluice.functions.timecols import utc_day
from sluice.sources.tables import access_lines, replay_table, statuses
from sluice.streaming import jobs

TAG_PAGE = "/hashtag/"


def tag_key(name):
    """A hashtag's name in lower case without what follows its last letter, digit or ``_``; empty if it has none."""
    return F.regexp_extract(F.lower(name), r"(?s)^(.*[\p{L}\p{Nd}_]\p{M}*)", 1)


def hashtag_page_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and hashtag: uses in posts, and requests for the hashtag's page."""
    pages = L.parsed_lines(access_lines(spark, tables_dir)).where(F.col("url").startswith(TAG_PAGE))
    name = F.substring_index(F.substring("url", len(TAG_PAGE) + 1, 1 << 30), "?", 1)
    # Counted per written form first, so that each form is decoded once.
    pages = pages.groupBy(utc_day(F.col("ts")).alias("day"), name.alias("name")).agg(F.count("*").alias("requests"))
    pages = pages.withColumn("name", L.unescaped(F.col("name")))
    posts = statuses(spark, tables_dir).select(utc_day(F.col("created_at")).alias("day"), F.explode(P.hashtags(F.col("text"))).alias("tag"))
    posts = posts.groupBy("day", F.substring("tag", 2, 1 << 30).alias("name")).agg(F.count("*").alias("uses"))
    both = posts.unionByName(pages, allowMissingColumns=True).select("day", tag_key(F.col("name")).alias("tag"), "uses", "requests")
    return both.where("day IS NOT NULL AND tag <> ''").groupBy("day", "tag").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("uses", "requests")]
    )


def live_log_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of the error-ratio alarm on arrival time, each with the ten URLs most requested just before.

    A stream stores counts per second and URL; from them come the verdict and the ten top URLs of
    every second, both kept as tables, and the notifications.
    """
    folder = new_folder(spark, "monitor")
    stream = replay_table(spark, tables_dir, "access_lines")
    jobs.run_until_idle(jobs.arrival_counts(stream, f"{folder}/counts", checkpoint=f"{folder}/checkpoint"))
    return jobs.write_monitor_reports(spark, f"{folder}/counts", folder)
