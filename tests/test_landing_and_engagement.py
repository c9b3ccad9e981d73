import os

import pytest
from pyspark.sql import functions as F

from sluice.functions.posts import folded_hashtags
from sluice.plans import posts
from sluice.sources.tables import STATUSES_SCHEMA

from .conftest import tables_root
from .test_streaming import rows


def test_spellings_of_a_tag_fold_together(spark):
    text = "#Café, ＃CAFÉ. ##x_ #! # a#b　#Ａ１\n#b"
    got = spark.createDataFrame([(text,)], "t string").select(folded_hashtags(F.col("t"))).first()[0]
    assert got == ["#café", "#café", "#x_", "#a1", "#b"]


def test_engagement_of_posts(spark, scratch_dir):
    """Made-up posts: 1 is answered by 2 and 3, reposted by 3 and, delivered twice, by 4; 5 answers itself and a missing post."""
    row = lambda i, at, got, user, reply=None, repost=None: (i, at, got, "en", "t", (user, "n", 1, False) if user else None, reply, repost)
    data = [
        row(1, 100, 100, 9), row(2, 103, 104, 8, 1), row(3, None, 105, 9, 1, 1), row(4, 102, 106, 7, None, 1),
        row(4, 102, 120, 7, None, 1), row(5, 110, 111, None, 5, 77),
    ]
    frame = spark.createDataFrame(
        data, "status_id long, c long, r long, lang string, text string,"
        "author struct<user_id: long, screen_name: string, followers_count: int, verified: boolean>,"
        "in_reply_to_status_id long, repost_of_status_id long",
    ).withColumns({"created_at": F.timestamp_seconds("c"), "received_at": F.timestamp_seconds("r")})
    frame.select(*STATUSES_SCHEMA.names).write.parquet(f"{scratch_dir}/statuses.parquet")
    got = {tuple(r) for r in posts.post_engagement(spark, scratch_dir).collect()}
    none = [(i, u, 0, 0, 0, None) for i, u in ((2, 8), (3, 9), (4, 7), (5, None))]
    assert got == {(1, 9, 2, 2, 3, 2.0), *none}


def test_hourly_hashtags_equal_one_count_over_the_table(spark):
    tables = os.path.join(tables_root(), "sf0.001")
    table = posts.capture_english_posts(spark, tables).where("text IS NOT NULL AND created_at IS NOT NULL")
    tags = table.select(F.date_trunc("hour", "created_at").alias("hour"), F.explode(F.split(F.rtrim("text"), " ")).alias("hashtag"))
    want = tags.where(F.col("hashtag").startswith("#")).groupBy("hour", "hashtag").count()
    assert rows(posts.hourly_hashtag_rollup_upsert(spark, tables)) == rows(want)
