"""Streams that keep a stored table up to date, rewrite parts of it and leave it readable throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.functions import posts as P
from sluice.functions.payloads import with_payload_fields
from sluice.functions.timecols import MICROS, utc_day
from sluice.sources.snapshots import SnapshotTable
from sluice.sources.tables import STATUSES_SCHEMA
from sluice.streaming.jobs import _start

# --- the current posts of both channels ---------------------------------------

VERSIONS_SCHEMA = (
    T.StructType()
    .add("status_id", "long").add("day", "date").add("received_at", "timestamp")
    .add("origin", "string").add("file_name", "string").add("line_no", "long")
    .add("created_at", "timestamp").add("lang", "string").add("text", "string")
    .add("user_id", "long").add("screen_name", "string")
    .add("deleted", "boolean").add("change", "string").add("current", "boolean")
)
#: What a delivery says about a post.
DELIVERED = ["received_at", "origin", "file_name", "line_no", "created_at", "lang", "text", "user_id", "screen_name"]


def deliveries(feed: DataFrame, payloads: DataFrame) -> DataFrame:
    """Posts of both channels and delete notices (``deleted``) in one form, repeats kept."""
    posts = feed.select(
        "status_id", "received_at", F.lit("feed").alias("origin"), F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"), "created_at", "lang", "text", "author.user_id", "author.screen_name",
        F.lit(False).alias("deleted"),
    )
    lines = with_payload_fields(payloads).where("reason IS NULL OR deleted_status_id IS NOT NULL")
    landed = lines.withColumns({
        "deleted": F.col("deleted_status_id").isNotNull(),
        "status_id": F.coalesce("deleted_status_id", "status_id"),
        "origin": F.lit("payload"),
    })
    both = posts.unionByName(landed.select(*posts.columns))
    return both.withColumn("day", utc_day(F.col("received_at")))


def post_versions(rows: DataFrame) -> DataFrame:
    """Each post as it stood after every day on which something arrived for it.

    ``rows`` are :func:`deliveries`, stored versions, or both.  The day's latest delivery counts; on equal
    times the feed's, then the smallest file and line.  From the day of the first delete notice on, the post
    is gone, whatever else arrives.  ``change`` tells how language or text differ from the day before, and
    ``current`` marks the newest version.  Adding rows again, or in another order, gives the same versions.
    """
    place = F.struct((-F.unix_micros("received_at")).alias("t"), "origin", "file_name", "line_no")
    days = rows.groupBy("status_id", "day").agg(
        F.min_by(F.struct(*DELIVERED), F.when(~F.col("deleted"), place)).alias("v"), F.bool_or("deleted").alias("deleted")
    )
    # Neighbouring ids stay together, so that a task writes to few parts of the table.
    days = days.repartitionByRange("status_id")
    post = Window.partitionBy("status_id")
    days = days.withColumn("gone", F.min(F.when(F.col("deleted"), F.col("day"))).over(post)).where("gone IS NULL OR day <= gone")
    before, first = F.lag("v").over(post.orderBy("day")), F.lag("day").over(post.orderBy("day")).isNull()
    same = F.col("v.lang").eqNullSafe(before["lang"]) & F.col("v.text").eqNullSafe(before["text"])
    change = (
        F.when(F.col("deleted"), F.when(~first, "delete")).when(first, "insert").when(~same, "update")
    )
    newest = F.lead("day").over(post.orderBy("day")).isNull()
    days = days.select("status_id", "day", "v", "deleted", change.alias("change"), newest.alias("current"))
    kept = F.when(~F.col("deleted"), F.col("v"))
    return days.select("status_id", "day", *[kept[c].alias(c) for c in DELIVERED], "deleted", "change", "current")


def post_table(spark: SparkSession, table_dir: str, keep_s: float = 3600) -> SnapshotTable:
    """The stored posts.  Ids grow with time, so each part holds the posts of about 19 hours; there are at most 65,536."""
    return SnapshotTable(spark, table_dir, VERSIONS_SCHEMA, "part", keep_s)


def sync_posts(
    feed: DataFrame, payloads: DataFrame, table_dir: str, checkpoint: str | None = None, available_now: bool = True, keep_s: float = 3600
) -> StreamingQuery:
    """Keep the stored posts in step with the feed, the landed payloads and their delete notices.

    A micro-batch rewrites the parts of the table that hold its posts and leaves the others alone.  The
    snapshot names the last batch applied, so a batch that is run again changes nothing.  The channels may
    run ahead of each other: late rows correct the days that they belong to.
    """
    table = post_table(feed.sparkSession, table_dir, keep_s)
    part = F.shiftright("status_id", 48).alias("part")

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = table.state()
        if batch_id <= state["batch"]:
            return
        batch = batch.persist()
        try:
            touched = [str(r["part"]) for r in batch.select(part).distinct().collect()]
            stored = table.read(touched).select(*batch.columns)
            written = table.write(post_versions(stored.unionByName(batch)).select(part, "*"), f"batch-{batch_id}")
            table.publish(state, batch=batch_id, folders=state["folders"] | {k: [f] for k, f in written.items()})
        finally:
            batch.unpersist()

    return _start(deliveries(feed, payloads), "sync_posts", checkpoint, handle, available_now=available_now)


def read_posts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current row of every post that is not deleted."""
    return post_table(spark, table_dir).read().where("current AND NOT deleted").drop("day", "deleted", "change", "current")


def read_post_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Posts that each day inserted, updated or deleted, with their new language and text."""
    return post_table(spark, table_dir).read().where("change IS NOT NULL").select("day", "status_id", "change", "lang", "text")


# --- an archive that merges its small files -------------------------------------


def post_archive(spark: SparkSession, archive_dir: str, keep_s: float = 3600) -> SnapshotTable:
    """Archived posts by UTC day of arrival."""
    return SnapshotTable(spark, archive_dir, STATUSES_SCHEMA, "day", keep_s)


def is_merged(folders: list[str]) -> bool:
    return len(folders) == 1 and folders[0].startswith("merged-")


def merge_finished_days(archive: SnapshotTable) -> None:
    """Merge the files of every day that is over into few.  A run that fails on the way changes nothing."""
    state = archive.state()
    due = [day for day, folders in state["folders"].items() if day < state["newest_day"] and not is_merged(folders)]
    if due:
        rows = archive.read(due).withColumn("day", utc_day(F.col("received_at"))).hint("rebalance", "day")
        written = archive.write(rows, "merged")
        archive.publish(state, folders=state["folders"] | {day: [f] for day, f in written.items()})


def compacting_archive(
    posts: DataFrame, archive_dir: str, checkpoint: str | None = None, lang: str = "en", available_now: bool = True, keep_s: float = 3600
) -> StreamingQuery:
    """Archive every delivered post of one language and merge each day's files once a post of a later day has arrived.

    Posts that come for a day already merged are added to it, and the day is merged again.
    """
    archive = post_archive(posts.sparkSession, archive_dir, keep_s)
    dated = posts.withColumn("day", utc_day(F.col("received_at")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = archive.state()
        if batch_id > state["batch"]:
            newest = batch.agg(F.max("day").cast("string")).first()[0]
            folders = dict(state["folders"])
            for day, folder in archive.write(batch.where(P.lang_is(F.col("lang"), lang)), f"batch-{batch_id}").items():
                folders[day] = [*folders.get(day, []), folder]
            archive.publish(state, batch=batch_id, folders=folders, newest_day=max(newest or "", state.get("newest_day", "")))
        merge_finished_days(archive)

    return _start(dated, f"compacting_archive_{lang}", checkpoint, handle, available_now=available_now)


def archive_days(spark: SparkSession, archive_dir: str, batch_s: int = 5) -> DataFrame:
    """Per archived day: arrival batches of ``batch_s`` seconds that hold posts, posts, and whether its files are merged."""
    archive = post_archive(spark, archive_dir)
    merged = [day for day, folders in archive.state()["folders"].items() if is_merged(folders)]
    batches = archive.read().groupBy(F.floor(F.unix_micros("received_at") / F.lit(batch_s * MICROS)).alias("b")).agg(F.count("*").alias("n"))
    # A day holds a whole number of batches when batch_s divides it.
    day = utc_day(F.timestamp_seconds(F.col("b") * batch_s))
    return batches.groupBy(day.alias("day")).agg(F.count("*").alias("batches"), F.sum("n").alias("posts")).withColumn(
        "merged", F.col("day").cast("string").isin(merged)
    )
