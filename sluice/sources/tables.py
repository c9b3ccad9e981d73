"""Schemas and readers for the three raw inputs.

* ``statuses``: the typed post feed, one row per delivery.
* ``status_payloads``: landed JSON lines of a second post channel.
* ``access_lines``: raw web-server access-log lines.

Tables are Parquet, one file or directory per table under a tables folder.
Streams read the same files with a declared schema (file sources never infer
one), so a folder of landed Parquet or JSON files replays as a stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AUTHOR_TYPE = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("followers_count", T.IntegerType()),
        T.StructField("verified", T.BooleanType()),
    ]
)

STATUSES_SCHEMA = T.StructType(
    [
        T.StructField("status_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("author", AUTHOR_TYPE),
        T.StructField("in_reply_to_status_id", T.LongType()),
        T.StructField("repost_of_status_id", T.LongType()),
    ]
)

STATUS_COLUMNS = [f.name for f in STATUSES_SCHEMA.fields]

PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

ACCESS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

SCHEMAS = {
    "statuses": STATUSES_SCHEMA,
    "status_payloads": PAYLOADS_SCHEMA,
    "access_lines": ACCESS_LINES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the raw tables as a batch DataFrame with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "statuses")


def status_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "status_payloads")


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_lines")


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Stream the Parquet files landing in ``source_dir`` with a declared schema.

    ``glob`` restricts the files taken (``pathGlobFilter``); files are taken
    oldest first, ``max_files_per_trigger`` at a time.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source_dir)


def read_text_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream new text files from a directory, one ``value`` row per line."""
    reader = spark.readStream.option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(source_dir)


def replay_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the raw tables as a stream of its files, whether it is one file or a folder."""
    # As a pattern, the path may name a file as well as a folder; a plain path must be a folder.
    path = table_path(tables_dir, name)
    return read_parquet_stream(spark, f"{path[:-1]}[{path[-1]}]", SCHEMAS[name])
