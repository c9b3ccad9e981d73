"""Session settings the library relies on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that every machine of the cluster can read and write.

    ``spark.checkpoint.dir`` names it, in the session's settings or in those
    the application started with.  Where it is unset, a folder under the
    session's warehouse directory takes its place, which the cluster shares
    as well.  The answer is the same each time an application starts.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Directory for ``DataFrame.checkpoint``; sets it to the shared folder where none is set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(spark))
    return sc.getCheckpointDir()


def stream_checkpoint(spark: SparkSession, query_name: str, location: str | None = None) -> str:
    """Checkpoint location of one streaming query: ``location``, or a folder named for the query.

    Every query has its own folder below the shared one, at a path that stays
    the same over restarts: Spark's own checkpoint directory would not do, as
    Spark adds a new random folder to it each time an application starts.
    """
    return location or f"{shared_folder(spark)}/streams/{query_name}"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing has used yet."""
    return f"{shared_folder(spark)}/results/{name}-{uuid.uuid4().hex}"
