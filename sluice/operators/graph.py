"""Iterative graph operators: reply-chain roots and connected components.

Both run a few rounds of joins and aggregates driven from the Spark driver;
the driver only reads one count per round.  Each round's result is
checkpointed (``DataFrame.checkpoint``) into the session's checkpoint
directory so that lineage stays short and a lost executor recomputes at most
one round.  The directory comes from ``spark.checkpoint.dir``; see
``sluice.config.ensure_checkpoint_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.config import ensure_checkpoint_dir


def chain_roots(nodes: DataFrame) -> DataFrame:
    """Root and depth of every node of a forest given as ``(id, parent)``.

    ``parent`` must be NULL or the id of another row.  Pointer jumping: each
    round a node's pointer moves to its pointer's pointer and the step counts
    add up, so a chain of length ``d`` resolves in about ``log2(d)`` rounds.
    A node whose steps revisit a node (a cycle, or a chain into one) never
    reaches a root; once its step count exceeds the number of nodes it is
    reported with NULL ``root`` and ``depth``.

    Returns ``id``, ``root`` (BIGINT) and ``depth`` (INT).
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    n = nodes.count()
    state = nodes.select(
        F.col("id"),
        F.col("parent").alias("ptr"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("d"),
    ).checkpoint()
    while True:
        nxt = state.select(F.col("id").alias("_nid"), F.col("ptr").alias("_nptr"), F.col("d").alias("_nd"))
        joined = state.join(nxt, state["ptr"] == nxt["_nid"], "left")
        jump = F.col("_nptr").isNotNull() & (F.col("d") <= n)
        state = joined.select(
            "id",
            F.when(jump, F.col("_nptr")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(jump, F.col("d") + F.col("_nd")).otherwise(F.col("d")).alias("d"),
            jump.alias("_moved"),
        ).checkpoint()
        if state.where(F.col("_moved")).limit(1).count() == 0:
            break
        state = state.drop("_moved")
    resolved = F.col("d") <= n
    return state.select(
        "id",
        F.when(resolved, F.coalesce(F.col("ptr"), F.col("id"))).alias("root"),
        F.when(resolved, F.col("d")).cast("int").alias("depth"),
    )


def connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Smallest vertex of each vertex's connected component.

    ``edges`` has ``src`` and ``dst``; ``vertices`` has ``v`` (isolated vertices
    form components of their own).  Two steps alternate until no edge changes:
    the large star links every larger neighbour of a vertex to the smallest
    vertex around it, the small star does the same for the smaller
    neighbours.  Chains shrink by a factor each round, whatever their order.
    The smallest neighbour comes from an aggregate that combines partially and
    a join that Spark can split, so a vertex of huge degree costs no single task.

    Rows with a NULL end link nothing.  Returns ``v`` and ``component``.
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    a, b = F.col("src"), F.col("dst")
    links = edges.where(a != b).select(F.greatest(a, b).alias("v"), F.least(a, b).alias("r")).distinct().checkpoint()
    before = None
    while (state := _fingerprint(links)) != before:
        before = state
        links = _small_star(_large_star(links)).checkpoint()
    roots = links.select("v", F.col("r").alias("component"))
    return vertices.select("v").distinct().join(roots, "v", "left").select(
        "v", F.coalesce("component", "v").alias("component")
    )


def _large_star(links: DataFrame) -> DataFrame:
    ends = F.array(F.struct(F.col("v").alias("a"), F.col("r").alias("b")), F.struct(F.col("r").alias("a"), F.col("v").alias("b")))
    around = links.select(F.inline(ends))
    smallest = around.groupBy("a").agg(F.min(F.least("a", "b")).alias("r"))
    return around.where(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("b").alias("v"), "r").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("v").agg(F.min("r").alias("m"))
    moved = links.join(smallest, "v").where(F.col("r") != F.col("m")).select(F.col("r").alias("v"), F.col("m").alias("r"))
    return moved.unionByName(smallest.withColumnRenamed("m", "r")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Count and order-free hash of the links: equal for equal sets."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "r"))).first())
