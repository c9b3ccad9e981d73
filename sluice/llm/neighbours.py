"""Approximate nearest neighbours by a forest of random-projection trees.

Every inner node of a tree splits space by a random direction at the median of
its sample.  A query walks all trees from one shared priority queue: the
branch that lies nearest to the query, in whichever tree, is opened next, until
the opened leaves hold enough vectors.  Leaf members are then compared exactly.

Trees are fitted on a bounded sample; every vector is indexed.  Leaves and
probes meet in a shuffle, so neither side has to fit on one machine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.config import ensure_checkpoint_dir

#: Vectors on which the trees are fitted, and those that a leaf keeps of them at least.
SAMPLE, LEAST = 20_000, 8
#: Leaves of a tree, which keep what a query finds in proportion to the queries, and the vectors that one group compares at most.
LEAVES, GROUP = 64, 16_384
#: A query looks at this many leaf members at least, counted over all trees.
MEMBERS = 6000


@dataclass
class Tree:
    """Nodes in arrays: direction and threshold of inner nodes, and the two children; leaves have children -1."""

    directions: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), np.int64)
        while (inner := np.flatnonzero(self.children[node, 0] >= 0)).size:
            at = node[inner]
            side = np.einsum("ij,ij->i", vectors[inner], self.directions[at]) > self.thresholds[at]
            node[inner] = self.children[at, side.astype(np.int64)]
        return node


def grow(sample: np.ndarray, leaf: int, rng: np.random.Generator) -> Tree:
    directions, thresholds, children = [], [], []
    todo = [np.arange(len(sample))]
    while len(directions) < len(todo):
        rows = todo[len(directions)]
        direction, threshold, links = np.zeros(sample.shape[1]), 0.0, [-1, -1]
        if len(rows) > leaf:
            a, b = sample[rng.choice(rows, 2, replace=False)]
            direction = a - b if (a != b).any() else rng.standard_normal(sample.shape[1])
            direction = direction / np.linalg.norm(direction)
            sides = sample[rows] @ direction
            threshold = float(np.median(sides))
            right = sides > threshold
            if right.any():
                links = [len(todo), len(todo) + 1]
                todo += [rows[~right], rows[right]]
        directions.append(direction)
        thresholds.append(threshold)
        children.append(links)
    return Tree(np.array(directions), np.array(thresholds), np.array(children))


def opened_leaves(query: np.ndarray, trees: list[Tree], sizes: dict[tuple[int, int], int], enough: float) -> list[tuple[int, int]]:
    """Leaves ``(tree, node)`` from nearest on, until they hold ``enough`` vectors.

    A branch is as far as the squared distances to the planes crossed on the way to it add up to.
    """
    queue = [(0.0, t, 0) for t in range(len(trees))]
    found, held = [], 0
    sides = [tree.directions @ query - tree.thresholds for tree in trees]
    while queue and held < enough:
        far, t, node = heapq.heappop(queue)
        while (links := trees[t].children[node])[0] >= 0:
            side = sides[t][node]
            heapq.heappush(queue, (far + side * side, t, int(links[int(side <= 0)])))
            node = int(links[int(side > 0)])
        if size := sizes.get((t, int(node)), 0):
            found.append((t, int(node)))
            held += size
    return found


def usable(vector: str) -> Column:
    """True for vectors with finite components only, not all of them zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 10, trees: int = 6, share: float = 0.9,
    vector: str = "embedding", key: str = "vec_id",
) -> DataFrame:
    """The ``k`` nearest found vectors of every query row by Euclidean distance, ties to the smaller key.

    Candidates are all other rows.  Rows with a NULL key, or whose vector is NULL, zero,
    of another length than most, or holds NULL or non-finite components take no part; repeated
    keys with equal vectors count once.

    A query opens leaves until they hold ``share`` times as many members as there are vectors, counted
    over all trees (``MEMBERS`` at least).  The default finds over nine in ten true neighbours even among vectors
    without any structure, where no index can skip much; clustered vectors need far less.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's key as ``vec_id``, and ``score``, the distance.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.where(usable(vector) & F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
    common = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    rows = rows.where(F.size("v") == (common.size if common else 0))
    # Equal vectors are equally far from any query, so only their k + 1 smallest keys can be among the nearest.
    order = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    members = (
        rows.select("v", "id").distinct().withColumn("place", order).where(F.col("place") <= k + 1)
        .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    )
    total = members.count()
    spot = F.pmod(F.xxhash64("v"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = members.where(spot * total < SAMPLE).select("v").orderBy(F.xxhash64("v")).limit(2 * SAMPLE).collect()
    sample = np.array([r.v for r in sample]) if sample else np.zeros((1, common.size if common else 1))
    rng = np.random.default_rng(1)
    forest = [grow(sample, max(LEAST, -(-len(sample) // LEAVES)), rng) for _ in range(trees)]

    def placed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                leaves = np.column_stack([t.leaf_of(np.stack(part["v"])) for t in forest])
                yield part.assign(leaves=list(leaves))

    kind = vectors.schema[key].dataType.simpleString()
    indexed = members.mapInPandas(placed, f"v array<double>, ids array<{kind}>, leaves array<long>").select(
        "v", "ids", F.posexplode("leaves").alias("tree", "leaf")
    ).checkpoint()
    sizes = {(r.tree, r.leaf): r.n for r in indexed.groupBy("tree", "leaf").agg(F.count("*").alias("n")).collect()}

    enough = max(share * total, MEMBERS)

    def probed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = [
                (i, v, t, leaf, p)
                for i, v in zip(part["id"], part["v"])
                for t, leaf in opened_leaves(np.asarray(v), forest, sizes, enough)
                for p in range(-(-sizes[t, leaf] // GROUP))
            ]
            yield pd.DataFrame(out, columns=["query", "v", "tree", "leaf", "part"])

    probes = rows.where("asks").select("id", "v").distinct().repartition(vectors.sparkSession.sparkContext.defaultParallelism).mapInPandas(
        probed, f"query {kind}, v array<double>, tree int, leaf long, part int"
    )
    counts = indexed.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    cells = indexed.join(counts, ["tree", "leaf"]).withColumn("part", F.pmod(F.xxhash64("v"), "parts").cast("int"))

    def compared(leaf: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(leaf) and len(asking):
            held, ids = np.stack(leaf["v"]), leaf["ids"].to_numpy()
            for query, v in zip(asking["query"], asking["v"]):
                far = np.sqrt(((held - v) ** 2).sum(axis=1))
                # The query's own vector may take a place, and equal distances must all stay for the ties.
                limit = np.partition(far, k)[k] if len(far) > k + 1 else np.inf
                out += [(query, int(i), float(far[j])) for j in np.flatnonzero(far <= limit) for i in ids[j]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    cell = ["tree", "leaf", "part"]
    found = cells.groupBy(*cell).cogroup(probes.groupBy(*cell)).applyInPandas(compared, f"query_id {kind}, vec_id {kind}, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.where("query_id <> vec_id").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
