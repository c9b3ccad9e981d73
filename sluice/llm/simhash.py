"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint sums up the word shingles of a text in 64 bits; texts are linked
when their fingerprints differ in few bits.  Equal fingerprints are merged
first.  Then every fingerprint enters one tile for each of ``radius + 1`` bit
blocks: two fingerprints within the radius agree on a block at least, so they
share a tile.  Inside and between tiles numpy compares all fingerprints by
exclusive-or and bit count, and skips parts whose population counts differ by
more than the radius, as those cannot be near.  A tile reports a spanning forest of its
links, never all pairs; connected components join the forests.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.config import ensure_checkpoint_dir
from sluice.operators.graph import connected_components

#: Fingerprints that a tile is meant to hold.
TILE = 4096
#: Rows of a tile compared at once.
STRIP = 256
#: Shingles hashed at once, which bounds the memory that one text needs.
BATCH = 1 << 16


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text: a bit is 1 when more than half of the shingle hashes have it.

    Words are split at ASCII white space, A-Z lower-cased; repeated shingles
    count each time.  A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    size = min(shingle, len(words))
    spans = list(zip(starts[: len(words) - size + 1].tolist(), (ends[size - 1 :] - 1).tolist()))
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(spans), BATCH):
        hashes = np.array([digest(line[a:b], 42) for a, b in spans[at : at + BATCH]], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and the fingerprint of ``text`` as a signed 64-bit ``fp``."""

    def hashed(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", F.pandas_udf(hashed, "long")(F.col("text")).alias("fp"))


def near_duplicate_groups(docs: DataFrame, radius: int = 4, shingle: int = 4) -> DataFrame:
    """Fingerprint and group of every document.

    Documents belong to one group when a chain of fingerprints links them, each
    ``radius`` or fewer bits from the next.  ``component_id`` is the smallest
    ``doc_id`` of the group.  NULL, empty and word-free texts share fingerprint
    0 and are linked like others.  Repeated rows are returned as often as they occur;
    an empty table gives an empty result; further columns are ignored.

    Returns ``doc_id``, ``fp`` (signed 64-bit) and ``component_id``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = linked_fingerprints(distinct.select("fp"), radius).checkpoint()
    linked = links.select(F.col("src").alias("v")).union(links.select("dst"))
    groups = connected_components(links, linked).select(F.col("v").alias("fp"), "component")
    named = distinct.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(named.join(smallest, "component").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id"
    )


def linked_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``(src, dst)`` that join all distinct fingerprints within ``radius`` bits."""
    blocks = radius + 1
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    total = distinct.count()
    keep = max(0, math.ceil(math.log2(max(total, 1) / TILE)))
    keyed = [
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(F.shiftleft("fp", low), 64 - min(keep, high - low)).alias("value"))
        if keep
        else F.struct(F.lit(i).alias("block"), F.lit(0).cast("long").alias("value"))
        for i, (low, high) in enumerate(zip(edges, edges[1:]))
    ]
    if not keep:
        keyed = keyed[:1]
    rows = distinct.select("fp", F.bit_count("fp").alias("ones"), F.inline(F.array(*keyed)))
    # Blocks that many fingerprints share are split by population count, then by hash.
    counts = rows.groupBy("block", "value", "ones").agg(F.count("*").alias("n"))
    totals = counts.groupBy("block", "value").agg(F.sum("n").alias("all"))
    plan = counts.join(totals, ["block", "value"]).select(
        "block",
        "value",
        "ones",
        F.when(F.col("all") > 2 * TILE, F.col("ones")).otherwise(-1).alias("level"),
        F.when(F.col("all") > 2 * TILE, F.ceil(F.col("n") / TILE)).otherwise(1).alias("parts"),
    )
    tiles = (
        rows.join(plan, ["block", "value", "ones"])
        .withColumn("part", F.pmod(F.xxhash64("fp"), F.col("parts")))
        .groupBy("block", "value", "level", "part")
        .agg(F.collect_list("fp").alias("tile"))
    ).checkpoint()
    a, b = tiles.alias("a"), tiles.alias("b")
    split = (
        a.where("level >= 0")
        .join(b.where("level >= 0"), ["block", "value"])
        .where(F.abs(F.col("a.level") - F.col("b.level")) <= radius)
        .where(F.struct("a.level", "a.part") < F.struct("b.level", "b.part"))
        .select(F.col("a.tile").alias("a"), F.col("b.tile").alias("b"))
    )
    alone = tiles.select(F.col("tile").alias("a"), F.lit(None).cast("array<bigint>").alias("b"))
    pairs = alone.union(split).repartition(max(1, math.ceil(blocks * total / TILE / 16)))

    def compared(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for one, other in zip(part["a"], part["b"]):
                src, dst = tile_links(np.asarray(one), None if other is None else np.asarray(other), radius)
                if len(src):
                    yield pd.DataFrame({"src": src, "dst": dst})

    return pairs.mapInPandas(compared, "src long, dst long").distinct()


def tile_links(one: np.ndarray, other: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning forest of the links between two tiles of fingerprints, or within one."""
    a, ones_a = _by_population(one)
    b, ones_b = (a, ones_a) if other is None else _by_population(other)
    near = np.zeros((len(a), len(b)), bool)
    for top in range(0, len(a), STRIP):
        end = min(top + STRIP, len(a))
        low = np.searchsorted(ones_b, ones_a[top] - radius)
        high = np.searchsorted(ones_b, ones_a[end - 1] + radius, "right")
        near[top:end, low:high] = np.bitwise_count(a[top:end, None] ^ b[None, low:high]) <= radius
    if other is None:
        np.fill_diagonal(near, False)
    src, dst = [], []
    open_rows, open_columns = near.any(axis=1), near.any(axis=0)
    while open_rows.any():
        root = int(open_rows.argmax())
        rows = np.array([root])
        open_rows[root] = False
        while len(rows):
            columns = np.flatnonzero(near[rows].any(axis=0) & open_columns)
            open_columns[columns] = False
            rows = np.flatnonzero(near[:, columns].any(axis=1) & open_rows) if len(columns) else columns
            open_rows[rows] = False
            dst += [b[columns], a[rows]]
            src += [np.full(len(columns) + len(rows), a[root])]
    if not src:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    src, dst = np.concatenate(src).view(np.int64), np.concatenate(dst).view(np.int64)
    return src[src != dst], dst[src != dst]


def _by_population(tile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    tile = tile.astype(np.int64).view(np.uint64)
    ones = np.bitwise_count(tile).astype(np.int64)
    order = np.argsort(ones, kind="stable")
    return tile[order], ones[order]


def one_per_group(docs: DataFrame, radius: int = 4, shingle: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id, NULL ids last.

    Rows are told apart by id and content, so rows that share an id, or have none, are copies like others.
    """
    content = F.xxhash64(*[c for c, kind in docs.dtypes if "map<" not in kind]).alias("content")
    marked = docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", content))
    groups = near_duplicate_groups(marked.select(F.col("_row").alias("doc_id"), "text"), radius, shingle)
    kept = marked.join(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_row")), "_row", "left_anti")
    repeats = groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1")
    return (kept if repeats.isEmpty() else kept.dropDuplicates(["_row"])).drop("_row")
