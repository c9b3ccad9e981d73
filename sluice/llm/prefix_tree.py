"""The tree of the beginnings that conversations share, as a cache of prompts would hold it.

A node stands for one sequence of first turns.  Conversations are sorted as sequences of turns, so those
that share a beginning are neighbours, and the turns that two neighbours share tell how deep they part.
Components of a union-find grow over these borders, deepest first: each merge makes a branching node,
and the turns passed on the way up become nodes with one child.

The sorted conversations are dealt into blocks.  What lies between the first and the last path of a
block is finished there; the two paths, with the sums of all that hangs from each of their nodes, are
merged with those of the other blocks in one last, small step.

Turns that only one conversation reaches need no tree, and are never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.config import ensure_checkpoint_dir
from sluice.llm.common import broadcast_if_small

#: A turn's code: 12 bytes of hash and 4 with the length of its text.
CODE = 16
#: Conversations that are brought into a tree together.
BLOCK = 50_000
#: Turn numbers that are sorted together, and conversation ids that are written into one text.
TURNS, IDS = 1024, 10_000
#: Nodes on the paths between blocks that are broadcast, at most.
BROADCAST_ROWS = 500_000
#: What a node gathers: members, their smallest id, children, childless nodes below, saved characters below, whether members end here.
TALLY = "n: long, first: long, children: long, leaves: long, saved: long, ends: boolean"


def numbered(turns: DataFrame, ties: list[str]) -> DataFrame:
    """``turns`` with ``place``: how many turns of the conversation come before, by ``turn`` (NULL first), then by ``ties``.

    Long conversations are sorted in parts.
    """
    part = F.coalesce(F.floor(F.col("turn") / TURNS), F.lit(-(1 << 62)))
    turns = turns.withColumn("_part", part)
    sizes = turns.groupBy("conv_id", "_part").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy("conv_id").orderBy("_part")) - F.col("_size")
    starts = sizes.withColumn("_start", before).where("_start > 0").drop("_size")
    inside = F.row_number().over(Window.partitionBy("conv_id", "_part").orderBy(F.col("turn").asc_nulls_first(), *ties))
    placed = turns.join(starts, ["conv_id", "_part"], "left").withColumn("place", inside - 1 + F.coalesce("_start", F.lit(0)))
    return placed.drop("_part", "_start")


def _shared(a: bytes, b: bytes) -> int:
    """Depth at which two sequences part: turns that they share, less one."""
    low, high = 0, min(len(a), len(b)) // CODE
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * CODE] == b[: middle * CODE] else (low, middle - 1)
    return low - 1


def _sum(a: tuple, b: tuple) -> tuple:
    first = a[1] if b[1] is None else b[1] if a[1] is None else min(a[1], b[1])
    return a[0] + b[0], first, a[2] + b[2], a[3] + b[3], a[4] + b[4], a[5] or b[5]


NOTHING = (0, None, 0, 0, 0, False)


class _Component:
    """Neighbouring sequences that share a node at ``depth``; ``own`` holds what belongs to nodes further up."""

    def __init__(self, row: int, depth: int, own: dict[int, tuple]):
        self.low = self.high = row
        self.depth, self.own = depth, own
        self.tally = own.pop(depth, NOTHING)
        self.children: list[int] = []


def merged_tree(keys: list[bytes], own: list[dict[int, tuple]], whole: bool) -> tuple[list[list], dict[int, dict[int, tuple]]]:
    """Nodes of the tree over sorted sequences, each with the tallies that it brings by depth.

    Unless the sequences are the ``whole`` tree, nodes on its first and last path stay open: their tallies
    are returned by row and depth, without what other open nodes hold.  A node is [key, depth, members,
    first, children, leaves, saved, ends, parent's first member, key of an open parent].
    """
    nodes: list[list] = []
    open_paths: dict[int, dict[int, tuple]] = {}
    end = len(keys) - 1

    def rise(part: _Component, depth: int) -> None:
        while part.depth > depth:
            tally, at = part.tally, part.depth
            key = keys[part.low][: (at + 1) * CODE]
            if not whole and (part.low == 0 or part.high == end):
                open_paths.setdefault(0 if part.low == 0 else end, {})[at] = tally
                for child in part.children:
                    nodes[child][9] = key
                part.children, part.tally = [], NOTHING
            else:
                n, first, children, leaves, saved, ends = tally
                saved += (n - 1) * int.from_bytes(key[-4:], "big")
                for child in part.children:
                    nodes[child][8] = first
                part.children = [len(nodes)]
                nodes.append([key, at, n, first, children, leaves or 1, saved, ends, None, None])
                part.tally = (n, first, 1, leaves or 1, saved, False)
            part.depth -= 1
            part.tally = _sum(part.tally, part.own.pop(part.depth, NOTHING))

    of = list(range(len(keys)))

    def root(row: int) -> int:
        while of[row] != row:
            of[row] = row = of[of[row]]
        return row

    parts = [_Component(row, len(key) // CODE - 1, tallies) for row, (key, tallies) in enumerate(zip(keys, own))]
    borders = [_shared(a, b) for a, b in zip(keys, keys[1:])]
    for border in sorted(range(end), key=borders.__getitem__, reverse=True):
        left, right = root(border), root(border + 1)
        a, b = parts[left], parts[right]
        rise(a, borders[border])
        rise(b, borders[border])
        if len(a.own) + len(a.children) < len(b.own) + len(b.children):
            left, right, a, b = right, left, b, a
        for depth, tally in b.own.items():
            a.own[depth] = _sum(a.own.get(depth, NOTHING), tally)
        a.children += b.children
        a.tally = _sum(a.tally, b.tally)
        a.low, a.high = min(a.low, b.low), max(a.high, b.high)
        of[right], parts[right] = left, None
    if keys:
        rise(parts[root(0)], -1)
    return nodes, open_paths


NODE = "key binary, depth long, n long, first long, children long, leaves long, saved long, ends boolean, parent long, open_parent binary"
BLOCK_ROWS = f"{NODE}, path array<struct<depth: long, {TALLY}>>"


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            rows.append(row)
            if len(rows) == BLOCK:
                yield rows
                rows = []
    if rows:
        yield rows


def _digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of each ``key``, in order; a long list is read part by part."""
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    parts = members.groupBy("key", F.floor(F.col("conv_id") / IDS).alias("part")).agg(ids)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            found: list[tuple[bytes, str]] = []
            for new, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
                if new == key:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    found.append((key, digest.hexdigest()))
                key, digest = new, hashlib.sha256(ids.encode())
            yield _batch(found, ["key", "digest"], [pa.binary(), pa.string()])
        if digest:
            yield _batch([(key, digest.hexdigest())], ["key", "digest"], [pa.binary(), pa.string()])

    return parts.repartition("key").sortWithinPartitions("key", "part").mapInArrow(digests, "key binary, digest string")


def _batch(rows: list, names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


_LONG = [pa.int64()]
_TALLIES = pa.list_(pa.struct([("depth", pa.int64()), ("n", pa.int64()), ("first", pa.int64()), ("children", pa.int64()), ("leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.bool_())]))
_NODE_NAMES = ["key", "depth", "n", "first", "children", "leaves", "saved", "ends", "parent", "open_parent"]
_NODE_KINDS = [pa.binary(), *_LONG * 6, pa.bool_(), pa.int64(), pa.binary()]


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are equal if role and text are; NULL reads as empty there.  They are ordered by ``turn``, NULL
    first; the order of turns with one number follows from role and text.  Rows without a conversation id
    are left out.  ``conversations`` may name more ``conv_id``, which have no turn and end at the root.

    Returns ``conv_id`` (the smallest of the conversations that begin so), ``depth`` in turns,
    ``parent_conv_id`` (that of the node one turn shorter; NULL at the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (characters that the subtree's
    conversations repeat) and ``ends_sha256`` (of the ids of the conversations that end here).
    """
    ensure_checkpoint_dir(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = F.concat(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 24), F.lpad(F.hex(F.length(text)), 8, "0"))
    coded = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", code.alias("code"))
    ids = coded.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")))
    roots = ids.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit("0" * 2 * CODE).alias("code"))
    steps = numbered(coded, ["code"]).select("conv_id", (F.col("place") + 1).cast("long").alias("depth"), "code").unionByName(roots).checkpoint()

    # From the first turn that no other conversation has in its place, a conversation is alone.
    alone = steps.groupBy("depth", "code").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id")).where("n = 1")
    alone = alone.groupBy("conv_id").agg(F.min("depth").alias("alone"))
    steps = steps.join(steps.groupBy("conv_id").agg(F.max("depth").alias("last")).join(alone, "conv_id", "left"), "conv_id")
    near = F.when(F.col("alone").isNull() | (F.col("depth") <= F.col("alone")), F.struct("depth", "code"))
    goes_on = F.coalesce(F.max("last") > F.max("alone"), F.lit(False)).alias("goes_on")
    heads = steps.groupBy("conv_id").agg(F.unhex(F.array_join(F.array_sort(F.collect_list(near))["code"], "")).alias("key"), goes_on).checkpoint()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _in_blocks(batches):
            keys = [row["key"] for row in rows]
            own = [{len(k) // CODE - 1: (r["n"], r["first"], int(r["goes_on"]), int(r["goes_on"]), 0, not r["goes_on"])} for k, r in zip(keys, rows)]
            nodes, paths = merged_tree(keys, own, whole=False)
            nodes = [[*node, None] for node in nodes]
            nodes += [[keys[row], *[None] * 9, [(depth, *tally) for depth, tally in path.items()]] for row, path in paths.items()]
            yield _batch(nodes, [*_NODE_NAMES, "path"], [*_NODE_KINDS, _TALLIES])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        own = [{t["depth"]: tuple(t.values())[1:] for t in row["path"]} for row in rows]
        yield _batch(merged_tree([row["key"] for row in rows], own, whole=True)[0], _NODE_NAMES, _NODE_KINDS)

    sequences = heads.groupBy("key").agg(F.count("*").alias("n"), F.min("conv_id").alias("first"), F.max("goes_on").alias("goes_on"))
    found = sequences.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(blocks, BLOCK_ROWS).checkpoint()
    between = found.where("path IS NOT NULL").select("key", "path").repartition(1).sortWithinPartitions("key").mapInArrow(joined, NODE).checkpoint()
    parents = broadcast_if_small(between.select(F.col("key").alias("open_parent"), F.col("first").alias("_parent")), BROADCAST_ROWS)
    inner = found.where("path IS NULL").drop("path")
    hanging = inner.where("open_parent IS NOT NULL").join(parents, "open_parent").withColumn("parent", F.col("_parent")).drop("_parent")
    nodes = inner.where("open_parent IS NULL").unionByName(hanging).unionByName(between)

    none = F.sha2(F.lit("").cast("binary"), 256)
    ended = nodes.where("ends").join(_digests(heads.where("NOT goes_on")), "key")
    nodes = ended.unionByName(nodes.where("NOT ends").withColumn("digest", none)).select(
        F.col("first").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), F.col("n").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.col("digest").alias("ends_sha256"),
    )
    one, last = F.lit(1).cast("long"), F.col("depth") == F.col("last")
    lonely = steps.where(F.col("depth") > F.col("alone")).select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"), (~last).cast("long").alias("n_children"),
        one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"), F.when(last, F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(none).alias("ends_sha256"),
    )
    return nodes.unionByName(lonely)
