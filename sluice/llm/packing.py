"""Pack documents into training sequences by best fit under conflicts.

Documents are dealt into shards of a few thousand; each shard is packed on its
own, longest document first.  Open bins are kept in the order of the room that
they have left and carry two bitmaps: the sources and the duplicate clusters that
they hold.  The search starts at the tightest bin with enough room and moves on to
its successors until one shares no bit with the document.
"""

from __future__ import annotations

import base64
import math
import os
import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents of a shard.
SHARD = 4096
#: Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No token crosses from one of these stretches into the next.
STRETCH = re.compile(r"\s*\S+|\s+")
#: Characters of stretches whose token counts a task remembers, and the longest stretch that it does.
CACHE, LONG = 5_000_000, 64


def token_counts(text: str = "text", folder: str | None = None):
    """Column: tokens of the whole text under the public byte-level vocabulary in ``folder``; 0 for NULL."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}

    def counted(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        known: dict[str, int] = {}
        held = 0
        for texts in parts:
            sums = []
            for text in texts:
                total = 0
                for stretch, n in Counter(STRETCH.findall(text or "")).items():
                    size = known.get(stretch)
                    if size is None:
                        size = len(encode(stretch))
                        if len(stretch) <= LONG:
                            if held >= CACHE:
                                known.clear()
                                held = 0
                            known[stretch] = size
                            held += len(stretch)
                    total += n * size
                sums.append(total)
            yield pd.Series(sums, dtype="int64")

    # Spark would evaluate a deterministic function again in a filter on the counts.
    return F.pandas_udf(counted, "long").asNondeterministic()(F.col(text))


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """Bin of each document, given in packing order, with bit numbers of its source and cluster.

    No bin exceeds ``capacity`` or holds a source or cluster twice.
    """
    order: list[tuple[int, int]] = []
    held_sources: list[int] = []
    held_clusters: list[int] = []
    out = []
    for length, source, cluster in zip(lengths, sources, clusters):
        source, cluster = 1 << source, 1 << cluster
        at = bisect_left(order, (length, -1))
        while at < len(order) and (held_sources[order[at][1]] & source or held_clusters[order[at][1]] & cluster):
            at += 1
        if at < len(order):
            room, chosen = order.pop(at)
        else:
            room, chosen = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        held_sources[chosen] |= source
        held_clusters[chosen] |= cluster
        if room > length:
            insort(order, (room - length, chosen))
        out.append(chosen)
    return out


def pack(docs: DataFrame, capacity: int = 4096, folder: str | None = None) -> DataFrame:
    """Plan of training sequences of at most ``capacity`` tokens over ``docs`` (``doc_id``, ``text``, ``source``).

    A document longer than a sequence fills whole sequences alone; its rest is packed like a document.
    No sequence holds two rests or documents of one source, or two copies of one text (equal up to case and
    white space).  NULL sources conflict with nothing.  Texts without tokens are not packed.

    Returns a row per piece: ``doc_id``, ``first_token`` and ``n_tokens`` within the document,
    ``sequence_id`` and ``slot``, the piece's place in the sequence.
    """
    cluster = F.xxhash64(F.regexp_replace(F.lower("text"), r"\s+", " "))
    sized = docs.select(F.col("doc_id").cast("string"), F.col("source").cast("string").alias("source"), cluster.alias("cluster"), token_counts("text", folder).alias("tokens"))
    sized = sized.where("tokens > 0").checkpoint()
    shards = max(1, math.ceil(sized.count() / SHARD))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(rest=rows["tokens"] % capacity).sort_values(["rest", "doc_id"], ascending=[False, True])
        tails = rows[rows["rest"] > 0]
        sources, _ = pd.factorize(tails["source"])
        unnamed = sources < 0
        sources[unnamed] = sources.max(initial=-1) + 1 + range(unnamed.sum())
        bins = best_fit(tails["rest"].tolist(), sources.tolist(), pd.factorize(tails["cluster"])[0].tolist(), capacity)
        plan = [(d, n - rest, rest, b) for d, n, rest, b in zip(tails["doc_id"], tails["tokens"], tails["rest"], bins)]
        used = max(bins, default=-1) + 1
        for doc, n in zip(rows["doc_id"], rows["tokens"]):
            for first in range(0, n - capacity + 1, capacity):
                plan.append((doc, first, capacity, used))
                used += 1
        out = pd.DataFrame(plan, columns=["doc_id", "first_token", "n_tokens", "sequence_id"])
        out["slot"] = out.groupby("sequence_id").cumcount()
        out["sequence_id"] += key[0] << 32
        return out

    shard = F.pmod(F.xxhash64("doc_id", "cluster"), F.lit(shards)).alias("shard")
    return sized.groupBy(shard).applyInPandas(
        packed, "doc_id string, first_token long, n_tokens long, sequence_id long, slot int"
    ).withColumn("doc_id", F.col("doc_id").cast(kind))
