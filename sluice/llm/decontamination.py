"""Find passages of benchmark items in documents by winnowed fingerprints.

A shared passage is ``window`` words long (or a whole item, where that is
shorter).  Both sides hash every run of ``GRAM`` words and keep the smallest
hash of each stretch of runs that fills one window: equal windows keep equal
hashes, so no shared passage can be missed.  Only kept hashes meet in the join.
Each hit then carries the words around it, is extended to every window that
covers it, and those windows are compared whole.

All work is done by column expressions: hashes of a text are arrays of longs,
and each step over a stretch is a ``zip_with`` of an array and its shifted self.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import broadcast_if_small

GRAM = 4
#: Words are runs of digits, lower-case ASCII letters and anything beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A kept hash and its position share one long: 34 bits of hash, 30 of position.
PLACE = (1 << 30) - 1
#: Fingerprint or window rows up to this count (about 50 MB) are broadcast.
BROADCAST_ROWS = 2_000_000


def word_codes(text: Column) -> Column:
    """The words of a text as 64-bit codes, in order; an empty array for NULL."""
    words = F.array_remove(F.split(F.translate(text, UPPER, UPPER.lower()), SEPARATORS), "")
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _shifted(values: Column, by: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each element with the one ``by`` places later (NULL past the end)."""
    return F.zip_with(values, F.slice(values, by + 1, F.greatest(F.size(values) - by, F.lit(0))), combine)


def _stretch_minimum(values: Column, length: int, span: int = 1) -> Column:
    """Smallest of each element and the ``length - 1`` after it, in about log2(length) steps."""
    if span >= length:
        return values
    step = min(span, length - span)
    return _with(
        values,
        lambda v: _stretch_minimum(_shifted(v, step, lambda a, b: F.least(a, b)), length, span + step),
    )


def kept_hashes(codes: Column, window: int) -> Column:
    """Winnowed fingerprints of a text, each a hash with its position in the low bits."""
    gram = min(GRAM, window)
    runs = codes
    for by in range(1, gram):
        later = F.slice(codes, by + 1, F.greatest(F.size(codes) - by, F.lit(0)))
        runs = F.zip_with(runs, later, lambda a, b: F.xxhash64(a, b))
    placed = F.transform(runs, lambda h, i: h.bitwiseAND(F.lit(~PLACE)).bitwiseOR(i.cast("long")))
    return F.array_distinct(_stretch_minimum(placed, window - gram + 1))


def _once(rows: DataFrame, *columns: Column) -> DataFrame:
    """``rows.select(*columns)`` behind a one-row explode, so that later steps do not recompute the columns."""
    return rows.select(F.explode(F.array(F.struct(*columns))).alias("r")).select("r.*")


def benchmark_hits(
    docs: DataFrame, items: DataFrame, window: int = 10, doc_id: str = "doc_id", item_id: str = "item_id"
) -> DataFrame:
    """Words of each document that lie in a passage shared with an item.

    ``docs`` and ``items`` hold an id and ``text``; other columns are ignored.
    An item of fewer than ``window`` words counts as one passage of its own
    length; NULL and word-free texts share nothing.  Rows with equal document
    ids are read as one document (its longest text counts the words), repeated
    items count once, items without an id are not reported.

    Returns one row per document id: ``n_words``, ``n_hit`` (BIGINT),
    ``spans`` (start and length in words of each shared window) and ``items``
    (ids as sorted strings).
    """
    items = _once(items, F.col(item_id).cast("string").alias("item"), word_codes(F.col("text")).alias("codes"))
    items = items.where(F.size("codes") > 0).withColumn("length", F.least(F.size("codes"), F.lit(window)))
    lengths = sorted((r.length for r in items.select("length").distinct().collect()), reverse=True) or [window]
    texts = _once(docs, F.col(doc_id).alias("id"), word_codes(F.col("text")).alias("codes"))
    found = None
    for n in lengths:
        hits = _hits(texts, items.where(F.col("length") == n), n)
        found = hits if found is None else found.unionByName(hits)
    grouped = found.groupBy("id").agg(
        F.max("n_words").alias("n_words"),
        F.collect_set(F.when(F.col("items").isNotNull(), F.struct("start", "length"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    return grouped.select(
        F.col("id").alias(doc_id),
        "n_words",
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort("spans").alias("spans"),
        "items",
    )


def _hits(texts: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """Windows of ``n`` words shared with ``items``, and one row with the word count of each text."""
    reach = n - min(GRAM, n)
    item_keys = items.select(F.explode(kept_hashes(F.col("codes"), n)).alias("kept"))
    item_keys = item_keys.select(F.col("kept").bitwiseAND(F.lit(~PLACE)).alias("key")).distinct().withColumn("known", F.lit(True))
    starts = F.sequence(F.lit(1), F.size("codes") - n + 1)
    passages = (
        items.select("item", F.explode(F.transform(starts, lambda i: F.xxhash64(F.slice("codes", i, n)))).alias("passage"))
        .groupBy("passage")
        .agg(F.collect_set("item").alias("items"))
    )
    # The leading NULL stands for the text itself and brings its word count through the joins.
    kept = F.concat(F.array(F.lit(None).cast("long")), kept_hashes(F.col("codes"), n))
    marks = texts.select("id", "codes", F.explode(kept).alias("kept"))
    place = F.col("kept").bitwiseAND(F.lit(PLACE)).cast("int")
    first = F.greatest(place - reach, F.lit(0))
    marks = marks.select(
        "id",
        F.when(F.col("kept").isNull(), F.size("codes").cast("long")).alias("n_words"),
        F.col("kept").bitwiseAND(F.lit(~PLACE)).alias("key"),
        first.alias("first"),
        F.slice("codes", first + 1, place - first + n).alias("around"),
    )
    near = marks.join(broadcast_if_small(item_keys, BROADCAST_ROWS), "key", "left").where(
        F.col("known") | F.col("n_words").isNotNull()
    )
    inside = F.when(F.size("around") >= n, F.sequence(F.lit(0), F.size("around") - n))
    windows = near.select("id", "n_words", "first", "around", F.explode_outer(inside).alias("shift")).select(
        "id",
        "n_words",
        (F.col("first") + F.col("shift")).alias("start"),
        F.when(F.col("shift").isNotNull(), F.xxhash64(F.slice("around", F.col("shift") + 1, n))).alias("passage"),
    )
    return (
        windows.join(broadcast_if_small(passages, BROADCAST_ROWS), "passage", "left")
        .where(F.col("items").isNotNull() | F.col("n_words").isNotNull())
        .select("id", "n_words", "start", F.lit(n).alias("length"), "items")
    )


def without_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` less every row whose text shares a passage with an item; ids, NULL or repeated, play no part."""
    docs = docs.withColumn("_text_digest", F.sha2(F.col("text").cast("binary"), 256))
    leaked = benchmark_hits(docs.select("_text_digest", "text"), items, window, doc_id="_text_digest").where("n_hit > 0")
    return docs.join(leaked.select("_text_digest"), "_text_digest", "left_anti").select(*[c for c in docs.columns if c != "_text_digest"])
