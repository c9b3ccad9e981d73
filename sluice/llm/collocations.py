"""Find phrases whose words belong together, per language.

The text is read three times, however many phrases it holds:

1. **Size.**  The bytes of text decide into how many ranges phrases are dealt.
2. **Totals by hash.**  Each task sends short hash codes of its phrases; a phrase is a candidate only if its
   code, and those of the shorter phrases in it, reach ``least`` over all texts.  Codes may collide,
   which adds candidates and never loses one.  What tasks need of it is a bitmap of fixed size.
3. **Tries.**  A task grows a trie of the candidates in a stretch of text, one word deeper at a time for all
   positions together, and counts how often each state is met.  Phrases travel with their counts, packed by
   range, and the counts of all tries are summed phrase by phrase.

**Scores** are exact: they come from the summed counts in decimal arithmetic.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.config import ensure_checkpoint_dir

#: Lower-cases A-Z, makes a line feed of whatever ends a piece, and a space of each tab.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
#: Bytes of text that a task takes apart at once.
SLAB = 2 << 20
#: Words, ends of pieces included, whose codes a task sends together, and words of one trie.
CODES, SHARD = 600_000, 700_000
#: The bitmap of frequent codes has 2**28 bits (32 MB); each code sets two.
BITS = 28
#: Bytes of text for each range of codes that is summed together.
RANGE = 8 << 20


def _slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Languages and words of texts put together; pieces are set apart by a line feed, and empty words remain."""
    for batch in batches:
        texts: dict[str, list[bytes]] = defaultdict(list)
        held: dict[str, int] = defaultdict(int)
        take = lambda lang: b"\n".join(texts.pop(lang)).translate(PLAIN).replace(b"\n", b" \n ").split(b" ")
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            texts[lang].append(text.as_py() or b"")
            held[lang] += len(texts[lang][-1])
            if held[lang] >= SLAB:
                held[lang] = 0
                yield lang, take(lang)
        for lang in list(texts):
            yield lang, take(lang)


class Stretch:
    """Words of texts by number; 0 ends a piece.  Equal words of two languages have numbers and hashes of their own."""

    def __init__(self):
        self.langs, self.words, self.hashes, self.parts, self.size = [""], [b""], [0], [], 0
        self.known: dict[str, Numbers] = {}

    def add(self, lang: str, words: list[bytes]) -> None:
        known = self.known.get(lang) or self.known.setdefault(lang, Numbers(self, lang))
        numbers = np.fromiter(map(known.__getitem__, words), np.int32, len(words))
        self.parts += [numbers[numbers >= 0], np.zeros(1, np.int32)]
        self.size += len(self.parts[-2]) + 1

    def phrases(self, numbers: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For phrases of 2 to ``longest`` words: a 64-bit code for each start, and whether a phrase starts there."""
        codes, whole = np.array(self.hashes, np.uint64)[numbers], numbers > 0
        phrase = codes
        for size in range(2, longest + 1):
            phrase = phrase[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1 :]
            phrase ^= phrase >> np.uint64(29)
            phrase *= np.uint64(0xBF58476D1CE4E5B9)
            phrase ^= phrase >> np.uint64(32)
            whole = whole[:-1] & (numbers[size - 1 :] > 0)
            yield phrase, whole


class Numbers(dict):
    """Numbers of a language's words in a stretch; -1 for empty words."""

    def __init__(self, stretch: Stretch, lang: str):
        super().__init__({b"": -1, b"\n": 0})
        self.stretch, self.lang, self.seed = stretch, lang, xxhash.xxh64_intdigest(lang)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.stretch.words)
        self.stretch.langs.append(self.lang)
        self.stretch.words.append(word)
        self.stretch.hashes.append(xxhash.xxh64_intdigest(word, self.seed))
        return number


def _stretches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[Stretch, np.ndarray]]:
    """Texts in stretches of ``size`` words or little more, with the numbers of their words."""
    stretch = Stretch()
    for lang, words in _slabs(batches):
        stretch.add(lang, words)
        if stretch.size >= size:
            yield stretch, np.concatenate(stretch.parts)
            stretch = Stretch()
    if stretch.size:
        yield stretch, np.concatenate(stretch.parts)


def _range_of(codes: np.ndarray, ranges: int) -> np.ndarray:
    """The range of each code, by its upper half."""
    return (codes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)


def _bits(dealt: np.ndarray | int, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two places in the bitmap of codes with these ranges and lower halves."""
    mixed = (marks.astype(np.uint64) | np.uint64(dealt) << np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(64 - BITS)).astype(np.int64), (mixed >> np.uint64(64 - 2 * BITS) & np.uint64((1 << BITS) - 1)).astype(np.int64)


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each mark begins among sorted ones, and how often it occurs."""
    firsts = np.flatnonzero(np.append(True, marks[1:] != marks[:-1])[: len(marks)])
    return firsts, np.diff(firsts, append=len(marks))


def _capped(parts: list[np.ndarray], least: int) -> np.ndarray:
    """Marks in order, at most ``least`` of each: more would not tell more."""
    marks = np.sort(np.concatenate(parts))
    firsts, sizes = _runs(marks)
    return marks[np.arange(len(marks)) - np.repeat(firsts, sizes) < least]


def _frequent_codes(texts: DataFrame, ranges: int, least: int, longest: int) -> np.ndarray:
    """Bitmap of the codes that occur ``least`` times or more.

    Codes travel packed with all others of their range, as marks of 4 bytes: a range has so few that their
    lower halves tell nearly all apart.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = np.array([-(-(k << 32) // ranges) << 32 for k in range(ranges)], np.uint64)
        for stretch, numbers in _stretches(batches, CODES):
            codes = _capped([codes[whole] for codes, whole in stretch.phrases(numbers, longest)], least)
            begins = np.append(np.searchsorted(codes, borders), len(codes))
            filled, marks = np.flatnonzero(np.diff(begins)), codes.astype(np.uint32)
            yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array([marks[begins[k] : begins[k + 1]].tobytes() for k in filled], pa.binary())], ["range", "marks"])

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, room, dealt = [], 0, 2 * CODES, 0
        for batch in batches:
            dealt = batch["range"][0].as_py() if len(batch) else dealt
            held += [np.frombuffer(marks.as_buffer(), np.uint32) for marks in batch["marks"]]
            size += batch["marks"].nbytes // 4
            if size > room:
                held = [_capped(held, least)]
                size, room = len(held[0]), 2 * len(held[0]) + 2 * CODES
        marks = _capped(held, least)
        firsts, sizes = _runs(marks)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(_bits(dealt, marks[firsts[sizes >= least]])) + 1)], ["bit"])

    bits = texts.mapInArrow(packed, "range long, marks binary").groupBy("range").applyInArrow(frequent, "bit long")
    rows = bits.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bitmap = np.zeros((1 << BITS) >> 3, np.uint8)
    for row in rows.toLocalIterator():
        bitmap[(row.part - 1) * 4096 :][:4096] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def _trie(stretch: Stretch, numbers: np.ndarray, frequent: np.ndarray, ranges: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]]:
    """States of a trie of the candidates in a stretch, level by level: range, number of the last word, phrase and visits.

    A state is a pair of the state before it and a word; it is met wherever the text goes on from that state with that word.
    """
    has = lambda at: frequent[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1
    words = pa.array(stretch.words, pa.binary())
    visits = np.bincount(numbers, minlength=len(words))
    yield _range_of(np.array(stretch.hashes, np.uint64), ranges)[1:], np.arange(1, len(words)), words[1:], visits[1:]
    phrases, states, shorter = words, numbers, None
    for size, (codes, kept) in enumerate(stretch.phrases(numbers, longest), 2):
        at = np.flatnonzero(kept if shorter is None else kept & shorter[:-1] & shorter[1:])
        dealt = _range_of(codes[at], ranges)
        one, other = _bits(dealt, codes[at].astype(np.uint32))
        found = has(one) & has(other)
        at, dealt = at[found], dealt[found]
        pairs, back, visits = np.unique(states[at].astype(np.int64) * len(words) + numbers[at + size - 1], return_inverse=True, return_counts=True)
        shorter, states, places = np.zeros(len(codes), bool), np.zeros(len(codes), np.int32), np.empty(len(pairs), np.uint64)
        shorter[at], states[at], places[back] = True, back, dealt
        last = pairs % len(words)
        phrases = pc.binary_join_element_wise(phrases.take(pa.array(pairs // len(words))), words.take(pa.array(last)), b" ")
        yield places, last, phrases, visits


def phrase_counts(docs: DataFrame, least: int = 10, longest: int = 3) -> DataFrame:
    """Occurrences of all words, and phrases of 2 to ``longest`` words, that occur ``least`` times or more in a language.

    Takes ``text`` and ``lang`` of each row; a NULL language reads ``und``.  Words are split at spaces and
    tabs, and no phrase crosses punctuation or the end of a line.  Returns ``lang``, ``phrase`` and ``n``;
    the row without a phrase holds the number of all words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    ranges = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE + 1
    bitmap = docs.sparkSession.sparkContext.broadcast(_frequent_codes(texts, ranges, least, longest))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stretch, numbers in _stretches(batches, SHARD):
            langs, owner = np.unique(np.array(stretch.langs, object), return_inverse=True)
            for dealt, last, phrases, visits in _trie(stretch, numbers, bitmap.value, ranges, longest):
                group = dealt.astype(np.int64) * len(langs) + owner[last]
                order = np.argsort(group, kind="stable")
                group, visits = group[order], visits[order].astype(np.int32)
                firsts, sizes = _runs(group)
                lines = pc.binary_join_element_wise(phrases.take(pa.array(order)), b"", b"\n")
                ends = np.append(0, np.cumsum(pc.binary_length(lines).to_numpy(), dtype=np.int64))
                text = lines.buffers()[2].to_pybytes() if len(lines) else b""
                spans = [(at, at + size) for at, size in zip(firsts, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(group[firsts] // len(langs)),
                        pa.array(langs[group[firsts] % len(langs)], pa.string()),
                        pa.array([text[ends[a] : ends[b]] for a, b in spans], pa.binary()),
                        pa.array([visits[a:b].tobytes() for a, b in spans], pa.binary()),
                    ],
                    ["range", "lang", "phrases", "visits"],
                )

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[pa.Table]] = defaultdict(list)
        for batch in batches:
            for lang, phrases, visits in zip(batch["lang"].to_pylist(), batch["phrases"].to_pylist(), batch["visits"]):
                held[lang].append(pa.table({"phrase": pa.array(phrases.split(b"\n")[:-1], pa.binary()), "n": np.frombuffer(visits.as_buffer(), np.int32)}))
        for lang, parts in held.items():
            sums = pa.concat_tables(parts).group_by("phrase").aggregate([("n", "sum")])
            words = pc.sum(sums.filter(pc.invert(pc.match_substring(sums["phrase"], " ")))["n_sum"]).as_py() or 0
            sums = sums.filter(pc.greater_equal(sums["n_sum"], least))
            phrases, n = sums["phrase"].to_pylist() + [None], sums["n_sum"].to_pylist() + [words]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), pa.array(phrases, pa.binary()), pa.array(n, pa.int64())], ["lang", "phrase", "n"])

    packed = texts.mapInArrow(counted, "range long, lang string, phrases binary, visits binary")
    sums = packed.groupBy("range").applyInArrow(summed, "lang string, phrase binary, n long")
    counts = sums.withColumn("phrase", F.col("phrase").cast("string")).checkpoint()
    totals = counts.where("phrase IS NULL").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where("phrase IS NOT NULL").unionByName(totals.where("n > 0"))


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts meet than occur.

    A phrase of ``a`` occurrences that is cut into parts of ``l`` and ``r`` occurrences scores
    floor(1,000,000 a a / (l r)); its lowest-scoring cut counts.  A phrase goes if a longer candidate
    that holds it occurs ``covered`` percent as often or more.  Ties rank by ``a``, then by phrase.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    """
    counts = phrase_counts(docs, least, longest)
    known = counts.where("phrase IS NOT NULL")
    phrases = known.where((F.col("n") >= least) & F.col("phrase").contains(" ")).select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    size = F.size("words")
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cut = F.explode(F.sequence(F.lit(1), size - 1)).alias("k")
    cuts = phrases.select("*", cut).withColumn("first", part(F.lit(1), F.col("k"))).withColumn("rest", part(F.col("k") + 1, size - F.col("k")))
    side = lambda name, n: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = cuts.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"])
    cuts = cuts.withColumn("score", F.expr("(1000000 * CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0))) div (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))"))
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("best")).select("lang", "phrase", "best.*")
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda m: F.transform(F.sequence(F.lit(1), size - m + 1), lambda i: part(i, m)))))
    inside = phrases.where(size > 2).select("lang", inner.alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("phrase IS NULL").select("lang", "n")
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
