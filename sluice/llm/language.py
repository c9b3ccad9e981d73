"""Language identification by unigram pieces, summed over all segmentations.

Every language has its own probabilities for the pieces of one fixed public
vocabulary.  The probability of a word is the sum over every way to cut it into
pieces, computed by a forward pass; a text is the product of its words.
Probabilities are learned from labelled texts by expected piece counts
(forward and backward passes), so no single segmentation is ever preferred by rule.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import bounded_sample

LETTERS = re.compile(r"[^\W\d_]+")
START = "▁"
#: Longer words are cut into stretches of this many letters, each scored in full.
LONGEST = 30
#: Word scores that a task keeps for later texts.
CACHE = 200_000
UNKNOWN = "und"


def vocabulary(folder: str | None = None) -> list[str]:
    """Pieces of the public SentencePiece vocabulary in ``folder`` (default: ``TOKENIZER_DIR``)."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [p for p in pieces if p == START or LETTERS.fullmatch(p.removeprefix(START))]


def stretches(token: str) -> list[str]:
    """The words inside a token without white space, start-marked, each cut into stretches of ``LONGEST`` letters."""
    if (word := token.strip(".,;:!?")).isalpha() and len(word) <= LONGEST:
        return [START + word]
    out = []
    for word in LETTERS.findall(token):
        if not (word.isalpha() or any(map(str.isalpha, word))):
            continue  # signs like ½, which are no letters
        out.append(START + word[:LONGEST])
        out += [word[at : at + LONGEST] for at in range(LONGEST, len(word), LONGEST)]
    return out


class PieceTable:
    """Ids of pieces by a hash of their letters, looked up for whole arrays at once."""

    BITS, STEP, SPREAD = 20, np.uint64(1_099_511_628_211), np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, pieces: list[str]):
        size = 1 << self.BITS
        self.keys, self.ids, self.probes = np.zeros(size, np.uint64), np.full(size, -1), 0
        keys = np.zeros(len(pieces), np.uint64)
        for at, some in _by_length(pieces):
            keys[at] = self.hash(_letters(some))[-1]
        slot, left = self._slot(keys), np.arange(len(pieces))
        while len(left):  # each free slot takes one of its pieces, the others try the next slot
            at = slot[left] + self.probes & size - 1
            free = self.ids[at] < 0
            self.ids[at[free]] = left[free]
            left = left[self.ids[at] != left]
            self.probes += 1
        used = self.ids >= 0
        self.keys[used] = keys[self.ids[used]]
        self.taken = np.zeros(size, bool)
        self.taken[slot] = True

    def hash(self, letters: np.ndarray) -> list[np.ndarray]:
        """Hash of the first 1, 2, ... columns of each row."""
        out, value = [], np.zeros(len(letters), np.uint64)
        for column in letters.T:
            value = value * self.STEP + column
            out.append(value)
        return out

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * self.SPREAD >> np.uint64(64 - self.BITS)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows whose key is a piece, and the piece's id."""
        slot = self._slot(keys)
        rows = np.flatnonzero(self.taken[slot])
        keys, slot, out = keys[rows], slot[rows], np.full(len(rows), -1)
        for probe in range(self.probes):
            at = slot + probe & (1 << self.BITS) - 1
            same = self.keys[at] == keys
            out[same] = self.ids[at[same]]
        return rows[out >= 0], out[out >= 0]


@dataclass
class PieceModel:
    """Pieces and, per language, their probabilities; the last row is any unknown letter."""

    pieces: list[str]
    languages: list[str]
    probability: np.ndarray

    @cached_property
    def table(self) -> PieceTable:
        return PieceTable(self.pieces)

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.pieces), default=1)

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k != "table"}

    def _found(self, words: list[str]) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """For every stretch of equally long words: the words where it is a piece, and which one."""
        letters, found = _letters(words), {}
        for i in range(letters.shape[1]):
            for n, keys in enumerate(self.table.hash(letters[:, i : i + self.longest]), 1):
                rows, pieces = self.table.find(keys)
                if n == 1:
                    unknown = np.full(len(words), len(self.pieces))
                    unknown[rows] = pieces
                    rows, pieces = np.arange(len(words)), unknown
                if len(rows):
                    found[i, i + n] = rows, pieces
        return found

    def _forward(self, words: list[str], found: dict) -> np.ndarray:
        alpha = np.zeros((len(words[0]) + 1, len(words), len(self.languages)))
        alpha[0] = 1
        for (i, j), (rows, pieces) in found.items():
            alpha[j, rows] += alpha[i, rows] * self.probability[pieces]
        return alpha

    def log_likelihood(self, tokens: list[str]) -> np.ndarray:
        """Log probability of each token's words in each language, and in a last column how many there are."""
        owners, places, words = [], [], {}
        for i, token in enumerate(tokens):
            for word in stretches(token):
                owners.append(i)
                places.append(words.setdefault(word, len(words)))
        fit = np.ones((len(words), len(self.languages) + 1))
        for at, some in _by_length(list(words)):
            fit[at, :-1] = np.log(self._forward(some, self._found(some))[-1] + 1e-300)
        if not words:
            return np.zeros((len(tokens), fit.shape[1]))
        return np.column_stack([np.bincount(owners, column[places], len(tokens)) for column in fit.T])

    def expected_counts(self, words: list[str], times: np.ndarray, language: int) -> np.ndarray:
        """How often each piece is expected in the words, over all their segmentations."""
        counts = np.zeros(len(self.probability))
        alone = PieceModel(self.pieces, self.languages[:1], self.probability[:, [language]])
        p = self.probability[:, language]
        for at, some in _by_length(words):
            found = self._found(some)
            alpha = alone._forward(some, found)[:, :, 0]
            beta = np.zeros_like(alpha)
            beta[-1] = times[at] / (alpha[-1] + 1e-300)
            for (i, j), (rows, pieces) in reversed(found.items()):
                beta[i, rows] += p[pieces] * beta[j, rows]
            for (i, j), (rows, pieces) in found.items():
                counts += np.bincount(pieces, alpha[i, rows] * p[pieces] * beta[j, rows], len(counts))
        return counts


def _letters(words: list[str]) -> np.ndarray:
    """Code points of equally long words, one row each."""
    size = len(words[0])
    return np.array(words, f"<U{size}").view(np.uint32).reshape(-1, size).astype(np.uint64)


def _by_length(words: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    places = defaultdict(list)
    for i, w in enumerate(words):
        places[len(w)].append(i)
    for at in places.values():
        for k in range(0, len(at), 20_000):
            yield at[k : k + 20_000], [words[i] for i in at[k : k + 20_000]]


def learn(
    labelled: DataFrame, pieces: list[str], text: str = "text", label: str = "lang", key: str = "doc_id",
    per_language: int = 500, rounds: int = 2,
) -> PieceModel:
    """Piece probabilities of every language named in ``labelled``.

    Learns from about ``per_language`` texts of each language, chosen by a hash
    of ``key``; rows with a NULL language or text are left out.  Only piece
    counts reach the driver, one per language and piece at most.
    """
    known = labelled.where(F.col(text).isNotNull())
    sample = bounded_sample(known.select(key, text, label), label, key, per_language)
    letters = F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"(\p{L}+)"), 1)
    words = (
        sample.select(F.col(label).alias("language"), F.explode(letters).alias("word"))
        .groupBy("language", "word")
        .agg(F.count("*").alias("n"))
        .checkpoint()
    )
    languages = sorted(r.language for r in words.select("language").distinct().collect())
    model = PieceModel(pieces, languages, np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1)))
    for _ in range(rounds if languages else 0):

        def counted(parts: Iterator[pd.DataFrame], model: PieceModel = model) -> Iterator[pd.DataFrame]:
            for part in parts:
                for language, rows in part.groupby("language"):
                    seen: Counter = Counter()
                    for word, n in zip(rows["word"], rows["n"]):
                        for w in stretches(word):
                            seen[w] += n
                    times = np.array(list(seen.values()), dtype=float)
                    counts = model.expected_counts(list(seen), times, model.languages.index(language))
                    found = np.flatnonzero(counts)
                    yield pd.DataFrame({"language": language, "piece": found, "n": counts[found]})

        sums = words.mapInPandas(counted, "language string, piece long, n double").groupBy("language", "piece")
        counts = np.full(model.probability.shape, 0.1)
        for row in sums.agg(F.sum("n").alias("n")).toLocalIterator():
            counts[row.piece, languages.index(row.language)] += row.n
        model = PieceModel(pieces, languages, counts / counts.sum(axis=0))
    return model


def _best(sums: np.ndarray, languages: list[str]) -> tuple[str, float]:
    """Likeliest language and its share, from the summed log probabilities of a text and its number of words."""
    fit, words = sums[:-1], sums[-1]
    if not words or not languages:
        return UNKNOWN, 0.0
    share = np.exp((fit - fit.max()) / np.sqrt(words))
    return languages[int(fit.argmax())], float(share.max() / share.sum())


def identify(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) from the whole text.

    A text that is NULL or has no letters is ``und`` with score 0, as is every
    text when the model knows no language.  The score is the language's share
    among all, with the evidence of a text growing as the root of its words.
    Columns of ``docs`` with these two names are replaced.
    """

    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        places: dict[str, int] = {}
        known = np.zeros((0, len(model.languages) + 1))
        for texts in parts:
            names, scores = [], []
            for first in range(0, len(texts), 2048):  # few texts at once, as their word counts take memory
                counts = [Counter((t or "").lower().split()) for t in texts.iloc[first : first + 2048]]
                if len(places) > CACHE:
                    places, known = {}, known[:0]
                if new := list({w for c in counts for w in c if w not in places}):
                    places |= {w: i for i, w in enumerate(new, len(places))}
                    known = np.vstack([known, model.log_likelihood(new)])
                for c in counts:
                    name, score = _best(np.fromiter(c.values(), float, len(c)) @ known[[places[w] for w in c]], model.languages)
                    names.append(name)
                    scores.append(score)
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    guess = F.pandas_udf(scored, "lang_pred string, score double")
    return docs.withColumn("_guess", guess(F.col(text))).withColumns(
        {"lang_pred": F.col("_guess.lang_pred"), "score": F.col("_guess.score")}
    ).drop("_guess")
