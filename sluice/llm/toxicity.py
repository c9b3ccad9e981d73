"""Toxicity by a weighted finite-state grammar over clauses.

Six small transducers are composed; each reads what those before it wrote.  The
first turns letters into symbols: insults, threats, targets, negations and
reporting verbs.  Three others mark the words of a clause that lie near a target, are
denied or are reported speech.  The last two read symbols with their marks and write
weights, insults and threats apart: an insult aimed at somebody weighs more, a threat without
a target hardly anything, and what is denied or reported less.  Only clauses that hold an insult
or a threat are read at all.  Insult stems and the weights of all stems are learned
from labelled texts, in whatever language those are.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import fit_logistic, logistic, sampled_texts

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "insult", "threat", "target", "negation", "report", "other"

#: Stems known without any labelled text, by symbol.
WORDS = {
    INSULT: "idiot moron stupid scum trash loser pathetic worthless disgusting imbecile bastard arschloch dummkopf connard salaud imbécile estúpido cabrón",
    THREAT: "kill murder strangle shoot töten umbringen erschießen tuer égorger matar degollar",
    TARGET: "you your yours he she they him them du dich dir ihr euch tu te toi vous tú usted ustedes vosotros",
    NEGATION: "not never isn aren wasn don doesn nicht kein keine niemals jamais nunca jamás",
    REPORT: "said says wrote claimed called quoted sagte schrieb behauptete dit écrivit déclara dijo escribió afirmó",
}
CLOSED = {w: s for s in (TARGET, NEGATION, REPORT) for w in WORDS[s].split()}


@dataclass(frozen=True)
class Marker:
    """Transducer that writes ``mark`` on the ``reach`` words after each ``symbol``, and on as many before it if ``both``."""

    symbol: str
    mark: str
    reach: int
    both: bool = False

    def run(self, symbols: list[str], marks: list[set[str]]) -> None:
        for order in (range(len(symbols)), range(len(symbols) - 1, -1, -1))[: 1 + self.both]:
            left = 0
            for i in order:
                if left:
                    marks[i].add(self.mark)
                    left -= 1
                if symbols[i] == self.symbol:
                    left = self.reach


@dataclass(frozen=True)
class Weigher:
    """Transducer that writes the weight of each ``symbol``, times ``aimed`` near a target and ``plain`` elsewhere."""

    symbol: str
    aimed: float
    plain: float

    def run(self, symbols: list[str], marks: list[set[str]], weights: dict[int, float]) -> float:
        total = 0.0
        for i, weight in weights.items():
            if symbols[i] == self.symbol:
                weight *= self.aimed if "aimed" in marks[i] else self.plain
                total += weight * (DENIED if "denied" in marks[i] else 1) * (REPORTED if "reported" in marks[i] else 1)
        return total


#: Share of a weight that counts in denials and in reported speech.
DENIED, REPORTED = 0.3, 0.5
MARKERS = (Marker(TARGET, "aimed", 6, both=True), Marker(NEGATION, "denied", 4), Marker(REPORT, "reported", 12))
INSULTS, THREATS = Weigher(INSULT, aimed=1.5, plain=1.0), Weigher(THREAT, aimed=2.0, plain=0.2)

CLAUSE = re.compile(r"[.!?;\n]")
WORD = re.compile(r"[^\W\d_]+")
#: Letters of a stem.  Shorter words are learned and matched as whole words, written with a space behind.
SHORTEST, LONGEST = 4, 10
SEED_WEIGHT = 3.0


@dataclass
class ToxicityModel:
    """Weights of insult and threat stems, and of the curve from clause weights to a probability."""

    stems: dict[str, float] = field(default_factory=dict)
    curve: np.ndarray = field(default_factory=lambda: np.array([-2.0, 1.0, 0.0, 0.0, 1.0]))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem, weight in self.stems.items():
            symbol = THREAT if stem.startswith(tuple(WORDS[THREAT].split())) else INSULT
            found.add_word(stem.rstrip(), (len(stem.rstrip()), stem.endswith(" "), symbol, weight))
        if self.stems:
            found.make_automaton()
        return found


def clause_weights(words: list[str], found: dict[int, tuple[str, float]]) -> tuple[float, float]:
    """Weights of a clause's insults and of its threats; ``found`` has their symbols and stem weights by word."""
    symbols = [found[i][0] if i in found else CLOSED.get(word, OTHER) for i, word in enumerate(words)]
    marks: list[set[str]] = [set() for _ in words]
    for marker in MARKERS:
        marker.run(symbols, marks)
    weights = {i: weight for i, (_, weight) in found.items()}
    return INSULTS.run(symbols, marks, weights), THREATS.run(symbols, marks, weights)


def clause_features(text: str | None, automaton: ahocorasick.Automaton) -> tuple[float, float, float, float]:
    """Of a whole text, on a log scale but for the second: summed clause weight, the same per word, heaviest clause, heaviest threat."""
    text = (text or "").lower()
    starts: dict[int, tuple[str, float]] = {}
    for end, (size, whole, symbol, weight) in automaton.iter(text) if text and len(automaton) else ():
        at = end - size + 1
        if (not at or not text[at - 1].isalpha()) and not (whole and text[end + 1 : end + 2].isalpha()):
            starts[at] = symbol, weight  # a longer stem at the same place comes later and counts instead
    if not starts:
        return 0.0, 0.0, 0.0, 0.0
    clauses, until = [], -1
    for at in sorted(starts):
        if at < until:
            continue
        begin = max(text.rfind(mark, 0, at) for mark in ".!?;\n") + 1
        stop = CLAUSE.search(text, at)
        until = stop.start() if stop else len(text)
        words = list(WORD.finditer(text, begin, until))
        held = {i: starts[m.start()] for i, m in enumerate(words) if m.start() in starts}
        clauses.append(clause_weights([m[0] for m in words], held))
    sums = [insults + threats for insults, threats in clauses]
    total = sum(sums)
    return math.log1p(total), 100 * total / (50 + len(text) / 5), math.log1p(max(sums)), math.log1p(max(t for _, t in clauses))


def learn(
    docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", per_label: int = 4000
) -> ToxicityModel:
    """Stems and curve from about ``per_label`` toxic (1) and other (0) texts, chosen by a hash of ``key``.

    A stem is the start of a word, or a whole word of few letters.  Those found in toxic texts far more often than in others become
    insults, weighted by the logarithm of the odds.  NULL texts and labels are left out; without
    any toxic text only the built-in stems count.
    """
    sample = sampled_texts(docs, labels, text, label, key, per_label)
    sample = sample.select(F.col(text).alias("text"), F.col(label).alias("y"), "weight").checkpoint()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))
    short = F.transform(F.filter(words, lambda w: F.length(w) < SHORTEST), lambda w: F.concat(w, F.lit(" ")))
    starts = F.transform(
        F.filter(words, lambda w: F.length(w) >= SHORTEST),
        lambda w: F.transform(F.sequence(F.lit(SHORTEST), F.least(F.length(w), F.lit(LONGEST))), lambda n: F.substring(w, F.lit(1), n)),
    )
    n = {int(r.y): r.n for r in sample.groupBy("y").agg(F.count("*").alias("n")).collect()}
    toxic, other = n.get(1, 0), n.get(0, 0)
    odds = F.log((F.col("a") + 0.5) / (toxic + 1)) - F.log((F.col("b") + 0.5) / (other + 1))
    stems = (
        sample.select("y", F.explode(F.array_union(F.flatten(starts), short)).alias("stem"))
        .groupBy("stem")
        .agg(F.sum("y").alias("a"), F.sum(1 - F.col("y")).alias("b"))
        .where((F.col("a") >= max(4, toxic / 400)) & (odds > 2.0))
        .select("stem", odds.alias("weight"))
    )
    built_in = {w: SEED_WEIGHT for s in (INSULT, THREAT) for w in WORDS[s].split()}
    model = ToxicityModel(built_in | {r.stem: r.weight for r in stems.toLocalIterator()})
    rows = sample.select("y", "weight", measured(model)(F.col("text")).alias("f")).collect()
    if toxic and other:
        x, y = np.array([r.f for r in rows]), np.array([float(r.y) for r in rows])
        model.curve = fit_logistic(x, y, np.array([r.weight for r in rows]))
    return model


def measured(model: ToxicityModel):
    """Column function: :func:`clause_features` of a text under the model's stems."""

    def found(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = model.automaton()
        for texts in parts:
            yield pd.Series([clause_features(t, automaton) for t in texts])

    return F.pandas_udf(found, "array<double>")


def judge(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``: the probability that the whole text is toxic.

    NULL and empty texts hold no clause and get the curve's lowest score.  A
    column ``score`` of ``docs`` is replaced.
    """

    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = model.automaton()
        for texts in parts:
            x = np.array([clause_features(t, automaton) for t in texts]).reshape(-1, 4)
            yield pd.Series(logistic(x, model.curve))

    return docs.withColumn("score", F.pandas_udf(scored, "double")(F.col(text)))
