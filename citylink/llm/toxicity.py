"""Toxicity scores from a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters and digits turned into the letters they
stand for, anything else into spaces. Lexicon terms are whole words or word beginnings of such
folded text. Every match adds its term's weight, unless it lies in an exception phrase, in which the term
is harmless. The sum is divided by the square root of the number of words, so that long texts
need more than a stray match, and turned into a probability.

Terms, weights and exceptions are learned from labelled documents.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylink.llm.common import map_texts, stored

#: Training reads about this many labelled documents at most.
SAMPLE_ROWS = 8_000
STEM_LENGTHS = range(3, 9)
MIN_WORDS = 20

#: Digits and the letters they replace, then Cyrillic and Greek letters beside the Latin ones they look like.
DIGITS = ("01345789@", "oieastbga")
LOOKALIKES = ("авеіјкмнорѕстухԁӏαβεικνορτυχω", "abeijkmhopsctyxdlabeiknoptuxw")


class _Folding(dict):
    """What each character becomes, worked out when it is first met.

    Letters stay, with the marks that some scripts write vowels with. Characters without a width and
    accents that form no letter of their own vanish, so that they don't split a word.
    """

    def __missing__(self, code: int) -> str:
        letter, kind = chr(code), unicodedata.category(chr(code))
        if kind == "Cf" or 0x300 <= code < 0x370 and kind == "Mn" or 0xFE00 <= code < 0xFE10:
            self[code] = ""
        else:
            self[code] = letter if letter.isalpha() or kind in ("Mn", "Mc") else " "
        return self[code]


FOLDING = _Folding(str.maketrans(*DIGITS) | str.maketrans(*LOOKALIKES))


def fold(text: str) -> str:
    """Folded text with single spaces between words and around them."""
    return f" {' '.join(unicodedata.normalize('NFC', text.lower()).translate(FOLDING).split())} "


@dataclass
class Lexicon:
    """Weights of folded terms, harmless phrases, and how a text's total becomes a probability.

    A term starts with a space; one that also ends with a space is a whole word, else any word
    that begins with it counts.
    """

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    slope: float = 4.0
    threshold: float = 0.8

    def automaton(self) -> ahocorasick.Automaton | None:
        """Finds terms and phrases in one pass, each as its length and weight; phrases have none."""
        if not self.weights:
            return None
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        found.make_automaton()
        return found


def strength(automaton: ahocorasick.Automaton | None, folded: str) -> float:
    """Weight of all matches in a folded text that no exception phrase covers, normalised by its length."""
    total, phrase_from = 0.0, len(folded)
    # From the last match to the first, with phrases ahead of terms that end at the same place.
    matches = sorted(automaton.iter(folded), key=lambda m: (-m[0], m[1][1] is not None)) if automaton else ()
    for last, (length, weight) in matches:
        start = last + 1 - length
        if weight is None:
            phrase_from = min(phrase_from, start)
        elif start < phrase_from:
            total += weight
    return total / math.sqrt(max(folded.count(" ") - 1, MIN_WORDS)) if total else 0.0


def probability(lexicon: Lexicon, value: float) -> float:
    return 1 / (1 + math.exp(-max(-50.0, min(50.0, lexicon.slope * (value - lexicon.threshold)))))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)``: how likely each text is toxic. Null and empty texts count as harmless."""
    def work():
        automaton = lexicon.automaton()
        return lambda ids, texts: {"doc_id": ids, "score": [
            probability(lexicon, strength(automaton, fold(t))) for t in texts]}

    return map_texts(docs, id_col, text_col, "doc_id long, score double", work)


def _terms(folded: str) -> set[str]:
    words = set(folded.split())
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:n]}" for w in words for n in STEM_LENGTHS if len(w) >= n}


def _count(sample: DataFrame, terms) -> DataFrame:
    """How many toxic and harmless texts have each of the terms that ``terms()(folded)`` finds."""
    def run(batches):
        find = terms()
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100).to_pydict()
                seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
                for text, label in zip(part["text"], part["label"]):
                    seen[label].update(find(fold(text)))
                names = list(seen[0].keys() | seen[1].keys())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()), *(pa.array([seen[k][t] for t in names], pa.int64()) for k in (1, 0))],
                    names=["term", "toxic", "clean"])

    return (sample.mapInArrow(run, "term string, toxic long, clean long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def learn_lexicon(labelled: DataFrame, label_col: str = "toxic", text_col: str = "text") -> Lexicon:
    """Learn a lexicon from a bounded set of labelled documents (label 1: toxic).

    A term's weight is the logarithm of how much more often toxic texts have it; kept are those
    that tell most, and of terms that contain one another only the best. Without examples of
    both kinds the lexicon is empty and every text scores low.
    """
    sample = stored(labelled.select(F.coalesce(text_col, F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label"))
                    .where("label in (0, 1)").dropDuplicates(), "toxicity-sample")
    kinds = dict(sample.groupBy("label").count().collect())
    toxic, clean = kinds.get(1, 0), kinds.get(0, 0)
    if not toxic or not clean:
        return Lexicon({}, threshold=10.0)

    # A term must occur in one toxic text of a hundred, so a text's length bounds their number.
    common = dict(_count(sample.where("label = 1"), lambda: _terms).where(F.col("toxic") >= max(3, toxic // 100))
                  .select("term", "toxic").collect())
    harmless = dict(_count(sample.where("label = 0"), lambda: lambda folded: _terms(folded) & common.keys())
                    .select("term", "clean").collect())
    weigh = lambda t: math.log((common[t] + 0.5) * (clean + 1) / ((harmless.get(t, 0) + 0.5) * (toxic + 1)))
    ranked = sorted(((t, w) for t in common if (w := weigh(t)) > 2), key=lambda x: (-common[x[0]] * x[1], -len(x[0]), x[0]))
    weights: dict[str, float] = {}
    chosen, beginnings = set(), set()
    for term, value in ranked:
        stem = term.strip()
        if stem not in beginnings and not any(stem[:n] in chosen for n in range(1, len(stem) + 1)):
            weights[term] = value
            chosen.add(stem)
            beginnings.update(stem[:n] for n in range(1, len(stem) + 1))
    lexicon = Lexicon(weights)

    if weights:
        def phrases():
            terms = ahocorasick.Automaton()
            for term in weights:
                terms.add_word(term, len(term))
            terms.make_automaton()

            def find(folded: str) -> set[str]:
                """Each word that a term matches, with the word before it and with the one after."""
                found = set()
                for last, length in terms.iter(folded):
                    start = last - length + 1
                    end = folded.find(" ", start + 1)
                    before, after = folded.rfind(" ", 0, start), folded.find(" ", end + 1)
                    found |= {folded[before:end + 1]} if before >= 0 else set()
                    found |= {folded[start:after + 1]} if after >= 0 else set()
                return found
            return find

        harmless = _count(sample, phrases).where("toxic = 0 and clean >= 3").select("term").collect()
        lexicon.exceptions = sorted(row[0] for row in harmless)

    def measure(batches):
        automaton = lexicon.automaton()
        for batch in batches:
            part = batch.to_pydict()
            yield pa.RecordBatch.from_arrays(
                [pa.array([strength(automaton, fold(t)) for t in part["text"]], pa.float64()), pa.array(part["label"], pa.int32())],
                names=["value", "label"])

    rows = sample.mapInArrow(measure, "value double, label int").collect()
    lexicon.slope, lexicon.threshold = _fit_threshold(np.array([r[0] for r in rows]), np.array([r[1] for r in rows]))
    return lexicon


def _fit_threshold(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve between the two kinds.

    The middle is where fewest of the sample fall on the wrong side, halfway between neighbours;
    0.7 of the probability is reached shortly above it.
    """
    order = np.argsort(values, kind="stable")
    values, labels = values[order], labels[order]
    wrong = np.concatenate([[0], np.cumsum(labels)]) + (labels == 0).sum() - np.concatenate([[0], np.cumsum(labels == 0)])
    edges = np.concatenate([[values[0] - 1], (values[:-1] + values[1:]) / 2, [values[-1] + 1]])
    allowed = np.concatenate([[True], values[:-1] < values[1:], [True]])
    best = np.where(allowed, wrong, len(values) + 1).argmin()
    middle = max(float(edges[best]), 1e-3)
    return 10.0 / middle, middle
