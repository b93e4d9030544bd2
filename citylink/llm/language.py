"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language with Spark and keeps one matrix of log probabilities, whose
size is set by the number of buckets and languages alone. The matrix is broadcast; scoring turns a
group of texts into one array of bucket numbers and adds up its rows of the matrix per text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylink.llm.common import hashed_share, map_texts

BUCKETS = 1 << 15
NGRAMS = (1, 2, 3)
#: Training reads about this many labelled documents at most.
SAMPLE_ROWS = 20_000
UNDETERMINED = "und"
#: N-grams scored at a time, so that a very long text takes no more memory than others.
STEP = 1 << 19
LETTER = regex.compile(r"\p{L}")
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], "u4")


@dataclass(frozen=True)
class LanguageModel:
    """Languages and, per n-gram bucket, their log probabilities."""

    languages: list[str]
    log_probs: np.ndarray
    log_priors: np.ndarray


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of some texts, and where each text's n-grams begin.

    Texts are lower-cased. Each is framed by two spaces at either end, so that first and last
    letters count as such, no n-gram spans two texts, and every text has n-grams.
    """
    framed = [f"  {t.lower()}  " for t in texts]
    codes = np.frombuffer("".join([*framed, "  "]).encode("utf-32-le"), "<u4")
    starts = np.concatenate([[0], np.cumsum([len(t) for t in framed])[:-1]])
    n = len(codes) - 2
    shift = np.uint32(33 - BUCKETS.bit_length())
    out = np.empty((len(NGRAMS), n), "i4")
    mixed = np.zeros(n, "u4")
    for k in range(len(NGRAMS)):
        mixed += codes[k:n + k] * _MULTIPLIERS[k]
        out[k] = (mixed * np.uint32(0x27D4EB2F) ^ np.uint32(0x165667B1 * (k + 1) & 0xFFFFFFFF)) >> shift
    return out, starts


def train(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
          sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit the model on documents whose language is known, at most about ``sample_rows`` of them."""
    known = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
        F.coalesce(text_col, F.lit("")).alias("text"))
    total = known.select("id").count()

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = np.bincount(ngram_buckets([text])[0].ravel(), minlength=BUCKETS)
                totals[lang] = totals.get(lang, np.zeros(BUCKETS, "i8")) + found
        for lang, counts in totals.items():
            at = counts.nonzero()[0]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(counts[at])],
                                             names=["lang", "bucket", "n"])

    sample = hashed_share(known, "id", sample_rows, total)
    counts = (sample.select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect())
    documents = dict(sample.groupBy("lang").count().collect())
    languages = sorted(documents) or [UNDETERMINED]
    seen = np.ones((BUCKETS, len(languages)))
    column = {lang: i for i, lang in enumerate(languages)}
    for lang, bucket, n in counts:
        seen[bucket, column[lang]] += n
    priors = np.array([documents.get(lang, 1) for lang in languages], float)
    return LanguageModel(languages, np.log(seen / seen.sum(axis=0)).astype("f4"), np.log(priors / priors.sum()))


def score_texts(model: LanguageModel, texts: list[str]) -> tuple[list[str], list[float]]:
    """The likeliest language of each text and its probability; `und` and 0 without any letter."""
    buckets, starts = ngram_buckets(texts)
    totals = np.zeros((len(texts), len(model.languages))) + model.log_priors
    for low in range(0, buckets.shape[1], STEP):
        part = buckets[:, low:low + STEP]
        values = sum(model.log_probs.take(row, axis=0) for row in part)
        first = np.searchsorted(starts, low, "right") - 1
        end = np.searchsorted(starts, low + part.shape[1], "left")
        totals[first:end] += np.add.reduceat(values, np.maximum(starts[first:end] - low, 0), axis=0)
    best = totals.argmax(axis=1)
    share = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
    lettered = [LETTER.search(t) is not None for t in texts]
    return ([model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)],
            [float(s) if ok else 0.0 for s, ok in zip(share, lettered)])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every document: ``(doc_id, lang_pred, score)``; null texts are undetermined."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work():
        def each(ids, texts):
            langs, scores = score_texts(shared.value, texts)
            return {"doc_id": ids, "lang_pred": langs, "score": scores}

        return each

    return map_texts(docs, id_col, text_col, "doc_id long, lang_pred string, score double", work)


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents whose language is clear, with all their columns.

    Dropped are texts that are null or have no letter, and those whose likeliest language has a
    probability below ``min_score``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            keep = []
            for start in range(0, batch.num_rows, 256):
                texts = [t or "" for t in batch.column(at).slice(start, 256).to_pylist()]
                keep += [s >= min_score for s in score_texts(shared.value, texts)[1]]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
