"""Ready-made jobs over the text tables, each a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet. Every job
works on all rows and whole texts. Jobs with a learned model keep some documents out of training,
by a checksum of their id, and mark them as ``held_out``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylink.llm import bpe, exact_dedup, html_text, language, line_dedup, packing, quality, simhash, spot_signatures, toxicity, vector_search
from citylink.llm.common import fold_of, hashed_share, read

#: Scores from here on count as a prediction of label 1.
DECISION = 0.7


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, folds: int, held_out: int, rows: int) -> DataFrame:
    """About ``rows`` documents with their labels, none from the fold that is held out.

    The sample is drawn from the labels, which are small, before any text is read.
    """
    known = labels.select("doc_id", label_col).where(F.col(label_col).isNotNull() & (fold_of(F.col("doc_id"), folds) != held_out))
    chosen = hashed_share(known, "doc_id", rows, known.count())
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def round_trip_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise every document and decode it again, with digests of both."""
    return bpe.token_digests(read(spark, data_dir, "documents"), bpe.tokenizer_file())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from rules learned on labelled ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit(labelled_sample(docs, read(spark, data_dir, "labels"), "quality", 4, 2, quality.SAMPLE_ROWS))
    return (quality.with_quality(docs, model, score_col="score")
            .select("doc_id", (fold_of(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
                    (F.col("score") >= DECISION).cast("int").alias("predicted")))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into training sequences of even cost."""
    return packing.pack_documents(read(spark, data_dir, "documents"), bpe.tokenizer_file())


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier place already has."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_runs(docs)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read(spark, data_dir, "pages"), keep=["url"]).select("page_id", "url", "text", "n_chars")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from documents whose language is known."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    fold = fold_of(F.col("doc_id"), 4)
    model = language.train(docs.where(fold != 2))
    return (language.identify(docs, model)
            .select("doc_id", (fold == 2).alias("held_out"), "lang_pred", "score"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a lexicon learned on labelled ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = toxicity.learn_lexicon(labelled_sample(docs, read(spark, data_dir, "labels"), "toxic", 3, 1, toxicity.SAMPLE_ROWS))
    return (toxicity.score_toxicity(docs, lexicon)
            .select("doc_id", (fold_of(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                    (F.col("score") >= DECISION).cast("int").alias("predicted")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read(spark, data_dir, "embeddings")
    return vector_search.top_matches(vectors, vectors.where("vec_id % 50 = 0"))


def fingerprint_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and an edited copy, and how alike they are."""
    return spot_signatures.fingerprint_edits(read(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat the text of an earlier one, white space aside."""
    return exact_dedup.find_duplicates(read(spark, data_dir, "documents"))
