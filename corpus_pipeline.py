"""From raw documents to training sequences, in stages that are each stored before the next.

Low-quality documents go first, then those in no clear language. Passages that an earlier document
already has are cut out, near duplicates are reduced to one document each, and what is left is
packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylink.llm import bpe, language, line_dedup, packing, quality, simhash
from citylink.llm.common import read, stored
from citylink.llm.queries import DECISION, labelled_sample
from citylink.session import scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score reaches the decision threshold.

    Rules are learned from labelled documents. Without good and bad ones among them there is nothing to judge by,
    which is an error: neither a whole corpus nor none of it should pass unnoticed.
    """
    labels = read(spark, sf_dir, "labels")
    sample = labelled_sample(docs, labels, "quality", 4, 2, quality.SAMPLE_ROWS)
    if sample.select("quality").distinct().count() < 2:
        raise ValueError("the table labels has no good and bad documents to learn from")
    model = quality.fit(sample)
    return quality.with_quality(docs, model, score_col="__score").where(F.col("__score") >= DECISION).select(*docs.columns)


def drop_unclear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the corpus itself lets one recognise."""
    return language.keep_identified(docs, language.train(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out runs of lines that an earlier place has; documents stay, if need be with an empty text."""
    cut = line_dedup.remove_repeated_runs(docs, removed_col="__removed")
    shorter = F.when(F.col("__removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", shorter).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, any if none has an id.

    Ids may repeat or be missing, so rows are told apart by a number that is stored with them.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    groups = simhash.near_duplicates(rows, id_col="__row").select(F.col("doc_id").alias("__row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))
    kept = groups.join(rows.select("__row", "doc_id"), "__row").groupBy("component_id").agg(first.alias("first")).select("first.__row")
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences, one row per piece with its tokens."""
    return packing.pack_documents(docs, bpe.tokenizer_file(), with_tokens=True)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("language ID", drop_unclear_language),
    ("line dedup", cut_repeated_passages),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is stored and read back."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
