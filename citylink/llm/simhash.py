"""Near duplicates by SimHash, found by meeting in the middle.

Two fingerprints that differ in at most ``2r`` bits have a common neighbour at ``r`` bits from
both. So every distinct fingerprint sends out all its variants within ``r`` flipped bits, the
variants are shuffled, and fingerprints that meet at one are paired. At a variant at most as many
distinct fingerprints can meet as it has variants itself (65 for one bit), however many documents
there are, and each pair found is checked. Documents with equal fingerprints take part as one.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylink.llm.common import map_texts, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BREAK = re.compile(rb" ")


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set where most shingle hashes have it; zero for a text without words."""
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [m.start() for m in _BREAK.finditer(joined)] + [len(joined)]
    starts = [0] + [e + 1 for e in ends[:-1]]
    last = ends[min(shingle_words, len(ends)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, last)), "<u8", len(last))
    total = np.zeros(64, "i8")
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at:at + (1 << 14)]
        total += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``(doc_id, fp long)`` for every document; a null text counts as empty."""
    def work():
        return lambda ids, texts: {"doc_id": ids, "fp": np.array([fingerprint(t, shingle_words) for t in texts], "u8").view("i8")}

    return map_texts(docs, id_col, text_col, "doc_id long, fp long", work)


def ball(radius: int) -> list[int]:
    """All 64-bit masks with at most ``radius`` bits set, as signed integers."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)``, a < b, between distinct fingerprints at most ``max_bits`` apart.

    Of those that meet at a variant, each is linked to the smallest; others may be within reach of
    one another too, but are connected already.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: both sides reach half of it")
    masks = F.array(*[F.lit(m).cast("long") for m in ball(max_bits // 2)])
    # Fingerprints alone are small and would share a few tasks; their variants are many.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (fingerprints.repartition(tasks).select("fp", F.explode(masks).alias("mask"))
            .groupBy(F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"))
            .agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
            .select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a < b").distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def components(links: DataFrame) -> DataFrame:
    """The smallest member that each linked node can reach: ``(node, root)``.

    Links ``(a, b)`` have a < b. In each round every node hands its larger neighbours, then its
    smaller ones, over to the smallest node it knows, until all are linked to their root alone.
    Rounds are few, as chains shorten by a constant factor, and each is written to the shared
    folder, which cuts the lineage.
    """
    edges, before = stored(links.select("a", "b"), "links"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.where("b > a").join(lowest, "a").select(F.col("low").alias("a"), "b").distinct()
        lowest = edges.groupBy("b").agg(F.min("a").alias("low"))
        edges = stored(edges.join(lowest, "b").where("a > low").select(F.col("low").alias("a"), F.col("a").alias("b"))
                       .union(lowest.select(F.col("low").alias("a"), "b")).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
        before = state


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near-duplicate documents: ``(doc_id, fp, component_id)``, one row per input row.

    ``component_id`` is the smallest ``doc_id`` that can be reached over fingerprints at most
    ``max_bits`` apart; a document without near duplicates has its own.
    """
    prints = stored(fingerprint_documents(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    linked = components(near_pairs(distinct.select("fp"), max_bits))
    nodes = distinct.join(linked.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    nodes = stored(nodes, "groups")
    roots = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(nodes.join(roots, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")
