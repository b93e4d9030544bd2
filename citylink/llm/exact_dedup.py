"""Exact duplicates, found batch by batch with static filters.

Texts count as equal when they are the same after every run of white space became one space.
Documents come in batches. What a batch adds is kept as a snapshot that never changes: the digests
of its new texts, dealt into buckets, and one binary-fuse filter for each bucket. For the next batch:

1. Its rows are grouped by digest, so that copies within the batch meet one another and only one
   digest of each group goes on.
2. These are screened against the filters of all snapshots. A filter never misses a stored text,
   so whatever it rejects is new.
3. What passes meets the stored digests of its bucket, and the texts are compared byte by byte.

Filters, buckets and groups lie in Spark tables. A bucket holds a bounded number of digests, and one
side of a screening task at most as many, however large a batch or snapshot is.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylink.llm.binary_fuse import BinaryFuse
from citylink.llm.common import stored
from citylink.operators.lookup import checked_broadcast

#: So many texts are looked up by sending their ids to all tasks (about 100 bytes each); more are shuffled.
LOOKED_UP = 500_000
#: A filter, and a screening task, takes about this many digests.
BUCKET_KEYS = 1 << 16
BATCHES = 3


def evenly_spaced(text: Column) -> Column:
    """A text with one space for each run of white space; a null text counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


@dataclass(frozen=True)
class Snapshot:
    """What one batch added: ``texts`` (digest, key, id, row) and ``filters`` (bucket, seed, segment, slots)."""

    texts: DataFrame
    filters: DataFrame
    buckets: int


def _key(digest: Column) -> Column:
    """The first 64 bits of a digest in hexadecimal, as a signed integer."""
    half = lambda start: F.conv(F.substring(digest, start, 8), 16, 10).cast("long")
    return F.shiftleft(half(1), 32).bitwiseOR(half(9))


def take_snapshot(texts: DataFrame) -> Snapshot:
    """Store new texts with their filters."""
    texts = stored(texts, "snapshot")
    buckets = -(-texts.count() // BUCKET_KEYS) or 1

    def build(group: pa.Table) -> pa.Table:
        made = BinaryFuse.build(np.unique(group["key"].to_numpy().view("u8")))
        return pa.table({"bucket": group["bucket"][:1], "seed": pa.array([made.seed], pa.int32()),
                         "segment": pa.array([made.segment], pa.int32()), "slots": pa.array([made.slots.tobytes()], pa.binary())})

    filters = (texts.select(F.pmod("key", F.lit(buckets)).alias("bucket"), "key").groupBy("bucket")
               .applyInArrow(build, "bucket long, seed int, segment int, slots binary"))
    return Snapshot(texts, stored(filters, "filters"), buckets)


def screen(fresh: DataFrame, rows: int, snapshot: Snapshot) -> DataFrame:
    """Those of about ``rows`` distinct digests that the snapshot may hold: ``(digest, key)``."""
    shares = -(-rows // (snapshot.buckets * BUCKET_KEYS)) or 1

    def probe(group: pa.Table, found: pa.Table) -> pa.Table:
        if not found.num_rows:
            return group.slice(0, 0).select(["digest", "key"])
        row = found.slice(0, 1).to_pylist()[0]
        kept = BinaryFuse(row["seed"], row["segment"], np.frombuffer(row["slots"], "u1"))
        return group.filter(pa.array(kept.may_contain(group["key"].to_numpy().view("u8")))).select(["digest", "key"])

    asked = fresh.select("digest", "key", F.pmod("key", F.lit(snapshot.buckets)).alias("bucket"),
                         F.pmod(F.xxhash64("digest"), F.lit(shares)).alias("share"))
    filters = snapshot.filters.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
    return (asked.groupBy("bucket", "share").cogroup(filters.groupBy("bucket", "share"))
            .applyInArrow(probe, "digest string, key long"))


def same_bytes(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those ``pairs`` of a new and a stored text whose bytes are equal: ``(batch, digest)``.

    ``pairs`` holds ``batch``, ``digest``, ``new_id`` and ``old_id``; ``docs`` holds ``id`` and ``text``. Texts are looked
    up by id, so only those of the pairs are evened out, digested and compared. Rows without an id are looked up
    by digest.
    """
    wanted = (pairs.select("digest", F.explode(F.array(F.struct("batch", F.col("new_id").alias("id")),
                                                       F.struct(F.lit(-1).alias("batch"), F.col("old_id").alias("id")))).alias("side"))
              .select("digest", "side.batch", F.col("side.id").alias("wanted"), F.when(F.col("side.id").isNull(), F.col("digest")).alias("unnamed")).distinct())
    even = evenly_spaced(F.col("text"))
    rows = docs.withColumn("by_digest", F.when(F.col("id").isNull(), F.sha2(even, 256)))
    wanted = checked_broadcast(stored(wanted, "wanted"), max_rows=LOOKED_UP)
    met = (rows.join(wanted, F.col("id").eqNullSafe(F.col("wanted")) & F.col("by_digest").eqNullSafe(F.col("unnamed")))
           .select("batch", "digest", even.alias("text")).where(F.sha2("text", 256) == F.col("digest")))
    texts = (met.groupBy("digest", "batch").agg(F.max("text").alias("text"))
             .groupBy("digest").agg(F.collect_list(F.struct("batch", "text")).alias("texts")))  # one for each batch
    equal = F.expr("filter(texts, new -> new.batch >= 0 and exists(texts, old -> old.batch < 0 and old.text = new.text))")
    return texts.select("digest", F.explode(equal).alias("new")).select("new.batch", "digest")


def find_duplicates(docs: DataFrame, batches: int = BATCHES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which rows repeat an earlier text: ``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per input row.

    Rows are taken in ``batches`` of ascending ids. Of equal texts, the row with the smallest id is kept
    and ``keep_id`` names it; rows without an id come last, and of rows with the same id any one is
    kept. ``text_sha256`` is the digest of the text with its white space evened out. Null and empty
    texts are equal. Other columns play no part.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stored(texts.select("id", F.sha2(evenly_spaced(F.col("text")), 256).alias("digest"), F.monotonically_increasing_id().alias("row")), "digests")
    edges = rows.agg(F.percentile_approx("id", [i / batches for i in range(1, batches)] or [0.5])).first()[0] or []
    edges = sorted(set(edges)) if batches > 1 else []
    batch = reduce(lambda n, edge: n + F.when(F.col("id") <= edge, 0).otherwise(1), edges, F.lit(0))
    rows = rows.withColumn("batch", batch)

    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")
    groups = stored(rows.groupBy("batch", "digest").agg(first, F.count(F.lit(1)).alias("n"))
                    .select("batch", "digest", _key(F.col("digest")).alias("key"), "first.id", "first.row", "n"), "groups")
    sizes = dict(groups.groupBy("batch").count().collect())
    snapshots: list[Snapshot] = []
    candidates = []
    for at in sorted(sizes):
        fresh = groups.where(F.col("batch") == at)
        if snapshots:
            met = reduce(DataFrame.union, (screen(fresh, sizes[at], s).join(s.texts, ["digest", "key"]) for s in snapshots))
            met = stored(met.select("digest", F.col("id").alias("old_id"), F.col("row").alias("old_row")), "candidates")
            candidates.append(fresh.join(met, "digest").select("batch", "digest", F.col("id").alias("new_id"), "old_id", "old_row"))
            fresh = fresh.join(met, "digest", "left_anti")
        if at != max(sizes):
            snapshots.append(take_snapshot(fresh.select("digest", "key", "id", "row")))

    own = F.struct("id", "row")
    if candidates:
        pairs = stored(reduce(DataFrame.union, candidates), "candidates")
        equal = stored(same_bytes(pairs, texts), "equal")
        old = pairs.join(equal, ["batch", "digest"]).select("batch", "digest", F.struct(F.col("old_id").alias("id"), F.col("old_row").alias("row")).alias("old"))
        groups = groups.join(old, ["batch", "digest"], "left").withColumn("keep", F.coalesce("old", own))
    else:
        groups = groups.withColumn("keep", own)
    groups = stored(groups.select("batch", "digest", "keep", "n"), "kept")
    total = groups.groupBy("keep.row").agg(F.sum("n").alias("group_size"))
    groups = stored(groups.join(total, F.col("keep.row") == F.col("row")).select("batch", "digest", "keep", "group_size"), "sized")
    return (rows.join(groups, ["batch", "digest"])
            .select(F.col("id").alias("doc_id"), F.col("keep.id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("keep.row")).alias("kept"), F.col("digest").alias("text_sha256")))

