"""A complaint table that newer extracts are merged into.

Extracts overlap and correct one another. The table keeps one row per complaint id and remembers, as
hashes, which raw lines of that id it has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylink.plans.complaints import COMPLAINT_COLUMNS, clean_complaints

DETAILS = [c for c in COMPLAINT_COLUMNS if c != "complaint_id"]


def latest_versions(lines: DataFrame, grid: DataFrame) -> DataFrame:
    """One row per complaint of an extract: ``complaint_id``, ``latest`` (its columns), ``line`` and ``seen``.

    The row with the latest report date counts, of equal ones that with the greatest raw line.
    Dropped lines and rows without an id take no part.
    """
    rows = clean_complaints(lines, grid, keep=("line",)).where(F.col("complaint_id").isNotNull())
    return (rows.groupBy("complaint_id")
            .agg(F.max(F.struct("reported_date", "line", F.struct(*DETAILS).alias("latest"))).alias("top"),
                 F.collect_set(F.xxhash64("line")).alias("seen"))
            .select("complaint_id", "top.latest", "top.line", "seen"))


def merge_extract(table: DataFrame, extract: DataFrame) -> DataFrame:
    """Bring ``table`` up to date with a newer ``extract``; both come from :func:`latest_versions` or an earlier merge.

    Where both have a complaint, the extract counts. ``action`` tells what happened to it: ``added``, ``updated``,
    or ``kept`` if its line was known. Merging the same extract again changes no complaint.
    """
    old, new = table.alias("old"), extract.alias("new")
    known = F.array_contains("old.seen", F.xxhash64("new.line"))
    action = (F.when(F.col("old.seen").isNull(), "added").when(F.col("new.seen").isNull() | known, "kept").otherwise("updated"))
    either = lambda name: F.coalesce(f"new.{name}", f"old.{name}").alias(name)
    nothing = F.array().cast("array<bigint>")
    return old.join(new, F.col("old.complaint_id") == F.col("new.complaint_id"), "full").select(
        either("complaint_id"), action.alias("action"), either("latest"), either("line"),
        F.array_union(F.coalesce("old.seen", nothing), F.coalesce("new.seen", nothing)).alias("seen"))
