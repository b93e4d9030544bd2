"""A Merkle manifest of a dataset, with a witness for every row.

Rows are the leaves of one tree per group, whose roots form a last tree. Each run of two nodes becomes
the hash of both, a last single node the hash of itself. A row's witness lists what was hashed
beside it on the way up. Whoever has a row, its witness and the root can tell that the row is unchanged
without reading any other.

Witnesses grow while leaves are appended. A new leaf opens a subtree of its own. Whenever two subtrees
of one height stand side by side they are closed into one, and each root extends the witnesses of the
other's leaves. This runs in blocks of 1,024 leaves, aligned so that each is a whole subtree; the roots of
the blocks are appended in the same way, and so on up to the root. No task sees more than one block.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylink.llm.common import stored

#: Leaves that one task appends to a subtree have this many levels above them.
LEVELS = 10
STEPS = "array<struct<left:string,right:string>>"


def leaf(fields: Sequence[Column]) -> Column:
    """Hash of a row: of each field its byte count, a colon and its value, or a dash for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(node: Column, steps: Column) -> Column:
    """The root that follows from a node and its witness."""
    return F.aggregate(steps, node, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def digest(steps: Column) -> Column:
    """Hash of all siblings in a witness, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def append_all(leaves: Sequence[str], levels: int | None = None) -> list[list[tuple[str, str]]]:
    """Witnesses ``(left, right)`` of leaves appended in turn, up to a subtree of ``levels`` or, without, to one root."""
    witnesses: list[list[tuple[str, str]]] = [[] for _ in leaves]
    subtrees: list[tuple[int, str, range]] = []  # height, root, leaves; heights fall from left to right

    def close_last_two() -> None:
        (height, left, before), (_, right, after) = subtrees[-2:]
        for i in before:
            witnesses[i].append(("", right))
        for i in after:
            witnesses[i].append((left, ""))
        subtrees[-2:] = [(height + 1, sha256((left + right).encode()).hexdigest(), range(before.start, after.stop))]

    def raise_last() -> None:
        height, node, members = subtrees[-1]
        for i in members:
            witnesses[i].append(("", ""))
        subtrees[-1] = (height + 1, sha256(node.encode()).hexdigest(), members)

    for i, node in enumerate(leaves):
        subtrees.append((0, node, range(i, i + 1)))
        while len(subtrees) > 1 and subtrees[-1][0] == subtrees[-2][0]:
            close_last_two()
    while len(subtrees) > 1 or levels is not None and subtrees and subtrees[-1][0] < levels:
        if len(subtrees) > 1 and subtrees[-1][0] == subtrees[-2][0]:
            close_last_two()
        else:
            raise_last()
    return witnesses


def in_order(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with their position ``at`` among those with the same ``tree``, and how many these are (``n``).

    Rows are dealt by ranges and numbered there, so a tree may hold any share of them.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(rows.repartitionByRange(tasks, tree, *order).sortWithinPartitions(tree, *order)
                    .withColumn("__place", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("__place", 33)
    # One row for each range and tree in it.
    parts = ranged.groupBy(F.col(tree).alias("__tree"), part.alias("__part")).agg(F.min("__place").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    offsets = (parts.groupBy("__tree").agg(F.sum("__rows").alias("n"), F.array_sort(F.collect_list(F.struct("__part", "__first", "__rows"))).alias("p"))
               .select("__tree", "n", F.explode(F.expr("transform(p, (x, i) -> struct(x.__part as __part, x.__first as __first, "
                                                       "aggregate(slice(p, 1, i), 0L, (s, y) -> s + y.__rows) as __before))")).alias("o"))
               .select("__tree", "n", "o.*"))
    return (ranged.join(offsets, F.col(tree).eqNullSafe(F.col("__tree")) & (part == F.col("__part")))
            .withColumn("at", F.col("__place") - F.col("__first") + F.col("__before"))
            .drop("__place", "__tree", "__part", "__first", "__before"))


def _witnesses_in_blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the witness ``steps`` of each within its block."""
    names = nodes.columns

    def append(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        found = append_all(block["node"].to_pylist(), LEVELS if block["n"][0].as_py() > 1 << LEVELS else None)
        ends = [0]
        for steps in found:
            ends.append(ends[-1] + len(steps))
        sides = [pa.array([step[side] for steps in found for step in steps], pa.string()) for side in (0, 1)]
        steps = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(sides, ["left", "right"]))
        return block.select(names).append_column("steps", steps)

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in nodes.schema)
    return (nodes.withColumn("block", F.shiftright("at", LEVELS)).groupBy("tree", "block")
            .applyInArrow(append, f"{schema}, steps {STEPS}"))


def witnesses(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the witness ``steps`` of each up to the ``root`` of its tree.

    ``nodes`` holds ``tree`` (may be null), ``at`` (0, 1, ... in each tree), ``node`` and ``n``, the size of
    the tree; other columns are passed on.
    """
    tier = stored(_witnesses_in_blocks(nodes), "witnesses")
    head = fold(F.col("node"), F.col("steps"))
    if not tier.where(F.col("n") > 1 << LEVELS).limit(1).count():
        above = tier.where("at = 0").select("tree", F.lit(0).cast("long").alias("at"), head.alias("root"), F.array().cast(STEPS).alias("steps"))
    else:
        heads = tier.where(F.col("at") % (1 << LEVELS) == 0)
        above = witnesses(heads.select("tree", F.shiftright("at", LEVELS).alias("at"), head.alias("node"),
                                       F.ceil(F.col("n") / (1 << LEVELS)).alias("n")))
    above = stored(above.select(F.col("tree").alias("__tree"), F.col("at").alias("__block"), F.col("steps").alias("__steps"), "root"), "blocks")
    return (tier.join(above, F.col("tree").eqNullSafe(F.col("__tree")) & (F.shiftright("at", LEVELS) == F.col("__block")))
            .withColumn("steps", F.concat("steps", "__steps")).drop("__tree", "__block", "__steps"))


def manifest(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Witness of every leaf up to the root of the dataset.

    ``leaves`` holds ``tree`` (string, may be null), ``node`` (the leaf's hash) and any other columns, which are
    passed on. Leaves of a tree follow ``order``, equal ones by their hash; trees follow their name, null
    first. Adds ``steps``, ``subroot`` and ``root``. An empty dataset has no rows and so no root.
    """
    own = witnesses(in_order(leaves, "tree", [*order, "node"])).withColumnRenamed("root", "subroot")
    tops = own.where("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("node"))
    last = witnesses(in_order(tops, "tree", ["name"]))
    last = stored(last.select(F.col("name").alias("__name"), F.col("steps").alias("__upper"), "root"), "subroots")
    return (own.join(last, F.col("tree").eqNullSafe(F.col("__name")))
            .withColumn("steps", F.concat("steps", "__upper")).drop("__upper", "__name", "at", "n"))


def check_copies(docs: DataFrame, fields: Sequence[str], copied: Sequence[str], group_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """Whether received copies of rows still belong to the dataset.

    The manifest covers the columns ``fields`` of every row, with one tree per value of ``group_col`` and
    leaves by ascending ``id_col``. The columns ``copied`` hold what was received for the same fields. Returns one row per input
    row: the id, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (hash of the witness), ``folded_root`` (what the copy and the
    witness give) and ``verified`` (is that the root?). Repeated ids are leaves of their own, null ids come first.
    """
    own = leaf([F.col(c) for c in fields])
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(fields, copied) if a != b]
    changed = ~reduce(Column.__and__, same, F.lit(True))
    hashed = docs.select(F.col(id_col).alias("id"), F.col(group_col).cast("string").alias("tree"), own.alias("node"),
                         F.when(changed, leaf([F.col(c) for c in copied])).alias("copy"))
    found = manifest(stored(hashed, "hashed"), ["id"])
    folded = found.withColumn("folded_root", fold(F.coalesce("copy", "node"), F.col("steps")))
    return folded.select(F.col("id").alias(id_col), F.col("node").alias("leaf"), "subroot", "root", digest(F.col("steps")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
