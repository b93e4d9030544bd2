"""Exact nearest vectors by inner product, with a pivot table to rule candidates out.

Queries and candidates are dealt into blocks, and every block of queries meets every block of
candidates in a task of its own. There, distances of all candidates to some pivots are laid down
in a table. By the triangle inequality a query and a candidate are at least as far apart as their
distances to any pivot differ; the largest difference over all pivots bounds their inner product
from above. Candidates are evaluated in the order of that bound, and the search ends when no bound
left reaches the worst score kept. The result is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
PIVOTS = 24
FIRST_LOOK = 64
SCALE = 256


def scaled(vector: Column, scale: int = SCALE) -> Column:
    """Components times ``scale``, rounded down to integers; null if one is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([chunk.flatten() for chunk in column.chunks]) if column.num_chunks else pa.array([], pa.int64())
    return flat.to_numpy().reshape(len(column), -1)


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                 k: int) -> list[tuple[int, int, int]]:
    """The ``k`` best ``(query_id, row_id, score)`` of each query among some rows, other than itself."""
    order = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[order], row_ids[order]
    x, q = rows.astype("f8"), queries.astype("f8")
    pivots = x[:: max(1, len(x) // PIVOTS)][:PIVOTS]
    squares, pivot_squares, query_squares = (x * x).sum(1), (pivots * pivots).sum(1), (q * q).sum(1)
    distance = lambda a, a2: np.sqrt(np.maximum(a2[:, None] + pivot_squares - 2 * a @ pivots.T, 0))
    table, to_pivots = np.ascontiguousarray(distance(x, squares).T), distance(q, query_squares)
    found = []
    for at, own in enumerate(query_ids):
        apart = np.zeros(len(x))
        for known, mine in zip(table, to_pivots[at]):
            np.maximum(apart, np.abs(known - mine), out=apart)
        size = squares + query_squares[at]
        bound = (size - apart * apart) / 2 + 1e-9 * size + 1e-6
        bound[row_ids == own] = -np.inf
        left = np.flatnonzero(bound > -np.inf)
        best = np.empty((0, 2), "i8")
        look = FIRST_LOOK
        while len(left):
            if len(left) > look:
                split = np.argpartition(-bound[left], look)
                now, left = left[split[:look]], left[split[look:]]
            else:
                now, left = left, left[:0]
            scores = rows[now] @ queries[at]
            best = np.concatenate([best, np.stack([scores, now], 1)])
            best = best[np.lexsort((best[:, 1], -best[:, 0]))][:k]
            if len(best) == k:
                left = left[bound[left] >= best[-1, 0]]
            look *= 4
        found += [(int(own), int(row_ids[row]), int(score)) for score, row in best]
    return found


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """The ``k`` highest inner products of every query with the vectors, other than itself.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``. Vectors are compared as integers
    (:func:`scaled`); equal scores go to the smaller id. Null vectors and those with null or
    non-finite components take no part, nor do vectors of another length than the query's. A repeated
    query is answered once; of queries that share an id, the one with the greatest vector counts.
    """
    usable = lambda df, name: (df.select(F.col(id_col).alias(name), scaled(F.col(vector_col), scale).alias("v"))
                               .where(F.col("v").isNotNull() & (F.size("v") > 0)).withColumn("size", F.size("v")))
    blocks = math.ceil(max(1, vectors.count()) / BLOCK_ROWS)
    query_blocks = math.ceil(max(1, queries.count()) / BLOCK_ROWS)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
    rows = usable(vectors, "vec_id").withColumn("block", deal("vec_id", blocks)).withColumn("query_block", every(query_blocks))
    asked = usable(queries, "query_id").groupBy("query_id").agg(F.max("v").alias("v")).withColumn("size", F.size("v")).withColumn("query_block", deal("query_id", query_blocks)).withColumn("block", every(blocks))

    def search(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        found = []
        if mine.num_rows and theirs.num_rows:
            found = search_block(_matrix(mine["v"]), mine["query_id"].to_numpy(), _matrix(theirs["v"]),
                                 theirs["vec_id"].to_numpy(), k)
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    key = ("size", "block", "query_block")
    best = (asked.groupBy(*key).cogroup(rows.groupBy(*key))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
