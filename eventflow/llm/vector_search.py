"""Exact top-k search by inner product with vector-approximation files.

Slices of vectors meet slices of queries, so neither side is ever held whole by one task, however
large the table is. In each meeting the vectors are held twice: as cells, one byte per component, and
exactly. A query scans the cells, which bound each inner product from both sides, and then reads exact
vectors in the order of their bounds until no unread one can enter its k best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventflow.llm.batches import table

#: Components in a slice of vectors or queries, and queries whose bounds are held at once.
COMPONENTS_PER_SLICE, QUERIES_PER_SCAN = 1 << 20, 512


def vector_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ``id`` column and the ``vector`` column (of one length) as a matrix."""
    flat = np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in rows.column("vector").chunks])
    return rows.column("id").to_numpy(), flat.reshape(rows.num_rows, -1)


def drop_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Only the ``most`` least ids of equal vectors: they score alike, so further ones cannot enter a result of that many places."""
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    fresh = np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(axis=1)])
    first = np.maximum.accumulate(np.where(fresh, np.arange(len(ids)), 0))
    held = np.arange(len(ids)) - first < most
    return ids[held], vectors[held]


def approximate(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The approximation of vectors: ``cells`` (a byte per component), ``low`` and ``step``.

    A component lies between ``low + cell * step`` and ``step - 1`` above that.
    """
    low = vectors.min(axis=0)
    step = 1 << max(0, int((vectors.max(axis=0) - low).max()).bit_length() - 8)
    return ((vectors - low) // step).astype(np.uint8), low, step


def upper_bounds(asked: np.ndarray, cells: np.ndarray, low: np.ndarray, step: int) -> np.ndarray:
    """What the inner product of each query with each vector of a block can be at most, from the cells alone.

    The cells are scanned in single precision; the bounds are raised by the most that this can be off.
    """
    scaled = asked * step
    base = asked @ low + np.maximum(asked, 0).sum(axis=1) * (step - 1)
    base += np.abs(scaled).sum(axis=1) * 255 * (asked.shape[1] + 2) * 2.0**-23
    return base[:, None] + scaled.astype(np.float32) @ cells.T.astype(np.float32)


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, bounds: np.ndarray, k: int) -> Iterator[tuple]:
    """(query id, vector id, score) of each query's ``k`` best vectors of a block, its own id left out.

    ``bounds`` are the upper bounds of all scores. Components are whole numbers; sums are exact while
    they stay below 2^53.
    """
    asked = queries.astype(np.float64)
    places = min(len(ids), k + 1)
    for row, upper in enumerate(bounds):
        reach, best = places * 4, None
        while True:  # read exact vectors in the order of their bounds
            reach = min(reach, len(ids))
            near = np.argpartition(-upper, reach - 1)[:reach]
            near = near[ids[near] != query_ids[row]]
            scores = vectors[near].astype(np.float64) @ asked[row]
            order = np.lexsort((ids[near], -scores))[:k]
            best = near[order], scores[order]
            unread = np.partition(-upper, reach)[reach] if reach < len(ids) else np.inf
            if reach == len(ids) or (len(order) == k and best[1][-1] > -unread):
                break  # nothing unread can reach the kth score, not even as a tie
            reach *= 4
        yield from zip([query_ids[row]] * len(best[0]), ids[best[0]], best[1].astype(np.int64), strict=True)


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Each query's ``k`` vectors with the highest inner product, among all rows but its own.

    ``vector_col`` is an array of whole numbers; queries are the rows where ``is_query`` holds. Ties
    go to the smaller id; a query has fewer rows if there are fewer vectors. Null vectors, empty
    ones and vectors with a null component take no part, and only vectors of the same length are
    compared. Returns query_id, rank (from 1), ``id_col`` and score; other columns are not read.
    """
    own = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector"), is_query.alias("asks"))
    own = own.where((F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())).withColumn("dim", F.size("vector"))
    sizes = own.agg(F.sum("dim"), F.sum(F.when(F.col("asks"), F.col("dim")))).first()
    vector_slices, query_slices = (max(1, math.ceil((size or 0) / COMPONENTS_PER_SLICE)) for size in sizes)

    def sliced(rows: DataFrame, own_slice: str, slices: int, other_slice: str, others: int) -> DataFrame:
        """Each row in its own slice, once for every slice of the other side."""
        meets = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other_slice)
        return rows.select("dim", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int").alias(own_slice), "id", "vector", meets)

    keys = ["dim", "vector_slice", "query_slice"]
    held = sliced(own, "vector_slice", vector_slices, "query_slice", query_slices).groupBy(*keys)
    asked = sliced(own.where("asks"), "query_slice", query_slices, "vector_slice", vector_slices).groupBy(*keys)

    def run(some: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if some.num_rows and asking.num_rows:
            ids, exact = drop_copies(*vector_arrays(some), k + 1)
            cells, low, step = approximate(exact)
            query_ids, queries = vector_arrays(asking)
            for at in range(0, len(queries), QUERIES_PER_SCAN):
                part = queries[at : at + QUERIES_PER_SCAN]
                bounds = upper_bounds(part.astype(np.float64), cells, low, step)
                found.extend(search_block(part, query_ids[at : at + QUERIES_PER_SCAN], exact, ids, bounds, k))
        columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(3)]
        return pa.table(columns, names=["query_id", "id", "score"])

    found = held.cogroup(asked).applyInArrow(run, "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding, with components as whole 1024ths."""
    rows = table(spark, tables_dir, "embeddings")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    return top_k(rows.where(usable).withColumn("vector", scaled), F.col("vec_id") % 100 == 0)
