"""Exact nearest vectors by inner product, with pivots to rule candidates out.

Distances from every vector to a set of pivots are computed once. By the triangle inequality, the
largest difference between a query's and a candidate's distances to a pivot is a lower bound on
their distance, and so gives an upper bound on their inner product. Candidates are scored in the
order of that bound until no bound left can reach the results so far.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

#: Vectors in a block of candidates and of queries.
CANDIDATES, QUERIES = 512, 2048


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors.astype(float) ** 2).sum(axis=1)[:, None] + (pivots.astype(float) ** 2).sum(axis=1)
    return np.sqrt(np.maximum(squares - 2 * (vectors.astype(float) @ pivots.T.astype(float)), 0))


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, pivots: np.ndarray, k: int, step: int = 64):
    """For each query, the positions and scores of its k best candidates of a block, its own left out."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    to_query, to_vector = _distances(queries, pivots), _distances(vectors, pivots)
    query_norm, norm = (queries.astype(float) ** 2).sum(axis=1), (vectors.astype(float) ** 2).sum(axis=1)
    for row, query in enumerate(queries):
        apart = np.abs(to_vector - to_query[row]).max(axis=1, initial=0)
        bound = (query_norm[row] + norm - apart**2) / 2
        bound += 1 + 1e-9 * (query_norm[row] + norm)  # more than the rounding of the bound
        by_bound = np.argsort(-bound, kind="stable")
        by_bound = by_bound[ids[by_bound] != query_ids[row]]
        at, score = np.zeros(0, dtype=int), np.zeros(0, dtype=np.int64)
        for begin in range(0, len(by_bound), step):
            if len(score) == k and bound[by_bound[begin]] < score[-1]:
                break
            part = by_bound[begin : begin + step]
            at, score = np.concatenate([at, part]), np.concatenate([score, vectors[part] @ query])
            best = np.lexsort((at, -score))[:k]
            at, score = at[best], score[best]
        yield row, ids[at], score


def nearest(vectors: DataFrame, is_query: str, k: int = 10, n_pivots: int = 32) -> DataFrame:
    """The k vectors with the highest inner product for every query vector, exactly.

    vectors has vec_id and vector (whole numbers, as array<long>); is_query is an SQL condition on
    vec_id. Every vector but those with the query's own vec_id is a candidate, if it has as many
    components as the query. Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, and a query with fewer than k candidates gets all. Null and empty vectors, and vectors with
    a null vec_id or component, take no part.

    Vectors are dealt into blocks of bounded size, and each block of queries meets each block of
    candidates once. The pivots, `n_pivots` vectors at most, are the only rows sent to every task.
    """
    usable = vectors.select("vec_id", "vector").where("vec_id IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
    queries = usable.where(is_query)
    n_blocks = max(1, math.ceil(usable.count() / CANDIDATES))
    n_query_blocks = max(1, math.ceil(queries.count() / QUERIES))
    pivots = [row.vector for row in usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).collect()]
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("vector").alias("size")
    candidates = usable.select("vec_id", "vector", size, deal(n_blocks).alias("block"), everywhere(n_query_blocks).alias("query_block"))
    asked = queries.select("vec_id", "vector", size, everywhere(n_blocks).alias("block"), deal(n_query_blocks).alias("query_block"))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            data, query = _matrix(left), _matrix(right)
            same = np.array([p for p in pivots if len(p) == data.shape[1]], dtype=np.int64).reshape(-1, data.shape[1])
            query_ids = right["vec_id"].to_numpy()
            for row, ids, score in best_in_block(query, query_ids, data, left["vec_id"].to_numpy(), same, k):
                out["query_id"].append(np.full(len(ids), query_ids[row]))
                out["vec_id"].append(ids)
                out["score"].append(score)
        return pa.table({name: pa.array(np.concatenate(parts) if parts else [], pa.int64()) for name, parts in out.items()})

    keys = ("block", "query_block", "size")
    found = candidates.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
