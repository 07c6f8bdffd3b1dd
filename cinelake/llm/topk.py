"""Exact top-k vector search that reads sorted lists from the top.

For every dimension the candidates are held in the order of their values. A query
reads all lists to the same depth, from the high end where its own component is
positive and from the low end where it is negative. What it has not read of a
candidate lies between the last value read and the end of the list, which gives a
lower and an upper bound on its score. A candidate whose upper bound is below the
k-th best lower bound cannot qualify. Reading goes on until few enough are left,
and only their final scores are worked out.

Queries and candidates are dealt in blocks of bounded size, each pair of blocks to
one task, which handles all its queries together as matrix products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.frames import source

QUERY_BLOCK, CANDIDATE_BLOCK = 1_024, 8_192
#: Shares of the lists read in turn.
DEPTHS = (0.8, 0.9, 0.95)


def _bounds(values: np.ndarray, ranks: np.ndarray, lists: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Per candidate and list end, the largest and the smallest value that reading so far allows.

    The first half of the columns is for positive query components (read from the
    high end), the second for negative ones, where the smallest value counts most.
    """
    size = len(values)
    top, bottom = ranks >= size - depth, ranks < depth
    low, high, last_top, last_bottom = lists[0], lists[-1], lists[size - depth], lists[depth - 1]
    most = np.hstack((np.where(top, values, last_top), np.where(bottom, values, last_bottom)))
    least = np.hstack((np.where(top, values, low), np.where(bottom, values, high)))
    return most, least


def search_block(queries: np.ndarray, query_ids: np.ndarray, values: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query position, candidate position, score) of at least the k best candidates of each query.

    Every candidate that ties with the k-th best is included; one with the query's id is not.
    """
    size, width = values.shape
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(values).max(initial=0)) * max(width, 1)
    exact = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else object
    queries, values = queries.astype(exact), values.astype(exact)
    order = np.argsort(values, axis=0, kind="stable")
    lists = np.take_along_axis(values, order, axis=0)
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.arange(size)[:, None], axis=0)
    signed = np.hstack((np.maximum(queries, 0), np.minimum(queries, 0)))
    own = query_ids[:, None] == ids[None, :]

    left: dict[int, np.ndarray] = {}  # of queries that have stopped reading, the candidates that can still qualify
    for depth in DEPTHS:
        open_rows = np.array([row for row in range(len(queries)) if row not in left], dtype=int)
        if size <= 4 * k or not len(open_rows) or exact is object:
            break
        most, least = _bounds(values, ranks, lists, max(1, int(size * depth)))
        upper, lower = signed[open_rows] @ most.T, signed[open_rows] @ least.T
        lower[own[open_rows]] = -np.inf
        upper[own[open_rows]] = -np.inf
        bar = np.partition(lower, size - k, axis=1)[:, size - k]
        able = upper >= bar[:, None]
        for at in np.flatnonzero(able.sum(axis=1) <= max(4 * k, size // 8)):
            left[int(open_rows[at])] = np.flatnonzero(able[at])
    everything = np.arange(size)
    result = []
    for row in range(len(queries)):
        able = left.get(row, everything)
        able = able[~own[row, able]]
        scores = values[able] @ queries[row]
        if len(able) > k:
            kept = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            able, scores = able[kept], scores[kept]
        result += [(row, int(c), int(s)) for c, s in zip(able, scores, strict=True)]
    return result


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the k candidates with the highest inner product per query.

    Components count as floor(scale * x). All rows are candidates except those with
    the query's own id; ties go to the smaller id. Null vectors and vectors with a
    null, infinite or undefined component take no part, nor do rows without an id.
    Vectors are compared with those of the same length only.
    """
    numbers = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    bad = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(vector_col).isNotNull() & F.col(id_col).isNotNull() & ~bad).select(
        F.col(id_col).cast("long").alias("id"), F.transform(numbers, lambda x: F.floor(x * scale)).alias("v"), F.size(vector_col).alias("width"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    wide, tall = count // CANDIDATE_BLOCK + 1, asking // QUERY_BLOCK + 1
    place = F.xxhash64("id")
    queries = rows.where("asks").withColumn("q", F.pmod(place, F.lit(tall)).cast("int")).withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(wide - 1))))
    candidates = rows.withColumn("c", F.pmod(place, F.lit(wide)).cast("int")).withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(tall - 1))))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        query_ids, ids = asked["id"].to_numpy(), held["id"].to_numpy()
        found = search_block(np.stack(asked["v"]), query_ids, np.stack(held["v"]), ids, min(k, len(held)))
        at, candidate, score = np.array(found, dtype=np.int64).reshape(-1, 3).T
        best = pd.DataFrame({"query_id": query_ids[at], "vec_id": ids[candidate], "score": score})
        best = best.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return best.groupby("query_id").head(k)

    keys = ["width", "q", "c"]
    best = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar other vectors of every 50th vector."""
    return nearest_vectors(source(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
