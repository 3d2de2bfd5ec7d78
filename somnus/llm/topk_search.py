"""Exact top-k search by inner product, with block-at-a-time pruning.

Vectors are lists of integer term weights. They are dealt into segments, and each
segment into blocks of neighbouring ids, with a forward index (the weights as a
matrix) and each term's largest and smallest weight. For a query these give an
upper bound of any score in a block. A query visits blocks by falling bound and
stops when the bound is below its k-th best score.

Queries are dealt into tiles; every tile meets every segment once, so a task
holds one of each, however large the tables are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_ROWS, TILE_ROWS, BLOCK_ROWS = 8192, 2048, 256


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the k rows of
    ``vectors`` with the highest scores, ties to the smaller vec_id; fewer if
    there are fewer. Both tables have vec_id and ``terms`` (array of long).

    A row never finds its own vec_id. Rows with null ids or terms, or with null
    weights, take no part. Shorter vectors count as ending in zeros. Repeated
    rows are one.
    """
    usable = F.col("vec_id").isNotNull() & F.forall("terms", lambda x: x.isNotNull())
    queries, vectors = (t.where(usable).select("vec_id", "terms").dropDuplicates(["vec_id"]) for t in (queries, vectors))
    segments, tiles = -(-vectors.count() // SEGMENT_ROWS) or 1, -(-queries.count() // TILE_ROWS) or 1
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("tile", part(tiles)).withColumn("segment", every(segments))
    right = vectors.withColumn("segment", part(segments)).withColumn("tile", every(tiles))
    found = left.groupBy("segment", "tile").cogroup(right.groupBy("segment", "tile")).applyInArrow(
        lambda q, v: _search(q, v, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")  # k rows from each segment
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width), np.int64)
    out[np.repeat(np.arange(len(lists)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def _search(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    empty = pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
    if not queries.num_rows or not vectors.num_rows:
        return empty
    width = max(int(np.max(t["terms"].combine_chunks().value_lengths().to_numpy())) for t in (queries, vectors))
    q_ids, ids = queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
    q, v = _matrix(queries["terms"], width), _matrix(vectors["terms"], width)
    order = np.argsort(ids)
    ids, v = ids[order], v[order]
    if np.abs(q.astype(float)).max(initial=0) * np.abs(v.astype(float)).max(initial=0) * max(width, 1) < 2 ** 53:
        q, v = q.astype(float), v.astype(float)  # exact, and much faster to multiply
    first = np.arange(0, len(ids), BLOCK_ROWS)
    bound = np.maximum(q, 0) @ np.maximum.reduceat(v, first).T + np.minimum(q, 0) @ np.minimum.reduceat(v, first).T
    visit = np.argsort(-bound, axis=1, kind="stable")
    # hits so far: row of the query, score, id
    hits = np.zeros(0, np.int64), np.zeros(0, q.dtype), np.zeros(0, np.int64)
    least = np.full(len(q), -np.inf if q.dtype == float else np.iinfo(np.int64).min)
    for turn in range(len(first)):
        block = visit[:, turn]
        active = np.flatnonzero(bound[np.arange(len(q)), block] >= least)
        if not len(active):
            break
        new = [hits]
        for b in np.unique(block[active]):
            rows = active[block[active] == b]
            own = slice(first[b], first[b] + BLOCK_ROWS)
            score = q[rows] @ v[own].T
            i, j = np.nonzero((score >= least[rows, None]) & (ids[own][None, :] != q_ids[rows, None]))
            new.append((rows[i], score[i, j], ids[own][j]))
        row, score, found = (np.concatenate(x) for x in zip(*new))
        order = np.lexsort((found, -score, row))
        row, score, found = row[order], score[order], found[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        hits = row[place < k], score[place < k], found[place < k]
        last = place == k - 1
        least[row[last]] = score[last]
    row, score, found = hits
    return pa.table({"query_id": q_ids[row], "vec_id": found, "score": score.astype(np.int64)})
