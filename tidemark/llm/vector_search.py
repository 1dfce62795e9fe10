"""Exact search for the vectors with the highest inner products.

Vectors are handled like documents with one weighted term per dimension.  They lie in
blocks, and each block knows every term's highest and lowest weight.  Summed over a query's
terms, these bound any score in the block.  A query takes the blocks in order of their
bounds, scores the vectors of each, and stops once the next bound falls below its k-th best
score.  No vector above it can have been missed.

Vectors are dealt over shelves and queries over packs.  A task searches one shelf for one
pack, so its memory has a limit, and only the k best per shelf are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors on a shelf and queries in a pack, on average.
SHELF, PACK = 8_192, 1_024
BLOCK = 64


def _arranged(x: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Halve the rows along their widest dimension until they fit a block, so that blocks hold like vectors."""
    if len(rows) <= BLOCK:
        return [rows]
    widest = int(np.argmax(np.ptp(x[rows], axis=0)))
    half = -(-len(rows) // (2 * BLOCK)) * BLOCK
    order = rows[np.argsort(x[rows, widest], kind="stable")]
    return _arranged(x, order[:half]) + _arranged(x, order[half:])


def search(queries: np.ndarray, own: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each query's ``k`` best ids and scores among ``x``, without the id in ``own``; ties go to smaller ids."""
    order = np.argsort(ids, kind="stable")
    x, ids = x[order], ids[order]
    blocks = _arranged(x, np.arange(len(x))) if x.shape[1] else [np.arange(len(x))]
    highs, lows = (np.stack([f(x[rows], axis=0) for rows in blocks]) for f in (np.max, np.min))
    bounds = np.maximum(queries, 0) @ highs.T + np.minimum(queries, 0) @ lows.T
    found = []
    for query, me, bound in zip(queries, own, bounds):
        by_bound = np.argsort(-bound, kind="stable")
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, x.dtype)
        at, step = 0, 1
        while at < len(by_bound) and (len(best) < k or bound[by_bound[at]] >= best[-1]):
            rows = np.concatenate([blocks[b] for b in by_bound[at : at + step]])
            scores, names = np.r_[best, x[rows] @ query], np.r_[best_ids, ids[rows]]
            fits = names != me
            if len(best) == k:
                fits &= scores >= best[-1]
            scores, names = scores[fits], names[fits]
            first = np.lexsort((names, -scores))[:k]
            best, best_ids = scores[first], names[first]
            at, step = at + step, step * 2
        found.append((best_ids, best))
    return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``vec_id`` (long) and ``vector`` (array of whole numbers).  A query never finds its
    own id.  Scores are exact as long as they fit a long.  Of vectors of unequal length, the shorter counts as ending in zeros.  Rows whose
    id or vector is NULL take no part; if rows share an id, the smallest vector stands for it.
    """

    def one_each(df: DataFrame) -> DataFrame:
        known = df.where("vec_id is not null and vector is not null")
        return known.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    vectors, queries = one_each(vectors), one_each(queries)
    shelves, packs = vectors.count() // SHELF + 1, queries.count() // PACK + 1

    def dealt(df: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        """Each row in a part of its own kind, and once for every part of the other kind."""
        parts = F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)))
        return df.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(own_parts)).cast("int").alias(own), parts.alias(other))

    def searched(shelf: pd.DataFrame, pack: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        if not len(shelf) or not len(pack):
            return empty
        width = max(map(len, [*shelf["vector"], *pack["vector"]]))
        x, q = np.zeros((len(shelf), width), np.int64), np.zeros((len(pack), width), np.int64)
        for to, rows in ((x, shelf["vector"]), (q, pack["vector"])):
            for i, v in enumerate(rows):
                to[i, : len(v)] = v
        if width * float(np.abs(x).max(initial=0)) * float(np.abs(q).max(initial=0)) < 2**53:
            x, q = x.astype(np.float64), q.astype(np.float64)  # faster, and still exact
        own = pack["vec_id"].to_numpy()
        found = search(q, own, x, shelf["vec_id"].to_numpy(), k)
        ids, scores = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        return pd.DataFrame({"query_id": np.repeat(own, [len(f[0]) for f in found]), "vec_id": ids, "score": scores.astype(np.int64)})

    best = (
        dealt(vectors, "shelf", shelves, "pack", packs)
        .groupBy("shelf", "pack")
        .cogroup(dealt(queries, "pack", packs, "shelf", shelves).groupBy("shelf", "pack"))
        .applyInPandas(searched, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
