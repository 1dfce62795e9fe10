"""Find nearest neighbours by cosine with an inverted multi-index.

Vectors are scaled to length 1 and cut into two halves.  Each half has its own codebook, and
a pair of its centroids names a cell; so a few hundred centroids make tens of thousands of
cells.  A query walks through the pairs in order of their summed distances, which a heap
yields one by one, and compares itself with the entries of the cells it visits.

The walk has two parts.  The first visits the nearest cells until they hold ``PROBE`` entries,
which gives each query a k-th best score.  The second goes on for as long as a cell may hold a
better one.  How much nearer than its cell an entry can be is learned from true neighbours
within the sample that the codebooks are fitted on.  So queries amid clusters stop early, and
queries in data without structure visit much of the index.

Only codebooks and cell sizes, both of bounded size, are sent to all tasks.  Cells lie on
shelves of bounded size.  A large cell fills several of them, and queries come in packs.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import settle

#: Vectors that codebooks are fitted on, chosen by a hash of their values; every vector is indexed.
SAMPLE = 20_000
#: Entries per cell to aim at, and the most centroids per half.
CELL, CENTROIDS = 32, 512
#: Entries that a query compares itself with before it has a limit.
PROBE = 1_000
#: Share of the sample's true neighbours that the limit must let through.
WITHIN = 0.9
#: Entries on a shelf and queries in a pack, on average.
SHELF, PACK = 8_192, 512


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * x @ y.T, 0)


def _centroids(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's algorithm from distinct rows."""
    rng = np.random.default_rng(0)
    distinct = np.unique(x, axis=0)
    found = distinct[rng.choice(len(distinct), min(k, len(distinct)), replace=False)]
    for _ in range(rounds):
        nearest = _distances(x, found).argmin(axis=1)
        held = np.bincount(nearest, minlength=len(found))
        sums = np.stack([np.bincount(nearest, column, len(found)) for column in x.T], axis=1) if x.shape[1] else found
        found = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], found)
    return found


@dataclass
class Index:
    """The codebooks of both halves, how much nearer than its cell an entry can be, and where cells lie."""

    first: np.ndarray
    second: np.ndarray
    width: int
    slack: float = 0.0
    sizes: np.ndarray | None = None
    shelf: np.ndarray | None = None
    shelves: np.ndarray | None = None

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.width // 2
        return _distances(x[:, :cut], self.first), _distances(x[:, cut:], self.second)

    def cells(self, x: np.ndarray) -> np.ndarray:
        a, b = self.halves(x)
        return a.argmin(axis=1) * len(self.second) + b.argmin(axis=1)

    def walk(self, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[float, int]]:
        """All cells with their summed distances, nearest first.  ``a`` and ``b`` are a query's to both codebooks."""
        i_of, j_of = np.argsort(a, kind="stable").tolist(), np.argsort(b, kind="stable").tolist()
        a, b = np.sort(a).tolist(), np.sort(b).tolist()
        heap = [(a[0] + b[0], 0, 0)]
        while heap:
            distance, i, j = heapq.heappop(heap)
            yield distance, i_of[i] * len(b) + j_of[j]
            if j + 1 < len(b):
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))


def fit(sample: np.ndarray, n: int, k: int) -> Index:
    """Fit codebooks for ``n`` vectors of length 1, and learn the limit for ``k`` neighbours."""
    size = int(min(CENTROIDS, max(1, round((n / CELL) ** 0.5))))
    cut = sample.shape[1] // 2
    index = Index(_centroids(sample[:, :cut], size), _centroids(sample[:, cut:], size), sample.shape[1])
    queries = sample[:: max(1, len(sample) // 500)]
    true = _distances(queries, sample)
    near = np.argsort(true, axis=1, kind="stable")[:, 1 : k + 1]
    a, b = index.halves(queries)
    cells = index.cells(sample)[near]
    rows = np.arange(len(queries))[:, None]
    nearer = a[rows, cells // len(index.second)] + b[rows, cells % len(index.second)] - np.take_along_axis(true, near, 1)
    index.slack = float(np.quantile(nearer, WITHIN)) if nearer.size else 0.0
    return index


def _matrix(vectors: pa.Array | pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        values = vector.values.to_numpy(zero_copy_only=False) if isinstance(vector, pa.Scalar) else vector
        row[: len(values)] = values
    return out


def _scaled(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True, initial=1e-300)  # squares of very large or small numbers would be lost
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def cosines(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Cosines of two rows each.  Every row is summed up alike, so equal vectors get equal scores."""
    dots, norms = (x * y).sum(axis=1), np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1))
    sound = np.isfinite(dots) & np.isfinite(norms) & (norms > 1e-200)
    return np.where(sound, dots / np.where(sound, norms, 1), (_scaled(x) * _scaled(y)).sum(axis=1))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of different ids, ties to smaller ids."""
    order = np.lexsort((ids, -scores))
    _, first = np.unique(ids[order], return_index=True)
    return order[np.sort(first)[:k]]


def _compared(k: int, width: int):
    """Compare a pack of queries with the entries of the cells that each one visits on a shelf."""

    def compared(entries: pd.DataFrame, visits: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        wanted = np.unique(np.concatenate([*visits["cells"], np.zeros(0, np.int64)])).astype(np.int64)
        entries = entries[np.isin(entries["cell"].to_numpy(), wanted)]
        if len(entries):
            x, ids = _matrix(entries["vector"], width), entries["vec_id"].to_numpy()
            queries = _matrix(visits["vector"], width)
            place = np.searchsorted(wanted, entries["cell"].to_numpy())
            near = _scaled(queries) @ _scaled(x).T
            for query_id, query, cells, row in zip(visits["query_id"], queries, visits["cells"], near):
                visited = np.zeros(len(wanted), bool)
                visited[np.searchsorted(wanted, cells)] = True
                here = np.flatnonzero(visited[place] & (ids != query_id))
                # Copies of one id may fill the first places: then all are scored.
                if len(here) > k:
                    last = np.partition(row[here], -k)[-k] - 1e-9
                    top = here[row[here] >= last]
                    here = top if len(np.unique(ids[top])) >= k else here
                scores = cosines(x[here], np.broadcast_to(query, (len(here), width)))
                best = _best(scores, ids[here], k)
                found[0].append(np.full(len(best), query_id))
                found[1].append(ids[here][best])
                found[2].append(scores[best])
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, found))))

    return compared


def _rerank(entries: DataFrame, visits: DataFrame, k: int, width: int) -> DataFrame:
    """The ``k`` best entries of each query on the shelves it visits, shelf by shelf."""
    packs = visits.groupBy("shelf").agg(F.collect_set("pack").alias("packs"))  # entries go to packs that want them
    sent = entries.join(packs, "shelf").select("shelf", F.explode("packs").alias("pack"), "vec_id", "vector", "cell")
    found = sent.groupBy("shelf", "pack").cogroup(visits.groupBy("shelf", "pack"))
    return found.applyInPandas(_compared(k, width), "query_id long, vec_id long, score double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    each = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` nearest vectors by cosine: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``vec_id`` (long) and ``vector`` (array of numbers).  The search is
    approximate, the scores are exact.  A query never finds its own id.

    Rows whose id or vector is NULL, and vectors that are all zero or hold a NULL, a NaN or
    an infinity, take no part.  Of vectors of unequal length, the shorter counts as ending in
    zeros.  Rows that share an id count as one vector, at its best score.
    """

    def sound(df: DataFrame) -> DataFrame:
        values = F.col("vector").cast("array<double>")
        finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
        return df.select("vec_id", values.alias("vector")).where(
            F.col("vec_id").isNotNull() & finite & F.exists(values, lambda x: x != 0)
        )

    vectors, queries = sound(vectors), sound(queries)
    n, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n or queries.isEmpty():
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = max(width, queries.agg(F.max(F.size("vector"))).first()[0])
    sample = vectors.orderBy(F.xxhash64("vec_id", "vector"), "vec_id").limit(SAMPLE).select("vector").toArrow()["vector"]
    index = fit(_scaled(_matrix(sample, width)), n, k)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cells(_scaled(_matrix(batch.column(1), width)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int64())], ["vec_id", "vector", "cell"])

    entries = settle(vectors.mapInArrow(assigned, "vec_id long, vector array<double>, cell long"), "cells")
    index.sizes = np.zeros(len(index.first) * len(index.second), np.int64)
    for r in entries.groupBy("cell").count().toLocalIterator():  # as many rows as pairs of centroids at most
        index.sizes[r["cell"]] = r["count"]
    ends = np.cumsum(index.sizes)
    index.shelf = (ends - index.sizes) // SHELF
    index.shelves = np.where(index.sizes > SHELF, (ends - 1) // SHELF - index.shelf + 1, 1)
    placed = _on_shelves(entries, index)
    packs = queries.count() // PACK + 1

    def visits(asking: DataFrame, further: bool) -> DataFrame:
        def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                a, b = index.halves(_scaled(_matrix(batch.column("vector"), width)))
                limits = batch.column("limit").to_numpy(zero_copy_only=False)
                for row in range(batch.num_rows):
                    by_shelf = _visited(index, a[row], b[row], limits[row] if further else None)
                    m = len(by_shelf)
                    one = batch.slice(row, 1)
                    ids, vector = (one.column(i).take(pa.array([0] * m, pa.int32())) for i in (0, 1))
                    lists = pa.array(list(by_shelf.values()), pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([ids, vector, pa.array(list(by_shelf), pa.int64()), lists], names)

        names = ["query_id", "vector", "shelf", "cells"]
        found = asking.mapInArrow(walked, "query_id long, vector array<double>, shelf long, cells array<long>")
        return settle(found.withColumn("pack", F.pmod(F.xxhash64("query_id"), F.lit(packs))), "visits")

    asking = queries.select(F.col("vec_id").alias("query_id"), "vector", F.lit(4.0).alias("limit"))
    first = settle(_rerank(placed, visits(asking, False), k, width), "probed")
    kth = _ranked(first, k).where(F.col("rank") == k).select("query_id", (2 - 2 * F.col("score") + index.slack).alias("limit"))
    asking = asking.drop("limit").join(kth, "query_id", "left").select("query_id", "vector", F.coalesce("limit", F.lit(8.0)).alias("limit"))
    return _ranked(first.union(_rerank(placed, visits(asking, True), k, width)), k)


def _on_shelves(entries: DataFrame, index: Index) -> DataFrame:
    """Add the shelf of each entry; a cell that fills several deals its entries by their ids."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, turn = batch.column("cell").to_numpy(), batch.column("turn").to_numpy()
            shelf = index.shelf[cells] + turn % index.shelves[cells]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(shelf)], ["vec_id", "vector", "cell", "shelf"])

    turn = F.shiftrightunsigned(F.xxhash64("vec_id"), 1).alias("turn")
    return entries.select("*", turn).mapInArrow(placed, "vec_id long, vector array<double>, cell long, shelf long")


def _visited(index: Index, a: np.ndarray, b: np.ndarray, limit: float | None) -> dict[int, list[int]]:
    """The cells that a query visits, by shelf: the first ones, or with a ``limit`` those after them up to it."""
    by_shelf: dict[int, list[int]] = {}
    seen = 0
    for distance, cell in index.walk(a, b):
        probing = seen < PROBE
        if (limit is None and not probing) or (limit is not None and not probing and distance > limit):
            break
        size = int(index.sizes[cell])
        seen += size
        if size and probing == (limit is None):
            for shelf in itertools.islice(itertools.count(int(index.shelf[cell])), int(index.shelves[cell])):
                by_shelf.setdefault(shelf, []).append(cell)
    return by_shelf
