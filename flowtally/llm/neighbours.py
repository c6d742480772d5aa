"""Approximate nearest neighbours by a forest of sorted hash prefixes.

Every tree has its own random hyperplanes and gives each vector a long bit string.
A tree is the sorted array of these strings: vectors that share a prefix lie next
to each other, so a subtree is a range of the array. A query descends in all trees
to its longest matching prefixes, then ascends in all trees together, one bit at a
time, until the subtrees hold enough candidates. Their exact cosines decide.

Vectors are dealt to blocks of bounded size, each with a forest of its own, and the
queries to parts. Every part meets every block in a group of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 16
BITS = 32
BREADTH = 1.2  # entries that the subtrees hold together, repeats included, per vector of the block
ROWS_IN_BLOCK = 20_000
QUERIES_IN_PART = 10_000


def read_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the usable vectors of a list column.

    A vector is usable if it has ``size`` components, all finite and not all zero."""
    lengths = np.array(column.value_lengths().fill_null(0))
    flat = np.asarray(column.flatten().cast(pa.float64()).fill_null(float("nan")))
    right = lengths == size
    values = flat[np.repeat(right, lengths)].reshape(-1, size) if size else np.zeros((0, 0))
    good = np.isfinite(values).all(axis=1) & (values != 0).any(axis=1)
    return np.flatnonzero(right)[good], values[good]


def usable_vectors(rows: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and values of the usable vectors of a table."""
    parts = [(np.asarray(b.column("vec_id")), *read_vectors(b.column("embedding"), size)) for b in rows.to_batches()]
    ids = [ids[places] for ids, places, _ in parts]
    return np.concatenate([np.zeros(0, np.int64), *ids]), np.concatenate([np.zeros((0, size)), *(v for *_, v in parts)])


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosines in double precision; equal vectors always get equal values."""
    products = (vectors * query).sum(axis=1)
    return products / (np.sqrt((vectors**2).sum(axis=1)) * np.sqrt((query**2).sum()))


class PrefixForest:
    """Sorted bit strings of the same vectors in several trees."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 23):
        rng = np.random.default_rng(seed)
        self.vectors = vectors
        self.unit = vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))
        self.planes = rng.standard_normal((trees, vectors.shape[1], BITS))
        keys = [self.strings(vectors, t) for t in range(trees)]
        self.order = [np.argsort(k, kind="stable") for k in keys]
        self.sorted = [k[o] for k, o in zip(keys, self.order)]

    def strings(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        bits = vectors @ self.planes[tree] > 0
        return bits @ (np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64))

    def subtrees(self, keys: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of each tree (row) that shares ``level`` bits with each query (column)."""
        free = (BITS - level).astype(np.uint64)
        low = (keys >> free) << free
        high = low + (np.uint64(1) << free)
        return tuple(np.stack([np.searchsorted(s, k) for s, k in zip(self.sorted, ends)]) for ends in (low, high))

    def search(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int, breadth: float = BREADTH):
        """(query, row, cosine) of the ``k`` nearest candidates of each query, ties to smaller ids.

        ``own`` is each query's id, which is no candidate of its own."""
        keys = np.stack([self.strings(queries, t) for t in range(len(self.order))])
        # the query itself and k others may be the same ones in all trees
        wanted = breadth * len(ids) + (k + 1) * len(self.order)
        deep, shallow = np.full(len(queries), BITS), np.zeros(len(queries), int)
        while (deep > shallow).any():  # the deepest level at which the trees hold enough together
            middle = (deep + shallow + 1) // 2
            low, high = self.subtrees(keys, middle)
            enough = (high - low).sum(axis=0) >= wanted
            shallow, deep = np.where(enough, middle, shallow), np.where(enough, deep, middle - 1)
        low, high = self.subtrees(keys, shallow)
        picked = np.zeros(len(ids), dtype=bool)
        for q, query in enumerate(queries):
            picked[:] = False
            for t, order in enumerate(self.order):
                picked[order[low[t, q] : high[t, q]]] = True
            rows = np.flatnonzero(picked)
            rows = rows[ids[rows] != own[q]]
            if rows.size > k:  # a fast product finds all that may be among the nearest
                rough = self.unit[rows] @ (query / np.sqrt((query**2).sum()))
                rows = rows[rough >= np.partition(rough, -k)[-k] - 1e-9]
            scores = cosines(self.vectors[rows], query)
            for i in np.lexsort((ids[rows], -scores))[:k].tolist():
                yield q, int(rows[i]), float(scores[i])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, breadth: float = BREADTH) -> DataFrame:
    """The ``k`` nearest vectors by cosine for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. A
    query is never its own neighbour. Vectors that are null, zero, of another
    length than most, or that hold null or non-finite components take no part.
    Equal scores go to the smaller id; with fewer candidates, all are returned.
    """
    usable = "vec_id is not null and embedding is not null"
    points, asked = (t.where(usable).select(F.col("vec_id").cast("long"), "embedding") for t in (vectors, queries))
    common = points.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, total = (common["size"], common["count"]) if common else (0, 0)
    blocks, parts = (max(1, math.ceil(n / most)) for n, most in ((total, ROWS_IN_BLOCK), (asked.count(), QUERIES_IN_PART)))

    def search(_, block: pa.Table, part: pa.Table) -> pa.Table:
        (ids, values), (own, wanted) = (usable_vectors(t, size) for t in (block, part))
        hits = PrefixForest(values).search(wanted, own, ids, k, breadth) if len(ids) and len(own) else ()
        q, row, score = np.array(list(hits), dtype=float).reshape(-1, 3).T
        return pa.table({"query_id": own[q.astype(int)], "vec_id": ids[row.astype(int)], "score": score})

    def dealt(rows: DataFrame, own: str, groups: int, other: str, others: int) -> DataFrame:
        """Each row in its own group, once for every group of the other side."""
        met = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return rows.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias(own), met)

    met = [dealt(points, "block", blocks, "part", parts), dealt(asked, "part", parts, "block", blocks)]
    pairs = [rows.groupBy("block", "part") for rows in met]
    found = pairs[0].cogroup(pairs[1]).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
