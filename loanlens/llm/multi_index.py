"""Approximate nearest neighbours with an inverted multi-index.

Each half of a vector is quantised with its own codebook, so ``centroids``
squared lists cover the space with two small codebooks. A query walks the pairs
of centroids in ascending order of summed distance, taken from a heap, until the
lists it has met hold ``share`` of all rows; the entries of those lists are then
reranked by exact distance.

Entries are grouped by the left centroid and a block number, so a crowded
centroid spreads over as many blocks as its rows need. A query travels once to
each block it visits, with the right centroids to look at.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import stored
from loanlens.llm.vectors import (block, matrix, ranked, sample_vectors, search_by_length, smallest,
                                  usable_vectors)

FOUND = "query_id long, vec_id long, score double"


@dataclass
class Codebooks:
    """Centroids of the left and right vector halves."""

    left: np.ndarray
    right: np.ndarray

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances to the left and to the right centroids."""
        cut = self.left.shape[1]
        return _squared(vectors[:, :cut], self.left), _squared(vectors[:, cut:], self.right)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a ** 2).sum(1)[:, None] + (b ** 2).sum(1)[None] - 2 * a @ b.T


def _centroids(points: np.ndarray, count: int, steps: int = 12) -> np.ndarray:
    """k-means from a fixed start; empty clusters keep their centroid."""
    centres = np.unique(points, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(count, len(centres))).astype(int)]
    for _ in range(steps):
        nearest = _squared(points, centres).argmin(1)
        for c in range(len(centres)):
            if (own := points[nearest == c]).size:
                centres[c] = own.mean(0)
    return centres


def fit_codebooks(vectors: DataFrame, centroids: int = 32, sample: int = 8192) -> Codebooks:
    """Codebooks fitted on at most ``sample`` rows."""
    points = sample_vectors(vectors, sample)
    cut = points.shape[1] // 2
    return Codebooks(_centroids(points[:, :cut], centroids), _centroids(points[:, cut:], centroids))


def assign_lists(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Add ``left`` and ``right``: each vector's nearest centroid per half."""
    schema = f"{vectors.schema.simpleString()[7:-1]}, left:int, right:int"

    def assign(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if table.num_rows:
                left, right = books.distances(matrix(table))
                for name, d in (("left", left), ("right", right)):
                    table = table.append_column(name, pa.array(d.argmin(1).astype("int32")))
                yield from table.to_batches()

    return vectors.mapInArrow(assign, schema)


def visit_order(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, enough: float) -> list[tuple[int, int]]:
    """Pairs of centroids by ascending summed distance, until their lists hold
    ``enough`` rows. The heap holds one frontier pair per left centroid reached."""
    by_left, by_right = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    heap = [(left[by_left[0]] + right[by_right[0]], 0, 0)]
    visited, held = [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        a, b = by_left[i], by_right[j]
        if sizes[a, b]:
            visited.append((int(a), int(b)))
            held += sizes[a, b]
        if j + 1 < len(by_right):
            heapq.heappush(heap, (left[a] + right[by_right[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(by_left):
            heapq.heappush(heap, (left[by_left[i + 1]] + right[by_right[0]], i + 1, 0))
    return visited


def _find(vectors: DataFrame, is_query, k: int, share: float, centroids: int, sample: int, block_rows: int) -> DataFrame:
    """The k nearest rows of each query in every block that it visits."""
    books = fit_codebooks(vectors, centroids, sample)
    index = stored(assign_lists(vectors, books), "multi-index-lists")
    sizes = np.zeros((len(books.left), len(books.right)), dtype=np.int64)
    for row in index.groupBy("left", "right").count().collect():  # at most centroids squared rows
        sizes[row["left"], row["right"]] = row["count"]
    blocks = [int(n) for n in -(-sizes.sum(1) // block_rows)]
    enough = share * sizes.sum() + k + 1

    def visits(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if not table.num_rows:
                continue
            row, left, lists = [], [], []
            for q, (a, b) in enumerate(zip(*books.distances(matrix(table)))):
                by_left: dict[int, list[int]] = {}
                for i, j in visit_order(a, b, sizes, enough):
                    by_left.setdefault(i, []).append(j)
                row += [q] * len(by_left)
                left += by_left
                lists += by_left.values()
            yield from pa.table({
                "query_id": table["vec_id"].take(pa.array(row)), "vector": table["vector"].take(pa.array(row)),
                "left": pa.array(left, pa.int32()), "rights": pa.array(lists, pa.list_(pa.int32()))}).to_batches()

    counts = F.array(*map(F.lit, blocks))
    queries = (vectors.where(is_query)
               .mapInArrow(visits, "query_id long, vector array<double>, left int, rights array<int>")
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.get(counts, F.col("left")) - 1))))
    entries = index.withColumn("block", block(F.col("vec_id"), F.get(counts, F.col("left"))))

    def rerank(asked: pa.Table, held: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if asked.num_rows and held.num_rows:
            points, rights, ids = matrix(held), held["right"].to_numpy(), held["vec_id"].to_numpy()
            wanted = matrix(asked)
            for start in range(0, len(wanted), 256):
                near = _squared(wanted[start:start + 256], points)
                for i, row in enumerate(near, start):
                    listed = np.zeros(sizes.shape[1], dtype=bool)
                    listed[asked["rights"][i].as_py()] = True
                    own = asked["query_id"][i].as_py()
                    row = np.where(listed[rights] & (ids != own), row, np.inf)
                    at = smallest(row, k, 1e-9 * (1 + np.abs(wanted[i]).max() ** 2))
                    at = at[np.isfinite(row[at])]
                    exact = np.sqrt(((points[at] - wanted[i]) ** 2).sum(1))
                    best = np.lexsort((ids[at], exact))[:k]
                    out.append((np.full(len(best), own), ids[at][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        return pa.table({n: pa.array(c, t) for (n, t), c in zip(
            (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())), columns)})

    return queries.groupBy("left", "block").cogroup(entries.groupBy("left", "block")).applyInArrow(rerank, FOUND)


def nearest_neighbours(df: DataFrame, is_query, k: int = 10, share: float = 0.7, centroids: int = 32,
                       sample: int = 8192, block_rows: int = 8192, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The k nearest rows of each query found through the index.

    ``is_query`` is a condition on ``vec_id``. Returns ``query_id, rank, vec_id,
    score`` with the Euclidean distance in double precision; a query never
    finds itself, and has fewer rows when there are fewer candidates. ``share``
    trades work for recall: the part of all rows that a query's lists must hold.
    Only vectors of the query's own length are candidates. Rows left out are
    those that ``usable_vectors`` names; an empty table gives an empty result.
    """
    vectors = stored(usable_vectors(df, id_col, vector_col, allow_zero=False), "multi-index-vectors")
    found = search_by_length(vectors, is_query, lambda same: _find(same, is_query, k, share, centroids, sample, block_rows), FOUND)
    return ranked(found, k, F.asc("score"))
