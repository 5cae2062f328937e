"""Exact top-k inner-product search by pivot elimination.

The largest inner product is the smallest distance once every row gets one more
coordinate that brings it to a common length: with ``R`` the largest row norm,
``|q - x|^2 = |q|^2 + R^2 - 2 q.x``. Distances to a set of pivots are computed
once per row. By the triangle inequality, the largest difference between a
query's and a row's distance to any pivot bounds their own distance from below.
Each query evaluates rows in ascending order of that bound and stops at the
first that can't reach its k-th best score, so the answer is exact.

Queries and rows meet in blocks of bounded size: every block of queries with
every block of rows, each in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import stored
from loanlens.llm.vectors import block, matrix, ranked, sample_vectors, search_by_length, usable_vectors

#: Rows evaluated between two looks at the stopping rule.
STEP = 512
FOUND = "query_id long, vec_id long, score double"


def _pivot_distances(vectors: DataFrame, pivots: np.ndarray, radius2: float) -> DataFrame:
    """Add ``far``: the distances of each lengthened row, and ``near``: those of
    each row as a query (its extra coordinate is 0), to every pivot."""
    extra = np.sqrt(np.maximum(radius2 - (pivots ** 2).sum(1), 0))

    def measure(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if not table.num_rows:
                continue
            x = matrix(table)
            norm2 = (x ** 2).sum(1)
            square = norm2[:, None] + (pivots ** 2).sum(1) - 2 * x @ pivots.T
            height = np.sqrt(np.maximum(radius2 - norm2, 0))
            for name, up in (("far", (height[:, None] - extra) ** 2), ("near", extra ** 2)):
                d = np.sqrt(np.maximum(square + up, 0))
                table = table.append_column(name, pa.array(list(d), pa.list_(pa.float64())))
            yield from table.to_batches()

    return vectors.mapInArrow(measure, "vec_id long, vector array<double>, far array<double>, near array<double>")


def best_in_order(query: np.ndarray, bounds: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int,
                  top: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best rows, evaluated by ascending distance bound.

    ``top`` is ``|q|^2 + R^2``; a row at distance bound b scores at most
    ``(top - b^2) / 2``. A little slack keeps rounding from ending too early.
    """
    order = np.argsort(bounds)
    most = (top - bounds[order] ** 2) / 2 + 1e-6 * (1 + top)
    found_ids, found = ids[:0], np.zeros(0)
    for start in range(0, len(order), STEP):
        if len(found) >= k and most[start] < found[k - 1]:
            break
        at = order[start:start + STEP]
        found, found_ids = np.concatenate([found, rows[at] @ query]), np.concatenate([found_ids, ids[at]])
        best = np.lexsort((found_ids, -found))[:k]
        found, found_ids = found[best], found_ids[best]
    return found_ids, found


def _find(vectors: DataFrame, is_query, k: int, pivots: int, block_rows: int) -> DataFrame:
    """The k best rows of each query in every block of rows."""
    centres = sample_vectors(vectors, pivots)
    norm2 = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    radius2, rows = vectors.agg(F.max(norm2), F.count("*")).first()
    table = stored(_pivot_distances(vectors, centres, radius2), "pivot-search-distances")
    asked = table.where(is_query).select(F.col("vec_id").alias("query_id"), "vector", "near")
    row_blocks, query_blocks = -(-rows // block_rows), max(1, -(-asked.count() // block_rows))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.withColumn("query_block", block(F.col("query_id"), query_blocks)).withColumn("row_block", every(row_blocks))
    held = (table.select("vec_id", "vector", "far").withColumn("row_block", block(F.col("vec_id"), row_blocks))
            .withColumn("query_block", every(query_blocks)))

    def search(queries: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and held.num_rows:
            points, far, ids = matrix(held), matrix(held, "far").T.copy(), held["vec_id"].to_numpy()
            for own, q, near in zip(queries["query_id"].to_numpy(), matrix(queries), matrix(queries, "near")):
                bounds = np.zeros(len(ids))
                for to_pivot, d in zip(far, near):
                    np.maximum(bounds, np.abs(to_pivot - d), out=bounds)
                got, scores = best_in_order(q, bounds, points, ids, k + 1, (q ** 2).sum() + radius2)
                other = got != own
                out.append((np.full(other.sum(), own), got[other], scores[other]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        return pa.table({n: pa.array(c, t) for (n, t), c in zip(
            (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())), columns)})

    cell = ["query_block", "row_block"]
    return asked.groupBy(*cell).cogroup(held.groupBy(*cell)).applyInArrow(search, FOUND)


def top_inner_products(df: DataFrame, is_query, k: int = 5, scale: int = 256, pivots: int = 32,
                       block_rows: int = 4096, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The k rows with the largest inner product for each query, exactly.

    Components become ``floor(scale * x)`` first, so scores are whole numbers
    (exact below 2^53). ``is_query`` is a condition on ``vec_id``. Returns
    ``query_id, rank, vec_id, score``, ties to the smaller id; a query never
    finds itself, and only vectors of its own length are candidates. Rows left out
    are those that ``usable_vectors`` names; an empty table gives an empty result.
    """
    clean = usable_vectors(df, id_col, vector_col, allow_zero=True)
    whole = clean.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    vectors = stored(whole, "pivot-search-vectors")
    found = search_by_length(vectors, is_query, lambda same: _find(same, is_query, k, pivots, block_rows), FOUND)
    return ranked(found, k, F.desc("score")).withColumn("score", F.col("score").cast("long"))
