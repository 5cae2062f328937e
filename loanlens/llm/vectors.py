"""Building blocks of the vector searches: clean vectors, even blocks, best matches.

Searches compare a set of queries with all rows. Both sides are cut into blocks
of bounded size by a hash of the id, so no task holds more than one block of
each, whatever the tables' sizes, and equal or clustered vectors spread evenly.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, allow_zero: bool) -> DataFrame:
    """``(vec_id, vector array<double>)``, one row per id.

    Left out: null ids and vectors, vectors holding null, NaN or infinite
    components or none at all, and, unless ``allow_zero``, vectors without a non-zero one.
    Repeated rows of an id count once (the smallest vector, if they differ).
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(id_col).cast("long").alias("vec_id"),
                     F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size(v) > 0) & finite)
    if not allow_zero:
        rows = rows.where(F.exists(v, lambda x: x != 0))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def search_by_length(vectors: DataFrame, is_query, search: Callable[[DataFrame], DataFrame], result: str) -> DataFrame:
    """Run ``search`` on the vectors of each length that has queries, and join what it
    finds. Vectors of different lengths can't be compared. A table holds as many lengths
    as models that made its vectors, so each gets a search of its own."""
    lengths = [r["length"] for r in vectors.where(is_query).select(F.size("vector").alias("length")).distinct().collect()]
    found = [search(vectors.where(F.size("vector") == length)) for length in sorted(lengths)]
    return reduce(DataFrame.unionByName, found) if found else vectors.sparkSession.createDataFrame([], result)


def sample_vectors(vectors: DataFrame, rows: int) -> np.ndarray:
    """At most ``rows`` vectors, chosen by a hash of their ids."""
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).select("vector")
    table = picked.toArrow()
    return matrix(table)


def matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    """A list column as a two-dimensional array."""
    if not table.num_rows:
        return np.zeros((0, 0))
    flat = pa.concat_arrays(table.column(column).chunks).flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def block(key: Column, blocks: int | Column) -> Column:
    """Even assignment of ids to blocks."""
    return F.pmod(F.xxhash64(key), F.lit(blocks) if isinstance(blocks, int) else blocks).cast("int")


def smallest(values: np.ndarray, k: int, slack: float) -> np.ndarray:
    """Positions of the k smallest values and of all within ``slack`` of the
    k-th, so that ties and rounding are settled afterwards on exact values."""
    if len(values) <= k:
        return np.arange(len(values))
    return np.flatnonzero(values <= np.partition(values, k - 1)[k - 1] + slack)


def ranked(found: DataFrame, k: int, best_first: Column) -> DataFrame:
    """The k best rows per query with their rank, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(best_first, "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
