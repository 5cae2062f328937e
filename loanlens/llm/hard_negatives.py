"""Hard negatives for contrastive training.

For an anchor row, its positives are the best-scoring rows of its own label. A hard
negative of a positive has another label and scores almost, but not more than, as
high. Scores are inner products of whole-numbered vectors.

Anchors meet the other rows in blocks of bounded size. A first pass finds every
anchor's positives; with these known, each block of the second pass keeps only the
few rows that can become one of their negatives. The rest is a secondary sort: rows
are dealt out by anchor and sorted by anchor, descending score and id, and one pass
over each partition opens a window at every positive and hands out the negatives
that follow. An anchor's rows are never held together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import stored
from loanlens.llm.vectors import block, matrix, ranked, smallest

#: Anchors scored at once against a block of rows.
SLICE = 256
SCORED = "anchor_id long, vec_id long, score long, positive boolean"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def labelled_vectors(df: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``(vec_id, label, vector)`` with components ``floor(scale * x)``, one row per id.

    Left out: rows with a null id, label or vector, or with a null, NaN or infinite
    component. Of rows that repeat an id, the one with the smallest vector counts.
    """
    v = F.col("vector")
    rows = df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                     F.col(label_col).alias("label")).dropna()
    rows = rows.where(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = F.transform("one.vector", lambda x: F.floor(x * scale).cast("double"))
    return (rows.groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("one"))
            .select("vec_id", "one.label", whole.alias("vector")))


def _first(scores: np.ndarray, ids: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores ``among`` the given ones, ties to smaller ids."""
    at = np.flatnonzero(among)
    at = at[smallest(-scores[at], k, 0)]
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _score(anchors: DataFrame, rows: DataFrame, block_rows: int, choose: Callable) -> DataFrame:
    """Rows that ``choose`` picks for each anchor, from every block of rows.

    Vectors of different lengths have no product, so each length has its own blocks.
    """
    length = F.size("vector").alias("length")
    blocks = [max(1, -(-side.count() // block_rows)) for side in (anchors, rows)]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = anchors.select(*(F.col(c).alias(f"own_{c}") for c in anchors.columns), length, block(F.col("vec_id"), blocks[0]).alias("a"))
    asked = asked.withColumn("b", every(blocks[1]))
    held = rows.select("*", length, block(F.col("vec_id"), blocks[1]).alias("b")).withColumn("a", every(blocks[0]))

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            points, ids, labels = matrix(held), held["vec_id"].to_numpy(), np.array(held["label"].to_pylist(), dtype=object)
            for start in range(0, asked.num_rows, SLICE):
                part = asked.slice(start, SLICE)
                for anchor, scores in zip(part.drop_columns("own_vector").to_pylist(), matrix(part, "own_vector") @ points.T):
                    for at, positive in choose(anchor, scores, ids, labels == anchor["own_label"]):
                        found.append((np.full(len(at), anchor["own_vec_id"]), ids[at], scores[at].astype(np.int64), np.full(len(at), positive)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], ["anchor_id", "vec_id", "score", "positive"])

    cell = ["length", "a", "b"]
    return asked.groupBy(*cell).cogroup(held.groupBy(*cell)).applyInArrow(run, SCORED)


def mine(rows: Iterator[tuple], k: int, least_percent: int) -> Iterator[tuple]:
    """Negatives of every positive, from ``(anchor, id, score, positive)`` in the
    order of anchor, descending score and id.

    A negative belongs to every positive that came before it with a score close
    enough, and to one that follows with an equal score.
    """
    of, windows, tied = None, [], []
    for anchor, row, score, positive in rows:
        if anchor != of:
            of, windows, tied = anchor, [], []
        if tied and tied[0][1] != score:
            tied = []
        if positive:
            windows.append([row, score, 0])
            waiting, open_ = tied, windows[-1:]
        else:
            if len(tied) < k:
                tied.append((row, score))
            waiting, open_ = [(row, score)], windows
        for window in open_:
            top_id, top, taken = window
            for negative, value in waiting:
                if taken < k and least_percent * top <= 100 * value <= 100 * top:
                    taken += 1
                    yield of, top_id, taken, negative, top, value
            window[2] = taken


def hard_negatives(df: DataFrame, is_anchor, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
                   block_rows: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """The first ``negatives`` rows of another label for each of an anchor's
    ``positives`` best rows of its own label.

    A negative scores at least ``least_percent`` of its positive's score and no more
    than that score. ``is_anchor`` is a condition on ``vec_id``. Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``; higher scores
    come first, ties go to the smaller id. Scores are exact below 2^53. Rows that
    ``labelled_vectors`` leaves out take no part; without anchors, positives or
    negatives the result is empty.
    """
    rows = stored(labelled_vectors(df, scale, id_col, vector_col, label_col), "hard-negatives-vectors")
    anchors = rows.where(is_anchor)

    def best(anchor, scores, ids, same):
        yield _first(scores, ids, same & (ids != anchor["own_vec_id"]), positives), True

    def close(anchor, scores, ids, same):
        kept = [_first(scores, ids, ~same & (scores <= top) & (100 * scores >= least_percent * top), negatives) for top in anchor["own_tops"]]
        yield np.unique(np.concatenate(kept)), False

    local = _score(anchors, rows, block_rows, best).withColumnRenamed("anchor_id", "query_id")
    chosen = stored(ranked(local, positives, F.desc("score")), "hard-negatives-positives")
    tops = chosen.groupBy(F.col("query_id").alias("vec_id")).agg(F.collect_set("score").alias("tops"))
    likely = _score(stored(anchors.join(tops, "vec_id"), "hard-negatives-anchors"), rows, block_rows, close)
    both = likely.union(chosen.select("query_id", "vec_id", "score", F.lit(True)))

    def run(batches):
        lines = (line for batch in batches for line in zip(*(c.to_pylist() for c in batch.columns)))
        names = [field.split()[0] for field in MINED.split(", ")]
        kinds = [pa.int32() if n == "rank" else pa.int64() for n in names]
        held = []
        for found in mine(lines, negatives, least_percent):
            held.append(found)
            if len(held) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)], names)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)], names)

    return both.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "vec_id").mapInArrow(run, MINED)
