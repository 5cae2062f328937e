"""Near-duplicate documents by bottom-k sketches of one hash function.

A document's sketch holds the smallest hashes of its shingle set. Documents with
equal sets form a class, represented by the smallest id. Inverted lists of the
sketch values generate candidate pairs of classes. A similar pair shares most of
its sketches, so it must share one of their rarest values: only those are listed,
which keeps passages that many documents quote out of most lists. The overlap of
two sketches within the sketch of their union estimates the similarity and
filters pairs; the full sets confirm them.

Big groups of near-copies don't become all pairs. Every document is first compared
with the smallest one that its lists name. Once those links are confirmed, only pairs across
different components remain to be compared.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components
from loanlens.llm.shingles import shingle_sets
from loanlens.llm.tables import stored

#: Sketch size, and how much of it similar documents share at least. For a
#: similarity of 0.8 the expected share is over 0.8; less than 0.56 is five
#: standard deviations away.
SKETCH, SHARED = 64, 36
#: Words of 64 bits in a parity sketch.
PARITY = 8


def _parity(found: np.ndarray) -> np.ndarray:
    """Every shingle flips one bit, so two sketches differ in at most as many
    bits as their sets do in shingles."""
    flipped = np.bincount((found >> np.uint64(32)).astype(np.int64) % (64 * PARITY), minlength=64 * PARITY) & 1
    return np.packbits(flipped.astype(np.uint8)).view(np.int64)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``(id, n, set_id, sketch, parity)`` of every row of ``docs (id, text)``."""
    def run(batches):
        for batch in batches:
            n, names, lowest, parity = [], [], [], []
            for found in shingle_sets(batch["text"].to_pylist(), words):
                n.append(len(found))
                names.append(blake2b(found.tobytes(), digest_size=16).digest())
                lowest.append(found[:SKETCH].view(np.int64))
                parity.append(_parity(found))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n, pa.int64()), pa.array(names, pa.binary()), *(pa.array(x, pa.list_(pa.int64())) for x in (lowest, parity))],
                ["id", "n", "set_id", "sketch", "parity"])

    return docs.mapInArrow(run, "id long, n long, set_id binary, sketch array<long>, parity array<long>")


def _needed(threshold: float) -> Column:
    """Sketch values a document shares at least with any similar one. Where all
    similar documents have whole sets as sketches, the number is exact."""
    return F.when(F.col("n") <= threshold * SKETCH, F.ceil(F.col("n") * threshold - 1e-9)).otherwise(F.lit(SHARED)).cast("int")


def _listed(classes: DataFrame, threshold: float) -> DataFrame:
    """``(value, id, n, before)``: each class under the rarest of its sketch
    values, with those it is listed under before."""
    values = classes.select("id", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("classes")).where("classes > 1")
    shared = values.join(common, "value").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("classes", "value"))).alias("shared"))
    # values of one class only are the rarest, and fill the first places
    places = F.size("sketch") - _needed(threshold) + 1 - (F.size("sketch") - F.size("shared"))
    return (classes.join(shared, "id").withColumn("places", F.greatest(places, F.lit(0)))
            .select("id", "n", F.transform(F.slice("shared", 1, F.col("places")), lambda x: x["value"]).alias("all"))
            .select("id", "n", "all", F.posexplode("all").alias("at", "value"))
            .select("value", "id", "n", F.slice("all", 1, F.col("at")).alias("before")))


def _overlap_estimate(first: pa.Array, second: pa.Array) -> list[float]:
    """Share of the union's sketch that lies in both sketches."""
    out = []
    for a, b in zip(first, second):
        a, b = (x.values.to_numpy() for x in (a, b))
        union = np.union1d(a, b)[:SKETCH]
        out.append(len(np.intersect1d(np.intersect1d(a, b, True), union, True)) / len(union))
    return out


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` that are similar: estimated first, then compared in full."""
    least = (SHARED - 4) / SKETCH * threshold / 0.8

    def estimate(batches):
        for batch in batches:
            keep = pa.array([x >= least for x in _overlap_estimate(batch["sketch_a"], batch["sketch_b"])], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    def compare(batches):
        for batch in batches:
            hashed, sets = {}, []
            for side in ("a", "b"):  # a text of many pairs is hashed once per batch
                new = list({t for t in batch[f"text_{side}"].to_pylist() if t not in hashed})
                hashed |= dict(zip(new, shingle_sets(new, words)))
            for i, j in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist()):
                x, y = hashed[i], hashed[j]
                both = len(np.intersect1d(x, y, assume_unique=True))
                sets.append(both >= threshold * (len(x) + len(y) - both) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(sets, pa.bool_()))

    # the upper half of each value is enough to estimate, and keeps the order
    upper = F.transform("sketch", lambda x: (F.shiftrightunsigned(x, 32) - (1 << 31)).cast("int"))
    sketch = lambda side: classes.select(F.col("id").alias(side), upper.alias(f"sketch_{side}"))
    text = lambda side: docs.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}"))
    likely = stored(pairs.join(sketch("a"), "a").join(sketch("b"), "b").mapInArrow(estimate, "a long, b long"), "minhash-likely")
    involved = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    docs = stored(docs.join(involved, "id", "left_semi"), "minhash-texts")
    return stored(likely.join(text("a"), "a").join(text("b"), "b").mapInArrow(compare, "a long, b long"), "minhash-links")


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least
    ``threshold``, directly or through others.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row with an id:
    ``component_id`` is the smallest id of its group and ``kept`` marks that
    document. Null and empty texts link with nothing. Every row with an id has a
    row in the result; where an id repeats, its rows' links are joined.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    made = stored(sketches(docs, words), "minhash-sketches")
    filled = made.where("n > 0")
    names = filled.groupBy("set_id").agg(F.min("id").alias("class"))
    classes = stored(filled.join(names, "set_id").where("id = class")
                     .dropDuplicates(["id", "set_id"]).select("id", "n", "sketch", "parity"), "minhash-classes")
    lists = stored(_listed(classes, threshold), "minhash-lists")

    hubs = lists.groupBy("value").agg(F.min("id").alias("b"))
    to_hub = lists.join(hubs, "value").where("id > b").groupBy(F.col("id").alias("a")).agg(F.min("b").alias("b"))
    first = _confirmed(to_hub, classes, docs, words, threshold)
    groups = stored(connected_components(first), "minhash-groups")

    grouped = lists.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = grouped.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_ = stored(grouped.join(mixed.select("value"), "value").join(classes.select("id", "parity"), "id"), "minhash-open")
    one, two = open_.alias("one"), open_.alias("two")
    n1, n2 = F.col("one.n"), F.col("two.n")
    most = (n1 + n2) * ((1 - threshold) / (1 + threshold)) + 1e-9
    differing = sum(F.bit_count(F.get("one.parity", F.lit(i)).bitwiseXOR(F.get("two.parity", F.lit(i)))) for i in range(PARITY))
    across = (one.join(two, F.col("one.value") == F.col("two.value"))
              .where((F.col("one.id") > F.col("two.id")) & (F.col("one.component") != F.col("two.component"))
                     & (F.least(n1, n2) >= threshold * F.greatest(n1, n2) - 1e-9) & (differing <= most)
                     & ~F.arrays_overlap("one.before", "two.before"))  # a pair meets in its first common list only
              .select(F.col("one.id").alias("a"), F.col("two.id").alias("b")).distinct())
    second = _confirmed(across.join(to_hub, ["a", "b"], "left_anti"), classes, docs, words, threshold)
    final = connected_components(first.union(second))

    members = made.join(names, "set_id", "left").select("id", "n", F.coalesce("class", "id").alias("class"))
    return (members.join(final.withColumnRenamed("node", "class"), "class", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "class").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def without_near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8, doc_id: str = "doc_id",
                            text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with
    the smallest id. Rows without an id stay; rows that repeat one share its fate."""
    groups = near_duplicates(docs, words, threshold, doc_id, text)
    surplus = groups.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept").select(F.col("doc_id").alias(doc_id))
    return docs.join(surplus, doc_id, "left_anti").select(*docs.columns)
