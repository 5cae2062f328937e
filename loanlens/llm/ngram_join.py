"""Documents that share most of their word n-grams, by fragments of the n-gram order.

All n-grams have one global order, that of their hashes. It is cut into fragments, and
every document's set with it. The overlap of two documents is counted in each fragment
separately and summed per pair, so not even the longest text is compared in one piece.

Candidates come from the head of each set, its first n-grams in the global order. Two
similar documents share most of their heads, so both hold one of the rarest head n-grams
of either, and only those are joined. Parity sketches rule out most other pairs: two
sketches differ in no more bits than the sets do in n-grams.

Documents with equal sets are one class with one representative. A large group of
similar documents is linked to its smallest member first; after that, only pairs that
would join two groups are left. For the documents of these, all n-grams are counted: two
sets differ by at least those that each has for itself, which rules out most pairs of
variants whose changes are their own.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.batches import by_text_size
from loanlens.llm.components import connected_components
from loanlens.llm.shingles import shingle_sets
from loanlens.llm.tables import stored

#: Fragments of the global order, all equally wide.
FRAGMENTS = 32
#: Numbers of 64 bits in a sketch. Every n-gram of the set flips one bit.
SKETCH = 8
#: N-grams of a head. Larger sets share at least this part of their heads: five standard
#: deviations less than what the similarity makes them share on average.
HEAD, DEVIATIONS = 64, 5


def _cuts(grams: np.ndarray) -> np.ndarray:
    """Where the fragments of a sorted set begin and end."""
    edges = np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64((1 << 64) // FRAGMENTS)
    return np.concatenate([[0], np.searchsorted(grams, edges), [len(grams)]])


def _name(grams: np.ndarray) -> bytes:
    """A digest that only equal sets share."""
    return blake2b(grams.tobytes(), digest_size=16).digest()


def _sketch(grams: np.ndarray) -> np.ndarray:
    """Which of the sketch's bits an odd number of n-grams flips."""
    flips = np.bincount((grams % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH)
    return np.packbits(flips % 2 == 1, bitorder="little").view("<i8")


def _summed_sketch(gram: Column) -> Column:
    """The sketch of all n-grams of a group of rows."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), gram.bitwiseAND(F.lit(63)).cast("int"))
    number = F.shiftrightunsigned(gram, 6).bitwiseAND(F.lit(SKETCH - 1))
    return F.array(*(F.coalesce(F.bit_xor(F.when(number == i, bit)), F.lit(0).cast("long")) for i in range(SKETCH)))


def gram_sets(docs: DataFrame, words: int) -> DataFrame:
    """``(id, n, name, head, sketch)`` of ``docs (id, text)``: the set's size, its name,
    its head and its sketch."""
    def run(batches):
        for batch in by_text_size(batches):
            rows = [(len(grams), _name(grams), grams[:HEAD].view(np.int64), _sketch(grams))
                    for grams in shingle_sets(batch["text"].to_pylist(), words)]
            kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(c, t) for c, t in zip(zip(*rows), kinds))],
                                             ["id", "n", "name", "head", "sketch"])

    return docs.mapInArrow(run, "id long, n long, name binary, head array<long>, sketch array<long>")


def gram_fragments(docs: DataFrame, words: int) -> DataFrame:
    """``(id, fragment, grams)``: the set of each row of ``docs (id, name, text)``,
    fragment by fragment. Texts with another set than the named one are left out."""
    def run(batches):
        for batch in by_text_size(batches):
            ids, fragments, sizes, grams = [], [], [], []
            for number, name, found in zip(batch["id"].to_pylist(), batch["name"].to_pylist(), shingle_sets(batch["text"].to_pylist(), words)):
                if _name(found) == name:
                    size = np.diff(_cuts(found))
                    filled = np.flatnonzero(size)
                    ids.append(np.full(len(filled), number))
                    fragments.append(filled)
                    sizes.append(size[filled])
                    grams.append(found.view(np.int64))
            if ids:
                offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(ids), pa.int64()), pa.array(np.concatenate(fragments), pa.int32()),
                     pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(grams)))], ["id", "fragment", "grams"])

    return docs.select("id", "name", "text").mapInArrow(run, "id long, fragment int, grams array<long>")


def _listed(classes: DataFrame, percent: int) -> DataFrame:
    """``(gram, id)``: every class under those of its head n-grams, rarest first, of
    which it shares at least one with any similar class."""
    share = percent / 100
    sure = int(HEAD * share - DEVIATIONS * (HEAD * share * (1 - share)) ** 0.5)
    # up to this size, the heads of all similar sets are the whole sets
    shared = F.when(F.col("n") <= share * HEAD, F.ceil(F.col("n") * percent / 100)).otherwise(sure)
    heads = classes.select("id", F.explode("head").alias("gram"))
    common = heads.groupBy("gram").agg(F.count("*").alias("docs")).where("docs > 1")
    ranked = heads.join(common, "gram").groupBy("id").agg(F.sort_array(F.collect_set(F.struct("docs", "gram"))).alias("common"))
    # n-grams of a single class are the rarest and take the first places
    places = (F.size("common") - shared + 1).cast("int")
    return (classes.join(ranked, "id").where(places > 0)
            .select("id", F.explode(F.slice("common", 1, places)).alias("c")).select("c.gram", "id"))


BITS = [f"bits{i}" for i in range(SKETCH)]


def _traits(sketch: list[Column], own: Column, percent: int) -> list[Column]:
    """What ``_possible`` compares: the sketch, and by how much the n-grams that no other
    document holds (``own``) exceed the set's part of what similar sets may differ by."""
    surplus = own * (100 + percent) - F.col("n") * (100 - percent)
    return [surplus.alias("surplus"), *(bits.alias(name) for bits, name in zip(sketch, BITS))]


def _possible(one: str, two: str, percent: int) -> Column:
    """Whether two sets can be similar. Groups of variants have very many pairs, so this
    only adds up plain numbers, and most pairs fail the first sum."""
    surplus = F.col(f"{one}.surplus") + F.col(f"{two}.surplus")
    apart = sum(F.bit_count(F.col(f"{one}.{bits}").bitwiseXOR(F.col(f"{two}.{bits}"))) for bits in BITS)
    return (surplus <= 0) & (surplus + apart * (100 + percent) <= 0)


def _fragments_of(ids: DataFrame, classes: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    named = classes.select("id", "name").join(ids.distinct(), "id", "left_semi").distinct()
    return stored(gram_fragments(docs.join(named, "id"), words), "ngram-fragments")


def _own_grams(grams: DataFrame) -> DataFrame:
    """``(id, own, own_sketch)``: how many n-grams of a document no other one holds, and
    their sketch. Documents without any aren't listed."""
    holders = grams.select("id", F.explode("grams").alias("gram")).groupBy("gram").agg(F.min("id").alias("id"), F.max("id").alias("last"))
    return holders.where("id = last").groupBy("id").agg(F.count("*").alias("own"), _summed_sketch(F.col("gram")).alias("own_sketch"))


def _linked(pairs: DataFrame, grams: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The ``pairs (a, b)`` whose overlaps, summed over all fragments, make them similar."""
    side = lambda name: grams.select(F.col("id").alias(name), "fragment", F.col("grams").alias(f"grams_{name}"))
    partial = (pairs.join(side("a"), "a").join(side("b"), ["b", "fragment"])
               .select("a", "b", "fragment", F.size(F.array_intersect("grams_a", "grams_b")).alias("shared"))
               .distinct())  # repeated rows have repeated fragments
    shared = partial.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    size = lambda name: classes.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"))
    similar = F.col("shared") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("shared")) * percent
    return stored(shared.join(size("a"), "a").join(size("b"), "b").where(similar).select("a", "b"), "ngram-links")


def linked_documents(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of at least
    ``percent``, directly or through others.

    Returns ``doc_id, n_shingles, component_id`` for every row with an id; the component
    is named by its smallest id. A text with fewer than ``words`` words has its whole
    sequence as its only n-gram. Null texts and texts without words link with nothing.
    Of rows that repeat an id, one text counts for links other than equal ones.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    made = stored(gram_sets(docs, words), "ngram-sets")
    names = made.where("n > 0").groupBy("name").agg(F.min("id").alias("class"), F.count("*").alias("copies"))
    leaders = names.groupBy(F.col("class").alias("id")).agg(F.min("name").alias("name"))
    classes = stored(made.join(leaders, ["id", "name"], "left_semi"), "ngram-classes")
    lists = stored(_listed(classes, percent), "ngram-lists")
    sketch = [F.get("sketch", F.lit(i)) for i in range(SKETCH)]
    traits = F.struct(*_traits(sketch, F.lit(0), percent))

    first = lists.groupBy("gram").agg(F.min("id").alias("b"))
    to_first = lists.join(first, "gram").where("id > b").select(F.col("id").alias("a"), "b").distinct()
    near = (to_first.join(classes.select(F.col("id").alias("a"), traits.alias("one")), "a")
            .join(classes.select(F.col("id").alias("b"), traits.alias("two")), "b").where(_possible("one", "two", percent)))
    near = stored(near.groupBy("a").agg(F.min("b").alias("b")), "ngram-pairs")
    links = _linked(near, _fragments_of(near.select(F.explode(F.array("a", "b")).alias("id")), classes, docs, words), classes, percent)
    groups = stored(connected_components(links), "ngram-groups")

    grouped = (lists.join(groups.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    mixed = grouped.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_ = stored(grouped.join(mixed.select("gram"), "gram"), "ngram-open")
    grams = _fragments_of(open_.select("id"), classes, docs, words)
    # a document with too many n-grams of its own is similar to no other one
    others = [bits.bitwiseXOR(F.coalesce(F.get("own_sketch", F.lit(i)), F.lit(0))) for i, bits in enumerate(sketch)]
    own = F.coalesce("own", F.lit(0))
    left = (classes.join(open_.select("id").distinct(), "id", "left_semi").join(_own_grams(grams), "id", "left")
            .where(own * 100 <= F.col("n") * (100 - percent)).select("id", *_traits(others, own, percent)))
    open_ = stored(open_.join(left, "id"), "ngram-open")
    # one of two similar sets has no surplus; where neither has, the greater id comes first
    one, two = open_.where("surplus <= 0").alias("one"), open_.alias("two")
    once = (F.col("two.surplus") > 0) | (F.col("one.id") > F.col("two.id"))
    across = (one.join(two, (F.col("one.gram") == F.col("two.gram")) & once
                       & (F.col("one.component") != F.col("two.component")) & _possible("one", "two", percent))
              .select(F.col("one.id").alias("a"), F.col("two.id").alias("b")).distinct())
    final = connected_components(links.union(_linked(stored(across, "ngram-pairs"), grams, classes, percent)))

    # only sets that occur more than once need the name of their class
    copies = names.where("copies > 1").select("name", "class")
    return (made.join(copies, "name", "left").select("id", "n", F.coalesce("class", "id").alias("class"))
            .join(final.withColumnRenamed("node", "class"), "class", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "class").alias("component_id")))
