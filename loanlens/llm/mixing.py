"""Mix sources to target weights by replicating documents.

A source's target repetition rate is its target share of all text divided by its
present share. Every document draws its number of copies from a Poisson
distribution with that mean, by inverting the distribution at a number made from
its id and a seed, so a rerun or a retried task draws the same. Copies are then
shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import stored


def _uniform(*parts: Column | str) -> Column:
    """A reproducible number in [0, 1) from a hash of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / float(1 << 53)


def _poisson_steps(mean: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... copies, until less than one in
    10^15 is left. Terms are summed as logarithms, so large means work too."""
    longest = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("term"), F.array(F.exp(-mean)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        term = state["term"] + F.log(mean) - F.log(k.cast("double"))
        last = F.element_at(state["sums"], -1)
        return F.struct(term.alias("term"), F.concat(state["sums"], F.array(last + F.exp(term))).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), longest), start, add, lambda s: s["sums"])


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, evenness: float = 0.5,
                 source: str = "source", text: str = "text") -> DataFrame:
    """``(source, rate)``: the mean number of copies per document of each source.

    ``weights`` are target shares of the text by source (scaled to sum to 1;
    sources not named get 0). Without them, a source's target share grows as its
    present share to the power ``1 - evenness``: 0 keeps the mixture, 1 gives
    all sources the same share. Null is a source of its own.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.length(text), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        target = F.pow("size", F.lit(1 - evenness))
    else:
        target = F.lit(0.0)
        for name, weight in weights.items():
            target = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(target)
    sizes = stored(sizes.withColumn("target", target), "mixing-sources")
    total = sizes.agg(F.sum("size"), F.sum("target")).first()
    if not total[1]:
        return sizes.select("source", F.lit(0.0).alias("rate"))
    return sizes.select("source", (F.col("target") / total[1] * total[0] / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 17, doc_id: str = "doc_id", source: str = "source",
                text: str = "text") -> DataFrame:
    """Replicate each document by its source's rate and shuffle the copies.

    Returns the columns of ``docs``. Partitions are random parts of the mixture,
    each in random order, so reading them one after the other gives a global
    shuffle. Documents of sources without a rate are left out, as those of rate
    0. Rows that repeat draw alike; rows without an id draw by their text.
    """
    steps = stored(rates.where("rate > 0").select(F.col("source").alias("_source"), _poisson_steps(F.col("rate")).alias("_steps")),
                   "mixing-steps")
    row = docs.select(F.struct("*").alias("_row"), F.col(source).alias("_own"),
                      F.xxhash64(F.col(doc_id), F.when(F.col(doc_id).isNull(), F.col(text))).alias("_key"))
    draw = _uniform("_key", F.lit(seed))
    copies = F.size(F.filter("_steps", lambda p: p <= draw))
    drawn = row.join(steps, F.col("_own").eqNullSafe(F.col("_source"))).select("_row", "_key", copies.alias("_copies"))
    each = drawn.where("_copies > 0").select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"), "_key")
    order = each.withColumn("_at", F.xxhash64("_key", "_copy", F.lit(seed + 1)))
    return order.repartition("_at").sortWithinPartitions(F.xxhash64("_at")).select("_row.*")
