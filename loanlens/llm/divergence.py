"""How far the vocabularies of a language's sources lie apart.

Every source of a language gives each term of the language's vocabulary a smoothed
share, in whole parts of a billion. The distance of two shares p and q is
``(p - q)^2 / (p + q)``, rounded down.

A share depends only on how often a term occurs in the source. So the terms of a
source are stored as bitmaps, one for each number of occurrences. For two sources,
the AND of a bitmap of each and its number of bits tell how many terms occur so often
here and so often there; that number times the distance is their part of the sum.
The bitmap for no occurrences is the complement of the others.

Terms are numbered by frequency within parts of bounded size, so that rare terms, which
have few different counts, share their bitmaps.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanlens.llm.tables import stored

#: Letters and everything beyond ASCII make terms; A-Z become a-z, all else parts them.
TERM_BYTES = bytes(b if b > 127 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
#: Bytes of text cut into terms at once, and counts held before they are passed on.
WINDOW, HELD = 1 << 22, 300_000
#: Terms of a part on average, and sources compared at once.
PART_TERMS, SOURCES = 4096, 16


def _terms(data: bytes):
    """The terms of a text, window by window, each window ending between terms."""
    start = 0
    while start < len(data):
        end = min(start + WINDOW, len(data))
        found = data[start:end].translate(TERM_BYTES)
        while end < len(data) and (cut := found.rfind(b" ")) < 0:
            end = min(end + WINDOW, len(data))
            found = data[start:end].translate(TERM_BYTES)
        if end < len(data):
            found, end = found[:cut], start + cut
        yield found.split()
        start = end + (end < len(data))


def count_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences and documents of each term of
    ``docs (lang, source, text)``, counted in several parts."""
    names = ["lang", "source", "term", "n", "docs"]

    def counted(counts):
        for (lang, source), (n, docs) in counts.items():
            columns = [pa.array([x] * len(n), pa.string()) for x in (lang, source)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(list(n), pa.binary()), pa.array(list(n.values()), pa.int64()),
                 pa.array(list(map(docs.__getitem__, n)), pa.int64())], names)

    def run(batches):
        counts, read = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                data = text.as_buffer().to_pybytes()
                n, docs = counts[lang, source]
                seen = set()
                for terms in _terms(data):
                    n.update(terms)
                    seen.update(terms)
                docs.update(seen)
                read += len(data)
                if read > WINDOW:
                    read = 0
                    if sum(len(n) for n, _ in counts.values()) > HELD:
                        yield from counted(counts)
                        counts.clear()
        yield from counted(counts)

    found = docs.mapInArrow(run, "lang string, source string, term binary, n long, docs long")
    return found.withColumn("term", F.col("term").cast("string"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in parts of a billion, from 1 on."""
    whole = lambda c: c.cast("decimal(20,0)")
    return 1 + F.call_function("div", F.lit(10 ** 9).cast("decimal(10,0)") * whole(n + 2), whole(F.greatest(total + 2 * terms, F.lit(1))))


def _numbered(vocabulary: DataFrame) -> DataFrame:
    """Add ``band, part, word, bit``: a place for every term. A band holds terms of a
    similar frequency, a part of it some thousand terms, a word 64 of these."""
    vocabulary = vocabulary.withColumn("band", F.floor(F.log2("n")).cast("int"))
    parts = vocabulary.groupBy("lang", "band").agg(F.ceil(F.count("*") / PART_TERMS).alias("parts"))
    order = Window.partitionBy("lang", "band", "part").orderBy("n", "term")
    return (vocabulary.join(parts, ["lang", "band"]).withColumn("part", F.pmod(F.xxhash64("term"), "parts"))
            .withColumn("at", F.row_number().over(order) - 1)
            .withColumn("word", F.floor(F.col("at") / 64).cast("int")).withColumn("bit", F.col("at") % 64).drop("parts", "at"))


def _pair_sums(table: pa.Table) -> list[tuple[str, str, int]]:
    """Distances of the sources of one side to those of the other, summed over a part's terms.

    Rows with ``word`` -1 name the sources; their ``share`` is that of a term that doesn't
    occur and their ``bits`` the number of terms. The others are the bitmaps.
    """
    number, word, share, bits = (table[c].to_numpy() for c in ("number", "word", "share", "bits"))
    heads = np.flatnonzero(word < 0)
    heads = heads[np.argsort(number[heads])]
    numbers, terms = number[heads], int(bits[heads[0]])
    names, absent = table["source"].take(heads).to_pylist(), share[heads]
    block = numbers // SOURCES
    one, two = np.flatnonzero(block == block[0]), np.flatnonzero(block == block[-1])
    sums = np.zeros((len(heads), len(heads)), np.int64)
    order = np.argsort(word, kind="stable")
    starts = np.searchsorted(word[order], np.arange(-(-terms // 64) + 1))
    for w, (start, end) in enumerate(zip(starts, starts[1:])):
        here = order[start:end]
        source = np.searchsorted(numbers, number[here])
        present = np.zeros(len(heads), np.uint64)
        np.bitwise_or.at(present, source, bits[here].view(np.uint64))
        every = np.uint64((1 << min(64, terms - 64 * w)) - 1)
        # the complement holds the terms that a source doesn't have
        source = np.concatenate([source, np.arange(len(heads))])
        shares = np.concatenate([share[here], absent])
        maps = np.concatenate([bits[here].view(np.uint64), every & ~present])
        a, b = (np.flatnonzero((source >= side[0]) & (source <= side[-1])) for side in (one, two))
        joint = np.bitwise_count(maps[a][:, None] & maps[b])
        i, j = np.nonzero(joint)
        n, i, j = joint[i, j].astype(np.int64), a[i], b[j]
        distance = (shares[i] - shares[j]) ** 2 // (shares[i] + shares[j])
        np.add.at(sums, (source[i], source[j]), n * distance)
    return [(names[i], names[j], int(sums[i, j])) for i in one for j in two if i < j]


def _source_distances(groups: DataFrame, numbered: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the distance of each source to every other one of its language."""
    order = Window.partitionBy("lang").orderBy("source")
    sides = groups.groupBy("lang").agg(F.ceil(F.count("*") / SOURCES).cast("int").alias("sides"))
    sources = groups.withColumn("number", F.row_number().over(order) - 1).join(sides, "lang")
    sources = stored(sources, "divergence-sources")
    place = ["lang", "band", "part"]
    parts = numbered.groupBy(*place).agg(F.count("*").alias("bits"))
    heads = sources.join(parts, "lang", "left").select(
        "lang", F.coalesce("band", F.lit(0)).alias("band"), F.coalesce("part", F.lit(0)).alias("part"), "source", "number", "sides",
        F.lit(-1).alias("word"), _share(F.lit(0), F.col("total"), F.col("terms")).alias("share"), F.coalesce("bits", F.lit(0)).alias("bits"))
    # one bitmap for each number of occurrences of a source
    maps = (numbered.select(*place, "word", "bit", F.explode("sources").alias("s"))
            .groupBy(*place, "word", F.col("s.source").alias("source"), F.col("s.n").alias("n"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("bits"))
            .join(sources, ["lang", "source"])
            .select(*place, F.lit(None).cast("string").alias("source"), "number", "sides", "word",
                    _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"), "bits"))
    # sources meet in pairs of sides, so a task holds two sides of one part only
    side = F.floor(F.col("number") / SOURCES).cast("int")
    rows = heads.union(maps).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
    rows = rows.withColumn("low", F.least(side, "other")).withColumn("high", F.greatest(side, "other")).drop("sides", "other")

    def run(key: tuple, table: pa.Table) -> pa.Table:
        found = _pair_sums(table)
        one, two, value = zip(*found) if found else ((), (), ())
        return pa.table({"lang": pa.array([key[0].as_py()] * len(found), pa.string()), "one": pa.array(one, pa.string()),
                         "two": pa.array(two, pa.string()), "value": pa.array(value, pa.int64())})

    sums = rows.groupBy(*place, "low", "high").applyInArrow(run, "lang string, one string, two string, value long")
    sums = stored(sums.groupBy("lang", "one", "two").agg(F.sum("value").alias("value")), "divergence-pairs")
    return sums.select("lang", F.col("one").alias("source"), F.col("two").alias("item"), "value").union(
        sums.select("lang", "two", "one", "value"))


def source_divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = 10, text: str = "text", lang: str = "lang",
                      source: str = "source") -> DataFrame:
    """Distances between the sources of each language, and what sets each source apart.

    A language's vocabulary are the terms (runs of letters and non-ASCII characters, A-Z in
    lower case) of at least ``least_docs`` of its documents. Returns ``lang, source, part,
    item, value, rank``. Part ``pair`` lists every other source by descending distance. Part
    ``term`` lists the ``top_terms`` terms that the source holds a larger share of than its
    language, by their distance from it. Ties go to the smaller item.

    Null texts, languages and sources count as empty strings. A language without
    vocabulary has pairs at distance 0; a language's only source has none.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    counted = count_terms(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    vocabulary = (counted.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"),
                                                      F.collect_list(F.struct("source", "n")).alias("sources"))
                  .where(F.col("docs") >= least_docs).drop("docs"))
    numbered = stored(_numbered(stored(vocabulary, "divergence-terms")), "divergence-vocabulary")

    totals = numbered.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    own = numbered.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(totals, "lang", "left").join(own, ["lang", "source"], "left")
              .fillna(0, ["terms", "lang_total", "total"]))
    groups = stored(groups, "divergence-groups")

    p, q = F.col("p"), F.col("q")
    terms = (numbered.select("lang", "term", F.col("n").alias("lang_n"), F.explode("sources").alias("s"))
             .select("lang", "term", "lang_n", "s.source", "s.n").join(groups, ["lang", "source"])
             .withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))
             .withColumn("q", _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).where(p > q)
             .select("lang", "source", F.col("term").alias("item"), F.call_function("div", (p - q) * (p - q), p + q).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    placed = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return placed(_source_distances(groups, numbered), "pair").union(placed(terms, "term").where(F.col("rank") <= top_terms))
