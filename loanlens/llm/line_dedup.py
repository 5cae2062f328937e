"""Remove lines that repeat, exactly or nearly, an earlier line of the collection.

Equal lines of any length are found by hash, similar ones by an exact
set-similarity join on the words of longer lines. Words are ordered from rare
to common, and lines that are similar enough must share one of their first few
words in that order; only those are joined. Lengths, and the places of a shared
word in both lines, rule out most of the remaining pairs. The others are compared
word by word. Equal lines are compared once, and most members of a large group of
similar lines only with a few early ones.

Rarity comes from word counts over all texts, in a table of fixed size by hash.
Any order gives the same pairs; a good one gives few candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import stored

#: Sizes of the rarity table and of the filter for lines worth a second look.
RARITIES, FILTER_BITS = 1 << 16, 1 << 20
NOT_BLANK = r"(?U)\S"
#: Lines of a group that all its members are compared with first.
HEADS = 4
#: Distinct words from which a line has a second sketch.
CROWDED = 80


def _rarity_at(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(RARITIES - 1)).cast("int")


def _bit(number: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), F.pmod(number, F.lit(8)))


def _mark(text: Column) -> Column:
    """A number from 0 that tells apart the texts of one document id."""
    return F.hash(text).cast("long").bitwiseAND(F.lit(0x7FFFFFFF))


def _words(line: Column) -> Column:
    return F.split(F.lower(line), " ")


def _lines(docs: DataFrame, least_words: int) -> DataFrame:
    """``(doc, line, content, long)``: every line that isn't blank, and whether it
    has at least ``least_words`` words. Line numbers go on from the text's mark, so
    that rows with the same id and different texts don't share them."""
    every = (docs.select("doc", _mark(F.col("text")).alias("mark"), F.posexplode(F.split("text", "\n")).alias("at", "content"))
             .select("doc", (F.shiftleft("mark", 32) + F.col("at")).alias("line"), "content"))
    first_words = F.substring_index("content", " ", least_words - 1)  # the whole line, if it has no more
    return every.where(F.col("content").rlike(NOT_BLANK)).withColumn("long", first_words != F.col("content"))


def _lookup(rows: DataFrame, size: int, value) -> bytes:
    """A byte table from ``(at, n)`` rows with ``at`` below ``size``."""
    table = bytearray(size)
    counts = rows.toArrow()
    for at, n in zip(counts["at"].to_pylist(), counts["n"].to_pylist()):
        table[at] = value(n)
    return bytes(table)


def word_rarities(docs: DataFrame) -> Column:
    """Constant array: how common the words of each hash are, in steps of a quarter octave."""
    counts = (docs.select(F.explode(_words(F.col("text"))).alias("word"))
              .groupBy(_rarity_at(F.xxhash64("word")).alias("at")).agg(F.count("*").alias("n")))
    table = _lookup(counts, RARITIES, lambda n: min(255, 1 + int(4 * math.log2(n))))
    return F.split(F.lit(",".join(map(str, table))), ",").cast("array<long>")


def _first_words(hashes: Column, rarities: Column, similarity: float) -> Column:
    """The words, rarest first, that a similar line must share one of; each is
    named by its rarity and half of its hash."""
    ordered = F.sort_array(F.transform(hashes, lambda h: F.shiftleft(F.get(rarities, _rarity_at(h)), 32) + F.shiftrightunsigned(h, 32)))
    length = F.size(hashes) - F.ceil(F.size(hashes) * similarity - 1e-9) + 1
    return F.slice(ordered, 1, length.cast("int"))


def _parity(hashes: Column, only_half: bool = False) -> Column:
    """A sketch in which every word, or a fixed half of all words, flips one of 64
    bits. Two sketches differ in at most as many bits as their lines do in words."""
    def flip(bits: Column, hashed: Column) -> Column:
        bit = F.shiftright(hashed, 6).bitwiseAND(F.lit(1)) if only_half else F.lit(1).cast("long")
        return bits.bitwiseXOR(F.call_function("shiftleft", bit, hashed.bitwiseAND(F.lit(63)).cast("int")))

    return F.aggregate(hashes, F.lit(0).cast("long"), flip)


def _differing(one: str, two: str) -> Column:
    """Words in which two lines differ at least. Long lines fill their sketches, so
    that the halves of their words are compared apart."""
    bits = F.col(f"{one}.parity").bitwiseXOR(F.col(f"{two}.parity"))
    half = F.col(f"{one}.half").bitwiseXOR(F.col(f"{two}.half"))
    return F.coalesce(F.bit_count(half) + F.bit_count(bits.bitwiseXOR(half)), F.bit_count(bits))


def distinct_lines(docs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The first occurrence of every line: ``id``, ``place`` and, for long lines, the
    number of distinct words ``n``, their sketches ``parity`` and ``half``, the least and
    the greatest word hash (``ends``) and the ``first`` words."""
    lower = F.lower("content")
    hashed = lines.select(F.struct("doc", "line").alias("place"), F.xxhash64(lower).alias("h1"), F.hash(lower).alias("h2"),
                          F.when(F.col("long"), F.array_distinct(F.transform(_words(F.col("content")), lambda w: F.xxhash64(w)))).alias("hashes"))
    hashes = F.col("hashes")
    details = hashed.select("h1", "h2", F.struct(
        "place", F.size(hashes).alias("n"), _parity(hashes).alias("parity"),
        F.when(F.size(hashes) > CROWDED, _parity(hashes, only_half=True)).alias("half"),
        F.when(hashes.isNotNull(), F.array(F.array_min(hashes), F.array_max(hashes))).alias("ends"),
        _first_words(hashes, word_rarities(docs), similarity).alias("first")).alias("seen"))
    return stored(details.groupBy("h1", "h2").agg(F.min("seen").alias("seen"))
                  .select(F.monotonically_increasing_id().alias("id"), "seen.*"), "distinct-lines")


def _alike(similarity: float) -> tuple[Column, Column]:
    """Whether lengths and sketches of lines ``one`` and ``two`` allow the similarity,
    and the number of words that they must share."""
    n1, n2 = F.col("one.n"), F.col("two.n")
    needed = (n1 + n2) * (similarity / (1 + similarity)) - 1e-9
    return (n1 >= n2 * similarity - 1e-9) & (n2 >= n1 * similarity - 1e-9) & (_differing("one", "two") <= n1 + n2 - 2 * needed), needed


def _pairs_with_heads(distinct: DataFrame, similarity: float) -> DataFrame:
    """``(a, b)``: lines with the same least or greatest word hash as a few early
    lines of their group. Similar lines mostly agree in one of the two."""
    members = distinct.select("id", "place", "n", "parity", "half", F.explode("ends").alias("end"))
    heads = (members.groupBy("end", F.pmod(F.xxhash64("id"), F.lit(HEADS)).alias("part"))
             .agg(F.min(F.struct("place", "id", "n", "parity", "half")).alias("head")).select("end", "head.*"))
    possible, _ = _alike(similarity)
    return (heads.alias("one").join(members.alias("two"), F.col("one.end") == F.col("two.end"))
            .where(possible & (F.col("one.place") < F.col("two.place")))
            .select(F.col("one.id").alias("a"), F.col("two.id").alias("b")).distinct())


def _pairs_by_first_words(distinct: DataFrame, settled: DataFrame, similarity: float) -> DataFrame:
    """``(a, b)``: lines that share a first word and may be similar, unless it is
    settled that both go."""
    # both sides of the join list the same rows, so Spark shuffles them once
    listed = (distinct.join(settled.withColumn("settled", F.lit(True)), "id", "left")
              .select("id", "n", "parity", "half", F.col("settled").isNull().alias("open"), F.posexplode("first").alias("at", "word")))
    possible, needed = _alike(similarity)
    shared = F.least(F.col("one.n") - F.col("one.at"), F.col("two.n") - F.col("two.at"))
    return (listed.alias("one").join(listed.alias("two"), F.col("one.word") == F.col("two.word"))
            .where((F.col("one.id") < F.col("two.id")) & (F.col("one.open") | F.col("two.open")) & possible & (shared >= needed))
            .select(F.col("one.id").alias("a"), F.col("two.id").alias("b")).distinct())


def _later_of_similar(pairs: DataFrame, distinct: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Ids of the later lines of those ``pairs`` that are similar word by word."""
    pairs = stored(pairs, "line-pairs")
    involved = stored(distinct.select("id", "place").join(
        pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id"), "paired-lines")
    spot = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS)).cast("int")
    marks = involved.groupBy((spot(F.col("place")) / 8).cast("int").alias("at")).agg(
        F.bit_or(_bit(spot(F.col("place")))).alias("n"))
    table = F.lit(_lookup(marks, FILTER_BITS // 8, int))
    here = F.struct("doc", "line")
    byte = F.conv(F.hex(F.substring(table, (spot(here) / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    words = stored(lines.where(byte.bitwiseAND(_bit(spot(here))) != 0)
                   .select(here.alias("place"), F.array_distinct(_words(F.col("content"))).alias("words"))
                   .join(involved, "place"), "line-words")
    both = F.size(F.array_intersect("one.words", "two.words"))
    found = (pairs.join(words.alias("one"), F.col("a") == F.col("one.id")).join(words.alias("two"), F.col("b") == F.col("two.id"))
             .where(both >= (F.size("one.words") + F.size("two.words") - both) * similarity - 1e-9)
             .select(F.when(F.col("one.place") < F.col("two.place"), F.col("b")).otherwise(F.col("a")).alias("id")).distinct())
    return stored(found, "similar-lines")


def lasting_lines(docs: DataFrame, similarity: float = 0.8, least_words: int = 5, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``(doc, mark, lasting)``: per document, the numbers of the lines that repeat no
    earlier one. Blank lines aren't listed, nor documents without any such line.
    ``mark`` tells apart different texts of one document id.

    A line repeats an earlier one (by document id, then position) if both are equal
    but for case, or if both have at least ``least_words`` words and share at least
    ``similarity`` of their distinct words.
    """
    docs = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).dropna()
    lines = _lines(docs, least_words)
    every = distinct_lines(docs, lines, similarity)
    long = every.where(F.col("n") > 0)
    settled = _later_of_similar(_pairs_with_heads(long, similarity), long, lines, similarity)
    similar = _later_of_similar(_pairs_by_first_words(long, settled, similarity), long, lines, similarity)
    return (every.select("id", "place").join(settled.union(similar), "id", "left_anti")
            .groupBy(F.col("place.doc").alias("doc"), F.shiftright("place.line", 32).alias("mark"))
            .agg(F.collect_list(F.col("place.line").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")).alias("lasting")))


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.8, least_words: int = 5, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``docs`` with their blank lines and those that ``lasting_lines`` names, and
    without the documents of which nothing but blank lines is then left.

    Rows whose text is blank or null or whose id is null stay. Rows that repeat an
    id and a text are treated alike.
    """
    lasting = lasting_lines(docs, similarity, least_words, doc_id, text)
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text))
    rows = (docs.select(others.alias("_row"), F.split(text, "\n").alias("_lines"), F.col(doc_id).alias("doc"), _mark(F.col(text)).alias("mark"))
            .join(lasting, ["doc", "mark"], "left"))
    every = F.sequence(F.lit(0), F.size("_lines") - 1)
    filled = F.filter(every, lambda i: F.get("_lines", i).rlike(NOT_BLANK))
    left = F.array_except(every, F.array_except(filled, "lasting"))
    kept = F.when(F.col("lasting").isNull(), F.array_join("_lines", "\n")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n"))
    columns = [kept.alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns]
    emptied = F.col("doc").isNotNull() & F.col("lasting").isNull() & F.exists("_lines", lambda line: line.rlike(NOT_BLANK))
    return rows.where(~F.coalesce(emptied, F.lit(False))).select(*columns)
