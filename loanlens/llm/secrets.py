"""Find credentials in documents, linking parts that only matter together.

Some strings are suspicious by themselves: assignments to names such as
``password``, cloud access ids, long hexadecimal strings. Others are weak
evidence alone: a random-looking string, an account name, an address. A
credential often comes in such parts, close to each other, so weak ones are
reported when complementary parts lie within a scope of each other: a secret
next to an identifier or an endpoint.

Everything runs on DataFrame functions. Texts are scanned once; parts then meet
in an interval join keyed by text and position, so a text's parts are compared
only with their neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanlens.llm.tables import stored

ASSIGN = r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
RANDOM = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
ACCOUNT = r"""(?i:(?:client|account|user|key|app)[_-]?(?:id|name)["']?\x20*[:=]\x20*["']?)[A-Za-z0-9._@-]{4,}"""
ENDPOINT = r"""https?://[^\s"'<>]{4,}"""

#: Kinds in the order that breaks ties, with the role each plays and whether it counts alone.
KINDS = (("assign", ASSIGN, "secret", True), ("access", ACCESS, "identifier", True), ("hex", HEX, "secret", True),
         ("random", RANDOM, "secret", False), ("account", ACCOUNT, "identifier", False),
         ("endpoint", ENDPOINT, "endpoint", False))
PARTS = "array<struct<start:int,kind:int,end:int>>"
#: Array elements summed at once.
CHUNK = 256


def running_totals(values: Column) -> Column:
    """Sums of an array's first 1, 2, ... elements. Long arrays are summed in
    chunks, so the work stays close to linear."""
    def extend(sums: Column, x: Column) -> Column:
        return F.concat(sums, F.array(F.element_at(sums, -1) + x))

    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / CHUNK).cast("int")),
                         lambda i: F.slice(values, i * CHUNK + 1, CHUNK))
    totals = F.transform(chunks, lambda c: F.aggregate(c, F.lit(0), lambda s, x: s + x))
    before = F.aggregate(totals, F.array(F.lit(0)), extend)
    return F.flatten(F.transform(chunks, lambda c, i: F.slice(
        F.aggregate(c, F.array(F.get(before, i)), extend), 2, CHUNK)))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: array of ``(start, end, match)`` in code points, end exclusive."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    steps = F.transform(found, lambda m, i: F.length(F.get(gaps, i)) + F.when(i > 0, F.length(F.get(found, i - 1))).otherwise(0))
    return F.zip_with(running_totals(steps), found, lambda s, m: F.struct(
        s.alias("start"), (s + F.length(m)).alias("end"), m.alias("match")))


def _counts(kind: str, match: Column) -> Column:
    """Whether a match is long or irregular enough for its kind."""
    if kind == "assign":
        return F.length(F.regexp_extract(match, ASSIGN, 1)) >= 6
    if kind == "random":
        return match.rlike("[0-9]") & match.rlike("[a-z]") & match.rlike("[A-Z]")
    return F.lit(True)


def _parts_of_kind(text: Column, number: int) -> Column:
    kind, pattern, _, _ = KINDS[number]
    spans = F.filter(matches(text, pattern), lambda x: _counts(kind, x["match"]))
    spans = F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(number).alias("kind"), x["end"].alias("end")))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(PARTS))


def _parts(text: Column) -> Column:
    """All parts of a text: array of ``(start, kind, end)``, kind as a number in KINDS."""
    return F.concat(*(_parts_of_kind(text, number) for number in range(len(KINDS))))


def _linked(found: DataFrame, scope: int) -> DataFrame:
    """``(_text, linked)``: per text, its weak parts with a complement at most
    ``scope`` code points away."""
    roles = F.array(*(F.lit(role) for _, _, role, _ in KINDS))
    strong = sum(alone for *_, alone in KINDS)
    parts = (found.where(F.exists("parts", lambda p: p["kind"] >= strong))
             .select("_text", F.explode("parts").alias("part")).distinct())
    # a weak part inside an assignment is that assignment
    so_far = Window.partitionBy("_text").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.max(F.when(F.col("part.kind") == 0, F.col("part.end"))).over(so_far)
    parts = (parts.withColumn("covered", F.coalesce(covered, F.lit(0)))
             .where((F.col("part.kind") < strong) | (F.col("part.end") > F.col("covered"))))
    start, end, role = F.col("part.start"), F.col("part.end"), F.get(roles, F.col("part.kind"))
    cells = lambda a, b: F.explode(F.sequence(F.floor(a / scope), F.floor(b / scope))).alias("cell")
    secrets = parts.where(role == "secret").select("_text", F.col("part").alias("secret"), cells(start, end))
    others = parts.where(role != "secret").select("_text", F.col("part").alias("other"), cells(start - scope, end + scope))
    near = ((F.col("other.start") <= F.col("secret.end") + scope) & (F.col("secret.start") <= F.col("other.end") + scope))
    pairs = secrets.join(others, ["_text", "cell"]).where(near)
    return (pairs.select("_text", F.explode(F.array("secret", "other")).alias("part")).where(F.col("part.kind") >= strong)
            .groupBy("_text").agg(F.collect_set("part").alias("linked")))


def find_secrets(docs: DataFrame, scope: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id`` and ``spans`` of every row: array of ``(start, kind, end)``.

    Spans are sorted by start and then kind; positions are code points, end
    exclusive. Rows without findings, texts that are empty or null, have an
    empty array. Equal texts have equal spans.
    """
    whole = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = stored(rows.select("doc_id", F.md5(whole).alias("_text"), _parts(whole).alias("parts")), "secret-parts")
    strong = sum(alone for *_, alone in KINDS)
    alone = F.filter("parts", lambda p: p["kind"] < strong)
    names = F.array(*(F.lit(kind) for kind, *_ in KINDS))
    every = F.concat(alone, F.coalesce("linked", F.array().cast(PARTS)))
    return (found.join(_linked(found, scope), "_text", "left")
            .select("doc_id", F.transform(F.array_sort(every), lambda p: F.struct(
                p["start"].alias("start"), F.get(names, p["kind"]).alias("kind"), p["end"].alias("end"))).alias("spans")))
