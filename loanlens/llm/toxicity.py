"""Toxicity scoring that sees through obfuscated spelling.

Writers hide insults with look-alike characters (``1d10t``), spaces and dots
between letters (``i d i o t``) or repeated letters (``idiooot``). A noisy-channel
decoder restores them: every odd character opens alternatives in a lattice, and
Viterbi search finds the reading that a character language model of the whole
collection finds most likely. The restored words, and the original ones, are then
looked up in a short rule list learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.memo import Memo, kept
from loanlens.llm.ngrams import letter_trigrams
from loanlens.llm.tables import stored

#: Letters that a look-alike character may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
#: Log-cost of reading a look-alike as a letter, or of dropping a separator.
CHANNEL_COST = 1.0
#: Characters decoded at once, and readings kept per position.
LONGEST_SEGMENT, BEAM = 64, 32

WORDS = re.compile(r"[^\W\d_]+")
SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
REPEATED = re.compile(r"([^\W\d_])\1\1+")
ODD = re.compile(r"[0-9@$!|+(€._*\-]")
LETTER = re.compile(r"[^\W\d_]")


@dataclass
class CharacterModel:
    """Log-probabilities of a character after two others, from hashed counts."""

    grams: np.ndarray
    contexts: np.ndarray

    def log_prob(self, first: str, second: str, third: str) -> float:
        """Log-probability of ``third`` after the other two."""
        context = ord(first) * 961 + ord(second)
        return self.grams[(context * 31 + ord(third)) % len(self.grams)] - self.contexts[context % len(self.contexts)]


def fit_characters(docs: DataFrame, text: str = "text", buckets: int = 1 << 18) -> CharacterModel:
    """Count the letter trigrams of all texts; the table's size is fixed."""
    def count(batches):
        kept("toxicity", dict)  # lets go of what earlier stages keep
        total = np.zeros((2, buckets), dtype=np.int64)
        for batch in batches:
            for grams, contexts in letter_trigrams(batch["text"].to_pylist()):
                total[0] += np.bincount(grams % buckets, minlength=buckets)
                total[1] += np.bincount(contexts % buckets, minlength=buckets)
        for kind in (0, 1):
            used = np.flatnonzero(total[kind])
            yield pa.RecordBatch.from_pydict({"kind": np.full(len(used), kind, "int32"), "bucket": used.astype("int32"), "n": total[kind][used]})

    counts = (docs.select(F.col(text).alias("text")).dropna().mapInArrow(count, "kind int, bucket int, n long")
              .groupBy("kind", "bucket").agg(F.sum("n").alias("n")).toArrow())
    table = np.zeros((2, buckets))
    table[counts["kind"].to_numpy(), counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return CharacterModel(np.log(table[0] + 0.1), np.log(table[1] + 10))


def decode(segment: str, model: CharacterModel) -> str:
    """The likeliest reading of an obfuscated segment (lower case)."""
    beams = {"  ": (0.0, "")}
    at = 0
    while at < len(segment):
        ch, run = segment[at], 1
        if ch.isalpha():
            while at + run < len(segment) and segment[at + run] == ch:
                run += 1
            options = [(ch * run, 0.0)] if run < 3 else [(ch, 0.0), (ch * 2, 0.0)]
        elif ch in LOOK_ALIKES:
            options = [(" ", 0.0)] + [(x, CHANNEL_COST) for x in LOOK_ALIKES[ch]]
        else:
            options = [(" ", 0.0), ("", CHANNEL_COST)]
        following: dict[str, tuple[float, str]] = {}
        for state, (score, read) in beams.items():
            for letters, cost in options:
                total, last = score - cost, state
                for x in letters:
                    if x != " " or last[1] != " ":
                        total += model.log_prob(last[0], last[1], x)
                        last = last[1] + x
                if last not in following or total > following[last][0]:
                    following[last] = (total, read + letters)
        beams = dict(sorted(following.items(), key=lambda x: -x[1][0])[:BEAM])
        at += run
    return max(((score + (model.log_prob(s[0], s[1], " ") if s[1] != " " else 0), read) for s, (score, read) in beams.items()))[1]


def restored(token: str, model: CharacterModel) -> str:
    """A token's likeliest plain spelling; plain tokens come back unchanged."""
    inner = token.lstrip(".,;:?\"'*_-(").rstrip(".,;:!?\"'*_-)")
    if not (LETTER.search(inner) and (ODD.search(inner) or REPEATED.search(inner) or " " in inner)):
        return token
    return " ".join(decode(token[i:i + LONGEST_SEGMENT], model) for i in range(0, len(token), LONGEST_SEGMENT))


def word_features(text: str) -> set[str]:
    """Each word and the stem it begins with (its first four letters)."""
    words = WORDS.findall(text)
    return {w + "$" for w in words} | {w[:4] for w in words if len(w) >= 4}


def token_features(token: str, model: CharacterModel) -> str:
    """Features of a token and of its plain spelling, with spaces between them."""
    return " ".join(word_features(token) | word_features(restored(token, model)))


def _tokens(text: str) -> set[str]:
    """Distinct tokens of a whole text, and its runs of single characters."""
    text = text.lower()
    return {*text.split(), *SPACED.findall(text)}


@dataclass
class ToxicityModel:
    """Share of toxic documents among those holding a feature, and among the rest."""

    characters: CharacterModel
    rules: dict[str, float]
    rest: float


def _gain(toxic: np.ndarray, clean: np.ndarray, base: float) -> np.ndarray:
    """Log-likelihood gained by giving documents with a feature their own share."""
    share = toxic / np.maximum(toxic + clean, 1e-9)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (np.where(toxic > 0, toxic * np.log(share / base), 0)
                + np.where(clean > 0, clean * np.log((1 - share) / (1 - base)), 0))
    return np.where(share > base, gain, 0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, labelled: int = 40_000,
                 features: int = 4_000, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn the rule list from at most ``labelled`` documents, chosen by a hash
    of their ids among those that ``learn_from`` (a condition on ``doc_id``)
    admits. The character model is counted over all documents.

    The ``features`` with the strongest association are candidates. Rules are
    taken one by one; toxic documents that a rule explains count less for the
    next one, so words that merely keep an insult company drop out.
    """
    characters = fit_characters(docs, text)
    chosen = (labels.select(F.col(doc_id).alias("doc_id"), F.col(toxic).cast("int").alias("toxic")).dropna().where(learn_from)
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).dropna().join(F.broadcast(chosen), "doc_id")

    def extract(batches):
        kept("toxicity", dict)
        memo = Memo(lambda t: token_features(t, characters))
        for batch in batches:
            found = [list(set(" ".join(map(memo.__getitem__, _tokens(t))).split(" ")) - {""}) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.string()))], ["toxic", "features"])

    sample = stored(rows.select("toxic", "text").mapInArrow(extract, "toxic int, features array<string>")
                    .withColumn("row", F.monotonically_increasing_id()), "toxicity-sample")
    totals = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    base = totals[1] / totals[0] if totals[0] else 0.0
    if not 0 < base < 1:
        return ToxicityModel(characters, {}, base)
    n, t = F.col("n").cast("double"), F.col("t").cast("double")
    share = t / n
    strength = t * F.log(share / base) + F.when(n > t, (n - t) * F.log((1 - share) / (1 - base))).otherwise(0)
    postings = sample.select("row", "toxic", F.explode("features").alias("feature"))
    candidates = (postings.groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("t"))
                  .where((t > 0) & (share > 2 * base)).orderBy(F.desc(strength), "feature").limit(features))
    lists = (postings.join(F.broadcast(candidates), "feature")
             .groupBy("feature").agg(F.collect_list("row").alias("rows")).orderBy("feature").toArrow())
    labels_of = sample.select("row", "toxic").toArrow()
    return ToxicityModel(characters, *_choose_rules(lists, labels_of, base))


def _choose_rules(lists: pa.Table, rows: pa.Table, base: float) -> tuple[dict[str, float], float]:
    ids = rows["row"].to_numpy()
    order = np.argsort(ids)
    toxic = rows["toxic"].to_numpy()[order].astype(float)
    where = [np.searchsorted(ids[order], x.values.to_numpy()) for x in lists["rows"]]
    names = lists["feature"].to_pylist()
    clean = np.array([(1 - toxic[w]).sum() for w in where])
    share = np.array([(toxic[w].sum() + base) / (len(w) + 1) for w in where])
    weight, rules, matched = toxic.copy(), {}, np.zeros(len(toxic), dtype=bool)
    open_, least = share >= 0.35, math.log(max(2, len(names))) + 2
    while open_.any():
        gain = np.where(open_, _gain(np.array([weight[w].sum() for w in where]), clean, base), 0)
        if gain[best := int(gain.argmax())] < least:
            break
        open_[best] = False
        rules[names[best]] = float(share[best])
        weight[where[best]] *= 0.3
        matched[where[best]] = True
    rest = float((toxic[~matched].sum() + base) / ((~matched).sum() + 1))
    return rules, rest


def toxicity_scores(docs: DataFrame, model: ToxicityModel, keep: dict[str, Column], text: str = "text") -> DataFrame:
    """Return the columns ``keep`` of every row with ``toxicity``, from 0 to 1.

    The score is the toxic share of the strongest rule that the whole text
    meets. Texts that meet none, empty and null ones included, get the share
    found among such documents.
    """
    names = [*keep, "toxicity"]

    def score(batches):
        kept("toxicity", dict)
        rules = model.rules
        memo = Memo(lambda t: max([rules[f] for f in word_features(t) | word_features(restored(t, model.characters))
                                        if f in rules], default=model.rest))
        for batch in batches:
            scores = [max(map(memo.__getitem__, _tokens(t)), default=model.rest) if t else model.rest
                      for t in batch["_text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], names)

    rows = docs.select(*(c.alias(n) for n, c in keep.items()), F.col(text).alias("_text"))
    return rows.mapInArrow(score, rows.drop("_text").schema.add("toxicity", "double"))


def reject_toxic(docs: DataFrame, model: ToxicityModel, reject_from: float = 0.3, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose toxicity is ``reject_from`` or more."""
    scored = toxicity_scores(docs, model, {"_row": F.struct("*")}, text)
    return scored.where(F.col("toxicity") < reject_from).select("_row.*")
