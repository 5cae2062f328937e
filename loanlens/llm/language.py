"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.ngrams import has_letter, hashed_ngrams, summed_weights

#: Prediction for texts that hold nothing to judge.
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Log-probabilities of n-gram buckets per language, and of the languages."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray
    orders: tuple[int, ...]


def fit_languages(docs: DataFrame, text: str = "text", language: str = "lang", orders: tuple[int, ...] = (1, 2, 3),
                  buckets: int = 1 << 15) -> LanguageModel:
    """Count the n-grams of every labelled text per language.

    Rows without a text or a language teach nothing. The counts collected are
    bounded by the number of languages times ``buckets``, whatever the input.
    """
    def count(batches):
        seen: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for batch in batches:
            texts, languages = batch["text"].to_pylist(), batch["lang"].to_pylist()
            for name in set(languages):
                own = [t for t, x in zip(texts, languages) if x == name]
                documents[name] = documents.get(name, 0) + len(own)
                total = seen.setdefault(name, np.zeros(buckets + 1, dtype=np.int64))
                for _, _, bucket in hashed_ngrams(own, orders, buckets):
                    total += np.bincount(bucket, minlength=buckets + 1)
        for name, total in seen.items():
            total[buckets] = documents[name]  # the extra bucket carries the number of texts
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(used), "bucket": used.astype("int32"), "n": total[used]})

    known = docs.select(F.col(text).alias("text"), F.col(language).alias("lang")).dropna()
    counts = (known.mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(counts["lang"].to_pylist()))
    table = np.zeros((len(names), buckets + 1))
    number = {name: i for i, name in enumerate(names)}
    table[[number[x] for x in counts["lang"].to_pylist()], counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    grams = table[:, :buckets] + 0.5
    return LanguageModel(names, np.log(grams / grams.sum(1, keepdims=True)),
                         np.log(table[:, buckets] / max(1, table[:, buckets].sum())), orders)


def predict_languages(docs: DataFrame, model: LanguageModel, keep: dict[str, Column], text: str = "text") -> DataFrame:
    """Return the columns ``keep`` of every row with ``lang_pred`` and ``score``.

    ``score`` is the posterior probability of the language chosen; equal ones go
    to the first name. Null texts and texts without a letter get ``und`` and 0,
    as does every text when the model has learned no language.
    """
    names = [*keep, "lang_pred", "score"]

    def predict(batches):
        for batch in batches:
            texts = batch["_text"].to_pylist()
            found, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            judged = [i for i, t in enumerate(texts) if model.languages and has_letter(t)]
            if judged:
                total, _ = summed_weights([texts[i] for i in judged], model.weights, model.orders)
                total += model.priors
                best = total.argmax(1)
                scores[judged] = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
                for i, b in zip(judged, best):
                    found[i] = model.languages[b]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found), pa.array(scores)],
                                             names)

    rows = docs.select(*(c.alias(n) for n, c in keep.items()), F.col(text).alias("_text"))
    return rows.mapInArrow(predict, rows.drop("_text").schema.add("lang_pred", "string").add("score", "double"))
