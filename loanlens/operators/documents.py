"""Policy documents: extract text, label by filename, split into passages.

Extraction runs on the executors. The default decoder is UTF-8, checked and
decoded by built-in expressions. A caller can pass any bytes-to-text function
(for example a PDF text extractor); it then runs in a vectorised Python UDF
over Arrow batches, and a file it fails on gets an error message instead of
stopping the job.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.text import words

INVALID_UTF8 = "content is not valid UTF-8"

# Filename patterns, in rule order, with the title and category they set. In
# the patterns '_' stands for any one character; the last matching rule wins.
CLASSIFICATION_RULES = (
    ("credit_score", "Credit Score Requirements Policy", "Credit Score Rules"),
    ("loan_to_value", "Loan-to-Value Ratio Policy", "LTV Limits"),
    ("debt_to_income", "Debt-to-Income Ratio Policy", "DTI Thresholds"),
    ("employment_type", "Employment Type Requirements Policy", "Employment Type Requirements"),
    ("loan_purpose", "Loan Purpose Restrictions Policy", "Loan Purpose Restrictions"),
)

PASSAGE_SIZE = 200
PASSAGE_OVERLAP = 40

_DECODED = T.StructType([T.StructField("text", T.StringType()), T.StructField("error", T.StringType())])


def _python_decoder(decoder: Callable[[bytes], str]):
    @F.pandas_udf(_DECODED)
    def decode(content: pd.Series) -> pd.DataFrame:
        texts, errors = [], []
        for raw in content:
            try:
                texts.append(decoder(bytes(raw)))
                errors.append(None)
            except Exception as exc:
                texts.append(None)
                errors.append(f"{type(exc).__name__}: {exc}")
        return pd.DataFrame({"text": texts, "error": errors})
    return decode


def extract_documents(listed: DataFrame,
                      decoder: Callable[[bytes], str] | None = None) -> DataFrame:
    """Listed files ``(relative_path, ..., content)`` to ``(doc_filename, doc_content, error)``.

    With the default decoder, valid UTF-8 becomes the text unchanged (an
    empty file gives '') and anything else a NULL text with an error.
    """
    if decoder is None:
        raw = F.col("content").cast("string")
        valid = F.is_valid_utf8(raw)
        return listed.select(
            F.col("relative_path").alias("doc_filename"),
            F.when(valid, raw).alias("doc_content"),
            F.when(~valid, F.lit(INVALID_UTF8)).alias("error"))
    decoded = listed.select(F.col("relative_path").alias("doc_filename"),
                            _python_decoder(decoder)(F.col("content")).alias("d"))
    return decoded.select("doc_filename", F.col("d.text").alias("doc_content"),
                          F.col("d.error").alias("error"))


def classify_documents(docs: DataFrame, rules=CLASSIFICATION_RULES) -> DataFrame:
    """Add ``doc_title`` and ``doc_category`` from filename patterns; the last
    matching rule wins and no match leaves both NULL."""
    title, category = None, None
    for pattern, t, c in reversed(rules):
        cond = F.col("doc_filename").like(f"%{pattern}%")
        title = F.when(cond, F.lit(t)) if title is None else title.when(cond, F.lit(t))
        category = F.when(cond, F.lit(c)) if category is None else category.when(cond, F.lit(c))
    return docs.withColumn("doc_title", title).withColumn("doc_category", category)


def chunk_documents(docs: DataFrame, size: int = PASSAGE_SIZE,
                    overlap: int = PASSAGE_OVERLAP) -> DataFrame:
    """Overlapping passages of ``size`` words, each starting ``size - overlap``
    words after the previous one; a passage exists when it adds words beyond
    the previous one's overlap."""
    step = size - overlap
    w = F.size("_words")
    count = F.when(w == 0, F.lit(0)).otherwise(
        F.greatest(F.lit(1), F.ceil((w - F.lit(overlap)) / F.lit(step)).cast("int")))
    with_words = docs.select("doc_filename", "doc_title", "doc_category",
                             words(F.col("doc_content")).alias("_words")).filter(w > 0)
    passages = with_words.select(
        "doc_filename", "doc_title", "doc_category", "_words",
        F.explode(F.sequence(F.lit(0), count - 1)).alias("passage_no"))
    part = F.slice("_words", F.col("passage_no") * step + 1, size)
    return passages.select(
        "doc_filename", F.col("passage_no").cast("int"),
        F.array_join(part, " ").alias("passage_text"), F.size(part).cast("int").alias("n_words"),
        "doc_title", "doc_category")


# Reference queries in DuckDB SQL.

_ROOT = "/landing/policy_docs/"
EXTRACT_DOCUMENTS_SQL = f"""
SELECT substr(path, {len(_ROOT) + 1}) AS doc_filename, try(decode(content)) AS doc_content,
       CASE WHEN try(decode(content)) IS NULL THEN '{INVALID_UTF8}' END AS error
FROM policy_files WHERE starts_with(path, '{_ROOT}') AND ends_with(path, '.pdf')
"""

CLASSIFY_DOCUMENTS_SQL = f"""
WITH e AS ({EXTRACT_DOCUMENTS_SQL})
SELECT *, CASE {" ".join(f"WHEN doc_filename LIKE '%{p}%' THEN '{t}'" for p, t, _ in reversed(CLASSIFICATION_RULES))} END AS doc_title,
       CASE {" ".join(f"WHEN doc_filename LIKE '%{p}%' THEN '{c}'" for p, _, c in reversed(CLASSIFICATION_RULES))} END AS doc_category
FROM e
"""

INGEST_POLICY_DOCUMENTS_SQL = f"""
SELECT doc_filename, doc_content, doc_title, doc_category FROM ({CLASSIFY_DOCUMENTS_SQL}) c
WHERE error IS NULL
"""
