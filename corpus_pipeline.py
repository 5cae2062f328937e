"""Prepare a collection of documents for training a language model.

The stages reject toxic documents, remove repeated lines, keep one document of
each group of near-duplicates, mix the sources towards even shares, and encode
the mixture. Every stage is written as Parquet and read again by the next one,
so lost executors or a restarted job never reach further back than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import bpe, jobs, line_dedup, minhash, mixing, toxicity
from loanlens.llm.tables import held_out, read, stored


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the labelled ones show to be toxic."""
    model = toxicity.fit_toxicity(docs, read(spark, sf_dir, "labels"), ~held_out(F.col("doc_id")))
    return toxicity.reject_toxic(docs, model, jobs.TOXIC_FROM)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document or line already holds."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most five-word shingles."""
    return minhash.without_near_duplicates(docs, words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replicate documents so that sources come closer to equal shares."""
    return mixing.mix_sources(docs, mixing.source_rates(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return bpe.encode_and_decode(docs, jobs.tokenizer("byte_bpe_50k.json"), {"doc_id": F.col("doc_id"), "source": F.col("source")})


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("source mixing", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
