"""Runnable jobs ``(spark, tables_dir) -> DataFrame`` over whole tables.

Each applies one operator with production parameters and returns its result in
a compact form: ids, scores and digests instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import (bpe, divergence, language, line_dedup, minhash, mixing, multi_index, ngram_join, pivot_search, secrets,
                          token_files, toxicity)
from loanlens.llm.tables import held_out, read

TOXIC_FROM = 0.3


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest vectors of every hundredth one, through an inverted multi-index."""
    return multi_index.nearest_neighbours(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out fold."""
    docs = read(spark, tables_dir, "documents")
    model = language.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return language.predict_languages(docs, model, {"doc_id": F.col("doc_id"), "held_out": held_out(F.col("doc_id"))})


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents replicated so that sources come closer to equal shares, in random order."""
    docs = read(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, mixing.source_rates(docs))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials of every document: how many of each kind, and all their spans."""
    found = secrets.find_secrets(read(spark, tables_dir, "documents"))
    alone = [kind for kind, _, _, counts_alone in secrets.KINDS if counts_alone]
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(number(kind).alias(f"n_{kind}") for kind in alone),
                        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(alone))), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids and read each one back through the key index."""
    docs = read(spark, tables_dir, "documents")
    files = token_files.write_token_files(docs, tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_documents(files, docs.select("doc_id"), checksums=True).withColumnRenamed("key", "doc_id")


def largest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five largest inner products of every fiftieth vector, exactly."""
    return pivot_search.top_inner_products(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return minhash.near_duplicates(read(spark, tables_dir, "documents"), words=4)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier line already holds."""
    return line_dedup.remove_repeated_lines(read(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-pair encode every document and decode it again; digests of both."""
    return bpe.encode_and_decode(read(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"),
                                 {"doc_id": F.col("doc_id")}, digests=True)


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """Model learned from labelled documents outside the held-out fold."""
    return toxicity.fit_toxicity(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"), ~held_out(F.col("doc_id")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, whatever its spelling hides."""
    scores = toxicity.toxicity_scores(read(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir),
                                      {"doc_id": F.col("doc_id"), "held_out": held_out(F.col("doc_id"))})
    return scores.withColumnRenamed("toxicity", "score").withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and which terms set each one apart."""
    return divergence.source_divergence(read(spark, tables_dir, "documents"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word n-grams."""
    return ngram_join.linked_documents(read(spark, tables_dir, "documents"), words=4, percent=85)
