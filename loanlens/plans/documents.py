"""Runnable document and retrieval jobs over a folder of tables.

The policy files arrive as a landed table of ``(path, modification_time,
length, content)`` rows, the shape Spark's ``binaryFile`` source produces
(see ``loanlens.sources.files.scan_policy_files`` for reading a directory).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import documents as docs_op
from loanlens.operators import search as se
from loanlens.operators import search_quality as quality
from loanlens.operators import underwriting as uw
from loanlens.session import output_folder, run_folder
from loanlens.sources.files import DEFAULT_ROOT, list_policy_files as _list, scan_policy_files
from loanlens.sources.index_store import IndexStore
from loanlens.sources.sinks import append_rows, snapshot, write_snapshot
from loanlens.sources.tables import read_table, read_tables, stored_at

# Files modified at or after this time are the changes since the stored index.
DEFAULT_CUTOFF = "2026-03-01 00:00:00"


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "policy_files")


def list_policy_files(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Policy files under the document root named *.pdf, with their relative path."""
    return _list(_files(spark, tables_dir), root).select("relative_path", "length",
                                                         "modification_time")


def extract_documents(spark: SparkSession, tables_dir: str, decoder=None) -> DataFrame:
    """Listed policy files as text (UTF-8 by default), with an error for files that fail."""
    return docs_op.extract_documents(_list(_files(spark, tables_dir)), decoder)


def classify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted documents with a title and category from their filename."""
    return docs_op.classify_documents(extract_documents(spark, tables_dir))


def classified_files(files: DataFrame, decoder=None) -> DataFrame:
    """List, extract and label landed policy files."""
    return docs_op.classify_documents(docs_op.extract_documents(_list(files), decoder))


def ingest_documents(files: DataFrame, out: str, decoder=None) -> DataFrame:
    """List, extract and label files; overwrite the document snapshot under
    ``out`` and write failed files with their error to the quarantine."""
    classified = snapshot(classified_files(files, decoder), os.path.join(out, "classified"))
    write_snapshot(classified.filter(F.col("error").isNotNull()),
                   os.path.join(out, "quarantine"))
    good = classified.filter(F.col("error").isNull()).select(
        "doc_filename", "doc_content", "doc_title", "doc_category")
    return snapshot(good, os.path.join(out, "mortgage_documents"))


def ingest_policy_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the policy document snapshot, quarantining files that fail extraction."""
    return ingest_documents(_files(spark, tables_dir), run_folder(spark, "policy_documents"))


def _ingested(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = _files(spark, tables_dir)
    return classified_files(files).filter(F.col("error").isNull()).select(
        "doc_filename", "doc_content", "doc_title", "doc_category")


def chunk_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping 200-word passages of every ingested policy document."""
    return docs_op.chunk_documents(_ingested(spark, tables_dir))


def build_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword index (postings with tf, document length and df) of the policy documents."""
    return se.build_search_index(_ingested(spark, tables_dir))


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five policy documents per search request by BM25, honouring category filters."""
    docs = _ingested(spark, tables_dir)
    return se.search_documents(se.build_search_index(docs),
                               read_table(spark, tables_dir, "search_requests"),
                               stats=se.text_stats(docs))


def search_quality(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Share of the documents judged relevant that the search finds, per request.

    The share of judged requests with a hit is added to ``search_hit_rates`` under
    ``output_dir``.
    """
    found = snapshot(quality.search_quality(read_table(spark, tables_dir, "search_requests"), read_table(spark, tables_dir, "search_labels"),
                                            search_documents(spark, tables_dir)), os.path.join(run_folder(spark, "search_quality"), "requests"))
    share = F.avg(F.col("hit").cast("int")).alias("share_with_hit")
    append_rows(found.agg(F.localtimestamp().alias("measured_at"), F.count("*").alias("judged_requests"), share),
                os.path.join(output_folder(spark, "search_quality", output_dir), "search_hit_rates"))
    return found


def search_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five policy passages per search request by BM25, honouring category filters."""
    passages = docs_op.chunk_documents(_ingested(spark, tables_dir))
    return se.search_passages(passages, read_table(spark, tables_dir, "search_requests"))


def search_by_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five policy documents per request by cosine similarity of supplied embeddings."""
    vectors, queries = read_tables(spark, tables_dir, "doc_vectors", "search_requests")
    return se.search_by_vector(vectors, queries, classify_documents(spark, tables_dir))


def refresh_index(spark: SparkSession, files: DataFrame, stored_index: str, new_index: str,
                  since) -> DataFrame:
    """Refresh the index stored at ``stored_index`` with files modified at or
    after ``since``, write it to ``new_index`` and return it.

    Only changed files are read in full; the current listing reads just the
    path column to find deletions.
    """
    index = spark.read.parquet(stored_index)
    changed_files = files.filter(F.col("modification_time") >= F.lit(str(since)).cast("timestamp_ntz"))
    changed = classified_files(changed_files)
    current = (_list(files.select("path", "length", "modification_time",
                                  F.lit(None).cast("binary").alias("content")))
               .select(F.col("relative_path").alias("doc_filename")))
    refreshed = se.refresh_search_index(index, changed, current)
    return snapshot(refreshed, new_index)


def refresh_search_index(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Build the index as it stood at ``cutoff`` (files modified before it),
    store it, then refresh it with the files changed since and replace it."""
    files = _files(spark, tables_dir)
    out = run_folder(spark, "search_index")
    before = files.filter(F.col("modification_time") < F.lit(str(cutoff)).cast("timestamp_ntz"))
    old = classified_files(before).filter(F.col("error").isNull())
    write_snapshot(se.build_search_index(old), os.path.join(out, "v1"))
    return refresh_index(spark, files, os.path.join(out, "v1"), os.path.join(out, "v2"), cutoff)


def search_index_upkeep(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bring the one stored index up to date for each day on which files landed.

    Given an ``output_dir``, the next run takes in only what landed since. Returns the
    log: files taken in per day and the size of the index after it.
    """
    store = IndexStore(spark, os.path.join(output_folder(spark, "search_index_upkeep", output_dir), "search_index"))
    files, upto = _files(spark, tables_dir), store.refreshes().agg(F.max("landed_upto")).first()[0]
    if upto is not None:
        files = files.where(F.col("modification_time") > F.lit(upto))
    day = F.to_date("modification_time")
    days = _list(files.withColumn("content", F.lit(None).cast("binary"))).groupBy(day.alias("day")).agg(
        F.max("modification_time").alias("upto")).orderBy("day").collect()
    for landed in days:
        documents = snapshot(classified_files(files.where(day == F.lit(landed["day"]))),
                             os.path.join(run_folder(spark, "search_index_upkeep"), "landed"))
        store.refresh(documents, landed["upto"], landed["day"])
    return store.by_day()


def assess_with_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule violation with the best-matching policy document of its category."""
    apps, people, rules = read_tables(spark, tables_dir, "loan_applications",
                                      "applicant_profiles", "lending_rules")
    assessment = uw.evaluate_applications(apps, people, rules)
    docs = _ingested(spark, tables_dir)
    return se.assess_with_policy(assessment, se.build_search_index(docs), rules.select("doc_category"),
                                 stats=se.text_stats(docs))


def refresh_index_from_directory(spark: SparkSession, docs_root: str, stored_index: str,
                                 new_index: str, since: str, decoder=None) -> DataFrame:
    """Refresh a stored index from a directory of policy files.

    Only files modified after ``since`` (``YYYY-MM-DDTHH:mm:ss``) are opened;
    the current file names come from a listing that never reads contents
    (the binary file source reads content only when it is selected).
    """
    folder = stored_at(spark, docs_root)
    if folder is None:
        raise FileNotFoundError(docs_root)
    root = folder.getPath().toString().rstrip("/") + "/"  # as scanned files are named
    changed_files = scan_policy_files(spark, root, modified_after=since)
    changed = classified_files_under(changed_files, root, decoder)
    current = (scan_policy_files(spark, root).select("path")
               .select(F.substring(F.col("path"), len(root) + 1, 1 << 30).alias("doc_filename")))
    index = spark.read.parquet(stored_index)
    return snapshot(se.refresh_search_index(index, changed, current), new_index)


def classified_files_under(files: DataFrame, root: str, decoder=None) -> DataFrame:
    """List (under ``root``), extract and label scanned policy files."""
    return docs_op.classify_documents(docs_op.extract_documents(_list(files, root), decoder))
