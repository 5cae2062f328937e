"""One keyword index on storage, kept up to date in place.

The postings of each refresh are a part that never changes. A version of the index names
the documents that count, each with its part, and holds the document frequency of every
term. A refresh writes the part of the files that landed, merges the frequencies, and
writes the version's entry in ``refreshes`` last. That entry is the switch: until it is
there, readers get the version before, whatever a failed refresh has left behind.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.search import INDEX_COLUMNS, postings
from loanlens.sources.sinks import read_or_empty, snapshot

PART = "doc_filename string, term string, doc_length long, doc_title string, doc_category string, tf long, version int"
DOCUMENTS, FREQUENCIES = "doc_filename string, part int, doc_length long, terms long", "term string, df long"
REFRESHES = ("landed_upto timestamp_ntz, refresh_day date, landed_files long, failed_files long, documents long, "
             "terms long, postings long, avg_doc_length double, version int")
STATE = ["documents", "terms", "postings", "avg_doc_length"]


class IndexStore:
    """The index under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _path(self, table: str, version: int | None = None) -> str:
        path = os.path.join(self.folder, table)
        return path if version is None else f"{path}/version={version}"

    def refreshes(self) -> DataFrame:
        """One row per completed refresh, with what the index held after it."""
        return read_or_empty(self.spark, self._path("refreshes"), REFRESHES)

    def version(self) -> int:
        return self.refreshes().agg(F.max("version")).first()[0] or 0

    def _state(self, version: int) -> tuple[DataFrame, DataFrame]:
        return (read_or_empty(self.spark, self._path("documents", version), DOCUMENTS),
                read_or_empty(self.spark, self._path("frequencies", version), FREQUENCIES))

    def _postings(self, documents: DataFrame) -> DataFrame:
        """Postings of the given documents, each from the part that counts."""
        parts = read_or_empty(self.spark, self._path("parts"), PART).withColumnRenamed("version", "part")
        return parts.join(documents.select("doc_filename", "part"), ["doc_filename", "part"], "left_semi")

    def read(self) -> DataFrame:
        """The current index, equal to one built from all its documents."""
        documents, frequencies = self._state(self.version())
        return self._postings(documents).join(frequencies, "term").select(*INDEX_COLUMNS)

    def refresh(self, landed: DataFrame, landed_upto, refresh_day) -> None:
        """Take in classified documents that landed since the last refresh.

        A document that landed before is replaced, and one with an ``error`` leaves the
        index. Only the landed texts are indexed.
        """
        old = self.version()
        version = old + 1
        documents, frequencies = self._state(old)
        part = snapshot(postings(landed.where(F.col("error").isNull())), self._path("parts", version))
        names = landed.select("doc_filename").distinct()
        added = part.groupBy("doc_filename").agg(F.max("doc_length").alias("doc_length"), F.count("*").alias("terms"))
        now = snapshot(documents.join(names, "doc_filename", "left_anti").unionByName(added.withColumn("part", F.lit(version))),
                       self._path("documents", version))
        replaced = self._postings(documents.join(names, "doc_filename", "left_semi"))
        changes = part.select("term", F.lit(1).alias("df")).unionByName(replaced.select("term", F.lit(-1).alias("df")))
        merged = frequencies.unionByName(changes.groupBy("term").agg(F.sum("df").alias("df"))).groupBy("term").agg(F.sum("df").alias("df"))
        terms = snapshot(merged.where("df > 0"), self._path("frequencies", version)).count()
        counts = landed.agg(F.count("*").alias("landed_files"), F.count("error").alias("failed_files")).first()
        entry = now.agg(F.count("*").alias("documents"), F.coalesce(F.sum("terms"), F.lit(0)).alias("postings"),
                        F.avg(F.col("doc_length").cast("double")).alias("avg_doc_length")).select(
            F.lit(landed_upto).alias("landed_upto"), F.lit(refresh_day).alias("refresh_day"),
            F.lit(counts["landed_files"]).cast("long").alias("landed_files"), F.lit(counts["failed_files"]).cast("long").alias("failed_files"),
            "documents", F.lit(terms).cast("long").alias("terms"), "postings", "avg_doc_length")
        snapshot(entry.coalesce(1), self._path("refreshes", version))

    def by_day(self) -> DataFrame:
        """What each day's refreshes took in, and the index after the last of them."""
        latest = F.max_by(F.struct(*STATE), "version").alias("after")
        return (self.refreshes().groupBy("refresh_day")
                .agg(F.sum("landed_files").alias("landed_files"), F.sum("failed_files").alias("failed_files"), latest)
                .select("refresh_day", "landed_files", "failed_files", *(f"after.{c}" for c in STATE)))
