"""Readers and helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.session import run_folder
from loanlens.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the collection's tables (documents, embeddings, labels, ...)."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    Later steps then start from files that survive lost executors, and the
    planner knows the table's real size when it picks a join.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column) -> Column:
    """Document's fold, 0 to 3, from the checksum of its id; null without an id."""
    return F.crc32(doc_id.cast("string")) % 4


#: The fold kept out of training, for measuring quality.
HELD_OUT_FOLD = 2


def held_out(doc_id: Column) -> Column:
    """Whether a document is never learned from. A row without an id can't be
    assigned to a fold, so it is held out as well."""
    return F.coalesce(fold(doc_id) == HELD_OUT_FOLD, F.lit(True))
