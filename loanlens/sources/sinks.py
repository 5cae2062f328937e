"""Sinks: publish, snapshot, append and idempotent per-batch writes.

Parquet files cannot be updated in place, so every table the jobs maintain
is either a snapshot (overwritten whole), an append-only log, or a log of
per-batch folders keyed by a batch id. A replayed batch overwrites its own
folder, so replays never duplicate rows; readers take the latest row per key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.sources.tables import stored_at

#: File that marks a table of batches, also while none of them has rows. Readers skip it.
WRITTEN = "_written"


def publish(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Publish ``df`` under ``name``: as a view (a stored query, recomputed on
    every read) or, with ``path``, as a snapshot written there and read back.
    Returns what was published."""
    out = df if path is None else snapshot(df, path)
    out.createOrReplaceTempView(name)
    return out


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the snapshot at ``path`` and return the written table.

    Reading back cuts the lineage: later steps scan the files instead of
    recomputing the plan, and survive the loss of the executors that made it.
    """
    write_snapshot(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` to the table at ``path``."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_new_rows(df: DataFrame, path: str, key: str | list[str]) -> None:
    """Append the rows of ``df`` whose ``key`` the table at ``path`` doesn't hold yet,
    so that a job that runs again on the same input adds nothing."""
    known = read_or_empty(df.sparkSession, path, df.schema).select(key)
    append_rows(df.join(known, key, "left_anti").select(*df.columns), path)


def write_batch(df: DataFrame, path: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Write one batch's rows to ``path`` under ``batch_id=<id>``, idempotently.

    Dynamic partition overwrite replaces only the partitions this batch
    writes, so re-running the batch leaves the same files and never touches
    other batches.
    """
    parts = list(partition_by or []) + ["batch_id"]
    out = df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    if partition_by:
        # few files per partition value; adaptive execution splits a hot value
        out = out.hint("rebalance", *partition_by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts).parquet(path))
    mark = df.sparkSession._jvm.org.apache.hadoop.fs.Path(f"{path}/{WRITTEN}")
    mark.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).createNewFile(mark)


def emit_once(df: DataFrame, path: str, key: list[str], batch_id: int | None = None) -> None:
    """Write the rows whose ``key`` the table at ``path`` doesn't hold yet.

    A batch that is replayed writes its own rows again, in the same place. Without a
    ``batch_id`` the rows don't belong to a batch, such as those written when a stream's
    input ends.
    """
    held = read_or_empty(df.sparkSession, path, T.StructType([*df.schema.fields, T.StructField("batch_id", T.LongType())]))
    if batch_id is None:
        batch_id = min(held.agg(F.min("batch_id")).first()[0] or 0, 0) - 1
    known = held.where(F.col("batch_id") != batch_id).select(*key).distinct()
    write_batch(df.join(known, key, "left_anti").select(*df.columns), path, batch_id)


def latest_per_key(df: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """Keep, per key, the row of the greatest ``order`` value (the latest batch).

    Keys are unique per batch (one row per window or decision), so each
    window partition holds one row per batch that touched the key.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return (df.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank", order))


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty table of ``schema`` when nothing has
    been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        # batches without rows leave a folder with nothing but the mark of write_batch
        nothing_written = e.getCondition() == "UNABLE_TO_INFER_SCHEMA" and stored_at(spark, f"{path}/{WRITTEN}") is not None
        if e.getCondition() != "PATH_NOT_FOUND" and not nothing_written:
            raise
        return spark.createDataFrame([], schema)
