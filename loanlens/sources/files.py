"""Policy files as rows.

``scan_policy_files`` reads a directory tree with Spark's ``binaryFile``
source (one row per file: path, modification time, length, content), keeping
only names that match a glob. ``list_policy_files`` works on such rows (or a
landed table of the same shape): files under a root whose names end in
``.pdf`` exactly, with their path relative to the root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_ROOT = "/landing/policy_docs/"
DEFAULT_SUFFIX = ".pdf"


def scan_policy_files(spark: SparkSession, root: str, glob: str = "*.pdf",
                      modified_after: str | None = None) -> DataFrame:
    """Files under ``root`` (recursively) whose names match ``glob``, as
    ``(path, modification_time, length, content)``.

    ``modified_after`` (``YYYY-MM-DDTHH:mm:ss``, in the session time zone)
    keeps only files changed since then; the file listing applies it, so
    unchanged files are never opened, which is how an index refresh re-reads
    only what changed.
    """
    reader = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "true"))
    if modified_after is not None:
        reader = reader.option("modifiedAfter", modified_after)
    df = reader.load(root)
    return df.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
                     "length", "content")


def list_policy_files(files: DataFrame, root: str = DEFAULT_ROOT,
                      suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Files under ``root`` ending in ``suffix`` (case-sensitive), with
    ``relative_path``; the content column is carried along for extraction."""
    keep = F.col("path").startswith(root) & F.col("path").endswith(suffix)
    return files.filter(keep).select(
        F.substring(F.col("path"), len(root) + 1, 1 << 30).alias("relative_path"),
        "length", "modification_time", "content")


LIST_POLICY_FILES_SQL = f"""
SELECT substr(path, {len(DEFAULT_ROOT) + 1}) AS relative_path, length, modification_time
FROM policy_files WHERE starts_with(path, '{DEFAULT_ROOT}') AND ends_with(path, '{DEFAULT_SUFFIX}')
"""
