"""Table schemas and typed readers.

Every table is read with an explicit schema, so a file with drifted types fails
at the scan instead of silently changing a result, and no job pays for schema
inference. Times are wall-clock UTC timestamps without zone (``timestamp_ntz``),
money is ``decimal(p, 2)`` and credits ``decimal(18, 6)``.

Tables live as Parquet under one folder, ``<tables_dir>/<name>.parquet`` (a file
or a folder of files). Readers return lazy DataFrames; filters and projections
applied later reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, TS = T.StringType(), T.DateType(), T.TimestampNTZType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "applicant_profiles": _schema(
        ("applicant_id", S), ("full_name", S), ("annual_income", _dec(12, 2)),
        ("credit_score", T.IntegerType()), ("employment_type", S),
        ("monthly_debt_obligations", _dec(10, 2))),
    "applicant_submissions": _schema(
        ("submission_id", T.LongType()), ("applicant_id", S), ("full_name", S),
        ("annual_income", _dec(12, 2)), ("credit_score", T.IntegerType()), ("employment_type", S),
        ("monthly_debt_obligations", _dec(10, 2)), ("received_at", TS)),
    "loan_applications": _schema(
        ("application_id", S), ("applicant_id", S), ("loan_amount", _dec(14, 2)),
        ("property_value", _dec(14, 2)), ("loan_purpose", S), ("status", S),
        ("submitted_at", TS)),
    "exception_logs": _schema(
        ("log_id", S), ("application_id", S), ("flag_reason", S), ("logged_at", TS)),
    "flag_requests": _schema(
        ("request_id", T.LongType()), ("application_id", S), ("reason", S),
        ("requested_by", S), ("requested_at", TS)),
    "agent_events": _schema(
        ("event_ts", TS), ("observed_ts", TS), ("record", S),
        ("record_attributes", S), ("resource_attributes", S)),
    "warehouse_metering": _schema(
        ("start_time", TS), ("end_time", TS), ("usage_date", D), ("warehouse_name", S),
        ("credits_used", _dec(18, 6)), ("credits_used_compute", _dec(18, 6)),
        ("credits_used_cloud_services", _dec(18, 6))),
    "policy_files": _schema(
        ("path", S), ("modification_time", TS), ("length", T.LongType()),
        ("content", T.BinaryType())),
    "doc_vectors": _schema(("path", S), ("vector", T.ArrayType(T.FloatType()))),
    "lending_rules": _schema(
        ("rule_id", S), ("metric", S), ("op", S), ("threshold", _dec(10, 2)),
        ("loan_purpose", S), ("employment_type", S), ("doc_category", S)),
    "lending_rule_versions": _schema(
        ("rule_id", S), ("metric", S), ("op", S), ("threshold", _dec(10, 2)),
        ("loan_purpose", S), ("employment_type", S), ("doc_category", S),
        ("valid_from", D), ("valid_to", D)),
    "search_requests": _schema(
        ("query_id", T.LongType()), ("query_text", S), ("category_filter", S),
        ("query_vector", T.ArrayType(T.FloatType()))),
    "search_labels": _schema(("query_id", T.LongType()), ("doc_filename", S)),
    "resource_tags": _schema(("resource_name", S), ("tag_name", S), ("tag_value", S)),
    "budget_tags": _schema(
        ("budget_name", S), ("tag_name", S), ("tag_value", S),
        ("spending_limit", _dec(12, 2)), ("notify_pct", T.IntegerType())),
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def stored_at(spark: SparkSession, path: str):
    """Status of a file or folder in whatever file system the path belongs to;
    None when there is nothing. The status also has the fully qualified path."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.getFileStatus(where) if files.exists(where) else None


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of landed files, with its declared schema.

    A streaming file source watches a folder; when the table is a single
    file the folder is its parent and a glob filter keeps only that
    file. Tables on distributed storage are folders of files.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    status = stored_at(spark, path)
    if status is None or status.isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
