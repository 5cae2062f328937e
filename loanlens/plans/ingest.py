"""Runnable ingest jobs: validate landed rows against the table rules, write
valid rows to the table and rejected rows with their reasons to a quarantine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanlens.session import output_folder, run_folder
from loanlens.sources import ingest
from loanlens.sources.sinks import append_new_rows, append_rows, snapshot, write_snapshot
from loanlens.sources.tables import read_table


def _ingest(spark: SparkSession, conformed: DataFrame, job: str) -> DataFrame:
    """Write valid rows to the table and rejected rows to the quarantine; return
    the checked rows as written (valid and rejected together)."""
    out = run_folder(spark, job)
    checked = snapshot(conformed, os.path.join(out, "checked"))
    valid, rejected = ingest.split(checked)
    write_snapshot(valid, os.path.join(out, "table"))
    write_snapshot(rejected, os.path.join(out, "quarantine"))
    return checked


def ingest_applicant_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate landed applicant rows; valid rows to the table, the rest quarantined."""
    raw = read_table(spark, tables_dir, "applicant_profiles")
    return _ingest(spark, ingest.conform(raw, ingest.APPLICANT_RULES), "ingest_applicant_profiles")


def ingest_loan_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate landed application rows, defaulting status; the rest quarantined."""
    raw = read_table(spark, tables_dir, "loan_applications")
    return _ingest(spark, ingest.conform(raw, ingest.APPLICATION_RULES), "ingest_loan_applications")


def ingest_exception_logs(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate landed audit rows, one per log id; append valid rows that are new
    to the audit table ``audit_log`` and the rest to ``audit_log_quarantine``."""
    raw = read_table(spark, tables_dir, "exception_logs")
    checked = snapshot(ingest.conform_exception_logs(raw),
                       os.path.join(run_folder(spark, "ingest_exception_logs"), "checked"))
    out = output_folder(spark, "ingest_exception_logs", output_dir)
    valid, rejected = ingest.split(checked)
    append_new_rows(valid, os.path.join(out, "audit_log"), "log_id")
    append_rows(rejected, os.path.join(out, "audit_log_quarantine"))
    return checked
