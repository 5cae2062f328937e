"""Runnable flagging and audit jobs over a folder of tables.

``output_dir`` is the folder where the audit rows that these jobs add last from
run to run. Status, history and review queue count them beside the landed log
when they are given the same folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import flagging as fl
from loanlens.operators.exception_audit import exception_audit as audit
from loanlens.session import output_folder, run_folder
from loanlens.sources.sinks import append_new_rows, append_rows, read_or_empty, snapshot
from loanlens.sources.tables import SCHEMAS, read_table

LOGS = "exception_logs"


def _added_logs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Audit rows that flagging, detection and the LTV monitor added under ``output_dir``."""
    columns = SCHEMAS[LOGS].names
    return (read_or_empty(spark, os.path.join(output_dir, LOGS), SCHEMAS[LOGS]).select(*columns)
            .unionByName(read_or_empty(spark, os.path.join(output_dir, "ltv_monitor_stream", LOGS), SCHEMAS[LOGS])
                         .select(*columns)))


def _logs(spark: SparkSession, tables_dir: str, output_dir: str | None) -> DataFrame:
    landed = read_table(spark, tables_dir, LOGS)
    return landed if output_dir is None else landed.unionByName(_added_logs(spark, output_dir))


def _flag(spark: SparkSession, requests: DataFrame, apps: DataFrame, run_id: str, out: str) -> DataFrame:
    """Apply requests, add their audit rows to the log under ``out``, return the outcomes."""
    resolved = os.path.join(run_folder(spark, run_id), "resolved")
    result = fl.flag_exceptions(requests, apps, run_id=run_id, store=lambda df: snapshot(df, resolved))
    append_new_rows(result.new_logs, os.path.join(out, LOGS), "log_id")
    return result.outcomes


def flag_exceptions(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the landed flag requests; return one outcome per request.

    Adds one audit row per known request to ``exception_logs``, which puts the
    application under exception review. Log ids hash the request and its copy
    number, so running the job again on the same requests adds nothing.
    """
    requests = read_table(spark, tables_dir, "flag_requests")
    apps = read_table(spark, tables_dir, "loan_applications")
    return _flag(spark, requests, apps, "flag-requests", output_folder(spark, "flag_exceptions", output_dir))


def detect_ltv_violations(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Pending loans over 90% LTV as flag requests, passed on to flagging.

    The requests are applied as in ``flag_exceptions``, and their total is added
    to ``ltv_detection_runs``. Applications that an earlier run under
    ``output_dir`` flagged are under review and no longer pending.
    """
    apps = read_table(spark, tables_dir, "loan_applications")
    if output_dir is not None:
        apps = fl.apply_status(apps, _added_logs(spark, output_dir))
    violations = snapshot(fl.detect_ltv_violations(apps),
                          os.path.join(run_folder(spark, "detect_ltv_violations"), "violations"))
    out = output_folder(spark, "detect_ltv_violations", output_dir)
    _flag(spark, fl.violations_as_requests(violations), apps, "ltv-detection", out)
    append_rows(violations.agg(F.localtimestamp().alias("detected_at"), F.count("*").alias("requests_raised")),
                os.path.join(out, "ltv_detection_runs"))
    return violations


def current_application_status(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current status of every application from its records and the audit log."""
    apps = read_table(spark, tables_dir, "loan_applications")
    logs = _logs(spark, tables_dir, output_dir)
    return fl.current_application_status(apps, logs)


def exception_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Audit trail per flagged application id: counts, first and last flag, latest reason."""
    apps = read_table(spark, tables_dir, "loan_applications")
    logs = _logs(spark, tables_dir, output_dir)
    return fl.exception_history(logs, apps)


def exception_review_queue(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Applications under exception review, oldest flag first, with their loan figures."""
    apps = read_table(spark, tables_dir, "loan_applications")
    logs = _logs(spark, tables_dir, output_dir)
    return fl.exception_review_queue(apps, logs)


def exception_workflow(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Find high loan-to-value applications, apply these and the assessors' flag
    requests, and return every application with its status before and after.

    Applied flags are added to the audit log under ``output_dir``, where later reads
    of the status find them, and the scan's message to ``ltv_scan_messages``.
    """
    out = output_folder(spark, "exception_workflow", output_dir)
    apps = read_table(spark, tables_dir, "loan_applications")
    before = snapshot(fl.current_application_status(apps, _logs(spark, tables_dir, out)),
                      os.path.join(run_folder(spark, "exception_workflow"), "before"))
    violations = detect_ltv_violations(spark, tables_dir, out)
    requested = flag_exceptions(spark, tables_dir, out)
    message = F.concat(F.lit("LTV violation scan complete. Flagged "), F.count("*").cast("string"), F.lit(" application(s)."))
    append_rows(violations.agg(F.localtimestamp().alias("scanned_at"), message.alias("message")), os.path.join(out, "ltv_scan_messages"))
    return fl.workflow_outcome(before, violations, requested, _logs(spark, tables_dir, out))


def exception_audit(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Applications whose status and exception log don't fit together."""
    return audit(read_table(spark, tables_dir, "loan_applications"), _logs(spark, tables_dir, output_dir))
