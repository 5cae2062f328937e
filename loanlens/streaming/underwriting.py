"""Continuous underwriting: breaches of new applications, and the LTV monitor.

``start_compliance_stream`` joins each arriving application to the static
applicant profiles and appends breaches through the file sink, whose
checkpointed commit log makes every row land exactly once across restarts.

``start_ltv_monitor`` flags arriving Pending applications over 90% LTV. Each
micro-batch is detected and flagged as one set operation; its audit rows go
to the batch's own folder of the audit table (overwritten on replay) with log
ids hashed from the batch id, so a restart or a replayed batch adds nothing.
Status updates are the flagged ids, also per batch: the current status is
derived from the audit log, never by rewriting applications.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlens.operators import flagging as fl
from loanlens.operators import underwriting as uw
from loanlens.sources.sinks import read_or_empty, write_batch
from loanlens.streaming.common import with_trigger

LTV_MONITOR_INTERVAL = "5 minutes"
AUDIT_SCHEMA = "log_id string, application_id string, flag_reason string, logged_at timestamp_ntz"


def start_compliance_stream(applications: DataFrame, people: DataFrame, sink: str,
                            checkpoint: str, processing_time: str | None = "1 minute",
                            available_now: bool = False) -> StreamingQuery:
    """Append breaches of arriving applications to the table at ``sink``.

    ``flagged_at`` is the processing time of the row's micro-batch.
    """
    breaches = uw.compliance_breaches(applications, people, as_of=None)
    writer = (breaches.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, processing_time, available_now).start(sink)


def ltv_batch(batch: DataFrame, batch_id: int,
              known_applications: Callable[[], DataFrame] | None,
              audit_path: str, status_path: str) -> None:
    """Detect and flag one micro-batch of arriving applications.

    Arriving rows are rows of the application table, so their own ids are
    known; ``known_applications``, when given, adds the ids of a table the
    stream does not read.
    """
    violations = fl.detect_ltv_violations(batch)
    requests = fl.violations_as_requests(violations, requested_at=None)
    known = batch.select("application_id")
    if known_applications is not None:
        known = known.unionByName(known_applications().select("application_id"))
    result = fl.flag_exceptions(requests, known, run_id=f"ltv-monitor-{batch_id}",
                                logged_at=None)
    logs = result.new_logs.withColumn("logged_at", F.localtimestamp())
    write_batch(logs, audit_path, batch_id)
    write_batch(result.flagged_ids.withColumn("status", F.lit(fl.EXCEPTION_REVIEW)),
                status_path, batch_id)


def start_ltv_monitor(applications: DataFrame,
                      known_applications: Callable[[], DataFrame] | None,
                      audit_path: str, status_path: str, checkpoint: str,
                      processing_time: str | None = LTV_MONITOR_INTERVAL,
                      available_now: bool = False) -> StreamingQuery:
    """Flag arriving Pending applications over 90% LTV, every 5 minutes by default.

    Each batch's work is proportional to the batch: detection runs on the
    arriving rows, and their ids are known by construction. Pass
    ``known_applications`` (a function returning a table, read at every
    micro-batch) only when flags may target ids landed elsewhere. Batches run
    only when new files have landed.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        ltv_batch(batch, batch_id, known_applications, audit_path, status_path)

    writer = applications.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return with_trigger(writer, processing_time, available_now).start()


def audit_rows(spark, audit_path: str) -> DataFrame:
    """The audit rows written by the monitor (every batch, each once)."""
    return read_or_empty(spark, audit_path, AUDIT_SCHEMA).select(
        "log_id", "application_id", "flag_reason", "logged_at")


# Reference queries in DuckDB SQL.
COMPLIANCE_BREACHES_STREAM_SQL = uw.COMPLIANCE_BREACHES_SQL
LTV_MONITOR_STREAM_SQL = f"""
SELECT CAST(NULL AS VARCHAR) AS log_id, application_id, reason AS flag_reason,
       CAST(NULL AS TIMESTAMP) AS logged_at
FROM ({fl.DETECT_LTV_VIOLATIONS_SQL}) v
WHERE application_id IS NOT NULL
  AND application_id IN (SELECT application_id FROM loan_applications WHERE application_id IS NOT NULL)
"""
