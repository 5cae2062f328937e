"""Runnable telemetry and monitoring jobs over a folder of tables.

Jobs that keep a baseline or a log take ``output_dir``, the folder where these
tables last from run to run. Alerts given the same folder compare with the
baseline stored there; without one they compute the baseline first.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import incidents as inc
from loanlens.operators import monitoring as mon
from loanlens.operators import telemetry as tel
from loanlens.session import output_folder, run_folder
from loanlens.sources.sinks import append_new_rows, append_rows, snapshot
from loanlens.sources.tables import read_table

DEFAULT_AS_OF = mon.DEFAULT_AS_OF


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tel.agent_events_typed(read_table(spark, tables_dir, "agent_events"))


def _metering(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "warehouse_metering")


def agent_events_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The assistant's spans with typed attribute columns."""
    return _typed(spark, tables_dir)


def agent_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency and outcome of every assistant request span."""
    return tel.agent_latency(_typed(spark, tables_dir))


def agent_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assistant spans that failed in the agent, a custom tool or a SQL tool."""
    return tel.agent_errors(_typed(spark, tables_dir))


def agent_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit use of the assistant's warehouse, newest first."""
    return tel.agent_cost(_metering(spark, tables_dir))


def agent_tool_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily calls per assistant tool span."""
    return tel.agent_tool_usage(_typed(spark, tables_dir))


def agent_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root request spans with message and response previews."""
    return tel.agent_quality(_typed(spark, tables_dir))


def request_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary per assistant request: latency, outcome, tool calls and failures."""
    return tel.request_traces(_typed(spark, tables_dir))


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per assistant user: requests, errors, latency percentiles, first and last activity."""
    return tel.user_activity(_typed(spark, tables_dir))


def daily_agent_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily assistant traffic, errors and p95 latency beside warehouse credits."""
    return tel.daily_agent_summary(_typed(spark, tables_dir), _metering(spark, tables_dir))


def latency_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate hourly latency percentiles of assistant requests."""
    return tel.latency_percentiles_approx(_typed(spark, tables_dir))


def distinct_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per day and agent."""
    return tel.distinct_users_approx(read_table(spark, tables_dir, "agent_events"))


def compute_baseline(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The performance baseline at as_of (not stored)."""
    return mon.baseline_metrics(_typed(spark, tables_dir), _metering(spark, tables_dir), as_of)


def baseline_metrics(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                     output_dir: str | None = None) -> DataFrame:
    """Overwrite the one-row baseline table ``baseline_metrics`` and return it."""
    path = os.path.join(output_folder(spark, "baseline_metrics", output_dir), "baseline_metrics")
    return snapshot(compute_baseline(spark, tables_dir, as_of), path)


def _baseline(spark: SparkSession, tables_dir: str, as_of, output_dir: str | None) -> DataFrame:
    """The baseline that alerts compare with."""
    if output_dir is None:
        return compute_baseline(spark, tables_dir, as_of)
    return spark.read.parquet(os.path.join(output_dir, "baseline_metrics"))


def health_check(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                 output_dir: str | None = None) -> DataFrame:
    """Append the last hour's health row to the log ``health_check_log`` and return the row."""
    row = snapshot(mon.health_check(_typed(spark, tables_dir), as_of),
                   os.path.join(run_folder(spark, "health_check"), "row"))
    append_rows(row, os.path.join(output_folder(spark, "health_check", output_dir), "health_check_log"))
    return row


def latency_alert(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                  output_dir: str | None = None) -> DataFrame:
    """Alert when the last hour's p95 latency exceeds twice the baseline's."""
    return mon.latency_alert(_typed(spark, tables_dir), _baseline(spark, tables_dir, as_of, output_dir), as_of)


def error_alert(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Alert when more than 10% of at least 3 last-hour requests failed."""
    return mon.error_alert(_typed(spark, tables_dir), as_of)


def cost_alert(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
               output_dir: str | None = None) -> DataFrame:
    """Alert when the last 24 hours of warehouse credits exceed twice the baseline mean."""
    return mon.cost_alert(_metering(spark, tables_dir), _baseline(spark, tables_dir, as_of, output_dir), as_of)


def health_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health figures for every clock hour with request traffic."""
    return mon.health_windows(_typed(spark, tables_dir))


def alert_windows(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                  output_dir: str | None = None) -> DataFrame:
    """Latency and error alerts over sliding hours and cost alerts per day, replayed."""
    return mon.alert_windows(_typed(spark, tables_dir), _metering(spark, tables_dir),
                             _baseline(spark, tables_dir, as_of, output_dir))


def tool_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily calls and failure share per assistant tool span."""
    return tel.tool_error_rates(_typed(spark, tables_dir))


def alert_incidents(spark: SparkSession, tables_dir: str, baseline_at="2026-03-01 00:00:00",
                    output_dir: str | None = None) -> DataFrame:
    """Run the monitoring schedule after ``baseline_at`` and group its alerts into incidents.

    The baseline is captured once and kept. Health checks and alerts go to
    ``health_check_log`` and ``alerts``; another run adds only what these don't hold yet.
    """
    out = output_folder(spark, "alert_incidents", output_dir)
    columns = ["event_ts", "span_name", "duration_ms", "status_desc", "tool_status"]
    spans = snapshot(_typed(spark, tables_dir).select(*columns), os.path.join(run_folder(spark, "alert_incidents"), "spans"))
    metering = _metering(spark, tables_dir)
    path = os.path.join(out, "incident_baselines")
    append_new_rows(mon.baseline_metrics(spans, metering, baseline_at), path, "baseline_captured_at")
    baseline = spark.read.parquet(path).where(F.col("baseline_captured_at") == mon.ts(baseline_at))
    figures = snapshot(inc.request_figures(spans, baseline_at), os.path.join(run_folder(spark, "alert_incidents"), "figures"))
    append_new_rows(inc.health_checks(figures, spans, baseline_at), os.path.join(out, "health_check_log"), "check_ts")
    alerts = snapshot(inc.scheduled_alerts(figures, metering, baseline, baseline_at),
                      os.path.join(run_folder(spark, "alert_incidents"), "alerts"))
    append_new_rows(alerts.drop("due"), os.path.join(out, "alerts"), ["alert", "evaluated_at"])
    return inc.incidents(alerts)
