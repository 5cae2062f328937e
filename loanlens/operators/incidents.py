"""The monitoring schedule over a period, and incidents from the alerts it raises.

Alerts are due at fixed times and look back over a fixed length. Every span is handed to
the two or three times whose look-back holds it, so one pass gives the figures of the
whole schedule, however many times it has. An incident is a run of successive due times
at which the same alert fires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.ratios import pct_half_up, round_ms
from loanlens.operators.monitoring import (BASELINE_CTE, COST_ALERT, COST_FACTOR, DEFAULT_AS_OF, ERROR_ALERT, ERROR_RATE_LIMIT,
                                           LATENCY_ALERT, LATENCY_FACTOR, MIN_REQUESTS, ts)
from loanlens.operators.telemetry import (DEFAULT_WAREHOUSE, REQUEST_SPAN, TYPED_CTE, is_error, is_request,
                                          latency_percentiles)

MINUTE = 60_000_000
#: Due every half hour over the last hour; due every midnight over the last day.
HALF_HOURS, DAYS = (30 * MINUTE, 60 * MINUTE), (1440 * MINUTE, 1440 * MINUTE)


def _micros(c: str | Column) -> Column:
    return F.unix_micros((F.col(c) if isinstance(c, str) else c).cast("timestamp"))


def _steps(micros: Column, step: int) -> Column:
    """Whole steps from 1970 to a time after it."""
    return F.call_function("div", micros, F.lit(step).cast("long"))


def _time(number: Column, step: int) -> Column:
    """Time of a due number; numbers count the steps since 1970."""
    return F.timestamp_micros(number * step).cast("timestamp_ntz")


def _due(df: DataFrame, c: str, since: str, schedule: tuple[int, int]) -> DataFrame:
    """Each row once per due time after ``since`` whose look-back, ends included, holds ``c``."""
    step, length = schedule
    start = _steps(_micros(ts(since)), step) + 1
    first = F.greatest(start, _steps(_micros(c) + (step - 1), step))
    last = _steps(_micros(c) + length, step)
    recent = df.where(F.col(c) > ts(since) - F.expr(f"INTERVAL {length // MINUTE} MINUTES"))
    return recent.where(first <= last).withColumn("due", F.explode(F.sequence(first, last)))


def request_figures(spans: DataFrame, since: str) -> DataFrame:
    """Requests, failures and latency percentiles of the last hour at every full and half
    hour after ``since`` that has requests. ``errors`` are failures of the agent, ``failed``
    those of a custom tool too."""
    return (_due(spans.where(is_request()), "event_ts", since, HALF_HOURS).groupBy("due")
            .agg(F.count("*").alias("requests"), F.count_if(is_error("status_desc")).alias("errors"),
                 F.count_if(is_error("tool_status", "status_desc")).alias("failed"),
                 latency_percentiles("duration_ms", (0.5, 0.95)).alias("ms")))


def health_checks(figures: DataFrame, spans: DataFrame, since: str) -> DataFrame:
    """One health check for each full hour after ``since`` up to the latest span, hours
    without requests included."""
    step = 2 * HALF_HOURS[0]
    first, last = _steps(_micros(ts(since)), step) + 1, _steps(F.col("latest"), step)
    hours = (spans.agg(F.max(_micros("event_ts")).alias("latest")).where(first <= last)
             .select(F.explode(F.sequence(first, last)).alias("hour")).select((F.col("hour") * 2).alias("due")))
    return hours.join(figures, "due", "left").select(
        _time(F.col("due"), HALF_HOURS[0]).alias("check_ts"), F.coalesce("requests", F.lit(0)).alias("requests_last_hour"),
        F.col("errors").alias("errors_last_hour"), round_ms(F.col("ms")[0]).alias("p50_ms_last_hour"),
        round_ms(F.col("ms")[1]).alias("p95_ms_last_hour"), pct_half_up("errors", "requests", "decimal(5,2)").alias("error_rate_pct"))


def scheduled_alerts(figures: DataFrame, metering: DataFrame, baseline: DataFrame, since: str,
                     warehouse: str = DEFAULT_WAREHOUSE) -> DataFrame:
    """Every alert that fires after ``since``, with thresholds from the one-row ``baseline``.

    Latency and errors are checked every half hour, costs every midnight. Null figures
    never fire. ``due`` numbers an alert's due times.
    """
    def fired(df: DataFrame, alert: tuple[str, str, str], step: int, observed: Column, threshold: Column, also=F.lit(True)) -> DataFrame:
        rows = df.select("due", observed.cast("double").alias("observed"), threshold.cast("double").alias("threshold"), also.alias("_also"))
        name, subject, message = (F.lit(text) for text in alert)
        return rows.where((F.col("observed") > F.col("threshold")) & F.col("_also")).select(
            name.alias("alert"), _time(F.col("due"), step).alias("evaluated_at"), "observed", "threshold",
            subject.alias("subject"), message.alias("message"), "due")

    usual = baseline.select(F.struct("latency_p95_ms", "avg_daily_credits")).scalar()
    credits = (_due(metering.where(F.col("warehouse_name") == warehouse), "start_time", since, DAYS)
               .groupBy("due").agg(F.sum("credits_used").alias("credits")))
    return (fired(figures, LATENCY_ALERT, HALF_HOURS[0], F.col("ms")[1], usual["latency_p95_ms"] * LATENCY_FACTOR)
            .union(fired(figures, ERROR_ALERT, HALF_HOURS[0], pct_half_up("failed", "requests"), F.lit(ERROR_RATE_LIMIT),
                         F.col("requests") >= MIN_REQUESTS))
            .union(fired(credits, COST_ALERT, DAYS[0], F.col("credits"), usual["avg_daily_credits"] * COST_FACTOR)))


def incidents(alerts: DataFrame) -> DataFrame:
    """Runs of successive due times at which the same alert fired.

    The order within an alert has at most one row per due time, however many spans there are.
    """
    order = Window.partitionBy("alert").orderBy("due")
    return (alerts.withColumn("run", F.col("due") - F.row_number().over(order)).groupBy("alert", "run")
            .agg(F.min("evaluated_at").alias("started_at"), F.max("evaluated_at").alias("ended_at"), F.count("*").alias("evaluations"),
                 F.max("observed").alias("peak_observed"), F.max("threshold").alias("threshold")).drop("run"))


# Reference query in DuckDB SQL, for a baseline captured on 1 March.
_SINCE = "2026-03-01 00:00:00"
ALERT_INCIDENTS_SQL = "WITH " + TYPED_CTE + "," + BASELINE_CTE.replace(DEFAULT_AS_OF, _SINCE) + f""",
half AS (SELECT t FROM generate_series(TIMESTAMP '{_SINCE}' + INTERVAL 30 MINUTE, TIMESTAMP '2026-04-10', INTERVAL 30 MINUTE) g(t)),
midnight AS (SELECT t FROM generate_series(TIMESTAMP '{_SINCE}' + INTERVAL 1 DAY, TIMESTAMP '2026-04-10', INTERVAL 1 DAY) g(t)),
w AS (SELECT t, count(*) AS r, count(*) FILTER (WHERE tool_status = 'ERROR' OR status_desc = 'ERROR') AS e,
             quantile_cont(duration_ms, 0.95) AS p95
      FROM half JOIN typed ON event_ts >= t - INTERVAL 1 HOUR AND event_ts <= t
      WHERE span_name = '{REQUEST_SPAN}' GROUP BY t),
d AS (SELECT t, sum(credits_used) AS c FROM midnight JOIN warehouse_metering
        ON start_time >= t - INTERVAL 24 HOUR AND start_time <= t
      WHERE warehouse_name = '{DEFAULT_WAREHOUSE}' GROUP BY t),
fired AS (
  SELECT '{LATENCY_ALERT[0]}' AS alert, t, CAST(p95 AS DOUBLE) AS observed, CAST(2 * latency_p95_ms AS DOUBLE) AS threshold,
         epoch(t) // 1800 AS due FROM w, baseline WHERE p95 > 2 * latency_p95_ms
  UNION ALL
  SELECT '{ERROR_ALERT[0]}', t, CAST((20000 * e + r) // (2 * r) AS DOUBLE) / 100, 10.0, epoch(t) // 1800
  FROM w WHERE (20000 * e + r) // (2 * r) > 1000 AND r >= 3
  UNION ALL
  SELECT '{COST_ALERT[0]}', t, CAST(c AS DOUBLE), CAST(2 * avg_daily_credits AS DOUBLE), epoch(t) // 86400
  FROM d, baseline WHERE c > 2 * avg_daily_credits),
runs AS (SELECT *, due - row_number() OVER (PARTITION BY alert ORDER BY due) AS run FROM fired)
SELECT alert, min(t) AS started_at, max(t) AS ended_at, count(*) AS evaluations, max(observed) AS peak_observed, max(threshold) AS threshold
FROM runs GROUP BY alert, run
"""
