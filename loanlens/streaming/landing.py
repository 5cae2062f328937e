"""Continuous landing of telemetry, and budget decisions on landing metering.

``start_telemetry_ingest`` lands typed spans in a table partitioned by event
date. A span delivered twice (the same event time, record and attributes,
observed later) is kept once, with its smallest observed time, however late
the copy arrives: each micro-batch keeps the earliest copy of every span key,
then drops keys already landed by earlier batches. A copy has the same event
date as the original, so only the batch's own date partitions are read.

``start_budget_stream`` keeps running spend in a ledger of charged credits per budget
and start time, and writes each decision once. Metering lands in the order of its start
times, so a crossing is settled as soon as a later time has landed: no further row can
belong to it. Where the input ends, ``settle_budgets`` writes what the last time decides.
A row that lands out of order still counts, but takes back no decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlens.operators import budget as bd
from loanlens.operators import monitoring as mon
from loanlens.operators import telemetry as tel
from loanlens.sources.sinks import emit_once, read_or_empty, write_batch
from loanlens.streaming.common import with_trigger

LANDED_COLUMNS = ["event_date", "event_ts", "observed_ts", "span_name", "span_type", "request_id",
                  "duration_ms", "status", "status_desc", "tool_name", "tool_status", "sql_status",
                  "user_name"]

LANDED_SCHEMA = ("event_date date, event_ts timestamp_ntz, observed_ts timestamp_ntz, span_name string, span_type string, "
                 "request_id string, duration_ms long, status string, status_desc string, tool_name string, "
                 "tool_status string, sql_status string, user_name string")


def span_key() -> F.Column:
    """A 256-bit digest of the record and attributes; with the event time it
    identifies a span across re-deliveries."""
    sep = F.lit("\u001f")
    return F.sha2(F.concat(F.coalesce("record", F.lit("")), sep,
                           F.coalesce("record_attributes", F.lit("")), sep,
                           F.coalesce("resource_attributes", F.lit(""))), 256)


def earliest_copies(events: DataFrame) -> DataFrame:
    """Typed spans, one per (event_ts, span key), keeping the smallest observed time."""
    raw = F.struct("observed_ts", "record", "record_attributes", "resource_attributes")
    first = (events.withColumn("span_key", span_key())
             .groupBy("event_ts", "span_key").agg(F.min(raw).alias("r")))
    flat = first.select("event_ts", "r.*", "span_key")
    return (tel.agent_events_typed(flat, keep=("span_key",))
            .withColumn("event_date", F.to_date("event_ts")))


def ingest_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Land one micro-batch: earliest copy per span, minus spans landed before."""
    spans = earliest_copies(batch).persist()
    try:
        dates = [r[0] for r in spans.select("event_date").distinct().collect()]
        if not dates:
            return
        landed = read_or_empty(batch.sparkSession, path, "event_date date, batch_id long, event_ts "
                                                      "timestamp_ntz, span_key string")
        seen = (landed.filter(F.col("event_date").isin(dates) & (F.col("batch_id") < batch_id))
                .select("event_ts", "span_key"))
        new = spans.join(seen, ["event_ts", "span_key"], "left_anti")
        write_batch(new.select(*LANDED_COLUMNS, "span_key"), path, batch_id,
                    partition_by=["event_date"])
    finally:
        spans.unpersist()


def start_telemetry_ingest(events: DataFrame, path: str, checkpoint: str,
                           processing_time: str | None = "1 minute",
                           available_now: bool = False) -> StreamingQuery:
    """Land a telemetry stream as typed rows, partitioned by event date."""
    def process(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, path)

    writer = events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return with_trigger(writer, processing_time, available_now).start()


def landed_spans(spark: SparkSession, path: str) -> DataFrame:
    """The landed telemetry table (every span once)."""
    return read_or_empty(spark, path, LANDED_SCHEMA).select(*LANDED_COLUMNS)


LEDGER_SCHEMA = ("budget_name string, budget_month date, start_time timestamp_ntz, "
                 "credits decimal(38,6), batch_id long")


DECISION_KEY = ["budget_name", "action", "budget_month"]


def _decisions(ledger: DataFrame, since, limits: DataFrame, before=None) -> DataFrame:
    """Decisions of the months that have spend from ``since`` on; crossings only if they
    lie ``before`` a time."""
    months = ledger if since is None else ledger.where(F.col("start_time") >= F.lit(since))
    months = months.select("budget_name", "budget_month").distinct()
    spend = (ledger.join(months, ["budget_name", "budget_month"], "left_semi")
             .groupBy("budget_name", "budget_month", "start_time").agg(F.sum("credits").alias("credits")))
    crossings = bd.as_decisions(bd.first_crossings(spend, limits))
    if before is not None:
        crossings = crossings.where(F.col("action_ts") < F.lit(before))
    active = (ledger.join(months.select("budget_name").distinct(), "budget_name", "left_semi")
              .select("budget_name", "budget_month").distinct())
    return crossings.unionByName(bd.as_decisions(bd.reinstatements(active, limits)))


def budget_batch(batch: DataFrame, batch_id: int, resource_tags: DataFrame,
                 budget_tags: DataFrame, ledger_path: str, decisions_path: str) -> None:
    """Add one micro-batch of metering to the ledger and write the decisions it settles.

    Only months with spend from the last time known before the batch on are looked at:
    older ones are settled, unless the batch itself adds to them.
    """
    write_batch(bd.spend_by_time(bd.charged_rows(batch, resource_tags, budget_tags)), ledger_path, batch_id)
    ledger = read_or_empty(batch.sparkSession, ledger_path, LEDGER_SCHEMA).where(F.col("batch_id") <= batch_id)
    earlier = F.col("batch_id") < batch_id
    times = ledger.agg(F.max(F.when(earlier, F.col("start_time"))).alias("known"), F.min(F.when(~earlier, F.col("start_time"))).alias("first"),
                       F.max("start_time").alias("last")).first()
    if times["first"] is None:
        return
    since = None if times["known"] is None else min(times["known"], times["first"])
    decided = _decisions(ledger, since, bd.budget_limits(budget_tags), before=times["last"])
    emit_once(decided, decisions_path, DECISION_KEY, batch_id)


def settle_budgets(spark: SparkSession, budget_tags: DataFrame, ledger_path: str, decisions_path: str) -> None:
    """Write the decisions of the last landed time, at the end of the input."""
    ledger = read_or_empty(spark, ledger_path, LEDGER_SCHEMA)
    last = ledger.agg(F.max("start_time")).first()[0]
    emit_once(_decisions(ledger, last, bd.budget_limits(budget_tags)), decisions_path, DECISION_KEY)


def start_budget_stream(metering: DataFrame, resource_tags: DataFrame, budget_tags: DataFrame,
                        ledger_path: str, decisions_path: str, checkpoint: str,
                        processing_time: str | None = "1 minute",
                        available_now: bool = False) -> StreamingQuery:
    """Budget decisions on a metering stream, with static tag tables."""
    def process(batch: DataFrame, batch_id: int) -> None:
        budget_batch(batch, batch_id, resource_tags, budget_tags, ledger_path, decisions_path)

    writer = metering.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return with_trigger(writer, processing_time, available_now).start()


DECISIONS_SCHEMA = ("budget_name string, action string, action_ts timestamp_ntz, budget_month date, "
                    "spend_to_date decimal(38,6), spending_limit decimal(12,2), batch_id long")


def budget_decisions(spark: SparkSession, decisions_path: str) -> DataFrame:
    """All decisions written so far."""
    return read_or_empty(spark, decisions_path, DECISIONS_SCHEMA).select(*bd.DECISION_COLUMNS)


# Reference query in DuckDB SQL: typed spans, one per re-delivered span.
TELEMETRY_INGEST_STREAM_SQL = ("WITH d AS (SELECT * FROM agent_events QUALIFY row_number() OVER ("
                               "PARTITION BY event_ts, record, record_attributes, resource_attributes "
                               "ORDER BY observed_ts) = 1), "
                               + tel.TYPED_CTE.replace("FROM agent_events)", "FROM d)")
                               + "SELECT CAST(event_ts AS DATE) AS event_date, "
                               + ", ".join(LANDED_COLUMNS[1:]) + " FROM typed")
BUDGET_STATUS_STREAM_SQL = bd.BUDGET_STATUS_SQL

TELEMETRY_MONITORING_FROM_LANDED_SQL = f"""
WITH t AS ({TELEMETRY_INGEST_STREAM_SQL}),
r AS (SELECT * FROM t WHERE span_name = '{tel.REQUEST_SPAN}' AND event_ts <= TIMESTAMP '{mon.DEFAULT_AS_OF}'),
b AS (SELECT CAST(round(CAST(quantile_cont(duration_ms, 0.95) AS DECIMAL(24,4)), 0) AS BIGINT) AS baseline FROM r),
h AS (SELECT count(*) AS n, sum(CASE WHEN status_desc = 'ERROR' THEN 1 ELSE 0 END)::BIGINT AS e,
             count(*) FILTER (WHERE status_desc = 'ERROR' OR tool_status = 'ERROR') AS failed,
             quantile_cont(duration_ms, 0.5) AS p50, quantile_cont(duration_ms, 0.95) AS p95
      FROM r WHERE event_ts >= TIMESTAMP '{mon.DEFAULT_AS_OF}' - INTERVAL 1 HOUR)
SELECT TIMESTAMP '{mon.DEFAULT_AS_OF}' AS check_ts, n AS requests_last_hour, e AS errors_last_hour,
       CAST(round(CAST(p50 AS DECIMAL(24,4)), 0) AS BIGINT) AS p50_ms_last_hour,
       CAST(round(CAST(p95 AS DECIMAL(24,4)), 0) AS BIGINT) AS p95_ms_last_hour,
       CASE WHEN n > 0 THEN CAST(((20000 * e + n) // (2 * n))::DECIMAL(18,0) * 0.01 AS DECIMAL(5,2)) END AS error_rate_pct,
       baseline AS baseline_p95_ms, coalesce(p95 > 2 * baseline, false) AS latency_alert,
       n >= 3 AND (20000 * failed + n) // (2 * greatest(n, 1)) > 1000 AS error_alert
FROM h, b
"""

USER_CHARGEBACK_SQL = f"""
WITH t AS ({TELEMETRY_INGEST_STREAM_SQL}),
u AS (SELECT date_trunc('hour', event_ts) AS hour, user_name, count(*) AS requests,
             sum(greatest(coalesce(duration_ms, 0), 0)) AS ms FROM t WHERE span_name = '{tel.REQUEST_SPAN}' GROUP BY 1, 2),
a AS (SELECT hour, sum(ms) AS all_ms FROM u GROUP BY 1),
c AS (SELECT date_trunc('hour', start_time) AS hour, CAST(sum(credits_used) AS DOUBLE) AS credits
      FROM warehouse_metering WHERE warehouse_name = '{tel.DEFAULT_WAREHOUSE}' GROUP BY 1),
s AS (SELECT hour, user_name, requests, CASE WHEN all_ms > 0 THEN coalesce(credits, 0) * ms / all_ms ELSE 0 END AS credits
      FROM u JOIN a USING (hour) LEFT JOIN c USING (hour)
      UNION ALL SELECT hour, NULL, 0, credits FROM c LEFT JOIN a USING (hour) WHERE coalesce(all_ms, 0) = 0)
SELECT CAST(hour AS DATE) AS usage_date, user_name, CAST(sum(requests) AS BIGINT) AS requests, sum(credits) AS credits
FROM s GROUP BY 1, 2 HAVING sum(requests) > 0 OR sum(credits) <> 0
"""
