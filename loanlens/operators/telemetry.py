"""Assistant telemetry: typed spans and the views built on them.

``agent_events_typed`` parses each semi-structured column once and keeps one
agent's spans; every other monitoring operator reads its output. The
aggregations here combine partially before their shuffle (counts, sums,
exact percentiles as value-count maps, approximate sketches), so a heavy
user or a busy hour costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.attributes import DEFAULT_PREFIX, attr, parse_attributes, whole_number
from loanlens.functions.ratios import pct_half_up, round_ms

DEFAULT_AGENT = "MORTGAGE_UNDERWRITING_ASSISTANT"
DEFAULT_WAREHOUSE = "MORTGAGE_WH"
REQUEST_SPAN = "AgentV2RequestResponseInfo"
TOOL_SPAN_PREFIX = "ToolCall-"
ERROR = "ERROR"

# Typed columns and the attribute key (after the prefix) each one reads.
ATTRIBUTE_COLUMNS = [
    ("span_type", "span_type"),
    ("request_id", "agent.request_id"),
    ("status", "agent.status"),
    ("status_code", "agent.status.code"),
    ("status_desc", "agent.status.description"),
    ("messages", "agent.messages"),
    ("response", "agent.response"),
    ("tool_name", "agent.tool.custom_tool.name"),
    ("tool_status", "agent.tool.custom_tool.status"),
    ("tool_status_code", "agent.tool.custom_tool.status.code"),
    ("tool_status_desc", "agent.tool.custom_tool.status.description"),
    ("sql_query", "agent.tool.sql_execution.query"),
    ("sql_status", "agent.tool.sql_execution.status"),
    ("sql_status_desc", "agent.tool.sql_execution.status.description"),
]

TYPED_COLUMNS = (["event_ts", "observed_ts", "span_name", "span_type", "request_id", "duration_ms"]
                 + [c for c, _ in ATTRIBUTE_COLUMNS[2:]] + ["user_name"])


def agent_events_typed(events: DataFrame, agent: str = DEFAULT_AGENT,
                       prefix: str = DEFAULT_PREFIX, keep: tuple[str, ...] = ()) -> DataFrame:
    """One agent's spans with their attributes as typed columns.

    Rows whose ``record_attributes`` do not parse as a JSON object drop out;
    missing keys give NULL. ``duration_ms`` accepts a number or a numeric
    string, rounded half-up to whole milliseconds. Columns named in ``keep``
    are carried through after the typed ones.
    """
    parsed = events.select(
        "event_ts", "observed_ts", *keep,
        parse_attributes("record").alias("_rec"),
        parse_attributes("record_attributes").alias("_ra"),
        parse_attributes("resource_attributes").alias("_rs"))
    kept = parsed.filter(attr(F.col("_ra"), prefix + "object.name") == F.lit(agent))
    ra = F.col("_ra")
    cols = {name: attr(ra, prefix + key) for name, key in ATTRIBUTE_COLUMNS}
    cols["span_name"] = attr(F.col("_rec"), "name")
    cols["duration_ms"] = whole_number(attr(ra, prefix + "agent.duration"))
    cols["user_name"] = attr(F.col("_rs"), prefix + "user.name")
    return kept.select("event_ts", "observed_ts",
                       *[cols[c].alias(c) for c in TYPED_COLUMNS[2:]], *keep)


def is_request() -> Column:
    return F.col("span_name") == REQUEST_SPAN


def is_error(*columns: str) -> Column:
    """True when any of the given status columns is exactly ERROR (NULL is not)."""
    cond = None
    for c in columns:
        test = F.coalesce(F.col(c) == F.lit(ERROR), F.lit(False))
        cond = test if cond is None else cond | test
    return cond


def preview(c: str, n: int) -> Column:
    """The first ``n`` characters of a text column."""
    return F.substring(F.col(c), 1, n)


def agent_latency(typed: DataFrame) -> DataFrame:
    req = typed.filter(is_request())
    return req.select(
        "event_ts", "request_id", "duration_ms",
        F.round(F.col("duration_ms").cast("decimal(20,0)") / F.lit(1000), 2)
        .cast("decimal(20,2)").alias("duration_sec"),
        "status", "status_code", "status_desc",
        preview("messages", 200).alias("user_message_preview"), "user_name")


def agent_errors(typed: DataFrame) -> DataFrame:
    """Spans that failed in the agent, a custom tool or a SQL tool."""
    return (typed.filter(is_error("tool_status", "sql_status", "status_desc"))
            .select("event_ts", "request_id", "tool_name", "tool_status", "tool_status_code",
                    F.col("tool_status_desc").alias("error_detail"), "sql_query",
                    F.col("sql_status_desc").alias("sql_error_detail"), "user_name"))


def agent_cost(metering: DataFrame, warehouse: str = DEFAULT_WAREHOUSE) -> DataFrame:
    return (metering.filter(F.col("warehouse_name") == warehouse)
            .orderBy(F.desc("usage_date"), F.desc("start_time"))
            .select("usage_date", "warehouse_name", "credits_used", "credits_used_compute",
                    "credits_used_cloud_services"))


def day_start(c: str) -> Column:
    """Midnight of the timestamp's day, as a timestamp without zone."""
    return F.to_date(F.col(c)).cast("timestamp_ntz")


def agent_tool_usage(typed: DataFrame) -> DataFrame:
    return (typed.filter(F.col("span_name").startswith(TOOL_SPAN_PREFIX))
            .groupBy(day_start("event_ts").alias("event_date"), "span_name")
            .agg(F.count(F.lit(1)).alias("call_count"))
            .orderBy(F.desc("event_date"), F.desc("call_count"), F.asc("span_name")))


def agent_quality(typed: DataFrame) -> DataFrame:
    return (typed.filter(is_request() & (F.col("span_type") == "record_root"))
            .select("event_ts", "request_id", "status", "status_desc",
                    preview("messages", 200).alias("user_message_preview"),
                    preview("response", 500).alias("response_preview")))


def latency_percentiles(c: str, probs: tuple[float, ...], times: str | None = None) -> Column:
    """Exact continuous percentiles (linear interpolation) of a column, whose values
    count as often as the column ``times`` says (once without it)."""
    return F.percentile(F.col(c), F.array(*[F.lit(p) for p in probs]), F.lit(1) if times is None else F.col(times))


def request_traces(typed: DataFrame) -> DataFrame:
    """One summary per request id: its request span, span counts and failures."""
    req_span = F.struct("event_ts", "duration_ms", "status_desc", "user_name")
    agg = (typed.filter(F.col("request_id").isNotNull())
           .groupBy("request_id").agg(
               F.max(F.when(is_request(), req_span)).alias("_req"),
               F.count(F.lit(1)).alias("spans"),
               F.count_if(F.coalesce(F.col("span_name").startswith(TOOL_SPAN_PREFIX), F.lit(False)))
               .alias("tool_calls"),
               F.count_if(is_error("tool_status")).alias("tool_errors"),
               F.count_if(is_error("sql_status")).alias("sql_errors")))
    return agg.select(
        "request_id", "_req.event_ts", "_req.duration_ms", "_req.status_desc", "_req.user_name",
        "spans", "tool_calls", "tool_errors", "sql_errors",
        (F.coalesce(F.col("_req.status_desc") == ERROR, F.lit(False))
         | (F.col("tool_errors") > 0) | (F.col("sql_errors") > 0)).alias("failed"))


def user_activity(typed: DataFrame) -> DataFrame:
    """Per user: requests, errors, latency percentiles, first and last request.

    Requests are counted per user and duration first, so that the busiest user's
    percentiles come from one row per distinct duration.
    """
    durations = typed.filter(is_request()).groupBy("user_name", "duration_ms").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_error("status_desc")).alias("errors"),
        F.min("event_ts").alias("first_seen"), F.max("event_ts").alias("last_seen"))
    agg = durations.groupBy("user_name").agg(
        latency_percentiles("duration_ms", (0.5, 0.95), "requests").alias("_p"),
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return agg.select("user_name", "requests", "errors",
                      round_ms(F.col("_p")[0]).alias("p50_ms"),
                      round_ms(F.col("_p")[1]).alias("p95_ms"), "first_seen", "last_seen")


def daily_agent_summary(typed: DataFrame, metering: DataFrame,
                        warehouse: str = DEFAULT_WAREHOUSE) -> DataFrame:
    """Per UTC day: request traffic, errors and p95 latency beside warehouse credits."""
    traffic = (typed.filter(is_request())
               .groupBy(F.to_date("event_ts").alias("event_day"))
               .agg(F.count(F.lit(1)).alias("requests"),
                    F.count_if(is_error("status_desc")).alias("errors"),
                    F.percentile(F.col("duration_ms"), F.lit(0.95)).alias("_p95")))
    credits = (metering.filter(F.col("warehouse_name") == warehouse)
               .groupBy(F.col("usage_date").alias("event_day"))
               .agg(F.sum("credits_used").cast("decimal(38,6)").alias("credits")))
    joined = traffic.join(credits, "event_day", "full_outer")
    return joined.select(
        "event_day",
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
        round_ms(F.col("_p95")).alias("p95_ms"), "credits")


def latency_percentiles_approx(typed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Hourly approximate latency percentiles of request spans.

    ``percentile_approx`` keeps a mergeable sketch per hour; each returned
    value is one of the hour's durations, with a rank error of at most
    1 / ``accuracy`` (0.0001 by default).
    """
    req = typed.filter(is_request() & F.col("duration_ms").isNotNull())
    agg = (req.groupBy(F.window("event_ts", "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("requests"),
                F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy).alias("_p")))
    return agg.select(F.col("w.start").alias("window_start"), "requests",
                      F.col("_p")[0].cast("long").alias("p50_ms"),
                      F.col("_p")[1].cast("long").alias("p95_ms"),
                      F.col("_p")[2].cast("long").alias("p99_ms"))


def distinct_users_approx(events: DataFrame, prefix: str = DEFAULT_PREFIX,
                          rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per UTC day and agent, over every agent's spans.

    HyperLogLog++ with relative standard deviation ``rsd`` (1% by default,
    exact for small counts), merged across tasks.
    """
    parsed = (events.select("event_ts", parse_attributes("record_attributes").alias("_ra"),
                            parse_attributes("resource_attributes").alias("_rs"))
              .filter(F.col("_ra").isNotNull()))
    return (parsed.groupBy(F.to_date("event_ts").alias("event_day"),
                           attr(F.col("_ra"), prefix + "object.name").alias("agent_name"))
            .agg(F.approx_count_distinct(attr(F.col("_rs"), prefix + "user.name"), rsd)
                 .alias("users"),
                 F.count(F.lit(1)).alias("spans")))


def tool_error_rates(typed: DataFrame) -> DataFrame:
    """Per UTC day and tool span: calls, custom-tool and SQL-tool failures, and
    the share of calls with either (percent, half-up to 2 places)."""
    calls = typed.filter(F.coalesce(F.col("span_name").startswith(TOOL_SPAN_PREFIX), F.lit(False)))
    agg = calls.groupBy(F.to_date("event_ts").alias("event_day"), "span_name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(is_error("tool_status")).alias("tool_errors"),
        F.count_if(is_error("sql_status")).alias("sql_errors"),
        F.count_if(is_error("tool_status", "sql_status")).alias("_failed"))
    return agg.select("event_day", "span_name", "calls", "tool_errors", "sql_errors",
                      pct_half_up("_failed", "calls", "decimal(5,2)").alias("error_rate_pct"))


# Reference queries in DuckDB SQL. ``TYPED_CTE`` is the typed-span view.

def _obj(c: str) -> str:
    return f"CASE WHEN (CASE WHEN json_valid({c}) THEN json_type({c}) END) = 'OBJECT' THEN {c} END"


def _key(doc: str, key: str) -> str:
    return f"json_extract_string({doc}, '$.\"{key}\"')"


_P = DEFAULT_PREFIX
TYPED_CTE = f"""
raw AS (SELECT event_ts, observed_ts, {_obj('record')} AS rec, {_obj('record_attributes')} AS ra,
               {_obj('resource_attributes')} AS rs FROM agent_events),
typed AS (
  SELECT event_ts, observed_ts, {_key('rec', 'name')} AS span_name,
         {_key('ra', _P + 'span_type')} AS span_type,
         {_key('ra', _P + 'agent.request_id')} AS request_id,
         CAST(round(TRY_CAST({_key('ra', _P + 'agent.duration')} AS DOUBLE)) AS BIGINT) AS duration_ms,
         """ + ",\n         ".join(
    f"{_key('ra', _P + key)} AS {name}" for name, key in ATTRIBUTE_COLUMNS[2:]) + f""",
         {_key('rs', _P + 'user.name')} AS user_name
  FROM raw WHERE {_key('ra', _P + 'object.name')} = '{DEFAULT_AGENT}')
"""


def _ms_sql(x: str) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(24,4)), 0) AS BIGINT)"


AGENT_EVENTS_TYPED_SQL = "WITH " + TYPED_CTE + "SELECT * FROM typed"

AGENT_LATENCY_SQL = "WITH " + TYPED_CTE + f"""
SELECT event_ts, request_id, duration_ms,
       CAST(round(CAST(duration_ms AS DECIMAL(20,0)) * 0.001, 2) AS DECIMAL(20,2)) AS duration_sec,
       status, status_code, status_desc, left(messages, 200) AS user_message_preview, user_name
FROM typed WHERE span_name = '{REQUEST_SPAN}'
"""

AGENT_ERRORS_SQL = "WITH " + TYPED_CTE + """
SELECT event_ts, request_id, tool_name, tool_status, tool_status_code, tool_status_desc AS error_detail,
       sql_query, sql_status_desc AS sql_error_detail, user_name
FROM typed WHERE tool_status = 'ERROR' OR sql_status = 'ERROR' OR status_desc = 'ERROR'
"""

AGENT_COST_SQL = f"""
SELECT usage_date, warehouse_name, credits_used, credits_used_compute, credits_used_cloud_services
FROM warehouse_metering WHERE warehouse_name = '{DEFAULT_WAREHOUSE}'
ORDER BY usage_date DESC, start_time DESC
"""

AGENT_TOOL_USAGE_SQL = "WITH " + TYPED_CTE + """
SELECT CAST(CAST(event_ts AS DATE) AS TIMESTAMP) AS event_date, span_name, count(*) AS call_count
FROM typed WHERE span_name LIKE 'ToolCall-%'
GROUP BY 1, 2 ORDER BY event_date DESC, call_count DESC, span_name
"""

AGENT_QUALITY_SQL = "WITH " + TYPED_CTE + f"""
SELECT event_ts, request_id, status, status_desc, left(messages, 200) AS user_message_preview,
       left(response, 500) AS response_preview
FROM typed WHERE span_name = '{REQUEST_SPAN}' AND span_type = 'record_root'
"""

REQUEST_TRACES_SQL = "WITH " + TYPED_CTE + f""",
g AS (
  SELECT request_id, count(*) AS spans,
         count(*) FILTER (WHERE span_name LIKE 'ToolCall-%') AS tool_calls,
         count(*) FILTER (WHERE tool_status = 'ERROR') AS tool_errors,
         count(*) FILTER (WHERE sql_status = 'ERROR') AS sql_errors
  FROM typed WHERE request_id IS NOT NULL GROUP BY request_id),
r AS (
  SELECT request_id, event_ts, duration_ms, status_desc, user_name FROM typed
  WHERE request_id IS NOT NULL AND span_name = '{REQUEST_SPAN}'
  QUALIFY row_number() OVER (PARTITION BY request_id
                             ORDER BY event_ts DESC, duration_ms DESC NULLS LAST,
                                      status_desc DESC NULLS LAST, user_name DESC NULLS LAST) = 1)
SELECT g.request_id, r.event_ts, r.duration_ms, r.status_desc, r.user_name, g.spans, g.tool_calls,
       g.tool_errors, g.sql_errors,
       coalesce(r.status_desc = 'ERROR', false) OR g.tool_errors > 0 OR g.sql_errors > 0 AS failed
FROM g LEFT JOIN r ON g.request_id = r.request_id
"""

USER_ACTIVITY_SQL = "WITH " + TYPED_CTE + f"""
SELECT user_name, count(*) AS requests, count(*) FILTER (WHERE status_desc = 'ERROR') AS errors,
       {_ms_sql('quantile_cont(duration_ms, 0.5)')} AS p50_ms,
       {_ms_sql('quantile_cont(duration_ms, 0.95)')} AS p95_ms,
       min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM typed WHERE span_name = '{REQUEST_SPAN}' GROUP BY user_name
"""

DAILY_AGENT_SUMMARY_SQL = "WITH " + TYPED_CTE + f""",
t AS (SELECT CAST(event_ts AS DATE) AS event_day, count(*) AS requests,
             count(*) FILTER (WHERE status_desc = 'ERROR') AS errors,
             quantile_cont(duration_ms, 0.95) AS p95
      FROM typed WHERE span_name = '{REQUEST_SPAN}' GROUP BY 1),
c AS (SELECT usage_date AS event_day, CAST(sum(credits_used) AS DECIMAL(38,6)) AS credits
      FROM warehouse_metering WHERE warehouse_name = '{DEFAULT_WAREHOUSE}' GROUP BY 1)
SELECT coalesce(t.event_day, c.event_day) AS event_day, CAST(coalesce(t.requests, 0) AS BIGINT) AS requests,
       CAST(coalesce(t.errors, 0) AS BIGINT) AS errors, {_ms_sql('t.p95')} AS p95_ms, c.credits
FROM t FULL OUTER JOIN c ON t.event_day = c.event_day
"""

TOOL_ERROR_RATES_SQL = "WITH " + TYPED_CTE + """,
g AS (SELECT CAST(event_ts AS DATE) AS event_day, span_name, count(*) AS calls,
             count(*) FILTER (WHERE tool_status = 'ERROR') AS tool_errors,
             count(*) FILTER (WHERE sql_status = 'ERROR') AS sql_errors,
             count(*) FILTER (WHERE tool_status = 'ERROR' OR sql_status = 'ERROR') AS f
      FROM typed WHERE span_name LIKE 'ToolCall-%' GROUP BY 1, 2)
SELECT event_day, span_name, calls, tool_errors, sql_errors,
       CAST(CAST((2 * 10000 * CAST(f AS HUGEINT) + calls) // (2 * calls) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(5,2)) AS error_rate_pct
FROM g
"""
