"""The approximate telemetry views stay within their stated error of the exact answers."""

from collections import defaultdict

from loanlens.operators import telemetry as tel
from loanlens.plans import monitoring as p_mon
from tests.support import data_dir, duckdb_rows

EXACT_DURATIONS_SQL = "WITH " + tel.TYPED_CTE + """
SELECT date_trunc('hour', event_ts) AS h, duration_ms FROM typed
WHERE span_name = 'AgentV2RequestResponseInfo' AND duration_ms IS NOT NULL
"""

EXACT_USERS_SQL = """
WITH e AS (SELECT event_ts,
                  CASE WHEN (CASE WHEN json_valid(record_attributes) THEN json_type(record_attributes) END)
                       = 'OBJECT' THEN record_attributes END AS ra,
                  CASE WHEN (CASE WHEN json_valid(resource_attributes) THEN json_type(resource_attributes) END)
                       = 'OBJECT' THEN resource_attributes END AS rs
           FROM agent_events)
SELECT CAST(event_ts AS DATE) AS d, json_extract_string(ra, '$."xo.telemetry.object.name"') AS agent,
       count(DISTINCT json_extract_string(rs, '$."xo.telemetry.user.name"')) AS users, count(*) AS spans
FROM e WHERE ra IS NOT NULL GROUP BY 1, 2
"""


def test_latency_percentiles_within_rank_error(spark):
    d = data_dir("sf0.01")
    _, rows = duckdb_rows(d, EXACT_DURATIONS_SQL)
    by_hour = defaultdict(list)
    for h, ms in rows:
        by_hour[h].append(ms)
    out = p_mon.latency_percentiles_approx(spark, d).collect()
    assert {r["window_start"] for r in out} == set(by_hour)
    for r in out:
        values = sorted(by_hour[r["window_start"]])
        n = len(values)
        assert r["requests"] == n
        for col, rank in (("p50_ms", 0.50), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            v = r[col]
            assert v in values
            below = sum(1 for x in values if x < v) / n
            at_most = sum(1 for x in values if x <= v) / n
            assert below - 0.01 <= rank <= at_most + 0.01, (r["window_start"], col, v)


def test_distinct_users_within_error(spark):
    d = data_dir("sf0.01")
    _, rows = duckdb_rows(d, EXACT_USERS_SQL)
    exact = {(day, agent): (users, spans) for day, agent, users, spans in rows}
    out = p_mon.distinct_users_approx(spark, d).collect()
    assert {(r["event_day"], r["agent_name"]) for r in out} == set(exact)
    for r in out:
        users, spans = exact[(r["event_day"], r["agent_name"])]
        assert r["spans"] == spans
        allowed = 1 if users < 20 else 0.05 * users
        assert abs(r["users"] - users) <= allowed
