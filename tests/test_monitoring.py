import datetime as dt
import json
from decimal import Decimal as D

from loanlens.operators import budget as bd
from loanlens.operators import telemetry as tel
from loanlens.sources.tables import SCHEMAS

AS_OF = "2026-03-15 12:00:00"
NOW = dt.datetime(2026, 3, 15, 12, 0, 0)
P = "xo.telemetry."


def span(ts, name="AgentV2RequestResponseInfo", duration=None, desc="OK", tool=None, user="u1",
         agent="MORTGAGE_UNDERWRITING_ASSISTANT", req="r1"):
    """A made-up telemetry span row."""
    attrs = {P + "object.name": agent, P + "agent.request_id": req, P + "span_type": "record_root",
             P + "agent.status.description": desc}
    if duration is not None:
        attrs[P + "agent.duration"] = duration
    if tool is not None:
        attrs[P + "agent.tool.custom_tool.status"] = tool
    return (ts, ts, json.dumps({"name": name}), json.dumps(attrs), json.dumps({P + "user.name": user}))


def events(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["agent_events"])


def test_typed_spans_parse_flat_keys_and_durations(spark):
    rows = [span(NOW, duration=812.5), span(NOW, duration="812.4"), span(NOW, duration="x"),
            span(NOW, agent="OTHER"), span(NOW)[:3] + ('{"truncated": ',) + span(NOW)[4:]]
    typed = tel.agent_events_typed(events(spark, rows)).collect()
    assert [r["duration_ms"] for r in typed] == [813, 812, None]
    assert {r["user_name"] for r in typed} == {"u1"}


def test_budget_example(spark):
    def meter(day, credits, wh="MORTGAGE_WH"):
        start = dt.datetime(2026, 1, 1) + dt.timedelta(days=day)
        return (start, start + dt.timedelta(hours=1), start.date(), wh, D(credits), D(credits), D("0"))
    metering = spark.createDataFrame(
        [meter(0, "49"), meter(1, "1"), meter(2, "50"), meter(31, "10"), meter(3, "500", "OTHER_WH")],
        SCHEMAS["warehouse_metering"])
    rtags = spark.createDataFrame([("MORTGAGE_WH", "cost_center", "mortgage-agent"),
                                   ("MORTGAGE_WH", "team", "lending")], SCHEMAS["resource_tags"])
    btags = spark.createDataFrame([("B", "cost_center", "mortgage-agent", D("100"), 50),
                                   ("B", "team", "lending", D("100"), 50)], SCHEMAS["budget_tags"])
    out = sorted((r["action"], str(r["action_ts"]), str(r["budget_month"]), r["spend_to_date"])
                 for r in bd.budget_status(metering, rtags, btags).collect())
    assert out == [("notify", "2026-01-02 00:00:00", "2026-01-01", D("50")),
                   ("reinstate", "2026-02-01 00:00:00", "2026-02-01", D("0")),
                   ("revoke", "2026-01-03 00:00:00", "2026-01-01", D("100"))]
    spend = {(r["usage_date"].day, r["credits"]) for r in bd.attribute_spend(metering, rtags, btags).collect()}
    assert (1, D("49")) in spend  # two matching tags still charge the row once


def test_budget_crossings_match_brute_force(spark):
    import random
    rnd = random.Random(11)
    start = dt.datetime(2026, 1, 1)
    rows = []
    for _ in range(300):  # made-up metering rows at arbitrary minutes, ties included
        t = start + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 70, 7))
        c = D(rnd.randrange(1, 200)) / 100
        rows.append((t, t + dt.timedelta(hours=1), t.date(), "MORTGAGE_WH", c, c, D("0")))
    metering = spark.createDataFrame(rows, SCHEMAS["warehouse_metering"]).repartition(5)
    rtags = spark.createDataFrame([("MORTGAGE_WH", "cc", "x")], SCHEMAS["resource_tags"])
    btags = spark.createDataFrame([("B", "cc", "x", D("40"), 50)], SCHEMAS["budget_tags"])
    got = sorted((r["action"], r["action_ts"], r["spend_to_date"])
                 for r in bd.budget_status(metering, rtags, btags).collect() if r["action"] != "reinstate")
    want = []
    for month in sorted({(r[0].year, r[0].month) for r in rows}):
        mrows = sorted((r[0], r[4]) for r in rows if (r[0].year, r[0].month) == month)
        times = sorted({t for t, _ in mrows})
        for action, thr in (("notify", D("20")), ("revoke", D("40"))):
            for t in times:
                spent = sum(c for u, c in mrows if u <= t)
                if spent >= thr:
                    want.append((action, t, spent))
                    break
    assert got == sorted(want)


def test_request_trace_picks_latest_request_span(spark):
    t = NOW - dt.timedelta(hours=2)
    rows = [span(t, duration=100, req="r1", user="early"),
            span(t + dt.timedelta(seconds=5), duration=None, req="r1", user="late-null"),
            span(t + dt.timedelta(seconds=5), duration=300, req="r1", user="late-300"),
            span(t, name="ToolCall-policy_search", tool="ERROR", req="r1"),
            span(t, name="ToolCall-data_to_chart", req="r2")]
    out = {r["request_id"]: r for r in tel.request_traces(tel.agent_events_typed(events(spark, rows))).collect()}
    r1 = out["r1"]
    assert (r1["user_name"], r1["duration_ms"], r1["spans"], r1["tool_calls"], r1["tool_errors"]) == \
        ("late-300", 300, 4, 1, 1)
    assert r1["failed"] is True
    r2 = out["r2"]
    assert r2["event_ts"] is None and r2["failed"] is False and r2["tool_calls"] == 1


def test_daily_summary_fills_missing_sides(spark):
    day1 = dt.datetime(2026, 3, 1, 9)
    typed = tel.agent_events_typed(events(spark, [span(day1, duration=100, desc="ERROR")]))
    start = dt.datetime(2026, 3, 2, 1)
    metering = spark.createDataFrame(
        [(start, start + dt.timedelta(hours=1), start.date(), "MORTGAGE_WH", D("2"), D("2"), D("0")),
         (start, start + dt.timedelta(hours=1), start.date(), "mortgage_wh", D("9"), D("9"), D("0"))],
        SCHEMAS["warehouse_metering"])
    out = {str(r["event_day"]): r for r in tel.daily_agent_summary(typed, metering).collect()}
    assert (out["2026-03-01"]["requests"], out["2026-03-01"]["errors"], out["2026-03-01"]["p95_ms"],
            out["2026-03-01"]["credits"]) == (1, 1, 100, None)
    assert (out["2026-03-02"]["requests"], out["2026-03-02"]["errors"], out["2026-03-02"]["p95_ms"],
            out["2026-03-02"]["credits"]) == (0, 0, None, D("2"))


def test_tool_usage_newest_day_then_busiest_tool(spark):
    d1, d2 = dt.datetime(2026, 3, 1, 8), dt.datetime(2026, 3, 2, 8)
    rows = ([span(d1, name="ToolCall-policy_search")] * 3 + [span(d1, name="ToolCall-data_to_chart")]
            + [span(d2, name="ToolCall-mortgage_analyst")] + [span(d2, name="toolcall-lowercase")])
    out = [(str(r["event_date"]), r["span_name"], r["call_count"])
           for r in tel.agent_tool_usage(tel.agent_events_typed(events(spark, rows))).collect()]
    assert out == [("2026-03-02 00:00:00", "ToolCall-mortgage_analyst", 1),
                   ("2026-03-01 00:00:00", "ToolCall-policy_search", 3),
                   ("2026-03-01 00:00:00", "ToolCall-data_to_chart", 1)]


def test_latency_seconds_round_half_up_and_previews_count_characters(spark):
    rows = [span(NOW, duration=d) for d in (1005, 1004, 999)]
    msg = "é" * 250  # made-up user message of two-byte characters
    attrs = json.loads(rows[0][3])
    attrs[P + "agent.messages"] = msg
    rows[0] = rows[0][:3] + (json.dumps(attrs),) + rows[0][4:]
    out = tel.agent_latency(tel.agent_events_typed(events(spark, rows))).collect()
    assert sorted(r["duration_sec"] for r in out) == [D("1.00"), D("1.00"), D("1.01")]
    preview = [r["user_message_preview"] for r in out if r["duration_ms"] == 1005][0]
    assert preview == "é" * 200


def test_shares_of_users_add_up_to_the_credits(spark):
    """Hours without requests, without time, and without credits."""
    from loanlens.operators import budget as bd
    t = dt.datetime(2026, 3, 1, 22)
    at = lambda hours: t + dt.timedelta(hours=hours)
    spans = [span(at(0), duration=100, user="a"), span(at(0.5), duration=300, user="b"), span(at(0.9), user="a"),
             span(at(1), duration=-5, user="a"), span(at(4), duration=10, user="c")]
    metered = [(at(h), at(h + 1), at(h).date(), "MORTGAGE_WH", D(c), D(c), None) for h, c in ((0, "4"), (0, "4"), (1, "3"), (2, "5"))]
    got = bd.charge_users(tel.agent_events_typed(events(spark, spans)), spark.createDataFrame(metered, SCHEMAS["warehouse_metering"]))
    first, second = t.date(), t.date() + dt.timedelta(1)
    assert {tuple(r) for r in got.collect()} == {(first, "a", 3, 2.0), (first, "b", 1, 6.0), (first, None, 0, 3.0),
                                                 (second, None, 0, 5.0), (second, "c", 1, 0.0)}
