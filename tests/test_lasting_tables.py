"""Tables that jobs keep under one output folder, over small made-up input."""

import datetime as dt
from decimal import Decimal as D

from loanlens.plans import flagging, ingest, monitoring, quality
from loanlens.sources.tables import SCHEMAS, table_path
from tests.test_monitoring import span

NOON = dt.datetime(2026, 3, 15, 12)


def land(spark, folder, **tables):
    """Add rows to the tables of ``folder``."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(table_path(str(folder), name))


def loan(key, amount, status="Pending"):
    return (key, "p1", D(amount), D(100), "Owner Occupier", status, NOON)


def status(spark, tables, out):
    return {r["application_id"]: r["current_status"]
            for r in flagging.current_application_status(spark, tables, out).collect()}


def test_flags_change_the_status_once(spark, tmp_path):
    tables, out = str(tmp_path / "in"), str(tmp_path / "out")
    land(spark, tables, loan_applications=[loan("a", 50), loan("b", 95), loan("c", 50)], exception_logs=[],
         flag_requests=[(1, "a", "income unclear", "desk", NOON), (2, "x", "unknown loan", "desk", NOON)])
    assert set(status(spark, tables, out).values()) == {"Pending"}
    for _ in range(2):
        outcomes = flagging.flag_exceptions(spark, tables, out).collect()
        assert {r["request_id"]: r["flagged"] for r in outcomes} == {1: True, 2: False}
        assert status(spark, tables, out) == {"a": "Exception Review", "b": "Pending", "c": "Pending"}
    assert [r["application_id"] for r in flagging.detect_ltv_violations(spark, tables, out).collect()] == ["b"]
    assert flagging.detect_ltv_violations(spark, tables, out).count() == 0
    assert status(spark, tables, out) == {"a": "Exception Review", "b": "Exception Review", "c": "Pending"}
    history = flagging.exception_history(spark, tables, out).collect()
    assert {r["application_id"]: r["log_count"] for r in history} == {"a": 1, "b": 1}
    runs = spark.read.parquet(out + "/ltv_detection_runs").collect()
    assert sorted(r["requests_raised"] for r in runs) == [0, 1]


def test_logs_grow_and_alerts_read_the_stored_baseline(spark, tmp_path):
    tables, out = str(tmp_path / "in"), str(tmp_path / "out")
    early, late = NOON - dt.timedelta(hours=5), NOON - dt.timedelta(minutes=5)
    land(spark, tables, agent_events=[span(early, duration=100), span(late, duration=1000), span(late, duration=1000)],
         warehouse_metering=[(t, t, t.date(), "MORTGAGE_WH", D(c), D(c), D(0)) for t, c in ((early, 1), (late, 9))],
         loan_applications=[loan("a", 50)], applicant_profiles=[])
    assert monitoring.latency_alert(spark, tables).count() == 0  # compared with the present
    monitoring.baseline_metrics(spark, tables, NOON - dt.timedelta(hours=2), out)
    alert = monitoring.latency_alert(spark, tables, output_dir=out).collect()
    assert [(r["observed"], r["threshold"]) for r in alert] == [(1000.0, 200.0)]
    cost = monitoring.cost_alert(spark, tables, output_dir=out).collect()
    assert [(r["observed"], r["threshold"]) for r in cost] == [(D(10), D(2))]
    for hour, requests in ((12, 2), (8, 1)):
        row = monitoring.health_check(spark, tables, NOON.replace(hour=hour), out).collect()
        assert [r["requests_last_hour"] for r in row] == [requests]
        assert quality.quality_run(spark, tables, NOON.replace(hour=hour), out).count() == 8
    assert spark.read.parquet(out + "/health_check_log").count() == 2
    assert spark.read.parquet(out + "/quality_results").count() == 16


def test_audit_table_takes_each_log_once(spark, tmp_path):
    tables, out = str(tmp_path / "in"), str(tmp_path / "out")
    land(spark, tables, exception_logs=[("1", "a", "late", NOON), ("1", "a", "late", NOON)])
    ingest.ingest_exception_logs(spark, tables, out)
    land(spark, tables, exception_logs=[("2", "b", "income", NOON)])
    assert ingest.ingest_exception_logs(spark, tables, out).count() == 2
    assert sorted(r["log_id"] for r in spark.read.parquet(out + "/audit_log").collect()) == ["1", "2"]
