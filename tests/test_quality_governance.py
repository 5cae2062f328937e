import datetime as dt
from decimal import Decimal as D

from loanlens.functions import masks
from loanlens.operators import governance as gov
from loanlens.operators import quality as q
from loanlens.sources import ingest
from loanlens.sources.tables import SCHEMAS
from tests import edge_rows as er


def _one(df):
    return df.first()["violations"]


def test_ltv_and_orphan_checks_on_edge_rows(spark):
    apps, people = er.loans(spark), er.applicants(spark)
    assert _one(q.ltv_out_of_range(apps)) == 1  # L8
    assert _one(q.orphan_applications(apps, people)) == 1  # L9


def test_application_checks_on_dirty_rows(spark):
    t = dt.datetime(2026, 2, 1)
    rows = [(None, "A1", D("1.00"), D("2.00"), "Investment", "Pending", t),
            ("X", "A1", D("0.00"), D("2.00"), "Investment", "pending", t),
            ("X", "A1", D("-1.00"), D("2.00"), "Investment", None, t),
            ("X", "A1", D("5.00"), D("2.00"), "Investment", "Approved", t),
            ("Y", "A1", D("5.00"), D("0.00"), "Investment", "Approved", t)]
    apps = spark.createDataFrame(rows, SCHEMAS["loan_applications"])
    assert _one(q.null_application_id(apps)) == 1
    assert _one(q.duplicate_application_id(apps)) == 1
    assert _one(q.nonpositive_loan_amount(apps)) == 2
    assert _one(q.invalid_status(apps)) == 1
    assert _one(q.ltv_out_of_range(apps)) == 1


def test_applicant_checks_on_dirty_rows(spark):
    rows = [("P1", "n", D("1"), 299, "PAYG", D("1")), ("P2", "n", D("1"), 300, "Contractor", D("1")),
            ("P3", "n", D("1"), 850, None, D("1")), ("P4", "n", D("1"), 851, " PAYG", D("1"))]
    people = spark.createDataFrame(rows, SCHEMAS["applicant_profiles"])
    assert _one(q.invalid_credit_score(people)) == 2
    assert _one(q.invalid_employment_type(people)) == 2


def test_quality_run_has_one_row_per_check(spark):
    out = q.run_checks(er.loans(spark), er.applicants(spark), "2026-03-15 12:00:00").collect()
    assert sorted((r["check_name"], r["table_name"]) for r in out) == sorted(q.CHECK_TABLES.items())
    got = {r["check_name"]: r["measured_value"] for r in out}
    assert got["ltv_out_of_range"] == 1 and got["orphan_applications"] == 1
    assert {str(r["measured_at"]) for r in out} == {"2026-03-15 12:00:00"}


def test_score_bands(spark):
    scores = [579, 580, 669, 670, 739, 740, 799, 800, 851, None]
    df = spark.createDataFrame([(s,) for s in scores], "s int")
    got = [r[0] for r in df.select(masks.band_credit_score("s")).collect()]
    assert got == [450, 625, 625, 700, 700, 770, 770, 825, 450, 450]


def test_masking_twice_equals_once_and_keeps_rows(spark):
    role = "SOME_UNKNOWN_ROLE"
    people = er.applicants(spark)
    once = gov.governed_applicant_profiles(people, role)
    twice = gov.governed_applicant_profiles(once, role)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == people.count()
    assert [(f.name, f.dataType) for f in once.schema] == [(f.name, f.dataType) for f in people.schema]
    admin = gov.governed_applicant_profiles(people, "ACCOUNTADMIN")
    assert sorted(admin.collect()) == sorted(people.collect())
    # role names match exactly: a different case is a restricted role
    lower = gov.governed_applicant_profiles(people, "accountadmin").first()
    assert lower["full_name"] == "***MASKED***"


def test_ingest_labels_rejections_in_order(spark):
    long_name = "N" * 101
    rows = [("APL-1", long_name, None, 700, "PAYG", D("1")), ("APL-2", "ok", D("1"), 700, "PAYG", D("1"))]
    people = spark.createDataFrame(rows, SCHEMAS["applicant_profiles"])
    out = {r["applicant_id"]: r for r in ingest.conform(people, ingest.APPLICANT_RULES).collect()}
    assert list(out["APL-1"]["reject_reasons"]) == ["NULL_ANNUAL_INCOME", "LONG_FULL_NAME"]
    assert out["APL-1"]["valid"] is False and out["APL-2"]["valid"] is True
    assert out["APL-1"]["full_name"] == long_name


def test_ingest_applications_defaults_status(spark):
    t = dt.datetime(2026, 2, 1)
    rows = [("APP-1", "A1", D("1"), D("2"), "Investment", None, t)]
    apps = spark.createDataFrame(rows, SCHEMAS["loan_applications"])
    row = ingest.conform(apps, ingest.APPLICATION_RULES).first()
    assert row["status"] == "Pending" and row["valid"] is True


def test_governed_views_for_sql_users(spark):
    from loanlens.plans.governance import register_governed_views
    from tests.support import data_dir
    views = register_governed_views(spark, data_dir("sf0.001"), "MORTGAGE_AGENT_USER", suffix="_gov")
    assert "loan_applications_gov" in views and "applicant_profiles_gov" in views
    names = spark.sql("SELECT DISTINCT full_name FROM applicant_profiles_gov").collect()
    assert [r[0] for r in names] == ["***MASKED***"]
    purposes = spark.sql("SELECT DISTINCT loan_purpose, status FROM loan_applications_gov").collect()
    assert {r[0] for r in purposes} == {"Owner-Occupier"} and {r[1] for r in purposes} <= {"Pending", "Approved"}


def test_publish_as_view_or_snapshot(spark):
    import tempfile
    from loanlens.sources.sinks import publish
    df = er.loans(spark)
    publish(df, "loans_view")
    assert spark.table("loans_view").count() == 9
    path = tempfile.mkdtemp(prefix="pub-") + "/loans"
    snap = publish(df, "loans_snapshot", path)
    assert spark.read.parquet(path).count() == 9 and spark.table("loans_snapshot").count() == 9
    assert "parquet" in snap._jdf.queryExecution().executedPlan().toString().lower()


def test_governed_report_sees_banded_scores_and_no_declines(spark):
    from loanlens.operators import underwriting as uw
    role = "MORTGAGE_AGENT_USER"
    report = uw.portfolio_risk_report(gov.governed_loan_applications(er.loans(spark), role),
                                      gov.governed_applicant_profiles(er.applicants(spark), role),
                                      er.logs(spark)).collect()
    assert {r["loan_purpose"] for r in report} == {"Owner-Occupier"}
    assert all(r["declined_exposure"] == 0 for r in report)
    payg = {r["employment_type"]: r for r in report}["PAYG"]
    # banded PAYG scores: 700 -> 700, 619 -> 625, 850 -> 825
    assert payg["avg_credit_score"] == (700 + 625 + 825) / 3


def test_audit_ingest_drops_copies_and_checks_lengths(spark):
    t = dt.datetime(2026, 2, 1)
    rows = [("l1", "APP-1", "made-up reason", t), ("l1", "APP-1", "made-up reason", t),
            ("l2", "app-1 ", "R" * 2001, t), ("x" * 37, "APP-2", "ok", None)]
    logs = spark.createDataFrame(rows, SCHEMAS["exception_logs"])
    out = {r["log_id"]: r for r in ingest.conform_exception_logs(logs).collect()}
    assert len(out) == 3
    assert out["l1"]["valid"] and list(out["l1"]["reject_reasons"]) == []
    assert list(out["l2"]["reject_reasons"]) == ["LONG_FLAG_REASON"] and out["l2"]["application_id"] == "app-1 "
    assert list(out["x" * 37]["reject_reasons"]) == ["NULL_LOGGED_AT", "LONG_LOG_ID"]
