from decimal import Decimal as D

from pyspark.sql import functions as F

from loanlens.operators import flagging as fl
from loanlens.operators import governance as gov
from loanlens.operators import underwriting as uw
from tests import edge_rows as er


def test_ratios_round_half_up_then_compare(spark):
    m = er.by_id(uw.application_metrics(er.loans(spark), er.applicants(spark)))
    assert m["L1"]["ltv_ratio"] == D("80.00")
    assert m["L2"]["ltv_ratio"] == D("80.01")
    assert m["L4"]["ltv_ratio"] == D("90.01")
    assert m["L5"]["ltv_ratio"] is None
    assert m["L7"]["ltv_ratio"] == D("72.00")
    assert m["L1"]["dti_ratio"] == D("40.00")
    assert m["L4"]["dti_ratio"] == D("40.01")
    assert m["L5"]["dti_ratio"] is None
    assert "L9" not in m  # no applicant: dropped by the inner join


def test_shipped_and_full_breaches(spark):
    apps, people = er.loans(spark), er.applicants(spark)
    shipped = er.by_id(uw.compliance_breaches(apps, people, as_of="2026-01-10 00:00:00"))
    assert {k: list(v["breach_flags"]) for k, v in shipped.items()} == {
        "L2": ["LTV_BREACH"], "L4": ["LTV_BREACH", "DTI_BREACH"]}
    full = er.by_id(uw.compliance_breaches(apps, people, full_rules=True))
    assert {k: list(v["breach_flags"]) for k, v in full.items()} == {
        "L2": ["LTV_BREACH"],
        "L4": ["LTV_BREACH", "DTI_BREACH", "CREDIT_SCORE_BREACH"],
        "L5": ["INCOME_MULTIPLE_BREACH"],
        "L6": ["CREDIT_SCORE_BREACH"],
        "L7": ["INCOME_MULTIPLE_BREACH"],
    }
    assert all(str(r["flagged_at"]) == "2026-01-10 00:00:00" for r in shipped.values())


def test_portfolio_report_mixed_grains(spark):
    report = uw.portfolio_risk_report(er.loans(spark), er.applicants(spark), er.logs(spark))
    rows = {(r["employment_type"], r["loan_purpose"]): r for r in report.collect()}
    payg_inv = rows[("PAYG", "Investment")]
    assert payg_inv["total_applications"] == 3
    assert payg_inv["total_exposure"] == D("620018.00")
    assert round(payg_inv["avg_ltv_ratio"], 4) == 103.3367
    assert payg_inv["declined_exposure"] == D("300000.00")
    assert round(payg_inv["decline_ratio_pct"], 4) == 48.3857
    assert payg_inv["avg_credit_score"] == 723
    assert payg_inv["total_exceptions"] is None
    payg_oo = rows[("PAYG", "Owner-Occupier")]
    assert payg_oo["total_exposure"] == D("1080010.01")
    assert round(payg_oo["avg_ltv_ratio"], 4) == 84.0033
    assert payg_oo["total_exceptions"] == 2
    se_oo = rows[("Self-Employed", "Owner-Occupier")]
    assert se_oo["avg_ltv_ratio"] is None and se_oo["avg_credit_score"] == 679.5
    # the first row has the highest decline ratio
    assert report.first()["decline_ratio_pct"] == payg_inv["decline_ratio_pct"]


def test_exposures_sum_to_total(spark):
    apps, people, logs = er.loans(spark), er.applicants(spark), er.logs(spark)
    report = uw.portfolio_risk_report(apps, people, logs)
    total = report.agg(F.sum("total_exposure")).first()[0]
    direct = (apps.join(people, "applicant_id").agg(F.sum("loan_amount")).first()[0])
    assert total == direct


def test_restricted_role_sees_only_ltv_breaches(spark):
    role = "MORTGAGE_AGENT_USER"
    apps = gov.governed_loan_applications(er.loans(spark), role)
    assert sorted(r[0] for r in apps.select("application_id").collect()) == ["L3", "L4", "L5", "L7", "L9"]
    breaches = uw.compliance_breaches(apps, gov.governed_applicant_profiles(er.applicants(spark), role))
    rows = breaches.collect()
    assert [(r["application_id"], list(r["breach_flags"])) for r in rows] == [("L4", ["LTV_BREACH"])]
    assert rows[0]["full_name"] == "***MASKED***" and rows[0]["dti_ratio"] is None


def test_rule_assessment_unknown_on_null(spark):
    rules = spark.createDataFrame(
        [("LTV-OO", "ltv_ratio", ">", D("90.00"), "Owner-Occupier", None, "LTV Limits"),
         ("DTI-ALL", "dti_ratio", ">", D("40.00"), None, None, "DTI Thresholds"),
         ("CS-SE", "credit_score", "<", D("680.00"), None, "Self-Employed", "Credit Score Rules")],
        "rule_id string, metric string, op string, threshold decimal(10,2), loan_purpose string, "
        "employment_type string, doc_category string")
    out = uw.evaluate_applications(er.loans(spark), er.applicants(spark), rules)
    got = {(r["application_id"], r["rule_id"]): r["verdict"] for r in out.collect()}
    assert got[("L5", "LTV-OO")] == "unknown"
    assert got[("L5", "DTI-ALL")] == "unknown"
    assert got[("L4", "LTV-OO")] == "violation"
    assert got[("L3", "LTV-OO")] == "pass"
    assert got[("L6", "CS-SE")] == "violation"
    assert ("L2", "LTV-OO") not in got  # Investment: rule does not apply


def test_detection_and_flagging(spark):
    apps = er.loans(spark)
    violations = fl.detect_ltv_violations(apps)
    got = {r["application_id"]: r["reason"] for r in violations.collect()}
    assert got == {
        "L4": "Auto-detected LTV violation: LTV ratio 90.01% exceeds 90% policy limit",
        "L9": "Auto-detected LTV violation: LTV ratio 95.00% exceeds 90% policy limit"}


def test_flag_requests_unknown_and_repeated(spark):
    import datetime as dt
    at = dt.datetime(2026, 1, 6)
    requests = spark.createDataFrame(
        [(1, "L8", "made-up reason", "tester", at), (1, "L8", "made-up reason", "tester", at),
         (2, "NOPE", "made-up reason", "tester", at)],
        "request_id long, application_id string, reason string, requested_by string, "
        "requested_at timestamp_ntz")
    apps = er.loans(spark)
    result = fl.flag_exceptions(requests, apps, run_id="test")
    outcomes = sorted((r["request_id"], r["flagged"], r["message"]) for r in result.outcomes.collect())
    assert outcomes == [
        (1, True, "Application L8 successfully flagged for exception review. Reason: made-up reason"),
        (1, True, "Application L8 successfully flagged for exception review. Reason: made-up reason"),
        (2, False, "Error: Application NOPE not found in LOAN_APPLICATIONS.")]
    logs = result.new_logs.collect()
    assert len(logs) == 2 and len({r["log_id"] for r in logs}) == 2
    again = fl.flag_exceptions(requests, apps, run_id="test").new_logs.collect()
    assert {r["log_id"] for r in again} == {r["log_id"] for r in logs}
    updated = fl.apply_status(apps, result.flagged_ids)
    assert updated.count() == apps.count()
    assert er.by_id(updated)["L8"]["status"] == "Exception Review"
    status = er.by_id(fl.current_application_status(apps, result.new_logs))
    assert status["L8"]["current_status"] == "Exception Review"
    assert status["L8"]["exception_count"] == 2
    assert status["L1"]["current_status"] == "Pending"


def test_results_do_not_depend_on_partitioning(spark):
    apps, people = er.loans(spark), er.applicants(spark)
    one = uw.compliance_breaches(apps.coalesce(1), people.coalesce(1), as_of="2026-01-01")
    many = uw.compliance_breaches(apps.repartition(7), people.repartition(5), as_of="2026-01-01")
    assert sorted(one.collect()) == sorted(many.collect())


def test_copies_are_numbered_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(fl, "COPY_CHUNK", 3)
    df = spark.createDataFrame([("a",)] * 10 + [("b",)] * 3 + [("c",)], "k string")
    out = sorted((r["k"], r["_occurrence"]) for r in fl.numbered_copies(df, ["k"]).collect())
    assert out == [("a", i) for i in range(1, 11)] + [("b", i) for i in range(1, 4)] + [("c", 1)]


def test_rule_matching_without_broadcast_agrees(spark):
    rules = spark.createDataFrame(
        [("LTV-OO", "ltv_ratio", ">", D("90.00"), "Owner-Occupier", None, "LTV Limits"),
         ("DTI-ALL", "dti_ratio", ">", D("40.00"), None, None, "DTI Thresholds"),
         ("CS-SE", "credit_score", "<", D("680.00"), None, "Self-Employed", "Credit Score Rules"),
         ("X-BOTH", "loan_to_income", ">", D("5.00"), "Investment", "Self-Employed", None)],
        "rule_id string, metric string, op string, threshold decimal(10,2), loan_purpose string, "
        "employment_type string, doc_category string")
    apps, people = er.loans(spark), er.applicants(spark)
    broadcast = sorted(uw.evaluate_applications(apps, people, rules).collect())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # every join shuffles
    try:
        shuffled = sorted(uw.evaluate_applications(apps, people, rules).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert broadcast == shuffled and len(broadcast) > 0
    assert ("L6", "X-BOTH") in {(r["application_id"], r["rule_id"]) for r in shuffled}


def test_flagging_without_broadcast_agrees(spark):
    import datetime as dt
    at = dt.datetime(2026, 1, 6)
    requests = spark.createDataFrame(
        [(1, "L8", "made-up reason", "tester", at), (2, "NOPE", None, "tester", at), (3, None, "r", "t", at)],
        "request_id long, application_id string, reason string, requested_by string, "
        "requested_at timestamp_ntz")
    apps = er.loans(spark)
    narrowed = sorted(fl.flag_exceptions(requests, apps).outcomes.collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # every join shuffles
    try:
        full = sorted(fl.flag_exceptions(requests, apps).outcomes.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert narrowed == full
    assert [r["flagged"] for r in sorted(full, key=lambda r: r["request_id"])] == [True, False, False]


def test_review_queue_oldest_first_with_unlogged_last(spark):
    import datetime as dt
    from decimal import Decimal as D2
    from loanlens.sources.tables import SCHEMAS
    t = dt.datetime(2026, 2, 1)
    apps = spark.createDataFrame(
        [("Q1", "A1", D2("100"), D2("200"), "Investment", "Pending", t),
         ("Q2", "A1", D2("100"), D2("200"), "Investment", "Exception Review", t),
         ("Q3", "A1", D2("100"), D2("0"), "Investment", "Pending", t),
         ("Q3", "A1", D2("150"), D2("300"), "Investment", "Pending", t + dt.timedelta(days=1))],
        SCHEMAS["loan_applications"])
    logs = spark.createDataFrame(
        [("g1", "Q1", "made-up reason late", t + dt.timedelta(days=3)),
         ("g2", "Q3", "made-up reason early", t + dt.timedelta(days=2))], SCHEMAS["exception_logs"])
    rows = fl.exception_review_queue(apps, logs).collect()
    assert [r["application_id"] for r in rows] == ["Q3", "Q1", "Q2"]
    q3 = rows[0]
    assert (q3["loan_amount"], q3["ltv_ratio"], q3["latest_reason"]) == (D2("150.00"), D2("50.00"),
                                                                         "made-up reason early")
    assert rows[2]["last_flagged_at"] is None and rows[2]["exception_count"] == 0


def test_exposure_and_status_defaults(spark):
    import datetime as dt
    from decimal import Decimal as D2
    from loanlens.sources.tables import SCHEMAS
    t = dt.datetime(2026, 2, 1)
    rows = [("E1", "APL-0000000", D2("100"), D2("200"), "Investment", "Pending", t)] * 3 + [
        ("E2", "APL-0000000", D2("400"), D2("200"), "Investment", "Approved", t),
        ("E3", "APL-0000000", D2("900"), D2("100"), "Investment", "Declined", t),
        ("E4", "NOBODY", None, D2("0"), "Investment", None, t)]
    apps = spark.createDataFrame(rows, SCHEMAS["loan_applications"])
    people = spark.createDataFrame([("APL-0000000", "Desk", D2("1"), 700, "PAYG", D2("1"))],
                                   SCHEMAS["applicant_profiles"])
    exp = {r["applicant_id"]: r for r in uw.applicant_exposure(apps, people).collect()}
    desk = exp["APL-0000000"]
    assert (desk["loans"], desk["distinct_applications"], desk["total_exposure"], desk["max_loan_amount"],
            desk["max_ltv_ratio"], desk["has_profile"]) == (4, 2, D2("700.00"), D2("400.00"), D2("200.00"), True)
    assert "NOBODY" not in exp  # a NULL status is not live
    status = {r["application_id"]: r for r in fl.current_application_status(apps, er.logs(spark)).collect()}
    assert status["E4"]["base_status"] == "Pending" and status["E4"]["current_status"] == "Pending"
