"""Counter-offers and the exception workflow. Ids, names and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from loanlens.operators import lending_limits as limits
from loanlens.operators import underwriting as uw
from loanlens.plans import flagging as p_flag
from loanlens.plans import underwriting as p_uw
from loanlens.sources.tables import SCHEMAS, read_tables
from tests.support import data_dir

T0 = dt.datetime(2026, 1, 10)


def test_offers_by_hand(spark):
    app = lambda i, who, loan, value: (i, who, D(loan), D(value), "Investment", "Pending", T0)
    apps = spark.createDataFrame([app("L1", "A", "260000.00", "275083.77"), app("L2", "low", "90000.00", "100000.00"),
                                  app("L3", "A", "70000.00", "100000.00"), app("L4", "A", "700000.00", "800000.00"),
                                  app("L5", "floor", "95000.00", "100000.00"), app("L6", "nobody", "95000.00", "100000.00")],
                                 SCHEMAS["loan_applications"])
    person = lambda i, income, score, kind: (i, "Made Up", D(income), score, kind, D("0.00"))
    people = spark.createDataFrame([person("A", "100000.00", 700, "PAYG"), person("low", "100000.00", 500, "PAYG"),
                                    person("floor", "100000.00", 700, "Self-Employed")], SCHEMAS["applicant_profiles"])
    rules = spark.createDataFrame([
        ("ltv", "ltv_ratio", ">", D("80.00"), None, None, "x"), ("income", "loan_to_income", ">", D("6.00"), None, None, "x"),
        ("score", "credit_score", "<", D("620.00"), None, None, "x"), ("least", "ltv_ratio", "<", D("85.00"), None, "Self-Employed", "x")],
        SCHEMAS["lending_rules"])
    got = {r["application_id"]: (r["broken_rules"], r["offer_amount"], r["reduction"]) for r in limits.counter_offers(apps, people, rules).collect()}
    assert got == {"L1": (["ltv"], D("220080.77"), D("39919.23")), "L2": (["ltv", "score"], None, None),
                   "L4": (["income", "ltv"], D("600499.99"), D("99500.01")), "L5": (["ltv"], None, None)}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_an_offer_breaks_no_rule_and_a_cent_more_does(spark, scale):
    apps, rules = read_tables(spark, data_dir(scale), "loan_applications", "lending_rules")
    people = p_uw.applicant_dedup(spark, data_dir(scale)).select(*SCHEMAS["applicant_profiles"].names)
    offers = p_uw.counter_offers(spark, data_dir(scale)).where("offer_amount IS NOT NULL").cache()
    latest = limits.latest_applications(apps, ["status", "applicant_id", "loan_amount", "property_value", "loan_purpose"])

    def breaking(cents: int) -> int:
        changed = latest.drop("loan_amount").join(offers.select("application_id", (F.col("offer_amount") + F.lit(D(cents) / 100)).cast("decimal(14,2)").alias("loan_amount")), "application_id")
        return uw.evaluate_applications(changed, people, rules).where("verdict = 'violation'").select("application_id").distinct().count()

    assert offers.count() > 0 and breaking(0) == 0 and breaking(1) == offers.count()


def test_later_reads_see_the_workflow(spark, tmp_path):
    tables, out = data_dir("odd"), str(tmp_path)
    after = {r["application_id"]: (r["status_after"], r["log_count"]) for r in p_flag.exception_workflow(spark, tables, out).collect()}
    now = {r["application_id"]: (r["current_status"], r["exception_count"]) for r in p_flag.current_application_status(spark, tables, out).collect()}
    assert after == now
    message = spark.read.parquet(f"{out}/ltv_scan_messages").first()["message"]
    assert message == f"LTV violation scan complete. Flagged {p_flag.detect_ltv_violations(spark, tables).count()} application(s)."
