import pytest

from loanlens.operators.metrics import APPLICANTS, APPLICATIONS, LENDING_MODEL, field_query, metric_query
from tests import edge_rows as er


def _tables(spark):
    return {APPLICANTS: er.applicants(spark), APPLICATIONS: er.loans(spark)}


def test_applicant_metric_by_loan_dimension_counts_applicant_once(spark):
    out = metric_query(LENDING_MODEL, _tables(spark), ["average FICO", "applicant_count"],
                       by=["job type"], where=[("purpose", "=", "Owner-Occupier")])
    rows = {r["employment_type"]: r for r in out.collect()}
    assert rows["PAYG"]["avg_credit_score"] == 659.5  # A1 once despite two such loans, and A2
    assert rows["PAYG"]["applicant_count"] == 2


def test_mixed_table_metrics_keep_their_grain(spark):
    out = metric_query(LENDING_MODEL, _tables(spark),
                       ["applicant_count", "number of applications", "total lending"],
                       by=["employment_type"]).collect()
    rows = {r["employment_type"]: r for r in out}
    # A5 has no loan but is an applicant; L9's applicant has no profile
    assert rows["PAYG"]["applicant_count"] == 3
    assert rows["PAYG"]["application_count"] == 6
    total = metric_query(LENDING_MODEL, _tables(spark), ["total_loan_amount"]).first()[0]
    assert sum(r["total_loan_amount"] for r in out) < total


def test_kpis_one_row_without_join(spark):
    out = metric_query(LENDING_MODEL, _tables(spark),
                       ["avg_credit_score", "application_count", "pending_count", "avg_ltv_ratio"])
    row = out.collect()
    assert len(row) == 1
    assert row[0]["application_count"] == 9 and row[0]["pending_count"] == 5


def test_field_query_cross_table_dti(spark):
    out = field_query(LENDING_MODEL, _tables(spark), ["app ID", "LTV", "DTI", "borrower name"],
                      where=[("LTV", ">", 80)]).collect()
    got = {r["application_id"]: (r["ltv_ratio"], r["dti_ratio"]) for r in out}
    assert set(got) == {"L2", "L3", "L4", "L8", "L9"}
    assert got["L9"][1] is None  # no profile: NULL DTI, row kept


def test_unknown_names_are_rejected(spark):
    with pytest.raises(KeyError):
        metric_query(LENDING_MODEL, _tables(spark), ["no such metric"])
    with pytest.raises(KeyError):
        metric_query(LENDING_MODEL, _tables(spark), ["LTV"])  # a field, not a metric


def test_applicant_id_resolves_to_each_metrics_table(spark):
    out = metric_query(LENDING_MODEL, _tables(spark), ["applicant_count", "application_count"],
                       by=["applicant_id"]).collect()
    rows = {r["applicant_id"]: r for r in out}
    assert rows["A1"]["application_count"] == 5 and rows["A1"]["applicant_count"] == 1
    assert rows["A5"]["application_count"] is None  # a profile without loans
    assert rows["A9"]["applicant_count"] is None  # loans without a profile
