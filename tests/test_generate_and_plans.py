from loanlens.operators import telemetry as tel
from loanlens.operators import underwriting as uw
from loanlens.sources.tables import read_table
from tests.support import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    d = data_dir("sf0.001")
    apps = read_table(spark, d, "loan_applications")
    people = read_table(spark, d, "applicant_profiles")
    plan = _plan(uw.compliance_breaches(apps, people, as_of="2026-01-01"))
    assert "PushedFilters: [In(status" in plan or "PushedFilters: [IsNotNull(status), In(status" in plan
    assert "submitted_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_no_python_in_hot_paths(spark):
    d = data_dir("sf0.001")
    typed = tel.agent_events_typed(read_table(spark, d, "agent_events"))
    for df in [tel.request_traces(typed), uw.portfolio_risk_report(
            read_table(spark, d, "loan_applications"), read_table(spark, d, "applicant_profiles"),
            read_table(spark, d, "exception_logs"))]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
