"""Data-quality checks: each counts the violations of one rule.

Every check is a one-row DataFrame with a ``violations`` column. The checks
of one table are computed together in a single scan where they can be
(``count_if`` aggregates); the duplicate and orphan checks need a grouping
or an anti join. ``run_checks`` binds the checks to their tables and emits
one measurement per table and check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.ratios import unrounded_ltv_above

ALLOWED_STATUSES = ("Pending", "Approved", "Declined", "Exception Review")
ALLOWED_EMPLOYMENT = ("PAYG", "Self-Employed")
SCORE_RANGE = (300, 850)


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


# Row-level conditions, by table, that a single aggregate can count.
APPLICATION_ROW_CHECKS = {
    "null_application_id": lambda: F.col("application_id").isNull(),
    "nonpositive_loan_amount": lambda: F.col("loan_amount") <= 0,
    "ltv_out_of_range": lambda: F.col("loan_amount").isNotNull() & unrounded_ltv_above(1),
    "invalid_status": lambda: F.col("status").isNotNull() & ~F.col("status").isin(*ALLOWED_STATUSES),
}
APPLICANT_ROW_CHECKS = {
    "invalid_credit_score": lambda: ((F.col("credit_score") < SCORE_RANGE[0])
                                     | (F.col("credit_score") > SCORE_RANGE[1])),
    "invalid_employment_type": lambda: (F.col("employment_type").isNotNull()
                                        & ~F.col("employment_type").isin(*ALLOWED_EMPLOYMENT)),
}


def _one(df: DataFrame, cond: Column) -> DataFrame:
    return df.agg(_count_if(cond).alias("violations"))


def null_application_id(apps: DataFrame) -> DataFrame:
    return _one(apps, APPLICATION_ROW_CHECKS["null_application_id"]())


def nonpositive_loan_amount(apps: DataFrame) -> DataFrame:
    return _one(apps, APPLICATION_ROW_CHECKS["nonpositive_loan_amount"]())


def ltv_out_of_range(apps: DataFrame) -> DataFrame:
    return _one(apps, APPLICATION_ROW_CHECKS["ltv_out_of_range"]())


def invalid_status(apps: DataFrame) -> DataFrame:
    return _one(apps, APPLICATION_ROW_CHECKS["invalid_status"]())


def invalid_credit_score(people: DataFrame) -> DataFrame:
    return _one(people, APPLICANT_ROW_CHECKS["invalid_credit_score"]())


def invalid_employment_type(people: DataFrame) -> DataFrame:
    return _one(people, APPLICANT_ROW_CHECKS["invalid_employment_type"]())


def duplicate_application_id(apps: DataFrame) -> DataFrame:
    """Distinct non-null ids that occur on two or more rows."""
    counts = (apps.filter(F.col("application_id").isNotNull())
              .groupBy("application_id").agg(F.count(F.lit(1)).alias("n")))
    return counts.agg(_count_if(F.col("n") > 1).alias("violations"))


def orphan_applications(apps: DataFrame, people: DataFrame) -> DataFrame:
    """Application rows whose applicant id matches no profile; a NULL id is an orphan."""
    ids = people.select("applicant_id").filter(F.col("applicant_id").isNotNull()).distinct()
    orphans = apps.select("applicant_id").join(ids, "applicant_id", "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("violations"))


CHECK_TABLES = {
    "null_application_id": "loan_applications",
    "duplicate_application_id": "loan_applications",
    "nonpositive_loan_amount": "loan_applications",
    "ltv_out_of_range": "loan_applications",
    "invalid_status": "loan_applications",
    "orphan_applications": "loan_applications",
    "invalid_credit_score": "applicant_profiles",
    "invalid_employment_type": "applicant_profiles",
}


def _long(wide: DataFrame, table: str, names: list[str]) -> DataFrame:
    return wide.select(F.lit(table).alias("table_name"), F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).alias("measured_value")) for n in names
    ])).alias("m")).select("table_name", "m.check_name", "m.measured_value")


def run_checks(apps: DataFrame, people: DataFrame, as_of) -> DataFrame:
    """All bound checks: ``(table_name, check_name, measured_value, measured_at)``.

    Row checks of a table share one scan; the grouped checks add one
    aggregation each.
    """
    app_wide = apps.agg(*[_count_if(f()).alias(n) for n, f in APPLICATION_ROW_CHECKS.items()])
    app_wide = app_wide.select(
        "*", duplicate_application_id(apps).scalar().alias("duplicate_application_id"),
        orphan_applications(apps, people).scalar().alias("orphan_applications"))
    people_wide = people.agg(*[_count_if(f()).alias(n) for n, f in APPLICANT_ROW_CHECKS.items()])
    app_names = list(APPLICATION_ROW_CHECKS) + ["duplicate_application_id", "orphan_applications"]
    measured = _long(app_wide, "loan_applications", app_names).unionByName(
        _long(people_wide, "applicant_profiles", list(APPLICANT_ROW_CHECKS)))
    return measured.withColumn("measured_at", F.lit(str(as_of)).cast("timestamp_ntz"))


# Reference queries in DuckDB SQL.
NULL_APPLICATION_ID_SQL = (
    "SELECT count(*) FILTER (WHERE application_id IS NULL) AS violations FROM loan_applications")
DUPLICATE_APPLICATION_ID_SQL = (
    "SELECT count(*) AS violations FROM (SELECT application_id FROM loan_applications "
    "WHERE application_id IS NOT NULL GROUP BY application_id HAVING count(*) > 1)")
INVALID_CREDIT_SCORE_SQL = (
    "SELECT count(*) FILTER (WHERE credit_score < 300 OR credit_score > 850) AS violations "
    "FROM applicant_profiles")
NONPOSITIVE_LOAN_AMOUNT_SQL = (
    "SELECT count(*) FILTER (WHERE loan_amount <= 0) AS violations FROM loan_applications")
LTV_OUT_OF_RANGE_SQL = (
    "SELECT count(*) FILTER (WHERE property_value <> 0 AND loan_amount IS NOT NULL AND "
    "((property_value > 0 AND loan_amount > property_value) OR "
    "(property_value < 0 AND loan_amount < property_value))) AS violations FROM loan_applications")
INVALID_STATUS_SQL = (
    "SELECT count(*) FILTER (WHERE status NOT IN ('Pending', 'Approved', 'Declined', "
    "'Exception Review')) AS violations FROM loan_applications")
ORPHAN_APPLICATIONS_SQL = (
    "SELECT count(*) AS violations FROM loan_applications a WHERE a.applicant_id IS NULL OR "
    "NOT EXISTS (SELECT 1 FROM applicant_profiles p WHERE p.applicant_id = a.applicant_id)")
INVALID_EMPLOYMENT_TYPE_SQL = (
    "SELECT count(*) FILTER (WHERE employment_type NOT IN ('PAYG', 'Self-Employed')) AS violations "
    "FROM applicant_profiles")

_CHECK_SQL = {
    "null_application_id": NULL_APPLICATION_ID_SQL,
    "duplicate_application_id": DUPLICATE_APPLICATION_ID_SQL,
    "nonpositive_loan_amount": NONPOSITIVE_LOAN_AMOUNT_SQL,
    "ltv_out_of_range": LTV_OUT_OF_RANGE_SQL,
    "invalid_status": INVALID_STATUS_SQL,
    "orphan_applications": ORPHAN_APPLICATIONS_SQL,
    "invalid_credit_score": INVALID_CREDIT_SCORE_SQL,
    "invalid_employment_type": INVALID_EMPLOYMENT_TYPE_SQL,
}

QUALITY_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{CHECK_TABLES[name]}' AS table_name, '{name}' AS check_name, "
    f"CAST(violations AS BIGINT) AS measured_value, TIMESTAMP '2026-03-15 12:00:00' AS measured_at "
    f"FROM ({sql})" for name, sql in _CHECK_SQL.items())
