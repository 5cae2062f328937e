"""Governed views: masks and the row filter applied at the scan.

Policies are bound to base columns, so they apply before any calculation:
a restricted role computing DTI gets NULL (income is masked), breaches can
only come from LTV, and means of credit scores are means of bands. The
published snapshots are for downstream consumers that must only see the
governed data.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import masks
from loanlens.operators import underwriting as uw


@dataclass(frozen=True)
class TablePolicy:
    """Masks by column and an optional row filter, each a function of the role."""
    column_masks: dict[str, Callable[[str, str | None], Column]] = field(default_factory=dict)
    row_filter: Callable[[str | None], Column] | None = None


# Policies bound to the core tables. Employment type stays visible on purpose.
POLICIES = {
    "applicant_profiles": TablePolicy(column_masks={
        "full_name": masks.mask_full_name,
        "annual_income": masks.mask_annual_income,
        "credit_score": masks.mask_credit_score,
        "monthly_debt_obligations": masks.mask_monthly_debt,
    }),
    "loan_applications": TablePolicy(row_filter=masks.loan_row_visible),
}


def apply_policies(df: DataFrame, table: str, role: str | None) -> DataFrame:
    """``df`` as ``role`` may see it: the table's row filter, then its masks.

    The column order and types are kept. For a privileged role the plan is
    unchanged, since the role is folded in as a constant.
    """
    policy = POLICIES.get(table, TablePolicy())
    out = df
    if policy.row_filter is not None:
        out = out.filter(policy.row_filter(role))
    if policy.column_masks:
        out = out.select(*[
            (policy.column_masks[c](c, role).cast(df.schema[c].dataType).alias(c)
             if c in policy.column_masks else F.col(c)) for c in df.columns])
    return out


def governed_applicant_profiles(people: DataFrame, role: str | None) -> DataFrame:
    return apply_policies(people, "applicant_profiles", role)


def governed_loan_applications(apps: DataFrame, role: str | None) -> DataFrame:
    return apply_policies(apps, "loan_applications", role)


# Reference queries in DuckDB SQL, for a restricted role.
GOVERNED_APPLICANT_PROFILES_SQL = """
SELECT applicant_id, '***MASKED***' AS full_name, CAST(NULL AS DECIMAL(12,2)) AS annual_income,
       CASE WHEN credit_score BETWEEN 800 AND 850 THEN 825
            WHEN credit_score BETWEEN 740 AND 799 THEN 770
            WHEN credit_score BETWEEN 670 AND 739 THEN 700
            WHEN credit_score BETWEEN 580 AND 669 THEN 625
            ELSE 450 END AS credit_score,
       employment_type, CAST(NULL AS DECIMAL(10,2)) AS monthly_debt_obligations
FROM applicant_profiles
"""

GOVERNED_LOAN_APPLICATIONS_SQL = """
SELECT * FROM loan_applications
WHERE loan_purpose = 'Owner-Occupier' AND status IN ('Pending', 'Approved')
"""


def _governed_sql(sql: str) -> str:
    """A reference query rewritten to read the governed views of both tables."""
    apps = f"({GOVERNED_LOAN_APPLICATIONS_SQL})"
    people = f"({GOVERNED_APPLICANT_PROFILES_SQL})"
    return (sql.replace("FROM loan_applications a", f"FROM {apps} a")
            .replace("JOIN applicant_profiles p", f"JOIN {people} p")
            .replace("FROM applicant_profiles GROUP BY", f"FROM {people} g GROUP BY"))


GOVERNED_COMPLIANCE_BREACHES_SQL = _governed_sql(uw.COMPLIANCE_BREACHES_SQL)
GOVERNED_PORTFOLIO_RISK_REPORT_SQL = _governed_sql(uw.PORTFOLIO_RISK_REPORT_SQL)
