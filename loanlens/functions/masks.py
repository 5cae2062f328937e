"""Role-dependent column masks and the loan row filter.

Privileged roles see everything; every other role, unknown ones included,
sees masked values. Roles match by exact, case-sensitive name. The role is a
Python value, so Catalyst folds the role test away and the plan carries only
the branch that applies.

Masks are for publishing governed datasets; anyone who can read the raw files
bypasses them, so they are not an access-control boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Roles that see unmasked data.
PRIVILEGED_ROLES = ("MORTGAGE_AGENT_ADMIN", "ACCOUNTADMIN")

MASKED_NAME = "***MASKED***"

# Credit-score bands for restricted roles: (low, high, shown value), bounds
# inclusive; anything outside them, NULL included, shows as 450.
SCORE_BANDS = ((800, 850, 825), (740, 799, 770), (670, 739, 700), (580, 669, 625))
SCORE_OTHER = 450


def is_privileged(role: str | None) -> bool:
    return role in PRIVILEGED_ROLES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_full_name(c: str | Column, role: str | None) -> Column:
    """The constant ``***MASKED***`` for restricted roles, even for NULL."""
    return _col(c) if is_privileged(role) else F.lit(MASKED_NAME)


def mask_annual_income(c: str | Column, role: str | None) -> Column:
    """NULL of the same type for restricted roles."""
    return _col(c) if is_privileged(role) else F.lit(None).cast("decimal(12,2)")


def mask_monthly_debt(c: str | Column, role: str | None) -> Column:
    """NULL of the same type for restricted roles."""
    return _col(c) if is_privileged(role) else F.lit(None).cast("decimal(10,2)")


def band_credit_score(c: str | Column) -> Column:
    """The banded score: 825, 770, 700, 625 or 450."""
    score = _col(c)
    out = None
    for low, high, shown in SCORE_BANDS:
        cond = score.between(low, high)
        out = F.when(cond, F.lit(shown)) if out is None else out.when(cond, F.lit(shown))
    return out.otherwise(F.lit(SCORE_OTHER)).cast("int")


def mask_credit_score(c: str | Column, role: str | None) -> Column:
    return _col(c) if is_privileged(role) else band_credit_score(c)


def loan_row_visible(role: str | None) -> Column:
    """Row filter of loan applications: restricted roles see only Owner-Occupier
    loans that are Pending or Approved (NULLs hidden)."""
    if is_privileged(role):
        return F.lit(True)
    return ((F.col("loan_purpose") == "Owner-Occupier")
            & F.col("status").isin("Pending", "Approved")) == F.lit(True)
