"""Underwriting ratios as Column expressions.

Ratios are percentages rounded half-up to 2 places in exact decimal
arithmetic, and compared strictly only after rounding: 80.004 passes an 80
limit and 80.005 breaches it. ``try_divide`` turns a zero divisor into NULL
(ANSI mode would otherwise raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATIO_TYPE = "decimal(20,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ltv_ratio(loan: str | Column = "loan_amount",
              value: str | Column = "property_value") -> Column:
    """Loan-to-value: 100 x loan / property value, 2 places; NULL on a zero value."""
    return F.round(F.try_divide(_col(loan) * F.lit(100), _col(value)), 2).cast(RATIO_TYPE)


def dti_ratio(debt: str | Column = "monthly_debt_obligations",
              income: str | Column = "annual_income") -> Column:
    """Debt-to-income: 100 x 12 x monthly debt / annual income, 2 places.

    The new loan is not part of the debt. NULL on a zero income.
    """
    return F.round(F.try_divide(_col(debt) * F.lit(1200), _col(income)), 2).cast(RATIO_TYPE)


def loan_to_income(loan: str | Column = "loan_amount",
                   income: str | Column = "annual_income") -> Column:
    """Loan as a multiple of annual income, 2 places; NULL on a zero income."""
    return F.round(F.try_divide(_col(loan), _col(income)), 2).cast(RATIO_TYPE)


def unrounded_ltv_above(limit_fraction: float | int = 1,
                        loan: str | Column = "loan_amount",
                        value: str | Column = "property_value") -> Column:
    """True when loan / value exceeds ``limit_fraction`` exactly, without rounding.

    Compared as ``loan > limit x value`` for a positive value, so no division
    is involved; a zero or NULL value gives NULL.
    """
    v = _col(value)
    return F.when(v > 0, _col(loan) > v * F.lit(limit_fraction)) \
        .when(v < 0, _col(loan) < v * F.lit(limit_fraction))


def half_up_div(num: str | Column, den: str | Column) -> Column:
    """num / den for whole numbers, rounded half-up (away from zero) to a whole number.

    Exact integer arithmetic on decimals: floor((2|n| + |d|) / 2|d|), with the
    quotient taken as (m - m mod k) / k so that no intermediate rounding can
    move a tie, however large the count. NULL when den is 0 or NULL.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    m = F.abs(n) * 2 + F.abs(d)
    k = F.when(d != 0, F.abs(d) * 2)
    q = F.try_divide(m - F.pmod(m, k), k)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return (q * sign).cast("long")


def pct_half_up(num: str | Column, den: str | Column,
                type_: str = "decimal(20,2)") -> Column:
    """100 x num / den for whole numbers, rounded half-up to 2 places; NULL when den is 0."""
    hundredths = half_up_div(_col(num).cast("decimal(38,0)") * F.lit(10000), den)
    return (hundredths.cast("decimal(38,0)") / F.lit(100)).cast(type_)


def round_ms(c: str | Column) -> Column:
    """Round a floating latency half-up to whole milliseconds.

    The value is first fixed to 4 decimal places, so the last bits of a
    floating interpolation cannot move a .5 tie.
    """
    return F.round(_col(c).cast("decimal(24,4)"), 0).cast("long")


def duckdb_ratio_sql(num: str, den: str, multiplier: int) -> str:
    """DuckDB SQL text for ``round_half_up(multiplier x num / den, 2)`` as decimal(20,2).

    For reference queries over two-place decimals: both operands become whole
    cents, and the rounded ratio in hundredths is (2p + q) div 2q with
    p = 100 x multiplier x |num| and q = |den|, then signed. This keeps the
    reference exact where a floating division would misround ties.
    """
    a = f"abs(CAST(({num}) * 100 AS HUGEINT))"
    b = f"abs(CAST(({den}) * 100 AS HUGEINT))"
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST(CAST(sign({num}) * sign({den}) * "
            f"((2 * {100 * multiplier} * {a} + {b}) // (2 * {b})) AS DECIMAL(38,0)) * 0.01 "
            f"AS DECIMAL(20,2)) END)")


LTV_SQL = duckdb_ratio_sql("loan_amount", "property_value", 100)


def exact_mean(c: str | Column) -> Column:
    """Mean of a decimal or whole-number column as a double, from the exact sum.

    The sum is kept exact (decimal or long), then converted and divided once,
    so the result is within a unit in the last place of the true mean and
    does not depend on the order in which tasks add their values; NULL when
    there are no values.
    """
    col = _col(c)
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))
