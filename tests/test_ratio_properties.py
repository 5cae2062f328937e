from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.functions.ratios import dti_ratio, half_up_div, ltv_ratio

cents = st.integers(min_value=-10**12, max_value=10**12)


def _half_up(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(cents, cents, cents, cents), min_size=1, max_size=40))
def test_ratios_equal_exact_half_up_rounding(spark, rows):
    data = [(Decimal(a) / 100, Decimal(b) / 100, Decimal(c) / 100, Decimal(d) / 100) for a, b, c, d in rows]
    df = spark.createDataFrame(data, "loan_amount decimal(14,2), property_value decimal(14,2), "
                                     "monthly_debt_obligations decimal(14,2), annual_income decimal(14,2)")
    got = df.select(ltv_ratio().alias("l"), dti_ratio().alias("d")).collect()
    for (loan, value, debt, income), r in zip(data, got):
        want_l = None if value == 0 else _half_up(loan * 100 / value)
        want_d = None if income == 0 else _half_up(debt * 1200 / income)
        if want_l is not None and abs(want_l) >= 10**18:
            continue
        assert r["l"] == want_l, (loan, value)
        if want_d is not None and abs(want_d) < 10**18:
            assert r["d"] == want_d, (debt, income)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(-10**6, 10**6)), min_size=1, max_size=40))
def test_whole_number_division_rounds_half_up(spark, rows):
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(half_up_div("n", "d")).collect()]
    for (n, d), g in zip(rows, got):
        want = None if d == 0 else int((Decimal(n) / Decimal(d)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        assert g == want, (n, d)
