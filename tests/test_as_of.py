"""Records known at the time of an event, and assessments that rest on them.

Names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from loanlens.operators import underwriting as uw
from loanlens.operators.as_of import latest_known
from loanlens.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 10, 22, 0)


def test_latest_known_equals_a_scan_of_all_records(spark):
    """One key holds most rows; many times are equal, and some fall on midnight."""
    draw = random.Random(4)
    moment = lambda: T0 + dt.timedelta(hours=draw.randrange(0, 200, 2))
    key = lambda: draw.choice(["hot"] * 8 + ["a", "b", " a", None])
    records = [(i, key(), moment(), draw.choice([None, 1, 2])) for i in range(150)]
    events = [(i, key(), draw.choice([moment()] * 9 + [None])) for i in range(300)]
    got = latest_known(spark.createDataFrame([*events, *events[:20]], "event int, k string, at timestamp_ntz"),
                       spark.createDataFrame([*records, *records[:20]], "record int, k string, since timestamp_ntz, score int"),
                       "k", "at", "since", "record")
    want = []
    for event, k, at in [*events, *events[:20]]:
        known = [(since, record, score) for record, rk, since, score in records if k is not None and rk == k and at and since <= at]
        want.append((event, k, at, max(known, key=lambda x: x[:2])[1:] if known else None))
    rows = [(r["event"], r["k"], r["at"], r["known"] and (r["known"]["record"], r["known"]["score"])) for r in got.collect()]
    assert sorted(rows, key=str) == sorted(want, key=str)


def _tables(spark, corrections, versions):
    apps = [("L1", "A1", D("90000.00"), D("100000.00"), "Investment", "Pending", T0),
            ("L2", "nobody", D("50000.00"), D("100000.00"), "Investment", "Declined", T0)]
    return (spark.createDataFrame(apps, SCHEMAS["loan_applications"]), spark.createDataFrame(corrections, SCHEMAS["applicant_submissions"]),
            spark.createDataFrame(versions, SCHEMAS["lending_rule_versions"]))


def test_assessment_uses_what_was_known_and_in_force(spark):
    day, hour = dt.date(2026, 1, 10), dt.timedelta(hours=1)
    person = lambda number, income, score, at: (number, "A1", "Made Up", D(income), score, "PAYG", D("1000.00"), at)
    known = [person(1, "10000.00", 500, T0 - 2 * hour), person(2, "20000.00", 650, T0), person(3, "20000.00", 640, T0)]
    rule = lambda name, metric, op, limit, since, until: (name, metric, op, D(limit), None, None, None, since, until)
    force = [rule("LTV", "ltv_ratio", ">", "85", dt.date(2025, 1, 1), None), rule("LTV", "ltv_ratio", ">", "95", day, None),
             rule("CS", "credit_score", "<", "645", day - dt.timedelta(1), day + dt.timedelta(1)),
             rule("MULT", "loan_to_income", ">", "4.50", dt.date(2025, 1, 1), None)]
    want = {("L1", 3, "LTV", D("85.00"), D("90.00"), "violation"), ("L1", 3, "LTV", D("95.00"), D("90.00"), "pass"),
            ("L1", 3, "CS", D("645.00"), D("640.00"), "violation"), ("L1", 3, "MULT", D("4.50"), D("4.50"), "pass"),
            ("L2", None, "LTV", D("85.00"), D("50.00"), "pass"), ("L2", None, "LTV", D("95.00"), D("50.00"), "pass"),
            ("L2", None, "CS", D("645.00"), None, "unknown"), ("L2", None, "MULT", D("4.50"), None, "unknown")}
    later = [person(4, "1.00", 300, T0 + dt.timedelta(microseconds=1))]
    other = [rule("CS", "credit_score", "<", "800", day + dt.timedelta(1), None), rule("CS", "credit_score", "<", "800", dt.date(2025, 1, 1), day)]
    for people, rules in ((known, force), (known + later, force + other)):
        got = uw.assess_at_submission(*_tables(spark, people, rules)).collect()
        assert {(r["application_id"], r["submission_id"], r["rule_id"], r["threshold"], r["observed"], r["verdict"]) for r in got} == want
        assert len(got) == len(want)


def test_current_profile_ignores_landing_order_and_repeats(spark):
    row = lambda number, name, at: (number, "A1", name, None, 700, "PAYG", None, at)
    rows = [row(5, "Old", T0), row(7, None, T0 + dt.timedelta(1)), row(6, "Tied", T0 + dt.timedelta(1)), row(9, "Older", T0 - dt.timedelta(1))]
    for order in (rows, rows[::-1], [*rows, *rows[:2]]):
        got = uw.current_profiles(spark.createDataFrame(order, SCHEMAS["applicant_submissions"])).collect()
        assert [(r["submission_id"], r["full_name"], r["versions"], r["first_received_at"]) for r in got] == [(7, None, 4, rows[3][-1])]
