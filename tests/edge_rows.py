"""Small hand-made tables for edge cases.

All names, ids and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from loanlens.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 5, 9, 0, 0)

# Applicants A1-A5 (A5 has no loan).
APPLICANTS = [
    ("A1", "Made Up One", D("120000.00"), 700, "PAYG", D("4000.00")),
    ("A2", "Made Up Two", D("120000.00"), 619, "PAYG", D("4000.50")),
    ("A3", "Made Up Three", D("0.00"), 680, "Self-Employed", D("1000.00")),
    ("A4", "Made Up Four", D("100000.00"), 679, "Self-Employed", D("500.00")),
    ("A5", "Made Up Five", D("90000.00"), 850, "PAYG", D("200.00")),
]

# Loans L1-L9; L9 belongs to an applicant that does not exist.
LOANS = [
    ("L1", "A1", D("160008.00"), D("200000.00"), "Investment", "Pending"),
    ("L2", "A1", D("160010.00"), D("200000.00"), "Investment", "Pending"),
    ("L3", "A1", D("180000.00"), D("200000.00"), "Owner-Occupier", "Pending"),
    ("L4", "A2", D("180010.00"), D("200000.00"), "Owner-Occupier", "Pending"),
    ("L5", "A3", D("100000.00"), D("0.00"), "Owner-Occupier", "Approved"),
    ("L6", "A4", D("600000.00"), D("1000000.00"), "Investment", "Approved"),
    ("L7", "A1", D("720000.01"), D("1000000.00"), "Owner-Occupier", "Approved"),
    ("L8", "A1", D("300000.00"), D("200000.00"), "Investment", "Declined"),
    ("L9", "A9", D("190000.00"), D("200000.00"), "Owner-Occupier", "Pending"),
]

# Two exception logs for L4.
LOGS = [
    ("log-1", "L4", "made-up reason one", T0),
    ("log-2", "L4", "made-up reason two", T0 + dt.timedelta(hours=1)),
]


def applicants(spark, rows=APPLICANTS):
    return spark.createDataFrame(rows, SCHEMAS["applicant_profiles"])


def loans(spark, rows=LOANS):
    with_time = [r + (T0 + dt.timedelta(minutes=i),) for i, r in enumerate(rows)]
    return spark.createDataFrame(with_time, SCHEMAS["loan_applications"])


def logs(spark, rows=LOGS):
    return spark.createDataFrame(rows, SCHEMAS["exception_logs"])


def by_id(df, key="application_id"):
    return {r[key]: r for r in df.collect()}
