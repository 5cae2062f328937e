"""Runnable metric jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.metrics import (APPLICANTS, APPLICATIONS, LENDING_MODEL, field_query as _fq,
                                        metric_query as _mq)
from loanlens.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {APPLICANTS: read_table(spark, tables_dir, APPLICANTS),
            APPLICATIONS: read_table(spark, tables_dir, APPLICATIONS)}


def application_count_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct applications per stored status: the data behind the status chart."""
    return (_mq(LENDING_MODEL, _tables(spark, tables_dir), ["application_count"], by=["status"])
            .orderBy(F.desc("application_count"), F.asc_nulls_last("status")))


def applicant_metrics_by_employment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score, mean income and applicant count by employment type."""
    return _mq(LENDING_MODEL, _tables(spark, tables_dir),
               ["avg_credit_score", "avg_annual_income", "applicant_count"], by=["employment_type"])


def loan_metrics_by_purpose_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application counts, loan means and totals, mean LTV and pending count by purpose and status."""
    return _mq(LENDING_MODEL, _tables(spark, tables_dir),
               ["application_count", "avg_loan_amount", "total_loan_amount", "avg_ltv_ratio",
                "pending_count"], by=["loan_purpose", "status"])


def applicant_metrics_by_loan_purpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicant metrics by employment type and a loan dimension (purpose)."""
    return _mq(LENDING_MODEL, _tables(spark, tables_dir),
               ["avg_credit_score", "avg_annual_income", "applicant_count"],
               by=["employment_type", "loan_purpose"])


def portfolio_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every named metric as one row, each at its own table's grain."""
    return _mq(LENDING_MODEL, _tables(spark, tables_dir),
               ["avg_credit_score", "avg_annual_income", "applicant_count", "application_count",
                "avg_loan_amount", "avg_ltv_ratio", "total_loan_amount", "pending_count"])


def metric_query(spark: SparkSession, tables_dir: str,
                 metrics=("average FICO", "number of applications", "average LTV", "total lending"),
                 by=("job type",), where=(("purpose", "=", "Owner-Occupier"),)) -> DataFrame:
    """A structured metrics request; the default asks for mean score, application
    count, mean LTV and total lending by employment type for owner-occupier loans."""
    return _mq(LENDING_MODEL, _tables(spark, tables_dir), list(metrics), by=list(by), where=where)


def field_query(spark: SparkSession, tables_dir: str,
                fields=("application_id", "borrower name", "purpose", "status", "LTV", "DTI"),
                where=(("LTV", ">", 80),)) -> DataFrame:
    """A structured row-level request; the default lists applications above 80% LTV
    with the borrower's name and DTI."""
    return _fq(LENDING_MODEL, _tables(spark, tables_dir), list(fields), where=where)
