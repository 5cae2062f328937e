"""Runnable data-quality jobs: one count of violations per check, and the
run that records every bound check."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import quality as q
from loanlens.session import output_folder, run_folder
from loanlens.sources.sinks import append_rows, snapshot
from loanlens.sources.tables import read_table

# Measuring time of the default quality run.
DEFAULT_AS_OF = "2026-03-15 12:00:00"


def _apps(spark, tables_dir):
    return read_table(spark, tables_dir, "loan_applications")


def _people(spark, tables_dir):
    return read_table(spark, tables_dir, "applicant_profiles")


def null_application_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan application rows with a NULL application id."""
    return q.null_application_id(_apps(spark, tables_dir))


def duplicate_application_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application ids that occur on more than one row."""
    return q.duplicate_application_id(_apps(spark, tables_dir))


def invalid_credit_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicant rows with a credit score outside 300-850."""
    return q.invalid_credit_score(_people(spark, tables_dir))


def nonpositive_loan_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan application rows with an amount of zero or less."""
    return q.nonpositive_loan_amount(_apps(spark, tables_dir))


def ltv_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan applications whose unrounded LTV exceeds 100%."""
    return q.ltv_out_of_range(_apps(spark, tables_dir))


def invalid_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan applications with a status outside the four allowed values."""
    return q.invalid_status(_apps(spark, tables_dir))


def orphan_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan applications whose applicant has no profile."""
    return q.orphan_applications(_apps(spark, tables_dir), _people(spark, tables_dir))


def invalid_employment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicant rows with an employment type other than PAYG or Self-Employed."""
    return q.invalid_employment_type(_people(spark, tables_dir))


def quality_run(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                output_dir: str | None = None) -> DataFrame:
    """Measure every bound check, append the measurements to the results table
    ``quality_results`` and return them."""
    measured = snapshot(q.run_checks(_apps(spark, tables_dir), _people(spark, tables_dir), as_of),
                        os.path.join(run_folder(spark, "quality_run"), "measured"))
    append_rows(measured, os.path.join(output_folder(spark, "quality_run", output_dir), "quality_results"))
    return measured
