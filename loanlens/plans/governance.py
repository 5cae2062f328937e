"""Runnable governance jobs: governed snapshots and views for a restricted role."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import governance as gov
from loanlens.operators import underwriting as uw
from loanlens.session import run_folder
from loanlens.sources.sinks import snapshot
from loanlens.sources.tables import read_table, read_tables

# Role whose view the governed jobs publish by default.
RESTRICTED_ROLE = "MORTGAGE_AGENT_USER"
# Run time stamped on governed breach lists when the caller gives none.
DEFAULT_AS_OF = "2026-03-15 12:00:00"


def governed_applicant_profiles(spark: SparkSession, tables_dir: str,
                                role: str = RESTRICTED_ROLE) -> DataFrame:
    """Write and return the governed applicant snapshot for ``role``."""
    people = read_table(spark, tables_dir, "applicant_profiles")
    path = os.path.join(run_folder(spark, "governed"), f"applicant_profiles_{role}")
    return snapshot(gov.governed_applicant_profiles(people, role), path)


def governed_loan_applications(spark: SparkSession, tables_dir: str,
                               role: str = RESTRICTED_ROLE) -> DataFrame:
    """Write and return the governed loan snapshot for ``role``."""
    apps = read_table(spark, tables_dir, "loan_applications")
    path = os.path.join(run_folder(spark, "governed"), f"loan_applications_{role}")
    return snapshot(gov.governed_loan_applications(apps, role), path)


def governed_compliance_breaches(spark: SparkSession, tables_dir: str,
                                 role: str = RESTRICTED_ROLE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The breach list as a restricted role computes it from governed data."""
    apps, people = read_tables(spark, tables_dir, "loan_applications", "applicant_profiles")
    return uw.compliance_breaches(gov.governed_loan_applications(apps, role),
                                  gov.governed_applicant_profiles(people, role), as_of=as_of)


def governed_portfolio_risk_report(spark: SparkSession, tables_dir: str,
                                   role: str = RESTRICTED_ROLE) -> DataFrame:
    """The risk report as a restricted role computes it from governed data."""
    apps, people, logs = read_tables(spark, tables_dir, "loan_applications",
                                     "applicant_profiles", "exception_logs")
    return uw.portfolio_risk_report(gov.governed_loan_applications(apps, role),
                                    gov.governed_applicant_profiles(people, role), logs)


def register_governed_views(spark: SparkSession, tables_dir: str, role: str = RESTRICTED_ROLE,
                            suffix: str = "") -> list[str]:
    """Register every table as a temporary view as ``role`` may see it, so SQL
    users and downstream jobs of the session read governed data only.

    Tables without policies are registered unchanged. Returns the view names.
    """
    from loanlens.sources.tables import SCHEMAS, stored_at, table_path
    names = []
    for table in SCHEMAS:
        if stored_at(spark, table_path(tables_dir, table)) is None:
            continue
        view = table + suffix
        gov.apply_policies(read_table(spark, tables_dir, table), table, role).createOrReplaceTempView(view)
        names.append(view)
    return names
