"""Runnable underwriting jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs with their
declared schemas and returns the result DataFrame. Jobs that publish also
write under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import lending_limits as limits
from loanlens.operators import underwriting as uw
from loanlens.sources.sinks import publish
from loanlens.sources.tables import read_table, read_tables

# Run time stamped on breach lists when the caller gives none, so that a
# replayed run reproduces its output exactly; scheduled runs pass their time.
DEFAULT_AS_OF = "2026-03-15 12:00:00"


def application_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every application joined to its applicant, with LTV and DTI."""
    apps, people = read_tables(spark, tables_dir, "loan_applications", "applicant_profiles")
    return uw.application_metrics(apps, people)


def compliance_breaches(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Shipped breach list, published as the temporary view ``compliance_breaches``."""
    apps, people = read_tables(spark, tables_dir, "loan_applications", "applicant_profiles")
    return publish(uw.compliance_breaches(apps, people, as_of=as_of), "compliance_breaches")


def compliance_breaches_full(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Live applications breaking any of the four lending rules."""
    apps, people = read_tables(spark, tables_dir, "loan_applications", "applicant_profiles")
    return uw.compliance_breaches(apps, people, as_of=as_of, full_rules=True)


def evaluate_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every application against each applicable lending rule, with a verdict."""
    apps, people, rules = read_tables(spark, tables_dir, "loan_applications",
                                      "applicant_profiles", "lending_rules")
    return uw.evaluate_applications(apps, people, rules)


def portfolio_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolio risk by employment type and loan purpose."""
    apps, people, logs = read_tables(spark, tables_dir, "loan_applications",
                                     "applicant_profiles", "exception_logs")
    return uw.portfolio_risk_report(apps, people, logs)


def high_ltv_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications above 80% LTV with the applicant's DTI."""
    apps, people = read_tables(spark, tables_dir, "loan_applications", "applicant_profiles")
    return uw.high_ltv_applications(apps, people)


def applicant_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live loans, exposure and highest LTV per applicant."""
    apps = read_table(spark, tables_dir, "loan_applications")
    people = read_table(spark, tables_dir, "applicant_profiles")
    return uw.applicant_exposure(apps, people)


def ltv_band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications and exposure per loan purpose and LTV band."""
    return uw.ltv_band_distribution(read_table(spark, tables_dir, "loan_applications"))


def rule_violation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assessed rows, violations and violation rate per lending rule."""
    return uw.rule_violation_summary(evaluate_applications(spark, tables_dir))


def assess_at_submission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every application assessed with the profile and the rules of its day of submission."""
    return uw.assess_at_submission(*read_tables(
        spark, tables_dir, "loan_applications", "applicant_submissions", "lending_rule_versions"))


def applicant_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current profile per applicant from all records received."""
    return uw.current_profiles(read_table(spark, tables_dir, "applicant_submissions"))


def rule_breach_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per lending rule and day of submission."""
    return uw.rule_breaches_by_day(*read_tables(
        spark, tables_dir, "loan_applications", "applicant_profiles", "lending_rules"))


def ltv_stress_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live loans and exposure over the loan-to-value limits if property values fell."""
    return limits.ltv_stress_test(read_table(spark, tables_dir, "loan_applications"))


def counter_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest loan within all lending rules for every pending application that breaks some."""
    apps, rules = read_tables(spark, tables_dir, "loan_applications", "lending_rules")
    return limits.counter_offers(apps, applicant_dedup(spark, tables_dir), rules)
