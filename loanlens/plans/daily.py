"""The scheduled underwriting run.

One run, in order: validate the landed applicant, application and audit
rows (valid rows to the tables, the rest to quarantines); ingest the policy
documents; publish the governed views of a restricted role; compute the
breach list and the portfolio risk report on the validated tables; measure
the data-quality checks on the landed rows; and bring the search index up to
date (built on the first run, refreshed with changed files afterwards).

Every step writes to the run's folder and reads its inputs back from there,
so each step starts from stored files and a lost executor costs one step at
most. The run returns one summary row per written table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import governance as gov
from loanlens.operators import quality as q
from loanlens.operators import search as se
from loanlens.operators import underwriting as uw
from loanlens.plans.documents import ingest_documents, refresh_index
from loanlens.session import run_folder
from loanlens.sources import ingest
from loanlens.sources.sinks import append_rows, snapshot, write_snapshot
from loanlens.sources.tables import read_table

RESTRICTED_ROLE = "MORTGAGE_AGENT_USER"


def _validated(spark: SparkSession, raw: DataFrame, rules_or_fn, out: str, name: str) -> DataFrame:
    conformed = rules_or_fn(raw) if callable(rules_or_fn) else ingest.conform(raw, rules_or_fn)
    checked = snapshot(conformed, os.path.join(out, "checked", name))
    valid, rejected = ingest.split(checked)
    write_snapshot(rejected, os.path.join(out, "quarantine", name))
    return snapshot(valid, os.path.join(out, "tables", name))


def run_daily(spark: SparkSession, tables_dir: str, out: str, as_of=None, role: str = RESTRICTED_ROLE,
              stored_index: str | None = None, last_index_build=None) -> DataFrame:
    """Run every step for the tables in ``tables_dir``, writing under ``out``.

    ``stored_index`` is the search index of the previous run, built at
    ``last_index_build``; when both are given only files modified since then
    are re-indexed, otherwise the index is built from the ingested documents.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
    raw_people = read_table(spark, tables_dir, "applicant_profiles")
    raw_apps = read_table(spark, tables_dir, "loan_applications")
    raw_logs = read_table(spark, tables_dir, "exception_logs")
    files = read_table(spark, tables_dir, "policy_files")

    people = _validated(spark, raw_people, ingest.APPLICANT_RULES, out, "applicant_profiles")
    apps = _validated(spark, raw_apps, ingest.APPLICATION_RULES, out, "loan_applications")
    logs = _validated(spark, raw_logs, ingest.conform_exception_logs, out, "exception_logs")
    ingest_documents(files, os.path.join(out, "documents"))

    snapshot(gov.governed_applicant_profiles(people, role),
             os.path.join(out, "governed", f"applicant_profiles_{role}"))
    snapshot(gov.governed_loan_applications(apps, role),
             os.path.join(out, "governed", f"loan_applications_{role}"))
    write_snapshot(uw.compliance_breaches(apps, people, as_of=as_of),
                   os.path.join(out, "reports", "compliance_breaches"))
    write_snapshot(uw.portfolio_risk_report(apps, people, logs),
                   os.path.join(out, "reports", "portfolio_risk_report"))
    append_rows(q.run_checks(raw_apps, raw_people, as_of), os.path.join(out, "quality_results"))

    new = os.path.join(out, "search_index")
    if stored_index is not None and last_index_build is not None:
        refresh_index(spark, files, stored_index, new, last_index_build)
    else:
        docs = spark.read.parquet(os.path.join(out, "documents", "mortgage_documents"))
        write_snapshot(se.build_search_index(docs), new)

    written = {
        "ingest": ["tables/applicant_profiles", "tables/loan_applications", "tables/exception_logs",
                   "quarantine/applicant_profiles", "quarantine/loan_applications",
                   "quarantine/exception_logs", "documents/mortgage_documents",
                   "documents/quarantine"],
        "governance": [f"governed/applicant_profiles_{role}", f"governed/loan_applications_{role}"],
        "reports": ["reports/compliance_breaches", "reports/portfolio_risk_report"],
        "quality": ["quality_results"],
    }
    parts = []
    for step, tables in written.items():
        for t in tables:
            path = os.path.join(out, t)
            parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(step).alias("step"), F.lit(t).alias("table_name"), "rows",
                                 F.lit(path).alias("location")))
    parts.append(spark.read.parquet(new).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit("search").alias("step"), F.lit("search_index").alias("table_name"),
                         "rows", F.lit(new).alias("location")))
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    return summary


def underwriting_daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled run over the tables, writing to a fresh folder of the work root."""
    return run_daily(spark, tables_dir, run_folder(spark, "underwriting_daily_run"),
                     as_of="2026-03-15 12:00:00")
