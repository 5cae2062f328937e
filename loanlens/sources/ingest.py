"""Typed ingest: validate landed rows against a table's declared constraints.

``conform`` checks NOT NULL columns and character lengths (a cast to a
bounded string type does not check length in Spark, so the check is
explicit), fills column defaults, and labels every failing rule. It returns
one row per input row with ``valid`` and ``reject_reasons``; ``split`` turns
that into the valid table and the quarantine. Values are never trimmed or
re-cased; ranges, enumerations and duplicate keys belong to the quality
checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableRules:
    """Constraints of one table: NOT NULL columns, maximum lengths, defaults."""
    columns: tuple[str, ...]
    not_null: tuple[str, ...]
    max_length: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)


# Declared constraints of the core tables.
APPLICANT_RULES = TableRules(
    columns=("applicant_id", "full_name", "annual_income", "credit_score", "employment_type",
             "monthly_debt_obligations"),
    not_null=("applicant_id", "full_name", "annual_income", "credit_score", "employment_type",
              "monthly_debt_obligations"),
    max_length={"applicant_id": 20, "full_name": 100})

APPLICATION_RULES = TableRules(
    columns=("application_id", "applicant_id", "loan_amount", "property_value", "loan_purpose",
             "status", "submitted_at"),
    not_null=("application_id", "applicant_id", "loan_amount", "property_value", "loan_purpose"),
    max_length={"application_id": 20, "applicant_id": 20, "loan_purpose": 20, "status": 20},
    defaults={"status": "Pending"})

EXCEPTION_LOG_RULES = TableRules(
    columns=("log_id", "application_id", "flag_reason", "logged_at"),
    not_null=("log_id", "application_id", "flag_reason", "logged_at"),
    max_length={"log_id": 36, "application_id": 20, "flag_reason": 2000})


def conform(df: DataFrame, rules: TableRules) -> DataFrame:
    """Rows of ``df`` with defaults filled, plus ``valid`` and ``reject_reasons``.

    Labels are ``NULL_<COLUMN>`` for each NULL in a NOT NULL column, then
    ``LONG_<COLUMN>`` for each value over its length in characters.
    """
    out = df
    for col, value in rules.defaults.items():
        out = out.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
    checks = [F.when(F.col(c).isNull(), F.lit(f"NULL_{c.upper()}")) for c in rules.not_null]
    checks += [F.when(F.char_length(c) > n, F.lit(f"LONG_{c.upper()}"))
               for c, n in rules.max_length.items()]
    reasons = F.array_compact(F.array(*checks))
    return (out.select(*rules.columns)
            .withColumn("reject_reasons", reasons)
            .withColumn("valid", F.size("reject_reasons") == 0)
            .select(*rules.columns, "valid", "reject_reasons"))


def split(conformed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the check columns, rejected rows with their reasons)."""
    valid = conformed.filter("valid").drop("valid", "reject_reasons")
    rejected = conformed.filter(~F.col("valid")).drop("valid")
    return valid, rejected


def conform_exception_logs(logs: DataFrame) -> DataFrame:
    """Audit rows, one per distinct log id (re-delivered copies dropped), validated."""
    return conform(logs.dropDuplicates(["log_id"]), EXCEPTION_LOG_RULES)


def _reasons_sql(rules: TableRules) -> str:
    items = [f"CASE WHEN {c} IS NULL THEN 'NULL_{c.upper()}' END" for c in rules.not_null]
    items += [f"CASE WHEN length({c}) > {n} THEN 'LONG_{c.upper()}' END"
              for c, n in rules.max_length.items()]
    return "list_filter([" + ", ".join(items) + "], lambda x: x IS NOT NULL)"


def _conform_sql(table: str, rules: TableRules, source: str | None = None) -> str:
    cols = ", ".join(f"coalesce({c}, '{rules.defaults[c]}') AS {c}" if c in rules.defaults else c
                     for c in rules.columns)
    return (f"WITH s AS (SELECT {cols} FROM {source or table}), "
            f"r AS (SELECT *, {_reasons_sql(rules)} AS reject_reasons FROM s) "
            f"SELECT {', '.join(rules.columns)}, len(reject_reasons) = 0 AS valid, reject_reasons FROM r")


# Reference queries in DuckDB SQL.
INGEST_APPLICANT_PROFILES_SQL = _conform_sql("applicant_profiles", APPLICANT_RULES)
INGEST_LOAN_APPLICATIONS_SQL = _conform_sql("loan_applications", APPLICATION_RULES)
INGEST_EXCEPTION_LOGS_SQL = _conform_sql(
    "exception_logs", EXCEPTION_LOG_RULES,
    source="(SELECT * FROM exception_logs QUALIFY row_number() OVER (PARTITION BY log_id) = 1)")
