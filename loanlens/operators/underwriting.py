"""Underwriting: ratios per application, lending-limit breaches, rule
assessment, the portfolio risk report and exposure per applicant.

All operators are lazy DataFrame functions. The application-to-applicant join
is an inner equi-join on ``applicant_id`` (exact match; every matching pair of
rows counts). A shared desk applicant can hold a large share of all loans; the
join is left to adaptive execution, which broadcasts the applicant side when it
is small and otherwise splits skewed partitions of the application side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.ratios import (LTV_SQL, dti_ratio, duckdb_ratio_sql, exact_mean,
                                       loan_to_income, ltv_ratio, pct_half_up)
from loanlens.operators.as_of import latest_known

LIVE_STATUSES = ("Pending", "Approved")
KNOWN_STATUSES = ("Pending", "Approved", "Declined", "Exception Review")

# Shipped LTV limits by loan purpose (percent); other purposes never breach.
LTV_LIMITS = {"Investment": 80, "Owner-Occupier": 90}
# DTI limit (percent).
DTI_LIMIT = 40
# Minimum credit scores by employment type (specified, not shipped).
SCORE_MINIMUMS = {"PAYG": 620, "Self-Employed": 680}
# Largest loan as a multiple of annual income (specified, not shipped).
INCOME_MULTIPLE = 6

BREACH_LABELS = ("LTV_BREACH", "DTI_BREACH", "CREDIT_SCORE_BREACH", "INCOME_MULTIPLE_BREACH")

# Applicant data that lending rules look at.
PROFILE_FIGURES = ("annual_income", "credit_score", "employment_type", "monthly_debt_obligations")

ASSESSMENT_COLUMNS = ["application_id", "rule_id", "metric", "observed", "threshold", "verdict", "doc_category"]

METRIC_COLUMNS = [
    "application_id", "applicant_id", "full_name", "loan_amount", "property_value",
    "loan_purpose", "status", "credit_score", "employment_type", "annual_income",
    "monthly_debt_obligations", "ltv_ratio", "dti_ratio"]

BREACH_COLUMNS = [
    "application_id", "applicant_id", "full_name", "loan_amount", "property_value",
    "loan_purpose", "status", "ltv_ratio", "dti_ratio", "credit_score", "employment_type",
    "breach_flags", "flagged_at"]


def as_of_column(as_of: dt.datetime | str | None) -> Column:
    """A run time as a ``timestamp_ntz`` literal; the current UTC time when None."""
    if as_of is None:
        return F.localtimestamp()
    return F.lit(str(as_of)).cast("timestamp_ntz")


def application_metrics(apps: DataFrame, people: DataFrame) -> DataFrame:
    """Each application joined to its applicant, with LTV and DTI."""
    return (apps.join(people, "applicant_id", "inner")
            .withColumn("ltv_ratio", ltv_ratio())
            .withColumn("dti_ratio", dti_ratio())
            .select(*METRIC_COLUMNS))


def ltv_breach(limits: dict[str, float] = LTV_LIMITS) -> Column:
    """LTV above the purpose's limit; false for other purposes or a NULL ratio."""
    cond = None
    for purpose, limit in limits.items():
        test = F.col("ltv_ratio") > F.lit(limit)
        cond = (F.when(F.col("loan_purpose") == purpose, test) if cond is None
                else cond.when(F.col("loan_purpose") == purpose, test))
    return F.coalesce(cond, F.lit(False))


def dti_breach(limit: float = DTI_LIMIT) -> Column:
    return F.coalesce(F.col("dti_ratio") > F.lit(limit), F.lit(False))


def credit_breach(minimums: dict[str, int] = SCORE_MINIMUMS) -> Column:
    cond = None
    for etype, minimum in minimums.items():
        test = F.col("credit_score") < F.lit(minimum)
        cond = (F.when(F.col("employment_type") == etype, test) if cond is None
                else cond.when(F.col("employment_type") == etype, test))
    return F.coalesce(cond, F.lit(False))


def income_multiple_breach(k: float = INCOME_MULTIPLE) -> Column:
    """Loan above k x annual income, compared without division."""
    return F.coalesce(F.col("loan_amount") > F.col("annual_income") * F.lit(k), F.lit(False))


def compliance_breaches(apps: DataFrame, people: DataFrame, as_of=None,
                        full_rules: bool = False,
                        ltv_limits: dict[str, float] = LTV_LIMITS,
                        dti_limit: float = DTI_LIMIT,
                        score_minimums: dict[str, int] = SCORE_MINIMUMS,
                        income_multiple: float = INCOME_MULTIPLE) -> DataFrame:
    """Live (Pending or Approved) applications that break a lending limit.

    The shipped rules are LTV by purpose and DTI; ``full_rules`` adds the
    credit-score minimums and the income multiple. ``breach_flags`` lists the
    labels that apply, in rule order; ``flagged_at`` is the run time.
    """
    live = apps.filter(F.col("status").isin(*LIVE_STATUSES))
    m = application_metrics(live, people)
    flags = [ltv_breach(ltv_limits), dti_breach(dti_limit)]
    if full_rules:
        flags += [credit_breach(score_minimums), income_multiple_breach(income_multiple)]
    labels = F.array_compact(F.array(*[F.when(f, F.lit(lab)) for f, lab in zip(flags, BREACH_LABELS)]))
    return (m.withColumn("breach_flags", labels)
            .filter(F.size("breach_flags") > 0)
            .withColumn("flagged_at", as_of_column(as_of))
            .select(*BREACH_COLUMNS))


def _verdict(observed: Column, op: Column, threshold: Column) -> Column:
    return (F.when(observed.isNull(), F.lit("unknown"))
            .when(op == ">", F.when(observed > threshold, "violation").otherwise("pass"))
            .when(op == "<", F.when(observed < threshold, "violation").otherwise("pass"))
            .otherwise(F.lit("unknown")))


def evaluate_applications(apps: DataFrame, people: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per application and applicable lending rule.

    A rule applies when its ``loan_purpose`` and ``employment_type`` are NULL
    (any) or equal the application's. ``observed`` is the rule's metric:
    ``ltv_ratio``, ``dti_ratio``, ``credit_score`` or ``loan_to_income``;
    ``verdict`` is ``violation``, ``pass`` or ``unknown`` for a NULL value.

    The metrics are unpivoted to ``(metric, observed)`` and matched to rules on
    the metric. Spark broadcasts the rules while they are small, which leaves the
    applications where they are; beyond that, adaptive execution splits the few
    large metrics of the shuffled join.
    """
    return assess(application_metrics(apps, people), rules, ["application_id"]).select(*ASSESSMENT_COLUMNS)


def assess(metrics: DataFrame, rules: DataFrame, keep: list[str], when: str | None = None) -> DataFrame:
    """Match rows of ratios and applicant data to the rules that apply to them.

    Returns the columns ``keep`` of every row, once per rule, with the rule's columns,
    ``observed`` and ``verdict``. With ``when``, the name of a time column in ``keep``,
    ``rules`` are versions, and only those in force on that day apply.
    """
    m = metrics.withColumn("loan_to_income", loan_to_income())
    long = m.select(
        *keep, "loan_purpose", "employment_type",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("metric"), F.col(name).cast("decimal(20,2)").alias("observed"))
            for name in ("ltv_ratio", "dti_ratio", "credit_score", "loan_to_income")])).alias("mv"))
    long = long.select(*keep, "loan_purpose", "employment_type", "mv.metric", "mv.observed")
    validity = [] if when is None else ["valid_from", "valid_to"]
    r = rules.select("rule_id", "metric", "op", "threshold",
                     F.col("loan_purpose").alias("rule_purpose"),
                     F.col("employment_type").alias("rule_type"), "doc_category", *validity)
    applies = ((long.metric == r.metric)
               & (r.rule_purpose.isNull() | (r.rule_purpose == long.loan_purpose))
               & (r.rule_type.isNull() | (r.rule_type == long.employment_type)))
    if when is not None:
        day = F.to_date(long[when])
        applies = applies & (r.valid_from <= day) & (r.valid_to.isNull() | (r.valid_to > day))
    joined = long.join(r, applies).drop(r.metric)
    return joined.select(
        *keep, "rule_id", *validity, "metric", "observed", "op",
        F.col("threshold").cast("decimal(10,2)").alias("threshold"),
        _verdict(F.col("observed"), F.col("op"), F.col("threshold")).alias("verdict"),
        "doc_category")


def assess_at_submission(apps: DataFrame, submissions: DataFrame, versions: DataFrame) -> DataFrame:
    """Every application against the rules in force on the day it was submitted, with
    the applicant's profile as it was known then.

    An application without a profile at that time is assessed on its own figures; what
    needs the profile is ``unknown``. Later corrections and rules change nothing.
    """
    known = latest_known(apps, submissions, "applicant_id", "submitted_at", "received_at", "submission_id", into="profile")
    metrics = (known.select("application_id", "submitted_at", "loan_amount", "property_value", "loan_purpose",
                            *(F.col(f"profile.{c}").alias(c) for c in ("submission_id", *PROFILE_FIGURES)))
               .withColumn("ltv_ratio", ltv_ratio()).withColumn("dti_ratio", dti_ratio()))
    return assess(metrics, versions, ["application_id", "submitted_at", "submission_id"], when="submitted_at").select(
        "application_id", "submitted_at", "submission_id", "rule_id", "valid_from", "metric", "observed", "threshold",
        "verdict", "doc_category")


def current_profiles(submissions: DataFrame) -> DataFrame:
    """One profile per applicant: the record received last, the greatest
    ``submission_id`` among equal times.

    Its columns are taken as they are, nulls included. ``versions`` counts the
    applicant's different records. Records are first reduced per submission, so copies
    change nothing and an applicant with many records isn't one task's work.
    """
    record = F.struct("received_at", "submission_id", "full_name", *PROFILE_FIGURES)
    once = submissions.groupBy("applicant_id", "submission_id").agg(
        F.max(record).alias("latest"), F.min("received_at").alias("first"))
    return (once.groupBy("applicant_id")
            .agg(F.max("latest").alias("latest"), F.count("submission_id").alias("versions"), F.min("first").alias("first_received_at"))
            .select("applicant_id", "latest.submission_id", "latest.full_name", *(f"latest.{c}" for c in PROFILE_FIGURES),
                    "latest.received_at", "versions", "first_received_at"))


def rule_breaches_by_day(apps: DataFrame, people: DataFrame, rules: DataFrame) -> DataFrame:
    """Violations per lending rule and day of submission.

    ``violations`` counts every assessment that failed, ``applications`` the distinct
    applications among them.
    """
    base = (apps.join(people.drop("full_name"), "applicant_id")
            .withColumn("ltv_ratio", ltv_ratio()).withColumn("dti_ratio", dti_ratio()))
    failed = assess(base, rules, ["application_id", "submitted_at"]).where(F.col("verdict") == "violation")
    day = ["submitted_day", "rule_id", "doc_category"]
    each = failed.groupBy(F.to_date("submitted_at").alias("submitted_day"), "rule_id", "doc_category", "application_id").agg(
        F.count("*").alias("violations"))
    return each.groupBy(*day).agg(F.sum("violations").alias("violations"), F.count("application_id").alias("applications"))


def portfolio_risk_report(apps: DataFrame, people: DataFrame, logs: DataFrame) -> DataFrame:
    """Portfolio risk by employment type and loan purpose.

    Base rows are applications with a known status joined to their applicant.
    Exceptions are counted per application before the join, so log rows never
    multiply exposure. The mean credit score covers every applicant row of the
    employment type, with or without a loan (NULL for a NULL type).
    """
    base = (apps.filter(F.col("status").isin(*KNOWN_STATUSES))
            .join(people.select("applicant_id", "employment_type"), "applicant_id", "inner")
            .withColumn("ltv_ratio", ltv_ratio()))
    log_counts = logs.groupBy("application_id").agg(F.count(F.lit(1)).alias("n_logs"))
    base = base.join(log_counts, "application_id", "left")
    grouped = base.groupBy("employment_type", "loan_purpose").agg(
        F.count_distinct("application_id").alias("total_applications"),
        F.sum("loan_amount").cast("decimal(24,2)").alias("total_exposure"),
        exact_mean("ltv_ratio").alias("avg_ltv_ratio"),
        F.sum(F.when(F.col("status") == "Declined", F.col("loan_amount"))
              .otherwise(F.lit(0))).cast("decimal(24,2)").alias("declined_exposure"),
        F.sum("n_logs").cast("long").alias("total_exceptions"))
    scores = (people.groupBy("employment_type")
              .agg(exact_mean("credit_score").alias("avg_credit_score")))
    report = grouped.join(scores, grouped.employment_type == scores.employment_type, "left") \
        .drop(scores.employment_type)
    ratio = F.when(F.col("total_exposure") != 0,
                   F.lit(100.0) * F.col("declined_exposure").cast("double")
                   / F.col("total_exposure").cast("double"))
    return (report.withColumn("decline_ratio_pct", ratio)
            .select("employment_type", "loan_purpose", "total_applications", "total_exposure",
                    "avg_ltv_ratio", "declined_exposure", "decline_ratio_pct",
                    "avg_credit_score", "total_exceptions")
            .orderBy(F.desc_nulls_last("decline_ratio_pct"),
                     F.asc_nulls_last("employment_type"), F.asc_nulls_last("loan_purpose")))


def high_ltv_applications(apps: DataFrame, people: DataFrame, limit: float = 80) -> DataFrame:
    """Applications above ``limit`` percent LTV, any status, with the applicant's DTI.

    A left join: a loan without a profile keeps a NULL DTI.
    """
    high = apps.withColumn("ltv_ratio", ltv_ratio()).filter(F.col("ltv_ratio") > F.lit(limit))
    dti = people.select("applicant_id", dti_ratio().alias("dti_ratio"))
    return (high.join(dti, "applicant_id", "left")
            .select("application_id", "applicant_id", "loan_purpose", "status",
                    "loan_amount", "property_value", "ltv_ratio", "dti_ratio"))


def applicant_exposure(apps: DataFrame, people: DataFrame) -> DataFrame:
    """Live loans per applicant: count, distinct applications, total and largest
    exposure, highest LTV and whether a profile exists.

    The aggregation combines partially before the shuffle, so an applicant
    holding a large share of loans costs one partial row per task.
    """
    live = (apps.filter(F.col("status").isin(*LIVE_STATUSES) & F.col("applicant_id").isNotNull())
            .withColumn("ltv_ratio", ltv_ratio()))
    agg = live.groupBy("applicant_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_distinct("application_id").alias("distinct_applications"),
        F.sum("loan_amount").cast("decimal(24,2)").alias("total_exposure"),
        F.max("loan_amount").alias("max_loan_amount"),
        F.max("ltv_ratio").alias("max_ltv_ratio"))
    profiles = people.select("applicant_id").distinct().withColumn("has_profile", F.lit(True))
    return (agg.join(profiles, "applicant_id", "left")
            .withColumn("has_profile", F.coalesce("has_profile", F.lit(False)))
            .select("applicant_id", "loans", "distinct_applications", "total_exposure",
                    "max_loan_amount", "max_ltv_ratio", "has_profile"))


# LTV bands of the distribution report: (label, upper bound inclusive); above
# the last bound is "100+", a NULL ratio is "unknown".
LTV_BANDS = (("0-60", 60), ("60-80", 80), ("80-90", 90), ("90-100", 100))


def ltv_band(c: str = "ltv_ratio") -> Column:
    out = None
    for label, upper in LTV_BANDS:
        cond = F.col(c) <= F.lit(upper)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.when(F.col(c).isNotNull(), F.lit("100+")).otherwise(F.lit("unknown"))


def ltv_band_distribution(apps: DataFrame) -> DataFrame:
    """Applications and exposure per loan purpose and LTV band, any status.

    A risk view of how much lending sits near or above the limits.
    """
    banded = apps.withColumn("ltv_ratio", ltv_ratio()).withColumn("ltv_band", ltv_band())
    return banded.groupBy("loan_purpose", "ltv_band").agg(
        F.count(F.lit(1)).alias("loan_rows"),
        F.count_distinct("application_id").alias("applications"),
        F.sum("loan_amount").cast("decimal(24,2)").alias("total_exposure"),
        exact_mean("ltv_ratio").alias("avg_ltv_ratio"))


def rule_violation_summary(assessment: DataFrame) -> DataFrame:
    """Per lending rule: rows assessed, violations, passes and unknowns, and the
    violation rate among known verdicts (percent, half-up to 2 places)."""
    agg = assessment.groupBy("rule_id", "metric", "doc_category").agg(
        F.count(F.lit(1)).alias("assessed"),
        F.count_if(F.col("verdict") == "violation").alias("violations"),
        F.count_if(F.col("verdict") == "pass").alias("passes"),
        F.count_if(F.col("verdict") == "unknown").alias("unknowns"))
    return agg.withColumn("violation_rate_pct", pct_half_up(
        "violations", F.col("violations") + F.col("passes"), "decimal(5,2)"))


# Reference queries in DuckDB SQL over tables registered under their names.

_LTV_A = duckdb_ratio_sql("a.loan_amount", "a.property_value", 100)
_DTI_P = duckdb_ratio_sql("p.monthly_debt_obligations", "p.annual_income", 1200)

APPLICATION_METRICS_SQL = f"""
SELECT a.application_id, a.applicant_id, p.full_name, a.loan_amount, a.property_value,
       a.loan_purpose, a.status, p.credit_score, p.employment_type, p.annual_income,
       p.monthly_debt_obligations, {_LTV_A} AS ltv_ratio, {_DTI_P} AS dti_ratio
FROM loan_applications a JOIN applicant_profiles p ON a.applicant_id = p.applicant_id
"""

_BREACH_FLAGS_SQL = """
WITH m AS ({metrics} WHERE a.status IN ('Pending', 'Approved')),
f AS (
  SELECT *,
    coalesce(CASE WHEN loan_purpose = 'Investment' THEN ltv_ratio > 80
                  WHEN loan_purpose = 'Owner-Occupier' THEN ltv_ratio > 90 END, false) AS b1,
    coalesce(dti_ratio > 40, false) AS b2,
    {b3} AS b3,
    {b4} AS b4
  FROM m)
SELECT application_id, applicant_id, full_name, loan_amount, property_value, loan_purpose,
       status, ltv_ratio, dti_ratio, credit_score, employment_type,
       list_filter([CASE WHEN b1 THEN 'LTV_BREACH' END, CASE WHEN b2 THEN 'DTI_BREACH' END,
                    CASE WHEN b3 THEN 'CREDIT_SCORE_BREACH' END,
                    CASE WHEN b4 THEN 'INCOME_MULTIPLE_BREACH' END], lambda x: x IS NOT NULL) AS breach_flags,
       TIMESTAMP '2026-03-15 12:00:00' AS flagged_at
FROM f WHERE b1 OR b2 OR b3 OR b4
"""

COMPLIANCE_BREACHES_SQL = _BREACH_FLAGS_SQL.format(
    metrics=APPLICATION_METRICS_SQL, b3="false", b4="false")

COMPLIANCE_BREACHES_FULL_SQL = _BREACH_FLAGS_SQL.format(
    metrics=APPLICATION_METRICS_SQL,
    b3="coalesce(CASE WHEN employment_type = 'PAYG' THEN credit_score < 620 "
       "WHEN employment_type = 'Self-Employed' THEN credit_score < 680 END, false)",
    b4="coalesce(loan_amount > annual_income * 6, false)")

EVALUATE_APPLICATIONS_SQL = f"""
WITH m AS ({APPLICATION_METRICS_SQL}),
v AS (
  SELECT application_id, loan_purpose, employment_type, 'ltv_ratio' AS metric, ltv_ratio AS observed FROM m
  UNION ALL SELECT application_id, loan_purpose, employment_type, 'dti_ratio', dti_ratio FROM m
  UNION ALL SELECT application_id, loan_purpose, employment_type, 'credit_score',
                   CAST(credit_score AS DECIMAL(20,2)) FROM m
  UNION ALL SELECT application_id, loan_purpose, employment_type, 'loan_to_income',
                   {duckdb_ratio_sql("loan_amount", "annual_income", 1)} FROM m)
SELECT v.application_id, r.rule_id, r.metric, v.observed, r.threshold,
       CASE WHEN v.observed IS NULL THEN 'unknown'
            WHEN r.op = '>' THEN CASE WHEN v.observed > r.threshold THEN 'violation' ELSE 'pass' END
            WHEN r.op = '<' THEN CASE WHEN v.observed < r.threshold THEN 'violation' ELSE 'pass' END
            ELSE 'unknown' END AS verdict,
       r.doc_category
FROM v JOIN lending_rules r ON r.metric = v.metric
 AND (r.loan_purpose IS NULL OR r.loan_purpose = v.loan_purpose)
 AND (r.employment_type IS NULL OR r.employment_type = v.employment_type)
"""

PORTFOLIO_RISK_REPORT_SQL = f"""
WITH base AS (
  SELECT a.*, p.employment_type, {_LTV_A} AS ltv_ratio
  FROM loan_applications a JOIN applicant_profiles p ON a.applicant_id = p.applicant_id
  WHERE a.status IN ('Pending', 'Approved', 'Declined', 'Exception Review')),
lc AS (SELECT application_id, count(*) AS n_logs FROM exception_logs GROUP BY application_id),
g AS (
  SELECT employment_type, loan_purpose,
         count(DISTINCT base.application_id) AS total_applications,
         CAST(sum(loan_amount) AS DECIMAL(24,2)) AS total_exposure,
         avg(CAST(ltv_ratio AS DOUBLE)) AS avg_ltv_ratio,
         CAST(sum(CASE WHEN status = 'Declined' THEN loan_amount ELSE 0 END) AS DECIMAL(24,2)) AS declined_exposure,
         CAST(sum(n_logs) AS BIGINT) AS total_exceptions
  FROM base LEFT JOIN lc ON base.application_id = lc.application_id
  GROUP BY employment_type, loan_purpose),
s AS (SELECT employment_type, avg(CAST(credit_score AS DOUBLE)) AS avg_credit_score
      FROM applicant_profiles GROUP BY employment_type)
SELECT g.employment_type, g.loan_purpose, g.total_applications, g.total_exposure, g.avg_ltv_ratio,
       g.declined_exposure,
       CASE WHEN g.total_exposure <> 0
            THEN 100.0 * CAST(g.declined_exposure AS DOUBLE) / CAST(g.total_exposure AS DOUBLE) END
         AS decline_ratio_pct,
       s.avg_credit_score, g.total_exceptions
FROM g LEFT JOIN s ON g.employment_type = s.employment_type
ORDER BY decline_ratio_pct DESC NULLS LAST, g.employment_type NULLS LAST, g.loan_purpose NULLS LAST
"""

HIGH_LTV_APPLICATIONS_SQL = f"""
SELECT a.application_id, a.applicant_id, a.loan_purpose, a.status, a.loan_amount,
       a.property_value, {_LTV_A} AS ltv_ratio, {_DTI_P} AS dti_ratio
FROM loan_applications a LEFT JOIN applicant_profiles p ON a.applicant_id = p.applicant_id
WHERE {_LTV_A} > 80
"""

APPLICANT_EXPOSURE_SQL = f"""
WITH live AS (SELECT a.*, {_LTV_A} AS ltv_ratio FROM loan_applications a
              WHERE a.status IN ('Pending', 'Approved') AND a.applicant_id IS NOT NULL)
SELECT applicant_id, count(*) AS loans, count(DISTINCT application_id) AS distinct_applications,
       CAST(sum(loan_amount) AS DECIMAL(24,2)) AS total_exposure, max(loan_amount) AS max_loan_amount,
       max(ltv_ratio) AS max_ltv_ratio,
       applicant_id IN (SELECT applicant_id FROM applicant_profiles WHERE applicant_id IS NOT NULL) AS has_profile
FROM live GROUP BY applicant_id
"""

LTV_BAND_DISTRIBUTION_SQL = f"""
WITH b AS (SELECT *, {LTV_SQL} AS ltv_ratio FROM loan_applications)
SELECT loan_purpose,
       CASE WHEN ltv_ratio <= 60 THEN '0-60' WHEN ltv_ratio <= 80 THEN '60-80'
            WHEN ltv_ratio <= 90 THEN '80-90' WHEN ltv_ratio <= 100 THEN '90-100'
            WHEN ltv_ratio IS NOT NULL THEN '100+' ELSE 'unknown' END AS ltv_band,
       count(*) AS loan_rows, count(DISTINCT application_id) AS applications,
       CAST(sum(loan_amount) AS DECIMAL(24,2)) AS total_exposure,
       avg(CAST(ltv_ratio AS DOUBLE)) AS avg_ltv_ratio
FROM b GROUP BY 1, 2
"""

RULE_VIOLATION_SUMMARY_SQL = f"""
WITH e AS ({EVALUATE_APPLICATIONS_SQL}),
g AS (SELECT rule_id, metric, doc_category, count(*) AS assessed,
             count(*) FILTER (WHERE verdict = 'violation') AS violations,
             count(*) FILTER (WHERE verdict = 'pass') AS passes,
             count(*) FILTER (WHERE verdict = 'unknown') AS unknowns
      FROM e GROUP BY 1, 2, 3)
SELECT *, CASE WHEN violations + passes = 0 THEN NULL
               ELSE CAST(CAST((2 * 10000 * CAST(violations AS HUGEINT) + (violations + passes))
                    // (2 * (violations + passes)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END
         AS violation_rate_pct
FROM g
"""

_VERDICT_SQL = """CASE WHEN v.observed IS NULL THEN 'unknown'
            WHEN r.op = '>' THEN CASE WHEN v.observed > r.threshold THEN 'violation' ELSE 'pass' END
            WHEN r.op = '<' THEN CASE WHEN v.observed < r.threshold THEN 'violation' ELSE 'pass' END
            ELSE 'unknown' END"""

ASSESS_AT_SUBMISSION_SQL = f"""
WITH a AS (SELECT *, row_number() OVER () AS n FROM loan_applications),
p AS (SELECT a.*, s.submission_id, s.annual_income, s.credit_score, s.employment_type, s.monthly_debt_obligations
      FROM a LEFT JOIN applicant_submissions s
        ON s.applicant_id = a.applicant_id AND s.received_at <= a.submitted_at
      QUALIFY row_number() OVER (PARTITION BY a.n ORDER BY s.received_at DESC NULLS LAST, s.submission_id DESC) = 1),
v AS (
  SELECT n, 'ltv_ratio' AS metric, {LTV_SQL} AS observed FROM p
  UNION ALL SELECT n, 'dti_ratio', {duckdb_ratio_sql("monthly_debt_obligations", "annual_income", 1200)} FROM p
  UNION ALL SELECT n, 'credit_score', CAST(credit_score AS DECIMAL(20,2)) FROM p
  UNION ALL SELECT n, 'loan_to_income', {duckdb_ratio_sql("loan_amount", "annual_income", 1)} FROM p)
SELECT p.application_id, p.submitted_at, p.submission_id, r.rule_id, r.valid_from, r.metric, v.observed, r.threshold,
       {_VERDICT_SQL} AS verdict, r.doc_category
FROM p JOIN v USING (n) JOIN lending_rule_versions r ON r.metric = v.metric
 AND (r.loan_purpose IS NULL OR r.loan_purpose = p.loan_purpose)
 AND (r.employment_type IS NULL OR r.employment_type = p.employment_type)
 AND r.valid_from <= CAST(p.submitted_at AS DATE) AND (r.valid_to IS NULL OR r.valid_to > CAST(p.submitted_at AS DATE))
"""

APPLICANT_DEDUP_SQL = """
WITH f AS (SELECT applicant_id, count(DISTINCT submission_id) AS versions, min(received_at) AS first_received_at
           FROM applicant_submissions GROUP BY 1)
SELECT applicant_id, submission_id, full_name, annual_income, credit_score, employment_type,
       monthly_debt_obligations, received_at, versions, first_received_at
FROM applicant_submissions JOIN f USING (applicant_id)
QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY received_at DESC, submission_id DESC) = 1
"""

RULE_BREACH_SUMMARY_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS n, a.*, q.annual_income, q.credit_score, q.employment_type, q.monthly_debt_obligations
           FROM loan_applications a JOIN applicant_profiles q USING (applicant_id)),
v AS (
  SELECT n, 'ltv_ratio' AS metric, {LTV_SQL} AS observed FROM p
  UNION ALL SELECT n, 'dti_ratio', {duckdb_ratio_sql("monthly_debt_obligations", "annual_income", 1200)} FROM p
  UNION ALL SELECT n, 'credit_score', CAST(credit_score AS DECIMAL(20,2)) FROM p
  UNION ALL SELECT n, 'loan_to_income', {duckdb_ratio_sql("loan_amount", "annual_income", 1)} FROM p)
SELECT CAST(p.submitted_at AS DATE) AS submitted_day, r.rule_id, r.doc_category, count(*) AS violations,
       count(DISTINCT p.application_id) AS applications
FROM p JOIN v USING (n) JOIN lending_rules r ON r.metric = v.metric
 AND (r.loan_purpose IS NULL OR r.loan_purpose = p.loan_purpose)
 AND (r.employment_type IS NULL OR r.employment_type = p.employment_type)
WHERE {_VERDICT_SQL} = 'violation'
GROUP BY 1, 2, 3
"""
