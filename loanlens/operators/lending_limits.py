"""What loans would have to look like to stay within the lending limits.

``ltv_stress_test`` shows the portfolio under falling property values, and
``counter_offers`` the largest loan that each applicant could still be given.
Both count an application once, by its latest record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.ratios import duckdb_ratio_sql, exact_mean, ltv_ratio
from loanlens.operators.underwriting import LIVE_STATUSES, LTV_LIMITS, application_metrics, assess, ltv_breach

#: Metrics that depend on the loan: the figure it is divided by, and the factor of the ratio.
LOAN_METRICS = {"ltv_ratio": ("property_value", 100), "loan_to_income": ("annual_income", 1)}


def latest_applications(apps: DataFrame, ties: Sequence[str]) -> DataFrame:
    """One row per non-null application id: the record submitted last. Among equal
    times the greatest values of ``ties`` decide, nulls lowest."""
    record = F.max(F.struct("submitted_at", *ties)).alias("r")
    return apps.where(F.col("application_id").isNotNull()).groupBy("application_id").agg(record).select("application_id", "r.*")


def ltv_stress_test(apps: DataFrame, falls: Sequence[int] = (0, 10, 20, 30), limits: dict[str, float] = LTV_LIMITS) -> DataFrame:
    """Live loans over their loan-to-value limit if property values fell.

    One row per fall in percent (below 100) and loan purpose with a limit. Loans
    without an amount or a positive property value aren't counted.
    """
    live = latest_applications(apps, ["status", "loan_amount", "property_value", "loan_purpose"]).where(
        F.col("status").isin(*LIVE_STATUSES) & F.col("loan_purpose").isin(*limits)
        & F.col("loan_amount").isNotNull() & (F.col("property_value") > 0))
    fallen = live.withColumn("value_fall_pct", F.explode(F.array(*map(F.lit, falls)))).withColumn(
        "ltv_ratio", ltv_ratio(F.col("loan_amount") * 100, F.col("property_value") * (100 - F.col("value_fall_pct"))))
    breach = ltv_breach(limits)
    money = lambda c: F.sum(c).cast("decimal(24,2)")
    return fallen.groupBy("value_fall_pct", "loan_purpose").agg(
        F.count("*").alias("loans"), money("loan_amount").alias("exposure"), F.count_if(breach).alias("breaches"),
        money(F.when(breach, F.col("loan_amount")).otherwise(0)).alias("breached_exposure"),
        exact_mean("ltv_ratio").alias("avg_ltv_ratio"))


def _loan_at(hundredths: Column, above: int) -> Column:
    """The greatest loan in cents whose ratio, rounded half-up, is at most
    ``hundredths``; with ``above`` = 1, the least one whose ratio is more."""
    figure, scale = F.lit(None), F.lit(None)
    for metric, (column, factor) in LOAN_METRICS.items():
        here = F.col("metric") == metric
        figure = F.when(here, (F.col(column) * 100).cast("decimal(18,0)")).otherwise(figure)
        scale = F.when(here, F.lit(200 * factor)).otherwise(scale)
    # rounding reaches the next hundredth from half of it on
    return F.call_function("div", (hundredths * 2 + 1) * figure - 1, scale) + above


def counter_offers(apps: DataFrame, people: DataFrame, rules: DataFrame) -> DataFrame:
    """The largest smaller loan with which each pending application that breaks
    lending rules would break none.

    ``people`` holds one profile per applicant. ``offer_amount`` and ``reduction`` are
    null if no loan helps, as when the credit score is too low. Instead of trying
    amounts, every rule gives the range of loans that it allows, in whole cents.
    """
    pending = latest_applications(apps, ["status", "applicant_id", "loan_amount", "property_value", "loan_purpose"]).where(
        (F.col("status") == "Pending") & (F.col("loan_amount") > 0))
    keep = ["application_id", "applicant_id", "loan_amount", *(column for column, _ in LOAN_METRICS.values())]
    verdicts = assess(application_metrics(pending, people), rules, keep)
    broken, most = F.col("verdict") == "violation", F.col("op") == ">"
    figure = F.lit(None)
    for metric, (column, _) in LOAN_METRICS.items():
        figure = F.when(F.col("metric") == metric, F.col(column)).otherwise(figure)
    by_loan = F.coalesce(figure > 0, F.lit(False))
    limit = (F.col("threshold") * 100).cast("decimal(12,0)")
    offers = verdicts.groupBy("application_id", "applicant_id", "loan_amount").agg(
        F.sort_array(F.collect_set(F.when(broken, F.col("rule_id")))).alias("broken_rules"),
        F.bool_or(broken & ~(by_loan & most)).alias("hopeless"),
        F.min(F.when(broken & by_loan & most, _loan_at(limit, 0))).alias("most"),
        F.max(F.when(~broken & by_loan & ~most, _loan_at(limit - 1, 1))).alias("least"))
    possible = ~F.col("hopeless") & (F.col("most") >= F.greatest(F.lit(1), "least"))
    offer = F.when(possible, F.col("most").cast("decimal(18,0)") / 100).cast("decimal(14,2)")
    return (offers.where(F.size("broken_rules") > 0).withColumn("offer_amount", offer)
            .select("application_id", "applicant_id", "loan_amount", "broken_rules", "offer_amount",
                    (F.col("loan_amount") - F.col("offer_amount")).cast("decimal(14,2)").alias("reduction")))


LTV_STRESS_TEST_SQL = f"""
WITH latest AS (
  SELECT * FROM loan_applications WHERE application_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY submitted_at DESC, status DESC NULLS LAST,
    loan_amount DESC NULLS LAST, property_value DESC NULLS LAST, loan_purpose DESC NULLS LAST) = 1),
r AS (SELECT fall AS value_fall_pct, loan_purpose, loan_amount,
             {duckdb_ratio_sql("loan_amount * 100", "property_value * (100 - fall)", 100)} AS ltv,
             CASE loan_purpose WHEN 'Investment' THEN 80 ELSE 90 END AS most
      FROM latest, (SELECT unnest([0, 10, 20, 30]) AS fall)
      WHERE status IN ('Pending', 'Approved') AND loan_purpose IN ('Investment', 'Owner-Occupier')
        AND loan_amount IS NOT NULL AND property_value > 0)
SELECT value_fall_pct, loan_purpose, count(*) AS loans, CAST(sum(loan_amount) AS DECIMAL(24,2)) AS exposure,
       count(*) FILTER (ltv > most) AS breaches,
       CAST(coalesce(sum(loan_amount) FILTER (ltv > most), 0) AS DECIMAL(24,2)) AS breached_exposure,
       CAST(sum(ltv) AS DOUBLE) / count(*) AS avg_ltv_ratio
FROM r GROUP BY 1, 2
"""
