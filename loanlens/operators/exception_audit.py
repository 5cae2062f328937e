"""Do application statuses and the exception log agree? Findings for auditors."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.ratios import LTV_SQL, ltv_ratio
from loanlens.operators.flagging import (CURRENT_APPLICATION_STATUS_SQL, EXCEPTION_REVIEW, STREAM_LTV_LIMIT,
                                         current_application_status)

AUTO_REASON = "Auto-detected LTV violation:"


def exception_audit(apps: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per application id, as written, and finding:

    - ``REVIEW_WITHOUT_LOG``: under exception review by its own record, but never logged.
    - ``MISWRITTEN_ID``: a logged id that is known only without its outer spaces and in capitals.
    - ``UNKNOWN_ID``: a logged id that is unknown either way.
    - ``UNSUPPORTED_AUTO_FLAG``: flagged for its loan-to-value, which no record of it exceeds.

    ``logs`` counts the distinct log ids concerned and ``last_logged_at`` is their latest time.
    """
    silent = (current_application_status(apps, logs)
              .where((F.col("base_status") == EXCEPTION_REVIEW) & (F.col("exception_count") == 0))
              .select("application_id", F.lit("REVIEW_WITHOUT_LOG").alias("finding"), F.lit(0).cast("long").alias("logs"),
                      F.lit(None).cast("timestamp_ntz").alias("last_logged_at")))
    # per log id first, so that an application with many logs isn't one task's work
    auto = F.col("flag_reason").startswith(AUTO_REASON)
    once = logs.groupBy("application_id", "log_id").agg(
        F.max("logged_at").alias("at"), F.max(F.when(auto, F.col("logged_at"))).alias("auto_at"))
    written = once.groupBy("application_id").agg(
        F.count("*").alias("logs"), F.max("at").alias("last"), F.count("auto_at").alias("auto_logs"), F.max("auto_at").alias("auto_last"))
    high = F.coalesce((F.col("property_value") > 0) & (ltv_ratio() > STREAM_LTV_LIMIT), F.lit(False))
    known = apps.where(F.col("application_id").isNotNull()).groupBy("application_id").agg(F.bool_or(high).alias("high"))
    tidy = F.translate(F.trim("application_id"), string.ascii_lowercase, string.ascii_uppercase)
    found = (written.withColumn("tidy", tidy).join(known, "application_id", "left")
             .join(known.select(F.col("application_id").alias("tidy"), F.lit(True).alias("tidy_known")), "tidy", "left"))
    finding = (F.when(F.col("high").isNull(), F.when(F.col("tidy_known"), "MISWRITTEN_ID").otherwise("UNKNOWN_ID"))
               .when(~F.col("high") & (F.col("auto_logs") > 0), "UNSUPPORTED_AUTO_FLAG"))
    concerned = lambda all_logs, auto_logs: F.when(F.col("high").isNull(), F.col(all_logs)).otherwise(F.col(auto_logs))
    return silent.unionByName(found.withColumn("finding", finding).where(F.col("finding").isNotNull()).select(
        "application_id", "finding", concerned("logs", "auto_logs").alias("logs"), concerned("last", "auto_last").alias("last_logged_at")))


EXCEPTION_AUDIT_SQL = f"""
WITH ids AS (SELECT DISTINCT application_id AS id FROM loan_applications WHERE application_id IS NOT NULL),
high AS (SELECT DISTINCT application_id AS id FROM loan_applications WHERE application_id IS NOT NULL AND property_value > 0 AND {LTV_SQL} > 90)
SELECT application_id, 'REVIEW_WITHOUT_LOG' AS finding, 0 AS logs, CAST(NULL AS TIMESTAMP) AS last_logged_at
FROM ({CURRENT_APPLICATION_STATUS_SQL}) WHERE base_status = 'Exception Review' AND exception_count = 0
UNION ALL
SELECT application_id, CASE WHEN upper(trim(application_id)) IN (SELECT id FROM ids) THEN 'MISWRITTEN_ID' ELSE 'UNKNOWN_ID' END,
       count(DISTINCT log_id), max(logged_at)
FROM exception_logs WHERE application_id NOT IN (SELECT id FROM ids) GROUP BY 1
UNION ALL
SELECT application_id, 'UNSUPPORTED_AUTO_FLAG', count(DISTINCT log_id), max(logged_at)
FROM exception_logs
WHERE application_id IN (SELECT id FROM ids) AND application_id NOT IN (SELECT id FROM high)
  AND starts_with(flag_reason, 'Auto-detected LTV violation:') GROUP BY 1
"""
