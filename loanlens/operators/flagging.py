"""Exception flagging and the audit trail.

Flagging is set-based: every request of a batch is resolved by one join
against the distinct known application ids, instead of one lookup, update
and insert per request. Status updates are append-only: flagging appends
audit rows, and the current status of an application is derived from its
landed records and the audit log (``current_application_status``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.ratios import LTV_SQL, duckdb_ratio_sql, ltv_ratio

EXCEPTION_REVIEW = "Exception Review"

# Outcome messages of a flag request.
FLAGGED_MESSAGE = "Application {id} successfully flagged for exception review. Reason: {reason}"
NOT_FOUND_MESSAGE = "Error: Application {id} not found in LOAN_APPLICATIONS."

# Reason text of an automatically raised LTV flag; the ratio is written with two decimals.
LTV_REASON = "Auto-detected LTV violation: LTV ratio {ltv}% exceeds 90% policy limit"
STREAM_LTV_LIMIT = 90


@dataclass
class FlagResult:
    """What applying a set of flag requests produces.

    outcomes: one row per request (request_id, application_id, flagged, message).
    new_logs: audit rows to append (log_id, application_id, flag_reason, logged_at).
    flagged_ids: distinct application ids whose status becomes Exception Review.
    """
    outcomes: DataFrame
    new_logs: DataFrame
    flagged_ids: DataFrame


def _template(template: str, **cols) -> F.Column:
    parts, rest = [], template
    while rest:
        start = rest.find("{")
        if start < 0:
            parts.append(F.lit(rest))
            break
        end = rest.index("}", start)
        if start:
            parts.append(F.lit(rest[:start]))
        parts.append(F.coalesce(cols[rest[start + 1:end]], F.lit("")))
        rest = rest[end + 1:]
    return F.concat(*parts)


def uuid_from(*cols) -> F.Column:
    """A deterministic UUID-formatted id from the md5 of the given columns."""
    h = F.md5(F.concat_ws("\u001f", *[F.coalesce(c.cast("string"), F.lit("\u0000")) for c in cols]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def known_ids(apps: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Distinct non-null application ids, optionally only those in ``among``.

    ``among`` (an ``application_id`` column, such as the ids of a batch of
    requests) is usually far smaller than the applications. The
    application ids are first narrowed by a semi join, so only requested ids
    are deduplicated.
    """
    ids = apps.select("application_id").filter(F.col("application_id").isNotNull())
    if among is not None:
        wanted = among.select("application_id").filter(F.col("application_id").isNotNull()).distinct()
        ids = ids.join(wanted, "application_id", "left_semi")
    return ids.distinct()


# Copies of one request are numbered in chunks of this many rows, each chunk
# expanded by its own task.
COPY_CHUNK = 100_000


def numbered_copies(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per input row with ``_occurrence`` numbering the copies of each key.

    Identical rows (retried requests) are counted with a partial
    aggregation, then re-expanded: each key's count is cut into chunks of
    ``COPY_CHUNK`` that are spread over tasks before expansion, so even a key
    repeated a billion times never lands in one task.
    """
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    chunks = counted.select(*key, "_n", F.explode(F.sequence(
        F.lit(0), ((F.col("_n") - 1) / F.lit(COPY_CHUNK)).cast("long"))).alias("_chunk"))
    spread = chunks.repartition(*key, "_chunk")
    first = F.col("_chunk") * F.lit(COPY_CHUNK) + F.lit(1)
    last = F.least(F.col("_n"), (F.col("_chunk") + F.lit(1)) * F.lit(COPY_CHUNK))
    return spread.select(*key, F.explode(F.sequence(first, last)).alias("_occurrence"))


def flag_exceptions(requests: DataFrame, apps: DataFrame, run_id: str = "flag", logged_at=None,
                    store: Callable[[DataFrame], DataFrame] | None = None) -> FlagResult:
    """Apply flag requests ``(request_id, application_id, reason, requested_at)``.

    A request is known when its id equals a non-null application id exactly.
    Every request gets an outcome row, retries included; every known request
    appends one audit row, repeats included. Log ids hash the run id, the
    request and its occurrence number, so replaying a run rewrites the same ids.
    ``logged_at`` defaults to the request time. ``store``, when given, writes the
    requests with their decisions and reads them back, so that all results come
    from one look-up.
    """
    ids = known_ids(apps, among=requests).withColumn("_known", F.lit(True))
    req = requests.join(ids, "application_id", "left") \
        .withColumn("flagged", F.coalesce("_known", F.lit(False))).drop("_known")
    if store is not None:
        req = store(req)
    message = F.when(F.col("flagged"), _template(FLAGGED_MESSAGE, id=F.col("application_id"),
                                                 reason=F.col("reason"))) \
        .otherwise(_template(NOT_FOUND_MESSAGE, id=F.col("application_id")))
    outcomes = req.select("request_id", "application_id", "flagged", message.alias("message"))
    known = numbered_copies(req.filter("flagged"),
                            ["request_id", "application_id", "reason", "requested_at"])
    logs = known.select(
        uuid_from(F.lit(run_id), F.col("request_id"), F.col("application_id"), F.col("reason"),
                  F.col("_occurrence")).alias("log_id"),
        "application_id",
        F.coalesce(F.col("reason"), F.lit("")).alias("flag_reason"),
        (F.col("requested_at") if logged_at is None else F.lit(logged_at)).cast("timestamp_ntz")
        .alias("logged_at"))
    flagged_ids = known.select("application_id").distinct()
    return FlagResult(outcomes, logs, flagged_ids)


def apply_status(apps: DataFrame, flagged_ids: DataFrame) -> DataFrame:
    """Applications with status Exception Review where flagged; rows are never duplicated
    because the flagged ids are distinct."""
    marked = flagged_ids.select("application_id").distinct().withColumn("_flag", F.lit(True))
    return (apps.join(marked, "application_id", "left")
            .withColumn("status", F.when(F.col("_flag"), F.lit(EXCEPTION_REVIEW))
                        .otherwise(F.col("status")))
            .select(*apps.columns))


def detect_ltv_violations(apps: DataFrame, limit: float = STREAM_LTV_LIMIT) -> DataFrame:
    """Pending applications with a positive property value and LTV above ``limit``,
    whatever the purpose, as flag requests with the standard reason text."""
    hits = (apps.filter((F.col("status") == "Pending") & (F.col("property_value") > 0))
            .withColumn("ltv_ratio", ltv_ratio())
            .filter(F.col("ltv_ratio") > F.lit(limit)))
    return hits.select("application_id", "ltv_ratio",
                       _template(LTV_REASON, ltv=F.col("ltv_ratio").cast("string")).alias("reason"))


def violations_as_requests(violations: DataFrame, requested_at=None) -> DataFrame:
    """Detected violations as flag requests, with a request id hashed from the row."""
    at = F.localtimestamp() if requested_at is None else F.lit(requested_at).cast("timestamp_ntz")
    return violations.select(
        F.xxhash64("application_id", "ltv_ratio", "reason").alias("request_id"),
        "application_id", "reason", at.alias("requested_at"))


def _latest_record(apps: DataFrame) -> DataFrame:
    """Per non-null application id, its record with the latest ``submitted_at``.

    Ties go to the greatest status (NULL read as Pending), then the greatest
    loan amount. ``max`` over a struct compares field by field with NULL
    lowest, and combines partially before the shuffle.
    """
    rec = F.struct(F.col("submitted_at"), F.coalesce("status", F.lit("Pending")).alias("status"),
                   F.col("loan_amount"), F.col("property_value"), F.col("loan_purpose"))
    return (apps.filter(F.col("application_id").isNotNull())
            .groupBy("application_id").agg(F.max(rec).alias("r"))
            .select("application_id", F.col("r.status").alias("base_status"),
                    "r.loan_amount", "r.property_value", "r.loan_purpose"))


def _log_summary(logs: DataFrame) -> DataFrame:
    return logs.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("exception_count"),
        F.max("logged_at").alias("last_flagged_at"))


def current_application_status(apps: DataFrame, logs: DataFrame) -> DataFrame:
    """Each application's current status from its records and the audit log."""
    latest = _latest_record(apps)
    out = (latest.join(_log_summary(logs), "application_id", "left")
           .withColumn("exception_count", F.coalesce("exception_count", F.lit(0)).cast("long")))
    return out.select(
        "application_id", "base_status", "exception_count", "last_flagged_at",
        F.when(F.col("exception_count") > 0, F.lit(EXCEPTION_REVIEW))
        .otherwise(F.col("base_status")).alias("current_status"))


def workflow_outcome(before: DataFrame, violations: DataFrame, requested: DataFrame, logs: DataFrame) -> DataFrame:
    """What a run of the exception workflow did to every application.

    ``before`` is the status of each application before the run, ``violations`` and
    ``requested`` the flags of both sources, and ``logs`` the audit log after it.
    """
    flags = (violations.select("application_id", F.lit(1).alias("auto"), F.lit(0).alias("asked"))
             .unionByName(requested.where("flagged").select("application_id", F.lit(0).alias("auto"), F.lit(1).alias("asked")))
             .groupBy("application_id").agg(F.sum("auto").alias("auto"), F.sum("asked").alias("asked")))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return (before.join(flags, "application_id", "left").join(_log_summary(logs).select("application_id", F.col("exception_count").alias("n")), "application_id", "left")
            .select("application_id", F.col("current_status").alias("status_before"), count("auto").alias("auto_flags"),
                    count("asked").alias("requested_flags"), count("n").alias("log_count"),
                    F.when(F.col("auto").isNotNull(), F.lit(EXCEPTION_REVIEW)).otherwise(F.col("current_status")).alias("status_after")))


def exception_history(logs: DataFrame, apps: DataFrame) -> DataFrame:
    """Audit trail per application id as written in the log."""
    latest = F.max(F.struct("logged_at", "log_id", "flag_reason"))
    hist = logs.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("log_count"),
        F.count_distinct("log_id").alias("distinct_logs"),
        F.min("logged_at").alias("first_flagged_at"),
        F.max("logged_at").alias("last_flagged_at"),
        latest.alias("_latest"))
    ids = known_ids(apps, among=logs).withColumn("known", F.lit(True))
    return (hist.join(ids, "application_id", "left")
            .select("application_id", "log_count", "distinct_logs", "first_flagged_at",
                    "last_flagged_at", F.col("_latest.flag_reason").alias("latest_reason"),
                    F.coalesce("known", F.lit(False)).alias("known")))


def exception_review_queue(apps: DataFrame, logs: DataFrame) -> DataFrame:
    """Applications currently under exception review, oldest flag first."""
    latest = _latest_record(apps)
    summary = logs.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("exception_count"),
        F.max("logged_at").alias("last_flagged_at"),
        F.max(F.struct("logged_at", "log_id", "flag_reason")).alias("_latest"))
    q = (latest.join(summary, "application_id", "left")
         .withColumn("exception_count", F.coalesce("exception_count", F.lit(0)).cast("long"))
         .filter((F.col("exception_count") > 0) | (F.col("base_status") == EXCEPTION_REVIEW)))
    return (q.select("application_id", "exception_count", "last_flagged_at",
                     F.col("_latest.flag_reason").alias("latest_reason"),
                     "loan_amount", "property_value", "loan_purpose", ltv_ratio().alias("ltv_ratio"))
            .orderBy(F.asc_nulls_last("last_flagged_at"), F.asc("application_id")))


# Reference queries in DuckDB SQL.

FLAG_EXCEPTIONS_SQL = """
SELECT r.request_id, r.application_id,
       (r.application_id IN (SELECT application_id FROM loan_applications
                             WHERE application_id IS NOT NULL)) IS TRUE AS flagged,
       CASE WHEN (r.application_id IN (SELECT application_id FROM loan_applications
                                       WHERE application_id IS NOT NULL)) IS TRUE
            THEN 'Application ' || r.application_id
                 || ' successfully flagged for exception review. Reason: ' || coalesce(r.reason, '')
            ELSE 'Error: Application ' || coalesce(r.application_id, '')
                 || ' not found in LOAN_APPLICATIONS.' END AS message
FROM flag_requests r
"""

DETECT_LTV_VIOLATIONS_SQL = """
WITH v AS (SELECT application_id, {ltv} AS ltv_ratio FROM loan_applications
           WHERE status = 'Pending' AND property_value > 0)
SELECT application_id, ltv_ratio,
       'Auto-detected LTV violation: LTV ratio ' || CAST(ltv_ratio AS VARCHAR)
       || '% exceeds 90% policy limit' AS reason
FROM v WHERE ltv_ratio > 90
"""

_LATEST_SQL = """
latest AS (
  SELECT application_id, arg_max(struct_pack(s := coalesce(status, 'Pending'), l := loan_amount,
           v := property_value, p := loan_purpose),
         struct_pack(t := submitted_at, s := coalesce(status, 'Pending'), l := loan_amount)) AS r
  FROM loan_applications WHERE application_id IS NOT NULL GROUP BY application_id),
lg AS (SELECT application_id, count(*) AS n, max(logged_at) AS last_at,
              arg_max(flag_reason, struct_pack(t := logged_at, i := log_id)) AS reason
       FROM exception_logs GROUP BY application_id)
"""

CURRENT_APPLICATION_STATUS_SQL = "WITH " + _LATEST_SQL + """
SELECT latest.application_id, latest.r.s AS base_status, coalesce(lg.n, 0) AS exception_count,
       lg.last_at AS last_flagged_at,
       CASE WHEN coalesce(lg.n, 0) > 0 THEN 'Exception Review' ELSE latest.r.s END AS current_status
FROM latest LEFT JOIN lg ON latest.application_id = lg.application_id
"""

EXCEPTION_HISTORY_SQL = """
SELECT application_id, count(*) AS log_count, count(DISTINCT log_id) AS distinct_logs,
       min(logged_at) AS first_flagged_at, max(logged_at) AS last_flagged_at,
       arg_max(flag_reason, struct_pack(t := logged_at, i := log_id)) AS latest_reason,
       (application_id IN (SELECT application_id FROM loan_applications
                           WHERE application_id IS NOT NULL)) IS TRUE AS known
FROM exception_logs GROUP BY application_id
"""

EXCEPTION_REVIEW_QUEUE_SQL = "WITH " + _LATEST_SQL + """
SELECT latest.application_id, coalesce(lg.n, 0) AS exception_count, lg.last_at AS last_flagged_at,
       lg.reason AS latest_reason, latest.r.l AS loan_amount, latest.r.v AS property_value,
       latest.r.p AS loan_purpose,
       {ltv_r} AS ltv_ratio
FROM latest LEFT JOIN lg ON latest.application_id = lg.application_id
WHERE coalesce(lg.n, 0) > 0 OR latest.r.s = 'Exception Review'
ORDER BY last_flagged_at NULLS LAST, latest.application_id
"""

DETECT_LTV_VIOLATIONS_SQL = DETECT_LTV_VIOLATIONS_SQL.format(ltv=LTV_SQL)
EXCEPTION_WORKFLOW_SQL = f"""
WITH s AS ({CURRENT_APPLICATION_STATUS_SQL}),
auto AS (SELECT application_id, count(*) AS n FROM ({DETECT_LTV_VIOLATIONS_SQL}) GROUP BY 1),
asked AS (SELECT application_id, count(*) AS n FROM flag_requests GROUP BY 1)
SELECT s.application_id, current_status AS status_before, coalesce(auto.n, 0) AS auto_flags,
       coalesce(asked.n, 0) AS requested_flags, exception_count + coalesce(auto.n, 0) + coalesce(asked.n, 0) AS log_count,
       CASE WHEN auto.n > 0 OR asked.n > 0 THEN 'Exception Review' ELSE current_status END AS status_after
FROM s LEFT JOIN auto ON s.application_id = auto.application_id LEFT JOIN asked ON s.application_id = asked.application_id
"""
EXCEPTION_REVIEW_QUEUE_SQL = EXCEPTION_REVIEW_QUEUE_SQL.replace(
    "{ltv_r}", duckdb_ratio_sql("latest.r.l", "latest.r.v", 100))
