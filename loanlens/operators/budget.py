"""Budgets: charge metered credits by resource tags, and decide budget actions.

A warehouse belongs to a budget when it carries any of the budget's tags.
The tag tables are reduced to distinct ``(budget, resource)`` pairs first,
so a metering row is charged once per budget however many tags match; the
pairs are small configuration, which the planner broadcasts by its measured
size (a shuffle join takes over beyond the broadcast threshold).

Decisions are per budget and UTC calendar month from month-to-date spend:
``notify`` at the first time spend reaches the notify share of the limit,
``revoke`` at the first time it reaches the limit, and ``reinstate`` at the
start of every later month of the budget's active span. Spend is first
summed per budget and start time (one row per metering hour), so the
running total per month works on at most one row per hour, whatever the
number of metering rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.telemetry import DEFAULT_WAREHOUSE, is_request

DECISION_COLUMNS = ["budget_name", "action", "action_ts", "budget_month", "spend_to_date",
                    "spending_limit"]


def budget_resources(resource_tags: DataFrame, budget_tags: DataFrame) -> DataFrame:
    """Distinct ``(budget_name, warehouse_name)`` pairs sharing at least one tag."""
    return (budget_tags.select("budget_name", "tag_name", "tag_value")
            .join(resource_tags, ["tag_name", "tag_value"], "inner")
            .select("budget_name", F.col("resource_name").alias("warehouse_name"))
            .distinct())


def budget_limits(budget_tags: DataFrame) -> DataFrame:
    """One limit and notify share per budget (a budget has one row per tag)."""
    return budget_tags.groupBy("budget_name").agg(
        F.max("spending_limit").alias("spending_limit"), F.max("notify_pct").alias("notify_pct"))


def charged_rows(metering: DataFrame, resource_tags: DataFrame, budget_tags: DataFrame) -> DataFrame:
    """Metering rows charged to each budget (a row may be charged to several budgets)."""
    pairs = budget_resources(resource_tags, budget_tags)
    return metering.join(pairs, "warehouse_name", "inner")


def attribute_spend(metering: DataFrame, resource_tags: DataFrame,
                    budget_tags: DataFrame) -> DataFrame:
    """Credits per budget and usage date."""
    return (charged_rows(metering, resource_tags, budget_tags)
            .groupBy("budget_name", "usage_date")
            .agg(F.sum("credits_used").cast("decimal(38,6)").alias("credits")))


def month_of(c: str) -> F.Column:
    return F.trunc(F.to_date(F.col(c)), "month")


def spend_by_time(charged: DataFrame) -> DataFrame:
    """Charged credits per budget, month and start time."""
    return (charged.groupBy("budget_name", month_of("start_time").alias("budget_month"), "start_time")
            .agg(F.sum("credits_used").alias("credits")))


def first_crossings(spend: DataFrame, limits: DataFrame) -> DataFrame:
    """The first start time per budget, month and action at which month-to-date
    spend reaches the action's threshold, with the spend at that time.

    Two levels keep every window small however many rows a month holds:
    hourly totals give the spend before each hour (at most 744 rows per
    budget and month), which locates the hour of each crossing; only that
    hour's rows are then ordered to find the exact time.
    """
    with_hour = spend.withColumn("hour", F.date_trunc("hour", "start_time"))
    month_w = Window.partitionBy("budget_name", "budget_month").orderBy("hour") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hourly = (with_hour.groupBy("budget_name", "budget_month", "hour")
              .agg(F.sum("credits").alias("h_credits"))
              .withColumn("h_end", F.sum("h_credits").over(month_w))
              .withColumn("h_before", F.col("h_end") - F.col("h_credits"))
              .join(limits, "budget_name", "inner"))
    # threshold x 100, so that a percentage share compares without division
    targets = hourly.select(
        "budget_name", "budget_month", "hour", "h_before", "h_end", "spending_limit",
        F.explode(F.array(
            F.struct(F.lit("notify").alias("action"),
                     (F.col("spending_limit") * F.col("notify_pct")).alias("thr100")),
            F.struct(F.lit("revoke").alias("action"),
                     (F.col("spending_limit") * F.lit(100)).alias("thr100")))).alias("t")) \
        .select("budget_name", "budget_month", "hour", "h_before", "h_end", "spending_limit",
                "t.action", "t.thr100")
    crossing_hours = (targets.filter(F.col("h_end") * 100 >= F.col("thr100"))
                      .groupBy("budget_name", "budget_month", "action", "spending_limit", "thr100")
                      .agg(F.min(F.struct("hour", "h_before")).alias("c"))
                      .select("budget_name", "budget_month", "action", "spending_limit", "thr100",
                              "c.hour", "c.h_before"))
    hour_w = Window.partitionBy("budget_name", "budget_month", "action", "hour") \
        .orderBy("start_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = (with_hour.join(crossing_hours, ["budget_name", "budget_month", "hour"], "inner")
              .withColumn("spend_to_date",
                          (F.col("h_before") + F.sum("credits").over(hour_w)).cast("decimal(38,6)")))
    return (inside.filter(F.col("spend_to_date") * 100 >= F.col("thr100"))
            .groupBy("budget_name", "budget_month", "action", "spending_limit")
            .agg(F.min(F.struct("start_time", "spend_to_date")).alias("c"))
            .select("budget_name", "action", F.col("c.start_time").alias("action_ts"),
                    "budget_month", F.col("c.spend_to_date").alias("spend_to_date"),
                    "spending_limit"))


def reinstatements(months: DataFrame, limits: DataFrame) -> DataFrame:
    """``reinstate`` rows at the start of every month after a budget's first
    active month, through its last; ``months`` holds ``(budget_name,
    budget_month)`` of active months."""
    span = (months.groupBy("budget_name")
            .agg(F.min("budget_month").alias("first"), F.max("budget_month").alias("last"))
            .join(limits, "budget_name", "inner"))
    later = span.filter(F.col("last") > F.col("first")).select(
        "budget_name", "spending_limit",
        F.explode(F.sequence(F.add_months("first", 1), F.col("last"), F.expr("INTERVAL 1 MONTH")))
        .alias("budget_month"))
    return later.select(
        "budget_name", F.lit("reinstate").alias("action"),
        F.col("budget_month").cast("timestamp_ntz").alias("action_ts"), "budget_month",
        F.lit(0).cast("decimal(38,6)").alias("spend_to_date"), "spending_limit")


def as_decisions(df: DataFrame) -> DataFrame:
    return df.select(*DECISION_COLUMNS).withColumn(
        "spending_limit", F.col("spending_limit").cast("decimal(12,2)"))


def decisions_from_spend(spend: DataFrame, limits: DataFrame) -> DataFrame:
    """Budget decisions from per-time spend ``(budget_name, budget_month, start_time, credits)``."""
    crossings = first_crossings(spend, limits)
    reinstate = reinstatements(spend.select("budget_name", "budget_month"), limits)
    return as_decisions(crossings).unionByName(as_decisions(reinstate))


def budget_status(metering: DataFrame, resource_tags: DataFrame, budget_tags: DataFrame) -> DataFrame:
    """Notify, revoke and reinstate decisions from month-to-date spend."""
    spend = spend_by_time(charged_rows(metering, resource_tags, budget_tags))
    return decisions_from_spend(spend, budget_limits(budget_tags))


def charge_users(spans: DataFrame, metering: DataFrame, warehouse: str = DEFAULT_WAREHOUSE) -> DataFrame:
    """Share each hour's credits of the assistant's warehouse among its users, by the time
    their requests took, and add up per day.

    ``spans`` hold each span once. Missing and negative durations count as 0. Credits of
    an hour without request time go to the null user, who also stands for spans without
    one, so that all shares add up to the warehouse's credits.
    """
    hour = lambda c: F.date_trunc("hour", c).alias("hour")
    users = (spans.where(is_request()).groupBy(hour("event_ts"), "user_name")
             .agg(F.count("*").alias("requests"), F.sum(F.greatest("duration_ms", F.lit(0))).alias("ms")))
    users = users.fillna(0, ["ms"])
    totals = users.groupBy("hour").agg(F.sum("ms").alias("all_ms"))
    credits = (metering.where(F.col("warehouse_name") == warehouse).groupBy(hour("start_time"))
               .agg(F.sum("credits_used").cast("double").alias("credits")))
    share = F.when(F.col("all_ms") > 0, F.col("credits") * F.col("ms") / F.col("all_ms"))
    shared = users.join(totals, "hour").join(credits, "hour", "left").select(
        "hour", "user_name", "requests", F.coalesce(share, F.lit(0.0)).alias("credits"))
    rest = credits.join(totals.where("all_ms > 0"), "hour", "left_anti").select(
        "hour", F.lit(None).cast("string").alias("user_name"), F.lit(0).alias("requests"), "credits")
    return (shared.unionByName(rest).groupBy(F.to_date("hour").alias("usage_date"), "user_name")
            .agg(F.sum("requests").alias("requests"), F.sum("credits").alias("credits"))
            .where((F.col("requests") > 0) | (F.col("credits") != 0)))


# Reference queries in DuckDB SQL.
_CHARGED_SQL = """
pairs AS (SELECT DISTINCT b.budget_name, r.resource_name AS warehouse_name
          FROM budget_tags b JOIN resource_tags r ON b.tag_name = r.tag_name AND b.tag_value = r.tag_value),
charged AS (SELECT m.*, pairs.budget_name FROM warehouse_metering m
            JOIN pairs ON m.warehouse_name = pairs.warehouse_name)
"""

ATTRIBUTE_SPEND_SQL = "WITH " + _CHARGED_SQL + """
SELECT budget_name, usage_date, CAST(sum(credits_used) AS DECIMAL(38,6)) AS credits
FROM charged GROUP BY budget_name, usage_date
"""

BUDGET_STATUS_SQL = "WITH " + _CHARGED_SQL + """,
lim AS (SELECT budget_name, max(spending_limit) AS spending_limit, max(notify_pct) AS notify_pct
        FROM budget_tags GROUP BY budget_name),
t AS (SELECT budget_name, date_trunc('month', start_time)::DATE AS budget_month, start_time,
             sum(credits_used) AS c FROM charged GROUP BY 1, 2, 3),
run AS (SELECT t.*, CAST(sum(c) OVER (PARTITION BY budget_name, budget_month ORDER BY start_time
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) AS s,
               lim.spending_limit, lim.notify_pct
        FROM t JOIN lim USING (budget_name)),
n AS (SELECT budget_name, 'notify' AS action, start_time AS action_ts, budget_month, s AS spend_to_date,
             spending_limit FROM run WHERE s * 100 >= spending_limit * notify_pct
      QUALIFY row_number() OVER (PARTITION BY budget_name, budget_month ORDER BY start_time) = 1),
r AS (SELECT budget_name, 'revoke', start_time, budget_month, s, spending_limit FROM run
      WHERE s >= spending_limit
      QUALIFY row_number() OVER (PARTITION BY budget_name, budget_month ORDER BY start_time) = 1),
span AS (SELECT budget_name, min(budget_month) AS f, max(budget_month) AS l FROM t GROUP BY 1),
re AS (SELECT span.budget_name, 'reinstate', CAST(m AS TIMESTAMP), CAST(m AS DATE),
              CAST(0 AS DECIMAL(38,6)), lim.spending_limit
       FROM span JOIN lim USING (budget_name),
            unnest(generate_series(CAST(f AS TIMESTAMP) + INTERVAL 1 MONTH, CAST(l AS TIMESTAMP),
                                   INTERVAL 1 MONTH)) AS g(m)
       WHERE l > f)
SELECT * FROM n UNION ALL SELECT * FROM r UNION ALL SELECT * FROM re
"""
