"""Named business metrics over the applicant and application tables.

A ``SemanticModel`` names dimensions, facts and metrics, with synonyms, over
two tables joined many-to-one on ``applicant_id``. Requests are structured
(names, dimensions and filters), not natural language.

Grain is kept per table: each metric is aggregated over rows of its own
table. When a metric is grouped or filtered by fields of the other table,
the other table contributes only distinct ``(applicant_id, fields...)``
pairs, so an applicant with several loans in a group counts once in an
applicant metric, and a repeated profile row never multiplies loans. Results
of the two tables are combined with a null-safe join on the dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.ratios import dti_ratio, duckdb_ratio_sql, exact_mean, ltv_ratio

APPLICANTS = "applicant_profiles"
APPLICATIONS = "loan_applications"
JOIN_KEY = "applicant_id"


@dataclass(frozen=True)
class Field:
    """A row-level dimension or fact. ``source`` is the table whose columns
    compute it; ``table`` is the table it describes."""
    name: str
    table: str
    kind: str
    expr: Callable[[], Column]
    synonyms: tuple[str, ...] = ()
    source: str | None = None

    @property
    def source_table(self) -> str:
        return self.source or self.table


@dataclass(frozen=True)
class Metric:
    name: str
    table: str
    agg: Callable[[], Column]
    synonyms: tuple[str, ...] = ()


@dataclass
class SemanticModel:
    fields: dict[str, Field] = field(default_factory=dict)
    metrics: dict[str, Metric] = field(default_factory=dict)

    def _lookup(self) -> dict[str, object]:
        out: dict[str, object] = {}
        for item in list(self.fields.values()) + list(self.metrics.values()):
            for n in (item.name,) + item.synonyms:
                out.setdefault(n.strip().lower(), item)
        return out

    def resolve(self, name: str):
        """A field or metric by name or synonym (case-insensitive)."""
        item = self._lookup().get(name.strip().lower())
        if item is None:
            raise KeyError(f"unknown field or metric: {name!r}")
        return item

    def field(self, name: str) -> Field:
        item = self.resolve(name)
        if not isinstance(item, Field):
            raise KeyError(f"{name!r} is a metric, not a field")
        return item

    def metric(self, name: str) -> Metric:
        item = self.resolve(name)
        if not isinstance(item, Metric):
            raise KeyError(f"{name!r} is a field, not a metric")
        return item


def _c(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


def _avg(name: str) -> Callable[[], Column]:
    return lambda: exact_mean(name)


# The lending model: fields and metrics with their synonyms.
LENDING_MODEL = SemanticModel(
    fields={f.name: f for f in [
        Field("applicant_id", APPLICANTS, "dimension", _c("applicant_id"),
              ("applicant identifier", "applicant number")),
        Field("full_name", APPLICANTS, "dimension", _c("full_name"),
              ("name", "applicant name", "borrower name")),
        Field("employment_type", APPLICANTS, "dimension", _c("employment_type"),
              ("job type", "employment status", "work type")),
        Field("annual_income", APPLICANTS, "fact", _c("annual_income"),
              ("income", "yearly income", "salary")),
        Field("credit_score", APPLICANTS, "fact", _c("credit_score"),
              ("FICO", "credit rating", "FICO score")),
        Field("monthly_debt_obligations", APPLICANTS, "fact", _c("monthly_debt_obligations"),
              ("monthly debt", "debt payments", "monthly obligations")),
        Field("application_id", APPLICATIONS, "dimension", _c("application_id"),
              ("application number", "loan ID", "app ID")),
        Field("loan_purpose", APPLICATIONS, "dimension", _c("loan_purpose"),
              ("purpose", "loan type", "property purpose", "purpose of loan")),
        Field("status", APPLICATIONS, "dimension", _c("status"),
              ("application status", "loan status")),
        Field("ltv_ratio", APPLICATIONS, "dimension", lambda: ltv_ratio(),
              ("LTV", "loan to value", "loan to value ratio")),
        Field("dti_ratio", APPLICATIONS, "dimension", lambda: dti_ratio(),
              ("DTI", "debt to income", "debt to income ratio"), source=APPLICANTS),
        Field("loan_amount", APPLICATIONS, "fact", _c("loan_amount"),
              ("loan value", "principal", "requested amount", "mortgage amount")),
        Field("property_value", APPLICATIONS, "fact", _c("property_value"),
              ("property price", "collateral value", "house value", "home value")),
    ]},
    metrics={m.name: m for m in [
        Metric("avg_credit_score", APPLICANTS, _avg("credit_score"),
               ("average FICO", "mean credit score")),
        Metric("avg_annual_income", APPLICANTS, _avg("annual_income"),
               ("average income", "mean salary")),
        Metric("applicant_count", APPLICANTS, lambda: F.count_distinct("applicant_id"),
               ("number of applicants", "total applicants")),
        Metric("application_count", APPLICATIONS, lambda: F.count_distinct("application_id"),
               ("number of applications", "total applications", "how many applications")),
        Metric("avg_loan_amount", APPLICATIONS, _avg("loan_amount"),
               ("average loan", "mean loan amount")),
        Metric("avg_ltv_ratio", APPLICATIONS, lambda: exact_mean(ltv_ratio()),
               ("average LTV", "mean loan to value")),
        Metric("total_loan_amount", APPLICATIONS,
               lambda: F.sum("loan_amount").cast("decimal(24,2)"),
               ("total lending", "sum of loans")),
        Metric("pending_count", APPLICATIONS,
               lambda: F.count_distinct(F.when(F.col("status") == "Pending", F.col("application_id"))),
               ("pending applications", "how many pending")),
    ]},
)

Filter = tuple  # (field name, op, value) with op in = != > >= < <= in "is null" "not null"


def _predicate(col: Column, op: str, value=None) -> Column:
    op = op.strip().lower()
    if op == "=":
        return col == F.lit(value)
    if op == "!=":
        return col != F.lit(value)
    if op == ">":
        return col > F.lit(value)
    if op == ">=":
        return col >= F.lit(value)
    if op == "<":
        return col < F.lit(value)
    if op == "<=":
        return col <= F.lit(value)
    if op == "in":
        return col.isin(*value)
    if op == "is null":
        return col.isNull()
    if op == "not null":
        return col.isNotNull()
    raise ValueError(f"unknown filter operator {op!r}")


def _where(model: SemanticModel, where: Iterable[Filter] | None):
    out = []
    for f in where or ():
        name, op, *rest = f
        out.append((model.field(name), op, rest[0] if rest else None))
    return out


def _rows(table: str, tables: dict[str, DataFrame], dims: list[Field], filters) -> DataFrame:
    """Rows of ``table`` carrying the requested dimension columns.

    Dimensions and filters computed from the other table arrive as distinct
    ``(applicant_id, dims...)`` pairs joined on the key, so every row of
    ``table`` appears once per distinct combination of the other side.
    """
    # the join key exists in both tables; it resolves to the metric's own table
    own = [d for d in dims if d.source_table == table or d.name == JOIN_KEY]
    other = [d for d in dims if d not in own]
    own_f = [(f, op, v) for f, op, v in filters if f.source_table == table]
    other_f = [(f, op, v) for f, op, v in filters if f.source_table != table]
    base = tables[table]
    for f, op, v in own_f:
        base = base.filter(F.coalesce(_predicate(f.expr(), op, v), F.lit(False)))
    base = base.select("*", *[d.expr().alias(d.name) for d in own if d.name not in base.columns])
    if not other and not other_f:
        return base
    other_table = APPLICATIONS if table == APPLICANTS else APPLICANTS
    side = tables[other_table].filter(F.col(JOIN_KEY).isNotNull())
    for f, op, v in other_f:
        side = side.filter(F.coalesce(_predicate(f.expr(), op, v), F.lit(False)))
    pairs = side.select(JOIN_KEY, *[d.expr().alias(d.name) for d in other]).distinct()
    return base.drop(*[d.name for d in other if d.name in base.columns]).join(pairs, JOIN_KEY, "inner")


def metric_query(model: SemanticModel, tables: dict[str, DataFrame], metrics: Sequence[str],
                 by: Sequence[str] = (), where: Iterable[Filter] | None = None) -> DataFrame:
    """Named metrics (or synonyms) by named dimensions, with structured filters.

    Output columns are the dimensions in request order, then the metrics.
    Tables are joined only when a dimension or filter of the other table is
    requested.
    """
    ms = [model.metric(m) for m in metrics]
    dims = [model.field(d) for d in by]
    filters = _where(model, where)
    dim_names = [d.name for d in dims]
    per_table = []
    for table in (APPLICANTS, APPLICATIONS):
        mine = [m for m in ms if m.table == table]
        if not mine:
            continue
        rows = _rows(table, tables, dims, filters)
        aggs = [m.agg().alias(m.name) for m in mine]
        per_table.append(rows.groupBy(*dim_names).agg(*aggs) if dim_names else rows.agg(*aggs))
    if not dim_names:
        # one-row aggregates side by side: the others are scalar subqueries
        result = per_table[0]
        for other in per_table[1:]:
            row = other.select(F.struct(*other.columns)).scalar()
            result = result.select("*", *[row[c].alias(c) for c in other.columns])
    else:
        def combine(a: DataFrame, b: DataFrame) -> DataFrame:
            cond = reduce(lambda x, y: x & y, [a[n].eqNullSafe(b[n]) for n in dim_names])
            joined = a.join(b, cond, "full_outer")
            keys = [F.coalesce(a[n], b[n]).alias(n) for n in dim_names]
            rest = [c for c in joined.columns if c not in dim_names]
            return joined.select(*keys, *[a[c] if c in a.columns else b[c] for c in rest])
        result = reduce(combine, per_table)
    return result.select(*dim_names, *[m.name for m in ms])


def field_query(model: SemanticModel, tables: dict[str, DataFrame], fields: Sequence[str],
                where: Iterable[Filter] | None = None) -> DataFrame:
    """Row-level fields (dimensions and facts) with structured filters.

    Rows are applications when any application field is requested, each
    joined to its applicant's profile rows where fields of the applicant are
    needed (an application without a profile keeps NULLs); otherwise rows are
    applicant profiles.
    """
    fs = [model.field(f) for f in fields]
    filters = _where(model, where)
    used = fs + [f for f, _, _ in filters]
    if any(f.table == APPLICATIONS for f in used):
        rows = tables[APPLICATIONS]
        if any(f.source_table == APPLICANTS for f in used):
            people = tables[APPLICANTS]
            rows = rows.join(people.drop(*[c for c in people.columns
                                           if c in rows.columns and c != JOIN_KEY]),
                             JOIN_KEY, "left")
    else:
        rows = tables[APPLICANTS]
    for f, op, v in filters:
        rows = rows.filter(F.coalesce(_predicate(f.expr(), op, v), F.lit(False)))
    return rows.select(*[f.expr().alias(f.name) for f in fs])


# Reference queries in DuckDB SQL.
_LTV = duckdb_ratio_sql("loan_amount", "property_value", 100)

APPLICATION_COUNT_BY_STATUS_SQL = """
SELECT status, count(DISTINCT application_id) AS application_count
FROM loan_applications GROUP BY status
ORDER BY application_count DESC, status NULLS LAST
"""

APPLICANT_METRICS_BY_EMPLOYMENT_SQL = """
SELECT employment_type, avg(CAST(credit_score AS DOUBLE)) AS avg_credit_score,
       avg(CAST(annual_income AS DOUBLE)) AS avg_annual_income,
       count(DISTINCT applicant_id) AS applicant_count
FROM applicant_profiles GROUP BY employment_type
"""

LOAN_METRICS_BY_PURPOSE_STATUS_SQL = f"""
SELECT loan_purpose, status, count(DISTINCT application_id) AS application_count,
       avg(CAST(loan_amount AS DOUBLE)) AS avg_loan_amount,
       CAST(sum(loan_amount) AS DECIMAL(24,2)) AS total_loan_amount,
       avg(CAST({_LTV} AS DOUBLE)) AS avg_ltv_ratio,
       count(DISTINCT CASE WHEN status = 'Pending' THEN application_id END) AS pending_count
FROM loan_applications GROUP BY loan_purpose, status
"""

APPLICANT_METRICS_BY_LOAN_PURPOSE_SQL = """
WITH pairs AS (SELECT DISTINCT applicant_id, loan_purpose FROM loan_applications
               WHERE applicant_id IS NOT NULL)
SELECT p.employment_type, pairs.loan_purpose,
       avg(CAST(p.credit_score AS DOUBLE)) AS avg_credit_score,
       avg(CAST(p.annual_income AS DOUBLE)) AS avg_annual_income,
       count(DISTINCT p.applicant_id) AS applicant_count
FROM applicant_profiles p JOIN pairs ON p.applicant_id = pairs.applicant_id
GROUP BY p.employment_type, pairs.loan_purpose
"""

PORTFOLIO_KPIS_SQL = f"""
SELECT a.avg_credit_score, a.avg_annual_income, a.applicant_count, l.application_count,
       l.avg_loan_amount, l.avg_ltv_ratio, l.total_loan_amount, l.pending_count
FROM (SELECT avg(CAST(credit_score AS DOUBLE)) AS avg_credit_score,
             avg(CAST(annual_income AS DOUBLE)) AS avg_annual_income,
             count(DISTINCT applicant_id) AS applicant_count FROM applicant_profiles) a,
     (SELECT count(DISTINCT application_id) AS application_count,
             avg(CAST(loan_amount AS DOUBLE)) AS avg_loan_amount,
             avg(CAST({_LTV} AS DOUBLE)) AS avg_ltv_ratio,
             CAST(sum(loan_amount) AS DECIMAL(24,2)) AS total_loan_amount,
             count(DISTINCT CASE WHEN status = 'Pending' THEN application_id END) AS pending_count
      FROM loan_applications) l
"""

# The default structured requests of the metric and field jobs, as SQL.
_DTI = duckdb_ratio_sql("p.monthly_debt_obligations", "p.annual_income", 1200)
_LTV_A = duckdb_ratio_sql("a.loan_amount", "a.property_value", 100)

OWNER_OCCUPIER_METRICS_BY_EMPLOYMENT_SQL = f"""
WITH oo AS (SELECT * FROM loan_applications WHERE loan_purpose = 'Owner-Occupier'),
ppl AS (SELECT p.employment_type, avg(CAST(p.credit_score AS DOUBLE)) AS avg_credit_score
        FROM applicant_profiles p
        WHERE p.applicant_id IN (SELECT applicant_id FROM oo WHERE applicant_id IS NOT NULL)
        GROUP BY 1),
pairs AS (SELECT DISTINCT applicant_id, employment_type FROM applicant_profiles WHERE applicant_id IS NOT NULL),
apps AS (SELECT pairs.employment_type, count(DISTINCT a.application_id) AS application_count,
                avg(CAST({_LTV_A} AS DOUBLE)) AS avg_ltv_ratio,
                CAST(sum(a.loan_amount) AS DECIMAL(24,2)) AS total_loan_amount
         FROM oo a JOIN pairs ON a.applicant_id = pairs.applicant_id GROUP BY 1)
SELECT coalesce(ppl.employment_type, apps.employment_type) AS employment_type, ppl.avg_credit_score,
       apps.application_count, apps.avg_ltv_ratio, apps.total_loan_amount
FROM ppl FULL OUTER JOIN apps ON ppl.employment_type IS NOT DISTINCT FROM apps.employment_type
"""

HIGH_LTV_FIELDS_SQL = f"""
SELECT a.application_id, p.full_name, a.loan_purpose, a.status, {_LTV_A} AS ltv_ratio, {_DTI} AS dti_ratio
FROM loan_applications a LEFT JOIN applicant_profiles p ON a.applicant_id = p.applicant_id
WHERE {_LTV_A} > 80
"""
