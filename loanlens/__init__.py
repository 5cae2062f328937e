"""loanlens: lending analytics on Spark.

Loan-to-value and debt-to-income ratios, lending-limit breaches, exception
flagging with an audit trail, portfolio risk reporting, named business
metrics, role-based masking, data-quality checks, policy-document search and
assistant telemetry monitoring, all written as DataFrame functions so that
Catalyst plans them and the cluster runs them.

Layout:

- ``functions``: Column expressions (ratios, masks, tokenisers, JSON lookups).
- ``sources``: table schemas and readers, validation on ingest, file listing,
  sinks and synthetic data.
- ``operators``: DataFrame -> DataFrame operators, one module per area.
- ``plans``: runnable jobs of ``(spark, tables_dir)`` that read the tables,
  apply the operators and write what the job publishes.
- ``streaming``: Structured Streaming versions of the continuous jobs.
"""

__version__ = "0.1.0"
