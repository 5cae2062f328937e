"""Size checks before broadcasting.

Catalyst and adaptive execution already broadcast a join side whose measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` and fall back to a
shuffle join beyond it. ``fits`` is for the few places that want a broadcast
on a side with no reliable statistics (a table of rules or requests): it
counts at most ``max_rows + 1`` rows, so the check itself stays cheap however
large the input is, and the caller takes a shuffle-based plan when it fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Row bound under which a configuration-like table (rules, tags, requests) is
# broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def fits(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows
