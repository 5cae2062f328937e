"""As-of join: each event with the latest record of its key known at its time.

Records and events of a key are never paired. Both are put in one order of time, in
which every event takes over the record before it. The order is cut by day, so a key
that holds a large share of all rows is spread over many tasks. What is known at the
start of a day comes from the latest records of the days before, one row per key and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_known(events: DataFrame, records: DataFrame, key: str, event_time: str, record_time: str,
                 tie: str, into: str = "known") -> DataFrame:
    """``events`` with a struct column ``into``: the record with the same ``key`` and
    the latest ``record_time`` at or before ``event_time``, the greatest ``tie`` among
    equal times; null where there is none.

    Keys compare exactly. An event without a key or a time has no record, and records
    without them are never found. Repeated events all stay.
    """
    record = F.struct(record_time, tie, *[c for c in records.columns if c not in (record_time, tie)])
    of_day = F.to_date("_at")
    known = records.where(F.col(key).isNotNull() & F.col(record_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(record_time).alias("_at"), record.alias("_record"))
    asked = events.select(F.col(key).alias("_key"), F.col(event_time).alias("_at"), F.struct("*").alias("_event"))
    both = known.withColumn("_event", F.lit(None).cast(asked.schema["_event"].dataType)).unionByName(
        asked.withColumn("_record", F.lit(None).cast(known.schema["_record"].dataType)))

    before = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.where(F.col("_key").isNotNull()).groupBy("_key", of_day.alias("_day")).agg(F.max("_record").alias("_latest"))
               .select("_key", F.col("_day").cast("timestamp_ntz").alias("_at"), F.last("_latest", ignorenulls=True).over(before).alias("_record"))
               .where(F.col("_record").isNotNull()))
    rows = both.unionByName(carried, allowMissingColumns=True)
    # at equal times records come first, the greatest tie last
    upto = (Window.partitionBy("_key", of_day).orderBy("_at", F.col("_event").isNotNull(), "_record")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn(into, F.when(F.col("_key").isNotNull() & F.col("_at").isNotNull(), F.last("_record", ignorenulls=True).over(upto)))
            .where(F.col("_event").isNotNull()).select("_event.*", into))
