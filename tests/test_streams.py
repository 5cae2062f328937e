import datetime as dt
import os
import tempfile
from decimal import Decimal as D
from loanlens.sources.tables import SCHEMAS
from loanlens.streaming import landing


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _stream(spark, folder, table):
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(folder))


def _static(spark, folder, table):
    return (spark.read.schema(SCHEMAS[table]).option("recursiveFileLookup", "true")
            .parquet(folder))


def test_a_time_that_two_batches_share_is_decided_once_it_is_complete(spark):
    """Half of the credits of the deciding hour lands in the next batch, and another
    budget's rows follow."""
    root = tempfile.mkdtemp(prefix="bud-")
    paths = [os.path.join(root, x) for x in ("ledger", "decisions")]
    t = dt.datetime(2026, 1, 5, 3)
    rtags = spark.createDataFrame([("W1", "k", "a"), ("W2", "k", "b")], SCHEMAS["resource_tags"])
    btags = spark.createDataFrame([("A", "k", "a", D("10"), 50), ("B", "k", "b", D("10"), 50)], SCHEMAS["budget_tags"])
    row = lambda hours, name, credits: (t + dt.timedelta(hours=hours), t, t.date(), name, D(credits), D(credits), None)
    seen = []
    for number, rows in enumerate([[row(0, "W1", "6")], [row(0, "W1", "2")], [row(1, "W2", "1")], []]):
        landing.budget_batch(spark.createDataFrame(rows, SCHEMAS["warehouse_metering"]), number, rtags, btags, *paths)
        seen.append([(r["budget_name"], r["action"], r["spend_to_date"]) for r in landing.budget_decisions(spark, paths[1]).collect()])
    assert seen == [[], [], *[[("A", "notify", D("8.000000"))]] * 2]
