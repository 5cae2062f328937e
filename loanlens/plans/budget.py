"""Runnable budget jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import budget as bd
from loanlens.sources.tables import read_tables


def attribute_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits per budget and usage date, by resource tags."""
    metering, rtags, btags = read_tables(spark, tables_dir, "warehouse_metering", "resource_tags",
                                         "budget_tags")
    return bd.attribute_spend(metering, rtags, btags)


def budget_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notify, revoke and reinstate decisions from month-to-date spend."""
    metering, rtags, btags = read_tables(spark, tables_dir, "warehouse_metering", "resource_tags",
                                         "budget_tags")
    return bd.budget_status(metering, rtags, btags)
