"""How many of the documents judged relevant does the policy search find?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.search import SEARCH_DOCUMENTS_SQL


def search_quality(requests: DataFrame, labels: DataFrame, results: DataFrame) -> DataFrame:
    """One row per request with relevant documents: how many there are, how many of
    them ``results`` holds, and the position of the first.

    ``labels`` names relevant documents ``(query_id, doc_filename)``; repeated pairs
    count once, and those of unknown requests not at all.
    """
    judged = labels.select("query_id", "doc_filename").distinct().join(requests.select("query_id"), "query_id", "left_semi")
    places = results.select("query_id", "doc_filename", F.col("position").cast("int").alias("position"))
    return (judged.join(places, ["query_id", "doc_filename"], "left").groupBy("query_id")
            .agg(F.count("*").alias("relevant"), F.count("position").alias("found"), F.min("position").alias("first_position"))
            .select("query_id", "relevant", "found", (F.col("found") > 0).alias("hit"),
                    (F.col("found") / F.col("relevant")).cast("double").alias("hit_rate"), "first_position"))


SEARCH_QUALITY_SQL = f"""
SELECT query_id, count(*) AS relevant, count(position) AS found, count(position) > 0 AS hit,
       count(position) / count(*) AS hit_rate, CAST(min(position) AS INTEGER) AS first_position
FROM (SELECT DISTINCT query_id, doc_filename FROM search_labels WHERE query_id IN (SELECT query_id FROM search_requests))
LEFT JOIN ({SEARCH_DOCUMENTS_SQL}) USING (query_id, doc_filename) GROUP BY 1
"""
