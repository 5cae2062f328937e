import os
import tempfile

from loanlens.operators import search as se
from loanlens.plans.daily import run_daily
from loanlens.plans.documents import classified_files
from loanlens.sources.tables import read_table
from tests.support import data_dir


def test_daily_run_writes_every_table_and_refreshes_the_index(spark):
    d = data_dir("odd")
    root = tempfile.mkdtemp(prefix="daily-")
    first = run_daily(spark, d, os.path.join(root, "run1"), as_of="2026-03-15 12:00:00")
    rows = {r["table_name"]: r["rows"] for r in first.collect()}
    assert rows["tables/loan_applications"] > 0 and rows["quarantine/loan_applications"] > 0
    assert rows["quality_results"] == 8
    assert rows["search_index"] > 0
    stored = os.path.join(root, "run1", "search_index")
    second = run_daily(spark, d, os.path.join(root, "run2"), as_of="2026-03-16 12:00:00",
                       stored_index=stored, last_index_build="2026-03-15 12:00:00")
    assert {r["table_name"] for r in second.collect()} == set(rows)
    refreshed = spark.read.parquet(os.path.join(root, "run2", "search_index"))
    files = read_table(spark, d, "policy_files")
    docs = classified_files(files).filter("error IS NULL").select(
        "doc_filename", "doc_content", "doc_title", "doc_category")
    rebuilt = se.build_search_index(docs)
    assert sorted(refreshed.select(*se.INDEX_COLUMNS).collect()) == sorted(rebuilt.collect())
