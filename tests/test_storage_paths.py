"""Tables and policy folders behave alike, whichever way their path is written."""

from __future__ import annotations

import os

import pytest

from loanlens.plans.documents import refresh_index_from_directory
from loanlens.plans.governance import register_governed_views
from loanlens.sources.sinks import read_or_empty
from loanlens.sources.tables import read_stream, read_table
from loanlens.operators import search as se
from tests.support import data_dir


@pytest.fixture(scope="module")
def folder_tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    read_table(spark, data_dir("sf0.001"), "loan_applications").limit(8).repartition(2).write.parquet(f"{root}/loan_applications.parquet")
    return root


def streamed(spark, tables, out):
    query = (read_stream(spark, tables, "loan_applications").writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", f"{out}-state").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out).count()


@pytest.mark.parametrize("prefix", ["", "file:"])
def test_folder_table_as_stream_and_view(spark, folder_tables, tmp_path, prefix):
    assert streamed(spark, prefix + folder_tables, str(tmp_path / "out")) == 8
    assert register_governed_views(spark, prefix + folder_tables, suffix="_paths") == ["loan_applications_paths"]


@pytest.mark.parametrize("prefix", ["", "file:"])
def test_refresh_drops_deleted_and_unreadable_files(spark, tmp_path, prefix):
    texts = {"keep.pdf": b"loan rules", "gone.pdf": b"loan limits", "broken.pdf": b"loan terms"}
    rows = [(n, t.decode(), None, None) for n, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_filename string, doc_content string, doc_title string, doc_category string")
    se.build_search_index(docs).write.parquet(str(tmp_path / "v1"))
    folder = tmp_path / "docs"
    folder.mkdir()
    (folder / "keep.pdf").write_bytes(texts["keep.pdf"])
    os.utime(folder / "keep.pdf", (10 ** 9, 10 ** 9))
    (folder / "broken.pdf").write_bytes(b"\xff\xfe\xff")
    index = refresh_index_from_directory(spark, f"{prefix}{folder}", str(tmp_path / "v1"), str(tmp_path / "v2"), "2020-01-01T00:00:00")
    assert {(r["doc_filename"], r["term"], r["df"]) for r in index.collect()} == {("keep.pdf", "loan", 1), ("keep.pdf", "rules", 1)}


def test_only_a_missing_path_is_empty(spark, tmp_path):
    assert read_or_empty(spark, str(tmp_path / "none"), "a int").count() == 0
    (tmp_path / "odd").mkdir()
    with pytest.raises(Exception):
        read_or_empty(spark, str(tmp_path / "odd"), "a int")
