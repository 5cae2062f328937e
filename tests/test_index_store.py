"""The stored index after every refresh against one built anew from all documents.

File names and texts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from loanlens.operators import search as se
from loanlens.sources import index_store
from loanlens.sources.index_store import IndexStore
from tests.support import normalized

SCHEMA = "doc_filename string, doc_content string, doc_title string, doc_category string, error string"
DAYS = [[("a.pdf", "rates and limits", "A", None, None), ("b.pdf", "limits of loans", None, "LTV Limits", None), ("bad.pdf", None, None, None, "not text")],
        [("c.pdf", "", None, None, None), ("d.pdf", "Loans, loans", None, None, None)],
        [("a.pdf", "new rates only", "A", None, None), ("b.pdf", None, None, None, "not text")],
        [("d.pdf", None, None, None, "gone"), ("a.pdf", " ", None, None, None)]]


def test_index_equals_a_rebuild_after_every_refresh(spark, monkeypatch):
    store, current = IndexStore(spark, tempfile.mkdtemp(prefix="index-")), {}
    assert store.read().count() == 0
    for number, landed in enumerate(DAYS):
        df, time = spark.createDataFrame(landed, SCHEMA), dt.datetime(2026, 3, 1 + number, 9)
        before = normalized(store.read().collect())
        with monkeypatch.context() as m:  # the last step fails: readers keep the old index
            write = index_store.snapshot
            m.setattr(index_store, "snapshot", lambda rows, path: 1 / 0 if "refreshes" in path else write(rows, path))
            with pytest.raises(ZeroDivisionError):
                store.refresh(df, time, time.date())
        assert normalized(store.read().collect()) == before
        store.refresh(df, time, time.date())
        current |= {row[0]: row for row in landed}
        good = [row for row in current.values() if row[4] is None]
        assert normalized(store.read().collect()) == normalized(se.build_search_index(spark.createDataFrame(good, SCHEMA)).collect())
    log = {r["refresh_day"].day: tuple(r)[1:] for r in store.by_day().collect()}
    assert log == {1: (3, 1, 2, 6, 7, 3.5), 2: (2, 0, 3, 6, 8, 3.0), 3: (2, 1, 2, 5, 5, 3.0), 4: (2, 1, 0, 0, 0, None)}
