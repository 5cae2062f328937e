"""The corpus pipeline over odd rows and over an empty table.

Texts, labels and languages are made up for the test; the insult stands for toxic text.
"""

from __future__ import annotations

import os
import tempfile

from tokenizers import Tokenizer

import corpus_pipeline
from loanlens.llm.tables import read, stored

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _surplus int, _row string, doc long, kept boolean, mark int"
PLAIN = "the board approves a new loan of {} for firm {} in town {} at rate {} until year {} with term {} and grade {}"


def write_tables(spark, rows, labels) -> str:
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


def test_pipeline_keeps_clean_documents(spark):
    extra = (None, 1, "x", 7, False, 3)
    texts = [PLAIN.format(*(f"{name}{i}" for name in "abcdefg")) + (" you idiot" if i % 4 == 0 else "") for i in range(300)]
    rows = [(i, t, "en", f"s{i % 3}", *extra) for i, t in enumerate(texts)]
    odd = [(1001, None, None, None, *extra), (1002, "", "en", "s1", *extra), (1003, texts[1], "en", "s1", *extra), rows[5], (None, "a text without an id", "en", "s1", *extra)]
    folder = write_tables(spark, rows + odd, [(i, 1, int(i % 4 == 0)) for i in range(300)] + [(None, 1, 1), (7, None, None)])
    docs = read(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stored(stage(spark, docs, folder), "test-stage")
        assert docs.columns == read(spark, folder, "documents").columns
    # gone are toxic documents and the later copy; rows without text or id stay
    assert {r["doc_id"] for r in docs.collect()} == {i for i in range(300) if i % 4} | {1001, 1002, None}
    got = corpus_pipeline.run(spark, folder).collect()
    assert got and {r["doc_id"] for r in got} <= {r["doc_id"] for r in docs.collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert all(r["ids"] == tokenizer.encode(r["decoded"], add_special_tokens=False).ids for r in got)


def test_pipeline_of_an_empty_table(spark):
    folder = write_tables(spark, [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
