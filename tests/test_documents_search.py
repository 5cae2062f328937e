import datetime as dt
import math
import re
from collections import Counter

from pyspark.sql import functions as F

from loanlens.functions.text import terms, words
from loanlens.operators import documents as docs
from loanlens.operators import search as se

DOC_SCHEMA = "doc_filename string, doc_content string, doc_title string, doc_category string"


def test_classification_last_rule_wins(spark):
    df = spark.createDataFrame([("credit_score_loan_purpose.pdf",), ("credit-score.pdf",),
                                ("misc.pdf",), ("LOAN_TO_VALUE.pdf",)], "doc_filename string")
    got = {r["doc_filename"]: r["doc_category"] for r in docs.classify_documents(df).collect()}
    assert got == {"credit_score_loan_purpose.pdf": "Loan Purpose Restrictions",
                   "credit-score.pdf": "Credit Score Rules", "misc.pdf": None,
                   "LOAN_TO_VALUE.pdf": None}


def test_extraction_reports_bad_bytes(spark):
    # made-up file contents, one deliberately not valid UTF-8
    files = spark.createDataFrame(
        [("a.pdf", 3, dt.datetime(2026, 1, 1), bytearray(b"abc")),
         ("b.pdf", 2, dt.datetime(2026, 1, 1), bytearray(b"\xc3\x28")),
         ("c.pdf", 0, dt.datetime(2026, 1, 1), bytearray(b""))],
        "relative_path string, length long, modification_time timestamp_ntz, content binary")
    out = {r["doc_filename"]: r for r in docs.extract_documents(files).collect()}
    assert out["a.pdf"]["doc_content"] == "abc" and out["a.pdf"]["error"] is None
    assert out["b.pdf"]["doc_content"] is None and out["b.pdf"]["error"]
    assert out["c.pdf"]["doc_content"] == ""

    def upper_decoder(raw: bytes) -> str:
        return raw.decode("utf-8").upper()
    custom = {r["doc_filename"]: r for r in docs.extract_documents(files, upper_decoder).collect()}
    assert custom["a.pdf"]["doc_content"] == "ABC"
    assert custom["b.pdf"]["doc_content"] is None and "UnicodeDecodeError" in custom["b.pdf"]["error"]


def _passages(n_words, size=200, overlap=40):
    w = [f"w{i}" for i in range(n_words)]
    step, out, k = size - overlap, [], 0
    while True:
        if (k == 0 and n_words > 0) or step * k + overlap < n_words:
            out.append(" ".join(w[step * k: step * k + size]))
            k += 1
        else:
            return out


def test_passages_match_brute_force(spark):
    lengths = [0, 1, 40, 41, 199, 200, 201, 360, 361, 1000]
    rows = [(f"d{n}", "  ".join(f"w{i}" for i in range(n)) + "\n", None, None) for n in lengths]
    out = docs.chunk_documents(spark.createDataFrame(rows, DOC_SCHEMA)).collect()
    got = {}
    for r in out:
        got.setdefault(r["doc_filename"], {})[r["passage_no"]] = r["passage_text"]
    for n in lengths:
        want = _passages(n)
        have = [got.get(f"d{n}", {})[k] for k in sorted(got.get(f"d{n}", {}))]
        assert have == want, n


def test_terms_fold_case_and_split_on_punctuation(spark):
    df = spark.createDataFrame([("Loan-to-Value, LTV's ΣΑΣ İx 12ab",)], "t string")
    assert df.select(terms(F.col("t"))).first()[0] == ["loan", "to", "value", "ltv", "s", "σασ",
                                                       "ix", "12ab"]
    assert df.select(words(F.col("t"))).first()[0] == ["Loan-to-Value,", "LTV's", "ΣΑΣ", "İx", "12ab"]


def _bm25(docs_rows, query, category=None, k=5):
    tok = {name: re.findall(r"[^\W_]+", (text + " " + (title or "")).lower())
           for name, text, title, _ in docs_rows}
    tok = {n: t for n, t in tok.items() if t}
    cats = {name: cat for name, _, _, cat in docs_rows}
    n = len(tok)
    avgdl = sum(len(t) for t in tok.values()) / n
    df = Counter(term for t in tok.values() for term in set(t))
    q = set(re.findall(r"[^\W_]+", query.lower()))
    scores = {}
    for name, t in tok.items():
        if category is not None and cats[name] != category:
            continue
        tf = Counter(t)
        hits = [x for x in q if x in tf]
        if not hits:
            continue
        scores[name] = sum(math.log(1 + (n - df[x] + 0.5) / (df[x] + 0.5)) * tf[x] * 2.2
                           / (tf[x] + 1.2 * (0.25 + 0.75 * len(t) / avgdl)) for x in hits)
    ranked = sorted(scores.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))[:k]
    return [(name, round(s, 9)) for name, s in ranked]


DOCS = [  # made-up policy texts
    ("a.pdf", "loan to value limits for investment loans", "LTV Policy", "LTV Limits"),
    ("b.pdf", "credit score minimums: payg 620, self employed 680", "Credit Policy", "Credit Score Rules"),
    ("c.pdf", "investment investment investment property", None, "LTV Limits"),
    ("d.pdf", "loan to value limits for investment loans", "LTV Policy", "LTV Limits"),
    ("e.pdf", "debt to income ratio above forty percent", "DTI Policy", "DTI Thresholds"),
    ("f.pdf", "", None, None),
]


def test_bm25_matches_brute_force(spark):
    index = se.build_search_index(spark.createDataFrame(DOCS, DOC_SCHEMA))
    queries = [(1, "Investment LOAN value", None), (2, "credit score", None),
               (3, "investment", "LTV Limits"), (4, "", None), (5, "nothing matches", None),
               (6, "loan", "No Such Category")]
    qdf = spark.createDataFrame([(a, b, c, None) for a, b, c in queries],
                                "query_id long, query_text string, category_filter string, "
                                "query_vector array<float>")
    out = se.search_documents(index, qdf).collect()
    got = {}
    for r in sorted(out, key=lambda r: (r["query_id"], r["position"])):
        got.setdefault(r["query_id"], []).append((r["doc_filename"], round(r["score"], 9)))
    for qid, text, cat in queries:
        assert got.get(qid, []) == _bm25(DOCS, text, cat), qid


def test_refresh_equals_rebuild_and_is_stable(spark):
    old_docs = spark.createDataFrame(DOCS[:4], DOC_SCHEMA)
    index = se.build_search_index(old_docs)
    changed = spark.createDataFrame([("b.pdf", "credit score rules changed", "Credit Policy",
                                      "Credit Score Rules"), DOCS[4]], DOC_SCHEMA)
    current = spark.createDataFrame([("a.pdf",), ("b.pdf",), ("d.pdf",), ("e.pdf",)], "doc_filename string")
    refreshed = se.refresh_search_index(index, changed, current)
    rebuilt = se.build_search_index(spark.createDataFrame(
        [DOCS[0], ("b.pdf", "credit score rules changed", "Credit Policy", "Credit Score Rules"),
         DOCS[3], DOCS[4]], DOC_SCHEMA))
    assert sorted(refreshed.collect()) == sorted(rebuilt.collect())
    empty = spark.createDataFrame([], DOC_SCHEMA)
    again = se.refresh_search_index(refreshed, empty, current)
    assert sorted(again.collect()) == sorted(refreshed.collect())


def test_vector_search_cosine_and_filters(spark):
    vectors = spark.createDataFrame(
        [("/landing/policy_docs/a.pdf", [1.0, 0.0]), ("/landing/policy_docs/b.pdf", [0.0, 1.0]),
         ("/landing/policy_docs/c.pdf", [1.0, 1.0]), ("/landing/policy_docs/z.pdf", [0.0, 0.0]),
         ("/landing/policy_docs/w.pdf", [1.0, 0.0, 0.0]), ("/landing/policy_docs/n.pdf", None)],
        "path string, vector array<float>")
    cats = spark.createDataFrame([("a.pdf", "LTV Limits"), ("b.pdf", "DTI Thresholds"),
                                  ("c.pdf", "LTV Limits")], "doc_filename string, doc_category string")
    queries = spark.createDataFrame([(1, "q", None, [1.0, 0.0]), (2, "q", "LTV Limits", [0.0, 1.0])],
                                    "query_id long, query_text string, category_filter string, "
                                    "query_vector array<float>")
    out = se.search_by_vector(vectors, queries, cats).collect()
    got = {}
    for r in sorted(out, key=lambda r: (r["query_id"], r["position"])):
        got.setdefault(r["query_id"], []).append((r["path"].split("/")[-1], round(r["similarity"], 6)))
    assert got[1] == [("a.pdf", 1.0), ("c.pdf", round(1 / math.sqrt(2), 6)), ("b.pdf", 0.0)]
    assert got[2] == [("c.pdf", round(1 / math.sqrt(2), 6)), ("a.pdf", 0.0)]


def test_vector_search_paths_agree(spark):
    import random
    rnd = random.Random(3)
    rows = [(f"/landing/policy_docs/d{i}.pdf", [rnd.uniform(-1, 1) for _ in range(4)]) for i in range(60)]
    rows.append(("/landing/policy_docs/twin.pdf", rows[0][1]))  # an exact tie with d0
    vectors = spark.createDataFrame(rows, "path string, vector array<float>").repartition(4)
    cats = spark.createDataFrame([(f"d{i}.pdf", "A" if i % 2 else "B") for i in range(60)],
                                 "doc_filename string, doc_category string")
    queries = spark.createDataFrame(
        [(1, "q", None, rows[0][1]), (2, "q", "A", [rnd.uniform(-1, 1) for _ in range(4)])],
        "query_id long, query_text string, category_filter string, query_vector array<float>")
    fast = se.search_by_vector(vectors, queries, cats).collect()
    docs = se._vector_candidates(vectors, cats, "/landing/policy_docs/")
    q = queries.select("query_id", "category_filter", "query_vector")
    slow = se._search_by_vector_join(docs, q, 5).collect()
    key = lambda r: (r["query_id"], r["position"])
    assert [(r["query_id"], r["position"], r["path"]) for r in sorted(fast, key=key)] == \
        [(r["query_id"], r["position"], r["path"]) for r in sorted(slow, key=key)]
    top = [r["path"] for r in sorted(fast, key=key) if r["query_id"] == 1][:2]
    assert top == ["/landing/policy_docs/d0.pdf", "/landing/policy_docs/twin.pdf"]


def test_scan_policy_files_reads_a_directory(spark):
    import tempfile
    from loanlens.sources.files import list_policy_files, scan_policy_files
    root = tempfile.mkdtemp(prefix="docs-")
    os_ = __import__("os")
    os_.makedirs(os_.path.join(root, "batch_1"))
    # made-up policy files
    for name, body in [("batch_1/credit_score_rules.pdf", b"minimum score 620"),
                       ("batch_1/notes.txt", b"not a pdf"), ("loan_purpose.pdf", b"owner occupier")]:
        with open(os_.path.join(root, name), "wb") as fh:
            fh.write(body)
    files = scan_policy_files(spark, root)
    listed = list_policy_files(files, root="file:" + root + "/")
    got = sorted(r["relative_path"] for r in listed.collect())
    assert got == ["batch_1/credit_score_rules.pdf", "loan_purpose.pdf"]
    texts = {r["doc_filename"]: r["doc_content"] for r in docs.extract_documents(listed).collect()}
    assert texts["loan_purpose.pdf"] == "owner occupier"


def test_title_filter(spark):
    index = se.build_search_index(spark.createDataFrame(DOCS, DOC_SCHEMA))
    qdf = spark.createDataFrame([(1, "loan value investment", None, "LTV Policy")],
                                "query_id long, query_text string, category_filter string, "
                                "title_filter string")
    got = [r["doc_filename"] for r in se.search_documents(index, qdf).orderBy("position").collect()]
    assert got == ["a.pdf", "d.pdf"]


def test_search_without_broadcast_agrees(spark):
    index = se.build_search_index(spark.createDataFrame(DOCS, DOC_SCHEMA))
    qdf = spark.createDataFrame([(1, "investment loan value", None, None), (2, "credit", "Credit Score Rules", None)],
                                "query_id long, query_text string, category_filter string, "
                                "query_vector array<float>")
    small = sorted(se.search_documents(index, qdf).collect())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # every join shuffles
    try:
        large = sorted(se.search_documents(index, qdf).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert small == large and len(small) > 0


def test_scan_only_recently_modified_files(spark):
    import os
    import tempfile
    import time
    from loanlens.sources.files import scan_policy_files
    root = tempfile.mkdtemp(prefix="docs-")
    old, new = os.path.join(root, "old_credit_score.pdf"), os.path.join(root, "new_loan_purpose.pdf")
    for path in (old, new):
        with open(path, "wb") as fh:
            fh.write(b"made-up policy text")
    now = time.time()
    os.utime(old, (now - 86400 * 10, now - 86400 * 10))
    os.utime(new, (now, now))
    cutoff = time.strftime("%Y-%m-%dT%H:%M:%S", time.gmtime(now - 86400))
    got = [os.path.basename(r["path"]) for r in scan_policy_files(spark, root, modified_after=cutoff).collect()]
    assert got == ["new_loan_purpose.pdf"]


def test_refresh_from_directory_equals_rebuild(spark):
    import os
    import tempfile
    import time
    from loanlens.plans.documents import classified_files_under, refresh_index_from_directory
    from loanlens.sources.files import scan_policy_files
    root = tempfile.mkdtemp(prefix="docs-")
    now = time.time()
    texts = {"a_credit_score.pdf": b"score minimum six twenty", "b_loan_purpose.pdf": b"owner occupier only",
             "c_loan_to_value.pdf": b"investment eighty percent"}  # made-up policy texts
    for name, body in texts.items():
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(body)
        os.utime(os.path.join(root, name), (now - 86400 * 5, now - 86400 * 5))
    prefix = "file:" + root + "/"
    stored = os.path.join(tempfile.mkdtemp(prefix="idx-"), "v1")
    first = classified_files_under(scan_policy_files(spark, root), prefix).filter("error IS NULL")
    se.build_search_index(first).write.parquet(stored)
    with open(os.path.join(root, "b_loan_purpose.pdf"), "wb") as fh:
        fh.write(b"owner occupier and refinance")  # changed today
    os.remove(os.path.join(root, "c_loan_to_value.pdf"))  # a file this test made
    since = time.strftime("%Y-%m-%dT%H:%M:%S", time.gmtime(now - 86400))
    refreshed = refresh_index_from_directory(spark, prefix, stored, stored.replace("v1", "v2"), since)
    rebuilt = se.build_search_index(
        classified_files_under(scan_policy_files(spark, root), prefix).filter("error IS NULL"))
    assert sorted(refreshed.collect()) == sorted(rebuilt.collect())


def test_text_stats_equal_index_stats(spark):
    docs = spark.createDataFrame(DOCS, DOC_SCHEMA)
    a = se.text_stats(docs).first()
    b = se.collection_stats(se.build_search_index(docs), ["doc_filename"]).first()
    assert (a["n_docs"], round(a["avgdl"], 12)) == (b["n_docs"], round(b["avgdl"], 12))


def test_words_split_like_unicode_white_space(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    spaces = st.sampled_from([" ", "\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x1f", "\x85", "\xa0",
                              " ", " ", " ", " ", " ", " ", " ",
                              "　"])
    word = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), min_size=1, max_size=6) \
        .filter(lambda w: not any(c.isspace() for c in w))

    @settings(max_examples=25, deadline=None)
    @given(st.lists(st.tuples(word, spaces), max_size=20))
    def check(parts):
        text = "".join(w + s for w, s in parts)
        got = spark.createDataFrame([(text,)], "t string").select(words(F.col("t"))).first()[0]
        assert got == text.split()

    check()


def test_ingest_quarantines_files_that_fail(spark):
    import tempfile
    from loanlens.plans.documents import classified_files, ingest_documents
    from loanlens.sources.tables import read_table
    from tests.support import data_dir
    files = read_table(spark, data_dir("sf0.1"), "policy_files")
    out = tempfile.mkdtemp(prefix="ingest-")
    table = ingest_documents(files, out)
    classified = classified_files(files)
    failed = classified.filter("error IS NOT NULL").count()
    assert spark.read.parquet(out + "/quarantine").count() == failed
    assert table.count() + failed == classified.count()
    assert table.filter("doc_content IS NULL").count() == 0
