"""Keyword and vector retrieval over policy documents, as batch jobs.

The keyword index is a postings table, one row per (document, term), with
the term frequency, the document length and the term's document frequency
inlined, plus the document's title and category. Ranking is BM25 (Robertson
and Zaragoza, 2009) with k1 = 1.2 and b = 0.75:

    score(d) = sum over query terms t in d of
               idf(t) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl)),
    idf(t)   = ln(1 + (N - df + 0.5) / (df + 0.5)).

Query terms (a bounded request table, size-checked) are broadcast and joined
to postings on the term, so only postings of query terms are touched. Top-k
per query is a ``row_number() <= k`` filter, which Spark evaluates partly
before the shuffle (a per-task group limit), so no task receives all
candidates of a popular query. The collection statistics (N, avgdl) are a
one-row aggregate read as a scalar subquery.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.text import TERM_PATTERN, WORD_PATTERN, terms
from loanlens.operators.documents import CLASSIFY_DOCUMENTS_SQL, INGEST_POLICY_DOCUMENTS_SQL
from loanlens.operators.sizing import fits
from loanlens.operators.underwriting import EVALUATE_APPLICATIONS_SQL

K1 = 1.2
B = 0.75
TOP_K = 5
# Scores are compared at this many decimal places when ranking, so that the
# last bits of a floating sum (whose order varies between tasks) cannot
# reorder documents with equal statistics; ties then go to the document key.
RANK_PLACES = 9

INDEX_COLUMNS = ["doc_filename", "term", "tf", "doc_length", "df", "doc_title", "doc_category"]


def _text(content: str, title: str) -> Column:
    """Indexed text: the content, a space, then the title when present."""
    return F.concat_ws(" ", F.col(content), F.col(title))


def postings(docs: DataFrame, keys: Sequence[str] = ("doc_filename",), text: str = "doc_content",
             title: str = "doc_title", category: str = "doc_category") -> DataFrame:
    """Per (document, term): tf and doc_length, with title and category (no df yet).

    The document length is the size of its term array, so it needs no
    second pass; documents without terms have no rows.
    """
    tokens = terms(_text(text, title))
    with_len = (docs.select(*keys, title, category, tokens.alias("_t"))
                .withColumn("doc_length", F.size("_t").cast("long"))
                .filter(F.col("doc_length") > 0))
    exploded = with_len.select(*keys, title, category, "doc_length", F.explode("_t").alias("term"))
    return (exploded.groupBy(*keys, "term", "doc_length", title, category)
            .agg(F.count(F.lit(1)).alias("tf")))


def with_document_frequency(post: DataFrame) -> DataFrame:
    """Attach df(term): the number of documents with the term.

    Counted with a partial aggregation per term and joined back; a term that
    is in most documents makes one large join key, which adaptive execution
    splits across tasks.
    """
    df = post.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return post.join(df, "term", "inner")


def build_search_index(docs: DataFrame) -> DataFrame:
    """Postings of ingested documents ``(doc_filename, doc_content, doc_title, doc_category)``."""
    return with_document_frequency(postings(docs)).select(*INDEX_COLUMNS)


def query_terms(queries: DataFrame) -> DataFrame:
    """Distinct terms per query, tokenised as the index, with the query's
    filters (``category_filter``, and ``title_filter`` when the request table
    has one)."""
    title = F.col("title_filter") if "title_filter" in queries.columns else F.lit(None).cast("string")
    return queries.select("query_id", "category_filter", title.alias("title_filter"),
                          F.explode(F.array_distinct(terms(F.col("query_text")))).alias("term"))


def collection_stats(index: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: N (indexed documents) and avgdl (mean document length)."""
    per_doc = index.groupBy(*keys).agg(F.max("doc_length").alias("dl"))
    return per_doc.agg(F.count(F.lit(1)).alias("n_docs"),
                       F.avg(F.col("dl").cast("double")).alias("avgdl"))


def text_stats(docs: DataFrame, text: str = "doc_content", title: str = "doc_title") -> DataFrame:
    """Collection statistics straight from the texts: one row of N (documents
    with terms) and avgdl. Equal to ``collection_stats`` of their index, but
    needs only a tokenising pass, no shuffle."""
    dl = F.size(terms(_text(text, title)))
    lengths = docs.select(dl.alias("dl")).filter(F.col("dl") > 0)
    return lengths.agg(F.count(F.lit(1)).alias("n_docs"),
                       F.avg(F.col("dl").cast("double")).alias("avgdl"))


def bm25(index: DataFrame, queries: DataFrame, keys: Sequence[str] = ("doc_filename",),
         k: int = TOP_K, carry: Sequence[str] = ("doc_title", "doc_category"),
         k1: float = K1, b: float = B, stats: DataFrame | None = None) -> DataFrame:
    """Top ``k`` documents per query: ``(query_id, position, *keys, *carry, score)``.

    A query's category filter (and title filter, when given), when not NULL,
    keeps only documents of that category (title); the statistics always
    cover the whole index. ``stats`` (one row of ``n_docs`` and ``avgdl``,
    see ``text_stats``) saves recomputing them from the index.
    """
    qt = query_terms(queries)
    # one-row collection statistics, evaluated once as a scalar subquery
    stats = (collection_stats(index, keys) if stats is None else stats) \
        .select(F.struct("n_docs", "avgdl")).scalar()
    cand = (index.join(qt, "term", "inner")
            .filter(F.col("category_filter").isNull()
                    | (F.col("doc_category") == F.col("category_filter")))
            .filter(F.col("title_filter").isNull() | (F.col("doc_title") == F.col("title_filter"))))
    idf = F.log(F.lit(1.0) + (stats["n_docs"] - F.col("df") + F.lit(0.5)) / (F.col("df") + F.lit(0.5)))
    norm = F.lit(k1) * (F.lit(1 - b) + F.lit(b) * F.col("doc_length") / stats["avgdl"])
    contrib = idf * F.col("tf") * F.lit(k1 + 1) / (F.col("tf") + norm)
    scored = (cand.withColumn("_c", contrib)
              .groupBy("query_id", *keys, *carry).agg(F.sum("_c").alias("score")))
    order = [F.round("score", RANK_PLACES).desc()] + [F.col(c).asc() for c in keys]
    ranked = scored.withColumn("position", F.row_number().over(
        Window.partitionBy("query_id").orderBy(*order)))
    return (ranked.filter(F.col("position") <= k)
            .select("query_id", F.col("position").cast("int"), *keys, *carry, "score"))


def search_documents(index: DataFrame, queries: DataFrame, k: int = TOP_K,
                     stats: DataFrame | None = None) -> DataFrame:
    return bm25(index, queries, ("doc_filename",), k, stats=stats)


def passage_index(passages: DataFrame) -> DataFrame:
    """Postings over passages; each (doc_filename, passage_no) is a document."""
    post = postings(passages, keys=("doc_filename", "passage_no"), text="passage_text")
    return with_document_frequency(post)


def search_passages(passages: DataFrame, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    return bm25(passage_index(passages), queries, ("doc_filename", "passage_no"), k,
                carry=("doc_category",), stats=text_stats(passages, text="passage_text"))


def _norm(v: Column) -> Column:
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


VECTOR_RESULT = "query_id long, path string, doc_category string, similarity double"
# Similarities are compared at this many decimal places when ranking.
SIMILARITY_PLACES = 12


def _vector_candidates(vectors: DataFrame, categories: DataFrame, root: str) -> DataFrame:
    docs = (vectors.filter(F.col("vector").isNotNull() & (F.size("vector") > 0))
            .select("path", "vector"))
    cats = categories.select(F.concat(F.lit(root), F.col("doc_filename")).alias("path"), "doc_category")
    return docs.join(cats, "path", "left")


def _partition_top_k(query_rows: list, k: int):
    """A mapInPandas function: the top ``k`` documents of one partition for
    every query, scored as one matrix product per vector length."""
    import numpy as np
    import pandas as pd

    by_dim: dict[int, list] = {}
    for qid, cat, vec in query_rows:
        v = np.asarray(vec, dtype=np.float64)
        n = np.sqrt(v @ v)
        if n > 0:
            by_dim.setdefault(len(v), []).append((qid, cat, v / n))

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            lengths = pdf["vector"].map(len).to_numpy()
            out = []
            for dim, qs in by_dim.items():
                sel = pdf[lengths == dim]
                if sel.empty:
                    continue
                mat = np.vstack(sel["vector"].map(lambda x: np.asarray(x, dtype=np.float64)).to_list())
                norms = np.sqrt(np.einsum("ij,ij->i", mat, mat))
                keep = norms > 0
                if not keep.any():
                    continue
                mat, norms = mat[keep], norms[keep]
                paths = sel["path"].to_numpy()[keep]
                cats = sel["doc_category"].to_numpy()[keep]
                qmat = np.vstack([q[2] for q in qs])
                sims = (mat @ qmat.T) / norms[:, None]
                for j, (qid, qcat, _) in enumerate(qs):
                    ok = np.ones(len(paths), bool) if qcat is None else (cats == qcat)
                    idx = np.flatnonzero(ok)
                    if idx.size == 0:
                        continue
                    order = np.lexsort((paths[idx], -np.round(sims[idx, j], SIMILARITY_PLACES)))[:k]
                    chosen = idx[order]
                    out.append(pd.DataFrame({"query_id": qid, "path": paths[chosen],
                                             "doc_category": cats[chosen],
                                             "similarity": sims[chosen, j]}))
            if out:
                yield pd.concat(out, ignore_index=True)
    return run


def search_by_vector(vectors: DataFrame, queries: DataFrame, categories: DataFrame,
                     k: int = TOP_K, root: str = "/landing/policy_docs/") -> DataFrame:
    """Top ``k`` documents by cosine similarity of caller-supplied embeddings.

    Candidates have a non-NULL vector of the query's length and a non-zero
    norm; a query's category filter keeps only documents of that category.
    The request table is bounded (size-checked) and shipped to every task,
    which scores its partition of documents against all queries as one
    matrix product (numpy over Arrow batches) and keeps only its local top
    ``k`` per query; the final ranking merges at most ``k`` rows per query
    and task, ties by path. Documents are never shuffled or paired as rows.
    """
    docs = _vector_candidates(vectors, categories, root)
    q = (queries.filter(F.col("query_vector").isNotNull())
         .select("query_id", "category_filter", "query_vector"))
    if not fits(q):
        return _search_by_vector_join(docs, q, k)
    query_rows = [(r["query_id"], r["category_filter"], list(r["query_vector"])) for r in q.collect()]
    local = docs.mapInPandas(_partition_top_k(query_rows, k), VECTOR_RESULT)
    ranked = local.withColumn("position", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.round("similarity", SIMILARITY_PLACES).desc(),
                                               F.col("path").asc())))
    return (ranked.filter(F.col("position") <= k)
            .select("query_id", F.col("position").cast("int"), "path", "doc_category", "similarity"))


def _search_by_vector_join(docs: DataFrame, q: DataFrame, k: int) -> DataFrame:
    """Vector search for a request table too large to ship whole: queries and
    documents meet by vector length in a shuffle join."""
    docs = (docs.withColumn("dim", F.size("vector")).withColumn("d_norm", _norm(F.col("vector")))
            .filter(F.col("d_norm") > 0))
    q = (q.select("query_id", "category_filter", F.col("query_vector").alias("qv"),
                  F.size("query_vector").alias("dim"), _norm(F.col("query_vector")).alias("q_norm"))
         .filter(F.col("q_norm") > 0))
    pairs = (docs.join(q, "dim", "inner")
             .filter(F.col("category_filter").isNull()
                     | (F.col("doc_category") == F.col("category_filter"))))
    dot = F.aggregate(F.zip_with("vector", "qv", lambda x, y: x.cast("double") * y.cast("double")),
                      F.lit(0.0), lambda acc, x: acc + x)
    scored = pairs.select("query_id", "path", "doc_category",
                          (dot / (F.col("d_norm") * F.col("q_norm"))).alias("similarity"))
    ranked = scored.withColumn("position", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.round("similarity", SIMILARITY_PLACES).desc(),
                                               F.col("path").asc())))
    return (ranked.filter(F.col("position") <= k)
            .select("query_id", F.col("position").cast("int"), "path", "doc_category", "similarity"))


def refresh_search_index(index: DataFrame, changed_docs: DataFrame,
                         current_names: DataFrame | None = None) -> DataFrame:
    """Bring ``index`` up to date, re-indexing only changed documents.

    ``changed_docs`` are ingested documents modified since the index was
    built (those with an ``error`` lose their postings); ``current_names`` (one ``doc_filename`` column), when given, lists
    every document that still exists, so that documents gone from it are
    deleted. Untouched postings are kept as they are except for df, which is
    corrected by the terms of the removed and added documents only; the
    result equals a rebuild over the current documents.
    """
    changed_names = changed_docs.select("doc_filename").distinct()
    if "error" in changed_docs.columns:
        changed_docs = changed_docs.filter(F.col("error").isNull())
    removed_names = changed_names
    if current_names is not None:
        gone = (index.select("doc_filename").distinct()
                .join(current_names.select("doc_filename").distinct(), "doc_filename", "left_anti"))
        removed_names = removed_names.unionByName(gone).distinct()
    old = index.select(*INDEX_COLUMNS)
    removed = old.join(removed_names, "doc_filename", "left_semi")
    kept = old.join(removed_names, "doc_filename", "left_anti")
    added = postings(changed_docs)
    delta = (removed.select("term", F.lit(-1).alias("d"))
             .unionByName(added.select("term", F.lit(1).alias("d")))
             .groupBy("term").agg(F.sum("d").alias("delta")))
    old_df = old.groupBy("term").agg(F.max("df").alias("old_df"))
    kept_new = (kept.join(delta, "term", "left")
                .withColumn("df", (F.col("df") + F.coalesce("delta", F.lit(0))).cast("long"))
                .select(*INDEX_COLUMNS))
    added_new = (added.join(delta, "term", "left").join(old_df, "term", "left")
                 .withColumn("df", (F.coalesce("old_df", F.lit(0)) + F.col("delta")).cast("long"))
                 .select(*INDEX_COLUMNS))
    return kept_new.unionByName(added_new)


def best_policy_for_categories(index: DataFrame, categories: DataFrame,
                               stats: DataFrame | None = None) -> DataFrame:
    """For each category, the rank-1 document of a search whose text and
    category filter are both the category name (NULL columns when none)."""
    queries = categories.select(F.xxhash64("doc_category").alias("query_id"),
                                F.col("doc_category").alias("query_text"),
                                F.col("doc_category").alias("category_filter"))
    top = bm25(index, queries, ("doc_filename",), 1, stats=stats)
    return (queries.join(top, "query_id", "left")
            .select(F.col("category_filter").alias("doc_category"), "doc_filename",
                    "doc_title", "score"))


def assess_with_policy(assessment: DataFrame, index: DataFrame,
                       categories: DataFrame | None = None,
                       stats: DataFrame | None = None) -> DataFrame:
    """Each violation of a rule with a policy category, citing the best policy document.

    ``categories`` (one ``doc_category`` column) may name the rules'
    categories up front, so the ranking does not wait on the assessment.
    """
    v = assessment.filter((F.col("verdict") == "violation") & F.col("doc_category").isNotNull())
    cats = (v if categories is None else categories).select("doc_category") \
        .filter(F.col("doc_category").isNotNull()).distinct()
    best = best_policy_for_categories(index, cats, stats)
    return (v.join(best, "doc_category", "left")
            .select("application_id", "rule_id", "observed", "threshold", "doc_category",
                    "doc_filename", "doc_title", "score"))


# Reference queries in DuckDB SQL, built on the ingested-document query.

def index_sql(docs_sql: str, keys: Sequence[str], text: str) -> str:
    k = ", ".join(keys)
    return f"""
toks AS (SELECT {k}, doc_title, doc_category,
                regexp_extract_all(lower(concat_ws(' ', {text}, doc_title)), '{TERM_PATTERN}') AS t
         FROM ({docs_sql}) src),
post AS (SELECT {k}, doc_title, doc_category, CAST(len(t) AS BIGINT) AS doc_length, unnest(t) AS term
         FROM toks WHERE len(t) > 0),
tfs AS (SELECT {k}, term, count(*) AS tf, any_value(doc_length) AS doc_length,
               any_value(doc_title) AS doc_title, any_value(doc_category) AS doc_category
        FROM post GROUP BY {k}, term),
dfs AS (SELECT term, count(*) AS df FROM tfs GROUP BY term),
idx AS (SELECT tfs.*, dfs.df FROM tfs JOIN dfs USING (term))
"""


def bm25_sql(keys: Sequence[str], carry: Sequence[str], k: int = TOP_K,
             queries: str = "search_requests") -> str:
    kk = ", ".join(f"i.{c}" for c in keys)
    cc = ", ".join(f"any_value(i.{c}) AS {c}" for c in carry)
    order = ", ".join(keys)
    return f"""
stats AS (SELECT count(*) AS n, avg(CAST(doc_length AS DOUBLE)) AS avgdl
          FROM (SELECT DISTINCT {", ".join(keys)}, doc_length FROM idx)),
qt AS (SELECT DISTINCT query_id, category_filter, term FROM
         (SELECT query_id, category_filter,
                 unnest(regexp_extract_all(lower(query_text), '{TERM_PATTERN}')) AS term
          FROM {queries})),
sc AS (SELECT qt.query_id, {kk}, {cc},
              sum(ln(1 + (stats.n - i.df + 0.5) / (i.df + 0.5)) * i.tf * {K1 + 1}
                  / (i.tf + {K1} * ({1 - B} + {B} * i.doc_length / stats.avgdl))) AS score
       FROM qt JOIN idx i ON qt.term = i.term CROSS JOIN stats
       WHERE qt.category_filter IS NULL OR i.doc_category = qt.category_filter
       GROUP BY qt.query_id, {kk}),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY query_id
                                         ORDER BY round(score, {RANK_PLACES}) DESC, {order}) AS INTEGER)
                 AS position FROM sc)
SELECT query_id, position, {", ".join(keys)}, {", ".join(carry)}, score FROM rk WHERE position <= {k}
"""


CHUNK_DOCUMENTS_SQL = f"""
WITH d AS (SELECT doc_filename, doc_title, doc_category,
                  regexp_extract_all(doc_content, '{WORD_PATTERN}') AS w
           FROM ({INGEST_POLICY_DOCUMENTS_SQL}) x),
n AS (SELECT *, CASE WHEN len(w) = 0 THEN 0
                     ELSE greatest(1, CAST(ceil((len(w) - 40) / 160.0) AS INTEGER)) END AS np FROM d),
p AS (SELECT doc_filename, doc_title, doc_category, w, unnest(generate_series(0, np - 1)) AS k
      FROM n WHERE np > 0)
SELECT doc_filename, CAST(k AS INTEGER) AS passage_no,
       array_to_string(list_slice(w, k * 160 + 1, k * 160 + 200), ' ') AS passage_text,
       CAST(len(list_slice(w, k * 160 + 1, k * 160 + 200)) AS INTEGER) AS n_words,
       doc_title, doc_category
FROM p
"""

BUILD_SEARCH_INDEX_SQL = ("WITH " + index_sql(INGEST_POLICY_DOCUMENTS_SQL, ["doc_filename"], "doc_content")
                          + "SELECT " + ", ".join(INDEX_COLUMNS) + " FROM idx")

REFRESH_SEARCH_INDEX_SQL = BUILD_SEARCH_INDEX_SQL

SEARCH_INDEX_UPKEEP_SQL = f"""
WITH i AS ({BUILD_SEARCH_INDEX_SQL}), good AS ({INGEST_POLICY_DOCUMENTS_SQL}),
f AS (SELECT substr(path, 21 + 1) AS doc_filename, CAST(modification_time AS DATE) AS landed FROM policy_files
      WHERE path LIKE '/landing/policy_docs/%' AND path LIKE '%.pdf'),
days AS (SELECT landed AS day, count(*) AS landed_files,
                count(*) FILTER (WHERE doc_filename NOT IN (SELECT doc_filename FROM good)) AS failed_files FROM f GROUP BY 1),
p AS (SELECT days.day, i.* FROM days JOIN f ON f.landed <= days.day JOIN i USING (doc_filename)),
l AS (SELECT day, avg(CAST(doc_length AS DOUBLE)) AS avg_doc_length FROM (SELECT DISTINCT day, doc_filename, doc_length FROM p) GROUP BY 1)
SELECT day AS refresh_day, any_value(landed_files) AS landed_files, any_value(failed_files) AS failed_files,
       count(DISTINCT p.doc_filename) AS documents, count(DISTINCT p.term) AS terms, count(p.term) AS postings,
       any_value(avg_doc_length) AS avg_doc_length
FROM days LEFT JOIN p USING (day) LEFT JOIN l USING (day) GROUP BY day
"""

SEARCH_DOCUMENTS_SQL = ("WITH " + index_sql(INGEST_POLICY_DOCUMENTS_SQL, ["doc_filename"], "doc_content")
                        + "," + bm25_sql(["doc_filename"], ["doc_title", "doc_category"]))

SEARCH_PASSAGES_SQL = ("WITH " + index_sql(CHUNK_DOCUMENTS_SQL, ["doc_filename", "passage_no"],
                                           "passage_text")
                       + "," + bm25_sql(["doc_filename", "passage_no"], ["doc_category"]))

SEARCH_BY_VECTOR_SQL = f"""
WITH c AS ({CLASSIFY_DOCUMENTS_SQL}),
d AS (SELECT v.path, CAST(v.vector AS DOUBLE[]) AS v, len(v.vector) AS dim,
             sqrt(list_dot_product(CAST(v.vector AS DOUBLE[]), CAST(v.vector AS DOUBLE[]))) AS dn,
             c.doc_category
      FROM doc_vectors v LEFT JOIN c ON v.path = '/landing/policy_docs/' || c.doc_filename
      WHERE v.vector IS NOT NULL),
q AS (SELECT query_id, category_filter, CAST(query_vector AS DOUBLE[]) AS q, len(query_vector) AS dim,
             sqrt(list_dot_product(CAST(query_vector AS DOUBLE[]), CAST(query_vector AS DOUBLE[]))) AS qn
      FROM search_requests WHERE query_vector IS NOT NULL),
s AS (SELECT q.query_id, d.path, d.doc_category, list_dot_product(d.v, q.q) / (d.dn * q.qn) AS similarity
      FROM d JOIN q ON d.dim = q.dim
      WHERE d.dn > 0 AND q.qn > 0 AND (q.category_filter IS NULL OR d.doc_category = q.category_filter)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 12) DESC, path)
                     AS INTEGER) AS position FROM s)
SELECT query_id, position, path, doc_category, similarity FROM r WHERE position <= 5
"""

_ASSESS_RANKING = bm25_sql(["doc_filename"], ["doc_title", "doc_category"], 1, "cq")
ASSESS_WITH_POLICY_SQL = (
    "WITH " + index_sql(INGEST_POLICY_DOCUMENTS_SQL, ["doc_filename"], "doc_content") + f""",
ev AS ({EVALUATE_APPLICATIONS_SQL}),
vio AS (SELECT * FROM ev WHERE verdict = 'violation' AND doc_category IS NOT NULL),
cq AS (SELECT DISTINCT hash(doc_category) AS query_id, doc_category AS query_text,
              doc_category AS category_filter FROM vio),
""" + _ASSESS_RANKING[:_ASSESS_RANKING.index("SELECT query_id, position")] + """
SELECT vio.application_id, vio.rule_id, vio.observed, vio.threshold, vio.doc_category,
       b.doc_filename, b.doc_title, b.score
FROM vio JOIN cq ON vio.doc_category = cq.query_text
LEFT JOIN (SELECT * FROM rk WHERE position = 1) b ON b.query_id = cq.query_id
""")
