"""Keyword reports: TF-IDF rankings, raw counts, surface forms and product links.

Headline tokens are ``title_terms`` lower-cased and split on whitespace, minus
the ``noun`` stop list (stop words are matched after lower-casing, so only
lower-case entries can match).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.text import split_words, word_ngrams
from newsloom.operators.products import joined_lists, match_products, product_lists, unnest_products
from newsloom.operators.rows import distinct_rows_with_id
from newsloom.operators.scaling import minmax_scale
from newsloom.operators.surface import SURFACE_SPLIT, recover_surface
from newsloom.operators.tfidf import rank_terms, raw_count_top, remove_stop_words, tfidf_scores
from newsloom.sources.tables import ARTICLES, ESG_TERMS, FUND_PRODUCTS, read_table, stop_list

DAILY_VOCABULARY = 50
WEEKLY_VOCABULARY = 200
TOP_RAW_TERMS = 15


def headline_docs(articles: DataFrame, spark: SparkSession, root: str, group_cols: list,
                  extra: list[str] = ()) -> DataFrame:
    """Distinct article rows as documents: group columns, ``doc_id`` and tokens."""
    docs = distinct_rows_with_id(articles, keep=[*group_cols, "title_terms", *extra])
    docs = docs.withColumn("tokens", split_words(F.lower("title_terms")))
    return remove_stop_words(docs, "tokens", stop_list(spark, root, "noun"))


def ranked_keywords(docs: DataFrame, group: list[str], k: int, tokens_col: str = "tokens"
                    ) -> DataFrame:
    """(group..., term, score, rank, scaled) for each group's kept vocabulary."""
    scores = tfidf_scores(docs, group, "doc_id", tokens_col, k)
    ranked = rank_terms(scores, group)
    return minmax_scale(ranked, "score", group, "scaled")


def _by_day(spark: SparkSession, root: str, k: int, n: int) -> DataFrame:
    group = ["section", "news_day"]
    docs = headline_docs(read_table(spark, root, ARTICLES), spark, root, group)
    if n > 1:
        docs = docs.withColumn("tokens", word_ngrams("tokens", n))
    return ranked_keywords(docs, group, k).select(*group, "term", "score", "rank", "scaled")


def tfidf_keywords_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per section and news day, the 50 headline terms with the highest summed TF-IDF."""
    return _by_day(spark, root, DAILY_VOCABULARY, 1)


def tfidf_bigrams_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The daily TF-IDF ranking over adjacent word pairs of headlines."""
    return _by_day(spark, root, DAILY_VOCABULARY, 2)


def tfidf_keywords_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Per section and ISO week (its Monday), the 200 headline terms by summed TF-IDF."""
    arts = read_table(spark, root, ARTICLES).withColumn("week", F.date_trunc("week", "news_day")
                                                        .cast("date"))
    group = ["section", "week"]
    docs = headline_docs(arts, spark, root, group)
    return ranked_keywords(docs, group, WEEKLY_VOCABULARY).select(
        *group, "term", "score", "rank", "scaled")


def _tfidf_sql(group_expr: str, group_cols: str, k: int, n: int) -> str:
    if n == 1:
        terms = "unnest(tokens)"
    else:
        terms = ("unnest(CASE WHEN len(tokens) >= 2 THEN list_transform(range(1, len(tokens)), "
                 "lambda i: tokens[i] || ' ' || tokens[i + 1]) ELSE [] END)")
    return f"""
WITH stop AS (SELECT list(DISTINCT word) AS sl FROM stop_words WHERE list = 'noun'),
docs AS (SELECT {group_expr}, row_number() OVER () AS doc_id,
           list_filter(list_filter(regexp_split_to_array(lower(title_terms), '\\s+'),
                                   lambda t: t <> ''),
                       lambda t: NOT list_contains(coalesce(sl, []), t)) AS tokens
         FROM (SELECT DISTINCT * FROM news_articles), stop),
n AS (SELECT {group_cols}, count(*) AS N FROM docs GROUP BY ALL),
occ AS (SELECT {group_cols}, doc_id, {terms} AS term FROM docs),
tf AS (SELECT {group_cols}, doc_id, term, count(*) AS tf FROM occ GROUP BY ALL),
st AS (SELECT {group_cols}, term, sum(tf) AS total, count(*) AS df FROM tf GROUP BY ALL),
vocab AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {group_cols}
                                   ORDER BY total DESC, term) AS r FROM st) WHERE r <= {k}),
w AS (SELECT {group_cols}, doc_id, term,
        (1 + ln(tf.tf)) * (ln((1 + n.N) / (1 + vocab.df)) + 1) AS w
      FROM tf JOIN vocab USING ({group_cols}, term) JOIN n USING ({group_cols})),
nw AS (SELECT *, w / sqrt(sum(w * w) OVER (PARTITION BY {group_cols}, doc_id)) AS x FROM w),
sc AS (SELECT {group_cols}, term, sum(x) AS score FROM nw GROUP BY ALL),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY {group_cols}
                        ORDER BY round(score, 9) DESC, term) AS INTEGER) AS rank,
         min(score) OVER (PARTITION BY {group_cols}) AS lo,
         max(score) OVER (PARTITION BY {group_cols}) AS hi FROM sc)
SELECT {group_cols}, term, score, rank,
  CASE WHEN hi = lo THEN 0.0 ELSE (score - lo) / (hi - lo) END AS scaled
FROM rk
"""


TFIDF_KEYWORDS_BY_DAY_SQL = _tfidf_sql("section, news_day", "section, news_day", 50, 1)
TFIDF_BIGRAMS_BY_DAY_SQL = _tfidf_sql("section, news_day", "section, news_day", 50, 2)
TFIDF_KEYWORDS_WEEKLY_SQL = _tfidf_sql(
    "section, CAST(date_trunc('week', news_day) AS DATE) AS week", "section, week", 200, 1)


def top_terms_raw_count(spark: SparkSession, root: str, k: int = TOP_RAW_TERMS) -> DataFrame:
    """Per news day (both sections), the ``k`` most frequent headline terms."""
    docs = distinct_rows_with_id(read_table(spark, root, ARTICLES), keep=["news_day", "title_terms"])
    docs = docs.withColumn("tokens", split_words(F.lower("title_terms")))
    return raw_count_top(docs, ["news_day"], "doc_id", "tokens", k).select(
        "news_day", "term", "count", "n_docs", "rank")


TOP_TERMS_RAW_COUNT_SQL = """
WITH docs AS (SELECT news_day, row_number() OVER () AS doc_id,
                list_filter(regexp_split_to_array(lower(title_terms), '\\s+'), lambda t: t <> '')
                  AS tokens
              FROM (SELECT DISTINCT * FROM news_articles)),
occ AS (SELECT news_day, doc_id, unnest(tokens) AS term FROM docs),
st AS (SELECT news_day, term, count(*) AS count, count(DISTINCT doc_id) AS n_docs
       FROM occ GROUP BY ALL),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY news_day ORDER BY count DESC, term)
                      AS INTEGER) AS rank FROM st)
SELECT news_day, term, count, n_docs, rank FROM rk WHERE rank <= 15
"""


def surface_form_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each daily keyword expanded to the word as written in the newest headline with it."""
    keywords = tfidf_keywords_by_day(spark, root).select("section", "news_day", "term")
    arts = distinct_rows_with_id(read_table(spark, root, ARTICLES), keep=[
        "section", "news_day", "article_id", "published_at", "title_terms", "title"])
    return recover_surface(keywords, arts, ["section", "news_day"]).select(
        "section", "news_day", "term", "surface")


_SQL_SPLIT = SURFACE_SPLIT.replace("'", "''")

SURFACE_FORM_LOOKUP_SQL = "WITH kw AS (" + TFIDF_KEYWORDS_BY_DAY_SQL + f"""),
arts AS (SELECT DISTINCT section, news_day, article_id, published_at, title_terms, title
         FROM (SELECT DISTINCT * FROM news_articles)),
cand AS (SELECT kw.section, kw.news_day, kw.term, a.title,
           row_number() OVER (PARTITION BY kw.section, kw.news_day, kw.term
             ORDER BY a.published_at DESC, a.section DESC, a.article_id DESC) AS rn
         FROM kw JOIN arts a ON a.section = kw.section AND a.news_day = kw.news_day
                            AND contains(a.title_terms, kw.term)),
w AS (SELECT section, news_day, term,
        list_filter(regexp_split_to_array(title, '\\s+'), lambda x: contains(x, term))[1] AS word
      FROM cand WHERE rn = 1),
s AS (SELECT section, news_day, term,
        list_filter(regexp_split_to_array(regexp_replace(word, '{_SQL_SPLIT}', ' ', 'g'), '\\s+'),
                    lambda p: p <> '' AND contains(p, term))[1] AS surface
      FROM w)
SELECT kw.section, kw.news_day, kw.term, coalesce(s.surface, kw.term) AS surface
FROM kw LEFT JOIN s USING (section, news_day, term)
"""


def allow_list_products(spark: SparkSession, root: str) -> DataFrame:
    """Kept products per distinct allow-list word."""
    words = read_table(spark, root, ESG_TERMS).select(F.col("word").alias("keyword")).distinct()
    return product_lists(match_products(words, read_table(spark, root, FUND_PRODUCTS)))


def link_keywords_to_products(spark: SparkSession, root: str) -> DataFrame:
    """Allow-list words with at least two linked products, as three aligned lists."""
    return allow_list_products(spark, root).select("keyword", "n_products", *joined_lists())


def keyword_product_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per allow-list word and kept product, with its position."""
    return unnest_products(allow_list_products(spark, root))


_LINK_SQL = """
WITH kw AS (SELECT DISTINCT word AS keyword FROM esg_terms),
m AS (SELECT kw.keyword, p.* FROM kw JOIN fund_products p
        ON p.description IS NOT NULL AND contains(p.description, kw.keyword)),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY keyword, product_code, fund_code
                                                   ORDER BY ord) AS r FROM m) WHERE r = 1),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY ord) AS position
                     FROM f) WHERE position <= 10),
keep AS (SELECT keyword FROM t GROUP BY keyword HAVING count(*) >= 2)
"""

LINK_KEYWORDS_TO_PRODUCTS_SQL = _LINK_SQL + """
SELECT keyword, CAST(count(*) AS INTEGER) AS n_products,
  string_agg(product_name, ' / ' ORDER BY ord) AS product_names,
  string_agg(product_code, ' / ' ORDER BY ord) AS product_codes,
  string_agg(fund_code, ' / ' ORDER BY ord) AS fund_codes
FROM t WHERE keyword IN (SELECT keyword FROM keep) GROUP BY keyword
"""

KEYWORD_PRODUCT_ROWS_SQL = _LINK_SQL + """
SELECT keyword, CAST(position AS INTEGER) AS position, product_code, fund_code, product_name
FROM t WHERE keyword IN (SELECT keyword FROM keep)
"""
