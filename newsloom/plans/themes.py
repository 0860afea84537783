"""Fund-theme, trending and ESG keyword jobs, linked to the product catalogue.

Output rows follow the published keyword table: (day, type, keyword, score,
product_names, product_codes, fund_codes), plus an unnested table of one row
per keyword and product.  Scores are min-max scaled TF-IDF sums times 100.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.functions.text import contains_any, rewrite_substrings, rewrite_values, split_words
from newsloom.operators.products import joined_lists, match_products, product_lists, unnest_products
from newsloom.operators.rows import distinct_rows_with_id
from newsloom.operators.scaling import minmax_scale
from newsloom.operators.surface import recover_surface
from newsloom.operators.tfidf import rank_terms, remove_stop_words, tfidf_scores
from newsloom.plans.articles import ESG_TERMS, FUND_TERM
from newsloom.plans.companies import known_columns, with_run_dates
from newsloom.session import stage
from newsloom.sources.tables import ARTICLES, ESG_TERMS as ESG_TABLE, FUND_PRODUCTS, \
    WORD_TAGS, as_date, read_table, stop_list

DEFAULT_RUN_DATE = "2024-03-15"
VOCABULARY = 50
ESG_VOCABULARY = 200
THEME_KEYWORDS = 6
TRENDING_RANKS = (2, 7)

# Ordered literal rewrites of fund-article headline tokens before keywords are
# counted: generic fund words are deleted and two truncated words repaired.
FUND_TITLE_REWRITES = [
    ("자산", ""), ("미래", ""), ("운용", ""), ("지수", ""), ("순위", ""), ("등록", ""),
    ("순자", ""), ("KB", ""), ("상위", ""), ("거래소", ""), ("정책", ""), ("고배", "고배당"),
    ("우량주", "우량"), ("거래", ""),
]

# Rewrite of ESG-article headline tokens: rejoins a word the tokenizer split.
ESG_TITLE_REWRITES = [(" 너지", "에너지")]

# Truncated ESG keywords mapped to the full word, matched on the whole value,
# applied after products are linked.
ESG_KEYWORD_REPAIRS = {
    "버스": "인버스", "차이": "차이나", "러시": "러시아", "우드": "클라우드", "바이": "바이오",
    "이노": "이노베이션", "상하": "상하이", "플랫": "플랫폼", "어주": "방어주", "고배": "고배당",
    "버리": "레버리지", "신재": "신재생", "리티": "모빌리티",
}

KEYWORD_COLUMNS = ["day", "type", "keyword", "score", "product_names", "product_codes", "fund_codes"]


def _weekday(day_col: str = "news_day") -> Column:
    return F.dayofweek(day_col).between(2, 6)


def other_words(tags: DataFrame) -> DataFrame:
    """Words that the part-of-speech dictionary only knows as something else than a
    noun or a foreign word, lower-cased as keywords are."""
    noun = F.col("tag").startswith("NN") & (F.col("tag") != "NNBC") | (F.col("tag") == "SL")
    return (tags.groupBy(F.lower("word").alias("term")).agg(F.max(noun).alias("noun"))
            .filter(~F.col("noun")).select("term"))


def _docs(rows: DataFrame, spark: SparkSession, root: str, terms_col: str = "title_terms"
          ) -> DataFrame:
    # Words of two characters or more; a rewrite can leave less.
    docs = rows.withColumn("tokens", F.filter(
        split_words(F.lower(terms_col)), lambda t: (F.length(t) > 1) & t.rlike("[가-힣a-z]")))
    return remove_stop_words(docs, "tokens", stop_list(spark, root, "noun"))


def _scored_terms(docs: DataFrame, root: str, k: int, offset: float) -> DataFrame:
    group = ["group_day"]
    without = other_words(read_table(docs.sparkSession, root, WORD_TAGS))
    ranked = rank_terms(tfidf_scores(docs, group, "doc_id", "tokens", k, without=without), group)
    return minmax_scale(ranked, "score", group, "scaled", offset=offset, factor=100.0)


def day_rows(articles: DataFrame, first_run, last_run=None, weekdays_only: bool = True) -> DataFrame:
    """Distinct rows of the data days (run date - 1) of a range; none of weekend days."""
    first, last = as_date(first_run), as_date(last_run or first_run)
    rows = articles.filter(F.col("news_day").between(F.lit(first - dt.timedelta(days=1)),
                                                     F.lit(last - dt.timedelta(days=1))))
    if weekdays_only:
        rows = rows.filter(_weekday())
    rows = distinct_rows_with_id(rows, keep=known_columns(
        articles, "section", "article_id", "news_day", "published_at", "title", "title_terms",
        "body_terms"))
    return with_run_dates(rows, first, last, 1).drop("run_date").withColumn("group_day", F.col("news_day"))


def theme_keyword_lists(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE,
                        last_run=None) -> DataFrame:
    """Fund-theme keywords of each data day with their kept products (arrays).

    Articles whose raw title names funds; their headline tokens are rewritten,
    then only those whose body tokens also name funds are counted.  Surface
    forms come from the title-matched articles.
    """
    rows = day_rows(read_table(spark, root, ARTICLES), run_date, last_run)
    titled = stage(rows.filter(F.col("title").contains(FUND_TERM)).withColumns({
        "terms_rw": rewrite_substrings("title_terms", FUND_TITLE_REWRITES),
        "in_body": F.col("body_terms").contains(FUND_TERM)}).drop("body_terms"), "fund-articles")
    docs = _docs(titled.filter("in_body"), spark, root, "terms_rw")
    scored = _scored_terms(docs, root, VOCABULARY, offset=0.05)
    surfaced = recover_surface(scored, titled, ["group_day"], terms_col="terms_rw")
    kw = surfaced.filter(F.col("surface") != F.lit(FUND_TERM.lower())).select(
        "group_day", "rank", F.col("surface").alias("keyword"), F.col("scaled").alias("score"))
    linked = product_lists(match_products(kw, read_table(spark, root, FUND_PRODUCTS),
                                          by=["group_day", "keyword", "rank"]),
                           by=["group_day", "keyword", "rank"])
    scores = kw.select("group_day", "keyword", "rank", "score")
    with_score = linked.join(scores, ["group_day", "keyword", "rank"])
    w = Window.partitionBy("group_day").orderBy("rank")
    return (with_score.withColumn("_n", F.row_number().over(w))
            .filter(F.col("_n") <= THEME_KEYWORDS).drop("_n"))


def keyword_rows(lists: DataFrame, kind: str) -> DataFrame:
    """Keywords with their product lists, as the keyword table holds them."""
    return lists.select(F.col("group_day").alias("day"), F.lit(kind).alias("type"), "keyword",
                        "score", *joined_lists())


def product_rows(lists: DataFrame, kind: str) -> DataFrame:
    """One row per keyword and linked product."""
    return unnest_products(lists, by=["group_day", "keyword"]).select(
        F.col("group_day").alias("day"), F.lit(kind).alias("type"), "keyword",
        "product_code", "fund_code", "product_name")


def etf_theme_keywords(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE,
                       last_run=None) -> DataFrame:
    """Weekday fund-theme keywords with at least two catalogue products each."""
    return keyword_rows(theme_keyword_lists(spark, root, run_date, last_run), "ETF")


def etf_theme_products(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE,
                       last_run=None) -> DataFrame:
    """One row per fund-theme keyword and linked product."""
    return product_rows(theme_keyword_lists(spark, root, run_date, last_run), "ETF")


def trending_keywords(spark: SparkSession, root: str, themed: DataFrame, run_date, last_run=None
                      ) -> DataFrame:
    """Each data day's general headline keywords ranked 2 to 7, without those of ``themed``."""
    rows = stage(day_rows(read_table(spark, root, ARTICLES), run_date, last_run).drop("body_terms"), "headlines")
    scored = _scored_terms(_docs(rows, spark, root), root, VOCABULARY, offset=0.0)
    surfaced = recover_surface(scored, rows, ["group_day"])
    lo, hi = TRENDING_RANKS
    picked = surfaced.filter(F.col("rank").between(lo, hi))
    themed = themed.select("group_day", F.col("keyword").alias("surface"))
    kept = picked.join(themed, ["group_day", "surface"], "left_anti")
    return kept.select(F.col("group_day").alias("day"), F.lit("ETF").alias("type"),
                       F.col("surface").alias("keyword"), F.col("scaled").alias("score"),
                       *[F.lit(None).cast("string").alias(c) for c in KEYWORD_COLUMNS[4:]])


def trending_keywords_daily(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE,
                            last_run=None) -> DataFrame:
    """The data day's general headline keywords ranked 2 to 7, minus fund-theme keywords."""
    themed = theme_keyword_lists(spark, root, run_date, last_run)
    return trending_keywords(spark, root, themed, run_date, last_run)


def esg_keyword_lists(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE,
                      last_run=None) -> DataFrame:
    """ESG keywords of the seven days before each run date with their products."""
    first, last = as_date(run_date), as_date(last_run or run_date)
    arts = read_table(spark, root, ARTICLES)
    rows = arts.filter(F.col("news_day").between(F.lit(first - dt.timedelta(days=7)),
                                                 F.lit(last - dt.timedelta(days=1))))
    rows = distinct_rows_with_id(rows, keep=known_columns(arts, "news_day", "title_terms", "body_terms"))
    rows = rows.filter(contains_any("body_terms", ESG_TERMS)).withColumn(
        "terms_rw", rewrite_substrings("title_terms", ESG_TITLE_REWRITES))
    # Each article is looked at once, and only its tokens are repeated for the run dates.
    docs = _docs(rows, spark, root, "terms_rw").select(*known_columns(arts, "news_day", "doc_id", "tokens"))
    docs = with_run_dates(stage(docs, "esg-articles"), first, last, 7).withColumn(
        "group_day", F.date_sub("run_date", 7))
    scored = _scored_terms(docs, root, ESG_VOCABULARY, offset=0.05)
    allowed = read_table(spark, root, ESG_TABLE).select(F.col("word").alias("term")).distinct()
    kw = (scored.join(allowed, "term", "left_semi")
          .filter(F.col("term") != F.lit("esg"))
          .select("group_day", "rank", F.col("term").alias("keyword"), F.col("scaled").alias("score")))
    linked = product_lists(match_products(kw, read_table(spark, root, FUND_PRODUCTS),
                                          by=["group_day", "keyword", "rank"]),
                           by=["group_day", "keyword", "rank"])
    out = linked.join(kw, ["group_day", "keyword", "rank"])
    return out.withColumn("keyword", rewrite_values("keyword", ESG_KEYWORD_REPAIRS))


def esg_weekly_keywords(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE,
                        last_run=None) -> DataFrame:
    """Weekly ESG keywords from the allow list with at least two products each."""
    return keyword_rows(esg_keyword_lists(spark, root, run_date, last_run), "ESG")


def esg_weekly_products(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE,
                        last_run=None) -> DataFrame:
    """One row per weekly ESG keyword and linked product."""
    return product_rows(esg_keyword_lists(spark, root, run_date, last_run), "ESG")
