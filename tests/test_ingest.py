"""Page extraction and ingest, against DuckDB and hand-built pages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from newsloom.operators import tagging
from newsloom.operators.tagging import content_words, noun_words, tag_texts
from newsloom.operators import pages as pg
from newsloom.plans import ingest as ing
from newsloom.session import scratch_path
from tests.oracle import assert_same

CASES = [
    (ing.listing_page_range, ing.LISTING_PAGE_RANGE_SQL),
    (ing.collect_article_links, ing.COLLECT_ARTICLE_LINKS_SQL),
    (ing.extract_article_fields, ing.EXTRACT_ARTICLE_FIELDS_SQL),
    (ing.page_fetch_failures, ing.PAGE_FETCH_FAILURES_SQL),
    (ing.extract_reactions, ing.EXTRACT_REACTIONS_SQL),
    (ing.assign_article_ids, ing.ASSIGN_ARTICLE_IDS_SQL),
    (ing.strip_title_tags, ing.STRIP_TITLE_TAGS_SQL),
    (ing.raw_article_rows, ing.RAW_ARTICLE_ROWS_SQL),
    (ing.listing_coverage, ing.LISTING_COVERAGE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)


PAGE_SCHEMA = ("page_id bigint, url string, kind string, section string, batch_day date, "
               "fetched_at timestamp_ntz, html string")
DAY = dt.date(2024, 3, 5)
AT = dt.datetime(2024, 3, 6, 1, 0)


def _page(pid, html, kind="article", url=None, at=AT):
    return (pid, url or f"https://portal.example/a/{pid}", kind, "경제", DAY, at, html)


def test_article_edge_pages(spark):
    # Made-up pages: attribute order and quotes vary, one body div is left open,
    # one page lacks its origin link, one is an error page, one is empty.
    full = ("<html><body><H2 class='x' id=\"headline\">제목 [단독] 끝 - 출처</H2>"
            "<span class=\"stamp big\">2024.03.05. 오전 12:07</span>"
            "<a href='https://pub.example/1' class=\"origin\">원문</a>"
            "<div id=\"article-body\">첫줄<br>\n둘째 &amp; 줄</div><script>var s='</p>';</script>")
    open_body = ("<h2 id=\"headline\">헤드</h2><span class=\"stamp\">2024.03.05. 오후 12:30</span>"
                 "<a class=\"origin\" href=\"https://pub.example/2\">o</a>"
                 "<div id=\"article-body\">본문만<script>x</script>")
    no_origin = ("<h2 id=\"headline\">헤드</h2><span class=\"stamp\">2024.03.05. 오후 3:07</span>"
                 "<div id=\"article-body\">본문</div>")
    bad_time = ("<h2 id=\"headline\">헤드</h2><span class=\"stamp\">2024.03.05. 오후 13:07</span>"
                "<a class=\"origin\" href=\"u\">o</a><div id=\"article-body\">본문</div>")
    pages = spark.createDataFrame(
        [_page(1, full), _page(2, open_body), _page(3, no_origin), _page(4, bad_time),
         _page(5, "<html><body><h1>503 Service Unavailable</h1></body></html>"), _page(6, "")],
        PAGE_SCHEMA)
    checked = {r.page_id: r for r in pg.extract_articles(pages).collect()}
    a = checked[1]
    assert a.reason is None
    assert a.title == "제목 [단독] 끝 - 출처"
    assert a.published_at == dt.datetime(2024, 3, 5, 0, 7)
    assert a.origin_url == "https://pub.example/1"
    assert a.body == "첫줄\n둘째 &amp; 줄"
    assert checked[2].reason is None and checked[2].body == "본문만"
    assert checked[2].published_at == dt.datetime(2024, 3, 5, 12, 30)
    assert {k: v.reason for k, v in checked.items() if v.reason} == {
        3: "no_origin", 4: "no_time", 5: "error_page", 6: "empty"}
    titles = {r.page_id: r.title for r in pg.headline_titles(pg.extract_articles(pages)).collect()}
    assert titles[1] == "제목  끝"


def test_ids_and_reactions(spark):
    # Made-up article pages of one day; two share a time so the url decides.
    def art(pid, url, stamp):
        return _page(pid, f"<h2 id=\"headline\">t{pid}</h2><span class=\"stamp\">{stamp}</span>"
                          f"<a class=\"origin\" href=\"o{pid}\">o</a>"
                          f"<div id=\"article-body\">b</div>", url=url)
    rows = [art(1, "u/b", "2024.03.05. 오후 3:07"), art(2, "u/a", "2024.03.05. 오후 3:07"),
            art(3, "u/c", "2024.03.04. 오후 11:59"), art(4, "u/d", "2024.03.05. 오후 4:00")]
    renders = [
        _page(10, "<span class=\"cnt-like\">1,234</span><span class=\"cnt-angry\"></span>"
                  "<em class=\"press-name\">신문</em>", kind="render", url="u/a"),
        _page(11, "<span class=\"cnt-like\">5</span><span class=\"cnt-angry\">2</span>"
                  "<em class=\"press-name\"></em>", kind="render", url="u/a",
              at=AT + dt.timedelta(hours=1)),
        _page(12, "<html><body><h1>503</h1></body></html>", kind="render", url="u/b")]
    pages = spark.createDataFrame(rows + renders, PAGE_SCHEMA)
    ids = {r.page_id: r.article_id for r in
           pg.assign_ids(pg.accepted_articles(pg.extract_articles(pages))).collect()}
    assert ids == {4: "2403050001", 2: "2403050002", 1: "2403050003", 3: "2403050004"}
    react = {r.url: (r.likes, r.angry, r.publisher) for r in pg.reactions(pages).collect()}
    assert react == {"u/a": (5, 2, None), "u/b": (None, None, None)}


def test_listing_choice(spark):
    # Made-up listing pages: page 3 has no 'next' link and shows pages up to 6.
    def listing(pid, page, nxt, links):
        pager = "".join(f"<a href=\"?page={n}\">{n}</a>" for n in links)
        more = "<a class=\"next\" href=\"?page=9\">다음</a>" if nxt else ""
        html = (f"<ul class=\"list\"><li><a class=\"art-link\" href=\"L{pid}\">x</a></li>"
                f"<li><a class=\"art-link\" href=\"L{pid}\">x</a></li></ul>"
                f"<div class=\"pager\">{pager}<strong class=\"cur\">{page}</strong>{more}</div>")
        return _page(pid, html, kind="listing", url=f"https://portal.example/list?page={page}")
    pages = spark.createDataFrame([listing(1, 1, True, [2, 3]), listing(2, 3, False, [4, 6]),
                                   listing(3, 5, False, [7])], PAGE_SCHEMA)
    got = [r.page_no for r in ing.pg.listing_pages(pg.of_kind(pages, "listing"))
           .orderBy("page_no").collect()]
    assert got == [1, 2, 3, 4, 5, 6]
    links = {r.link: r.n_listed for r in pg.listed_links(pg.of_kind(pages, "listing")).collect()}
    assert links == {"L1": 1, "L2": 1, "L3": 1}


TAGS = [("여의도", "NNP"), ("여의", "NNG"), ("도", "JX"), ("도", "NNBC"), ("늘린다", "VV+EF"), ("빨리", "MAG"),
        ("와", "JC"), ("ETF", "SL"), ("상승", "XR"), ("상승", "NNG"), (None, "NNG"), ("서로", None)]


def _tagged(spark, texts):
    docs = spark.createDataFrame([(i, t, "ETF") for i, t in enumerate(texts)], "id int, a string, b string")
    return tag_texts(docs, ["id"], ["a", "b"], spark.createDataFrame(TAGS, "word string, tag string"))


def test_words_are_split_by_the_dictionary(spark):
    rows = _tagged(spark, ["여의도 여의도도 상승과 “반도체를” 늘린다!", None, " ", "도 1,234 abc에서 ※ 상승 상승"])
    got = {r.id: [tuple(t) for t in r.a] for r in rows.collect()}
    assert got == {
        0: [("여의도", "NNP"), ("여의도", "NNP"), ("도", "J"), ("상승", "NNG"), ("과", "J"), ("반도체", "NNG"),
            ("를", "J"), ("늘린다", "VV+EF")],
        1: [], 2: [],
        3: [("도", "NNBC"), ("1,234", "SN"), ("abc", "SL"), ("에서", "J"), ("상승", "NNG"), ("상승", "NNG")]}
    assert all([tuple(t) for t in r.b] == [("ETF", "SL")] for r in rows.collect())


@pytest.mark.parametrize("group_rows", [1, 2])
def test_tags_are_the_same_in_small_groups(spark, monkeypatch, group_rows):
    texts = ["여의도 여의도도 상승과", None, " ", "도 1,234 abc에서 ※", "상승", "여의도"]
    whole = sorted(_tagged(spark, texts).collect())
    monkeypatch.setattr(tagging, "GROUP_ROWS", group_rows)
    assert sorted(_tagged(spark, texts).collect()) == whole
    empty = spark.createDataFrame([(i, None, "") for i in range(4)], "id int, a string, b string")
    tags = spark.createDataFrame(TAGS, "word string, tag string")
    assert [(r.a, r.b) for r in tag_texts(empty, ["id"], ["a", "b"], tags).collect()] == [([], [])] * 4


def test_content_words_and_nouns(spark):
    rows = _tagged(spark, ["삼성전자가 “반도체를” 빨리 늘린다 ETF이 1,234 뉴스 a"])
    stop = F.array(F.lit("뉴스"))
    got = rows.select(content_words(F.col("a"), stop).alias("c"), noun_words(F.col("a"), stop).alias("n")).first()
    assert got.c == ["삼성전자", "반도체", "빨리", "ETF"]
    assert got.n == ["삼성전자", "반도체", "ETF"]


def test_tagging_agrees_with_stored_terms(spark, sf001):
    """Without stop lists the dictionary gives the stored terms of nearly all titles and bodies."""
    rows = (ing.read_table(spark, sf001, "news_articles")
            .select("title", "body", "title_terms", "body_terms").distinct())
    tags = ing.read_table(spark, sf001, "word_tags")
    tagged = tag_texts(rows, ["title_terms", "body_terms"], ["title", "body"], tags)
    same = [F.avg((F.array_join(content_words(F.col(c)), " ") == F.col(f"{c}_terms")).cast("double"))
            for c in ("title", "body")]
    assert min(tagged.select(*same).first()) >= 0.95


def test_stop_lists_apply(spark, sf001):
    out = ing.tokenize_content_words(spark, sf001)
    stop = {r.word for r in ing.read_table(spark, sf001, "stop_words")
            .filter("list = 'body'").collect()}
    for r in out.collect():
        assert not set(r.body_terms.split()) & stop


def test_ingest_shape(spark, sf001):
    out = ing.ingest_news_day(spark, sf001)
    art = ing.read_table(spark, sf001, "news_articles")
    assert out.columns == [c for c in art.columns]
    rows = out.collect()
    assert len(rows) == ing.extract_article_fields(spark, sf001).count()
    assert len({(r.section, r.article_id) for r in rows}) == len(rows)
    assert all(r.body and r.news_day == r.published_at.date() for r in rows)


def test_bodies_are_whole(spark):
    """Made-up pages: nested elements, inner scripts and a body that is left open."""
    from newsloom.functions.html import container_text
    start = '<p>x</p><DIV id="article-body">'
    pages = {start + "one<div>two</div>three</div>four": "onetwothree",
             start + "one<script>if (a</div>b)</script>two</div>": "onetwo",
             start + "one<div class=a><div>two</div></div></DIV ><div>no</div>": "onetwo",
             start + "left <b>open</b><script>x</script>more": "left open",
             start + "left<div>open</div>too": "leftopentoo", start + "</div>after": "", "<p>none</p>": None}
    rows = spark.createDataFrame([(h,) for h in pages], "html string")
    got = rows.select("html", container_text("html", "div", "id", "article-body").alias("body")).collect()
    assert {r.html: r.body for r in got} == pages


def test_pages_are_appended_once(spark, sf0001):
    target, quarantine = scratch_path(spark, "append-test"), scratch_path(spark, "quarantine-test")
    first = ing.ingest_news_day(spark, sf0001, target).count()
    assert first > 0 and ing.ingest_news_day(spark, sf0001, target).count() == first
    failed = ing.page_fetch_failures(spark, sf0001, quarantine).count()
    assert ing.page_fetch_failures(spark, sf0001, quarantine).count() == failed
    assert spark.read.parquet(quarantine).count() == failed
