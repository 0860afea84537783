"""Price reactions and new dictionary words, against DuckDB."""

import datetime as dt

import pytest

from newsloom.plans import dictionary, markets
from newsloom.sources.tables import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_price_reactions_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(markets.article_price_reaction(spark, root), root, markets.ARTICLE_PRICE_REACTION_SQL)


def test_reaction_report_counts_articles_once(spark):
    rows = spark.createDataFrame([("a", "1", 1, 0.1), ("a", "1", 1, 0.3), ("a", "2", 1, None), ("b", "1", None, None)],
                                 "section string, article_id string, label int, price_return double")
    assert {(r.label, r.n_articles, r.mean_return) for r in markets.reaction_by_label(rows).collect()} == {
        (1, 2, 0.2), (None, 1, None)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_new_words_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(dictionary.find_new_words(spark, root), root, dictionary.FIND_NEW_WORDS_SQL)


def test_an_added_word_is_not_found_again(spark, sf0001):
    articles, tags = read_table(spark, sf0001, "news_articles"), read_table(spark, sf0001, "word_tags")
    found = dictionary.new_words(articles, tags).select("word").collect()
    more = spark.createDataFrame([(r.word, "NNP") for r in found[::2]], "word string, tag string")
    again = {r.word for r in dictionary.new_words(articles, tags.select("word", "tag").union(more)).collect()}
    assert again and not again & {r.word for r in found[::2]}


def test_new_words_count_every_version_of_an_article(spark, monkeypatch):
    monkeypatch.setattr(dictionary, "PART_ROWS", 1)
    rows = [("a", str(i), dt.date(2024, 3, 1 + i % 3), "반도체가", f"반도체를 반도체 {version}")
            for i in range(6) for version in (0, 0, 1)]
    articles = spark.createDataFrame(rows, "section string, article_id string, news_day date, title string, body string")
    tags = spark.createDataFrame([("가", "JKS"), ("를", "JKO")], "word string, tag string")
    found = [tuple(r) for r in dictionary.new_words(articles, tags).collect()]
    assert found == [("반도체", 3, 36, 6, dt.date(2024, 3, 1))]
