"""Correcting published company reports after late articles and new scores."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.plans.companies import AVAILABLE_FROM, entity_sentiment_runs
from newsloom.plans.upkeep import latest_updates, merge_scores
from newsloom.session import scratch_path, stage
from newsloom.sources.sinks import insert_new, read_if_exists, rewrite_partitions
from newsloom.sources.tables import ARTICLES, COMPANIES, SCORE_UPDATES, read_table

KEY = ["day", "name"]
#: Sentiment runs from 0 to 100; a smaller difference is rounding.
TOLERANCE = 1e-6


def first_reports(articles: DataFrame, companies: DataFrame, first_run, last_run) -> DataFrame:
    """What each run date published: only articles stored by the end of that date."""
    known = articles.withColumn(AVAILABLE_FROM, F.to_date("stored_at"))
    return entity_sentiment_runs(known, companies, first_run, last_run)


def report_changes(published: DataFrame, current: DataFrame) -> DataFrame:
    """The rows in which two states of the report table differ, with both values."""
    old = published.select(*KEY, F.col("sentiment").alias("old_sentiment"), F.col("label").alias("old_label"))
    new = current.select(*KEY, F.col("sentiment").alias("new_sentiment"), F.col("label").alias("new_label"))
    change = (F.when(F.col("old_label").isNull(), "added").when(F.col("new_label").isNull(), "removed")
              .when((F.col("old_label") != F.col("new_label"))
                    | (F.abs(F.col("old_sentiment") - F.col("new_sentiment")) > TOLERANCE), "changed"))
    return (old.join(new, KEY, "full").withColumn("change", change).filter("change is not null")
            .select(*KEY, "change", "old_sentiment", "old_label", "new_sentiment", "new_label"))


def _stored(spark: SparkSession, target: str) -> DataFrame:
    """The report table with withdrawn rows; none before the first report is published."""
    rows = read_if_exists(spark, target)
    return (spark.createDataFrame([], "day date, name string, sentiment double, label int") if rows is None
            else rows.select(*KEY, "sentiment", "label"))


def read_reports(spark: SparkSession, target: str) -> DataFrame:
    """The report table at ``target`` without withdrawn rows."""
    return _stored(spark, target).filter("label is not null")


def correct_reports(spark: SparkSession, target: str, changes: DataFrame) -> None:
    """Give the changed rows of the table at ``target`` (partitioned by day) their new
    values; a removed row stays as a withdrawn one, without values.  Days without a
    change aren't touched."""
    kept = (_stored(spark, target).join(changes.select("day").distinct(), "day", "left_semi")
            .join(changes, KEY, "left_anti"))
    new = changes.select(*KEY, F.col("new_sentiment").alias("sentiment"), F.col("new_label").alias("label"))
    rewrite_partitions(spark, kept.unionByName(new), target, ["day"])


def refresh_reports(spark: SparkSession, target: str, articles: DataFrame, companies: DataFrame,
                    first_run, last_run) -> DataFrame:
    """Compare the report table with what the articles say now, and correct it.
    Returns the corrections; a second call finds none."""
    current = entity_sentiment_runs(articles, companies, first_run, last_run)
    changes = stage(report_changes(read_reports(spark, target), current), "report-changes")
    correct_reports(spark, target, changes)
    return changes


def refresh_entity_reports(spark: SparkSession, root: str, first_run="2024-01-04", last_run="2024-04-01"
                           ) -> DataFrame:
    """Corrections to the first reports of a range after late articles and score updates."""
    articles, companies = read_table(spark, root, ARTICLES), read_table(spark, root, COMPANIES)
    target = os.path.join(scratch_path(spark, "reports"), "entity_sentiment")
    insert_new(spark, first_reports(articles, companies, first_run, last_run), target, KEY, partition_by=["day"])
    updated = merge_scores(articles, latest_updates(read_table(spark, root, SCORE_UPDATES)))
    return refresh_reports(spark, target, updated, companies, first_run, last_run)
