"""newsloom: Korean financial news analytics as Spark DataFrame jobs.

The package turns stored web pages and an appended article table into cleaned,
tokenized articles, sentiment scores, per-company reports, TF-IDF keyword
rankings and keyword-to-product links.  Every job is a lazy DataFrame plan that
takes its inputs as DataFrames or a table folder and its dates as arguments,
so one plan covers one day or a whole backfill.

Layout:

- ``sources``: table reads, dated CSV snapshots and keyed sinks.
- ``functions``: column expressions (text cleaning, HTML field extraction,
  charset repair, date and number parsing).
- ``operators``: reusable DataFrame operators (row de-duplication, entity
  matching, TF-IDF, sentiment, ranking, product linking).
- ``plans``: the published jobs, one function per report.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
