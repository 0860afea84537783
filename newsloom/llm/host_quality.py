"""Quality rules for texts, judged document by document and host by host.

Rule failures are counted per host.  A small host's failure rate says little by
itself, so every rate is shrunk towards the mean rate of the hosts by a beta prior
whose strength is estimated from the hosts themselves.  Documents of a host that
mostly fails are rejected even where the rules alone would pass them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]"
#: Documents that the prior weighs at most: a host with many more keeps its own rate.
MAX_PRIOR = 100.0
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_text_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules need; a null text has none of anything.

    n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (words within three-word windows that occur more than once).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    df = df.withColumns({
        "_words": F.array_remove(F.split(body, SPACE + "+"), ""), "_lines": lines,
        "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long")})
    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.transform(
            F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)))})
    # Equal windows stand side by side once sorted; their places are then counted once each.
    df = df.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("at"))))))
    df = df.withColumn("_again", F.filter(F.transform("_sorted", lambda s, i: F.when(
        (s["w"] == F.get("_sorted", i + 1)["w"])
        | ((i > 0) & (s["w"] == F.get("_sorted", F.greatest(i - 1, F.lit(0)))["w"])), s["at"])),
        lambda at: at.isNotNull()))
    seconds, thirds = (F.transform("_again", lambda at: at + 1),
                       F.transform("_again", lambda at: at + 2))
    covered = F.size(F.array_union(F.array_union("_again", seconds), thirds))
    return (df.withColumn("n_repeat_words", F.when(F.col("_again").isNull(), F.lit(0))
                          .otherwise(covered).cast("long"))
            .drop("_words", "_lines", "_windows", "_sorted", "_again"))


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return ((F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))


def host_rates(rows: DataFrame, host: str, failed: str) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by a beta prior.

    The prior has the hosts' mean rate; its weight in documents comes from how
    much the hosts' rates differ beyond chance (method of moments).  Both count
    every host once, so one large host doesn't set the rate expected of others.
    Where hosts hardly differ the prior weighs ``MAX_PRIOR`` documents.
    """
    hosts = rows.filter(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("n_docs"), F.sum(F.col(failed).cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    prior = (hosts.agg(F.avg(rate).alias("mean"), F.var_samp(rate).alias("spread"),
                       F.avg(1 / F.col("n_docs")).alias("per_doc"))
             .withColumn("chance", F.col("mean") * (1 - F.col("mean")))
             .withColumn("between", F.coalesce(
                 F.col("spread") - F.col("chance") * F.col("per_doc"), F.lit(0.0)))
             .select("mean", F.when(F.col("between") > 0, F.least(F.greatest(
                 F.col("chance") / F.col("between") - 1, F.lit(1.0)), F.lit(MAX_PRIOR)))
                     .otherwise(MAX_PRIOR).alias("weight")))
    shrunk = ((F.col("n_failed") + F.col("weight") * F.col("mean"))
              / (F.col("n_docs") + F.col("weight")))
    return (hosts.join(F.broadcast(prior)).withColumn("failure_rate", shrunk)
            .select(host, "n_docs", "n_failed", "failure_rate"))


def judge(rows: DataFrame, host: str = "source", max_failure_rate: float = 0.5) -> DataFrame:
    """Add base_failed, host_failure_rate and kept to ``rows`` with text counts.

    A document is kept if it passes the rules and its host's shrunk failure rate
    is at most ``max_failure_rate``.  Documents without a host are judged by the
    rules alone.  ``rows`` is read twice, so pass a stored table.
    """
    judged = rows.withColumn("base_failed", base_failed())
    rates = host_rates(judged, host, "base_failed").select(
        F.col(host).alias("_host"), F.col("failure_rate").alias("host_failure_rate"))
    return (judged.join(rates, F.col(host) == F.col("_host"), "left").drop("_host")
            .withColumn("kept", ~F.col("base_failed") & (
                F.coalesce("host_failure_rate", F.lit(0.0)) <= max_failure_rate)))
