"""Parts of speech for the words of texts, from a dictionary table.

Korean writes particles onto nouns, so most written words aren't in the dictionary as
they stand.  Each distinct word is split once, by joining its beginnings with the
dictionary and its endings with the particles; texts then look their words up.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.session import stage

# Tags whose words carry content.
CONTENT_TAGS = ("NNG", "NNP", "VA", "VV+EC", "XSV+EP", "XSV+EF", "XSV+EC", "VV+ETM", "MAG",
                "MAJ", "NP", "NNBC", "IC", "XR", "VA+EC", "SL")

# Particles that are split off even if the dictionary lacks them.
PARTICLES = ("이", "가", "은", "는", "을", "를", "에", "에서", "으로", "로", "와", "과", "의", "도",
             "까지", "부터")

PARTICLE_TAG = "J"

GROUP_ROWS = 5_000  # texts that are tagged at once
SMALL_GROUP_ROWS = 500  # or fewer, down to this, while cores are idle
_PART = pa.struct([("word", pa.string()), ("tag", pa.string())])


def text_words(text: str | Column) -> Column:
    """The words of a text in order, without the marks at their ends."""
    col = F.col(text) if isinstance(text, str) else text
    bare = F.transform(F.split(col, r"(?U)\s+"),
                       lambda w: F.regexp_replace(w, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))
    return F.filter(bare, lambda w: w != "")


def _guessed_tag(word: str) -> Column:
    """Tag of a word that no dictionary knows, by its script."""
    w = F.col(word)
    return (F.when(w.rlike("[가-힣]"), "NNG").when(w.rlike("[A-Za-z]"), "SL")
            .when(w.rlike("^[0-9.,]+$"), "SN").otherwise("SY"))


def split_tokens(tokens: DataFrame, tags: DataFrame) -> DataFrame:
    """(token, tagged) with the parts of each distinct ``token`` as (word, tag) structs.

    In this order: the longest beginning that the dictionary knows, if nothing or a particle
    follows it; an unknown beginning of two letters or more before the longest particle;
    the whole word.  Of several tags of a word, that of a noun counts.
    """
    spark = tokens.sparkSession
    noun_first = F.struct(~F.col("tag").startswith("NN"), F.col("tag"))
    known = (tags.filter(F.col("word").isNotNull() & F.col("tag").isNotNull())
             .groupBy(F.col("word").alias("stem")).agg(F.min_by("tag", noun_first).alias("tag")))
    particles = (tags.filter(F.col("tag").startswith(PARTICLE_TAG)).select(F.col("word").alias("ending"))
                 .union(spark.createDataFrame([(p,) for p in (*PARTICLES, "")], "ending string")).distinct())
    longest = particles.agg(F.max(F.length("ending")).alias("longest"))
    cuts = (tokens.select("token").distinct().crossJoin(F.broadcast(longest))
            .withColumn("size", F.explode(F.sequence(
                F.lit(0), F.least(F.col("longest"), F.length("token") - 1))))
            .select("token", "size", F.expr("left(token, length(token) - size)").alias("stem"),
                    F.expr("right(token, size)").alias("ending"))
            .join(particles, "ending", "left_semi").join(known, "stem", "left"))
    rank = (F.when(F.col("tag").isNotNull(), F.array(F.lit(0), F.col("size")))
            .when((F.col("size") > 0) & (F.length("stem") >= 2), F.array(F.lit(1), -F.col("size")))
            .when(F.col("size") == 0, F.array(F.lit(2), F.lit(0))))
    best = (cuts.withColumn("rank", rank).filter(F.col("rank").isNotNull())
            .groupBy("token").agg(F.min_by(F.struct("stem", "ending", "tag"), "rank").alias("best"))
            .select("token", "best.*"))
    stem = F.struct(F.col("stem").alias("word"), F.coalesce("tag", _guessed_tag("stem")).alias("tag"))
    particle = F.struct(F.col("ending").alias("word"), F.lit(PARTICLE_TAG).alias("tag"))
    return best.select("token", F.when(F.col("ending") == "", F.array(stem))
                       .otherwise(F.array(stem, particle)).alias("tagged"))


def tag_texts(docs: DataFrame, keys: Sequence[str], texts: Sequence[str], tags: DataFrame) -> DataFrame:
    """``keys`` and, under the name of each text column, its (word, tag) structs in order.

    ``keys`` name one row of ``docs``.  A null or empty text gives an empty array.
    Rows are tagged in groups of at most about :data:`GROUP_ROWS`, each with a dictionary of its own
    distinct words, so single words are never moved with their text's keys.
    """
    words = [F.coalesce(text_words(c), F.array().cast("array<string>")).alias(c) for c in texts]
    rows = stage(docs.select(*keys, *words), "text-words")
    count, cores = max(rows.count(), 1), docs.sparkSession.sparkContext.defaultParallelism
    groups = max(-(-count // GROUP_ROWS), min(-(-count // SMALL_GROUP_ROWS), 2 * cores))
    rows = rows.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
    tokens = rows.select(F.col("_group").alias("_of"),
                         F.explode(F.array_distinct(F.concat(*texts))).alias("token")).distinct()
    known = tokens.join(split_tokens(tokens, tags), "token")

    def tagged(rows: pa.Table, known: pa.Table) -> pa.Table:
        known = known.combine_chunks()
        columns = [rows.column(k) for k in keys]
        for name in texts:
            words = rows.column(name).combine_chunks()
            at = pc.index_in(words.flatten(), value_set=known.column("token"))
            parts = known.column("tagged").take(at).combine_chunks()
            ends = np.append(0, np.cumsum(pc.list_value_length(parts).to_numpy()))
            sizes = np.append(0, np.cumsum(pc.list_value_length(words).to_numpy()))
            columns.append(pa.ListArray.from_arrays(pa.array(ends[sizes], pa.int32()),
                                                     parts.flatten().cast(_PART)))
        return pa.Table.from_arrays(columns, [*keys, *texts])

    types = {f.name: f.dataType.simpleString() for f in docs.select(*keys).schema.fields}
    schema = ", ".join([*[f"`{k}` {t}" for k, t in types.items()],
                        *[f"`{c}` array<struct<word: string, tag: string>>" for c in texts]])
    return rows.groupBy("_group").cogroup(known.groupBy("_of")).applyInArrow(tagged, schema)


def _words(tagged: Column, wanted, stop: Column | None) -> Column:
    def keep(t: Column) -> Column:
        ok = wanted(t["tag"]) & (F.length(t["word"]) > 1)
        return ok if stop is None else ok & ~F.coalesce(F.array_contains(stop, t["word"]), F.lit(False))

    return F.transform(F.filter(tagged, keep), lambda t: t["word"])


def content_words(tagged: Column, stop: Column | None = None,
                  tags: Sequence[str] = CONTENT_TAGS) -> Column:
    """Words with one of ``tags``, longer than one character and not in the array ``stop``."""
    return _words(tagged, lambda tag: tag.isin(*tags), stop)


def noun_words(tagged: Column, stop: Column | None = None) -> Column:
    """Nouns and foreign words, longer than one character and not in the array ``stop``."""
    return _words(tagged, lambda tag: tag.startswith("N") | tag.startswith("SL"), stop)
